"""Stored Parquet tables, read as batches or as append-only streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read every row of table `name` stored under `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is one file, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table `name` as an append-only stream of its Parquet files.

    A table stored as one file is streamed from its folder with a name filter,
    because a file stream source watches folders, not single files.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...], sort_by: tuple[str, ...] = (),
                      spread_by: tuple[str, ...] = (), num_partitions: int | None = None,
                      mode: str = "overwrite") -> None:
    """Write `df` in folders per `partition_by` value, rows sorted by `sort_by` within them.

    Rows are range-partitioned on the folder columns first, so each task
    writes a contiguous run of folders instead of a file into every folder;
    `spread_by` (e.g. a row key) lets one large folder span several tasks.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = (*partition_by, *sort_by)
    (df.repartitionByRange(n, *order, *spread_by).sortWithinPartitions(*order)
     .write.mode(mode).partitionBy(*partition_by).parquet(path))
