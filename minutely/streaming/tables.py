"""Batch-partitioned tables written by micro-batches.

Each micro-batch (or batch run) writes its output under `batch=<id>` with
overwrite, so a retried batch replaces exactly its own output.  A batch is
visible once its row is in the table's commit log; readers skip the rest.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_COMMIT_SCHEMA = "committed_at timestamp_ntz, batch bigint"


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str,
                 partition_by: tuple[str, ...] = ()):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), partition_by
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.commits = f"{self.path}_commits"
        self._stored = StructType([*self.schema.fields, StructField("batch", LongType())])

    def _scan(self, path: str, schema: StructType | str) -> DataFrame:
        """The stored files at `path`; a table nothing was written to yet reads as empty."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, batch: int, sort_by: tuple[str, ...] = ()) -> None:
        """Replace batch `batch` with `df`, then record it in the commit log."""
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        # The batch's own folder is replaced as a whole (static overwrite, whatever the session's
        # default), so a retry leaves none of an earlier attempt's folders; readers discover
        # `batch` from the folder name.
        (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*self.partition_by).parquet(f"{self.path}/batch={batch}"))
        (self.spark.range(1).select(F.localtimestamp().alias("committed_at"))
         .write.mode("overwrite").parquet(f"{self.commits}/batch={batch}"))

    def committed(self, before: int | None = None) -> DataFrame:
        log = self._scan(self.commits, _COMMIT_SCHEMA)
        if before is not None:
            log = log.where(F.col("batch") < before)
        return log

    def read(self, before: int | None = None, with_batch: bool = False) -> DataFrame:
        """Rows of committed batches (only those below `before` when given)."""
        rows = self._scan(self.path, self._stored)
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        rows = rows.join(self.committed(before).select("batch"), "batch", "left_semi")
        cols = [*self.schema.fieldNames(), *(["batch"] if with_batch else [])]
        return rows.select(*cols)

    def next_batch(self) -> int:
        return self.committed().select(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]


class KeyRegistry:
    """Keys already counted (sale keys, or file paths), by batch.

    Keys are stored partitioned by a hash bucket of the file name.  A lookup
    for a batch reads only the buckets of the files present in that batch
    (partition pruning), then semi-joins on the file names, so it does not
    scan every key ever stored.  Raise `buckets` as the history grows.
    """

    def __init__(self, spark: SparkSession, path: str, key: tuple[str, ...] = ("file_name", "file_pos"),
                 buckets: int = 64):
        self.key, self.buckets = key, buckets
        types = {"file_name": "string", "file_pos": "int"}
        ddl = ", ".join(f"{k} {types.get(k, 'string')}" for k in key)
        self.table = BatchTable(spark, path, f"{ddl}, bucket int", partition_by=("bucket",))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("file_name"), F.lit(self.buckets)).cast("int")

    def add(self, keys: DataFrame, batch: int, tasks: int = 1) -> None:
        """Store `keys` as batch `batch`: one file per bucket, written by the task that holds the bucket.

        Without the shuffle on the bucket, every task would write a file into
        every bucket it meets, up to tasks x buckets small files per batch.
        The explicit partition count keeps the buckets' writes in parallel
        (adaptive execution would merge a small batch into one task).  A batch
        that needs more `tasks` than there are buckets gets several files per bucket.
        """
        parts = math.ceil(tasks / self.buckets)
        bucketed = (keys.select(*self.key, self._bucket().alias("bucket"))
                    .repartition(self.buckets * parts, "bucket", F.pmod(F.xxhash64(*self.key), F.lit(parts))))
        self.table.write(bucketed, batch)

    def has_batch(self, batch: int) -> bool:
        return self.table.committed().where(F.col("batch") == batch).limit(1).count() > 0

    def seen(self, keys: DataFrame, before: int) -> DataFrame:
        """Keys stored by batches below `before` whose file also occurs in `keys`."""
        files = keys.select("file_name").distinct()
        # At most `buckets` small integers: the partitions this batch can touch.
        touched = [r[0] for r in files.select(self._bucket()).distinct().collect()]
        stored = self.table.read(before=before).where(F.col("bucket").isin(touched))
        return stored.join(files, "file_name", "left_semi").select(*self.key)
