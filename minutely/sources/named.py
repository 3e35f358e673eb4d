"""Stored results under names of a database, for plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def store_named(spark: SparkSession, database: str, folder: str, tables: dict[str, DataFrame]) -> None:
    """Store each table in `folder`, which must be new, and let its name in `database` stand for it from then on.

    Names move only when all results are written, so a reader sees the earlier
    ones until then.  Files of earlier results stay; their readers may not have finished.
    """
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/{database}'")
    for name in tables:
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{folder}/{name}'")
        else:
            spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{folder}/{name}'")
