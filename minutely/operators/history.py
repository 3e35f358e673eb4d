"""Point-in-time reads, copies and logged deletes of stored tables.

"As of" always means commit (load) time, never sale time.  A deleted row is
not forgotten: the delete appends the row, stamped with the table version it
ended, to the table's delete log, and a read at an earlier version leaves it in.
Deletes therefore write only the removed rows, and a version read is one
anti-join against the (small) log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.operators.facts import SALE_KEY, STAGING_COLUMNS, to_fact
from minutely.sources.tables import write_partitioned


def commit_cut(cut: str | Column) -> Column:
    return F.lit(cut).cast("timestamp_ntz") if isinstance(cut, str) else cut


def sales_as_of(feed: DataFrame, cut: str | Column) -> DataFrame:
    """The sales fact as it stood at commit time `cut`: sales with a copy loaded at or before it."""
    from minutely.operators.facts import sales
    loaded = feed.where(F.col("loaded_at") <= commit_cut(cut))
    return to_fact(sales(loaded, *STAGING_COLUMNS))


def latest_minus(df: DataFrame, column: str, seconds: int) -> Column:
    """The largest value of `column` minus `seconds`, as a scalar subquery."""
    return df.select(F.max(column) - F.make_dt_interval(secs=F.lit(seconds))).scalar()


def write_copy(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
               sort_by: tuple[str, ...] = (), num_partitions: int | None = None) -> None:
    """Write an independent copy (a new table; later changes to the source do not reach it)."""
    if partition_by:
        write_partitioned(df, path, partition_by, sort_by=sort_by, spread_by=tuple(df.columns),
                          num_partitions=num_partitions)
    else:
        df.write.mode("overwrite").parquet(path)


class LoggedTable:
    """A stored table plus a delete log, readable at any of its versions.

    Version 0 is the table as written; each `delete_where` makes the next
    version.  Rows carry their key columns, which identify them in the log.
    With `folder_by`, rows are stored in a folder per value of that column, and
    only folders with deleted rows are compared with the log.
    """

    def __init__(self, spark: SparkSession, root: str, key: tuple[str, ...] = SALE_KEY, folder_by: str | None = None):
        self.spark, self.root, self.key, self.folder_by = spark, root.rstrip("/"), key, folder_by

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def log_path(self) -> str:
        return f"{self.root}/deletes"

    def create(self, df: DataFrame, num_partitions: int | None = None) -> None:
        folders = (self.folder_by,) if self.folder_by else ()
        write_copy(df, self.rows_path, folders, num_partitions=num_partitions)
        (df.select(*self.key, *folders).limit(0).withColumn("_version", F.lit(None).cast("int"))
         .write.mode("overwrite").parquet(f"{self.log_path}/v={0:08d}"))

    def _log(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true") \
            .parquet(self.log_path)

    def version(self) -> int:
        return self._log().select(F.coalesce(F.max("_version"), F.lit(0))).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """The table at `version` (latest when None)."""
        rows = self.spark.read.parquet(self.rows_path)
        log = self._log().where(F.col("_version").isNotNull())
        if version is not None:
            log = log.where(F.col("_version") <= version)
        gone = log.select(*self.key)
        if not self.folder_by:
            return rows.join(gone, list(self.key), "left_anti").select(*rows.columns)
        # One value per folder that lost rows.
        touched = [r[0] for r in log.select(self.folder_by).distinct().collect()]
        value = F.col(self.folder_by)
        hit = value.isin([v for v in touched if v is not None])
        hit = F.coalesce(hit, F.lit(None in touched))
        left = rows.where(hit).join(gone, list(self.key), "left_anti").select(*rows.columns)
        return rows.where(~hit).unionByName(left)

    def delete_where(self, condition: Column) -> int:
        """Delete rows where `condition` is true (null keeps the row); returns the new version."""
        new_version = self.version() + 1
        removed = self.read().where(F.coalesce(condition, F.lit(False)))
        (removed.withColumn("_action", F.lit("DELETE"))
         .withColumn("_version", F.lit(new_version))
         .withColumn("_deleted_at", F.localtimestamp())
         .write.mode("overwrite").parquet(f"{self.log_path}/v={new_version:08d}"))
        return new_version
