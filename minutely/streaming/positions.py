"""Consumer positions on the append-only staging feed.

A consumer's position is the load time up to which it has consumed the feed,
stored durably per consumer.  Peeking returns the pending rows without moving
the position; consuming returns them and moves the position past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "consumer string, position timestamp_ntz, moved_at timestamp_ntz"


class FeedConsumer:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.name = spark, name
        self.path = f"{root.rstrip('/')}/consumer_positions"
        spark.createDataFrame([], _SCHEMA).write.mode("append").parquet(self.path)

    def position(self):
        """The stored position (None when the consumer has consumed nothing)."""
        row = (self.spark.read.parquet(self.path).where(F.col("consumer") == self.name)
               .agg(F.max_by("position", "moved_at")).first())
        return row[0]

    def _store(self, position) -> None:
        (self.spark.createDataFrame([(self.name, position)], "consumer string, position timestamp_ntz")
         .withColumn("moved_at", F.localtimestamp())
         .write.mode("append").parquet(self.path))

    def start_at(self, position: str) -> None:
        """Place a new consumer: everything loaded at or before `position` counts as consumed."""
        if self.position() is None:
            self._store(self.spark.range(1).select(F.lit(position).cast("timestamp_ntz")).first()[0])

    def pending(self, feed: DataFrame) -> DataFrame:
        """Rows appended after the position (all rows for a new consumer)."""
        pos = self.position()
        return feed if pos is None else feed.where(F.col("loaded_at") > F.lit(pos).cast("timestamp_ntz"))

    def peek(self, feed: DataFrame) -> DataFrame:
        return self.pending(feed)

    def consume(self, feed: DataFrame) -> DataFrame:
        """The pending rows, materialised, with the position moved past all of them."""
        rows = self.pending(feed).checkpoint(eager=True)
        latest = rows.agg(F.max("loaded_at")).first()[0]
        if latest is not None:
            self._store(latest)
        return rows
