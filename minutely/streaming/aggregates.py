"""Stored aggregates kept current from each load batch's new sales alone.

A micro-batch reduces its rows to first copies per sale (file_name,
file_pos), drops sales that earlier batches already counted, sums the rest per
key and adds those partial sums to the previous snapshot.  Sums are
associative, so the stored table always equals a full recomputation, and a
replayed batch adds nothing because its sales are already registered.  No
watermark: a late sale updates its own (already shown) minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.functions.columns import minute_of, region_name
from minutely.operators.facts import SALE_KEY, first_copies
from minutely.operators.spread import sort_tasks
from minutely.streaming.tables import BatchTable, KeyRegistry


class IncrementalAggregate:
    """A stored table of per-key sums over all sales seen so far.

    `keys` maps output key names to expressions over staging columns;
    `measures` maps output names to expressions whose per-sale values are
    summed (use F.lit(1) to count sales).  `columns` are the staging columns
    the expressions read.
    """

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, Column],
                 measures: dict[str, Column], columns: tuple[str, ...], schema: str):
        self.spark, self.keys, self.measures, self.columns = spark, keys, measures, columns
        self.snapshots = BatchTable(spark, f"{root}/snapshots", schema)
        self.seen = KeyRegistry(spark, f"{root}/seen_sales")

    def apply(self, rows: DataFrame, batch: int) -> None:
        firsts = first_copies(rows, *self.columns)
        new = firsts.join(self.seen.seen(rows, before=batch), list(SALE_KEY), "left_anti").persist()
        try:
            delta = new.groupBy(*[e.alias(k) for k, e in self.keys.items()]).agg(
                *[F.sum(e).alias(m) for m, e in self.measures.items()])
            previous = self.snapshot(before=batch)
            merged = (previous.unionByName(delta).groupBy(*self.keys)
                      .agg(*[F.sum(m).alias(m) for m in self.measures]))
            self.seen.add(new, batch, sort_tasks(rows))
            self.snapshots.write(merged, batch)
        finally:
            new.unpersist()

    def snapshot(self, before: int | None = None) -> DataFrame:
        """The stored table after the last committed batch (below `before` when given)."""
        latest = self.snapshots.committed(before).select(F.max("batch")).first()[0]
        # A literal prunes the scan to that batch's folder.
        return self.snapshots.read(with_batch=True).where(F.col("batch") == F.lit(latest)).drop("batch")


def sales_per_minute_state(spark: SparkSession, root: str) -> IncrementalAggregate:
    return IncrementalAggregate(
        spark, root, keys={"region": region_name("region"), "mins": minute_of("order_timestamp")},
        measures={"tot_sales": F.lit(1).cast("bigint")}, columns=("region", "order_timestamp"),
        schema="region string, mins timestamp_ntz, tot_sales bigint")


def revenue_by_region_state(spark: SparkSession, root: str) -> IncrementalAggregate:
    return IncrementalAggregate(
        spark, root, keys={"region": region_name("region")},
        measures={"total_revenue": F.col("total_amount")}, columns=("region", "total_amount"),
        schema="region string, total_revenue decimal(20,2)")


def units_sold_state(spark: SparkSession, root: str) -> IncrementalAggregate:
    return IncrementalAggregate(
        spark, root, keys={}, measures={"total_units": F.col("quantity")}, columns=("quantity",),
        schema="total_units bigint")


def region_sums_state(spark: SparkSession, root: str) -> IncrementalAggregate:
    return IncrementalAggregate(
        spark, root, keys={"region": region_name("region")},
        measures={"total_revenue": F.col("total_amount"), "total_units": F.col("quantity")},
        columns=("region", "total_amount", "quantity"),
        schema="region string, total_revenue decimal(20,2), total_units bigint")
