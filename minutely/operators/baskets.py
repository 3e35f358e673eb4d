"""Pairs of items that occur in the same group, such as products bought in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of a group that meet in one place at most, on average.
ITEMS_TOGETHER = 1000


def pairs_within(rows: DataFrame, group: str, item: str, together: int = ITEMS_TOGETHER) -> DataFrame:
    """(a, b), a before b, once per group that holds both; `rows` holds every item of a group once.

    A group of more than `together` items is dealt into parts by hash, and every
    two parts meet in a place of their own.  So no task makes more than some
    together^2 pairs at a time, however large one group is, and no pair is left out.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    dealt = (rows.join(sizes, group).withColumn("parts", F.ceil(F.col("n") / together))
             .withColumn("own", F.pmod(F.xxhash64(item), "parts")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    placed = met.select(group, item, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    place = (group, "low", "high")
    places = placed.repartition(*place).groupBy(*place).agg(
        F.collect_list(F.when(F.col("own") == F.col("low"), F.col(item))).alias("left"),
        F.collect_list(F.when(F.col("own") == F.col("high"), F.col(item))).alias("right"))
    pairs = (places.select("low", "high", "right", F.explode("left").alias("a"))
             .select("low", "high", "a", F.explode("right").alias("b")).where("low < high OR a < b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def pair_lift(rows: DataFrame, group: str, item: str, together: int = ITEMS_TOGETHER) -> DataFrame:
    """(a, b, both, with_a, with_b, lift): in how many groups items occur together and alone.

    The lift compares `both` with what chance would give.
    """
    alone = rows.groupBy(item).agg(F.count("*").alias("n"))
    total = rows.select(F.count_distinct(group)).scalar()
    counted = pairs_within(rows, group, item, together).groupBy("a", "b").agg(F.count("*").alias("both"))
    for end in ("a", "b"):
        counted = counted.join(alone.select(F.col(item).alias(end), F.col("n").alias(f"with_{end}")), end)
    lift = F.col("both").cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))
    return counted.select("a", "b", "both", "with_a", "with_b", lift.alias("lift"))
