"""Approximate KPIs for the minute-level dashboard, by summaries that merge across tasks.

Distinct orders use Spark's HyperLogLog++ (`approx_count_distinct`), whose
registers have a fixed size.  Heavy hitters come from a fixed number of weighted
counters per task, so memory does not grow with the data or the number of products.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps a 5% bound at five deviations.
DISTINCT_RSD = 0.01
# Keys whose weight a task keeps.
COUNTERS = 1000


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))


def weight_summary(df: DataFrame, key: str, weight: str, counters: int = COUNTERS) -> DataFrame:
    """(key, weight) of at most `counters` keys per task, and the task's whole weight under a null key.

    Whenever there are more keys, all lose as much as the heaviest surplus one has, and
    those left with nothing are forgotten.  So each kept weight falls short by at most one part
    in `counters` of the whole, and so do the sums over all tasks.
    """
    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = pd.Series(dtype="float64"), 0.0
        for frame in frames:
            total += frame["weight"].sum()
            held = held.add(frame.groupby("key")["weight"].sum(), fill_value=0.0)
            if len(held) > counters:
                held -= held.nlargest(counters + 1).iloc[-1]
                held = held[held > 0]
        yield pd.DataFrame({"key": [*held.index, None], "weight": [*held, total]})

    rows = df.select(F.col(key).cast("string").alias("key"), F.col(weight).cast("double").alias("weight"))
    return rows.mapInPandas(summed, "key string, weight double")


def heavy_hitters(df: DataFrame, key: str, weight: str, share: float, counters: int = COUNTERS) -> DataFrame:
    """(key, est): every key with at least `share` of the total weight, and perhaps some with slightly less.

    `df` is read once, and a task keeps no more than `counters` keys beside the rows in hand.
    Estimates are too low by at most one part in `counters` of the total.  Keys and weights must not be null, nor weights negative.
    """
    parts = weight_summary(df, key, weight, counters).checkpoint()
    total = parts.where("key IS NULL").select(F.sum("weight")).scalar()
    return (parts.where("key IS NOT NULL").groupBy(F.col("key").alias(key)).agg(F.sum("weight").alias("est"))
            .where(F.col("est") >= total * (share - 1 / counters)))
