"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutely.sources.workspace import job_area


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b); root is one node of its component, the same for all of them.

    Each round orders the nodes anew at random, merges every node into the first
    one among itself and its neighbours, and goes on with the links between those
    that are left.  That halves a chain, and more of anything denser, so rounds
    grow with the logarithm of the number of nodes.  Links and mergers of each round are
    written to the shared folder and read back: a lost executor costs no earlier round,
    and joins meet plain tables, so adaptive execution can split a node with very many links.
    """
    spark = links.sparkSession
    area = job_area(spark, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{area}/{name}")
        return spark.read.parquet(f"{area}/{name}")

    ordered = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left, mergers = stored(links.select(*ordered).distinct(), "links-0"), []
    while not left.isEmpty():
        k = len(mergers)

        def place(node: str, k: int = k) -> Column:
            return F.xxhash64(node, F.lit(k))

        first = left.union(left.select("b", "a")).groupBy("a").agg(F.min_by("b", place("b")).alias("first"))
        into = F.when(place("first") < place("a"), F.col("first")).otherwise(F.col("a"))
        merged = stored(first.select(F.col("a").alias("node"), into.alias("root")), f"mergers-{k}")
        mergers.append(merged)
        for end in ("a", "b"):
            left = left.join(merged.select(F.col("node").alias(end), F.col("root").alias(f"new_{end}")), end)
        left = left.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a <> b").select(*ordered)
        left = stored(left.distinct(), f"links-{k + 1}")
    if not mergers:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = mergers.pop()
    while mergers:  # a node's root was merged further, unless it had no links left
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = mergers.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return stored(roots, "roots")
