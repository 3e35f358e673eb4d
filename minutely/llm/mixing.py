"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected `target / size` times in the mix.  A
running sum of those expected copies, shifted by one random offset per source,
crosses some whole numbers; a document is taken once for each it crosses.
Documents are lined up by size class, so that every class gets its share.  Each source
draws several orders of its classes, with an offset each, and uses the one that meets its
target most nearly: one huge document would else unbalance a small source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutely.llm.text import fresh_name, words_of
from minutely.sources.tables import read_table

MAX_COPIES = 3
# Size classes per doubling of the size; documents line up by class first.
CLASSES_PER_DOUBLING = 4
# Parts, by hash, in which the documents of a source and class are lined up.  A fixed number, so
# that the result doesn't depend on the cluster.
BUCKETS = 512
DRAWS = 40
SEED = 17


def target_sizes(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add `target` to one row per source with its `size` and `weight`.

    All sizes are shared out by weight.  No target exceeds `max_copies` times
    its source's size; what is above goes to the others by weight.  With
    sources sorted by the share at which they reach that limit, the share per
    unit of weight is the largest that any split into full and open sources gives.
    """
    limit, weight = F.col("size") * max_copies, F.col("weight")
    by_limit = Window.orderBy(limit / weight, "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum(weight).over(
        from_here)
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.col("_level") * weight)).drop("_level"))


def mix_to_weights(docs: DataFrame, size: Column, weights: DataFrame, max_copies: int = MAX_COPIES,
                   seed: int = SEED) -> DataFrame:
    """Every row of `docs` with a struct column `mix`: size, source_size, target and copies taken (0 and up).

    `weights` has one row (source, weight) per source, null included; rows of
    other sources are not returned.  Documents are counted in cells of source,
    size class and hash bucket, so that even one source with most documents is
    lined up by many tasks.  Reruns take the same copies.  An existing column
    `mix` is replaced; empty documents are taken like others.
    """
    own = [c for c in docs.columns if c.lower() != "mix"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), F.col("source"),
                       F.coalesce(size.cast("long"), F.lit(0)).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("h"))
    rows = rows.withColumn("class", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING)).withColumn(
        "bucket", F.pmod("h", F.lit(BUCKETS)))
    cell = ["source", "class", "bucket"]
    cells = rows.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    totals = cells.groupBy("source").agg(F.sum("size").alias("size"))
    named = weights.select(F.col("source").alias("of"), "weight")
    targets = target_sizes(totals.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of"), max_copies).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    # Where each class begins in every drawn order, and each bucket in its class.
    draw = F.explode(F.sequence(F.lit(0), F.lit(DRAWS - 1)))
    drawn = (Window.partitionBy("source", "draw").orderBy(F.xxhash64("class", "draw", F.lit(seed)), "class")
             .rowsBetween(Window.unboundedPreceding, -1))
    orders = (cells.groupBy("source", "class").agg(F.sum("n").alias("n")).withColumn("draw", draw)
              .withColumn("begin", F.coalesce(F.sum("n").over(drawn), F.lit(0)))
              .groupBy("source", "class").agg(F.sort_array(F.collect_list(F.struct("draw", "begin")))["begin"].alias("begins")))
    begins = orders.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("s"), F.col("class").alias("c"), "begins", "source_size", "target")
    before = Window.partitionBy("source", "class").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(F.col("source").alias("of"), F.col("class").alias("in"), F.col("bucket").alias("b"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "h"))
    placed = rows.withColumn("place", place).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("in")) & (F.col("bucket") == F.col("b")))
    placed = placed.join(begins, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c")))
    expected = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(1.0)

    def copies(begin: Column, draw: Column) -> Column:
        end = begin + F.col("start") + F.col("place")
        offset = F.pmod(F.xxhash64("source", draw + seed), F.lit(1 << 20)) / (1 << 20)  # so few bits keep whole sums exact
        taken = F.floor(end * expected + offset) - F.floor((end - 1) * expected + offset)
        return F.least(taken, F.lit(max_copies)).cast("int")

    tried = placed.select("*", F.posexplode("begins").alias("draw", "begin")).groupBy("source", "draw").agg(
        F.abs(F.sum(copies(F.col("begin"), F.col("draw")) * F.col("size")) - F.first("target")).alias("miss"))
    chosen = tried.groupBy(F.col("source").alias("for")).agg(F.min(F.struct("miss", "draw"))["draw"].alias("draw"))
    placed = placed.join(chosen, F.col("source").eqNullSafe(F.col("for")))
    mix = F.struct("size", "source_size", "target", copies(F.get("begins", F.col("draw")), F.col("draw")).alias("copies"))
    return placed.select("doc.*", mix.alias("mix"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """Each document as often as it was taken, without the column `mix`."""
    own = [F.col(f"`{c}`") for c in mixed.columns if c != "mix"]
    copy = F.explode(F.sequence(F.lit(1), F.col("mix.copies"))).alias(fresh_name(mixed.columns, "copy"))
    return mixed.where("mix.copies > 0").select(*own, copy).select(*own)


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for the sources of `docs`: `cycle` over and over, in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(w) for w in cycle])
    return docs.select("source").distinct().withColumn("weight", F.get(weights, place % len(cycle)))


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = docs.checkpoint()
    mixed = mix_to_weights(docs, F.col("size"), cycled_weights(docs))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
