"""Sharding by a k-d tree: split at weighted medians along the widest dimension until leaves have the target size.

A node that will end as k shards is cut where k // 2 of them fit below.  All
nodes of a level are cut together.  A cut is found by histograms that zoom in
on the boundary 16 bits at a time, so no node is ever sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutely.sources.tables import read_table

# A position along a dimension has 63 bits: 15 of the value, 32 of the text's hash, 16 of the row's.
ROW_BITS, TEXT_BITS, VALUE_BITS = 16, 32, 15
ZOOM_BITS = 16
# Parts, by hash, in which the rows of a shard are numbered.
SLOT_PARTS = 512
# Equal texts stay together unless they weigh more than this share of a shard.
SPLIT_GROUPS_ABOVE = 0.02


def _positions(docs: DataFrame, dimensions: list[Column], text_hash: Column) -> DataFrame:
    """`at`: the position of each row along each dimension, values scaled to the range of all rows."""
    values = docs.withColumn("_values", F.array(*[d.cast("double") for d in dimensions]))
    ranges = values.agg(*[f(F.get("_values", F.lit(k))) for k in range(len(dimensions)) for f in (F.min, F.max)]).first()
    top = (1 << VALUE_BITS) - 1

    def position(k: int) -> Column:
        low, high = ranges[2 * k] or 0.0, ranges[2 * k + 1] or 0.0
        scaled = (F.coalesce(F.get("_values", F.lit(k)), F.lit(low)) - low) / ((high - low) or 1.0) * top
        value = F.shiftleft(scaled.cast("long"), TEXT_BITS + ROW_BITS)
        text = F.shiftleft(F.pmod(text_hash.cast("long"), F.lit(1 << TEXT_BITS)), ROW_BITS)
        return value + text + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROW_BITS))

    return values.withColumn("at", F.array(*[position(k) for k in range(len(dimensions))])).drop("_values")


def _cuts(rows: DataFrame, n_dimensions: int) -> DataFrame:
    """Per node that is to be split: the widest dimension and the position where its upper part begins."""
    spans = [F.max(F.get("at", F.lit(k))) - F.min(F.get("at", F.lit(k))) for k in range(n_dimensions)]
    nodes = (rows.where("leaves > 1").groupBy("shard", "leaves")
             .agg(F.sum("weight").alias("total"), F.array(*spans).alias("spans"))
             .select(F.col("shard").alias("node"), (F.array_position("spans", F.array_max("spans")) - 1).cast("int")
                     .alias("axis"), (F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("goal"),
                     (F.col("total") / F.col("leaves") * SPLIT_GROUPS_ABOVE).alias("small")))
    found = nodes.withColumns({"bin": F.lit(0).cast("long"), "below": F.lit(0).cast("long"),
                               "cut": F.lit(None).cast("long")})
    for left in range(VALUE_BITS + TEXT_BITS + ROW_BITS - ZOOM_BITS + 1, -1, -ZOOM_BITS):
        here = F.get("at", F.col("axis"))
        inside = rows.join(F.broadcast(found), (F.col("shard") == F.col("node")) & (
            F.shiftright(F.shiftright(here, left), ZOOM_BITS) == F.col("bin")))
        state = ["node", "axis", "goal", "small", "cut"]
        bins = inside.groupBy(*state, "below", F.shiftright(here, left).alias("next")).agg(F.sum("weight").alias("w"))
        before = Window.partitionBy("node").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
        bins = bins.withColumn("below", F.col("below") + F.coalesce(F.sum("w").over(before), F.lit(0)))
        # The boundary lies in the last bin that begins at or below the goal.
        bins = bins.where(F.col("below") <= F.col("goal")).groupBy(*[c for c in state if c != "cut"]).agg(
            F.max_by(F.struct("next", "below", "w", "cut"), "next").alias("b"))
        nearer = F.when(F.col("goal") - F.col("b.below") > F.col("b.w") / 2, 1).otherwise(0)
        edge = F.shiftleft(F.col("b.next") + nearer, left)
        final = (F.col("b.w") <= F.col("small")) if left else F.lit(True)
        found = bins.select("node", "axis", "goal", "small", F.col("b.next").alias("bin"), F.col("b.below").alias("below"),
                            F.coalesce("b.cut", F.when(final, edge)).alias("cut"))
    return found.select("node", "axis", "cut")


def kd_shards(docs: DataFrame, weight: Column, dimensions: list[Column], text_hash: Column,
              n_shards: int | None = None, target_weight: int | None = None) -> DataFrame:
    """Every row of `docs` with its `shard` (int, 0 and up) and `slot` (long, gapless from 0 within the shard).

    Give the number of shards, or the weight a shard should reach.  Rows with
    null dimensions count as the lowest value.  Equal texts share a shard
    unless they alone would unbalance it.  Existing columns `shard` and `slot`
    are replaced.  With fewer rows than shards some shards stay empty.
    """
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = _positions(docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), F.col("doc_id"),
                                  weight.cast("long").alias("weight"), text_hash.alias("text_hash"),
                                  *[d.alias(f"d{k}") for k, d in enumerate(dimensions)]),
                      [F.col(f"d{k}") for k in range(len(dimensions))], F.col("text_hash")).select(
                          "doc", "weight", "at")
    if n_shards is None:
        total = docs.agg(F.sum(weight.cast("long"))).first()[0] or 0
        n_shards = max(1, round(total / target_weight))
    # Stored with the first node's number: as a constant it would turn the joins below into cross joins.
    rows = rows.withColumns({"shard": F.lit(0), "leaves": F.lit(n_shards)}).checkpoint()
    for _ in range((n_shards - 1).bit_length()):
        cuts = _cuts(rows, len(dimensions))
        below = F.floor(F.col("leaves") / 2).cast("int")
        split, upper = F.col("cut").isNotNull(), F.get("at", F.col("axis")) >= F.col("cut")
        rows = rows.join(F.broadcast(cuts), F.col("shard") == F.col("node"), "left").select(  # at most one row per shard
            "doc", "weight", "at",
            F.when(split & upper, F.col("shard") + below).otherwise(F.col("shard")).alias("shard"),
            F.when(split & upper, F.col("leaves") - below).when(split, below).otherwise(F.col("leaves")).alias("leaves"))
        rows = rows.checkpoint()
    # Numbered in parts and moved up by the sizes of the parts before, so that no task sorts a whole shard.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("at"), F.lit(SLOT_PARTS)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at", "doc.doc_id")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).select(
        "doc.*", "shard", (F.col("start") + F.col("place")).alias("slot"))


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, along length, share of non-ASCII text and of spaces."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (size + 16).alias("size"), F.crc32(text).alias("text_crc32"), F.length(text).alias("chars"),
        (F.length(text) - F.length(F.replace(text, F.lit(" ")))).alias("spaces"))
    sharded = kd_shards(docs, F.col("size"),
                        [F.log2("size"), F.col("chars") / F.col("size"), F.col("spaces") / F.col("size")], F.col("text_crc32"),
                        n_shards=40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                          "slot", F.lit(None).cast("int").alias("grown_shard"))
