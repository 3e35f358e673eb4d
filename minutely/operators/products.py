"""The product dimension: seeded from the catalog, kept by a conditional upsert.

Rules per change batch and product key: an existing key takes the last INSERT
flagged as an update (by change_id), all attributes, nulls included; an absent
key with INSERT rows gets the last update-INSERT, else the first INSERT.
DELETE rows never remove or insert anything.

Because nothing is ever removed, applying any run of batches in order has a
closed form per key: the last update-INSERT over the run (by batch_id, then
change_id) if there is one; else the current row if the key exists; else the
first INSERT of the run.  That turns the batch-by-batch merge into one
grouped aggregate plus a full outer join, whatever the number of batches, and
a hot product only costs its map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutely.functions.columns import printed_price

ATTRIBUTES = ("product_name", "category", "unit_price")
DIM_COLUMNS = ("product_id", *ATTRIBUTES)


def catalog_dimension(catalog: DataFrame) -> DataFrame:
    """The catalog as dimension rows: id = row_no as text, price as printed, half-up to cents."""
    return catalog.select(
        F.col("row_no").cast("string").alias("product_id"),
        "product_name", "category",
        printed_price("price").alias("unit_price"))


def change_summary(changes: DataFrame) -> DataFrame:
    """Per key: the last update-INSERT and the first INSERT of a run of change batches."""
    inserts = changes.where((F.col("action") == "INSERT") & F.col("product_id").isNotNull())
    order = F.struct("batch_id", "change_id")
    image = F.struct(*ATTRIBUTES)
    return inserts.groupBy("product_id").agg(
        F.max_by(image, F.when(F.col("is_update"), order)).alias("_update"),
        F.min_by(image, order).alias("_insert"),
        F.max(F.when(F.col("is_update"), F.lit(True))).alias("_has_update"))


def apply_changes(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension after applying `changes` (any number of whole batches, in batch_id order)."""
    summary = change_summary(changes)
    current = dim.select(*DIM_COLUMNS).withColumn("_present", F.lit(True))
    merged = current.join(summary, "product_id", "full_outer")
    chosen = (F.when(F.col("_has_update"), F.col("_update"))
              .when(F.col("_present"), F.struct(*ATTRIBUTES))
              .otherwise(F.col("_insert")))
    return merged.select("product_id", chosen.alias("_row")).select(
        "product_id", *[F.col(f"_row.{a}").alias(a) for a in ATTRIBUTES])


def dimension_as_of(catalog: DataFrame, changes: DataFrame, cut: str | None = None,
                    strictly_before: bool = False) -> DataFrame:
    """The catalog-seeded dimension with every change batch committed up to `cut` applied."""
    applied = changes
    if cut is not None:
        limit = F.lit(cut).cast("timestamp_ntz")
        applied = changes.where(F.col("committed_at") < limit if strictly_before
                                else F.col("committed_at") <= limit)
    return apply_changes(catalog_dimension(catalog), applied)


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Net changes from `before` to `after`, keyed by product_id.

    A changed key gives a DELETE of its old image and an INSERT of its new one,
    both flagged is_update; a new key an INSERT, a vanished key a DELETE.
    """
    b = before.select("product_id", F.struct(*ATTRIBUTES).alias("_old"), F.lit(True).alias("_in_before"))
    a = after.select("product_id", F.struct(*ATTRIBUTES).alias("_new"), F.lit(True).alias("_in_after"))
    both = b.join(a, "product_id", "full_outer")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    in_b, in_a = F.coalesce("_in_before", F.lit(False)), F.coalesce("_in_after", F.lit(False))
    updated = in_b & in_a & ~same
    rows = F.array(
        F.when(in_b & (updated | ~in_a),
               F.struct(F.lit("DELETE").alias("action"), updated.alias("is_update"), F.col("_old").alias("img"))),
        F.when(in_a & (updated | ~in_b),
               F.struct(F.lit("INSERT").alias("action"), updated.alias("is_update"), F.col("_new").alias("img"))))
    return (both.select("product_id", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("c"))
            .select("product_id", "c.action", "c.is_update",
                    *[F.col(f"c.img.{x}").alias(x) for x in ATTRIBUTES]))


def apply_change_feed(before: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a net change feed to `before` (deletes first, then inserts)."""
    deleted = feed.where(F.col("action") == "DELETE").select("product_id")
    inserted = feed.where(F.col("action") == "INSERT").select(*DIM_COLUMNS)
    return before.select(*DIM_COLUMNS).join(deleted, "product_id", "left_anti").unionByName(inserted)
