"""Product versions with their periods of validity, and sales joined to the version valid when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutely.operators.products import ATTRIBUTES, catalog_dimension


def product_versions(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """(product_id, valid_from, valid_to, attributes): each product's versions, one after another without gaps.

    A null valid_from means since ever, a null valid_to until further notice.  The
    catalog is valid first; an update makes a new version, an insert only
    for a product unknown so far, a delete none.  Of changes committed at one instant the last counts.
    """
    inserts = changes.where("action = 'INSERT' AND product_id IS NOT NULL")
    image = F.struct("committed_at", "change_id", *ATTRIBUTES)
    seed = catalog_dimension(catalog)
    unknown = inserts.join(seed, "product_id", "left_anti").groupBy("product_id").agg(F.min(image).alias("new"))
    made = unknown.select("product_id", "new.*").union(
        inserts.where("is_update").select("product_id", "committed_at", "change_id", *ATTRIBUTES))
    last = F.max(F.struct("change_id", *ATTRIBUTES)).alias("last")
    later = (made.groupBy("product_id", F.col("committed_at").alias("valid_from")).agg(last)
             .select("product_id", "valid_from", *[f"last.{a}" for a in ATTRIBUTES]))
    versions = later.unionByName(seed.withColumn("valid_from", F.lit(None).cast("timestamp_ntz")))
    # A product has at most one version per load cycle, whatever the number of sales or changes.
    order = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"))
    return versions.select("product_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *ATTRIBUTES)


def join_valid(sold: DataFrame, versions: DataFrame, days: DataFrame) -> DataFrame:
    """Every row of `sold` with the attributes of its product valid at order_timestamp, and whether there were any (`known`).

    `days` holds (product_id, day) of all rows.  Versions are first dealt to the days on
    which their product was sold, so a sale is compared with that day's
    versions only, and the sales of a much-sold product spread over its days; adaptive
    execution splits a day that is still too large.
    """
    until, since = F.col("valid_to"), F.col("valid_from")
    that_day = ((since.isNull() | (F.to_date(since) <= F.col("day"))) & (until.isNull() | (F.to_date(until) >= F.col("day"))))
    dealt = days.join(versions, "product_id").where(that_day).withColumn("known", F.lit(True))
    s, v = sold.alias("s"), dealt.alias("v")
    at = F.col("s.order_timestamp")
    valid = ((F.col("s.product_id") == F.col("v.product_id")) & (F.to_date(at) == F.col("v.day"))
             & (since.isNull() | (at >= since)) & (until.isNull() | (at < until)))
    return s.join(v, valid, "left").select(
        "s.*", *[f"v.{a}" for a in ATTRIBUTES], F.coalesce("v.known", F.lit(False)).alias("known"))
