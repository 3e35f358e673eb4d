"""Metered credits split among the statements that ran meanwhile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutely.functions.columns import epoch_micros

SLOT = 3_600_000_000  # an hour, in microseconds


def _slots(start: Column, end: Column) -> Column:
    """The hours that a stretch from `start` to `end` (exclusive, and later) touches."""
    return F.explode(F.sequence(F.floor(start / SLOT), F.floor((end - 1) / SLOT)))


def charge_credits(metering: DataFrame, log: DataFrame) -> DataFrame:
    """(warehouse_name, user_name, credits, statements): a metered interval's credits go to the users
    whose statements ran in it, by running time; without any they stay idle, under a null user.

    Intervals and statements are cut by the hour and joined on warehouse and hour,
    so a busy warehouse spreads over its hours.  Parts of an overlap add up to it,
    whatever the cuts.  Metering rows of equal intervals share alike, so their credits are added up first.
    """
    credits = F.col("credits_used_compute") + F.coalesce("credits_used_cloud_services", F.lit(0))
    interval = ("warehouse_name", "opened", "closed")
    metered = metering.groupBy("warehouse_name", epoch_micros("start_time").alias("opened"),
                               epoch_micros("end_time").alias("closed")).agg(F.sum(credits).cast("double").alias("credits"))
    ran = (log.select("warehouse_name", "user_name", "query_id", epoch_micros("start_time").alias("begun"),
                      epoch_micros("end_time").alias("ended"))
           .where("ended > begun").withColumn("slot", _slots(F.col("begun"), F.col("ended"))))
    slotted = metered.where("closed > opened").withColumn("slot", _slots(F.col("opened"), F.col("closed")))
    within = (F.least("closed", "ended", (F.col("slot") + 1) * SLOT) - F.greatest("opened", "begun", F.col("slot") * SLOT))
    shared = slotted.join(ran, ["warehouse_name", "slot"]).withColumn("busy", within).where("busy > 0")

    per_user = shared.groupBy(*interval, "credits", "user_name").agg(F.sum("busy").alias("busy"))
    in_all = per_user.groupBy(*interval).agg(F.sum("busy").alias("all"))
    charged = (per_user.join(in_all, list(interval)).groupBy("warehouse_name", "user_name")
               .agg(F.sum(F.col("credits") * F.col("busy") / F.col("all")).alias("credits")))
    statements = shared.groupBy("warehouse_name", "user_name").agg(F.count_distinct("query_id").alias("statements"))
    idle = metered.join(in_all, list(interval), "left_anti").groupBy("warehouse_name").agg(F.sum("credits").alias("credits"))
    return charged.join(statements, ["warehouse_name", "user_name"]).unionByName(
        idle.select("warehouse_name", F.lit(None).cast("string").alias("user_name"), "credits",
                    F.lit(0).cast("long").alias("statements")))
