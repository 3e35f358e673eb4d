"""Approximate dashboard KPIs: cheap distinct-order counts and revenue heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.functions.columns import region_name
from minutely.operators import sketches
from minutely.operators.facts import sales
from minutely.sources.tables import read_table

HEAVY_HITTER_SHARE = 0.01


def approx_tot_orders(feed: DataFrame) -> DataFrame:
    """Estimated distinct order ids; repeats and reloads cannot change it, so no de-duplication."""
    return sketches.approx_distinct(feed, "order_id", "est_orders")


def approx_orders_by_region(feed: DataFrame) -> DataFrame:
    """Exact revenue with estimated distinct orders and average order value per region."""
    s = sales(feed, "region", "total_amount", "order_id").withColumn("region", region_name("region"))
    per_region = s.groupBy("region").agg(
        F.sum("total_amount").alias("revenue"),
        F.approx_count_distinct("order_id", sketches.DISTINCT_RSD).cast("double").alias("est_orders"))
    return per_region.withColumn(
        "est_average_order_value",
        F.when(F.col("est_orders") > 0, F.col("revenue").cast("double") / F.col("est_orders")))


def approx_top_products(feed: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products earning at least `share` of revenue, with their revenue."""
    s = sales(feed, "product_id", "total_amount").where(
        F.col("product_id").isNotNull() & F.col("total_amount").isNotNull())
    return sketches.heavy_hitters(s, "product_id", "total_amount", share).withColumnRenamed("est", "est_revenue")


def approx_tot_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_tot_orders(read_table(spark, data_dir, "sale_feed"))


def approx_orders_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_orders_by_region(read_table(spark, data_dir, "sale_feed"))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_products(read_table(spark, data_dir, "sale_feed"))
