"""Product analysis: sales at the product's state of their time, and products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.operators import baskets, versions
from minutely.operators.facts import sales
from minutely.operators.forecast import forecast_units
from minutely.plans.dashboard import SALE_FACTS_SQL
from minutely.sources.tables import read_table
from minutely.sources.workspace import job_area

LEARNED_DAYS = (dt.date(2025, 9, 1), dt.date(2025, 9, 23))
SOLD_COLUMNS = ("order_id", "product_id", "region", "quantity", "total_amount", "order_timestamp")

# The state each product was in from a change on, and the last such state before each sale.
SALES_AT_VALID_PRODUCT_SQL = f"""WITH {SALE_FACTS_SQL}, changes AS (
    SELECT DISTINCT change_id, committed_at, product_id, product_name, category, unit_price, is_update
    FROM product_changes WHERE action = 'INSERT' AND product_id IS NOT NULL
    UNION ALL
    SELECT -1, TIMESTAMP '0001-01-01', CAST(row_no AS VARCHAR), product_name, category,
           CAST(round(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)), false
    FROM catalog_rows),
numbered AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY committed_at, change_id) AS n FROM changes),
states AS (
    SELECT * FROM numbered WHERE is_update OR n = 1
    QUALIFY row_number() OVER (PARTITION BY product_id, committed_at ORDER BY change_id DESC) = 1)
SELECT f.file_name, f.file_pos, f.order_id, f.product_id, f.region, f.quantity, f.total_amount, f.order_timestamp,
       s.product_name, s.category, s.unit_price, s.product_id IS NOT NULL AS known
FROM sale_facts f ASOF LEFT JOIN states s ON s.product_id = f.product_id AND f.order_timestamp >= s.committed_at"""

BOUGHT_TOGETHER_SQL = f"""WITH {SALE_FACTS_SQL}, bought AS (
    SELECT DISTINCT struct_pack(o := order_id, r := lower(trim(region)), d := CAST(order_timestamp AS DATE)) AS basket, product_id
    FROM sale_facts WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM bought a JOIN bought b ON a.basket IS NOT DISTINCT FROM b.basket AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT basket) FROM bought) / (x.n * y.n) AS lift
FROM pairs JOIN alone x ON x.product_id = product_a JOIN alone y ON y.product_id = product_b"""


def sales_at_valid_product(feed: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Every sale with its product's name, category and price as they were when it was made."""
    days = feed.select("product_id", F.to_date("order_timestamp").alias("day")).dropna().distinct()
    sold = sales(feed, *SOLD_COLUMNS).select("file_name", "file_pos", *SOLD_COLUMNS)
    return versions.join_valid(sold, product_versions, days)


def sales_at_valid_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product versions with their periods of validity, and join the sales to them."""
    path = job_area(spark, "sales_at_valid_product") + "/product_versions"
    changes = read_table(spark, data_dir, "product_changes")
    versions.product_versions(read_table(spark, data_dir, "catalog_rows"), changes).write.parquet(path)
    return sales_at_valid_product(read_table(spark, data_dir, "sale_feed"), spark.read.parquet(path))


def bought_products(feed: DataFrame) -> DataFrame:
    """(basket, product_id): the distinct products of each order.

    Order ids are used again over time and across regions, so an order is what shares id, region and day.
    """
    basket = F.struct("order_id", F.lower(F.trim("region")).alias("region"), F.to_date("order_timestamp").alias("day"))
    sold = sales(feed, "order_id", "product_id", "region", "order_timestamp")
    return sold.where("order_id IS NOT NULL AND product_id IS NOT NULL").select(basket.alias("basket"), "product_id").distinct()


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in the same orders, and how much more often than by chance."""
    bought = bought_products(read_table(spark, data_dir, "sale_feed")).checkpoint()
    pairs = baskets.pair_lift(bought, "basket", "product_id")
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("both").alias("orders"),
                        F.col("with_a").alias("orders_a"), F.col("with_b").alias("orders_b"), "lift")


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units of every product in the week after the learned days."""
    sold = sales(read_table(spark, data_dir, "sale_feed"), "product_id", "quantity", "order_timestamp")
    return forecast_units(sold.withColumn("day", F.to_date("order_timestamp")), *LEARNED_DAYS)
