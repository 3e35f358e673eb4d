"""Star-schema jobs: product dimension, priced and joined sale lines, the clustered fact,
spot checks and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.functions.columns import as_printed, printed_price
from minutely.operators.facts import fact_sales, sales
from minutely.operators.spread import sort_tasks
from minutely.plans.dashboard import PRODUCT_DIMENSION_SQL, SALE_FACTS_SQL, calendar, product_dimension
from minutely.sources.tables import read_table, write_partitioned
from minutely.sources.workspace import job_area

LOOKUP_ORDER_ID = "ORD-100000"

# --- reference SQL -----------------------------------------------------------------

DIM_PRODUCT_BUILD_SQL = f"WITH {PRODUCT_DIMENSION_SQL} SELECT * FROM dim_product"

SALES_WITH_PRODUCT_SQL = f"""WITH {SALE_FACTS_SQL}, {PRODUCT_DIMENSION_SQL}
SELECT f.file_name, f.file_pos, f.order_id, f.product_id, f.region, f.quantity, f.total_amount,
       CAST(f.order_timestamp AS DATE) AS sale_date, p.product_name, p.category, p.unit_price
FROM sale_facts f JOIN dim_product p ON p.product_id = f.product_id"""

SALE_PRICING_SQL = f"""WITH {SALE_FACTS_SQL}, catalog AS (
    SELECT CAST(row_no AS VARCHAR) AS product_id, product_name, category,
           TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)) AS price FROM catalog_rows)
SELECT f.file_name, f.file_pos, f.order_id, f.product_id, c.product_name, c.category, f.quantity,
       CAST(round(c.price, 2) AS DECIMAL(10,2)) AS unit_price,
       TRY_CAST(round(c.price * f.quantity, 2) AS DECIMAL(10,2)) AS total_amount, f.region
FROM sale_facts f JOIN catalog c ON c.product_id = f.product_id"""

ORDER_LOOKUP_SQL = f"SELECT * FROM sale_feed WHERE order_id = '{LOOKUP_ORDER_ID}'"

RELOAD_AUDIT_SQL = """SELECT file_name, CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CAST(count(DISTINCT file_pos) AS BIGINT) AS positions, CAST(count(*) AS BIGINT) AS rows
FROM sale_feed GROUP BY file_name HAVING count(DISTINCT loaded_at) > 1"""

FACT_CLUSTERED_WRITE_SQL = f"""WITH {SALE_FACTS_SQL}
SELECT CAST(order_timestamp AS DATE) AS sale_date, region, CAST(count(*) AS BIGINT) AS rows
FROM sale_facts GROUP BY 1, 2"""

# Sale dates the calendar dimension (2025-01-01 .. 2027-12-31) does not hold, a null date included.
CALENDAR_COVERAGE_SQL = f"""WITH {SALE_FACTS_SQL}
SELECT CAST(order_timestamp AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM sale_facts
WHERE order_timestamp IS NULL
   OR CAST(order_timestamp AS DATE) NOT BETWEEN DATE '2025-01-01' AND DATE '2027-12-31'
GROUP BY 1"""

# Products whose sales carry a unit price other than the dimension's (null counts as a value).
PRODUCT_PRICE_DRIFT_SQL = f"""WITH {SALE_FACTS_SQL}, {PRODUCT_DIMENSION_SQL}
SELECT d.product_id, d.product_name, d.unit_price AS dim_unit_price, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE f.unit_price IS DISTINCT FROM d.unit_price) AS BIGINT) AS drifted_sales,
       min(f.unit_price) AS min_staged_price, max(f.unit_price) AS max_staged_price
FROM sale_facts f JOIN dim_product d ON d.product_id = f.product_id
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE f.unit_price IS DISTINCT FROM d.unit_price) > 0"""

# --- DataFrame plans -----------------------------------------------------------------


def catalog_prices(catalog: DataFrame) -> DataFrame:
    """Catalog rows keyed by product_id (row_no as text), price as printed."""
    return catalog.select(F.col("row_no").cast("string").alias("product_id"), "product_name", "category",
                          as_printed("price").alias("price"))


def price_sales(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sale lines with catalog name, category and price; total = price x quantity, half-up once."""
    priced = lines.join(catalog_prices(catalog), "product_id")
    return priced.select(
        "file_name", "file_pos", "order_id", "product_id", "product_name", "category", "quantity",
        F.round("price", 2).try_cast("decimal(10,2)").alias("unit_price"),
        F.round(F.col("price") * F.col("quantity").try_cast("decimal(10,0)"), 2).try_cast("decimal(10,2)").alias("total_amount"),
        "region")


def sales_with_product(feed: DataFrame) -> DataFrame:
    """Each sale with its dimension row; sales with a null or unknown product drop out.

    The dimension is one row per product.  Adaptive execution broadcasts it
    when its measured size is small and otherwise sort-merges, splitting a hot
    product's partition on the fact side.
    """
    facts = fact_sales(feed)
    return (facts.join(product_dimension(feed), "product_id")
            .select("file_name", "file_pos", "order_id", "product_id", "region", "quantity", "total_amount",
                    "sale_date", "product_name", "category", "unit_price"))


def lookup_order(feed: DataFrame, order_id: str) -> DataFrame:
    """Every staged line of one order id, exact match (a null never matches)."""
    return feed.where(F.col("order_id") == F.lit(order_id))


def reload_audit(feed: DataFrame) -> DataFrame:
    """Files the loader took more than once."""
    per_load = (feed.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("rows")))
    loads = per_load.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loads"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"), F.sum("rows").alias("rows")).where(F.col("loads") > 1)
    positions = (feed.join(loads.select("file_name"), "file_name", "left_semi")
                 .groupBy("file_name").agg(F.count_distinct("file_pos").alias("positions")))
    return loads.join(positions, "file_name").select(
        "file_name", "loads", "first_loaded_at", "last_loaded_at", "positions", "rows")


def write_clustered(facts: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Store facts laid out by sale_date (one folder per date), then region within each date.

    Range partitioning on (sale_date, region) plus the sale key keeps each task
    on a contiguous slice, so a hot date or region is split across tasks
    instead of landing in one.
    """
    write_partitioned(facts, path, ("sale_date",), sort_by=("region",), spread_by=("file_name", "file_pos"),
                      num_partitions=num_partitions)


def calendar_coverage(feed: DataFrame, cal: DataFrame) -> DataFrame:
    """Sales per sale date for dates the calendar lacks (a null date included).

    Daily views join the calendar and silently drop these sales; the report
    says which dates to add.  Sales are reduced to one row per date before
    the anti-join, and the calendar has a fixed size, so it is broadcast.
    """
    daily = (sales(feed, "order_timestamp", "total_amount")
             .groupBy(F.to_date("order_timestamp").alias("sale_date"))
             .agg(F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue")))
    known = F.broadcast(cal.select(F.col("date_key").alias("sale_date")))
    return daily.join(known, "sale_date", "left_anti")


def product_price_drift(feed: DataFrame) -> DataFrame:
    """Products whose staged sales carry a unit price other than the dimension's.

    The dimension keeps each product's first staged attributes and staged
    sales never update it, so a price change shows up only here.  Sales are
    counted per (product, price) before joining the one-row-per-product
    dimension: a product holding a large share of sales costs one partial
    aggregate, and the join sees one row per distinct price.
    """
    per_price = (sales(feed, "product_id", "unit_price").where(F.col("product_id").isNotNull())
                 .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n")))
    dim = product_dimension(feed).select("product_id", "product_name", F.col("unit_price").alias("dim_unit_price"))
    drifted = ~F.col("unit_price").eqNullSafe(F.col("dim_unit_price"))
    return (per_price.join(dim, "product_id")
            .groupBy("product_id", "product_name", "dim_unit_price")
            .agg(F.sum("n").alias("sales"),
                 F.sum(F.when(drifted, F.col("n")).otherwise(F.lit(0))).alias("drifted_sales"),
                 F.min("unit_price").alias("min_staged_price"), F.max("unit_price").alias("max_staged_price"))
            .where(F.col("drifted_sales") > 0))


# --- jobs of (spark, data_dir) -------------------------------------------------------

def _feed(spark, data_dir):
    return read_table(spark, data_dir, "sale_feed")


def dim_product_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_dimension(_feed(spark, data_dir))


def sales_with_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_with_product(_feed(spark, data_dir))


def sale_pricing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = sales(_feed(spark, data_dir), "order_id", "product_id", "quantity", "region")
    return price_sales(lines, read_table(spark, data_dir, "catalog_rows"))


def order_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_order(_feed(spark, data_dir), LOOKUP_ORDER_ID)


def reload_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reload_audit(_feed(spark, data_dir))


def fact_clustered_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact clustered by date and region; count what reads back per (date, region)."""
    path = job_area(spark, "fact_clustered_write") + "/fact_sales"
    feed = _feed(spark, data_dir)
    write_clustered(fact_sales(feed), path, sort_tasks(feed))
    return spark.read.parquet(path).groupBy("sale_date", "region").agg(F.count(F.lit(1)).alias("rows"))


def calendar_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_coverage(_feed(spark, data_dir), calendar(spark))


def product_price_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_price_drift(_feed(spark, data_dir))
