"""Dashboard views over the sales fact.

The fact is the staging feed reduced to one row per sale (file_name,
file_pos), first staged copy.  Product names and categories come from the
product dimension: the attributes of each product's first staged row.
Grouped views show regions by display name ('  NORTH america' ->
'North America'); a null region is a group of its own.

Every view pre-aggregates on the map side before shuffling.  Views that need
product attributes aggregate by (region, product_id) first, so the join with
the dimension sees one row per region and product instead of one per sale,
which also defuses a hot product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutely.functions.columns import average_half_up, minute_of, region_name
from minutely.operators.facts import first_staged, sales
from minutely.sources.tables import read_table

# --- reference SQL (DuckDB, over tables registered under their own names) ----------

# One row per sale: the first staged copy of each (file_name, file_pos).
SALE_FACTS_SQL = """sale_facts AS (
    SELECT * FROM sale_feed
    QUALIFY row_number() OVER (PARTITION BY file_name, file_pos ORDER BY loaded_at) = 1)"""

# Each product's attributes from its first staged row.
PRODUCT_DIMENSION_SQL = """dim_product AS (
    SELECT product_id, product_name, category, unit_price FROM sale_feed
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at, file_name, file_pos) = 1)"""

# Region display name: trimmed, each word capitalised, the rest lower case.
REGION_NAME_SQL = ("array_to_string(list_transform(string_split(lower(trim(region)), ' '), "
                   "lambda w: upper(w[1]) || w[2:]), ' ')")

# Summing sums would widen the type at each step.
REVENUE_TYPE = "decimal(20,2)"


def _half_up_average_sql(total: str, count: str) -> str:
    return (f"CASE WHEN {count} > 0 AND {total} IS NOT NULL THEN CAST("
            f"CAST((CASE WHEN {total} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs(CAST({total} * 100 AS HUGEINT)) + {count}) // (2 * {count})) AS DECIMAL(36,0)) * 0.01"
            f" AS DECIMAL(38,2)) END")


SALES_PER_MINUTE_SQL = f"""WITH {SALE_FACTS_SQL}
SELECT {REGION_NAME_SQL} AS region, date_trunc('minute', order_timestamp) AS mins,
       CAST(count(*) AS BIGINT) AS tot_sales
FROM sale_facts GROUP BY 1, 2"""

SALES_BY_REGION_SQL = f"""WITH {SALE_FACTS_SQL}, per_region AS (
    SELECT {REGION_NAME_SQL} AS region,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
           CAST(count(*) AS BIGINT) AS no_of_sales,
           CAST(sum(quantity) AS BIGINT) AS tot_quantity,
           CAST(count(DISTINCT order_id) AS BIGINT) AS tot_orders
    FROM sale_facts GROUP BY 1)
SELECT *, {_half_up_average_sql('revenue', 'tot_orders')} AS average_order_value FROM per_region"""

TOP_PRODUCTS_SQL = f"""WITH {SALE_FACTS_SQL}, {PRODUCT_DIMENSION_SQL}
SELECT p.product_name, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue,
       array_to_string(list_transform(string_split(lower(trim(f.region)), ' '),
           lambda w: upper(w[1]) || w[2:]), ' ') AS region
FROM sale_facts f JOIN dim_product p ON p.product_id = f.product_id
GROUP BY 3, 1 ORDER BY revenue DESC NULLS LAST"""

TOP_CATEGORY_SQL = f"""WITH {SALE_FACTS_SQL}, {PRODUCT_DIMENSION_SQL}
SELECT p.category, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue,
       array_to_string(list_transform(string_split(lower(trim(f.region)), ' '),
           lambda w: upper(w[1]) || w[2:]), ' ') AS region
FROM sale_facts f JOIN dim_product p ON p.product_id = f.product_id
GROUP BY 3, 1 ORDER BY revenue DESC NULLS LAST"""

TOT_REVENUE_SQL = f"""WITH {SALE_FACTS_SQL}
SELECT CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue, {REGION_NAME_SQL} AS region
FROM sale_facts GROUP BY 2"""

TOT_UNITS_SQL = f"""WITH {SALE_FACTS_SQL}
SELECT CAST(sum(quantity) AS BIGINT) AS total_units FROM sale_facts"""

TOT_ORDERS_SQL = f"""WITH {SALE_FACTS_SQL}
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM sale_facts"""

AVERAGE_ORDER_VALUE_SQL = f"""WITH {SALE_FACTS_SQL}, totals AS (
    SELECT sum(total_amount) AS revenue, count(DISTINCT order_id) AS n FROM sale_facts)
SELECT {_half_up_average_sql('revenue', 'n')} AS average_order_value FROM totals"""

TOP_PRODUCTS_PER_REGION_SQL = f"""WITH {SALE_FACTS_SQL}, {PRODUCT_DIMENSION_SQL}, per_product AS (
    SELECT array_to_string(list_transform(string_split(lower(trim(f.region)), ' '),
               lambda w: upper(w[1]) || w[2:]), ' ') AS region,
           p.product_name, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue_of_product
    FROM sale_facts f JOIN dim_product p ON p.product_id = f.product_id GROUP BY 1, 2),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY region ORDER BY revenue_of_product DESC NULLS LAST) AS rnk
    FROM per_product)
SELECT region, product_name, revenue_of_product FROM ranked WHERE rnk <= 3"""

PRODUCT_REVENUE_SQL = f"""WITH {SALE_FACTS_SQL}, {PRODUCT_DIMENSION_SQL}
SELECT p.product_name, p.category, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue
FROM sale_facts f JOIN dim_product p ON p.product_id = f.product_id GROUP BY 1, 2"""

CATEGORY_REVENUE_SQL = f"""WITH {SALE_FACTS_SQL}, {PRODUCT_DIMENSION_SQL}
SELECT p.category, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS tot_revenue_by_category
FROM sale_facts f JOIN dim_product p ON p.product_id = f.product_id GROUP BY 1"""

DAILY_CALENDAR_SALES_SQL = f"""WITH {SALE_FACTS_SQL}, daily AS (
    SELECT CAST(order_timestamp AS DATE) AS d, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
           CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units
    FROM sale_facts GROUP BY 1)
SELECT d AS date_key, strftime(d, '%a') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
       revenue, lines, units
FROM daily WHERE d BETWEEN DATE '2025-01-01' AND DATE '2027-12-31'"""

# --- DataFrame plans ---------------------------------------------------------------


def product_dimension(feed: DataFrame) -> DataFrame:
    """One row per non-null product_id with the attributes of its first staged row.

    Later rows never change a product: staged sales are inserts, not updates.
    """
    return first_staged(feed.where(F.col("product_id").isNotNull()),
                        "product_name", "category", "unit_price",
                        key=("product_id",), order=("loaded_at", "file_name", "file_pos")
                        ).select("product_id", "product_name", "category", "unit_price")


def _sales_with_region(feed: DataFrame, *columns: str) -> DataFrame:
    return sales(feed, "region", *columns).withColumn("region", region_name("region"))


def sales_per_minute(feed: DataFrame) -> DataFrame:
    """Sale lines per region and minute of sale time; empty minutes are absent."""
    s = _sales_with_region(feed, "order_timestamp")
    return (s.groupBy("region", minute_of("order_timestamp").alias("mins"))
            .agg(F.count(F.lit(1)).alias("tot_sales")))


def region_measures(facts: DataFrame) -> DataFrame:
    """revenue, no_of_sales, tot_quantity, tot_orders and average_order_value per region."""
    return (facts.groupBy("region")
            .agg(F.sum("total_amount").alias("revenue"),
                 F.count(F.lit(1)).alias("no_of_sales"),
                 F.sum("quantity").alias("tot_quantity"),
                 F.count_distinct("order_id").alias("tot_orders"))
            .withColumn("average_order_value", average_half_up("revenue", "tot_orders")))


def sales_by_region(feed: DataFrame) -> DataFrame:
    """Five measures per region; the average divides revenue by distinct orders, not lines."""
    return region_measures(_sales_with_region(feed, "total_amount", "quantity", "order_id"))


def revenue_by(facts: DataFrame, dim: DataFrame, attribute: str, by_region: bool = True) -> DataFrame:
    """Revenue per (region,) product attribute, summing products that share the attribute."""
    per_product = (facts.where(F.col("product_id").isNotNull())
                   .groupBy(*(["region"] if by_region else []), "product_id")
                   .agg(F.sum("total_amount").alias("revenue")))
    named = per_product.join(dim.select("product_id", attribute), "product_id")
    return named.groupBy(*(["region"] if by_region else []), attribute).agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def top_products(feed: DataFrame) -> DataFrame:
    """Revenue per region and product name, largest first, no limit."""
    facts = _sales_with_region(feed, "product_id", "total_amount")
    out = revenue_by(facts, product_dimension(feed), "product_name")
    return out.select("product_name", "revenue", "region").orderBy(F.desc_nulls_last("revenue"))


def top_category(feed: DataFrame) -> DataFrame:
    """Revenue per region and category, largest first, no limit."""
    facts = _sales_with_region(feed, "product_id", "total_amount")
    out = revenue_by(facts, product_dimension(feed), "category")
    return out.select("category", "revenue", "region").orderBy(F.desc_nulls_last("revenue"))


def tot_revenue(feed: DataFrame) -> DataFrame:
    """Total revenue per region."""
    s = _sales_with_region(feed, "total_amount")
    return s.groupBy("region").agg(F.sum("total_amount").alias("total_revenue")).select("total_revenue", "region")


def tot_units(feed: DataFrame) -> DataFrame:
    """Units sold over all sales; one row."""
    return sales(feed, "quantity").agg(F.sum("quantity").alias("total_units"))


def tot_orders(feed: DataFrame) -> DataFrame:
    """Exact number of distinct order ids over all sales; one row."""
    return sales(feed, "order_id").agg(F.count_distinct("order_id").alias("total_orders"))


def average_order_value(feed: DataFrame) -> DataFrame:
    """Revenue over distinct orders, half-up to cents; one row."""
    totals = sales(feed, "order_id", "total_amount").agg(
        F.sum("total_amount").alias("revenue"), F.count_distinct("order_id").alias("n"))
    return totals.select(average_half_up("revenue", "n").alias("average_order_value"))


def top_n_per_region(per_product: DataFrame, n: int = 3) -> DataFrame:
    """Rows whose revenue rank within their region is at most n (ties kept, nulls last)."""
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc_nulls_last("revenue_of_product")))
    return per_product.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def top_products_per_region(feed: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-revenue product names in each region, ties included."""
    facts = _sales_with_region(feed, "product_id", "total_amount")
    per_product = revenue_by(facts, product_dimension(feed), "product_name").withColumnRenamed(
        "revenue", "revenue_of_product")
    return top_n_per_region(per_product, n).select("region", "product_name", "revenue_of_product")


def product_revenue(feed: DataFrame) -> DataFrame:
    """Revenue per product name and category over all regions; one current result."""
    facts = sales(feed, "product_id", "total_amount").where(F.col("product_id").isNotNull())
    per_product = facts.groupBy("product_id").agg(F.sum("total_amount").alias("revenue"))
    named = per_product.join(product_dimension(feed), "product_id")
    return named.groupBy("product_name", "category").agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def category_revenue(product_rev: DataFrame) -> DataFrame:
    """Revenue per category, rolled up from product revenue."""
    return product_rev.groupBy("category").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("tot_revenue_by_category"))


def calendar(spark: SparkSession, start: str = "2025-01-01", end: str = "2027-12-31") -> DataFrame:
    """The calendar dimension: one row per date, both ends included."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date_key"))
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.quarter("date_key").alias("q"),
        F.dayofmonth("date_key").alias("day"),
        F.date_format("date_key", "EEE").alias("day_name"),
        F.month("date_key").alias("month"),
        F.date_format("date_key", "MMM").alias("month_name"),
        F.dayofweek("date_key").isin(1, 7).alias("is_weekend"))


def daily_calendar_sales(feed: DataFrame, cal: DataFrame) -> DataFrame:
    """Daily revenue, lines and units for calendar days with sales."""
    s = sales(feed, "order_timestamp", "total_amount", "quantity")
    daily = (s.groupBy(F.to_date("order_timestamp").alias("date_key"))
             .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                  F.sum("quantity").alias("units")))
    # The calendar has a fixed size (one row per day over three years): safe to broadcast.
    return (daily.join(F.broadcast(cal.select("date_key", "day_name", "is_weekend")), "date_key")
            .select("date_key", "day_name", "is_weekend", "revenue", "lines", "units"))


# Dashboard names of the nine KPIs.
KPI_VIEWS = ("spm", "spr", "top_products", "top_category", "tot_revenue", "tot_units", "tot_orders",
             "average_value", "top_products_per_region")


def kpi_views(facts: DataFrame, dim: DataFrame) -> dict[str, DataFrame]:
    """The nine KPIs over one fact DataFrame (region display names, one row per sale)."""
    names = {
        "top_products": revenue_by(facts, dim, "product_name"),
        "top_category": revenue_by(facts, dim, "category"),
    }
    totals = facts.agg(F.sum("total_amount").alias("revenue"), F.count_distinct("order_id").alias("n"),
                       F.sum("quantity").alias("total_units"))
    return {
        "spm": facts.groupBy("region", minute_of("order_timestamp").alias("mins"))
                    .agg(F.count(F.lit(1)).alias("tot_sales")),
        "spr": region_measures(facts),
        "top_products": names["top_products"].select("product_name", "revenue", "region")
                                             .orderBy(F.desc_nulls_last("revenue")),
        "top_category": names["top_category"].select("category", "revenue", "region")
                                             .orderBy(F.desc_nulls_last("revenue")),
        "tot_revenue": facts.groupBy("region").agg(F.sum("total_amount").alias("total_revenue"))
                            .select("total_revenue", "region"),
        "tot_units": totals.select("total_units"),
        "tot_orders": totals.select(F.col("n").alias("total_orders")),
        "average_value": totals.select(average_half_up("revenue", "n").alias("average_order_value")),
        "top_products_per_region": top_n_per_region(
            names["top_products"].withColumnRenamed("revenue", "revenue_of_product"))
            .select("region", "product_name", "revenue_of_product"),
    }


def register_kpi_views(feed: DataFrame) -> dict[str, DataFrame]:
    """Refresh the nine KPIs and register them as temporary views for SQL readers.

    The sales are de-duplicated once and checkpointed to the shared folder;
    all nine views read that one copy instead of re-shuffling the feed.
    """
    facts = sales(feed, "region", "product_id", "quantity", "total_amount", "order_id", "order_timestamp") \
        .withColumn("region", region_name("region")).checkpoint(eager=True)
    dim = product_dimension(feed).checkpoint(eager=True)
    views = kpi_views(facts, dim)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


# --- jobs of (spark, data_dir) -------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_feed")


def sales_per_minute_job(spark, data_dir):
    return sales_per_minute(_feed(spark, data_dir))


def sales_by_region_job(spark, data_dir):
    return sales_by_region(_feed(spark, data_dir))


def top_products_job(spark, data_dir):
    return top_products(_feed(spark, data_dir))


def top_category_job(spark, data_dir):
    return top_category(_feed(spark, data_dir))


def tot_orders_job(spark, data_dir):
    return tot_orders(_feed(spark, data_dir))


def average_order_value_job(spark, data_dir):
    return average_order_value(_feed(spark, data_dir))


def top_products_per_region_job(spark, data_dir):
    return top_products_per_region(_feed(spark, data_dir))


def product_revenue_job(spark, data_dir):
    return product_revenue(_feed(spark, data_dir))


def category_revenue_job(spark, data_dir):
    return category_revenue(product_revenue(_feed(spark, data_dir)))


def daily_calendar_sales_job(spark, data_dir):
    return daily_calendar_sales(_feed(spark, data_dir), calendar(spark))


def kpi_dashboard_snapshot_job(spark, data_dir):
    """Refresh all nine KPIs under their dashboard names; one row per KPI with its row count."""
    register_kpi_views(_feed(spark, data_dir))
    counts = [spark.sql(f"SELECT '{name}' AS kpi, count(*) AS row_count FROM {name}") for name in KPI_VIEWS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
