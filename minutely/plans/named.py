"""The star schema and the nine dashboard results as named tables that plain SQL reads.

After `refresh_dashboard`, `SELECT * FROM dashboard.spr` or any join of
`dashboard.fact_sales`, `dashboard.dim_product` and `dashboard.dim_calendar` works in
every session that shares the catalog.  Each refresh replaces what the names stand for.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.functions.columns import region_name
from minutely.operators.facts import fact_sales
from minutely.plans import dashboard as d
from minutely.sources.named import store_named
from minutely.sources.tables import read_table
from minutely.sources.workspace import job_area

DATABASE = "dashboard"
ITEMS = ("product_name", "category")

# One result after the other, with its measure and its key columns.
DASHBOARD_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{kpi}' AS kpi, '{measure}' AS measure, {region} AS region, {item} AS item, {mins} AS mins, "
    f"CAST({measure} AS DECIMAL(38,2)) AS value FROM ({sql}) r"
    for kpi, sql, region, item, mins, measures in (
        ("spm", d.SALES_PER_MINUTE_SQL, "region", "NULL", "mins", ("tot_sales",)),
        ("spr", d.SALES_BY_REGION_SQL, "region", "NULL", "NULL",
         ("revenue", "no_of_sales", "tot_quantity", "tot_orders", "average_order_value")),
        ("top_products", d.TOP_PRODUCTS_SQL, "region", "product_name", "NULL", ("revenue",)),
        ("top_category", d.TOP_CATEGORY_SQL, "region", "category", "NULL", ("revenue",)),
        ("tot_revenue", d.TOT_REVENUE_SQL, "region", "NULL", "NULL", ("total_revenue",)),
        ("tot_units", d.TOT_UNITS_SQL, "NULL", "NULL", "NULL", ("total_units",)),
        ("tot_orders", d.TOT_ORDERS_SQL, "NULL", "NULL", "NULL", ("total_orders",)),
        ("average_value", d.AVERAGE_ORDER_VALUE_SQL, "NULL", "NULL", "NULL", ("average_order_value",)),
        ("top_products_per_region", d.TOP_PRODUCTS_PER_REGION_SQL, "region", "product_name", "NULL", ("revenue_of_product",)))
    for measure in measures)

# The columns and groups that both engines write alike: months roll up to quarters, years and all time.
_MATRIX_COLUMNS = """CASE WHEN grouping(year_start) = 1 THEN 'all' WHEN grouping(quarter_start) = 1 THEN 'year'
            WHEN grouping(month_start) = 1 THEN 'quarter' ELSE 'month' END AS period,
       CASE WHEN grouping(month_start) = 0 THEN month_start WHEN grouping(quarter_start) = 0 THEN quarter_start
            WHEN grouping(year_start) = 0 THEN year_start END AS period_start,
       grouping(region) = 1 AS all_regions, region, grouping(category) = 1 AS all_categories, category,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(units) AS BIGINT) AS units"""
_MATRIX_GROUPS = "GROUP BY ROLLUP (year_start, quarter_start, month_start), CUBE (region, category)"

# An order counts once in every group that it has lines in.  With its lines sorted by some columns, a line enters a new
# group of the first n columns if it shares fewer than n with the line before.  These sort orders begin with the columns
# of every group.
_DIMENSIONS = ("year_start", "quarter_start", "month_start", "region", "category")
_SORT_ORDERS = (("region", "category", "year_start", "quarter_start", "month_start"),
                ("category", "year_start", "quarter_start", "month_start"),
                ("year_start", "region", "quarter_start", "month_start"),
                ("year_start", "quarter_start", "month_start"))


def _shared_columns(lines: str) -> str:
    """`lines` with shared_<k>: how many leading columns of sort order k a line shares with the one before (first: -1)."""
    for k, columns in enumerate(_SORT_ORDERS):
        differs = " ".join(f"WHEN NOT last.{c} <=> {c} THEN {n}" for n, c in enumerate(columns))
        lines = (f"SELECT * EXCEPT (last), CASE WHEN last IS NULL THEN -1 {differs} ELSE {len(columns)} END AS shared_{k} "
                 f"FROM (SELECT *, lag(struct({', '.join(columns)})) OVER (PARTITION BY order_id ORDER BY {', '.join(columns)}) "
                 f"AS last FROM ({lines}))")
    return lines


# By grouping_id() of the matrix: whether a line is the first of its order in the group.
_ENTERS = {sum(1 << i for i, c in enumerate(reversed(_DIMENSIONS)) if c not in columns[:n]): f"shared_{k} < {n}"
           for k, columns in enumerate(_SORT_ORDERS) for n in range(len(columns) + 1)}

# Lines of one order in one month, region and category are added up, then all orders of a month, region and category;
# only those sums go into all their groups.
SALES_MATRIX = f"""WITH lines AS (
    SELECT make_date(c.year, 1, 1) AS year_start, make_date(c.year, 3 * c.q - 2, 1) AS quarter_start,
           make_date(c.year, c.month, 1) AS month_start, f.region, p.category, f.order_id,
           sum(f.total_amount) AS revenue, sum(f.quantity) AS units
    FROM {DATABASE}.fact_sales f JOIN {DATABASE}.dim_calendar c ON c.date_key = f.sale_date
         JOIN {DATABASE}.dim_product p ON p.product_id = f.product_id
    GROUP BY ALL),
cells AS (
    SELECT {", ".join(_DIMENSIONS)}, sum(revenue) AS revenue, sum(units) AS units,
           {", ".join(f"count_if(order_id IS NOT NULL AND {enters}) AS orders_{group}" for group, enters in _ENTERS.items())}
    FROM ({_shared_columns("SELECT * FROM lines")}) GROUP BY {", ".join(_DIMENSIONS)})
SELECT {_MATRIX_COLUMNS},
       CASE grouping_id() {" ".join(f"WHEN {group} THEN sum(orders_{group})" for group in _ENTERS)} END AS orders
FROM cells {_MATRIX_GROUPS}"""

SALES_MATRIX_SQL = f"""WITH {d.SALE_FACTS_SQL}, {d.PRODUCT_DIMENSION_SQL}, lines AS (
    SELECT CAST(date_trunc('year', order_timestamp) AS DATE) AS year_start,
           CAST(date_trunc('quarter', order_timestamp) AS DATE) AS quarter_start,
           CAST(date_trunc('month', order_timestamp) AS DATE) AS month_start,
           {d.REGION_NAME_SQL} AS region, p.category, order_id, total_amount AS revenue, quantity AS units
    FROM sale_facts f JOIN dim_product p USING (product_id) WHERE year(order_timestamp) BETWEEN 2025 AND 2027)
SELECT {_MATRIX_COLUMNS}, count(DISTINCT order_id) AS orders FROM lines {_MATRIX_GROUPS}"""


def store_star(spark: SparkSession, feed: DataFrame) -> None:
    """Store the sales fact, with display names for regions, the products and the calendar under their names."""
    facts = fact_sales(feed).withColumn("region", region_name("region"))
    store_named(spark, DATABASE, job_area(spark, "named_star"),
                {"fact_sales": facts, "dim_product": d.product_dimension(feed), "dim_calendar": d.calendar(spark)})


def refresh_dashboard(spark: SparkSession, feed: DataFrame) -> None:
    """Store the star schema and, computed from it, the nine dashboard results."""
    store_star(spark, feed)
    facts = spark.table(f"{DATABASE}.fact_sales").withColumnRenamed("sale_timestamp", "order_timestamp")
    store_named(spark, DATABASE, job_area(spark, "named_results"),
                d.kpi_views(facts, spark.table(f"{DATABASE}.dim_product")))


def shown_values(spark: SparkSession) -> DataFrame:
    """(kpi, measure, region, item, mins, value): every value of the stored dashboard results."""
    def of(kpi: str) -> DataFrame:
        result = spark.table(f"{DATABASE}.{kpi}")
        item = next((c for c in ITEMS if c in result.columns), None)
        measures = [c for c in result.columns if c not in ("region", "mins", *ITEMS)]

        def key(column: str | None, kind: str) -> Column:
            return F.col(column) if column in result.columns else F.lit(None).cast(kind)
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,2)").alias("value")) for m in measures])
        return result.select(F.lit(kpi).alias("kpi"), key("region", "string").alias("region"), key(item, "string").alias("item"),
                             key("mins", "timestamp_ntz").alias("mins"), F.explode(values).alias("v")).select(
            "kpi", "v.measure", "region", "item", "mins", "v.value")
    return functools.reduce(DataFrame.union, map(of, d.KPI_VIEWS))


def dashboard_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored dashboard results and read every value back by name."""
    refresh_dashboard(spark, read_table(spark, data_dir, "sale_feed"))
    return shown_values(spark)


def sales_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders for every calendar period, region and category, with all subtotals."""
    store_star(spark, read_table(spark, data_dir, "sale_feed"))
    return spark.sql(SALES_MATRIX)
