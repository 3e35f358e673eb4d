"""Named dashboard tables against reference SQL, and read by plain SQL."""

from __future__ import annotations

import pytest

from minutely.plans import named as n
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (n.dashboard_values_job, n.DASHBOARD_VALUES_SQL),
    (n.sales_matrix_job, n.SALES_MATRIX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck(scale, sql))


def test_names_stand_for_the_latest_refresh(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/sale_feed.parquet")
    n.refresh_dashboard(spark, feed)
    before = spark.sql("SELECT * FROM dashboard.tot_units")
    units = before.first()[0]
    n.refresh_dashboard(spark, feed.limit(10))
    assert 0 < spark.sql("SELECT total_units FROM dashboard.tot_units").first()[0] < units
    assert before.first()[0] == units  # a reader of the earlier result is not disturbed
    by_day = spark.sql("""SELECT sum(quantity) FROM dashboard.fact_sales JOIN dashboard.dim_calendar ON date_key = sale_date
                          JOIN dashboard.dim_product USING (product_id)""")
    assert by_day.first()[0] is not None


def test_matrix_levels_add_up(spark):
    rows = n.sales_matrix_job(spark, data_dir("odd")).where("all_regions AND all_categories").collect()
    total = {p: sum(r.revenue for r in rows if r.period == p) for p in ("all", "year", "quarter", "month")}
    assert len(set(total.values())) == 1


def test_matrix_counts_an_order_once_in_every_group(spark):
    """Orders over several months, regions and categories, null ones included; their ids enter no grouping sets."""
    sales = [("a", "1", "Asia", "2025-01-05"), ("a", "2", "Asia", "2025-02-05"), ("a", "1", "Europe", "2025-04-05"),
             ("a", "1", None, "2026-01-05"), ("b", "2", None, "2025-01-05"), ("b", "3", None, "2025-01-05"), (None, "1", "Asia", "2025-01-05")]
    made_up = spark.createDataFrame([(*s, i) for i, s in enumerate(sales)], "order_id string, product_id string, region string, day string, i int").selectExpr(
        "order_id", "product_id", "'n' AS product_name", "if(product_id = '3', NULL, concat('c', product_id)) AS category", "1L AS quantity",
        "CAST(1 AS decimal(10,2)) AS unit_price", "CAST(1 AS decimal(10,2)) AS total_amount", "region", "CAST(day AS timestamp_ntz) AS order_timestamp",
        "'f' AS file_name", "i AS file_pos", "TIMESTAMP_NTZ '2026-02-01 00:00:00' AS loaded_at", "1L AS batch_id")
    n.store_star(spark, made_up)
    matrix = spark.sql(n.SALES_MATRIX)
    facts = [(o, r, None if p == "3" else f"c{p}", d[:4], (int(d[5:7]) + 2) // 3, d[5:7]) for o, p, r, d in sales]
    starts = {"all": lambda f: None, "year": lambda f: f"{f[3]}-01-01", "quarter": lambda f: f"{f[3]}-{3 * f[4] - 2:02}-01",
              "month": lambda f: f"{f[3]}-{f[5]}-01"}
    orders = {}
    for f in facts:
        for period, start in starts.items():
            for regions in (True, False):
                for categories in (True, False):
                    group = (period, start(f), regions, None if regions else f[1], categories, None if categories else f[2])
                    orders.setdefault(group, set()).update({f[0]} - {None})
    assert {(r.period, r.period_start and str(r.period_start), *r[2:6]): r.orders for r in matrix.collect()} == \
        {group: len(ids) for group, ids in orders.items()}
    expands = [line for line in matrix._jdf.queryExecution().executedPlan().toString().splitlines() if " Expand " in line]
    assert expands and not any("order_id" in line for line in expands)
