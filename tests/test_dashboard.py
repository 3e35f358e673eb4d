"""Dashboard views against their reference SQL, on a clean and an odd data set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from minutely.plans import dashboard as d
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (d.sales_per_minute_job, d.SALES_PER_MINUTE_SQL),
    (d.sales_by_region_job, d.SALES_BY_REGION_SQL),
    (d.top_products_job, d.TOP_PRODUCTS_SQL),
    (d.top_category_job, d.TOP_CATEGORY_SQL),
    (d.tot_orders_job, d.TOT_ORDERS_SQL),
    (d.average_order_value_job, d.AVERAGE_ORDER_VALUE_SQL),
    (d.top_products_per_region_job, d.TOP_PRODUCTS_PER_REGION_SQL),
    (d.product_revenue_job, d.PRODUCT_REVENUE_SQL),
    (d.category_revenue_job, d.CATEGORY_REVENUE_SQL),
    (d.daily_calendar_sales_job, d.DAILY_CALENDAR_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_sql(spark, duck, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck(scale, sql))


def test_sorted_views_are_descending(spark):
    rows = d.top_products_job(spark, data_dir("sf0.01")).collect()
    revenues = [r.revenue for r in rows if r.revenue is not None]
    assert revenues == sorted(revenues, reverse=True)
    assert all(r.revenue is None for r in rows[len(revenues):])


def test_calendar_has_every_day(spark):
    cal = d.calendar(spark)
    assert cal.count() == 1095
    assert cal.where("is_weekend").count() == 312
    row = cal.where(F.col("date_key") == "2025-09-08").first()
    assert (row.day_name, row.month_name, row.q, row.is_weekend) == ("Mon", "Sep", 3, False)


def test_sales_by_region_schema(spark):
    df = d.sales_by_region_job(spark, data_dir("sf0.001"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("region", "string"), ("revenue", "decimal(20,2)"), ("no_of_sales", "bigint"),
        ("tot_quantity", "bigint"), ("tot_orders", "bigint"), ("average_order_value", "decimal(38,2)")]
