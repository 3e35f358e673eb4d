"""Star-schema jobs, audits and approximate KPIs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from minutely.plans import approximate as a
from minutely.plans import dashboard as d
from minutely.plans import star as s
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (s.dim_product_build_job, s.DIM_PRODUCT_BUILD_SQL),
    (s.sales_with_product_job, s.SALES_WITH_PRODUCT_SQL),
    (s.sale_pricing_job, s.SALE_PRICING_SQL),
    (s.order_lookup_job, s.ORDER_LOOKUP_SQL),
    (s.reload_audit_job, s.RELOAD_AUDIT_SQL),
    (s.fact_clustered_write_job, s.FACT_CLUSTERED_WRITE_SQL),
    (s.calendar_coverage_job, s.CALENDAR_COVERAGE_SQL),
    (s.product_price_drift_job, s.PRODUCT_PRICE_DRIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_job_matches_sql(spark, duck, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck(scale, sql))


def test_clustered_fact_prunes_dates(spark, tmp_path):
    from minutely.operators.facts import fact_sales
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/sale_feed.parquet")
    s.write_clustered(fact_sales(feed), str(tmp_path / "fact"))
    q = spark.read.parquet(str(tmp_path / "fact")).where(
        (F.col("sale_date") == F.lit("2025-09-08").cast("date")) & (F.col("region") == "Europe"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan and "PushedFilters: [IsNotNull(region), EqualTo(region,Europe)]" in plan
    q.collect()
    assert "2025-09-08" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_bound(spark, duck, scale):
    exact = duck(scale, "SELECT count(DISTINCT order_id) FROM sale_feed")[0][0]
    est = a.approx_tot_orders_job(spark, data_dir(scale)).first().est_orders
    assert abs(est - exact) <= 0.05 * exact
    exact_regions = {r.region: r for r in d.sales_by_region_job(spark, data_dir(scale)).collect()}
    for r in a.approx_orders_by_region_job(spark, data_dir(scale)).collect():
        e = exact_regions[r.region]
        assert r.revenue == e.revenue
        assert abs(r.est_orders - e.tot_orders) <= 0.05 * e.tot_orders


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_guarantees(spark, duck, scale):
    exact = dict(duck(scale, """WITH f AS (SELECT * FROM sale_feed QUALIFY row_number() OVER
        (PARTITION BY file_name, file_pos ORDER BY loaded_at) = 1)
        SELECT product_id, sum(total_amount) FROM f WHERE product_id IS NOT NULL AND total_amount IS NOT NULL
        GROUP BY 1"""))
    total = float(sum(exact.values()))
    got = {r.product_id: r.est_revenue for r in a.approx_top_products_job(spark, data_dir(scale)).collect()}
    assert {p for p, v in exact.items() if float(v) >= 0.01 * total} <= set(got)
    assert all(float(exact[p]) >= 0.005 * total for p in got)
    assert all(abs(v - float(exact[p])) <= 0.005 * total for p, v in got.items())


def test_heavy_hitters_among_many_more_keys_than_counters(spark):
    rows = spark.range(60_000).selectExpr("CASE WHEN id % 10 = 0 THEN 'hot' WHEN id % 25 = 1 THEN 'warm' ELSE string(id) END AS k", "id % 3 + 1 AS w")
    exact = {r.k: r.w for r in rows.groupBy("k").agg(F.sum("w").alias("w")).collect()}
    total = sum(exact.values())
    summary = a.sketches.weight_summary(rows.repartition(5), "k", "w", counters=50).where("key IS NOT NULL")
    assert summary.count() <= 5 * 50
    found = {r.k: r.est for r in a.sketches.heavy_hitters(rows.repartition(5), "k", "w", 0.035, counters=50).collect()}
    assert set(found) == {"hot", "warm"} and all(exact[k] - total / 50 <= est <= exact[k] for k, est in found.items())


def test_totals_and_prices_round_once(spark):
    from minutely.plans.star import price_sales
    catalog = spark.createDataFrame([(1, "a", "c", 0.0049999996), (2, "b", "c", 2.67499999999999), (3, "d", "c", 2.675)],
                                    "row_no bigint, product_name string, category string, price double")
    lines = spark.createDataFrame([("f", k, "o", str(k), 1, "r") for k in (1, 2, 3)],
                                  "file_name string, file_pos int, order_id string, product_id string, quantity bigint, region string")
    got = {r.product_id: (str(r.unit_price), str(r.total_amount)) for r in price_sales(lines, catalog).collect()}
    assert got == {"1": ("0.00", "0.00"), "2": ("2.67", "2.67"), "3": ("2.68", "2.68")}


def test_minutes_do_not_depend_on_the_session_time_zone(spark):
    from minutely.functions.columns import minute_of
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # this wall-clock time is skipped there when summer time begins
        row = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:59.5' AS t").select(minute_of("t").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2025-03-09 02:30:00"


def test_order_lookup_is_exact(spark):
    rows = s.order_lookup_job(spark, data_dir("odd")).collect()
    assert all(r.order_id == s.LOOKUP_ORDER_ID for r in rows)


def _feed(spark, rows):
    """Staging rows made up for the test: (file, pos, loaded minute, product, price, quantity, sale time)."""
    import datetime as dt
    import decimal

    from minutely.streaming.pipeline import FEED_DDL
    out = []
    for file, pos, minute, product, price, qty, ts in rows:
        price = None if price is None else decimal.Decimal(price)
        total = None if price is None else price * qty
        out.append((f"ORD-{pos}", product, f"name {product}", "cat", qty, price, total, "North", ts,
                    file, pos, dt.datetime(2025, 9, 1, 0, minute), 1))
    return spark.createDataFrame(out, FEED_DDL)


def test_price_drift_and_calendar_coverage_brute_force(spark):
    import datetime as dt
    in_range, early, late = dt.datetime(2025, 3, 1, 9), dt.datetime(2024, 12, 31, 23), dt.datetime(2028, 1, 1)
    rows = [
        ("f1", 0, 1, "p1", "2.50", 1, in_range),   # first copy fixes p1's dimension price
        ("f1", 1, 1, "p1", "2.75", 2, early),      # drift
        ("f1", 1, 1, "p1", "2.75", 2, early),      # exact repeat of a row: one sale
        ("f1", 1, 9, "p1", "9.99", 2, early),      # reload of the same sale, later: ignored
        ("f2", 0, 2, "p1", None, 1, None),         # null price differs from 2.50; null date
        ("f2", 1, 2, "p2", None, 3, late),         # p2's dimension price is null
        ("f2", 2, 3, "p2", None, 1, in_range),     # same (null) price: no drift
        ("f2", 3, 3, None, "1.00", 1, in_range),   # no product: in no product row
    ]
    feed = _feed(spark, rows)
    drift = {r.product_id: r for r in s.product_price_drift(feed).collect()}
    assert set(drift) == {"p1"}
    p1 = drift["p1"]
    assert (p1.sales, p1.drifted_sales, str(p1.dim_unit_price)) == (3, 2, "2.50")
    assert (str(p1.min_staged_price), str(p1.max_staged_price)) == ("2.50", "2.75")

    cov = {r.sale_date: (r.sales, None if r.revenue is None else str(r.revenue))
           for r in s.calendar_coverage(feed, d.calendar(spark)).collect()}
    assert cov == {dt.date(2024, 12, 31): (1, "5.50"), None: (1, None), dt.date(2028, 1, 1): (1, None)}
