"""Product analysis against reference SQL, and against plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from minutely.operators import baskets
from minutely.operators.forecast import forecast_units
from minutely.plans import products as p
from minutely.plans.dashboard import SALE_FACTS_SQL
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (p.sales_at_valid_product_job, p.SALES_AT_VALID_PRODUCT_SQL),
    (p.bought_together_job, p.BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck(scale, sql))


def test_versions_follow_the_changes_one_by_one(spark):
    """Changes in random order, several at one instant, against applying them in turn."""
    rng = random.Random(5)
    changes = [(k, rng.choice("abc"), rng.choice(["INSERT", "INSERT", "DELETE"]), rng.random() < 0.5, f"name {k}",
                rng.randrange(1, 12)) for k in range(60)]
    catalog = spark.createDataFrame([(7, "seed", None, 1.5)], "row_no long, product_name string, category string, price double")
    table = spark.createDataFrame([(k, "7" if i == "a" else i, a, u, n, m) for k, i, a, u, n, m in changes + changes[:5]],
                                  "change_id long, product_id string, action string, is_update boolean, product_name string, m int")
    table = table.selectExpr("*", "null AS category", "1.00BD AS unit_price", "make_timestamp_ntz(2025, 1, 1, 0, m, 0) AS committed_at")
    sold = [(product, minute) for product in ("7", "b", "c", "d") for minute in range(14)]
    feed = spark.createDataFrame([(f"f{k}", 0, *row) for k, row in enumerate(sold)],
                                 "file_name string, file_pos int, product_id string, m int").selectExpr(
        "*", "make_timestamp_ntz(2025, 1, 1, 0, m, 0) AS order_timestamp", "localtimestamp() AS loaded_at",
        "'o' AS order_id", "'r' AS region", "1L AS quantity", "null AS total_amount")
    found = p.sales_at_valid_product(feed, p.versions.product_versions(catalog, table)).collect()

    def name_at(product: str, minute: int) -> str | None:
        name = "seed" if product == "7" else None
        for k, i, action, update, new, m in sorted(changes, key=lambda c: (c[5], c[0])):
            if m <= minute and ("7" if i == "a" else i) == product and action == "INSERT" and (update or name is None):
                name = new
        return name
    assert {(r.product_id, r.order_timestamp.minute): (r.product_name, r.known) for r in found} == {
        (i, m): (name_at(i, m), name_at(i, m) is not None) for i, m in sold}


def test_pairs_of_large_groups_are_complete(spark):
    rng = random.Random(6)
    groups = {g: rng.sample(range(100, 200), n) for g, n in enumerate((0, 1, 2, 5, 60, 100))}
    rows = spark.createDataFrame([(g, str(i)) for g, items in groups.items() for i in items], "g int, item string")
    found = baskets.pairs_within(rows, "g", "item", together=7).collect()
    assert sorted(map(tuple, found)) == sorted(
        (str(a), str(b)) for items in groups.values() for a, b in combinations(sorted(items), 2))


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_forecast_errs_less_than_the_plain_mean(spark, duck, scale):
    found = {(r.product_id, r.day): r.units for r in p.demand_forecast_job(spark, data_dir(scale)).collect()}
    sold = duck(scale, f"""WITH {SALE_FACTS_SQL} SELECT product_id, CAST(order_timestamp AS DATE), CAST(sum(quantity) AS BIGINT)
        FROM sale_facts WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2""")
    learned, real = {}, {}
    for product, day, units in sold:
        if day is not None and p.LEARNED_DAYS[0] <= day <= p.LEARNED_DAYS[1]:
            learned[product] = learned.get(product, 0) + units
        real[product, day] = units
    week = [p.LEARNED_DAYS[1] + dt.timedelta(days=k) for k in range(1, 8)]
    assert set(found) == {(product, day) for product in learned for day in week}
    assert all(0 <= units < float("inf") for units in found.values())
    error = sum((units - real.get(key, 0)) ** 2 for key, units in found.items())
    plain = sum((learned[product] / 23 - real.get((product, day), 0)) ** 2 for product, day in found)
    assert error <= 1.01 * plain, error / plain


def test_forecast_follows_weekdays_and_recent_days(spark):
    """Made-up sales: ten on each Monday, and a product that sells only since last week."""
    first, last = dt.date(2025, 9, 1), dt.date(2025, 9, 28)
    days = [first + dt.timedelta(days=k) for k in range(28)]
    rows = [("monday", d, 10) for d in days if d.weekday() == 0] + [("monday", None, 5), (None, first, 5), ("none", first, None)]
    table = spark.createDataFrame(rows, "product_id string, day date, quantity long")
    found = {r.day.weekday(): r.units for r in forecast_units(table, first, last).collect()}
    assert found == pytest.approx({k: 10.0 * (k == 0) for k in range(7)})
    assert forecast_units(table.limit(0), first, last).count() == 0
