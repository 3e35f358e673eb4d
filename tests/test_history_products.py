"""Point-in-time copies, logged deletes and the product dimension merge."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from minutely.operators import products, spread
from minutely.plans import history as h
from tests.conftest import assert_same_rows, data_dir, store_made_up_sales, writing_tasks

CASES = [
    (h.table_snapshot_job, h.TABLE_SNAPSHOT_SQL),
    (h.restore_as_of_job, h.RESTORE_AS_OF_SQL),
    (h.snapshot_at_offset_job, h.SNAPSHOT_AT_OFFSET_SQL),
    (h.delete_sale_date_job, h.DELETE_SALE_DATE_SQL),
    (h.read_before_change_job, h.READ_BEFORE_CHANGE_SQL),
    (h.product_dimension_merge_job, h.PRODUCT_DIMENSION_MERGE_SQL),
    (h.product_as_of_job, h.PRODUCT_AS_OF_SQL),
    (h.product_snapshot_yesterday_job, h.PRODUCT_SNAPSHOT_YESTERDAY_SQL),
    (h.change_feed_job, h.CHANGE_FEED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_sql(spark, duck, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck(scale, sql))


def _simulate_merge(catalog_rows, change_rows, cut=None):
    """Brute force: apply each change batch in order, row by row, with the upsert rules."""
    def cents(price):
        if price is None:
            return None
        return Decimal(repr(price)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    dim = {str(r.row_no): (r.product_name, r.category, cents(r.price)) for r in catalog_rows}
    batches = defaultdict(dict)
    for r in change_rows:
        if r.product_id is None or (cut is not None and r.committed_at > cut):
            continue
        batches[r.batch_id][r.change_id] = r
    for b in sorted(batches):
        rows = [batches[b][c] for c in sorted(batches[b])]
        per_key = defaultdict(list)
        for r in rows:
            per_key[r.product_id].append(r)
        for key, rs in per_key.items():
            updates = [r for r in rs if r.action == "INSERT" and r.is_update]
            inserts = [r for r in rs if r.action == "INSERT"]
            if key in dim:
                if updates:
                    u = updates[-1]
                    dim[key] = (u.product_name, u.category, u.unit_price)
            elif inserts:
                u = updates[-1] if updates else inserts[0]
                dim[key] = (u.product_name, u.category, u.unit_price)
    return [(k, *v) for k, v in dim.items()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_equals_batch_by_batch_simulation(spark, scale):
    catalog = spark.read.parquet(f"{data_dir(scale)}/catalog_rows.parquet")
    changes = spark.read.parquet(f"{data_dir(scale)}/product_changes.parquet")
    got = products.dimension_as_of(catalog, changes).collect()
    assert_same_rows(got, _simulate_merge(catalog.collect(), changes.collect()))


def test_change_feed_applied_to_before_gives_after(spark):
    catalog = spark.read.parquet(f"{data_dir('odd')}/catalog_rows.parquet")
    changes = spark.read.parquet(f"{data_dir('odd')}/product_changes.parquet")
    before = products.dimension_as_of(catalog, changes, h.CHANGE_FEED_BEFORE, strictly_before=True)
    after = products.dimension_as_of(catalog, changes)
    feed = products.change_feed(before, after)
    assert_same_rows(products.apply_change_feed(before, feed).collect(), after.collect())
    pairs = feed.where("is_update").groupBy("product_id").count().where("count != 2").count()
    assert pairs == 0


def test_change_feed_cases(spark):
    schema = "product_id string, product_name string, category string, unit_price decimal(10,2)"
    before = spark.createDataFrame([("1", "a", "x", Decimal("1.00")), ("2", "b", None, None),
                                    ("3", "c", "z", Decimal("3.00"))], schema)
    after = spark.createDataFrame([("1", "a", "x", Decimal("1.00")), ("2", "b", None, Decimal("2.00")),
                                   ("4", "d", "w", None)], schema)
    got = {(r.product_id, r.action, r.is_update) for r in products.change_feed(before, after).collect()}
    assert got == {("2", "DELETE", True), ("2", "INSERT", True), ("3", "DELETE", False), ("4", "INSERT", False)}


def test_delete_keeps_null_dates_and_logs_removed_rows(spark):
    table, version = h._restored_then_deleted(spark, data_dir("odd"))
    before, after = table.read(version - 1), table.read()
    removed = before.join(after, ["file_name", "file_pos"], "left_anti")
    assert removed.where(F.col("sale_date") != F.lit("2025-09-08").cast("date")).count() == 0
    assert removed.count() == before.where(F.col("sale_date") == F.lit("2025-09-08").cast("date")).count()
    assert after.where(F.col("sale_date").isNull()).count() == before.where(F.col("sale_date").isNull()).count()


def test_catalog_price_taken_as_printed(spark):
    df = spark.createDataFrame([(1, "p", "c", 2.675), (2, "q", "c", None), (3, "r", "c", 1.005)],
                               "row_no bigint, product_name string, category string, price double")
    got = {r.product_id: r.unit_price for r in products.catalog_dimension(df).collect()}
    assert got == {"1": Decimal("2.68"), "2": None, "3": Decimal("1.01")}


def test_a_large_snapshot_is_written_by_more_tasks_than_the_session_sets(spark, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 100)
    assert writing_tasks(h.table_snapshot_job(spark, data_dir("sf0.001"))) > 8


def test_a_large_earlier_state_is_written_by_more_tasks_than_the_session_sets(spark, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 100)
    assert writing_tasks(h.snapshot_at_offset_job(spark, data_dir("sf0.001"))) > 8


def test_tasks_that_write_an_earlier_state_are_not_merged_above_their_share(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 1000)
    copy = h.snapshot_at_offset_job(spark, store_made_up_sales(spark, str(tmp_path), 4001))
    assert writing_tasks(copy) >= 4
    assert copy.count() == 4000


def test_the_largest_earlier_states_are_dealt_out_without_holding_whole_splits_in_memory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 10)
    copy = h.snapshot_at_offset_job(spark, store_made_up_sales(spark, str(tmp_path), 4001))
    assert 100 < writing_tasks(copy) <= 200  # Spark writes up to 200 shares straight to files
    assert copy.count() == 4000
