"""Masking, access reports and share export."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from minutely.operators import masking, spread
from minutely.plans import governance as g
from minutely.sources.workspace import job_area
from tests.conftest import assert_same_rows, data_dir, store_made_up_sales, writing_tasks

CASES = [
    (g.role_mask_job, g.ROLE_MASK_SQL),
    (g.masked_fact_read_job, g.MASKED_FACT_READ_SQL),
    (g.masked_kpis_for_role_job, g.MASKED_KPIS_FOR_ROLE_SQL),
    (g.masked_top_products_per_region_job, g.MASKED_TOP_PRODUCTS_PER_REGION_SQL),
    (g.effective_privileges_job, g.EFFECTIVE_PRIVILEGES_SQL),
    (g.privilege_gaps_job, g.PRIVILEGE_GAPS_SQL),
    (g.share_export_job, g.SHARE_EXPORT_SQL),
    (g.tagged_column_access_job, g.TAGGED_COLUMN_ACCESS_SQL),
    (g.role_access_review_job, g.ROLE_ACCESS_REVIEW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_governance_job_matches_sql(spark, duck, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck(scale, sql))


def test_other_roles_read_unmasked(spark):
    df = spark.createDataFrame([("f", 0, "o", "p", "r", 1, Decimal("2.50"), None)],
                               "file_name string, file_pos int, order_id string, product_id string, region string, "
                               "quantity bigint, total_amount decimal(10,2), sale_date date")
    assert g.role_mask(df, " Analyst ").first().total_amount == Decimal("2.50")
    assert g.role_mask(df, " Developer ").first().total_amount is None
    assert dict(g.role_mask(df, "developer").dtypes)["total_amount"] == "decimal(10,2)"


def test_tags_survive_storage_and_drive_masking(spark, tmp_path):
    df = spark.createDataFrame([(1, Decimal("3.00"))], "id int, total_amount decimal(10,2)")
    df = masking.tag_column(df, "total_amount", "revenue_tag", "confidential")
    df.write.parquet(str(tmp_path / "t"))
    back = spark.read.parquet(str(tmp_path / "t"))
    assert masking.column_tags(back) == {"total_amount": {"revenue_tag": "confidential"}}
    assert masking.apply_policies(back, "DEVELOPER").first().total_amount is None
    assert masking.apply_policies(back, "finance_team").first().total_amount == Decimal("3.00")


def test_masked_kpis_keep_counts(spark):
    from minutely.plans import dashboard
    plain = {r.region: r for r in dashboard.sales_by_region_job(spark, data_dir("odd")).collect()}
    for r in g.masked_kpis_for_role_job(spark, data_dir("odd")).collect():
        p = plain[r.region]
        assert (r.no_of_sales, r.tot_quantity, r.tot_orders) == (p.no_of_sales, p.tot_quantity, p.tot_orders)
        assert r.revenue is None and r.average_order_value is None


def test_every_share_gets_a_whole_independent_copy(spark, tmp_path):
    # Share and table names are made up for the test.
    table = spark.range(25).selectExpr("id", "CAST(id % 4 AS STRING) AS region")
    shared = spark.createDataFrame(
        [("SHARE_A", "FACT"), ("SHARE_B", "FACT")], "share_name string, object_name string")
    out = {(r.share_name, r.object_name): r.rows
           for r in g.publish_shares(spark, shared, {"FACT": table}, str(tmp_path)).collect()}
    assert out == {("SHARE_A", "FACT"): 25, ("SHARE_B", "FACT"): 25}
    for share in ("SHARE_A", "SHARE_B"):
        copy = spark.read.parquet(str(tmp_path / share / "FACT"))
        assert sorted(tuple(r) for r in copy.collect()) == sorted(tuple(r) for r in table.collect())
    missing = spark.createDataFrame([("SHARE_B", "MISSING")], shared.schema)
    with pytest.raises(ValueError, match="MISSING"):  # a granted table is never left out in silence
        g.publish_shares(spark, missing, {"FACT": table}, str(tmp_path))


def _largest_share(df) -> int:
    """The most rows in one partition."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_facts_are_dealt_to_more_tasks_than_the_session_sets(spark, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 100)
    read = g.role_mask_job(spark, data_dir("sf0.001"))
    assert _largest_share(read) < 200 < read.count() / 8


def test_large_tagged_facts_are_written_by_more_tasks_than_the_session_sets(spark, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 100)
    assert writing_tasks(g.masked_fact_read_job(spark, data_dir("sf0.001"))) > 8


def test_large_shared_copies_are_written_by_more_tasks_than_the_session_sets(spark, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 100)
    run_id = uuid.uuid4().hex
    copy = g.share_export_job(spark, data_dir("sf0.001"), run_id).first()
    path = f"{job_area(spark, 'share_export', run_id)}/{copy.share_name}/{copy.object_name}"
    assert writing_tasks(spark.read.parquet(path)) > 8


def _store_fact_object(spark, folder):
    (spark.createDataFrame([("sales_db", "analytics", "fact_sales", "TABLE", None, ["total_amount:revenue_tag=money"])],
                           "database_name string, schema_name string, object_name string, object_type string, "
                           "dropped_at timestamp_ntz, column_tags array<string>")
     .write.parquet(f"{folder}/db_objects.parquet"))


def test_tasks_that_store_tagged_facts_are_not_merged_above_their_share(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 1000)
    folder = store_made_up_sales(spark, str(tmp_path), 4000)
    _store_fact_object(spark, folder)
    read = g.masked_fact_read_job(spark, folder)
    assert writing_tasks(read) >= 4
    assert (read.count(), read.where("total_amount IS NOT NULL").count()) == (4000, 0)


def _export_made_up_sales(spark, folder, count):
    """Export `count` made-up sales to the one share that may read them; returns the result and the copy."""
    store_made_up_sales(spark, folder, count)
    _store_fact_object(spark, folder)
    (spark.createDataFrame([("SHARE", "partner", "USAGE", "OBJECT", "DATABASE", "sales_db", None),
                            ("SHARE", "partner", "USAGE", "OBJECT", "SCHEMA", "sales_db.analytics", None),
                            ("SHARE", "partner", "SELECT", "OBJECT", "TABLE", g.FACT_TABLE, None)],
                           "grantee_type string, grantee string, privilege string, scope string, "
                           "object_type string, target string, revoked_at timestamp_ntz")
     .write.parquet(f"{folder}/grants.parquet"))
    run_id = uuid.uuid4().hex
    result = [tuple(r) for r in g.share_export_job(spark, folder, run_id).collect()]
    return result, spark.read.parquet(f"{job_area(spark, 'share_export', run_id)}/partner/{g.FACT_TABLE}")


def test_tasks_that_write_shared_copies_are_not_merged_above_their_share(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 1000)
    result, copy = _export_made_up_sales(spark, str(tmp_path), 4000)
    assert result == [("partner", g.FACT_TABLE, 4000)]
    assert writing_tasks(copy) >= 4


def test_the_largest_shared_copies_are_dealt_out_without_holding_whole_splits_in_memory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "SORTED_ROWS", 10)
    result, copy = _export_made_up_sales(spark, str(tmp_path), 4000)
    assert result == [("partner", g.FACT_TABLE, 4000)]
    assert 100 < writing_tasks(copy) <= 200  # Spark writes up to 200 shares straight to files
