"""Plan shapes and dense ids: what the jobs ask Spark to do, not only what they return."""

from __future__ import annotations
from minutely.plans import dashboard as d
from minutely.plans import governance as g
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_per_region_uses_group_limit(spark):
    plan = _plan(d.top_products_per_region_job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_jobs_run_without_python_udfs(spark):
    for job in (d.sales_by_region_job, d.top_products_job, d.sales_per_minute_job, g.masked_kpis_for_role_job):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_copies_are_sorted_only_after_the_shuffle(spark):
    """A sort before it would hold a whole split of the stored table in one task."""
    plan = _plan(g.role_mask_job(spark, data_dir("sf0.001")))
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]


def test_scans_read_only_needed_columns(spark):
    plan = _plan(d.tot_orders_job(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("product_name" not in s and "total_amount" not in s for s in scans)


def test_sale_windows_are_partitioned(spark):
    plan = _plan(d.sales_by_region_job(spark, data_dir("sf0.001")))
    assert "hashpartitioning(file_name" in plan
    assert "SinglePartition" not in plan


def test_first_sales_of_products_are_sorted_only_after_the_shuffle(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/sale_feed.parquet")
    plan = _plan(d.product_dimension(feed))
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]
