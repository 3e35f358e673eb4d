"""Warehouse usage reports over query, task, pipe, access and metering logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def instant(ts: str) -> Column:
    """A wall-clock instant ('yyyy-MM-dd HH:mm:ss') as timestamp_ntz."""
    return F.lit(ts).cast("timestamp_ntz")


def since(now: str | Column, hours: int) -> Column:
    start = instant(now) if isinstance(now, str) else now
    return start - F.make_dt_interval(hours=F.lit(hours))


def longest_queries(log: DataFrame, now: str, hours: int = 24, n: int = 5) -> DataFrame:
    """The n longest statements started in the last `hours`; elapsed time passes through unchanged."""
    return (log.where(F.col("start_time") >= since(now, hours))
            .orderBy(F.desc_nulls_last("total_elapsed_time"), F.asc("query_id"))
            .limit(n)
            .select("query_id", "user_name", "warehouse_name", "execution_status",
                    F.col("total_elapsed_time").alias("execution_time_sec"), "start_time"))


def recent_task_runs(runs: DataFrame, now: str, hours: int = 6) -> DataFrame:
    """Task runs scheduled in the last `hours`, newest first, as stored."""
    return (runs.where(F.col("scheduled_time") >= since(now, hours))
            .select("name", "state", "error_code", "error_message", "scheduled_time", "completed_time")
            .orderBy(F.desc("scheduled_time")))


def access_history_sample(log: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of the access history."""
    return log.select("query_id", "query_start_time", "user_name", "role_name",
                      "objects_accessed", "columns_accessed", "policies_applied").limit(n)


def pipe_usage_report(usage: DataFrame) -> DataFrame:
    """Credits and files of every pipe usage record, unaggregated."""
    return usage.select("pipe_name", "credits_used", "files_inserted")


def pipe_usage_totals(usage: DataFrame) -> DataFrame:
    """Credits, files, bytes and record count per pipe."""
    return usage.groupBy("pipe_name").agg(
        F.sum("credits_used").alias("credits"),
        F.sum("files_inserted").alias("files"),
        F.sum("bytes_inserted").alias("bytes"),
        F.count(F.lit(1)).alias("records"))


def load_history(feed: DataFrame, hours: int = 1) -> DataFrame:
    """Files loaded in the last `hours` before the latest load, with row counts and last load time."""
    latest = feed.select(F.max("loaded_at")).scalar()
    return (feed.where(F.col("loaded_at") >= since(latest, hours))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("row_count"), F.max("loaded_at").alias("last_load_time")))


# Resource-monitor thresholds: share of the quota, action taken.
QUOTA_TRIGGERS = ((90, "NOTIFY"), (100, "SUSPEND_IMMEDIATE"))


def quota_thresholds(metering: DataFrame, quota: int = 1000,
                     triggers: tuple[tuple[int, str], ...] = QUOTA_TRIGGERS) -> DataFrame:
    """When each warehouse's cumulative credits first reach each trigger share of the quota.

    Credits are first summed per (warehouse, end_time), so the running sum runs
    over distinct instants, not over every metering row of a busy warehouse.
    """
    credits = F.col("credits_used_compute") + F.coalesce(F.col("credits_used_cloud_services"), F.lit(0))
    per_instant = metering.groupBy("warehouse_name", "end_time").agg(F.sum(credits).alias("credits"))
    running = F.sum("credits").over(
        Window.partitionBy("warehouse_name").orderBy("end_time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = per_instant.withColumn("cumulative", running)
    firsts = cumulative.groupBy("warehouse_name").agg(*[
        F.min(F.when(F.col("cumulative") >= F.lit(quota * pct / 100), F.col("end_time"))).alias(f"at_{pct}")
        for pct, _ in triggers])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(pct).cast("int").alias("percent"), F.lit(action).alias("action"),
                 F.col(f"at_{pct}").alias("crossed_at")) for pct, action in triggers]))
    return (firsts.select("warehouse_name", stacked.alias("t"))
            .select("warehouse_name", "t.percent", "t.action", "t.crossed_at")
            .where(F.col("crossed_at").isNotNull()))


def task_failure_summary(runs: DataFrame) -> DataFrame:
    """Per task: runs, failed runs, and the latest failure with its message."""
    once = runs.dropDuplicates(["run_id"])
    failed = F.col("state") == "FAILED"
    return once.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(failed, F.lit(1))).alias("failed"),
        F.max(F.when(failed, F.col("scheduled_time"))).alias("last_failed_at"),
        F.max_by("error_message", F.when(failed, F.struct("scheduled_time", "run_id"))).alias("last_error"))


def task_outages(runs: DataFrame) -> DataFrame:
    """Each unbroken series of a task's runs without success, and the success that ended it.

    Runs in progress are left out, copies of a run count once.  A task runs about once a minute,
    so its runs in order are few, however many tasks there are.
    """
    done = runs.where("state <> 'EXECUTING'").dropDuplicates(["run_id"])
    at = F.struct("scheduled_time", "run_id")
    earlier = Window.partitionBy("name").orderBy("scheduled_time", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    succeeded, failed = F.col("state") == "SUCCEEDED", F.col("state") == "FAILED"
    # A success belongs to the series before it.
    series = done.withColumn("series", F.count_if(succeeded).over(earlier)).groupBy("name", "series").agg(
        F.min(F.when(~succeeded, at)).alias("first"), F.max(F.when(~succeeded, at)).alias("last"),
        F.count_if(~succeeded).alias("runs"), F.count_if(failed).alias("failed"),
        F.min_by("error_message", F.when(failed, at)).alias("first_error"),
        F.max(F.when(succeeded, F.col("scheduled_time"))).alias("recovered_at"))
    return series.where("runs > 0").select(
        "name", F.col("first.run_id").alias("first_run_id"), F.col("first.scheduled_time").alias("started_at"),
        F.col("last.scheduled_time").alias("last_run_at"), "runs", "failed", "first_error", "recovered_at")
