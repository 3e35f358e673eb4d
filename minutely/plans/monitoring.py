"""Monitoring jobs: slow queries, task runs, access history, ingest usage, quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.functions.columns import region_name
from minutely.operators import usage
from minutely.operators.chargeback import charge_credits
from minutely.operators.facts import sales
from minutely.operators.statements import statement_patterns
from minutely.plans.dashboard import REGION_NAME_SQL, SALE_FACTS_SQL
from minutely.sources.tables import read_table

# The reports are read as of this instant, so their results are repeatable.
REPORT_NOW = "2025-10-01 00:00:00"

LONGEST_QUERIES_SQL = """SELECT query_id, user_name, warehouse_name, execution_status,
       total_elapsed_time AS execution_time_sec, start_time
FROM query_log WHERE start_time >= TIMESTAMP '2025-10-01 00:00:00' - INTERVAL 24 HOUR
ORDER BY total_elapsed_time DESC NULLS LAST, query_id LIMIT 5"""

RECENT_TASK_RUNS_SQL = """SELECT name, state, error_code, error_message, scheduled_time, completed_time
FROM task_runs WHERE scheduled_time >= TIMESTAMP '2025-10-01 00:00:00' - INTERVAL 6 HOUR
ORDER BY scheduled_time DESC"""

PIPE_USAGE_REPORT_SQL = "SELECT pipe_name, credits_used, files_inserted FROM pipe_usage"

PIPE_USAGE_TOTALS_SQL = """SELECT pipe_name, CAST(sum(credits_used) AS DECIMAL(30,9)) AS credits,
       CAST(sum(files_inserted) AS BIGINT) AS files, CAST(sum(bytes_inserted) AS BIGINT) AS bytes,
       CAST(count(*) AS BIGINT) AS records
FROM pipe_usage GROUP BY pipe_name"""

LOAD_HISTORY_SQL = """SELECT file_name, CAST(count(*) AS BIGINT) AS row_count, max(loaded_at) AS last_load_time
FROM sale_feed WHERE loaded_at >= (SELECT max(loaded_at) FROM sale_feed) - INTERVAL 1 HOUR
GROUP BY file_name"""

QUOTA_THRESHOLDS_SQL = """WITH per_instant AS (
    SELECT warehouse_name, end_time,
           sum(credits_used_compute + coalesce(credits_used_cloud_services, 0)) AS credits
    FROM warehouse_metering GROUP BY 1, 2),
cumulative AS (
    SELECT *, sum(credits) OVER (PARTITION BY warehouse_name ORDER BY end_time) AS total FROM per_instant),
triggers AS (SELECT * FROM (VALUES (90, 'NOTIFY', 900), (100, 'SUSPEND_IMMEDIATE', 1000)) t(percent, action, credits))
SELECT c.warehouse_name, CAST(t.percent AS INTEGER) AS percent, t.action, min(c.end_time) AS crossed_at
FROM cumulative c JOIN triggers t ON c.total >= t.credits GROUP BY 1, 2, 3"""

TASK_FAILURE_SUMMARY_SQL = """WITH runs AS (SELECT DISTINCT * FROM task_runs)
SELECT name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE state = 'FAILED') AS BIGINT) AS failed,
       max(scheduled_time) FILTER (WHERE state = 'FAILED') AS last_failed_at,
       arg_max_null(error_message, (scheduled_time, run_id)) FILTER (WHERE state = 'FAILED') AS last_error
FROM runs GROUP BY name"""

# Each pair of a metered interval and an overlapping statement, then the intervals without any.
CREDIT_CHARGEBACK_SQL = """WITH metered AS (
    SELECT row_number() OVER () AS id, warehouse_name, start_time, end_time,
           CAST(credits_used_compute + coalesce(credits_used_cloud_services, 0) AS DOUBLE) AS credits
    FROM warehouse_metering),
shared AS (
    SELECT m.*, q.user_name, q.query_id,
           epoch_us(least(m.end_time, q.end_time)) - epoch_us(greatest(m.start_time, q.start_time)) AS busy
    FROM metered m JOIN query_log q ON q.warehouse_name = m.warehouse_name AND q.end_time > q.start_time
         AND q.start_time < m.end_time AND q.end_time > m.start_time AND m.end_time > m.start_time),
shares AS (SELECT *, credits * busy / sum(busy) OVER (PARTITION BY id) AS share FROM shared)
SELECT warehouse_name, user_name, sum(share) AS credits, CAST(count(DISTINCT query_id) AS BIGINT) AS statements
FROM shares GROUP BY 1, 2
UNION ALL
SELECT warehouse_name, NULL, sum(credits), 0 FROM metered WHERE id NOT IN (SELECT id FROM shared) GROUP BY 1"""

TASK_OUTAGES_SQL = """WITH done AS (SELECT DISTINCT * FROM task_runs WHERE state <> 'EXECUTING'),
numbered AS (
    SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY name, state = 'SUCCEEDED' ORDER BY scheduled_time, run_id) AS island,
           min(CASE WHEN state = 'SUCCEEDED' THEN scheduled_time END) OVER (PARTITION BY name ORDER BY scheduled_time, run_id
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_success
    FROM done WINDOW w AS (PARTITION BY name ORDER BY scheduled_time, run_id))
SELECT name, arg_min(run_id, (scheduled_time, run_id)) AS first_run_id, min(scheduled_time) AS started_at,
       max(scheduled_time) AS last_run_at, count(*) AS runs, count(*) FILTER (WHERE state = 'FAILED') AS failed,
       arg_min_null(error_message, (scheduled_time, run_id)) FILTER (WHERE state = 'FAILED') AS first_error,
       min(next_success) AS recovered_at
FROM numbered WHERE state <> 'SUCCEEDED' GROUP BY name, island"""


# A sale is late when it was loaded more than this many seconds after it was made.
LATE_AFTER_SECONDS = 3600

LATE_ARRIVALS_SQL = f"""WITH {SALE_FACTS_SQL}, lags AS (
    SELECT {REGION_NAME_SQL} AS region, (epoch_us(loaded_at) - epoch_us(order_timestamp)) // 1000000 AS lag FROM sale_facts)
SELECT region, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE lag > {LATE_AFTER_SECONDS}) AS BIGINT) AS late_sales,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY region"""


def late_arrivals(feed: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per region: sales, sales loaded more than `late_after` seconds after they were made, largest lag.

    The lag is whole elapsed seconds from sale time to load time.
    """
    s = sales(feed, "region", "order_timestamp")
    lag = F.timestamp_diff("SECOND", F.col("order_timestamp"), F.col("loaded_at"))
    return (s.select(region_name("region").alias("region"), lag.alias("lag"))
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count(F.when(F.col("lag") > late_after, F.lit(1))).alias("late_sales"),
                 F.max("lag").alias("max_lag_seconds")))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, data_dir, "sale_feed"))


def longest_queries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.longest_queries(read_table(spark, data_dir, "query_log"), REPORT_NOW)


def recent_task_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.recent_task_runs(read_table(spark, data_dir, "task_runs"), REPORT_NOW)


def access_history_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.access_history_sample(read_table(spark, data_dir, "access_log"))


def pipe_usage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.pipe_usage_report(read_table(spark, data_dir, "pipe_usage"))


def pipe_usage_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.pipe_usage_totals(read_table(spark, data_dir, "pipe_usage"))


def load_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.load_history(read_table(spark, data_dir, "sale_feed"))


def quota_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.quota_thresholds(read_table(spark, data_dir, "warehouse_metering"))


def task_failure_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.task_failure_summary(read_table(spark, data_dir, "task_runs"))


def credit_chargeback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered credits per warehouse and user, idle time apart."""
    return charge_credits(read_table(spark, data_dir, "warehouse_metering"), read_table(spark, data_dir, "query_log"))


def statement_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring statements with their users, failures and running times."""
    return statement_patterns(read_table(spark, data_dir, "query_log"))


def task_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a load task didn't succeed."""
    return usage.task_outages(read_table(spark, data_dir, "task_runs"))
