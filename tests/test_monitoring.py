"""Monitoring reports against their reference SQL."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from minutely.operators.statements import statement_pattern
from minutely.plans import monitoring as m
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (m.longest_queries_job, m.LONGEST_QUERIES_SQL),
    (m.recent_task_runs_job, m.RECENT_TASK_RUNS_SQL),
    (m.pipe_usage_report_job, m.PIPE_USAGE_REPORT_SQL),
    (m.pipe_usage_totals_job, m.PIPE_USAGE_TOTALS_SQL),
    (m.load_history_job, m.LOAD_HISTORY_SQL),
    (m.quota_thresholds_job, m.QUOTA_THRESHOLDS_SQL),
    (m.task_failure_summary_job, m.TASK_FAILURE_SUMMARY_SQL),
    (m.late_arrivals_job, m.LATE_ARRIVALS_SQL),
    (m.credit_chargeback_job, m.CREDIT_CHARGEBACK_SQL),
    (m.task_outages_job, m.TASK_OUTAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, duck, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck(scale, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_longest_queries_order(spark, duck, scale):
    got = [r.query_id for r in m.longest_queries_job(spark, data_dir(scale)).collect()]
    assert got == [r[0] for r in duck(scale, m.LONGEST_QUERIES_SQL)]


def test_recent_task_runs_newest_first(spark):
    times = [r.scheduled_time for r in m.recent_task_runs_job(spark, data_dir("sf0.01")).collect()]
    assert times == sorted(times, reverse=True)


def test_access_sample_rows_are_real(spark):
    sample = m.access_history_sample_job(spark, data_dir("odd"))
    log = spark.read.parquet(f"{data_dir('odd')}/access_log.parquet")
    rows = sample.collect()
    assert len(rows) == 10 and len({r.query_id for r in rows}) == 10
    assert sample.exceptAll(log.select(*sample.columns)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_charges_add_up_to_the_metered_credits(spark, duck, scale):
    charged = defaultdict(float)
    for r in m.credit_chargeback_job(spark, data_dir(scale)).collect():
        charged[r.warehouse_name] += r.credits
    metered = duck(scale, """SELECT warehouse_name, CAST(sum(credits_used_compute + coalesce(credits_used_cloud_services, 0)) AS DOUBLE)
                             FROM warehouse_metering GROUP BY 1""")
    assert charged == pytest.approx(dict(metered))


def _pattern(text: str) -> str:
    """The pattern of a statement, read sign by sign."""
    out, i = "", 0
    while i < len(text):
        if text[i] == "'":
            i += 1
            while i < len(text) and (text[i] != "'" or text[i:i + 2] == "''"):
                i += 1 if text[i] != "'" else 2
            out, i = out + "?", i + 1
        elif text[i:i + 2] == "/*":
            end = text.find("*/", i + 2)
            out, i = out + " ", len(text) if end < 0 else end + 2
        elif text[i:i + 2] == "--":
            end = text.find("\n", i)
            out, i = out + " ", len(text) if end < 0 else end
        else:
            out, i = out + text[i], i + 1
    out = re.sub(r"(?<![A-Za-z0-9_.])[0-9]+(\.[0-9]+)?(?![A-Za-z0-9_.])", "?", out)
    out = re.sub(r"\?([ \t\r\n]*,[ \t\r\n]*\?)+", "?", out)
    out = "".join(c.lower() if c.isascii() else c for c in out)
    return re.sub(r"[ \t\r\n]+", " ", out).strip(" ;")


def test_patterns_equal_reading_sign_by_sign(spark):
    logged = spark.read.parquet(f"{data_dir('odd')}/query_log.parquet").select("query_text").distinct()
    # Made up: quotes and comments inside each other, unclosed ones, numbers beside other signs.
    texts = ["select 'it''s -- no /* comment' , 5, 6.5 -- it's one", "a/* ' */'x'/* -- */b", "a 'x'/**/'y' --\n;; ", "'", "/*/ x",
             "v1 1a 1. .5 1.5.2 -7 (8)", "in ('a' ,\n'b',3 , x)", "ÄÖ 'Ü' É\t;", "", "''", "'''x", "/* a */ /* b", "x'y''", "1,'2',,3",
             "a--b\r\nc", "-- '"]
    found = logged.union(spark.createDataFrame([(t,) for t in texts], "query_text string"))
    for row in found.select("query_text", statement_pattern(F.col("query_text")).alias("pattern")).collect():
        assert row.pattern == _pattern(row.query_text), row.query_text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_statement_has_one_pattern(spark, duck, scale):
    found = m.statement_patterns_job(spark, data_dir(scale)).collect()
    assert len({r.pattern for r in found}) == len(found)
    sums = [sum(r[c] or 0 for r in found) for c in ("statements", "failed", "total_ms")]
    assert tuple(sums) == duck(scale, """SELECT count(*), count(*) FILTER (WHERE execution_status IN ('FAIL', 'INCIDENT')),
                                         sum(total_elapsed_time) FROM query_log""")[0]
