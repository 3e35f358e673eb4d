"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from minutely.session import build_session

TABLES = ("sale_feed", "sale_files", "catalog_rows", "product_changes", "query_log", "access_log",
          "task_runs", "pipe_usage", "warehouse_metering", "grants", "db_objects")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("minutely-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "shared"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    def run(scale: str, sql: str):
        con = duckdb.connect()
        for t in TABLES:
            path = os.path.join(data_dir(scale), f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchall()
    return run


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def canonical(rows) -> list:
    """Rows as sortable, type-normalised tuples (a multiset when sorted)."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows):
    a, b = canonical(spark_rows), canonical(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def writing_tasks(df) -> int:
    """How many tasks wrote the stored files that `df` reads."""
    return df.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct().count()


def store_made_up_sales(spark, folder: str, count: int) -> str:
    """Store a feed of `count` sales, made up for the tests, under `folder`; returns the folder."""
    spark.range(count).selectExpr(
        "concat('O', id) AS order_id", "string(id % 50) AS product_id", "concat('Item ', id % 50) AS product_name",
        "'Toys' AS category", "id % 3 + 1 AS quantity", "decimal(2.50) AS unit_price",
        "cast(2.50 * (id % 3 + 1) AS decimal(10,2)) AS total_amount", "'Europe' AS region",
        "timestamp_ntz'2025-09-01 10:00:00' AS order_timestamp", "concat('f', id div 10) AS file_name",
        "int(id % 10) AS file_pos",
        # The last sale is loaded two days after the others.
        f"timestamp_ntz'2025-09-01 11:00:00' + make_dt_interval(if(id = {count - 1}, 2, 0)) AS loaded_at",
        "bigint(1) AS batch_id").write.parquet(f"{folder}/sale_feed.parquet")
    return folder
