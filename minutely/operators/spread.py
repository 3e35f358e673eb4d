"""Dealing rows out to enough tasks before they are sorted.

A task holds the rows that it sorts in memory.  The session's number of shuffle
partitions is fixed, and adaptive execution merges them by their compressed bytes,
so a task's share would grow with the tables; large inputs are dealt out to a
number of tasks that follows their rows instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

SORTED_ROWS = 500_000  # the rows that one task sorts, about 150 MB of sales
LARGEST_SHARE = 4  # times SORTED_ROWS, what a task sorts of the largest tables


def _usual_tasks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _shares(rows: DataFrame, count: int) -> int:
    """The number of tasks that sort `count` rows: one per SORTED_ROWS rows, fewer for the largest tables.

    Up to `spark.shuffle.sort.bypassMergeThreshold` shares, a task that deals rows out
    writes them straight to files.  For more shares it first holds every row of its
    split in memory, which takes more than a larger share does.
    """
    straight = int(rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return min(math.ceil(count / SORTED_ROWS), max(straight, math.ceil(count / SORTED_ROWS / LARGEST_SHARE)))


def sort_tasks(rows: DataFrame, count: int | None = None) -> int:
    """The session's number of shuffle partitions, or more if a task's share would get too large.

    Without `count` the rows are counted, for which a stored Parquet table is read no
    further than its footers.
    """
    count = rows.count() if count is None else count
    return max(_usual_tasks(rows), _shares(rows, count))


def deal(rows: DataFrame, *columns: str, count: int | None = None) -> DataFrame:
    """`rows` dealt out by `columns`, for a sort within tasks; `count` is their number, if known.

    Spark may merge the shares of rows that one task could sort alone.  More rows go
    to a fixed number of tasks, which it leaves as they are: as many as there are shares,
    and enough to keep the cores busy.
    """
    count = rows.count() if count is None else count
    if count <= SORTED_ROWS:
        return rows.repartition(*columns)
    busy = min(_usual_tasks(rows), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(max(busy, _shares(rows, count)), *columns)
