"""Sales facts from the staging feed.

The staging feed holds one row per sale line as the loader appended it.  A sale
is identified by (file_name, file_pos); a file loaded twice, or a repeated row,
must count once.  The first staged copy (smallest loaded_at) is the sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutely.operators.spread import deal, sort_tasks

SALE_KEY = ("file_name", "file_pos")
STAGING_COLUMNS = ("order_id", "product_id", "product_name", "category", "quantity",
                   "unit_price", "total_amount", "region", "order_timestamp")
FACT_COLUMNS = ("order_id", "product_id", "region", "quantity", "total_amount",
                "sale_date", "sale_timestamp")


def first_staged(feed: DataFrame, *columns: str, key: tuple[str, ...] = SALE_KEY,
                 order: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """One row per `key`: the values of the copy that comes first by `order`.

    Only `columns` travel through the shuffles.  The rows of a key are first
    reduced in parts, so neither a much-used key nor a whole split of the stored
    table is sorted by one task.
    """
    carried = [c for c in (columns or feed.columns) if c not in key and c not in order]
    count = feed.count()
    rows = feed.select(*key, F.struct(*order, *carried).alias("_first"),
                       F.pmod(F.xxhash64(*order), F.lit(sort_tasks(feed, count))).alias("_part"))
    parts = deal(rows, *key, "_part", count=count).groupBy(*key, "_part").agg(F.min("_first").alias("_first"))
    return (deal(parts, *key, count=count).groupBy(*key).agg(F.min("_first").alias("_first"))
            .select(*key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *carried)]))


def first_copies(feed: DataFrame, *columns: str, key: tuple[str, ...] = SALE_KEY,
                 order: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """Like `first_staged`, for a nearly unique key: a row_number() = 1 filter.

    Rows are dealt by key before they are sorted, to more tasks the more rows
    there are, so a task never sorts a whole split of the stored table.
    """
    carried = [c for c in (columns or feed.columns) if c not in key and c not in order]
    first = Window.partitionBy(*key).orderBy(*order, *carried)
    return (deal(feed.select(*key, *order, *carried), *key)
            .withColumn("_copy", F.row_number().over(first))
            .where(F.col("_copy") == 1).drop("_copy"))


def sales(feed: DataFrame, *columns: str) -> DataFrame:
    """The sales of the feed, one per (file_name, file_pos), with the requested staging columns."""
    return first_copies(feed, *columns)


def to_fact(staged: DataFrame) -> DataFrame:
    """Project staged sale lines to the fact grain: product attributes out, sale_date in."""
    return staged.select(
        *[c for c in SALE_KEY if c in staged.columns],
        "order_id", "product_id", "region", "quantity", "total_amount",
        F.to_date("order_timestamp").alias("sale_date"),
        F.col("order_timestamp").alias("sale_timestamp"))


def fact_sales(feed: DataFrame) -> DataFrame:
    """The sales fact with lineage: file_name, file_pos, then the fact columns."""
    return to_fact(sales(feed, *STAGING_COLUMNS))
