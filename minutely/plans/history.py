"""History jobs: copies, point-in-time restores and a logged delete of the sales fact,
and point-in-time copies of the product dimension.

Each job writes its result as a new table under the shared job folder and
returns that table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.operators import history, products
from minutely.operators.facts import fact_sales
from minutely.operators.spread import sort_tasks
from minutely.sources.tables import read_table
from minutely.sources.workspace import job_area

RESTORE_CUT = "2025-09-08 12:00:00"
DELETED_SALE_DATE = "2025-09-08"
DAY_SECONDS = 86_400
FACT_OUTPUT = ("file_name", "file_pos", "order_id", "product_id", "region", "quantity",
               "total_amount", "sale_date", "sale_timestamp")

# Facts as of a commit time: one row per (file_name, file_pos) with a copy loaded by then.
_FACTS_AS_OF_SQL = """SELECT file_name, file_pos, order_id, product_id, region, quantity, total_amount,
       CAST(order_timestamp AS DATE) AS sale_date, order_timestamp AS sale_timestamp
FROM sale_feed WHERE loaded_at <= {cut}
QUALIFY row_number() OVER (PARTITION BY file_name, file_pos ORDER BY loaded_at) = 1"""

TABLE_SNAPSHOT_SQL = _FACTS_AS_OF_SQL.format(cut="(SELECT max(loaded_at) FROM sale_feed)")
RESTORE_AS_OF_SQL = _FACTS_AS_OF_SQL.format(cut=f"TIMESTAMP '{RESTORE_CUT}'")
SNAPSHOT_AT_OFFSET_SQL = _FACTS_AS_OF_SQL.format(
    cut="(SELECT max(loaded_at) FROM sale_feed) - INTERVAL 86400 SECOND")
DELETE_SALE_DATE_SQL = f"""SELECT * FROM ({RESTORE_AS_OF_SQL}) restored
WHERE sale_date IS DISTINCT FROM DATE '{DELETED_SALE_DATE}'"""
READ_BEFORE_CHANGE_SQL = RESTORE_AS_OF_SQL

# The catalog-seeded product dimension after the change batches committed by {cut}.
_PRODUCT_DIMENSION_AS_OF_SQL = """WITH catalog AS (
    SELECT CAST(row_no AS VARCHAR) AS product_id, product_name, category,
           CAST(round(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS unit_price
    FROM catalog_rows),
ins AS (SELECT * FROM product_changes
        WHERE action = 'INSERT' AND product_id IS NOT NULL AND committed_at {op} {cut}),
upd AS (SELECT product_id, arg_max_null(struct_pack(product_name, category, unit_price), (batch_id, change_id)) AS r
        FROM ins WHERE is_update GROUP BY 1),
first_ins AS (SELECT product_id, arg_min_null(struct_pack(product_name, category, unit_price), (batch_id, change_id)) AS r
        FROM ins GROUP BY 1),
keys AS (SELECT product_id FROM catalog UNION SELECT product_id FROM first_ins)
SELECT k.product_id,
       CASE WHEN u.product_id IS NOT NULL THEN u.r.product_name WHEN c.product_id IS NOT NULL THEN c.product_name
            ELSE i.r.product_name END AS product_name,
       CASE WHEN u.product_id IS NOT NULL THEN u.r.category WHEN c.product_id IS NOT NULL THEN c.category
            ELSE i.r.category END AS category,
       CASE WHEN u.product_id IS NOT NULL THEN u.r.unit_price WHEN c.product_id IS NOT NULL THEN c.unit_price
            ELSE i.r.unit_price END AS unit_price
FROM keys k LEFT JOIN catalog c USING (product_id) LEFT JOIN upd u USING (product_id)
     LEFT JOIN first_ins i USING (product_id)"""

PRODUCT_DIMENSION_MERGE_SQL = _PRODUCT_DIMENSION_AS_OF_SQL.format(op="<=", cut="TIMESTAMP '9999-12-31 00:00:00'")
PRODUCT_AS_OF_SQL = _PRODUCT_DIMENSION_AS_OF_SQL.format(op="<=", cut=f"TIMESTAMP '{RESTORE_CUT}'")
PRODUCT_SNAPSHOT_YESTERDAY_SQL = _PRODUCT_DIMENSION_AS_OF_SQL.format(
    op="<=", cut="(SELECT max(committed_at) FROM product_changes) - INTERVAL 86400 SECOND")
CHANGE_FEED_BEFORE = "2025-09-15 00:00:00"

# Net changes between the dimension before CHANGE_FEED_BEFORE and after all batches.
CHANGE_FEED_SQL = f"""WITH before AS ({_PRODUCT_DIMENSION_AS_OF_SQL.format(op="<", cut=f"TIMESTAMP '{CHANGE_FEED_BEFORE}'")}),
after AS ({PRODUCT_DIMENSION_MERGE_SQL}),
j AS (
    SELECT coalesce(b.product_id, a.product_id) AS product_id,
           b.product_id IS NOT NULL AS in_before, a.product_id IS NOT NULL AS in_after,
           b.product_name AS b_name, b.category AS b_category, b.unit_price AS b_price,
           a.product_name AS a_name, a.category AS a_category, a.unit_price AS a_price
    FROM before b FULL OUTER JOIN after a ON b.product_id = a.product_id),
c AS (
    SELECT *, in_before AND in_after AND (b_name IS DISTINCT FROM a_name OR b_category IS DISTINCT FROM a_category
              OR b_price IS DISTINCT FROM a_price) AS changed
    FROM j)
SELECT product_id, 'DELETE' AS action, changed AS is_update, b_name AS product_name, b_category AS category,
       b_price AS unit_price
FROM c WHERE in_before AND (changed OR NOT in_after)
UNION ALL
SELECT product_id, 'INSERT' AS action, changed AS is_update, a_name, a_category, a_price
FROM c WHERE in_after AND (changed OR NOT in_before)"""


def _facts_table(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = job_area(spark, job) + "/table"
    history.write_copy(df.select(*FACT_OUTPUT), path)
    return spark.read.parquet(path).select(*FACT_OUTPUT)


def table_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent, writable copy of the sales fact, granted to the receiving team's role."""
    area = job_area(spark, "table_snapshot")
    feed = read_table(spark, data_dir, "sale_feed")
    history.write_copy(fact_sales(feed).select(*FACT_OUTPUT), f"{area}/fact_sales_clone",
                       partition_by=("sale_date",), sort_by=("region",), num_partitions=sort_tasks(feed))
    (spark.createDataFrame([("ROLE", "marketing_team", "ALL PRIVILEGES", "OBJECT", "TABLE",
                             "fact_sales_clone")],
                           "grantee_type string, grantee string, privilege string, scope string, "
                           "object_type string, target string")
     .withColumn("granted_at", F.localtimestamp())
     .write.mode("append").parquet(f"{area}/grants"))
    return spark.read.parquet(f"{area}/fact_sales_clone").select(*FACT_OUTPUT)


def restore_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact as it stood at the restore cut (commit time), written as a new table."""
    feed = read_table(spark, data_dir, "sale_feed")
    return _facts_table(spark, history.sales_as_of(feed, RESTORE_CUT), "restore_as_of")


def snapshot_at_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact one day before the latest load, written as a new table."""
    feed = read_table(spark, data_dir, "sale_feed")
    cut = history.latest_minus(feed, "loaded_at", DAY_SECONDS)
    return _facts_table(spark, history.sales_as_of(feed, cut), "snapshot_at_offset")


def _restored_then_deleted(spark: SparkSession, data_dir: str) -> tuple[history.LoggedTable, int]:
    feed = read_table(spark, data_dir, "sale_feed")
    table = history.LoggedTable(spark, job_area(spark, "sales_fact_restore"), folder_by="sale_date")
    table.create(history.sales_as_of(feed, RESTORE_CUT).select(*FACT_OUTPUT), sort_tasks(feed))
    version = table.delete_where(F.col("sale_date") == F.lit(DELETED_SALE_DATE).cast("date"))
    return table, version


def delete_sale_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the fact, then delete one sale date with the removed rows logged."""
    table, _ = _restored_then_deleted(spark, data_dir)
    return table.read().select(*FACT_OUTPUT)


def read_before_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restored fact as it stood just before the sale-date delete."""
    table, version = _restored_then_deleted(spark, data_dir)
    return table.read(version - 1).select(*FACT_OUTPUT)


def _changes(spark, data_dir):
    return read_table(spark, data_dir, "product_changes")


def _dimension_table(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = job_area(spark, job) + "/dim_product"
    history.write_copy(df, path)
    return spark.read.parquet(path).select(*products.DIM_COLUMNS)


def product_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension's change history: catalog seed rows (no commit time) and every change row."""
    seed = products.catalog_dimension(catalog).select(
        F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("timestamp_ntz").alias("committed_at"), *products.DIM_COLUMNS,
        F.lit("SEED").alias("action"), F.lit(False).alias("is_update"))
    return seed.unionByName(changes.select(*seed.columns))


def dimension_from_history(hist: DataFrame, cut=None) -> DataFrame:
    """The dimension as of `cut` (commit time; all changes when None), read from its history."""
    seed = hist.where(F.col("action") == "SEED").select(*products.DIM_COLUMNS)
    changes = hist.where(F.col("action") != "SEED")
    if cut is not None:
        changes = changes.where(F.col("committed_at") <= history.commit_cut(cut))
    return products.apply_changes(seed, changes)


def product_dimension_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all product change batches to the catalog-seeded dimension; keep the history."""
    area = job_area(spark, "product_dimension")
    hist = product_history(read_table(spark, data_dir, "catalog_rows"), _changes(spark, data_dir))
    hist.write.mode("overwrite").parquet(f"{area}/history")
    final = dimension_from_history(spark.read.parquet(f"{area}/history"))
    history.write_copy(final, f"{area}/dim_product")
    return spark.read.parquet(f"{area}/dim_product").select(*products.DIM_COLUMNS)


def product_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension as of the restore cut, written as a new table."""
    dim = products.dimension_as_of(read_table(spark, data_dir, "catalog_rows"), _changes(spark, data_dir),
                                   RESTORE_CUT)
    return _dimension_table(spark, dim, "product_as_of")


def product_snapshot_yesterday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension one day before the latest change commit, written as a new table."""
    changes = _changes(spark, data_dir)
    cut = history.latest_minus(changes, "committed_at", DAY_SECONDS)
    dim = products.apply_changes(products.catalog_dimension(read_table(spark, data_dir, "catalog_rows")),
                                 changes.where(F.col("committed_at") <= cut))
    return _dimension_table(spark, dim, "product_snapshot_yesterday")


def change_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net dimension changes between the state before CHANGE_FEED_BEFORE and the latest state."""
    catalog, changes = read_table(spark, data_dir, "catalog_rows"), _changes(spark, data_dir)
    before = products.dimension_as_of(catalog, changes, CHANGE_FEED_BEFORE, strictly_before=True)
    after = products.dimension_as_of(catalog, changes)
    return products.change_feed(before, after)
