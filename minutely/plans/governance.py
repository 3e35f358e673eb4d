"""Governance jobs: masked reads and KPIs, access reports, share export, tagged-column audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.functions.columns import masked, region_name
from minutely.operators import access, masking
from minutely.operators.facts import fact_sales, sales
from minutely.plans import dashboard
from minutely.plans.dashboard import PRODUCT_DIMENSION_SQL, REGION_NAME_SQL, SALE_FACTS_SQL
from minutely.sources.tables import read_table
from minutely.sources.workspace import job_area

READER_ROLE = "developer"
FACT_TABLE = "sales_db.analytics.fact_sales"
REVENUE_TAG = "revenue_tag"
MASKED_FACT_COLUMNS = ("file_name", "file_pos", "order_id", "product_id", "region", "quantity",
                       "total_amount", "sale_date")

# --- reference SQL -----------------------------------------------------------------

_MASKED_FACTS_SQL = f"""WITH {SALE_FACTS_SQL}
SELECT file_name, file_pos, order_id, product_id, region, quantity,
       CAST(NULL AS DECIMAL(10,2)) AS total_amount, CAST(order_timestamp AS DATE) AS sale_date
FROM sale_facts"""
ROLE_MASK_SQL = _MASKED_FACTS_SQL
MASKED_FACT_READ_SQL = _MASKED_FACTS_SQL

MASKED_KPIS_FOR_ROLE_SQL = f"""WITH {SALE_FACTS_SQL}
SELECT {REGION_NAME_SQL} AS region, CAST(NULL AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS no_of_sales, CAST(sum(quantity) AS BIGINT) AS tot_quantity,
       CAST(count(DISTINCT order_id) AS BIGINT) AS tot_orders,
       CAST(NULL AS DECIMAL(38,2)) AS average_order_value
FROM sale_facts GROUP BY 1"""

MASKED_TOP_PRODUCTS_PER_REGION_SQL = f"""WITH {SALE_FACTS_SQL}, {PRODUCT_DIMENSION_SQL}
SELECT DISTINCT array_to_string(list_transform(string_split(lower(trim(f.region)), ' '),
           lambda w: upper(w[1]) || w[2:]), ' ') AS region,
       p.product_name, CAST(NULL AS DECIMAL(20,2)) AS revenue_of_product
FROM sale_facts f JOIN dim_product p ON p.product_id = f.product_id"""

_EXPANDED_GRANTS_SQL = """g AS (
    SELECT DISTINCT grantee_type, grantee, privilege, scope, object_type, target
    FROM grants WHERE revoked_at IS NULL),
live AS (
    SELECT object_type, database_name || '.' || schema_name || '.' || object_name AS object_name,
           database_name AS db, database_name || '.' || schema_name AS sch
    FROM db_objects WHERE dropped_at IS NULL),
ex AS (
    SELECT grantee_type, grantee, privilege, object_type, target AS object_name,
           split_part(target, '.', 1) AS db, split_part(target, '.', 1) || '.' || split_part(target, '.', 2) AS sch
    FROM g WHERE scope = 'OBJECT'
    UNION ALL
    SELECT g.grantee_type, g.grantee, g.privilege, g.object_type, l.object_name, l.db, l.sch
    FROM g JOIN live l ON g.scope = 'ALL_IN_SCHEMA' AND g.target = l.sch AND g.object_type = l.object_type
    UNION ALL
    SELECT g.grantee_type, g.grantee, g.privilege, g.object_type, l.object_name, l.db, l.sch
    FROM g JOIN live l ON g.scope = 'ALL_IN_DATABASE' AND g.target = l.db AND g.object_type = l.object_type),
flagged AS (
    SELECT e.*,
      EXISTS (SELECT 1 FROM ex u WHERE u.grantee_type = e.grantee_type AND u.grantee = e.grantee
              AND u.privilege = 'USAGE' AND u.object_type = 'DATABASE' AND u.object_name = e.db)
      AND EXISTS (SELECT 1 FROM ex u WHERE u.grantee_type = e.grantee_type AND u.grantee = e.grantee
              AND u.privilege = 'USAGE' AND u.object_type = 'SCHEMA' AND u.object_name = e.sch) AS has_usage
    FROM ex e)"""

EFFECTIVE_PRIVILEGES_SQL = f"""WITH {_EXPANDED_GRANTS_SQL},
members AS (SELECT DISTINCT grantee AS user_name, target AS role FROM g
            WHERE grantee_type = 'USER' AND object_type = 'ROLE')
SELECT DISTINCT m.user_name, m.role, f.object_name, f.privilege
FROM members m JOIN flagged f ON f.grantee_type = 'ROLE' AND f.grantee = m.role
WHERE f.object_type NOT IN ('TABLE', 'VIEW', 'MATERIALIZED VIEW') OR f.has_usage"""

PRIVILEGE_GAPS_SQL = f"""WITH {_EXPANDED_GRANTS_SQL}
SELECT DISTINCT grantee AS role, 'no_usage' AS gap, object_name FROM flagged
WHERE grantee_type = 'ROLE' AND object_type IN ('TABLE', 'VIEW', 'MATERIALIZED VIEW') AND NOT has_usage
UNION
SELECT DISTINCT grantee AS role, 'no_members' AS gap, CAST(NULL AS VARCHAR) AS object_name FROM g
WHERE grantee_type = 'ROLE'
  AND grantee NOT IN (SELECT target FROM g WHERE grantee_type = 'USER' AND object_type = 'ROLE')"""

SHARE_EXPORT_SQL = f"""WITH {_EXPANDED_GRANTS_SQL}, {SALE_FACTS_SQL}
SELECT DISTINCT grantee AS share_name, object_name, (SELECT CAST(count(*) AS BIGINT) FROM sale_facts) AS rows
FROM flagged WHERE grantee_type = 'SHARE' AND privilege = 'SELECT' AND object_type = 'TABLE' AND has_usage
  AND object_name = '{FACT_TABLE}'"""

TAGGED_COLUMN_ACCESS_SQL = """WITH entries AS (
    SELECT database_name || '.' || schema_name || '.' || object_name AS obj, e
    FROM db_objects, unnest(column_tags) AS t(e) WHERE dropped_at IS NULL),
tagged AS (
    SELECT DISTINCT obj || '.' || regexp_extract(e, '^([^:]*):([^=]*)=(.*)$', 1) AS column_name FROM entries
    WHERE regexp_extract(e, '^([^:]*):([^=]*)=(.*)$', 2) = 'revenue_tag'
      AND regexp_extract(e, '^([^:]*):([^=]*)=(.*)$', 1) <> ''),
reads AS (
    SELECT * FROM access_log
    WHERE list_has_any(columns_accessed, (SELECT list(column_name) FROM tagged)))
SELECT user_name, role_name, CAST(count(DISTINCT query_id) AS BIGINT) AS queries,
       min(query_start_time) AS first_access, max(query_start_time) AS last_access,
       CAST(count(DISTINCT query_id) FILTER (WHERE len(policies_applied) > 0) AS BIGINT) AS masked_queries
FROM reads GROUP BY 1, 2"""

# --- DataFrame plans -----------------------------------------------------------------

ROLE_ACCESS_REVIEW_SQL = """WITH live AS (SELECT * FROM grants WHERE grantee_type = 'ROLE' AND revoked_at IS NULL),
existing AS (
    SELECT object_type, database_name AS db, database_name || '.' || schema_name AS sch,
           database_name || '.' || schema_name || '.' || object_name AS name
    FROM db_objects WHERE dropped_at IS NULL AND object_type IN ('TABLE', 'VIEW', 'MATERIALIZED VIEW')),
may AS (
    SELECT DISTINCT g.grantee AS role, e.name
    FROM live g JOIN existing e ON (g.scope = 'OBJECT' AND g.target = e.name)
         OR (g.object_type = e.object_type AND ((g.scope = 'ALL_IN_SCHEMA' AND g.target = e.sch)
                                                OR (g.scope = 'ALL_IN_DATABASE' AND g.target = e.db)))
    WHERE g.privilege IN ('SELECT', 'OWNERSHIP', 'ALL PRIVILEGES')
      AND (g.grantee, e.db) IN (SELECT (grantee, target) FROM live WHERE privilege = 'USAGE')
      AND (g.grantee, e.sch) IN (SELECT (grantee, target) FROM live WHERE privilege = 'USAGE')),
entries AS (
    SELECT query_id, role_name AS role, user_name, query_start_time, unnest(list_distinct(objects_accessed)) AS name FROM access_log),
been AS (
    SELECT role, name, count(*) AS reads, count(DISTINCT user_name) AS users, max(query_start_time) AS last_read
    FROM entries WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(m.role, b.role) AS role, coalesce(m.name, b.name) AS object_name, m.name IS NOT NULL AS may_read,
       coalesce(reads, 0) AS reads, coalesce(users, 0) AS users, last_read
FROM may m FULL JOIN been b ON m.role = b.role AND m.name = b.name"""

def role_mask(facts: DataFrame, role: str) -> DataFrame:
    """The fact as `role` reads it: revenue hidden from the developer role, rows unchanged."""
    return facts.select(*[masked(c, role).alias(c) if c == "total_amount" else F.col(c)
                          for c in MASKED_FACT_COLUMNS])


def masked_region_kpis(feed: DataFrame, role: str) -> DataFrame:
    """The per-region KPI view as `role` sees it; amounts are masked before aggregation."""
    s = sales(feed, "region", "total_amount", "quantity", "order_id")
    s = s.select(region_name("region").alias("region"), masked("total_amount", role).alias("total_amount"),
                 "quantity", "order_id")
    return dashboard.region_measures(s)


def masked_top_products_per_region(feed: DataFrame, role: str, n: int = 3) -> DataFrame:
    """The top-n-products view as `role` sees it."""
    s = sales(feed, "region", "product_id", "total_amount")
    s = s.select(region_name("region").alias("region"), "product_id",
                 masked("total_amount", role).alias("total_amount"))
    per_product = dashboard.revenue_by(s, dashboard.product_dimension(feed), "product_name") \
        .withColumnRenamed("revenue", "revenue_of_product")
    return dashboard.top_n_per_region(per_product, n).select("region", "product_name", "revenue_of_product")


def tagged_column_access(log: DataFrame, objects: DataFrame, tag: str = REVENUE_TAG) -> DataFrame:
    """Per user and role: reads of tagged columns, first and last read, and how many were masked."""
    tagged = masking.tagged_columns(objects, tag).select("column_name")
    touched = (log.select("query_id", F.explode("columns_accessed").alias("column_name"))
               .join(tagged, "column_name").select("query_id").distinct())
    reads = log.join(touched, "query_id", "left_semi")
    return reads.groupBy("user_name", "role_name").agg(
        F.count_distinct("query_id").alias("queries"),
        F.min("query_start_time").alias("first_access"),
        F.max("query_start_time").alias("last_access"),
        F.count_distinct(F.when(F.size("policies_applied") > 0, F.col("query_id"))).alias("masked_queries"))


# --- jobs of (spark, data_dir) -------------------------------------------------------

def role_mask_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return role_mask(fact_sales(read_table(spark, data_dir, "sale_feed")), READER_ROLE)


def masked_fact_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact with its columns tagged as the catalog says, then read it as the developer role."""
    objects = read_table(spark, data_dir, "db_objects")
    tags = (masking.tagged_columns(objects, REVENUE_TAG)
            .where(F.col("object_name") == FACT_TABLE).select("column", "value"))
    facts = fact_sales(read_table(spark, data_dir, "sale_feed")).select(*MASKED_FACT_COLUMNS)
    # The tag list names columns of one table: a handful of rows of catalog metadata.
    for column, value in tags.collect():
        if column in facts.columns:
            facts = masking.tag_column(facts, column, REVENUE_TAG, value)
    path = job_area(spark, "masked_fact_read") + "/fact_sales"
    facts.write.mode("overwrite").parquet(path)
    return masking.apply_policies(spark.read.parquet(path), READER_ROLE).select(*MASKED_FACT_COLUMNS)


def masked_kpis_for_role_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_region_kpis(read_table(spark, data_dir, "sale_feed"), READER_ROLE)


def masked_top_products_per_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_top_products_per_region(read_table(spark, data_dir, "sale_feed"), READER_ROLE)


def effective_privileges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.effective_privileges(read_table(spark, data_dir, "grants"),
                                       read_table(spark, data_dir, "db_objects"))


def privilege_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.privilege_gaps(read_table(spark, data_dir, "grants"),
                                 read_table(spark, data_dir, "db_objects"))


def tagged_column_access_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_column_access(read_table(spark, data_dir, "access_log"),
                                read_table(spark, data_dir, "db_objects"))


def publish_shares(spark: SparkSession, shared: DataFrame, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write one refreshed copy of each shared table per share; returns rows exported per copy.

    Only (share, object) pairs granted to a share are written; the list of
    pairs is grant metadata, a few rows per share.  Each table is computed
    once: the first share's copy is written from the table's plan, every
    further share copies that stored copy (a scan and a write, no shuffle).
    """
    counts, written = [], {}
    for share_name, object_name in shared.select("share_name", "object_name").collect():
        if object_name not in tables:
            raise ValueError(f"{share_name} is granted {object_name}, which is not among the tables to share")
        target = f"{root}/{share_name}/{object_name}"
        source = tables[object_name] if object_name not in written else spark.read.parquet(written[object_name])
        source.write.mode("overwrite").parquet(target)
        written.setdefault(object_name, target)
        counts.append(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(share_name).alias("share_name"), F.lit(object_name).alias("object_name"),
                              "rows"))
    if not counts:
        return spark.createDataFrame([], "share_name string, object_name string, rows bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def share_export_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Copies of the shared tables, one per share; a call with an earlier `run_id` replaces that run's copies."""
    shared = access.shared_objects(read_table(spark, data_dir, "grants"), read_table(spark, data_dir, "db_objects"))
    tables = {FACT_TABLE: fact_sales(read_table(spark, data_dir, "sale_feed"))}
    return publish_shares(spark, shared, tables, job_area(spark, "share_export", run_id))


def role_access_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every role, the tables and views it may read or has read."""
    return access.role_access(*[read_table(spark, data_dir, t) for t in ("grants", "db_objects", "access_log")])
