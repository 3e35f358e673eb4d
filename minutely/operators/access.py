"""Grants expanded into effective privileges, gaps and share contents.

Grants are data here: rows of (grantee_type, grantee, privilege, scope,
object_type, target).  Schema- and database-wide grants are expanded against
the object catalog with equi-joins; a data privilege (table, view,
materialized view) counts only when the role also has USAGE on the object's
database and schema.  Nothing is enforced; the reports say who could do what.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATA_TYPES = ("TABLE", "VIEW", "MATERIALIZED VIEW")


def in_force(grants: DataFrame) -> DataFrame:
    """Grants not revoked; a grant made twice counts once."""
    return (grants.where(F.col("revoked_at").isNull())
            .select("grantee_type", "grantee", "privilege", "scope", "object_type", "target")
            .dropDuplicates())


def _parts(name) -> tuple:
    parts = F.split(name, r"\.")
    return F.get(parts, 0), F.concat_ws(".", F.get(parts, 0), F.get(parts, 1))


def expand(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per grant and covered object: grantee_type, grantee, privilege, object_type,
    object_name ('database.schema.object' for expanded grants), database and schema names."""
    live = objects.where(F.col("dropped_at").isNull()).select(
        "object_type",
        F.concat_ws(".", "database_name", "schema_name", "object_name").alias("object_name"),
        F.col("database_name").alias("db"),
        F.concat_ws(".", "database_name", "schema_name").alias("schema"))
    direct = grants.where(F.col("scope") == "OBJECT")
    db, schema = _parts(F.col("target"))
    direct = direct.select("grantee_type", "grantee", "privilege", "object_type",
                           F.col("target").alias("object_name"), db.alias("db"), schema.alias("schema"))
    by_schema = (grants.where(F.col("scope") == "ALL_IN_SCHEMA")
                 .join(live, (F.col("target") == live["schema"]) & (grants["object_type"] == live["object_type"]))
                 .select("grantee_type", "grantee", "privilege", grants["object_type"], "object_name", "db", "schema"))
    by_database = (grants.where(F.col("scope") == "ALL_IN_DATABASE")
                   .join(live, (F.col("target") == live["db"]) & (grants["object_type"] == live["object_type"]))
                   .select("grantee_type", "grantee", "privilege", grants["object_type"], "object_name", "db", "schema"))
    return direct.unionByName(by_schema).unionByName(by_database)


def usage_flags(expanded: DataFrame) -> DataFrame:
    """Per grantee and covered object: whether it has USAGE on the database and on the schema."""
    usage = expanded.where(F.col("privilege") == "USAGE")
    on_db = (usage.where(F.col("object_type") == "DATABASE")
             .select("grantee_type", "grantee", F.col("object_name").alias("db"), F.lit(True).alias("_db_ok"))
             .dropDuplicates())
    on_schema = (usage.where(F.col("object_type") == "SCHEMA")
                 .select("grantee_type", "grantee", F.col("object_name").alias("schema"),
                         F.lit(True).alias("_schema_ok"))
                 .dropDuplicates())
    return (expanded.join(on_db, ["grantee_type", "grantee", "db"], "left")
            .join(on_schema, ["grantee_type", "grantee", "schema"], "left")
            .withColumn("has_usage", F.coalesce("_db_ok", F.lit(False)) & F.coalesce("_schema_ok", F.lit(False)))
            .drop("_db_ok", "_schema_ok"))


def effective_privileges(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Which user holds which privilege on which object through which role."""
    live = in_force(grants)
    members = (live.where((F.col("grantee_type") == "USER") & (F.col("object_type") == "ROLE"))
               .select(F.col("grantee").alias("user_name"), F.col("target").alias("role")).dropDuplicates())
    role_grants = usage_flags(expand(live.where(F.col("grantee_type") == "ROLE"), objects))
    usable = role_grants.where(~F.col("object_type").isin(*DATA_TYPES) | F.col("has_usage"))
    privileges = usable.select(F.col("grantee").alias("role"), "object_name", "privilege").dropDuplicates()
    return members.join(privileges, "role").select("user_name", "role", "object_name", "privilege").dropDuplicates()


def privilege_gaps(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Grants that cannot take effect: data privileges without usage, and roles with no member."""
    live = in_force(grants).where(F.col("grantee_type") != "SHARE")
    role_grants = live.where(F.col("grantee_type") == "ROLE")
    flagged = usage_flags(expand(role_grants, objects))
    no_usage = (flagged.where(F.col("object_type").isin(*DATA_TYPES) & ~F.col("has_usage"))
                .select(F.col("grantee").alias("role"), F.lit("no_usage").alias("gap"), "object_name"))
    granted_roles = (live.where((F.col("grantee_type") == "USER") & (F.col("object_type") == "ROLE"))
                     .select(F.col("target").alias("role")))
    no_members = (role_grants.select(F.col("grantee").alias("role")).distinct()
                  .join(granted_roles, "role", "left_anti")
                  .select("role", F.lit("no_members").alias("gap"), F.lit(None).cast("string").alias("object_name")))
    return no_usage.unionByName(no_members).dropDuplicates()


def shared_objects(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Tables an outbound share may publish: SELECT granted to the share plus USAGE on database and schema."""
    shares = usage_flags(expand(in_force(grants).where(F.col("grantee_type") == "SHARE"), objects))
    return (shares.where((F.col("privilege") == "SELECT") & (F.col("object_type") == "TABLE") & F.col("has_usage"))
            .select(F.col("grantee").alias("share_name"), "object_name").dropDuplicates())


def role_access(grants: DataFrame, objects: DataFrame, log: DataFrame) -> DataFrame:
    """(role, object_name, may_read, reads, users, last_read): what each role may read and what it really read.

    Reading takes a granting privilege on a table or view that exists, and usage of
    its database and schema.  A null role in the log is a role of its own.
    """
    existing = objects.where(F.col("dropped_at").isNull() & F.col("object_type").isin(*DATA_TYPES)).select(
        F.concat_ws(".", "database_name", "schema_name", "object_name").alias("object_name"))
    granted = usage_flags(expand(in_force(grants).where("grantee_type = 'ROLE'"), objects)).where(
        F.col("has_usage") & F.col("privilege").isin("SELECT", "OWNERSHIP", "ALL PRIVILEGES"))
    may = granted.join(existing, "object_name", "left_semi").select(F.col("grantee").alias("role"), "object_name").distinct()
    read = (log.select("role_name", "user_name", "query_start_time", F.explode(F.array_distinct("objects_accessed")).alias("name"))
            .where("name IS NOT NULL").groupBy(F.col("role_name").alias("role"), F.col("name").alias("object_name")).agg(
                F.count("*").alias("reads"), F.count_distinct("user_name").alias("users"),
                F.max("query_start_time").alias("last_read")))
    both = may.withColumn("may_read", F.lit(True)).unionByName(read.withColumn("may_read", F.lit(False)), allowMissingColumns=True)
    return both.groupBy("role", "object_name").agg(
        F.max("may_read").alias("may_read"), F.coalesce(F.max("reads"), F.lit(0)).alias("reads"),
        F.coalesce(F.max("users"), F.lit(0)).alias("users"), F.max("last_read").alias("last_read"))
