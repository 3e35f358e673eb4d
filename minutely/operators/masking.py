"""Tag-driven column masking.

A tag on a column binds it to a masking policy; the policy names the roles
that read null instead of the value.  Tags travel as StructField metadata, so
they survive Parquet writes and renames; masks are applied on the scan,
before any aggregation, so sums over a masked column are null while counts
stay intact.  This shapes what is published; it is not a security boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutely.functions.columns import masked

TAG_KEY = "tags"

# Masking policies per tag: the roles (compared trimmed, case-insensitively) that read null.
POLICIES = {"revenue_tag": ("DEVELOPER",)}


def tag_column(df: DataFrame, column: str, tag: str, value: str) -> DataFrame:
    """Attach `tag`=`value` to `column`'s metadata."""
    meta = dict(df.schema[column].metadata)
    meta[TAG_KEY] = {**meta.get(TAG_KEY, {}), tag: value}
    return df.withMetadata(column, meta)


def column_tags(df: DataFrame) -> dict[str, dict[str, str]]:
    return {f.name: dict(f.metadata.get(TAG_KEY, {})) for f in df.schema.fields if f.metadata.get(TAG_KEY)}


def apply_policies(df: DataFrame, role: str, policies: dict[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """Read `df` as `role`: every column whose tag has a policy hiding it from `role` becomes null."""
    tags = column_tags(df)
    out = []
    for f in df.schema.fields:
        hidden = {r for tag in tags.get(f.name, {}) for r in policies.get(tag, ())}
        out.append(masked(f.name, role, tuple(hidden)).alias(f.name, metadata=f.metadata) if hidden
                   else F.col(f.name))
    return df.select(*out)


def tagged_columns(objects: DataFrame, tag: str) -> DataFrame:
    """Live objects' columns carrying `tag`, from 'column:tag=value' entries.

    Returns object_name ('database.schema.object'), column, value and
    column_name ('database.schema.object.column').
    """
    live = objects.where(F.col("dropped_at").isNull())
    entries = live.select(
        F.concat_ws(".", "database_name", "schema_name", "object_name").alias("object_name"),
        F.explode("column_tags").alias("entry"))
    parsed = entries.select(
        "object_name",
        F.regexp_extract("entry", r"^([^:]*):([^=]*)=(.*)$", 1).alias("column"),
        F.regexp_extract("entry", r"^([^:]*):([^=]*)=(.*)$", 2).alias("tag"),
        F.regexp_extract("entry", r"^([^:]*):([^=]*)=(.*)$", 3).alias("value"))
    return (parsed.where((F.col("tag") == tag) & (F.col("column") != ""))
            .select("object_name", "column", "value",
                    F.concat_ws(".", "object_name", "column").alias("column_name"))
            .dropDuplicates(["object_name", "column"]))
