"""Statements grouped by their text without literals and comments."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quoted text (a doubled quote belongs to it), a comment in /* */ or one behind --; unclosed ones run to the end.
QUOTED_OR_COMMENT = r"(')[^']*+(?:''[^']*+)*+(?:'|\z)|/\*(?s:.*?)(?:\*/|\z)|--[^\n]*+"
NUMBER = r"(?<![A-Za-z0-9_.])[0-9]+(?:\.[0-9]+)?(?![A-Za-z0-9_.])"
SPACE = r"[ \t\r\n\x0B\f]"


def statement_pattern(text: Column) -> Column:
    """The statement with literals as ?, lists of them as one ?, no comments, in lower case and single spaces."""
    # One pattern for quotes and comments, since either may hold the other's signs.  The first step
    # leaves ''. for quoted text and '. for a comment; no other quote sign is left.
    bare = F.regexp_replace(text, QUOTED_OR_COMMENT, "'$1.")
    bare = F.replace(F.replace(bare, F.lit("''."), F.lit("?")), F.lit("'."), F.lit(" "))
    bare = F.regexp_replace(F.regexp_replace(bare, NUMBER, "?"), rf"\?(?:{SPACE}*+,{SPACE}*+\?)++", "?")
    bare = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.btrim(F.regexp_replace(bare, f"{SPACE}+", " "), F.lit(" ;"))


def statement_patterns(log: DataFrame) -> DataFrame:
    """Per pattern its statements, users, failures, and total and longest running time."""
    return (log.withColumn("pattern", statement_pattern(F.col("query_text"))).groupBy("pattern").agg(
        F.count("*").alias("statements"), F.count_distinct("user_name").alias("users"),
        F.count_if(F.col("execution_status").isin("FAIL", "INCIDENT")).alias("failed"),
        F.sum("total_elapsed_time").alias("total_ms"), F.max("total_elapsed_time").alias("longest_ms")))
