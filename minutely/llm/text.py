"""Column helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def words_of(text: Column) -> Column:
    """Array of the words of `text`, runs of anything but ASCII white space; empty for null, empty or blank text."""
    plain = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\f\r":  # splitting on one character is much cheaper than on a pattern
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(plain, " "), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often the body (or a lambda in it) refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def window_hashes(words: Column, width: int) -> Column:
    """A hash for every run of `width` words, in order; empty for fewer words.

    Built by doubling: hashes of two neighbours, of two neighbouring pairs and so
    on, and last of the two longest runs that begin and end the window.
    """
    def joined(step: int) -> Callable[[Column], Column]:
        def pairs(h: Column) -> Column:
            length = F.greatest(F.size(h) - step, F.lit(0))
            return F.zip_with(F.slice(h, F.lit(1), length), F.slice(h, F.lit(1 + step), length),
                              lambda a, b: F.xxhash64(a, b))
        return pairs

    hashes, covered = F.transform(words, lambda w: F.xxhash64(w)), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes, covered = bind(hashes, joined(step)), covered + step
    return hashes


def fresh_name(columns: list[str], base: str) -> str:
    """`base`, with underscores added until no existing column has that name (case-insensitively)."""
    taken = {c.lower() for c in columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a file to all executors, once per session; returns the name that SparkFiles.get takes there."""
    name = os.path.basename(path)
    if name not in {os.path.basename(f) for f in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(path)
    return name


def save_resources(spark: SparkSession) -> None:
    """Settings of this session for work on whole texts.

    Texts reach Python workers a few megabytes at a time, however long they are, and
    shuffle files are deleted when their query ends, not when the driver next collects garbage.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
