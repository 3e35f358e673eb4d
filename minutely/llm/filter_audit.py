"""What each of five document filters removes, in every order in which they can be applied.

Documents are counted once per part and combination of filters that they fail.
A part's counts form a 2x2x2x2x2 tensor with one axis per filter (0 passes, 1
fails), and every figure of the report is a contraction of it: each step of each
order selects passing, failing or all documents along each axis.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.llm.text import bind, words_of
from minutely.sources.tables import read_table

# A: few words, B: repetitive, C: many capitals, D: signs of markup or code, E: copy of an earlier document.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
MEASURES = ("n", "good", "toxic")
# Parts whose reports one task holds at a time.
PARTS_AT_ONCE = 100
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as the bits of a number from 0 to 15; A is the highest."""
    sizes = bind(words_of(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))

    def bits(s: Column) -> Column:
        capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
        failed = (s["n"] < 50, 100 * s["distinct"] < 65 * s["n"], 100 * capitals > 5 * F.length(text),
                  text.rlike("[#$%&*|]"))
        return sum((F.when(f, 8 >> k).otherwise(0) for k, f in enumerate(failed)), F.lit(0))
    return bind(sizes, bits)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, cell, n, good, toxic): documents per source and combination of failed filters.

    `cell` holds one bit per filter, A the highest.  Rows of one cell must be added up.
    Copies share the outcome of A to D, so no copy has to meet its original: all
    documents are counted as failing E, and the first one of each text is then moved.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"),
                         (2 * text_failures(text) + 1).alias("cell"))
    known = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    marked = marked.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint()

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part", "cell").agg(F.count("*").alias("n"), F.sum("good").alias("good"),
                                                F.sum("toxic").alias("toxic"))

    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "cell", "good", "toxic"))
    firsts = counted(marked.groupBy("same").agg(first.alias("first")).select("first.*"))
    taken = firsts.select("part", "cell", *[(-F.col(m)).alias(m) for m in MEASURES])
    return counted(marked).union(taken).union(firsts.withColumn("cell", F.col("cell") - 1))


def selections() -> dict[str, np.ndarray]:
    """For each figure, which documents every step of every order selects: (steps, axes, 2) of 0 and 1."""
    passing, failing, both = (1, 0), (0, 1), (1, 1)
    steps = [(order[:k], order[k]) for order in ORDERS for k in range(len(FILTERS))]

    def selected(before: tuple, at: tuple, after: tuple) -> np.ndarray:
        return np.array([[at if f == own else before if f in earlier else after for f in FILTERS]
                         for earlier, own in steps])
    return {"kept": selected(passing, passing, both), "removed": selected(passing, failing, both),
            "failing": selected(both, failing, both), "unique_fails": selected(passing, failing, passing)}


def contracted(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The report's figures, each (parts, steps), from counts of (parts, measures, 32 cells)."""
    tensor = counts.reshape(*counts.shape[:2], *[2] * len(FILTERS))
    of = {name: np.einsum("pmabcde,sa,sb,sc,sd,se->mps", tensor, *np.moveaxis(s, 1, 0), optimize=True)
          for name, s in selections().items()}
    removed, good_lost, toxic_lost = of["removed"]
    own = np.array([FILTERS.index(f) for order in ORDERS for f in order])
    by_filter = np.stack([removed[:, own == k].sum(axis=1) for k in range(len(FILTERS))], axis=1)
    return {"kept": of["kept"][0], "removed": removed, "redundant": of["failing"][0] - removed,
            "unique_fails": of["unique_fails"][0], "good_lost": good_lost, "toxic_lost": toxic_lost,
            "shapley": by_filter[:, own]}


def _reports(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n_steps = len(ORDERS) * len(FILTERS)
    for frame in frames:
        for at in range(0, len(frame), PARTS_AT_ONCE):
            some = frame[at:at + PARTS_AT_ONCE]
            counts = np.zeros((len(some), len(MEASURES), 2 ** len(FILTERS)), dtype=np.int64)
            for k, cells in enumerate(some["cells"]):
                for c in cells:
                    counts[k, :, c["cell"]] += [c[m] for m in MEASURES]
            yield pd.DataFrame({
                "part": some["part"].repeat(n_steps).array,
                "filter_order": np.tile(np.repeat(ORDERS, len(FILTERS)), len(some)),
                "step": np.tile(np.arange(n_steps) % len(FILTERS) + 1, len(some)),
                **{name: figures.ravel() for name, figures in contracted(counts).items()}})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the filters and step: documents kept, removed and lost there.

    `docs` needs doc_id, text and source, `labels` doc_id, quality and toxic; further
    columns are ignored.  Null texts count as empty, null sources as an empty
    name, and documents without a label as neither good nor toxic.  Of rows with equal
    texts the smallest doc_id passes E (null ids come last), also where an
    id is repeated.  No documents give no rows.
    """
    cells = failure_counts(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("cell", *MEASURES)).alias("cells"))  # at most 96 of each part
    return cells.mapInPandas(_reports, REPORT)


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' report over all documents and their labels."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
