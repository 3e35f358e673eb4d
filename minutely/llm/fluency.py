"""Language-model scores: stupid backoff over the counts of all words, pairs and triples of the corpus.

The score of a word is its relative frequency after the longest known context,
times 0.4 for each shorter step.  N-grams are counted in a table dealt out by
their hashes, and no part of it is ever gathered in one place:

1. Texts are dealt into blocks.  A block sends every range of hashes its
   distinct n-grams of that range with their counts.
2. A range adds up what all blocks sent, and answers each with the totals.
3. A block reads its texts again and scores every word by the totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.llm.similar import _mixed, _packed
from minutely.llm.text import words_of
from minutely.sources.tables import read_table

BACKOFF = math.log(0.4)
# A pair or triple seen once is only known from the text that is scored, and says nothing about it.
MIN_COUNT = 2
# About so many words are in a block.
BLOCK_WORDS = 1 << 20
COUNTS = pa.schema([("block", pa.int64()), ("range", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
COUNTS_DDL = "block long, range long, grams binary, counts binary"


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers as all their first bytes, all their second bytes and so on, each compressed on its own."""
    compressor = zstandard.ZstdCompressor(1)
    return b"".join(compressor.compress(plane.tobytes()) for plane in numbers.view(np.uint8).reshape(-1, 8).T)


def _numbers(planes: pa.Scalar) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().stream_reader(planes.as_py(), read_across_frames=True).read()
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


class _Words:
    """The words of several compressed texts in a row: hashes, and each one's place in its text."""

    def __init__(self, texts: pa.ChunkedArray):
        reader = zstandard.ZstdDecompressor()
        split = [reader.decompress(text.as_py()).split() for text in texts]
        self.lengths = np.array([len(words) for words in split], np.int64)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *(
            pd.util.hash_array(np.array(words, dtype=object), categorize=False) for words in split if words)])
        starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.hashes)) - np.repeat(starts, self.lengths)

    def grams(self) -> np.ndarray:
        """Hashes of all words, then of all pairs, then of all triples within a text."""
        pairs = _mixed(self.hashes[:-1], self.hashes[1:])
        triples = _mixed(pairs[:-1], self.hashes[2:])
        return np.concatenate([self.hashes, pairs[self.place[1:] > 0], triples[self.place[2:] > 1]])

    def scores(self, counts: np.ndarray, total: int) -> np.ndarray:
        """Log score of each text, given how often the corpus has each of `grams()`, and how many words."""
        second, third = np.flatnonzero(self.place > 0), np.flatnonzero(self.place > 1)
        alone, pairs, triples = np.split(counts, [len(self.place), len(self.place) + len(second)])
        steps = np.minimum(self.place, 2)
        score = np.log(alone / total) + BACKOFF * steps
        known = pairs >= MIN_COUNT
        at = second[known]
        score[at] = np.log(pairs[known] / alone[at - 1]) + BACKOFF * (steps[at] - 1)
        contexts = np.zeros(len(self.place), counts.dtype)
        contexts[second] = pairs
        known = triples >= MIN_COUNT
        at = third[known]
        score[at] = np.log(triples[known] / contexts[at - 1])
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(text, weights=score, minlength=len(self.lengths)).astype(np.float64)  # integers if empty


def _counted(n_ranges: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Step 1: the distinct n-grams of a block and their counts, a row for each range."""
    width = np.uint64((1 << 64) // n_ranges + 1)

    def count(key: tuple, texts: pa.Table) -> pa.Table:
        grams, counts = np.unique(_Words(texts["text"]).grams(), return_counts=True)
        ranges, starts = np.unique(grams // width, return_index=True)
        ends = [*starts[1:], len(grams)]
        return pa.table([
            pa.array([key[0].as_py()] * len(ranges), pa.int64()), pa.array(ranges.astype(np.int64)),
            pa.array([_planes(np.diff(grams[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)], pa.binary()),
            pa.array([_planes(counts[a:b].astype(np.uint64)) for a, b in zip(starts, ends)], pa.binary())], schema=COUNTS)
    return count


def _added_up(sent: pa.Table) -> pa.Table:
    """Step 2: the rows of one range with the counts of the whole corpus, and without the n-grams."""
    grams = [np.cumsum(_numbers(g), dtype=np.uint64) for g in sent["grams"]]
    found, where = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.zeros(len(found), np.uint64)
    np.add.at(totals, where, np.concatenate([_numbers(c) for c in sent["counts"]]))
    answers = np.split(totals[where], np.cumsum([len(g) for g in grams])[:-1])
    return pa.table([sent["block"], sent["range"], pa.nulls(len(sent), pa.binary()),
                     pa.array([_planes(a) for a in answers], pa.binary())], schema=COUNTS)


def _scored(total: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Step 3: number of words and log score of each text of a block."""
    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        words = _Words(texts["text"])
        _, where = np.unique(words.grams(), return_inverse=True)
        counts = np.concatenate([np.zeros(0, np.uint64), *map(_numbers, totals.sort_by("range")["counts"])])
        return pa.table({"doc_id": texts["doc_id"], "n_words": words.lengths, "log_score": words.scores(counts[where], total)})
    return score


def fluency(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for the documents of `docs`, scored by counts of all of them.

    Documents without words, null texts included, score 0 with a null mean.  Rows that share a
    doc_id are summed into one.
    """
    total = docs.agg(F.sum(F.size(words_of(F.col("text"))))).first()[0] or 0
    n_blocks = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BLOCK_WORDS + 1)
    packed = _packed(docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("long")
    texts = packed.select(block.alias("block"), "doc_id", "text").groupBy("block")  # on both ways, so that it is shuffled once
    totals = (texts.applyInArrow(_counted(n_blocks), COUNTS_DDL)
              .groupBy("range").applyInArrow(_added_up, COUNTS_DDL).select("block", "range", "counts"))
    scored = texts.cogroup(totals.groupBy("block")).applyInArrow(
        _scored(total), "doc_id long, n_words long, log_score double")
    score = F.round(F.sum("log_score"), 6)
    return scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), score.alias("log_score")).withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_fluency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual the wording of every document is in this corpus."""
    return fluency(read_table(spark, data_dir, "documents").select("doc_id", "text"))
