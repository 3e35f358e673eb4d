"""Runs of periodically repeated words in texts, and the texts with each run cut to one period.

A run is a stretch of words that repeats with a smallest period q at least four
times, and is at least six words long.  For every q, pairs of words q apart are compared
on a grid of step 3 q, which no run of that period can slip through; in all,
that is a harmonic sum of pairs, n log n.  How far a pair agrees to the right
and to the left gives the run around it.

Agreement is read off suffixes sorted only at the places of a difference cover:
from any two places, both come to covered ones after the same few words.  From
there on they agree for the minimum of the common prefixes between them in sorted order.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutely.llm.text import fresh_name, save_resources

# Every difference modulo 13 is one between two of these residues.
MODULUS = 13
COVER = (0, 1, 3, 9)
# Texts are searched together up to this many words; longer ones alone.
WORDS_AT_ONCE = 100_000
PAIRS_AT_ONCE = 1_000_000
LEAST_WORDS, LEAST_REPEATS = 6, 4


def _steps_to_cover() -> np.ndarray:
    """For two residues, the fewest steps after which both are in the cover."""
    return np.array([[next(d for d in range(MODULUS) if (i + d) % MODULUS in COVER and (j + d) % MODULUS in COVER)
                      for j in range(MODULUS)] for i in range(MODULUS)])


STEPS = _steps_to_cover()


def _ranks(*columns: np.ndarray) -> np.ndarray:
    """Dense ranks of rows of numbers from -1 on, the first column being the most important."""
    bits = max(int(c.max(initial=0)) + 1 for c in columns).bit_length()
    together = 63 // bits  # columns that fit into one number, which sorts faster
    keys = [functools.reduce(lambda key, c: (key << bits) + c + 1, columns[k:k + together], 0)
            for k in range(0, len(columns), together)]
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class Agreement:
    """For how many words two places of a sequence agree; it must end in a word that occurs nowhere else."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.concatenate([words, np.full(2 * MODULUS, -1)])
        self.rank: np.ndarray | None = None

    def _sort_covered(self) -> None:
        n = len(self.words) - 2 * MODULUS
        places = np.flatnonzero(np.isin(np.arange(n) % MODULUS, COVER))
        slot = np.full(n + 1, len(places))  # the last slot stands for every place behind the end
        slot[places] = np.arange(len(places))
        ranks, width = _ranks(*[self.words[places + k] for k in range(MODULUS)]), MODULUS
        levels = [(width, np.append(ranks, -1))]
        while len(places) and ranks.max() < len(places) - 1:
            ranks = _ranks(ranks, levels[-1][1][slot[np.minimum(places + width, n)]])
            width *= 2
            levels.append((width, np.append(ranks, -1)))
        order = np.argsort(ranks)
        a, b = places[order[:-1]], places[order[1:]]
        common = np.zeros(len(a), dtype=np.int64)
        for width, level in reversed(levels):
            same = level[slot[np.minimum(a + common, n)]] == level[slot[np.minimum(b + common, n)]]
            common[same] += width
        common += self._compared(a + common, b + common, np.full(len(a), MODULUS))
        self.minima = [common]
        while 2 ** len(self.minima) <= len(common):
            last, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))
        self.rank = np.full(n, -1)
        self.rank[places] = ranks

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words on which a and b agree, compared one by one, up to `most` (at most 13) of them."""
        common, open_ = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for k in range(MODULUS):
            open_ = open_[most[open_] > k]
            open_ = open_[self.words[a[open_] + k] == self.words[b[open_] + k]]
            if not len(open_):
                break
            common[open_] += 1
        return common

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of agreement from places a and b (never equal) on."""
        steps = STEPS[a % MODULUS, b % MODULUS]
        common = self._compared(a, b, steps)
        far = np.flatnonzero(common == steps)
        if len(far):
            if self.rank is None:
                self._sort_covered()
            x, y = self.rank[a[far] + steps[far]], self.rank[b[far] + steps[far]]
            low, high = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp(high - low)[1] - 1  # the largest power of two that fits
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                common[far[at]] += np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - 2 ** k])
        return common


def _grid(n: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) of the pairs to compare among n words, for all periods that a text of `longest` words can have."""
    periods = np.arange(1, longest // LEAST_REPEATS + 1)
    counts = -(-(n - periods) // ((LEAST_REPEATS - 1) * periods))
    block = np.cumsum(counts) // PAIRS_AT_ONCE
    for k in np.unique(block):
        q, c = periods[block == k], counts[block == k]
        each = np.repeat(q, c)
        yield (np.arange(len(each)) - np.repeat(np.cumsum(c) - c, c)) * (LEAST_REPEATS - 1) * each, each


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, length, period) of all runs in texts given as word numbers from 0, by text, start and period."""
    marks = 1 + max((t.max(initial=-1) for t in texts), default=-1)
    # Each text stands between two marks that occur nowhere else, so that no agreement goes beyond it.
    words = np.concatenate([part for k, t in enumerate(texts) for part in ([marks + k], t)] + [[marks + len(texts)]])
    begins = np.cumsum([1, *[len(t) + 1 for t in texts]])
    text_of = np.repeat(np.arange(len(texts) + 1), np.diff(np.append(begins - 1, len(words))))
    right, left = Agreement(words), Agreement(words[::-1])
    found = [np.zeros((3, 0), dtype=np.int64)]
    for i, q in _grid(len(words), max(map(len, texts), default=0)):
        alike = (words[i] == words[i + q]) & (text_of[i] == text_of[i + q])
        i, q = i[alike], q[alike]
        after, before = right.of(i, i + q), left.of(len(words) - i, len(words) - i - q)
        long = before + after + q >= np.maximum(LEAST_WORDS, LEAST_REPEATS * q)
        i, q, before, after = i[long], q[long], before[long], after[long]
        found.append(np.stack([i - before, i + q + after, q]))
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A run is also found with multiples of its period.
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    text = text_of[start]
    return text, start - begins[text], end - start, period


def _searched(texts: list[list[bytes]]) -> Iterator[dict]:
    """For each text, given as its words, the runs and the text without their repeats."""
    flat = np.array([w for t in texts for w in t] + [None], dtype=object)[:-1]
    numbers = pd.factorize(flat)[0].astype(np.int64)
    bounds = np.cumsum([len(t) for t in texts])
    text, start, length, period = find_runs(np.split(numbers, bounds[:-1]))
    for k, words in enumerate(texts):
        own = slice(*np.searchsorted(text, [k, k + 1]))
        starts, lengths, periods = start[own], length[own], period[own]
        if len(starts):
            covered = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(covered, starts + periods, 1)
            np.add.at(covered, starts + lengths, -1)
            words = [w for w, c in zip(words, np.cumsum(covered)) if not c]
        yield {"starts": starts, "lengths": lengths, "periods": periods, "collapsed": b" ".join(words).decode()}


def _together(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The texts' words, in groups of up to WORDS_AT_ONCE words; null counts as empty."""
    group, size = [], 0
    for text in texts:
        words = (text or "").encode().split()  # of bytes, this splits at ASCII white space only
        if group and size + len(words) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def periodic_runs(text: Column) -> Column:
    """Struct of `runs` (start, length, period; in words, by start and period) and the `collapsed` text.

    The collapsed text keeps the first period of every run and joins its words
    by single spaces.  Null, empty and blank texts have no runs and collapse to an empty text.
    """
    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [row for group in _together(texts) for row in _searched(group)]
            yield pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])
    return searched(text)


def with_runs(docs: DataFrame, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Every row of `docs` with its text's periodic runs and collapsed text (columns of these names are replaced)."""
    save_resources(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in (runs.lower(), collapsed.lower())]
    found = fresh_name(docs.columns, "found")
    zipped = F.arrays_zip(*[F.col(f"{found}.{c}s").alias(c) for c in ("start", "length", "period")])
    return docs.withColumn(found, periodic_runs(F.col("text"))).select(
        *[F.col(f"`{c}`") for c in kept], zipped.alias(runs), F.col(f"{found}.collapsed").alias(collapsed))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest ratio of length to period; of equal ones
    the first counts, then the one with the shorter period.  Without runs its columns are null.
    """
    found = with_runs(docs.select("doc_id", "text"))
    # Ratios of numbers below 2^26 differ as doubles wherever they differ at all.
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), -r["start"], -r["period"],
                                                    r.alias("run")))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    top = found.withColumn("top", F.array_max(ranked)["run"])
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
