"""Periodic runs against a plain search of every period, on word numbers and texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from minutely.llm import repetition


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(3)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(0, 6)):
            n, kinds = rng.choice((0, 1, 5, 6, 30, 200)), rng.choice((1, 2, 3, 50))
            words = [rng.randrange(kinds) for _ in range(n)]
            if n and rng.random() < 0.5:
                a = rng.randrange(n)
                p = rng.randint(1, n - a)
                words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
            texts.append(np.array(words, dtype=np.int64))
        found: list[list] = [[] for _ in texts]
        for text, *run in zip(*repetition.find_runs(texts)):
            found[text].append(tuple(run))
        assert found == [brute_runs(list(t)) for t in texts]


def test_collapsed_texts_keep_one_period(spark):
    long = [f"w{k}" for k in range(30_000)]  # longer than what is searched together, four times
    texts = ["a b " * 5 + "c", "so so so so so so", "so so so so so", " ".join(long * 4), "x y " * 6, " \n", "", None]
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, found int")
    rows = repetition.with_runs(docs).orderBy("found").collect()
    assert [r.collapsed for r in rows] == ["a b c", "so", "so so so so so", " ".join(long), "x y", "", "", ""]
    assert [[tuple(run) for run in r.runs] for r in rows] == [
        [(0, 10, 2)], [(0, 6, 1)], [], [(0, 120_000, 30_000)], [(0, 6, 1)], [], [], []]


def test_report_names_the_most_repeated_run(spark):
    text = "a a a a a a x " + "b c " * 6 + "y " + "d " * 6
    docs = spark.createDataFrame([(1, text), (1, text), (2, "no run"), (3, None)], "doc_id long, text string")
    rows = sorted(map(tuple, repetition.run_report(docs).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect()))
    assert rows == [(1, 3, 0, 6, 1, 6000)] * 2 + [(2, 0, None, None, None, None), (3, 0, None, None, None, None)]
    assert repetition.run_report(docs.limit(0)).count() == 0
