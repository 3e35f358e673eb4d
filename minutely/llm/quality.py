"""Quality rules: how far a document's character classes and common words lie from its language's reference.

Each language's reference is the pooled histogram of all its documents: the
shares of character classes, and the shares of its most common words.  A
document is compared with both by Jensen-Shannon distance (0 alike, 1
disjoint).  Histograms of short texts are noise, so each comparison has a
minimum length below which it passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutely.llm.text import bind, window_hashes, words_of
from minutely.sources.tables import read_table

# Character classes in the order they are taken out of the text; what is left counts as "other".
CHAR_CLASSES = {
    "lower": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "upper": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
    "punctuation": r"[.,;:?!'\"()\-]+",
}
# White space, and the lower-case letters most texts consist of: one cheap pass takes both out first.
BULK = r"[a-z\x20\x09-\x0Dß-öø-ÿ]+"
SYMBOLS = r"[^#*$%&|<>]+"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the base rules and of the two divergence rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.27
    min_class_chars: int = 300
    max_word_distance: float = 0.4
    min_word_words: int = 40
    common_words: int = 16


@dataclass(frozen=True)
class References:
    """Per language (null as ''): its common words, their pooled counts with all others last, and class counts."""

    words: dict[str, list[str]] = field(default_factory=dict)
    word_counts: dict[str, list[int]] = field(default_factory=dict)
    class_counts: dict[str, list[int]] = field(default_factory=dict)


def repeat_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of `window` words that occur more than once, the first included.

    Only texts that repeat a window at all pay for the sort that finds where.
    """
    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeated = bind(ordered, lambda s: F.filter(
            s, lambda e, j: (e["h"] == F.get(s, j - 1)["h"]) | (e["h"] == F.get(s, j + 1)["h"])))
        starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, start, lambda acc, p: F.struct(
            (acc["n"] + p + window - F.greatest(p, acc["end"])).alias("n"), (p + window).alias("end")))["n"]

    return bind(window_hashes(words, window), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def _with_class_counts(df: DataFrame, text: Column, n_chars: Column, out: str) -> tuple[DataFrame, Column]:
    """Add `out`: characters per class, others last, given the number that are no white space.

    Also returns the text without letters and digits, as a column.
    """
    rest = [f"{out}_rest{k}" for k in range(len(CHAR_CLASSES) + 1)]
    df = df.withColumn(rest[0], F.regexp_replace(F.coalesce(text, F.lit("")), BULK, ""))
    for before, after, pattern in zip(rest, rest[1:], CHAR_CLASSES.values()):
        df = df.withColumn(after, F.regexp_replace(before, pattern, ""))
    left = [n_chars, *[F.length(r) for r in rest[1:]]]
    counts = F.array(*[a - b for a, b in zip(left, left[1:])], left[-1])
    return df.withColumn(out, counts), F.col(rest[-2])


def _common_word_counts(words: Column, language: Column, common: dict[str, list[str]]) -> Column:
    """Count of each common word of the document's language, all other words last; null without a reference."""
    any_common = sorted({w for ws in common.values() for w in ws})
    if not any_common:
        return F.lit(None).cast("array<int>")
    lists = F.create_map(*[F.lit(x) for lang, ws in common.items() for x in (lang, ws)])
    hits = F.filter(words, lambda w: w.isin(any_common))
    counts = bind(hits, lambda h: F.transform(F.try_element_at(lists, language),
                                              lambda c: F.size(h) - F.size(F.array_remove(h, c))))
    return bind(counts, lambda c: F.concat(c, F.array(F.size(words) - F.aggregate(c, F.lit(0), lambda a, x: a + x))))


def learn_references(docs: DataFrame, common_words: int = QualityRules.common_words) -> References:
    """References of every language in `docs`, from exact counts over all its documents.

    One pass counts the words of each language; the distinct words then give
    both histograms.  What reaches the Spark driver is a few short rows per language.
    """
    words = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(words_of(F.col("text"))).alias("word"))
    vocabulary = words.groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    try:
        classed, _ = _with_class_counts(vocabulary, F.col("word"), F.length("word"), "classes")
        totals = classed.groupBy("lang").agg(F.sum("n").alias("n"), F.array(*[
            F.sum(F.get("classes", F.lit(k)) * F.col("n")) for k in range(len(CHAR_CLASSES) + 1)]).alias("classes"))
        totals = totals.collect()
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
        top = vocabulary.withColumn("rank", rank).where(F.col("rank") <= common_words).sort("lang", "rank").collect()
    finally:
        vocabulary.unpersist()
    common = {t.lang: [r.word for r in top if r.lang == t.lang] for t in totals}
    counts = {t.lang: [r.n for r in top if r.lang == t.lang] for t in totals}
    return References(common, {t.lang: [*counts[t.lang], t.n - sum(counts[t.lang])] for t in totals},
                      {t.lang: list(t.classes) for t in totals})


def js_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms with the same bins; null if either is null or empty.

    `reference` holds shares, `counts` holds counts.
    """
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = F.aggregate(counts, F.lit(0), lambda a, x: a + x)
    divergence = bind(total, lambda n: F.aggregate(
        F.zip_with(counts, reference, lambda c, q: bind(c / n, lambda p: (part(p, q) + part(q, p)) / 2)),
        F.lit(0.0), lambda a, x: a + x))
    return F.when(total > 0, F.sqrt(F.greatest(divergence, F.lit(0.0))))


def _shares(counts: dict[str, list[int]], language: Column) -> Column:
    if not counts:
        return F.lit(None).cast("array<double>")
    pairs = [F.lit(x) for lang, ns in counts.items() for x in (lang, [n / math.fsum(ns) for n in ns])]
    return F.try_element_at(F.create_map(*pairs), language)


def quality_report(docs: DataFrame, references: References, rules: QualityRules = QualityRules()) -> DataFrame:
    """Every row of `docs` with its measures and verdict in a struct column `quality`.

    One narrow pass, no shuffle.  Null text counts as empty: it has no words and
    fails the base rules.  A language without a reference is not compared.
    Repeated rows are judged alike; an existing column `quality` is replaced.
    """
    mark = "_quality"
    while any(c.lower().startswith(mark) for c in docs.columns):
        mark = f"_{mark}"
    df = docs.withColumn(f"{mark}_words", words_of(F.col("text")))
    df = df.withColumn(f"{mark}_chars", F.length(F.array_join(f"{mark}_words", "")))
    df, rest = _with_class_counts(df, F.col("text"), F.col(f"{mark}_chars"), f"{mark}_classes")
    words, language = F.col(f"{mark}_words"), F.coalesce("lang", F.lit(""))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.select("*", F.size(words).cast("long").alias(f"{mark}_n"),
                   F.length(F.regexp_replace(rest, SYMBOLS, "")).cast("long").alias(f"{mark}_symbols"),
                   bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias(f"{mark}_lines"),
                   repeat_words(words).cast("long").alias(f"{mark}_repeats"),
                   js_distance(F.col(f"{mark}_classes"), _shares(references.class_counts, language))
                   .alias(f"{mark}_class_distance"),
                   bind(_common_word_counts(words, language, references.words),
                        lambda c: js_distance(c, _shares(references.word_counts, language)))
                   .alias(f"{mark}_word_distance"))
    n, repeats = F.col(f"{mark}_n"), F.col(f"{mark}_repeats")
    failed = (n < rules.min_words) | (100 * repeats > rules.max_repeat_percent * n)
    odd_classes = (F.length("text") >= rules.min_class_chars) & (
        F.col(f"{mark}_class_distance") > rules.max_class_distance)
    odd_words = (n >= rules.min_word_words) & (F.col(f"{mark}_word_distance") > rules.max_word_distance)
    kept = ~failed & ~F.coalesce(odd_classes, F.lit(False)) & ~F.coalesce(odd_words, F.lit(False))
    report = F.struct(
        n.alias("n_words"), F.col(f"{mark}_chars").cast("long").alias("word_chars"), F.col(f"{mark}_symbols").alias("n_symbols"),
        F.col(f"{mark}_lines").alias("n_dup_lines"), repeats.alias("n_repeat_words"),
        failed.alias("base_failed"), kept.alias("kept"),
        F.col(f"{mark}_class_distance").alias("class_distance"),
        F.col(f"{mark}_word_distance").alias("word_distance"))
    return df.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "quality"], report.alias("quality"))


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of `docs` that pass the rules, with their own columns."""
    report = quality_report(docs.withColumn("_own", F.struct("*")), learn_references(docs, rules.common_words), rules)
    return report.where("quality.kept").select("_own.*")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    rules = QualityRules()
    return quality_report(docs, learn_references(docs, rules.common_words), rules).select("doc_id", "quality.*")
