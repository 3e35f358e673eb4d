"""Language identification by n-gram filters that answer for all languages at once.

Each language has a Bloom filter of the character n-grams common in it.  The
filters are bit-sliced: one slot holds one bit per language, in as many 64-bit masks as
that takes, so a look-up returns every language that has the n-gram.  A text's hits per language, less
those expected from false positives, decide.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.llm.text import save_resources
from minutely.sources.tables import read_table

UNKNOWN = "und"
NGRAM = 4
SLOTS = 1 << 20
HASHES = 2
MASK_BITS = 64
# An n-gram belongs to a language if it makes up at least one in so many of its n-grams.
RARITY = 20_000
# Of each language, about so many documents are learned from, or all if there are fewer.
SAMPLE_DOCS = 5_000
BLOCK_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    languages: tuple[str, ...]
    slots: np.ndarray  # (masks, SLOTS)
    false_positives: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.array([k if chr(k).isalpha() else 0 for k in range(0x110000)], dtype=np.uint32)


def ngram_keys(text: str) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a lower-cased text, block by block; whatever is no letter counts as a space.

    N-grams lie inside a word and the spaces around it, so each has a letter and at most
    its outer characters are spaces.
    """
    for at in range(0, len(text), BLOCK_CHARS):
        part = f" {text[at:at + BLOCK_CHARS + NGRAM].lower()} "
        codes = _letters()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))].astype(np.uint64)
        if len(codes) < NGRAM:
            codes = np.append(codes, np.zeros(NGRAM - len(codes), dtype=np.uint64))
        n = len(codes) - NGRAM + 1
        keys, inner = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
        for k in range(NGRAM):
            keys = keys * np.uint64(0x110000) + codes[k:k + n]
            if 0 < k < NGRAM - 1:
                inner &= codes[k:k + n] != 0
        short = (codes[:n] == 0) & (codes[1:n + 1] != 0)  # words of one or two letters have no n-gram of their own
        keys = keys[inner | short]
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        yield keys ^ (keys >> np.uint64(29))


def _slots_of(keys: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        yield (keys >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)


def learn_filters(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Filters from the texts and `lang` of `labelled`; rows without either are passed over.

    At most about `sample_docs` documents of each language are read, chosen by a hash of the text, so
    the same rows always give the same filters and a rare language is read whole.  Only n-grams
    common enough reach the Spark driver: no more than `RARITY` per language.
    """
    save_resources(labelled.sparkSession)
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("docs"))  # one row per language
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("docs") < sample_docs * 1_000_000
    sample = known.join(F.broadcast(sizes), "lang").where(chosen).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                keys = np.concatenate([k for t in texts for k in ngram_keys(t)] or [np.zeros(0, np.uint64)])
                found, n = np.unique(keys, return_counts=True)
                yield pd.DataFrame({"lang": lang, "key": found.view(np.int64), "n": n})

    counts = (sample.repartition(int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions")))
              .mapInPandas(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")))
    counts = counts.persist()
    try:
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        common = counts.join(F.broadcast(totals), "lang").where(F.col("n") * RARITY >= F.col("total"))
        by_language = common.groupBy("lang").agg(F.collect_list("key").alias("keys")).sort("lang").collect()
    finally:
        counts.unpersist()
    slots = np.zeros((-(-len(by_language) // MASK_BITS), SLOTS), dtype=np.uint64)
    rates = []
    for k, row in enumerate(by_language):
        mask, bit = slots[k // MASK_BITS], np.uint64(1 << k % MASK_BITS)
        for at in _slots_of(np.array(row["keys"], dtype=np.int64).view(np.uint64)):
            mask[at] |= bit
        rates.append(float((mask & bit != 0).mean()) ** HASHES)
    return LanguageFilters(tuple(r.lang for r in by_language), slots, np.array(rates))


def identify(filters: LanguageFilters, text: str | None) -> tuple[str, float]:
    """The language of a text and how clearly it leads (0.5 a tie, 1 no other language in sight).

    Null texts and texts without letters are "und" with score 0; so are all texts
    if no language was learned.  Ties go to the first language by name.
    """
    if not text or not filters.languages:
        return UNKNOWN, 0.0
    hits, n = np.zeros(len(filters.languages)), 0
    for keys in ngram_keys(text):
        first, *others = _slots_of(keys)
        masks = filters.slots[:, first]
        for at in others:
            masks = masks & filters.slots[:, at]
        n += len(keys)
        for k in range(len(hits)):
            hits[k] += np.count_nonzero(masks[k // MASK_BITS] & np.uint64(1 << k % MASK_BITS))
    if not n:
        return UNKNOWN, 0.0
    shares = np.clip((hits / n - filters.false_positives) / (1 - filters.false_positives), 0, None)
    best = int(np.argmax(shares))
    rest = np.delete(shares, best).max(initial=0.0)
    return filters.languages[best], float(shares[best] / (shares[best] + rest)) if shares[best] else 0.0


def language_of(spark: SparkSession, filters: LanguageFilters, text: Column) -> Column:
    """Struct (lang, score) for each text."""
    save_resources(spark)
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(shared.value, t) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a hash of its id, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the filters know only documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    filters = learn_filters(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_of(spark, filters, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
