"""From raw documents to training tokens: language, quality, near-duplicates, source mix, token ids.

Each stage takes (spark, docs, data_dir) and returns documents with their own
columns; the last adds the token ids.  `run` writes every stage's result as
Parquet in the shared job folder and reads it back, so a lost executor costs
one stage's partitions and never the stages before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.llm import bpe, language, mixing, quality, similar
from minutely.llm.text import fresh_name, ship_file
from minutely.sources.workspace import job_area


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in one of the learned languages; others, null and letterless texts go.

    A missing `lang` is filled with the language found, for the next stage to compare with.
    """
    filters = language.learn_filters(docs)
    found = fresh_name(docs.columns, "found")
    known = docs.withColumn(found, language.language_of(spark, filters, F.col("text"))).where(
        (F.col(found)["lang"] != language.UNKNOWN) & (F.col(found)["score"] > 0))
    return known.withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).select(*[f"`{c}`" for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, compared with what this corpus is like."""
    return quality.keep_good(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent or more of its five-word shingles."""
    return similar.keep_one_of_each(docs, width=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, at most three times each."""
    size = mixing.word_count(F.col("text"))
    return mixing.take_copies(mixing.mix_to_weights(docs, size, mixing.cycled_weights(docs)))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with `ids`, their token ids as packed unsigned 32-bit integers."""
    name = ship_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    return bpe.encode_texts(docs, name)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", no_near_duplicates),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    area = job_area(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{area}/{k}")
        docs = spark.read.parquet(f"{area}/{k}")
    return docs
