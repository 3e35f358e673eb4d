"""Byte-level BPE: encode texts to token ids and decode ids back to bytes.

A long text is cut into overlapping chunks that tasks pre-tokenise side by
side.  A chunk may begin inside a pre-token, but where its boundaries and those
of the chunk before it first agree within the overlap, both agree from there
on; the text is cut at these places and the pieces are encoded on their own.
Chunks that never agree (one run of letters longer than the overlap) are joined.
"""

from __future__ import annotations

import base64
import functools
import os
import unicodedata

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutely.llm.text import fresh_name, save_resources, ship_file
from minutely.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 2_000


@functools.lru_cache(maxsize=2)
def _ranks(ranks_file: str) -> dict[bytes, int]:
    """The tokens and ids of a rank file shipped to the executors."""
    with open(SparkFiles.get(ranks_file), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=2)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(ranks_file), special_tokens={})


@functools.lru_cache(maxsize=2)
def _token_bytes(ranks_file: str) -> list[bytes]:
    """The bytes that each id stands for."""
    ranks = _ranks(ranks_file)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _packed_ids(text: str | None, ranks_file: str) -> bytes:
    return np.asarray(_encoding(ranks_file).encode_ordinary(text or ""), dtype="<u4").tobytes()


def _raw_bytes(ids: bytes, ranks_file: str) -> bytes:
    table = _token_bytes(ranks_file)
    return b"".join([table[i] for i in memoryview(ids).cast("I")])


def encode(text: Column, ranks_file: str) -> Column:
    """Token ids of `text` as little-endian unsigned 32-bit integers; null counts as empty."""
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _packed_ids(t, ranks_file))
    return ids(text)


def encode_and_decode(text: Column, ranks_file: str) -> Column:
    """Struct of the packed `ids` of `text` and of what they decode to (`raw`), in one pass of one Python process."""
    @F.pandas_udf("ids binary, raw binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        ids = texts.map(lambda t: _packed_ids(t, ranks_file))
        return pd.DataFrame({"ids": ids, "raw": ids.map(lambda x: _raw_bytes(x, ranks_file))})
    return both(text)


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that packed token ids stand for."""
    @F.pandas_udf("binary")
    def raw(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: _raw_bytes(x, ranks_file))
    return raw(ids)


def boundaries(text: str, start: int) -> list[int]:
    """Where pre-tokens begin in a chunk that starts at `start` of its text.

    Only places between two characters that Python's older character tables know
    count: newer tables class those alike.  None follows white space, which is
    split differently at the end of a string.
    """
    def settled(c: str) -> bool:
        return c < "\x80" or unicodedata.category(c) != "Cn"

    return [start + m.start() for m in regex.finditer(SPLIT_PATTERN, text)
            if m.start() and not text[m.start() - 1].isspace() and settled(text[m.start() - 1]) and settled(text[m.start()])]


def _pieces(long_texts: DataFrame, key: str, chunk: int, overlap: int) -> DataFrame:
    """(key, at, piece): long texts cut where the pre-tokens of neighbouring chunks agree."""
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))
    # Cut before exploding, so that no chunk's row carries the whole text.
    dealt = F.transform(starts, lambda s: F.struct(s.alias("start"), F.substring("text", s + 1, F.lit(chunk + overlap)).alias("chunk")))
    chunks = long_texts.select(key, F.explode(dealt).alias("c")).select(key, "c.start", "c.chunk").repartition(key, "start")

    @F.pandas_udf("head array<int>, tail array<int>")
    def edges(texts: pd.Series, begins: pd.Series) -> pd.DataFrame:
        heads, tails = [], []
        for text, begin in zip(texts, begins):
            found = boundaries(text, begin)
            # The last pre-token of a chunk may go on behind it, so its end is no boundary.
            heads.append([b for b in found if b < begin + overlap])
            tails.append([b for b in found if b >= begin + chunk])
        return pd.DataFrame({"head": heads, "tail": tails})

    order = Window.partitionBy(key).orderBy("start")
    agreed = F.array_min(F.array_intersect("edges.head", F.lag("edges.tail").over(order)))
    cuts = (chunks.select(key, "start", edges("chunk", "start").alias("edges"))
            .withColumn("at", F.when(F.col("start") == 0, 0).otherwise(agreed)).where("at IS NOT NULL")
            .withColumn("until", F.lead("at").over(order)).groupBy(key).agg(
                F.collect_list(F.struct("at", "until")).alias("cuts")))
    pieces = F.transform("cuts", lambda c: F.struct(c["at"].alias("at"), F.substring(
        "text", c["at"] + 1, F.coalesce(c["until"], F.length("text")) - c["at"]).alias("piece")))
    return long_texts.join(cuts, key).select(key, F.explode(pieces).alias("p")).select(key, "p.at", "p.piece")


def encode_texts(docs: DataFrame, ranks_file: str, out: str = "ids", raw: str | None = None, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Every row of `docs` with its packed token ids in column `out` (replaced if it exists).

    Column `raw`, if named, holds the bytes that the ids decode to.
    Null and empty texts have no tokens.  Texts of up to `chunk` characters are
    one chunk and are encoded where they are; only longer ones are shuffled, once
    per distinct text, so repeated rows cost nothing more.
    """
    save_resources(docs.sparkSession)
    names = {"ids": out, "raw": raw} if raw else {"ids": out}
    replaced = {name.lower() for name in names.values()}
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in replaced])
    key, coded = fresh_name(docs.columns, "text_key"), fresh_name(docs.columns, "coded")

    def code(text: Column) -> Column:
        return encode_and_decode(text, ranks_file) if raw else F.struct(encode(text, ranks_file).alias("ids"))

    own = [F.col(f"`{c}`") for c in docs.columns]
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.where(~is_long).withColumn(coded, code(F.col("text")))
    keyed = docs.where(is_long).withColumn(key, F.sha2("text", 256))
    texts = keyed.groupBy(key).agg(F.first("text").alias("text"))
    encoded = (_pieces(texts, key, chunk, overlap).repartition(key, "at")
               .select(key, "at", code(F.col("piece")).alias("part"))
               .groupBy(key).agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts")))

    def joined(field: str) -> Column:
        return F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, p: F.concat(a, p["part"][field])).alias(field)

    whole = keyed.join(encoded.select(key, F.struct(*map(joined, names)).alias(coded)), key)
    return short.unionByName(whole.select(*own, coded)).select(
        *own, *[F.col(f"{coded}.{field}").alias(name) for field, name in names.items()])


def encoded_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of all rows and, read back from the ids, the digest of what they decode to."""
    name = ship_file(docs.sparkSession, ranks_path)
    return encode_texts(docs.select("doc_id", "text"), name, raw="decoded").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


def document_tokens_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encoded_documents(docs, path).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                                F.sha2("decoded", 256).alias("decoded_sha256"))
