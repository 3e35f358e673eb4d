"""How many tokens a byte-level BPE tokenizer file gives each text, mostly without merging anything.

Running text consists largely of pre-tokens that are one token each.  Which
strings of the vocabulary these are is proved once, before any text is read, by
encoding every string on its own.  Pre-tokens among them count one; only the rest
are merged, and those that occur again are remembered.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from minutely.llm.text import save_resources, ship_file
from minutely.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# The pre-tokens of byte-level tokenizer files.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A pre-token never goes on from other characters into white space, so texts may be cut there.
SLICE = regex.compile(r"(?s).{1,50000}\s*\S*")
# Tokenizer files write each byte as a character: printable ones of Latin-1 as themselves, the others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
# Merged pre-tokens that a worker remembers.
REMEMBERED = 500_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that, encoded on their own, give just their own token."""
    ids = range(tokenizer.get_vocab_size())
    strings = [tokenizer.decode([i]) for i in ids]  # parts of a character decode to a sign that encodes otherwise
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for i, s, e in zip(ids, strings, encoded) if e.ids == [i]]


class TokenCounter(dict):
    """Number of tokens per pre-token; unknown ones are merged when first asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]) -> None:
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer = tokenizer
        self.limit = len(self) + REMEMBERED
        self.same, self.other = set(map(chr, range(128))), set()
        special = tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word for t in special):
            raise ValueError("special tokens that take in or depend on their surroundings are not supported")
        strings = sorted((t.content for t in special), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, strings)) or r"(?!)")

    def __missing__(self, pre_token: str) -> int:
        n = len(self.tokenizer.model.tokenize(pre_token.encode().decode("latin-1").translate(BYTE_SIGNS)))
        if len(self) < self.limit:
            self[pre_token] = n
        return n

    def _classed_alike(self, text: str) -> bool:
        """Whether the tokenizer takes all characters for the letters, digits or spaces that PRE_TOKEN does.

        The two follow different versions of the character tables, so each new
        character is tried once beside a letter, a digit and a sign.
        """
        for c in set(text) - self.same:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            alike = all(len(split(b + c)) == len(PRE_TOKEN.findall(b + c)) for b in "a1!")
            (self.same if alike else self.other).add(c)
        return self.other.isdisjoint(text) if self.other else True

    def count(self, text: str | None) -> int:
        """Tokens of a text; special tokens' strings inside it are one token each, null has none."""
        if not text:
            return 0
        if not text.isascii() and not self._classed_alike(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PRE_TOKEN.findall(piece)))
                                    for part in parts for piece in SLICE.findall(part))


@functools.lru_cache(maxsize=2)
def _shipped_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(SparkFiles.get(name))


def with_token_counts(docs: DataFrame, tokenizer_path: str, out: str = "n_tokens") -> DataFrame:
    """Every row of `docs` with the number of tokens of its text in column `out` (replaced if it exists).

    Texts are counted whole, without begin or end tokens.  Null and empty texts
    have none.  Repeated rows are counted each time, and no rows give no rows.
    """
    save_resources(docs.sparkSession)
    name = ship_file(docs.sparkSession, tokenizer_path)
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(Tokenizer.from_file(tokenizer_path)))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(_shipped_tokenizer(name), whole.value)
        for texts in batches:
            yield texts.map(counter.count, na_action=None).astype("int64")

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != out.lower()]
    return docs.select(*others, tokens("text").alias(out))


def document_token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                              limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, path)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
