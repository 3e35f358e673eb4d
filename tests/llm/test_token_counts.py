"""Token counts against encoding every text whole with the tokenizer's own library."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from minutely.llm import token_counts

# Made-up texts: special strings, blank lines, new characters, texts above the length that is counted in one go.
TEXTS = ["Plain words, don't they're 12 345!", "one<|endoftext|> two<|endoftext|>", "a\n\n\nb \t c  ", "Straße 中文 рус \U0001f642",
         "՘x a՘ ꟎", "\x85\x1c  x", "a" * 70_000 + " b" * 40_000 + "\n\n c", "x" + "\n\n" * 40_000 + "y", "word\n\n" * 20_000, "", None]


def _path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def test_counts_equal_whole_encoding(spark):
    docs = spark.createDataFrame([(t, k, "old") for k, t in enumerate(TEXTS + TEXTS[:2])], "text string, k int, N_tokens string")
    counted = token_counts.with_token_counts(docs, _path())
    assert counted.columns == ["text", "k", "n_tokens"]
    tokenizer = Tokenizer.from_file(_path())
    for row in counted.collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids), row.k
    assert token_counts.with_token_counts(docs.limit(0), _path()).count() == 0


def test_only_lone_tokens_are_whole():
    tokenizer = Tokenizer.from_file(_path())
    whole = token_counts.whole_tokens(tokenizer)
    assert {" the", " ", "\n\n"} <= set(whole) and "<|endoftext|>" not in whole and len(whole) == len(set(whole))
