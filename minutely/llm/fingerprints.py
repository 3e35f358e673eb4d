"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

As the threshold is the same for all documents, fingerprints of parts can be
merged and a short document can be looked up in a long one.  Short documents
would keep next to nothing, so at least the smallest few hashes stay; how far
a fingerprint is complete follows from its hashes alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutely.llm.text import bind, window_hashes, words_of

SHINGLE_WORDS = 5
KEEP_ONE_IN = 8
AT_LEAST = 16
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
THRESHOLD = LOWEST + (1 << 64) // KEEP_ONE_IN


def fingerprint(text: Column) -> Column:
    """Ascending hashes (array of long) that stand for `text`.

    A text of fewer than five words is one shingle; null, empty and blank texts have none.
    """
    def kept(hashes: Column) -> Column:
        below = F.filter(hashes, lambda h: h < THRESHOLD)
        smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, AT_LEAST)
        return bind(F.sort_array(F.array_distinct(below)), lambda b: F.when(F.size(b) >= AT_LEAST, b).otherwise(smallest))

    def shingles(words: Column) -> Column:
        whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= SHINGLE_WORDS, window_hashes(words, SHINGLE_WORDS)).otherwise(whole)

    return bind(bind(words_of(text), shingles), kept)


def _complete_to(hashes: Column) -> Column:
    """No shingle hash up to this one is missing from the fingerprint."""
    last = F.when(F.size(hashes) > 0, F.element_at(hashes, -1))
    return F.when(F.size(hashes) < AT_LEAST, F.lit(HIGHEST)).otherwise(F.greatest(last, F.lit(THRESHOLD - 1)))


def _shared(a: Column, b: Column, of: str) -> Column:
    def share(pair: Column) -> Column:
        common = F.size(F.array_intersect(pair["a"], pair["b"]))
        total = F.size(pair["a"]) if of == "a" else F.size(pair["a"]) + F.size(pair["b"]) - common
        return F.when(total > 0, common / total).otherwise(F.when(F.size(pair["b"]) == 0, 1.0).otherwise(0.0))

    limit = F.least(_complete_to(a), _complete_to(b))
    return bind(limit, lambda t: bind(F.struct(F.filter(a, lambda h: h <= t).alias("a"),
                                               F.filter(b, lambda h: h <= t).alias("b")), share))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of two documents; 1 if both have none."""
    return _shared(a, b, of="both")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of `a` that `b` has too, however much longer `b` is."""
    return _shared(a, b, of="a")


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two texts taken together, as far as both fingerprints are complete."""
    limit = F.least(_complete_to(a), _complete_to(b))
    return bind(limit, lambda t: F.filter(F.sort_array(F.array_union(a, b)), lambda h: h <= t))


def as_text(hashes: Column) -> Column:
    """A fingerprint as comma-separated hexadecimal numbers."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(h)), ",")
