"""Similarity join of documents by the Jaccard similarity of their word n-grams (shingles), and its groups.

The join is exact.  A document can only miss few shingles of a similar one, so
among its first shingles in any common order some must be shared:

1. Documents with the same shingles become one node.
2. Nodes whose first shingles (by hash) are hardly shared by any other cannot have a link.
3. The others index their rarest shingles: rare ones alone, frequent ones in
   combinations of two, with prefixes longer by what combinations can miss.
4. Nodes with a common index entry are verified on their whole sets: first
   with the most typical node of each entry, then, unless already connected or told apart
   by a parity sketch, with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutely.llm.components import connected_components
from minutely.llm.text import fresh_name, save_resources
from minutely.sources.tables import read_table

# Shingles in more nodes than this are indexed in combinations.
RARE = 20
# Frequent shingles are combined within groups of about so many per prefix.
GROUP_SHINGLES = 32
# Step 3 packs a shingle's number of nodes above this many bits of its hash, so that rare ones sort first.
HASH_BITS = 48
# Words of 64 bits in a parity sketch; it tells sets of up to a few thousand shingles apart.
SKETCH_WORDS = 16


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _packed(texts: DataFrame) -> DataFrame:
    """(doc_id, text) with compressed texts, which take half the space in a shuffle."""
    @F.pandas_udf("binary")
    def pack(batch: pd.Series) -> pd.Series:
        compressor = zstandard.ZstdCompressor()
        return batch.map(lambda t: compressor.compress((t or "").encode("utf-8", "surrogatepass")))
    return texts.select("doc_id", pack("text").alias("text"))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Ascending distinct hashes of the runs of `width` words, A-Z lower-cased; fewer words are one shingle."""
    words = text.lower().split()  # of bytes, this concerns ASCII letters and spaces only
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    runs = min(width, len(words))
    shingles = np.full(len(words) - runs + 1, runs, dtype=np.uint64)
    for k in range(runs):
        shingles = _mixed(shingles, hashes[k:k + len(shingles)])
    return np.unique(shingles)


def _sets(docs: DataFrame, width: int, missing_percent: int | None) -> DataFrame:
    """(doc_id, n, node, shingles): all shingles, or only the first ones by hash that step 2 needs.

    `node` is a hash of the whole set, null for documents without words.  Texts may be compressed.
    """
    unpack = docs.schema["text"].dataType.typeName() == "binary"
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("node", pa.int64()),
                        ("shingles", pa.list_(pa.int64()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes, nodes, firsts = [], [], []
                for text in part["text"]:
                    text = text.as_py() or ""
                    found = shingle_set(reader.decompress(text) if unpack else text.encode("utf-8", "surrogatepass"), width)
                    n = len(found)
                    place = np.arange(1, n + 1, dtype=np.uint64)
                    nodes.append(int(_mixed(found, place).sum(dtype=np.uint64).view(np.int64)) if n else None)
                    sizes.append(n)
                    missing = n * (missing_percent or 0) // 100
                    kept = n if missing_percent is None else missing + missing // 2 + 2
                    firsts.append(found[:kept].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(firsts, pa.list_(pa.int64()))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n long, node long, shingles array<long>")


def _index_entries(percent: int) -> Column:
    """Index entries of a node from its size and its shared shingles, rarest first."""
    @F.pandas_udf("array<long>")
    def entries(sizes: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([_entries_of(int(n), s, percent) for n, s in zip(sizes, shared)])
    return entries("n", "shared")


def _entries_of(n: int, shared: np.ndarray, percent: int) -> list[int]:
    """Combinations lie in groups; a group of m shingles is lost once m - 1 of them are missing.

    The number of groups follows the size, by powers of two.  Similar nodes may lie
    on both sides of such a step, so nodes near one are indexed for both.
    """
    allowed = n * (100 - percent) // 100
    found: set[int] = set()
    for power in {n.bit_length(), (-(-n * percent // 100)).bit_length()}:
        groups = max(1, (1 << power) // (2 * GROUP_SHINGLES))
        members: dict[int, list[int]] = {}
        safe = n - len(shared)  # shingles that no other node has come first and cannot match
        for shingle in map(int, shared):
            if safe > allowed:
                break
            h = shingle & ((1 << HASH_BITS) - 1)
            if shingle >> HASH_BITS <= RARE:
                found.add(h)
                safe += 1
                continue
            group = members.setdefault(h % groups, [])
            found.update(hash((power, *sorted((h, other)))) for other in group)
            safe += bool(group)
            group.append(h)
    return list(found)


def _parities(shingles: Column) -> Column:
    """A parity sketch of each set: one bit per residue of the hashes, set if an odd number of hashes have it."""
    bits = 64 * SKETCH_WORDS

    @F.pandas_udf("array<long>")
    def sketch(sets: pd.Series) -> pd.Series:
        residues = sets.map(lambda s: np.asarray(s).view(np.uint64) % np.uint64(bits))
        return residues.map(lambda r: np.packbits(np.bincount(r.view(np.int64), minlength=bits) % 2 == 1).view(np.int64))
    return sketch(shingles)


def _sketches_near(percent: int) -> Column:
    """False only if two sets are not similar: each bit in which their sketches differ is a shingle that one set lacks."""
    differing = sum((F.bit_count(F.get("am", F.lit(k)).bitwiseXOR(F.get("bm", F.lit(k)))) for k in range(SKETCH_WORDS)),
                    F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col("an") + F.col("bn"))


def _possible(percent: int) -> Column:
    """Whether two nodes can be similar, given sizes and how many shingles each has for itself."""
    common = F.least(F.col("an") - F.col("au"), F.col("bn") - F.col("bu"))
    return 100 * common >= percent * (F.col("an") + F.col("bn") - common)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    whole = sets.select("node", "shingles")  # the same on both sides, so that it is shuffled once
    first = pairs.select(F.col("a").alias("node"), "b").distinct().join(whole, "node")
    both = (first.select(F.col("node").alias("a"), F.col("shingles").alias("sa"), F.col("b").alias("node"))
            .join(whole, "node").select("a", "sa", F.col("node").alias("b"), F.col("shingles").alias("sb")))
    common = both.select("a", "b", F.size("sa").alias("na"), F.size("sb").alias("nb"),
                         F.size(F.array_intersect("sa", "sb")).alias("common"))
    return common.where(100 * F.col("common") >= percent * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def _likely(firsts: DataFrame, percent: int) -> DataFrame:
    """One doc_id of each node that shares enough of its first shingles with others to have a link."""
    nodes = firsts.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    first = nodes.select("node", F.explode("shingles").alias("h"))
    repeated = first.groupBy("h").agg(F.count("*").alias("df")).where("df > 1").select("h")
    hits = first.join(repeated, "h").groupBy("node").agg(F.count("*").alias("hits"))
    missing = F.floor(F.ceil(F.col("n") * percent / 100) * (100 - percent) / 100)  # of the smallest similar node
    return (nodes.select("node", "n", "doc_id").join(hits, "node")
            .where(F.col("hits") >= F.floor(missing / 2) + 2).select("doc_id").distinct().checkpoint())


def _indexed(sets: DataFrame, percent: int) -> DataFrame:
    """(node, n, own, entry): the index entries of each node, and how many of its shingles no other node has."""
    each = sets.select("node", F.explode("shingles").alias("h"))
    shared = each.groupBy("h").agg(F.count("*").alias("df")).where("df > 1")
    packed = F.shiftleft(F.least("df", F.lit(1 << 14)), HASH_BITS) + F.shiftrightunsigned("h", 64 - HASH_BITS)
    ranked = each.join(shared, "h").groupBy("node").agg(
        F.sort_array(F.collect_list(packed)).alias("shared")).join(sets.select("node", "n"), "node")
    ranked = ranked.withColumn("own", F.col("n") - F.size("shared")).where(
        F.col("own") <= F.floor(F.col("n") * (100 - percent) / 100))
    return ranked.select("node", "n", "own", F.explode(_index_entries(percent)).alias("entry")).checkpoint()


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id that links lead to, where a link means
    that at least `percent` (above 50) of two documents' shingles are common.  Documents
    without words link with nothing.  Repeated rows are returned as often as they come.
    """
    save_resources(docs.sparkSession)
    firsts = _sets(docs, width, 100 - percent).persist()
    sizes = firsts.select("doc_id", "n", "node").checkpoint()
    likely = _likely(firsts, percent)
    firsts.unpersist()

    texts = _packed(docs).join(likely, "doc_id").distinct()
    sets = _sets(texts, width, None).select("node", "n", "shingles").persist()
    index = _indexed(sets, percent)

    typical = index.groupBy("entry").agg(F.min(F.struct("own", "node", "n")).alias("t"), F.count("*").alias("m"))
    pairs = (index.join(typical.where("m > 1"), "entry").where("node <> t.node")
             .select(F.col("t.node").alias("a"), F.col("t.n").alias("an"), F.col("t.own").alias("au"),
                     F.col("node").alias("b"), F.col("n").alias("bn"), F.col("own").alias("bu")))
    links = _verified(pairs.where(_possible(percent)), sets, percent).checkpoint()
    roots = connected_components(links)

    placed = index.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_entries = placed.groupBy("entry").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    rest = placed.join(open_entries.select("entry"), "entry").checkpoint()
    sketches = sets.join(rest.select("node").distinct(), "node", "left_semi").select(
        "node", _parities(F.col("shingles")).alias("marks"))
    rest = rest.join(sketches, "node")

    def side(name: str) -> DataFrame:
        return rest.select("entry", *[F.col(c).alias(f"{name}{k}") for k, c in (
            ("", "node"), ("n", "n"), ("u", "own"), ("r", "root"), ("m", "marks"))])

    candidates = side("a").join(side("b"), "entry").where(
        (F.col("ar") < F.col("br")) & _possible(percent) & _sketches_near(percent))
    more = _verified(candidates, sets, percent).checkpoint()
    sets.unpersist()
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    members = sizes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    # Stored first, so that the join meets plain shuffles and can split the members of one large group.
    lowest = (members.where("root IS NOT NULL").groupBy(F.col("root").alias("of"))
              .agg(F.min("doc_id").alias("component_id")).checkpoint())
    return members.join(lowest, F.col("root") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group the document with the smallest id stays, once.

    Documents are told apart by id and text together, so different texts never replace each other
    where ids are null or repeated.  Null ids come last.
    """
    chosen, place = fresh_name(docs.columns, "chosen"), fresh_name(docs.columns, "place")
    key = F.xxhash64("doc_id", "text")
    groups = similar_groups(docs.select(key.alias("doc_id"), "text"), width, percent).select(
        F.col("doc_id").alias("_key"), "component_id").distinct()
    ids = docs.select(key.alias("_key"), "doc_id").distinct()
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = ids.join(groups, "_key").groupBy("component_id").agg(best.alias("best")).select(F.col("best._key").alias(chosen))
    first = F.row_number().over(Window.partitionBy(chosen).orderBy(F.length("text")))
    return (docs.join(kept, key == F.col(chosen)).withColumn(place, first).where(F.col(place) == 1)
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"), width=3, percent=90)
