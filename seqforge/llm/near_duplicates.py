"""Near-duplicate documents by circulant MinHash.

Two permutations make a whole signature: shingles are placed by the first, and
the second, shifted by one more place for every coordinate, ranks them.  Texts
that agree on all coordinates of a band share a bucket.

Texts with equal shingle sets are one class and act through their first member.
In every bucket, each class is compared with one hub, the member whose bands are
shared most, which in a family of edited copies is their common source.  So the
comparisons grow with the documents, not with the pairs.  Buckets that still
hold separate components afterwards are compared in full, in blocks.  Every link
is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.text import read_table, utf8
from seqforge.operators.components import connected_components
from seqforge.session import staged

BANDS, BAND_ROWS = 24, 5
COORDINATES = BANDS * BAND_ROWS
BLOCK_ROWS = 512
_PLACES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


@lru_cache(maxsize=1)
def _known_words() -> _WordHashes:
    return _WordHashes()


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Where the first permutation places a shingle, and for each place the ranks under all shifts of the second."""
    draw = np.random.default_rng(20)
    place, rank = draw.permutation(_PLACES).astype("u4"), draw.permutation(_PLACES).astype("u4")
    return place, sliding_window_view(np.concatenate([rank, rank[:COORDINATES - 1]]), COORDINATES)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one shingle, a blank one none."""
    words = text.lower().split()
    hashes = np.fromiter(map(_known_words().__getitem__, words), "u8", len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    mixed = np.full(len(words) - size + 1, size, "u8")
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(words) - size + 1 + k]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    place, ranks = _permutations()
    at = place[(shingles >> np.uint64(44)).astype("u4")]
    least = np.full(COORDINATES, _PLACES, "u4")
    for begin in range(0, len(at), 2048):
        np.minimum(least, ranks[at[begin:begin + 2048]].min(axis=0), out=least)
    return least


def signed_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands, sketch``; the last three are null for texts without words.

    ``sketch`` has one byte per coordinate.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, shingle_words)
                if not len(shingles):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                coordinates = signature(shingles)
                bands = [xxhash.xxh3_64_intdigest(coordinates[k * BAND_ROWS:(k + 1) * BAND_ROWS].tobytes(), k) - (1 << 63)
                         for k in range(BANDS)]
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands,
                             coordinates.astype("u1").tobytes()))
            frame = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "bands", "sketch"])
            yield frame.astype({"doc_id": "Int64"})

    return (docs.select("doc_id", utf8(F.col("text")).alias("text"))
            .mapInPandas(sign, "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch binary"))


def linked(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose shingle sets have at least ``percent`` % of their union in common."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, other = None, None
        for batch in batches:
            holds = []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if b != last:
                    last, other = b, shingle_set(text_b, shingle_words)
                holds.append(linked(shingle_set(text_a, shingle_words), other, percent))
            yield batch.loc[holds, ["a", "b"]]

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", utf8(F.col("text")).alias("text"))
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket, doc_id, held``: the members of every bucket with more than one."""
    members = classes.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    return staged(members.join(sizes, "bucket"), "shared-buckets")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """``a, b``: each document with the hub of each of its buckets."""
    fame = shared.groupBy("doc_id").agg(F.sum("held").alias("fame"))
    hubs = (shared.join(fame, "doc_id").groupBy("bucket")
            .agg(F.max(F.struct("fame", (-F.col("doc_id")).alias("least"))).alias("top"))
            .select("bucket", (-F.col("top.least")).alias("b")))
    return shared.join(hubs, "bucket").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def other_links(shared: DataFrame, parts: DataFrame, classes: DataFrame, docs: DataFrame,
                shingle_words: int, percent: int) -> DataFrame:
    """``a, b``: links between documents of one bucket that ``parts(node, component)`` leaves apart.

    Large buckets are cut into blocks, and every two blocks are compared in a
    task of their own.  A pair is passed over only if its sketches lie four
    standard errors below the limit, or if links found before connect it, so a
    task returns fewer links than it has documents.
    """
    members = (shared.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = (members.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"),
                                           F.count("*").alias("held"))
             .where("first <> last").select("bucket", F.ceil(F.col("held") / BLOCK_ROWS).cast("int").alias("blocks")))
    dealt = (members.join(split, "bucket").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "doc_id", "component"))
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", utf8(F.col("text")).alias("text"))
    limit = percent / 100
    least = COORDINATES * (limit - 4 * (limit * (1 - limit) / COORDINATES) ** 0.5)

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ids, blocks = group["doc_id"].tolist(), group["block"].to_numpy()
        sketches = np.frombuffer(b"".join(group["sketch"]), "u1").reshape(len(group), COORDINATES)
        sets = [shingle_set(text, shingle_words) for text in group["text"]]
        sizes, parts = np.array([len(s) for s in sets]), group["component"].to_numpy().copy()
        found = []
        for at in np.flatnonzero(blocks == key[1]).tolist():
            near = ((parts != parts[at]) & (blocks == key[2]) & (100 * np.minimum(sizes, sizes[at]) >= percent * np.maximum(sizes, sizes[at]))
                    & ((sketches == sketches[at]).sum(axis=1) >= least))
            for other in np.flatnonzero(near).tolist():
                if parts[other] != parts[at] and linked(sets[at], sets[other], percent):
                    parts[parts == parts[other]] = parts[at]
                    found.append((ids[at], ids[other]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="i8")

    return (dealt.join(classes.select("doc_id", "sketch"), "doc_id").join(texts, "doc_id")
            .groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long").distinct())


def duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Documents are linked if their sets of ``shingle_words``-word shingles have
    ``percent`` % of their union in common. A component is all documents that
    links connect, named by its smallest doc_id, which alone is kept. Null and
    blank texts are linked with nothing, and rows without a doc_id are kept.
    """
    signed = staged(signed_documents(docs, shingle_words), "signatures")
    classes = staged(signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
                     .agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first")).select("set_id", "first.*"), "classes")
    shared = shared_buckets(classes)
    parts = staged(connected_components(confirmed(hub_pairs(shared), docs, shingle_words, percent)), "components")
    more = other_links(shared, parts, classes, docs, shingle_words, percent)
    parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    placed = classes.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(placed, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, columns unchanged.

    It is the one with the smallest doc_id.  Where rows share a doc_id or have
    none, each row is a document of its own, and the first one written stays.
    """
    ids = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if not ids.isEmpty():
        rows = staged(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct("*").alias("row")), "rows")
        return _first_of_each(rows, shingle_words, percent).select("row.*")
    return _first_of_each(docs, shingle_words, percent)


def _first_of_each(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    surplus = duplicate_groups(docs, shingle_words, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    return duplicate_groups(read_table(spark, base_dir, "documents").select("doc_id", "text"), shingle_words=4)
