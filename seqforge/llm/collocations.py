"""Phrases that occur more often than their parts suggest, counted by prefix-free parsing.

Texts are cut into chunks where a word's hash says so, whatever surrounds it, so
passages that recur give the same chunks.  Neighbouring chunks overlap by one
word less than the longest phrase.  Phrases are counted inside each distinct
chunk, times the chunk's frequency; a phrase belongs to the chunk in whose part
before the overlap it starts, so none counts twice.

A phrase can only be frequent if its parts are.  Each pass over the distinct
chunks therefore leaves out phrases with a rare part, which it knows from a
filter of fixed size.  The filter may let a rare one pass, which then is counted
for nothing, but never holds back a frequent one.  While they are counted, phrases
are rows of 64-bit word hashes; only frequent ones are spelled out again.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.llm.text import read_table, utf8
from seqforge.session import staged

LONGEST = 4
CHUNK_WORDS = 16
FILTER_BITS = 24
_HELD_ROWS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STOPS = re.compile(rb"[.,;:!?\x0A-\x0D]")


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > _HELD_ROWS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word, 42)  # Spark's xxhash64
        return found


def distinct_chunks(docs: DataFrame) -> DataFrame:
    """``lang, chunk, starts, held``: each distinct chunk of ``docs(lang, text)``, and how often it occurs.

    Phrases of a chunk start at its first ``starts`` words; the others belong to the next chunk.
    Rows with 0 ``starts`` are single words, with their number in all texts.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held, single = _WordHashes(), defaultdict(int), defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts = single[lang]
                for piece in _STOPS.split(text.lower()):
                    words = piece.split()
                    counts.update(words)
                    cuts = [at for at, word in enumerate(words) if at and hashes[word] % CHUNK_WORDS == 0]
                    for begin, end in zip([0, *cuts], [*cuts, len(words)]):
                        if end > begin:
                            held[lang, b" ".join(words[begin:end + LONGEST - 1]), end - begin] += 1
                if len(held) + len(counts) > _HELD_ROWS:
                    yield from rows(held, single)
                    held.clear()
                    single.clear()
        yield from rows(held, single)

    def rows(held: dict, single: dict) -> Iterator[pd.DataFrame]:
        frame = pd.DataFrame(held.keys(), columns=["lang", "chunk", "starts"])
        yield frame.assign(held=np.fromiter(held.values(), "i8", len(held)))
        for lang, counts in single.items():
            yield pd.DataFrame({"lang": lang, "chunk": list(counts), "starts": 0,
                                "held": np.fromiter(counts.values(), "i8", len(counts))})

    found = (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8(F.col("text")).alias("text"))
             .mapInPandas(parse, "lang string, chunk binary, starts long, held long"))
    return found.groupBy("lang", "chunk", "starts").agg(F.sum("held").alias("held"))


def filter_slots(langs: np.ndarray, hashes: np.ndarray, words: int) -> np.ndarray:
    """The filter's bit for every run of ``words`` words; both arrays have one hash a word."""
    mixed = langs[:len(hashes) - words + 1]
    for k in range(words):
        mixed = (mixed ^ hashes[k:len(hashes) - words + 1 + k]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype("i8")


def frequent_filter(phrases: DataFrame, words: int) -> np.ndarray:
    """One bit for each slot of ``phrases(lang, phrase)``, of ``words`` words each; its size doesn't depend on their number."""
    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            flat = [word for phrase in batch["phrase"] for word in phrase.split(b" ")]
            hashes = np.fromiter(map(known.__getitem__, flat), "u8", len(flat))
            langs = np.fromiter((known[lang.encode()] for lang in batch["lang"]), "u8", len(batch))
            found = filter_slots(np.repeat(langs, words), hashes, words)[::words]
            yield pd.DataFrame({"at": found >> 6, "bit": found & 63})

    held = (phrases.select("lang", F.col("phrase").cast("binary").alias("phrase")).mapInPandas(slots, "at int, bit int")
            .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    found = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    found[held["at"]] = held["bits"]
    return found.view("u1")


def phrase_counts(chunks: DataFrame, words: DataFrame, sizes: tuple[int, ...], at_least: int, parts: int,
                  bits: np.ndarray) -> DataFrame:
    """``lang, phrase, f``: phrases of ``sizes`` words that occur ``at_least`` times in distinct ``chunks``.

    Only those whose runs of ``parts`` words are all in the filter ``bits`` are
    counted.  ``words(lang, phrase)`` has all words of frequent phrases.
    """
    places = [f"w{n}" for n in range(max(sizes))]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, waiting, held = _WordHashes(), [], 0
        for batch in batches:
            waiting += passing(batch, known)
            held = sum(map(len, waiting)) if len(waiting) % 16 == 0 else held
            if held > _HELD_ROWS:
                yield summed(np.concatenate(waiting))
                waiting, held = [], 0
        if waiting:
            yield summed(np.concatenate(waiting))

    def passing(batch: pd.DataFrame, known: _WordHashes) -> Iterator[np.ndarray]:
        """Rows of a language's hash, the hashes of a phrase's words (0 after the last) and its frequency."""
        split = [chunk.split(b" ") for chunk in batch["chunk"]]
        lengths = np.fromiter(map(len, split), "i8", len(split))
        total = int(lengths.sum())
        if total <= parts:
            return
        hashes = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), "u8", total)
        place, ends = np.arange(total), np.cumsum(lengths)
        left = np.repeat(ends, lengths) - place  # words from here to the end of the chunk
        own = place < np.repeat(ends - lengths + batch["starts"].to_numpy(), lengths)
        langs = np.repeat(np.fromiter((known[lang.encode()] for lang in batch["lang"]), "u8", len(batch)), lengths)
        held = np.repeat(batch["held"].to_numpy(), lengths)
        slots = filter_slots(langs, hashes, parts)
        good = (bits[slots >> 3] >> (slots & 7).astype("u1") & 1).astype(bool)
        for size in range(parts + 1, max(sizes) + 1):
            good = good[:-1] & good[1:]  # both phrases of size - 1 words inside
            if size in sizes:
                at = np.flatnonzero(good & (own & (left >= size))[:len(good)])
                found = np.zeros((len(at), len(places) + 2), "i8")
                found[:, 0], found[:, -1] = langs[at].view("i8"), held[at]
                for n in range(size):
                    found[:, n + 1] = hashes[at + n].view("i8")
                yield found

    def summed(found: np.ndarray) -> pd.DataFrame:
        mixed = np.zeros(len(found), "u8")
        for column in found.T[:-1]:
            mixed = (mixed ^ column.astype("u8")) * _MIX
            mixed ^= mixed >> np.uint64(29)
        found = found[np.argsort(mixed)]
        first = np.flatnonzero(np.r_[True, (found[1:, :-1] != found[:-1, :-1]).any(axis=1)][:len(found)])
        frame = pd.DataFrame(found[first, :-1], columns=["in_lang", *places])
        return frame.assign(f=np.add.reduceat(found[:, -1], first) if len(first) else first)

    schema = ", ".join(f"{name} long" for name in ["in_lang", *places, "f"])
    found = (chunks.where("starts > 0").select("lang", "chunk", "starts", "held").mapInPandas(count, schema)
             .groupBy("in_lang", *places).agg(F.sum("f").alias("f")).where(F.col("f") >= at_least))
    # Spell the phrases out, a word at a time.
    spelled = words.select(F.xxhash64("lang").alias("in_lang"), F.xxhash64("phrase").alias("hash"), "lang", "phrase")
    for n, place in enumerate(places):
        word = spelled.select("in_lang", F.col("hash").alias(place), F.col("phrase").alias(f"word{n}"),
                              *(["lang"] if n == 0 else []))
        found = found.join(word, ["in_lang", place], "inner" if n < min(sizes) else "left")
    return found.select("lang", F.concat_ws(" ", *[f"word{n}" for n in range(len(places))]).alias("phrase"), "f")


def scored(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of all phrases of two words or more in ``counts(lang, phrase, f)``, at their worst cut.

    The score of a cut is 2,000,000 times the phrase's count by its two parts'
    counts together, rounded down.  Of equal cuts, the one with the shorter first
    part counts.
    """
    words = F.split("phrase", " ")
    size = F.size(words)
    cuts = (counts.where(size > 1).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"),
                                          F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ").alias("rest")))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    worst = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    return worst.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def without_fragments(phrases: DataFrame, percent: int = 80) -> DataFrame:
    """``phrases(lang, phrase, a, ...)`` but for those that mostly occur inside one longer phrase among them.

    Those are phrases that some longer one contains, with at least ``percent`` % of their count.
    """
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: F.array_join(F.slice("words", at, n), " "))))
    inside = (phrases.select("lang", words.alias("words"), "a").where(F.size("words") > 2)
              .select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    mostly = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * {percent}")
    return (phrases.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(mostly, F.lit(False))).drop("longer"))


def collocations(docs: DataFrame, top: int = 2000, at_least: int = 30) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of ``docs(lang, text)``.

    Phrases have two to four words, without a stop or line break between them, and
    occur ``at_least`` times (``a``).  ``l`` and ``r`` count their two parts, ``n``
    all words of the language.  Null texts have no words, and a null language is
    ``und``.  Equal scores are ranked by count, then by the phrase's bytes.
    """
    chunks = staged(distinct_chunks(docs), "chunks")
    words = staged(chunks.where((F.col("starts") == 0) & (F.col("held") >= at_least))
                   .select("lang", F.col("chunk").cast("string").alias("phrase"), F.col("held").alias("f")), "frequent-words")
    pairs = staged(phrase_counts(chunks, words, (2,), at_least, 1, frequent_filter(words, 1)), "frequent-pairs")
    longer = phrase_counts(chunks, words, tuple(range(3, LONGEST + 1)), at_least, 2, frequent_filter(pairs, 2))
    counts = words.union(pairs).union(staged(longer, "frequent-phrases"))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("held") * F.col("starts")).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = without_fragments(scored(counts)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                            F.col("score").cast("long").alias("score"))


def collocation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of every language of the document table."""
    return collocations(read_table(spark, base_dir, "documents"))
