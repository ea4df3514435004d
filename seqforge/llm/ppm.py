"""Score documents by prediction by partial matching (PPM) over bytes.

The model predicts a text byte by byte.  The longest context is the language and
the word so far; where that context never met the next byte, the model pays an
escape and falls back to the last two bytes, the last one, none, and in the end
to equal chances, leaving out the bytes that the longer contexts would have
shown.  The trie is trained on the whole corpus.  On top of it, an adaptive part
lets each document predict its own words again.

A word's first byte is also predicted from the last two bytes of the word before,
so a text scores better than its words in another order.  The other bytes depend on
their word and language alone.  So every distinct word is scored once, in groups that
share their first bytes, and the scores are joined back to blocks of documents, where
the first bytes' chances are set right.  No task ever holds the vocabulary of more than
a block.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.llm.text import read_table, utf8
from seqforge.session import staged

END = b"\n"  # the end of a text, counted as a word
HEAD = 4  # first bytes that the words of one group share
DEPTH = 24  # longest context
ADAPTIVE = 3000.0  # how many words the trained model weighs against the document's own
GROUP_WORDS = 200_000


def tokenized(docs: DataFrame, learn: Column) -> DataFrame:
    """Documents as word numbers, and the words behind the numbers, block by block.

    A row is a document (``block, doc_id, learn, lang, tokens``), its word numbers packed
    in order; or one of the block's words (``block, number, lang, word, seen, edge``);
    or a joint of two words (``block, lang, seen, edge``), its last bytes before and
    first byte behind.  ``seen`` counts the occurrences to learn from.
    """
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block, numbers = random.getrandbits(62), count()
            known: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(numbers.__next__))
            tokens = []
            for lang, text in zip(batch["lang"], batch["text"]):
                words = text.lower().split()
                words.append(END)
                tokens.append(np.fromiter(map(known[lang].__getitem__, words), "<i4", len(words)))
            size = next(numbers)
            learnt = [t for t, use in zip(tokens, batch["learn"]) if use]
            seen = np.bincount(np.concatenate(learnt), minlength=size) if learnt else np.zeros(size, "i8")
            yield pd.DataFrame({"block": block, "doc_id": batch["doc_id"].astype("Int64"), "learn": batch["learn"],
                                "tokens": list(map(packed, tokens)), "number": None, "lang": batch["lang"], "word": None,
                                "seen": None, "edge": None})
            edges = np.zeros(size, "i4")
            for lang, words in known.items():
                at = np.fromiter(words.values(), "i4", len(words))
                edges[at] = [int.from_bytes((b" " + word)[-2:] + word[:1], "big") for word in words]
                yield pd.DataFrame({"block": block, "doc_id": None, "learn": None, "tokens": None, "number": at,
                                    "lang": lang, "word": list(words), "seen": seen[at], "edge": edges[at]})
            for lang in known:
                used = [joints(edges[t]) for t, own, use in zip(tokens, batch["lang"], batch["learn"]) if use and own == lang]
                edge, n = np.unique(np.concatenate(used), return_counts=True) if used else ([], [])
                yield pd.DataFrame({"block": block, "doc_id": None, "learn": None, "tokens": None, "number": None,
                                    "lang": lang, "word": None, "seen": n, "edge": edge})

    rows = docs.select("doc_id", learn.alias("learn"), F.coalesce("lang", F.lit("")).alias("lang"),
                       utf8(F.col("text")).alias("text"))
    return staged(rows.mapInPandas(number, "block long, doc_id long, learn boolean, tokens binary, "
                                           "number int, lang string, word binary, seen long, edge int"), "ppm-blocks", "zstd")


def packed(tokens: np.ndarray) -> bytes:
    """Word numbers with their first bytes together, then their second ones and so on, compressed."""
    return zlib.compress(tokens.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), 1)


def unpacked(tokens: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(tokens), "u1").reshape(4, -1).T).view("<u4").ravel().astype("i4")


def joints(edges: np.ndarray) -> np.ndarray:
    """For each word of a text, the last two bytes before it and its first byte; the end of a text precedes the first."""
    before = np.concatenate([[int.from_bytes(b" " + END, "big")], edges[:-1] >> 8])
    return before << 8 | edges & 0xFF


class ShortContexts(dict):
    """log10 chance of a byte after at most two others, by ``first << 16 | second << 8 | byte``.

    At most 256 ** 3 counts, however large the corpus.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        super().__init__()
        self.orders: list[dict[int, dict[int, int]]] = []
        for keep in (0xFFFF, 0xFF, 0):
            contexts: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
            for code, n in zip(codes.tolist(), counts.tolist()):
                contexts[code >> 8 & keep][code & 0xFF] += n
            self.orders.append({c: dict(s) for c, s in contexts.items()})

    def chance(self, code: int, excluded: set[int], longest: int = 2) -> float:
        """The byte's chance in at most the ``longest`` last bytes of its context, but for the ``excluded`` bytes."""
        total, byte = 0.0, code & 0xFF
        excluded = set(excluded)
        for contexts, keep in list(zip(self.orders, (0xFFFF, 0xFF, 0)))[2 - longest:]:
            left = {b: n for b, n in contexts.get(code >> 8 & keep, {}).items() if b not in excluded}
            if not left:
                continue
            n = sum(left.values())
            escape = len(left) / (len(left) + 4 * n)
            if byte in left:
                return total + math.log10((1 - escape) * left[byte] / n)
            total += math.log10(escape)
            excluded |= left.keys()
        return total - math.log10(max(1, 256 - len(excluded)))

    def __missing__(self, code: int) -> float:
        found = self[code] = self.chance(code, set())
        return found

    def code(self, text: bytes, at: int) -> int:
        """The byte at ``at`` behind its context, in a word that starts after two blanks."""
        padded = b"  " + text[max(0, at - 2):at + 1]
        return int.from_bytes(padded[-3:], "big")


class Joints(ShortContexts):
    """log10 of how much likelier a word's first byte is behind the last two bytes of another word than anywhere."""

    def __missing__(self, code: int) -> float:
        found = self[code] = self.chance(code, set()) - self.chance(code, set(), 0)
        return found


def short_counts(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct words of ``words(word)`` hold each run of three bytes, blanks around them."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flat = np.frombuffer(b"  " + b"  ".join(batch["word"]) + b"  ", "u1").astype("i4")
            codes = flat[:-2] << 16 | flat[1:-1] << 8 | flat[2:]
            inner = ~((flat[1:-1] == 32) & (flat[:-2] != 32))  # not the second blank after a word
            code, n = np.unique(codes[inner], return_counts=True)
            yield pd.DataFrame({"code": code, "n": n})

    rows = words.select("word").mapInPandas(tally, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    return rows["code"].to_numpy("i8"), rows["n"].to_numpy("i8")


def trie_scores(words: list[bytes], seen: np.ndarray, first: int, short: ShortContexts) -> np.ndarray:
    """log10 chance of each word's bytes from position ``first`` on, in the trie of all ``words``.

    ``words`` are sorted, distinct, and closed by a blank unless they are cut;
    ``seen`` are their counts, 0 for those that only the scored texts hold.
    """
    n, lengths = len(words), np.fromiter(map(len, words), "i8", len(words))
    width = min(DEPTH, int(lengths.max()))
    flat = np.frombuffer(b"".join(w[:width].ljust(width, b"\0") for w in words), "u1").reshape(n, width)
    shared = np.zeros(n, "i8")  # leading bytes in common with the word before
    shared[1:] = np.cumprod(flat[1:] == flat[:-1], axis=1).sum(axis=1)
    shared[0] = -1
    total, lost = np.zeros(n), np.full(n, np.iinfo("i8").max)

    def groups(depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(shared < depth)
        starts = starts if len(starts) and starts[0] == 0 else np.concatenate([[0], starts])
        return starts, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n))), np.add.reduceat(seen, starts)

    own = groups(first)
    for depth in range(first, width):
        node_starts, node, node_seen = own
        own = child_starts, child, child_seen = groups(depth + 1)
        open_ends = (lengths[child_starts] > depth) & (child_seen > 0)
        symbols = np.bincount(node[child_starts][open_ends], minlength=len(node_starts))
        met, after = node_seen[node], child_seen[child]
        escape = symbols[node] / np.maximum(symbols[node] + 4.0 * met, 1)
        alive = (lengths > depth) & (lost > depth)
        known = alive & (after > 0)
        total[known] += np.log10((1 - escape[known]) * after[known] / met[known])
        for at in np.flatnonzero(alive & (after == 0)).tolist():
            lost[at], code = depth + 1, short.code(words[at], depth)
            if met[at]:
                begin = node_starts[node[at]]
                end = node_starts[node[at] + 1] if node[at] + 1 < len(node_starts) else n
                inside = flat[begin:end, depth][child_seen[child[begin:end]] > 0]
                total[at] += math.log10(escape[at]) + short.chance(code, set(np.unique(inside).tolist()))
            else:
                total[at] += short[code]
    for at in np.flatnonzero(lengths > np.minimum(lost, width)).tolist():
        word = words[at]
        total[at] += sum(short[short.code(word, k)] for k in range(min(int(lost[at]), width), len(word)))
    return total


def word_scores(words: DataFrame) -> DataFrame:
    """``lang, word, chance`` (log10) for every row of ``words(lang, word, seen)``."""
    short = ShortContexts(*short_counts(words.where("seen > 0")))
    closed = words.withColumn("word", F.concat("word", F.lit(b" "))).withColumn("head", F.substring("word", 1, HEAD))

    def score(rows: pd.DataFrame, first: int) -> pd.DataFrame:
        parts = []
        for _, part in rows.groupby("lang"):
            part = part.sort_values("word")
            parts.append(part.assign(chance=trie_scores(part["word"].tolist(), part["seen"].to_numpy("i8"), first, short)))
        return pd.concat(parts)[["lang", "word", "chance"]]

    heads = (closed.groupBy("lang", "head").agg(F.sum("seen").alias("seen")).withColumnRenamed("head", "word")
             .groupBy("lang").applyInPandas(lambda rows: score(rows, 0), "lang string, word binary, chance double")
             .select("lang", F.col("word").alias("head"), F.col("chance").alias("head_chance")))
    slots = max(1, math.ceil(words.count() / GROUP_WORDS))
    tails = (closed.select("lang", "word", "seen", F.pmod(F.xxhash64("lang", "head"), F.lit(slots)).alias("slot"))
             .groupBy("slot").applyInPandas(lambda rows: score(rows, HEAD), "lang string, word binary, chance double"))
    return (tails.withColumn("head", F.substring("word", 1, HEAD)).join(heads, ["lang", "head"])
            .select("lang", F.expr("substring(word, 1, octet_length(word) - 1)").alias("word"),
                    (F.col("chance") + F.col("head_chance")).alias("chance")))


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of
    ``docs(doc_id, text, lang)``, learning from the rows where ``learn`` holds.

    ``score`` is the log10 chance of the text and its end. ``base_score`` is that
    of a smoothed word frequency model. Null and empty texts are the end alone;
    a null language is a language of its own.
    """
    blocks = tokenized(docs, learn)
    entries = blocks.where("word IS NOT NULL")
    by_word = Window.partitionBy("word")
    words = staged(entries.repartition("word").groupBy("word", "lang").agg(F.sum("seen").alias("seen"))
                   .withColumn("all_seen", F.sum("seen").over(by_word))
                   .withColumn("first", F.min("lang").over(by_word) == F.col("lang")), "ppm-words", "zstd")
    n, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.expr("first AND all_seen > 0"))).first()
    scored = words.select("lang", "word", "all_seen").join(word_scores(words.select("lang", "word", "seen")), ["lang", "word"])
    numbered = entries.select("block", "number", "edge", "lang", "word").join(scored, ["lang", "word"]).select(
        F.col("block").alias("part"), "number", "edge", "all_seen", F.col("chance").cast("float"))
    # At most 256 ** 3 counts for each language, however large the corpus.
    met = (blocks.where("word IS NULL AND tokens IS NULL").groupBy("lang", "edge").agg(F.sum("seen").alias("n")).toPandas())
    behind = {lang: Joints(rows["edge"].to_numpy(), rows["n"].to_numpy()) for lang, rows in met.groupby("lang")}
    unmet = Joints(np.zeros(0, "i8"), np.zeros(0, "i8"))

    def add_up(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(known["number"].to_numpy())
        seen = known["all_seen"].to_numpy("i8")[order]
        base = np.log10((seen + 0.1) / (n + 0.1 * (distinct + 1)))
        chance, edges = known["chance"].to_numpy("f8")[order], known["edge"].to_numpy("i4")[order]
        rows = []
        for lang, tokens in zip(texts["lang"], map(unpacked, texts["tokens"])):
            places = np.arange(len(tokens))
            by_word = np.argsort(tokens, kind="stable")
            again = np.empty(len(tokens), "i8")  # how often the text had the word before
            again[by_word] = places - np.maximum.accumulate(np.where(np.diff(tokens[by_word], prepend=-1) != 0, places, 0))
            behind_word = np.fromiter(map(behind.get(lang, unmet).__getitem__, joints(edges[tokens]).tolist()), "f8", len(tokens))
            prior = ADAPTIVE * 10 ** (chance[tokens] + behind_word)
            score = np.log10(again + prior).sum() - np.log10(places + ADAPTIVE).sum()
            rows.append((len(tokens), int((seen[tokens] > 0).sum()), n, float(base[tokens].sum()), float(score)))
        found = pd.DataFrame(rows, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score"])
        found.insert(0, "doc_id", texts["doc_id"].astype("Int64").to_numpy())
        found.insert(1, "held_out", ~texts["learn"].to_numpy(bool))
        return found

    texts = blocks.where("tokens IS NOT NULL").select("block", "doc_id", "learn", "lang", "tokens")
    return texts.groupBy("block").cogroup(numbered.groupBy("part")).applyInPandas(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of the corpus."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
