"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

Cuts fall between tokens, which are runs of A-Z and a-z, or any other single
character.  A text's token boundaries are kept as a compressed set: positions
are grouped by their upper bits into containers, each stored as a sorted array,
a bitmap or runs, whichever is smallest.  The k-th boundary is found through the
containers' cumulative sizes and a search inside one container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.text import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_LOW_BITS = 16
_BITMAP_BYTES = 1 << (_LOW_BITS - 3)


class ArrayContainer:
    def __init__(self, low: np.ndarray):
        self.low = low.astype("u2")

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << _LOW_BITS, bool)
        bits[low] = True
        self.bytes = np.packbits(bits)
        self.held = np.cumsum(np.bitwise_count(self.bytes), dtype="i8")

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.held, rank, side="right"))
        inside = rank - (int(self.held[at - 1]) if at else 0)
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bytes[at:at + 1]))[inside])


class RunContainer:
    def __init__(self, low: np.ndarray, breaks: np.ndarray):
        self.first = low[np.concatenate([[0], breaks])].astype("u2")
        self.held = np.append(breaks, len(low))

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.held, rank, side="right"))
        return int(self.first[run]) + rank - (int(self.held[run - 1]) if run else 0)


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted positions below 65,536."""
    breaks = np.flatnonzero(np.diff(low) > 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(low), _BITMAP_BYTES):
        return RunContainer(low, breaks)
    return ArrayContainer(low) if 2 * len(low) <= _BITMAP_BYTES else BitmapContainer(low)


class BoundarySet:
    """A set of positions that finds its k-th smallest."""

    def __init__(self, positions: np.ndarray):
        high = positions >> _LOW_BITS
        starts = np.concatenate([[0], np.flatnonzero(np.diff(high)) + 1, [len(positions)]])
        self.high = high[starts[:-1]]
        self.held = starts[1:]
        self.containers = [container(positions[a:b] & ((1 << _LOW_BITS) - 1)) for a, b in zip(starts, starts[1:])]

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.held, rank, side="right"))
        before = int(self.held[at - 1]) if at else 0
        return (int(self.high[at]) << _LOW_BITS) + self.containers[at].select(rank - before)


def boundaries(text: str) -> np.ndarray:
    """0 and the end of every token of ``text``, in code points."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = ((points | 32) - np.uint32(97)) < 26
    ends = np.ones(len(points), bool)
    ends[:-1] = ~(letter[:-1] & letter[1:])
    return np.concatenate([[0], np.flatnonzero(ends) + 1])


def cut(text: str, draws: list[int], plain_percent: int, suffix_first_percent: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text, with four draws for its cuts and form."""
    found = boundaries(text)
    n = len(found) - 1
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_percent:
        return n, PLAIN, None, None, text
    places = BoundarySet(found)
    a, b = sorted(places.select(draw % (n + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first_percent:
        return n, SUFFIX_FIRST, a, b - a, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, PREFIX_FIRST, a, b - a, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def infill_examples(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs(doc_id, text)``.

    ``n`` counts the text's tokens and ``output`` is the example.  Cuts and form
    depend on ``seed`` and doc_id alone.  Of the texts, ``plain_percent`` stay as
    they are, and so do empty ones and those that contain a marker.  Null texts
    count as empty, and a null doc_id draws as an empty one.
    """
    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                for doc_id, name, text in batch.iloc[at:at + 512].itertuples(index=False):
                    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
                    draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
                    rows.append((doc_id, *cut(text, draws, plain_percent, suffix_first_percent)))
                frame = pd.DataFrame(rows, columns=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
                yield frame.astype({"doc_id": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    empty = F.lit("")
    return (docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), empty), F.coalesce("text", empty))
            .mapInPandas(transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    def parts(first: str, second: str) -> Column:
        return F.lit(f"(?s)^{first}(.*?){second}(.*?){MIDDLE}(.*)$")

    return (F.when(form == PREFIX_FIRST, F.regexp_replace(output, parts(PREFIX, SUFFIX), F.lit("$1$3$2")))
            .when(form == SUFFIX_FIRST, F.regexp_replace(output, parts(SUFFIX, PREFIX), F.lit("$2$3$1")))
            .otherwise(output))


def infill_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document is cut, with digests of its example and of the text restored from it."""
    examples = infill_examples(read_table(spark, base_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
