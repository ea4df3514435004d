"""Quality rules as a short-circuit cascade.

Each rule rejects a text by one property.  Their cost and selectivity are
measured on a sample, inside Spark tasks.  The cascade then runs the rules by
falling rejections per cost and stops at the first that rejects, so most bad
texts never reach the dear rules.  The order changes the time, never a verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.text import read_table, utf8

SAMPLE_ROWS = 2000
_TRAILING = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no character
_UPPER = bytes(range(0x41, 0x5B))
_LETTERS = _UPPER + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_MARKS = b"#*$%&|<>"


def _held(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


class Measures:
    """Properties of one text (UTF-8), each computed when first asked for."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).translate(None, _TRAILING))

    @cached_property
    def n_symbols(self) -> int:
        return _held(self.text, _MARKS)

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        seen, covered, end = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                covered += at + 3 - max(at, end)
                end = at + 3
        return covered

    @cached_property
    def upper_share(self) -> float:
        return _held(self.text, _UPPER) / max(1, _held(self.text, _LETTERS))


# What each rule rejects.
RULES: dict[str, Callable[[Measures], bool]] = {
    "few_words": lambda t: t.n_words < 50,
    "repeated_phrases": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > 3 * t.n_words,
    "repeated_lines": lambda t: 2 * t.n_dup_lines > len(t.lines),
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "shouting": lambda t: t.upper_share > 0.5,
}
BASE_RULES = ("few_words", "repeated_phrases")


def rule_order(texts: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 5) -> list[str]:
    """Rule names by falling rejections per cost, measured on about ``sample_rows``
    of ``texts(text)``."""
    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tally = []
            for name, rejects in RULES.items():
                began = time.perf_counter()
                rejected = sum(rejects(Measures(text)) for text in batch["text"])
                tally.append((name, rejected, time.perf_counter() - began))
            yield pd.DataFrame(tally, columns=["rule", "rejected", "seconds"])

    share = min(1.0, sample_rows / max(1, texts.count()))
    measured = (texts.select(utf8(F.col("text")).alias("text")).sample(share, seed)
                .mapInPandas(trial, "rule string, rejected long, seconds double")
                .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect())
    worth = {row.rule: row.rejected / max(row.seconds, 1e-9) for row in measured}
    return sorted(RULES, key=lambda name: -worth.get(name, 0.0))


def passes(text: Column, order: Sequence[str]) -> Column:
    """Whether no rule rejects ``text``. Null texts count as empty."""
    rules = [RULES[name] for name in order]

    @F.pandas_udf("boolean")
    def verdict(texts: pd.Series) -> pd.Series:
        return pd.Series([not any(rejects(t) for rejects in rules) for t in map(Measures, texts)], dtype=bool)

    return verdict(utf8(text))


def keep_passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, columns unchanged; repeated rows are judged alike."""
    return docs.where(passes(docs["text"], rule_order(docs.select("text"))))


def rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts behind the rules, and the cascade's verdict, for every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    order = rule_order(docs)
    rules = [RULES[name] for name in order if name not in BASE_RULES]

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, kept boolean")
    def measured(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in map(Measures, texts):
            failed = any(RULES[name](t) for name in BASE_RULES)
            rows.append((t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words,
                         failed, not failed and not any(rejects(t) for rejects in rules)))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept"])

    return docs.select("doc_id", measured(utf8(F.col("text"))).alias("m")).select("doc_id", "m.*")
