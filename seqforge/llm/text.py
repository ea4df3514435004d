"""Words and case folding, shared by the training-data operators.

A word is a run of characters other than the six ASCII white-space characters.
Case folding lowers A-Z only.  Python's ``bytes.split`` and ``bytes.lower``
follow the same two rules on UTF-8, so Python tasks take texts as binary.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.session import table_path

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
_BLANK_CHARS = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def folded(text: Column) -> Column:
    """``text`` with A-Z lower-cased; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank texts."""
    trimmed = F.btrim(text, F.lit(_BLANK_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANKS)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; null texts count as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")
