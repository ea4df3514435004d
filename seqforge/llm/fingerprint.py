"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
Sketches of any two documents, or of merged collections, are therefore samples
of one and the same hash region: their overlap estimates how much of the
smaller text lies in the larger one, however unequal the two are.

Everything is DataFrame functions; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.llm.text import folded, words

SHINGLE_WORDS = 5
KEEP_ONE_IN = 2
SHORT = 32


def _threshold(one_in: int) -> int:
    return -(1 << 63) + (1 << 64) // one_in


def _sketch(hashes: Column, one_in: int) -> Column:
    """What a sketch keeps of all ``hashes`` of a text."""
    kept = F.filter(hashes, lambda h: h < _threshold(one_in))
    return (F.when(F.size(hashes) <= SHORT, F.array_sort(F.array_distinct(hashes)))
            .when(F.size(kept) == 0, F.array(F.array_min(hashes)))
            .otherwise(F.array_sort(F.array_distinct(kept))))


def with_sketch(docs: DataFrame, text: str, out: str, shingle: int = SHINGLE_WORDS,
                one_in: int = KEEP_ONE_IN) -> DataFrame:
    """Add ``out``: the sorted hashes of the text's distinct shingles that lie in
    the lowest ``1 / one_in`` of the hash range.

    A text of fewer than ``shingle`` words is one shingle.  A text of at most
    ``SHORT`` shingles keeps them all, so short texts are compared exactly with each
    other.  Should a longer one have no hash below the threshold, its smallest one
    stands for it: only null and blank texts have an empty sketch.  Write the
    sketches to a table before filtering by them: Spark would repeat their
    computation inside the filter.
    """
    def hashed(i: Column) -> Column:
        return F.xxhash64(*[F.get(F.col("_sketch_words"), i + k) for k in range(shingle)])

    starts = F.sequence(F.lit(0), F.greatest(F.size("_sketch_words") - shingle, F.lit(0)))
    return (docs.withColumn("_sketch_words", words(folded(F.col(text))))
            .withColumn("_sketch_hashes", F.when(F.size("_sketch_words") > 0, F.transform(starts, hashed))
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumn(out, _sketch(F.col("_sketch_hashes"), one_in))
            .drop("_sketch_words", "_sketch_hashes"))


def fingerprint_text(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def merged(a: Column, b: Column, one_in: int = KEEP_ONE_IN) -> Column:
    """The sketch of two texts, or collections, taken together."""
    return _sketch(F.array_union(a, b), one_in)


def containment(a: Column, b: Column, one_in: int = KEEP_ONE_IN) -> Column:
    """The estimated share of the smaller text's shingles that the other holds too,
    from 0 to 1.  Two empty sketches are alike; an empty one is unlike any other.

    Null, no estimate, if one of them is the sketch of a longer text and the other
    has nothing below the threshold: the longer one leaves such hashes out.
    """
    def below(sketch: Column) -> Column:
        return F.filter(sketch, lambda h: h < _threshold(one_in))

    def share(x: Column, y: Column) -> Column:
        return F.size(F.array_intersect(x, y)) / F.least(F.size(x), F.size(y))

    whole = (F.element_at(a, -1) >= _threshold(one_in)) & (F.element_at(b, -1) >= _threshold(one_in))
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), F.when(F.size(a) == F.size(b), 1.0).otherwise(0.0))
            .when((a == b) | whole, share(a, b))
            .when((F.size(below(a)) > 0) & (F.size(below(b)) > 0), share(below(a), below(b))))
