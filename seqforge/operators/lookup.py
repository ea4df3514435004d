"""Lookups on a protein table: by sequence, accession, prefix or database.

Equality filters reach the Parquet scan as pushed filters.  On a table written
with hash buckets the bucket of a searched sequence is known in advance, so a
sequence lookup also names the bucket and reads one partition directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.functions.derived import hash_bucket, sequence_prefix


def find_sequence(table: DataFrame, s: str, d: str | None = None, buckets: int | None = None) -> DataFrame:
    """Rows whose ``amino`` equals ``s`` exactly (case-sensitive, untrimmed).

    ``d`` restricts to one database; ``buckets`` is the table's hash-bucket
    count when it was written in hash mode, which enables partition pruning.
    """
    cond = F.col("amino") == F.lit(s)
    if d is not None:
        cond = cond & (F.col("db") == F.lit(d))
    if buckets is not None:
        cond = cond & (F.col("randompartition") == hash_bucket(F.lit(s), buckets))
    return table.where(cond)


def find_accession(table: DataFrame, a: str, d: str | None = None) -> DataFrame:
    """Rows under accession ``a``, every sequence version and bucket."""
    cond = F.col("accession") == F.lit(a)
    if d is not None:
        cond = cond & (F.col("db") == F.lit(d))
    return table.where(cond)


def find_prefix(table: DataFrame, p: str) -> DataFrame:
    """Rows whose recomputed six-residue prefix equals ``p``.

    The stored prefix may be wrong, so it is recomputed.  Only sequences that
    start with ``p`` can qualify (for ``p`` shorter than six characters, those
    one character longer), so a ``startswith`` filter is pushed to the scan
    first.
    """
    candidates = table
    if p and p != "-":
        candidates = table.where(F.col("amino").startswith(F.lit(p)))
    return candidates.where(sequence_prefix(F.col("amino")) == F.lit(p))


def batch_lookup(requests: DataFrame, table: DataFrame, buckets: int | None = None) -> DataFrame:
    """Answer many sequence searches in one join.

    ``requests`` has ``request_id``, ``amino`` and an optional ``db``;
    ``table`` has the key columns with one row per key.  Each request yields
    one row per match, or one row with nulls and ``matched = false``.  With
    ``buckets`` the join also matches the request's hash bucket, which lets
    Spark prune table partitions by the buckets the requests need.
    """
    r = requests.select("request_id", F.col("amino").alias("r_amino"), F.col("db").alias("r_db"))
    t = table.select(F.col("db").alias("t_db"), F.col("accession").alias("t_accession"),
                     F.col("randompartition").alias("t_bucket"), F.col("amino").alias("t_amino"))
    cond = (F.col("r_amino") == F.col("t_amino")) & (F.col("r_db").isNull() | (F.col("r_db") == F.col("t_db")))
    if buckets is not None:
        r = r.withColumn("r_bucket", hash_bucket(F.col("r_amino"), buckets))
        cond = cond & (F.col("r_bucket") == F.col("t_bucket"))
    joined = r.join(t, cond, "left")
    return joined.select(
        "request_id",
        F.col("t_db").alias("db"),
        F.col("t_accession").alias("accession"),
        F.col("t_bucket").alias("randompartition"),
        F.col("t_amino").isNotNull().alias("matched"),
    )
