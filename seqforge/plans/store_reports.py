"""Reads and profiles of the stored protein table export.

The export repeats some rows exactly; rows equal on the key
``(db, randompartition, amino, accession)`` are copies, so "distinct rows" is
"one row per key".  Every function takes ``(spark, base_dir)`` plus optional
parameters and returns a lazy DataFrame.  Lookups whose parameters are left
out pick a value from the data (the most requested sequence, the most stored
accession or database), so the report always answers a real question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.functions.derived import DEFAULT_BUCKETS, hash_bucket, sequence_prefix
from seqforge.operators.lookup import batch_lookup, find_accession, find_prefix, find_sequence
from seqforge.schema import KEY_COLUMNS
from seqforge.sources import tables

STORE_COLUMNS = ["uuid", "db", "accession", "description", "amino", "firstaminos", "randompartition", "written_at"]

# Bucket range the old writers produced: -1..998 from files, -1..3 from the stream.
LEGACY_BUCKET_MIN = -1
LEGACY_BUCKET_MAX = 998


def distinct_store(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """One row per key of the export, with its key columns and ``columns``.

    Rows equal on the key are copies, so only the columns in use are read and
    compared."""
    return tables.protein_store(spark, base_dir).select("db", "randompartition", "amino", "accession", *columns).distinct()


def most_requested_sequence(spark: SparkSession, base_dir: str) -> str | None:
    """The stored sequence searched most often (ties: smallest)."""
    stored = tables.protein_store(spark, base_dir).select("amino")
    row = (tables.lookup_requests(spark, base_dir).where(F.col("amino").isNotNull())
           .join(stored, "amino", "left_semi")
           .groupBy("amino").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("amino").asc()).select("amino").first())
    return row[0] if row else None


def most_stored(spark: SparkSession, base_dir: str, column: str) -> str | None:
    """The value of ``column`` held by most distinct rows (ties: smallest)."""
    row = (distinct_store(spark, base_dir).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(column).asc()).select(column).first())
    return row[0] if row else None


def sequence_lookup(spark: SparkSession, base_dir: str, s: str | None = None, d: str | None = None) -> DataFrame:
    """Stored proteins whose sequence equals ``s`` (within database ``d`` if given)."""
    if s is None:
        s = most_requested_sequence(spark, base_dir) or ""
    return find_sequence(tables.protein_store(spark, base_dir), s, d).select(*STORE_COLUMNS).distinct()


def accession_lookup(spark: SparkSession, base_dir: str, a: str | None = None, d: str | None = None) -> DataFrame:
    """Stored proteins under accession ``a`` (within database ``d`` if given)."""
    if a is None:
        a = most_stored(spark, base_dir, "accession") or ""
    return find_accession(tables.protein_store(spark, base_dir), a, d).select(*STORE_COLUMNS).distinct()


def db_scan(spark: SparkSession, base_dir: str, d: str | None = None) -> DataFrame:
    """Every stored protein of database ``d``, all buckets."""
    if d is None:
        d = most_stored(spark, base_dir, "db") or ""
    store = tables.protein_store(spark, base_dir)
    return store.where(F.col("db") == F.lit(d)).select(*STORE_COLUMNS).distinct()


def prefix_lookup(spark: SparkSession, base_dir: str, p: str | None = None) -> DataFrame:
    """Stored proteins whose recomputed six-residue prefix equals ``p``."""
    if p is None:
        seq = most_requested_sequence(spark, base_dir) or ""
        p = spark.range(1).select(sequence_prefix(F.lit(seq))).first()[0]
    return (find_prefix(tables.protein_store(spark, base_dir), p)
            .select("db", "accession", "randompartition", "amino").distinct())


def batch_sequence_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the whole search log against the stored table in one join."""
    store = tables.protein_store(spark, base_dir).select(*KEY_COLUMNS).distinct()
    return batch_lookup(tables.lookup_requests(spark, base_dir), store)


def bucket_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows per (db, bucket) and the bucket's share of its database."""
    per_bucket = distinct_store(spark, base_dir).groupBy("db", "randompartition").agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("db"))
    return per_bucket.select("db", "randompartition", "rows", share.cast("double").alias("db_share"))


def store_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of the record rules in the export, one row per rule."""
    s = distinct_store(spark, base_dir, "firstaminos", "description")
    reasons = F.array_compact(F.array(
        F.when(~F.col("firstaminos").eqNullSafe(sequence_prefix(F.col("amino"))), F.lit("wrong_prefix")),
        F.when(~F.col("randompartition").between(LEGACY_BUCKET_MIN, LEGACY_BUCKET_MAX), F.lit("bucket_out_of_range")),
        F.when(F.col("description").isNull(), F.lit("missing_description")),
        F.when(F.col("description").isNotNull() & ~F.col("description").startswith(">"), F.lit("not_a_header")),
    ))
    return s.select("db", "randompartition", "amino", "accession", F.explode(reasons).alias("reason"))


def legacy_duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the old random bucketing stored under two or more buckets.

    Both aggregates ignore exact copies, so the export is aggregated as is,
    in one shuffle.
    """
    return (tables.protein_store(spark, base_dir).groupBy("db", "accession", "amino")
            .agg(F.count_distinct("randompartition").alias("buckets"), F.max("written_at").alias("last_written_at"))
            .where(F.col("buckets") >= 2))


def sequence_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and sequence length range and mean per database."""
    n = F.length("amino")
    return (distinct_store(spark, base_dir).groupBy("db")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(n).alias("min_len"), F.max(n).alias("max_len"),
                 F.avg(n).cast("double").alias("avg_len")))


def shared_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences stored under two or more (db, accession) entries."""
    entries = tables.protein_store(spark, base_dir).select("amino", "db", "accession").distinct()
    return (entries.groupBy("amino")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("db").alias("dbs"))
            .where(F.col("entries") >= 2))


def approx_distinct_sequences(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sequences per database (HyperLogLog++, one pass)."""
    return (tables.protein_store(spark, base_dir).groupBy("db")
            .agg(F.approx_count_distinct("amino", rsd).cast("double").alias("distinct_sequences")))


def approx_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Estimated 50th, 90th and 99th length percentiles per database."""
    q = F.percentile_approx(F.length("amino"), [0.5, 0.9, 0.99], accuracy)
    return (distinct_store(spark, base_dir).groupBy("db").agg(q.alias("q"))
            .select("db", *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]))


def legacy_rows(spark: SparkSession, base_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """The export reduced to one row per (db, amino, accession), latest write first.

    The winner has the greatest written_at, ties broken by the greater uuid;
    prefix and bucket are recomputed.  Exact copies cannot change the winner,
    so the export is reduced in one aggregation.
    """
    s = tables.protein_store(spark, base_dir)
    winner = F.max_by(F.struct("uuid", "description", "written_at"), F.struct("written_at", "uuid"))
    latest = s.groupBy("db", "amino", "accession").agg(winner.alias("w"))
    return latest.select(
        F.col("w.uuid").alias("uuid"), "db", "accession", F.col("w.description").alias("description"), "amino",
        sequence_prefix(F.col("amino")).alias("firstaminos"),
        hash_bucket(F.col("amino"), n).alias("randompartition"),
        F.col("w.written_at").alias("written_at"))


# ---------------------------------------------------------------------------
# The same results in SQL over the input tables (DuckDB dialect).

_DISTINCT_STORE = "(SELECT DISTINCT * FROM protein_store)"

_PREFIX = ("CASE WHEN length(amino) >= 6 THEN substr(amino, 1, 6) "
           "WHEN length(amino) >= 1 THEN substr(amino, 1, length(amino) - 1) ELSE '-' END")

_MOST_REQUESTED = ("(SELECT amino FROM lookup_requests WHERE amino IN (SELECT amino FROM protein_store) "
                   "GROUP BY amino ORDER BY count(*) DESC, amino LIMIT 1)")

SEQUENCE_LOOKUP_SQL = f"""
SELECT DISTINCT uuid, db, accession, description, amino, firstaminos, randompartition, written_at
FROM protein_store WHERE amino = {_MOST_REQUESTED}
"""

ACCESSION_LOOKUP_SQL = f"""
WITH d AS {_DISTINCT_STORE},
top AS (SELECT accession FROM d GROUP BY accession ORDER BY count(*) DESC, accession LIMIT 1)
SELECT DISTINCT uuid, db, accession, description, amino, firstaminos, randompartition, written_at
FROM protein_store WHERE accession = (SELECT accession FROM top)
"""

DB_SCAN_SQL = f"""
WITH d AS {_DISTINCT_STORE},
top AS (SELECT db FROM d GROUP BY db ORDER BY count(*) DESC, db LIMIT 1)
SELECT DISTINCT uuid, db, accession, description, amino, firstaminos, randompartition, written_at
FROM protein_store WHERE db = (SELECT db FROM top)
"""

PREFIX_LOOKUP_SQL = f"""
WITH s AS (SELECT {_MOST_REQUESTED} AS amino),
p AS (SELECT {_PREFIX} AS prefix FROM s)
SELECT DISTINCT db, accession, randompartition, amino
FROM protein_store WHERE {_PREFIX} = (SELECT prefix FROM p)
"""

BATCH_SEQUENCE_LOOKUP_SQL = """
WITH s AS (SELECT DISTINCT db, accession, randompartition, amino FROM protein_store)
SELECT r.request_id, s.db, s.accession, s.randompartition, s.db IS NOT NULL AS matched
FROM lookup_requests r
LEFT JOIN s ON r.amino = s.amino AND (r.db IS NULL OR r.db = s.db)
"""

BUCKET_DISTRIBUTION_SQL = f"""
WITH d AS {_DISTINCT_STORE},
b AS (SELECT db, randompartition, count(*) AS rows FROM d GROUP BY db, randompartition)
SELECT db, randompartition, rows, rows / sum(rows) OVER (PARTITION BY db) AS db_share FROM b
"""

STORE_VALIDATION_SQL = f"""
WITH d AS {_DISTINCT_STORE}
SELECT db, randompartition, amino, accession, 'wrong_prefix' AS reason FROM d
  WHERE firstaminos IS DISTINCT FROM ({_PREFIX})
UNION ALL
SELECT db, randompartition, amino, accession, 'bucket_out_of_range' FROM d
  WHERE randompartition NOT BETWEEN -1 AND 998
UNION ALL
SELECT db, randompartition, amino, accession, 'missing_description' FROM d WHERE description IS NULL
UNION ALL
SELECT db, randompartition, amino, accession, 'not_a_header' FROM d
  WHERE description IS NOT NULL AND NOT starts_with(description, '>')
"""

LEGACY_DUPLICATE_RECORDS_SQL = f"""
WITH d AS {_DISTINCT_STORE}
SELECT db, accession, amino, count(DISTINCT randompartition) AS buckets, max(written_at) AS last_written_at
FROM d GROUP BY db, accession, amino HAVING count(DISTINCT randompartition) >= 2
"""

SEQUENCE_LENGTH_STATS_SQL = f"""
WITH d AS {_DISTINCT_STORE}
SELECT db, count(*) AS rows, CAST(min(length(amino)) AS INTEGER) AS min_len,
       CAST(max(length(amino)) AS INTEGER) AS max_len, avg(length(amino)) AS avg_len
FROM d GROUP BY db
"""

SHARED_SEQUENCES_SQL = f"""
WITH d AS (SELECT DISTINCT amino, db, accession FROM protein_store)
SELECT amino, count(*) AS entries, count(DISTINCT db) AS dbs FROM d GROUP BY amino HAVING count(*) >= 2
"""
