"""Reports over the message topic: decoding, rejects, offsets, replays, keys.

Every function takes ``(spark, base_dir)`` and reads the ``messages`` table,
the topic as its stream source delivers it.  ``*_SQL`` constants state results
that plain SQL can express; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.functions.derived import DEFAULT_BUCKETS, RANDOM_BUCKETS_STREAM, hash_bucket, random_bucket, time_uuid
from seqforge.operators import messages as msg
from seqforge.operators.ordered import max_before
from seqforge.operators.records import message_version, to_protein_rows
from seqforge.operators.upsert import resolve_latest, superseded
from seqforge.schema import PROTEIN_COLUMNS
from seqforge.sources import tables


def decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.decode(tables.messages(spark, base_dir))


def message_key_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and value of every message as text."""
    return msg.key_values(tables.messages(spark, base_dir))


def json_decoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records of every decodable message; headers are not parsed."""
    return msg.decoded_records(decoded(spark, base_dir)).select(
        "topic", "partition", "offset", "db", "accession", "description", "amino")


def message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that cannot become records, with the first failing reason."""
    return msg.decode_rejects(decoded(spark, base_dir)).select("topic", "partition", "offset", "reason", "value")


def offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-open offset range per topic partition over all messages."""
    return msg.offset_ranges(tables.messages(spark, base_dir))


def stream_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per topic and reason, with first and last timestamp."""
    return (msg.decode_rejects(decoded(spark, base_dir))
            .groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp")))


def duplicate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads delivered at two or more positions: the replays to absorb.

    Groups by the exact value bytes; the aggregate combines map-side, so a
    payload replayed many times costs one partial row per task.
    """
    m = tables.messages(spark, base_dir).where(F.octet_length("value") > 0)
    grouped = (m.groupBy("value")
               .agg(F.count(F.lit(1)).alias("deliveries"),
                    F.count_distinct("topic", "partition").alias("partitions"),
                    F.min("timestamp").alias("first_timestamp"))
               .where(F.col("deliveries") >= 2))
    return grouped.select(F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
                          "deliveries", "partitions", "first_timestamp")


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages stamped earlier than some lower offset of their partition.

    The running maximum of earlier timestamps is computed per chunk of
    offsets and carried across chunks, so a hot topic partition is spread
    over many tasks instead of one window.
    """
    m = tables.messages(spark, base_dir).select("topic", "partition", "offset", "timestamp")
    with_top = max_before(m, ["topic", "partition"], "offset", "timestamp", "_top")
    return (with_top.where(F.col("timestamp") < F.col("_top"))
            .select("topic", "partition", "offset", "timestamp",
                    (F.unix_micros("_top") - F.unix_micros("timestamp")).alias("lag_us")))


def record_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """A time-based version-1 id per decoded message that replays reproduce."""
    recs = msg.decoded_records(decoded(spark, base_dir))
    return recs.select("topic", "partition", "offset",
                       time_uuid(F.col("timestamp"), F.col("topic"), F.col("partition").cast("long"),
                                 F.col("offset")).alias("uuid"))


def hash_bucket_report(spark: SparkSession, base_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """The deterministic bucket of each decoded record."""
    recs = msg.decoded_records(decoded(spark, base_dir))
    return recs.select("topic", "partition", "offset", hash_bucket(F.col("amino"), n).alias("randompartition"))


def random_bucket_report(spark: SparkSession, base_dir: str, n: int = RANDOM_BUCKETS_STREAM,
                         seed: int | None = None) -> DataFrame:
    """The original random bucket draw, per decoded record (not replay-safe)."""
    recs = msg.decoded_records(decoded(spark, base_dir))
    return recs.select("topic", "partition", "offset", random_bucket(n, seed).alias("randompartition"))


def versioned_rows(spark: SparkSession, base_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every decoded message as a versioned protein row."""
    recs = msg.decoded_records(decoded(spark, base_dir))
    version = message_version(F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset"))
    return to_protein_rows(recs, version, n)


def keyed_upsert(spark: SparkSession, base_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """All messages upserted as one batch: one row per key, highest version."""
    return resolve_latest(versioned_rows(spark, base_dir, n)).select(*PROTEIN_COLUMNS)


def top_rewritten_keys(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The keys the stream writes most often, ranked (the hot keys)."""
    recs = msg.decoded_records(decoded(spark, base_dir))
    counts = recs.groupBy("db", "accession", "amino").agg(F.count(F.lit(1)).alias("messages"))
    order = [F.col("messages").desc(), F.col("db").asc(), F.col("accession").asc(), F.col("amino").asc()]
    ranked = counts.orderBy(*order).limit(top)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return ranked.select(rank.alias("rank"), "db", "accession", "amino", "messages")


def overwritten_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed records that a higher version of their key overwrote, and
    whether the winner carries another description (nulls compare equal)."""
    recs = msg.decoded_records(decoded(spark, base_dir)).withColumn(
        "version", message_version(F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset")))
    lost = superseded(recs, ["db", "amino", "accession"])
    return lost.select("topic", "partition", "offset",
                       (~F.col("description").eqNullSafe(F.col("winner_description"))).alias("description_changed"))


def accession_sequence_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accessions whose sequence changed in the stream, with the latest one."""
    recs = msg.decoded_records(decoded(spark, base_dir)).withColumn(
        "version", message_version(F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset")))
    # Distinct sequences per accession: pre-aggregate by (db, accession, amino)
    # so a hot accession costs one row per sequence, then count those rows.
    per_seq = (recs.groupBy("db", "accession", "amino")
               .agg(F.count(F.lit(1)).alias("n"), F.max("version").alias("top")))
    return (per_seq.groupBy("db", "accession")
            .agg(F.count(F.lit(1)).alias("sequences"),
                 F.sum("n").alias("messages"),
                 F.max_by("amino", "top").alias("latest_amino"))
            .where(F.col("sequences") >= 2))


# ---------------------------------------------------------------------------
# The same results in SQL over the input tables (DuckDB dialect).

# Key and value as text.  DuckDB's decode accepts valid UTF-8 only; the Spark
# query also replaces invalid sequences with U+FFFD.
MESSAGE_KEY_VALUES_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value FROM messages
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages
FROM messages GROUP BY topic, "partition"
"""

LATE_MESSAGES_SQL = """
WITH w AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM messages)
SELECT topic, "partition", "offset", "timestamp", epoch_us(top) - epoch_us("timestamp") AS lag_us
FROM w WHERE "timestamp" < top
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT decode(value) AS value, count(*) AS deliveries,
       count(DISTINCT (topic, "partition")) AS partitions, min("timestamp") AS first_timestamp
FROM messages WHERE octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""
