"""What a running ingest read: its offset log against the topic.

The log has one row per micro-batch and topic partition, with the half-open
offset range read.  Ranges may overlap after a failure and leave gaps after a
restart from the latest offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.schema import KEY_COLUMNS
from seqforge.session import run_dir, staged
from seqforge.sinks.commits import BATCH
from seqforge.sinks.table import ProteinTable
from seqforge.sources import tables
from seqforge.streaming.ingest import IngestTables, MessageIngest

POSITION = ["topic", "partition", "offset"]
BACKFILL = "backfill"
# Offsets of one range are unfolded in steps of this many, so a range of any
# length never becomes one large array.
_STEP = 1 << 16


def offsets_read(log: DataFrame) -> DataFrame:
    """``batch_id, topic, partition, offset``: every position each micro-batch read.

    It has as many rows as messages were read, and turns the range condition
    into an equality, which spreads a busy topic partition over all tasks.
    """
    ranges = log.where("from_offset < until_offset").select(
        "batch_id", "topic", F.col("partition").cast("int").alias("partition"), "from_offset", "until_offset").distinct()
    steps = ranges.select("batch_id", "topic", "partition", "until_offset", F.explode(
        F.sequence("from_offset", F.col("until_offset") - 1, F.lit(_STEP))).alias("begin"))
    return steps.select("batch_id", "topic", "partition", F.explode(
        F.sequence("begin", F.least(F.col("begin") + _STEP, "until_offset") - 1)).alias("offset"))


def stretches_read(log: DataFrame) -> DataFrame:
    """``topic, partition, from_offset, until_offset, block``: what the micro-batches read, taken together.

    Ranges that overlap or adjoin are one stretch; it has a row for each block
    of offsets it reaches into, so a log of years without a gap stays small.
    """
    queue = ["topic", "partition"]
    before = Window.partitionBy(queue).orderBy("from_offset").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(queue).orderBy("from_offset").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("from_offset") > F.max("until_offset").over(before), F.lit(True))
    ranges = (log.where("from_offset < until_offset")
              .select("topic", F.col("partition").cast("int").alias("partition"), "from_offset", "until_offset").distinct())
    return (ranges.withColumn("opens", opens.cast("int")).withColumn("stretch", F.sum("opens").over(so_far))
            .groupBy(*queue, "stretch").agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))
            .select(*queue, "from_offset", "until_offset",
                    F.explode(F.sequence(_block("from_offset"), _block(F.col("until_offset") - 1))).alias("block")))


def _block(offset: Column | str) -> Column:
    return F.shiftright(offset, 16)


def messages_read(messages: DataFrame, stretches: DataFrame, read: bool = True) -> DataFrame:
    """The messages at positions inside ``stretches``, or those outside."""
    m, s = messages.alias("m"), stretches.alias("s")
    inside = ((F.col("m.topic") == F.col("s.topic")) & (F.col("m.partition") == F.col("s.partition"))
              & (_block("m.offset") == F.col("s.block"))
              & (F.col("m.offset") >= F.col("s.from_offset")) & (F.col("m.offset") < F.col("s.until_offset")))
    return m.join(s, inside, "left_semi" if read else "left_anti")


def stream_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per micro-batch, how far its processing time lies behind its messages'
    timestamps: least, greatest and mean lag in microseconds."""
    log = tables.offset_log(spark, base_dir)
    stamps = tables.messages(spark, base_dir).select(*POSITION, F.unix_micros("timestamp").alias("at"))
    read = (offsets_read(log).join(stamps, POSITION).groupBy("batch_id")
            .agg(F.count("at").alias("messages"), F.min("at").alias("first"), F.max("at").alias("last"),
                 F.sum(F.col("at").cast("decimal(20,0)")).alias("total")))
    done = F.unix_micros("processed_at")
    lags = done.cast("decimal(20,0)") * F.col("messages") - F.col("total")
    return (log.groupBy("batch_id").agg(F.max("processed_at").alias("processed_at")).join(read, "batch_id", "left")
            .select("batch_id", "processed_at", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    (done - F.col("last")).alias("min_lag_us"), (done - F.col("first")).alias("max_lag_us"),
                    (lags.cast("double") / F.col("messages")).alias("mean_lag_us")))


def missed_message_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the messages that no micro-batch read into the table that the
    logged ones left; returns the keys that now hold a missed message.

    The stretches read are stored first: Spark then knows that they are small,
    and leaves the messages where they are."""
    messages = tables.messages(spark, base_dir)
    read = staged(stretches_read(tables.offset_log(spark, base_dir)), "stretches-read")
    target = IngestTables(spark, run_dir(spark, "message-backfill"))
    ingest = MessageIngest(target.table, target.rejects)
    ingest.process(messages_read(messages, read), 0, "logged")
    backfill(ingest, messages, read)
    return backfilled(target.table)


def backfill(ingest: MessageIngest, messages: DataFrame, read: DataFrame, batch: str = BACKFILL) -> None:
    """Write the messages outside the stretches ``read`` as one batch.

    Each has its own version, so it loses to a higher one already stored, and
    running the same batch again changes nothing.
    """
    ingest.process(messages_read(messages, read, read=False), 0, batch)


def backfilled(table: ProteinTable, batch: str = BACKFILL) -> DataFrame:
    """Keys whose highest version came with ``batch``: 'added' if no other batch wrote the key, else 'replaced'."""
    top = F.max_by(F.struct("description", "firstaminos", BATCH), F.col("version"))
    return (table.versions().groupBy(KEY_COLUMNS)
            .agg(top.alias("top"), F.max(F.col(BATCH) != batch).alias("known"))
            .where(F.col("top")[BATCH] == batch)
            .select("db", "accession", "top.description", "amino", "top.firstaminos", "randompartition",
                    F.when(F.col("known"), "replaced").otherwise("added").alias("change")))


# Lags per micro-batch in SQL over the input tables (DuckDB dialect).
STREAM_LAG_SQL = """
WITH ranges AS (SELECT DISTINCT batch_id, topic, partition, from_offset, until_offset FROM offset_log),
batches AS (SELECT batch_id, max(processed_at) AS processed_at FROM offset_log GROUP BY batch_id),
lags AS (
  SELECT r.batch_id, epoch_us(b.processed_at) - epoch_us(m.timestamp) AS lag
  FROM ranges r JOIN batches b ON b.batch_id = r.batch_id
  JOIN messages m ON m.topic = r.topic AND m.partition = r.partition
                 AND m."offset" >= r.from_offset AND m."offset" < r.until_offset)
SELECT b.batch_id, b.processed_at, count(l.lag) AS messages, min(l.lag) AS min_lag_us, max(l.lag) AS max_lag_us,
       CAST(sum(l.lag) AS DOUBLE) / nullif(count(l.lag), 0) AS mean_lag_us
FROM batches b LEFT JOIN lags l ON l.batch_id = b.batch_id
GROUP BY b.batch_id, b.processed_at"""
