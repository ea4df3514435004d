"""Micro-batch ingest of message streams into the protein table.

Each micro-batch is decoded, enriched and written once: one table write, one
rejects write and one metrics write, all under the batch id
``stream-<epoch>``.  Structured Streaming logs a batch's input range before
running it and replays exactly that range after a failure, and every write
replaces its whole batch, so a replay leaves the same rows.
Ids, buckets and versions come from the message itself, never from the clock
or a random draw, so replays also reproduce the same rows.

As micro-batches pile up, the finished ones are folded together, in the table
and beside it.  With ``rows_per_bucket``, the table also gets further buckets then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seqforge.operators import messages as msg
from seqforge.operators.records import message_version, to_protein_rows
from seqforge.sinks.commits import BATCH, BatchTable, stream_of
from seqforge.sinks.table import ProteinTable

# The interval of the deployed job.
TRIGGER_INTERVAL = "2 seconds"

MESSAGE_REJECTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField(BATCH, T.StringType()),
])

BATCH_COUNTS_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("messages", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("written", T.LongType()),
    T.StructField("replaced", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField(BATCH, T.StringType()),
])

BATCH_OFFSETS_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("messages", T.LongType()),
    T.StructField(BATCH, T.StringType()),
])


def stream_batch_id(epoch_id: int) -> str:
    return f"stream-{epoch_id:012d}"


class MessageIngest:
    """The per-micro-batch step of the message ingest (a ``foreachBatch`` function)."""

    def __init__(self, table: ProteinTable, rejects: BatchTable, counts: BatchTable | None = None,
                 offsets: BatchTable | None = None, rows_per_bucket: int | None = None):
        self.table = table
        self.rejects = rejects
        self.counts = counts
        self.offsets = offsets
        self.rows_per_bucket = rows_per_bucket

    def __call__(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.process(batch_df, epoch_id, stream_batch_id(epoch_id))

    def process(self, batch_df: DataFrame, epoch_id: int, batch: str) -> None:
        # The table, rejects and counts all read the decoded batch; keep it for
        # the batch's duration so the JSON is parsed once.
        decoded = msg.decode(batch_df).persist()
        try:
            self._write(batch_df, decoded, epoch_id, batch)
        finally:
            decoded.unpersist()
        for side in (self.rejects, self.counts, self.offsets):
            if side is not None:
                side.fold(stream_of(batch))
        if self.table.fold(stream_of(batch)) and self.rows_per_bucket:
            self.table.grow_by_rows(self.rows_per_bucket)

    def _write(self, batch_df: DataFrame, decoded: DataFrame, epoch_id: int, batch: str) -> None:
        records = msg.decoded_records(decoded)
        version = message_version(F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset"))
        rows = to_protein_rows(records, version, self.table.buckets)
        self.table.write_batch(rows, batch, layout="bucket")
        self.rejects.write(msg.decode_rejects(decoded).withColumn(BATCH, F.lit(batch)), [batch])
        if self.offsets is not None:
            self.offsets.write(msg.offset_ranges(batch_df)
                               .withColumn("epoch", F.lit(epoch_id).cast("long"))
                               .withColumn(BATCH, F.lit(batch)))
        if self.counts is not None:
            self.counts.write(batch_counts(decoded, epoch_id, batch, self.table.buckets))

    def start(self, stream: DataFrame, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL,
              available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
        """Start the ingest of ``stream`` with its progress kept in ``checkpoint``."""
        for t in (self.rejects, self.counts, self.offsets):
            if t is not None:
                t.create()
        self.table.create()
        writer = stream.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif trigger:
            writer = writer.trigger(processingTime=trigger)
        return writer.start()


def batch_counts(decoded: DataFrame, epoch_id: int, batch: str, buckets: int = 16) -> DataFrame:
    """Messages, records, distinct keys written, versions replaced within the
    batch, and rejects of one micro-batch, as one row."""
    from seqforge.functions.derived import hash_bucket

    valid = F.col("reason").isNull()
    key = F.when(valid, F.struct("db", hash_bucket(F.col("amino"), buckets).alias("b"), "amino", "accession"))
    totals = decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(valid.cast("long")).alias("records"),
        F.count_distinct(key).alias("written"),
        F.sum((~valid).cast("long")).alias("rejected"))
    return totals.select(
        F.lit(epoch_id).cast("long").alias("epoch"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("written", F.lit(0)).cast("long").alias("written"),
        (F.coalesce("records", F.lit(0)) - F.coalesce("written", F.lit(0))).cast("long").alias("replaced"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.lit(batch).alias(BATCH))


class IngestTables:
    """The tables a message ingest writes, under one workspace folder."""

    def __init__(self, spark, workspace: str, table: ProteinTable | None = None, buckets: int = 16,
                 rows_per_bucket: int | None = None):
        ws = workspace.rstrip("/")
        self.table = table or ProteinTable(spark, f"{ws}/proteins", buckets)
        self.rejects = BatchTable(spark, f"{ws}/message_rejects", MESSAGE_REJECTS_SCHEMA)
        self.counts = BatchTable(spark, f"{ws}/batch_counts", BATCH_COUNTS_SCHEMA)
        self.offsets = BatchTable(spark, f"{ws}/batch_offsets", BATCH_OFFSETS_SCHEMA)
        self.checkpoint = f"{ws}/_checkpoint"
        self.rows_per_bucket = rows_per_bucket

    def ingest(self) -> MessageIngest:
        return MessageIngest(self.table, self.rejects, self.counts, self.offsets, self.rows_per_bucket)
