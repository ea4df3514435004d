"""Ingest FASTA files as they land in a folder, with a checkpoint.

The text file stream picks up new files (gzip included) and remembers the
files it processed in its checkpoint, so a restart never rereads finished
files.  Files are read one record per row (cut before every header line), so
each micro-batch's files are assembled into records without a shuffle, versioned with
their path's earliest listing time from the manifest, and written to the
protein table under the batch id ``files-<epoch>``; the rejects table gets
``text_before_header`` files and ``malformed_header`` records of the batch.

The manifest is read anew in every micro-batch.  A file that lands before the
manifest lists it is noted in a table of unlisted files; the first micro-batch
after its listing, or a call of ``load_listed_since``, loads it under a batch id
of its own, so a repeated attempt replaces the same rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seqforge.operators import fasta as fasta_ops
from seqforge.operators.records import annotate_headers, file_version, to_protein_rows
from seqforge.plans.bulk_load import FILE_REJECTS_SCHEMA
from seqforge.sinks.commits import BATCH, BatchTable, path_exists
from seqforge.sinks.table import ProteinTable
from seqforge.sources.fasta_text import (RECORD_DELIMITER, qualified_uri, read_fasta_records, record_rows,
                                         relative_path)


def first_listings(manifest: DataFrame) -> DataFrame:
    """Each listed path once, at its earliest submission (and that load)."""
    return manifest.groupBy("path").agg(
        F.min("submitted_at").alias("submitted_at"),
        F.min_by("load_id", F.struct("submitted_at", "load_id")).alias("load_id"))


UNLISTED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField(BATCH, T.StringType()),   # the micro-batch it landed in, or the batch that loaded it later
])
LATE_BATCH = "late-"


class FastaFolderIngest:
    """The per-micro-batch step of the FASTA folder stream."""

    def __init__(self, table: ProteinTable, rejects: BatchTable, read_manifest: Callable[[], DataFrame],
                 path: Column):
        self.table = table
        self.rejects = rejects
        self.unlisted = BatchTable(table.spark, f"{rejects.location}_unlisted", UNLISTED_SCHEMA)
        self.read_manifest = read_manifest
        self.path = path

    def __call__(self, batch_df: DataFrame, epoch_id: int) -> None:
        batch_df = batch_df.persist()
        try:
            self.process(batch_df, f"files-{epoch_id:012d}")
        finally:
            batch_df.unpersist()
        self.table.fold("files")
        self.rejects.fold("files")

    def process(self, batch_df: DataFrame, batch: str) -> None:
        rows = record_rows(batch_df, self.path)
        listings = first_listings(self.read_manifest())
        self._load(rows, listings, F.lit(batch))
        unlisted = (rows.select("path", F.col("part").alias("file")).distinct()
                    .join(listings, "path", "left_anti").withColumn(BATCH, F.lit(batch)))
        if not unlisted.isEmpty():
            self.unlisted.write(unlisted)
        self.load_listed_since()

    def load_listed_since(self) -> int:
        """Load files that landed unlisted and are listed now; returns their number."""
        if not path_exists(self.table.spark, self.unlisted.location):
            return 0
        listings = first_listings(self.read_manifest())
        noted = self.unlisted.read()
        late = F.col(BATCH).startswith(LATE_BATCH)
        due = (noted.where(~late).join(noted.where(late).select("file"), "file", "left_anti")
               .join(listings, "path", "left_semi").select("path", "file").distinct())
        # Spark takes the files to read as a list of names.
        files = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(r.file)) for r in due.collect()]
        if files:
            late_batch = F.concat(F.lit(LATE_BATCH), F.md5("path"))
            loaded = read_fasta_records(self.table.spark, files, path=self.path)
            self._load(loaded, listings, late_batch)
            self.unlisted.write(loaded.select("path", F.col("part").alias("file")).distinct()
                                .withColumn(BATCH, late_batch))
        return len(files)

    def _load(self, rows: DataFrame, listings: DataFrame, batch: Column) -> None:
        scan = fasta_ops.scan_record_rows(rows)
        records = annotate_headers(scan.records).join(listings, "path").withColumn(BATCH, batch)
        good = records.where(~F.col("malformed"))
        version = file_version(F.col("submitted_at"), F.col("path"), F.col("record_no"))
        self.table.write_batch(to_protein_rows(good, version, self.table.buckets, carry=(BATCH,)), layout="bucket")
        record_rejects = records.where(F.col("malformed")).select(
            F.lit("record").alias("kind"), "path", "record_no", F.lit(None).cast("long").alias("line_no"),
            F.col("description").alias("text"), F.lit("malformed_header").alias("reason"),
            "load_id", "submitted_at", BATCH)
        file_rejects = scan.rejects.join(listings, "path").select(
            F.lit("file").alias("kind"), "path", F.lit(None).cast("long").alias("record_no"), "line_no",
            F.col("line").alias("text"), "reason", "load_id", "submitted_at", batch.alias(BATCH))
        self.rejects.write(record_rejects.unionByName(file_rejects))


def start_fasta_folder_ingest(spark: SparkSession, landing: str, read_manifest: Callable[[], DataFrame],
                              table: ProteinTable, rejects: BatchTable, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = False,
                              trigger: str | None = "2 seconds", path: Column | None = None,
                              max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting FASTA files that land (in any subfolder) under ``landing``.

    ``read_manifest`` returns the manifest as it is now.  ``path`` gives the name
    a file has in the manifest; by default that is its path below ``landing``.
    Every micro-batch writes to all tables, so where many small files land, limit
    it by ``max_bytes_per_trigger`` rather than by their number.
    """
    table.create()
    rejects.create()
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", RECORD_DELIMITER)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    stream = reader.text(landing).select("value", "_metadata")
    if path is None:
        path = relative_path(qualified_uri(spark, landing))
    handler = FastaFolderIngest(table, rejects, read_manifest, path)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def rejects_table(spark: SparkSession, location: str) -> BatchTable:
    return BatchTable(spark, location, FILE_REJECTS_SCHEMA)
