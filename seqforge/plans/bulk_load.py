"""Bulk load of FASTA files listed in a load manifest into the protein table.

One run loads every pending load of the manifest in a single distributed job:

1. listings (path, load_id, submitted_at) of the loads to do: those without a
   completion report, or whose listings or present files have changed since;
2. the lines of their files are assembled into numbered record pieces (see
   ``operators.fasta``), which are written to shared storage, compressed;
   this cuts the lineage, so the table, rejects and report steps and any task retry
   start from the pieces and never rescan or reshuffle the lines;
3. records join their listings (a path listed twice is loaded twice, each
   listing giving its own version ``(submitted_at, path, record_no)``);
4. the table write, the rejects write and the per-load reports all use the
   load as batch id, so rerunning a load replaces exactly what it wrote;
5. completion reports are written last; a rerun skips loads that their report
   still covers and redoes any load that stopped before its report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.functions.derived import DEFAULT_BUCKETS
from seqforge.operators import fasta as fasta_ops
from seqforge.operators.records import annotate_headers, file_version, to_protein_rows
from seqforge.session import staged
from seqforge.sinks.commits import BATCH, BatchTable
from seqforge.sinks.table import ProteinTable

# A checksum of the listings of a load and of which of their files were present.
COVERED = "covered"

FILE_REJECTS_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),          # 'file' or 'record'
    T.StructField("path", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),          # offending line or header
    T.StructField("reason", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField(BATCH, T.StringType()),
])

LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("files", T.LongType()),
    T.StructField("present", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("valid", T.LongType()),
    T.StructField("malformed", T.LongType()),
    T.StructField("file_rejects", T.LongType()),
    T.StructField(COVERED, T.LongType()),
    T.StructField(BATCH, T.StringType()),
])

MISSING_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField(COVERED, T.LongType()),
    T.StructField(BATCH, T.StringType()),
])


def load_batch(load_id) -> F.Column:
    """The load's batch id: its whole id, with zeros before ids of under 12 digits."""
    digits = load_id.cast("string")
    return F.concat(F.lit("load-"), F.lpad(digits, F.greatest(F.length(digits), F.lit(12)), F.lit("0")))


@dataclass
class LoadTables:
    """The tables a bulk load writes, under one workspace folder."""

    table: ProteinTable
    rejects: BatchTable
    reports: BatchTable
    missing: BatchTable

    @classmethod
    def at(cls, spark: SparkSession, workspace: str, buckets: int = DEFAULT_BUCKETS,
           table: ProteinTable | None = None) -> LoadTables:
        ws = workspace.rstrip("/")
        return cls(
            table=table or ProteinTable(spark, f"{ws}/proteins", buckets),
            rejects=BatchTable(spark, f"{ws}/file_rejects", FILE_REJECTS_SCHEMA),
            reports=BatchTable(spark, f"{ws}/load_reports", LOAD_REPORT_SCHEMA),
            missing=BatchTable(spark, f"{ws}/missing_files", MISSING_FILES_SCHEMA),
        )

    def missing_files(self) -> DataFrame:
        """Files still missing: rows of a load that has since been done again are left out."""
        return self.missing.read().join(self.reports.read().select("load_id", COVERED), ["load_id", COVERED], "left_semi")


def pending_listings(manifest: DataFrame, reports: DataFrame, present: DataFrame) -> DataFrame:
    """Distinct listings of the loads to do, with the load's ``covered`` checksum.

    ``present`` has the paths with content. A load is done only if its report
    covers the same listings and the same present files; otherwise the whole
    load is due again, as its batch is replaced as a whole.
    """
    listings = manifest.select("path", "load_id", "submitted_at").distinct()
    here = present.select("path", F.lit(True).alias("here"))
    state = (listings.join(here, "path", "left").groupBy("load_id")
             .agg(F.bit_xor(F.xxhash64("path", "submitted_at", F.coalesce("here", F.lit(False)))).alias(COVERED)))
    due = state.join(reports.select("load_id", COVERED), ["load_id", COVERED], "left_anti")
    return listings.join(due, "load_id")


def bulk_load(spark: SparkSession, lines: DataFrame | None, manifest: DataFrame, tables: LoadTables,
              chunk_lines: int = fasta_ops.DEFAULT_CHUNK_LINES,
              landing: str | None = None, record_rows: DataFrame | None = None, strict: bool = False,
              whole_manifest: bool = False) -> int:
    """Load pending listings of ``manifest``.

    The files come from the line table ``lines``; or, with ``landing``, from
    raw FASTA files under that folder (manifest paths are relative to it;
    gzip is read transparently); or from ``record_rows``, raw files already
    read one record per row by any of the record readers.  With ``strict``, a
    file with any defect is refused whole, and the rejects hold its first
    defect only.  With ``whole_manifest``, loads that the manifest no longer
    lists at all leave the table too.  Returns the number of loads completed by this run (0 when
    nothing was pending).
    """
    for t in (tables.rejects, tables.reports, tables.missing):
        t.create()
    tables.table.create()
    if landing is not None:
        record_rows = landing_records(spark, landing)
    source = lines if record_rows is None else record_rows
    pending = pending_listings(manifest, tables.reports.read(), source.select("path").distinct())
    pending = pending.checkpoint(eager=True)
    if whole_manifest:
        gone = tables.reports.read().select("load_id", BATCH).join(manifest, "load_id", "left_anti").distinct().collect()
        for table in (tables.table.batches, tables.rejects, tables.missing, tables.reports):
            table.drop_batches(row[BATCH] for row in gone)
    # Each of these batches is replaced whole, whether or not it still has rows in a table.
    batches = [row[0] for row in pending.select(load_batch(F.col("load_id"))).distinct().collect()]
    if not batches:
        return 0
    listing_side = pending.drop(COVERED)
    paths = pending.select("path").distinct()
    if record_rows is None:
        chunked = fasta_ops.chunk_line_table(lines.join(paths, "path", "left_semi"), chunk_lines)
        scan = fasta_ops.finish(staged(fasta_ops.place(chunked), "placed-pieces", "zstd"))
        records = annotate_headers(scan.records)
        file_rejects = scan.rejects
        present = scan.files
    else:
        scan = fasta_ops.scan_record_rows(record_rows.join(F.broadcast(paths), "path", "left_semi"))
        records = staged(annotate_headers(scan.records), "records", "zstd")
        file_rejects = scan.rejects.checkpoint(eager=True)
        present = scan.files.checkpoint(eager=True)

    listed = records.join(listing_side, "path").withColumn(BATCH, load_batch(F.col("load_id")))
    good = listed.where(~F.col("malformed"))
    if strict:
        defective = records.where("malformed").select("path").union(file_rejects.select("path")).distinct()
        good = good.join(defective, "path", "left_anti")
    rows = to_protein_rows(good, file_version(F.col("submitted_at"), F.col("path"), F.col("record_no")),
                           tables.table.buckets, carry=(BATCH,))
    tables.table.write_batch(rows, replaces=batches)

    record_rejects = listed.where(F.col("malformed")).select(
        F.lit("record").alias("kind"), "path", "record_no", F.lit(None).cast("long").alias("line_no"),
        F.col("description").alias("text"), F.lit("malformed_header").alias("reason"),
        "load_id", "submitted_at", BATCH)
    whole_file_rejects = file_rejects.join(listing_side, "path").select(
        F.lit("file").alias("kind"), "path", F.lit(None).cast("long").alias("record_no"), "line_no",
        F.col("line").alias("text"), "reason", "load_id", "submitted_at", load_batch(F.col("load_id")).alias(BATCH))
    rejects = record_rejects.unionByName(whole_file_rejects)
    if strict:
        rejects = first_defects(rejects)
    tables.rejects.write(rejects, batches)

    missing = (pending.join(present, "path", "left_anti")
               .select("path", "load_id", "submitted_at", COVERED, load_batch(F.col("load_id")).alias(BATCH)))
    tables.missing.write(missing, batches)

    tables.reports.write(load_reports(pending, present, records, file_rejects))
    return len(batches)


def first_defects(rejects: DataFrame) -> DataFrame:
    """The first defect of each listed file; text before the first header precedes all records."""
    listing = ["path", "load_id", "submitted_at", BATCH]
    defect = F.struct("kind", "record_no", "line_no", "text", "reason")
    return (rejects.groupBy(*listing).agg(F.min_by(defect, F.coalesce("record_no", F.lit(0))).alias("first"))
            .select("first.*", *listing))


def landing_records(spark: SparkSession, landing: str) -> DataFrame:
    """Every FASTA file under ``landing``, one record per row, with its path
    relative to ``landing`` (the manifest's naming)."""
    from seqforge.sources.fasta_text import qualified_uri, read_fasta_records, relative_path

    return read_fasta_records(spark, landing, recursive=True, path=relative_path(qualified_uri(spark, landing)))


def load_reports(pending: DataFrame, present: DataFrame, records: DataFrame, file_rejects: DataFrame) -> DataFrame:
    """Per load: listed files, files present, records, valid and malformed, rejected files."""
    per_file = (records.groupBy("path")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.sum((~F.col("malformed")).cast("long")).alias("valid"),
                     F.sum(F.col("malformed").cast("long")).alias("malformed")))
    files = (pending.select("load_id", "path", COVERED).distinct()
             .join(present.withColumn("present", F.lit(1)), "path", "left")
             .join(per_file, "path", "left")
             .join(file_rejects.select("path", F.lit(1).alias("rejected")), "path", "left"))
    return (files.groupBy("load_id", COVERED)
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("present"), F.lit(0)).cast("long").alias("present"),
                 F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
                 F.coalesce(F.sum("valid"), F.lit(0)).cast("long").alias("valid"),
                 F.coalesce(F.sum("malformed"), F.lit(0)).cast("long").alias("malformed"),
                 F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("file_rejects"))
            .withColumn(BATCH, load_batch(F.col("load_id"))))
