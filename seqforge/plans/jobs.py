"""End-to-end jobs: bulk load, stream ingest, combined feed, import, compaction.

Each ``(spark, base_dir)`` function runs its job over the input tables in
``base_dir``, writes its tables into a fresh folder under the session's shared
folder (``spark.checkpoint.dir``) and returns the resulting table as a lazy
DataFrame.  The reusable pieces take explicit locations instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.functions.derived import DEFAULT_BUCKETS
from seqforge.functions.text import utf8_length
from seqforge.operators.lookup import batch_lookup
from seqforge.plans import bulk_load as bl
from seqforge.plans import store_reports
from seqforge.schema import MAX_KEY_BYTES, PROTEIN_COLUMNS
from seqforge.session import run_dir, table_path
from seqforge.sinks.commits import BATCH
from seqforge.sinks.table import ProteinTable
from seqforge.sources import tables
from seqforge.sources.topic import read_envelope_files
from seqforge.streaming.ingest import IngestTables


# -- building blocks ---------------------------------------------------------

def load_files(spark: SparkSession, base_dir: str, workspace: str, table: ProteinTable | None = None,
               manifest: DataFrame | None = None, landing: str | None = None, strict: bool = False) -> bl.LoadTables:
    """Bulk-load the files of ``manifest`` (by default the manifest table) into
    ``workspace``: from the line table, or from raw FASTA files under ``landing``."""
    load_tables = bl.LoadTables.at(spark, workspace, table=table)
    lines = None if landing else tables.fasta_lines(spark, base_dir)
    listings = tables.fasta_files(spark, base_dir) if manifest is None else manifest
    bl.bulk_load(spark, lines, listings, load_tables, landing=landing, strict=strict)
    return load_tables


def ingest_topic(spark: SparkSession, source: str, workspace: str,
                 table: ProteinTable | None = None, max_files_per_trigger: int | None = None) -> IngestTables:
    """Ingest every message available in ``source`` (an envelope Parquet file or
    a folder of them) into ``workspace`` and stop; a rerun resumes from the
    checkpoint."""
    ingest_tables = IngestTables(spark, workspace, table=table)
    stream = read_envelope_files(spark, source, max_files_per_trigger)
    query = ingest_tables.ingest().start(stream, ingest_tables.checkpoint, available_now=True)
    query.awaitTermination()
    return ingest_tables


def messages_source(base_dir: str) -> str:
    """The message table of ``base_dir`` as a file-stream source."""
    return table_path(base_dir, tables.MESSAGES)


# -- registered jobs -----------------------------------------------------------

def fasta_bulk_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every listed FASTA file into a new keyed table; return the table."""
    return load_files(spark, base_dir, run_dir(spark, "bulk-load")).table.read()


def strict_fasta_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every listed FASTA file without defects, refusing the others whole; return the table."""
    return load_files(spark, base_dir, run_dir(spark, "strict-load"), strict=True).table.read()


def fasta_bulk_load_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    """A bulk load stopped after its first load, resumed, then run once more.

    The table must end as one clean load leaves it.
    """
    workspace = run_dir(spark, "bulk-load-rerun")
    manifest = tables.fasta_files(spark, base_dir)
    first = manifest.orderBy("submitted_at", "load_id").limit(1).select("load_id")
    load_files(spark, base_dir, workspace, manifest=manifest.join(first, "load_id", "left_semi"))
    load_files(spark, base_dir, workspace)
    return load_files(spark, base_dir, workspace).table.read()


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the message topic from its earliest offsets; return the table."""
    return ingest_topic(spark, messages_source(base_dir), run_dir(spark, "stream-ingest")).table.read()


def growing_table_ingest(spark: SparkSession, base_dir: str, first_buckets: int = 5,
                         rows_per_bucket: int = 100) -> DataFrame:
    """Ingest the message topic into a table that starts small and gets a
    bucket for every started ``rows_per_bucket`` rows; return the table."""
    workspace = run_dir(spark, "growing-ingest")
    table = ProteinTable(spark, f"{workspace}/proteins", first_buckets)
    ingest_tables = IngestTables(spark, workspace, table=table, rows_per_bucket=rows_per_bucket)
    stream = read_envelope_files(spark, messages_source(base_dir))
    ingest_tables.ingest().start(stream, ingest_tables.checkpoint, available_now=True).awaitTermination()
    table.grow_by_rows(rows_per_bucket)
    return table.read()


def combined_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed one keyed table from the FASTA bulk load and the message stream."""
    workspace = run_dir(spark, "combined")
    shared = ProteinTable(spark, f"{workspace}/proteins", DEFAULT_BUCKETS)
    load_files(spark, base_dir, f"{workspace}/files", table=shared)
    ingest_topic(spark, messages_source(base_dir), f"{workspace}/stream", table=shared)
    return shared.read()


def accession_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed an indexed table from the FASTA bulk load and the message stream;
    return which buckets hold each accession, and how many rows of it."""
    workspace = run_dir(spark, "accession-index")
    shared = ProteinTable(spark, f"{workspace}/proteins", DEFAULT_BUCKETS, indexed=True)
    load_files(spark, base_dir, f"{workspace}/files", table=shared)
    ingest_topic(spark, messages_source(base_dir), f"{workspace}/stream", table=shared)
    return shared.accession_buckets()


def table_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the stream's append-only versioned table as one row per key."""
    workspace = run_dir(spark, "compaction")
    source = ingest_topic(spark, messages_source(base_dir), f"{workspace}/stream").table
    target = source.compact_to(ProteinTable(spark, f"{workspace}/compacted", source.buckets))
    return target.read()


def legacy_store_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Migrate the old table export into a new keyed table."""
    rows = store_reports.legacy_rows(spark, base_dir, DEFAULT_BUCKETS)
    versioned = rows.select(
        *[c for c in PROTEIN_COLUMNS],
        F.struct(F.col("written_at").alias("ts"), F.lit("legacy").alias("source"),
                 F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("pos")).alias("version"),
        F.lit("legacy-import").alias(BATCH))
    table = ProteinTable(spark, f"{run_dir(spark, 'legacy-import')}/proteins", DEFAULT_BUCKETS).create()
    table.write_batch(versioned)
    return table.read()


def stream_proteins_per_db(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proteins (distinct keys) and distinct accessions per db after the stream ingest."""
    return (stream_ingest(spark, base_dir).groupBy("db")
            .agg(F.count(F.lit(1)).alias("proteins"), F.count_distinct("accession").alias("accessions")))


def table_bucket_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (db, bucket) of the ingested table and their skew within the db."""
    per_bucket = stream_ingest(spark, base_dir).groupBy("db", "randompartition").agg(F.count(F.lit(1)).alias("rows"))
    skew = F.col("rows") / F.avg("rows").over(Window.partitionBy("db"))
    return per_bucket.select("db", "randompartition", "rows", skew.cast("double").alias("skew"))


def batch_lookup_ingested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the search log against the table fed by files and stream,
    resolving only the keys the searched sequences can match."""
    workspace = run_dir(spark, "combined-lookup")
    shared = ProteinTable(spark, f"{workspace}/proteins", DEFAULT_BUCKETS)
    load_files(spark, base_dir, f"{workspace}/files", table=shared)
    ingest_topic(spark, messages_source(base_dir), f"{workspace}/stream", table=shared)
    return shared.lookup_many(tables.lookup_requests(spark, base_dir))


def similar_sequence_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the search log with all rows at 90 % identity or more, from the
    table fed by files and stream: revised, mutated and misread relatives too."""
    from seqforge.operators.similar import find_similar

    return find_similar(tables.lookup_requests(spark, base_dir), combined_ingest(spark, base_dir))


def oversize_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """File and message records whose sequence is too long to be a store key.

    File records are sized from their pieces' byte lengths, so sequences are
    never joined just to be measured.
    """
    from seqforge.operators.records import split_headers
    from seqforge.plans import fasta_reports, message_reports

    sizes = fasta_reports.scan_collection(spark, base_dir).record_sizes.where(F.col("amino_bytes") > MAX_KEY_BYTES)
    good, _ = split_headers(sizes)
    files = good.select(
        F.lit("file").alias("source"),
        F.concat_ws("#", "path", F.col("record_no").cast("string")).alias("locator"),
        "db", "accession", "amino_bytes")
    msgs = message_reports.json_decoding(spark, base_dir).select(
        F.lit("message").alias("source"),
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("locator"),
        "db", "accession", utf8_length(F.col("amino")).alias("amino_bytes"))
    return files.unionByName(msgs.where(F.col("amino_bytes") > MAX_KEY_BYTES))


def topic_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message envelope of both protein topics, read as a stream from the
    earliest offsets into an exactly-once file sink; returns the sink's rows."""
    from seqforge.schema import MESSAGE_ENVELOPE_SCHEMA
    from seqforge.streaming.preview import start_file_sink, subscribed

    workspace = run_dir(spark, "topic-read")
    stream = subscribed(read_envelope_files(spark, messages_source(base_dir)))
    start_file_sink(stream, f"{workspace}/envelopes", f"{workspace}/_checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(MESSAGE_ENVELOPE_SCHEMA).parquet(f"{workspace}/envelopes")


def topic_console_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Show arriving messages on the console as key and value text, from the
    earliest offsets; returns every previewed row."""
    from seqforge.streaming.preview import PREVIEW_SCHEMA, ConsolePreview

    workspace = run_dir(spark, "topic-preview")
    preview = ConsolePreview(f"{workspace}/preview")
    preview.start(read_envelope_files(spark, messages_source(base_dir)), f"{workspace}/_checkpoint",
                  available_now=True).awaitTermination()
    return spark.read.schema(PREVIEW_SCHEMA).parquet(preview.sink).drop("epoch")


def cassandra_export(spark: SparkSession, base_dir: str, keyspace: str = "proteins",
                     table: str = "protein", workspace: str | None = None) -> DataFrame:
    """Rows of the message batch reduced to one per key, oversize sequences
    kept in a rejects table, the rest written to the wide-column table when the
    session names a Cassandra host; returns the rows for the write."""
    from seqforge.plans.message_reports import versioned_rows
    from seqforge.sinks.cassandra import connector_configured, prepare_export, write_cassandra

    rows, rejects = prepare_export(versioned_rows(spark, base_dir))
    rejects.write.parquet((workspace or run_dir(spark, "cassandra-export")) + "/rejects")
    if connector_configured(spark):
        write_cassandra(rows, keyspace, table)
    return rows


def fasta_load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a bulk load quarantines: files with text before their first
    header and records with malformed headers, once per listing."""
    load = load_files(spark, base_dir, run_dir(spark, "load-rejects"))
    return load.rejects.read().drop(BATCH)


def fasta_load_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-load completion reports a bulk load writes."""
    load = load_files(spark, base_dir, run_dir(spark, "load-reports"))
    return load.reports.read().drop(BATCH, bl.COVERED)


def fasta_missing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings a bulk load found without lines (missing or empty files)."""
    load = load_files(spark, base_dir, run_dir(spark, "load-missing"))
    return load.missing_files().select("path", "load_id", "submitted_at")


def stream_ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejects table the message ingest writes, with reason and position."""
    ingest = ingest_topic(spark, messages_source(base_dir), run_dir(spark, "stream-rejects"))
    return ingest.rejects.read().drop(BATCH)


def ingested_sequence_lookup(spark: SparkSession, base_dir: str, s: str | None = None,
                             d: str | None = None) -> DataFrame:
    """Exact sequence lookup on the table fed by files and stream, reading only
    the sequence's bucket; by default the most requested stored sequence."""
    workspace = run_dir(spark, "ingested-lookup")
    shared = ProteinTable(spark, f"{workspace}/proteins", DEFAULT_BUCKETS)
    load_files(spark, base_dir, f"{workspace}/files", table=shared)
    ingest_topic(spark, messages_source(base_dir), f"{workspace}/stream", table=shared)
    if s is None:
        row = (tables.lookup_requests(spark, base_dir).where(F.col("amino").isNotNull())
               .join(shared.versions().select("amino"), "amino", "left_semi")
               .groupBy("amino").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("amino").asc()).first())
        s = row["amino"] if row else ""
    return shared.lookup(s, d)


def combined_source_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per database of the table fed by files and stream: its keys, how many
    the file load won, how many the stream won, and how many both wrote."""
    workspace = run_dir(spark, "combined-sources")
    shared = ProteinTable(spark, f"{workspace}/proteins", DEFAULT_BUCKETS)
    load_files(spark, base_dir, f"{workspace}/files", table=shared)
    ingest_topic(spark, messages_source(base_dir), f"{workspace}/stream", table=shared)
    return source_summary(shared)


def source_summary(table: ProteinTable) -> DataFrame:
    """Winning source and source overlap per key, totalled per database."""
    kind = F.when(F.col(BATCH).startswith("load-"), F.lit("file")).otherwise(F.lit("message"))
    per_key = (table.versions().withColumn("kind", kind)
               .groupBy("db", "randompartition", "amino", "accession")
               .agg(F.max_by("kind", "version").alias("winner"),
                    F.max((F.col("kind") == "file").cast("int")).alias("has_file"),
                    F.max((F.col("kind") == "message").cast("int")).alias("has_message")))
    return (per_key.groupBy("db")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.sum((F.col("winner") == "file").cast("long")).alias("won_by_files"),
                 F.sum((F.col("winner") == "message").cast("long")).alias("won_by_messages"),
                 F.sum((F.col("has_file") * F.col("has_message")).cast("long")).alias("in_both")))


def _quarantine(spark: SparkSession, rejects: DataFrame, job: str, columns: list[str]) -> DataFrame:
    """Write ``rejects`` as a new rejects table and return its rows."""
    location = f"{run_dir(spark, job)}/rejects"
    rejects.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location).select(*columns)


def quarantine_file_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the files with text before their first header to a rejects table."""
    from seqforge.plans import fasta_reports

    return _quarantine(spark, fasta_reports.fasta_scan_rejects(spark, base_dir), "file-rejects",
                       ["path", "reason", "line_no", "line"])


def quarantine_header_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the records with malformed headers to a rejects table."""
    from seqforge.plans import fasta_reports

    return _quarantine(spark, fasta_reports.header_rejects(spark, base_dir), "header-rejects",
                       ["path", "record_no", "description", "reason"])


def quarantine_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write undecodable messages to a rejects table with reason and version
    (timestamp, topic, partition, offset)."""
    from seqforge.operators import messages as msg
    from seqforge.plans import message_reports

    rejects = msg.decode_rejects(message_reports.decoded(spark, base_dir))
    return _quarantine(spark, rejects.select("timestamp", "topic", "partition", "offset", "reason", "value"),
                       "message-rejects", ["topic", "partition", "offset", "reason", "value"])


def upsert_message_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert all decoded messages as one batch into a new keyed table, which
    stores each row with its version; returns one row per key."""
    from seqforge.plans.message_reports import versioned_rows

    table = ProteinTable(spark, f"{run_dir(spark, 'keyed-upsert')}/proteins", DEFAULT_BUCKETS).create()
    table.write_batch(versioned_rows(spark, base_dir), batch="messages")
    return table.read()


def key_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored version of keys written more than once to the table fed
    by files and stream, with the one that is current: the audit trail of the
    upsert."""
    workspace = run_dir(spark, "version-history")
    shared = ProteinTable(spark, f"{workspace}/proteins", DEFAULT_BUCKETS)
    load_files(spark, base_dir, f"{workspace}/files", table=shared)
    ingest_topic(spark, messages_source(base_dir), f"{workspace}/stream", table=shared)
    return version_history(shared)


def version_history(table: ProteinTable) -> DataFrame:
    """Versions of keys with two or more of them, newest marked current."""
    key = ["db", "randompartition", "amino", "accession"]
    versions = table.versions()
    # One small row per key decides which keys qualify; the join back moves
    # only their versions, and adaptive execution splits a hot key.
    per_key = (versions.groupBy(*key)
               .agg(F.count(F.lit(1)).alias("n_versions"), F.max("version").alias("top"))
               .where(F.col("n_versions") >= 2))
    return versions.join(per_key, key).select(
        *key, "uuid", "description",
        F.col("version.ts").alias("version_time"), F.col("version.source").alias("version_source"),
        F.col("version.block").alias("version_block"), F.col("version.pos").alias("version_pos"),
        BATCH, (F.col("version") == F.col("top")).alias("current"), "n_versions")

# ---------------------------------------------------------------------------
# The same results in SQL over the input tables (DuckDB dialect).

def _hex_sql(value: str, digits: int) -> str:
    return f"lpad(lower(hex({value})), {digits}, '0')"


def time_uuid_sql(ts: str, *identity: str) -> str:
    """SQL for the version-1 id of ``functions.derived.time_uuid``."""
    ticks = f"(epoch_us({ts}) * 10 + 122192928000000000)"
    digest = f"md5(concat_ws(chr(0), {', '.join(f'CAST({i} AS VARCHAR)' for i in identity)}))"
    clock = f"((('0x' || substr({digest}, 1, 4))::BIGINT & 16383) | 32768)"
    return ("concat_ws('-', "
            f"{_hex_sql(f'({ticks} & 4294967295)', 8)}, "
            f"{_hex_sql(f'(({ticks} >> 32) & 65535)', 4)}, "
            f"{_hex_sql(f'((({ticks} >> 48) & 4095) | 4096)', 4)}, "
            f"{_hex_sql(clock, 4)}, substr({digest}, 5, 12))")


_BUCKET_SQL = "CAST(('0x' || substr(md5(amino), 1, 8))::BIGINT % 16 AS INTEGER)"
_PREFIX_SQL = ("CASE WHEN length(amino) >= 6 THEN substr(amino, 1, 6) "
               "WHEN length(amino) >= 1 THEN substr(amino, 1, length(amino) - 1) ELSE '-' END")


def _FASTA_CTE() -> str:
    from seqforge.plans.fasta_reports import FASTA_RECORDS_CTE

    return FASTA_RECORDS_CTE


def _bulk_load_sql(listings: str = "SELECT DISTINCT path, load_id, submitted_at FROM fasta_files") -> str:
    from seqforge.plans.fasta_reports import FASTA_RECORDS_CTE

    return f"""WITH {FASTA_RECORDS_CTE},
listings AS ({listings}),
cand AS (
  SELECT g.db, g.accession, g.description, g.amino, l.submitted_at, g.path, g.record_no,
         {_BUCKET_SQL.replace('amino', 'g.amino')} AS randompartition
  FROM good g JOIN listings l ON l.path = g.path),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY db, randompartition, amino, accession
                               ORDER BY submitted_at DESC, path DESC, record_no DESC) AS rn
  FROM cand)
SELECT {time_uuid_sql('submitted_at', 'path', "'0'", 'record_no')} AS uuid,
       db, accession, description, amino, {_PREFIX_SQL} AS firstaminos, randompartition
FROM ranked WHERE rn = 1"""


# The table a bulk load of the whole manifest leaves, from an empty table.
FASTA_BULK_LOAD_SQL = _bulk_load_sql()

# The table a strict load leaves: files with any defect are left out.
STRICT_FASTA_LOAD_SQL = _bulk_load_sql(
    "SELECT DISTINCT path, load_id, submitted_at FROM fasta_files WHERE path NOT IN "
    "(SELECT path FROM file_rejects UNION ALL SELECT path FROM annotated WHERE malformed)")

# The table the folder stream leaves: each path once, at its earliest listing.
FASTA_FOLDER_STREAM_SQL = _bulk_load_sql(
    "SELECT path, min(load_id) AS load_id, min(submitted_at) AS submitted_at FROM fasta_files GROUP BY path")

# The old export migrated: one row per (db, amino, accession), latest write.
LEGACY_STORE_IMPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM protein_store),
w AS (
  SELECT *, row_number() OVER (PARTITION BY db, amino, accession ORDER BY written_at DESC, uuid DESC) AS rn
  FROM d)
SELECT uuid, db, accession, description, amino, {_PREFIX_SQL} AS firstaminos, {_BUCKET_SQL} AS randompartition
FROM w WHERE rn = 1
"""

# Quarantined input of a bulk load of the whole manifest.
FASTA_LOAD_REJECTS_SQL = f"""WITH {_FASTA_CTE()},
listings AS (SELECT DISTINCT path, load_id, submitted_at FROM fasta_files)
SELECT 'record' AS kind, a.path, a.record_no, CAST(NULL AS BIGINT) AS line_no, a.description AS text,
       'malformed_header' AS reason, l.load_id, l.submitted_at
FROM annotated a JOIN listings l ON l.path = a.path WHERE a.malformed
UNION ALL
SELECT 'file', r.path, CAST(NULL AS BIGINT), r.line_no, r.line, r.reason, l.load_id, l.submitted_at
FROM file_rejects r JOIN listings l ON l.path = r.path"""

# Per-load reports of a bulk load of the whole manifest.
FASTA_LOAD_REPORTS_SQL = f"""WITH {_FASTA_CTE()},
per_file AS (
  SELECT path, count(*) AS records, count(*) FILTER (WHERE NOT malformed) AS valid,
         count(*) FILTER (WHERE malformed) AS malformed
  FROM annotated GROUP BY path),
present AS (SELECT DISTINCT path FROM fasta_lines),
listed AS (SELECT DISTINCT load_id, path FROM fasta_files)
SELECT l.load_id, count(*) AS files, count(p.path) AS present,
       CAST(coalesce(sum(f.records), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(f.valid), 0) AS BIGINT) AS valid,
       CAST(coalesce(sum(f.malformed), 0) AS BIGINT) AS malformed,
       count(r.path) AS file_rejects
FROM listed l
LEFT JOIN present p ON p.path = l.path
LEFT JOIN per_file f ON f.path = l.path
LEFT JOIN file_rejects r ON r.path = l.path
GROUP BY l.load_id"""

# Listings whose file has no lines.
FASTA_MISSING_FILES_SQL = """
SELECT DISTINCT path, load_id, submitted_at FROM fasta_files
WHERE path NOT IN (SELECT DISTINCT path FROM fasta_lines)"""
