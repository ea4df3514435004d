"""Reports over the FASTA collection: records, rejects, counts, manifest checks.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds the input
tables, and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over the input tables; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.functions.derived import sequence_prefix
from seqforge.operators import fasta as fasta_ops
from seqforge.operators import fasta_headers
from seqforge.operators.records import annotate_headers, split_headers
from seqforge.sources import tables


def scan_collection(spark: SparkSession, base_dir: str,
                    chunk_lines: int = fasta_ops.DEFAULT_CHUNK_LINES) -> fasta_ops.FastaScan:
    """Scan every file of the collection's line table."""
    return fasta_ops.scan_line_table(tables.fasta_lines(spark, base_dir), chunk_lines)


def fasta_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record: path, record_no, verbatim header and joined sequence."""
    return scan_collection(spark, base_dir).records


def fasta_scan_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files with text before their first header, with that first line."""
    return fasta_headers.file_rejects(tables.fasta_lines(spark, base_dir))


def record_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """path, record_no and header of every record, without moving sequences."""
    return fasta_headers.record_headers(tables.fasta_lines(spark, base_dir))


def header_annotation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source database and accession of every record with a usable header."""
    good, _ = split_headers(record_headers(spark, base_dir))
    return good.select("path", "record_no", "db", "accession")


def header_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose header cannot be split into database and accession."""
    _, bad = split_headers(record_headers(spark, base_dir))
    return bad.select("path", "record_no", "description", "reason")


def sequence_prefix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored prefix of every record, malformed headers included.

    The rule needs only the sequence's length and first six characters, which
    the scan keeps per record without joining the whole sequence.
    """
    sizes = scan_collection(spark, base_dir).record_sizes
    n, head = F.col("amino_length"), F.col("amino_head")
    prefix = (F.when(n >= 6, head)
              .when(n >= 1, F.substring(head, F.lit(1), (n - 1).cast("int")))
              .otherwise(F.lit("-")))
    return sizes.select("path", "record_no", prefix.alias("firstaminos"))


def record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of a full scan, valid and malformed, and rejected files."""
    stats = fasta_headers.file_counts(tables.fasta_lines(spark, base_dir))
    zero = F.lit(0).cast("long")
    totals = stats.agg(F.coalesce(F.sum("records"), zero).alias("records"),
                       F.coalesce(F.sum("malformed"), zero).alias("malformed"),
                       F.coalesce(F.sum("junk"), zero).cast("long").alias("file_rejects"))
    return totals.select("records", (F.col("records") - F.col("malformed")).alias("valid"), "malformed",
                         "file_rejects")


def proteins_per_db(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many proteins the collection holds per source database."""
    good, _ = split_headers(record_headers(spark, base_dir))
    return good.groupBy("db").agg(F.count(F.lit(1)).alias("proteins"))


def file_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: records, malformed headers, leading junk flag, residue total."""
    return fasta_headers.file_sizes(tables.fasta_lines(spark, base_dir))


def manifest_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile the load manifest with the files that have lines."""
    listed = (tables.fasta_files(spark, base_dir).groupBy("path")
              .agg(F.count(F.lit(1)).alias("listings"),
                   F.countDistinct("load_id").alias("loads"),
                   F.min("submitted_at").alias("first_submitted_at")))
    present = (tables.fasta_lines(spark, base_dir).select("path").distinct()
               .withColumn("has_lines", F.lit(True)))
    return (listed.join(present, "path", "full")
            .select("path",
                    F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
                    F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
                    "first_submitted_at",
                    F.coalesce("has_lines", F.lit(False)).alias("has_lines")))


def load_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load: listed files, files present, their records and valid records."""
    per_file = fasta_headers.file_counts(tables.fasta_lines(spark, base_dir)).select(
        "path", F.lit(1).alias("present"), "records", (F.col("records") - F.col("malformed")).alias("valid"))
    listed = tables.fasta_files(spark, base_dir).select("load_id", "path").distinct()
    return (listed.join(per_file, "path", "left")
            .groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("present"), F.lit(0)).cast("long").alias("present"),
                 F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
                 F.coalesce(F.sum("valid"), F.lit(0)).cast("long").alias("valid")))


def repeated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records (db, accession, amino) delivered more than once across files."""
    good, _ = split_headers(fasta_scan(spark, base_dir))
    return (good.groupBy("db", "accession", "amino")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("path").alias("files"))
            .where(F.col("occurrences") >= 2))


# ---------------------------------------------------------------------------
# The same results in SQL over the input tables (DuckDB dialect).

# Records of every file: byte-order mark removed from a file's first line, a
# lone final '>' without terminator dropped, sequence lines stripped of
# U+0000..U+0020 and joined in line order.
FASTA_RECORDS_CTE = r"""
fl AS (
  SELECT path, line_no, eol,
         CASE WHEN line_no = min(line_no) OVER (PARTITION BY path) AND starts_with(line, chr(65279))
              THEN substr(line, 2) ELSE line END AS text,
         line_no = max(line_no) OVER (PARTITION BY path) AS is_last
  FROM fasta_lines),
fk AS (SELECT * FROM fl WHERE NOT (is_last AND text = '>' AND eol = '')),
fn AS (
  SELECT path, line_no, text, starts_with(text, '>') AS is_header,
         CAST(sum(CASE WHEN starts_with(text, '>') THEN 1 ELSE 0 END)
              OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS record_no
  FROM fk),
records AS (
  SELECT path, record_no,
         max(CASE WHEN is_header THEN text END) AS description,
         coalesce(string_agg(CASE WHEN NOT is_header
                                  THEN regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END,
                             '' ORDER BY line_no), '') AS amino
  FROM fn WHERE record_no >= 1 GROUP BY path, record_no),
file_rejects AS (
  SELECT path, 'text_before_header' AS reason, min(line_no) AS line_no, arg_min(text, line_no) AS line
  FROM fn
  WHERE record_no = 0 AND regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
  GROUP BY path),
hp AS (
  SELECT *, length(description) - length(replace(description, '|', '')) AS pipes,
         split_part(description, '|', 1) AS head
  FROM records),
annotated AS (
  SELECT *,
         regexp_matches(description, '^[^|]*[|]{2,}$') OR (pipes >= 1 AND NOT regexp_matches(head, '>[^>]')) AS malformed,
         split_part(substr(head, strpos(head, '>') + 1), '>', 1) AS tag
  FROM hp),
good AS (
  SELECT path, record_no, description, amino,
         CASE WHEN pipes >= 2 THEN tag ELSE 'UNKNOWN' END AS db,
         CASE WHEN pipes >= 2 THEN split_part(description, '|', 2) WHEN pipes = 1 THEN tag ELSE 'UNKNOWN' END AS accession
  FROM annotated WHERE NOT malformed)
"""

FASTA_SCAN_SQL = f"WITH {FASTA_RECORDS_CTE} SELECT path, record_no, description, amino FROM records"

FASTA_SCAN_REJECTS_SQL = f"WITH {FASTA_RECORDS_CTE} SELECT path, reason, line_no, line FROM file_rejects"

HEADER_ANNOTATION_SQL = f"WITH {FASTA_RECORDS_CTE} SELECT path, record_no, db, accession FROM good"

HEADER_REJECTS_SQL = f"""WITH {FASTA_RECORDS_CTE}
SELECT path, record_no, description, 'malformed_header' AS reason FROM annotated WHERE malformed"""

SEQUENCE_PREFIX_SQL = f"""WITH {FASTA_RECORDS_CTE}
SELECT path, record_no,
       CASE WHEN length(amino) >= 6 THEN substr(amino, 1, 6)
            WHEN length(amino) >= 1 THEN substr(amino, 1, length(amino) - 1)
            ELSE '-' END AS firstaminos
FROM records"""

RECORD_COUNT_SQL = f"""WITH {FASTA_RECORDS_CTE}
SELECT count(*) AS records,
       count(*) FILTER (WHERE NOT malformed) AS valid,
       count(*) FILTER (WHERE malformed) AS malformed,
       (SELECT count(*) FROM file_rejects) AS file_rejects
FROM annotated"""

PROTEINS_PER_DB_SQL = f"WITH {FASTA_RECORDS_CTE} SELECT db, count(*) AS proteins FROM good GROUP BY db"

FILE_RECORD_COUNTS_SQL = f"""WITH {FASTA_RECORDS_CTE}
SELECT p.path,
       count(a.record_no) AS records,
       count(a.record_no) FILTER (WHERE a.malformed) AS malformed,
       CAST(CASE WHEN r.path IS NULL THEN 0 ELSE 1 END AS INTEGER) AS junk,
       CAST(coalesce(sum(length(a.amino)), 0) AS BIGINT) AS residues
FROM (SELECT DISTINCT path FROM fasta_lines) p
LEFT JOIN annotated a ON a.path = p.path
LEFT JOIN file_rejects r ON r.path = p.path
GROUP BY p.path, r.path"""

MANIFEST_CHECK_SQL = """
WITH listed AS (
  SELECT path, count(*) AS listings, count(DISTINCT load_id) AS loads, min(submitted_at) AS first_submitted_at
  FROM fasta_files GROUP BY path),
present AS (SELECT DISTINCT path FROM fasta_lines)
SELECT coalesce(l.path, p.path) AS path,
       coalesce(l.listings, 0) AS listings,
       coalesce(l.loads, 0) AS loads,
       l.first_submitted_at,
       p.path IS NOT NULL AS has_lines
FROM listed l FULL OUTER JOIN present p ON l.path = p.path"""

LOAD_RECORD_COUNTS_SQL = f"""WITH {FASTA_RECORDS_CTE},
per_file AS (
  SELECT path, count(*) AS records, count(*) FILTER (WHERE NOT malformed) AS valid
  FROM annotated GROUP BY path),
present AS (SELECT DISTINCT path FROM fasta_lines),
listed AS (SELECT DISTINCT load_id, path FROM fasta_files)
SELECT l.load_id,
       count(*) AS files,
       count(p.path) AS present,
       CAST(coalesce(sum(f.records), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(f.valid), 0) AS BIGINT) AS valid
FROM listed l
LEFT JOIN present p ON p.path = l.path
LEFT JOIN per_file f ON f.path = l.path
GROUP BY l.load_id"""

REPEATED_RECORDS_SQL = f"""WITH {FASTA_RECORDS_CTE}
SELECT db, accession, amino, count(*) AS occurrences, count(DISTINCT path) AS files
FROM good GROUP BY db, accession, amino HAVING count(*) >= 2"""
