"""FASTA reports against their SQL statements, on the sample tables."""

import pytest

from seqforge.plans import fasta_reports as fr
from tests.conftest import assert_same, duck_rows, sf_dir

CASES = [
    (fr.fasta_scan, fr.FASTA_SCAN_SQL, ["path", "record_no", "description", "amino"]),
    (fr.fasta_scan_rejects, fr.FASTA_SCAN_REJECTS_SQL, ["path", "reason", "line_no", "line"]),
    (fr.header_annotation, fr.HEADER_ANNOTATION_SQL, ["path", "record_no", "db", "accession"]),
    (fr.header_rejects, fr.HEADER_REJECTS_SQL, ["path", "record_no", "description", "reason"]),
    (fr.sequence_prefix_report, fr.SEQUENCE_PREFIX_SQL, ["path", "record_no", "firstaminos"]),
    (fr.record_count, fr.RECORD_COUNT_SQL, ["records", "valid", "malformed", "file_rejects"]),
    (fr.proteins_per_db, fr.PROTEINS_PER_DB_SQL, ["db", "proteins"]),
    (fr.file_record_counts, fr.FILE_RECORD_COUNTS_SQL, ["path", "records", "malformed", "junk", "residues"]),
    (fr.manifest_check, fr.MANIFEST_CHECK_SQL, ["path", "listings", "loads", "first_submitted_at", "has_lines"]),
    (fr.load_record_counts, fr.LOAD_RECORD_COUNTS_SQL, ["load_id", "files", "present", "records", "valid"]),
    (fr.repeated_records, fr.REPEATED_RECORDS_SQL, ["db", "accession", "amino", "occurrences", "files"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql, columns):
    base = sf_dir(sf)
    assert_same(query(spark, base), duck_rows(base, sql), columns)


@pytest.mark.parametrize("chunk_lines", [1, 3, 7])
def test_prefix_from_pieces_equals_full_sequences(spark, chunk_lines):
    from pyspark.sql import functions as F

    from seqforge.functions.derived import sequence_prefix

    base = sf_dir("odd")
    scan = fr.scan_collection(spark, base, chunk_lines=chunk_lines)
    n, head = F.col("amino_length"), F.col("amino_head")
    got = scan.record_sizes.select(
        "path", "record_no",
        F.when(n >= 6, head).when(n >= 1, F.substring(head, F.lit(1), (n - 1).cast("int"))).otherwise("-"))
    expected = fr.fasta_scan(spark, base).select("path", "record_no", sequence_prefix(F.col("amino")))
    assert_same(got, expected.collect())
