"""FASTA files read one record per row, on hand-made files and small splits."""

import os
import tempfile

import pytest

from seqforge.operators import fasta
from seqforge.sources.fasta_text import large_cr_files, read_fasta_records
from tests.test_fasta_scan import CASES


@pytest.fixture(scope="module")
def folder():
    root = tempfile.mkdtemp(prefix="run-records-")
    for name, (content, _, _) in CASES.items():
        with open(os.path.join(root, name + ".fa"), "w", encoding="utf-8", newline="") as f:
            f.write(content)
    return root


@pytest.mark.parametrize("split", [7, 64, 1 << 20])
def test_cases(spark, folder, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        scan = fasta.scan_record_rows(read_fasta_records(spark, folder))
        records, rejects = {}, {}
        for r in scan.records.collect():
            records.setdefault(os.path.basename(r.path)[:-3], []).append((r.record_no, r.description, r.amino))
        for r in scan.rejects.collect():
            rejects[os.path.basename(r.path)[:-3]] = (r.line_no, r.line)
        files = {os.path.basename(r.path)[:-3] for r in scan.files.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for name, (content, expected, expected_rejects) in CASES.items():
        got = sorted(records.get(name, []))
        assert [(d, a) for _, d, a in got] == expected, (name, got)
        assert [n for n, _, _ in got] == list(range(1, len(expected) + 1)), name
        assert ([rejects[name]] if name in rejects else []) == list(expected_rejects), (name, rejects.get(name))
    assert {n for n, (c, _, _) in CASES.items() if c} == files


def test_large_cr_file_is_read_in_splits(spark, scratch_dir):
    """Three copies of made-up records that differ in their line ends only; one folder has a name to be escaped."""
    lines = [line for i in range(400) for line in (f">sp|P{i}|x", "MKTAYIAK" * (i % 5), "GG")]
    for name, eol in {"lf": "\n", "crlf": "\r\n", "cr": "\r"}.items():
        os.makedirs(f"{scratch_dir}/cr files+/{name}")
        with open(f"{scratch_dir}/cr files+/{name}/a%b.fa", "w", newline="") as f:
            f.write(eol.join(lines) + eol)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    try:
        root = f"{scratch_dir}/cr files+"
        assert [f.split("/")[-2] for f in large_cr_files(spark, root, recursive=True)] == ["cr"]
        rows = read_fasta_records(spark, root, recursive=True)
        found = {}
        for r in fasta.scan_record_rows(rows).records.collect():
            found.setdefault(r.path.split("/")[-2], set()).add((r.record_no, r.description, r.amino))
        splits = rows.where("path like '%/cr/%'").select("split_start").distinct().count()
        longest = rows.selectExpr("max(length(value))").first()[0]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(found["lf"]) == 400 and found["cr"] == found["lf"] == found["crlf"]
    assert splits > 5 and longest < 100


# The line reader cannot see whether a file's last line ends with a line break,
# so it drops a final '>' line either way.
LINE_READER_UNDECIDABLE = {"final_marker_with_newline", "bom_marker_newline"}


def test_cases_line_reader(spark, folder):
    from seqforge.sources.fasta_text import read_fasta_text

    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        scan = fasta.scan(read_fasta_text(spark, folder, chunk_lines=2), remove_mark=False)
        records = {}
        for r in scan.records.collect():
            records.setdefault(os.path.basename(r.path)[:-3], []).append((r.record_no, r.description, r.amino))
        rejected = {os.path.basename(r.path)[:-3]: r.line for r in scan.rejects.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for name, (content, expected, expected_rejects) in CASES.items():
        if name in LINE_READER_UNDECIDABLE:
            continue
        got = sorted(records.get(name, []))
        assert [(d, a) for _, d, a in got] == expected, (name, got)
        assert ([rejected[name]] if name in rejected else []) == [t for _, t in expected_rejects], name


def test_records_stay_where_they_are_read(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = fasta.scan_record_rows(read_fasta_records(spark, folder, recursive=True)).records
        plan = records._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
