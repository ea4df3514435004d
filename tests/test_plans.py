"""Physical plans: no Python in the hot path, filters and buckets pushed down."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from seqforge.operators.lookup import find_sequence
from seqforge.plans import fasta_reports, message_reports, store_reports
from seqforge.sinks.table import ProteinTable
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _reports():
    for module in (fasta_reports, message_reports, store_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and fn.__annotations__.get("return") in ("DataFrame",):
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.mark.parametrize("name,fn", list(_reports()), ids=[n for n, _ in _reports()])
def test_no_python_in_plans(spark, name, fn):
    plan = _plan(fn(spark, sf_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_store_lookup_pushes_equality(spark):
    df = store_reports.sequence_lookup(spark, sf_dir("sf0.01"), s="MKTAYIAK", d="sp")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(amino), IsNotNull(db), EqualTo(amino,MKTAYIAK), EqualTo(db,sp)]" in plan


def test_table_lookup_reads_one_bucket(spark, scratch_dir):
    table = ProteinTable(spark, os.path.join(scratch_dir, "t"), buckets=16).create()
    rows = message_reports.versioned_rows(spark, sf_dir("sf0.001")).withColumn("batch", F.lit("b0"))
    table.write_batch(rows)
    seq = rows.select("amino").first()[0]
    found = find_sequence(table.versions(), seq, buckets=16)
    plan = _plan(found)
    assert "PartitionFilters: [isnotnull(randompartition" in plan
    assert "EqualTo(amino," in plan
    assert found.count() >= 1
    bucket = found.select("randompartition").first()[0]
    scan_line = next(ln for ln in plan.splitlines() if "PartitionFilters" in ln)
    assert f" = {bucket})" in scan_line.split("PartitionFilters:")[1].split("]")[0]


def test_scan_shuffles_lines_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(fasta_reports.fasta_scan(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    import re

    ids = set(re.findall(r"Exchange hashpartitioning\(path#\d+, chunk#\d+L?, \d+\)[^\n]*plan_id=(\d+)", plan))
    # One exchange of the lines for the window, reused by every branch, and
    # the exchange of the (map-side combined) chunk summary.
    assert len(ids) == 2, plan


@pytest.mark.parametrize("report", [fasta_reports.record_count, fasta_reports.file_record_counts,
                                    fasta_reports.load_record_counts, fasta_reports.header_annotation,
                                    fasta_reports.header_rejects, fasta_reports.proteins_per_db])
def test_sequence_lines_stay_where_they_are_read(spark, report, capsys):
    report(spark, sf_dir("sf0.001")).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    moved = [n for n in nodes if ") Exchange" in n and " line#" in n]
    scans = [n for n in nodes if ") Scan parquet" in n]
    # Only header lines may move, and they are filtered at the scan.
    assert len(moved) <= sum("StringStartsWith(line,>)" in n for n in scans), moved
    if report in (fasta_reports.record_count, fasta_reports.load_record_counts, fasta_reports.file_record_counts):
        assert not moved
