"""Tables with a commit log: whole batches, folds, growth and withdrawals.

All messages and sequences are made up for these tests.
"""

import datetime as dt
import hashlib
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from seqforge.operators.records import to_protein_rows
from seqforge.plans import bulk_load as bl
from seqforge.plans import jobs
from seqforge.schema import VERSION_TYPE
from seqforge.sinks.table import ProteinTable
from tests.conftest import assert_same, norm_rows, sf_dir

T0 = dt.datetime(2026, 1, 1)
ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def entries(spark, rows, at=0):
    """Versioned rows of ``(accession, amino)``, written ``at`` seconds after the start."""
    data = [("sp", acc, f">{acc} {at}", amino, (T0 + dt.timedelta(seconds=at), "t", 0, i)) for i, (acc, amino) in enumerate(rows)]
    return spark.createDataFrame(data, f"db string, accession string, description string, amino string, v {VERSION_TYPE.simpleString()}")


def held(table):
    return sorted((r.accession, r.description) for r in table.read().collect())


def messages(spark, rng, first, count):
    rows = []
    for offset in range(first, first + count):
        value = {"db": "sp", "accession": f"P{rng.randrange(300)}", "amino": "".join(rng.choice("ACDEFG") for _ in range(4)),
                 "description": f">{offset}"}
        rows.append((None, bytearray(json.dumps(value).encode() if offset % 17 else b"{cut"), "t", 0, offset,
                     T0 + dt.timedelta(seconds=offset), 0))
    return spark.createDataFrame(rows, ENVELOPE)


def test_reload_equals_one_clean_load(spark, scratch_dir):
    """Withdrawn listings leave no row or reject behind, whatever buckets their rows were in."""
    names = [f"f{i}" for i in range(12)]
    lines = spark.createDataFrame([row for i, p in enumerate(names) for row in (
        (p, 0, f">sp|{p}|made up", "\n"), (p, 1, "MKTA" + "GAC"[i % 3] * (i + 1), "\n"), (p, 2, ">sp||", "\n"))],
        "path string, line_no long, line string, eol string")

    def manifest(listed):
        return spark.createDataFrame([(p, i, T0, "none") for p, i in listed],
                                     "path string, load_id long, submitted_at timestamp, compression string")

    def contents(tables):
        return [norm_rows(t.collect()) for t in (tables.table.read(), tables.rejects.read(), tables.reports.read())]

    again = bl.LoadTables.at(spark, scratch_dir + "/again")
    bl.bulk_load(spark, lines, manifest([(p, 1 + (p > "f5")) for p in names] + [("f3", 3)]), again)
    assert {r.randompartition for r in again.table.read().collect()} > {0}
    now = manifest([("f1", 1), ("f7", 2)])
    bl.bulk_load(spark, lines, now, again, whole_manifest=True)
    clean = bl.LoadTables.at(spark, scratch_dir + "/clean")
    bl.bulk_load(spark, lines, now, clean)
    assert contents(again) == contents(clean)
    assert len(contents(again)[0]) == 2 and len(contents(again)[1]) == 2
    # A load whose files are all gone leaves nothing but its report.
    bl.bulk_load(spark, lines.where("path <> 'f1'"), now, again)
    assert [r.accession for r in again.table.read().collect()] == ["f7"]


def test_withdrawn_entries_stay_away(spark, scratch_dir):
    table = ProteinTable(spark, scratch_dir + "/t")

    def write(rows, at, batch):
        table.write_batch(to_protein_rows(entries(spark, rows, at), F.col("v")), batch)

    write([("P1", "MK"), ("P2", "GG")], 1, "load-1")
    table.withdraw(entries(spark, [("P1", "MK")], 5).withColumnRenamed("v", "version"), "withdrawals-1")
    assert held(table) == [("P2", ">P2 1")]
    write([("P1", "MK")], 4, "load-2")
    assert held(table) == [("P2", ">P2 1")] and table.lookup("MK").count() == 0
    compacted = table.compact_to(ProteinTable(spark, scratch_dir + "/c"))
    assert held(compacted) == [("P2", ">P2 1")]
    write([("P1", "MK")], 6, "load-3")
    assert held(table) == [("P1", ">P1 6"), ("P2", ">P2 1")]


def expected_bucket(amino, n, first=5):
    h, m = int(hashlib.md5(amino.encode()).hexdigest()[:8], 16), first
    while 2 * m <= n:
        m *= 2
    return h % (2 * m) if h % (2 * m) < n else h % m


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_growing_ingest_keeps_the_streamed_rows(spark, tables):
    grown = jobs.growing_table_ingest(spark, sf_dir(tables)).persist()
    columns = [c for c in grown.columns if c != "randompartition"]
    assert_same(grown.select(columns), jobs.stream_ingest(spark, sf_dir(tables)).select(columns).collect())
    n = max(5, -(-grown.count() // 100))
    assert all(r.randompartition == expected_bucket(r.amino, n) for r in grown.select("amino", "randompartition").collect())
