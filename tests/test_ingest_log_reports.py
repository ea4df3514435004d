"""Lags and missed messages of a logged ingest, and changes between file deliveries."""

import datetime as dt
import random

import pytest

from seqforge.plans import delivery_reports, jobs, offset_reports
from seqforge.sources import tables
from tests.conftest import assert_same, duck_rows, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stream_lag_matches_sql(spark, sf):
    base = sf_dir(sf)
    assert_same(offset_reports.stream_lag(spark, base), duck_rows(base, offset_reports.STREAM_LAG_SQL),
                ["batch_id", "processed_at", "messages", "min_lag_us", "max_lag_us", "mean_lag_us"])


def test_long_ranges_unfold_in_steps(spark):
    log = spark.createDataFrame([(1, "t", 0, 10, 200_010), (1, "t", 0, 10, 200_010), (2, "t", 0, 7, 7)],
                                "batch_id long, topic string, partition long, from_offset long, until_offset long")
    read = offset_reports.offsets_read(log)
    row = read.selectExpr("count(*)", "count(distinct offset)", "min(offset)", "max(offset)").first()
    assert tuple(row) == (200_000, 200_000, 10, 200_009)


def test_stretches_hold_exactly_the_offsets_read(spark):
    chance = random.Random(4)
    ranges = [(b, "t", chance.randrange(2), start, start + chance.choice([0, 1, 7, 900, 140_000]))
              for b, start in enumerate(chance.choices(range(0, 600_000, 50), k=40))] + [(99, "t", 1, 900_000, 900_005)] * 2
    log = spark.createDataFrame(ranges, "batch_id long, topic string, partition long, from_offset long, until_offset long")
    edges = {o + d for r in ranges for o in r[3:] for d in (-1, 0, 1)} | {k * 65_536 + d for k in range(14) for d in (-1, 0)}
    places = [(t, p, o) for t in "tu" for p in (0, 1) for o in sorted(edges) if o >= 0]
    messages = spark.createDataFrame(places, "topic string, partition int, offset long")
    read = offset_reports.stretches_read(log)
    expected = {(t, p, o) for t, p, o in places if any(t == r[1] and p == r[2] and r[3] <= o < r[4] for r in ranges)}
    assert {tuple(r) for r in offset_reports.messages_read(messages, read).collect()} == expected
    missed = [tuple(r) for r in offset_reports.messages_read(messages, read, read=False).collect()]
    assert len(missed) == len(places) - len(expected) and not expected & set(missed)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_load_changes_match_sql(spark, sf):
    base = sf_dir(sf)
    assert_same(delivery_reports.load_changes(spark, base), duck_rows(base, delivery_reports.LOAD_CHANGES_SQL),
                ["path", "load_id", "previous_load_id", "db", "accession", "amino", "change", "description"])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_strict_load_matches_sql(spark, sf):
    base = sf_dir(sf)
    assert_same(jobs.strict_fasta_load(spark, base), duck_rows(base, jobs.STRICT_FASTA_LOAD_SQL))


def test_strict_load_reports_the_first_defect(spark, scratch_dir):
    from seqforge.plans import bulk_load as bl

    files = {"good": [">sp|A|x", "MK"], "junk": ["text", ">sp|B|x", "MK", ">sp||", "MK"],
             "bad": [">sp|C|x", "MK", ">sp||", "MK", ">>|D|x", "MK"]}
    lines = spark.createDataFrame([(p, n, line, "\n") for p, ls in files.items() for n, line in enumerate(ls)],
                                  "path string, line_no long, line string, eol string")
    manifest = spark.createDataFrame([(p, 1, dt.datetime(2026, 1, 1)) for p in files],
                                     "path string, load_id long, submitted_at timestamp")
    tables_ = bl.LoadTables.at(spark, scratch_dir + "/load", buckets=1)
    bl.bulk_load(spark, lines, manifest, tables_, strict=True)
    assert [r.accession for r in tables_.table.read().collect()] == ["A"]
    assert {(r.path, r.kind, r.record_no, r.line_no, r.text) for r in tables_.rejects.read().collect()} == {
        ("junk", "file", None, 0, "text"), ("bad", "record", 2, None, ">sp||")}
