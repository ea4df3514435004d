"""Bulk loads over several runs, on small made-up files, always end as one clean load."""

import datetime as dt

from pyspark.sql import functions as F

from seqforge.plans import bulk_load as bl

FIRST, SECOND = 1767225600001, 1767225600002  # equal in their first 12 digits


def inputs(spark, files, listings):
    """Line table and manifest of one-record files; every file's accession is its name."""
    lines = [(p, n, line, "\n") for p in files for n, line in enumerate([f">sp|{p}|made up", "MKTAYIAK" + p.upper()])]
    when = dt.datetime(2026, 1, 1)
    return (spark.createDataFrame(lines, "path string, line_no long, line string, eol string"),
            spark.createDataFrame([(p, i, when, "none") for p, i in listings],
                                  "path string, load_id long, submitted_at timestamp, compression string"))


def accessions(tables):
    return sorted(r.accession for r in tables.table.read().collect())


def test_long_load_ids_do_not_share_a_batch(spark, scratch_dir):
    tables = bl.LoadTables.at(spark, scratch_dir + "/load", buckets=1)
    lines, manifest = inputs(spark, "ab", [("a", FIRST), ("b", SECOND)])
    for load_id in (FIRST, SECOND):
        assert bl.bulk_load(spark, lines, manifest.where(F.col("load_id") == load_id), tables) == 1
    assert accessions(tables) == ["a", "b"] and tables.reports.read().count() == 2
    assert bl.bulk_load(spark, lines, manifest, tables) == 0


def test_later_listings_and_files_are_loaded(spark, scratch_dir):
    tables = bl.LoadTables.at(spark, scratch_dir + "/load", buckets=1)
    listed = [("a", 1), ("late", 1)]
    bl.bulk_load(spark, *inputs(spark, ["a"], listed), tables)
    assert accessions(tables) == ["a"] and [r.path for r in tables.missing_files().collect()] == ["late"]
    assert bl.bulk_load(spark, *inputs(spark, ["a", "late"], listed), tables) == 1
    assert accessions(tables) == ["a", "late"] and tables.missing_files().count() == 0
    assert bl.bulk_load(spark, *inputs(spark, ["a", "late", "new"], [*listed, ("new", 1)]), tables) == 1
    assert accessions(tables) == ["a", "late", "new"]
