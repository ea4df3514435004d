"""Repeated deliveries and the accession index, against SQL and tables built anew."""

import random
import re

import pytest
from pyspark.sql import functions as F

from seqforge.operators.records import to_protein_rows
from seqforge.plans import delivery_sync as ds
from seqforge.plans import jobs
from seqforge.sinks.table import ProteinTable
from tests.conftest import assert_same, duck_rows, norm_rows, sf_dir
from tests.test_commit_log import entries


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_table_and_statistics_equal_sql(spark, tables):
    base = sf_dir(tables)
    assert_same(ds.delivery_sync(spark, base), duck_rows(base, ds.DELIVERY_SYNC_SQL))
    assert_same(ds.release_statistics(spark, base), duck_rows(base, ds.RELEASE_STATISTICS_SQL))


def test_deliveries_apply_in_any_order(spark, scratch_dir):
    """On files made up for the test, two of them with one entry in common."""
    files = {("a", 1): [">sp|P1|x", "MK", ">sp|P2|x", "GG"], ("a", 2): [">sp|P2|x new", "GG", ">sp||", "C"],
             ("b", 1): [">sp|P1|x in b", "MK", ">sp|P3|x", "CC"], ("b", 3): ["junk"], ("c", 2): [">sp|P3|x", "CC"]}
    lines = spark.createDataFrame([(p, i, n, text, "\n") for (p, i), rows in files.items() for n, text in enumerate(rows)],
                                  "path string, load_id long, line_no long, line string, eol string").persist()
    order = [*files, ("a", 1), ("b", 1), ("b", 1), ("a", 2), ("c", 2)]  # some twice, and enough for a fold
    random.Random(8).shuffle(order)
    table = ds.DeliveredTable(spark, scratch_dir, keep_seconds=0)
    for path, load_id in order:
        table.apply(lines.where((F.col("path") == path) & (F.col("load_id") == load_id)))
    assert sorted((r.accession, r.description, r.load_id) for r in table.read().collect()) == [
        ("P2", ">sp|P2|x new", 2), ("P3", ">sp|P3|x", 2)]
    assert sorted((r.path, r.reason) for r in table.rejects().collect()) == [
        ("a", "malformed_header"), ("b", "text_before_header")]
    assert len(table.records.folders()) < len(order)
    got = {(r.load_id, r.db): tuple(r)[2:] for r in ds.database_history(lines).collect()}
    assert got == {(1, "sp"): (3, 6, 3, 0), (2, "sp"): (3, 6, 0, 0), (3, "sp"): (2, 4, 0, 1)}


def test_index_equals_one_built_from_the_table(spark):
    index = jobs.accession_index(spark, sf_dir("sf0.001"))
    table = jobs.combined_ingest(spark, sf_dir("sf0.001"))
    assert_same(index, table.groupBy("accession", "randompartition").count().collect())


def test_index_follows_replays_growth_and_withdrawals(spark, scratch_dir):
    table = ProteinTable(spark, scratch_dir + "/t", 4, indexed=True)
    rows = [(f"P{i % 5}", "ACDEFGH"[i % 7] * (i + 1)) for i in range(40)]
    for batch, part in enumerate([rows[:20], rows[10:], rows[10:]]):
        table.write_batch(to_protein_rows(entries(spark, part, batch), F.col("v"), 4), f"stream-{min(batch, 1)}")
    table.withdraw(entries(spark, rows[:3], 9).withColumnRenamed("v", "version"), "withdrawals-1")
    table.grow(11)
    built = table.read().groupBy("accession", "randompartition").count()
    assert norm_rows(table.accession_buckets().collect()) == norm_rows(built.collect())
    found = table.find_accession("P3")
    assert norm_rows(found.collect()) == norm_rows(table.read().where("accession = 'P3'").collect())
    named = {r.randompartition for r in built.where("accession = 'P3'").collect()}
    pruned = re.findall(r"randompartition#\d+ IN \(([\d,]+)\)", found._jdf.queryExecution().optimizedPlan().toString())
    assert named in [{int(b) for b in buckets.split(",")} for buckets in pruned] and len(named) < 11
