"""Streaming steps: replayed micro-batches and restarted folder streams."""

import datetime as dt
import os

from pyspark.sql import functions as F

from seqforge.plans import message_reports
from seqforge.sinks.table import ProteinTable
from seqforge.streaming.fasta_stream import rejects_table, start_fasta_folder_ingest
from seqforge.streaming.ingest import IngestTables
from tests.conftest import assert_same, sf_dir

PROTEIN = ["uuid", "db", "accession", "description", "amino", "firstaminos", "randompartition"]


def _snapshot(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replayed_micro_batch_changes_nothing(spark, scratch_dir):
    base = sf_dir("odd")
    messages = spark.read.parquet(os.path.join(base, "messages.parquet"))
    first = messages.where(F.col("offset") % 2 == 0)
    second = messages.where(F.col("offset") % 2 == 1)
    it = IngestTables(spark, os.path.join(scratch_dir, "ingest"))
    step = it.ingest()
    for t in (it.rejects, it.counts, it.offsets):
        t.create()
    step(first, 0)
    step(second, 1)
    versions, rejects = _snapshot(it.table.versions()), _snapshot(it.rejects.read())
    step(second, 1)
    step(first, 0)
    assert _snapshot(it.table.versions()) == versions
    assert _snapshot(it.rejects.read()) == rejects
    n_rejects = it.rejects.read().count()
    assert n_rejects == it.rejects.read().select("topic", "partition", "offset").distinct().count()
    assert_same(it.table.read(), message_reports.keyed_upsert(spark, base).collect(), PROTEIN)
    counts = it.counts.read().collect()
    assert sorted(r.epoch for r in counts) == [0, 1]
    assert sum(r.messages for r in counts) == messages.count()


# FASTA files invented for the test.
FILES = {
    "a/one.fasta": ">sp|P1|A_HUMAN one\nMKTA\nYIAK\n>tr|Q1|Q_Y\nGG\n",
    "a/two.fasta": "junk\n>sp|P1|A_HUMAN again\nMKTAYIAK\n",
    "b/three.fa": ">sp||\nMK\n>A9|free\r\nWW\r\n",
    "b/four.fa": ">sp|P1|A_HUMAN newest\nMKTAYIAK\n",
}


def test_folder_stream_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    t0 = dt.datetime(2026, 1, 1)
    manifest = spark.createDataFrame(
        [(p, 1, t0 + dt.timedelta(hours=i), "none") for i, p in enumerate(FILES)] + [("a/one.fasta", 2, t0, "none")],
        "path string, load_id long, submitted_at timestamp, compression string")
    table = ProteinTable(spark, os.path.join(scratch_dir, "proteins"))
    rejects = rejects_table(spark, os.path.join(scratch_dir, "rejects"))
    checkpoint = os.path.join(scratch_dir, "_checkpoint")

    def land(names):
        for i, name in enumerate(names):
            target = os.path.join(landing, name)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "w", newline="") as f:
                f.write(FILES[name])

    def run():
        start_fasta_folder_ingest(spark, landing, lambda: manifest, table, rejects, checkpoint,
                                  max_files_per_trigger=1, available_now=True).awaitTermination()

    land(["a/one.fasta", "a/two.fasta"])
    run()
    batches_before = table.versions().select("batch").distinct().count()
    land(["b/three.fa", "b/four.fa"])
    run()
    run()
    versions = table.versions()
    # Each file was processed in exactly one micro-batch.
    per_batch = versions.groupBy("batch").agg(F.countDistinct("version.source").alias("n")).collect()
    assert all(r.n == 1 for r in per_batch)
    assert versions.select("batch").distinct().count() == batches_before + 2
    rows = {(r.db, r.accession, r.amino): r.description for r in table.read().collect()}
    assert rows == {("sp", "P1", "MKTAYIAK"): ">sp|P1|A_HUMAN newest", ("tr", "Q1", "GG"): ">tr|Q1|Q_Y",
                    ("UNKNOWN", "A9", "WW"): ">A9|free"}
    got = sorted((r.kind, r.path, r.reason) for r in rejects.read().collect())
    assert got == [("file", "a/two.fasta", "text_before_header"), ("record", "b/three.fa", "malformed_header")]


def test_small_files_share_a_micro_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for n in range(20):
        with open(os.path.join(landing, f"{n}.fasta"), "w") as f:
            f.write(f">sp|P{n}|made up\nMKV\n")
    listed = [(f"{n}.fasta", 1, dt.datetime(2026, 1, 1)) for n in range(20)]
    table = ProteinTable(spark, os.path.join(scratch_dir, "proteins"))
    start_fasta_folder_ingest(
        spark, landing, lambda: spark.createDataFrame(listed, "path string, load_id long, submitted_at timestamp"),
        table, rejects_table(spark, os.path.join(scratch_dir, "rejects")), os.path.join(scratch_dir, "_checkpoint"),
        available_now=True, max_bytes_per_trigger=1 << 20).awaitTermination()
    assert table.read().count() == 20
    assert len({folder["batch"] for folder in table.batches.folders()}) == 1


def test_files_that_land_before_their_listing(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    t0 = dt.datetime(2026, 1, 1)
    listed = [("a/one.fasta", 1, t0)]
    table = ProteinTable(spark, os.path.join(scratch_dir, "proteins"))
    rejects = rejects_table(spark, os.path.join(scratch_dir, "rejects"))

    def land_and_run(name):
        os.makedirs(os.path.dirname(os.path.join(landing, name)), exist_ok=True)
        with open(os.path.join(landing, name), "w", newline="") as f:
            f.write(FILES[name.replace(' + 3%', '')])
        start_fasta_folder_ingest(
            spark, landing, lambda: spark.createDataFrame(listed, "path string, load_id long, submitted_at timestamp"),
            table, rejects, os.path.join(scratch_dir, "_checkpoint"), available_now=True).awaitTermination()
        return {r.description for r in table.read().collect()}

    assert land_and_run("b/three + 3%.fa") == set()
    listed.append(("b/three + 3%.fa", 2, t0 + dt.timedelta(hours=1)))
    assert land_and_run("a/one.fasta") == {">sp|P1|A_HUMAN one", ">tr|Q1|Q_Y", ">A9|free"}
    versions = table.versions().count()
    assert land_and_run("b/four.fa") == {">sp|P1|A_HUMAN one", ">tr|Q1|Q_Y", ">A9|free"}
    assert table.versions().count() == versions
    assert [(r.path, r.load_id) for r in rejects.read().collect()] == [("b/three + 3%.fa", 2)]


def test_stream_files_sorted_within_buckets(spark, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    base = sf_dir("sf0.01")
    it = IngestTables(spark, os.path.join(scratch_dir, "ingest"))
    for t in (it.rejects, it.counts, it.offsets):
        t.create()
    it.ingest()(spark.read.parquet(os.path.join(base, "messages.parquet")), 7)
    files = glob.glob(os.path.join(it.table.location, "write=*", "batch=*", "randompartition=*", "*.parquet"))
    assert files
    for f in files:
        rows = pq.read_table(f, columns=["amino", "accession"]).to_pylist()
        keys = [(r["amino"].encode("utf-8"), r["accession"].encode("utf-8")) for r in rows]
        assert keys == sorted(keys), f


def test_any_batching_and_order_gives_same_table(spark, scratch_dir):
    import json
    import random

    from seqforge.operators.records import message_version, to_protein_rows
    from seqforge.operators.upsert import resolve_latest
    from seqforge.operators import messages as msg

    # Messages made up for the test: few keys, changed descriptions, late stamps, replays.
    rng = random.Random(11)
    t0 = dt.datetime(2026, 5, 1)
    rows = []
    for offset in range(60):
        acc = f"P{rng.randint(1, 4)}"
        payload = {"db": rng.choice(["sp", "tr"]), "accession": acc, "amino": rng.choice(["MK", "MKT", "GG"]),
                   "description": rng.choice([None, f">{acc} a", f">{acc} b"])}
        value = json.dumps(payload).encode() if offset % 13 else b"{bad"
        stamp = t0 + dt.timedelta(seconds=offset - (5 if offset % 7 == 0 else 0))
        rows.append((None, bytearray(value), "protein-records", offset % 3, offset, stamp, 0))
    rows += rows[5:15]
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    everything = spark.createDataFrame(rows, schema)
    version = message_version(F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset"))
    expected = resolve_latest(to_protein_rows(msg.decoded_records(msg.decode(everything)), version)).select(*PROTEIN)
    expected_rows = expected.collect()
    for trial in range(3):
        order = rows[:]
        rng.shuffle(order)
        cuts = sorted(rng.sample(range(1, len(order)), 3))
        batches = [order[a:b] for a, b in zip([0, *cuts], [*cuts, len(order)])]
        it = IngestTables(spark, os.path.join(scratch_dir, f"trial{trial}"))
        step = it.ingest()
        for t in (it.rejects, it.counts, it.offsets):
            t.create()
        for epoch, batch in enumerate(batches):
            step(spark.createDataFrame(batch, schema), epoch)
        step(spark.createDataFrame(batches[0], schema), 0)
        assert_same(it.table.read(), expected_rows, PROTEIN)
