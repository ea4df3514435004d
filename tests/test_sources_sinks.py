"""Raw FASTA files, topic options, the keyed table and the export step."""

import datetime as dt
import gzip
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqforge.operators import fasta
from seqforge.operators.upsert import resolve_latest
from seqforge.sinks.cassandra import prepare_export
from seqforge.sinks.table import ProteinTable
from seqforge.sources.fasta_text import read_fasta_records, read_fasta_text
from seqforge.sources.topic import kafka_options

# Records invented for the test: headers of every shape and sequences of 0 to 200 residues.
record = st.tuples(
    st.sampled_from([">sp|P{}|X_HUMAN k", ">tr|Q{}|Q_Y", ">gi|{}|ref|NP_1.1|", ">A{}|free text", ">contig_{} len=9"]),
    st.integers(min_value=0, max_value=200),
)


def _write_fasta(path, records, width, eol, compress):
    text = ""
    for i, (head, length) in enumerate(records):
        seq = "".join(random.Random(i * 7919 + length).choice("ACDEFGHIKLMNPQRSTVWY") for _ in range(length))
        text += head.format(i) + eol
        for start in range(0, len(seq), width):
            text += seq[start:start + width] + eol
    data = text.encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)
    return [(head.format(i), "".join(random.Random(i * 7919 + length).choice("ACDEFGHIKLMNPQRSTVWY")
                                     for _ in range(length))) for i, (head, length) in enumerate(records)]


@settings(max_examples=10, deadline=None)
@given(records=st.lists(record, min_size=1, max_size=40), width=st.sampled_from([1, 7, 60, 80, 1000]),
       eol=st.sampled_from(["\n", "\r\n", "\r"]), compress=st.booleans(),
       split=st.sampled_from([257, 4096, 1 << 20]), chunk=st.sampled_from([3, 1 << 16]),
       by_record=st.booleans())
def test_raw_files_round_trip(spark, records, width, eol, compress, split, chunk, by_record):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-fasta-")
    name = "sample.fasta.gz" if compress else "sample.fasta"
    expected = _write_fasta(os.path.join(folder, name), records, width, eol, compress)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        if by_record:
            scan = fasta.scan_record_rows(read_fasta_records(spark, folder))
        else:
            scan = fasta.scan(read_fasta_text(spark, folder, chunk_lines=chunk), remove_mark=False)
        got = sorted((r.record_no, r.description, r.amino) for r in scan.records.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [(d, a) for _, d, a in got] == expected
    assert [n for n, _, _ in got] == list(range(1, len(expected) + 1))
    assert scan.rejects.count() == 0


def test_kafka_options():
    opts = kafka_options(["b1:9092", "b2:9092"], ["protein-records", "protein-records-retry"], "earliest",
                         {"kafka.group.id": "x", "enable.auto.commit": "false", "maxOffsetsPerTrigger": "1000"})
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092",
                    "subscribe": "protein-records,protein-records-retry",
                    "startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000"}
    with pytest.raises(ValueError):
        kafka_options("b:1", "t", "sometime")


def _versioned(spark, rows):
    schema = ("uuid string, db string, accession string, description string, amino string, firstaminos string, "
              "randompartition int, version struct<ts:timestamp,source:string,block:bigint,pos:bigint>")
    t0 = dt.datetime(2026, 1, 1)
    data = [(f"u{v}", db, acc, desc, amino, amino[:6], bucket, (t0 + dt.timedelta(seconds=v), "t", 0, v))
            for v, db, bucket, amino, acc, desc in rows]
    return spark.createDataFrame(data, schema)


# The upsert sequence: each write in order, with the rows expected afterwards.
UPSERTS = [
    (1, "sp", 0, "MK", "P1", "old", 1),
    (2, "sp", 0, "MK", "P1", "new", 1),
    (3, "sp", 0, "MK", "P2", "x", 2),
    (4, "sp", 0, "MKT", "P1", "x", 3),
    (5, "sp", 1, "MK", "P1", "x", 4),
    (6, "sp", 0, "MK", "P1", None, 4),
    (2, "sp", 0, "MK", "P1", "new", 4),
]


def test_upsert_sequence(spark):
    applied = []
    for step in UPSERTS:
        applied.append(step[:6])
        resolved = resolve_latest(_versioned(spark, applied)).collect()
        assert len(resolved) == step[6]
    final = {(r.db, r.randompartition, r.amino, r.accession): r.description for r in resolved}
    assert final[("sp", 0, "MK", "P1")] is None


def test_table_batches_are_idempotent(spark, scratch_dir):
    table = ProteinTable(spark, os.path.join(scratch_dir, "t"), buckets=16)
    table.create()
    table.create()
    rows = _versioned(spark, [s[:6] for s in UPSERTS]).withColumn("batch", F.lit("b1"))
    table.write_batch(rows)
    first = sorted(map(tuple, table.versions().collect()), key=repr)
    table.write_batch(rows)
    assert sorted(map(tuple, table.versions().collect()), key=repr) == first
    assert table.read().count() == 4
    with pytest.raises(ValueError):
        ProteinTable(spark, table.location, buckets=8).create()


def test_export_rejects_long_sequences(spark):
    long_seq = "M" * 65536
    rows = _versioned(spark, [(1, "sp", 0, "MK", "P1", "a"), (2, "sp", 0, "MK", "P1", "b"),
                              (3, "sp", 3, long_seq, "P9", "c"), (4, "sp", 3, "M" * 65535, "P8", "d")])
    ok, rejected = prepare_export(rows)
    assert sorted((r.accession, r.description) for r in ok.collect()) == [("P1", "b"), ("P8", "d")]
    bad = rejected.collect()
    assert [(r.accession, r.reason, r.amino_bytes) for r in bad] == [("P9", "sequence_too_long", 65536)]


def test_missing_connectors_are_named(spark):
    from seqforge.sinks.cassandra import write_cassandra
    from seqforge.sources.topic import read_kafka

    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        read_kafka(spark, "localhost:9", ["protein-records"])
    rows = _versioned(spark, [(1, "sp", 0, "MK", "P1", "a")]).drop("version")
    with pytest.raises(RuntimeError, match="cassandra-connector"):
        write_cassandra(rows, "proteins", "protein")


def test_catalog_table_and_record_id(spark, scratch_dir):
    import uuid as uuidlib

    from seqforge.operators.records import with_record_id

    table = ProteinTable(spark, os.path.join(scratch_dir, "named"), buckets=16, name="proteins_named").create()
    rows = with_record_id(_versioned(spark, [s[:6] for s in UPSERTS]).drop("uuid")).withColumn("batch", F.lit("b"))
    table.write_batch(rows)
    ProteinTable(spark, table.location, buckets=16, name="proteins_named").create()
    stored = spark.table("proteins_named")
    assert stored.count() == table.versions().count()
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES proteins_named").collect()}
    assert props["seqforge.buckets"] == "16"
    for r in table.versions().collect():
        u = uuidlib.UUID(r.uuid)
        assert u.version == 1 and r.uuid == str(u)
