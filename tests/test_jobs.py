"""End-to-end jobs: bulk load, reruns, stream ingest, compaction, combined feed."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from seqforge.operators.upsert import resolve_latest
from seqforge.plans import bulk_load as bl
from seqforge.plans import jobs, message_reports
from seqforge.sinks.table import ProteinTable
from seqforge.sources import tables
from tests.conftest import assert_same, duck_rows, sf_dir

PROTEIN = ["uuid", "db", "accession", "description", "amino", "firstaminos", "randompartition"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bulk_load_matches_sql(spark, sf):
    base = sf_dir(sf)
    assert_same(jobs.fasta_bulk_load(spark, base), duck_rows(base, jobs.FASTA_BULK_LOAD_SQL), PROTEIN)


def test_bulk_load_rerun_equals_clean_load(spark, scratch_dir):
    base = sf_dir("sf0.1")
    expected = duck_rows(base, jobs.FASTA_BULK_LOAD_SQL)
    ws = os.path.join(scratch_dir, "load")
    manifest = tables.fasta_files(spark, base)
    earliest = manifest.orderBy("submitted_at", "load_id").first().load_id
    first = jobs.load_files(spark, base, ws, manifest=manifest.where(f"load_id = {earliest}"))
    assert first.reports.read().count() == 1
    jobs.load_files(spark, base, ws)
    again = jobs.load_files(spark, base, ws)
    assert_same(again.table.read(), expected, PROTEIN)
    rejects = again.rejects.read()
    n_rejects = rejects.count()
    assert n_rejects == rejects.select("kind", "path", "record_no", "load_id", "submitted_at").distinct().count()
    # Loading a finished load again rewrites its batch instead of adding to it.
    before = again.table.versions().count()
    n_reports = again.reports.read().count()
    bl.bulk_load(spark, tables.fasta_lines(spark, base), tables.fasta_files(spark, base),
                 bl.LoadTables(again.table, again.rejects, bl.LoadTables.at(spark, ws + "-fresh").reports,
                               again.missing))
    assert again.table.versions().count() == before
    assert again.rejects.read().count() == n_rejects
    assert n_reports == tables.fasta_files(spark, base).select("load_id").distinct().count()


def test_bulk_load_reports(spark, scratch_dir):
    base = sf_dir("sf0.1")
    lt = jobs.load_files(spark, base, os.path.join(scratch_dir, "load"))
    from seqforge.plans import fasta_reports as fr

    counts = fr.load_record_counts(spark, base)
    got = lt.reports.read().select("load_id", "files", "present", "records", "valid")
    assert_same(got, counts.collect())
    missing = {r.path for r in lt.missing.read().collect()}
    manifest = {r.path: r.has_lines for r in fr.manifest_check(spark, base).collect()}
    assert missing == {p for p, has in manifest.items() if not has}


def test_files_sorted_within_buckets(spark, scratch_dir):
    base = sf_dir("sf0.01")
    lt = jobs.load_files(spark, base, os.path.join(scratch_dir, "load"))
    files = glob.glob(os.path.join(lt.table.location, "write=*", "batch=*", "randompartition=*", "*.parquet"))
    assert files
    for f in files:
        t = pq.read_table(f, columns=["amino", "accession"]).to_pylist()
        keys = [(r["amino"].encode("utf-8"), r["accession"].encode("utf-8")) for r in t]
        assert keys == sorted(keys), f


def test_stream_ingest_equals_batch_upsert(spark):
    base = sf_dir("odd")
    got = jobs.stream_ingest(spark, base)
    assert_same(got, message_reports.keyed_upsert(spark, base).collect(), PROTEIN)


def test_streams_read_a_message_table_of_several_files(spark, scratch_dir):
    odd = sf_dir("odd")
    tables.messages(spark, odd).repartition(3).write.parquet(os.path.join(scratch_dir, "messages.parquet"))
    for stream in (jobs.topic_console_preview, jobs.stream_ingest):
        got = stream(spark, scratch_dir)
        assert got.count() > 0
        assert_same(got, stream(spark, odd).collect())
    assert jobs.topic_console_preview(spark, odd).columns == ["key", "value", "topic", "partition", "offset", "timestamp"]


def test_preview_of_a_message_table_without_rows(spark, scratch_dir):
    tables.messages(spark, sf_dir("odd")).limit(0).write.parquet(os.path.join(scratch_dir, "messages.parquet"))
    assert jobs.topic_console_preview(spark, scratch_dir).collect() == []


def test_compaction_leaves_source_and_equals_ingest(spark, scratch_dir):
    base = sf_dir("odd")
    src = jobs.ingest_topic(spark, jobs.messages_source(base), os.path.join(scratch_dir, "stream")).table
    before = sorted(map(tuple, src.versions().collect()), key=repr)
    target = src.compact_to(ProteinTable(spark, os.path.join(scratch_dir, "compacted")))
    assert sorted(map(tuple, src.versions().collect()), key=repr) == before
    assert_same(target.read(), src.read().collect(), PROTEIN)
    assert target.versions().count() == target.read().count()


def test_combined_is_order_free(spark, scratch_dir):
    base = sf_dir("sf0.01")
    ab = ProteinTable(spark, os.path.join(scratch_dir, "ab"))
    jobs.load_files(spark, base, os.path.join(scratch_dir, "ab-files"), table=ab)
    jobs.ingest_topic(spark, jobs.messages_source(base), os.path.join(scratch_dir, "ab-stream"), table=ab)
    ba = ProteinTable(spark, os.path.join(scratch_dir, "ba"))
    jobs.ingest_topic(spark, jobs.messages_source(base), os.path.join(scratch_dir, "ba-stream"), table=ba)
    jobs.load_files(spark, base, os.path.join(scratch_dir, "ba-files"), table=ba)
    assert_same(ab.read(), ba.read().collect(), PROTEIN)
    both = resolve_latest(ab.versions().drop("batch")).select(*PROTEIN)
    assert_same(ab.read(), both.collect(), PROTEIN)


def test_legacy_import_matches_sql(spark):
    base = sf_dir("odd")
    assert_same(jobs.legacy_store_import(spark, base), duck_rows(base, jobs.LEGACY_STORE_IMPORT_SQL), PROTEIN)


def test_oversize_sequences(spark):
    base = sf_dir("sf0.1")
    got = jobs.oversize_sequences(spark, base)
    assert got.columns == ["source", "locator", "db", "accession", "amino_bytes"]
    rows = got.collect()
    assert all(r.amino_bytes > 65535 for r in rows)
    assert {r.source for r in rows} <= {"file", "message"}


def test_combined_source_summary(spark, scratch_dir):
    base = sf_dir("sf0.01")
    shared = ProteinTable(spark, os.path.join(scratch_dir, "shared"))
    written = jobs.load_files(spark, base, os.path.join(scratch_dir, "files"), table=shared)
    jobs.ingest_topic(spark, jobs.messages_source(base), os.path.join(scratch_dir, "stream"), table=shared)
    summary = jobs.source_summary(shared).collect()
    resolved = shared.read(keep_version=True).collect()
    assert sum(r["keys"] for r in summary) == len(resolved)
    by_files = sum(1 for r in resolved if r.version.source.startswith("landing") or "/" in r.version.source)
    assert sum(r.won_by_files for r in summary) == by_files
    assert all(r.won_by_files + r.won_by_messages == r["keys"] for r in summary)
    assert written.table.versions().count() >= len(resolved)


def test_write_reports_rows(spark, scratch_dir):
    table = ProteinTable(spark, os.path.join(scratch_dir, "t"))
    rows = message_reports.versioned_rows(spark, sf_dir("sf0.001"))
    n = table.write_batch(rows, batch="b0", layout="bucket")
    assert n == table.versions().count() == table.read().count()


def test_quarantine_jobs_write_rejects(spark):
    from seqforge.plans import fasta_reports

    base = sf_dir("odd")
    assert_same(jobs.quarantine_header_rejects(spark, base), duck_rows(base, fasta_reports.HEADER_REJECTS_SQL))
    assert_same(jobs.quarantine_file_rejects(spark, base), duck_rows(base, fasta_reports.FASTA_SCAN_REJECTS_SQL))
    written = jobs.quarantine_message_rejects(spark, base)
    assert_same(written, message_reports.message_rejects(spark, base).collect())


def test_upsert_batch_keeps_versions(spark):
    base = sf_dir("odd")
    got = jobs.upsert_message_batch(spark, base)
    assert_same(got, message_reports.keyed_upsert(spark, base).collect(), PROTEIN)


def test_bulk_load_from_raw_files_matches_sql(spark, scratch_dir):
    import gzip

    import pyarrow.parquet as pq

    base = sf_dir("sf0.1")
    landing = os.path.join(scratch_dir, "landing")
    lines = pq.read_table(os.path.join(base, "fasta_lines.parquet")).to_pylist()
    by_path = {}
    for r in sorted(lines, key=lambda r: (r["path"], r["line_no"])):
        by_path.setdefault(r["path"], []).append(r["line"] + r["eol"])
    for path, parts in by_path.items():
        target = os.path.join(landing, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        data = "".join(parts).encode("utf-8")
        with open(target, "wb") as f:
            f.write(gzip.compress(data) if path.endswith(".gz") else data)
    load = jobs.load_files(spark, base, os.path.join(scratch_dir, "ws"), landing=landing)
    assert_same(load.table.read(), duck_rows(base, jobs.FASTA_BULK_LOAD_SQL), PROTEIN)
    assert_same(load.reports.read().select("load_id", "files", "present", "records", "valid"),
                duck_rows(base, "SELECT load_id, files, present, records, valid FROM ("
                          + jobs.FASTA_LOAD_REPORTS_SQL + ")"))


def test_version_history_brute_force(spark, scratch_dir):
    base = sf_dir("odd")
    shared = ProteinTable(spark, os.path.join(scratch_dir, "shared"))
    jobs.load_files(spark, base, os.path.join(scratch_dir, "files"), table=shared)
    jobs.ingest_topic(spark, jobs.messages_source(base), os.path.join(scratch_dir, "stream"), table=shared)
    by_key = {}
    for r in shared.versions().collect():
        by_key.setdefault((r.db, r.randompartition, r.amino, r.accession), []).append(r)
    expected = set()
    for key, rows in by_key.items():
        if len(rows) < 2:
            continue
        top = max(r.version for r in rows)
        for r in rows:
            expected.add((*key, r.batch, r.version.pos, r.version == top, len(rows)))
    got = {(r.db, r.randompartition, r.amino, r.accession, r.batch, r.version_pos, r.current, r.n_versions)
           for r in jobs.version_history(shared).collect()}
    assert got == expected and expected
    resolved = {(r.db, r.randompartition, r.amino, r.accession): r.uuid for r in shared.read().collect()}
    for r in jobs.version_history(shared).where("current").collect():
        assert resolved[(r.db, r.randompartition, r.amino, r.accession)] == r.uuid


def test_oversize_sizes_match_full_sequences(spark):
    from pyspark.sql import functions as F

    from seqforge.operators.records import split_headers
    from seqforge.plans import fasta_reports

    base = sf_dir("sf0.1")
    good, _ = split_headers(fasta_reports.fasta_scan(spark, base))
    expected = (good.where(F.octet_length("amino") > 65535)
                .select(F.concat_ws("#", "path", F.col("record_no").cast("string")).alias("locator"),
                        "db", "accession", F.octet_length("amino").cast("long").alias("amino_bytes")))
    got = jobs.oversize_sequences(spark, base).where("source = 'file'").drop("source")
    assert_same(got, expected.collect())
    sizes = fasta_reports.scan_collection(spark, base, chunk_lines=7).record_sizes.select(
        "path", "record_no", "description", "amino_bytes", "amino_length")
    full = fasta_reports.fasta_scan(spark, base).select("path", "record_no", "description",
                                                          F.octet_length("amino").cast("long"),
                                                          F.length("amino").cast("long"))
    assert_same(sizes, full.collect())


def test_lookup_many_equals_full_resolution(spark, scratch_dir):
    from seqforge.operators.lookup import batch_lookup
    from seqforge.sources import tables as input_tables

    base = sf_dir("sf0.01")
    shared = ProteinTable(spark, os.path.join(scratch_dir, "shared"))
    jobs.load_files(spark, base, os.path.join(scratch_dir, "files"), table=shared)
    jobs.ingest_topic(spark, jobs.messages_source(base), os.path.join(scratch_dir, "stream"), table=shared)
    requests = input_tables.lookup_requests(spark, base)
    expected = batch_lookup(requests, shared.read(), buckets=16).collect()
    got = shared.lookup_many(requests)
    assert got.columns == ["request_id", "db", "accession", "randompartition", "matched"]
    assert_same(got, expected)
    assert any(r.matched for r in expected)
