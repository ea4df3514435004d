"""Message reports: hand-made decoding cases, SQL checks and brute-force checks."""

import json
import uuid as uuidlib

import pytest
from pyspark.sql import functions as F

from seqforge.operators import messages as msg
from seqforge.plans import message_reports as mr
from tests.conftest import assert_same, duck_rows, sf_dir

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _envelopes(spark, values):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    rows = [(None, None if v is None else bytearray(v.encode("utf-8") if isinstance(v, str) else v),
             "t", 0, i, t0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


# Payloads invented for the test, covering each decoding rule.
DECODE_CASES = [
    ('{"db":"sp","accession":"P1","description":">d","amino":"MKTAYIAK"}', ("sp", "P1", ">d", "MKTAYIAK"), None),
    ('{"db":"sp","accession":"P1","description":">d","amino":"MKTAYIAK","extra":1}', ("sp", "P1", ">d", "MKTAYIAK"), None),
    ('{"db":"sp","accession":"P1","description":">d","amino":"MK","firstaminos":"ZZ","randompartition":77}',
     ("sp", "P1", ">d", "MK"), None),
    ("{'db':'sp','accession':'P1','amino':'MK'}", ("sp", "P1", None, "MK"), None),
    ("{db:'sp',accession:'P1',amino:'MK'}", ("sp", "P1", None, "MK"), None),
    ('{"db":"sp","accession":"P1","amino":""}', ("sp", "P1", None, ""), None),
    ('{"db":1,"accession":"P1","amino":"MK"}', ("1", "P1", None, "MK"), None),
    ('{"db":" sp\\n","accession":"P 1","amino":"mk"}', (" sp\n", "P 1", None, "mk"), None),
    ('{"description":">sp|P1|x","amino":"MK"}', None, "missing_key"),
    ('{"DB":"sp","accession":"P1","amino":"MK"}', None, "missing_key"),
    ('{"db":null,"accession":"P1","amino":"MK"}', None, "missing_key"),
    ('{"db":"sp","accession":"P1"}', None, "missing_sequence"),
    ('{"db":"sp","accession":"P1","amino":null}', None, "missing_sequence"),
    ('{"db":', None, "malformed_json"),
    ('[{"db":"sp","accession":"P1","amino":"MK"}]', None, "malformed_json"),
    ("null", None, "malformed_json"),
    ("   ", None, "malformed_json"),
    ("", None, "empty_message"),
    (None, None, "empty_message"),
]


def test_decoding_rules(spark):
    df = msg.decode(_envelopes(spark, [c[0] for c in DECODE_CASES]))
    got = {r.offset: r for r in df.collect()}
    for i, (_, fields, reason) in enumerate(DECODE_CASES):
        row = got[i]
        assert row.reason == reason, (i, row)
        if fields:
            assert (row.db, row.accession, row.description, row.amino) == fields, (i, row)


def test_key_values_utf8(spark):
    # Bytes invented for the test: one invalid byte and one truncated sequence.
    df = msg.key_values(_envelopes(spark, [b"ab\xffcd", b"ok\xc3", b"", None]))
    got = sorted((r.offset, r.value) for r in df.collect())
    assert got == [(0, "ab�cd"), (1, "ok�"), (2, ""), (3, None)]


def test_decoding_against_python_json(spark):
    """Every strictly valid JSON object decodes to the fields Python reads."""
    base = sf_dir("sf0.01")
    raw = {(r.topic, r.partition, r.offset): r.value for r in spark.read.parquet(f"{base}/messages.parquet").collect()}
    out = {(r.topic, r.partition, r.offset): r for r in msg.decode(spark.read.parquet(f"{base}/messages.parquet")).collect()}
    checked = 0
    for pos, value in raw.items():
        if value is None or len(value) == 0:
            assert out[pos].reason == "empty_message"
            continue
        try:
            obj = json.loads(bytes(value).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        row = out[pos]
        if not isinstance(obj, dict):
            assert row.reason == "malformed_json"
            continue
        as_text = {k: (v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in obj.items()}
        if as_text.get("db") is None or as_text.get("accession") is None:
            assert row.reason == "missing_key"
        elif as_text.get("amino") is None:
            assert row.reason == "missing_sequence"
        else:
            assert row.reason is None
            assert (row.db, row.accession, row.description, row.amino) == (
                as_text["db"], as_text["accession"], as_text.get("description"), as_text["amino"])
        checked += 1
    assert checked > 500


def test_every_message_decoded_or_rejected(spark):
    base = sf_dir("odd")
    total = spark.read.parquet(f"{base}/messages.parquet").count()
    good = mr.json_decoding(spark, base)
    bad = mr.message_rejects(spark, base)
    assert good.count() + bad.count() == total
    assert good.join(bad, ["topic", "partition", "offset"]).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,columns", [
    (mr.offset_ranges, mr.OFFSET_RANGES_SQL, ["topic", "partition", "from_offset", "until_offset", "messages"]),
    (mr.message_key_values, mr.MESSAGE_KEY_VALUES_SQL, ["topic", "partition", "offset", "key", "value"]),
    (mr.late_messages, mr.LATE_MESSAGES_SQL, ["topic", "partition", "offset", "timestamp", "lag_us"]),
    (mr.duplicate_payloads, mr.DUPLICATE_PAYLOADS_SQL, ["value", "deliveries", "partitions", "first_timestamp"]),
], ids=["offset_ranges", "key_values", "late_messages", "duplicate_payloads"])
def test_matches_sql(spark, sf, query, sql, columns):
    base = sf_dir(sf)
    assert_same(query(spark, base), duck_rows(base, sql), columns)


def test_late_messages_across_chunks(spark):
    from seqforge.operators.ordered import max_before

    rows = [("t", 0, o, ts) for o, ts in enumerate([5, 1, 7, 3, 3, 9, 2, 8, 10, 4])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long")
    for chunk in [1, 2, 3, 100]:
        got = sorted((r.offset, r.top) for r in max_before(df, ["topic", "partition"], "offset", "v", "top", chunk).collect())
        exp, best = [], None
        for o, (_, _, _, v) in enumerate(rows):
            exp.append((o, best))
            best = v if best is None else max(best, v)
        assert got == exp


def test_record_id_is_version1_with_message_time(spark):
    base = sf_dir("sf0.01")
    ids = mr.record_id(spark, base)
    recs = mr.decoded(spark, base).where("reason is null").select("topic", "partition", "offset", "timestamp")
    rows = ids.join(recs, ["topic", "partition", "offset"]).collect()
    assert len(rows) == recs.count()
    seen = set()
    for r in rows:
        u = uuidlib.UUID(r.uuid)
        assert r.uuid == str(u)
        assert u.version == 1 and u.variant == uuidlib.RFC_4122
        micros = int(r.timestamp.timestamp() * 1_000_000 + 0.5) if r.timestamp.tzinfo else None
        ts = r.timestamp
        import datetime as dt
        epoch = dt.datetime(1970, 1, 1, tzinfo=ts.tzinfo)
        micros = (ts - epoch) // dt.timedelta(microseconds=1)
        assert u.time == micros * 10 + 122192928000000000
        seen.add(r.uuid)
    assert len(seen) == len(rows)
    again = {(r.topic, r.partition, r.offset): r.uuid for r in mr.record_id(spark, base).collect()}
    assert all(again[(r.topic, r.partition, r.offset)] == r.uuid for r in rows)


def test_hash_bucket_matches_md5(spark):
    import hashlib

    base = sf_dir("sf0.01")
    b = mr.hash_bucket_report(spark, base)
    recs = mr.json_decoding(spark, base)
    for r in b.join(recs, ["topic", "partition", "offset"]).collect():
        assert r.randompartition == int(hashlib.md5(r.amino.encode("utf-8")).hexdigest()[:8], 16) % 16


def test_random_bucket_shares(spark):
    from seqforge.functions.derived import random_bucket

    n_rows, n = 200_000, 5
    df = spark.range(n_rows).select(random_bucket(n, seed=7).alias("b"))
    counts = {r.b: r["count"] for r in df.groupBy("b").count().collect()}
    assert set(counts) <= set(range(-1, n - 1))
    for b in range(0, n - 1):
        p = (2 if b == 0 else 1) / n
        share = counts.get(b, 0) / n_rows
        assert abs(share - p) <= 4 * (p * (1 - p) / n_rows) ** 0.5


def _brute_versions(spark, base):
    recs = mr.decoded(spark, base).where("reason is null").collect()
    return [(r.db, r.accession, r.description, r.amino, (r.timestamp, r.topic, r.partition, r.offset)) for r in recs]


def test_keyed_upsert_brute_force(spark):
    import hashlib

    base = sf_dir("odd")
    best = {}
    for db, acc, desc, amino, ver in _brute_versions(spark, base):
        bucket = int(hashlib.md5(amino.encode()).hexdigest()[:8], 16) % 16
        key = (db, bucket, amino, acc)
        if key not in best or ver > best[key][0]:
            best[key] = (ver, desc)
    got = {(r.db, r.randompartition, r.amino, r.accession): r for r in mr.keyed_upsert(spark, base).collect()}
    assert set(got) == set(best)
    for key, (ver, desc) in best.items():
        assert got[key].description == desc
        pre = key[2][:6] if len(key[2]) >= 6 else (key[2][:-1] if key[2] else "-")
        assert got[key].firstaminos == pre


def test_overwritten_and_changes_brute_force(spark):
    base = sf_dir("odd")
    rows = _brute_versions(spark, base)
    top = {}
    for db, acc, desc, amino, ver in rows:
        k = (db, amino, acc)
        if k not in top or ver > top[k][0]:
            top[k] = (ver, desc)
    exp = sorted((ver[1], ver[2], ver[3], desc != top[(db, amino, acc)][1])
                 for db, acc, desc, amino, ver in rows if ver < top[(db, amino, acc)][0])
    got = sorted(tuple(r) for r in mr.overwritten_versions(spark, base).collect())
    assert got == exp

    per_acc = {}
    for db, acc, desc, amino, ver in rows:
        e = per_acc.setdefault((db, acc), {"seqs": set(), "n": 0, "best": None})
        e["seqs"].add(amino)
        e["n"] += 1
        if e["best"] is None or ver > e["best"][0]:
            e["best"] = (ver, amino)
    exp2 = sorted((db, acc, len(e["seqs"]), e["n"], e["best"][1]) for (db, acc), e in per_acc.items() if len(e["seqs"]) >= 2)
    got2 = sorted(tuple(r) for r in mr.accession_sequence_changes(spark, base).collect())
    assert got2 == exp2


def test_top_rewritten_keys_brute_force(spark):
    base = sf_dir("sf0.01")
    from collections import Counter

    c = Counter((db, acc, amino) for db, acc, _, amino, _ in _brute_versions(spark, base))
    exp = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = mr.top_rewritten_keys(spark, base).orderBy("rank").collect()
    assert [(r.rank, r.db, r.accession, r.amino, r.messages) for r in got] == [
        (i + 1, k[0], k[1], k[2], n) for i, (k, n) in enumerate(exp)]


def test_stream_reject_summary_consistent(spark):
    base = sf_dir("odd")
    rej = mr.message_rejects(spark, base).join(
        spark.read.parquet(f"{base}/messages.parquet").select("topic", "partition", "offset", "timestamp"),
        ["topic", "partition", "offset"])
    exp = rej.groupBy("topic", "reason").agg(F.count("*").alias("messages"), F.min("timestamp"), F.max("timestamp"))
    assert_same(mr.stream_reject_summary(spark, base), exp.collect())


def test_decoding_random_payloads(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Payloads made up for the test.
    value = st.one_of(st.none(), st.text(max_size=8), st.integers(-5, 10**6), st.booleans())
    field = st.sampled_from(["db", "accession", "description", "amino", "DB", "extra", "firstaminos"])
    payload = st.dictionaries(field, value, max_size=6)

    def expected(obj):
        text = {k: (v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in obj.items()}
        if text.get("db") is None or text.get("accession") is None:
            return "missing_key", None
        if text.get("amino") is None:
            return "missing_sequence", None
        return None, (text["db"], text["accession"], text.get("description"), text["amino"])

    @settings(max_examples=5, deadline=None)
    @given(st.lists(payload, min_size=1, max_size=40))
    def check(objs):
        df = msg.decode(_envelopes(spark, [json.dumps(o) for o in objs]))
        got = {r.offset: r for r in df.collect()}
        for i, obj in enumerate(objs):
            reason, fields = expected(obj)
            row = got[i]
            assert row.reason == reason, (obj, row)
            if fields:
                assert (row.db, row.accession, row.description, row.amino) == fields, (obj, row)

    check()
