"""Header and prefix rules on hand-made values."""

from pyspark.sql import functions as F

from seqforge.functions.derived import hash_bucket, sequence_prefix
from seqforge.operators.records import annotate_headers

REJECT = None

# Headers made up for the test, with the expected (db, accession) or REJECT.
HEADERS = [
    (">sp|P12345|ABC_HUMAN kinase", ("sp", "P12345")),
    (">gi|42|ref|NP_1.1|", ("gi", "42")),
    (">sp|P1|", ("sp", "P1")),
    (">sp||NAME", ("sp", "")),
    ("> sp | P1 |x", (" sp ", " P1 ")),
    (">>sp|P1|x", ("", "P1")),
    (">a>b|P1|x", ("a", "P1")),
    ("x>sp|P1|y", ("sp", "P1")),
    (">c1 either|or|both", ("c1 either", "or")),
    (">P1|kinase", ("UNKNOWN", "P1")),
    (">sp|P12345", ("UNKNOWN", "sp")),
    (">P1|", ("UNKNOWN", "P1")),
    (">contig_7 len=90", ("UNKNOWN", "UNKNOWN")),
    (">", ("UNKNOWN", "UNKNOWN")),
    ("no marker", ("UNKNOWN", "UNKNOWN")),
    (">sp\t|P1é|x ", ("sp\t", "P1é")),
    (">sp||", REJECT),
    (">sp|||", REJECT),
    (">|P1|x", REJECT),
    (">>|P1|x", REJECT),
    (">|x", REJECT),
    ("sp|P1|x", REJECT),
    ("|", REJECT),
]

PREFIXES = [("MKTAYIAK", "MKTAYI"), ("MKTAYI", "MKTAYI"), ("MKTAY", "MKTA"), ("MK", "M"), ("M", ""),
            ("", "-"), ("mkééééx", "mkéééé")]


def test_header_rules(spark):
    df = spark.createDataFrame([(h,) for h, _ in HEADERS], "description string")
    got = {r.description: r for r in annotate_headers(df).collect()}
    for header, expected in HEADERS:
        row = got[header]
        if expected is REJECT:
            assert row.malformed and row.db is None and row.accession is None, header
        else:
            assert not row.malformed and (row.db, row.accession) == expected, (header, row)


def test_prefix_rule(spark):
    df = spark.createDataFrame([(a,) for a, _ in PREFIXES] + [(None,)], "amino string")
    got = {r.amino: r.p for r in df.select("amino", sequence_prefix(F.col("amino")).alias("p")).collect()}
    for amino, expected in PREFIXES:
        assert got[amino] == expected, amino
    assert got[None] is None


def test_bucket_depends_on_sequence_only(spark):
    import hashlib

    df = spark.createDataFrame([("sp", "MKTA"), ("tr", "MKTA"), ("sp", "é"), ("sp", "")], "db string, amino string")
    for n in (1, 5, 16, 1000):
        rows = df.select("db", "amino", hash_bucket(F.col("amino"), n).alias("b")).collect()
        for r in rows:
            assert r.b == int(hashlib.md5(r.amino.encode("utf-8")).hexdigest()[:8], 16) % n


def test_bucket_and_prefix_on_random_text(spark):
    import hashlib

    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(max_size=12), min_size=1, max_size=40))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "amino string")
        rows = df.select("amino", hash_bucket(F.col("amino"), 16).alias("b"),
                         sequence_prefix(F.col("amino")).alias("p")).collect()
        for r in rows:
            assert r.b == int(hashlib.md5(r.amino.encode("utf-8", "surrogatepass")).hexdigest()[:8], 16) % 16
            n = len(r.amino)
            assert r.p == (r.amino[:6] if n >= 6 else r.amino[:-1] if n else "-")

    check()


def _header_rule(desc):
    """The pipe-count rules, read directly."""
    import re

    pipes = desc.count("|")
    head = desc.split("|", 1)[0]
    if re.fullmatch(r"[^|]*\|{2,}", desc) or (pipes >= 1 and not re.search(r">[^>]", head)):
        return None
    tag = head[head.index(">") + 1:].split(">", 1)[0] if ">" in head else head
    if pipes >= 2:
        return tag, desc.split("|")[1]
    if pipes == 1:
        return "UNKNOWN", tag
    return "UNKNOWN", "UNKNOWN"


def test_header_rules_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet=">| ab\t", max_size=10), min_size=1, max_size=60))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "description string")
        for r in annotate_headers(df).collect():
            want = _header_rule(r.description)
            got = None if r.malformed else (r.db, r.accession)
            assert got == want, (r.description, got, want)

    check()
