"""Payloads that are not exactly one JSON object are malformed. All payloads are made up."""

import datetime as dt

from seqforge.operators.messages import decode, decoded_records

GOOD = '{"db":"sp","accession":"A","amino":"MK"}'
CASES = {
    GOOD: None, " " + GOOD + "\n": None, "{db:'sp',accession:'A',amino:'MK',x:[1,{}]}": None,
    GOOD + " x": "malformed_json", GOOD + GOOD: "malformed_json", GOOD + "," + GOOD: "malformed_json",
    '{"db":"sp","accession":"A","amino":"MK","x":NaN}': "malformed_json", "[" + GOOD + "]": "malformed_json",
    "null": "malformed_json", "7": "malformed_json", GOOD[:-1]: "malformed_json", "": "empty_message",
    '{"db":"sp","amino":"MK"}': "missing_key", '{"db":"sp","accession":"A"}': "missing_sequence", "{}": "missing_key",
}


def messages(spark):
    when = dt.datetime(2026, 1, 1)
    rows = [(None, bytearray(v, "utf-8"), "t", 0, i, when, 0) for i, v in enumerate(CASES)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")


def test_reasons(spark):
    got = {r.value_text: r.reason for r in decode(messages(spark)).collect()}
    assert got == CASES


def test_messages_are_parsed_once(spark):
    plan = decoded_records(decode(messages(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_numbers_keep_their_text(spark):
    """Payloads made up for the test, with numbers where text belongs."""
    long = "M" * 200000 + r'\n\"' * 20000
    payloads = {
        '{"db": 1.50, "accession": 1e2, "description": -0.10E+05, "amino": 7}': ("1.50", "1e2", "-0.10E+05", "7"),
        '{db1: 2.5, db: 2.50,"accession":"a 1.50, 2.0","amino":\'x": 1.50\'}': ("2.50", "a 1.50, 2.0", None, 'x": 1.50'),
        '{"db": {"v": [1.50, 2], "s": "1.50"}, "accession": true, "amino": "M"}': ('{"v":[1.50,2],"s":"1.50"}', "true", None, "M"),
        f'{{"db": 1.0, "accession": "x", "amino": "{long}"}}': ("1.0", "x", None, long.replace(r"\n", "\n").replace(r'\"', '"')),
        '{"db": 1.50, "accession": 1.}': None, '{"db": 1.50 "accession": 2}': None,
    }
    rows = [(bytearray(text.encode()), "t", 0, i, None) for i, text in enumerate(payloads)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r.offset: r for r in decode(df).collect()}
    for i, expected in enumerate(payloads.values()):
        if expected is None:
            assert got[i].reason == "malformed_json"
        else:
            assert (got[i].db, got[i].accession, got[i].description, got[i].amino) == expected and got[i].reason is None
