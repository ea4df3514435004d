"""The chunked assembler against a direct reading of the rules, on random files."""

from hypothesis import given, settings
from hypothesis import strategies as st

from seqforge.operators import fasta

PAD = "".join(chr(c) for c in range(0x21))

# Line shapes made up for the test: headers, sequence, blanks, padding, junk,
# byte-order marks and lone markers.
line = st.sampled_from([">sp|P1|x", ">a", ">", ">>b", "MKTA", " mk\t", "", "  ", ";c", "\ufeff>z", "\ufeffQ",
                        "junk", "*", " >x"])
file_lines = st.lists(st.tuples(line, st.sampled_from(["\n", "\r\n", "\r"])), min_size=0, max_size=30)


def expected(lines):
    """Records and the reject of one file, read line by line."""
    lines = [list(x) for x in lines]
    if lines:
        lines[-1][1] = "" if lines[-1][1] == "LAST" else lines[-1][1]
        if lines[0][0].startswith("\ufeff"):
            lines[0][0] = lines[0][0][1:]
        if lines[-1][0] == ">" and lines[-1][1] == "":
            lines = lines[:-1]
    records, reject, current = [], None, None
    for i, (text, _) in enumerate(lines):
        if text.startswith(">"):
            current = [text, ""]
            records.append(current)
        elif current is None:
            if text.strip(PAD) and reject is None:
                reject = (i, text)
        else:
            current[1] += text.strip(PAD)
    return [tuple(r) for r in records], reject


@settings(max_examples=25, deadline=None)
@given(files=st.lists(file_lines, min_size=1, max_size=4), final=st.lists(st.booleans(), min_size=4, max_size=4),
       chunk=st.integers(min_value=1, max_value=9), gap=st.integers(min_value=1, max_value=3))
def test_matches_line_by_line_reading(spark, files, final, chunk, gap):
    rows, want = [], {}
    for f, lines in enumerate(files):
        lines = [list(x) for x in lines]
        if lines and not final[f]:
            lines[-1][1] = "LAST"
        path = f"f{f}"
        for i, (text, eol) in enumerate(lines):
            rows.append((path, 5 + gap * i, text, "" if eol == "LAST" else eol))
        want[path] = expected(lines)
    df = spark.createDataFrame(rows, "path string, line_no long, line string, eol string")
    scan = fasta.scan_line_table(df, chunk)
    got_records = {}
    for r in scan.records.collect():
        got_records.setdefault(r.path, []).append((r.record_no, r.description, r.amino))
    got_rejects = {r.path: (r.line_no, r.line) for r in scan.rejects.collect()}
    for path, (records, reject) in want.items():
        got = sorted(got_records.get(path, []))
        assert [n for n, _, _ in got] == list(range(1, len(got) + 1)), path
        assert [(d, a) for _, d, a in got] == records, (path, got, records)
        exp_reject = None if reject is None else (5 + gap * reject[0], reject[1])
        assert got_rejects.get(path) == exp_reject, (path, got_rejects.get(path), exp_reject)
