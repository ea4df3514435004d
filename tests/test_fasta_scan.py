"""FASTA assembly on hand-made files, at several chunk sizes."""

import re

import pytest

from seqforge.operators import fasta, fasta_headers

LINE = re.compile(r"([^\r\n]*)(\r\n|\n|\r|$)")

# Files made up for the test: one per rule of the scan.
CASES = {
    "wrapped": (">a\nMK\nTA\n>b\nGG\n", [(">a", "MKTA"), (">b", "GG")], []),
    "no_final_newline": (">a\nMK", [(">a", "MK")], []),
    "crlf": (">a\r\nMK\r\n>b\r\nGG\r\n", [(">a", "MK"), (">b", "GG")], []),
    "cr_only": (">a\rMK\r>b\rGG\r", [(">a", "MK"), (">b", "GG")], []),
    "blank_and_padded": (">a\n\n \tMK \nT A\n", [(">a", "MKT A")], []),
    "header_not_trimmed": (">a \nMK\n", [(">a ", "MK")], []),
    "header_without_sequence": (">a\n>b\nGG\n", [(">a", ""), (">b", "GG")], []),
    "marker_inside_header": (">a>x\nMK\n>>b\nGG\n", [(">a>x", "MK"), (">>b", "GG")], []),
    "indented_marker": (">a\nMK\n >b\n", [(">a", "MK>b")], []),
    "no_alphabet_rule": (">a\nmk*\n;c\n", [(">a", "mk*;c")], []),
    "text_before_header": ("junk\n>a\nMK\n", [(">a", "MK")], [(1, "junk")]),
    "blank_before_header": ("\n>a\nMK\n", [(">a", "MK")], []),
    "byte_order_mark": ("\ufeff>a\nMK\n", [(">a", "MK")], []),
    "empty_file": ("", [], []),
    "lone_final_marker": (">a\nMK\n>", [(">a", "MK")], []),
    "final_marker_with_newline": (">a\nMK\n>\n", [(">a", "MK"), (">", "")], []),
    "bom_then_blank_then_bom_text": ("\ufeff  \n \ufeff\n>a\nMK\n", [(">a", "MK")], [(2, " \ufeff")]),
    "bom_junk": ("\ufeff junk\n>a\nMK\n", [(">a", "MK")], [(1, " junk")]),
    "bom_only_marker": ("\ufeff>", [], []),
    "bom_marker_newline": ("\ufeff>\n", [(">", "")], []),
    "two_marks": ("\ufeff\ufeff>a\nMK\n", [], [(1, "\ufeff>a")]),
    "bom_inside_sequence": (">a\n\ufeffMK\n", [(">a", "\ufeffMK")], []),
    "junk_lines": ("x\nyy\n>a\nMK\n", [(">a", "MK")], [(1, "x")]),
    "only_junk": ("x\ny\n", [], [(1, "x")]),
    "long_record": (">a\n" + "\n".join(["MKTAYIAK"] * 9) + "\n>b\nG\n", [(">a", "MKTAYIAK" * 9), (">b", "G")], []),
}


def _lines(content):
    out, pos = [], 0
    while pos < len(content):
        m = LINE.match(content, pos)
        out.append((m.group(1), m.group(2)))
        pos = m.end()
    return out


@pytest.fixture(scope="module")
def line_table(spark):
    rows = []
    for name, (content, _, _) in CASES.items():
        for i, (text, eol) in enumerate(_lines(content)):
            rows.append((name, 10 + 3 * i, text, eol))
    return spark.createDataFrame(rows, "path string, line_no long, line string, eol string")


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 5, 64, 1 << 16])
def test_cases(line_table, chunk_lines):
    scan = fasta.scan_line_table(line_table, chunk_lines)
    records = {}
    for r in scan.records.collect():
        records.setdefault(r.path, []).append((r.record_no, r.description, r.amino))
    rejects = {r.path: (r.line_no, r.line) for r in scan.rejects.collect()}
    for name, (content, expected, expected_rejects) in CASES.items():
        got = sorted(records.get(name, []))
        assert [(d, a) for _, d, a in got] == expected, (name, got)
        assert [n for n, _, _ in got] == list(range(1, len(expected) + 1)), name
        lines = _lines(content)
        exp_rej = [(10 + 3 * (n - 1), text) for n, text in expected_rejects]
        assert ([rejects[name]] if name in rejects else []) == exp_rej, (name, rejects.get(name))
    assert {r.path for r in scan.files.collect()} == {n for n, (c, _, _) in CASES.items() if c}


@pytest.mark.parametrize("chunk_lines", [1, 3, 1 << 16])
def test_headers_without_sequences(line_table, chunk_lines):
    got = {}
    for r in fasta_headers.record_headers(line_table, chunk_lines).collect():
        got.setdefault(r.path, []).append((r.record_no, r.description))
    for name, (_, expected, _) in CASES.items():
        assert sorted(got.get(name, [])) == [(n, d) for n, (d, _) in enumerate(expected, 1)], name


def test_rejects_and_sizes_without_sequences(line_table):
    rejects = {r.path: (r.line_no, r.line) for r in fasta_headers.file_rejects(line_table).collect()}
    sizes = {r.path: (r.records, r.junk, r.residues) for r in fasta_headers.file_sizes(line_table).collect()}
    for name, (content, expected, expected_rejects) in CASES.items():
        assert ([rejects[name]] if name in rejects else []) == [
            (10 + 3 * (n - 1), text) for n, text in expected_rejects], name
        if content:
            assert sizes.pop(name) == (len(expected), len(expected_rejects), sum(len(a) for _, a in expected)), name
    assert not sizes
