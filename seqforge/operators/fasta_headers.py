"""Headers, counts and rejects of FASTA line tables, without moving sequences.

Reports that need no sequence text should not shuffle it.  These functions
apply the rules of ``operators.fasta`` to a line table ``(path, line_no, line,
eol)`` in another way: the facts that depend on a file's first or last line
come from aggregates that combine where the lines are read, and only header
lines, or the few lines a rule is in doubt about, are ever exchanged.

Two rules need more than the line itself.  A byte-order mark counts as removed
only on a file's first line, so a line that opens with the mark may be a header
(``<mark>>``), blank or text.  A lone ``>`` is dropped when it is the file's
last line and has no line end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqforge.functions.header import is_malformed_header
from seqforge.functions.text import BYTE_ORDER_MARK, is_blank, strip_pad
from seqforge.operators.fasta import DEFAULT_CHUNK_LINES, TEXT_BEFORE_HEADER, chunk_line_table, chunk_summary

_REST = 2147483647
MARKED_HEADER = BYTE_ORDER_MARK + ">"


def _unmarked(line):
    """The line without its first character, the byte-order mark."""
    return F.substring(line, 2, _REST)


def record_headers(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``path, record_no, description`` of every record.

    Header lines are numbered inside their chunk of the file, after the
    headers of earlier chunks, which a summary of one row per chunk counts.
    """
    chunked = chunk_line_table(lines, chunk_lines)
    line = F.col("line")
    candidates = (chunked.where(line.startswith(">") | line.startswith(MARKED_HEADER))
                  .select("path", "chunk", "pos", "line"))
    marked = line.startswith(MARKED_HEADER)
    opens_file = F.col("bom_header") & (F.col("pos") == F.col("first_pos"))
    dropped = F.col("drop_last") & (F.col("pos") == F.col("last_pos"))
    in_chunk = Window.partitionBy("path", "chunk").orderBy("pos")
    return (candidates.join(chunk_summary(chunked), ["path", "chunk"])
            .where((~marked | opens_file) & ~dropped)
            .select("path", (F.col("before") + F.row_number().over(in_chunk)).alias("record_no"),
                    F.when(marked, _unmarked(line)).otherwise(line).alias("description")))


def _file_facts(lines: DataFrame) -> DataFrame:
    """One row per file, from one aggregate that combines before its shuffle."""
    line, pos = F.col("line"), F.col("line_no")
    header = line.startswith(">")
    marked = line.startswith(BYTE_ORDER_MARK)
    # Text wherever it stands: not blank, no header, also once a mark is removed.
    text = ~header & ~is_blank(line) & ~(marked & _mark_matters(line))
    lone_marker = line.isin(">", MARKED_HEADER) & (F.coalesce("eol", F.lit("")) == "")
    return lines.groupBy("path").agg(
        F.min(pos).alias("first_pos"),
        F.max(pos).alias("last_pos"),
        F.min(F.when(header, pos)).alias("first_header"),
        F.min(F.when(text, pos)).alias("first_text"),
        F.min_by(line, F.when(text, pos)).alias("first_text_line"),
        F.sum(header.cast("long")).alias("headers"),
        F.sum((header & is_malformed_header(line)).cast("long")).alias("bad_headers"),
        F.sum(F.when(header, 0).otherwise(F.length(strip_pad(line))).cast("long")).alias("text_length"),
        F.min_by(line.startswith(MARKED_HEADER), pos).alias("opens_marked"),
        F.min_by(line.startswith(MARKED_HEADER) & is_malformed_header(_unmarked(line)), pos).alias("opens_bad"),
        F.min_by(F.when(header, 0).otherwise(F.length(strip_pad(line))), pos).alias("first_length"),
        F.max_by(lone_marker, pos).alias("ends_lone"),
        F.max_by(line == MARKED_HEADER, pos).alias("ends_marked"))


def _mark_matters(line):
    """Whether a line that opens with a mark is text only because of the mark."""
    rest = _unmarked(line)
    return rest.startswith(">") | is_blank(rest)


def _with_first_text(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``reject``, the position and text of the file's first text before its first header, else null.

    Lines that are text only because of their mark count from the second line
    on.  They are rare, and the scan skips all row groups without a mark.
    """
    doubtful = (lines.where(F.col("line").startswith(BYTE_ORDER_MARK) & _mark_matters(F.col("line")))
                .select("path", "line_no", "line")
                .join(facts.select("path", "first_pos"), "path")
                .where(F.col("line_no") > F.col("first_pos"))
                .groupBy("path").agg(F.min("line_no").alias("marked_text"),
                                     F.min_by("line", "line_no").alias("marked_text_line")))
    first = F.least("first_text", "marked_text")
    before_header = ~F.col("opens_marked") & (F.col("first_header").isNull() | (first < F.col("first_header")))
    line = F.when(first == F.col("first_text"), F.col("first_text_line")).otherwise(F.col("marked_text_line"))
    opens_file = (first == F.col("first_pos")) & line.startswith(BYTE_ORDER_MARK)
    return (facts.join(doubtful, "path", "left")
            .withColumn("reject_pos", F.when(before_header, first))
            .withColumn("reject_line", F.when(opens_file, _unmarked(line)).otherwise(line)))


def file_rejects(lines: DataFrame) -> DataFrame:
    """``path, reason, line_no, line``: the first text of files that have some before their first header."""
    return (_with_first_text(lines, _file_facts(lines)).where(F.col("reject_pos").isNotNull())
            .select("path", F.lit(TEXT_BEFORE_HEADER).alias("reason"), F.col("reject_pos").alias("line_no"),
                    F.col("reject_line").alias("line")))


def file_counts(lines: DataFrame) -> DataFrame:
    """``path, records, malformed, junk`` (0 or 1) of every file with lines."""
    return _counted(_with_first_text(lines, _file_facts(lines))).select("path", "records", "malformed", "junk")


def _counted(facts: DataFrame) -> DataFrame:
    only_line = F.col("first_pos") == F.col("last_pos")
    dropped = F.col("ends_lone") & (~F.col("ends_marked") | only_line)
    return facts.select(
        "*",
        (F.col("headers") + F.col("opens_marked").cast("long") - dropped.cast("long")).alias("records"),
        (F.col("bad_headers") + F.col("opens_bad").cast("long")).alias("malformed"),
        F.col("reject_pos").isNotNull().cast("int").alias("junk"))


def file_sizes(lines: DataFrame) -> DataFrame:
    """``file_counts`` with ``residues``, the length of all sequences of the file.

    A file's first line never belongs to a sequence.  Other text before the
    first header exists in rejected files only, so just their line lengths are
    looked at again.
    """
    facts = _counted(_with_first_text(lines, _file_facts(lines)))
    leading = (lines.where(~F.col("line").startswith(">"))
               .select("path", "line_no", F.length(strip_pad(F.col("line"))).alias("n"))
               .join(facts.where(F.col("junk") == 1).select("path", "first_pos", "first_header"), "path")
               .where((F.col("line_no") > F.col("first_pos")) & (F.col("line_no") < F.col("first_header")))
               .groupBy("path").agg(F.sum("n").alias("leading_length")))
    has_header = F.col("opens_marked") | F.col("first_header").isNotNull()
    residues = F.col("text_length") - F.col("first_length") - F.coalesce("leading_length", F.lit(0))
    return (facts.join(leading, "path", "left")
            .select("path", "records", "malformed", "junk",
                    F.when(has_header, residues).otherwise(0).cast("long").alias("residues")))
