"""Assemble FASTA lines into protein records, in parallel over huge files.

A FASTA file is a sequence of lines.  A line whose first character is ``>`` is
a header and starts a record; every later non-header line is stripped of
U+0000..U+0020 at both ends and appended to that record's sequence.  Lines
before a file's first header are a preamble: blank ones are skipped, any other
text makes the file a reject (``text_before_header``).

Scaling.  One file may hold a large share of all lines, so we never group a
whole file into one task.  Lines are cut into *chunks*: contiguous runs of a
file's lines (``line_no div chunk_lines`` for a line table, a file split for raw
text).  One shuffle brings each chunk's lines together; a window inside the
chunk counts headers, which numbers records locally.  A small per-chunk summary
of header counts, summed over the preceding chunks of the file, turns local
numbers into the file-wide ``record_no``.  Records whose lines all lie inside
one chunk are finished where they are; only records that cross a chunk edge are
shuffled again, and those are at most two per chunk.

The input frame has columns ``path``, ``chunk`` (orderable; chunks of a file
follow each other in this order), ``pos`` (orderable; lines of a chunk follow
each other in this order), ``line`` and ``eol`` (the terminator, ``''`` at end
of file, null when unknown).

Raw text files can skip the line shuffle entirely: read with the record
delimiter ``"\n>"`` each row already is one record, and ``scan_record_rows``
only numbers the records through a per-split summary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqforge.functions.text import BYTE_ORDER_MARK, is_blank, strip_pad

# Lines per chunk for line tables: about 4 MB of sequence text per window
# partition, so the hottest file still spreads over many tasks.
DEFAULT_CHUNK_LINES = 1 << 16

TEXT_BEFORE_HEADER = "text_before_header"

_REST = 2147483647


@dataclass
class FastaScan:
    """Result of a scan.  All frames are lazy and share one input plan."""

    records: DataFrame
    """path, record_no (1-based within the file), description, amino."""
    rejects: DataFrame
    """path, reason, line_no, line: the first non-blank line before a file's first header."""
    files: DataFrame
    """path: every file that has at least one line."""
    record_sizes: DataFrame | None = None
    """path, record_no, description, amino_bytes, amino_length, amino_head:
    every record's sequence size in UTF-8 bytes and characters and its first
    six characters, from its pieces without joining their text."""


def chunk_line_table(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Give a line table ``(path, line_no, line, eol)`` the chunk layout."""
    if chunk_lines <= 0:
        raise ValueError("chunk_lines must be positive")
    return lines.select(
        "path",
        F.expr(f"line_no div {int(chunk_lines)}").alias("chunk"),
        F.col("line_no").alias("pos"),
        "line",
        "eol",
    )


def chunk_summary(chunked: DataFrame, remove_mark: bool = True) -> DataFrame:
    """Per (path, chunk): header counts and the facts about a file's first and
    last line that the byte-order-mark and final-marker rules need.

    Only fixed-width aggregates, so the map side combines in a hash table
    without sorting the lines.
    """
    line = F.col("line")
    markers = [">", BYTE_ORDER_MARK + ">"] if remove_mark else [">"]
    lone_marker = line.isin(*markers) & (F.coalesce(F.col("eol"), F.lit("")) == F.lit(""))
    marked_header = line.startswith(BYTE_ORDER_MARK + ">") if remove_mark else F.lit(False)
    per_chunk = chunked.groupBy("path", "chunk").agg(
        F.sum(line.startswith(">").cast("long")).alias("n_plain"),
        F.min("pos").alias("first_pos"),
        F.min_by(marked_header, F.col("pos")).alias("opens_with_marked_header"),
        F.max("pos").alias("last_pos"),
        F.max_by(lone_marker, F.col("pos")).alias("ends_with_lone_marker"),
        F.max_by((line == F.lit(BYTE_ORDER_MARK + ">")) & F.lit(remove_mark), F.col("pos")).alias("last_is_marked"),
    )
    whole_file = Window.partitionBy("path")
    earlier = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first_chunk = F.col("chunk") == F.min("chunk").over(whole_file)
    last_chunk = F.col("chunk") == F.max("chunk").over(whole_file)
    staged = per_chunk.select(
        "path", "chunk", "n_plain", "first_pos", "last_pos",
        (first_chunk & F.col("opens_with_marked_header")).alias("bom_header"),
        first_chunk.alias("first_chunk"),
        (last_chunk & F.col("ends_with_lone_marker")
         & (~F.col("last_is_marked") | (first_chunk & (F.col("first_pos") == F.col("last_pos"))))).alias("drop_last"),
    )
    count = F.col("n_plain") + F.col("bom_header").cast("long")
    return staged.select("*", F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias("before"))


def place(chunked: DataFrame, remove_mark: bool = True) -> DataFrame:
    """Pieces of records with their file-wide ``record_no`` (0 for preamble pieces).

    This is the one step that shuffles the lines.  Callers that consume the
    records and the rejects in separate jobs can checkpoint its result and
    finish from there without rescanning.  ``remove_mark`` removes a
    byte-order mark opening a file; Spark's text reader already does that for
    raw files, so their lines pass ``False``.
    """
    line = F.col("line")
    is_header = line.startswith(">")
    summary = chunk_summary(chunked, remove_mark)

    # Within a chunk: k = plain headers seen so far; lines with equal k form a piece.
    in_chunk = Window.partitionBy("path", "chunk").orderBy("pos")
    numbered = chunked.select(
        "path", "chunk", "pos", "line", is_header.alias("is_header"),
        F.sum(is_header.cast("long")).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)).alias("k"),
        F.row_number().over(in_chunk).alias("rn"),
    )
    nonblank = ~is_blank(line)
    # A piece has at most one header and one chunk-opening line; collecting
    # them as lists keeps every aggregate here hash-based (no sort of the
    # lines), whichever outputs a report needs.
    pieces = numbered.groupBy("path", "chunk", "k").agg(
        F.collect_list(F.when(F.col("is_header"), line)).alias("headers"),
        F.sort_array(F.collect_list(
            F.when(~F.col("is_header"), F.struct(F.col("pos"), strip_pad(line).alias("s"))))).alias("parts"),
        F.collect_list(F.when(F.col("rn") == 1, F.struct("pos", "line"))).alias("leads"),
        F.min(F.when(nonblank & (F.col("rn") > 1), F.struct("pos", "line"))).alias("later_text"),
    ).select("path", "chunk", "k", F.get("headers", 0).alias("header"), "parts",
             F.get("leads", 0).alias("lead"), "later_text")
    placed = pieces.join(summary, ["path", "chunk"])
    bom = F.col("bom_header")
    record_no = F.col("before") + bom.cast("long") + F.col("k")
    chunk_last = F.col("before") + bom.cast("long") + F.col("n_plain")
    marked_piece = bom & (F.col("k") == 0)
    parts = F.when(marked_piece, F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0)))).otherwise(F.col("parts"))
    placed = placed.select(
        "path", "chunk", "k", "lead", "later_text",
        (F.col("first_chunk") & F.lit(remove_mark)).alias("mark_chunk"),
        record_no.alias("record_no"),
        ((F.col("k") >= 1) | marked_piece).alias("has_header"),
        (record_no < chunk_last).alias("not_last"),
        (F.col("drop_last") & (record_no == chunk_last)).alias("dropped"),
        F.when(marked_piece, F.substring("lead.line", 2, _REST)).otherwise(F.col("header")).alias("description"),
        F.array_join(parts["s"], "").alias("seq"),
    )
    return placed


def finish(placed: DataFrame) -> FastaScan:
    """Records, rejects and file list from placed pieces."""
    files = placed.select("path").distinct()
    placed = placed.where(~F.col("dropped"))
    # A piece with a header that is not the chunk's last record is complete.
    complete = F.col("has_header") & F.col("not_last")
    finished = placed.where(complete).select("path", "record_no", "description", F.col("seq").alias("amino"))
    merged = (placed.where(~complete & (F.col("record_no") >= 1))
              .groupBy("path", "record_no")
              .agg(F.collect_list("description").alias("descriptions"),
                   F.sort_array(F.collect_list(F.struct("chunk", "seq"))).alias("segments"))
              .select("path", "record_no", F.get("descriptions", 0).alias("description"),
                      F.array_join(F.col("segments.seq"), "").alias("amino")))
    records = finished.unionByName(merged)

    # Preamble: the first non-blank line before the file's first header; a
    # byte-order mark opening the file does not count as text.
    lead_text = F.when(F.col("mark_chunk") & F.col("lead.line").startswith(BYTE_ORDER_MARK),
                       F.substring("lead.line", 2, _REST)).otherwise(F.col("lead.line"))
    lead_candidate = F.when(~is_blank(lead_text), F.struct(F.col("lead.pos").alias("pos"), lead_text.alias("line")))
    rejects = (placed.where(F.col("record_no") == 0)
               .select("path", F.least(lead_candidate, F.col("later_text")).alias("candidate"))
               .groupBy("path").agg(F.min("candidate").alias("first"))
               .where(F.col("first").isNotNull())
               .select("path", F.lit(TEXT_BEFORE_HEADER).alias("reason"),
                       F.col("first.pos").alias("line_no"), F.col("first.line").alias("line")))
    # Per record, from its pieces: header, byte size, character length and the
    # first six characters (the first six of a text lie within the first six of
    # each of its parts), so sizes and prefixes never need the joined text.
    record_sizes = (placed.where(F.col("record_no") >= 1).groupBy("path", "record_no")
                    .agg(F.collect_list("description").alias("descriptions"),
                         F.sum(F.octet_length("seq").cast("long")).alias("amino_bytes"),
                         F.sum(F.length("seq").cast("long")).alias("amino_length"),
                         F.sort_array(F.collect_list(F.struct("chunk", F.substring("seq", 1, 6).alias("head"))))
                         .alias("heads"))
                    .select("path", "record_no", F.get("descriptions", 0).alias("description"), "amino_bytes",
                            "amino_length", F.substring(F.array_join(F.col("heads.head"), ""), 1, 6)
                            .alias("amino_head")))
    return FastaScan(records=records, rejects=rejects, files=files, record_sizes=record_sizes)


def scan(chunked: DataFrame, remove_mark: bool = True) -> FastaScan:
    """Assemble records from chunked lines (see the module notes)."""
    return finish(place(chunked, remove_mark))


def scan_line_table(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> FastaScan:
    """Scan a table of FASTA lines ``(path, line_no, line, eol)``."""
    return scan(chunk_line_table(lines, chunk_lines))


# ---------------------------------------------------------------------------
# Raw text read with the record delimiter "\n>": each row is one record (or,
# for the file's first row, the text before the first header), so records are
# assembled without a shuffle.  Files may be cut at "\r>" instead.  A row that
# holds several records, as a small CR-only file cut at "\n>" does, is cut at
# line ends followed by '>'.

SPLIT_BEFORE_HEADER = r"(?:\r\n|\n|\r)(?=>)"
LINE_BREAK = r"\r\n|\n|\r"
# A run of U+0000..U+0020 that contains a line break: the padding around a
# line end plus the line end itself.
PAD_AROUND_BREAK = r"[\x00-\x20]*[\r\n][\x00-\x20]*"

def _split_summary(rows: DataFrame) -> DataFrame:
    """Per split: its first row, row and piece counts, and the file-level facts
    that number records across splits."""
    value = F.col("value")
    pieces = F.size(F.split(value, SPLIT_BEFORE_HEADER))
    opens_with_header = value.startswith(">")
    per_split = rows.groupBy("path", "part", "split_start").agg(
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        F.sum(pieces).alias("n_pieces"),
        F.max(pieces).alias("max_pieces"),
        F.min_by(opens_with_header, F.col("pos")).alias("first_opens_with_header"),
    )
    order = F.struct("part", "split_start")
    whole_file = Window.partitionBy("path")
    earlier = Window.partitionBy("path").orderBy("part", "split_start").rowsBetween(Window.unboundedPreceding, -1)
    first_split = order == F.min(order).over(whole_file)
    last_split = order == F.max(order).over(whole_file)
    staged = per_split.select(
        "path", "part", "split_start", "first_pos", "last_pos", "max_pieces", "n_pieces",
        first_split.alias("first_split"), last_split.alias("last_split"),
        (first_split & ~F.col("first_opens_with_header")).alias("has_preamble"),
    )
    records = F.col("n_pieces") - F.col("has_preamble").cast("long")
    return staged.select("*", F.coalesce(F.sum(records).over(earlier), F.lit(0)).alias("before"))


def scan_record_rows(rows: DataFrame) -> FastaScan:
    """Assemble records from rows read with the record delimiter.

    ``rows`` has ``path`` (the file), ``part`` and ``split_start`` (the split,
    ordered within the file), ``pos`` (consecutive within a split) and
    ``value``.  One physical file per path.  Records are numbered from a
    per-split summary of one row per split; only splits holding a CR-only file (several
    records in one row) need a running count, over those rows alone.
    """
    # One small row per split; sent to the records, so that these stay where they were read.
    joined = rows.join(F.broadcast(_split_summary(rows)), ["path", "part", "split_start"])
    row_index = F.col("pos") - F.col("first_pos")
    file_first = F.col("first_split") & (row_index == 0)
    file_last = F.col("last_split") & (F.col("pos") == F.col("last_pos"))
    # Spark's text reader has already removed a byte-order mark opening the file.
    raw = F.when(file_first, F.col("value")).otherwise(F.concat(F.lit(">"), F.col("value")))
    staged = joined.select(
        "path", "part", "split_start", "pos", "before", "max_pieces", "has_preamble",
        row_index.alias("row_index"), file_last.alias("file_last"),
        (file_first & F.col("has_preamble")).alias("preamble_row"),
        file_first.alias("file_first"),
        F.split(raw, SPLIT_BEFORE_HEADER).alias("pieces"))

    # Records in earlier rows of the split.
    skipped = F.when(F.col("has_preamble") & (F.col("row_index") >= 1), 1).otherwise(0)
    simple = staged.where(F.col("max_pieces") <= 1).withColumn("offset", F.col("row_index") - skipped)
    in_split = Window.partitionBy("path", "part", "split_start").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, -1)
    n_records = F.size("pieces") - F.col("preamble_row").cast("long")
    several = staged.where(F.col("max_pieces") > 1).withColumn(
        "offset", F.coalesce(F.sum(n_records).over(in_split), F.lit(0)))
    exploded = simple.unionByName(several).select(
        "*", F.posexplode("pieces").alias("idx", "piece"))

    is_preamble = F.col("preamble_row") & (F.col("idx") == 0)
    last_piece = F.col("idx") == F.size("pieces") - 1
    # A lone '>' ending the file without a line break: the reader swallows it
    # when a line end precedes it; otherwise it is the last piece here.
    lone_marker = (F.col("file_last") & last_piece & (F.col("piece") == F.lit(">"))
                   & (F.col("file_first") | (F.size("pieces") > 1)))
    record_no = (F.col("before") + F.col("offset") + F.col("idx")
                 - F.col("preamble_row").cast("long") + 1)
    head_rest = F.split(F.col("piece"), LINE_BREAK, 2)
    rest = F.coalesce(F.get(head_rest, 1), F.lit(""))
    records = (exploded.where(~is_preamble & ~lone_marker)
               .select("path", record_no.alias("record_no"),
                       F.get(head_rest, 0).alias("description"),
                       strip_pad(F.regexp_replace(rest, PAD_AROUND_BREAK, "")).alias("amino")))

    preamble_lines = (exploded.where(is_preamble)
                      .select("path", F.posexplode(F.split(F.col("piece"), LINE_BREAK)).alias("i", "line"))
                      .where(~is_blank(F.col("line"))))
    rejects = (preamble_lines.groupBy("path").agg(F.min(F.struct("i", "line")).alias("first"))
               .select("path", F.lit(TEXT_BEFORE_HEADER).alias("reason"),
                       (F.col("first.i") + 1).cast("long").alias("line_no"), F.col("first.line").alias("line")))
    files = rows.select("path").distinct()
    return FastaScan(records=records, rejects=rejects, files=files,
                     record_sizes=records.select("path", "record_no", "description",
                                                 F.octet_length("amino").cast("long").alias("amino_bytes"),
                                                 F.length("amino").cast("long").alias("amino_length"),
                                                 F.substring("amino", 1, 6).alias("amino_head")))
