"""Raw FASTA text files, read one record per row or as chunked lines.

``read_fasta_records`` (the default choice) cuts files before every line that
starts with ``>``, so each row already is a record and assembly needs no
shuffle.  The functions below it read lines for the chunked assembler, which
also handles a file stored as several ordered parts.  Spark's text reader
removes a byte-order mark opening a file, so both paths scan with
``remove_mark=False``.

Line reading:

Spark's text source splits files at line ends (LF, CRLF or CR) and reads large
uncompressed files in parallel splits.  Each split becomes a run of chunks:
``chunk = (split start, position div chunk_lines)``, with ``pos`` the row's
position within its task, so the assembler can number records across splits
without moving a whole file into one task.  Gzip files are decompressed
transparently but, not being splittable, are read by one task each.

The text source does not report whether a file ends with a line break, so a
lone ``>`` as a file's last line is always dropped as an empty trailing
marker.  Reported line numbers of raw files are positions, ordered but not
dense.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.operators.fasta import DEFAULT_CHUNK_LINES


def chunk_text_lines(text: DataFrame, path: Column | None = None,
                     chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Chunk a frame read by the text source (``value`` plus ``_metadata``).

    ``path`` names the logical file (default: the physical file).  When one
    logical file is stored as several part files, its parts follow each other
    in file-name order.
    """
    pos = F.monotonically_increasing_id()
    staged = text.select(
        (path if path is not None else F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("split_start"),
        pos.alias("pos"),
        F.col("value").alias("line"),
    )
    run = F.expr(f"pos div {int(chunk_lines)}")
    return staged.select(
        "path",
        F.struct(F.col("part"), F.col("split_start"), run.alias("run")).alias("chunk"),
        "pos", "line", F.lit(None).cast("string").alias("eol"))


def read_fasta_text(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False,
                    chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Read FASTA files as chunked lines (see ``operators.fasta.scan``)."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    text = reader.text(paths if isinstance(paths, str) else list(paths))
    return chunk_text_lines(text, chunk_lines=chunk_lines)


def read_fasta_parts(spark: SparkSession, root: str, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Read FASTA files stored as part files under ``root/path=<file path>/``.

    Each ``path=`` folder holds one FASTA file cut into parts at line ends,
    in file-name order (the layout Spark's text writer produces with
    ``partitionBy("path")`` after range-partitioning by position).
    """
    text = (spark.read.option("basePath", root)
            .option("recursiveFileLookup", "false")
            .schema("value string, path string")
            .text(root))
    return chunk_text_lines(text, F.col("path"), chunk_lines)


# Cut text before every line that starts with '>', so each row is a record.
RECORD_DELIMITER = "\n>"
CR_RECORD_DELIMITER = "\r>"
# Bytes of a file in which its first line end is looked for.
_PROBE_BYTES = 1 << 16


def record_rows(text: DataFrame, path: Column | None = None) -> DataFrame:
    """Rows read with the record delimiter, with their file and split."""
    return text.select(
        (path if path is not None else F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("pos"),
        "value")


def large_cr_files(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> list[str]:
    """URIs of the files longer than one read split whose lines end in CR alone.

    Spark lists the files; of the large ones, the first bytes up to a line end
    are read. Compressed files are looked into as well.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(paths)
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    large = (listed.where(F.col("_metadata.file_size") > split)
             .select(F.col("_metadata.file_path").alias("file")).collect())
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def ends_in_cr(file: str) -> bool:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        codec = codecs.getCodec(path)
        stream = path.getFileSystem(conf).open(path)
        try:
            head = bytes((codec.createInputStream(stream) if codec else stream).readNBytes(_PROBE_BYTES))
        finally:
            stream.close()
        first = re.search(rb"\r\n|\n|\r(?!$)", head)
        return first is not None and first[0] == b"\r"

    with ThreadPoolExecutor(32) as pool:
        files = [row.file for row in large]
        return [file for file, found in zip(files, pool.map(ends_in_cr, files)) if found]


def read_fasta_records(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False,
                       path: Column | None = None) -> DataFrame:
    """Read FASTA files one record per row (see ``operators.fasta.scan_record_rows``).

    The text source cuts at ``\\n>``, so records are assembled where they are
    read; only the numbering needs a small per-split summary. Large files whose
    lines end in CR alone are cut at ``\\r>``, so their splits are read in
    parallel too.
    """
    paths = paths if isinstance(paths, str) else list(paths)

    def cut_at(delimiter: str) -> DataFrame:
        return (spark.read.option("lineSep", delimiter).option("recursiveFileLookup", str(recursive).lower())
                .text(paths).select("value", "_metadata"))

    cr_files = large_cr_files(spark, paths, recursive)
    if not cr_files:
        return record_rows(cut_at(RECORD_DELIMITER), path)
    by_cr = F.col("_metadata.file_path").isin(cr_files)
    return record_rows(cut_at(RECORD_DELIMITER).where(~by_cr), path).unionByName(
        record_rows(cut_at(CR_RECORD_DELIMITER).where(by_cr), path))


def read_fasta_record_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read FASTA files stored one per folder ``root/path=<file path>/``, one record per row."""
    text = (spark.read.option("lineSep", RECORD_DELIMITER).option("basePath", root)
            .schema("value string, path string").text(root))
    return record_rows(text, F.col("path"))


def file_name() -> Column:
    """The file's URI with its special characters as they are, not as %XX."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def relative_path(root_uri: str) -> Column:
    """The file path relative to the folder ``root_uri`` (a qualified URI)."""
    prefix = root_uri.rstrip("/") + "/"
    full = file_name()
    return F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 2147483647)).otherwise(full)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """``location`` as the fully qualified URI the file sources report."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(path).toString())
