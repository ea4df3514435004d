"""An index from accession to bucket, kept beside the protein table.

The table's files are laid out by sequence, so a search by accession would read
all of it.  The index has one short row per written entry, sorted by accession.
Each batch of the table has its batch here, written just before the table's own
commit: readers never find an entry in the table that the index lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.functions.derived import digest_bucket
from seqforge.operators.upsert import resolve_latest
from seqforge.schema import VERSION_TYPE
from seqforge.sinks.commits import BATCH, BatchTable

ENTRY = ["accession", "db", "digest"]  # digest: MD5 of the sequence, whose first digits also give the bucket

INDEX_SCHEMA = T.StructType([
    T.StructField("accession", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("digest", T.StringType()),
    T.StructField("version", VERSION_TYPE),
    T.StructField("withdrawn", T.BooleanType()),
    T.StructField(BATCH, T.StringType()),
])


class AccessionIndex:
    def __init__(self, spark: SparkSession, location: str, keep_seconds: float = 3600):
        self.batches = BatchTable(spark, location, INDEX_SCHEMA, keep_seconds=keep_seconds)

    def add(self, rows: DataFrame, replaces: list[str]) -> None:
        """Index the versioned rows of one write, which also replaces whole batches."""
        entries = rows.select("accession", "db", F.md5("amino").alias("digest"), "version", "withdrawn", BATCH)
        self.batches.write(entries.repartitionByRange(BATCH, "accession").sortWithinPartitions(BATCH, "accession"), replaces)

    def fold(self, stream: str) -> bool:
        return self.batches.fold(stream, lambda rows: resolve_latest(rows, ENTRY).repartitionByRange("accession")
                                 .sortWithinPartitions("accession"))

    def entries(self, buckets: int, first: int, accession: str | None = None) -> DataFrame:
        """``accession, randompartition, entries``: how many rows of each accession every bucket of the table holds.

        ``buckets`` and ``first`` are the table's present and first bucket count.
        """
        rows = self.batches.read()
        if accession is not None:
            rows = rows.where(F.col("accession") == accession)
        current = resolve_latest(rows.drop(BATCH), ENTRY, keep_version=False).where(~F.col("withdrawn"))
        return (current.groupBy("accession", digest_bucket(F.col("digest"), buckets, first).alias("randompartition"))
                .agg(F.count(F.lit(1)).alias("entries")))
