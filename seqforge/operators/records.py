"""Per-record steps: header annotation, prefix, ids, buckets and versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.functions.derived import DEFAULT_BUCKETS, hash_bucket, random_bucket, sequence_prefix, time_uuid
from seqforge.functions.header import (
    MALFORMED_HEADER,
    header_accession,
    header_db,
    is_malformed_header,
)


def annotate_headers(records: DataFrame, description: str = "description") -> DataFrame:
    """Add ``db``, ``accession`` and ``malformed`` derived from the header."""
    d = F.col(description)
    malformed = is_malformed_header(d)
    return records.select(
        "*",
        F.when(~malformed, header_db(d)).alias("db"),
        F.when(~malformed, header_accession(d)).alias("accession"),
        malformed.alias("malformed"),
    )


def split_headers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Annotated records with a usable header, and the malformed ones.

    The rejects carry ``reason = 'malformed_header'``; every record lands in
    exactly one of the two frames.
    """
    annotated = annotate_headers(records)
    good = annotated.where(~F.col("malformed")).drop("malformed")
    bad = (annotated.where(F.col("malformed"))
           .drop("malformed", "db", "accession")
           .withColumn("reason", F.lit(MALFORMED_HEADER)))
    return good, bad


def with_prefix(df: DataFrame, amino: str = "amino") -> DataFrame:
    """Add ``firstaminos`` computed on the full sequence."""
    return df.withColumn("firstaminos", sequence_prefix(F.col(amino)))


def with_bucket(df: DataFrame, n: int = DEFAULT_BUCKETS, mode: str = "hash",
                seed: int | None = None, amino: str = "amino") -> DataFrame:
    """Add ``randompartition``: by sequence hash (default) or the random draw."""
    if mode == "hash":
        bucket = hash_bucket(F.col(amino), n)
    elif mode == "random":
        bucket = random_bucket(n, seed)
    else:
        raise ValueError(f"unknown bucket mode {mode!r}")
    return df.withColumn("randompartition", bucket)


def with_record_id(df: DataFrame, version: str = "version") -> DataFrame:
    """Add ``uuid``: a version-1 id whose time is the version's time and whose
    other bits come from the version's source and position."""
    v = F.col(version)
    return df.withColumn("uuid", time_uuid(v["ts"], v["source"], v["block"], v["pos"]))


def file_version(submitted_at: Column, path: Column, record_no: Column) -> Column:
    """Version of a file record: its listing time, then path, then position."""
    return F.struct(submitted_at.alias("ts"), path.alias("source"),
                    F.lit(0).cast("long").alias("block"), record_no.cast("long").alias("pos"))


def message_version(timestamp: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """Version of a message: its timestamp, then topic, partition and offset."""
    return F.struct(timestamp.alias("ts"), topic.alias("source"),
                    partition.cast("long").alias("block"), offset.cast("long").alias("pos"))


def to_protein_rows(df: DataFrame, version: Column, n: int = DEFAULT_BUCKETS,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Complete decoded or annotated records into versioned protein rows.

    ``df`` has ``db``, ``accession``, ``description`` and ``amino``; ``version``
    is a version struct over its columns.  The id's time is the version's time
    and its other bits come from the version's source and position, so the
    same record always gets the same id.  Columns named in ``carry`` are kept.
    """
    v = df.select("*", version.alias("version"))
    uuid = time_uuid(F.col("version.ts"), F.col("version.source"), F.col("version.block"), F.col("version.pos"))
    return v.select(
        uuid.alias("uuid"), "db", "accession", "description", "amino",
        sequence_prefix(F.col("amino")).alias("firstaminos"),
        hash_bucket(F.col("amino"), n).alias("randompartition"),
        "version",
        *carry,
    )
