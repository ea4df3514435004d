"""Readers for the input tables, one Parquet table per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqforge.session import table_path

# Input tables of the workload.
FASTA_LINES = "fasta_lines"
FASTA_FILES = "fasta_files"
MESSAGES = "messages"
PROTEIN_STORE = "protein_store"
LOOKUP_REQUESTS = "lookup_requests"
FASTA_DELIVERIES = "fasta_deliveries"
OFFSET_LOG = "offset_log"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def fasta_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, FASTA_LINES)


def fasta_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, FASTA_FILES)


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, MESSAGES)


def protein_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, PROTEIN_STORE)


def lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, LOOKUP_REQUESTS)


def fasta_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, FASTA_DELIVERIES)


def offset_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, OFFSET_LOG)
