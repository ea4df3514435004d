"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  A job that
stops can so go on from its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqforge.llm.mixing import mix_documents
from seqforge.llm.near_duplicates import keep_one_of_each
from seqforge.llm.packing import pack_documents
from seqforge.llm.quality_model import fit_quality, keep_good
from seqforge.llm.quality_rules import keep_passing
from seqforge.llm.text import read_table
from seqforge.session import staged


def classify_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below one half."""
    return keep_good(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))


def apply_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that any quality rule rejects."""
    return keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to meet its share of the mix."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the document table; the result is the packing plan of the final corpus."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), "corpus-" + name.replace(" ", "-"))
    return docs
