"""FASTA files delivered again, load after load: what changed in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.operators.fasta import scan_line_table
from seqforge.operators.records import split_headers
from seqforge.plans.fasta_reports import FASTA_RECORDS_CTE
from seqforge.sources import tables

ENTRY = ["db", "accession", "amino"]


def load_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Protein keys that each delivery of a file added, removed, changed or
    left unchanged since the file's delivery before."""
    lines = tables.fasta_deliveries(spark, base_dir)
    order = Window.partitionBy("path").orderBy("load_id")
    deliveries = lines.select("path", "load_id").distinct().select(
        "path", "load_id", F.lag("load_id").over(order).alias("before"), F.lead("load_id").over(order).alias("after"))

    # Each delivery is scanned as a file of its own, named "<load_id>:<path>".
    named = lines.withColumn("path", F.concat_ws(":", F.col("load_id").cast("string"), "path"))
    good, _ = split_headers(scan_line_table(named).records)
    held = (good.groupBy("path", *ENTRY).agg(F.max_by("description", "record_no").alias("description"))
            .select(F.split("path", ":", 2).alias("name"), *ENTRY, "description")
            .select(F.get("name", F.lit(1)).alias("path"), F.get("name", F.lit(0)).cast("long").alias("load_id"),
                    *ENTRY, "description")
            .join(deliveries, ["path", "load_id"]))

    # A delivery's keys count once as the later side and once as the earlier
    # side of the next comparison, so both sides meet in one aggregate.
    sides = F.array(
        F.struct("load_id", F.col("before").alias("previous_load_id"), F.col("description").alias("new"),
                 F.lit(None).cast("string").alias("old")),
        F.struct(F.col("after").alias("load_id"), F.col("load_id").alias("previous_load_id"),
                 F.lit(None).cast("string").alias("new"), F.col("description").alias("old")))
    compared = (held.select("path", *ENTRY, F.inline(sides))
                .where("load_id IS NOT NULL AND previous_load_id IS NOT NULL")
                .groupBy("path", "load_id", "previous_load_id", *ENTRY)
                .agg(F.max("new").alias("new"), F.max("old").alias("old")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("new") != F.col("old"), "changed").otherwise("unchanged"))
    return compared.select("path", "load_id", "previous_load_id", *ENTRY, change.alias("change"),
                           F.coalesce("new", "old").alias("description"))


# The same changes in SQL over the input tables (DuckDB dialect).
LOAD_CHANGES_SQL = f"""
WITH fasta_lines AS (
  SELECT concat(load_id, ':', path) AS path, line_no, line, eol FROM fasta_deliveries),
{FASTA_RECORDS_CTE},
held AS (
  SELECT path AS delivery, db, accession, amino, arg_max(description, record_no) AS description
  FROM good GROUP BY ALL),
steps AS (
  SELECT path, load_id, lag(load_id) OVER (PARTITION BY path ORDER BY load_id) AS previous_load_id
  FROM (SELECT DISTINCT path, load_id FROM fasta_deliveries)),
later AS (SELECT s.*, h.* FROM steps s JOIN held h ON h.delivery = concat(s.load_id, ':', s.path)
          WHERE previous_load_id IS NOT NULL),
earlier AS (SELECT s.*, h.* FROM steps s JOIN held h ON h.delivery = concat(s.previous_load_id, ':', s.path))
SELECT path, load_id, previous_load_id, db, accession, amino,
       CASE WHEN o.description IS NULL THEN 'added' WHEN n.description IS NULL THEN 'removed'
            WHEN o.description <> n.description THEN 'changed' ELSE 'unchanged' END AS change,
       coalesce(n.description, o.description) AS description
FROM later n FULL JOIN earlier o USING (path, load_id, previous_load_id, db, accession, amino)"""
