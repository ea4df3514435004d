"""The protein table kept in step with FASTA files that are delivered again.

A delivery is one file as one load brought it.  It replaces all that older
deliveries of its path brought, so entries it no longer holds disappear, unless
another file still has them.

Each delivery leaves a marker beside its records.  Reading keeps the records of
each path's newest marker.  So deliveries may arrive in any order, or twice, and
an older one never brings an entry back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.functions.derived import DEFAULT_BUCKETS, hash_bucket, sequence_prefix
from seqforge.operators import fasta as fasta_ops
from seqforge.operators.records import split_headers
from seqforge.plans.fasta_reports import FASTA_RECORDS_CTE
from seqforge.session import run_dir
from seqforge.sinks.commits import BATCH, BatchTable
from seqforge.sources import tables

STREAM = "deliveries"
KEY = ["db", "randompartition", "amino", "accession"]
DELIVERY = ["path", "load_id"]

DELIVERED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("record_no", T.LongType()),       # 0: the delivery's marker
    T.StructField("db", T.StringType()),
    T.StructField("accession", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amino", T.StringType()),
    T.StructField(BATCH, T.StringType()),
    T.StructField("randompartition", T.IntegerType()),
])

REJECTED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField(BATCH, T.StringType()),
])


def scan_deliveries(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Good records, malformed records and rejected files of ``lines``, each with ``path`` and ``load_id``.

    Every delivery is scanned as a file of its own, named "<load_id>:<path>".
    """
    named = lines.withColumn("path", F.concat_ws(":", F.col("load_id").cast("string"), "path")).drop("load_id")
    scan = fasta_ops.finish(fasta_ops.place(fasta_ops.chunk_line_table(named)).checkpoint())

    def with_delivery(df: DataFrame) -> DataFrame:
        name = F.split("path", ":", 2)
        return df.withColumns({"path": F.get(name, F.lit(1)), "load_id": F.get(name, F.lit(0)).cast("long")})

    good, bad = split_headers(scan.records)
    return with_delivery(good), with_delivery(bad), with_delivery(scan.rejects)


class DeliveredTable:
    """The table that deliveries are applied to, and their rejects, under one folder."""

    def __init__(self, spark: SparkSession, workspace: str, buckets: int = DEFAULT_BUCKETS, keep_seconds: float = 3600):
        self.buckets = buckets
        self.records = BatchTable(spark, f"{workspace}/delivered", DELIVERED_SCHEMA, ("randompartition",), keep_seconds)
        self.rejected = BatchTable(spark, f"{workspace}/rejected", REJECTED_SCHEMA, keep_seconds=keep_seconds)

    def apply(self, lines: DataFrame) -> None:
        """Apply the deliveries in ``lines(path, load_id, line_no, line, eol)``, all in one commit."""
        batch = f"{STREAM}-{time.time_ns():020d}"
        good, bad, files = scan_deliveries(lines)
        unknown = F.lit(None).cast("long")
        # A delivery's rejects are there before its marker makes them visible.
        self.rejected.write(
            bad.select(*DELIVERY, "record_no", unknown.alias("line_no"), F.col("description").alias("text"), "reason")
            .union(files.select(*DELIVERY, unknown, "line_no", "line", "reason")).withColumn(BATCH, F.lit(batch)))
        markers = lines.select(*DELIVERY).distinct().withColumns({"record_no": F.lit(0).cast("long"), "randompartition": F.lit(0)})
        rows = good.withColumn("randompartition", hash_bucket(F.col("amino"), self.buckets))
        self.records.write(self._laid_out(rows.unionByName(markers, allowMissingColumns=True).withColumn(BATCH, F.lit(batch))))
        self.records.fold(STREAM, lambda rows: self._laid_out(self._newest(rows, rows, keep_markers=True)))
        self.rejected.fold(STREAM)

    @staticmethod
    def _laid_out(rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange("randompartition", "amino").sortWithinPartitions("randompartition", "amino")

    @staticmethod
    def _newest(rows: DataFrame, markers: DataFrame, keep_markers: bool = False) -> DataFrame:
        """Those of ``rows`` that belong to their path's newest delivery."""
        newest = markers.where("record_no = 0").groupBy("path").agg(F.max("load_id").alias("load_id"))
        return (rows if keep_markers else rows.where("record_no > 0")).join(newest, DELIVERY, "left_semi")

    def read(self) -> DataFrame:
        """One row per key; of several files that hold it, the newest delivery supplies description and ``load_id``."""
        rows = self.records.read()
        winner = F.max_by(F.struct("description", "load_id"), F.struct("load_id", "path", "record_no"))
        return (self._newest(rows, rows).groupBy(*KEY).agg(winner.alias("w"))
                .select("db", "accession", "w.description", "amino", sequence_prefix(F.col("amino")).alias("firstaminos"),
                        "randompartition", "w.load_id"))

    def rejects(self) -> DataFrame:
        """What could not be read of each path's newest delivery."""
        newest = self.records.read().where("record_no = 0").groupBy("path").agg(F.max("load_id").alias("load_id"))
        return self.rejected.read().drop(BATCH).distinct().join(newest, DELIVERY, "left_semi")


def delivery_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every delivery of ``base_dir`` to a new table; return the table."""
    table = DeliveredTable(spark, run_dir(spark, "delivery-sync"))
    table.apply(tables.fasta_deliveries(spark, base_dir))
    return table.read()


def release_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many proteins and residues each source database holds after every load, and how many it gained and lost."""
    return database_history(tables.fasta_deliveries(spark, base_dir))


def database_history(lines: DataFrame) -> DataFrame:
    """``load_id, db, proteins, residues, added, withdrawn`` of the deliveries in ``lines``.

    A protein is held from a delivery on until its path's next one.  Summing these
    beginnings and ends shows at which loads it came and went, so the counts need
    no look at the table before.  Sequences are moved as digests.
    """
    order = Window.partitionBy("path").orderBy("load_id")
    ends = lines.select(*DELIVERY).distinct().withColumn("until", F.lead("load_id").over(order))
    protein = ["db", "accession", "digest", "length"]
    held = (scan_deliveries(lines)[0]
            .select(*DELIVERY, "db", "accession", F.sha2("amino", 256).alias("digest"), F.length("amino").alias("length"))
            .distinct().join(ends, DELIVERY))
    steps = (held.select(*protein, F.inline(F.array(F.struct("load_id", F.lit(1).alias("files")),
                                                    F.struct(F.col("until").alias("load_id"), F.lit(-1).alias("files")))))
             .where("load_id IS NOT NULL").groupBy(*protein, "load_id").agg(F.sum("files").alias("files")).where("files <> 0"))
    after = F.sum("files").over(Window.partitionBy(*protein).orderBy("load_id"))
    change = (F.when(F.col("after") == F.col("files"), 1).when(F.col("after") == 0, -1).otherwise(0))
    changes = (steps.withColumn("after", after).withColumn("change", change).groupBy("db", "load_id")
               .agg(F.sum("change").alias("proteins"), F.sum(F.col("change") * F.col("length")).alias("residues"),
                    F.count_if(F.col("change") == 1).alias("added"), F.count_if(F.col("change") == -1).alias("withdrawn")))
    by_load = Window.partitionBy("db").orderBy("load_id")
    totals = changes.select("db", "load_id", F.lead("load_id").over(by_load).alias("until"), F.sum("proteins").over(by_load).alias("proteins"),
                            F.sum("residues").over(by_load).alias("residues"), "added", "withdrawn")
    # Loads that change nothing in a database repeat its totals.
    loads = F.array(*[F.lit(row[0]) for row in lines.select("load_id").distinct().orderBy("load_id").collect()]).cast("array<bigint>")
    since = F.filter(loads, lambda load: (load >= F.col("load_id")) & (F.col("until").isNull() | (load < F.col("until"))))
    own = F.col("load") == F.col("load_id")
    return (totals.select("*", F.explode(since).alias("load")).where(own | (F.col("proteins") > 0))
            .select(F.col("load").alias("load_id"), "db", "proteins", "residues",
                    F.when(own, F.col("added")).otherwise(0).alias("added"),
                    F.when(own, F.col("withdrawn")).otherwise(0).alias("withdrawn")))


_DELIVERED_CTE = f"""
fasta_lines AS (SELECT concat(load_id, ':', path) AS path, line_no, line, eol FROM fasta_deliveries),
{FASTA_RECORDS_CTE},
delivered AS (
  SELECT CAST(split_part(path, ':', 1) AS BIGINT) AS load_id, substr(path, strpos(path, ':') + 1) AS path,
         record_no, db, accession, description, amino
  FROM good)"""

# The table after all deliveries, in SQL over the input tables (DuckDB dialect).
DELIVERY_SYNC_SQL = f"""WITH {_DELIVERED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY db, accession, amino ORDER BY load_id DESC, path DESC, record_no DESC) AS place
  FROM delivered SEMI JOIN (SELECT path, max(load_id) AS load_id FROM fasta_deliveries GROUP BY path) USING (path, load_id))
SELECT db, accession, description, amino,
       CASE WHEN length(amino) >= 6 THEN substr(amino, 1, 6)
            WHEN length(amino) >= 1 THEN substr(amino, 1, length(amino) - 1) ELSE '-' END AS firstaminos,
       CAST(('0x' || substr(md5(amino), 1, 8))::BIGINT % 16 AS INTEGER) AS randompartition, load_id
FROM ranked WHERE place = 1"""

# The database totals of each load, counted anew from the deliveries that are newest at it.
RELEASE_STATISTICS_SQL = f"""WITH {_DELIVERED_CTE},
loads AS (SELECT load_id AS load, lag(load_id) OVER (ORDER BY load_id) AS previous
          FROM (SELECT DISTINCT load_id FROM fasta_deliveries)),
newest AS (SELECT load, path, max(load_id) AS load_id FROM loads JOIN fasta_deliveries ON load_id <= load GROUP BY ALL),
held AS (SELECT DISTINCT load, db, accession, amino FROM newest JOIN delivered USING (path, load_id)),
came AS (SELECT load, db, count(*) AS n FROM held JOIN loads USING (load)
         ANTI JOIN held AS h ON h.load = previous AND h.db = held.db AND h.accession = held.accession AND h.amino = held.amino
         GROUP BY ALL),
went AS (SELECT l.load, db, count(*) AS n FROM held JOIN loads l ON held.load = l.previous
         ANTI JOIN held AS h ON h.load = l.load AND h.db = held.db AND h.accession = held.accession AND h.amino = held.amino
         GROUP BY ALL),
totals AS (SELECT load, db, count(*) AS proteins, sum(length(amino)) AS residues FROM held GROUP BY ALL),
pairs AS (SELECT load, db FROM totals UNION SELECT load, db FROM went)
SELECT load AS load_id, db, coalesce(proteins, 0) AS proteins, CAST(coalesce(residues, 0) AS BIGINT) AS residues,
       coalesce(came.n, 0) AS added, coalesce(went.n, 0) AS withdrawn
FROM pairs LEFT JOIN totals USING (load, db) LEFT JOIN came USING (load, db) LEFT JOIN went USING (load, db)"""
