"""The keyed protein table on plain Parquet.

Layout.  ``<location>/write=<id>/batch=<b>/randompartition=<n>/part-*.parquet``.
Every write carries a batch id (a load, a stream micro-batch, a compaction) and
replaces that batch as a whole, in one commit (see ``sinks.commits``).

Rows are appended with their ``version``; :meth:`ProteinTable.read` keeps the
highest version of each key ``(db, randompartition, amino, accession)``.  A key
whose highest version is a withdrawal is no longer in the table.  Within each
bucket directory, files hold rows ordered by ``amino`` then ``accession``, which
keeps Parquet min/max statistics tight for sequence lookups.  Buckets are hash
buckets of the sequence, so a lookup by sequence reads one bucket per batch.

While a stream fills the table, its finished batches are folded together and
buckets are added, so a lookup stays as quick as in a small table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.functions.derived import DEFAULT_BUCKETS, full_round, hash_bucket
from seqforge.operators.lookup import batch_lookup, find_accession, find_sequence
from seqforge.operators.upsert import resolve_latest
from seqforge.schema import KEY_COLUMNS, PROTEIN_COLUMNS, PROTEIN_SCHEMA, VERSION_TYPE
from seqforge.sinks.accession_index import AccessionIndex
from seqforge.sinks.commits import BATCH, BatchTable

BUCKET = "randompartition"
WITHDRAWN = "withdrawn"

VERSIONED_SCHEMA = T.StructType(
    [f for f in PROTEIN_SCHEMA.fields if f.name != BUCKET]
    + [T.StructField("version", VERSION_TYPE), T.StructField(WITHDRAWN, T.BooleanType()),
       T.StructField(BATCH, T.StringType()), T.StructField(BUCKET, T.IntegerType())])


class ProteinTable:
    """The keyed protein table: versioned appends, resolved on read."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS,
                 name: str | None = None, keep_seconds: float = 3600, indexed: bool = False):
        self.spark = spark
        self.location = location.rstrip("/")
        self.buckets = buckets
        self.name = name
        self.batches = BatchTable(spark, self.location, VERSIONED_SCHEMA, (BUCKET,), keep_seconds)
        self.index = AccessionIndex(spark, f"{self.location}_accessions", keep_seconds) if indexed else None

    # -- definition -----------------------------------------------------
    def create(self) -> ProteinTable:
        """Create the table if absent and record its first bucket count.

        Safe to repeat; an existing table is never altered, and its recorded
        count must match.  A named table appears in the catalog as a view of the
        valid files, which every write replaces in one step.
        """
        self.batches.create(buckets=self.buckets)
        recorded = self.batches.log.latest()[1]["settings"]["buckets"]
        if recorded != self.buckets:
            raise ValueError(f"table at {self.location} has {recorded} buckets, not {self.buckets}")
        self._publish()
        return self

    def _publish(self) -> None:
        if not self.name:
            return
        if "." in self.name:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                            for f in VERSIONED_SCHEMA.fields if f.name != BATCH)
        parts = []
        for folder in self.batches.folders():
            moved = ", ".join(map(str, folder.get("moved", [])))
            parts.append(f"SELECT {columns}, '{folder[BATCH]}' AS {BATCH} FROM parquet.`{self.location}/{folder['path']}`"
                         + (f" WHERE {BUCKET} NOT IN ({moved})" if moved else ""))
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in VERSIONED_SCHEMA.fields)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('seqforge.buckets' = '{self.bucket_count()}') AS "
                       + (" UNION ALL ".join(parts) or f"SELECT {nothing} WHERE false"))

    # -- buckets --------------------------------------------------------
    def bucket_count(self, state: dict | None = None) -> int:
        """How many buckets the table has grown to."""
        return (state or self.batches.log.latest()[1]).get("buckets", self.buckets)

    def bucket_of(self, amino: Column, count: int | None = None) -> Column:
        return hash_bucket(amino, count or self.bucket_count(), self.buckets)

    def grow(self, count: int) -> None:
        """Add buckets up to ``count``.  Only the buckets that new ones split off from are written again."""
        while True:
            state = self.batches.log.latest()[1]
            before = self.bucket_count(state)
            if count <= before:
                return
            sources = set()
            for bucket in range(before, count):
                while bucket >= before:
                    bucket -= full_round(bucket, self.buckets)
                sources.add(bucket)
            rows = (self.batches.read_folders(state["folders"]).where(F.col(BUCKET).isin(sorted(sources)))
                    .withColumn(BUCKET, self.bucket_of(F.col("amino"), count)))
            moved, _ = self.batches._write_folder(self._laid_out(rows, "bucket"))

            def swap(now: dict) -> dict | None:
                if now["folders"] != state["folders"]:
                    return None  # written to in the meantime
                rest = [f | {"moved": sorted(sources | set(f.get("moved", [])))} for f in now["folders"]]
                return now | {"folders": rest + moved, "buckets": count}

            if self.batches._commit(swap):
                self._publish()
                return

    def grow_by_rows(self, rows_per_bucket: int) -> None:
        """Add buckets until there is one for every started ``rows_per_bucket`` rows of the table."""
        self.grow(-(-self.read().count() // rows_per_bucket))

    # -- writes ---------------------------------------------------------
    def write_batch(self, rows: DataFrame, batch: str | None = None, layout: str = "range",
                    replaces: Iterable[str] = ()) -> int:
        """Write versioned rows as batch ``batch`` (or the rows' own ``batch``).

        Rows are first reduced to the highest version per key within their
        batch, then laid out by bucket and sorted by sequence and accession.
        ``layout="range"`` (large loads) range-partitions by
        (batch, bucket, amino, accession), so each file covers a narrow,
        non-overlapping sequence range; it costs a sampling pass.
        ``layout="bucket"`` (micro-batches) needs no sampling: it writes one
        sorted file per bucket, or several where adaptive execution splits a large one.
        The write also removes the batches in ``replaces`` that it has no rows for.
        Returns the number of rows written.
        """
        self.create()
        if batch is not None:
            rows = rows.withColumn(BATCH, F.lit(batch))
            replaces = [*replaces, batch]
        if WITHDRAWN not in rows.columns:
            rows = rows.withColumn(WITHDRAWN, F.lit(False))
        written = None
        while written is None:
            count = self.bucket_count()
            placed = rows if count == self.buckets else rows.withColumn(BUCKET, self.bucket_of(F.col("amino"), count))
            written = self.batches.write(self._laid_out(resolve_latest(placed, key=[*KEY_COLUMNS, BATCH]), layout), replaces,
                                         accept=lambda state, count=count: self.bucket_count(state) == count,
                                         prepare=self.index and (lambda new: self.index.add(new, replaces)))
        self._publish()
        return written

    @staticmethod
    def _laid_out(rows: DataFrame, layout: str) -> DataFrame:
        if layout == "range":
            spread = rows.repartitionByRange(BATCH, BUCKET, "amino", "accession")
        elif layout == "bucket":
            spread = rows.hint("rebalance", BUCKET)
        else:
            raise ValueError(f"unknown layout {layout!r}")
        return spread.sortWithinPartitions(BATCH, BUCKET, "amino", "accession")

    def withdraw(self, entries: DataFrame, batch: str) -> int:
        """Remove entries from the table, as batch ``batch``.

        ``entries`` has ``db``, ``accession`` and ``amino``, and the ``version`` of
        their withdrawal.  Writes of an older version never bring an entry back; a
        newer one does.
        """
        nothing = F.lit(None).cast("string")
        return self.write_batch(entries.select(
            nothing.alias("uuid"), "db", "accession", nothing.alias("description"), "amino", nothing.alias("firstaminos"),
            hash_bucket(F.col("amino"), self.buckets).alias(BUCKET), "version", F.lit(True).alias(WITHDRAWN)), batch, "bucket")

    def fold(self, stream: str) -> bool:
        """Fold the newest batches of a stream into one, once there are several; one row stays for each of their keys."""
        folded = self.batches.fold(stream, lambda rows: resolve_latest(rows).hint("rebalance", BUCKET)
                                   .sortWithinPartitions(BUCKET, "amino", "accession"))
        if folded:
            self._publish()
        if self.index:
            self.index.fold(stream)
        return folded

    # -- reads ----------------------------------------------------------
    def versions(self) -> DataFrame:
        """Every stored version, with ``version`` and ``batch``."""
        return self.batches.read()

    def read(self, keep_version: bool = False) -> DataFrame:
        """One row per key, from its highest version."""
        resolved = current_rows(self.versions(), keep_version)
        cols = PROTEIN_COLUMNS + (["version"] if keep_version else [])
        return resolved.select(*cols)

    def lookup(self, amino: str, db: str | None = None) -> DataFrame:
        """Rows whose sequence equals ``amino`` (within ``db`` if given).

        Reads only the sequence's bucket in each batch: it is computed
        from the searched sequence and becomes a partition filter.
        """
        found = find_sequence(self.versions(), amino, db).where(F.col(BUCKET) == self.bucket_of(F.lit(amino)))
        return current_rows(found).select(*PROTEIN_COLUMNS)

    def lookup_many(self, requests: DataFrame) -> DataFrame:
        """Answer a log of sequence searches (``request_id``, ``amino``, ``db``).

        Versions are first narrowed to the searched (bucket, sequence) pairs,
        so only the keys a search can match are resolved; all versions of a
        key share its sequence and bucket, so this changes no answer.
        """
        wanted = (requests.where(F.col("amino").isNotNull())
                  .select(self.bucket_of(F.col("amino")).alias(BUCKET), "amino").distinct())
        return batch_lookup(requests, current_rows(self.versions().join(wanted, [BUCKET, "amino"], "left_semi")))

    def find_accession(self, accession: str, db: str | None = None) -> DataFrame:
        """Rows of one accession.  With an index, only the buckets that hold it are read."""
        versions = self.versions()
        if self.index:
            named = self.accession_buckets(accession).select(BUCKET).collect()
            versions = versions.where(F.col(BUCKET).isin([row[0] for row in named]))
        return current_rows(find_accession(versions, accession, db)).select(*PROTEIN_COLUMNS)

    def accession_buckets(self, accession: str | None = None) -> DataFrame:
        """``accession, randompartition, entries`` from the index, for one accession or all."""
        return self.index.entries(self.bucket_count(), self.buckets, accession)

    def compact_to(self, target: ProteinTable, batch: str = "compacted") -> ProteinTable:
        """Rewrite this table as one row per key into ``target``; this table is unchanged."""
        if target.location == self.location:
            raise ValueError("compaction writes to a new table")
        target.write_batch(current_rows(self.versions(), keep_version=True), batch)
        return target


def current_rows(versions: DataFrame, keep_version: bool = False) -> DataFrame:
    """The highest version of each key, without withdrawn keys."""
    return resolve_latest(versions.drop(BATCH), keep_version=keep_version).where(~F.col(WITHDRAWN)).drop(WITHDRAWN)
