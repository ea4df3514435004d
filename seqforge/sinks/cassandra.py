"""Export to the keyed wide-column table through the Spark Cassandra connector.

The target table must exist with the key ``((db, randompartition), amino,
accession)``; columns are matched by name.  Writes of one batch run in
parallel with no order, so each batch is first reduced to one row per key
(highest version), and sequences too long to be a key value are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.functions.text import utf8_length
from seqforge.operators.upsert import resolve_latest
from seqforge.schema import MAX_KEY_BYTES, PROTEIN_COLUMNS

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
SEQUENCE_TOO_LONG = "sequence_too_long"


def prepare_export(versioned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce a batch of versioned rows to one per key and split off rows
    whose sequence exceeds the key size limit.

    Returns (rows to write, rejects with ``reason`` and ``amino_bytes``).
    """
    latest = resolve_latest(versioned)
    size = utf8_length(F.col("amino"))
    ok = latest.where(size <= MAX_KEY_BYTES).select(*PROTEIN_COLUMNS)
    rejects = latest.where(size > MAX_KEY_BYTES).select(
        *PROTEIN_COLUMNS, size.alias("amino_bytes"), F.lit(SEQUENCE_TOO_LONG).alias("reason"))
    return ok, rejects


def write_cassandra(rows: DataFrame, keyspace: str, table: str, options: dict[str, str] | None = None) -> None:
    """Append ``rows`` to an existing table, matching columns by name.

    Needs the Spark Cassandra connector on the classpath.
    """
    writer = (rows.select(*PROTEIN_COLUMNS).write.format(CASSANDRA_FORMAT)
              .options(keyspace=keyspace, table=table, **(options or {})).mode("append"))
    try:
        writer.save()
    except Exception as err:
        if "cassandra" in str(err).lower() and ("find" in str(err).lower() or "not found" in str(err).lower()):
            raise RuntimeError(
                "the Cassandra connector is not on the classpath; add the package "
                "com.datastax.spark:spark-cassandra-connector matching the Spark version") from err
        raise


def connector_configured(spark) -> bool:
    """Whether the session names a Cassandra host for the connector."""
    return bool(spark.conf.get("spark.cassandra.connection.host", None))
