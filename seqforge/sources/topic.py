"""Message topic sources.

``read_kafka`` subscribes to topics on a broker (the deployed setup).  Any
streaming frame with the same envelope columns works with the ingest, so
``read_envelope_files`` reads envelopes that a connector or an export dumped
as Parquet files; ``start_from_latest`` gives such a file stream the
"latest offsets" start of a topic subscription.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seqforge.schema import MESSAGE_ENVELOPE_SCHEMA
from seqforge.sinks.commits import file_system, path_exists

KAFKA_FORMAT = "kafka"

# Consumer settings the Kafka source manages itself; passing them is an error
# there, so they are never forwarded.
_MANAGED_BY_SOURCE = {"key.deserializer", "value.deserializer", "enable.auto.commit", "auto.offset.reset",
                      "group.id"}


def kafka_options(bootstrap_servers: str | Sequence[str], topics: str | Sequence[str],
                  starting_offsets: str = "latest", extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka topic subscription."""
    servers = bootstrap_servers if isinstance(bootstrap_servers, str) else ",".join(bootstrap_servers)
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    if starting_offsets not in ("latest", "earliest") and not starting_offsets.lstrip().startswith("{"):
        raise ValueError("starting_offsets must be 'latest', 'earliest' or a JSON offset map")
    opts = {"kafka.bootstrap.servers": servers, "subscribe": subscribe, "startingOffsets": starting_offsets,
            "failOnDataLoss": "true"}
    for key, value in (extra or {}).items():
        bare = key[len("kafka."):] if key.startswith("kafka.") else key
        if bare in _MANAGED_BY_SOURCE:
            continue
        opts[key] = value
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str | Sequence[str], topics: str | Sequence[str],
               starting_offsets: str = "latest", extra: dict[str, str] | None = None) -> DataFrame:
    """A streaming frame of message envelopes from Kafka topics.

    Needs the Spark Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
    """
    reader = spark.readStream.format(KAFKA_FORMAT).options(
        **kafka_options(bootstrap_servers, topics, starting_offsets, extra))
    try:
        return reader.load()
    except Exception as err:
        if "kafka" in str(err).lower() and ("find" in str(err).lower() or "not found" in str(err).lower()):
            raise RuntimeError(
                "the Kafka source is not on the classpath; add the package "
                "org.apache.spark:spark-sql-kafka-0-10_2.13 matching the Spark version "
                "(spark.jars.packages)") from err
        raise


def read_envelope_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        file_pattern: str | None = None) -> DataFrame:
    """A streaming frame of message envelopes stored as Parquet files.

    ``path`` is a single file or a folder; new files in a folder are picked up as
    they appear, oldest first.  ``file_pattern`` restricts the file names (a glob).
    """
    fs, location, _ = file_system(spark, path)
    if fs.isFile(location):
        # The stream source takes folders only.
        path, file_pattern = str(location.getParent()), location.getName()
    reader = spark.readStream.schema(MESSAGE_ENVELOPE_SCHEMA)
    if file_pattern is not None:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_from_latest(stream: DataFrame, checkpoint: str) -> None:
    """Mark everything the stream holds now as consumed in ``checkpoint``.

    A query started later on the same checkpoint only sees input that
    arrives after this call, like a subscription from the latest offsets.
    Does nothing when the checkpoint already exists (a restart resumes).
    """
    spark = stream.sparkSession
    if path_exists(spark, f"{checkpoint}/offsets"):
        return
    query = (stream.writeStream.foreachBatch(lambda df, epoch: None)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
