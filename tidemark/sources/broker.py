"""Broker message sources.

Messages have the broker's record layout: key and value as bytes plus the
record's coordinates.  In production they come from a Kafka topic list over
SASL/TLS; files exported in the same layout can be read as a batch or as a
file stream, which is how everything downstream is exercised offline.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

# The record layout Spark's Kafka source produces.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

BROKER_COLUMNS = ("topic", "partition", "offset", "timestamp", "timestampType")


def file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream exported message files (Parquet) from `folder`, oldest files first.

    `glob` restricts the files read (for example a single table file in a
    shared folder); `max_files_per_trigger` bounds each micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _jaas_quote(text: str) -> str:
    """Quote a value for a JAAS option: double quotes, with backslash and quote escaped."""
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def kafka_options(bootstrap: Sequence[str], topics: Sequence[str], *, username: str | None = None,
                  password: str | None = None, truststore_location: str | None = None,
                  truststore_password: str | None = None, verify_hostnames: bool = True,
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: several brokers and topics, optional SASL/TLS login.

    Credentials go into the JAAS option quoted and escaped; host names are
    verified unless the caller opts out.  `startingOffsets` only applies to a
    query without a checkpoint.  `max_offsets_per_trigger` bounds a
    micro-batch over a large backlog; `min_partitions` lets Spark split a
    busy broker partition (one hot client fills one per topic) across tasks.
    """
    if not bootstrap or not topics:
        raise ValueError("at least one broker and one topic are required")
    opts = {
        "kafka.bootstrap.servers": ",".join(bootstrap),
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if username is not None:
        if password is None:
            raise ValueError("a password is required with a user name")
        opts["kafka.security.protocol"] = "SASL_SSL"
        opts["kafka.sasl.mechanism"] = "PLAIN"
        opts["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f"username={_jaas_quote(username)} password={_jaas_quote(password)};")
    if truststore_location:
        opts["kafka.ssl.truststore.location"] = truststore_location
        if truststore_password is not None:
            opts["kafka.ssl.truststore.password"] = truststore_password
    opts["kafka.ssl.endpoint.identification.algorithm"] = "https" if verify_hostnames else ""
    return opts


def kafka_stream(spark: SparkSession, bootstrap: Sequence[str], topics: Sequence[str], **kwargs) -> DataFrame:
    """Stream records of `topics` from a Kafka cluster (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap, topics, **kwargs)).load()


def read_secured_broker(spark: SparkSession, bootstrap: Sequence[str], topics: Sequence[str], username: str,
                        password: str, truststore_location: str, truststore_password: str) -> DataFrame:
    """Stream the topics from a cluster requiring password login over TLS, verifying host names.

    Returns the records' broker coordinates, like `read_message_stream`.
    """
    stream = kafka_stream(spark, bootstrap, topics, username=username, password=password,
                          truststore_location=truststore_location, truststore_password=truststore_password,
                          verify_hostnames=True)
    return stream.select(*BROKER_COLUMNS)


# Kafka's marker for "the earliest available offset" in a startingOffsets JSON.
EARLIEST = -2


def starting_offsets_json(positions: Iterable[tuple[str, int, int | None]]) -> str:
    """startingOffsets JSON from (topic, partition, next offset) triples; None means earliest."""
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        spec.setdefault(topic, {})[str(partition)] = EARLIEST if offset is None else int(offset)
    return json.dumps(spec, sort_keys=True)


def kafka_batch(spark: SparkSession, bootstrap: Sequence[str], topics: Sequence[str], *,
                starting_offsets: str = "earliest", ending_offsets: str = "latest", **kwargs) -> DataFrame:
    """Read a bounded range of Kafka records as a batch (e.g. from saved consumer positions)."""
    opts = kafka_options(bootstrap, topics, starting_offsets=starting_offsets, **kwargs)
    opts["endingOffsets"] = ending_offsets
    return spark.read.format("kafka").options(**opts).load()
