"""Message topics as streams and as bounded tables.

A topic is read either from a message broker through Spark's ``kafka`` source,
or from a landing folder of Parquet files that carry the same envelope columns
(``key, value, topic, partition, offset, timestamp, timestampType``).  Both give
the same DataFrame shape, so every operator downstream is oblivious to which
one feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamforge.sources.paths import stream_location

# Columns of a message envelope, as Spark's Kafka source delivers them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic from its earliest retained message.

    ``fmt="kafka"`` passes ``options`` (``kafka.bootstrap.servers``,
    ``subscribe`` ...) to Spark's Kafka source, starting from ``earliest``;
    ``max_offsets_per_trigger`` caps each micro-batch.  Otherwise ``path`` is a
    landing folder (or one landed file) of Parquet messages; every file is read
    once, in arrival order, and ``max_files_per_trigger`` or
    ``max_bytes_per_trigger`` (a soft cap: whole files, at least one) paces
    admission, so a large backlog drains in bounded micro-batches.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if max_offsets_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.options(**opts).load()
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**opts)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.format(fmt).load(folder)


def message_table(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Every retained message of a topic as a bounded table (earliest to latest)."""
    opts = dict(options or {})
    if fmt == "kafka":
        return (
            spark.read.format("kafka")
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**opts)
            .load()
        )
    # a topic written by ``write_messages`` has one folder per write, whose name is no message column
    return spark.read.schema(ENVELOPE_SCHEMA).options(**opts).format(fmt).load(path).select(*ENVELOPE_SCHEMA.fieldNames())
