"""Sinks for streaming DataFrames.

Every sink takes the trigger and checkpoint as arguments and returns the
started ``StreamingQuery``; ``drain`` waits for a finite run and re-raises its
failure.  The default trigger is ``availableNow``: process everything present
at start in as many micro-batches as the source's admission control allows,
then stop.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamforge.sources.paths import entries, exists, write_once

Trigger = str | dict | None


def with_trigger(writer: DataStreamWriter, trigger: Trigger) -> DataStreamWriter:
    """``None`` drains what is available; a string is a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    if isinstance(trigger, str):
        return writer.trigger(processingTime=trigger)
    return writer.trigger(**trigger)


def drain(query: StreamingQuery, timeout_sec: float | None = None) -> StreamingQuery:
    """Wait until a finite query has committed its last batch; raise its error."""
    if timeout_sec is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(timeout_sec)
        if not finished:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_sec}s")
    error = query.exception()
    if error is not None:
        raise error
    return query


def console_sink(
    df: DataFrame,
    trigger: Trigger = None,
    output_mode: str = "append",
    truncate: bool = True,
    num_rows: int = 20,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print every micro-batch (for small results; rows pass through the driver)."""
    writer = df.writeStream.format("console").outputMode(output_mode)
    writer = writer.option("truncate", str(truncate).lower()).option("numRows", str(num_rows))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def memory_sink(df: DataFrame, name: str, trigger: Trigger = None, output_mode: str = "append") -> StreamingQuery:
    """Keep the stream in a named in-memory table that SQL can read while it runs.

    The table lives in the driver's memory, so this suits small results only;
    ``table_view_sink`` is the scalable form.
    """
    writer = df.writeStream.format("memory").queryName(name).outputMode(output_mode)
    return with_trigger(writer, trigger).start()


def parquet_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = None,
    partition_by: list[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once per source row.

    The file sink's metadata log and the checkpoint make a restarted query
    resume where it stopped, without loss or repeat.
    """
    writer = df.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def table_view_sink(
    df: DataFrame,
    name: str,
    path: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Feed a named table that SQL can query while the stream runs.

    The rows land in a Parquet folder (not in driver memory) and ``name`` is a
    temporary view over it; ``refresh_table_view`` re-lists the folder so the
    view shows every batch committed so far.
    """
    query = parquet_sink(df, path, checkpoint, trigger=trigger, query_name=name)
    refresh_table_view(df.sparkSession, name, path, df.schema)
    return query


def refresh_table_view(spark: SparkSession, name: str, path: str, schema) -> None:
    """(Re)define the view ``name`` over the files a sink folder has committed."""
    if exists(spark, path):
        view = spark.read.schema(schema).parquet(path)
    else:
        view = spark.createDataFrame([], schema)
    view.createOrReplaceTempView(name)


def answers_while_fed(query: StreamingQuery, ask: Callable[[], DataFrame], every: float = 1.0) -> Iterator[DataFrame]:
    """``ask()`` after each newly committed batch of a running stream, and once more when it has ended.

    ``every`` is how often, in seconds, the stream is looked at.  An error of the
    stream is raised here.
    """
    seen = None
    while not query.awaitTermination(every):
        progress = query.lastProgress
        if progress is not None and progress["batchId"] != seen:
            seen = progress["batchId"]
            yield ask()
    drain(query)
    yield ask()


def stream_write_id(checkpoint: str, batch_id: int) -> str:
    """Write id of one micro-batch of one stream (its checkpoint names the stream)."""
    digest = hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"stream-{digest}-batch-{batch_id:012d}"


def foreach_batch_sink(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run a batch function on every micro-batch (at least once per batch id)."""
    writer = df.writeStream.foreachBatch(fn).outputMode(output_mode)
    writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def write_batch_partition(batch: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Write one micro-batch into ``path/<column>=<batch_id>``, replacing a retry.

    Overwriting the batch's own folder makes a replayed batch id idempotent.
    """
    batch.write.mode("overwrite").parquet(f"{path}/{column}={batch_id}")


def batch_log_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Log every emission of a stream under its batch id (any output mode)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_id)

    return foreach_batch_sink(df, write, checkpoint, trigger=trigger, output_mode=output_mode)


def read_parquet_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """A sink folder read with ``schema``; empty when the stream never wrote a batch."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_batch_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a batch log with their ``batch_id``."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return read_parquet_folder(spark, path, full)


def write_messages(df: DataFrame, topic: str, path: str, write_id: str) -> None:
    """Append ``key``/``value`` rows as messages to the Parquet message folder ``path``.

    Every write has a number, and the offsets of its messages begin above those of
    all earlier writes, so no position is ever used twice.  A write that is repeated
    under its ``write_id`` keeps its number and replaces what it wrote before.
    Further columns of ``df`` are stored too.  One job publishes to a folder at a time.
    """
    numbers = f"{path}/_write_numbers"
    number = int(write_once(df.sparkSession, f"{numbers}/{write_id}", str(entries(df.sparkSession, numbers))))
    # the lower 33 bits of the generated id count the rows of one partition
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    stamped = (
        df.withColumn("topic", F.lit(topic))
        .withColumn("partition", F.spark_partition_id())
        .withColumn("offset", place + F.lit(number << 33))
        .withColumn("timestamp", F.current_timestamp())
        .withColumn("timestampType", F.lit(0))
    )
    stamped.write.mode("overwrite").parquet(f"{path}/write_id={write_id}")


def topic_sink(
    df: DataFrame,
    topic: str,
    checkpoint: str,
    trigger: Trigger = None,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Publish a stream of ``key``/``value`` rows to a topic.

    With ``fmt="kafka"`` the rows go to Spark's Kafka sink with ``topic`` set
    and ``options`` passed through.  Otherwise ``path`` is a Parquet message
    folder: each micro-batch is one write of ``write_messages``, which a restart
    repeats in place.
    """
    if fmt == "kafka":
        writer = df.writeStream.format("kafka").option("topic", topic).options(**(options or {}))
        writer = writer.option("checkpointLocation", checkpoint)
        return with_trigger(writer, trigger).start()

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_messages(batch, topic, path, stream_write_id(checkpoint, batch_id))

    return foreach_batch_sink(df, publish, checkpoint, trigger=trigger)


def publish_table(
    df: DataFrame,
    topic: str,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish a table's ``key``/``value`` rows as messages on ``topic``; see ``write_messages`` for their positions."""
    if fmt == "kafka":
        df.write.format("kafka").option("topic", topic).options(**(options or {})).save()
        return
    write_messages(df, topic, path, f"table-{uuid.uuid4().hex}")
