"""Jobs over a landing folder that receives the order topic file by file.

``late_row_counts`` reports how many rows a one-hour watermark on message
time rejects as late when the topic arrives over many micro-batches;
``append_decoded_orders`` is the checkpointed Parquet load that a restart
resumes without loss or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamforge.functions.orders import decode_orders
from streamforge.plans.common import job_dir
from streamforge.sources.messages import message_stream
from streamforge.streaming.sinks import Trigger, drain, foreach_batch_sink, parquet_sink, read_parquet_folder, write_batch_partition

RESUME_COLUMNS = ["order_id", "customer_id", "order_status", "partition", "offset", "timestamp"]


def decoded_landing_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    stream = message_stream(spark, landing, max_files_per_trigger=files_per_trigger)
    return decode_orders(stream, fields=["order_id", "customer_id", "order_status"])


def append_decoded_orders(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append decoded orders from ``landing`` to the Parquet folder ``out`` under ``checkpoint``.

    Stop it at any point and start it again with the same ``checkpoint``:
    every message lands exactly once.
    """
    rows = decoded_landing_stream(spark, landing, files_per_trigger).select(*RESUME_COLUMNS)
    return parquet_sink(rows, out, checkpoint, trigger=trigger)


def read_decoded_orders(spark: SparkSession, out: str) -> DataFrame:
    schema = "order_id string, customer_id string, order_status string, partition int, offset bigint, timestamp timestamp"
    return read_parquet_folder(spark, out, schema)


def late_row_counts(
    spark: SparkSession,
    landing: str,
    delay: str = "1 hour",
    files_per_trigger: int = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Rows kept and rows dropped as late under a watermark on message time.

    A row of micro-batch b is late when its time is before the largest time of
    batches up to b-2 minus ``delay``; the first two batches have no late rows.
    Each batch logs its counts and the largest time so far under its batch id,
    and the next batch reads that entry.  A stop and restart in the same
    ``work_dir``, or a replayed batch, therefore changes no count.
    """
    work = job_dir(spark, "late_rows_dropped", work_dir)
    log = f"{work}/batch_counts"
    rows = message_stream(spark, landing, max_files_per_trigger=files_per_trigger).select("timestamp")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        # largest times in microseconds: up to the previous batch, and up to the one before it
        before = read_parquet_folder(spark, f"{log}/batch_id={batch_id - 1}", "newest long, newest_before long").first()
        newest_before, settled = before or (None, None)
        watermark = F.timestamp_micros(F.lit(settled).cast("long")) - F.expr(f"INTERVAL {delay}")
        counts = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("timestamp") < watermark).alias("dropped"),
            F.greatest(F.unix_micros(F.max("timestamp")), F.lit(newest_before).cast("long")).alias("newest"),
        )
        write_batch_partition(counts.withColumn("newest_before", F.lit(newest_before).cast("long")), log, batch_id)

    query = foreach_batch_sink(rows, count_batch, f"{work}/checkpoint")
    drain(query)
    logged = read_parquet_folder(spark, log, "rows long, dropped long, batch_id long")
    totals = logged.agg(F.sum("rows").alias("rows"), F.sum("dropped").alias("dropped"))
    return totals.select(
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("dropped"), F.lit(0))).cast("long").alias("kept"),
        F.coalesce(F.col("dropped"), F.lit(0)).cast("long").alias("dropped"),
    )
