"""The archive of decoded order messages, compacted into few files per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.functions.orders import ENVELOPE_KEEP, ORDER_FIELDS
from streamforge.operators.archive import DAY, DailyArchive
from streamforge.plans.common import decoded_order_stream, job_dir
from streamforge.plans.order_windows import DECODED_ORDERS_SQL
from streamforge.sources.paths import exists
from streamforge.streaming.sinks import drain, foreach_batch_sink, parquet_sink

ARCHIVED = ", ".join(f"{field} string" for field in ORDER_FIELDS) + ", partition int, offset bigint, timestamp timestamp"


def order_archive(spark: SparkSession, path: str) -> DailyArchive:
    return DailyArchive(spark, path, spark.createDataFrame([], ARCHIVED).schema, ["partition", "offset"])


def compact_orders(spark: SparkSession, landed: str, archive: DailyArchive, checkpoint: str) -> None:
    """Take the files that an order stream has added to ``landed`` since the last run into ``archive``.

    The files are read as a stream, whose checkpoint knows which of them are done.
    Days without new messages are not touched.
    """
    if exists(spark, landed):
        files = spark.readStream.schema(archive.schema).parquet(landed)
        drain(foreach_batch_sink(files, archive.take_in, checkpoint))


def orders_archive_compact(spark: SparkSession, tables_dir: str, work_dir: str | None = None, **source_options) -> DataFrame:
    """Messages, orders and files of every day in the compacted archive of the order topic.

    Run it again with the same ``work_dir`` after more messages have arrived: late ones
    join their day, and repeated ones change nothing.
    """
    work = job_dir(spark, "orders_archive_compact", work_dir)
    stream = decoded_order_stream(spark, tables_dir, keep=ENVELOPE_KEEP, **source_options)
    drain(parquet_sink(stream, f"{work}/landed", f"{work}/landed-checkpoint"))
    archive = order_archive(spark, f"{work}/archive")
    compact_orders(spark, f"{work}/landed", archive, f"{work}/archive-checkpoint")
    return archive.read().withColumn("_file", F.input_file_name()).groupBy(DAY).agg(
        F.count("*").alias("messages"), F.count_distinct("order_id").alias("orders"), F.count_distinct("_file").alias("files")
    )


#: ``files`` holds for days that fit one file.
ORDERS_ARCHIVE_COMPACT_SQL = DECODED_ORDERS_SQL + """
SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS message_date, count(DISTINCT ("partition", "offset")) AS messages,
       count(DISTINCT order_id) AS orders, 1::BIGINT AS files
FROM decoded GROUP BY 1
"""
