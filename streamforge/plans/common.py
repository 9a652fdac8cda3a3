"""Shared plumbing of the jobs: order streams and draining them into folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamforge.functions.orders import decode_orders
from streamforge.session import shuffle_partitions, table_path, work_dir_for
from streamforge.sources.messages import message_stream, message_table
from streamforge.streaming.sinks import Trigger, drain, parquet_sink, read_parquet_folder

ORDER_TOPIC_TABLE = "order_messages"


def order_stream(spark: SparkSession, tables_dir: str, **source_options) -> DataFrame:
    """The order topic as a stream from its earliest retained message."""
    return message_stream(spark, table_path(tables_dir, ORDER_TOPIC_TABLE), **source_options)


def order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retained order message as a bounded table."""
    return message_table(spark, table_path(tables_dir, ORDER_TOPIC_TABLE))


def decoded_order_stream(
    spark: SparkSession,
    tables_dir: str,
    fields: list[str] | None = None,
    keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
    **source_options,
) -> DataFrame:
    """The order topic streamed and decoded; ``fields`` picks order fields, ``keep`` envelope columns."""
    return decode_orders(order_stream(spark, tables_dir, **source_options), fields=fields, keep=keep)


def drain_to_parquet(
    result: DataFrame,
    work: str,
    trigger: Trigger = None,
    partition_by: list[str] | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run an append-mode stream to completion into ``work/out``; read it back.

    ``state_partitions`` sizes a stateful stream's state at its first start
    (the session's shuffle partitions when None).
    """
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    with shuffle_partitions(result.sparkSession, state_partitions):
        query = parquet_sink(result, out, checkpoint, trigger=trigger, partition_by=partition_by)
    drain(query)
    return read_parquet_folder(result.sparkSession, out, result.schema)


def job_dir(spark: SparkSession, job: str, work_dir: str | None) -> str:
    return work_dir_for(spark, job, work_dir)
