"""How long orders take from one status to the next, from a stream that forgets finished orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.operators.keyed import KeyedTable
from streamforge.operators.lifecycle import first_status_times
from streamforge.plans.common import decoded_order_stream, job_dir
from streamforge.plans.order_state import LIFECYCLE
from streamforge.plans.order_windows import DECODED_ORDERS_SQL
from streamforge.plans.orders import upsert_stream
from streamforge.session import shuffle_partitions
from streamforge.streaming.sinks import drain


def _hours(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(3_600_000_000.0)


def status_transition_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None, **source_options
) -> DataFrame:
    """Hours between the first messages of an order's consecutive statuses, once the order has ended.

    An order ends with its delivery message or 14 days after its first message, and
    its state is dropped when the watermark of 2 days has passed that end.  Results
    go to a table keyed by order, where the earliest end counts, so a restart or a
    message long after the end gives no second row.
    """
    work = job_dir(spark, "status_transition_stream", work_dir)
    stream = decoded_order_stream(spark, tables_dir, fields=["order_id", "order_status"], keep=("timestamp",), **source_options)
    times = first_status_times(stream, "order_id", "order_status", "timestamp", LIFECYCLE)
    steps = [_hours(later, earlier).alias(f"{earlier}_to_{later}_hours") for earlier, later in zip(LIFECYCLE, LIFECYCLE[1:])]
    rows = times.select("order_id", *steps, "timed_out", (-F.unix_micros("ended_at")).alias("earliness"))
    table = KeyedTable(spark, f"{work}/transitions", ["order_id"], rows.schema, version=["earliness"])
    with shuffle_partitions(spark, state_partitions):
        query = upsert_stream(rows, table, f"{work}/checkpoint")
    drain(query)
    return table.read().drop("earliness")


STATUS_TRANSITION_STREAM_SQL = DECODED_ORDERS_SQL + """
, firsts AS (
  SELECT order_id, min("timestamp") + INTERVAL 14 DAY AS latest_end, min("timestamp") FILTER (WHERE order_status = 'delivered') AS delivered
  FROM decoded WHERE order_id IS NOT NULL GROUP BY order_id
), ends AS (
  SELECT order_id, least(latest_end, coalesce(delivered, latest_end)) AS ended, coalesce(delivered > latest_end, true) AS timed_out FROM firsts
), times AS (
  SELECT order_id, ended, timed_out,
         epoch_us(min("timestamp") FILTER (WHERE order_status = 'created')) / 3600000000.0 AS created,
         epoch_us(min("timestamp") FILTER (WHERE order_status = 'approved')) / 3600000000.0 AS approved,
         epoch_us(min("timestamp") FILTER (WHERE order_status = 'shipped')) / 3600000000.0 AS shipped,
         epoch_us(min("timestamp") FILTER (WHERE order_status = 'delivered')) / 3600000000.0 AS delivered
  FROM decoded JOIN ends USING (order_id) WHERE "timestamp" <= ended GROUP BY ALL
)
SELECT order_id, round(approved - created, 6) AS created_to_approved_hours, round(shipped - approved, 6) AS approved_to_shipped_hours,
       round(delivered - shipped, 6) AS shipped_to_delivered_hours, timed_out
FROM times WHERE ended <= (SELECT max("timestamp") FROM order_messages) - INTERVAL 2 DAY
"""
