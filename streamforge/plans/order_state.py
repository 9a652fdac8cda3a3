"""Order state, customer activity and delivery delays derived from the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.functions.orders import ORDER_SCHEMA_WITH_CHANNEL, decode_orders, parse_utc_time
from streamforge.operators.keyed import KeyedTable, latest_per_key
from streamforge.operators.topic import MESSAGE_KEY, distinct_messages
from streamforge.operators.windows import with_watermark
from streamforge.plans.common import decoded_order_stream, drain_to_parquet, job_dir, order_table
from streamforge.plans.order_windows import DECODED_ORDERS_SQL
from streamforge.plans.orders import upsert_stream
from streamforge.streaming.sinks import drain

ORDER_STATE_VERSION = ["status_time", "partition", "offset"]


def order_status_latest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current status of every order, kept as a keyed table by order id.

    Each micro-batch of decoded messages is upserted by ``order_id``; the
    message with the latest event time wins (ties: the later topic position),
    so a late or retried message never overwrites a newer status.
    """
    work = job_dir(spark, "order_status_latest", work_dir)
    stream = decoded_order_stream(spark, tables_dir, fields=["order_id", "order_status"])
    rows = stream.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_status", F.col("timestamp").alias("status_time"), "partition", "offset"
    )
    table = KeyedTable(spark, f"{work}/order_status", ["order_id"], rows.schema, version=ORDER_STATE_VERSION)
    drain(upsert_stream(rows, table, f"{work}/checkpoint"))
    return table.read().select("order_id", "order_status", "status_time")


ORDER_STATUS_LATEST_SQL = DECODED_ORDERS_SQL + """
SELECT order_id, arg_max_null(order_status, ("timestamp", "partition", "offset")) AS order_status,
       max("timestamp") AS status_time
FROM decoded WHERE order_id IS NOT NULL GROUP BY order_id
"""


def customer_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct orders per customer and UTC day of message time.

    The distinct count first groups by (customer, day, order), so a bulk
    buyer's day is spread over many tasks before its few partial rows meet.
    """
    decoded = decode_orders(order_table(spark, tables_dir), fields=["order_id", "customer_id"], keep=("timestamp",))
    daily = decoded.where(F.col("customer_id").isNotNull()).withColumn(
        "day", F.window("timestamp", "1 day").getField("start")
    )
    return daily.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("order_id").alias("orders")
    )


CUSTOMER_DAILY_ACTIVITY_SQL = DECODED_ORDERS_SQL + """
SELECT customer_id, to_timestamp((epoch_us("timestamp") // 86400000000) * 86400) AS day,
       count(*) AS messages, count(DISTINCT order_id) AS orders
FROM decoded WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""


def _hours(later: str, earlier: str):
    seconds = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return F.round(seconds.cast("double") / F.lit(3_600_000_000.0), 6)


def order_delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from purchase to carrier and to customer for every delivered order.

    The latest 'delivered' message of each order (by message time, then topic
    position) carries the times; they are parsed as UTC from the payload, and
    ``after_estimate`` tells whether the customer got the order after the
    estimated delivery date.  Orders whose times do not parse keep nulls.
    """

    fields = ["order_id", "order_status", "order_purchase_timestamp", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date"]
    decoded = decode_orders(order_table(spark, tables_dir), fields=fields)
    delivered = decoded.where((F.col("order_status") == F.lit("delivered")) & F.col("order_id").isNotNull())
    timed = delivered.select(
        "order_id",
        parse_utc_time("order_purchase_timestamp").alias("purchased"),
        parse_utc_time("order_delivered_carrier_date").alias("to_carrier"),
        parse_utc_time("order_delivered_customer_date").alias("to_customer"),
        parse_utc_time("order_estimated_delivery_date").alias("estimated"),
        F.struct("timestamp", "partition", "offset").alias("_position"),
    )
    latest = latest_per_key(timed, ["order_id"], ["_position"]).drop("_position")
    return latest.select(
        "order_id",
        _hours("to_carrier", "purchased").alias("hours_to_carrier"),
        _hours("to_customer", "purchased").alias("hours_to_customer"),
        (F.col("to_customer") > F.col("estimated")).alias("after_estimate"),
    )


def _parsed_sql(col: str) -> str:
    return (f"(coalesce(try_strptime({col} || 'Z', '%Y-%m-%d %H:%M:%SZ'), "
            f"try_strptime({col}, '%Y-%m-%dT%H:%M:%S.%fZ'))::TIMESTAMP AT TIME ZONE 'UTC')")


ORDER_DELIVERY_DELAYS_SQL = DECODED_ORDERS_SQL + f"""
, latest AS (
  SELECT order_id,
         arg_max_null({_parsed_sql('order_purchase_timestamp')}, ("timestamp", "partition", "offset")) AS purchased,
         arg_max_null({_parsed_sql('order_delivered_carrier_date')}, ("timestamp", "partition", "offset")) AS to_carrier,
         arg_max_null({_parsed_sql('order_delivered_customer_date')}, ("timestamp", "partition", "offset")) AS to_customer,
         arg_max_null({_parsed_sql('order_estimated_delivery_date')}, ("timestamp", "partition", "offset")) AS estimated
  FROM decoded WHERE order_status = 'delivered' AND order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
       round((epoch_us(to_carrier) - epoch_us(purchased)) / 3600000000.0, 6) AS hours_to_carrier,
       round((epoch_us(to_customer) - epoch_us(purchased)) / 3600000000.0, 6) AS hours_to_customer,
       to_customer > estimated AS after_estimate
FROM latest
"""


def delivery_delay_summary(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Delivered orders per closed week of delivery, and how many arrived after their estimate.

    Event time is the customer delivery time parsed from 'delivered' messages
    (weeks start on Monday, UTC); a one-day watermark closes a week.  Copies
    and retries of an order's delivered message count once per week, and the
    order is late if any of them says so.  A week is emitted once, after it closes.
    """

    fields = ["order_id", "order_status", "order_delivered_customer_date", "order_estimated_delivery_date"]
    stream = decoded_order_stream(spark, tables_dir, fields=fields, keep=())
    delivered = stream.where((F.col("order_status") == F.lit("delivered")) & F.col("order_id").isNotNull()).select(
        "order_id",
        parse_utc_time("order_delivered_customer_date").alias("delivered_at"),
        parse_utc_time("order_estimated_delivery_date").alias("estimated"),
    )
    timed = with_watermark(delivered.where(F.col("delivered_at").isNotNull()), "delivered_at", "1 day")
    weekly = timed.groupBy("order_id", F.window("delivered_at", "7 days", "7 days", "4 days").alias("_week")).agg(
        F.max(F.col("delivered_at") > F.col("estimated")).alias("late")
    )
    counts = weekly.groupBy(F.window(F.window_time("_week"), "7 days", "7 days", "4 days").alias("_w")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("after_estimate"),
    )
    result = counts.select(
        F.col("_w.start").alias("week_start"),
        "delivered_orders",
        "after_estimate",
        F.round(F.col("after_estimate") / F.col("delivered_orders"), 6).alias("share_after_estimate"),
    )
    return drain_to_parquet(result, job_dir(spark, "delivery_delay_summary", work_dir))


DELIVERY_DELAY_SUMMARY_SQL = DECODED_ORDERS_SQL + f"""
, delivered AS (
  SELECT order_id, {_parsed_sql('order_delivered_customer_date')} AS delivered_at,
         {_parsed_sql('order_estimated_delivery_date')} AS estimated
  FROM decoded WHERE order_status = 'delivered' AND order_id IS NOT NULL
), timed AS (
  SELECT *, to_timestamp(((epoch_us(delivered_at) - 345600000000) // 604800000000) * 604800 + 345600) AS week_start
  FROM delivered WHERE delivered_at IS NOT NULL
), firsts AS (
  SELECT order_id, week_start, coalesce(bool_or(delivered_at > estimated), false) AS late
  FROM timed GROUP BY 1, 2
)
SELECT week_start, count(*) AS delivered_orders, sum(CASE WHEN late THEN 1 ELSE 0 END)::BIGINT AS after_estimate,
       round(sum(CASE WHEN late THEN 1 ELSE 0 END) / count(*), 6) AS share_after_estimate
FROM firsts
GROUP BY 1
HAVING week_start + INTERVAL 7 DAY <= (SELECT max(delivered_at) - INTERVAL 1 DAY FROM timed)
"""


# Order statuses in lifecycle order, as producers send them.
LIFECYCLE = ["created", "approved", "shipped", "delivered"]


def status_transition_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between an order's consecutive lifecycle statuses, by message time.

    Each status's time is the earliest message carrying it exactly as sent;
    a step is null when either status never arrived.  One partial aggregate
    per order, so the bulk buyer's orders spread like any others.
    """
    decoded = decode_orders(order_table(spark, tables_dir), fields=["order_id", "order_status"], keep=("timestamp",))
    firsts = decoded.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[F.min(F.when(F.col("order_status") == F.lit(s), F.col("timestamp"))).alias(s) for s in LIFECYCLE]
    )
    steps = [
        _hours(later, earlier).alias(f"hours_{earlier}_to_{later}") for earlier, later in zip(LIFECYCLE, LIFECYCLE[1:])
    ]
    return firsts.select("order_id", *steps)


STATUS_TRANSITION_TIMES_SQL = DECODED_ORDERS_SQL + """
, firsts AS (
  SELECT order_id,
         min("timestamp") FILTER (WHERE order_status = 'created') AS created,
         min("timestamp") FILTER (WHERE order_status = 'approved') AS approved,
         min("timestamp") FILTER (WHERE order_status = 'shipped') AS shipped,
         min("timestamp") FILTER (WHERE order_status = 'delivered') AS delivered
  FROM decoded WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
       round((epoch_us(approved) - epoch_us(created)) / 3600000000.0, 6) AS hours_created_to_approved,
       round((epoch_us(shipped) - epoch_us(approved)) / 3600000000.0, 6) AS hours_approved_to_shipped,
       round((epoch_us(delivered) - epoch_us(shipped)) / 3600000000.0, 6) AS hours_shipped_to_delivered
FROM firsts
"""


def channel_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained messages and distinct orders per sales channel and status as sent.

    ``channel`` comes from newer producers' payloads and is null for
    producers that do not send it; copies of one message count once.
    """
    decoded = decode_orders(
        order_table(spark, tables_dir), fields=["order_id", "order_status", "channel"], keep=tuple(MESSAGE_KEY), schema=ORDER_SCHEMA_WITH_CHANNEL
    )
    # copies go after decoding, so the shuffle carries three fields and not whole messages
    return distinct_messages(decoded).groupBy("channel", "order_status").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("order_id").alias("orders")
    )


CHANNEL_MESSAGE_COUNTS_SQL = """
WITH kept AS (
  SELECT * FROM order_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
), txt AS (
  SELECT CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS _t FROM kept
), obj AS (
  SELECT CASE WHEN _t IS NOT NULL AND try(json_valid(_t)) AND json_type(_t) = 'OBJECT' THEN _t::JSON END AS _j
  FROM txt
)
SELECT _j->>'$.channel' AS channel, _j->>'$.order_status' AS order_status, count(*) AS messages,
       count(DISTINCT _j->>'$.order_id') AS orders
FROM obj GROUP BY 1, 2
"""
