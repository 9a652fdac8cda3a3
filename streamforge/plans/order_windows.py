"""Windowed counts, window tags and de-duplication over the order topic.

Event time is the envelope timestamp (the producer's create time) unless a
job says otherwise; every stateful job declares its watermark on that
timestamp and windows it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.functions.orders import parse_utc_time
from streamforge.operators.dedup import dedup_by_time, dedup_by_window, first_per_key
from streamforge.operators.windows import tag_windows, windowed_count, with_watermark, window_of
from streamforge.plans.common import decoded_order_stream, drain_to_parquet, job_dir, order_stream, order_table
from streamforge.session import shuffle_partitions
from streamforge.streaming.sinks import batch_log_sink, drain, read_batch_log

# DuckDB text of the order decoding: value as UTF-8 text when valid, fields
# only from a JSON object, by exact name; shared by the DuckDB queries below.
DECODED_ORDERS_SQL = """
WITH txt AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS _t
  FROM order_messages
), obj AS (
  SELECT *, CASE WHEN _t IS NOT NULL AND try(json_valid(_t)) AND json_type(_t) = 'OBJECT' THEN _t::JSON END AS _j
  FROM txt
), decoded AS (
  SELECT "partition", "offset", "timestamp",
         _j->>'$.order_id' AS order_id,
         _j->>'$.customer_id' AS customer_id,
         _j->>'$.order_status' AS order_status,
         _j->>'$.order_purchase_timestamp' AS order_purchase_timestamp,
         _j->>'$.order_approved_at' AS order_approved_at,
         _j->>'$.order_delivered_carrier_date' AS order_delivered_carrier_date,
         _j->>'$.order_delivered_customer_date' AS order_delivered_customer_date,
         _j->>'$.order_estimated_delivery_date' AS order_estimated_delivery_date
  FROM obj
)
"""


def _bucket_sql(col: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({col}) // {seconds * 1_000_000}) * {seconds})"


def tumbling_assign(spark: SparkSession, tables_dir: str, width: str = "2 minutes") -> DataFrame:
    """Tag every order message with the tumbling window of its message time."""
    tagged = tag_windows(order_table(spark, tables_dir), "timestamp", width)
    return tagged.select("partition", "offset", "timestamp", "window_start", "window_end")


TUMBLING_ASSIGN_SQL = f"""
SELECT "partition", "offset", "timestamp",
       {_bucket_sql('"timestamp"', 120)} AS window_start,
       {_bucket_sql('"timestamp"', 120)} + INTERVAL 2 MINUTE AS window_end
FROM order_messages
"""


def sliding_assign(
    spark: SparkSession, tables_dir: str, width: str = "1 minute", slide: str = "30 seconds"
) -> DataFrame:
    """Tag every order message with each sliding window that covers its message time."""
    tagged = tag_windows(order_table(spark, tables_dir), "timestamp", width, slide)
    return tagged.select("partition", "offset", "timestamp", "window_start", "window_end")


SLIDING_ASSIGN_SQL = f"""
SELECT "partition", "offset", "timestamp",
       {_bucket_sql('"timestamp"', 30)} - INTERVAL (k * 30) SECOND AS window_start,
       {_bucket_sql('"timestamp"', 30)} - INTERVAL (k * 30) SECOND + INTERVAL 1 MINUTE AS window_end
FROM order_messages, (SELECT unnest([0, 1]) AS k)
"""


def watermark_only(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """A one-hour lateness bound with no stateful step: every row passes."""
    stream = decoded_order_stream(spark, tables_dir, fields=["order_id"])
    bounded = with_watermark(stream, "timestamp", "1 hour").select("partition", "offset", "timestamp", "order_id")
    return drain_to_parquet(bounded, job_dir(spark, "watermark_only", work_dir))


def tumbling_count_append(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Messages per closed one-minute window, one-minute watermark, each window emitted once."""
    counts = windowed_count(order_stream(spark, tables_dir), "timestamp", "1 minute", delay="1 minute")
    return drain_to_parquet(counts, job_dir(spark, "tumbling_count_append", work_dir), state_partitions=state_partitions)


TUMBLING_COUNT_APPEND_SQL = f"""
SELECT {_bucket_sql('"timestamp"', 60)} AS window_start,
       {_bucket_sql('"timestamp"', 60)} + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n
FROM order_messages
GROUP BY 1, 2
HAVING window_end <= (SELECT max("timestamp") - INTERVAL 1 MINUTE FROM order_messages)
"""


def _last_emission(log: DataFrame, key: str | list[str]) -> DataFrame:
    """Each key's row from its latest micro-batch."""
    keys = [key] if isinstance(key, str) else list(key)
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def _drain_log(result: DataFrame, work: str, output_mode: str, state_partitions: int | None = None) -> DataFrame:
    log_path = f"{work}/emissions"
    with shuffle_partitions(result.sparkSession, state_partitions):
        query = batch_log_sink(result, log_path, f"{work}/checkpoint", output_mode=output_mode)
    drain(query)
    return read_batch_log(result.sparkSession, log_path, result.schema)


def tumbling_count_update(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Messages per one-minute window in update mode; each window's last emission."""
    counts = windowed_count(order_stream(spark, tables_dir), "timestamp", "1 minute", delay="1 minute")
    log = _drain_log(counts, job_dir(spark, "tumbling_count_update", work_dir), "update", state_partitions)
    return _last_emission(log, "window_start").select("window_start", "window_end", "n")


TUMBLING_COUNT_ALL_SQL = f"""
SELECT {_bucket_sql('"timestamp"', 60)} AS window_start,
       {_bucket_sql('"timestamp"', 60)} + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n
FROM order_messages
GROUP BY 1, 2
"""


def tumbling_count_complete(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Messages per one-minute window in complete mode; the last full emission."""
    counts = windowed_count(order_stream(spark, tables_dir), "timestamp", "1 minute", delay="1 minute")
    log = _drain_log(counts, job_dir(spark, "tumbling_count_complete", work_dir), "complete", state_partitions)
    # a literal batch id lets the scan read that batch's folder alone
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == F.lit(last)).select("window_start", "window_end", "n")


def sliding_count(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Messages per one-minute window sliding every 30 s, two-minute watermark."""
    counts = windowed_count(
        order_stream(spark, tables_dir), "timestamp", "1 minute", slide="30 seconds", delay="2 minutes"
    )
    log = _drain_log(counts, job_dir(spark, "sliding_count", work_dir), "update", state_partitions)
    return _last_emission(log, "window_start").select("window_start", "window_end", "n")


SLIDING_COUNT_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS n
FROM (SELECT {_bucket_sql('"timestamp"', 30)} - INTERVAL (k * 30) SECOND AS window_start
      FROM order_messages, (SELECT unnest([0, 1]) AS k))
GROUP BY 1, 2
"""


def hourly_status_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Messages of each order status in each closed hour of message time.

    The topic is decoded in the stream; status is taken exactly as sent (a
    null status is its own group).  One-hour watermark, append output, so an
    hour is emitted once, after the watermark passes its end.
    """
    stream = decoded_order_stream(spark, tables_dir, fields=["order_status"], keep=("timestamp",))
    counts = windowed_count(stream, "timestamp", "1 hour", delay="1 hour", by=["order_status"])
    result = counts.select("window_start", "order_status", "n")
    return drain_to_parquet(result, job_dir(spark, "hourly_status_counts", work_dir), state_partitions=state_partitions)


HOURLY_STATUS_COUNTS_SQL = DECODED_ORDERS_SQL + f"""
SELECT {_bucket_sql('"timestamp"', 3600)} AS window_start, order_status, count(*) AS n
FROM decoded
GROUP BY 1, 2
HAVING window_start + INTERVAL 1 HOUR <= (SELECT max("timestamp") - INTERVAL 1 HOUR FROM order_messages)
"""


def purchase_hour_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Distinct orders and messages per closed hour of the payload's purchase time.

    Event time is the purchase time parsed from the message (UTC); rows whose
    time does not parse are left out.  The distinct count is two chained
    stateful aggregations: per (hour, order) first, then per hour, both under
    the same one-hour watermark.
    """
    stream = decoded_order_stream(spark, tables_dir, fields=["order_id", "order_purchase_timestamp"], keep=())
    timed = stream.select("order_id", parse_utc_time("order_purchase_timestamp").alias("purchase_time"))
    timed = with_watermark(timed.where(F.col("purchase_time").isNotNull()), "purchase_time", "1 hour")
    per_order = timed.groupBy(window_of("purchase_time", "1 hour").alias("_w"), "order_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_hour = per_order.groupBy(F.window(F.window_time("_w"), "1 hour").alias("_h")).agg(
        F.count("order_id").alias("orders"), F.sum("_rows").alias("messages")
    )
    result = per_hour.select(F.col("_h.start").alias("window_start"), "orders", "messages")
    return drain_to_parquet(result, job_dir(spark, "purchase_hour_counts", work_dir), state_partitions=state_partitions)


PURCHASE_HOUR_COUNTS_SQL = DECODED_ORDERS_SQL + f"""
, timed AS (
  SELECT order_id,
         coalesce(try_strptime(order_purchase_timestamp || 'Z', '%Y-%m-%d %H:%M:%SZ'),
                  try_strptime(order_purchase_timestamp, '%Y-%m-%dT%H:%M:%S.%fZ')) AS p
  FROM decoded
), parsed AS (SELECT order_id, (p::TIMESTAMP AT TIME ZONE 'UTC') AS p FROM timed WHERE p IS NOT NULL)
SELECT {_bucket_sql('p', 3600)} AS window_start, count(DISTINCT order_id) AS orders, count(*) AS messages
FROM parsed
GROUP BY 1
HAVING window_start + INTERVAL 1 HOUR <= (SELECT max(p) - INTERVAL 1 HOUR FROM parsed)
"""


def dedup_instant(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
    combine: bool = True,
) -> DataFrame:
    """One message per (status as sent, message time), one-hour watermark.

    By default rows are combined per key before the shuffle (for hot groups of
    copies) which keeps each key's last update-mode emission;
    ``combine=False`` emits a key once, at its first row.
    """
    stream = decoded_order_stream(spark, tables_dir, fields=["order_status", "order_id"], keep=("timestamp",))
    work = job_dir(spark, "dedup_instant", work_dir)
    if combine:
        picked = first_per_key(stream, ["order_status"], "timestamp", delay="1 hour", carry=["order_id"])
        log = _drain_log(picked, work, "update", state_partitions)
        return _last_emission(log, ["order_status", "timestamp"]).select("order_status", "timestamp", "order_id")
    deduped = dedup_by_time(stream, ["order_status"], "timestamp", "1 hour")
    return drain_to_parquet(deduped.select("order_status", "timestamp", "order_id"), work, state_partitions=state_partitions)


DEDUP_INSTANT_SQL = DECODED_ORDERS_SQL + """
SELECT order_status, "timestamp", any_value(order_id) AS order_id FROM decoded GROUP BY 1, 2
"""


def dedup_tumbling(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
    combine: bool = True,
) -> DataFrame:
    """One message per status per two-minute window, one-minute watermark.

    By default rows are combined per key before the shuffle (for a hot status
    window) which keeps each key's last update-mode emission;
    ``combine=False`` emits a key once, at its first row.
    """
    stream = decoded_order_stream(spark, tables_dir, fields=["order_status", "order_id"], keep=("timestamp",))
    work = job_dir(spark, "dedup_tumbling", work_dir)
    if combine:
        picked = first_per_key(stream, ["order_status"], "timestamp", "2 minutes", delay="1 minute", carry=["order_id"])
        log = _drain_log(picked, work, "update", state_partitions)
        return _last_emission(log, ["order_status", "window_start"]).select(
            "order_status", "window_start", "window_end", "order_id"
        )
    deduped = dedup_by_window(stream, ["order_status"], "timestamp", "2 minutes", delay="1 minute", carry=["order_id"])
    return drain_to_parquet(deduped, work, state_partitions=state_partitions)


DEDUP_TUMBLING_SQL = DECODED_ORDERS_SQL + f"""
SELECT order_status, {_bucket_sql('"timestamp"', 120)} AS window_start,
       {_bucket_sql('"timestamp"', 120)} + INTERVAL 2 MINUTE AS window_end, any_value(order_id) AS order_id
FROM decoded GROUP BY 1, 2, 3
"""


def dedup_sliding(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
    combine: bool = True,
) -> DataFrame:
    """One message per status per sliding one-minute window (30 s slide), two-minute watermark.

    By default rows are combined per key before the shuffle which keeps each
    key's last update-mode emission; ``combine=False`` emits a key once, at its first row.
    """
    stream = decoded_order_stream(spark, tables_dir, fields=["order_status"], keep=("timestamp",))
    work = job_dir(spark, "dedup_sliding", work_dir)
    if combine:
        picked = first_per_key(stream, ["order_status"], "timestamp", "1 minute", "30 seconds", delay="2 minutes")
        log = _drain_log(picked.drop("_rows"), work, "update", state_partitions)
        return _last_emission(log, ["order_status", "window_start"]).select("order_status", "window_start", "window_end")
    deduped = dedup_by_window(stream, ["order_status"], "timestamp", "1 minute", slide="30 seconds", delay="2 minutes")
    return drain_to_parquet(deduped, work, state_partitions=state_partitions)


DEDUP_SLIDING_SQL = DECODED_ORDERS_SQL + f"""
SELECT DISTINCT order_status, {_bucket_sql('"timestamp"', 30)} - INTERVAL (k * 30) SECOND AS window_start,
       {_bucket_sql('"timestamp"', 30)} - INTERVAL (k * 30) SECOND + INTERVAL 1 MINUTE AS window_end
FROM decoded, (SELECT unnest([0, 1]) AS k)
"""


def dedup_sliding_copies(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Collapse the sliding-window copies of each message to one per (status, time).

    There is no watermark, so the de-duplication state keeps every key ever
    seen; it suits bounded inputs or short-lived streams.
    """
    stream = decoded_order_stream(spark, tables_dir, fields=["order_status"], keep=("timestamp",))
    tagged = tag_windows(stream, "timestamp", "1 minute", "30 seconds")
    deduped = dedup_by_time(tagged.select("order_status", "timestamp", "window_start"), ["order_status"], "timestamp", None)
    return drain_to_parquet(deduped, job_dir(spark, "dedup_sliding_copies", work_dir), state_partitions=state_partitions)


DEDUP_SLIDING_COPIES_SQL = DECODED_ORDERS_SQL + f"""
SELECT order_status, "timestamp", min({_bucket_sql('"timestamp"', 30)}) - INTERVAL 30 SECOND AS window_start
FROM decoded GROUP BY 1, 2
"""
