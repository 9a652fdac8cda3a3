"""Order-topic jobs: decoding, joins, re-publishing, in-stream SQL, routing and previews."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.functions.orders import ORDER_FIELDS, decode_orders, encode_json, encode_row_text
from streamforge.functions.stamps import random_score
from streamforge.operators.joins import frequent_keys, window_join
from streamforge.operators.joins import join_static as stream_static_join
from streamforge.operators.keyed import KeyedTable
from streamforge.operators.routing import delivery_route
from streamforge.plans.common import decoded_order_stream, drain_to_parquet, job_dir, order_table
from streamforge.plans.keyed import customers
from streamforge.plans.order_windows import DECODED_ORDERS_SQL
from streamforge.session import table_path
from streamforge.streaming.sinks import (
    Trigger,
    answers_while_fed,
    drain,
    foreach_batch_sink,
    read_parquet_folder,
    refresh_table_view,
    stream_write_id,
    table_view_sink,
    topic_sink,
    write_batch_partition,
)

SNAPSHOT = "order_snapshot"

#: Bytes of messages that a micro-batch holds at most where it is kept for several outputs.
CACHED_BATCH_BYTES = 4 << 30


def _frequent(spark: SparkSession, tables_dir: str, field: str):
    """The most frequent values of an order field, found when a join asks for them."""
    return lambda: frequent_keys(decode_orders(order_table(spark, tables_dir), fields=[field], keep=()), field)


def orders_decode(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The order topic streamed from its earliest message, decoded by the declared schema."""
    stream = decoded_order_stream(spark, tables_dir)
    return drain_to_parquet(stream, job_dir(spark, "orders_decode", work_dir))


ORDERS_DECODE_SQL = DECODED_ORDERS_SQL + f"""
SELECT {', '.join(ORDER_FIELDS)}, "partition", "offset", "timestamp" FROM decoded
"""


def orders_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` decoded orders by topic position (partition, offset).

    A top-n: each split keeps its own first ``n`` and only those are merged.
    """
    decoded = decode_orders(order_table(spark, tables_dir), fields=["order_id", "order_status"], keep=("partition", "offset"))
    return decoded.orderBy("partition", "offset").limit(n).select("partition", "offset", "order_id", "order_status")


ORDERS_PREVIEW_SQL = DECODED_ORDERS_SQL + """
SELECT "partition", "offset", order_id, order_status FROM decoded ORDER BY "partition", "offset" LIMIT 20
"""


def orders_stamp_random(spark: SparkSession, tables_dir: str, seed: int | None = 12345, work_dir: str | None = None) -> DataFrame:
    """Each decoded order with its micro-batch's arrival time and a random score 0..100.

    With a seed the score is a hash of the seed and the message position, so
    a re-run or a retried batch gives every message the same score.
    """
    stream = decoded_order_stream(spark, tables_dir, fields=["order_id"], keep=("partition", "offset"))
    stamped = stream.select(
        "partition", "offset", "order_id", random_score(seed, ["partition", "offset"]).alias("score"), F.current_timestamp().alias("arrival")
    )
    return drain_to_parquet(stamped, job_dir(spark, "orders_stamp_random", work_dir))


def join_static(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Order stream joined to the order snapshot by id; the snapshot's status and the receive time."""
    stream = decoded_order_stream(spark, tables_dir, fields=["order_id"], keep=("offset",))
    stream = stream.withColumn("receive_time", F.current_timestamp())
    snapshot = spark.read.parquet(table_path(tables_dir, SNAPSHOT)).select("order_id", "order_status")
    joined = stream_static_join(stream, snapshot, "order_id", hot_keys=_frequent(spark, tables_dir, "order_id"))
    return drain_to_parquet(joined.select("order_id", "offset", "order_status", "receive_time"), job_dir(spark, "join_static", work_dir))


JOIN_STATIC_SQL = DECODED_ORDERS_SQL + """
SELECT d.order_id, d."offset", s.order_status FROM decoded d JOIN order_snapshot s ON d.order_id = s.order_id
"""


def enriched_orders(spark: SparkSession, tables_dir: str, **source_options) -> DataFrame:
    """Order stream enriched with customer names; orders of unknown customers drop out."""
    stream = decoded_order_stream(spark, tables_dir, fields=["order_id", "customer_id"], keep=(), **source_options)
    names = customers(spark, tables_dir).select("cid", "full_name")
    joined = stream_static_join(stream, names, "customer_id", "cid", hot_keys=_frequent(spark, tables_dir, "customer_id"))
    return joined.select(F.col("order_id").alias("oid"), "cid", "full_name")


def join_keyed(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Order stream enriched from the keyed customer table (inner join on the exact id)."""
    return drain_to_parquet(enriched_orders(spark, tables_dir), job_dir(spark, "join_keyed", work_dir))


JOIN_KEYED_SQL = DECODED_ORDERS_SQL + """
SELECT d.order_id AS oid, c.cid, c.full_name FROM decoded d JOIN customer_names c ON d.customer_id = c.cid
"""

ENRICHED_TABLE = "customer_by_order_id"


def upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: Trigger = None,
    output_mode: str = "append",
):
    """Upsert every micro-batch into a keyed table; a replayed batch id rewrites its own write.

    Write ids carry the stream's identity, so several streams can feed one table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, write_id=stream_write_id(checkpoint, batch_id))

    return foreach_batch_sink(stream, write, checkpoint, trigger=trigger, output_mode=output_mode)


def order_customer_enrichment(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Enriched orders upserted one micro-batch at a time into ``customer_by_order_id``."""
    work = job_dir(spark, "order_customer_enrichment", work_dir)
    stream = enriched_orders(spark, tables_dir)
    table = KeyedTable(spark, f"{work}/{ENRICHED_TABLE}", ["oid"], stream.schema)
    drain(upsert_stream(stream, table, f"{work}/checkpoint"))
    return table.read()


ORDER_CUSTOMER_ENRICHMENT_SQL = DECODED_ORDERS_SQL + """
SELECT DISTINCT d.order_id AS oid, c.cid, c.full_name FROM decoded d JOIN customer_names c ON d.customer_id = c.cid
"""


def keyed_stream_upsert_direct(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The enriched order stream written into ``customer_by_order_id`` in update mode.

    With a keyed-store connector the stream's ``writeStream`` targets the store
    directly; on Parquet each update-mode micro-batch is upserted by key.
    """
    work = job_dir(spark, "keyed_stream_upsert_direct", work_dir)
    stream = enriched_orders(spark, tables_dir)
    table = KeyedTable(spark, f"{work}/{ENRICHED_TABLE}", ["oid"], stream.schema)
    drain(upsert_stream(stream, table, f"{work}/checkpoint", output_mode="update"))
    return table.read()


KEYED_STREAM_UPSERT_DIRECT_SQL = ORDER_CUSTOMER_ENRICHMENT_SQL


def _status_side(spark: SparkSession, tables_dir: str, status: str) -> DataFrame:
    stream = decoded_order_stream(spark, tables_dir, fields=["order_id", "order_status"], keep=("offset", "timestamp"))
    return stream.where(F.col("order_status") == F.lit(status))


def _created_approved_join(
    spark: SparkSession, tables_dir: str, how: str, work: str, state_partitions: int | None = None
) -> DataFrame:
    joined = window_join(
        _status_side(spark, tables_dir, "created"),
        _status_side(spark, tables_dir, "approved"),
        key="order_id",
        time_col="timestamp",
        width="10 minutes",
        delay="10 minutes",
        how=how,
        left_cols={"offset": "left_offset"},
        right_cols={"offset": "right_offset"},
    )
    return drain_to_parquet(joined, work, state_partitions=state_partitions)


def join_streams_inner(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Created and approved messages of one order in the same ten-minute window."""
    work = job_dir(spark, "join_streams_inner", work_dir)
    return _created_approved_join(spark, tables_dir, "inner", work, state_partitions)


_SIDES_SQL = DECODED_ORDERS_SQL + """
, l AS (SELECT order_id, "offset", "timestamp", to_timestamp((epoch_us("timestamp") // 600000000) * 600) AS w
        FROM decoded WHERE order_status = 'created'),
  r AS (SELECT order_id, "offset", "timestamp", to_timestamp((epoch_us("timestamp") // 600000000) * 600) AS w
        FROM decoded WHERE order_status = 'approved')
"""

JOIN_STREAMS_INNER_SQL = _SIDES_SQL + """
SELECT l.order_id, l.w AS window_start, l."offset" AS left_offset, r."offset" AS right_offset
FROM l JOIN r ON l.order_id = r.order_id AND l.w = r.w
"""


def join_streams_left(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """As the inner join, plus created messages left unmatched once their window closed."""
    work = job_dir(spark, "join_streams_left", work_dir)
    return _created_approved_join(spark, tables_dir, "left", work, state_partitions)


JOIN_STREAMS_LEFT_SQL = _SIDES_SQL + """
, wm AS (SELECT least((SELECT max("timestamp") FROM l), (SELECT max("timestamp") FROM r)) - INTERVAL 10 MINUTE AS wm)
SELECT l.order_id, l.w AS window_start, l."offset" AS left_offset, r."offset" AS right_offset
FROM l JOIN r ON l.order_id = r.order_id AND l.w = r.w
UNION ALL
SELECT l.order_id, l.w, l."offset", NULL
FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE l.order_id = r.order_id AND l.w = r.w)
  AND l.w + INTERVAL 10 MINUTE <= (SELECT wm FROM wm)
"""


def _published(spark: SparkSession, tables_dir: str, value, work: str) -> DataFrame:
    stream = decoded_order_stream(spark, tables_dir, keep=("partition", "offset"))
    messages = stream.select(
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )
    topic_path = f"{work}/topic"
    drain(topic_sink(messages, "orders_out", f"{work}/checkpoint", path=topic_path))
    written = read_parquet_folder(spark, topic_path, messages.schema)
    return written.select(F.col("src_partition").alias("partition"), "src_offset", "key", F.col("value").cast("string").alias("value"))


def orders_encode_json(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decoded orders, offset included, re-published as JSON messages with a null key."""
    value = encode_json(ORDER_FIELDS + ["offset"])
    return _published(spark, tables_dir, value, job_dir(spark, "orders_encode_json", work_dir))


def orders_encode_row(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decoded orders re-published as positional row text (write-only legacy form)."""
    value = encode_row_text(ORDER_FIELDS + ["offset"])
    return _published(spark, tables_dir, value, job_dir(spark, "orders_encode_row", work_dir))


ORDERS_ENCODE_ROW_SQL = DECODED_ORDERS_SQL + f"""
SELECT "partition", "offset" AS src_offset, NULL::BLOB AS key,
       '{{' || concat_ws(', ', {', '.join(f"coalesce({c}, 'null')" for c in ORDER_FIELDS)}, "offset"::VARCHAR) || '}}' AS value
FROM decoded
"""


def orders_memory_sql(
    spark: SparkSession,
    tables_dir: str,
    view: str = "orders_stream",
    work_dir: str | None = None,
    on_answer: Callable[[DataFrame], None] | None = None,
    trigger: Trigger = None,
    **source_options,
) -> DataFrame:
    """Decoded orders fed to a named table; SQL selects the delivered ones, stamped with the query time.

    The table is queried while it is fed: after each micro-batch ``on_answer`` gets
    the orders committed so far.  The result holds all of them.
    """
    work = job_dir(spark, "orders_memory_sql", work_dir)
    stream = decoded_order_stream(
        spark, tables_dir, fields=["order_id", "customer_id", "order_status"], keep=("offset",), **source_options
    )

    def delivered() -> DataFrame:
        refresh_table_view(spark, view, f"{work}/table", stream.schema)
        return spark.sql(
            f"SELECT order_id, customer_id, order_status, `offset`, current_timestamp() AS query_time "
            f"FROM {view} WHERE order_status = 'delivered'"
        )

    query = table_view_sink(stream, view, f"{work}/table", f"{work}/checkpoint", trigger=trigger)
    for answer in answers_while_fed(query, delivered, every=0.2):
        if on_answer:
            on_answer(answer)
    return answer


ORDERS_MEMORY_SQL_SQL = DECODED_ORDERS_SQL + """
SELECT order_id, customer_id, order_status, "offset" FROM decoded WHERE order_status = 'delivered'
"""


def _routed_stream(spark: SparkSession, tables_dir: str, **source_options) -> DataFrame:
    options = source_options or {"max_bytes_per_trigger": CACHED_BATCH_BYTES}
    stream = decoded_order_stream(spark, tables_dir, fields=["order_id", "order_status"], keep=("partition", "offset"), **options)
    return stream.withColumn("route", delivery_route("order_status"))


def orders_route_preview(
    spark: SparkSession, tables_dir: str, show_rows: int = 20, work_dir: str | None = None, **source_options
) -> DataFrame:
    """Per micro-batch, show undelivered then delivered orders from one cached reading.

    The routed rows of every batch are also kept (idempotently per batch id)
    and returned.
    """
    work = job_dir(spark, "orders_route_preview", work_dir)
    out = f"{work}/routed"

    def preview(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("route") != "delivered").select("order_id", "order_status").show(show_rows, truncate=False)
            batch.where(F.col("route") == "delivered").select("order_id", "order_status").show(show_rows, truncate=False)
            write_batch_partition(batch.select("order_id", "order_status", "route"), out, batch_id)
        finally:
            batch.unpersist()

    drain(foreach_batch_sink(_routed_stream(spark, tables_dir, **source_options), preview, f"{work}/checkpoint"))
    schema = "order_id string, order_status string, route string, batch_id long"
    return read_parquet_folder(spark, out, schema).select("order_id", "order_status", "route")


_ROUTE_SQL = "CASE WHEN order_status = 'delivered' THEN 'delivered' WHEN order_status IS NOT NULL THEN 'not_delivered' ELSE 'unmatched' END"

ORDERS_ROUTE_PREVIEW_SQL = DECODED_ORDERS_SQL + f"""
SELECT order_id, order_status, {_ROUTE_SQL} AS route FROM decoded
"""


def write_routes(batch: DataFrame, batch_id: int, work: str) -> None:
    """Write one routed micro-batch by route, and its rows per route; a repeated batch id replaces both."""
    batch.persist()
    try:
        tagged = batch.select("order_id", "order_status", "partition", "offset", "route").withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("route", "batch_id")
            .parquet(f"{work}/routes")
        )
        write_batch_partition(batch.groupBy("route").agg(F.count(F.lit(1)).alias("n")), f"{work}/route_counts", batch_id)
    finally:
        batch.unpersist()


def orders_route_write(spark: SparkSession, tables_dir: str, work_dir: str | None = None, **source_options) -> DataFrame:
    """Route each micro-batch into delivered / not_delivered / unmatched folders and count each.

    One partitioned write per batch lands every route in its own folder
    (``route=<name>/batch_id=<id>``); dynamic partition overwrite makes a
    retried batch replace its rows.  Counts per route and batch are logged the
    same way and summed at the end.
    """
    work = job_dir(spark, "orders_route_write", work_dir)
    write = functools.partial(write_routes, work=work)
    drain(foreach_batch_sink(_routed_stream(spark, tables_dir, **source_options), write, f"{work}/checkpoint"))
    logged = read_parquet_folder(spark, f"{work}/route_counts", "route string, n long, batch_id long")
    return logged.groupBy("route").agg(F.sum("n").alias("n"))


ORDERS_ROUTE_WRITE_SQL = DECODED_ORDERS_SQL + f"""
SELECT {_ROUTE_SQL} AS route, count(*) AS n FROM decoded GROUP BY 1
"""
