"""Topic jobs: replay, partition offsets, topic size and publishing a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamforge.functions.orders import ORDER_FIELDS, ORDER_SCHEMA, decode_orders, encode_json, parse_order, value_text
from streamforge.operators.topic import distinct_messages, partition_offsets, topic_sizes
from streamforge.plans.common import decoded_order_stream, job_dir, order_table
from streamforge.plans.order_windows import DECODED_ORDERS_SQL
from streamforge.session import table_path
from streamforge.sources.messages import message_table
from streamforge.streaming.sinks import drain, publish_table, topic_sink


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retained message once, with its position, decoded id and status, and value text."""
    messages = distinct_messages(order_table(spark, tables_dir))
    with_text = messages.withColumn("value_text", value_text("value"))
    decoded = decode_orders(
        with_text, fields=["order_id", "order_status"], keep=("partition", "offset", "timestamp", "value_text")
    )
    return decoded.select("partition", "offset", "timestamp", "order_id", "order_status", "value_text")


def topic_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest offset, end offset and retained messages of every partition."""
    return partition_offsets(order_table(spark, tables_dir)).select(
        "topic", "partition", "earliest_offset", "end_offset", "retained"
    )


TOPIC_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS retained
FROM order_messages GROUP BY 1, 2
"""


def topic_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of partition end offsets next to the retained and landed message counts."""
    return topic_sizes(order_table(spark, tables_dir)).select("topic", "sum_end_offsets", "retained", "landed_rows")


TOPIC_SIZE_SQL = """
SELECT topic, sum(end_offset)::BIGINT AS sum_end_offsets, sum(retained)::BIGINT AS retained,
       sum(landed)::BIGINT AS landed_rows
FROM (SELECT topic, "partition", max("offset") + 1 AS end_offset, count(DISTINCT "offset") AS retained,
             count(*) AS landed
      FROM order_messages GROUP BY 1, 2)
GROUP BY 1
"""

CATEGORY_FIELDS = ["product_category_name", "product_category_name_english"]


def topic_publish(
    spark: SparkSession, tables_dir: str, topic: str = "categories_json", work_dir: str | None = None
) -> DataFrame:
    """Publish the category list as JSON messages on its own topic and read the topic back."""
    work = job_dir(spark, "topic_publish", work_dir)
    categories = spark.read.parquet(table_path(tables_dir, "categories"))
    messages = categories.select(
        F.lit(None).cast("binary").alias("key"), encode_json(CATEGORY_FIELDS).cast("binary").alias("value")
    )
    topic_path = f"{work}/topics/{topic}"
    publish_table(messages, topic, path=topic_path)
    replayed = message_table(spark, topic_path)
    return replayed.select("topic", "key", F.col("value").cast("string").alias("value"))


OUTPUT_TOPIC = "orders_json_modified"


def republish_orders(spark: SparkSession, tables_dir: str, topic_path: str, checkpoint: str, **source_options) -> StreamingQuery:
    """Publish every decoded order, with its offset, as a JSON message with a null key."""
    orders = decoded_order_stream(spark, tables_dir, keep=("offset",), **source_options)
    value = encode_json([*ORDER_FIELDS, "offset"]).cast("binary")
    messages = orders.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))
    return topic_sink(messages, OUTPUT_TOPIC, checkpoint, path=topic_path)


def republished_orders(spark: SparkSession, topic_path: str) -> DataFrame:
    """The orders of an output topic from its start, with their positions there and their source offsets."""
    schema = T.StructType([*ORDER_SCHEMA.fields, T.StructField("offset", T.LongType())])
    parsed = message_table(spark, topic_path).select("partition", "offset", parse_order("value", schema).alias("_order"))
    fields = [F.col(f"_order.{name}").alias(name) for name in ORDER_FIELDS]
    return parsed.select("partition", "offset", F.col("_order.offset").alias("source_offset"), *fields)


def orders_republish_replay(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The decoded orders published on an output topic of their own and read back from its start."""
    work = job_dir(spark, "orders_republish_replay", work_dir)
    topic_path = f"{work}/topics/{OUTPUT_TOPIC}"
    drain(republish_orders(spark, tables_dir, topic_path, f"{work}/checkpoint"))
    return republished_orders(spark, topic_path)


ORDERS_REPUBLISH_REPLAY_ROWS_SQL = DECODED_ORDERS_SQL + f"""
SELECT "offset" AS source_offset, {', '.join(ORDER_FIELDS)} FROM decoded
"""

TOPIC_REPLAY_KEYS_SQL = DECODED_ORDERS_SQL + """
SELECT DISTINCT "partition", "offset", "timestamp", order_id, order_status FROM decoded
"""
