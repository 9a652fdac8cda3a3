"""Order messages with the customer name that was in force when they were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.functions.orders import decode_orders
from streamforge.operators.asof import as_of_join
from streamforge.operators.topic import MESSAGE_KEY
from streamforge.plans.common import order_table
from streamforge.plans.order_windows import DECODED_ORDERS_SQL
from streamforge.session import table_path


def name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name a customer ever had: ``cid``, ``updated_at`` (null for the first record) and ``full_name``.

    Of several updates at one instant a cleared name wins, then the greatest name.
    """
    updates = spark.read.parquet(table_path(tables_dir, "name_updates"))
    winner = F.max(F.struct(F.col("full_name").isNull().alias("cleared"), "full_name")).alias("winner")
    settled = updates.groupBy("cid", "updated_at").agg(winner).select("cid", "updated_at", "winner.full_name")
    first = spark.read.parquet(table_path(tables_dir, "customer_names"))
    return settled.unionByName(first.select("cid", F.lit(None).cast("timestamp").alias("updated_at"), "full_name"))


def order_names_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order message once, with the name its customer had at message time and since when.

    Names come from the customer table and its change feed, so a report over old
    orders shows the names of the time.  Messages of customers without any record
    by then are left out.
    """
    messages = decode_orders(order_table(spark, tables_dir), fields=["order_id", "customer_id"], keep=(*MESSAGE_KEY, "timestamp"))
    messages = messages.where(F.col("customer_id").isNotNull()).dropDuplicates(MESSAGE_KEY)
    history = name_history(spark, tables_dir).withColumnRenamed("cid", "customer_id")
    named = as_of_join(messages, history, "customer_id", "timestamp", "updated_at", found="record")
    return named.where(F.col("record").isNotNull()).select(
        "partition", "offset", "order_id", "customer_id", "record.full_name", F.col("record.updated_at").alias("name_since")
    )


ORDER_NAMES_AS_OF_SQL = DECODED_ORDERS_SQL + """
, messages AS (SELECT DISTINCT "partition", "offset", order_id, customer_id, "timestamp" AS t FROM decoded),
history AS (
  SELECT cid, updated_at, CASE WHEN bool_or(full_name IS NULL) THEN NULL ELSE max(full_name) END AS full_name
  FROM name_updates GROUP BY 1, 2
), found AS (SELECT m.*, h.cid, h.full_name, h.updated_at FROM messages m ASOF LEFT JOIN history h ON m.customer_id = h.cid AND m.t >= h.updated_at)
SELECT "partition", "offset", order_id, customer_id, coalesce(f.full_name, CASE WHEN f.cid IS NULL THEN c.full_name END) AS full_name,
       updated_at AS name_since
FROM found f LEFT JOIN customer_names c ON f.customer_id = c.cid
WHERE f.cid IS NOT NULL OR c.cid IS NOT NULL
"""
