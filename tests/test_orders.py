"""Order decoding, joins, re-publishing, routing and in-stream SQL."""

import json

import pytest
from pyspark.sql import functions as F

from streamforge.operators.joins import join_static
from streamforge.plans import orders
from streamforge.plans.order_windows import DECODED_ORDERS_SQL
from tests.conftest import assert_same_rows

EXACT = [
    (orders.orders_decode, orders.ORDERS_DECODE_SQL, None),
    (orders.orders_preview, orders.ORDERS_PREVIEW_SQL, None),
    (orders.orders_encode_row, orders.ORDERS_ENCODE_ROW_SQL, None),
    (orders.orders_route_preview, orders.ORDERS_ROUTE_PREVIEW_SQL, None),
    (orders.orders_route_write, orders.ORDERS_ROUTE_WRITE_SQL, None),
    (orders.join_keyed, orders.JOIN_KEYED_SQL, None),
    (orders.join_streams_inner, orders.JOIN_STREAMS_INNER_SQL, None),
    (orders.join_streams_left, orders.JOIN_STREAMS_LEFT_SQL, None),
    (orders.order_customer_enrichment, orders.ORDER_CUSTOMER_ENRICHMENT_SQL, None),
    (orders.keyed_stream_upsert_direct, orders.KEYED_STREAM_UPSERT_DIRECT_SQL, None),
    (orders.join_static, orders.JOIN_STATIC_SQL, ["order_id", "offset", "order_status"]),
    (orders.orders_memory_sql, orders.ORDERS_MEMORY_SQL_SQL, ["order_id", "customer_id", "order_status", "offset"]),
]


@pytest.mark.parametrize("job,sql,columns", EXACT, ids=[e[0].__name__ for e in EXACT])
def test_odd_rows(spark, odd_dir, duck_odd, job, sql, columns):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, columns)


def test_receive_time_is_one_value_per_batch(spark, sf_small):
    df = orders.join_static(spark, sf_small)
    stats = df.agg(F.count_distinct("receive_time").alias("k"), F.sum(F.col("receive_time").isNull().cast("int")).alias("nulls")).first()
    assert stats["k"] == 1 and stats["nulls"] == 0


def test_json_messages_parse_back(spark, odd_dir, duck_odd):
    got = {
        (r["partition"], r["src_offset"], json.dumps(json.loads(r["value"]), sort_keys=True))
        for r in orders.orders_encode_json(spark, odd_dir).collect()
    }
    fields = ", ".join(
        f"'{c}', {c}"
        for c in ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                  "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    )
    rows = duck_odd.sql(DECODED_ORDERS_SQL + f'SELECT "partition", "offset", json_object({fields}) AS j FROM decoded').fetchall()
    expected = set()
    for part, off, j in rows:
        obj = {k: v for k, v in json.loads(j).items() if v is not None}
        obj["offset"] = off
        expected.add((part, off, json.dumps(obj, sort_keys=True)))
    assert got == expected
    assert all(r["key"] is None for r in orders.orders_encode_json(spark, odd_dir).select("key").distinct().collect())


def test_scores_are_whole_and_bounded(spark, sf_small):
    df = orders.orders_stamp_random(spark, sf_small)
    bad = df.where("score < 0 OR score > 100 OR score <> round(score) OR arrival IS NULL").count()
    assert bad == 0
    assert df.select("arrival").distinct().count() == 1


def test_scores_repeat_with_a_seed(spark, sf_small):
    a = {(r["partition"], r["offset"], r["score"]) for r in orders.orders_stamp_random(spark, sf_small, seed=7).collect()}
    b = {(r["partition"], r["offset"], r["score"]) for r in orders.orders_stamp_random(spark, sf_small, seed=7).collect()}
    assert a == b


def test_salted_join_equals_plain_join(spark, odd_dir, duck_odd, tmp_path):
    from streamforge.operators.joins import join_static as salted

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stream = orders.decoded_order_stream(spark, odd_dir, fields=["order_id", "customer_id"], keep=("offset",))
        names = orders.customers(spark, odd_dir)
        joined = salted(stream, names, "customer_id", "cid", salt_buckets=7).select(
            F.col("order_id").alias("oid"), "cid", "full_name"
        )
        plan = joined._jdf.queryExecution().analyzed().toString()
        assert "_salt" in plan
        out = orders.drain_to_parquet(joined, str(tmp_path / "salted"))
        assert_same_rows(out, duck_odd, orders.JOIN_KEYED_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_static_join_refuses_types_that_depend_on_the_table_size(spark):
    one = spark.range(1).withColumnRenamed("id", "k")
    with pytest.raises(ValueError):
        join_static(one, one, "k", how="right")
