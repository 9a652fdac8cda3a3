"""Topic replay, partition offsets, topic size and publishing."""

import json

import pyarrow.parquet as pq

from streamforge.operators.topic import distinct_messages
from streamforge.plans import topic
from streamforge.sources.messages import message_table
from streamforge.streaming.sinks import publish_table
from tests.conftest import assert_same_rows


def test_offsets(spark, sf_small, duck_small):
    assert_same_rows(topic.topic_offsets(spark, sf_small), duck_small, topic.TOPIC_OFFSETS_SQL)


def test_size(spark, odd_dir, duck_odd):
    assert_same_rows(topic.topic_size(spark, odd_dir), duck_odd, topic.TOPIC_SIZE_SQL)


def test_replay_counts_each_message_once(spark, odd_dir, duck_odd):
    df = topic.topic_replay(spark, odd_dir)
    assert_same_rows(df, duck_odd, topic.TOPIC_REPLAY_KEYS_SQL, ["partition", "offset", "timestamp", "order_id", "order_status"])
    assert df.count() == df.select("partition", "offset").distinct().count()


def test_replay_text_replaces_invalid_bytes(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/order_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    expected = {}
    for r in table:
        text = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        expected[(r["partition"], r["offset"])] = text
    got = {(r["partition"], r["offset"]): r["value_text"] for r in topic.topic_replay(spark, odd_dir).collect()}
    assert got == expected


def test_publish_round_trip(spark, odd_dir):
    rows = topic.topic_publish(spark, odd_dir).collect()
    source = pq.read_table(f"{odd_dir}/categories.parquet").to_pylist()
    expected = sorted(json.dumps({k: v for k, v in r.items() if v is not None}, sort_keys=True) for r in source)
    got = sorted(json.dumps(json.loads(r["value"]), sort_keys=True) for r in rows)
    assert got == expected
    assert {r["topic"] for r in rows} == {"categories_json"}
    assert all(r["key"] is None for r in rows)


def test_a_second_publish_gets_new_positions(spark, tmp_path):
    # Made-up messages.
    path = str(tmp_path / "topic")
    for value in ("a", "b"):
        messages = spark.createDataFrame([(None, bytearray(value, "ascii"))] * 3, "key binary, value binary")
        publish_table(messages, "notes", path=path)
    kept = distinct_messages(message_table(spark, path))
    assert sorted(bytes(r["value"]) for r in kept.collect()) == [b"a"] * 3 + [b"b"] * 3
