"""Order jobs against SQL on the odd tables, and on hand-written messages with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamforge.operators import lifecycle
from streamforge.operators.joins import _copied, frequent_keys
from streamforge.plans import late_delivery, order_names, order_transitions, orders, topic
from streamforge.plans.common import decoded_order_stream
from streamforge.streaming.sinks import drain, parquet_sink
from tests.messages import at, land, message

HOURS = ["created_to_approved_hours", "approved_to_shipped_hours", "shipped_to_delivered_hours"]


def test_names_as_of_message_time(spark, tmp_path):
    """Made-up customers: ties, a cleared name, messages before the first update, and many updates of one."""
    order = lambda offset, days, cid: message(offset, days, order_id=f"o{offset}", customer_id=cid)
    land(spark, tmp_path, [
        order(1, 1, "a"), order(1, 1, "a"), order(2, 2, "a"), order(3, 2.5, "a"), order(4, 4, "a"), order(5, 1, "b"), order(6, 3, "b"),
        order(7, 1, "none"), order(8, 1, "A"), message(9, 1, order_id="o9"), message(10, 1, b"broken"), order(11, 30.5, "bulk"),
    ])
    names = [("a", "Ann"), ("bulk", "Bulk 0")]
    updates = [("a", "Ann B", at(2)), ("a", "Ann A", at(2)), ("a", None, at(3)), ("a", "Zoe", at(3)), ("b", "Bob ", at(2)), ("b", "Bob ", at(2))]
    updates += [("bulk", f"Bulk {k}", at(k / 10)) for k in range(400)]
    spark.createDataFrame(names, "cid string, full_name string").write.parquet(f"{tmp_path}/customer_names.parquet")
    spark.createDataFrame(updates, "cid string, full_name string, updated_at timestamp").write.parquet(f"{tmp_path}/name_updates.parquet")
    found = {r["offset"]: (r.full_name, r.name_since and r.name_since.astimezone(dt.timezone.utc)) for r in order_names.order_names_as_of(spark, str(tmp_path)).collect()}
    assert found == {1: ("Ann", None), 2: ("Ann B", at(2)), 3: ("Ann B", at(2)), 4: (None, at(3)), 6: ("Bob ", at(2)), 11: ("Bulk 305", at(30.5))}


def _sent(order: str, **statuses: float) -> list[tuple]:
    return [message(hash((order, status)) % 10**9, days, order_id=order, order_status=status) for status, days in statuses.items()]


def test_transitions_end_with_delivery_or_timeout(spark, tmp_path):
    """Made-up orders in three files: one micro-batch each, and all at once."""
    first = _sent("done", created=0, approved=0.5, shipped=1) + _sent("slow", created=0, approved=2) + _sent("open", created=20)
    second = _sent("done", delivered=2) + _sent("late", created=1, delivered=15.5) + _sent("slow", shipped=5)
    # a retry of a delivery long after the order ended, and the newest message, which has no order
    third = _sent("done", delivered=19) + _sent("slow", delivered=18) + [message(1, 22, b"broken")]
    expected = {"done": (12.0, 12.0, 24.0, False), "slow": (48.0, 72.0, None, True), "late": (None, None, None, True)}
    land(spark, tmp_path / "one", first + second + third)
    rows = order_transitions.status_transition_stream(spark, str(tmp_path / "one")).collect()
    assert {r.order_id: tuple(r[1:]) for r in rows} == expected and len(rows) == 3
    # a restart after each file goes on with the same state and gives no order twice
    for batch in (_sent("done", created=0, approved=0.5, shipped=1, delivered=2), _sent("next", created=12), _sent("done", delivered=13) + _sent("end", created=40)):
        land(spark, tmp_path / "more", batch)
        found = order_transitions.status_transition_stream(spark, str(tmp_path / "more"), work_dir=str(tmp_path / "work"))
    assert sorted((r.order_id, r.timed_out) for r in found.collect()) == [("done", False), ("next", True)]


def test_many_orders_share_a_state(spark, tmp_path):
    """Made-up orders, more than there are groups of state, every third of them delivered."""
    n = lifecycle.GROUPS * 2
    sent = [message(k, 0, order_id=f"o{k}", order_status="created") for k in range(n)]
    sent += [message(n + k, 1, order_id=f"o{k}", order_status="delivered") for k in range(0, n, 3)] + [message(3 * n, 5, b"broken")]
    land(spark, tmp_path, sent)
    stream = decoded_order_stream(spark, str(tmp_path), fields=["order_id", "order_status"], keep=("timestamp",))
    ended = lifecycle.first_status_times(stream, "order_id", "order_status", "timestamp", ["created", "delivered"])
    query = drain(parquet_sink(ended, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= lifecycle.GROUPS
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(r.order_id for r in rows) == sorted(f"o{k}" for k in range(0, n, 3))
    assert {(r.delivered - r.created, r.ended_at == r.delivered, r.timed_out) for r in rows} == {(dt.timedelta(days=1), True, False)}


REASONS = [
    (b"", "no_value"), (b"{", "not_json"), (b'{"order_id":"x","order_status":"created"} junk', "not_json"), (b"[]", "not_json"),
    (b'{"order_status":"created"}', "no_order_id"), (b'{"order_id":"  ","order_status":"created"}', "no_order_id"),
    (b'{"order_id":"x"}', "bad_status"), (b'{"order_id":"x","order_status":"lost"}', "bad_status"),
    (b'{"order_id":"x","order_status":"created","order_approved_at":"soon"}', "bad_time"),
    (b'{"order_id":" X1 ","order_status":" Created","customer_id":"AB","order_purchase_timestamp":"2026-03-02 00:00:00"}', None),
]


def test_publishing_twice_doubles_the_messages(spark, tmp_path):
    """Made-up orders published by two streams, one of which repeats its batch after a failure."""
    land(spark, tmp_path, [message(k, 0, order_id=f"o{k}") for k in range(5)] + [message(9, 0, b"broken")])
    path = str(tmp_path / "topic")
    for checkpoint in ("a", "b"):
        drain(topic.republish_orders(spark, str(tmp_path), path, str(tmp_path / checkpoint)))
    found = topic.republished_orders(spark, path)
    assert found.count() == 12 == found.select("partition", "offset").distinct().count()
    before = sorted(map(tuple, found.select("partition", "offset", "source_offset").collect()))
    # without its commit the batch of the first stream runs again
    for mark in (tmp_path / "a" / "commits").iterdir():
        mark.unlink()
    drain(topic.republish_orders(spark, str(tmp_path), path, str(tmp_path / "a")))
    assert sorted(map(tuple, topic.republished_orders(spark, path).select("partition", "offset", "source_offset").collect())) == before


def _times(**days: float) -> dict[str, str]:
    names = {"purchase": "order_purchase_timestamp", "approved": "order_approved_at", "carrier": "order_delivered_carrier_date",
             "delivered": "order_delivered_customer_date", "estimated": "order_estimated_delivery_date"}
    return {names[name]: at(x).strftime("%Y-%m-%d %H:%M:%S") for name, x in days.items()}


def test_late_delivery_is_foreseen(spark, tmp_path):
    """Made-up orders that are late when the carrier gets them late."""
    rows = []
    for k in range(200):
        carrier = 1 + k % 9
        times = _times(purchase=0, approved=0.5, carrier=carrier, delivered=carrier + 3, estimated=8)
        rows.append(message(k, 12, order_id=f"o{k}", order_status="delivered", **times))
    rows.append(message(500, 1, order_id="no times", order_status="delivered"))
    for k, carrier in enumerate((1, 9)):
        rows.append(message(600 + k, 12, order_id=f"moving{carrier}", order_status="Shipped", **_times(purchase=0, approved=0.5, carrier=carrier, estimated=8)))
    rows.append(message(700, 13, order_id="o1", order_status="shipped", **_times(purchase=0, approved=0.5, carrier=1, estimated=8)))
    land(spark, tmp_path, rows)
    result = late_delivery.late_delivery_train(spark, str(tmp_path)).first()
    assert result.auc > 0.99 and result.n_train + result.n_test == 200 and result.n_late == sum(1 + k % 9 > 5 for k in range(200))
    risk = {r.order_id: r for r in late_delivery.late_delivery_risk(spark, str(tmp_path)).collect()}
    assert set(risk) == {"moving1", "moving9"} and risk["moving1"].late_probability < 0.5 < risk["moving9"].late_probability
    assert risk["moving1"].estimated_date == dt.date(2026, 3, 10)


def test_one_label_gives_no_auc_and_no_risk(spark, tmp_path):
    """Made-up orders that are all on time."""
    times = _times(purchase=0, approved=0.5, carrier=1, delivered=3, estimated=8)
    rows = [message(k, 12, order_id=f"o{k}", order_status="delivered", **times) for k in range(40)]
    land(spark, tmp_path, rows + [message(99, 1, order_id="moving", order_status="shipped", **times)])
    assert late_delivery.late_delivery_train(spark, str(tmp_path)).first().auc is None
    assert [(r.order_id, r.late_probability) for r in late_delivery.late_delivery_risk(spark, str(tmp_path)).collect()] == [("moving", None)]


def test_only_rows_of_frequent_keys_are_copied(spark):
    """Made-up messages, half of them of one customer."""
    messages = spark.range(1000).select(F.when(F.col("id") % 2 == 0, "bulk").otherwise(F.concat(F.lit("c"), "id")).alias("customer"))
    hot = frequent_keys(messages, "customer", share=0.1)
    assert hot == ["bulk"]
    table = messages.distinct()
    assert _copied(table, "customer", hot, 32).count() == table.count() + 31
    assert _copied(table, "customer", None, 32).count() == table.count() * 32


def test_named_table_is_queried_while_it_is_fed(spark, tmp_path):
    """Made-up orders in three files, each a micro-batch of its own."""
    land(spark, tmp_path, *[[message(10 * f + k, 0, order_id=f"o{f}{k}", order_status="delivered") for k in range(5)] for f in range(3)])
    seen = []
    result = orders.orders_memory_sql(spark, str(tmp_path), on_answer=lambda answer: seen.append(answer.count()), max_files_per_trigger=1)
    assert result.count() == 15 == seen[-1]
    assert seen == sorted(seen) and any(0 < n < 15 for n in seen)


def test_batches_of_any_size_route_alike(spark, tmp_path):
    """Made-up orders routed in one batch and in three, and a batch that is written twice."""
    land(spark, tmp_path, *[[message(10 * f + k, 0, order_id=f"o{f}{k}", order_status=["delivered", "created"][k % 2]) for k in range(5)] for f in range(3)])
    whole, parts = (
        sorted(map(tuple, orders.orders_route_write(spark, str(tmp_path), work_dir=str(tmp_path / name), **options).collect()))
        for name, options in (("whole", {}), ("parts", {"max_files_per_trigger": 1}))
    )
    assert whole == parts == [("delivered", 9), ("not_delivered", 6)]
    batch = orders.decode_orders(spark.read.parquet(f"{tmp_path}/order_messages.parquet")).withColumn("route", F.lit("delivered"))
    for _ in range(2):
        orders.write_routes(batch, 7, str(tmp_path / "twice"))
    assert spark.read.parquet(f"{tmp_path}/twice/routes").count() == 15
