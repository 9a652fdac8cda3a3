"""Order state kept by event time, and daily customer activity."""

import pytest

from streamforge.plans import order_state
from tests.conftest import assert_same_rows
from tests.messages import land, message


@pytest.mark.parametrize(
    "job,sql",
    [
        (order_state.order_status_latest, order_state.ORDER_STATUS_LATEST_SQL),
        (order_state.customer_daily_activity, order_state.CUSTOMER_DAILY_ACTIVITY_SQL),
        (order_state.order_delivery_delays, order_state.ORDER_DELIVERY_DELAYS_SQL),
        (order_state.delivery_delay_summary, order_state.DELIVERY_DELAY_SUMMARY_SQL),
        (order_state.status_transition_times, order_state.STATUS_TRANSITION_TIMES_SQL),
        (order_state.channel_message_counts, order_state.CHANNEL_MESSAGE_COUNTS_SQL),
    ],
    ids=["order_status_latest", "customer_daily_activity", "order_delivery_delays", "delivery_delay_summary",
         "status_transition_times", "channel_message_counts"],
)
def test_against_sql(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_late_write_does_not_replace_newer_status(spark, tmp_path):
    import datetime as dt

    from streamforge.operators.keyed import KeyedTable

    # Made-up order events for the test.
    utc = dt.timezone.utc
    schema = "order_id string, order_status string, status_time timestamp, partition int, offset long"
    newer = spark.createDataFrame([("o1", "shipped", dt.datetime(2026, 3, 2, tzinfo=utc), 0, 5)], schema)
    older = spark.createDataFrame([("o1", "approved", dt.datetime(2026, 3, 1, tzinfo=utc), 0, 9)], schema)
    table = KeyedTable(spark, str(tmp_path / "t"), ["order_id"], newer.schema, version=order_state.ORDER_STATE_VERSION)
    table.upsert(newer)
    table.upsert(older)
    assert table.read().first()["order_status"] == "shipped"


def test_an_order_is_late_if_any_delivered_message_says_so(spark, tmp_path):
    """Made-up orders; the messages of the first one disagree, and a much later delivery closes the week."""
    sent = lambda offset, order, day, estimated: message(
        offset, 0, order_id=order, order_status="delivered", order_delivered_customer_date=f"2026-03-{day:02} 00:00:00",
        order_estimated_delivery_date=f"2026-03-{estimated:02} 00:00:00",
    )
    rows = [sent(1, "a", 4, 9), sent(2, "a", 4, 3), sent(3, "a", 4, 9), sent(4, "b", 5, 9), sent(5, "c", 30, 31)]
    for name, files in (("one", [rows]), ("several", [[row] for row in rows])):
        land(spark, tmp_path / name, *files)
        found = order_state.delivery_delay_summary(spark, str(tmp_path / name)).collect()
        assert [tuple(r)[1:] for r in found] == [(2, 1, 0.5)]
