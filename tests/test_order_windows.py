"""Windowed counts, window tags and de-duplication compared with DuckDB queries."""

import pytest

from streamforge.plans import order_windows as ow
from tests.conftest import assert_same_rows

EXACT = [
    (ow.tumbling_assign, ow.TUMBLING_ASSIGN_SQL, None),
    (ow.sliding_assign, ow.SLIDING_ASSIGN_SQL, None),
    (ow.tumbling_count_append, ow.TUMBLING_COUNT_APPEND_SQL, None),
    (ow.tumbling_count_update, ow.TUMBLING_COUNT_ALL_SQL, None),
    (ow.tumbling_count_complete, ow.TUMBLING_COUNT_ALL_SQL, None),
    (ow.sliding_count, ow.SLIDING_COUNT_SQL, None),
    (ow.hourly_status_counts, ow.HOURLY_STATUS_COUNTS_SQL, None),
    (ow.purchase_hour_counts, ow.PURCHASE_HOUR_COUNTS_SQL, None),
    (ow.dedup_sliding, ow.DEDUP_SLIDING_SQL, None),
    # The surviving row of a duplicate key is open, so only keys are compared.
    (ow.dedup_instant, ow.DEDUP_INSTANT_SQL, ["order_status", "timestamp"]),
    (ow.dedup_tumbling, ow.DEDUP_TUMBLING_SQL, ["order_status", "window_start", "window_end"]),
    (ow.dedup_sliding_copies, ow.DEDUP_SLIDING_COPIES_SQL, ["order_status", "timestamp"]),
]


@pytest.mark.parametrize("job,sql,columns", EXACT, ids=[e[0].__name__ for e in EXACT])
def test_odd_rows(spark, odd_dir, duck_odd, job, sql, columns):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, columns)


def test_sliding_copies_keep_a_covering_window(spark, sf_small):
    df = ow.dedup_sliding_copies(spark, sf_small)
    bad = df.where("window_start > timestamp OR window_start + INTERVAL 1 MINUTE <= timestamp").count()
    assert bad == 0


def test_watermark_alone_drops_nothing(spark, sf_small, duck_small):
    df = ow.watermark_only(spark, sf_small)
    assert df.count() == duck_small.sql("SELECT count(*) FROM order_messages").fetchall()[0][0]


def test_sliding_counts_add_up_to_twice_the_rows(spark, sf_small, duck_small):
    total = ow.sliding_count(spark, sf_small).agg({"n": "sum"}).first()[0]
    assert total == 2 * duck_small.sql("SELECT count(*) FROM order_messages").fetchall()[0][0]


def test_empty_topic_gives_empty_results(spark, tmp_path):
    from streamforge.plans import orders
    from streamforge.sources.messages import ENVELOPE_SCHEMA

    folder = tmp_path / "tables"
    spark.createDataFrame([], ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(folder / "staged"))
    part = next(p for p in (folder / "staged").iterdir() if p.name.endswith(".parquet"))
    part.rename(folder / "order_messages.parquet")
    for job in [ow.hourly_status_counts, ow.tumbling_count_update, ow.dedup_instant, orders.orders_route_write]:
        assert job(spark, str(folder)).count() == 0


def test_state_partitions_are_sized_per_query(spark, sf_tiny, tmp_path):
    work = tmp_path / "sized"
    ow.tumbling_count_append(spark, sf_tiny, work_dir=str(work), state_partitions=3)
    operator_state = work / "checkpoint" / "state" / "0"
    assert sorted(p.name for p in operator_state.iterdir() if p.name.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    "job,sql,columns",
    [
        (ow.dedup_instant, ow.DEDUP_INSTANT_SQL, ["order_status", "timestamp"]),
        (ow.dedup_tumbling, ow.DEDUP_TUMBLING_SQL, ["order_status", "window_start", "window_end"]),
        (ow.dedup_sliding, ow.DEDUP_SLIDING_SQL, None),
    ],
    ids=["dedup_instant", "dedup_tumbling", "dedup_sliding"],
)
def test_combined_dedup_keeps_the_same_keys(spark, odd_dir, duck_odd, job, sql, columns):
    assert_same_rows(job(spark, odd_dir, combine=True), duck_odd, sql, columns)
