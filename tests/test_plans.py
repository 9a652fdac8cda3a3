"""Plan checks: no Python evaluation, pruned columns, pushed filters and pruned partitions."""

import pytest

from streamforge.plans import keyed, order_state, orders, topic
from streamforge.plans import order_windows as ow


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [topic.topic_offsets, topic.topic_size, topic.topic_replay, ow.tumbling_assign, orders.orders_preview,
     order_state.customer_daily_activity, keyed.keyed_scan],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_topic_statistics_read_only_envelope_columns(spark, sf_tiny):
    plan = _plan(topic.topic_offsets(spark, sf_tiny))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_load_partitions_are_pruned(spark, tmp_path):
    from pyspark.sql import functions as F

    from streamforge.sources.files import CATEGORY_SCHEMA
    from streamforge.streaming.loads import load_batch, read_load

    # Made-up category rows for the test.
    df = spark.createDataFrame([("a", "b")], CATEGORY_SCHEMA)
    root = str(tmp_path / "load")
    load_batch(df, root, "20260301000000")
    load_batch(df, root, "20260302000000")
    loaded = read_load(spark, root, CATEGORY_SCHEMA).where(F.col("p_date") == "20260302000000")
    plan = _plan(loaded)
    assert "PartitionFilters: [isnotnull(p_date" in plan
    assert loaded.count() == 1


def test_latest_row_and_statistics_aggregate_before_the_shuffle(spark, sf_tiny, tmp_path):
    keyed_plan = _plan(keyed.customer_table(spark, sf_tiny, str(tmp_path / "k")).read())
    assert "partial_max_by" in keyed_plan
    offsets_plan = _plan(topic.topic_offsets(spark, sf_tiny))
    assert "partial_min" in offsets_plan and "partial_max" in offsets_plan
    activity_plan = _plan(order_state.customer_daily_activity(spark, sf_tiny))
    assert "partial_count" in activity_plan


def test_decoding_parses_and_reads_only_needed_fields(spark, sf_tiny):
    from streamforge.functions.orders import decode_orders
    from streamforge.plans.common import order_table

    df = decode_orders(order_table(spark, sf_tiny), fields=["order_status"], keep=("timestamp",))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json(ArrayType(StructType(StructField(order_status,StringType,true)),true)" in optimized
    assert "customer_id" not in optimized
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in _plan(df)
