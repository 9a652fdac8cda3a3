"""Sinks and their returned queries, model hand-over and routing replays."""

from pyspark.ml import PipelineModel

from streamforge.ml.features import training_columns
from streamforge.ml.split import train_test
from streamforge.plans import houses
from streamforge.plans.common import order_stream
from streamforge.sources.rate import rate_stream
from streamforge.streaming.sinks import console_sink, drain, memory_sink, table_view_sink


def test_memory_sink_is_queryable(spark, sf_tiny):
    stream = order_stream(spark, sf_tiny).select("partition", "offset")
    query = memory_sink(stream, "tiny_orders")
    drain(query)
    assert spark.sql("SELECT count(*) AS n FROM tiny_orders").first()["n"] == spark.read.parquet(f"{sf_tiny}/order_messages.parquet").count()


def test_console_sink_returns_its_query(spark, tmp_path):
    query = console_sink(rate_stream(spark, 5, repeatable=True), trigger={"once": True}, checkpoint=str(tmp_path / "cp"))
    assert query is not None
    drain(query)
    assert not query.isActive


def test_table_view_sees_committed_batches(spark, sf_tiny, tmp_path):
    stream = order_stream(spark, sf_tiny).select("partition", "offset")
    query = table_view_sink(stream, "tiny_view", str(tmp_path / "t"), str(tmp_path / "cp"))
    drain(query)
    from streamforge.streaming.sinks import refresh_table_view

    refresh_table_view(spark, "tiny_view", str(tmp_path / "t"), stream.schema)
    assert spark.sql("SELECT count(*) AS n FROM tiny_view").first()["n"] > 0


def test_tuned_model_loads_as_a_pipeline(spark, sf_tiny, tmp_path):
    houses.house_price_tune(spark, sf_tiny, work_dir=str(tmp_path / "tune"))
    model = PipelineModel.load(str(tmp_path / "tune" / "model"))
    _, test = train_test(houses.houses(spark, sf_tiny), houses.KEY)
    assert model.transform(test).select("prediction").count() == test.count()


def test_training_columns_accept_joined_names(spark, sf_tiny):
    df = training_columns(houses.houses(spark, sf_tiny), "bedrooms, bathrooms", "price,date", key="house_id")
    assert df.columns == ["house_id", "bedrooms", "bathrooms", "label"]


def test_route_write_replays_are_idempotent(spark, sf_tiny, tmp_path):
    from streamforge.plans import orders

    work = str(tmp_path / "routes")
    first = dict(map(tuple, orders.orders_route_write(spark, sf_tiny, work_dir=work).collect()))
    again = dict(map(tuple, orders.orders_route_write(spark, sf_tiny, work_dir=work).collect()))
    assert first == again
    stored = spark.read.parquet(f"{work}/routes")
    assert stored.count() == sum(first.values())
    assert {r["route"] for r in stored.select("route").distinct().collect()} == set(first)


def test_byte_cap_paces_a_landing_folder(spark, tmp_path):
    from streamforge.sources.messages import ENVELOPE_SCHEMA, message_stream

    # Made-up messages, landed as three files with rising file times.
    import datetime as dt
    import os

    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):
        rows = [(None, b"{}", "t", 0, 10 * i + j, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), 0) for j in range(5)]
        out = tmp_path / f"stage{i}"
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(out))
        part = next(p for p in out.iterdir() if p.name.endswith(".parquet"))
        os.replace(part, landing / f"m{i}.parquet")
        os.utime(landing / f"m{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    stream = message_stream(spark, str(landing), max_bytes_per_trigger=1).select("offset")
    query = drain(memory_sink(stream, "paced_messages"))
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [5, 5, 5]
