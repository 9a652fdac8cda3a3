"""Multi-batch stream behaviour on a small late-data fixture.

Times are minutes:seconds past 2024-01-01 00:00 UTC; one file per micro-batch,
one-minute windows and a one-minute watermark on ``t``.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from streamforge.operators.dedup import dedup_by_time, dedup_by_window
from streamforge.operators.joins import window_join
from streamforge.operators.windows import windowed_count, with_watermark
from streamforge.streaming.sinks import batch_log_sink, drain, parquet_sink, read_batch_log

# Made-up keys and times for the test, one inner list per micro-batch.
LEFT = [[("a", "00:10"), ("a", "00:10"), ("b", "00:50")], [("a", "03:10")], [("c", "00:20")], [("d", "00:30"), ("a", "05:10")]]
RIGHT = [[("a", "00:40")], [("z", "03:40")], [("z", "05:40")]]


def _ts(text):
    m, s = map(int, text.split(":"))
    return dt.datetime(2024, 1, 1, 0, m, s, tzinfo=dt.timezone.utc)


def _stage(spark, folder, batches):
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(k, _ts(t)) for k, t in rows], "k string, t timestamp")
        df.coalesce(1).write.parquet(f"{folder}-stage{i}")
        part = [f for f in os.listdir(f"{folder}-stage{i}") if f.endswith(".parquet")][0]
        target = f"{folder}/b{i}.parquet"
        os.replace(f"{folder}-stage{i}/{part}", target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return folder


def _stream(spark, folder):
    return spark.readStream.schema("k string, t timestamp").option("maxFilesPerTrigger", "1").parquet(folder)


def _minute(ts):
    return ts.astimezone(dt.timezone.utc).strftime("%M:%S")


@pytest.fixture()
def left(spark, tmp_path):
    return _stage(spark, str(tmp_path / "left"), LEFT)


@pytest.fixture()
def right(spark, tmp_path):
    return _stage(spark, str(tmp_path / "right"), RIGHT)


def test_append_count_emits_closed_windows_once(spark, left, tmp_path):
    counts = windowed_count(_stream(spark, left), "t", "1 minute", delay="1 minute")
    query = drain(parquet_sink(counts, str(tmp_path / "out"), str(tmp_path / "cp")))
    got = {(_minute(r["window_start"]), r["n"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {("00:00", 4), ("03:00", 1)}
    progress = query.recentProgress
    assert sum(op["numRowsDroppedByWatermark"] for p in progress for op in p["stateOperators"]) == 1
    state = [p["stateOperators"][0]["numRowsTotal"] for p in progress if p["stateOperators"]]
    assert state[-1] < max(state)


def test_update_and_complete_counts(spark, left, tmp_path):
    counts = windowed_count(_stream(spark, left), "t", "1 minute", delay="1 minute")
    drain(batch_log_sink(counts, str(tmp_path / "u"), str(tmp_path / "ucp"), output_mode="update"))
    log = read_batch_log(spark, str(tmp_path / "u"), counts.schema).orderBy("batch_id", "window_start").collect()
    assert [(_minute(r["window_start"]), r["n"]) for r in log] == [("00:00", 3), ("03:00", 1), ("00:00", 4), ("05:00", 1)]
    counts = windowed_count(_stream(spark, left), "t", "1 minute", delay="1 minute")
    drain(batch_log_sink(counts, str(tmp_path / "c"), str(tmp_path / "ccp"), output_mode="complete"))
    log = read_batch_log(spark, str(tmp_path / "c"), counts.schema)
    last = log.where(F.col("batch_id") == log.agg(F.max("batch_id")).first()[0]).collect()
    assert {(_minute(r["window_start"]), r["n"]) for r in last} == {("00:00", 5), ("03:00", 1), ("05:00", 1)}


def test_dedup_on_key_and_instant(spark, left, tmp_path):
    deduped = dedup_by_time(_stream(spark, left), ["k"], "t", "1 minute")
    drain(parquet_sink(deduped, str(tmp_path / "out"), str(tmp_path / "cp")))
    got = sorted((r["k"], _minute(r["t"])) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == sorted([("a", "00:10"), ("b", "00:50"), ("a", "03:10"), ("c", "00:20"), ("a", "05:10")])


def test_dedup_on_key_and_window(spark, left, tmp_path):
    deduped = dedup_by_window(_stream(spark, left), ["k"], "t", "1 minute", delay="1 minute")
    drain(parquet_sink(deduped, str(tmp_path / "out"), str(tmp_path / "cp")))
    got = sorted((r["k"], _minute(r["window_start"])) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == sorted([("a", "00:00"), ("b", "00:00"), ("c", "00:00"), ("a", "03:00"), ("a", "05:00")])


def test_left_join_emits_unmatched_after_window_closes(spark, left, right, tmp_path):
    joined = window_join(
        _stream(spark, left).withColumn("lt", F.col("t")), _stream(spark, right).withColumn("rt", F.col("t")),
        key="k", time_col="t", width="1 minute", delay="1 minute", how="left",
        left_cols={"lt": "left_time"}, right_cols={"rt": "right_time"},
    )
    query = drain(parquet_sink(joined, str(tmp_path / "out"), str(tmp_path / "cp")))
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    state = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert state[-1] < max(state)
    matched = sorted((r["k"], _minute(r["window_start"])) for r in rows if r["right_time"] is not None)
    unmatched = sorted((r["k"], _minute(r["window_start"])) for r in rows if r["right_time"] is None)
    assert matched == [("a", "00:00"), ("a", "00:00")]
    assert unmatched == [("a", "03:00"), ("b", "00:00"), ("c", "00:00")]


def test_watermark_on_a_window_struct_is_refused(spark, left):
    windowed = _stream(spark, left).withColumn("w", F.window("t", "1 minute"))
    with pytest.raises(ValueError):
        with_watermark(windowed, "w", "1 minute")


def test_restart_resumes_without_loss_or_repeat(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _stage(spark, folder, LEFT[:2])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    drain(parquet_sink(_stream(spark, folder), out, cp))
    extra = _stage(spark, str(tmp_path / "more"), LEFT[2:])
    for i, name in enumerate(sorted(os.listdir(extra))):
        os.replace(f"{extra}/{name}", f"{folder}/c{i}.parquet")
        os.utime(f"{folder}/c{i}.parquet", (2_000_000 + i, 2_000_000 + i))
    drain(parquet_sink(_stream(spark, folder), out, cp))
    drain(parquet_sink(_stream(spark, folder), out, cp))
    got = sorted((r["k"], _minute(r["t"])) for r in spark.read.parquet(out).collect())
    assert got == sorted((k, t) for batch in LEFT for k, t in batch)
