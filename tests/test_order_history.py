"""The merged order table, the compacted archive and returning customers."""

from __future__ import annotations

import datetime as dt

import pytest
from streamforge.plans import order_archive
from tests.messages import at, land, message


def test_archive_takes_late_messages_into_their_day(spark, tmp_path):
    """Made-up orders in several small files, some of them late or repeated."""
    parts = [
        [[message(k, k % 3, order_id=f"o{k // 2}") for k in range(f, 30, 5)] for f in range(5)],
        [[message(40, 0.5, order_id="o0"), message(3, 0, order_id="o1"), message(41, 3, b"broken")]],
    ]
    run = lambda: sorted(map(tuple, order_archive.orders_archive_compact(spark, str(tmp_path), str(tmp_path / "work"), max_files_per_trigger=1).collect()))
    land(spark, tmp_path, *parts[0])
    days = [at(k).date() for k in range(4)]
    assert run() == [(day, 10, 10, 1) for day in days[:3]]
    land(spark, tmp_path, *parts[1])
    expected = [(days[0], 11, 10, 1), (days[1], 10, 10, 1), (days[2], 10, 10, 1), (days[3], 1, 0, 1)]
    assert run() == expected == run()


def test_archive_survives_a_stop_while_writing(spark, tmp_path):
    """Made-up rows; a version without its mark of completion is ignored and written again."""
    archive = order_archive.order_archive(spark, str(tmp_path / "archive"))
    rows = lambda *offsets: spark.createDataFrame([(*["x"] * 8, 0, k, at(0)) for k in offsets], archive.schema)
    assert archive.read().count() == 0
    archive.take_in(rows(1, 2, 2), 0)
    archive._write(rows(1, 3).selectExpr("*", "DATE'2026-03-02' AS message_date"), 1)
    assert sorted(r["offset"] for r in archive.read().collect()) == [1, 2]
    archive.take_in(rows(3), 1)
    archive.take_in(rows(3), 1)
    archive.take_in(rows(), 2)
    assert sorted(r["offset"] for r in archive.read().collect()) == [1, 2, 3]
    small = order_archive.DailyArchive(spark, str(tmp_path / "small"), archive.schema, ["partition", "offset"], file_bytes=400)
    small.take_in(rows(*range(200)), 0)
    assert small.read().count() == 200
