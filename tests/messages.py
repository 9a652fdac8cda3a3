"""Made-up order messages for tests."""

from __future__ import annotations

import datetime as dt
import json

from streamforge.sources.messages import ENVELOPE_SCHEMA

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(days: float) -> dt.datetime:
    return START + dt.timedelta(days=days)


def message(offset: int, days: float, value=None, **fields) -> tuple:
    """A message sent ``days`` after the start: raw ``value``, or a JSON object of ``fields``."""
    value = json.dumps(fields).encode() if value is None and fields else value
    return (None, value, "orders_json", 0, offset, at(days), 0)


def land(spark, folder, *files: list[tuple], table: str = "order_messages") -> str:
    """Each list of messages as one file of a message table in ``folder``; returns ``folder``."""
    for rows in files:
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    return str(folder)
