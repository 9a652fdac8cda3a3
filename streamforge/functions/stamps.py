"""Stamps: load times, random scores and flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load-time partition value: 14 digits, year to second, UTC.
LOAD_STAMP_FORMAT = "%Y%m%d%H%M%S"
LOAD_STAMP_PATTERN = "yyyyMMddHHmmss"


def load_stamp(now: dt.datetime | None = None) -> str:
    """The 14-digit UTC stamp of ``now`` (the current time by default)."""
    moment = now or dt.datetime.now(dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc).strftime(LOAD_STAMP_FORMAT)


def utc_stamp(ts: Column, session_time_zone: str) -> Column:
    """Format a timestamp column as a 14-digit UTC stamp whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_time_zone), LOAD_STAMP_PATTERN)


def uniform(seed: int | None = None, key: list[str] | None = None) -> Column:
    """A uniform double in [0, 1).

    With a seed and ``key`` columns the value is a hash of the seed and the
    row's key, so it repeats whatever the partitioning, retries or batch
    layout; with a seed alone it is Spark's per-partition generator.
    """
    if seed is not None and key:
        bits = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(1 << 53))
        return bits.cast("double") / F.lit(float(1 << 53))
    return F.rand(seed) if seed is not None else F.rand()


def random_score(seed: int | None = None, key: list[str] | None = None) -> Column:
    """A whole-valued double in 0..100; each end is half as likely as inner values."""
    return F.round(uniform(seed, key) * F.lit(100.0))


def multiple_flag(value: str | Column, divisor: int) -> Column:
    """The text 'true' when ``value`` is a multiple of ``divisor``, else 'false'."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col % F.lit(divisor) == 0, F.lit("true")).otherwise(F.lit("false"))
