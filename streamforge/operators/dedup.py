"""Streaming de-duplication with bounded state.

With a watermark, de-duplication state for a key is dropped once event time
passes it, and rows older than the watermark are discarded as late.  Only one
column may carry event time into a de-duplication, so window-keyed variants
keep the window and leave the raw timestamp out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamforge.operators.windows import check_time_column, flatten_window, window_of, with_watermark


def dedup_by_time(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    delay: str | None,
) -> DataFrame:
    """One row per ``keys`` and instant ``time_col``; which row survives is open.

    Without ``delay`` the state grows with every distinct key ever seen.
    """
    check_time_column(df, time_col)
    return with_watermark(df, time_col, delay).dropDuplicates(list(keys) + [time_col])


def dedup_by_window(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    width: str,
    slide: str | None = None,
    delay: str | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` and window; ``carry`` columns come from the survivor."""
    extra = [c for c in (carry or []) if c not in keys]
    watermarked = with_watermark(df, time_col, delay)
    windowed = watermarked.select(
        *[F.col(k) for k in keys], window_of(time_col, width, slide).alias("_window"), *extra
    )
    deduped = windowed.dropDuplicates(list(keys) + ["_window"])
    return deduped.select(*keys, *flatten_window("_window"), *extra)


def first_per_key(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    width: str | None = None,
    slide: str | None = None,
    delay: str | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """De-duplication as an aggregate: one row per ``keys`` and window (or instant).

    Unlike ``dropDuplicates`` it aggregates partially before the shuffle, so a
    hot key (a status within one window, or a large group of copies) sends one
    partial row per input split instead of all its rows to one task.  Run it in
    update mode and keep each key's last emission (or upsert it by key); keys of
    open windows are emitted too.  Without ``width`` the key is the instant
    ``time_col`` itself.
    """
    extra = [c for c in (carry or []) if c not in keys]
    watermarked = with_watermark(df, time_col, delay)
    bucket = window_of(time_col, width, slide).alias("_window") if width else F.col(time_col)
    picked = watermarked.groupBy(*[F.col(k) for k in keys], bucket).agg(
        *([F.first(c).alias(c) for c in extra] or [F.count(F.lit(1)).alias("_rows")])
    )
    if width:
        return picked.select(*keys, *flatten_window("_window"), *extra)
    return picked.select(*keys, time_col, *extra)
