"""Event-time windows and windowed counts.

Windows are epoch-aligned ``[start, end)`` intervals of a timestamp column.  A
lateness bound (watermark) is always declared on the timestamp itself and the
window is derived afterwards; a watermark on a window struct never advances.
Sliding windows repeat each row once per covering window (width / slide
copies), which multiplies the rows entering the aggregation by that factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_time_column(df: DataFrame, time_col: str) -> None:
    """Event time must be a timestamp column, never a window struct."""
    dtype = df.schema[time_col].dataType
    if isinstance(dtype, T.StructType):
        raise ValueError(
            f"{time_col!r} is a struct; declare the watermark on the timestamp, then window it"
        )
    if not isinstance(dtype, T.TimestampType):
        raise TypeError(f"{time_col!r} must be a timestamp column, not {dtype.simpleString()}")


def with_watermark(df: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    """Declare a lateness bound on ``time_col``; alone it drops no row."""
    check_time_column(df, time_col)
    return df.withWatermark(time_col, delay) if delay else df


def window_of(time_col: str, width: str, slide: str | None = None) -> Column:
    return F.window(F.col(time_col), width, slide) if slide else F.window(F.col(time_col), width)


def flatten_window(window_col: str = "window") -> list[Column]:
    return [
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
    ]


def tag_windows(df: DataFrame, time_col: str, width: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start``/``window_end`` of every window holding ``time_col``.

    Tumbling when ``slide`` is None (one row per input row); sliding otherwise,
    one row per covering window.
    """
    check_time_column(df, time_col)
    others = [F.col(c) for c in df.columns]
    return df.select(*others, window_of(time_col, width, slide).alias("_window")).select(
        *others, *flatten_window("_window")
    )


def windowed_count(
    df: DataFrame,
    time_col: str,
    width: str,
    slide: str | None = None,
    delay: str | None = None,
    by: list[str] | None = None,
    count_name: str = "n",
) -> DataFrame:
    """Rows per window (and per ``by`` columns), with an optional watermark.

    The count is computed partially before the shuffle, so a hot window or key
    only ever sends one partial count per input partition.
    """
    keys = list(by or [])
    watermarked = with_watermark(df, time_col, delay)
    counted = watermarked.groupBy(window_of(time_col, width, slide).alias("_window"), *keys).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    return counted.select(*flatten_window("_window"), *keys, count_name)
