"""Stream joins: to a static table, to a keyed table, and stream to stream."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamforge.operators.windows import with_watermark, window_of


def estimated_size(df: DataFrame) -> int:
    """The optimizer's size estimate of a bounded DataFrame, in bytes."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes; negative when broadcasting is off."""
    text = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip()
    if text.lstrip("-").isdigit():
        return int(text)
    return int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(text))


def frequent_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """The values of ``key`` that hold at least ``share`` of the rows of a bounded table: 1 / ``share`` at most."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return [row[0] for row in counts.where(F.col("_rows") >= F.lit(share * df.count())).collect()]


def _copied(static: DataFrame, key: str, hot: list | None, salt_buckets: int) -> DataFrame:
    """``static`` with ``_salt``: one row per salt for the keys in ``hot`` (for all if it is None), one row for others."""
    every = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    salts = every if hot is None else F.when(F.col(key).isin(hot), every).otherwise(F.array(F.lit(0)))
    return static.withColumn("_salt", F.explode(salts))


def join_static(
    stream: DataFrame,
    static: DataFrame,
    left_key: str,
    right_key: str | None = None,
    how: str = "inner",
    salt_buckets: int = 32,
    hot_keys: Callable[[], list] | None = None,
) -> DataFrame:
    """Stateless join of every micro-batch to a bounded table on one key.

    Repeated keys on either side multiply rows.  When the table's estimated
    size is within the session's broadcast threshold it is broadcast.  Beyond it
    the join shuffles, and a hot key on the stream side (one customer may hold a
    large share of all messages) is split over ``salt_buckets`` tasks: each of its
    stream rows takes one salt from a hash of its columns and its table rows are
    repeated once per salt, so each pair still meets exactly once.  ``hot_keys``
    tells which keys these are and is only asked when the join shuffles; without
    it every key counts as hot, and the whole table is repeated.
    ``how`` is ``inner`` or ``left``: a join that keeps unmatched table rows would
    give one per micro-batch and salt.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a stream joins a table with how='inner' or 'left', not {how!r}")
    rk = right_key or left_key
    limit = broadcast_limit(stream.sparkSession)
    if limit >= 0 and estimated_size(static) <= limit:
        right, keys = F.broadcast(static), {left_key: rk}
    else:
        hot = hot_keys() if hot_keys else None
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in stream.columns]), F.lit(salt_buckets)).cast("int")
        stream = stream.withColumn("_salt", salt if hot is None else F.when(F.col(left_key).isin(hot), salt).otherwise(F.lit(0)))
        right, keys = _copied(static, rk, hot, salt_buckets), {left_key: rk, "_salt": "_salt"}
    if rk == left_key:
        return stream.join(right, list(keys), how).drop("_salt")
    matches = functools.reduce(lambda a, b: a & b, [stream[a] == right[b] for a, b in keys.items()])
    joined = stream.join(right, matches, how)
    return joined.drop(stream["_salt"], right["_salt"]) if "_salt" in keys else joined


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    width: str,
    delay: str,
    how: str = "inner",
    left_cols: dict[str, str] | None = None,
    right_cols: dict[str, str] | None = None,
    right_time_col: str | None = None,
    right_delay: str | None = None,
) -> DataFrame:
    """Join two streams on ``key`` and the same epoch-aligned window.

    Both sides are watermarked on their own time column and windowed after,
    so join state is evicted once the slower side's watermark passes a window's
    end; with ``how="left"`` that is also when unmatched left rows are emitted.
    Rows close to each other but on either side of a window boundary do not
    pair.  ``left_cols``/``right_cols`` map source columns to output names.
    """
    rt = right_time_col or time_col

    def side(df: DataFrame, t: str, d: str, cols: dict[str, str]) -> DataFrame:
        watermarked = with_watermark(df, t, d)
        return watermarked.select(
            F.col(key), window_of(t, width).alias("_window"), *[F.col(c).alias(a) for c, a in cols.items()]
        )

    lhs = side(left, time_col, delay, left_cols or {})
    rhs = side(right, rt, right_delay or delay, right_cols or {})
    joined = lhs.join(rhs, [key, "_window"], how)
    outputs = list((left_cols or {}).values()) + list((right_cols or {}).values())
    return joined.select(key, F.col("_window.start").alias("window_start"), *outputs)
