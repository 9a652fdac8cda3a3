"""Lifecycle of keyed entities in a stream: state per key that is dropped once the lifecycle ends."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamforge.operators.windows import with_watermark

#: Groups that keys are spread over by their hash; the keys of a group share one state and are followed together.
GROUPS = 1024

#: Rows of a group that are gathered before they are folded into its state.
GATHERED_ROWS = 200_000


def first_status_times(
    stream: DataFrame, key: str, status: str, time_col: str, statuses: list[str], delay: str = "2 days", most_days: int = 14
) -> DataFrame:
    """When each key first had each of ``statuses``, once its lifecycle has ended and the watermark has passed the end.

    A lifecycle ends with the first row of the last status, or ``most_days`` after
    the key's first row of any status; later rows do not count.  Returns the key, a
    timestamp per status (null if it never came), ``ended_at`` and ``timed_out``.
    Only the earliest time per status is kept, and that until the end.  A key with
    rows later than that starts a new lifecycle, so a table fed from here should
    keep the row with the earliest ``ended_at`` of each key.  Rows without a key are
    left out.

    A call of the state function costs far more than a row, so it is made for a
    group of keys, whose times are kept as one Arrow table.
    """
    day = 86_400_000_000

    columns = ["key", *[f"t{i}" for i in range(len(statuses) + 1)]]

    def earliest(tables: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(tables).group_by("key", use_threads=False).aggregate([(name, "min") for name in columns[1:]])
        return found.select(["key", *[f"{name}_min" for name in columns[1:]]]).rename_columns(columns)

    def follow(of: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        tables = [pa.ipc.open_stream(bytes(state.get[0])).read_all()] if state.exists else []
        for batch in batches:
            if batch.empty:
                continue
            names, at = pa.array(batch["status"], pa.string()), pa.array(batch["at"], pa.int64())
            reached = [pc.if_else(pc.fill_null(pc.equal(names, name), False), at, None) for name in statuses]
            tables.append(pa.table([pa.array(batch["key"], key_type), at, *reached], columns))
            if sum(map(len, tables[1:])) >= GATHERED_ROWS:
                tables = [earliest(tables)]
        if not tables:
            return
        known = earliest(tables)
        latest_end = pc.add(known["t0"], most_days * day)
        timed_out = pc.fill_null(pc.greater(known[columns[-1]], latest_end), True)
        end = pc.if_else(timed_out, latest_end, known[columns[-1]])
        # timers go off once the watermark is past them, so they are set just before the end
        timer = pa.array(end.to_numpy() // 1000 - 1)
        over = pc.less(timer, state.getCurrentWatermarkMs())
        left = known.filter(pc.invert(over))
        if len(left):
            kept = pa.BufferOutputStream()
            with pa.ipc.new_stream(kept, left.schema) as writer:
                writer.write_table(left.combine_chunks())
            state.update((kept.getvalue().to_pybytes(),))
            state.setTimeoutTimestamp(pc.min(timer.filter(pc.invert(over))).as_py())
        elif state.exists:
            state.remove()
        if len(left) < len(known):
            counted = [pc.if_else(pc.less_equal(known[name], end), known[name], None) for name in columns[2:]]
            ended = pa.table([known["key"], *counted, end, timed_out], names_out).filter(over)
            yield ended.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)

    names_out = [key, *statuses, "ended_at", "timed_out"]
    kind = stream.schema[key].dataType
    key_type = to_arrow_type(kind)
    output = T.StructType(
        [T.StructField(key, kind), *[T.StructField(name, T.LongType()) for name in names_out[1:-1]], T.StructField("timed_out", T.BooleanType())]
    )
    kept_state = T.StructType([T.StructField("times", T.BinaryType())])
    # the condition names the time, so that it is not moved below the watermark, which all rows advance
    keyed = with_watermark(stream, time_col, delay).where(F.when(F.col(time_col).isNotNull(), F.col(key)).isNotNull())
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("group")
    followed = (
        keyed.select(group, F.col(key).alias("key"), F.col(status).alias("status"), F.unix_micros(time_col).alias("at"), time_col)
        .groupBy("group")
        .applyInPandasWithState(follow, output, kept_state, "append", GroupStateTimeout.EventTimeTimeout)
    )
    return followed.select(key, *[F.timestamp_micros(name).alias(name) for name in names_out[1:-1]], "timed_out")
