"""Keyed tables on Parquet: upsert by key, confirmed overwrite, latest row per key.

A keyed table is a folder of writes.  Every write lands in its own
``write_id=<id>`` folder and stamps its rows with ``write_seq``, the write's
position in time, noted beside the data under ``_write_times``.  Reading keeps, per key, the row of the latest write; inside
one write, the caller's ``order`` columns decide (last write wins).  Rewriting a
``write_id`` replaces that folder, so a replayed batch changes nothing.  An
overwrite is a write that carries a truncation marker: reads ignore every
earlier write, and nothing is deleted.

The latest-row choice is a ``max_by`` aggregate per key, computed partially
before the shuffle, so a key holding a third of all writes still costs one
partial row per input split, not one huge group.  A filter on key columns
applied to ``read`` is pushed below the aggregate into the Parquet scan.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamforge.sources.paths import exists, write_once

WRITE_ID = "write_id"
WRITE_SEQ = "write_seq"
TRUNCATE = "write_truncates"


def latest_per_key(df: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    values = [c for c in df.columns if c not in key]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols)).alias("_latest")
    )
    return picked.select(*key, *[F.col(f"_latest.{v}").alias(v) for v in values])


def _write_clock() -> int:
    return time.time_ns() // 1000


class KeyedTable:
    """A Parquet keyed table at ``path`` with key columns ``key``.

    With ``version`` columns (for example an event time) the row with the
    greatest version wins across writes, whatever order the writes came in;
    without them the latest write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        schema: T.StructType,
        version: list[str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.version = list(version or [])

    @property
    def storage_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [
                T.StructField(WRITE_SEQ, T.LongType()),
                T.StructField(TRUNCATE, T.BooleanType()),
                T.StructField(WRITE_ID, T.StringType()),
            ]
        )

    def _write_time(self, write_id: str) -> int:
        """When ``write_id`` was first written; a replay keeps that time and so its place among later writes.

        The time is kept outside the write's folder, which a replay replaces.
        """
        return int(write_once(self.spark, f"{self.path}/_write_times/{write_id}", str(_write_clock())))

    def _write(self, rows: DataFrame, write_id: str, truncate: bool, order: list[Column | str] | None) -> None:
        seq = self._write_time(write_id)
        order = order or ([F.col(v) for v in self.version] if self.version else None)
        if order:
            ranked = rows.withColumn("write_order", F.struct(*[F.col(o) if isinstance(o, str) else o for o in order]))
            rows = latest_per_key(ranked.select(*self.columns, "write_order"), self.key, ["write_order"])
        data = rows.select(*self.columns).withColumn(WRITE_SEQ, F.lit(seq)).withColumn(TRUNCATE, F.lit(False))
        if truncate:
            marker = self.spark.range(1).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                F.lit(seq).alias(WRITE_SEQ),
                F.lit(True).alias(TRUNCATE),
            )
            data = data.unionByName(marker)
        data.write.mode("overwrite").parquet(f"{self.path}/{WRITE_ID}={write_id}")

    def upsert(self, rows: DataFrame, write_id: str | None = None, order: list[Column | str] | None = None) -> None:
        """Insert rows; a key already present is replaced.

        ``order`` names the columns that pick the winner among rows of this
        write sharing a key (greatest wins); without it such rows tie and any
        one survives.  ``write_id`` makes the write idempotent when replayed.
        """
        self._write(rows, write_id or f"w{_write_clock()}", truncate=False, order=order)

    def overwrite(self, rows: DataFrame, confirm_truncate: bool = False, write_id: str | None = None) -> None:
        """Replace the whole table with ``rows``; refuses unless truncation is confirmed."""
        if not confirm_truncate:
            raise PermissionError("overwrite replaces every row of the keyed table; pass confirm_truncate=True")
        self._write(rows, write_id or f"w{_write_clock()}", truncate=True, order=None)

    def _truncation_cut(self, stored: DataFrame) -> int:
        """Write time of the latest overwrite (-1 when none); reads ignore earlier writes."""
        row = stored.where(F.col(TRUNCATE)).agg(F.max(WRITE_SEQ).alias("cut")).first()
        return -1 if row is None or row["cut"] is None else int(row["cut"])

    def read(self) -> DataFrame:
        """The current row of every key.

        The overwrite cut is resolved first (a one-column scan that skips row
        groups without truncation markers), so the filter on ``write_seq``
        reaches the Parquet scan as a literal and files of superseded writes
        are skipped by their statistics.
        """
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.storage_schema).parquet(self.path)
        cut = self._truncation_cut(stored)
        live = stored.where(~F.col(TRUNCATE) & (F.col(WRITE_SEQ) >= F.lit(cut)))
        ordering = [F.col(v) for v in self.version] + [F.col(WRITE_SEQ), F.col(WRITE_ID)]
        ordered = live.withColumn("_order", F.struct(*ordering))
        latest = latest_per_key(ordered.select(*self.columns, "_order"), self.key, ["_order"])
        return latest.select(*self.columns)


def scan_table(spark: SparkSession, path: str, key: list[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Current rows of a keyed table: a table written by ``KeyedTable`` or a plain Parquet export."""
    probe = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    if WRITE_SEQ in probe.columns and key:
        data_schema = T.StructType([f for f in probe.schema.fields if f.name not in (WRITE_SEQ, TRUNCATE, WRITE_ID)])
        return KeyedTable(spark, path, key, data_schema).read()
    return probe
