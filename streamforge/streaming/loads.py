"""Loads into load-time partitions ``p_date=<yyyyMMddHHmmss>``.

A batch load stamps every row of a run with the run's start time; a finite
streaming load sends every micro-batch of one run to that run's stamp; an
endless streaming load gives each micro-batch its own stamp, the batch's
processing time.  ``p_date`` is read back as text, never as a number.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamforge.functions.stamps import load_stamp
from streamforge.sources.paths import exists
from streamforge.streaming.sinks import Trigger, foreach_batch_sink, parquet_sink, read_parquet_folder

PARTITION = "p_date"


def _await_next_second() -> None:
    time.sleep(1.0 - (time.time() % 1.0) + 0.001)


def load_batch(df: DataFrame, root: str, stamp: str | None = None) -> str:
    """Append ``df`` under ``p_date=<stamp>`` and return the stamp.

    By default the stamp is the run's start time; a run that would share its
    second with an earlier load waits for the next one.  A given stamp is used
    as it is.
    """
    value = stamp or load_stamp()
    while not stamp and exists(df.sparkSession, f"{root}/{PARTITION}={value}"):
        _await_next_second()
        value = load_stamp()
    df.withColumn(PARTITION, F.lit(value)).write.mode("append").partitionBy(PARTITION).parquet(root)
    return value


def read_load(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A load folder read back with ``p_date`` as text."""
    full = T.StructType(list(schema.fields) + [T.StructField(PARTITION, T.StringType())])
    return read_parquet_folder(spark, root, full)


def load_stream_per_run(
    stream: DataFrame, root: str, checkpoint: str, stamp: str | None = None, trigger: Trigger = None
) -> StreamingQuery:
    """Every micro-batch of this run lands under the run's single ``p_date``."""
    value = stamp or load_stamp()
    stamped = stream.withColumn(PARTITION, F.lit(value))
    return parquet_sink(stamped, root, checkpoint, trigger=trigger, partition_by=[PARTITION])


def load_stream_per_batch(
    stream: DataFrame, root: str, checkpoint: str, trigger: Trigger = "1 second"
) -> StreamingQuery:
    """Each micro-batch lands under its own ``p_date``: the UTC time, to the second, it was processed.

    Stamps have one-second resolution, so a batch that would share its
    second with the previous batch waits for the next second first; stamps
    therefore never repeat and never decrease.  A batch's stamp is logged
    under its batch id (in ``root/_batch_stamps``, a folder readers skip), so a
    replayed batch reuses its stamp and overwrites its own partition.
    """
    spark = stream.sparkSession
    stamps_root = f"{root}/_batch_stamps"
    seen = read_parquet_folder(spark, stamps_root, "p_date string, batch_id long").agg(F.max("p_date")).first()
    last = {"stamp": seen[0] if seen else None}

    def stamp_for(batch_id: int) -> str:
        logged = read_parquet_folder(spark, f"{stamps_root}/batch_id={batch_id}", "p_date string").first()
        if logged is not None:
            return logged["p_date"]
        stamp = load_stamp()
        while last["stamp"] is not None and stamp <= last["stamp"]:
            _await_next_second()
            stamp = load_stamp()
        spark.createDataFrame([(stamp,)], "p_date string").coalesce(1).write.mode("overwrite").parquet(
            f"{stamps_root}/batch_id={batch_id}"
        )
        return stamp

    def write(batch: DataFrame, batch_id: int) -> None:
        stamp = stamp_for(batch_id)
        last["stamp"] = max(stamp, last["stamp"] or stamp)
        batch.write.mode("overwrite").parquet(f"{root}/{PARTITION}={stamp}")

    return foreach_batch_sink(stream, write, checkpoint, trigger=trigger)
