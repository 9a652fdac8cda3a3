"""Session-level helpers: where a job keeps its checkpoints and outputs, and time zones.

Jobs never pick a machine-local folder themselves.  Every folder a job writes
(stream checkpoints, sink folders, keyed tables, models) lives under the
session's checkpoint directory (``spark.checkpoint.dir`` or the directory set
with ``SparkContext.setCheckpointDir``), which on a cluster names shared
storage.  A caller that wants a stable checkpoint passes its own ``work_dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _configured_root(spark: SparkSession) -> str | None:
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    return root or spark.conf.get("spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    On a cluster it must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); a job refuses to guess one.  In local
    mode, where the machine's disk is the only storage, an unset directory is
    set once to a fresh temporary folder.
    """
    root = _configured_root(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamforge-checkpoints-"))
        root = _configured_root(spark)
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage."
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def work_dir_for(spark: SparkSession, job: str, work_dir: str | None) -> str:
    """The caller's folder when given (stable across restarts), else a fresh one."""
    return work_dir.rstrip("/") if work_dir else new_work_dir(spark, job)


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start queries inside this block with ``partitions`` shuffle partitions.

    A stateful stream keeps the partition count of its first start in its
    checkpoint as its number of state partitions; this sizes that count per
    query without changing the session for later work.  ``None`` keeps the
    session's setting.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
