"""Repeatable train/test split by row key.

A row's bucket is the first 8 hex digits of MD5('<seed>:<key>') read as an
integer, modulo 100; buckets below the training share go to training.  The
split depends on the key only, never on row order or partitioning, so a
re-run, a restart or a different cluster size puts every row on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = "12345"
TRAIN_PERCENT = 80


def split_bucket(key: str | Column, seed: str = SPLIT_SEED) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(100)).cast("int")


def with_split(df: DataFrame, key: str, seed: str = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' or 'test') columns."""
    bucketed = df.withColumn("bucket", split_bucket(key, seed))
    return bucketed.withColumn(
        "split", F.when(F.col("bucket") < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))
    )


def train_test(df: DataFrame, key: str, seed: str = SPLIT_SEED, train_percent: int = TRAIN_PERCENT):
    """The training and test rows of ``df`` (columns unchanged)."""
    bucket = split_bucket(key, seed)
    return df.where(bucket < F.lit(train_percent)), df.where(bucket >= F.lit(train_percent))
