"""The rate source: ``(timestamp, value)`` rows with ``value`` counting from 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.functions.stamps import multiple_flag


def rate_stream(spark: SparkSession, rows_per_second: int = 1, repeatable: bool = False) -> DataFrame:
    """A generated stream; ``repeatable`` uses one fixed batch size per micro-batch instead of the clock."""
    if repeatable:
        return (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", str(rows_per_second))
            .load()
        )
    return spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()


def even_values(df: DataFrame, divisor: int = 2, flag_every: int = 10) -> DataFrame:
    """Keep multiples of ``divisor``; flag multiples of ``flag_every`` as the text 'true'."""
    kept = df.where(F.col("value") % F.lit(divisor) == 0)
    return kept.withColumn("is_jubilee", multiple_flag("value", flag_every))
