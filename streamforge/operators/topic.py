"""Topic statistics over the message envelope, as an offset tool reports them.

Rows equal in (topic, partition, offset) are copies of one message; the
statistics count each message once.  All statistics aggregate partially
before the shuffle, so a partition holding most of the messages still spreads
its work over every input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per retained message: landed copies collapse to one."""
    return messages.dropDuplicates(MESSAGE_KEY)


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Earliest offset, end offset (largest + 1) and retained messages per partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + F.lit(1)).alias("end_offset"),
        F.count_distinct("offset").alias("retained"),
    )


def topic_sizes(messages: DataFrame) -> DataFrame:
    """Sum of partition end offsets next to the retained and landed counts.

    The sum overcounts once retention has expired old messages; ``retained``
    is the true number of distinct messages, ``landed_rows`` counts copies too.
    """
    per_partition = messages.groupBy("topic", "partition").agg(
        (F.max("offset") + F.lit(1)).alias("end_offset"),
        F.count_distinct("offset").alias("retained"),
        F.count(F.lit(1)).alias("landed_rows"),
    )
    return per_partition.groupBy("topic").agg(
        F.sum("end_offset").alias("sum_end_offsets"),
        F.sum("retained").alias("retained"),
        F.sum("landed_rows").alias("landed_rows"),
    )
