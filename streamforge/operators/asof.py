"""As-of join: each row with the change of its key that was in force at its time.

Time is cut into buckets.  The changes of a key within one bucket are kept as one
sorted list, headed by the last change before it, and rows meet the list of their
own key and bucket.  So no row is compared with all changes of its key, and a key
with very many rows is split by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    change_time: str,
    found: str = "in_force",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """``rows`` with the struct ``found``: the latest of ``changes`` of their ``key`` at or before ``time_col``.

    ``found`` has the columns of ``changes`` without the key and is null where there
    is no such change or no key.  A change without a time is in force from the
    beginning.  A key may have one change per instant, and one without a time;
    settle ties before.
    """
    bucket = lambda t: F.floor(F.unix_seconds(F.col(t)) / F.lit(bucket_seconds))
    values = [F.col(c) for c in changes.columns if c not in (key, change_time)]
    # the time comes first, so lists are sorted by it, with the change that has none at their head
    listed = (
        changes.where(F.col(key).isNotNull())
        .select(F.col(key), F.coalesce(bucket(change_time), F.lit(-(1 << 62))).alias("_bucket"), F.struct(F.col(change_time), *values).alias("_change"))
        .groupBy(key, "_bucket").agg(F.array_sort(F.collect_list("_change")).alias("_changes"))
    )
    placed = rows.withColumn("_bucket", bucket(time_col))
    asked = placed.where(F.col(key).isNotNull()).select(key, "_bucket").distinct()
    before = F.last(F.try_element_at("_changes", F.lit(-1)), ignorenulls=True).over(
        Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    empty = F.array().cast(listed.schema["_changes"].dataType)
    known = asked.join(listed, [key, "_bucket"], "full").select(
        key, "_bucket", F.concat(F.when(before.isNotNull(), F.array(before)).otherwise(empty), F.coalesce("_changes", empty)).alias("_known")
    )
    in_force = F.filter("_known", lambda change: change[change_time].isNull() | (change[change_time] <= F.col(time_col)))
    joined = placed.join(known, [key, "_bucket"], "left")
    return joined.select(*[F.col(c) for c in rows.columns], F.try_element_at(in_force, F.lit(-1)).alias(found))
