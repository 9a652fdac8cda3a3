"""File loads: the category CSV into load-time partitions, and paced house-sale CSV streams.

These jobs take the folder their CSV files arrive in, so the same code serves
a landing folder on shared storage and a folder a test fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamforge.plans.common import drain_to_parquet, job_dir
from streamforge.sources.files import CATEGORY_SCHEMA, csv_stream, csv_table, load_schema, save_schema, schema_rows
from streamforge.streaming.loads import load_batch, load_stream_per_batch, load_stream_per_run, read_load
from streamforge.streaming.sinks import drain, foreach_batch_sink, read_batch_log, write_batch_partition


def category_batch_load(
    spark: SparkSession, csv_folder: str, stamp: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Batch-load the category CSV under ``p_date=<run start>`` and read the load back."""
    root = f"{job_dir(spark, 'category_batch_load', work_dir)}/categories"
    load_batch(csv_table(spark, csv_folder, CATEGORY_SCHEMA), root, stamp)
    return read_load(spark, root, CATEGORY_SCHEMA)


def category_stream_load_per_run(
    spark: SparkSession,
    csv_folder: str,
    stamp: str | None = None,
    max_files_per_trigger: int | None = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Drain a folder of category CSV files as a finite stream under the run's one ``p_date``.

    Waits for the last micro-batch to commit; a rerun on the same
    ``work_dir`` resumes from its checkpoint and adds nothing.
    """
    work = job_dir(spark, "category_stream_load_per_run", work_dir)
    stream = csv_stream(spark, csv_folder, CATEGORY_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    drain(load_stream_per_run(stream, f"{work}/categories", f"{work}/checkpoint", stamp))
    return read_load(spark, f"{work}/categories", CATEGORY_SCHEMA)


def category_stream_load_per_batch(
    spark: SparkSession,
    csv_folder: str,
    trigger: str = "1 second",
    work_dir: str | None = None,
    stop_when_idle: bool = True,
) -> DataFrame:
    """Follow a folder of category CSV files, one file per trigger, one ``p_date`` per micro-batch.

    The stream runs until stopped; here it is stopped once every present file
    is processed.  A restart on the same ``work_dir`` resumes from its
    checkpoint.
    """
    work = job_dir(spark, "category_stream_load_per_batch", work_dir)
    stream = csv_stream(spark, csv_folder, CATEGORY_SCHEMA, max_files_per_trigger=1)
    stream = stream.withColumn("source_file", F.col("_metadata.file_name"))
    query = load_stream_per_batch(stream, f"{work}/categories", f"{work}/checkpoint", trigger=trigger)
    if stop_when_idle:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    schema = T.StructType(list(CATEGORY_SCHEMA.fields) + [T.StructField("source_file", T.StringType())])
    loaded = read_load(spark, f"{work}/categories", schema)
    return loaded.select(*CATEGORY_SCHEMA.fieldNames(), "p_date", "source_file")


# Declared schema of the house-sale CSV files, in file order.
HOUSE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("bedrooms", T.DoubleType()),
        T.StructField("bathrooms", T.DoubleType()),
        T.StructField("sqft_living", T.IntegerType()),
        T.StructField("sqft_lot", T.IntegerType()),
        T.StructField("floors", T.DoubleType()),
        T.StructField("waterfront", T.IntegerType()),
        T.StructField("view", T.IntegerType()),
        T.StructField("condition", T.IntegerType()),
        T.StructField("sqft_above", T.IntegerType()),
        T.StructField("sqft_basement", T.IntegerType()),
        T.StructField("yr_built", T.IntegerType()),
        T.StructField("yr_renovated", T.IntegerType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("statezip", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)


def csv_stream_paced(
    spark: SparkSession, csv_folder: str, files_per_trigger: int = 1, work_dir: str | None = None
) -> DataFrame:
    """Stream house-sale CSV files one file per micro-batch into a batch function.

    The batch function stores each batch's rows under its batch id, replacing
    the rows of a replayed batch.
    """
    work = job_dir(spark, "csv_stream_paced", work_dir)
    out = f"{work}/batches"
    stream = csv_stream(spark, csv_folder, HOUSE_CSV_SCHEMA, max_files_per_trigger=files_per_trigger)
    rows = stream.select("house_id", "city", "price")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, batch_id)

    drain(foreach_batch_sink(rows, store, f"{work}/checkpoint"))
    return read_batch_log(spark, out, rows.schema)


def csv_inferred_pinned(spark: SparkSession, csv_folder: str, work_dir: str | None = None) -> DataFrame:
    """Infer the house CSV schema once, pin it as JSON, and stream the files with it.

    Returns the streamed table's schema, one row per column; the streamed rows
    are kept in ``work_dir/rows``.
    """
    work = job_dir(spark, "csv_inferred_pinned", work_dir)
    inferred = csv_table(spark, csv_folder).schema
    save_schema(spark, inferred, f"{work}/schema")
    pinned = load_schema(spark, f"{work}/schema")
    stream = csv_stream(spark, csv_folder, pinned)
    drain_to_parquet(stream, f"{work}/rows")
    return schema_rows(spark, stream.schema)
