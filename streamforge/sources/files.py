"""CSV tables and streams, and schemas pinned as JSON text.

CSV text is read exactly: no trimming, an empty field reads as null, times in
``yyyy-MM-dd HH:mm:ss`` are read as UTC.  A schema inferred once from a batch
read can be saved as JSON and applied to a later stream, which never infers.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": CSV_TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Two-column text schema of the product category list.
CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_category_name_english", T.StringType()),
    ]
)


def _schema(schema: T.StructType | str) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def csv_table(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, header: bool = True
) -> DataFrame:
    """Batch read of CSV files; types come from ``schema``, or are inferred when it is None."""
    reader = spark.read.options(**CSV_OPTIONS).option("header", str(header).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(_schema(schema))
    return reader.csv(path)


def csv_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    header: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream every new CSV file of a folder once, with a declared schema.

    ``max_files_per_trigger`` admits at most that many files per micro-batch;
    ``max_bytes_per_trigger`` caps the bytes (whole files, at least one).
    """
    reader = spark.readStream.options(**CSV_OPTIONS).option("header", str(header).lower()).schema(_schema(schema))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.csv(path)


def save_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Store a schema as JSON text in a one-line text file folder."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema saved by ``save_schema``."""
    text = spark.read.text(path).first()["value"]
    return T.StructType.fromJson(json.loads(text))


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: position from 1, name and Spark SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
