"""Water-potability classification: fills, scaling, logistic model, batch and stream scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamforge.ml.features import (
    as_array,
    assembler,
    fill_and_keep_complete,
    fill_values,
    median_imputer,
    std_scaler,
)
from streamforge.ml.metrics import balanced_accuracy, roc_auc
from streamforge.ml.split import train_test
from streamforge.operators.keyed import KeyedTable
from streamforge.plans.common import job_dir
from streamforge.session import table_path
from streamforge.sources.files import csv_stream
from streamforge.streaming.sinks import drain, foreach_batch_sink, stream_write_id

WATER = "water_samples"
KEY = "sample_id"
LABEL = "Potability"
# The nine measurements, in table order.
FEATURES = [
    "ph",
    "Hardness",
    "Solids",
    "Chloramines",
    "Sulfate",
    "Conductivity",
    "Organic_carbon",
    "Trihalomethanes",
    "Turbidity",
]
# Fixed fill values for the three measurements that are often missing.
FILL = {"ph": 7.04, "Sulfate": 333.0, "Trihalomethanes": 66.6}
REG_PARAM = 0.01
MAX_ITER = 10


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, WATER))


def ml_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing (null or NaN) pH, sulfate and trihalomethanes filled with fixed values."""
    return fill_values(samples(spark, tables_dir), FILL)


def _fill_sql(c: str) -> str:
    if c in FILL:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {FILL[c]} ELSE {c} END AS {c}"
    return c


ML_FILL_SQL = f"SELECT sample_id, {', '.join(_fill_sql(c) for c in FEATURES)}, Potability FROM water_samples"


def ml_fill_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate training medians of pH, sulfate and trihalomethanes, one row per column."""
    train, _ = train_test(samples(spark, tables_dir), KEY)
    columns = list(FILL)
    surrogates = median_imputer(columns).fit(train).surrogateDF
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return surrogates.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, fill_value)")


def preparation(columns: list[str]) -> Pipeline:
    """Fill, keep complete rows, assemble and scale: the stages saved with the model."""
    return Pipeline(
        stages=[fill_and_keep_complete(columns, FILL, FEATURES), assembler(FEATURES), std_scaler()]
    )


def ml_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine filled features divided by their training standard deviations."""
    data = samples(spark, tables_dir)
    train, _ = train_test(data, KEY)
    model = preparation(data.columns).fit(train)
    return model.transform(data).select(KEY, as_array("features_sc").alias("features_sc"))


def classifier_pipeline(columns: list[str]) -> Pipeline:
    logistic = LogisticRegression(
        featuresCol="features_sc", labelCol=LABEL, maxIter=MAX_ITER, regParam=REG_PARAM, fitIntercept=True
    )
    return Pipeline(stages=preparation(columns).getStages() + [logistic])


def train_classifier(spark: SparkSession, tables_dir: str, model_path: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Split first, then fit fill, scaler and model on training rows; save the whole pipeline."""
    data = samples(spark, tables_dir)
    train, test = train_test(data, KEY)
    model = classifier_pipeline(data.columns).fit(train)
    model.write().overwrite().save(model_path)
    return model, train, test


def water_potability_train(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Score-based ROC AUC and balanced accuracy of the potability classifier on held-out rows."""
    work = job_dir(spark, "water_potability_train", work_dir)
    model, train, test = train_classifier(spark, tables_dir, f"{work}/model")
    scored = model.transform(test).cache()
    try:
        auc = roc_auc(scored, LABEL)
        balanced = balanced_accuracy(scored, LABEL)
        n_test = scored.count()
    finally:
        scored.unpersist()
    n_train = model.stages[0].transform(train).count()
    return spark.createDataFrame(
        [(float(auc), float(balanced), int(n_train), int(n_test))],
        "auc double, balanced_accuracy double, n_train bigint, n_test bigint",
    )


def scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Scores of a saved classifier with vectors turned into arrays."""
    scored = model.transform(rows)
    return scored.select(
        F.col(KEY).cast("long").alias(KEY),
        F.col(LABEL).cast("int").alias("label"),
        as_array("rawPrediction").alias("rawprediction"),
        as_array("features_sc").alias("features_sc"),
        as_array("probability").alias("probability"),
        F.col("prediction"),
    )


def water_potability_batch_scoring(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Held-out samples scored in one batch by the saved classifier, true label beside each score."""
    work = job_dir(spark, "water_potability_batch_scoring", work_dir)
    _, _, test = train_classifier(spark, tables_dir, f"{work}/model")
    model = PipelineModel.load(f"{work}/model")
    scored = scores(model, test)
    return scored.select(KEY, "label", F.col("probability")[1].alias("probability_1"), "prediction")


PREDICTION_COLUMNS = [KEY, "rawprediction", "features_sc", "probability", "prediction"]


def score_water_stream(
    spark: SparkSession,
    model_path: str,
    csv_folder: str,
    schema: T.StructType,
    work: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score water-sample CSV files as they arrive; upsert scores into the keyed table ``predictions``.

    The saved pipeline is loaded once and applied to the stream as it stands,
    so a row's score does not depend on its micro-batch.  Each micro-batch is
    one keyed write, rewritten when the batch is replayed.
    """
    model = PipelineModel.load(model_path)
    stream = csv_stream(spark, csv_folder, schema, max_files_per_trigger=max_files_per_trigger)
    scored = scores(model, stream).select(*PREDICTION_COLUMNS)
    table = KeyedTable(spark, f"{work}/predictions", [KEY], scored.schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, write_id=stream_write_id(f"{work}/checkpoint", batch_id))

    drain(foreach_batch_sink(scored, upsert, f"{work}/checkpoint"))
    return table.read()
