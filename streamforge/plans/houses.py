"""House-price regression: split, features, ridge models, tuning, comparison, stream scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamforge.ml.features import as_array, assembler, frequency_indexer
from streamforge.ml.metrics import rmse
from streamforge.ml.split import SPLIT_SEED, train_test, with_split
from streamforge.plans.common import drain_to_parquet, job_dir
from streamforge.session import table_path
from streamforge.sources.files import csv_stream

HOUSES = "houses"
KEY = "house_id"
LABEL = "price"
# The twelve numeric house attributes, in feature order.
NUMERIC = [
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_lot",
    "floors",
    "waterfront",
    "view",
    "condition",
    "sqft_above",
    "sqft_basement",
    "yr_built",
    "yr_renovated",
]
CATEGORIES = ["city", "country"]
CATEGORY_INDICES = [f"{c}_index" for c in CATEGORIES]
REG_PARAM = 0.01
MAX_ITER = 10


def houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, HOUSES))


def ml_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every house with its MD5 bucket and train/test side."""
    return with_split(houses(spark, tables_dir).select(KEY), KEY).select(KEY, "bucket", "split")


ML_SPLIT_SQL = """
SELECT house_id, (('0x' || substr(md5('12345:' || house_id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS bucket,
       CASE WHEN ('0x' || substr(md5('12345:' || house_id::VARCHAR), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM houses
"""


def ml_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve numeric attributes packed, in order, into one feature vector; price as label."""
    packed = assembler(NUMERIC).transform(houses(spark, tables_dir))
    return packed.select(KEY, as_array("features").alias("features"), F.col(LABEL).cast("double").alias("label"))


ML_ASSEMBLE_SQL = f"""
SELECT house_id, [{', '.join(f'{c}::DOUBLE' for c in NUMERIC)}] AS features, price AS label FROM houses
"""


def ml_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and country indices of every house, fitted on the training rows only."""
    data = houses(spark, tables_dir)
    train, _ = train_test(data, KEY)
    model = frequency_indexer(CATEGORIES).fit(train)
    return model.transform(data).select(KEY, *CATEGORY_INDICES)


def _index_sql(col: str) -> str:
    return f"""
{col}_labels AS (
  SELECT {col} AS label, row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS idx
  FROM train WHERE {col} IS NOT NULL GROUP BY {col}
)"""


ML_INDEX_SQL = f"""
WITH train AS (
  SELECT * FROM houses WHERE ('0x' || substr(md5('12345:' || house_id::VARCHAR), 1, 8))::BIGINT % 100 < 80
), {_index_sql('city')}, {_index_sql('country')}
SELECT h.house_id,
       coalesce(c.idx, (SELECT count(*) FROM city_labels))::DOUBLE AS city_index,
       coalesce(k.idx, (SELECT count(*) FROM country_labels))::DOUBLE AS country_index
FROM houses h LEFT JOIN city_labels c ON h.city = c.label LEFT JOIN country_labels k ON h.country = k.label
"""


def ridge(features_col: str = "features", elastic_net: float = 0.0, fit_intercept: bool = True) -> LinearRegression:
    """Least squares with an L2 (or elastic-net) penalty on standardised features and label."""
    return LinearRegression(
        featuresCol=features_col,
        labelCol=LABEL,
        maxIter=MAX_ITER,
        regParam=REG_PARAM,
        elasticNetParam=elastic_net,
        fitIntercept=fit_intercept,
        standardization=True,
    )


def numeric_pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[assembler(features), ridge()])


def categorical_pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[frequency_indexer(CATEGORIES), assembler(features + CATEGORY_INDICES), ridge()])


def _fit_report(
    spark: SparkSession, tables_dir: str, pipeline: Pipeline, model_path: str
) -> tuple[PipelineModel, DataFrame]:
    train, test = train_test(houses(spark, tables_dir), KEY)
    train = train.cache()
    try:
        model = pipeline.fit(train)
        model.write().overwrite().save(model_path)
        error = rmse(model.transform(test), LABEL)
        report = spark.createDataFrame(
            [(float(error), train.count(), test.count())], "rmse double, n_train bigint, n_test bigint"
        )
    finally:
        train.unpersist()
    return model, report


def house_price_ridge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ridge regression of price on the twelve numeric attributes; held-out RMSE."""
    work = job_dir(spark, "house_price_ridge", work_dir)
    _, report = _fit_report(spark, tables_dir, numeric_pipeline(NUMERIC), f"{work}/model")
    return report


def house_price_ridge_categorical(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The ridge model with city and country indices appended to the numeric features."""
    work = job_dir(spark, "house_price_ridge_categorical", work_dir)
    _, report = _fit_report(spark, tables_dir, categorical_pipeline(NUMERIC), f"{work}/model")
    return report


GRID_REG_PARAMS = [0.1, 0.01]
GRID_FIT_INTERCEPT = [False, True]
GRID_ELASTIC_NET = [0.0, 0.5, 1.0]


def tune_categorical(train: DataFrame, features: list[str] = NUMERIC) -> PipelineModel:
    """Best of the twelve-point grid on an 80/20 cut of the training rows, refitted as chosen.

    The features are the same for every setting, so they are fitted and computed once.
    """
    prepare = Pipeline(stages=[frequency_indexer(CATEGORIES), assembler(features + CATEGORY_INDICES)])
    lr = ridge()
    grid = (
        ParamGridBuilder()
        .addGrid(lr.regParam, GRID_REG_PARAMS)
        .addGrid(lr.fitIntercept, GRID_FIT_INTERCEPT)
        .addGrid(lr.elasticNetParam, GRID_ELASTIC_NET)
        .build()
    )
    fit_rows, validation = train.randomSplit([0.8, 0.2], seed=int(SPLIT_SEED))
    prepared = prepare.fit(fit_rows)
    fit_rows, validation = (prepared.transform(rows).select("features", LABEL).cache() for rows in (fit_rows, validation))
    try:
        errors = [rmse(model.transform(validation), LABEL) for model in lr.fit(fit_rows, grid)]
    finally:
        fit_rows.unpersist()
        validation.unpersist()
    best = grid[errors.index(min(errors))]
    return Pipeline(stages=[*prepare.getStages(), lr.copy(best)]).fit(train)


def house_price_tune(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The winning grid setting of the categorical model and its held-out RMSE."""
    work = job_dir(spark, "house_price_tune", work_dir)
    train, test = train_test(houses(spark, tables_dir), KEY)
    train = train.cache()
    try:
        best = tune_categorical(train)
    finally:
        train.unpersist()
    best.write().overwrite().save(f"{work}/model")
    lr_model = best.stages[-1]
    error = rmse(best.transform(test), LABEL)
    return spark.createDataFrame(
        [
            (
                float(lr_model.getRegParam()),
                bool(lr_model.getFitIntercept()),
                float(lr_model.getElasticNetParam()),
                float(error),
            )
        ],
        "reg_param double, fit_intercept boolean, elastic_net double, rmse double",
    )


WITHOUT_RENOVATION = [c for c in NUMERIC if c != "yr_renovated"]


def house_price_compare(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Held-out RMSE of five price models over one split; every fitted pipeline is saved."""
    work = job_dir(spark, "house_price_compare", work_dir)
    train, test = train_test(houses(spark, tables_dir), KEY)
    train, test = train.cache(), test.cache()
    candidates = {
        "numeric": numeric_pipeline(NUMERIC),
        "numeric_no_renovation": numeric_pipeline(WITHOUT_RENOVATION),
        "categorical": categorical_pipeline(NUMERIC),
        "categorical_no_renovation": categorical_pipeline(WITHOUT_RENOVATION),
    }
    results = []
    try:
        for name, pipeline in candidates.items():
            model = pipeline.fit(train)
            model.write().overwrite().save(f"{work}/models/{name}")
            results.append((name, float(rmse(model.transform(test), LABEL))))
        tuned = tune_categorical(train)
        tuned.write().overwrite().save(f"{work}/models/tuned")
        results.append(("tuned", float(rmse(tuned.transform(test), LABEL))))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(results, "model string, rmse double")


def score_house_stream(
    spark: SparkSession,
    model_path: str,
    csv_folder: str,
    schema: T.StructType,
    work: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score house-sale CSV files arriving in ``csv_folder`` with a saved pipeline.

    The stream reads with the pinned ``schema``, the loaded pipeline scores it
    as it stands (nothing is refitted), and ``house_id`` is carried through.
    """
    model = PipelineModel.load(model_path)
    stream = csv_stream(spark, csv_folder, schema, max_files_per_trigger=max_files_per_trigger)
    scored = model.transform(stream).select(F.col(KEY).cast("long").alias(KEY), F.col("prediction"))
    return drain_to_parquet(scored, work)
