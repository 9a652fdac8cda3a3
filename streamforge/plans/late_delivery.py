"""Late deliveries foreseen: a classifier of orders handed to the carrier, and its scores for orders on their way."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.functions.orders import ORDER_FIELDS, decode_orders, parse_utc_time, utc_date
from streamforge.ml.features import as_array, assembler
from streamforge.ml.metrics import roc_auc
from streamforge.ml.split import train_test
from streamforge.operators.keyed import KeyedTable
from streamforge.plans.common import job_dir, order_table
from streamforge.plans.order_checks import CLOSED
from streamforge.sources.paths import exists

FEATURES = ["hours_to_approval", "hours_to_carrier", "hours_to_estimate", "purchase_hour"]
TIMES = ["purchased", "approved", "carried", "delivered", "estimated"]
POSITION = ["timestamp", "partition", "offset"]


def _timed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages with their five times, as read from the payload, and their position."""
    decoded = decode_orders(order_table(spark, tables_dir), fields=["order_id", "order_status", *ORDER_FIELDS[3:]])
    times = [parse_utc_time(field).alias(name) for field, name in zip(ORDER_FIELDS[3:], TIMES, strict=True)]
    return decoded.where(F.col("order_id").isNotNull()).select("order_id", "order_status", *times, F.struct(*POSITION).alias("position"))


def _with_features(orders: DataFrame) -> DataFrame:
    """What is known when the carrier takes an order."""
    hours = lambda later: (F.unix_micros(later) - F.unix_micros("purchased")) / F.lit(3_600_000_000.0)
    hour = F.pmod(F.floor(F.unix_seconds("purchased") / 3600), F.lit(24)).cast("double")
    return orders.withColumns(dict(zip(FEATURES, [hours("approved"), hours("carried"), hours("estimated"), hour], strict=True)))


def delivery_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered order with readable times: features, and label 1 if it came after the estimated day.

    The times are those of the order's latest delivered message.
    """
    delivered = _timed_orders(spark, tables_dir).where(F.col("order_status") == "delivered")
    latest = delivered.groupBy("order_id").agg(F.max_by(F.struct(*TIMES), "position").alias("times")).select("order_id", "times.*")
    late = (utc_date("delivered") > utc_date("estimated")).cast("double")
    return _with_features(latest.dropna(subset=TIMES)).select("order_id", *FEATURES, late.alias("label"))


def train_late_delivery(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Fit on the training orders and save the whole pipeline; returns the result row of ``late_delivery_train``."""
    examples = delivery_examples(spark, tables_dir).persist()
    try:
        train, test = train_test(examples, "order_id")
        counts = [{row["label"]: row["count"] for row in part.groupBy("label").count().collect()} for part in (train, test)]
        auc = None
        if counts[0]:
            logistic = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, tol=1e-10, regParam=0.01, fitIntercept=True)
            model = Pipeline(stages=[assembler(FEATURES), logistic]).fit(train)
            model.write().save(model_path)
            if all(len(found) == 2 for found in counts):
                auc = float(roc_auc(model.transform(test), "label"))
    finally:
        examples.unpersist()
    n_late = sum(int(found.get(1.0, 0)) for found in counts)
    return spark.createDataFrame(
        [(auc, *(int(sum(found.values())) for found in counts), n_late)], "auc double, n_train bigint, n_test bigint, n_late bigint"
    )


def late_delivery_train(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """How well a logistic classifier foresees late deliveries on held-out orders.

    ``auc`` is null if the training or the held-out orders are all on time or all late.
    """
    return train_late_delivery(spark, tables_dir, f"{job_dir(spark, 'late_delivery_train', work_dir)}/model")


def score_orders_in_transit(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """The probability of a late delivery for every order that is shipped and not closed.

    The saved pipeline is used as it is.  The probability is null if there is no
    model, or if it was trained on orders that were all on time or all late.
    """
    says = lambda *statuses: F.coalesce(F.lower(F.trim(F.col("order_status"))).isin(*statuses), F.lit(False))
    orders = _timed_orders(spark, tables_dir).groupBy("order_id").agg(
        F.bool_or(says(*CLOSED)).alias("closed"),
        F.max_by(F.struct(*TIMES), F.when(says("shipped"), F.col("position"))).alias("times"),
    )
    moving = orders.where(~F.col("closed") & F.col("times").isNotNull()).select("order_id", "times.*")
    rows = _with_features(moving.dropna(subset=[name for name in TIMES if name != "delivered"]))
    probability = F.lit(None).cast("double")
    if exists(spark, model_path):
        model = PipelineModel.load(model_path)
        rows = model.transform(rows)
        # with one label only, the intercept is infinite and says nothing
        if math.isfinite(model.stages[-1].intercept):
            probability = as_array("probability")[1]
    return rows.select("order_id", utc_date("estimated").alias("estimated_date"), probability.alias("late_probability"))


def late_delivery_risk(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Orders on their way with the risk of a late delivery, kept in a table keyed by order for customer service."""
    work = job_dir(spark, "late_delivery_risk", work_dir)
    train_late_delivery(spark, tables_dir, f"{work}/model")
    scores = score_orders_in_transit(spark, tables_dir, f"{work}/model")
    table = KeyedTable(spark, f"{work}/risks", ["order_id"], scores.schema)
    table.upsert(scores)
    return table.read()
