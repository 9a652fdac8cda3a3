"""Held-out metrics computed by distributed aggregations."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse").evaluate(predictions)


def roc_auc(predictions: DataFrame, label: str, score: str = "probability") -> float:
    """Area under the ROC curve of rows ranked by score; tied scores count half.

    ``numBins=0`` keeps every distinct score as a curve point, so the area is
    exact rather than down-sampled.
    """
    evaluator = BinaryClassificationEvaluator(
        labelCol=label, rawPredictionCol=score, metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(predictions.withColumn(label, F.col(label).cast("double")))


def balanced_accuracy(predictions: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Mean of the true-positive and true-negative rates of 0/1 predictions."""
    rates = predictions.groupBy(label).agg(
        F.avg((F.col(prediction) == F.col(label).cast("double")).cast("double")).alias("rate")
    )
    row = rates.agg(F.avg("rate").alias("b")).first()
    return float(row["b"])
