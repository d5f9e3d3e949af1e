"""Prediction jobs rank held-out patients well (area under the ROC curve)."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from caremetrics import jobs


def _auc(scores, labels):
    df = scores.where("held_out").join(labels, "patient_id")
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                         metricName="areaUnderROC").evaluate(df)


def test_a1c_control_auc(spark, sf01):
    folder = sf01.replace("sf0.01", "sf0.1")
    scores = jobs.a1c_control_prediction(spark, folder)
    labels = jobs.hedis_diabetes_a1c(spark, folder).select("patient_id", F.col("numerator").cast("double").alias("label"))
    assert _auc(scores, labels) >= 0.70


def test_screening_gap_auc(spark, sf01):
    folder = sf01.replace("sf0.01", "sf0.1")
    scores = jobs.screening_gap_prediction(spark, folder)
    labels = jobs.hedis_breast_cancer_screening(spark, folder).select(
        "patient_id", (1 - F.col("numerator")).cast("double").alias("label"))
    assert _auc(scores, labels) >= 0.60
