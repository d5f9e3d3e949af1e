"""Predicting measure outcomes from earlier history, for early outreach.

Features come only from rows dated before a feature cutoff plus demographics; labels are
the measure's outcome on the measurement date.  Patients whose id ends in hex digit 0 or 1
are held out from training so the model is evaluated on patients it never saw.  Models
are Spark ML logistic regressions, trained and applied on the cluster.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.dates import age_in_years, ntz_lit
from caremetrics.functions.text import plain_number
from caremetrics.operators.latest import latest_per_key
from caremetrics.plans.evidence import is_a1c_lab
from caremetrics.plans.measures import hedis_breast_cancer_screening, hedis_diabetes_a1c

LABEL_AS_OF = date(2025, 12, 31)


def held_out() -> F.Column:
    return F.lower(F.substring(F.col("patient_id"), -1, 1)).isin("0", "1")


def _score(frame: DataFrame, features: list[str], label: str) -> DataFrame:
    imputed = [f"{c}_filled" for c in features]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(frame.where(~F.col("held_out")))
    scored = model.transform(frame)
    return scored.select("patient_id", vector_to_array("probability")[1].cast("double").alias("score"),
                         "held_out")


def a1c_control_prediction(patients: DataFrame, diagnoses: DataFrame, lab_results: DataFrame,
                           as_of=LABEL_AS_OF, feature_cutoff=date(2025, 1, 1)) -> DataFrame:
    """Score each diabetes-measure patient's chance of A1c control in the measurement year."""
    measure = hedis_diabetes_a1c(patients, diagnoses, lab_results, as_of)
    cutoff = ntz_lit(feature_cutoff)
    prior = (lab_results.where(is_a1c_lab() & (F.col("result_date") < cutoff) & F.col("patient_id").isNotNull())
             .select("patient_id", "result_date", "lab_result_id", plain_number(F.col("result_value")).alias("v")))
    history = prior.groupBy("patient_id").agg(
        F.avg("v").alias("mean_a1c"), F.count("v").alias("a1c_tests"),
        F.avg(F.when(F.col("v") < 8.0, 1.0).when(F.col("v").isNotNull(), 0.0)).alias("share_controlled"))
    last = (latest_per_key(prior.where(F.col("v").isNotNull()), ["patient_id"], ["result_date", "lab_result_id"], ["v"])
            .select("patient_id", F.col("v").alias("last_a1c")))
    frame = (measure.select("patient_id", "age_years", F.col("numerator").cast("double").alias("label"))
             .join(patients.select("patient_id", "gender"), "patient_id", "left")
             .join(history, "patient_id", "left").join(last, "patient_id", "left")
             .select("patient_id", "label", held_out().alias("held_out"),
                     F.col("age_years").cast("double").alias("age"),
                     (F.col("gender") == codes.FEMALE).cast("double").alias("female"),
                     F.col("mean_a1c").cast("double"), F.col("last_a1c").cast("double"),
                     F.coalesce("a1c_tests", F.lit(0)).cast("double").alias("a1c_tests"),
                     F.col("share_controlled").cast("double")))
    features = ["age", "female", "mean_a1c", "last_a1c", "a1c_tests", "share_controlled"]
    return _score(frame, features, "label")


def screening_gap_prediction(patients: DataFrame, procedures: DataFrame, encounters: DataFrame,
                             as_of=LABEL_AS_OF, feature_cutoff=date(2024, 1, 1)) -> DataFrame:
    """Score each eligible woman's chance of lacking a current mammography on `as_of`."""
    measure = hedis_breast_cancer_screening(patients, procedures, as_of)
    cutoff = ntz_lit(feature_cutoff)
    mammo = (procedures.where(F.col("procedure_code").isin(*codes.MAMMOGRAPHY_CODES)
                              & (F.col("procedure_date") < cutoff) & F.col("patient_id").isNotNull())
             .groupBy("patient_id")
             .agg(F.count(F.lit(1)).alias("screenings"),
                  F.max("procedure_date").alias("_last")))
    mammo = mammo.select("patient_id", "screenings",
                         (F.timestamp_diff("DAY", F.col("_last"), cutoff)).cast("double").alias("days_since"))
    visits = (encounters.where((F.col("admission_date") < cutoff) & F.col("patient_id").isNotNull())
              .groupBy("patient_id").agg(F.count_distinct("encounter_id").alias("visits")))
    frame = (measure.select("patient_id", "date_of_birth", (1 - F.col("numerator")).cast("double").alias("label"))
             .join(mammo, "patient_id", "left").join(visits, "patient_id", "left")
             .select("patient_id", "label", held_out().alias("held_out"),
                     age_in_years(F.col("date_of_birth"), feature_cutoff).cast("double").alias("age"),
                     F.coalesce("screenings", F.lit(0)).cast("double").alias("screenings"),
                     F.col("days_since"),
                     F.col("days_since").isNull().cast("double").alias("never_screened"),
                     F.coalesce("visits", F.lit(0)).cast("double").alias("visits")))
    features = ["age", "screenings", "days_since", "never_screened", "visits"]
    return _score(frame, features, "label")
