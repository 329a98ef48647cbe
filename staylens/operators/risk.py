"""A learned 30-day readmission risk for discharged stays.

Features are known at discharge: age band, gender, insurance, department
type, length of stay, discharge month, and the number of the patient's
admissions in the year before this one. The model is Spark ML's logistic
regression, trained and applied as distributed DataFrame stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import day_number
from staylens.session import write_stage

CATEGORICAL = ("age_group", "gender", "insurance_type", "department_type")


def with_prior_admissions(stays: DataFrame, days: int = 365) -> DataFrame:
    """Add ``prior_admissions``: admissions of the same patient in [admit - days, admit).

    The number depends on the patient and the day alone. So admissions are first counted per day,
    and the window then holds one row per day and not one per stay.
    """
    by_day = stays.where(F.col("admit_date").isNotNull()).groupBy("patient_id", "admit_date").agg(F.count(F.lit(1)).alias("_admissions"))
    year = Window.partitionBy("patient_id").orderBy(day_number("admit_date")).rangeBetween(-days, -1)
    before = by_day.select(
        F.col("patient_id").alias("_patient"), F.col("admit_date").alias("_day"), F.sum("_admissions").over(year).alias("_before")
    )
    joined = stays.join(before, F.col("patient_id").eqNullSafe(F.col("_patient")) & (F.col("admit_date") == F.col("_day")), "left")
    return joined.withColumn("prior_admissions", F.coalesce("_before", F.lit(0))).drop("_patient", "_day", "_before")


def risk_features(wide: DataFrame) -> DataFrame:
    discharged = wide.where(F.col("discharge_date").isNotNull()).select(
        "encounter_id", "patient_id", "admit_date", "discharge_date", *CATEGORICAL, "length_of_stay_days", "readmission_30d_flag"
    )
    # Stored once, as stays are read both to count admissions and to receive the counts.
    rows = with_prior_admissions(write_stage(discharged, "discharged-stays"))
    return rows.select(
        "encounter_id",
        "discharge_date",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce("length_of_stay_days", F.lit(0)), F.lit(0)).cast("double")).alias("los_log"),
        F.log1p(F.col("prior_admissions").cast("double")).alias("prior_log"),
        F.month("discharge_date").cast("double").alias("discharge_month"),
        F.col("readmission_30d_flag").cast("double").alias("label"),
    )


def readmission_risk_scores(
    wide: DataFrame, train_before: str = "2025-07-01", score_from: str = "2025-07-01", score_to: str = "2025-11-30"
) -> DataFrame:
    # Materialised once: the optimizer's iterations reread it many times.
    features = write_stage(risk_features(wide), "risk-features")
    d = F.col("discharge_date")
    train = features.where(d < F.lit(train_before).cast("date"))
    score = features.where((d >= F.lit(score_from).cast("date")) & (d <= F.lit(score_to).cast("date")))
    stages = [StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(
        VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["los_log", "prior_log"], outputCol="features")
    )
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("encounter_id", vector_to_array("probability")[1].alias("risk_score"))
