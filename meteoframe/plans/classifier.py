"""Next-day rain model: a Spark ML pipeline fitted on earlier days and used
to score later ones.

Features are the day's own measurements (missing values imputed with the
training mean, plus a missing-value indicator each), the rain-today flag,
the three wind directions and the calendar month. The label is never a
feature. Training and scoring are distributed Spark ML stages; the fitted
pipeline is saved so scoring can run later from the saved copy."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.schema import MEASURE_COLUMNS
from meteoframe.session import dealt_out

SPLIT_DATE = dt.date(2015, 1, 1)
DIRECTION_COLUMNS = ["windgustdir", "winddir9am", "winddir3pm"]


def labelled(observations: DataFrame) -> DataFrame:
    """Rows with a date and a label exactly ``Yes`` or ``No``."""
    return observations.where(F.col("date").isNotNull() & F.col("raintomorrow").isin("Yes", "No"))


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        (F.col("raintomorrow") == "Yes").cast("double").alias("label"),
        F.when(F.lower(F.trim("raintoday")) == "yes", 1.0).when(F.lower(F.trim("raintoday")) == "no", 0.0)
         .alias("f_raintoday"),
        F.month("date").cast("string").alias("f_month"),
        *[F.col(c).isNull().cast("double").alias(f"m_{c}") for c in MEASURE_COLUMNS],
        *[F.coalesce(F.upper(F.trim(c)), F.lit("NONE")).alias(f"d_{c}") for c in DIRECTION_COLUMNS],
    )


def _feature_stages() -> Pipeline:
    numeric = [*MEASURE_COLUMNS, "f_raintoday"]
    imputed = [f"i_{c}" for c in numeric]
    cats = [*[f"d_{c}" for c in DIRECTION_COLUMNS], "f_month"]
    indexed = [f"x_{c}" for c in cats]
    encoded = [f"o_{c}" for c in cats]
    return Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=cats, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, *[f"m_{c}" for c in MEASURE_COLUMNS], *encoded],
                        outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
    ])


def fit(observations: DataFrame, model_path: str, split: dt.date = SPLIT_DATE) -> PipelineModel:
    """Fit on labelled rows dated before ``split`` and save the model.

    The regression keeps all features and reads them in every iteration. They take far
    more room than the rows in their file, so rows are dealt out before it."""
    rows = labelled(observations).where(F.col("date") < F.lit(split))
    features = _feature_stages().fit(_features(rows))
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    learned = regression.fit(features.transform(_features(dealt_out(rows, observations.count()))).select("features", "label"))
    model = PipelineModel([*features.stages, learned])
    model.write().overwrite().save(model_path)
    return model


def score(observations: DataFrame, model_path: str, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Chance of rain tomorrow for every labelled row dated on or after ``split``."""
    model = PipelineModel.load(model_path)
    later = _features(labelled(observations).where(F.col("date") >= F.lit(split)))
    return (model.transform(later)
                 .select("location", "date", "raintomorrow",
                         vector_to_array("probability")[1].alias("p_rain")))
