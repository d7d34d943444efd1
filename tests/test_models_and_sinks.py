"""The next-day rain model and the JDBC sink's guards."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from meteoframe.jobs import models
from meteoframe.sources.jdbc import append_jdbc


def test_classifier_scores_later_days_well(spark, tables):
    out = models.rain_tomorrow_classifier(spark, tables)
    assert out.columns == ["location", "date", "raintomorrow", "p_rain"]
    obs = spark.read.parquet(os.path.join(tables, "observations.parquet"))
    later = obs.where((F.col("date") >= "2015-01-01") & F.col("raintomorrow").isin("Yes", "No")).count()
    assert out.count() == later
    assert out.where((F.col("p_rain") < 0) | (F.col("p_rain") > 1) | F.col("p_rain").isNull()).count() == 0
    labelled = out.withColumn("label", (F.col("raintomorrow") == "Yes").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_rain", labelCol="label").evaluate(labelled)
    assert auc >= 0.75


def test_jdbc_append_rejects_unknown_columns_before_connecting(spark):
    df = spark.createDataFrame([("A", "x")], "location string, note string")
    with pytest.raises(ValueError):
        append_jdbc(df, "jdbc:none://nowhere", "t", {})
