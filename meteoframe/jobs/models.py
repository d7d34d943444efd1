"""Model jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteoframe.plans import classifier
from meteoframe.session import run_dir
from meteoframe.sources.tables import observations


def rain_tomorrow_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Next-day rain chances for labelled days from 2015 on, from a model fitted on earlier days."""
    obs = observations(spark, tables)
    path = os.path.join(run_dir(spark, "rain_model"), "model")
    classifier.fit(obs, path)
    return classifier.score(obs, path)
