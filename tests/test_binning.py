"""Equal-width humidity bins and rain probability against pandas.cut."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from meteoframe.jobs import dashboard
from plain_bins import plain_probability


def check_probability(got: pd.DataFrame, frame: pd.DataFrame) -> None:
    got = got.sort_values("bin")
    expected = plain_probability(frame)
    assert list(got["bin"]) == [1, 2, 3, 4, 5]
    assert list(got["humidity_level"]) == [str(x) for x in pd.cut(frame["humidity3pm"], 5).cat.categories]
    assert list(got["n"]) == [n for n, _ in expected]
    np.testing.assert_allclose(got["rain_probability_pct"].astype(float), [np.nan if x is None else x for _, x in expected])


def test_rain_probability_matches_pandas(spark, tables):
    obs = pd.read_parquet(f"{tables}/observations.parquet")
    check_probability(dashboard.rain_probability(spark, tables).toPandas(), obs[obs["date"].notna()])


def test_humidity_bins_match_pandas_per_row(spark, tables):
    obs = pd.read_parquet(f"{tables}/observations.parquet")
    s = obs[obs["date"].notna()]
    want = pd.cut(s["humidity3pm"], bins=5).astype(str).where(s["humidity3pm"].notna(), None)
    got = dashboard.humidity_bins(spark, tables).toPandas()
    assert len(got) == len(s)
    assert got["humidity_level"].value_counts(dropna=False).to_dict() == want.value_counts(dropna=False).to_dict()
    assert got.loc[got["humidity3pm"].isna(), "bin"].isna().all()


def test_per_location_bins_match_pandas(spark, tables):
    obs = pd.read_parquet(f"{tables}/observations.parquet")
    s = obs[obs["date"].notna() & obs["location"].notna()]
    got = dashboard.rain_probability_by_location(spark, tables).toPandas()
    for loc, frame in s.groupby("location"):
        mine = got[got["location"] == loc]
        if frame["humidity3pm"].notna().sum() == 0:
            assert mine.empty
        else:
            check_probability(mine, frame)


def test_per_season_bins_match_pandas(spark, tables):
    obs = pd.read_parquet(f"{tables}/observations.parquet")
    s = obs[obs["date"].notna()].copy()
    month = pd.to_datetime(s["date"]).dt.month
    s["season"] = month.map({12: "Summer", 1: "Summer", 2: "Summer", 3: "Autumn", 4: "Autumn", 5: "Autumn",
                             6: "Winter", 7: "Winter", 8: "Winter", 9: "Spring", 10: "Spring", 11: "Spring"})
    got = dashboard.rain_probability_by_season(spark, tables).toPandas()
    for season, frame in s.groupby("season"):
        check_probability(got[got["season"] == season], frame)


# Small rows built for the test: bin edges, an empty bin, a single-valued slice.
EDGE_ROWS = [
    ("2019-12-31", "A", 0.0, "No"), ("2020-01-01", "A", 20.0, "Yes"), ("2020-02-29", "B", 21.0, None),
    ("2020-03-01", "B", 40.0, "Yes"), ("2020-06-01", "C", 100.0, "Yes"), ("2020-08-31", "D", 80.0, "No"),
    ("2020-09-01", "E", None, "Yes"), ("2020-11-30", "F", 81.0, "No"), ("2021-05-31", "G", 90.0, "No"),
    ("2020-07-01", None, 18.0, "Yes"),
]


def edge_frame(spark):
    rows = [(dt.date.fromisoformat(d), loc, h, rt) for d, loc, h, rt in EDGE_ROWS]
    return spark.createDataFrame(rows, "date date, location string, humidity3pm double, raintomorrow string")
