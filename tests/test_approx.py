"""Approximate summaries stay within their stated error of the exact answers."""

import os

import numpy as np
import pandas as pd

from meteoframe.jobs import quality


def dated(tables):
    obs = pd.read_parquet(os.path.join(tables, "observations.parquet"))
    return obs, obs[obs["date"].notna()]


def test_quantiles_within_rank_error(spark, tables):
    _, s = dated(tables)
    got = quality.approx_humidity_quantiles(spark, tables).toPandas().set_index("location")
    groups = s[s["location"].notna() & s["humidity3pm"].notna()].groupby("location")["humidity3pm"]
    assert set(got.index) == set(groups.groups)
    for loc, values in groups:
        v = np.sort(values.to_numpy())
        n = len(v)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            x = got.loc[loc, col]
            ranks = np.nonzero(v == x)[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1, (loc, col, x)


def test_distinct_locations_within_five_percent(spark, tables):
    _, s = dated(tables)
    exact = s.assign(year=pd.to_datetime(s["date"]).dt.year).groupby("year")["location"].nunique()
    got = quality.approx_distinct_locations_by_year(spark, tables).toPandas().set_index("year")["n_locations"]
    assert set(got.index) == set(exact.index)
    for year, n in exact.items():
        assert abs(got[year] - n) <= round(0.05 * n), (year, got[year], n)


def test_heavy_locations(spark, tables):
    obs, _ = dated(tables)
    counts = obs["location"].value_counts(dropna=False)
    n = len(obs)
    got = {r.location: r.n_rows for r in quality.approx_heavy_locations(spark, tables).collect()}
    for loc, c in counts.items():
        key = None if pd.isna(loc) else loc
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert key not in got
