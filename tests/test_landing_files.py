"""Per-file landing reports against plain pandas over the same lines."""

import os

import pandas as pd
import pytest

from plain_parser import UNBALANCED, split_line
from meteoframe.schema import HEADER_NAMES, OBSERVATION_COLUMNS
from meteoframe.sources import landing


def lines_of(tables):
    return pd.read_parquet(os.path.join(tables, "landing_lines.parquet"))


def test_schema_report_matches_pandas(spark, tables):
    lines = lines_of(tables)
    want = set()
    for fid, header in lines[lines["line_no"] == 1][["file_id", "line"]].itertuples(index=False):
        names = split_line(header)
        names = [] if names is UNBALANCED else names
        lower = [n.lower() for n in names]
        for i, (name, col) in enumerate(zip(HEADER_NAMES, OBSERVATION_COLUMNS)):
            if col not in lower:
                want.add((fid, "missing", name, i + 1))
        for i, n in enumerate(names):
            if n.lower() not in OBSERVATION_COLUMNS:
                want.add((fid, "extra", n, i + 1))
            elif lower.count(n.lower()) > 1:
                want.add((fid, "collision", n, i + 1))
    got = {tuple(r) for r in landing.schema_report(spark.createDataFrame(lines)).collect()}
    assert got == want


def test_file_shape_matches_pandas(spark, tables):
    lines = lines_of(tables)
    got = {r.file_id: (r.n_rows, r.n_columns) for r in landing.file_shape(spark.createDataFrame(lines)).collect()}
    for fid, f in lines.groupby("file_id"):
        header = f.loc[f["line_no"] == 1, "line"].iloc[0]
        n_rows = int(((f["line_no"] > 1) & (f["line"] != "")).sum())
        assert got[fid] == (n_rows, len(split_line(header)))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_redelivered_files_match_pandas(spark, tables, scale):
    tables = os.path.join(os.path.dirname(tables), scale)
    lines = lines_of(tables).sort_values(["file_id", "line_no"])
    content = lines.groupby("file_id")["line"].apply(lambda s: "\n".join(s) + f"|{len(s)}")
    arrival = lines.groupby("file_id")["arrived_at"].first()
    want = {}
    for fid in content.index:
        twins = [g for g in content.index if content[g] == content[fid]
                 and (arrival[g], g) < (arrival[fid], fid)]
        if twins:
            first = min(twins, key=lambda g: (arrival[g], g))
            want[fid] = (first, int((lines["file_id"] == fid).sum()))
    got = {r.file_id: (r.original_file_id, r.n_lines)
           for r in landing.redelivered_files(spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))).collect()}
    assert got == want
    if scale == "sf0.1":
        assert len(want) > 0


def test_filters_of_parsed_rows_split_no_line_again(spark):
    files = spark.createDataFrame([(1, "a.csv", None, ["Date,Location", "2020-01-02,Perth"])],
                                  "file_id bigint, path string, arrived_at timestamp, lines array<string>")
    dated = landing.parse_file_rows(files.repartition("file_id")).where("date is not null")
    filters = [line for line in dated._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter (" in line]
    assert filters and not any("regexp_extract_all" in line for line in filters)
    assert [(row.date.isoformat(), row.location) for row in dated.collect()] == [("2020-01-02", "Perth")]
