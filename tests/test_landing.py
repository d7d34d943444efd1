"""Landing CSV parsing against an independent plain-Python parser."""

import datetime as dt
import os

import pandas as pd
import pytest

from compare import assert_same
from plain_parser import parse_files, split_line, UNBALANCED
from meteoframe.schema import LANDING_SCHEMA, OBSERVATION_COLUMNS
from meteoframe.sources import landing


def plain(tables):
    lines = pd.read_parquet(os.path.join(tables, "landing_lines.parquet"))
    return parse_files(lines[["file_id", "line_no", "line"]].itertuples(index=False))


def test_parse_matches_plain_parser(spark, tables):
    rows, _, _ = plain(tables)
    lines = spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))
    exp = pd.DataFrame(rows, columns=["file_id", "line_no", *OBSERVATION_COLUMNS])
    assert_same(landing.parse_landing(lines), exp)


def test_malformed_matches_plain_parser(spark, tables):
    _, bad, _ = plain(tables)
    lines = spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))
    exp = pd.DataFrame(bad, columns=["file_id", "line_no", "line", "reason"])
    assert_same(landing.malformed_lines(lines), exp)


def test_date_failures_match_plain_parser(spark, tables):
    _, _, fails = plain(tables)
    lines = spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))
    exp = pd.DataFrame(fails, columns=["file_id", "line_no", "date_text"])
    assert_same(landing.date_failures(lines), exp)


def test_every_data_line_is_loaded_or_quarantined(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))
    data = lines.where("line_no > 1 AND line <> ''").count()
    assert landing.parse_landing(lines).count() + landing.malformed_lines(lines).count() == data


@pytest.mark.parametrize("line,fields", [
    ("a,,b", ["a", "", "b"]), ("", [""]), (",x", ["", "x"]), ('"x, y",z', ["x, y", "z"]),
    ('"a""b",c', ['a"b', "c"]), ("a,", ["a", ""]), ('x"y,z', ['x"y', "z"]),
    ('"ab""', UNBALANCED), ('"abc,def', UNBALANCED), ('1,"note, with ""quotes"""', ["1", 'note, with "quotes"']),
])
def test_split_cases(spark, line, fields):
    assert split_line(line) == fields
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(landing.split_fields(df.line).alias("f"), landing.is_balanced(df.line).alias("ok")).first()
    if fields is UNBALANCED:
        assert got["ok"] is False
    else:
        assert got["ok"] is True and list(got["f"]) == fields


def lines_frame(spark, files):
    """Landing rows built for the test from {file_id: [line, ...]}."""
    at = dt.datetime(2018, 1, 1)
    rows = [(fid, f"landing/test/obs_{fid}.csv", at + dt.timedelta(hours=fid), i + 1, text)
            for fid, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_header_drift_and_tokens(spark):
    df = lines_frame(spark, {
        1: ["RAINFALL,note,location,dAtE", '12.5,"a, ""b""",Here,2017-3-4', "NA,x,#N/A,2017-02-30",
            " 3 ,y,There,14/03/2017", "", "1,2,3"],
        2: ["Date,DATE,Rainfall", "2017-01-01,2017-01-01,1"],
        3: ["Location, Rainfall", "A,1"],
    })
    parsed = landing.parse_landing(df).orderBy("file_id", "line_no").collect()
    assert [(r.file_id, r.line_no) for r in parsed] == [(1, 2), (1, 3), (1, 4), (3, 2)]
    assert parsed[0].rainfall == 12.5 and parsed[0].location == "Here" and parsed[0].date == dt.date(2017, 3, 4)
    assert parsed[1].rainfall is None and parsed[1].location is None and parsed[1].date is None
    assert parsed[2].rainfall == 3.0 and parsed[2].date is None
    assert parsed[3].rainfall is None and parsed[3].location == "A"
    bad = {(r.file_id, r.line_no): r.reason for r in landing.malformed_lines(df).collect()}
    assert bad == {(1, 6): "field_count", (2, 2): "header_collision"}
    report = {(r.file_id, r.status, r.column_name, r.position) for r in landing.schema_report(df).collect()}
    assert (1, "extra", "note", 2) in report and (2, "collision", "DATE", 2) in report
    assert (2, "collision", "Date", 1) in report and (3, "extra", " Rainfall", 2) in report
    assert (3, "missing", "Rainfall", 5) in report and (1, "missing", "MinTemp", 3) in report
    shape = {r.file_id: (r.n_rows, r.n_columns) for r in landing.file_shape(df).collect()}
    assert shape == {1: (4, 4), 2: (1, 3), 3: (1, 2)}


def test_redelivered_files(spark):
    body = ["Date,Location", "2017-01-01,A", "2017-01-02,A"]
    df = lines_frame(spark, {1: body, 2: ["Date,Location", "2017-01-01,B"], 3: body, 4: body,
                             5: ["Date,Location", "2017-01-02,A", "2017-01-01,A"]})
    got = {(r.file_id, r.original_file_id, r.n_lines) for r in landing.redelivered_files(df).collect()}
    assert got == {(3, 1, 3), (4, 1, 3)}


def test_preview_keeps_two_rows_per_file(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))
    got = landing.preview(lines).toPandas()
    rows, _, _ = plain(tables)
    exp = (pd.DataFrame(rows, columns=["file_id", "line_no", *OBSERVATION_COLUMNS])
           .sort_values(["file_id", "line_no"]).groupby("file_id").head(2))
    assert sorted(zip(got.file_id, got.line_no)) == sorted(zip(exp.file_id, exp.line_no))
    assert set(got.preview_rank) <= {1, 2}


def test_load_summary_matches_plain_parser(spark, tables):
    lines_pd = pd.read_parquet(os.path.join(tables, "landing_lines.parquet"))
    rows, bad, fails = plain(tables)
    lines = spark.read.parquet(os.path.join(tables, "landing_lines.parquet"))
    got = {r.file_id: r for r in landing.load_summary(lines).collect()}
    assert set(got) == set(lines_pd["file_id"])
    loaded = pd.DataFrame(rows, columns=["file_id", "line_no", *OBSERVATION_COLUMNS])
    per_reason = pd.DataFrame(bad, columns=["file_id", "line_no", "line", "reason"])
    per_fail = pd.DataFrame(fails, columns=["file_id", "line_no", "date_text"])
    for fid, r in got.items():
        mine = loaded[loaded["file_id"] == fid]
        assert r.n_loaded == len(mine)
        for reason in ("header_collision", "unbalanced_quote", "field_count"):
            want = int(((per_reason["file_id"] == fid) & (per_reason["reason"] == reason)).sum())
            assert getattr(r, f"n_{reason}") == want
        assert r.n_bad_dates == int((per_fail["file_id"] == fid).sum())
        assert r.n_undated + r.n_bad_dates == int(mine["date"].isna().sum())


def test_splitter_agrees_with_plain_parser_on_generated_lines(spark):
    import random
    rnd = random.Random(7)
    # Made-up lines over a tiny alphabet, so quotes, doubled quotes and commas collide often.
    lines = sorted({"".join(rnd.choice('a,", ') for _ in range(rnd.randint(0, 12))) for _ in range(4000)})
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select("line", landing.split_fields(df.line).alias("f"), landing.is_balanced(df.line).alias("ok")).collect()
    for r in got:
        want = split_line(r.line)
        if want is UNBALANCED:
            assert r.ok is False, r.line
        else:
            assert r.ok is True and list(r.f) == want, (r.line, list(r.f), want)
