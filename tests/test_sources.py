"""Raw CSV files on disk and DataFrame header conformance."""

import datetime as dt

import pytest
from meteoframe.sources import csv_files


def test_read_csv_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up delivered files: header drift, a quoted note, null tokens, a bad row.
    (folder / "a.csv").write_text('RAINFALL,note,location,dAtE\n12.5,"a, ""b""",Here,2017-3-4\n'
                                  'NA,x,#N/A,2017-02-30\n1,2\n')
    (folder / "b.csv").write_text("Date,Location,MaxTemp\r\n2017-01-01,There, 30.5\r\n")
    rows = {r.location: r for r in csv_files.read_csv(spark, str(folder)).collect()}
    assert set(rows) == {"Here", None, "There"}
    assert rows["Here"].rainfall == 12.5 and rows["Here"].date == dt.date(2017, 3, 4)
    assert rows["There"].maxtemp == 30.5 and rows["There"].rainfall is None
    _, bad = csv_files.read_csv_report(spark, str(folder))
    assert [(r.line, r.reason) for r in bad.collect()] == [("1,2", "field_count")]
