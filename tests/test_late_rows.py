"""Daily totals of a stream whose first file has a wrong, far date."""

import datetime as dt
import os

from meteoframe.session import run_dir
from meteoframe.streaming import landing


def test_a_future_date_makes_no_other_row_late(spark):
    base = run_dir(spark, "late_rows")
    source, out, late, checkpoint = (os.path.join(base, x) for x in ("in", "out", "late", "checkpoint"))
    # Made-up deliveries: the first one holds a row dated 2071.
    files = [(1, dt.datetime(2017, 1, 5), ["2071-01-01,A,1.0", "2017-01-04,A,2.0"]), (2, dt.datetime(2017, 1, 6), ["2017-01-05,A,3.0"]),
             (3, dt.datetime(2017, 1, 7), ["2017-01-04,A,4.0", "2016-01-01,A,9.0"])]
    for number, arrived, lines in files:
        row = (number, f"{number}.csv", arrived, ["Date,Location,Rainfall", *lines])
        spark.createDataFrame([row], landing.FILE_ROW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        landing.daily_rainfall(landing.file_stream(spark, source), out, late, checkpoint)
    totals = {(r.date.isoformat(), r.total_rainfall, r.n_rows) for r in landing.daily_totals(spark, out).collect()}
    assert totals == {("2071-01-01", 1.0, 1), ("2017-01-04", 6.0, 2), ("2017-01-05", 3.0, 1)}
    assert [r.date for r in spark.read.parquet(late).collect()] == [dt.date(2016, 1, 1)]
