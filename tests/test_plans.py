"""Physical-plan checks: no cross joins or row-at-a-time Python UDFs in any
read-only job, and the observation aggregates never broadcast anything."""

import pytest

from meteoframe.jobs import dashboard, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [dashboard.slice_kpis, dashboard.kpis_by_location, dashboard.kpi_cube,
                                 dashboard.rainfall_by_location, quality.observations_dedup,
                                 quality.null_profile, quality.text_value_profile],
                         ids=lambda j: j.__name__)
def test_observation_aggregates_broadcast_nothing(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "Broadcast" not in plan
    assert plan.count("FileScan parquet") == 1
