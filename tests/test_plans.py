"""Plan shape: SQL-expressible jobs stay JVM-side (no Python evaluation in
their physical plans) and scans read only the columns a job uses."""

from __future__ import annotations

import re

import pytest

from cuadrante.plans import evaluation, exploration, incident_features, timeseries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
MODULES = [exploration, timeseries, incident_features, evaluation]


def _sql_jobs():
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and isinstance(getattr(mod, name), str) and hasattr(mod, name[:-4].lower()):
                yield pytest.param(mod, name[:-4].lower(), id=name[:-4].lower())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,job", list(_sql_jobs()))
def test_no_python_in_plan(spark, small_dir, mod, job):
    plan = _plan(getattr(mod, job)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), job


@pytest.mark.parametrize("job,max_cols", [
    (timeseries.daily_series, 2), (incident_features.hour_day_part, 2),
    (incident_features.incident_calendar_features, 2), (exploration.monthly_profile, 1),
    (exploration.top_kinds_by_year, 2), (evaluation.top_anomalies, 3)])
def test_scans_are_pruned(spark, small_dir, job, max_cols):
    plan = _plan(job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for s in schemas:
        assert len(s.split(",")) <= max_cols, s
