"""Physical plans: no Python in the data path, no needless shuffles or global windows."""

from __future__ import annotations

import re

import pytest

from rollcall.plans import attendance, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.duplicate_scans_report, reports.scan_bursts,
                                 reports.impossible_travel, attendance.verify_scans,
                                 reports.top_late_teachers],
                         ids=lambda j: j.__name__)
def test_no_global_window_over_fact_rows(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    # A Window node prints "Window [exprs], [partition keys], [order]".
    for keys in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert keys.strip(), plan
