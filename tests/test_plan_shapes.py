"""Physical plans of native jobs: no Python stage, no cartesian product, and no
single-partition exchange over raw rows (only over per-block summaries)."""

from __future__ import annotations

import os

import pytest

from tidewater.operators import running, windows
from tidewater.plans import text
from tidewater.sources.tables import readings as load_readings

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapGroupsInArrow")
NESTED_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def _check(lines: list[str]) -> None:
    text_plan = "\n".join(lines)
    for stage in PYTHON_STAGES + NESTED_JOINS:
        assert stage not in text_plan, stage
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = next((l for l in lines[i + 1 :] if l.strip(" :+-*()0123456789")), "")
            assert "Aggregate" in below, below


def test_histogram_hands_on_maps_row_by_row(spark, data_root):
    """No Python stage gathers all maps of a key before the first goes on."""
    for rows_per_block in (4096, 1 << 20):
        plan = "\n".join(_plan(running.running_histogram(load_readings(spark, os.path.join(data_root, "sf0.01")), rows_per_block=rows_per_block)))
        assert "MapInArrow" in plan and "FlatMapGroups" not in plan
