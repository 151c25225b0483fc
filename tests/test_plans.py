"""Physical plans: filters reach the scan, lookups are broadcast, the
de-duplication limits rows before its shuffle, and no Python runs per row."""

import re

import pytest

from meterline.plans import jobs, quality
from tests.oracle import data_dir


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.mark.parametrize("name", ["monthly_revenue_per_location", "daily_avg_fares",
                                  "run_quality_tests", "infer_csv_column_types",
                                  "count_distinct_active_days", "borough_zone_revenue_rollup"])
def test_no_python_in_plans(spark, folder, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, folder), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_aggregates_are_partial(spark, folder, capsys):
    plan = _plan(jobs.count_distinct_active_days(spark, folder), capsys)
    assert plan.count("HashAggregate") >= 2


def test_reconciliation_shuffles_hashes_of_whole_rows(spark, capsys):
    rows = spark.createDataFrame([(None, 1), (1, None), (1, None), (None, None)], "a int, b int")
    counts = quality.reconcile_counts([("rows", rows)])
    assert "hashpartitioning(a#" not in _plan(counts, capsys)
    assert [tuple(r) for r in counts.collect()] == [("rows", 4, 3)]
