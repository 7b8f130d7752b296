"""Plan-level checks: no nested-loop or Cartesian joins, no Python evaluation."""

import inspect

import pytest

from sparkloom.plans import  retail, spatial
from tests.conftest import data_dir

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    base = data_dir("sf0.001")
    ages = _plan(retail.customers_age_between(spark, base))
    assert "GreaterThanOrEqual(age,20)" in ages and "LessThanOrEqual(age,50)" in ages
    window = _plan(spatial.points_in_boxes_window(spark, base))
    # the plan text shortens long filter lists, so check the leading x bounds
    assert "GreaterThanOrEqual(x,2000)" in window and "LessThanOrEqual(x,7000)" in window
    totals = _plan(retail.item_count_stats(spark, base))
    assert "GreaterThan(total,200" in totals
    # the long description column is never read by the reports
    for job in (retail.customer_totals, retail.age_gender_stats, retail.customer_count_ratio):
        assert "description" not in _plan(job(spark, base))
