"""Analytic jobs over a loaded lake: same results as from the fetch logs, which they no longer read."""

from __future__ import annotations

import re

import pytest

from ratelake.plans import analytics, marts, stored

JOBS = [marts.series_summary, marts.curve_summary, marts.revision_stats, marts.close_vintages, marts.point_in_time, marts.sort_series,
        marts.stage_indicators, analytics.curve_spread, analytics.swap_spread_zscore, analytics.carry_rolldown]


def test_a_lake_without_the_table_falls_back_to_the_fetch_log(spark, small, lake):
    assert [f for f in marts.series_summary(spark, small, lake=lake).inputFiles() if "quote_fetches" in f]


def test_incremental_loads_do_not_shuffle_every_fetched_row_by_date(spark, small):
    """Fetched rows meet their fetch's mark first; only what a load appends is merged by date."""
    for table in (stored.stored_market(spark, small), stored.stored_yields(spark, small)):
        plan = re.sub(r"#\d+", "", table._jdf.queryExecution().executedPlan().toString())
        assert not re.search(r"hashpartitioning\([^)]*fetched_at, date", plan)
        assert "hashpartitioning(series_id, date" in plan
