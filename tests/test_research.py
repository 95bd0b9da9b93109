"""Backtests, correlations, components and carry against plain computations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest

from ratelake.operators import backtest, panel
from ratelake.plans import analytics, reference_sql as R
from ratelake.plans.common import lake_table

from tests.oracle import assert_same_rows

DAY = dt.date(2024, 1, 1)


def looped_trades(rows):
    """Trades of one series by walking over its (date, value, score) rows."""
    trades, held = [], None
    for date, value, score in sorted(rows, key=lambda r: r[0]):
        if score is None:
            continue
        if held:
            entry, start, direction = held
            if score * direction >= 0:
                trades.append((entry, date, direction, direction * (value - start)))
                held = None
        elif abs(score) > 2:
            held = (date, value, -1 if score > 0 else 1)
    return trades + ([(held[0], None, held[2], None)] if held else [])


def test_trades_equal_a_loop(spark):
    rng = random.Random(5)
    scores = [None, 0.0, 1.0, -1.0, 2.0, 2.5, -2.5, 3.0, -3.0]
    series = {k: [(DAY + dt.timedelta(days=i), float(rng.randrange(50)), rng.choice(scores[k % 3:] if k % 2 else scores[5:])) for i in range(60)] for k in range(30)}
    series[30] = [(DAY, 1.0, None)]
    df = spark.createDataFrame([(k, *r) for k, rows in series.items() for r in rows], "k int, date date, v double, z double").repartition(5)
    got = backtest.reversion_trades(df, ["k"], "v", "z").collect()
    want = [(k, *t) for k, rows in series.items() for t in looped_trades(rows)]
    assert len(want) > 100 and sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_backtest_equals_a_loop_over_stored_spreads(spark, small):
    series = {}
    for r in analytics.scored_spreads(spark, small).collect():
        series.setdefault((r.family, r.curve, r.name), []).append((r.date, r.spread_bp, r.z_score_60d))
    got = analytics.spread_reversion_backtest(spark, small)
    assert got.columns == ["family", "curve", "name", "entry_date", "exit_date", "direction", "pnl_bp"]
    want = [(*k, *t) for k, rows in series.items() for t in looped_trades(rows)]
    assert want and {k[0] for k in series} == {"curve", "swap"}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_component_scores_are_stored(spark, small, lake):
    loadings = analytics.curve_pca(spark, small, lake)
    assert loadings.columns == ["curve_type", "component", "tenor", "loading", "explained_variance"]
    curves_found = {r.curve_type for r in loadings.collect()}
    scores = lake_table(spark, lake, "curve_component_scores").read()
    assert curves_found and {r.curve_type for r in scores.select("curve_type").distinct().collect()} == curves_found


@pytest.mark.parametrize("job, sql", [(analytics.carry_rolldown, R.CARRY_AND_ROLLDOWN), (analytics.yield_correlation, R.CORRELATION_WITH_TEN_YEAR_YIELD)])
def test_jobs_match_reference_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), small, sql)


def test_curve_components_start_from_changes_computed_once(spark, small):
    plan = analytics.curve_pca(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" not in plan


def test_panel_keeps_one_row_for_each_item_and_week(spark):
    days = [(dt.date(2024, 1, d), float(d)) for d in range(1, 32)]
    rows = spark.createDataFrame(days, "since date, value double").selectExpr("'A' name", "'' detail", "since", "since value_date", "value")
    found = panel.news_by_week(rows, "2024-01-10", "2024-01-28", ["since"]).orderBy("since").collect()
    # All that was known by the start is one row; the last one is too late for a Friday in the range.
    assert [(r.since.day, r.value) for r in found[1:]] == [(12, 12.0), (19, 19.0), (26, 26.0), (2, 28.0)]
    assert (found[0].since.day, found[0].value) == (10, 5.0)
