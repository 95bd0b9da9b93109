"""As-of joins against a search of every row, and differences of two tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from ratelake.operators.reconcile import differences
from ratelake.plans import marts

DAY = dt.date(2020, 1, 1)


def made_up_tables():
    rng = random.Random(3)
    day = lambda: DAY + dt.timedelta(days=rng.randrange(900)) if rng.random() > 0.03 else None
    key = lambda: rng.choice(["hot"] * 6 + ["a", "b", None])
    left = [(key(), day(), i) for i in range(300)] + [("alone", DAY, 300)]
    right = [(key(), day(), rng.choice([None, 1.0, 2.0, 3.0]), rng.randrange(5)) for _ in range(250)]
    return left, right


def test_listed_differences_lead_to_the_feed(spark, small):
    found = marts.reconcile_with_feed(spark, small).collect()
    assert found and {r.difference for r in found} <= {"missing", "changed"}
    assert all((r.difference == "missing") <= (r.stored_value is None) for r in found)
    listed = {(r.feed, r.series_id, r.date): r.feed_value for r in found}
    sides = []
    for market, curve in ((marts.stored_market(spark, small), marts.stored_yields(spark, small)), feed_tables(spark, small)):
        sides.append({(feed, r.series_id, r.date): r.v for feed, rows, v in (("market", market, "value"), ("curve", curve, "yield"))
                      for r in rows.select("series_id", "date", F.col(v).alias("v")).collect()})
    assert sides[0] | listed == sides[1] and all(k not in sides[0] or sides[0][k] != v for k, v in listed.items())


def feed_tables(spark, small):
    quotes, catalog = marts.inputs(spark, small, "quote_fetches", "series_catalog")
    return marts.full_reload_market(quotes, catalog), marts.full_reload_curve(quotes, catalog)


def test_differences_of_small_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "k int, v double")
    got = differences(table([(1, 1.0), (2, None), (3, 3.0), (5, None)]), table([(1, 1.0), (2, 2.0), (4, None), (5, None)]), ["k"], "v")
    assert sorted(got.collect()) == [(2, "changed", None, 2.0), (3, "extra", 3.0, None), (4, "missing", None, None)]
