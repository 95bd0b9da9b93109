"""The remote-feed data source: one task per series, failures become rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ratelake import schemas
from ratelake.operators import incremental
from ratelake.sources.feed import fetch_series


def fake_fetcher(series_id, start, end):
    """Made-up feed for the test: two series answer, one fails."""
    if series_id == "BROKEN":
        raise ConnectionError("feed unavailable")
    days = ["2024-01-02", "2024-01-03", "2024-01-04"]
    return [(d, f"{i + 1}.5") for i, d in enumerate(days) if start <= d <= end]


def test_feed_rows_and_errors(spark):
    when = dt.datetime(2024, 1, 5, 9, 0)
    df = fetch_series(spark, fake_fetcher, ["A", "B", "BROKEN"], when, run_id=7,
                      start="2024-01-03", end="2024-01-10")
    assert df.rdd.getNumPartitions() == 3
    rows = df.collect()
    ok = sorted((r["series_id"], r["date"], r["value"]) for r in rows if r["error"] is None)
    assert ok == [("A", "2024-01-03", "2.5"), ("A", "2024-01-04", "3.5"),
                  ("B", "2024-01-03", "2.5"), ("B", "2024-01-04", "3.5")]
    errors = [r for r in rows if r["error"] is not None]
    assert len(errors) == 1 and errors[0]["series_id"] == "BROKEN"
    assert "feed unavailable" in errors[0]["error"]
    assert {r["fetched_at"] for r in rows} == {when} and {r["run_id"] for r in rows} == {7}


def test_feed_rows_load_like_the_fetch_log(spark):
    when = dt.datetime(2024, 1, 5, 9, 0)
    fetched = fetch_series(spark, fake_fetcher, ["A", "BROKEN"], when, start="2024-01-01",
                           end="2024-12-31").drop("error")
    catalog = spark.createDataFrame(
        [("A", 1, "market", "a", "RATE", None, None, None, None, None, None, None, "TRUE"),
         ("BROKEN", 2, "market", "b", "RATE", None, None, None, None, None, None, None, "TRUE")],
        schemas.SERIES_CATALOG)
    stored = incremental.ingest_market(fetched, catalog)
    got = sorted((r["series_id"], str(r["date"]), r["value"]) for r in stored.collect())
    assert got == [("A", "2024-01-02", 1.5), ("A", "2024-01-03", 2.5), ("A", "2024-01-04", 3.5)]
    assert stored.where(F.col("series_id") == "BROKEN").count() == 0
