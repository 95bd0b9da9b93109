"""Approximate profiles stay within their stated error; role detection and the
data-test report follow their rules."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from ratelake.operators import explore, quality
from ratelake.operators import resample as rs
from ratelake.plans import marts
from ratelake.sources.inputs import input_path, read_input


def test_approx_profile_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    quotes = read_input(spark, root, "quote_fetches")
    got = {r["column_name"]: r for r in quality.approx_column_profile(quotes).collect()}
    path = input_path(root, "quote_fetches")
    for col in quotes.columns:
        nulls, distinct = duckdb.sql(
            f"SELECT count(*) FILTER (WHERE {col} IS NULL), count(DISTINCT {col}) "
            f"FROM read_parquet('{path}')").fetchall()[0]
        assert got[col]["null_rows"] == nulls
        assert abs(got[col]["approx_distinct"] - distinct) <= 0.05 * distinct


def test_approx_median_rank_bound(spark, small):
    swaps = read_input(spark, small, "swap_quotes")
    approx = rs.approx_resample_median(swaps, "date", "rate", ["curve_type", "quote_type"])
    rates = (swaps.where(F.col("rate").isNotNull() & ~F.isnan("rate"))
             .withColumn("bucket", F.last_day("date"))
             .groupBy("bucket", "curve_type", "quote_type")
             .agg(F.collect_list("rate").alias("rates")))
    joined = approx.join(rates, ["bucket", "curve_type", "quote_type"], "left").collect()
    assert joined
    for r in joined:
        values = r["rates"] or []
        if not values:
            assert r["value"] is None
            continue
        n = len(values)
        assert r["value"] in values
        assert sum(v < r["value"] for v in values) <= 0.51 * n
        assert sum(v > r["value"] for v in values) <= 0.51 * n


def test_detect_time_columns_roles(spark):
    rows = [(1, "2024-01-02", "x", None, 1.5, dt.date(2024, 1, 1), "2026-02-30"),
            (2, "n/a", "2024-01-02T10:00:00", None, 2.5, None, "abc")]
    df = spark.createDataFrame(rows, "a bigint, b string, c string, d string, e double, "
                                     "f date, g string")
    roles = dict(explore.detect_time_columns(df).collect())
    assert roles == {"a": "numeric", "b": "time", "c": "time", "d": "category",
                     "e": "numeric", "f": "time", "g": "category"}


def test_data_tests_report_failures_per_test(spark, small, lake):
    report = {r["test_id"]: (r["failures"], r["status"])
              for r in marts.run_data_tests(spark, small, lake=lake).collect()}
    assert len(report) == 12
    assert all(v == (0, "pass") for k, v in report.items() if k.startswith("Y."))
    assert report["E.country.accepted_values"] == (0, "pass")
    # A market class that exists gives rows, all with the 'US' country and a maturity.
    rate = {r["test_id"]: r["failures"]
            for r in marts.run_data_tests(spark, small, "RATE", lake=f"{lake}-rate").collect()}
    assert rate["Y.country.not_null"] == 0 and rate["Y.yield.not_null"] == 0
