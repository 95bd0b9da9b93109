"""Viewer jobs: filtering, profiling, reshaping, resampling and export of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators import explore, resample as rs
from ratelake.plans.common import inputs, lake_dir
from ratelake.sources.sinks import write_single_csv

SWAP_RATE_RANGE = (0.03, 0.045)
SWAP_LOAD_DAYS = ("2026-10-01", "2026-11-15")
SWAP_CURVES = ("OISX", "SW0000")
POSITION_FILTERS = {
    "report_date": ("date", ("2026-07-01", "2026-12-31")),
    "category": ("categorical", ["DEALER", "LEV_FUNDS", "ASSET_MGR"]),
    "long_positions": ("numeric", (0, 10 ** 12)),
}


def filter_numeric_range(spark: SparkSession, root: str,
                         lo: float = SWAP_RATE_RANGE[0], hi: float = SWAP_RATE_RANGE[1]) -> DataFrame:
    """Swap quotes whose rate lies in [lo, hi]."""
    (swaps,) = inputs(spark, root, "swap_quotes")
    return explore.filter_numeric_range(swaps, "rate", lo, hi)


def filter_date_range(spark: SparkSession, root: str, start: str = SWAP_LOAD_DAYS[0],
                      end: str = SWAP_LOAD_DAYS[1], midnight_end: bool = False) -> DataFrame:
    """Swap quotes loaded from ``start`` through the whole of ``end``."""
    (swaps,) = inputs(spark, root, "swap_quotes")
    return explore.filter_date_range(swaps, "_loaded_at", start, end, midnight_end)


def filter_categories(spark: SparkSession, root: str,
                      values: Sequence[str] = SWAP_CURVES) -> DataFrame:
    """Swap quotes of the listed curves."""
    (swaps,) = inputs(spark, root, "swap_quotes")
    return explore.filter_categories(swaps, "curve_type", values)


def filter_table(spark: SparkSession, root: str,
                 filters: Mapping[str, tuple] | None = None, drop_nulls: bool = False) -> DataFrame:
    """Position reports under a set of filters, optionally without NULL rows."""
    (reports,) = inputs(spark, root, "position_reports")
    return explore.filter_table(reports, POSITION_FILTERS if filters is None else filters,
                                drop_nulls)


def filter_counts(spark: SparkSession, root: str,
                  filters: Mapping[str, tuple] | None = None) -> DataFrame:
    """Position-report rows in total, after the filters and without NULL rows."""
    (reports,) = inputs(spark, root, "position_reports")
    return explore.filter_counts(reports, POSITION_FILTERS if filters is None else filters)


def column_bounds(spark: SparkSession, root: str) -> DataFrame:
    (reports,) = inputs(spark, root, "position_reports")
    return explore.column_bounds(reports)


def category_domains(spark: SparkSession, root: str) -> DataFrame:
    (swaps,) = inputs(spark, root, "swap_quotes")
    return explore.category_domains(swaps)


def detect_time_columns(spark: SparkSession, root: str) -> DataFrame:
    (releases,) = inputs(spark, root, "release_fetches")
    return explore.detect_time_columns(releases)


def prepare_time_axis(spark: SparkSession, root: str, column: str = "realtime_start") -> DataFrame:
    (releases,) = inputs(spark, root, "release_fetches")
    return explore.prepare_time_axis(releases, column)


def series_long_form(spark: SparkSession, root: str) -> DataFrame:
    (reports,) = inputs(spark, root, "position_reports")
    return explore.series_long_form(reports, "report_date", ["contract", "category"],
                                    ["long_positions", "short_positions"])


def resample(spark: SparkSession, root: str, period: str = "week",
             method: str = "mean") -> DataFrame:
    """Swap rates by load time resampled to ``period`` with ``method``, gaps included."""
    (swaps,) = inputs(spark, root, "swap_quotes")
    return rs.resample(swaps, "_loaded_at", "rate", period, method)


def resample_by_group(spark: SparkSession, root: str, period: str = "month",
                      method: str = "median") -> DataFrame:
    """Swap rates per curve and quote side, resampled by load time."""
    (swaps,) = inputs(spark, root, "swap_quotes")
    return rs.resample_by_group(swaps, "_loaded_at", "rate", ["curve_type", "quote_type"],
                                period, method)


def approx_resample_median(spark: SparkSession, root: str) -> DataFrame:
    """Monthly approximate median swap rate per curve and quote side."""
    (swaps,) = inputs(spark, root, "swap_quotes")
    return rs.approx_resample_median(swaps, "date", "rate", ["curve_type", "quote_type"], "month")


SELECT_ORDER = ["report_date", "contract", "category", "published_at", "long_positions",
                "short_positions", "contract_name"]
SELECT_POSITIONS = (0, 1, 2, 7, 100, 2_500, 10 ** 7)


def select_rows(spark: SparkSession, root: str,
                positions: Sequence[int] = SELECT_POSITIONS) -> DataFrame:
    """Position reports at zero-based positions of a fixed order (NULLs first)."""
    (reports,) = inputs(spark, root, "position_reports")
    return explore.select_rows(reports, SELECT_ORDER, positions)


def row_details(spark: SparkSession, root: str, position: int = 100) -> DataFrame:
    """One picked position report as column and value pairs."""
    return explore.row_details(select_rows(spark, root, [position]).drop("position"))


def resample_columns(spark: SparkSession, root: str, period: str = "month", method: str = "mean") -> DataFrame:
    """Long and short positions per trader category, resampled by report date in one pass."""
    (reports,) = inputs(spark, root, "position_reports")
    return rs.resample_columns(reports, "report_date", ["long_positions", "short_positions"], ["category"], period, method)


def viewer_filter(swaps: DataFrame, days: tuple[str, str] | None = None,
                  curves: Sequence[str] | None = None,
                  rates: tuple[float, float] | None = None,
                  drop_nulls: bool = False) -> DataFrame:
    """The viewer's filters on swap quotes, each applied only if given."""
    filters = {}
    if days is not None:
        filters["date"] = ("date", days)
    if curves is not None:
        filters["curve_type"] = ("categorical", list(curves))
    if rates is not None:
        filters["rate"] = ("numeric", rates)
    return explore.filter_table(swaps, filters, drop_nulls)


def viewer_filtered_export(spark: SparkSession, root: str,
                           days: tuple[str, str] | None = None,
                           curves: Sequence[str] | None = None,
                           rates: tuple[float, float] | None = None,
                           drop_nulls: bool = False, out_dir: str | None = None) -> DataFrame:
    """Filter swap quotes, sort by date and export them as one CSV file with a header."""
    (swaps,) = inputs(spark, root, "swap_quotes")
    rows = viewer_filter(swaps, days, curves, rates, drop_nulls)
    path = out_dir or f"{lake_dir(spark, None)}/export/swap_quotes_csv"
    return write_single_csv(spark, rows, ["date"], path)


def viewer_resample_series(spark: SparkSession, root: str, period: str = "month",
                           method: str = "mean",
                           days: tuple[str, str] | None = None,
                           curves: Sequence[str] | None = None,
                           rates: tuple[float, float] | None = None) -> DataFrame:
    """Filter swap quotes, resample the rate per curve and return chart-ready long form."""
    (swaps,) = inputs(spark, root, "swap_quotes")
    rows = viewer_filter(swaps, days, curves, rates)
    out = rs.resample_by_group(rows, "date", "rate", ["curve_type"], period, method)
    return out.select("bucket", "curve_type", F.lit("rate").alias("measure"), "value")
