"""Defaults and lake layout shared by the jobs.

A job takes the folder of raw inputs (``root``) and, where it writes, a lake
folder. Without one, a fresh folder below the session's shared folder is used,
so separate runs never clash and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ratelake import schemas
from ratelake.session import new_run_dir, shared_dir
from ratelake.sources.inputs import read_input
from ratelake.sources.lake import LakeTable

# Load time stamped on rows when the caller passes none; a fixed value keeps
# reruns of the same inputs byte-identical.
LOAD_TIME = dt.datetime(2026, 12, 31, 0, 0, 0)
# Cut-off between the "stored" and the "new" side in incremental examples.
CUTOFF = dt.datetime(2026, 8, 14, 0, 0, 0)

# Tables whose writes also keep per-key latest dates, for incremental loads.
MARK_KEYS = {
    "us_market_data": (["series_id"], "date"),
    "us_treasury_yields": (["tenor", "curve_type"], "date"),
}

LAKE_TABLES = {
    "us_market_data": (schemas.MARKET_DATA, ["asset_class"]),
    "us_treasury_yields": (schemas.TREASURY_YIELDS, ["curve_type"]),
    "us_economic_indicators": (schemas.ECONOMIC_INDICATORS, ["category"]),
    "us_swap_rates": (schemas.SWAP_RATES, ["curve_type"]),
    "calculated_spreads": (schemas.CALCULATED_SPREADS, ["spread_type"]),
    "realized_volatility": (schemas.REALIZED_VOLATILITY, ["instrument"]),
    "fitted_curve_parameters": (schemas.FITTED_CURVE_PARAMETERS, ["curve_name"]),
    "curve_component_scores": (schemas.CURVE_COMPONENT_SCORES, ["curve_type"]),
    "date_dimension": (schemas.DATE_DIMENSION, []),
    "table_metadata": (schemas.TABLE_METADATA, []),
    "column_metadata": (schemas.COLUMN_METADATA, []),
}


def lake_dir(spark: SparkSession, lake: str | None) -> str:
    """The lake folder to write to; also makes sure checkpoints have a shared folder."""
    shared_dir(spark)
    return lake.rstrip("/") if lake else new_run_dir(spark, "lake")


def lake_table(spark: SparkSession, lake: str, name: str, schema_name: str = "raw") -> LakeTable:
    schema, partition_by = LAKE_TABLES[name]
    marks_by, mark_col = MARK_KEYS.get(name, ([], None))
    return LakeTable(spark, f"{lake}/{schema_name}/{name}", schema, partition_by, marks_by,
                     mark_col)


def inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, root, n) for n in names]
