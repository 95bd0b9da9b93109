"""Explicit schemas of the raw inputs and of the lake's declared tables.

Inputs are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, L, I, B = (T.StringType(), T.DoubleType(), T.DateType(), T.TimestampNTZType(),
                         T.LongType(), T.IntegerType(), T.BooleanType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs of the lake.
SERIES_CATALOG = struct(
    ("series_id", S), ("line_no", L), ("feed", S), ("indicator", S), ("asset_class", S),
    ("maturity", S), ("tenor", S), ("curve_type", S), ("frequency", S), ("unit", S),
    ("category", S), ("subcategory", S), ("active", S))
QUOTE_FETCHES = struct(
    ("run_id", L), ("series_id", S), ("date", S), ("value", S), ("fetched_at", TS))
RELEASE_FETCHES = struct(
    ("run_id", L), ("series_id", S), ("date", S), ("value", S), ("realtime_start", S),
    ("realtime_end", S), ("fetched_at", TS))
RELEASE_SCHEDULE = struct(("series_id", S), ("period", DT), ("planned_date", DT), ("announced_at", TS))
SWAP_QUOTES = struct(
    ("date", DT), ("tenor", S), ("rate", D), ("curve_type", S), ("quote_type", S),
    ("source", S), ("_loaded_at", TS))
POSITION_REPORTS = struct(
    ("contract", S), ("contract_name", S), ("report_date", DT), ("category", S),
    ("long_positions", L), ("short_positions", L), ("published_at", TS))
MARKET_HOLIDAYS = struct(("holiday_date", DT), ("market", S), ("holiday_name", S))
SPEC_COLUMN = struct(("column_name", S), ("data_type", S), ("description", S))
TABLE_SPECS = struct(
    ("schema_name", S), ("table_name", S), ("description", S), ("table_type", S),
    ("temporal_grain", S), ("primary_date_column", S), ("has_revisions", B),
    ("revision_start_column", S), ("revision_end_column", S),
    ("partition_columns", T.ArrayType(S)), ("columns", T.ArrayType(SPEC_COLUMN)))
VALUE_DOMAINS = struct(("domain", S), ("value", S))

INPUTS = {
    "series_catalog": SERIES_CATALOG,
    "quote_fetches": QUOTE_FETCHES,
    "release_fetches": RELEASE_FETCHES,
    "release_schedule": RELEASE_SCHEDULE,
    "swap_quotes": SWAP_QUOTES,
    "position_reports": POSITION_REPORTS,
    "market_holidays": MARKET_HOLIDAYS,
    "table_specs": TABLE_SPECS,
    "value_domains": VALUE_DOMAINS,
}

# Tables the lake writes.
MARKET_DATA = struct(
    ("series_id", S), ("date", DT), ("value", D), ("indicator", S), ("asset_class", S),
    ("maturity", S), ("source", S), ("_loaded_at", TS))
TREASURY_YIELDS = struct(
    ("series_id", S), ("date", DT), ("tenor", S), ("yield", D), ("indicator", S),
    ("curve_type", S), ("bid", D), ("ask", D), ("source", S), ("_loaded_at", TS))
ECONOMIC_INDICATORS = struct(
    ("series_id", S), ("category", S), ("subcategory", S), ("observation_date", DT),
    ("value", D), ("realtime_start", DT), ("realtime_end", DT), ("indicator", S),
    ("unit", S), ("source", S), ("frequency", S), ("_loaded_at", TS))
SWAP_RATES = SWAP_QUOTES
CALCULATED_SPREADS = struct(
    ("date", DT), ("spread_type", S), ("tenor_1", S), ("tenor_2", S), ("tenor_3", S),
    ("spread_value", D), ("z_score_20d", D), ("z_score_60d", D), ("percentile_1y", D),
    ("_loaded_at", TS))
REALIZED_VOLATILITY = struct(
    ("date", DT), ("instrument", S), ("window", I), ("realized_vol", D),
    ("realized_vol_bp", D), ("_loaded_at", TS))
FITTED_CURVE_PARAMETERS = struct(
    ("date", DT), ("curve_name", S), ("model_type", S), ("parameter_name", S),
    ("parameter_value", D), ("goodness_of_fit", D), ("source", S), ("_loaded_at", TS))
CURVE_COMPONENT_SCORES = struct(("date", DT), ("curve_type", S), ("component", I), ("score", D))
DATE_DIMENSION = struct(
    ("date", DT), ("year", I), ("quarter", I), ("month", I), ("day", I), ("day_of_week", I),
    ("day_name", S), ("is_business_day", B), ("is_month_end", B), ("is_quarter_end", B),
    ("is_year_end", B), ("is_holiday", B), ("holiday_name", S), ("prior_business_day", DT),
    ("next_business_day", DT))
TABLE_METADATA = struct(
    ("table_name", S), ("schema_name", S), ("description", S), ("table_type", S),
    ("temporal_grain", S), ("primary_date_column", S), ("has_revisions", B),
    ("revision_start_column", S), ("revision_end_column", S),
    ("partition_columns", T.ArrayType(S)), ("created_at", TS), ("updated_at", TS))
COLUMN_METADATA = struct(
    ("table_name", S), ("schema_name", S), ("column_name", S), ("data_type", S),
    ("description", S), ("is_primary_date", B), ("is_revision_timestamp", B),
    ("is_system_metadata", B), ("is_partition_key", B), ("created_at", TS))

# Declared SQL type names of the table specs and their Spark types.
SPEC_TYPES = {
    "VARCHAR": S, "TEXT": S, "STRING": S, "DOUBLE": D, "FLOAT": D, "DATE": DT,
    "TIMESTAMP": TS, "BIGINT": L, "INTEGER": I, "INT": I, "BOOLEAN": B,
    "VARCHAR[]": T.ArrayType(S),
}


def spec_type(name: str) -> T.DataType:
    """Spark type of a declared column type; an unknown type is an error."""
    key = name.strip().upper()
    if key not in SPEC_TYPES:
        raise ValueError(f"undeclared column type {name!r}")
    return SPEC_TYPES[key]
