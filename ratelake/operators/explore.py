"""Table exploration: filters, profiles, column roles, reshaping and row picks.

These serve a table viewer, but each is a lazy DataFrame plan: filters reach
the Parquet scan, profiles are single aggregates, and nothing pulls a table
into driver memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.parsing import ISO_DATETIME_PATTERN, coerce_date, tenor_years
from ratelake.session import shared_dir

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
#: Sort keys that are sampled to find the rows at given positions.
SAMPLED_KEYS = 10_000
TIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _is(df: DataFrame, name: str, kinds) -> bool:
    return isinstance(df.schema[name].dataType, kinds)


def _value(df: DataFrame, name: str) -> Column:
    """A column with NaN read as NULL (for floating columns)."""
    c = F.col(name)
    if _is(df, name, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def numeric_range(df: DataFrame, column: str, lo: float, hi: float) -> Column:
    """Predicate lo <= column <= hi; NULL and NaN never match.

    Kept a plain comparison so it reaches the Parquet scan: NULL compares to
    NULL (the row is dropped) and Spark orders NaN above every number, so a
    finite upper bound already excludes it.
    """
    pred = F.col(column).between(F.lit(lo), F.lit(hi))
    if _is(df, column, (T.FloatType, T.DoubleType)) and hi == float("inf"):
        pred = pred & ~F.isnan(column)
    return pred


def date_range(df: DataFrame, column: str, start, end, midnight_end: bool = False) -> Column:
    """Predicate: start 00:00 <= t, and t < end + 1 day (or t <= end 00:00).

    Date columns are compared as dates, timestamp columns as timestamps, with
    no cast on the column, so the bounds reach the Parquet scan.
    """
    c = F.col(column)
    d0, d1 = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    if _is(df, column, T.DateType):
        return (c >= d0) & (c <= d1)
    if not _is(df, column, (T.TimestampType, T.TimestampNTZType)):
        c = c.cast("timestamp_ntz")
    lo = d0.cast("timestamp_ntz")
    upper = (c <= d1.cast("timestamp_ntz")) if midnight_end else \
        (c < F.date_add(d1, 1).cast("timestamp_ntz"))
    return (c >= lo) & upper


def in_categories(column: str, values: Sequence) -> Column:
    """Predicate: the column equals a listed value exactly; an empty list matches nothing."""
    if not values:
        return F.lit(False)
    return F.col(column).isin(list(values))


def filter_numeric_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    return df.where(numeric_range(df, column, lo, hi))


def filter_date_range(df: DataFrame, column: str, start, end,
                      midnight_end: bool = False) -> DataFrame:
    return df.where(date_range(df, column, start, end, midnight_end))


def filter_categories(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.where(in_categories(column, values))


def filters_predicate(df: DataFrame, filters: Mapping[str, tuple]) -> Column:
    """AND of the given filters: {column: ("numeric", (lo, hi)) | ("date", (d0, d1))
    | ("categorical", values)}. Columns without a filter are not tested."""
    pred = F.lit(True)
    for column, (kind, arg) in filters.items():
        if kind == "numeric":
            pred = pred & numeric_range(df, column, *arg)
        elif kind in ("date", "datetime"):
            pred = pred & date_range(df, column, *arg)
        elif kind in ("categorical", "category"):
            pred = pred & in_categories(column, arg)
        else:
            raise ValueError(f"unknown filter kind {kind!r}")
    return pred


def no_nulls(df: DataFrame) -> Column:
    """Predicate: no column holds NULL (NaN counts as NULL in floating columns)."""
    pred = F.lit(True)
    for name in df.columns:
        pred = pred & _value(df, name).isNotNull()
    return pred


def filter_table(df: DataFrame, filters: Mapping[str, tuple] | None = None,
                 drop_nulls: bool = False) -> DataFrame:
    """Apply the given filters together, then optionally drop rows holding a NULL."""
    out = df.where(filters_predicate(df, filters or {}))
    return out.where(no_nulls(df)) if drop_nulls else out


def filter_counts(df: DataFrame, filters: Mapping[str, tuple] | None = None) -> DataFrame:
    """Rows in total, after the filters, and after also dropping NULL rows; one pass."""
    passed = F.coalesce(filters_predicate(df, filters or {}), F.lit(False))
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(passed).alias("filtered_rows"),
                  F.count_if(passed & no_nulls(df)).alias("complete_rows"))


def _as_text(df: DataFrame, name: str, c: Column) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def column_bounds(df: DataFrame) -> DataFrame:
    """Smallest and largest value of each numeric, date and timestamp column, as text.

    One aggregate over all columns; all-NULL columns are left out.
    """
    cols = [n for n in df.columns if _is(df, n, NUMERIC_TYPES + TIME_TYPES)]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, min_value string, "
                                                   "max_value string")
    aggs = []
    for i, name in enumerate(cols):
        v = _value(df, name)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 _as_text(df, name, F.col(f"lo{i}")).alias("min_value"),
                 _as_text(df, name, F.col(f"hi{i}")).alias("max_value"))
        for i, name in enumerate(cols)]))
    return row.select(stacked.alias("b")).select("b.*").where(F.col("min_value").isNotNull())


def _text_columns(df: DataFrame) -> list[str]:
    return [n for n in df.columns if not _is(df, n, NUMERIC_TYPES + TIME_TYPES)]


def category_domains(df: DataFrame, max_values: int = 20) -> DataFrame:
    """Distinct values of each text column that has between 1 and ``max_values`` of them."""
    names = _text_columns(df)
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    pairs = (df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value"))
        for n in names])).alias("p")).select("p.*")
        .where(F.col("value").isNotNull()).distinct())
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    offered = counts.where(F.col("n").between(1, max_values)).select("column_name")
    # One row per column at most: a size bound fixed by the schema.
    return pairs.join(F.broadcast(offered), "column_name", "left_semi")


def detect_time_columns(df: DataFrame) -> DataFrame:
    """Role of each column: 'time', 'numeric' or 'category'.

    Date and timestamp columns are time; integer and floating columns numeric;
    a text column is time when any value is an ISO date or date-time naming a
    real day. One aggregate answers all text columns.
    """
    texts = [n for n in df.columns if isinstance(df.schema[n].dataType, T.StringType)]
    found = {}
    if texts:
        row = df.agg(*[F.bool_or(
            F.col(n).rlike(ISO_DATETIME_PATTERN)
            & coerce_date(F.substring(F.col(n), 1, 10)).isNotNull()).alias(f"t{i}")
            for i, n in enumerate(texts)]).first()
        found = {n: bool(row[f"t{i}"]) for i, n in enumerate(texts)}
    roles = []
    for n in df.columns:
        if _is(df, n, TIME_TYPES) or found.get(n):
            roles.append((n, "time"))
        elif _is(df, n, NUMERIC_TYPES):
            roles.append((n, "numeric"))
        else:
            roles.append((n, "category"))
    return df.sparkSession.createDataFrame(roles, "column_name string, role string")


def prepare_time_axis(df: DataFrame, column: str) -> DataFrame:
    """Add ``t`` (midnight of the parsed date), drop rows that fail, order by ``t``."""
    t = coerce_date(column).cast("timestamp_ntz")
    return df.withColumn("t", t).where(F.col("t").isNotNull()).orderBy("t")


def series_long_form(df: DataFrame, time_col: str, group_cols: Sequence[str],
                     value_cols: Sequence[str]) -> DataFrame:
    """One row per input row and value column: (time, groups, measure, value)."""
    ids = [time_col, *group_cols]
    typed = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in value_cols])
    return typed.unpivot(ids, list(value_cols), "measure", "value")


def sort_curve_rows(yields: DataFrame) -> DataFrame:
    """Curve rows by date, tenor length in years, curve type and series id."""
    return yields.orderBy("date", tenor_years("tenor"), "curve_type", "series_id")


def select_rows(df: DataFrame, order: Sequence[str], positions: Sequence[int]) -> DataFrame:
    """Rows at zero-based ``positions`` of ``df`` sorted by the ``order`` columns (nulls first), with ``position``.

    A bounded sample of the sort keys tells between which keys a wanted position should lie. One pass
    counts the rows below and inside these key ranges; ranges that miss their position are widened. Only
    the rows inside are sorted and numbered. Positions beyond the last row give no row.
    """
    total = df.count()
    wanted = sorted({int(p) for p in positions if 0 <= int(p) < total})
    if not wanted:
        return df.sparkSession.createDataFrame([], T.StructType([T.StructField("position", T.LongType())] + df.schema.fields))
    shared_dir(df.sparkSession)
    key = F.struct(*order)
    # One row with about SAMPLED_KEYS keys, whatever the size of the table.
    sample = (df.select(key.alias("key")).sample(min(1.0, SAMPLED_KEYS / total), seed=1)
              .agg(F.sort_array(F.collect_list("key")).alias("keys")).checkpoint())
    size, keys = sample.select(F.size("keys")).first()[0], sample.scalar()
    margin = 2 * size ** 0.5 + 1
    while True:
        ranges = _key_ranges(wanted, total, size, margin)
        low = [key >= F.element_at(keys, a + 1) if a > 0 else F.lit(True) for a, _ in ranges]
        inside = [at_least & (key < F.element_at(keys, b + 1) if b < size else F.lit(True)) for at_least, (_, b) in zip(low, ranges)]
        counts = df.agg(*[F.count_if(~c) for c in low], *[F.count_if(c) for c in inside]).first()
        below, held = counts[:len(ranges)], counts[len(ranges):]
        if all(any(n <= p < n + k for n, k in zip(below, held)) for p in wanted):
            break
        margin *= 4
    # Ranges ascend and don't overlap, so a row's place among the picked rows tells its position.
    places, before = {}, 0
    for n, k in zip(below, held):
        places |= {before + p - n: p for p in wanted if n <= p < n + k}
        before += k
    picked = _numbered(df.where(reduce(or_, inside)), order).where(F.col("_place").isin(list(places)))
    position = F.element_at(F.create_map(*[F.lit(v).cast("long") for pair in places.items() for v in pair]), F.col("_place"))
    return picked.select(position.alias("position"), *df.columns)


def _key_ranges(wanted: Sequence[int], total: int, size: int, margin: float) -> list[tuple[int, int]]:
    """Half-open ranges of places in a sorted sample of ``size`` keys around each wanted position; overlapping ones are joined."""
    ranges = []
    for p in wanted:
        a, b = max(int(p / total * size - margin), 0), min(int(p / total * size + margin) + 1, size)
        if ranges and a <= ranges[-1][1]:
            a = ranges.pop()[0]
        ranges.append((a, b))
    return ranges


def _numbered(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with each row's place in the sorted order as ``_place``.

    A global sort numbers the rows within each sorted partition; the partitions
    start after the rows of those before them. No step holds all rows in one task.
    """
    # Checkpointed so that the counts and the numbering see one sort.
    ranked = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition.
    starts = (ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
              .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranked.join(F.broadcast(starts), "_pid").withColumn("_place", F.col("_start") + local)


def row_details(row: DataFrame) -> DataFrame:
    """Each row as (column_name, value) pairs, values as text; timestamps keep all six fraction digits."""
    def text(field: T.StructField):
        c = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return c.cast("string")
    pairs = [F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in row.schema.fields]
    return row.select(F.inline(F.array(*pairs)))
