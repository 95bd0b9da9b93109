"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["series_catalog", "quote_fetches", "release_fetches", "swap_quotes",
          "position_reports", "market_holidays", "table_specs", "value_domains"]


def _key(v):
    """Sort key: exact for non-floats, floats rounded coarsely so last-bit noise
    cannot reorder rows."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else f"{v:.6g}"
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    return repr(v)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return [d[0] for d in con.description], rows


def assert_same_rows(df, root: str, sql: str) -> None:
    """Same columns and the same multiset of rows; floats equal to 1e-9 relative."""
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    exp = sorted((tuple(float(x) if hasattr(x, "as_tuple") else x for x in r)
                  for r in expected), key=_key)
    assert len(got) == len(exp)
    bad = [(g, e) for g, e in zip(got, exp) if not _same(g, e)]
    assert not bad, bad[:3]
