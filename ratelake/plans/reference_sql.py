"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a statement over the raw input tables registered as views
under their own names, with the jobs' default parameters written in. They
are the tests' second opinion: most use a different formulation from the
Spark plans (brute-force "no earlier fetch" conditions instead of running
marks, correlated subqueries instead of windows).
"""

from __future__ import annotations

# Shared fragments -----------------------------------------------------------------

NUMBER_RE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _num(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') AND "
            f"isfinite(TRY_CAST(trim({x}, E' \\t\\n\\r\\x0B\\f') AS DOUBLE)) "
            f"THEN TRY_CAST(trim({x}, E' \\t\\n\\r\\x0B\\f') AS DOUBLE) END")


LOAD_TS = "TIMESTAMP '2026-12-31 00:00:00'"

LATEST_CATALOG = """latest_cat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY line_no DESC) AS rn
    FROM series_catalog) WHERE rn = 1),
active_cat AS (SELECT * FROM latest_cat WHERE lower(trim(active)) = 'true')"""

MARKET_ROWS = f"""mcat AS (SELECT * FROM active_cat WHERE feed = 'market'),
m_parsed AS (
  SELECT q.series_id, q.fetched_at, {_date('q.date')} AS d, {_num('q.value')} AS v
  FROM quote_fetches q JOIN mcat USING (series_id)),
m_usable AS (
  SELECT series_id, fetched_at, d, max(v) AS v FROM m_parsed
  WHERE d IS NOT NULL AND v IS NOT NULL GROUP BY ALL)"""

MARKET = MARKET_ROWS + f""",
market AS (
  SELECT u.series_id, u.d AS date, u.v AS value, c.indicator, c.asset_class, c.maturity,
         'FRED' AS source, {LOAD_TS} AS _loaded_at
  FROM m_usable u JOIN mcat c USING (series_id)
  WHERE NOT EXISTS (
    SELECT 1 FROM m_usable e
    WHERE e.series_id = u.series_id AND e.fetched_at < u.fetched_at AND e.d >= u.d))"""

YIELD_ROWS = f"""ycat AS (SELECT * FROM active_cat WHERE feed = 'curve'),
y_parsed AS (
  SELECT q.series_id, q.fetched_at, c.tenor, c.curve_type, {_date('q.date')} AS d,
         {_num('q.value')} AS v
  FROM quote_fetches q JOIN ycat c USING (series_id)),
y_rows AS (
  SELECT series_id, tenor, curve_type, fetched_at, d, max(v) / 100.0 AS y FROM y_parsed
  WHERE d IS NOT NULL GROUP BY ALL)"""

YIELDS = YIELD_ROWS + f""",
yields AS (
  SELECT u.series_id, u.d AS date, c.tenor, u.y AS yield, c.indicator, c.curve_type,
         CAST(NULL AS DOUBLE) AS bid, CAST(NULL AS DOUBLE) AS ask, 'FRED' AS source,
         {LOAD_TS} AS _loaded_at
  FROM y_rows u JOIN ycat c USING (series_id)
  WHERE NOT EXISTS (
    SELECT 1 FROM y_rows e
    WHERE e.tenor IS NOT DISTINCT FROM u.tenor AND e.curve_type IS NOT DISTINCT FROM u.curve_type
      AND (e.fetched_at < u.fetched_at
           OR (e.fetched_at = u.fetched_at AND e.series_id < u.series_id))
      AND e.d >= u.d))"""

INDICATORS = f"""icat AS (SELECT * FROM active_cat WHERE feed = 'indicator'),
i_parsed AS (
  SELECT r.series_id, r.fetched_at, {_date('r.date')} AS obs, {_num('r.value')} AS v,
         {_date('r.realtime_start')} AS rs0, {_date('r.realtime_end')} AS re0
  FROM release_fetches r JOIN icat USING (series_id)),
i_usable AS (
  SELECT series_id, fetched_at, obs, v, coalesce(rs0, obs) AS rs,
         coalesce(re0, rs0, obs) AS re
  FROM i_parsed WHERE obs IS NOT NULL AND v IS NOT NULL),
i_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs, rs
                                 ORDER BY fetched_at, v DESC, re) AS rn
    FROM i_usable) WHERE rn = 1),
indicators AS (
  SELECT f.series_id, c.category, c.subcategory, f.obs AS observation_date, f.v AS value,
         f.rs AS realtime_start, f.re AS realtime_end, c.indicator, c.unit, 'FRED' AS source,
         c.frequency, {LOAD_TS} AS _loaded_at
  FROM i_first f JOIN icat c USING (series_id))"""

CLOSED = """closed AS (
  SELECT i.*, coalesce((SELECT min(j.realtime_start) FROM indicators j
                        WHERE j.series_id = i.series_id
                          AND j.observation_date = i.observation_date
                          AND j.realtime_start > i.realtime_start) - 1,
                       DATE '9999-12-31') AS closed_end
  FROM indicators i)"""

POINTS = """points AS (
  SELECT date, curve_type, tenor, max(yield) AS yield,
         CASE WHEN tenor LIKE '%M' THEN CAST(rtrim(tenor, 'M') AS DOUBLE) / 12.0
              ELSE CAST(rtrim(tenor, 'Y') AS DOUBLE) END AS years
  FROM yields WHERE yield IS NOT NULL GROUP BY date, curve_type, tenor)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Ingest -----------------------------------------------------------------------------

INCREMENTAL_MARKET_TABLE = _with(LATEST_CATALOG, MARKET) + "SELECT * FROM market"

INCREMENTAL_YIELDS_TABLE = _with(LATEST_CATALOG, YIELDS) + "SELECT * FROM yields"

INDICATOR_RELEASES_TABLE = _with(LATEST_CATALOG, INDICATORS) + "SELECT * FROM indicators"

FULL_RELOAD_MARKET_TABLE = _with(LATEST_CATALOG, MARKET_ROWS) + f"""
SELECT u.series_id, u.d AS date, u.v AS value, c.indicator, c.asset_class, c.maturity,
       'FRED' AS source, {LOAD_TS} AS _loaded_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, d
                                                  ORDER BY fetched_at DESC, v DESC) AS rn
                     FROM m_usable) WHERE rn = 1) u
JOIN mcat c USING (series_id)"""

# Scans and parsing ---------------------------------------------------------------------

LATEST_SERIES_TEXT = f"""
SELECT series_id, d AS date, value FROM (
  SELECT series_id, {_date('date')} AS d, value,
         row_number() OVER (PARTITION BY series_id, {_date('date')}
                            ORDER BY fetched_at DESC, value DESC NULLS LAST) AS rn
  FROM quote_fetches)
WHERE rn = 1 AND d IS NOT NULL AND d BETWEEN DATE '1800-01-01' AND DATE '2026-12-31'"""

_RELEASE_TEXT = f"""
SELECT series_id, obs AS observation_date, rs AS realtime_start, value FROM (
  SELECT series_id, {_date('date')} AS obs, {_date('realtime_start')} AS rs, value,
         row_number() OVER (PARTITION BY series_id, {_date('date')}, {_date('realtime_start')}
                            ORDER BY fetched_at DESC, value DESC NULLS LAST) AS rn
  FROM release_fetches)
WHERE rn = 1 AND obs IS NOT NULL AND rs IS NOT NULL"""

ALL_RELEASE_TEXTS = _RELEASE_TEXT

RELEASES_PUBLISHED_BY_END = (
    "SELECT * FROM (" + _RELEASE_TEXT + ") "
    "WHERE observation_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' "
    "AND realtime_start <= DATE '2025-12-31'")

ACTIVE_SERIES = _with(LATEST_CATALOG) + """
SELECT series_id, line_no, feed, indicator, asset_class, maturity, tenor, curve_type, frequency,
       unit, category, subcategory FROM active_cat"""

PARSED_VALUE_TEXTS = f"""
SELECT value, {_num('value')} AS parsed FROM (
  SELECT value FROM quote_fetches UNION SELECT value FROM release_fetches)
WHERE value IS NOT NULL"""

PARSED_DATE_TEXTS = f"""
SELECT text, {_date('text')} AS parsed FROM (
  SELECT date AS text FROM quote_fetches UNION SELECT date FROM release_fetches
  UNION SELECT realtime_start FROM release_fetches)
WHERE text IS NOT NULL"""

QUOTES_WITH_ATTRIBUTES = _with(LATEST_CATALOG) + """
SELECT q.run_id, q.series_id, q.date, q.value, q.fetched_at, c.feed, c.indicator, c.asset_class,
       c.maturity, c.tenor, c.curve_type
FROM quote_fetches q JOIN active_cat c USING (series_id)"""

NORMALIZED_MARKET = _with(LATEST_CATALOG, MARKET_ROWS) + f"""
SELECT p.series_id, p.d AS date, p.v AS value, c.indicator, c.asset_class, c.maturity,
       'FRED' AS source, {LOAD_TS} AS _loaded_at
FROM m_parsed p JOIN mcat c USING (series_id) WHERE p.d IS NOT NULL AND p.v IS NOT NULL"""

NORMALIZED_CURVE = _with(LATEST_CATALOG, YIELD_ROWS) + f"""
SELECT p.series_id, p.d AS date, p.tenor, p.v / 100.0 AS yield, c.indicator, p.curve_type,
       CAST(NULL AS DOUBLE) AS bid, CAST(NULL AS DOUBLE) AS ask, 'FRED' AS source,
       {LOAD_TS} AS _loaded_at
FROM y_parsed p JOIN ycat c USING (series_id) WHERE p.d IS NOT NULL"""

NORMALIZED_VINTAGES = _with(LATEST_CATALOG, INDICATORS) + f"""
SELECT u.series_id, c.category, c.subcategory, u.obs AS observation_date, u.v AS value,
       u.rs AS realtime_start, u.re AS realtime_end, c.indicator, c.unit, c.frequency,
       'FRED' AS source, {LOAD_TS} AS _loaded_at
FROM i_usable u JOIN icat c USING (series_id)"""

FETCHED_MARKS = f"""
SELECT series_id, max(d) AS last_date, count(*) AS row_count FROM (
  SELECT series_id, {_date('date')} AS d, {_num('value')} AS v FROM quote_fetches)
WHERE d IS NOT NULL AND v IS NOT NULL GROUP BY series_id"""

_CUT = "TIMESTAMP '2026-08-14 00:00:00'"

NEW_MARKET_ROWS_AFTER_CUTOFF = _with(LATEST_CATALOG, MARKET_ROWS) + f""",
before AS (SELECT * FROM m_usable WHERE fetched_at < {_CUT}),
stored AS (
  SELECT series_id, max(d) AS mark FROM before u
  WHERE NOT EXISTS (SELECT 1 FROM before e WHERE e.series_id = u.series_id
                    AND e.fetched_at < u.fetched_at AND e.d >= u.d)
  GROUP BY series_id)
SELECT p.series_id, p.d AS date, p.v AS value, c.indicator, c.asset_class, c.maturity,
       'FRED' AS source, {LOAD_TS} AS _loaded_at
FROM m_parsed p JOIN mcat c USING (series_id) LEFT JOIN stored s USING (series_id)
WHERE p.d IS NOT NULL AND p.v IS NOT NULL AND p.fetched_at >= {_CUT}
  AND (s.mark IS NULL OR p.d > s.mark)"""

NEW_CURVE_ROWS_AFTER_CUTOFF = _with(LATEST_CATALOG, YIELD_ROWS) + f""",
before AS (SELECT * FROM y_rows WHERE fetched_at < {_CUT}),
stored AS (
  SELECT tenor, curve_type, max(d) AS mark FROM before u
  WHERE NOT EXISTS (SELECT 1 FROM before e
                    WHERE e.tenor IS NOT DISTINCT FROM u.tenor
                      AND e.curve_type IS NOT DISTINCT FROM u.curve_type
                      AND (e.fetched_at < u.fetched_at
                           OR (e.fetched_at = u.fetched_at AND e.series_id < u.series_id))
                      AND e.d >= u.d)
  GROUP BY tenor, curve_type)
SELECT p.series_id, p.d AS date, p.tenor, p.v / 100.0 AS yield, c.indicator, p.curve_type,
       CAST(NULL AS DOUBLE) AS bid, CAST(NULL AS DOUBLE) AS ask, 'FRED' AS source,
       {LOAD_TS} AS _loaded_at
FROM y_parsed p JOIN ycat c USING (series_id)
LEFT JOIN stored s ON s.tenor IS NOT DISTINCT FROM p.tenor
                  AND s.curve_type IS NOT DISTINCT FROM p.curve_type
WHERE p.d IS NOT NULL AND p.fetched_at >= {_CUT} AND (s.mark IS NULL OR p.d > s.mark)"""

_SWAP_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY date, tenor, curve_type, quote_type
                               ORDER BY _loaded_at DESC, source DESC,
                                        CASE WHEN isnan(rate) THEN 1 ELSE 0 END DESC,
                                        rate DESC NULLS LAST) AS rn
  FROM swap_quotes {where}) WHERE rn = 1"""

MERGED_SWAP_QUOTES = f"""
WITH old AS ({_SWAP_LATEST.format(where="WHERE _loaded_at < TIMESTAMP '2026-10-25 00:00:00'")}),
new AS ({_SWAP_LATEST.format(where="WHERE _loaded_at >= TIMESTAMP '2026-10-25 00:00:00'")})
SELECT * FROM new
UNION ALL
SELECT * FROM old o WHERE NOT EXISTS (
  SELECT 1 FROM new n WHERE n.date = o.date AND n.tenor = o.tenor
    AND n.curve_type = o.curve_type AND n.quote_type = o.quote_type)"""

LATEST_SWAP_QUOTES = _SWAP_LATEST.format(where="")

APPENDED_PARTIAL_MARKET_BATCH = _with(LATEST_CATALOG, MARKET_ROWS) + """
SELECT p.series_id, p.d AS date, p.v AS value, c.indicator, c.asset_class, c.maturity,
       CAST(NULL AS VARCHAR) AS source, CAST(NULL AS TIMESTAMP) AS _loaded_at
FROM m_parsed p JOIN mcat c USING (series_id) WHERE p.d IS NOT NULL AND p.v IS NOT NULL"""

SWAP_RATES_TABLE = """
SELECT date, tenor, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate, curve_type,
       quote_type, source, _loaded_at FROM swap_quotes"""

# Summaries and vintage views ---------------------------------------------------------------

MARKET_SERIES_SUMMARY = _with(LATEST_CATALOG, MARKET) + """
SELECT series_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       min(value) AS min_value, max(value) AS max_value FROM market GROUP BY series_id"""

CURVE_POINT_SUMMARY = _with(LATEST_CATALOG, YIELDS) + """
SELECT curve_type, tenor, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       min(yield) * 100.0 AS min_yield_pct, max(yield) * 100.0 AS max_yield_pct
FROM yields GROUP BY curve_type, tenor"""

REVISION_STATISTICS = _with(LATEST_CATALOG, INDICATORS) + """,
per_date AS (
  SELECT series_id, observation_date, count(*) AS n, count(DISTINCT realtime_start) AS k
  FROM indicators GROUP BY ALL)
SELECT series_id, count(*) AS dates, count(*) FILTER (WHERE k > 1) AS revised_dates,
       100.0 * count(*) FILTER (WHERE k > 1) / count(*) AS revised_pct,
       sum(n) / count(*) AS rows_per_date
FROM per_date GROUP BY series_id"""

CLOSED_VINTAGES = _with(LATEST_CATALOG, INDICATORS, CLOSED) + """
SELECT series_id, observation_date, realtime_start, closed_end AS realtime_end, value
FROM closed"""

KNOWN_ON_DATE = _with(LATEST_CATALOG, INDICATORS, CLOSED) + """
SELECT series_id, observation_date, value, realtime_start FROM closed
WHERE realtime_start <= DATE '2025-06-30' AND closed_end >= DATE '2025-06-30'"""

KNOWN_AT_MONTH_ENDS = _with(LATEST_CATALOG, INDICATORS, CLOSED) + """,
month_ends AS (
  SELECT CAST(last_day(m) AS DATE) AS as_of
  FROM generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(m))
SELECT m.as_of, c.series_id, c.observation_date, c.value, c.realtime_start
FROM month_ends m JOIN closed c ON c.realtime_start <= m.as_of AND c.closed_end >= m.as_of"""

NEWEST_PUBLISHED_ON_WEEKDAYS = _with(LATEST_CATALOG, INDICATORS) + """,
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(DATE '2025-01-01', DATE '2026-10-31', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5),
grid AS (SELECT d.date, s.series_id FROM days d, (SELECT DISTINCT series_id FROM indicators) s),
newest AS (
  SELECT g.date, g.series_id,
         (SELECT max(i.observation_date) FROM indicators i
          WHERE i.series_id = g.series_id AND i.realtime_start <= g.date) AS observation_date
  FROM grid g)
SELECT n.date, n.series_id, n.observation_date,
       (SELECT arg_max(i.value, i.realtime_start) FROM indicators i
        WHERE i.series_id = n.series_id AND i.observation_date = n.observation_date
          AND i.realtime_start <= n.date) AS value,
       (SELECT max(i.realtime_start) FROM indicators i
        WHERE i.series_id = n.series_id AND i.observation_date = n.observation_date
          AND i.realtime_start <= n.date) AS realtime_start
FROM newest n"""

STAGED_INDICATORS = _with(LATEST_CATALOG, INDICATORS) + """
SELECT series_id, observation_date, value, realtime_start, realtime_end, 'US' AS country,
       indicator, unit, frequency, source, _loaded_at
FROM indicators
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL"""

CURRENT_FLAGS = _with(LATEST_CATALOG, INDICATORS) + """
SELECT series_id, observation_date, realtime_start, realtime_end,
       coalesce(realtime_end = DATE '9999-12-31', false) AS is_current
FROM indicators WHERE value IS NOT NULL"""

STAGED_TREASURY_YIELDS = _with(LATEST_CATALOG, MARKET) + """
SELECT date, 'US' AS country, maturity, value AS yield, series_id, indicator, _loaded_at
FROM market WHERE asset_class = 'TREASURY' AND value IS NOT NULL"""

INDICATOR_FACT_TABLE = _with(LATEST_CATALOG, INDICATORS, CLOSED) + """
SELECT series_id, observation_date, value, realtime_start, closed_end AS realtime_end,
       'US' AS country, indicator, unit, source, frequency,
       closed_end = DATE '9999-12-31' AS is_current, _loaded_at
FROM closed WHERE value IS NOT NULL"""

MARKET_FACT_TABLE = _with(LATEST_CATALOG, MARKET, YIELDS) + """
SELECT 'market' AS feed, series_id, date, value, indicator, asset_class, maturity,
       CAST(NULL AS VARCHAR) AS tenor, CAST(NULL AS VARCHAR) AS curve_type, 'US' AS country,
       source, _loaded_at FROM market
UNION ALL
SELECT 'curve', series_id, date, yield, indicator, NULL, NULL, tenor, curve_type, 'US',
       source, _loaded_at FROM yields WHERE yield IS NOT NULL"""

CURVE_ROWS_IN_DISPLAY_ORDER = _with(LATEST_CATALOG, YIELDS) + """
SELECT series_id, date, tenor, yield, curve_type FROM yields"""

# Viewer -----------------------------------------------------------------------------------

SWAPS_IN_RATE_RANGE = """
SELECT * FROM swap_quotes WHERE NOT isnan(rate) AND rate BETWEEN 0.03 AND 0.045"""

SWAPS_LOADED_IN_DAYS = """
SELECT * FROM swap_quotes
WHERE _loaded_at >= TIMESTAMP '2026-10-01 00:00:00'
  AND _loaded_at < TIMESTAMP '2026-11-16 00:00:00'"""

SWAPS_OF_CURVES = "SELECT * FROM swap_quotes WHERE curve_type IN ('OISX', 'SW0000')"

_POSITION_FILTER = """report_date >= DATE '2026-07-01' AND report_date < DATE '2027-01-01'
  AND category IN ('DEALER', 'LEV_FUNDS', 'ASSET_MGR')
  AND long_positions BETWEEN 0 AND 1000000000000"""

FILTERED_POSITIONS = f"SELECT * FROM position_reports WHERE {_POSITION_FILTER}"

POSITION_FILTER_COUNTS = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE {_POSITION_FILTER}) AS filtered_rows,
       count(*) FILTER (WHERE {_POSITION_FILTER} AND contract IS NOT NULL
                          AND contract_name IS NOT NULL AND report_date IS NOT NULL
                          AND category IS NOT NULL AND long_positions IS NOT NULL
                          AND short_positions IS NOT NULL AND published_at IS NOT NULL)
         AS complete_rows
FROM position_reports"""

POSITION_COLUMN_BOUNDS = """
SELECT * FROM (
  SELECT 'report_date' AS column_name, strftime(min(report_date), '%Y-%m-%d') AS min_value,
         strftime(max(report_date), '%Y-%m-%d') AS max_value FROM position_reports
  UNION ALL
  SELECT 'long_positions', CAST(min(long_positions) AS VARCHAR),
         CAST(max(long_positions) AS VARCHAR) FROM position_reports
  UNION ALL
  SELECT 'short_positions', CAST(min(short_positions) AS VARCHAR),
         CAST(max(short_positions) AS VARCHAR) FROM position_reports
  UNION ALL
  SELECT 'published_at', strftime(min(published_at), '%Y-%m-%d %H:%M:%S.%f'),
         strftime(max(published_at), '%Y-%m-%d %H:%M:%S.%f') FROM position_reports)
WHERE min_value IS NOT NULL"""

SWAP_TEXT_DOMAINS = """
WITH pairs AS (
  SELECT DISTINCT 'tenor' AS column_name, tenor AS value FROM swap_quotes WHERE tenor IS NOT NULL
  UNION SELECT DISTINCT 'curve_type', curve_type FROM swap_quotes WHERE curve_type IS NOT NULL
  UNION SELECT DISTINCT 'quote_type', quote_type FROM swap_quotes WHERE quote_type IS NOT NULL
  UNION SELECT DISTINCT 'source', source FROM swap_quotes WHERE source IS NOT NULL)
SELECT column_name, value FROM pairs
WHERE column_name IN (SELECT column_name FROM pairs GROUP BY column_name
                      HAVING count(*) BETWEEN 1 AND 20)"""

POSITIONS_LONG_FORM = """
SELECT report_date, contract, category, 'long_positions' AS measure,
       CAST(long_positions AS DOUBLE) AS value FROM position_reports
UNION ALL
SELECT report_date, contract, category, 'short_positions',
       CAST(short_positions AS DOUBLE) FROM position_reports"""

RELEASES_ON_TIME_AXIS = f"""
SELECT *, CAST({_date('realtime_start')} AS TIMESTAMP) AS t FROM release_fetches
WHERE {_date('realtime_start')} IS NOT NULL"""

WEEKLY_MEAN_SWAP_RATE = """
WITH rows AS (
  SELECT CAST(date_trunc('week', _loaded_at) AS DATE) AS ws,
         CASE WHEN isnan(rate) THEN NULL ELSE rate END AS v
  FROM swap_quotes WHERE _loaded_at IS NOT NULL),
weeks AS (
  SELECT CAST(w AS DATE) AS ws FROM generate_series(
    (SELECT min(ws) FROM rows), (SELECT max(ws) FROM rows), INTERVAL 7 DAY) t(w))
SELECT CAST(weeks.ws + 6 AS TIMESTAMP) AS bucket, avg(rows.v) AS value
FROM weeks LEFT JOIN rows USING (ws) GROUP BY weeks.ws"""

MONTHLY_MEDIAN_SWAP_RATE_BY_SIDE = """
SELECT CAST(last_day(_loaded_at) AS TIMESTAMP) AS bucket, curve_type, quote_type,
       median(CASE WHEN isnan(rate) THEN NULL ELSE rate END) AS value
FROM swap_quotes
WHERE _loaded_at IS NOT NULL AND curve_type IS NOT NULL AND quote_type IS NOT NULL
GROUP BY ALL"""

SELECTED_POSITIONS = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY report_date NULLS FIRST, contract NULLS FIRST,
                            category NULLS FIRST, published_at NULLS FIRST,
                            long_positions NULLS FIRST, short_positions NULLS FIRST,
                            contract_name NULLS FIRST) - 1 AS position, *
  FROM position_reports)
WHERE position IN (0, 1, 2, 7, 100, 2500, 10000000)"""

EXPORTED_SWAPS = """
SELECT * FROM swap_quotes"""

MONTHLY_MEAN_SWAP_RATE_BY_CURVE = """
SELECT CAST(last_day(date) AS DATE) AS bucket, curve_type, 'rate' AS measure,
       avg(CASE WHEN isnan(rate) THEN NULL ELSE rate END) AS value
FROM swap_quotes
WHERE date IS NOT NULL AND curve_type IS NOT NULL
GROUP BY ALL"""

EXPORTED_MARKET_SERIES = _with(LATEST_CATALOG, MARKET) + """
SELECT series_id, date, value, indicator, asset_class, maturity FROM market
WHERE series_id IN ('RTONX', 'SP000004')"""

# Quality and metadata -------------------------------------------------------------------------

RELEASE_NULL_COUNTS = """
SELECT * FROM (VALUES
  ('run_id', (SELECT count(*) FILTER (WHERE run_id IS NULL) FROM release_fetches)),
  ('series_id', (SELECT count(*) FILTER (WHERE series_id IS NULL) FROM release_fetches)),
  ('date', (SELECT count(*) FILTER (WHERE date IS NULL) FROM release_fetches)),
  ('value', (SELECT count(*) FILTER (WHERE value IS NULL) FROM release_fetches)),
  ('realtime_start', (SELECT count(*) FILTER (WHERE realtime_start IS NULL) FROM release_fetches)),
  ('realtime_end', (SELECT count(*) FILTER (WHERE realtime_end IS NULL) FROM release_fetches)),
  ('fetched_at', (SELECT count(*) FILTER (WHERE fetched_at IS NULL) FROM release_fetches))
) t(column_name, null_rows)"""
RELEASE_NULL_COUNTS = ("SELECT column_name, null_rows, null_rows = 0 AS passed FROM ("
                       + RELEASE_NULL_COUNTS + ")")

UNIT_VALUES_OUTSIDE_LIST = """
SELECT unit AS value, count(*) AS failures FROM series_catalog
WHERE unit IS NOT NULL
  AND unit NOT IN ('PERCENT', 'INDEX', 'BILLIONS', 'THOUSANDS', 'MILLIONS', 'RATE', 'UNITS')
GROUP BY unit"""

CATALOG_DOMAIN_VIOLATIONS = """
WITH pairs AS (
  SELECT 'frequency' AS column_name, 'frequency' AS domain, frequency AS value FROM series_catalog
  UNION ALL SELECT 'unit', 'unit', unit FROM series_catalog
  UNION ALL SELECT 'asset_class', 'asset_class', asset_class FROM series_catalog
  UNION ALL SELECT 'tenor', 'tenor', tenor FROM series_catalog
  UNION ALL SELECT 'category', 'category', category FROM series_catalog)
SELECT column_name, domain, value, count(*) AS rows FROM pairs p
WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM value_domains d WHERE d.domain = p.domain AND d.value = p.value)
GROUP BY ALL"""

_SPECS = """specs AS (SELECT DISTINCT ON (schema_name, table_name) * FROM table_specs)"""

TABLE_METADATA_ROWS = f"""WITH {_SPECS}
SELECT table_name, schema_name, description, table_type,
       coalesce(temporal_grain, CASE WHEN schema_name = 'ref' THEN 'STATIC' ELSE 'DAILY' END)
         AS temporal_grain,
       coalesce(primary_date_column, CASE WHEN schema_name = 'ref' THEN NULL ELSE 'date' END)
         AS primary_date_column,
       coalesce(has_revisions, false) AS has_revisions, revision_start_column,
       revision_end_column, coalesce(partition_columns, []) AS partition_columns,
       {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
FROM specs"""

COLUMN_METADATA_ROWS = f"""WITH {_SPECS},
cols AS (
  SELECT schema_name, table_name,
         coalesce(primary_date_column, CASE WHEN schema_name = 'ref' THEN NULL ELSE 'date' END)
           AS pdc,
         revision_start_column AS rsc, revision_end_column AS rec,
         coalesce(partition_columns, []) AS pcs, unnest(columns) AS c
  FROM specs)
SELECT table_name, schema_name, c.column_name, c.data_type, c.description,
       schema_name <> 'ref' AND coalesce(c.column_name = pdc, false) AS is_primary_date,
       schema_name <> 'ref' AND (coalesce(c.column_name = rsc, false)
                                 OR coalesce(c.column_name = rec, false)) AS is_revision_timestamp,
       starts_with(c.column_name, '_') AS is_system_metadata,
       schema_name <> 'ref' AND list_contains(pcs, c.column_name) AS is_partition_key,
       {LOAD_TS} AS created_at
FROM cols"""

CREATED_TABLES_REPORT = f"""WITH {_SPECS}
SELECT schema_name, table_name, CAST(len(columns) AS INTEGER) AS column_count,
       coalesce(partition_columns, []) AS partition_columns, true AS created
FROM specs"""

US_DATE_DIMENSION = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)),
hol AS (SELECT holiday_date, max(holiday_name) AS holiday_name FROM market_holidays
        WHERE market = 'US' GROUP BY holiday_date),
base AS (
  SELECT d.date, h.holiday_date IS NOT NULL AS is_holiday, h.holiday_name,
         isodow(d.date) <= 5 AND h.holiday_date IS NULL AS is_business_day
  FROM days d LEFT JOIN hol h ON h.holiday_date = d.date)
SELECT b.date, CAST(year(b.date) AS INTEGER) AS year, CAST(quarter(b.date) AS INTEGER) AS quarter,
       CAST(month(b.date) AS INTEGER) AS month, CAST(day(b.date) AS INTEGER) AS day,
       CAST(isodow(b.date) AS INTEGER) AS day_of_week, dayname(b.date) AS day_name,
       b.is_business_day, b.date = last_day(b.date) AS is_month_end,
       b.date = last_day(b.date) AND month(b.date) % 3 = 0 AS is_quarter_end,
       month(b.date) = 12 AND day(b.date) = 31 AS is_year_end, b.is_holiday, b.holiday_name,
       (SELECT max(x.date) FROM base x WHERE x.is_business_day AND x.date < b.date)
         AS prior_business_day,
       (SELECT min(x.date) FROM base x WHERE x.is_business_day AND x.date > b.date)
         AS next_business_day
FROM base b"""

# Analytics ----------------------------------------------------------------------------------------

CURVE_SPREAD_2S10S = _with(LATEST_CATALOG, YIELDS, POINTS) + """
SELECT a.date, a.curve_type, (b.yield - a.yield) * 10000.0 AS spread_bp
FROM points a JOIN points b ON a.date = b.date AND a.curve_type = b.curve_type
WHERE a.tenor = '2Y' AND b.tenor = '10Y'"""

BUTTERFLY_2S5S10S = _with(LATEST_CATALOG, YIELDS, POINTS) + """
SELECT a.date, a.curve_type, (2 * b.yield - a.yield - c.yield) * 10000.0 AS butterfly_bp
FROM points a JOIN points b ON a.date = b.date AND a.curve_type = b.curve_type
JOIN points c ON a.date = c.date AND a.curve_type = c.curve_type
WHERE a.tenor = '2Y' AND b.tenor = '5Y' AND c.tenor = '10Y'"""

SWAP_SPREAD_TO_GOVERNMENT = _with(LATEST_CATALOG, YIELDS, POINTS) + """,
mids AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT date, curve_type, tenor, rate,
           row_number() OVER (PARTITION BY date, curve_type, tenor
                              ORDER BY _loaded_at DESC, rate DESC) AS rn
    FROM swap_quotes WHERE quote_type = 'MID' AND rate IS NOT NULL AND NOT isnan(rate))
  WHERE rn = 1)
SELECT m.date, m.curve_type AS swap_curve, m.tenor, (m.rate - p.yield) * 10000.0 AS spread_bp
FROM mids m JOIN points p ON p.date = m.date AND p.tenor = m.tenor AND p.curve_type = 'CMT'"""

_SPREAD = """spread AS (
  SELECT a.date, a.curve_type, (b.yield - a.yield) * 10000.0 AS spread_bp
  FROM points a JOIN points b ON a.date = b.date AND a.curve_type = b.curve_type
  WHERE a.tenor = '2Y' AND b.tenor = '10Y'),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY curve_type ORDER BY date) AS i FROM spread)"""

SPREAD_ZSCORES = _with(LATEST_CATALOG, YIELDS, POINTS, _SPREAD) + """,
stats AS (
  SELECT n.date, n.curve_type, n.spread_bp,
         (SELECT avg(m.spread_bp) FROM numbered m WHERE m.curve_type = n.curve_type
            AND m.i BETWEEN n.i - 19 AND n.i) AS m20,
         (SELECT stddev_samp(m.spread_bp) FROM numbered m WHERE m.curve_type = n.curve_type
            AND m.i BETWEEN n.i - 19 AND n.i) AS s20,
         (SELECT avg(m.spread_bp) FROM numbered m WHERE m.curve_type = n.curve_type
            AND m.i BETWEEN n.i - 59 AND n.i) AS m60,
         (SELECT stddev_samp(m.spread_bp) FROM numbered m WHERE m.curve_type = n.curve_type
            AND m.i BETWEEN n.i - 59 AND n.i) AS s60, n.i
  FROM numbered n)
SELECT date, curve_type, spread_bp,
       CASE WHEN i >= 20 AND s20 > 1e-6 THEN (spread_bp - m20) / s20 END AS z_score_20d,
       CASE WHEN i >= 60 AND s60 > 1e-6 THEN (spread_bp - m60) / s60 END AS z_score_60d
FROM stats"""

SPREAD_PERCENTILE_1Y = _with(LATEST_CATALOG, YIELDS, POINTS, _SPREAD) + """
SELECT n.date, n.curve_type, n.spread_bp,
       (SELECT count(*) FILTER (WHERE m.spread_bp <= n.spread_bp) / count(*) FROM spread m
        WHERE m.curve_type = n.curve_type AND m.date BETWEEN n.date - 365 AND n.date)
         AS percentile_1y
FROM spread n"""

REALIZED_VOLATILITY_TABLE = _with(LATEST_CATALOG, MARKET) + """,
numbered AS (
  SELECT series_id, date, value, asset_class,
         row_number() OVER (PARTITION BY series_id ORDER BY date) AS i FROM market),
changes AS (
  SELECT a.series_id, a.date, a.i, a.asset_class,
         CASE WHEN a.asset_class IN ('RATE', 'SPREAD', 'CREDIT') THEN a.value - b.value
              WHEN a.value > 0 AND b.value > 0 THEN ln(a.value / b.value) END AS chg
  FROM numbered a LEFT JOIN numbered b ON b.series_id = a.series_id AND b.i = a.i - 1),
wins AS (SELECT unnest([20, 60, 252]) AS w),
vols AS (
  SELECT c.date, c.series_id AS instrument, w.w AS "window", c.asset_class,
         (SELECT CASE WHEN count(x.chg) = w.w THEN stddev_samp(x.chg) * sqrt(252.0) END
          FROM changes x WHERE x.series_id = c.series_id AND x.i BETWEEN c.i - w.w + 1 AND c.i)
           AS realized_vol
  FROM changes c, wins w)
SELECT date, instrument, CAST("window" AS INTEGER) AS "window", realized_vol,
       CASE WHEN asset_class IN ('RATE', 'SPREAD', 'CREDIT') THEN realized_vol * 100.0 END
         AS realized_vol_bp
FROM vols WHERE realized_vol IS NOT NULL"""

POSITION_CHANGES = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT contract, category, report_date, long_positions, short_positions,
           row_number() OVER (PARTITION BY contract, category, report_date
                              ORDER BY published_at DESC, long_positions DESC NULLS LAST,
                                       short_positions DESC NULLS LAST) AS rn
    FROM position_reports) WHERE rn = 1),
net AS (SELECT *, long_positions - short_positions AS net_positions FROM latest)
SELECT n.contract, n.category, n.report_date, n.long_positions, n.short_positions,
       n.net_positions, n.long_positions - p.long_positions AS change_long,
       n.short_positions - p.short_positions AS change_short,
       n.net_positions - p.net_positions AS change_net
FROM net n LEFT JOIN net p ON p.contract = n.contract AND p.category = n.category
  AND p.report_date = (SELECT max(x.report_date) FROM net x WHERE x.contract = n.contract
                         AND x.category = n.category AND x.report_date < n.report_date)"""

LINEAR_CURVE_ON_HALF_YEARS = _with(LATEST_CATALOG, YIELDS, POINTS) + """,
grid AS (SELECT CAST(unnest(range(1, 61)) AS DOUBLE) * 0.5 AS years),
cd AS (SELECT DISTINCT date, curve_type FROM points),
pairs AS (
  SELECT cd.date, cd.curve_type, g.years AS t,
         (SELECT arg_max(p.yield, p.years) FROM points p WHERE p.date = cd.date
            AND p.curve_type IS NOT DISTINCT FROM cd.curve_type AND p.years <= g.years) AS y_lo,
         (SELECT max(p.years) FROM points p WHERE p.date = cd.date
            AND p.curve_type IS NOT DISTINCT FROM cd.curve_type AND p.years <= g.years) AS x_lo,
         (SELECT arg_min(p.yield, p.years) FROM points p WHERE p.date = cd.date
            AND p.curve_type IS NOT DISTINCT FROM cd.curve_type AND p.years >= g.years) AS y_hi,
         (SELECT min(p.years) FROM points p WHERE p.date = cd.date
            AND p.curve_type IS NOT DISTINCT FROM cd.curve_type AND p.years >= g.years) AS x_hi
  FROM cd, grid g)
SELECT date, curve_type, t AS years,
       CASE WHEN x_lo IS NULL THEN y_hi WHEN x_hi IS NULL THEN y_lo WHEN x_hi = x_lo THEN y_lo
            ELSE y_lo + (y_hi - y_lo) * (t - x_lo) / (x_hi - x_lo) END AS yield
FROM pairs"""

CMT_STANDARD_SPREADS = _with(LATEST_CATALOG, YIELDS, POINTS) + f""",
cmt AS (SELECT * FROM points WHERE curve_type = 'CMT'),
s AS (
  SELECT a.date, '2s10s' AS spread_type, '2Y' AS tenor_1, '10Y' AS tenor_2,
         CAST(NULL AS VARCHAR) AS tenor_3, (b.yield - a.yield) * 10000.0 AS spread_value
  FROM cmt a JOIN cmt b ON a.date = b.date WHERE a.tenor = '2Y' AND b.tenor = '10Y'
  UNION ALL
  SELECT a.date, '3m10y', '3M', '10Y', NULL, (b.yield - a.yield) * 10000.0
  FROM cmt a JOIN cmt b ON a.date = b.date WHERE a.tenor = '3M' AND b.tenor = '10Y'
  UNION ALL
  SELECT a.date, '5s30s', '5Y', '30Y', NULL, (b.yield - a.yield) * 10000.0
  FROM cmt a JOIN cmt b ON a.date = b.date WHERE a.tenor = '5Y' AND b.tenor = '30Y'
  UNION ALL
  SELECT a.date, 'fly_2s5s10s', '2Y', '5Y', '10Y', (2 * b.yield - a.yield - c.yield) * 10000.0
  FROM cmt a JOIN cmt b ON a.date = b.date JOIN cmt c ON a.date = c.date
  WHERE a.tenor = '2Y' AND b.tenor = '5Y' AND c.tenor = '10Y'),
w AS (
  SELECT *,
    count(*) OVER w20 AS n20, avg(spread_value) OVER w20 AS m20,
    stddev_samp(spread_value) OVER w20 AS s20,
    count(*) OVER w60 AS n60, avg(spread_value) OVER w60 AS m60,
    stddev_samp(spread_value) OVER w60 AS s60
  FROM s
  WINDOW w20 AS (PARTITION BY spread_type ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY spread_type ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT date, spread_type, tenor_1, tenor_2, tenor_3, spread_value,
       CASE WHEN n20 = 20 AND s20 > 1e-6 THEN (spread_value - m20) / s20 END AS z_score_20d,
       CASE WHEN n60 = 60 AND s60 > 1e-6 THEN (spread_value - m60) / s60 END AS z_score_60d,
       (SELECT count(*) FILTER (WHERE x.spread_value <= w.spread_value) / count(*) FROM s x
        WHERE x.spread_type = w.spread_type AND x.date BETWEEN w.date - 365 AND w.date)
         AS percentile_1y,
       {LOAD_TS} AS _loaded_at
FROM w"""

MISSING_BUSINESS_DAYS = _with(LATEST_CATALOG, MARKET) + """,
span AS (SELECT series_id, min(date) AS a, max(date) AS b FROM market GROUP BY series_id),
days AS (SELECT series_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (
  SELECT d.series_id, d.day, m.date,
         max(m.date) OVER (PARTITION BY d.series_id ORDER BY d.day) AS previous_date,
         min(m.date) OVER (PARTITION BY d.series_id ORDER BY d.day DESC) AS next_date,
         count(m.date) OVER (PARTITION BY d.series_id, date_trunc('week', d.day)) AS in_week
  FROM days d LEFT JOIN market m ON m.series_id = d.series_id AND m.date = d.day)
SELECT f.series_id, f.day AS missing_date, f.previous_date, f.next_date
FROM filled f JOIN mcat c USING (series_id)
WHERE f.date IS NULL AND isodow(f.day) <= 5
  AND NOT EXISTS (SELECT 1 FROM market_holidays h WHERE h.market = 'US' AND h.holiday_date = f.day)
  AND NOT (c.frequency IS NOT DISTINCT FROM 'WEEKLY' AND f.in_week > 0)"""


FEATURES_ON_FRIDAYS = _with(LATEST_CATALOG, MARKET, YIELDS, INDICATORS, POINTS) + """,
fridays AS (
  SELECT CAST(d AS DATE) AS f FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-11-01', INTERVAL 1 DAY) t(d)
  WHERE dayofweek(d) = 5),
known AS (
  SELECT f, 'indicator' AS source, series_id AS name, '' AS detail, observation_date AS value_date, value,
         realtime_start AS version
  FROM fridays JOIN indicators ON realtime_start <= f
  UNION ALL
  SELECT f, 'market', series_id, '', date, value, date FROM fridays JOIN market ON date <= f
  UNION ALL
  SELECT f, 'curve', curve_type, tenor, date, yield, date FROM fridays JOIN points ON date <= f
  UNION ALL
  SELECT f, 'position', contract, category, report_date, long_positions - short_positions, f
  FROM (SELECT * FROM fridays JOIN position_reports ON published_at < f + INTERVAL 1 DAY
        QUALIFY row_number() OVER (PARTITION BY f, contract, category, report_date
          ORDER BY published_at DESC, long_positions DESC NULLS LAST, short_positions DESC NULLS LAST) = 1)
  WHERE long_positions - short_positions IS NOT NULL)
SELECT f AS date, source, name, detail, value_date, CAST(value AS DOUBLE) AS value FROM known
QUALIFY row_number() OVER (PARTITION BY f, source, name, detail ORDER BY value_date DESC, version DESC, value DESC) = 1"""

CARRY_AND_ROLLDOWN = _with(LATEST_CATALOG, MARKET, YIELDS, POINTS) + """,
held AS (SELECT *, years - 0.25 AS t FROM points WHERE years > 0.25),
near AS (
  SELECT h.date, h.curve_type, h.tenor, h.yield, h.t,
         max(p.years) FILTER (p.years <= h.t) AS x_lo, arg_max(p.yield, p.years) FILTER (p.years <= h.t) AS y_lo,
         min(p.years) FILTER (p.years >= h.t) AS x_hi, arg_min(p.yield, p.years) FILTER (p.years >= h.t) AS y_hi
  FROM held h JOIN points p ON p.date = h.date AND p.curve_type IS NOT DISTINCT FROM h.curve_type
  GROUP BY ALL)
SELECT date, curve_type, tenor,
       (yield - (SELECT arg_max(m.value, m.date) FROM market m WHERE m.series_id = 'RTONX' AND m.date <= near.date) / 100)
         * 0.25 * 10000 AS carry_bp,
       (yield - CASE WHEN x_lo IS NULL THEN y_hi WHEN x_hi = x_lo THEN y_lo
                     ELSE y_lo + (y_hi - y_lo) * (t - x_lo) / (x_hi - x_lo) END) * 10000 AS rolldown_bp
FROM near"""

CORRELATION_WITH_TEN_YEAR_YIELD = _with(LATEST_CATALOG, MARKET, YIELDS, POINTS) + """,
both_known AS (
  SELECT m.series_id, m.date, m.value, m.asset_class, p.yield,
         row_number() OVER (PARTITION BY m.series_id ORDER BY m.date) AS i
  FROM market m JOIN points p ON p.date = m.date AND p.curve_type = 'CMT' AND p.tenor = '10Y'),
changes AS (
  SELECT b.series_id, b.date, b.yield - a.yield AS y,
         CASE WHEN b.asset_class IN ('RATE', 'SPREAD', 'CREDIT') THEN b.value - a.value
              WHEN a.value > 0 AND b.value > 0 THEN ln(b.value / a.value) END AS x
  FROM both_known b JOIN both_known a ON a.series_id = b.series_id AND a.i = b.i - 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date) AS n FROM changes WHERE x IS NOT NULL)
SELECT c.date, c.series_id,
       CASE WHEN max(w.x) - min(w.x) > 1e-12 AND max(w.y) - min(w.y) > 1e-12 THEN corr(w.x, w.y) END AS correlation
FROM numbered c JOIN numbered w ON w.series_id = c.series_id AND w.n BETWEEN c.n - 59 AND c.n
WHERE c.n >= 60 GROUP BY c.date, c.series_id"""
