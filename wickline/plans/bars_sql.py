"""DuckDB SQL for the bar queries."""

SERIES_CTE = """
series AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i, count(*) OVER (PARTITION BY symbol) AS m
    FROM (SELECT DISTINCT * FROM price_bars)
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
)"""

# Avoid isnan: DuckDB treats it as always false for a Parquet column whose statistics show no NaN.
_BAR_SELECT_LIST = """symbol, ts, if(isfinite(open) OR isinf(open), open, NULL) AS open,
    if(isfinite(high) OR isinf(high), high, NULL) AS high, if(isfinite(low) OR isinf(low), low, NULL) AS low,
    if(isfinite(close) OR isinf(close), close, NULL) AS close, volume"""

_REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT download_id, symbol, fetched_at,
        timezone('UTC', start_date::TIMESTAMP) AS opens, timezone('UTC', end_date::TIMESTAMP) AS closes
    FROM (SELECT *, unnest(tickers) AS symbol FROM downloads)
    WHERE symbol IS NOT NULL
)"""

_REQUESTED_CELLS_CTE = """
cells AS (
    SELECT r.download_id, symbol, fetched_at, row_no, ts, cell.field AS field,
        CASE WHEN isfinite(cell.amount) THEN cell.amount END AS amount
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS k FROM download_rows) d
    JOIN requests r ON r.download_id = d.download_id AND symbol = cell.ticker AND ts >= opens AND ts < closes
    QUALIFY row_number() OVER (PARTITION BY r.download_id, row_no, symbol, cell.field ORDER BY k) = 1
)"""

FLATTENED_RESPONSES = """
WITH cells AS (
    SELECT download_id, row_no, cell.ticker AS symbol, ts, cell.field AS field,
        CASE WHEN isfinite(cell.amount) THEN cell.amount END AS amount
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS k FROM download_rows)
    QUALIFY row_number() OVER (PARTITION BY download_id, row_no, cell.ticker, cell.field ORDER BY k) = 1
)
SELECT download_id, row_no, symbol, ts,
    max(amount) FILTER (field = 'Open') AS open, max(amount) FILTER (field = 'High') AS high,
    max(amount) FILTER (field = 'Low') AS low, max(amount) FILTER (field = 'Close') AS close,
    try_cast(trunc(max(amount) FILTER (field = 'Volume')) AS BIGINT) AS volume
FROM cells WHERE symbol IS NOT NULL GROUP BY ALL"""

DOWNLOADED_BARS = f"""
WITH {_REQUESTS_CTE}, {_REQUESTED_CELLS_CTE},
whole AS (
    SELECT download_id, symbol FROM cells WHERE field IN ('Open', 'High', 'Low', 'Close', 'Volume')
    GROUP BY ALL HAVING count(DISTINCT field) = 5
),
bars AS (
    SELECT download_id, symbol, fetched_at, row_no, ts,
        max(amount) FILTER (field = 'Open') AS open, max(amount) FILTER (field = 'High') AS high,
        max(amount) FILTER (field = 'Low') AS low, max(amount) FILTER (field = 'Close') AS close,
        try_cast(trunc(max(amount) FILTER (field = 'Volume')) AS BIGINT) AS volume
    FROM cells JOIN whole USING (download_id, symbol) GROUP BY ALL
)
SELECT symbol, ts, open, high, low, close, volume FROM bars
WHERE coalesce(open, high, low, close) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, download_id DESC, row_no DESC) = 1"""

RESPONSE_CHECKS = f"""
WITH {_REQUESTS_CTE}, {_REQUESTED_CELLS_CTE},
found AS (
    SELECT download_id, symbol, count(DISTINCT row_no) AS n_rows, list(DISTINCT field) AS fields,
        count(DISTINCT row_no) FILTER (field IN ('Open', 'High', 'Low', 'Close') AND amount IS NOT NULL) AS n_priced
    FROM requests LEFT JOIN cells USING (download_id, symbol) GROUP BY ALL
)
SELECT download_id, symbol, n_rows, n_priced,
    coalesce(array_to_string(
        list_filter(['Open', 'High', 'Low', 'Close', 'Volume'], lambda f: NOT list_contains(fields, f)), ','
    ), '') AS missing_fields,
    CASE WHEN n_priced = 0 THEN 'empty' WHEN missing_fields != '' THEN 'missing_field' ELSE 'ok' END AS status
FROM found"""

STUDY_BARS = f"""
SELECT DISTINCT {_BAR_SELECT_LIST} FROM price_bars
WHERE ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-06-17 00:00:00+00'
    AND symbol IN (SELECT unnest(tickers) FROM downloads)"""

COVERED_BARS = f"""
WITH {_REQUESTS_CTE}
SELECT b.*, count(*) AS n_requests
FROM (SELECT DISTINCT {_BAR_SELECT_LIST} FROM price_bars) b JOIN requests r ON r.symbol = b.symbol AND ts >= opens AND ts < closes
GROUP BY ALL"""

ARCHIVED_BARS = r"""
WITH lines AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS fields FROM bar_csv_lines),
headers AS (
    SELECT file_id, fields AS names FROM lines
    WHERE line_no = 1
        AND list_sort(list_filter(fields, lambda f: f IN ('Datetime', 'open', 'high', 'low', 'close', 'volume')))
            = ['Datetime', 'close', 'high', 'low', 'open', 'volume']
),
texts AS (
    SELECT file_id, line_no, symbol, fields[list_position(names, 'Datetime')] AS moment,
        list_transform(['open', 'high', 'low', 'close', 'volume'],
            lambda name: nullif(nullif(fields[list_position(names, name)], ''), 'NaN')) AS v
    FROM lines JOIN headers USING (file_id) WHERE line_no > 1 AND len(fields) = len(names)
)
SELECT file_id, line_no, symbol, try_strptime(moment, '%Y-%m-%d %H:%M:%S%z') AS ts,
    try_cast(v[1] AS DOUBLE) AS open, try_cast(v[2] AS DOUBLE) AS high, try_cast(v[3] AS DOUBLE) AS low,
    try_cast(v[4] AS DOUBLE) AS close, try_cast(regexp_extract(v[5], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS volume
FROM texts
WHERE regexp_full_match(moment, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d') AND ts IS NOT NULL
    AND len(list_filter(v[1:4], lambda p: NOT regexp_full_match(p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) = 0
    AND (v[5] IS NULL OR volume IS NOT NULL)"""

DISTINCT_BARS = f"SELECT DISTINCT {_BAR_SELECT_LIST} FROM price_bars"

FIRST_BARS = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts)::INTEGER AS row_no
FROM ({DISTINCT_BARS}) QUALIFY row_no <= 5"""

HOURLY_BARS = """
SELECT symbol, hour AS ts, first(price ORDER BY quoted, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY quoted, tick_id) AS close, sum(coalesce(quantity, 0))::BIGINT AS volume, count(*) AS n_ticks
FROM (
    SELECT DISTINCT tick_id, symbol, ts AS quoted, time_bucket(INTERVAL 1 HOUR, ts, 'UTC') AS hour, price, quantity
    FROM price_ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)
)
GROUP BY symbol, hour"""

ROLLED_UP_BARS = f"""
WITH {SERIES_CTE},
periods AS (
    SELECT '4h' AS bar_size, time_bucket(INTERVAL 4 HOUR, ts, 'UTC') AS period, * FROM series
    UNION ALL SELECT '1d', time_bucket(INTERVAL 1 DAY, ts, 'UTC'), * FROM series
    UNION ALL SELECT '1wk', time_bucket(INTERVAL 1 WEEK, ts, 'UTC'), * FROM series
)
SELECT symbol, bar_size, period AS ts, arg_min(open, i) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, i) AS close, sum(coalesce(volume, 0))::BIGINT AS volume, count(*) AS n_bars
FROM periods GROUP BY symbol, bar_size, period"""

MERGED_BARS = f"""
WITH winners AS (
    SELECT {_BAR_SELECT_LIST}, update_id FROM bar_updates WHERE symbol IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, update_id DESC) = 1
),
store AS ({DISTINCT_BARS})
SELECT *, 'replaced' AS outcome FROM winners SEMI JOIN store USING (symbol, ts)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN store USING (symbol, ts)
UNION ALL SELECT *, NULL, 'kept' FROM store ANTI JOIN winners USING (symbol, ts)"""

BAR_AUDIT = """
WITH bars AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY symbol ORDER BY ts) AS step,
        coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close), false) AS priced
    FROM (SELECT *, count(*) AS copies FROM price_bars GROUP BY ALL)
)
SELECT symbol, count(*) AS n_bars, sum(copies - 1)::BIGINT AS n_repeats, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (NOT priced OR volume IS NULL) AS n_incomplete,
    count(*) FILTER (priced AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
        OR high < open OR high < low OR high < close OR low > open OR low > close)) AS n_impossible,
    count(*) FILTER (priced AND high = low) AS n_flat,
    count(*) FILTER (step > 3600000000) AS n_gaps, max(step) // 1000000 AS longest_step_seconds
FROM bars GROUP BY symbol"""
