"""DuckDB SQL for the indicator queries. Recursive CTEs evaluate recurrences row by row over each full series."""

from wickline.operators.candles import ALL_PATTERNS, flag_column
from wickline.plans.bars_sql import MERGED_BARS, ROLLED_UP_BARS, SERIES_CTE
from wickline.plans.candles_sql import FLAGS_CTE

# Reads {inputs}(symbol, name, i, x, n, a). Each EMA of x is seeded with the mean of its first n inputs and uses
# smoothing factor a.
_AVERAGES_CTE = """
{averages} AS (
    SELECT symbol, name, max(i) AS i, avg(x) AS y
    FROM (SELECT * FROM {inputs} QUALIFY row_number() OVER (PARTITION BY symbol, name ORDER BY i) <= n)
    GROUP BY symbol, name, n HAVING count(*) = n
    UNION ALL
    SELECT s.symbol, s.name, s.i, a * x + (1 - a) * y
    FROM {averages} p JOIN {inputs} s ON s.symbol = p.symbol AND s.name = p.name AND s.i = p.i + 1
)"""

_PRICE_MOVES_CTE = """
moves AS (
    SELECT symbol, i, greatest(close - p, 0) AS gain, greatest(p - close, 0) AS loss,
        greatest(high - low, abs(high - p), abs(low - p)) AS true_range
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS p FROM series) WHERE i >= 1
)"""

_WEIGHTED_MOVES_CTE = f"""{_PRICE_MOVES_CTE},
weighted AS (
    SELECT symbol, i, gain, loss, true_range, 1::DOUBLE AS weight FROM moves WHERE i = 1
    UNION ALL
    SELECT s.symbol, s.i, s.gain + p.gain * 13 / 14, s.loss + p.loss * 13 / 14, s.true_range + p.true_range * 13 / 14,
        1 + weight * 13 / 14
    FROM weighted p JOIN moves s ON s.symbol = p.symbol AND s.i = p.i + 1
)"""

# The fast EMA uses closes starting at row {fast_from}.
_MACD_CTE = f"""
macd_inputs AS (
    SELECT symbol, 'fast' AS name, i, close AS x, 12 AS n, 2 / 13 AS a FROM series WHERE i >= {{fast_from}}
    UNION ALL SELECT symbol, 'slow', i, close, 26, 2 / 27 FROM series
), {_AVERAGES_CTE.format(averages="macd_averages", inputs="macd_inputs")},
line AS (
    SELECT symbol, 'signal' AS name, i, max(y) FILTER (name = 'fast') - max(y) FILTER (name = 'slow') AS x,
        9 AS n, 2 / 10 AS a
    FROM macd_averages WHERE i >= 25 GROUP BY symbol, i
), {_AVERAGES_CTE.format(averages="signal", inputs="line")},
macd_values AS (
    SELECT symbol, i, x AS macd, x - y AS macd_hist, y AS macd_signal FROM line LEFT JOIN signal USING (symbol, i)
)"""

SIMPLE_AVERAGE = f"""
WITH {SERIES_CTE}
SELECT symbol, ts, if(i >= 19, avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING), NULL) AS sma_20
FROM series"""

EXPONENTIAL_AVERAGE = f"""
WITH RECURSIVE {SERIES_CTE},
inputs AS (SELECT symbol, 'ema' AS name, i, close AS x, 50 AS n, 2 / 51 AS a FROM series),
{_AVERAGES_CTE.format(averages="averages", inputs="inputs")}
SELECT symbol, ts, y AS ema_50 FROM series LEFT JOIN averages USING (symbol, i)"""

RELATIVE_STRENGTH = f"""
WITH RECURSIVE {SERIES_CTE}, {_WEIGHTED_MOVES_CTE}
SELECT symbol, ts, if(i >= 14, 100 * (gain / nullif(gain + loss, 0)), NULL) AS rsi_14
FROM series LEFT JOIN weighted USING (symbol, i)"""

AVERAGE_TRUE_RANGE = f"""
WITH RECURSIVE {SERIES_CTE}, {_WEIGHTED_MOVES_CTE}
SELECT symbol, ts, if(i >= 14, true_range / weight, NULL) AS atr_14 FROM series LEFT JOIN weighted USING (symbol, i)"""

MACD = f"""
WITH RECURSIVE {SERIES_CTE}, {_MACD_CTE.format(fast_from=0)}
SELECT symbol, ts, macd, macd_hist, macd_signal FROM series LEFT JOIN macd_values USING (symbol, i)"""

BANDS_CTE = """
bands AS (
    SELECT *, if(i >= 19, avg(close) OVER w, NULL) AS bb_mid,
        if(min(close) OVER w = max(close) OVER w, 0, stddev_pop(close) OVER w) AS deviation,
        bb_mid - 2 * deviation AS bb_lower, bb_mid + 2 * deviation AS bb_upper,
        100 * (bb_upper - bb_lower) / nullif(bb_mid, 0) AS bb_width,
        if(bb_upper = bb_lower, 1, (close - bb_lower) / (bb_upper - bb_lower)) AS bb_pct
    FROM series WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
)"""

BOLLINGER_BANDS = f"WITH {SERIES_CTE}, {BANDS_CTE} SELECT symbol, ts, bb_lower, bb_mid, bb_upper, bb_width, bb_pct FROM bands"

STOCHASTIC = f"""
WITH {SERIES_CTE},
places AS (
    SELECT *, coalesce(100 * (close - min(low) OVER w) / nullif(max(high) OVER w - min(low) OVER w, 0), 0) AS place
    FROM series WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING)
),
smoothed AS (
    SELECT *, if(i >= 15, avg(place) OVER (PARTITION BY symbol ORDER BY ts ROWS 2 PRECEDING), NULL) AS stoch_k
    FROM places
)
SELECT symbol, ts, stoch_k,
    if(i >= 17, avg(stoch_k) OVER (PARTITION BY symbol ORDER BY ts ROWS 2 PRECEDING), NULL) AS stoch_d
FROM smoothed"""

WILDER_INDICATORS = f"""
WITH RECURSIVE {SERIES_CTE}, {_PRICE_MOVES_CTE}, {_MACD_CTE.format(fast_from=14)},
inputs AS (SELECT *, 14 AS n, 1 / 14 AS a FROM (UNPIVOT moves ON gain, loss, true_range INTO NAME name VALUE x)),
{_AVERAGES_CTE.format(averages="averages", inputs="inputs")},
wilder AS (
    SELECT symbol, i, max(y) FILTER (name = 'true_range') AS atr_14,
        coalesce(100 * max(y) FILTER (name = 'gain') / nullif(sum(y) FILTER (name != 'true_range'), 0), 0) AS rsi_14
    FROM averages GROUP BY symbol, i
)
SELECT symbol, ts, rsi_14, atr_14, macd, macd_hist, macd_signal
FROM series LEFT JOIN wilder USING (symbol, i) LEFT JOIN (FROM macd_values WHERE i >= 33) USING (symbol, i)"""

AVERAGE_SWEEP = f"""
WITH RECURSIVE {SERIES_CTE},
inputs AS (
    SELECT symbol, n AS name, i, ts, close AS x, n, 2 / (n + 1) AS a
    FROM (SELECT *, unnest([10, 20, 50, 200]) AS n FROM series)
), {_AVERAGES_CTE.format(averages="averages", inputs="inputs")}
SELECT symbol, ts, n AS n_bars, sma, y AS ema
FROM (SELECT *, avg(x) OVER (PARTITION BY symbol, n ORDER BY ts ROWS n - 1 PRECEDING) AS sma FROM inputs)
JOIN averages USING (symbol, name, i)"""

DAILY_CONTEXT = f"""
WITH RECURSIVE {SERIES_CTE},
dated AS (SELECT *, timezone('UTC', ts)::DATE AS day FROM series),
inputs AS (
    SELECT *, 'ema' AS name, 50 AS n, 2 / 51 AS a, row_number() OVER w - 1 AS i,
        if(row_number() OVER w >= 20, avg(x) OVER (w ROWS 19 PRECEDING), NULL) AS sma
    FROM (SELECT symbol, day, arg_max(close, ts) AS x FROM dated GROUP BY ALL)
    WINDOW w AS (PARTITION BY symbol ORDER BY day)
), {_AVERAGES_CTE.format(averages="averages", inputs="inputs")},
days AS (FROM inputs LEFT JOIN averages USING (symbol, i))
SELECT b.symbol, ts, d.day AS context_day, x AS daily_close, sma AS daily_sma_20, y AS daily_ema_50
FROM dated b ASOF LEFT JOIN days d ON d.symbol = b.symbol AND b.day > d.day"""

_INDICATOR_ROWS = f"""
SELECT symbol, ts, open, high, low, close, volume, sma_20, ema_50, rsi_14, macd, macd_hist, macd_signal,
    bb_lower, bb_mid, bb_upper, bb_width, bb_pct, atr_14, stoch_k, stoch_d
FROM (SELECT DISTINCT * FROM price_bars)
JOIN ({SIMPLE_AVERAGE}) USING (symbol, ts) JOIN ({EXPONENTIAL_AVERAGE}) USING (symbol, ts)
JOIN ({RELATIVE_STRENGTH}) USING (symbol, ts) JOIN ({MACD}) USING (symbol, ts)
JOIN ({BOLLINGER_BANDS}) USING (symbol, ts) JOIN ({AVERAGE_TRUE_RANGE}) USING (symbol, ts)
JOIN ({STOCHASTIC}) USING (symbol, ts)"""

COMPLETE_INDICATOR_ROWS = (
    f"SELECT * FROM ({_INDICATOR_ROWS}) WHERE COLUMNS(*) IS NOT NULL"
)

FEATURE_TABLE = f"WITH {SERIES_CTE}, {FLAGS_CTE} SELECT * FROM ({COMPLETE_INDICATOR_ROWS}) JOIN flags USING (symbol, ts)"

EXACT_LATEST_INDICATORS = f"""
SELECT symbol, ts, close, ema_50, macd, atr_14 FROM ({_INDICATOR_ROWS})
QUALIFY ts = max(ts) OVER (PARTITION BY symbol) AND ema_50 IS NOT NULL"""

RETURN_CORRELATIONS = f"""
WITH returns AS (
    SELECT * EXCLUDE (ts, open, high, low, close, volume),
        (lead(close, 6) OVER (PARTITION BY symbol ORDER BY ts) - close) / nullif(close, 0) AS r
    FROM ({COMPLETE_INDICATOR_ROWS}) QUALIFY r IS NOT NULL
)
SELECT symbol, feature, count(*) AS n,
    if(max(x) - min(x) > 1e-9 * max(abs(x)) AND max(r) - min(r) > 1e-9 * max(abs(r)), corr(x, r), NULL) AS correlation
FROM (UNPIVOT returns ON COLUMNS(* EXCLUDE (symbol, r)) INTO NAME feature VALUE x) GROUP BY symbol, feature"""


def build_compact_features_sql(bars_sql: str) -> str:
    """Build the feature table SQL for the bars returned by `bars_sql`, packing the pattern flags into one list."""
    flag_columns = ", ".join(map(flag_column, ALL_PATTERNS))
    features_sql = FEATURE_TABLE.replace("price_bars", "given_bars")
    return f"""
WITH given_bars AS MATERIALIZED (SELECT symbol, ts, open, high, low, close, volume FROM ({bars_sql}))
SELECT * EXCLUDE ({flag_columns}), [{flag_columns}] AS flags FROM ({features_sql})"""


REFRESHED_FEATURES = f"""
SELECT fresh.*, earlier.ts IS NULL AS is_new
FROM ({build_compact_features_sql(MERGED_BARS)}) fresh
LEFT JOIN ({COMPLETE_INDICATOR_ROWS}) earlier ON earlier.symbol = fresh.symbol AND earlier.ts = fresh.ts"""

# Prefix the symbol with the bar size so each timeframe is partitioned as a separate series.
_TIMEFRAME_BARS = (
    f"SELECT * REPLACE (bar_size || ':' || symbol AS symbol) FROM ({ROLLED_UP_BARS})"
)

TIMEFRAME_FEATURES = f"""
SELECT symbol[strpos(symbol, ':') + 1:] AS symbol, split_part(symbol, ':', 1) AS bar_size, ts AS period_start,
    * EXCLUDE (symbol, ts)
FROM ({build_compact_features_sql(_TIMEFRAME_BARS)})"""
