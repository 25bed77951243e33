"""DuckDB SQL for the label, scaling, split and sample queries."""

from wickline.plans.bars_sql import HOURLY_BARS, SERIES_CTE
from wickline.plans.indicators_sql import BANDS_CTE, FEATURE_TABLE

# Label {rows}, then re-index the labelled rows per symbol: j is the zero-based index and n the row count.
_LABELS_CTE = """
labels AS (
    SELECT *, lead(close, 6) OVER w AS future_close, lead(ts, 6) OVER w AS label_ts,
        (future_close - close) / nullif(close, 0) AS r,
        CASE WHEN r > 0.002 THEN 2 WHEN r < -0.002 THEN 0 WHEN r IS NOT NULL THEN 1 END AS target
    FROM {rows} WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
labelled AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS j, count(*) OVER (PARTITION BY symbol) AS n
    FROM labels WHERE r IS NOT NULL
)"""

_SPLIT_EXPR = """CASE WHEN {position} < ({count}) * 4 // 5 * 9 // 10 THEN 'train'
    WHEN {position} < ({count}) * 4 // 5 THEN 'val' ELSE 'test' END"""

_BAR_VALUES_CTE = f"""{SERIES_CTE},
complete AS (
    SELECT symbol, ts, open, high, low, close, volume::DOUBLE AS volume,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) <= count(*) OVER (PARTITION BY symbol) * 4 // 5 AS is_train
    FROM series WHERE volume IS NOT NULL
),
bar_values AS (UNPIVOT complete ON open, high, low, close, volume INTO NAME feature VALUE x)"""

_PIVOT_COLUMNS = """max(y) FILTER (feature = 'open') AS open, max(y) FILTER (feature = 'high') AS high,
    max(y) FILTER (feature = 'low') AS low, max(y) FILTER (feature = 'close') AS close,
    max(y) FILTER (feature = 'volume') AS volume"""

TREND_LABELS = f"""
WITH {SERIES_CTE}, {_LABELS_CTE.format(rows="series")}
SELECT symbol, ts, close, future_close, r AS price_change, target, ['Sell', 'Hold', 'Buy'][target + 1] AS class_name
FROM labels"""

KNOWN_LABELS = f"""
WITH {SERIES_CTE}, {_LABELS_CTE.format(rows="series")} SELECT symbol, ts, label_ts, r AS price_change, target FROM labelled"""

TICK_BAND_LABELS = f"""
WITH series AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i FROM ({HOURLY_BARS})),
{BANDS_CTE}, {_LABELS_CTE.format(rows="bands")}
SELECT symbol, ts, close, bb_lower, bb_mid, bb_upper, bb_pct, r AS price_change, target FROM labelled WHERE i >= 19"""

LABEL_MISMATCH = f"""
WITH {SERIES_CTE}, {_LABELS_CTE.format(rows="series")},
pairs AS (
    SELECT symbol, target AS train_target, (lead(close) OVER (PARTITION BY symbol ORDER BY ts) - close) / close AS r1,
        CASE WHEN r1 > 0.0005 THEN 2 WHEN r1 < -0.0005 THEN 0 ELSE 1 END AS eval_target
    FROM labels QUALIFY target IS NOT NULL
),
cells AS (
    SELECT symbol, count(*) AS total, unnest([0, 0, 0, 1, 1, 1, 2, 2, 2]) AS train_target,
        unnest([0, 1, 2, 0, 1, 2, 0, 1, 2]) AS eval_target
    FROM pairs GROUP BY symbol
)
SELECT symbol, train_target, eval_target, count(r1) AS n, count(r1) / total AS share
FROM cells LEFT JOIN pairs USING (symbol, train_target, eval_target)
GROUP BY symbol, train_target, eval_target, total"""

LABEL_BALANCE = f"""
WITH {SERIES_CTE},
returns AS (
    SELECT a.symbol, horizon, unnest([5, 10, 20, 50]) AS threshold_bp, (b.close - a.close) / nullif(a.close, 0) AS r
    FROM (SELECT *, unnest([1, 3, 6, 12, 24]) AS horizon FROM series) a
    LEFT JOIN series b ON b.symbol = a.symbol AND b.i = a.i + horizon
)
SELECT symbol, horizon, threshold_bp, count(*) FILTER (r < -threshold_bp / 10000) AS n_sell,
    count(*) FILTER (abs(r) <= threshold_bp / 10000) AS n_hold, count(*) FILTER (r > threshold_bp / 10000) AS n_buy
FROM returns GROUP BY symbol, horizon, threshold_bp"""

FEATURE_RANGES = f"""
WITH {_BAR_VALUES_CTE}
SELECT symbol, feature, min(x) AS min_value, max(x) AS max_value, count(*) AS n_bars FROM bar_values GROUP BY ALL"""

SCALED_BARS = f"""
WITH {_BAR_VALUES_CTE},
scaled AS (
    SELECT *, coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0) AS y
    FROM bar_values WINDOW w AS (PARTITION BY symbol, feature)
)
SELECT symbol, ts, {_PIVOT_COLUMNS} FROM scaled GROUP BY symbol, ts"""

BARS_SCALED_ON_TRAIN = f"""
WITH {_BAR_VALUES_CTE},
ranges AS (SELECT symbol, feature, min(x) AS lo, max(x) AS hi FROM bar_values WHERE is_train GROUP BY ALL),
scaled AS (SELECT *, (x - lo) / if(hi = lo, 1, hi - lo) AS y FROM bar_values JOIN ranges USING (symbol, feature))
SELECT symbol, ts, if(is_train, 'train', 'test') AS split, {_PIVOT_COLUMNS} FROM scaled GROUP BY symbol, ts, is_train"""

BAR_SEQUENCES = f"""
WITH {SERIES_CTE}, {_LABELS_CTE.format(rows="(FROM series WHERE volume IS NOT NULL)")}
SELECT symbol, ts, j - 23 AS seq_idx,
    list([open, high, low, close, volume::DOUBLE]) OVER (PARTITION BY symbol ORDER BY ts ROWS 23 PRECEDING) AS x, target
FROM labelled QUALIFY seq_idx BETWEEN 0 AND n - 25"""

TIME_SPLIT = f"""
WITH {SERIES_CTE} SELECT symbol, ts, i AS row_idx, {_SPLIT_EXPR.format(position="i", count="m")} AS split FROM series"""

PURGED_SPLIT = f"""
WITH {SERIES_CTE}, {_LABELS_CTE.format(rows="series")},
splits AS (SELECT symbol, ts, label_ts, {_SPLIT_EXPR.format(position="j", count="n")} AS split FROM labelled)
SELECT *, coalesce(label_ts >= min(ts) OVER later, false) AS purged FROM splits
WINDOW later AS (
    PARTITION BY symbol ORDER BY list_position(['train', 'val', 'test'], split)
    RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)"""

CLASS_WEIGHTS = f"""
WITH {SERIES_CTE}, {_LABELS_CTE.format(rows="series")}
SELECT symbol, target, count(*) AS n, max(t) / (count(*) OVER (PARTITION BY symbol) * count(*)) AS weight
FROM (SELECT symbol, target, j, n * 4 // 5 AS t FROM labelled) WHERE j < t GROUP BY symbol, target"""

SAMPLE_FUNNEL = f"""
WITH {SERIES_CTE},
features AS (
    SELECT * FROM series WINDOW w AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY i >= 49 AND volume IS NOT NULL AND sum(close) OVER (w ROWS 19 PRECEDING) != 0
        AND min(close) OVER w < max(close) OVER w
), {_LABELS_CTE.format(rows="features")},
counts AS (
    SELECT symbol, count(DISTINCT ts) AS n_bars,
        (SELECT count(*) FROM series WHERE symbol = b.symbol) AS n_priced,
        (SELECT count(*) FROM features WHERE symbol = b.symbol) AS n_features,
        (SELECT count(*) FROM labelled WHERE symbol = b.symbol) AS n_labelled
    FROM price_bars b GROUP BY symbol
)
SELECT *, greatest(n_labelled - 24, 0) AS n_samples, n_samples * 4 // 5 * 9 // 10 AS n_train,
    n_samples * 4 // 5 - n_train AS n_val, n_samples - n_train - n_val AS n_test
FROM counts"""

SAMPLE_CHECKSUMS = f"""
WITH features AS ({FEATURE_TABLE}), {_LABELS_CTE.format(rows="features")},
feature_values AS (
    UNPIVOT (
        SELECT symbol, ts, COLUMNS(* EXCLUDE (symbol, ts))::DOUBLE FROM features SEMI JOIN labelled USING (symbol, ts)
    )
    ON COLUMNS(* EXCLUDE (symbol, ts)) INTO NAME feature VALUE x
),
scaled AS (
    SELECT symbol, ts, coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0) AS y
    FROM feature_values WINDOW w AS (PARTITION BY symbol, feature)
)
SELECT symbol, ts, j - 23 AS seq_idx, target, {_SPLIT_EXPR.format(position="j - 23", count="n - 24")} AS split,
    lag(row_sum, 23) OVER w AS first_sum, row_sum AS last_sum, sum(row_sum) OVER (w ROWS 23 PRECEDING) AS total_sum
FROM labelled JOIN (SELECT symbol, ts, sum(y) AS row_sum FROM scaled GROUP BY ALL) USING (symbol, ts)
WINDOW w AS (PARTITION BY symbol ORDER BY ts)
QUALIFY seq_idx BETWEEN 0 AND n - 25"""
