"""DuckDB SQL for the queries that evaluate past training runs."""

from wickline.plans.bars_sql import SERIES_CTE

_PREDICTIONS_CTE = """
predictions AS (
    SELECT *, if(len(probability) = 3 AND len(list_filter(probability, lambda p: isfinite(p))) = 3,
        CASE WHEN probability[1] >= greatest(probability[2], probability[3]) THEN 0
            WHEN probability[2] >= probability[3] THEN 1 ELSE 2 END, NULL) AS prediction
    FROM (SELECT DISTINCT * FROM scored_samples)
)"""

OUTCOMES_CTE = f"{_PREDICTIONS_CTE}, outcomes AS (FROM predictions WHERE prediction IS NOT NULL AND target IN (0, 1, 2))"

_PER_CLASS_CTE = f"""{OUTCOMES_CTE},
per_class AS (
    SELECT run_id, class AS target, ['Sell', 'Hold', 'Buy'][class + 1] AS class_name,
        count(*) FILTER (actual = class AND prediction = 0) AS pred_sell,
        count(*) FILTER (actual = class AND prediction = 1) AS pred_hold,
        count(*) FILTER (actual = class AND prediction = 2) AS pred_buy,
        count(*) FILTER (actual = class) AS support, count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (actual = class AND prediction = class) AS hits
    FROM (SELECT run_id, target AS actual, prediction, unnest([0, 1, 2]) AS class FROM outcomes WHERE split = 'test')
    GROUP BY run_id, class
)"""

PREDICTED_CLASSES = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_id, symbol, ts, prediction, ['Sell', 'Hold', 'Buy'][prediction + 1] AS class_name,
    probability[prediction + 1] AS confidence
FROM predictions"""

ACCURACY = f"""
WITH {OUTCOMES_CTE}
SELECT run_id, split, count(*) AS n, count(*) FILTER (prediction = target) AS n_right, n_right / n AS accuracy
FROM outcomes GROUP BY run_id, split"""

CONFUSION_MATRIX = f"WITH {_PER_CLASS_CTE} SELECT run_id, target, class_name, pred_sell, pred_hold, pred_buy FROM per_class"

CLASS_SCORES = f"""
WITH {_PER_CLASS_CTE}
SELECT run_id, target, class_name, hits / greatest(predicted, 1) AS "precision", hits / greatest(support, 1) AS recall,
    2 * hits / greatest(predicted + support, 1) AS f1, support
FROM per_class"""

AVERAGE_SCORES = f"""
SELECT run_id, average, sum("precision" * w) / sum(w) AS "precision", sum(recall * w) / sum(w) AS recall,
    sum(f1 * w) / sum(w) AS f1, sum(support)::BIGINT AS support
FROM (SELECT *, unnest(['macro', 'weighted']) AS average, unnest([1, support]) AS w FROM ({CLASS_SCORES}))
GROUP BY run_id, average"""

CROSS_ENTROPY = f"""
WITH {OUTCOMES_CTE},
weights AS (
    SELECT run_id, target, sum(count(*)) OVER w / (count(*) OVER w * count(*)) AS weight
    FROM outcomes WHERE split IN ('train', 'val') GROUP BY run_id, target WINDOW w AS (PARTITION BY run_id)
)
SELECT run_id, split, count(*) AS n, avg(cost) AS loss, avg(if(split = 'train', weight, 1) * cost) AS weighted_loss
FROM (SELECT *, -ln(greatest(least(probability[target + 1], 1 - 1e-7), 1e-7)) AS cost FROM outcomes)
LEFT JOIN weights USING (run_id, target) GROUP BY run_id, split"""

EARLY_STOPPING_POINTS = """
WITH RECURSIVE steps AS (
    SELECT run_id, step, val_loss, row_number() OVER (PARTITION BY run_id ORDER BY step) AS k
    FROM (FROM epoch_logs QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC) = 1)
),
walk AS (
    SELECT DISTINCT run_id, 0::BIGINT AS k, NULL::INTEGER AS step, 0 AS stale, NULL::INTEGER AS best_step,
        NULL::DOUBLE AS best
    FROM steps
    UNION ALL
    SELECT run_id, k, step, if(improves, 0, stale + 1), if(improves, step, best_step), if(improves, val_loss, best)
    FROM (
        SELECT s.*, stale, best_step, best, isfinite(val_loss) AND (best IS NULL OR val_loss < best) AS improves
        FROM walk p JOIN steps s ON s.run_id = p.run_id AND s.k = p.k + 1 WHERE stale < 5
    )
)
SELECT run_id, step AS stop_step, stale = 5 AS stopped_early, best_step, best AS best_val_loss
FROM walk QUALIFY k = max(k) OVER (PARTITION BY run_id)"""

BEST_RUNS = f"""
SELECT run_id, symbol, horizon, threshold, best_step, best_val_loss, count(*) OVER setting AS n_candidates
FROM training_runs JOIN ({EARLY_STOPPING_POINTS}) USING (run_id) WHERE best_step IS NOT NULL
WINDOW setting AS (PARTITION BY symbol, horizon, threshold)
QUALIFY row_number() OVER (setting ORDER BY best_val_loss, run_id) = 1"""

REALIZED_OUTCOMES = f"""
WITH {SERIES_CTE}, {_PREDICTIONS_CTE},
returns AS (
    SELECT p.run_id, prediction, threshold, (b.close - a.close) / a.close AS r
    FROM predictions p JOIN training_runs t ON t.run_id = p.run_id
    JOIN series a ON a.symbol = p.symbol AND a.ts = p.ts
    JOIN series b ON b.symbol = a.symbol AND b.i = a.i + horizon
    WHERE split = 'test' AND prediction IS NOT NULL AND horizon >= 1 AND a.close != 0
)
SELECT run_id, prediction, count(*) AS n,
    count(*) FILTER (prediction = CASE WHEN r > threshold THEN 2 WHEN r < -threshold THEN 0 ELSE 1 END) AS n_right,
    avg(r) AS mean_return
FROM returns GROUP BY run_id, prediction"""

BACKTEST_RESULTS = f"""
WITH {SERIES_CTE}, {_PREDICTIONS_CTE},
returns AS (
    SELECT symbol, ts, (lead(close) OVER (PARTITION BY symbol ORDER BY ts) - close) / close AS r
    FROM series WHERE close > 0
),
equities AS (
    SELECT run_id, symbol, ts, prediction != lag(prediction, 1, 1) OVER so_far AS is_trade,
        product(greatest(0, 1 + (prediction - 1) * r)) OVER so_far AS traded,
        product(greatest(0, 1 + r)) OVER so_far AS held
    FROM predictions JOIN returns USING (symbol, ts) WHERE split = 'test' AND prediction IS NOT NULL AND r IS NOT NULL
    WINDOW so_far AS (PARTITION BY run_id, symbol ORDER BY ts)
),
peaks AS (
    SELECT *, greatest(1, max(traded) OVER so_far) AS traded_peak, greatest(1, max(held) OVER so_far) AS held_peak
    FROM equities WINDOW so_far AS (PARTITION BY run_id, symbol ORDER BY ts)
)
SELECT run_id, symbol, count(*) AS n_signals, count(*) FILTER (is_trade) AS n_trades,
    arg_max(traded, ts) AS final_equity, max(1 - traded / traded_peak) AS max_drawdown,
    arg_max(held, ts) AS long_equity, max(1 - held / held_peak) AS long_drawdown
FROM peaks GROUP BY run_id, symbol"""
