"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from wickline.plans.bars_sql import MERGED_BARS
from wickline.plans.indicators_sql import (
    AVERAGE_TRUE_RANGE,
    EXPONENTIAL_AVERAGE,
    MACD,
    RELATIVE_STRENGTH,
)
from wickline.plans.metrics_sql import OUTCOMES_CTE

UPDATED_BARS = f"SELECT * EXCLUDE (outcome) FROM ({MERGED_BARS})"

RUNNING_INDICATORS = f"""
SELECT symbol, ts, ema_50, macd, rsi_14, atr_14
FROM ({EXPONENTIAL_AVERAGE}) JOIN ({MACD}) USING (symbol, ts)
JOIN ({RELATIVE_STRENGTH}) USING (symbol, ts) JOIN ({AVERAGE_TRUE_RANGE}) USING (symbol, ts)"""

DAILY_CONFUSION = f"""
WITH {OUTCOMES_CTE},
dated AS (
    SELECT *, timezone('UTC', ts)::DATE AS day,
        avg((prediction = target)::INTEGER) OVER (PARTITION BY symbol, timezone('UTC', ts)::DATE) AS day_accuracy
    FROM outcomes WHERE split = 'test'
)
SELECT symbol, day, target, prediction, count(*) AS n, day_accuracy FROM dated GROUP BY ALL"""
