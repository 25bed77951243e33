"""DuckDB SQL for the candlestick queries. Each rule is written out independently of the library's implementation."""

from wickline.plans.bars_sql import SERIES_CTE

# x0 is the current bar, x1 the previous bar, and so on. b is the body size, us/ls the upper/lower shadow,
# w/k the white/black candle flags, s the direction sign, and ab/ash the trailing average body/shadow size.
_RECENT_BARS_CTE = """
sized AS (
    SELECT symbol, ts, i, open AS o, high AS h, low AS l, close AS c, greatest(open, close) AS top,
        least(open, close) AS bot, top - bot AS b, high - top AS us, bot - low AS ls, close >= open AS w,
        close < open AS k, if(close >= open, 1, -1) AS s
    FROM series
),
measured AS (
    SELECT *, avg(b) OVER ten AS ab, avg(us + ls) OVER ten / 2 AS ash, sum(h - l) OVER ten / 100 AS tiny,
        sum(h - l) OVER five / 25 AS near, 3 * sum(h - l) OVER five / 25 AS far, sum(h - l) OVER five / 100 AS eq,
        sum(h - l) OVER (PARTITION BY symbol ORDER BY ts ROWS 9 PRECEDING) / 100 AS tiny_with_own
    FROM sized
    WINDOW ten AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
        five AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
described AS (
    SELECT *, b > ab AS big, b < ab AS small, b <= tiny AS doji, greatest(us, ls) < tiny AS bare FROM measured
),
recent AS (
    SELECT symbol, ts, i, x AS x0, lag(x, 1) OVER t AS x1, lag(x, 2) OVER t AS x2, lag(x, 3) OVER t AS x3,
        lag(x, 4) OVER t AS x4
    FROM described x WINDOW t AS (PARTITION BY symbol ORDER BY ts)
)"""

_DOJIS = """
    if(i >= 9 AND x0.b < x0.tiny_with_own, 100, 0) AS cdl_doji,
    if(i >= 10 AND x0.doji AND x0.us < x0.tiny AND x0.ls > x0.tiny, 100, 0) AS cdl_dragonflydoji,
    if(i >= 10 AND x0.doji AND x0.ls < x0.tiny AND x0.us > x0.tiny, 100, 0) AS cdl_gravestonedoji,
    if(i >= 10 AND x0.doji AND greatest(x0.ls, x0.us) > x0.b, 100, 0) AS cdl_longleggeddoji,
    if(i >= 10 AND x0.doji AND least(x0.ls, x0.us) > x0.b AND x0.bot <= (x0.h + x0.l) / 2 + x0.near
        AND x0.top >= (x0.h + x0.l) / 2 - x0.near, 100, 0) AS cdl_rickshawman,
    if(i >= 10 AND x0.doji AND x0.us < x0.tiny AND x0.ls > 2 * x0.b, 100, 0) AS cdl_takuri"""

_BODIES = """
    if(i >= 10 AND x0.big AND (x0.w AND x0.ls < x0.tiny OR x0.k AND x0.us < x0.tiny), 100 * x0.s, 0) AS cdl_belthold,
    if(i >= 10 AND x0.big AND (x0.w AND x0.us < x0.tiny OR x0.k AND x0.ls < x0.tiny), 100 * x0.s, 0)
        AS cdl_closingmarubozu,
    if(i >= 10 AND x0.small AND least(x0.us, x0.ls) > 2 * x0.b, 100 * x0.s, 0) AS cdl_highwave,
    if(i >= 10 AND x0.big AND greatest(x0.us, x0.ls) < x0.ash, 100 * x0.s, 0) AS cdl_longline,
    if(i >= 10 AND x0.big AND x0.bare, 100 * x0.s, 0) AS cdl_marubozu,
    if(i >= 10 AND x0.small AND greatest(x0.us, x0.ls) < x0.ash, 100 * x0.s, 0) AS cdl_shortline,
    if(i >= 10 AND x0.small AND least(x0.us, x0.ls) > x0.b, 100 * x0.s, 0) AS cdl_spinningtop"""

_HAMMERS = """
    if(i >= 11 AND x0.small AND x0.ls > x0.b AND x0.us < x0.tiny AND x0.bot <= x1.l + x1.near, 100, 0) AS cdl_hammer,
    if(i >= 11 AND x0.small AND x0.ls > x0.b AND x0.us < x0.tiny AND x0.bot >= x1.h - x1.near, -100, 0)
        AS cdl_hangingman,
    if(i >= 11 AND x0.small AND x0.us > x0.b AND x0.ls < x0.tiny AND x0.top < x1.bot, 100, 0) AS cdl_invertedhammer,
    if(i >= 11 AND x0.small AND x0.us > x0.b AND x0.ls < x0.tiny AND x0.bot > x1.top, -100, 0) AS cdl_shootingstar,
    if(i >= 11 AND x1.big AND x0.doji AND (x1.w AND x0.bot > x1.top OR x1.k AND x0.top < x1.bot), -100 * x1.s, 0)
        AS cdl_dojistar,
    if(i >= 12 AND greatest(x2.b, x1.b, x0.b) <= x2.tiny, CASE WHEN x1.bot > x2.top AND x0.top < x1.top THEN -100
        WHEN x1.top < x2.bot AND x0.bot > x1.bot THEN 100 ELSE 0 END, 0) AS cdl_tristar"""

_ENGULFING = """
    if(x0.h < x1.h AND x0.l > x1.l, x0.s, 0) AS cdl_inside,
    if(i >= 2 AND (x0.w AND x1.k AND x0.c > x1.o AND x0.o < x1.c OR x0.k AND x1.w AND x0.o > x1.c AND x0.c < x1.o),
        100 * x0.s, 0) AS cdl_engulfing,
    if(i >= 11 AND x1.big AND x0.b <= x0.ab AND x0.top < x1.top AND x0.bot > x1.bot, -100 * x1.s, 0) AS cdl_harami,
    if(i >= 11 AND x1.big AND x0.doji AND x0.top < x1.top AND x0.bot > x1.bot, -100 * x1.s, 0) AS cdl_haramicross,
    if(i >= 11 AND x1.k AND x0.k AND x1.big AND x0.b <= x0.ab AND x0.o < x1.o AND x0.c > x1.c, 100, 0)
        AS cdl_homingpigeon,
    if(i >= 12 AND x2.big AND x1.b <= x1.ab AND x1.top < x2.top AND x1.bot > x2.bot
        AND (x2.w AND x0.k AND x0.c < x2.o OR x2.k AND x0.w AND x0.c > x2.o), -100 * x2.s, 0) AS cdl_3inside,
    if(i >= 3 AND (x1.w AND x2.k AND x1.c > x2.o AND x1.o < x2.c AND x0.c > x1.c
        OR x1.k AND x2.w AND x1.o > x2.c AND x1.c < x2.o AND x0.c < x1.c), 100 * x1.s, 0) AS cdl_3outside"""

_PIERCING = """
    if(i >= 11 AND x1.s != x0.s AND x1.big AND x0.big AND abs(x0.c - x1.c) <= x1.eq, 100 * x0.s, 0)
        AS cdl_counterattack,
    if(i >= 11 AND x1.w AND x1.big AND x0.k AND x0.o > x1.h AND x1.o < x0.c AND x0.c < x1.c - x1.b / 2, -100, 0)
        AS cdl_darkcloudcover,
    if(i >= 11 AND x1.k AND x1.big AND x0.w AND x0.big AND x0.o < x1.l AND x1.c + x1.b / 2 < x0.c AND x0.c < x1.o,
        100, 0) AS cdl_piercing,
    if(i >= 11 AND x1.k AND x1.big AND x0.w AND x0.o < x1.l AND x0.c BETWEEN x1.c AND x1.c + x1.eq, -100, 0)
        AS cdl_inneck,
    if(i >= 11 AND x1.k AND x1.big AND x0.w AND x0.o < x1.l AND abs(x0.c - x1.l) <= x1.eq, -100, 0) AS cdl_onneck,
    if(i >= 11 AND x1.k AND x1.big AND x0.w AND x0.o < x1.l AND x1.c + x1.eq < x0.c AND x0.c <= x1.c + x1.b / 2,
        -100, 0) AS cdl_thrusting"""

_KICKING_MATCHING = """
    if(i >= 11 AND x1.big AND x1.bare AND x0.big AND x0.bare
        AND (x1.k AND x0.w AND x0.l > x1.h OR x1.w AND x0.k AND x0.h < x1.l), 100 * x0.s, 0) AS cdl_kicking,
    if(cdl_kicking = 0, 0, 100 * if(x0.b > x1.b, x0.s, x1.s)) AS cdl_kickingbylength,
    if(i >= 11 AND x1.s != x0.s AND abs(x0.o - x1.o) <= x1.eq AND x0.big
        AND (x0.w AND x0.ls < x0.tiny OR x0.k AND x0.us < x0.tiny), 100 * x0.s, 0) AS cdl_separatinglines,
    if(i >= 6 AND x1.k AND x0.k AND abs(x0.c - x1.c) <= x1.eq, 100, 0) AS cdl_matchinglow,
    if(i >= 7 AND x2.k AND x1.w AND x0.k AND x1.l > x2.c AND abs(x0.c - x2.c) <= x2.eq, 100, 0) AS cdl_sticksandwich"""

_STARS = """
    if(i >= 12 AND x2.k AND x2.big AND x1.b <= x1.ab AND x1.top < x2.bot AND x0.w AND x0.big
        AND x0.c > x2.c + 0.3 * x2.b, 100, 0) AS cdl_morningstar,
    if(i >= 12 AND x2.k AND x2.big AND x1.doji AND x1.top < x2.bot AND x0.w AND x0.big
        AND x0.c > x2.c + 0.3 * x2.b, 100, 0) AS cdl_morningdojistar,
    if(i >= 12 AND x2.w AND x2.big AND x1.b <= x1.ab AND x1.bot > x2.top AND x0.k AND x0.big
        AND x0.c < x2.c - 0.3 * x2.b, -100, 0) AS cdl_eveningstar,
    if(i >= 12 AND x2.w AND x2.big AND x1.doji AND x1.bot > x2.top AND x0.k AND x0.big
        AND x0.c < x2.c - 0.3 * x2.b, -100, 0) AS cdl_eveningdojistar,
    if(i >= 12 AND x2.big AND x1.doji AND x0.big
        AND (x2.w AND x0.k AND x0.c < x2.c - 0.3 * x2.b AND x1.l > x2.h AND x0.h < x1.l
            OR x2.k AND x0.w AND x0.c > x2.c + 0.3 * x2.b AND x1.h < x2.l AND x0.l > x1.h), 100 * x0.s, 0)
        AS cdl_abandonedbaby"""

_GAPS = """
    if(i >= 7 AND x1.w AND x0.w AND abs(x0.b - x1.b) <= x1.near AND abs(x0.o - x1.o) <= x1.eq,
        CASE WHEN least(x1.bot, x0.bot) > x2.top THEN 100 WHEN greatest(x1.top, x0.top) < x2.bot THEN -100 ELSE 0 END,
        0) AS cdl_gapsidesidewhite,
    if(i >= 7 AND abs(x1.b - x0.b) < x1.near AND (
        x1.bot > x2.top AND x1.w AND x0.k AND x1.o < x0.o AND x0.o < x1.c AND x2.top < x0.c AND x0.c < x1.o
        OR x1.top < x2.bot AND x1.k AND x0.w AND x1.c < x0.o AND x0.o < x1.o AND x1.o < x0.c AND x0.c < x2.bot),
        100 * x1.s, 0) AS cdl_tasukigap,
    if(x2.s = x1.s AND x1.s != x0.s AND x1.bot < x0.o AND x0.o < x1.top AND x2.bot < x0.c AND x0.c < x2.top
        AND (x2.w AND x1.bot > x2.top OR x2.k AND x1.top < x2.bot), 100 * x2.s, 0) AS cdl_xsidegap3methods,
    if(i >= 8 AND x3.s = x2.s AND x2.s = x1.s AND x1.s != x0.s
        AND x2.o BETWEEN x3.bot - x3.near AND x3.top + x3.near AND x1.o BETWEEN x2.bot - x2.near AND x2.top + x2.near
        AND (x1.w AND x1.c > x2.c AND x2.c > x3.c AND x0.o > x1.c AND x0.c < x3.o
            OR x1.k AND x1.c < x2.c AND x2.c < x3.c AND x0.o < x1.c AND x0.c > x3.o), 100 * x1.s, 0)
        AS cdl_3linestrike"""

_CROWS = """
    if(i >= 12 AND x2.w AND x2.big AND x1.k AND x1.bot > x2.top AND x0.k AND x1.c < x0.o AND x0.o < x1.o
        AND x2.o < x0.c AND x0.c < x2.c, -100, 0) AS cdl_2crows,
    if(i >= 12 AND x2.w AND x2.big AND x1.k AND x1.b <= x1.ab AND x1.bot > x2.top AND x0.k AND x0.o > x1.o
        AND x2.c < x0.c AND x0.c < x1.c, -100, 0) AS cdl_upsidegap2crows,
    if(i >= 12 AND x2.k AND x1.k AND x0.k AND x2.ls < x2.tiny AND x1.ls < x1.tiny AND x0.ls < x0.tiny
        AND x2.c > x1.c AND x1.c > x0.c AND abs(x1.o - x2.c) <= x2.eq AND abs(x0.o - x1.c) <= x1.eq, -100, 0)
        AS cdl_identical3crows,
    if(i >= 13 AND x3.w AND x2.k AND x1.k AND x0.k AND x2.ls < x2.tiny AND x1.ls < x1.tiny AND x0.ls < x0.tiny
        AND x2.c < x1.o AND x1.o < x2.o AND x1.c < x0.o AND x0.o < x1.o AND x3.h > x2.c AND x2.c > x1.c
        AND x1.c > x0.c, -100, 0) AS cdl_3blackcrows"""

_SOLDIERS = """
    if(i >= 12 AND x2.w AND x1.w AND x0.w AND x2.us < x2.tiny AND x1.us < x1.tiny AND x0.us < x0.tiny
        AND x0.c > x1.c AND x1.c > x2.c AND x2.o < x1.o AND x1.o <= x2.c + x2.near AND x1.o < x0.o
        AND x0.o <= x1.c + x1.near AND x1.b > x2.b - x2.far AND x0.b > x1.b - x1.far AND x0.big, 100, 0)
        AS cdl_3whitesoldiers,
    if(i >= 12 AND x2.w AND x1.w AND x0.w AND x0.c > x1.c AND x1.c > x2.c AND x2.o < x1.o AND x1.o <= x2.c + x2.near
        AND x1.o < x0.o AND x0.o <= x1.c + x1.near AND x2.big AND x2.us < x2.ash
        AND ((x1.b < x2.b - x2.far AND x0.b < x1.b + x1.near) OR x0.b < x1.b - x1.far
            OR (x0.b < x1.b AND x1.b < x2.b AND (x0.us > x0.ash OR x1.us > x1.ash)) OR (x0.b < x1.b AND x0.us > x0.b)),
        -100, 0) AS cdl_advanceblock,
    if(i >= 12 AND x2.w AND x1.w AND x0.w AND x0.c > x1.c AND x1.c > x2.c AND x2.big AND x1.big AND x1.us < x1.tiny
        AND x2.o < x1.o AND x1.o <= x2.c + x2.near AND x0.small AND x0.o >= x1.c - x0.b - x1.near, -100, 0)
        AS cdl_stalledpattern"""

_BOTTOMS = """
    if(i >= 12 AND x2.k AND x1.k AND x0.k AND x2.big AND x2.ls > x2.b AND x1.b < x2.b AND x2.c < x1.o
        AND x1.o <= x2.h AND x2.l <= x1.l AND x1.l < x2.c AND x1.ls > x1.tiny AND x0.small AND x0.bare
        AND x0.l > x1.l AND x0.h < x1.h, 100, 0) AS cdl_3starsinsouth,
    if(i >= 12 AND x2.k AND x2.big AND x1.k AND x1.c > x2.c AND x1.o <= x2.o AND x1.l < x2.l AND x0.w AND x0.small
        AND x0.o > x1.l, 100, 0) AS cdl_unique3river,
    if(i >= 13 AND x3.k AND x2.k AND x1.k AND x0.k AND x3.bare AND x2.bare AND x1.top < x2.bot AND x1.us > x1.tiny
        AND x1.h > x2.c AND x0.h > x1.h AND x0.l < x1.l, 100, 0) AS cdl_concealbabyswall,
    if(i >= 14 AND x4.k AND x3.k AND x2.k AND x4.o > x3.o AND x3.o > x2.o AND x4.c > x3.c AND x3.c > x2.c AND x1.k
        AND x1.us > x1.tiny AND x0.w AND x0.o > x1.o AND x0.c > x1.h, 100, 0) AS cdl_ladderbottom"""

_FIVE_BARS = """
    if(i >= 14 AND x4.big AND x4.s = x3.s AND x3.s = x1.s AND x1.s != x0.s AND (
        x4.k AND x3.top < x4.bot AND x1.h < x2.h AND x2.h < x3.h AND x1.l < x2.l AND x2.l < x3.l
            AND x3.o < x0.c AND x0.c < x4.c
        OR x4.w AND x3.bot > x4.top AND x1.h > x2.h AND x2.h > x3.h AND x1.l > x2.l AND x2.l > x3.l
            AND x4.c < x0.c AND x0.c < x3.o), 100 * x0.s, 0) AS cdl_breakaway,
    if(i >= 14 AND x4.w AND x4.big AND x3.k AND x3.small AND x2.small AND x1.small AND x0.w AND x3.bot > x4.top
        AND x4.c - x4.b / 2 < x2.bot AND x2.bot < x4.c AND x4.c - x4.b / 2 < x1.bot AND x1.bot < x4.c
        AND x1.top < x2.top AND x2.top < x3.o AND x0.o > x1.c AND x0.c > x3.h AND x0.c > x2.h AND x0.c > x1.h, 100, 0)
        AS cdl_mathold,
    if(i >= 14 AND x4.big AND x3.small AND x2.small AND x1.small AND x0.big
        AND x4.s = x0.s AND x0.s != x3.s AND x3.s = x2.s AND x2.s = x1.s
        AND x3.bot < x4.h AND x3.top > x4.l AND x2.bot < x4.h AND x2.top > x4.l AND x1.bot < x4.h AND x1.top > x4.l
        AND (x4.w AND x1.c < x2.c AND x2.c < x3.c AND x0.o > x1.c AND x0.c > x4.c
            OR x4.k AND x1.c > x2.c AND x2.c > x3.c AND x0.o < x1.c AND x0.c < x4.c), 100 * x4.s, 0)
        AS cdl_risefall3methods"""

_HIKKAKE_CTE = """
plain_setups AS (
    SELECT *, if(x0.h < x1.h, 100, -100) AS flag FROM recent
    WHERE x1.h < x2.h AND x1.l > x2.l AND (x0.h < x1.h AND x0.l < x1.l OR x0.h > x1.h AND x0.l > x1.l)
),
setups AS (
    SELECT 'plain' AS kind, 5 AS first_row, symbol, i, flag, x1.h AS h, x1.l AS l FROM plain_setups
    UNION ALL
    SELECT 'modified', 10, symbol, i, flag, x1.h, x1.l FROM plain_setups
    WHERE i >= 7 AND x2.h < x3.h AND x2.l > x3.l AND if(flag > 0, x2.c <= x2.l + x2.near, x2.c >= x2.h - x2.near)
),
pending AS (SELECT *, lead(i) OVER (PARTITION BY kind, symbol ORDER BY i) AS replaced_at FROM setups),
hikkake_events AS (
    SELECT kind, first_row, symbol, i, flag FROM setups
    UNION ALL
    SELECT kind, first_row, p.symbol, min(s.i), 2 * flag
    FROM pending p JOIN series s ON s.symbol = p.symbol AND s.i > p.i AND s.i <= p.i + 3
    WHERE (replaced_at IS NULL OR s.i < replaced_at) AND if(flag > 0, close > h, close < l)
    GROUP BY kind, first_row, p.symbol, p.i, flag
),
hikkake AS (
    SELECT s.symbol, ts, coalesce(max(flag) FILTER (kind = 'plain'), 0) AS cdl_hikkake,
        coalesce(max(flag) FILTER (kind = 'modified'), 0) AS cdl_hikkakemod
    FROM series s LEFT JOIN hikkake_events e ON e.symbol = s.symbol AND e.i = s.i AND e.i >= first_row
    GROUP BY ALL
)"""

FLAGS_CTE = f"""{_RECENT_BARS_CTE}, {_HIKKAKE_CTE},
flags AS (
    SELECT symbol, ts, {_DOJIS}, {_BODIES}, {_HAMMERS}, {_ENGULFING}, {_PIERCING}, {_KICKING_MATCHING}, {_STARS},
        {_GAPS}, {_CROWS}, {_SOLDIERS}, {_BOTTOMS}, {_FIVE_BARS}, cdl_hikkake, cdl_hikkakemod
    FROM recent JOIN hikkake USING (symbol, ts)
)"""

DOJI_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_DOJIS} FROM recent"
)
BODY_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_BODIES} FROM recent"
)
HAMMER_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_HAMMERS} FROM recent"
)
ENGULFING_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_ENGULFING} FROM recent"
)
PIERCING_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_PIERCING} FROM recent"
)
KICKING_MATCHING_FLAGS = f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_KICKING_MATCHING} FROM recent"
STAR_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_STARS} FROM recent"
)
GAP_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_GAPS} FROM recent"
)
CROW_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_CROWS} FROM recent"
)
SOLDIER_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_SOLDIERS} FROM recent"
)
BOTTOM_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_BOTTOMS} FROM recent"
)
FIVE_BAR_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE} SELECT symbol, ts, {_FIVE_BARS} FROM recent"
)
HIKKAKE_FLAGS = (
    f"WITH {SERIES_CTE}, {_RECENT_BARS_CTE}, {_HIKKAKE_CTE} SELECT * FROM hikkake"
)

PATTERN_OCCURRENCES = f"""
WITH {SERIES_CTE}, {FLAGS_CTE}
SELECT symbol, ts, name[5:] AS pattern, flag
FROM (UNPIVOT flags ON COLUMNS('^cdl_') INTO NAME name VALUE flag) WHERE flag != 0"""

PATTERN_OUTCOMES = f"""
WITH {SERIES_CTE},
returns AS (
    SELECT symbol, ts, (lead(close, 6) OVER (PARTITION BY symbol ORDER BY ts) - close) / nullif(close, 0) AS r
    FROM series
)
SELECT pattern, flag, count(*) AS n,
    count(*) FILTER (r < -0.002) AS n_sell, count(*) FILTER (abs(r) <= 0.002) AS n_hold,
    count(*) FILTER (r > 0.002) AS n_buy, count(DISTINCT symbol) AS n_symbols, avg(r) AS mean_return
FROM ({PATTERN_OCCURRENCES}) JOIN returns USING (symbol, ts) WHERE r IS NOT NULL GROUP BY pattern, flag"""
