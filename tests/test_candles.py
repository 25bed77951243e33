import pytest

from tests.market import bars_frame, bars_from_ohlc, write_tables
from tests.support import assert_rows_equal, run_sql, to_pandas
from wickline.operators.candles import (
    ALL_PATTERNS,
    Candles,
    detect_candle_patterns,
    unpivot_pattern_flags,
)
from wickline.plans.candles_sql import PATTERN_OCCURRENCES

BASELINE_BAR = (100, 115, 95, 110)

# Pattern -> (expected flag on the last bar, OHLC bars that form the pattern after the baseline bars).
PATTERN_CASES = {
    "doji": (100, "115 115 85 114"),
    "inside": (-1, "99 130 83 116; 107 108 84 102"),
    "belthold": (100, "90 124 90 113"),
    "closingmarubozu": (100, "87 125 87 125"),
    "dragonflydoji": (100, "104 104 82 103"),
    "gravestonedoji": (100, "98 106 98 99"),
    "highwave": (100, "96 110 83 97"),
    "longleggeddoji": (100, "106 110 95 107"),
    "longline": (100, "89 117 89 117"),
    "marubozu": (100, "85 125 85 125"),
    "rickshawman": (100, "105 120 91 106"),
    "shortline": (100, "110 111 109 111"),
    "spinningtop": (-100, "108 126 101 106"),
    "takuri": (100, "113 114 101 114"),
    "counterattack": (-100, "85 109 85 99; 114 129 99 99"),
    "darkcloudcover": (-100, "89 107 89 107; 110 110 82 95"),
    "dojistar": (100, "114 114 100 103; 101 108 95 102"),
    "engulfing": (100, "112 112 107 107; 95 127 86 113"),
    "hammer": (100, "112 120 98 120; 101 104 81 104"),
    "hangingman": (-100, "111 111 89 106; 111 120 86 120"),
    "harami": (-100, "86 118 80 118; 87 110 87 98"),
    "haramicross": (-100, "110 123 102 123; 114 114 90 113"),
    "homingpigeon": (100, "109 109 95 95; 104 115 99 99"),
    "inneck": (-100, "115 117 98 100; 94 102 93 100.5"),
    "invertedhammer": (100, "107 126 85 120; 89 126 89 98"),
    "kicking": (100, "107 107 92 92; 108 128 108 128"),
    "kickingbylength": (100, "104 123 104 123; 103 103 91 91"),
    "matchinglow": (100, "111 117 82 107; 109 109 95 107"),
    "onneck": (-100, "108 122 95 95; 90 116 90 95"),
    "piercing": (100, "109 109 89 97; 86 130 80 104"),
    "separatinglines": (100, "105 124 90 102; 105 124 105 124"),
    "shootingstar": (-100, "95 125 92 95; 102 130 102 104"),
    "thrusting": (-100, "114 114 95 95; 90 117 84 100"),
    "2crows": (-100, "89 110 88 109; 119 119 78 111; 115 126 87 95"),
    "3inside": (-100, "108 119 103 119; 111 116 90 116; 98 109 97 97"),
    "3outside": (100, "106 106 94 102; 98 123 91 108; 112 122 93 122"),
    "3starsinsouth": (100, "110 115 82 99; 103 107 97 101; 105 105 99 100"),
    "3whitesoldiers": (100, "98 112 95 112; 99 117 99 117; 112 127 99 126"),
    "abandonedbaby": (-100, "83 106 83 96; 113 124 108 113; 97 107 87 87"),
    "advanceblock": (-100, "94 117 92 117; 110 121 97 120; 113 122 104 122"),
    "eveningdojistar": (-100, "91 134 91 106; 115 115 105 113; 112 112 98 101"),
    "eveningstar": (-100, "88 125 88 103; 111 119 100 119; 110 116 86 95"),
    "gapsidesidewhite": (100, "87 118 85 106; 109 124 79 124; 109 120 109 120"),
    "identical3crows": (-100, "111 111 106 106; 106 106 100 100; 100 126 95 96"),
    "morningdojistar": (100, "114 115 97 102; 97 101 81 98; 108 125 82 125"),
    "morningstar": (100, "115 115 90 103; 93 127 87 94; 100 130 95 115"),
    "stalledpattern": (-100, "85 115 85 115; 89 120 89 120; 112 124 90 124"),
    "sticksandwich": (100, "110 114 102 102; 104 123 104 111; 104 109 102 102"),
    "tasukigap": (100, "96 124 96 98; 108 124 105 124; 113 113 89 100"),
    "tristar": (100, "102 113 91 103; 101 128 95 101; 111 114 109 112"),
    "unique3river": (100, "114 117 93 93; 106 116 82 105; 110 129 100 116"),
    "upsidegap2crows": (-100, "91 113 88 102; 112 113 104 106; 114 122 99 103"),
    "xsidegap3methods": (100, "89 103 89 100; 108 121 81 121; 111 120 96 96"),
    "3blackcrows": (
        -100,
        "112 123 97 120; 114 118 106 106; 107 113 98 99; 100 116 96 96",
    ),
    "3linestrike": (
        -100,
        "112 112 98 104; 111 122 99 99; 101 108 91 98; 85 124 85 114",
    ),
    "concealbabyswall": (
        100,
        "98 99 95 95; 106 107 102 103; 100 104 95 95; 109 113 93 97",
    ),
    "breakaway": (
        -100,
        "82 127 82 100; 109 120 83 120; 116 122 84 101; 94 131 91 109; 113 114 83 106",
    ),
    "ladderbottom": (
        100,
        "116 116 95 114; 113 113 101 109; 96 118 94 94; 105 110 74 98; 106 118 83 118",
    ),
    "mathold": (
        100,
        "91 127 85 121; 124 124 87 122; 114 114 87 108; 107 112 100 107; 112 131 85 131",
    ),
    "risefall3methods": (
        100,
        "98 119 80 119; 115 118 81 113; 100 111 83 98; 101 119 95 95; 116 133 94 128",
    ),
    "hikkake": (100, "89 117 89 117; 111 115 108 108; 114 114 96 109"),
    "hikkakemod": (-100, "85 129 85 117; 86 121 86 118; 88 114 88 93; 115 115 90 104"),
}

BULLISH_SETUP = PATTERN_CASES["hikkake"][1]
BEARISH_SETUP = PATTERN_CASES["hikkakemod"][1]
ABOVE = "110 130 80 116"
BELOW = "110 130 80 87"
UNDECIDED = "110 130 80 110"

# Case -> (pattern, input bars, expected flags on the trailing bars).
CONFIRMATION_CASES = {
    "once only": ("hikkake", [BULLISH_SETUP, ABOVE, ABOVE], [100, 200, 0]),
    "on the third bar": (
        "hikkake",
        [BULLISH_SETUP, UNDECIDED, UNDECIDED, ABOVE],
        [100, 0, 0, 200],
    ),
    "too late": (
        "hikkake",
        [BULLISH_SETUP, UNDECIDED, UNDECIDED, UNDECIDED, ABOVE],
        [100, 0, 0, 0, 0],
    ),
    "replaced": (
        "hikkake",
        [BULLISH_SETUP, "109 113 100 110", "110 114 101 111", ABOVE],
        [100, 0, -100, 0],
    ),
    "bearish": ("hikkakemod", [BEARISH_SETUP, ABOVE, BELOW, BELOW], [-100, 0, -200, 0]),
}


def bars_ending_with(symbol, ohlc_text, n_baseline=14):
    return bars_from_ohlc(
        symbol,
        [BASELINE_BAR] * n_baseline + [bar.split() for bar in ohlc_text.split(";")],
    )


@pytest.fixture(scope="module")
def flags(spark):
    cases = {name: ohlc_text for name, (_, ohlc_text) in PATTERN_CASES.items()}
    cases |= {name: ";".join(bars) for name, (_, bars, _) in CONFIRMATION_CASES.items()}
    rows = [
        bar
        for name, ohlc_text in cases.items()
        for bar in bars_ending_with(name, ohlc_text)
    ]
    return to_pandas(detect_candle_patterns(bars_frame(spark, rows)), "ts").groupby(
        "symbol"
    )


@pytest.mark.parametrize("pattern", ALL_PATTERNS)
def test_detects_each_pattern(flags, pattern):
    assert (
        flags.get_group(pattern)[f"cdl_{pattern}"].iloc[-1] == PATTERN_CASES[pattern][0]
    )


@pytest.mark.parametrize("case", CONFIRMATION_CASES)
def test_hikkake_confirmation(flags, case):
    pattern, _, expected = CONFIRMATION_CASES[case]
    assert (
        flags.get_group(case)[f"cdl_{pattern}"].tail(len(expected)).tolist() == expected
    )


def test_patterns_near_series_start_match_sql(spark, tmp_path):
    ohlc_texts = [text for _, text in PATTERN_CASES.values()] + [
        ";".join(bars) for _, bars, _ in CONFIRMATION_CASES.values()
    ]
    rows = [
        bar
        for i, text in enumerate(ohlc_texts)
        for n_baseline in range(12)
        for bar in bars_ending_with(f"{i}/{n_baseline}", text, n_baseline)
    ]
    expected = run_sql(PATTERN_OCCURRENCES, write_tables(tmp_path, price_bars=rows))
    assert set(expected["pattern"].to_pylist()) == set(ALL_PATTERNS)
    assert_rows_equal(
        unpivot_pattern_flags(detect_candle_patterns(bars_frame(spark, rows))), expected
    )


def test_rejects_unknown_pattern():
    with pytest.raises(ValueError, match="teacup"):
        Candles(("doji", "teacup"))
