"""The 62 candlestick patterns as Spark SQL conditions (based on Nison, "Japanese Candlestick Charting Techniques").

A term's numeric suffix is its lag in bars: `c0` is the current close and `body2` is the body two bars ago.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class SizeThreshold:
    """A percentage of the rolling mean bar size. With `skip=1`, the window excludes the current bar."""

    percent: int
    size: str
    bars: int
    skip: int = 1


@dataclass(frozen=True)
class Pattern:
    """A pattern flag that evaluates to `value` where `rule` is true, starting at `first_row`, and to 0 otherwise.

    If `confirmable`, a confirmation bar gets twice the value, unless the pattern has occurred again. This is the
    first of the next three bars to close beyond the range of the bar before the pattern, in the pattern's direction.
    """

    first_row: int
    value: str
    rule: str
    confirmable: bool = False


CONFIRMATION_BARS = 3

PRICE_TERMS = {"o": "open", "h": "high", "l": "low", "c": "close"}

BAR_SIZES = {
    "body": "abs(close - open)",
    "shadows": "(high - greatest(open, close)) + (least(open, close) - low)",
    "range": "high - low",
}

# Thresholds that define relative terms such as "long" and "near".
SIZE_THRESHOLDS = {
    "usual_body": SizeThreshold(100, "body", bars=10),
    "usual_shadow": SizeThreshold(50, "shadows", bars=10),
    "tiny": SizeThreshold(10, "range", bars=10),
    "own_tiny": SizeThreshold(10, "range", bars=10, skip=0),
    "equal": SizeThreshold(5, "range", bars=5),
    "near": SizeThreshold(20, "range", bars=5),
    "far": SizeThreshold(60, "range", bars=5),
}

# Candlestick shape expressions. The second group depends on the first.
SHAPE_TERMS = (
    {
        "top": "greatest(o0, c0)",
        "bottom": "least(o0, c0)",
        "body": "abs(c0 - o0)",
        "upper": "h0 - greatest(o0, c0)",
        "lower": "least(o0, c0) - l0",
        "white": "c0 >= o0",
        "black": "c0 < o0",
        "sign": "if(c0 >= o0, 1, -1)",
    },
    {
        "long": "body0 > usual_body0",
        "short": "body0 < usual_body0",
        "doji": "body0 <= tiny0",
        "shaven_top": "upper0 < tiny0",
        "shaven_bottom": "lower0 < tiny0",
        "bare": "upper0 < tiny0 AND lower0 < tiny0",
    },
)

_HAMMER = "short0 AND lower0 > body0 AND shaven_top0"
_INVERTED_HAMMER = "short0 AND upper0 > body0 AND shaven_bottom0"
_OPENS_AT_EXTREME = "if(white0, shaven_bottom0, shaven_top0)"
_OPENS_BELOW_LONG_BLACK = "black1 AND long1 AND white0 AND o0 < l1"
_KICKING = "long1 AND bare1 AND long0 AND bare0 AND sign1 = -sign0 AND if(white0, l0 > h1, h0 < l1)"
_MORNING = (
    "black2 AND long2 AND top1 < bottom2 AND white0 AND long0 AND c0 > c2 + 0.3 * body2"
)
_EVENING = (
    "white2 AND long2 AND bottom1 > top2 AND black0 AND long0 AND c0 < c2 - 0.3 * body2"
)
_THREE_RISING = "white2 AND white1 AND white0 AND c0 > c1 AND c1 > c2 AND o1 > o2 AND o1 <= c2 + near2"
_THREE_FALLING = """black2 AND black1 AND black0 AND c2 > c1 AND c1 > c0
    AND shaven_bottom2 AND shaven_bottom1 AND shaven_bottom0"""

_DOJIS = {
    "doji": Pattern(9, "100", "body0 < own_tiny0"),
    "dragonflydoji": Pattern(10, "100", "doji0 AND shaven_top0 AND lower0 > tiny0"),
    "gravestonedoji": Pattern(10, "100", "doji0 AND shaven_bottom0 AND upper0 > tiny0"),
    "longleggeddoji": Pattern(
        10, "100", "doji0 AND (lower0 > body0 OR upper0 > body0)"
    ),
    "rickshawman": Pattern(
        10,
        "100",
        """doji0 AND lower0 > body0 AND upper0 > body0
        AND bottom0 <= (h0 + l0) / 2 + near0 AND top0 >= (h0 + l0) / 2 - near0""",
    ),
    "takuri": Pattern(10, "100", "doji0 AND shaven_top0 AND lower0 > 2 * body0"),
}

_BODIES = {
    "belthold": Pattern(10, "100 * sign0", f"long0 AND {_OPENS_AT_EXTREME}"),
    "closingmarubozu": Pattern(
        10, "100 * sign0", "long0 AND if(white0, shaven_top0, shaven_bottom0)"
    ),
    "highwave": Pattern(
        10, "100 * sign0", "short0 AND upper0 > 2 * body0 AND lower0 > 2 * body0"
    ),
    "longline": Pattern(
        10, "100 * sign0", "long0 AND upper0 < usual_shadow0 AND lower0 < usual_shadow0"
    ),
    "marubozu": Pattern(10, "100 * sign0", "long0 AND bare0"),
    "shortline": Pattern(
        10,
        "100 * sign0",
        "short0 AND upper0 < usual_shadow0 AND lower0 < usual_shadow0",
    ),
    "spinningtop": Pattern(
        10, "100 * sign0", "short0 AND upper0 > body0 AND lower0 > body0"
    ),
}

_HAMMERS = {
    "hammer": Pattern(11, "100", f"{_HAMMER} AND bottom0 <= l1 + near1"),
    "hangingman": Pattern(11, "-100", f"{_HAMMER} AND bottom0 >= h1 - near1"),
    "invertedhammer": Pattern(11, "100", f"{_INVERTED_HAMMER} AND top0 < bottom1"),
    "shootingstar": Pattern(11, "-100", f"{_INVERTED_HAMMER} AND bottom0 > top1"),
    "dojistar": Pattern(
        11,
        "-100 * sign1",
        "long1 AND doji0 AND if(white1, bottom0 > top1, top0 < bottom1)",
    ),
    "tristar": Pattern(
        12,
        "if(bottom1 > top2, -100, 100)",
        """doji2 AND body1 <= tiny2 AND body0 <= tiny2
        AND (bottom1 > top2 AND top0 < top1 OR top1 < bottom2 AND bottom0 > bottom1)""",
    ),
}

_ENGULFING = {
    "inside": Pattern(1, "sign0", "h0 < h1 AND l0 > l1"),
    "engulfing": Pattern(
        2, "100 * sign0", "sign1 = -sign0 AND top0 > top1 AND bottom0 < bottom1"
    ),
    "harami": Pattern(
        11, "-100 * sign1", "long1 AND NOT long0 AND top0 < top1 AND bottom0 > bottom1"
    ),
    "haramicross": Pattern(
        11, "-100 * sign1", "long1 AND doji0 AND top0 < top1 AND bottom0 > bottom1"
    ),
    "homingpigeon": Pattern(
        11, "100", "black1 AND black0 AND long1 AND NOT long0 AND o0 < o1 AND c0 > c1"
    ),
    "3inside": Pattern(
        12,
        "-100 * sign2",
        """long2 AND NOT long1 AND top1 < top2 AND bottom1 > bottom2
        AND sign2 = -sign0 AND if(white2, c0 < o2, c0 > o2)""",
    ),
    "3outside": Pattern(
        3,
        "100 * sign1",
        "sign2 = -sign1 AND top1 > top2 AND bottom1 < bottom2 AND if(white1, c0 > c1, c0 < c1)",
    ),
}

_PIERCING = {
    "counterattack": Pattern(
        11,
        "100 * sign0",
        "sign1 = -sign0 AND long1 AND long0 AND abs(c0 - c1) <= equal1",
    ),
    "darkcloudcover": Pattern(
        11,
        "-100",
        "white1 AND long1 AND black0 AND o0 > h1 AND c0 > o1 AND c0 < c1 - 0.5 * body1",
    ),
    "piercing": Pattern(
        11,
        "100",
        f"{_OPENS_BELOW_LONG_BLACK} AND long0 AND c0 > c1 + 0.5 * body1 AND c0 < o1",
    ),
    "inneck": Pattern(
        11, "-100", f"{_OPENS_BELOW_LONG_BLACK} AND c0 >= c1 AND c0 <= c1 + equal1"
    ),
    "onneck": Pattern(
        11, "-100", f"{_OPENS_BELOW_LONG_BLACK} AND abs(c0 - l1) <= equal1"
    ),
    "thrusting": Pattern(
        11,
        "-100",
        f"{_OPENS_BELOW_LONG_BLACK} AND c0 > c1 + equal1 AND c0 <= c1 + 0.5 * body1",
    ),
}

_KICKING_AND_MATCHING = {
    "kicking": Pattern(11, "100 * sign0", _KICKING),
    "kickingbylength": Pattern(11, "100 * if(body0 > body1, sign0, sign1)", _KICKING),
    "separatinglines": Pattern(
        11,
        "100 * sign0",
        f"sign1 = -sign0 AND abs(o0 - o1) <= equal1 AND long0 AND {_OPENS_AT_EXTREME}",
    ),
    "matchinglow": Pattern(6, "100", "black1 AND black0 AND abs(c0 - c1) <= equal1"),
    "sticksandwich": Pattern(
        7, "100", "black2 AND white1 AND black0 AND l1 > c2 AND abs(c0 - c2) <= equal2"
    ),
}

_STARS = {
    "morningstar": Pattern(12, "100", f"{_MORNING} AND NOT long1"),
    "morningdojistar": Pattern(12, "100", f"{_MORNING} AND doji1"),
    "eveningstar": Pattern(12, "-100", f"{_EVENING} AND NOT long1"),
    "eveningdojistar": Pattern(12, "-100", f"{_EVENING} AND doji1"),
    "abandonedbaby": Pattern(
        12,
        "100 * sign0",
        """long2 AND doji1 AND long0 AND sign2 = -sign0
        AND if(white2, c0 < c2 - 0.3 * body2 AND l1 > h2 AND h0 < l1, c0 > c2 + 0.3 * body2 AND h1 < l2 AND l0 > h1)""",
    ),
}

_GAPS = {
    "gapsidesidewhite": Pattern(
        7,
        "if(bottom1 > top2, 100, -100)",
        """white1 AND white0 AND abs(body0 - body1) <= near1 AND abs(o0 - o1) <= equal1
        AND (bottom1 > top2 AND bottom0 > top2 OR top1 < bottom2 AND top0 < bottom2)""",
    ),
    "tasukigap": Pattern(
        7,
        "100 * sign1",
        """sign1 = -sign0 AND abs(body1 - body0) < near1 AND o0 > bottom1 AND o0 < top1
        AND if(white1, c0 > top2 AND c0 < o1, c0 > o1 AND c0 < bottom2)""",
    ),
    "xsidegap3methods": Pattern(
        2,
        "100 * sign2",
        """sign2 = sign1 AND sign1 = -sign0 AND o0 > bottom1 AND o0 < top1 AND c0 > bottom2 AND c0 < top2
        AND if(white2, bottom1 > top2, top1 < bottom2)""",
    ),
    "3linestrike": Pattern(
        8,
        "100 * sign1",
        """sign3 = sign2 AND sign2 = sign1 AND sign1 = -sign0
        AND o2 >= bottom3 - near3 AND o2 <= top3 + near3 AND o1 >= bottom2 - near2 AND o1 <= top2 + near2
        AND if(white1, c1 > c2 AND c2 > c3 AND o0 > c1 AND c0 < o3, c1 < c2 AND c2 < c3 AND o0 < c1 AND c0 > o3)""",
    ),
}

_CROWS = {
    "2crows": Pattern(
        12,
        "-100",
        "white2 AND long2 AND black1 AND bottom1 > top2 AND black0 AND o0 > c1 AND o0 < o1 AND c0 > o2 AND c0 < c2",
    ),
    "upsidegap2crows": Pattern(
        12,
        "-100",
        "white2 AND long2 AND black1 AND NOT long1 AND bottom1 > top2 AND black0 AND o0 > o1 AND c0 > c2 AND c0 < c1",
    ),
    "identical3crows": Pattern(
        12,
        "-100",
        f"{_THREE_FALLING} AND abs(o1 - c2) <= equal2 AND abs(o0 - c1) <= equal1",
    ),
    "3blackcrows": Pattern(
        13,
        "-100",
        f"{_THREE_FALLING} AND white3 AND h3 > c2 AND o1 > c2 AND o1 < o2 AND o0 > c1 AND o0 < o1",
    ),
}

_SOLDIERS = {
    "3whitesoldiers": Pattern(
        12,
        "100",
        f"""{_THREE_RISING} AND o0 > o1 AND o0 <= c1 + near1 AND shaven_top2 AND shaven_top1 AND shaven_top0
        AND body1 > body2 - far2 AND body0 > body1 - far1 AND long0""",
    ),
    "advanceblock": Pattern(
        12,
        "-100",
        f"""{_THREE_RISING} AND o0 > o1 AND o0 <= c1 + near1 AND long2 AND upper2 < usual_shadow2
        AND (body1 < body2 - far2 AND body0 < body1 + near1
            OR body0 < body1 - far1
            OR body0 < body1 AND body1 < body2 AND (upper0 > usual_shadow0 OR upper1 > usual_shadow1)
            OR body0 < body1 AND upper0 > body0)""",
    ),
    "stalledpattern": Pattern(
        12,
        "-100",
        f"{_THREE_RISING} AND long2 AND long1 AND shaven_top1 AND short0 AND o0 >= c1 - body0 - near1",
    ),
}

_BOTTOMS = {
    "3starsinsouth": Pattern(
        12,
        "100",
        """black2 AND long2 AND lower2 > body2
        AND black1 AND body1 < body2 AND o1 > c2 AND o1 <= h2 AND l1 >= l2 AND l1 < c2 AND lower1 > tiny1
        AND black0 AND short0 AND bare0 AND l0 > l1 AND h0 < h1""",
    ),
    "unique3river": Pattern(
        12,
        "100",
        "black2 AND long2 AND black1 AND c1 > c2 AND o1 <= o2 AND l1 < l2 AND white0 AND short0 AND o0 > l1",
    ),
    "concealbabyswall": Pattern(
        13,
        "100",
        """black3 AND bare3 AND black2 AND bare2 AND black1 AND top1 < bottom2 AND upper1 > tiny1 AND h1 > c2
        AND black0 AND h0 > h1 AND l0 < l1""",
    ),
    "ladderbottom": Pattern(
        14,
        "100",
        """black4 AND black3 AND black2 AND o4 > o3 AND o3 > o2 AND c4 > c3 AND c3 > c2
        AND black1 AND upper1 > tiny1 AND white0 AND o0 > o1 AND c0 > h1""",
    ),
}

_FIVE_BARS = {
    "breakaway": Pattern(
        14,
        "100 * sign0",
        """long4 AND sign4 = sign3 AND sign3 = sign1 AND sign1 = -sign0 AND if(black4,
            top3 < bottom4 AND h1 < h2 AND h2 < h3 AND l1 < l2 AND l2 < l3 AND c0 > o3 AND c0 < c4,
            bottom3 > top4 AND h1 > h2 AND h2 > h3 AND l1 > l2 AND l2 > l3 AND c0 > c4 AND c0 < o3)""",
    ),
    "mathold": Pattern(
        14,
        "100",
        """white4 AND long4 AND black3 AND bottom3 > top4 AND short3 AND short2 AND short1
        AND least(bottom2, bottom1) > c4 - 0.5 * body4 AND greatest(bottom2, bottom1) < c4
        AND top1 < top2 AND top2 < o3 AND white0 AND o0 > c1 AND c0 > greatest(h3, h2, h1)""",
    ),
    "risefall3methods": Pattern(
        14,
        "100 * sign4",
        """long4 AND short3 AND short2 AND short1 AND long0
        AND sign4 = sign0 AND sign0 = -sign3 AND sign3 = sign2 AND sign2 = sign1
        AND greatest(bottom3, bottom2, bottom1) < h4 AND least(top3, top2, top1) > l4
        AND if(white4, c1 < c2 AND c2 < c3 AND o0 > c1 AND c0 > c4, c1 > c2 AND c2 > c3 AND o0 < c1 AND c0 < c4)""",
    ),
}

_HIKKAKE = {
    "hikkake": Pattern(
        5,
        "if(h0 < h1, 100, -100)",
        "h1 < h2 AND l1 > l2 AND (h0 < h1 AND l0 < l1 OR h0 > h1 AND l0 > l1)",
        confirmable=True,
    ),
    "hikkakemod": Pattern(
        10,
        "if(h0 < h1, 100, -100)",
        """h1 < h2 AND l1 > l2 AND h2 < h3 AND l2 > l3
        AND (h0 < h1 AND l0 < l1 AND c2 <= l2 + near2 OR h0 > h1 AND l0 > l1 AND c2 >= h2 - near2)""",
        confirmable=True,
    ),
}

PATTERN_FAMILIES: dict[str, dict[str, Pattern]] = {
    "dojis": _DOJIS,
    "bodies": _BODIES,
    "hammers": _HAMMERS,
    "engulfing": _ENGULFING,
    "piercing": _PIERCING,
    "kicking_matching": _KICKING_AND_MATCHING,
    "stars": _STARS,
    "gaps": _GAPS,
    "crows": _CROWS,
    "soldiers": _SOLDIERS,
    "bottoms": _BOTTOMS,
    "five_bars": _FIVE_BARS,
    "hikkake": _HIKKAKE,
}

PATTERNS: dict[str, Pattern] = dict(
    sorted(item for family in PATTERN_FAMILIES.values() for item in family.items())
)
