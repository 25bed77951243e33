"""Small test datasets. All symbols, prices, downloads and malformed lines are synthetic."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 6, 26, tzinfo=UTC)
HOUR = timedelta(hours=1)
NAN, INF = math.nan, math.inf

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_BAR_FIELDS = {
    "symbol": _TEXT,
    "ts": _TIME,
    **dict.fromkeys(("open", "high", "low", "close"), _DOUBLE),
    "volume": _LONG,
}
_CELLS_TYPE = pa.list_(pa.struct({"field": _TEXT, "ticker": _TEXT, "amount": _DOUBLE}))
_WEIGHT_MATRIX_NAMES = (
    "lstm1_fwd",
    "lstm1_bwd",
    "lstm2_fwd",
    "lstm2_bwd",
    "dense1",
    "dense2",
)

SCHEMAS = {
    "price_bars": _BAR_FIELDS,
    "bar_updates": {"update_id": _LONG, "received_at": _TIME, **_BAR_FIELDS},
    "price_ticks": dict(
        tick_id=_LONG,
        symbol=_TEXT,
        ts=_TIME,
        price=_DOUBLE,
        quantity=_LONG,
        received_at=_TIME,
    ),
    "downloads": dict(
        download_id=_LONG,
        tickers=pa.list_(_TEXT),
        start_date=pa.date32(),
        end_date=pa.date32(),
        fetched_at=_TIME,
    ),
    "download_rows": dict(download_id=_LONG, row_no=_INT, ts=_TIME, cells=_CELLS_TYPE),
    "bar_csv_lines": dict(file_id=_LONG, line_no=_LONG, symbol=_TEXT, line=_TEXT),
    "training_runs": dict(
        run_id=_LONG, symbol=_TEXT, horizon=_INT, threshold=_DOUBLE, started_at=_TIME
    ),
    "epoch_logs": dict(
        run_id=_LONG, step=_INT, loss=_DOUBLE, val_loss=_DOUBLE, logged_at=_TIME
    ),
    "scored_samples": dict(
        run_id=_LONG,
        symbol=_TEXT,
        ts=_TIME,
        split=_TEXT,
        target=_INT,
        probability=pa.list_(_DOUBLE),
    ),
    "saved_models": dict(
        model_name=_TEXT, horizon=_INT, threshold=_DOUBLE, features=pa.list_(_TEXT)
    )
    | dict.fromkeys(_WEIGHT_MATRIX_NAMES, pa.list_(pa.list_(_DOUBLE))),
}


def table(name, rows):
    """Build an Arrow table from row tuples using the named table's schema."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables):
    """Write each table as a single Parquet file and return the directory path."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def bars_frame(spark, rows):
    return spark.createDataFrame(table("price_bars", rows))


def bars_from_ohlc(symbol, prices, start=START, step=HOUR):
    """Build bars from (open, high, low, close) tuples."""
    return [
        (symbol, start + i * step, *map(float, bar), 10 + i % 7)
        for i, bar in enumerate(prices)
    ]


def bars_from_closes(symbol, closes, start=START, step=HOUR, seed=0):
    """Build bars from closing prices. Each bar opens near the previous close and has small shadows."""
    rng = np.random.default_rng(seed)
    closes = np.asarray(closes, dtype=float)
    gap, upper, lower = np.abs(closes) * 0.002 * rng.normal(size=(3, len(closes)))
    opens = np.concatenate([closes[:1], closes[:-1]]) + gap
    highs = np.maximum(opens, closes) + np.abs(upper)
    lows = np.minimum(opens, closes) - np.abs(lower)
    return bars_from_ohlc(symbol, zip(opens, highs, lows, closes), start, step)


def random_walk_bars(symbol, n, level=100.0, start=START, step=HOUR, seed=0):
    """Generate `n` bars whose closing prices follow a geometric random walk."""
    closes = level * np.exp(np.cumsum(np.random.default_rng(seed).normal(0, 0.002, n)))
    return bars_from_closes(symbol, closes, start, step, seed + 1)


def periodic_bars(symbol, n, level=100.0, start=START, step=HOUR, seed=0):
    """Generate `n` bars with sinusoidal prices so that a model can learn the trend."""
    return bars_from_closes(
        symbol, level * (1 + 0.02 * np.sin(seed + np.arange(n) / 7)), start, step, seed
    )


PERIODIC_BARS = (
    periodic_bars("A", 700)
    + periodic_bars("B", 400, level=0.01, seed=1)
    + periodic_bars("C", 300, level=9000.0, seed=2)
)


def network(name, features, horizon=6, threshold=0.002, seed=0):
    """Build a saved_models row with random weights."""
    rng = np.random.default_rng(seed)
    lstm1_units = 4
    lstm2_units = 3
    dense_units = 5
    lstm1 = (len(features) + lstm1_units + 1, 4 * lstm1_units)
    lstm2 = (2 * lstm1_units + lstm2_units + 1, 4 * lstm2_units)
    shapes = (
        lstm1,
        lstm1,
        lstm2,
        lstm2,
        (2 * lstm2_units + 1, dense_units),
        (dense_units + 1, 3),
    )
    return (
        name,
        horizon,
        threshold,
        list(features),
        *(rng.normal(size=shape).tolist() for shape in shapes),
    )


def replace_bar_values(bar, **values):
    """Return a copy of the bar with the given column values replaced."""
    return tuple((dict(zip(_BAR_FIELDS, bar)) | values).values())


def edge_case_bars():
    dirty_bars = random_walk_bars("EUR/USD", 230, level=1.1, seed=1)
    overrides = {
        3: {"close": NAN},
        20: {"open": None},
        41: {"high": INF},
        55: {"low": -INF},
        60: {"volume": None},
        70: {"close": 0.0},
        90: {"high": 0.5},
        100: {"volume": 2**40},
        226: {"close": 0.0},
    }
    dirty_bars = [
        replace_bar_values(bar, **overrides.get(i, {}))
        for i, bar in enumerate(dirty_bars)
        if not 110 <= i < 140
    ]
    dirty_bars[150:175] = [
        replace_bar_values(bar, open=1.1, high=1.1, low=1.1, close=1.1)
        for bar in dirty_bars[150:175]
    ]

    one_second_bars = random_walk_bars("BUSY", 150, step=timedelta(seconds=1), seed=2)
    microsecond_bars = random_walk_bars(
        "BUSY",
        200,
        start=START + timedelta(days=200),
        step=timedelta(microseconds=1),
        seed=3,
    )
    rows = [
        *dirty_bars,
        *one_second_bars,
        *microsecond_bars,
        *[one_second_bars[77]] * 300,
        *random_walk_bars(
            "daily",
            130,
            step=timedelta(hours=19),
            start=datetime(1969, 11, 20, tzinfo=UTC),
            seed=4,
        ),
        *random_walk_bars(' Ø "quoted",\n', 80, level=1e-6, seed=5),
        *random_walk_bars("", 79, level=-5.0, seed=6),
        *bars_from_ohlc("flat", [(3, 3, 3, 3)] * 90),
        *bars_from_ohlc("Flat ", [(3, 3, 3, 3)] * 55 + [(3, 4, 3, 4)] * 40),
        *random_walk_bars("single", 1),
        ("unpriced", START, None, NAN, 1.0, 1.0, None),
    ]
    rows += rows[::9]
    return [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]


def edge_case_updates():
    base_bars = random_walk_bars("EUR/USD", 260, level=1.2, seed=7)
    received_at = START + timedelta(days=400)
    rows = [
        (i, received_at, *bar)
        for i, bar in enumerate(
            [
                *base_bars[215:],
                *random_walk_bars("new", 40),
                *random_walk_bars("single", 30, seed=8),
            ]
        )
    ]
    return [
        *rows,
        *rows[:5],
        (500, received_at - HOUR, *replace_bar_values(base_bars[220], close=9.0)),
        (501, received_at, *replace_bar_values(base_bars[221], close=NAN)),
        (-1, received_at + HOUR, *replace_bar_values(base_bars[240], volume=None)),
        (502, received_at, *base_bars[120]),
        (503, received_at, *replace_bar_values(base_bars[0], symbol=None)),
        (503, received_at, *replace_bar_values(base_bars[0], symbol=None)),
        (504, received_at, *replace_bar_values(base_bars[0], ts=None)),
    ]


def edge_case_ticks():
    rng = np.random.default_rng(9)
    rows = [
        (
            i,
            ("A", "a", "A ")[i % 3],
            START + timedelta(minutes=15 * int(quarter_hour)),
            1 + rng.normal(0, 0.003),
            i % 4,
        )
        for i, quarter_hour in enumerate(rng.integers(0, 200, 600))
    ]
    rows += [
        (600 + i, "A", START + 30 * HOUR, price, None)
        for i, price in enumerate([NAN, INF, None, -1.0])
    ]
    rows += [
        (610, None, START, 1.0, 1),
        (611, "A", None, 1.0, 1),
        (612, "", START - timedelta.resolution, 2.0, None),
    ]
    rows += [(613, "A", START + timedelta(hours=25, minutes=59), 0.0, 2**40)]
    return [
        (*row, START + timedelta(seconds=row[0] * 97.5)) for row in rows + rows[::5]
    ]


def edge_case_downloads():
    day = date(2024, 6, 26)
    fields = ("Open", "High", "Low", "Close", "Volume")

    def make_cells(ticker, *amounts):
        return [(field, ticker, amount) for field, amount in zip(fields, amounts)]

    downloads = [
        (
            1,
            ["EUR/USD", "EUR/USD", None, "BUSY", "silent"],
            day,
            day + timedelta(2),
            START,
        ),
        (2, ["EUR/USD", "flat"], day, day + timedelta(1), START),
        (3, ["EUR/USD"], day + timedelta(3), day, START),
        (4, [], day, day + timedelta(1), START),
        (
            5,
            ["daily", "eur/usd", "EUR/USD"],
            date(1, 1, 1),
            date(9999, 12, 31),
            START - HOUR,
        ),
    ]
    rows = [
        (
            1,
            0,
            START,
            [
                *make_cells("EUR/USD", 1.0, 2.0, 0.5, 1.5, 7.9),
                *make_cells("BUSY", 1.0, 2.0, 0.5, 1.5),
            ],
        ),
        (
            1,
            1,
            START + HOUR,
            [
                ("Close", "EUR/USD", None),
                *make_cells("EUR/USD", 1.0, INF, NAN, 1.5, -7.9),
            ],
        ),
        (1, 2, START + 2 * HOUR, make_cells("EUR/USD", NAN, NAN, None, NAN, 5.0)),
        (
            1,
            3,
            START + 3 * HOUR,
            [
                ("Adj Close", "EUR/USD", 9.0),
                *make_cells("EUR/USD", 1.0, 2.0, 0.5, 1.5, 2.0**63),
            ],
        ),
        (1, 4, START + 4 * HOUR, make_cells("EUR/USD", 4.0)),
        (1, 5, START + 4 * HOUR, make_cells("EUR/USD", 5.0, 5.0, 5.0, 5.0, -(2.0**63))),
        (1, 6, START + 48 * HOUR, make_cells("BUSY", 1.0, 2.0, 0.5, 1.5, 1.0)),
        (
            1,
            7,
            START + 5 * HOUR,
            [
                None,
                (None, None, 1.0),
                ("open", "EUR/USD", 1.0),
                ("Adj Close", "silent", 1.0),
            ],
        ),
        (1, 8, START + 6 * HOUR, []),
        (
            2,
            0,
            START,
            [
                *make_cells("EUR/USD", 3.0, 3.0, 3.0, 3.0, NAN),
                *make_cells("flat", NAN, NAN, NAN, NAN, 0.0),
            ],
        ),
        (2, 1, START, make_cells("unasked", 1.0, 1.0, 1.0, 1.0, 1.0)),
        (3, 0, START + 30 * HOUR, make_cells("EUR/USD", 8.0, 8.0, 8.0, 8.0, 8.0)),
        (5, 0, START + 2 * HOUR, make_cells("EUR/USD", 6.0, 6.0, 6.0, 6.0, 6.0)),
        (5, 1, START + 3 * HOUR, make_cells("EUR/USD", 6.0, 6.0, 6.0, 6.0, 6.0)),
        (9, 0, START, make_cells("EUR/USD", 9.0, 9.0, 9.0, 9.0, 9.0)),
    ]
    return {"downloads": downloads, "download_rows": rows + rows[:3]}


def edge_case_csv_lines():
    header = "Datetime,open,high,low,close,volume"
    ts = "2024-06-03 01:00:00+01:00"
    valid_values = [
        "1,2,.5,1.,12.0",
        "+1e-3,-2E+2,,NaN,",
        "1,1,1,1,NaN",
        "1,1,1,1,-9223372036854775808\r",
    ]
    malformed_values = [
        "1,2,3,4",
        "1,2,3,4,5,",
        " 1,2,3,4,5",
        "1,inf,3,4,5",
        "1,2,3d,4,5",
        "1,2,3,nan,5",
        "1,2,3,4,5.5",
    ]
    malformed_values += [
        "1,2,3,4,9223372036854775808",
        '"1",2,3,4,5',
        "1,2,3,4,5\r\r",
        "1,2,3,4,1e3",
        "١,2,3,4,5",
        "1,2,3,.,5",
    ]
    invalid_timestamps = [
        "2023-02-29 00:00:00+00:00",
        "2024-06-03 25:00:00+00:00",
        "2024-06-03 01:00:00",
        "",
        "2024-06-03",
    ]
    invalid_ts_lines = [f"{invalid_ts},1,1,1,1,1" for invalid_ts in invalid_timestamps]
    files = [
        [
            header,
            *(f"{ts},{ohlcv}" for ohlcv in valid_values + malformed_values),
            *invalid_ts_lines,
            header,
            "",
        ],
        [
            "volume,close,adj close,low,high,open,Datetime\r",
            "7,4,junk,3,2,1,2024-02-29 23:59:59-05:30\r",
        ],
        ["Datetime,Open,High,Low,Close,Volume", f"{ts},1,1,1,1,1"],
        [f"{header},close", f"{ts},1,1,1,1,1,1"],
        [header],
    ]
    lines = [
        (file_id, line_no, f"S{file_id}", line)
        for file_id, content in enumerate(files)
        for line_no, line in enumerate(content, 1)
    ]
    return [*lines, (9, 2, "headless", f"{ts},1,1,1,1,1")]


def edge_case_runs():
    val_losses = {
        1: [1.0, 0.8, 0.9, 0.8, 0.85, 0.81, 0.82, 0.5],
        2: [NAN, None, INF, -INF, NAN, 0.1],
        3: [0.9, 0.8, None, 0.8],
        4: [None],
        9: [0.5] * 6,
    }
    logs = [
        (run_id, 2 * step + 1, 1.0, loss, START)
        for run_id, values in val_losses.items()
        for step, loss in enumerate(values)
    ]
    logs += [*logs[:3], (3, 1, 1.0, None, START + HOUR), (3, 3, 1.0, 0.1, START - HOUR)]
    runs = [
        (1, "X", 6, 0.002),
        (2, "X", 0, 0.002),
        (3, "X", 6, 0.002),
        (4, "Y", 150, -0.01),
        (5, "Y", 2**31 - 1, 0.0),
    ]

    rng = np.random.default_rng(10)
    edge_case_probs = [
        None,
        [],
        [0.5, 0.5],
        [0.2] * 4,
        [0.4, 0.4, 0.2],
        [0.1, None, 0.9],
        [NAN, 0.1, 0.2],
        [0.0, 0.0, 1.0],
    ]
    scored_samples = []
    for i in range(600):
        run_id, hours = i % 6 + 1, i // 6 * 2
        probability = (
            edge_case_probs[i // 7 % len(edge_case_probs)]
            if i % 7 == 0
            else rng.dirichlet([1, 1, 1]).tolist()
        )
        target = 1 if run_id == 3 else (0, 1, 2, 0, 2, -1, None)[rng.integers(7)]
        split = ("train", "train", "val", "test", "test", "Test")[rng.integers(6)]
        scored_samples.append(
            (run_id, "EUR/USD", START + hours * HOUR, split, target, probability)
        )
    scored_samples += scored_samples[::4]
    return {
        "epoch_logs": logs,
        "training_runs": [(*run, START) for run in runs],
        "scored_samples": scored_samples,
    }


def edge_case_tables():
    bar_columns = ("close", "volume", "open", "low", "high")
    models = [
        network("bars5", bar_columns),
        network(
            "full81", ("rsi_14", "cdl_inside", "close", "bb_pct", "cdl_hikkake"), seed=1
        ),
        network("brief", ("macd", "stoch_k"), horizon=2, threshold=0.001, seed=2),
        network("farsighted", ("macd",), horizon=400, seed=3),
    ]
    return {
        "price_bars": edge_case_bars(),
        "bar_updates": edge_case_updates(),
        "price_ticks": edge_case_ticks(),
        "bar_csv_lines": edge_case_csv_lines(),
        "saved_models": models,
        **edge_case_downloads(),
        **edge_case_runs(),
    }
