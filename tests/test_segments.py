import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.market import START, bars_frame, edge_case_bars, random_walk_bars
from tests.support import physical_plan, settings, to_pandas
from wickline.operators.lookup import (
    BROADCAST_BYTES_CONFIG_KEY,
    SALT_ROWS_CONFIG_KEY,
    join_lookup,
)
from wickline.operators.segments import (
    IS_OWNED,
    SEGMENT_ID,
    SEGMENT_ROWS_SETTING,
    segment_series,
)


@pytest.mark.parametrize(
    ("size", "lookback", "lookahead"),
    [(40, 19, 6), (7, 30, 12), (1, 1, 0), (10_000, 19, 6)],
)
def test_segmented_windows_match_unsegmented_windows(spark, size, lookback, lookahead):
    with settings(spark, {SEGMENT_ROWS_SETTING: size}):
        series = segment_series(
            bars_frame(spark, edge_case_bars()), lookback=lookback, lookahead=lookahead
        )
    window_exprs = {
        "back": f"lag(ts, {lookback}) {series.over()}",
        "ahead": f"lead(ts, {lookahead}) {series.over()}",
    }
    rows = to_pandas(series.with_formulas(window_exprs).own_rows(), "symbol", "ts")

    ts_by_symbol = rows.groupby("symbol").ts
    assert len(rows) == len({bar[:2] for bar in edge_case_bars()})
    assert rows.row_idx.equals(ts_by_symbol.cumcount())
    assert rows.series_rows.equals(ts_by_symbol.transform("size"))
    assert rows.back.equals(ts_by_symbol.shift(lookback))
    assert rows.ahead.equals(ts_by_symbol.shift(-lookahead))


def test_segment_size_is_bounded_for_bursty_series(spark):
    steps = [timedelta(days=1), timedelta(seconds=1), timedelta(microseconds=1)]
    starts = [START + timedelta(days=2000 * i) for i in range(3)]
    bursty_bars = [
        bar
        for start, step in zip(starts, steps)
        for bar in random_walk_bars("X", 1000, start=start, step=step)
    ]
    with settings(spark, {SEGMENT_ROWS_SETTING: 100}):
        rows = to_pandas(
            segment_series(bars_frame(spark, bursty_bars), lookback=5).frame
        )
    assert rows[rows[IS_OWNED]].groupby(SEGMENT_ID).size().tolist() == [100] * 30
    assert rows.groupby(SEGMENT_ID).size().max() <= 3 * 100 + 5


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    bars = random_walk_bars("X", 150)
    with settings(spark, {SEGMENT_ROWS_SETTING: 100}):
        baseline = segment_series(bars_frame(spark, bars))
        skewed = segment_series(bars_frame(spark, bars + bars[:1] * 5000))
    assert "Aggregate" not in physical_plan(baseline.frame)
    assert "partial_first" in physical_plan(skewed.frame)
    assert skewed.own_rows().count() == 150


def test_long_series_filter_excludes_short_series_within_its_key_range(spark):
    with settings(spark, {SEGMENT_ROWS_SETTING: 40}):
        series = segment_series(
            bars_frame(
                spark,
                random_walk_bars("A", 100)
                + random_walk_bars("M", 10)
                + random_walk_bars("Z", 100),
            )
        )
    assert set(to_pandas(series.frame.where(series.may_be_long)).symbol) == {"A", "Z"}
    assert series.own_rows().count() == 210


def test_all_long_series_are_segmented_when_key_list_limit_is_exceeded(spark):
    with settings(spark, {SEGMENT_ROWS_SETTING: 2}):
        series = segment_series(
            bars_frame(
                spark, [bar for i in range(300) for bar in random_walk_bars(f"S{i}", 4)]
            )
        )
    assert (
        to_pandas(series.own_rows()).groupby(["symbol", SEGMENT_ID]).size().tolist()
        == [2] * 600
    )


def test_renumbering_is_contiguous_across_fully_filtered_segments(spark):
    with settings(spark, {SEGMENT_ROWS_SETTING: 10}):
        series = segment_series(
            bars_frame(spark, random_walk_bars("X", 100) + random_walk_bars("Y", 3))
        )
    rows = to_pandas(
        series.renumbered(~F.col("row_idx").between(2, 56)), "symbol", "ts"
    )
    assert rows.row_idx.tolist() == [*range(45), 0, 1]
    assert rows.series_rows.tolist() == [45] * 45 + [2, 2]


def test_empty_input_produces_no_segments(spark):
    assert segment_series(bars_frame(spark, [])).frame.count() == 0
    with settings(spark, {SEGMENT_ROWS_SETTING: 10}):
        assert (
            segment_series(
                bars_frame(spark, random_walk_bars("X", 50)), keep=F.col("close") < 0
            ).frame.count()
            == 0
        )


@pytest.mark.parametrize(
    ("how", "n_rows"),
    [("inner", 200), ("left", 203), ("left_semi", 200), ("left_anti", 3)],
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, how, n_rows):
    bars = bars_frame(spark, random_walk_bars("X", 200) + random_walk_bars("Y", 3))
    lookup = bars.where("symbol = 'X'").groupBy("symbol").count()
    broadcast_join = join_lookup(bars, lookup, ["symbol"], how)
    with settings(spark, {BROADCAST_BYTES_CONFIG_KEY: 1, SALT_ROWS_CONFIG_KEY: 10}):
        salted_join = join_lookup(bars, lookup, ["symbol"], how)
    assert "BroadcastHashJoin" in physical_plan(
        broadcast_join
    ) and "SortMergeJoin" not in physical_plan(broadcast_join)
    assert re.search(r"SortMergeJoin \[symbol#\d+, _salt#", physical_plan(salted_join))
    assert broadcast_join.count() == salted_join.count() == n_rows
