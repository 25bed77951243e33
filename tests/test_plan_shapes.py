"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import physical_plan, settings
from wickline.operators.segments import SEGMENT_ROWS_SETTING
from wickline.plans import bars, candles, indicators, metrics

WINDOW_QUERIES = [
    indicators.bollinger_bands,
    indicators.stochastic,
    candles.pattern_scan,
]


@pytest.mark.parametrize("query", WINDOW_QUERIES)
def test_window_queries_segment_long_series_with_one_shuffle_one_sort_and_no_python_udfs(
    spark, tiny_dir, query
):
    with settings(spark, {SEGMENT_ROWS_SETTING: 50}):
        plan = physical_plan(query(spark, tiny_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#", plan) == [
        ("symbol", "_segment")
    ]
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_all_features_share_one_shuffle_and_one_sort_without_python_udfs(
    spark, tiny_dir
):
    plan = physical_plan(indicators.build_features(spark, tiny_dir))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize("segment_rows", [50, 10_000], ids=["cut", "uncut"])
@pytest.mark.parametrize(
    "query", [indicators.ema, indicators.rsi, indicators.macd, indicators.atr]
)
def test_recurrences_use_no_python_udfs(spark, tiny_dir, query, segment_rows):
    with settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        assert not re.search(
            "Python|Arrow|SinglePartition", physical_plan(query(spark, tiny_dir))
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        time_filter_pattern = r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts"
        assert re.search(
            time_filter_pattern, physical_plan(bars.load_bars(spark, tiny_dir))
        )
        assert "EqualTo(split,test)" in physical_plan(
            metrics.confusion_matrix(spark, tiny_dir)
        )
        assert "volume" not in physical_plan(indicators.ema(spark, tiny_dir))


def test_recurrence_first_pass_scans_only_long_series(spark, tiny_dir):
    with settings(
        spark, {SEGMENT_ROWS_SETTING: 145, "spark.sql.maxMetadataStringLength": 1000}
    ):
        scans = re.findall(
            r"PushedFilters: (.*)", physical_plan(indicators.ema(spark, tiny_dir))
        )
    assert sorted("EqualTo(symbol,QAAZAA=X)" in scan for scan in scans) == [False, True]


@pytest.mark.parametrize(
    "query", [bars.series_head, indicators.latest_indicators_approx]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, query):
    before_shuffle = physical_plan(query(spark, tiny_dir)).split("Exchange")[-1]
    assert "WindowGroupLimit" in before_shuffle


def test_tick_resampling_does_not_sort(spark, tiny_dir):
    assert "Sort" not in physical_plan(bars.resample_ticks(spark, tiny_dir))


def test_download_rows_and_cells_are_filtered_before_explode(spark, tiny_dir):
    _, before_explode = physical_plan(bars.check_downloads(spark, tiny_dir)).split(
        "Generate posexplode"
    )
    assert re.search(r"filter\(cells.*array_contains\(tickers", before_explode)
    assert re.search(r"Join \[download_id.*ts#\d+ >= ", before_explode)
