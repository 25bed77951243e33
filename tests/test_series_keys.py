"""Tests for custom series keys and for time columns with different names and data types."""

import re
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.market import bars_frame, random_walk_bars, write_tables
from tests.support import assert_rows_equal, physical_plan, run_sql, settings, to_pandas
from wickline.errors import MissingColumnError, MissingInputError, WicklineError
from wickline.functions.bars import has_finite_prices
from wickline.jobs import ingest
from wickline.jobs.datasets import store_series_features
from wickline.operators.features import FEATURES
from wickline.operators.indicators import Ema, Macd, Rsi, with_indicators
from wickline.operators.labels import compute_trend_labels
from wickline.operators.segments import SEGMENT_ROWS_SETTING
from wickline.operators.splits import split_chronologically, split_with_purging
from wickline.plans import indicators_sql, samples_sql
from wickline.sources.tables import PRICE_BARS

# Both key names collide with internal column names, and the time column name needs escaping.
KEYS, TIME = ("c0", "ts"), "when `it` began.utc"
SERIES_LENGTHS = {("a", 1): 200, ("a", 11): 130, ("a1", 1): 170, ("b", 11): 55}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write bars whose symbol encodes a two-column composite key."""
    series = (
        random_walk_bars(f"{name}|{size}", n, step=timedelta(days=1), seed=n)
        for (name, size), n in SERIES_LENGTHS.items()
    )
    bars_with_duplicates = [bar for bars in series for bar in bars + bars[:3]]
    return write_tables(
        tmp_path_factory.mktemp("keyed"), price_bars=bars_with_duplicates
    )


def make_composite_key_bars(spark, tables_dir):
    """Load the bars, split the symbol into two key columns, and append rows with a null key."""
    bars = PRICE_BARS.load(spark, tables_dir).withColumnRenamed("ts", TIME)
    name, size = (F.split("symbol", r"\|")[i] for i in range(2))
    keyed_bars = bars.withColumns({"c0": name, "ts": size.cast("int")}).drop("symbol")
    return keyed_bars.unionByName(keyed_bars.withColumn("ts", F.lit(None)))


def to_symbol_keyed(df):
    rows = to_pandas(df)
    return rows.assign(symbol=rows.c0 + "|" + rows.ts.astype(str), ts=rows[TIME]).drop(
        columns=["c0", TIME]
    )


@pytest.mark.parametrize("segment_rows", [60, 10_000])
def test_indicators_with_composite_key_use_one_shuffle_per_pass(
    spark, tables, segment_rows
):
    with settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        result = with_indicators(
            make_composite_key_bars(spark, tables), [Ema(), Macd(), Rsi()], KEYS, TIME
        )
    plan = physical_plan(result)
    assert plan.count("REPARTITION_BY_NUM") == (
        2 if segment_rows == 60 else 1
    ) and not re.search("Python|Arrow", plan)
    rows = to_symbol_keyed(result)
    for sql in (
        indicators_sql.EXPONENTIAL_AVERAGE,
        indicators_sql.MACD,
        indicators_sql.RELATIVE_STRENGTH,
    ):
        expected = run_sql(sql, tables)
        assert_rows_equal(rows[expected.column_names], expected)


def test_labels_and_splits_with_composite_key(large_scale, tables):
    bars = make_composite_key_bars(large_scale, tables)
    column_kwargs = {"keys": KEYS, "ts": TIME}
    for result, sql in (
        (compute_trend_labels(bars, **column_kwargs), samples_sql.TREND_LABELS),
        (split_with_purging(bars, **column_kwargs), samples_sql.PURGED_SPLIT),
        (
            split_chronologically(bars, has_finite_prices(), **column_kwargs),
            samples_sql.TIME_SPLIT,
        ),
    ):
        expected = run_sql(sql, tables)
        assert_rows_equal(to_symbol_keyed(result)[expected.column_names], expected)


@pytest.mark.parametrize(
    "time", ["date(ts)", "CAST(ts AS timestamp_ntz)", "int(unix_seconds(ts))"]
)
def test_time_column_supports_date_timestamp_ntz_and_integer_types(spark, time):
    bars = bars_frame(
        spark, random_walk_bars("X", 90, step=timedelta(days=1))
    ).withColumn("day", F.expr(time))
    with settings(spark, {SEGMENT_ROWS_SETTING: 40}):
        rows = to_pandas(split_chronologically(bars, ts="day"), "ts")
    assert rows.row_idx.tolist() == list(range(90))


def test_feature_job_preserves_column_names_and_rejects_missing_columns_or_input(
    spark, tables, tmp_path
):
    make_composite_key_bars(spark, tables).write.parquet(
        bars_path := f"{tmp_path}/bars"
    )
    stored = store_series_features(spark, bars_path, str(tmp_path), KEYS, TIME)
    assert stored.columns == [*KEYS, TIME, *FEATURES]
    assert_rows_equal(
        to_symbol_keyed(stored), run_sql(indicators_sql.FEATURE_TABLE, tables)
    )
    with pytest.raises(MissingColumnError, match="venue"):
        store_series_features(spark, bars_path, str(tmp_path), ["c0", "venue"], TIME)
    with pytest.raises(MissingInputError, match="nowhere"):
        store_series_features(spark, f"{tmp_path}/nowhere", str(tmp_path))


def test_invalid_key_and_time_columns_are_rejected(spark):
    bars = bars_frame(spark, []).withColumn("target", F.lit("x"))
    for keys in ([], ["ts"], ["close"], ["target"]):
        with pytest.raises(ValueError):
            compute_trend_labels(bars, keys=keys)
    with pytest.raises(WicklineError, match="not a string"):
        compute_trend_labels(bars, ts="target")


def test_csv_ingestion_supports_custom_time_column(spark, tmp_path):
    bars = pd.DataFrame(
        random_walk_bars("X", 52),
        columns=["symbol", "Gmt time", "open", "high", "low", "close", "volume"],
    )
    bars.drop(columns="symbol").to_csv(csv_path := f"{tmp_path}/bars.csv", index=False)
    imported = ingest.import_csv(
        spark, csv_path, str(tmp_path), "X", time_column="Gmt time"
    )
    assert_rows_equal(imported, bars.rename(columns={"Gmt time": "ts"}))
    assert (
        ingest.process_bar_files(
            spark, csv_path, str(tmp_path), "X", time_column="Gmt time"
        ).count()
        == 3
    )
