"""Streaming results match batch results regardless of row order, duplicates, micro-batch boundaries and restarts."""

import os
from concurrent.futures import wait
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force, market
from tests.support import assert_rows_equal, run_sql, side_by_side, to_pandas
from wickline.operators.samples import build_causal_bar_samples, collect_sequences
from wickline.operators.segments import SEGMENT_ROWS_SETTING
from wickline.plans import bars_sql, candles_sql, samples_sql, streams_sql
from wickline.sources.tables import PRICE_BARS, SAVED_MODELS
from wickline.streaming import log, refresh
from wickline.streaming.bars import (
    read_bar_store,
    read_rejected_updates,
    stream_bar_upserts,
    stream_hourly_bars,
)
from wickline.streaming.features import stream_feature_signals
from wickline.streaming.log import AppendLog, newest_per_bar
from wickline.streaming.monitoring import stream_daily_confusion
from wickline.streaming.refresh import stream_model_refresh
from wickline.streaming.runner import Pace
from wickline.streaming.series import (
    stream_indicators,
    stream_pattern_alerts,
    stream_trend_labels,
)
from wickline.streaming.signals import read_unscored_bars, stream_latest_signals

SQL = {
    stream_hourly_bars: bars_sql.HOURLY_BARS,
    stream_bar_upserts: streams_sql.UPDATED_BARS,
    stream_indicators: streams_sql.RUNNING_INDICATORS,
    stream_pattern_alerts: candles_sql.PATTERN_OCCURRENCES,
    stream_trend_labels: samples_sql.KNOWN_LABELS,
    stream_daily_confusion: streams_sql.DAILY_CONFUSION,
}


def split_into_micro_batches(table_name):
    """Split an edge-case table into three roughly chronological batches with some very late and duplicate rows."""
    table = market.table(table_name, market.edge_case_tables()[table_name]).sort_by(
        [("symbol", "ascending"), ("ts", "ascending")]
    )
    symbols = table["symbol"].to_pandas().fillna("").to_frame().groupby("symbol").symbol
    on_time_batch_ids = (3 * symbols.cumcount() // symbols.transform("size")).to_numpy()
    random_values = np.random.default_rng(0).random(len(table))
    batch_ids = np.where(random_values < 0.03, 2, on_time_batch_ids)
    return [
        table.filter((batch_ids == i) | ((batch_ids < i) & (random_values > 0.9)))
        for i in range(3)
    ]


def make_bars_and_updates():
    """Return stored bars and three update batches: new bars, corrections to old and recent bars, then duplicates."""
    x_bars = market.random_walk_bars("X", 190, step=timedelta(days=1))
    y_bars = market.random_walk_bars("Y", 95, step=timedelta(days=2), seed=3)
    stored_bars = (
        x_bars[:5]
        + x_bars[6:130]
        + y_bars[:60]
        + market.random_walk_bars("unfitted", 30)
    )
    new_bars = (
        x_bars[130:160] + y_bars[60:65] + market.random_walk_bars("unfitted", 100)[30:]
    )
    incomplete_bars = [
        market.replace_bar_values(x_bars[140], close=None),
        market.replace_bar_values(x_bars[150], volume=None),
    ]
    corrections = [x_bars[5], *incomplete_bars, *y_bars[65:90]]
    late_bars = [
        *x_bars[160:],
        market.replace_bar_values(y_bars[85], high=market.NAN),
        *y_bars[90:],
        market.replace_bar_values(x_bars[0], ts=None),
    ]
    updates = [
        (i, market.START, *bar)
        for i, bar in enumerate(new_bars + corrections + late_bars)
    ]
    return stored_bars, [
        updates[: len(new_bars)],
        updates[len(new_bars) : -len(late_bars)],
        updates[-len(late_bars) - 3 :],
    ]


def build_scenarios(odd_dir, base_dir):
    """Map each job to its streaming input parameter name, input batches and remaining arguments."""
    updates = market.edge_case_updates()
    update_tables = [
        market.table("bar_updates", rows)
        for rows in (updates[:60], updates[-3:], updates[50:])
    ]

    a_bars = market.periodic_bars("A", 500)
    b_bars = market.periodic_bars("B", 120, seed=1)
    refresh_batches = [
        a_bars[200:300] + b_bars[:10],
        a_bars[290:400] + b_bars[10:],
        a_bars[50:60],
        a_bars[400:],
    ]
    refresh_tables = [
        market.table("bar_updates", [(0, market.START, *bar) for bar in bars])
        for bars in refresh_batches
    ]
    store_path = PRICE_BARS.path_in(
        market.write_tables(base_dir, price_bars=a_bars[:200])
    )

    stored_bars, update_batches = make_bars_and_updates()
    signal_kwargs = {"model": SAVED_MODELS.path_in(odd_dir), "name": "full81"}
    signal_kwargs["bars"] = PRICE_BARS.path_in(
        market.write_tables(base_dir / "live", price_bars=stored_bars)
    )

    bar_tables = split_into_micro_batches("price_bars")
    return {
        stream_feature_signals: (
            "updates",
            [market.table("bar_updates", rows) for rows in update_batches],
            signal_kwargs,
        ),
        stream_indicators: ("bars", bar_tables, {}),
        stream_pattern_alerts: ("bars", bar_tables, {}),
        stream_model_refresh: ("updates", refresh_tables, {"bars": store_path}),
        stream_trend_labels: ("bars", bar_tables, {}),
        stream_latest_signals: (
            "bars",
            bar_tables,
            {"models": SAVED_MODELS.path_in(odd_dir), "name": "bars5"},
        ),
        stream_hourly_bars: ("ticks", split_into_micro_batches("price_ticks"), {}),
        stream_bar_upserts: (
            "updates",
            update_tables,
            {"bars": PRICE_BARS.path_in(odd_dir)},
        ),
        stream_daily_confusion: (
            "scored",
            split_into_micro_batches("scored_samples"),
            {},
        ),
    }


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    """Map each job to a completed future holding its final result and output directory.

    Each job first processes one file. The remaining files are then added, and the job is interrupted partway
    through its second micro-batch and restarted.
    """
    session = spark.newSession()
    scenarios = build_scenarios(odd_dir, tmp_path_factory.mktemp("store"))
    session.conf.set(SEGMENT_ROWS_SETTING, "150")
    job_dirs = {
        job: (tmp_path_factory.mktemp("in"), str(tmp_path_factory.mktemp("out")))
        for job in scenarios
    }
    original_append = AppendLog.append
    interrupted_dirs = set()

    def append_then_fail_once(table, step, df):
        original_append(table, step, df)
        if step == 2 and Path(table.path).parent not in interrupted_dirs:
            interrupted_dirs.add(Path(table.path).parent)
            raise InterruptedError

    def run_with_restart(job):
        (input_param, batches, kwargs), (source_dir, output_dir) = (
            scenarios[job],
            job_dirs[job],
        )
        kwargs = kwargs | {
            input_param: str(source_dir),
            "output": output_dir,
            "pace": Pace(files_per_batch=1),
        }
        for i, table in enumerate(batches):
            pq.write_table(table, source_dir / f"{i}.parquet")
            os.utime(source_dir / f"{i}.parquet", (1e9 + i, 1e9 + i))
            if i == 0:
                job(session, **kwargs)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(session, **kwargs)
        return job(session, **kwargs).toArrow(), output_dir

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendLog, "append", append_then_fail_once)
        with side_by_side(run_with_restart, scenarios) as futures:
            wait(futures.values())
    return futures


@pytest.mark.parametrize("job", SQL)
def test_stream_matches_batch_result(finished, odd_dir, job):
    result, _ = finished[job].result()
    assert_rows_equal(result, run_sql(SQL[job], odd_dir))


def test_updates_without_bar_key_are_rejected_once(spark, finished):
    _, output_dir = finished[stream_bar_upserts].result()
    assert sorted(
        row.update_id for row in read_rejected_updates(spark, output_dir).collect()
    ) == [503, 504]


def test_signals_use_latest_bars_and_initial_scaler(finished, odd_dir):
    network = brute_force.load_saved_networks(odd_dir)["bars5"]
    first_batch = split_into_micro_batches("price_bars")[0].to_pandas()
    expected = []
    for symbol, rows in brute_force.load_complete_bars(odd_dir).groupby("symbol"):
        scaled = brute_force.min_max_scale(
            rows,
            network["features"],
            rows[rows.ts.isin(first_batch.ts[first_batch.symbol == symbol])],
        )
        expected += brute_force.predict_signals(network, rows, scaled, [len(rows) - 1])
    expected = pd.DataFrame(expected)
    expected["class_name"] = np.array(["Sell", "Hold", "Buy"])[
        expected.pop("prediction")
    ]
    result, _ = finished[stream_latest_signals].result()
    assert_rows_equal(result, expected)


def test_feature_signals_match_merged_bars_scored_with_initial_scaler(
    spark, finished, odd_dir, tmp_path
):
    stored_bars, update_batches = make_bars_and_updates()
    initial_dir = market.write_tables(
        tmp_path / "before", price_bars=stored_bars, bar_updates=sum(update_batches, [])
    )
    merged_bars = run_sql(bars_sql.MERGED_BARS, initial_dir).select(
        list(PRICE_BARS.columns)
    )
    pq.write_table(merged_bars, tmp_path / "price_bars.parquet")
    network = brute_force.load_saved_networks(odd_dir)["full81"]
    features = brute_force.load_feature_table(tmp_path)
    expected = []
    for symbol, initial_rows in brute_force.load_feature_table(initial_dir).groupby(
        "symbol"
    ):
        rows = features[features.symbol == symbol]
        scaled = brute_force.min_max_scale(
            rows, network["features"], fitted_on=initial_rows
        )
        expected += brute_force.predict_signals(
            network, rows, scaled, np.flatnonzero(rows.ts > initial_rows.ts.max())
        )
    expected = pd.DataFrame(expected)
    expected["class_name"] = np.array(["Sell", "Hold", "Buy"])[
        expected.pop("prediction")
    ]
    result, output_dir = finished[stream_feature_signals].result()
    assert_rows_equal(result, expected)
    assert (
        len(result) == (60 - 2) + (95 - 49 - 23 - 1)
        and read_rejected_updates(spark, output_dir).count() == 1
    )


def test_micro_batch_recomputes_only_from_earliest_change_per_symbol(spark, finished):
    _, output_dir = finished[stream_feature_signals].result()
    counts_df = (
        AppendLog(spark, f"{output_dir}/features").added_by(3).groupBy("symbol").count()
    )
    assert dict(counts_df.collect()) == {"X": 30, "Y": 10}


def test_model_refresh_trains_on_each_label_once(spark, finished):
    result, output_dir = finished[stream_model_refresh].result()
    versions = to_pandas(result, "version")
    assert versions.version.tolist() == [0, 1, 2, 4]
    assert versions.n_samples.tolist() == [200 - 29, 100, 100 + 120 - 29, 100]
    assert versions.loss_before[0] == pytest.approx(np.log(3))
    assert (versions.loss <= versions.loss_before).all()
    assert (versions.accuracy_before[1:] > 0.7).all()


def test_log_compaction_limits_files_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log, "_MERGE_EVERY", 2)
    table = AppendLog(spark, str(tmp_path), newest_per_bar)
    rows = market.random_walk_bars("X", 9)
    for step in range(8):
        table.append(
            step,
            market.bars_frame(spark, rows[step : step + 2]).withColumn(
                "volume", F.lit(step)
            ),
        )
        assert to_pandas(table.read(), "ts").volume.tolist() == [*range(step + 1), step]
    versions_read = {Path(file).parts[-4] for file in table.read().inputFiles()}
    assert versions_read == {f"v{version:08d}" for version in (0, 4, 6, 7)}


def deliver(source_dir, table_name, batches):
    """Write each batch to a separate Parquet file, with modification times in arrival order."""
    source_dir.mkdir(exist_ok=True)
    for i, rows in enumerate(batches, len(list(source_dir.iterdir()))):
        pq.write_table(market.table(table_name, rows), source_dir / f"{i}.parquet")
        os.utime(source_dir / f"{i}.parquet", (1e9 + i, 1e9 + i))
    return str(source_dir)


def test_valid_samples_are_emitted_once_despite_backfills_and_null_or_zero_closes(
    spark, tmp_path, monkeypatch
):
    bars = market.periodic_bars("A", 440, step=timedelta(hours=20))
    for i in (100, 410):
        bars[i] = market.replace_bar_values(bars[i], close=0.0)
    incomplete_bars = [
        market.replace_bar_values(bar, close=None) for bar in bars[350:395]
    ]
    batches = [bars[30:200] + incomplete_bars, bars[:30] + bars[400:]]
    updates = [
        [(i, market.START, *bar) for i, bar in enumerate(rows, 1000 * n)]
        for n, rows in enumerate(batches)
    ]
    data_dir = market.write_tables(
        tmp_path / "all", price_bars=bars[200:400], bar_updates=updates[0] + updates[1]
    )
    original_learn = refresh._ModelRefresher._learn
    samples_by_step = {}

    def spy_learn(refresher, step, samples):
        samples_by_step[step] = (
            collect_sequences(samples)
            .where("split = 'train'")
            .select("ts", "target", "total_sum")
            .toPandas()
        )
        original_learn(refresher, step, samples)

    monkeypatch.setattr(refresh._ModelRefresher, "_learn", spy_learn)
    source_dir = deliver(tmp_path / "feed", "bar_updates", updates)
    output_dir = f"{tmp_path}/out"
    versions = stream_model_refresh(
        spark,
        PRICE_BARS.path_in(data_dir),
        source_dir,
        output_dir,
        pace=Pace(files_per_batch=1),
    )
    end_indices = [range(223, 394), range(53, 223), [*range(23, 53), *range(395, 434)]]
    assert to_pandas(versions, "version").n_samples.tolist() == [
        len(set(indices) - {100, 410}) for indices in end_indices
    ]

    stored_df = read_bar_store(spark, output_dir)
    assert_rows_equal(stored_df, run_sql(streams_sql.UPDATED_BARS, data_dir))
    final_samples = (
        collect_sequences(build_causal_bar_samples(stored_df, keep_last=True))
        .select("ts", "target", "total_sum")
        .toPandas()
    )
    assert pd.concat(samples_by_step.values()).ts.is_unique
    assert_rows_equal(
        samples_by_step[2],
        final_samples[
            ~final_samples.ts.isin(samples_by_step[0].ts)
            & ~final_samples.ts.isin(samples_by_step[1].ts)
        ],
    )


@pytest.mark.parametrize("job", [stream_trend_labels, stream_indicators])
def test_micro_batch_reads_only_nearby_time_partitions(
    spark, tmp_path, monkeypatch, job
):
    interval = timedelta(hours=8)
    year_bars = market.random_walk_bars("X", 1095, step=interval)
    new_symbol_bars = market.random_walk_bars(
        "Y", 9, start=market.START + 1090 * interval, step=interval
    )
    batches = [
        year_bars[:1000] + year_bars[1001:-3],
        year_bars[-3:],
        [year_bars[1000]],
        new_symbol_bars,
    ]
    original_read_periods = log.read_periods
    periods_read = set()

    def spy_read_periods(session, schema_path, partitions):
        if Path(tmp_path, "out/checkpoint/commits/0").exists():
            periods_read.update(period for _, period in partitions)
        return original_read_periods(session, schema_path, partitions)

    monkeypatch.setattr(log, "read_periods", spy_read_periods)
    monkeypatch.setattr(
        AppendLog,
        "read",
        lambda table, read=AppendLog.read: monkeypatch.undo() or read(table),
    )
    result = job(
        spark,
        deliver(tmp_path / "feed", "price_bars", batches),
        f"{tmp_path}/out",
        pace=Pace(1),
    )
    assert 2 <= len(periods_read) <= 4 and max(periods_read) - min(periods_read) <= 3
    assert_rows_equal(
        result,
        run_sql(
            SQL[job],
            market.write_tables(
                tmp_path / "all", price_bars=year_bars + new_symbol_bars
            ),
        ),
    )


def test_late_bar_reads_bounded_number_of_rows(spark, tmp_path):
    table = AppendLog(spark, str(tmp_path), is_neighbour=F.lit(True))
    rows = market.random_walk_bars("X", 9000)
    table.append(1, market.bars_frame(spark, rows[:500] + rows[501:]))
    nearby_df = table.before(2).around(market.bars_frame(spark, [rows[500]]), reach=6)
    timestamps = set(to_pandas(nearby_df).ts)
    assert {bar[1] for bar in rows[494:500] + rows[501:507]} <= timestamps and len(
        timestamps
    ) <= 8 * 6
    assert len({Path(file).parent for file in nearby_df.inputFiles()}) == 3


def test_bars_are_quarantined_when_symbol_is_missing_from_scaler(
    spark, odd_dir, tmp_path
):
    for bars in (
        market.random_walk_bars("old", 30),
        market.random_walk_bars("new", 30) * 2,
    ):
        source_dir = deliver(tmp_path / "feed", "price_bars", [bars])
        signals_df = stream_latest_signals(
            spark, source_dir, SAVED_MODELS.path_in(odd_dir), "bars5", f"{tmp_path}/out"
        )
    assert [row.symbol for row in signals_df.collect()] == ["old"]
    unscored_counts_df = (
        read_unscored_bars(spark, f"{tmp_path}/out").groupBy("symbol", "reason").count()
    )
    assert unscored_counts_df.collect() == [("new", "the scaler lacks the symbol", 30)]
