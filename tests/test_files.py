"""Tests for the bar import and export jobs and the underlying storage layer."""

from datetime import UTC, datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import market
from tests.market import INF, NAN, START, bars_frame, random_walk_bars, write_tables
from tests.support import assert_rows_equal, run_sql, settings
from wickline.errors import EmptyInputError, MissingColumnError, MissingInputError
from wickline.jobs.ingest import (
    export_csv,
    import_csv,
    import_csv_archive,
    ingest_downloads,
    process_bar_files,
)
from wickline.operators.bars import normalize_column_names, select_bars, select_ohlcv
from wickline.operators.features import build_features
from wickline.plans.bars_sql import DISTINCT_BARS, DOWNLOADED_BARS
from wickline.sources.bar_csv import read_series_csv
from wickline.sources.tables import BAR_CSV_LINES, DOWNLOAD_ROWS, DOWNLOADS, PRICE_BARS
from wickline.storage import CHECKPOINT_SETTING, scratch_folder


def read_csv_lines(csv_dir):
    return [
        line
        for path in sorted(csv_dir.glob("*.csv"))
        for line in path.read_text().splitlines()
    ]


def test_export_preserves_edge_case_symbols_timestamps_and_numbers(spark, tmp_path):
    symbols = ["", " ", "a,b", '"', '""', "\\", '\\"', "#x", "null", "𝓧 "]
    symbols += ["x\ny", "x\r\ny", "\r", "x\r", "\t", "\0", "﻿x"]
    timestamps = [START + timedelta(microseconds=1), datetime(1901, 1, 1, tzinfo=UTC)]
    rows = [
        (symbol, ts, INF, -INF, NAN, 0.1 + 0.2, 2**63 - 1)
        for symbol in symbols
        for ts in timestamps
    ]
    input_dir = write_tables(
        tmp_path / "in",
        price_bars=[*rows, *rows, ("X", START, 5e-324, 1e308, None, -0.0, None)],
    )
    expected = run_sql(DISTINCT_BARS, input_dir)
    for _ in range(2):
        exported = export_csv(
            spark, PRICE_BARS.path_in(input_dir), f"{tmp_path}/out"
        ).toArrow()
        assert sorted(map(repr, exported.cast(expected.schema).to_pylist())) == sorted(
            map(repr, expected.to_pylist())
        )


def test_export_includes_header_and_utc_offset(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", price_bars=[("X", START, 1.0, 2.0, NAN, 1.5, None)]
    )
    export_csv(spark, PRICE_BARS.path_in(input_dir), f"{tmp_path}/out")
    lines = read_csv_lines(tmp_path / "out/bars")
    assert lines == [
        "Datetime,open,high,low,close,volume,symbol",
        "2024-06-26 00:00:00.000000+00:00,1.0,2.0,,1.5,,X",
    ]


def test_single_series_import_maps_columns_by_header_and_applies_utc_offsets(
    spark, tmp_path
):
    ts = "2024-06-26 01:00:00+01:00"
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "plain.csv").write_text(
        f"Datetime,open,high,low,close,volume\r\n{ts},1,2,0.5,1.5,7\r\n"
    )
    (input_dir / "swapped.csv").write_text(
        f"Datetime,close,high,low,open,volume\n{ts},1.5,2,0.5,1,7\n"
    )
    (tmp_path / "provider.csv").write_text(
        f"Volume,Adj Close,Close,Low,High,Open,Datetime\n7,x,1.5,0.5,2,1,{ts}\n"
    )
    (tmp_path / "short.csv").write_text(
        f"Datetime,open,high,close,volume\n{ts},1,2,1.5,7\n"
    )
    expected_df = bars_frame(spark, [("X", START, 1.0, 2.0, 0.5, 1.5, 7)])
    for name in ("in/plain", "in/swapped", "provider"):
        assert_rows_equal(
            import_csv(spark, f"{tmp_path}/{name}.csv", f"{tmp_path}/out", symbol="X"),
            expected_df,
        )
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        read_series_csv(spark, str(input_dir), symbol="X").collect()
    with pytest.raises(MissingColumnError, match="low"):
        read_series_csv(spark, f"{tmp_path}/short.csv", symbol="X")


def test_merges_files_with_different_headers_into_one_series(spark, tmp_path):
    def write_bar_file(file_id, header, bars, *malformed_lines):
        rows = [
            dict(
                zip(("note", "Datetime", "open", "high", "low", "close", "volume"), bar)
            )
            for bar in bars
        ]
        lines = [
            header,
            *(",".join(str(row[name]) for name in header.split(",")) for row in rows),
            *malformed_lines,
        ]
        partition_dir = tmp_path / "in/symbol=X%2F1" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "bars.csv").write_text("\r\n".join(lines))

    bars = random_walk_bars("X/1", 150)
    stale_bars = random_walk_bars("X/1", 150, seed=9)
    write_bar_file(
        9,
        "Datetime,open,high,low,close,volume",
        bars[:80] + stale_bars[80:100],
        "cut,off",
    )
    write_bar_file(
        10, "volume,close,note,low,high,open,Datetime", stale_bars[100:] + bars[80:]
    )
    write_bar_file(11, "Datetime,open,close", stale_bars[:1])
    with pytest.raises(MissingInputError, match="nowhere"):
        process_bar_files(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        features_df = process_bar_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows_equal(features_df, build_features(bars_frame(spark, bars)))
    rejected_df = spark.read.parquet(f"{tmp_path}/out/lines/accepted=false").select(
        "line_no", "reason"
    )
    header_error = "header does not name each bar column once"
    assert sorted(rejected_df.collect()) == [
        (1, header_error),
        (2, header_error),
        (102, "wrong number of fields"),
    ]


def test_empty_input_raises_without_writing_output(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        price_bars=[],
        **market.edge_case_downloads() | {"download_rows": []},
    )
    with pytest.raises(EmptyInputError):
        export_csv(spark, PRICE_BARS.path_in(input_dir), f"{tmp_path}/out")
    with pytest.raises(EmptyInputError, match="9 requested tickers have no data"):
        ingest_downloads(
            spark,
            DOWNLOADS.path_in(input_dir),
            DOWNLOAD_ROWS.path_in(input_dir),
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()


def test_ingest_overwrites_existing_output_and_reports_problems(
    spark, odd_dir, tmp_path
):
    export_csv(spark, PRICE_BARS.path_in(odd_dir), str(tmp_path))
    bars_df = ingest_downloads(
        spark, DOWNLOADS.path_in(odd_dir), DOWNLOAD_ROWS.path_in(odd_dir), str(tmp_path)
    )
    assert_rows_equal(bars_df, run_sql(DOWNLOADED_BARS, odd_dir))
    problems_df = (
        spark.read.parquet(f"{tmp_path}/problems")
        .filter("download_id = 1")
        .select("symbol", "status")
    )
    assert sorted(problems_df.collect()) == [
        ("BUSY", "missing_field"),
        ("silent", "empty"),
    ]


def test_archive_import_accounts_for_all_lines_and_records_rejection_reasons(
    spark, odd_dir, tmp_path
):
    accepted_df = import_csv_archive(
        spark, BAR_CSV_LINES.path_in(odd_dir), str(tmp_path)
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/lines/accepted=false")
    reasons = {(row.file_id, row.line): row.reason for row in rejected_df.collect()}
    n_valid_headers = 3
    assert accepted_df.count() + len(reasons) + n_valid_headers == len(
        market.edge_case_csv_lines()
    )
    assert reasons[0, ""] == "wrong number of fields"
    assert reasons[0, "2023-02-29 00:00:00+00:00,1,1,1,1,1"] == "bad time"
    assert reasons[0, "2024-06-03 01:00:00+01:00,1,2,3,4,5.5"] == "bad volume"
    assert (
        reasons[2, "Datetime,Open,High,Low,Close,Volume"]
        == "header does not name each bar column once"
    )
    assert reasons[9, "2024-06-03 01:00:00+01:00,1,1,1,1,1"] == "file has no header"


def test_error_identifies_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        PRICE_BARS.read(spark, f"{tmp_path}/nowhere")
    with pytest.raises(MissingInputError, match="no files"):
        PRICE_BARS.read(spark, str(tmp_path))
    assert PRICE_BARS.stream(spark, str(tmp_path), files_per_batch=1).isStreaming
    bars_frame(spark, random_walk_bars("X", 2)).drop("low").write.parquet(
        f"{tmp_path}/narrow"
    )
    with pytest.raises(MissingColumnError, match="low"):
        PRICE_BARS.read(spark, f"{tmp_path}/narrow")


def test_provider_columns_are_normalized_and_range_end_is_exclusive(spark):
    rows = random_walk_bars("X", 5)
    provider_df = bars_frame(spark, rows + random_walk_bars("x", 5)).toDF(
        "symbol", "ts", "Open", "High", "Low", "Close", "Volume"
    )
    bars_df = select_ohlcv(normalize_column_names(provider_df))
    assert_rows_equal(
        select_bars(bars_df, ["X"], start=rows[1][1], end=rows[3][1]),
        bars_frame(spark, rows[1:3]),
    )


def test_scratch_folders_are_unique_and_under_session_checkpoint_dir(spark):
    scratch_dirs = {scratch_folder(spark, "trial") for _ in range(2)}
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert len(scratch_dirs) == 2
    assert all(checkpoint_dir in scratch_dir for scratch_dir in scratch_dirs)
