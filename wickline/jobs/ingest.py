"""Jobs that import and export price bars."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wickline.checks import require_rows
from wickline.errors import EmptyInputError
from wickline.jobs.datasets import write_feature_csv
from wickline.operators.bars import deduplicate_bars
from wickline.operators.features import build_features
from wickline.sources.bar_csv import (
    TIME_COLUMN,
    filter_valid_lines,
    parse_lines,
    read_file_lines,
    read_series_csv,
    deduplicate_lines,
    write_series_csv,
)
from wickline.sources.downloads import (
    validate_responses,
    select_latest_bars,
    filter_requested_rows,
)
from wickline.sources.tables import BAR_CSV_LINES, DOWNLOAD_ROWS, DOWNLOADS, PRICE_BARS
from wickline.sources.wide_frames import FRAME_COLUMNS, read_wide_frames, unpivot_fields
from wickline.storage import (
    checkpoint_with_metrics,
    tune_for_small_files,
    materialize,
    write_table,
)

_log = logging.getLogger(__name__)


def ingest_downloads(
    spark: SparkSession, downloads: str, download_rows: str, output: str
) -> DataFrame:
    """Convert provider downloads to CSV bars, overwrite `output`/bars, and read them back.

    Tickers with an empty response or a missing field are written to `output`/problems. If no bars are produced,
    the job fails without writing output.
    """
    requests_df = DOWNLOADS.read(spark, downloads)
    responses_df = materialize(
        filter_requested_rows(requests_df, DOWNLOAD_ROWS.read(spark, download_rows)),
        "replies",
    )
    validation_df = _report_failed_tickers(
        validate_responses(requests_df, responses_df), downloads, output
    )
    write_series_csv(
        select_latest_bars(responses_df, validation_df).drop("download_id"),
        f"{output}/bars",
    )
    return read_series_csv(spark, f"{output}/bars")


def ingest_wide_frames(
    spark: SparkSession, frames: str, output: str, file_format: str = "json"
) -> DataFrame:
    """Unpivot wide-format downloads into a bar table, overwriting `output`/bars.

    Fields and tickers come from each frame's column labels; see `read_wide_frames`. Bars are deduplicated by keeping
    the highest `download_id`, then the highest `row_no`. Tickers with no prices or missing any of the five fields are
    written to `output`/problems. If no bars are produced, the job fails without writing output.
    """
    with tune_for_small_files(spark):
        wide_df = (
            read_wide_frames(spark, frames, file_format)
            .filter("ts IS NOT NULL")
            .fillna({"download_id": 0})
        )
        responses_df = materialize(unpivot_fields(wide_df, *FRAME_COLUMNS), "replies")
    validation_df = _report_failed_tickers(
        validate_responses(None, responses_df), frames, output
    )
    return write_table(
        select_latest_bars(responses_df, validation_df, ("download_id", "row_no")),
        f"{output}/bars",
    )


def import_csv_archive(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Parse an archive of CSV lines, write the valid bars to `output`/lines/accepted=true, and return them.

    Rejected files and lines are quarantined in `output`/lines/accepted=false with their raw text and rejection reason.
    """
    return _parse_and_quarantine(BAR_CSV_LINES.read(spark, lines), f"{output}/lines")


def process_bar_files(
    spark: SparkSession,
    files: str,
    output: str,
    symbol: str | None = None,
    time_column: str = TIME_COLUMN,
) -> DataFrame:
    """Build features from single-symbol bar CSV files and write them as CSV, overwriting `output`/features.

    Columns are resolved from each file's header. Files must be in `symbol=NAME` partition directories or all belong to
    `symbol`. Each symbol's files are merged into one series; see `deduplicate_lines`. Rejected files and lines are
    quarantined in `output`/lines/accepted=false with their raw text and rejection reason.
    """
    lines = require_rows(read_file_lines(spark, files, symbol), f"lines at {files}")
    valid_df = _parse_and_quarantine(lines, f"{output}/lines", time_column)
    return write_feature_csv(
        build_features(materialize(deduplicate_lines(valid_df), "bars")),
        f"{output}/features",
    )


def import_csv(
    spark: SparkSession,
    files: str,
    output: str,
    symbol: str | None = None,
    time_column: str = TIME_COLUMN,
) -> DataFrame:
    """Load well-formed CSV files with headers into a bar table at `output`/bars. Single-series files need `symbol`."""
    bars = read_series_csv(spark, files, symbol=symbol, time_column=time_column)
    return write_table(require_rows(bars, f"bars at {files}"), f"{output}/bars")


def export_csv(spark: SparkSession, bars: str, output: str) -> DataFrame:
    """Export deduplicated bars as CSV, overwriting `output`/bars, and read them back.

    If there are no bars, the job fails without writing output.
    """
    bars_df = require_rows(PRICE_BARS.read(spark, bars), f"bars at {bars}")
    write_series_csv(deduplicate_bars(bars_df), f"{output}/bars")
    return read_series_csv(spark, f"{output}/bars")


def _report_failed_tickers(
    validation_df: DataFrame, source_path: str, output: str
) -> DataFrame:
    """Write the failed tickers and return all `validate_responses` results. Raise if no ticker produced bars."""
    status_metrics = {
        status: f"count_if(status = '{status}')"
        for status in ("ok", "empty", "missing_field")
    }
    validation_df, counts = checkpoint_with_metrics(validation_df, **status_metrics)
    summary = f"{counts['empty']} requested tickers have no data and {counts['missing_field']} lack a field"
    if not counts["ok"]:
        raise EmptyInputError(f"The downloads at {source_path} give no bar: {summary}.")
    _log.info("%s; see %s/problems", summary, output)
    validation_df.filter("status != 'ok'").write.mode("overwrite").parquet(
        f"{output}/problems"
    )
    return validation_df


def _parse_and_quarantine(
    lines: DataFrame, path: str, time_column: str = TIME_COLUMN
) -> DataFrame:
    """Parse lines, write them partitioned by `accepted`, and return the valid rows."""
    parsed_df = parse_lines(lines, time_column)
    parsed_df.write.mode("overwrite").partitionBy("accepted").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return filter_valid_lines(
        lines.sparkSession.read.schema(parsed_df.schema).parquet(path)
    )
