"""Queries that load, validate, convert and maintain bars. Any writes go to shared scratch space."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.columns import BAR_KEY, OHLCV
from wickline.jobs import ingest, store
from wickline.operators import bars, resample
from wickline.operators.studies import profile_tick_feed
from wickline.sources import downloads
from wickline.sources.tables import (
    BAR_CSV_LINES,
    BAR_UPDATES,
    DOWNLOAD_ROWS,
    DOWNLOADS,
    PRICE_BARS,
    PRICE_TICKS,
)
from wickline.storage import scratch_folder

# The study period; its end is exclusive.
STUDY_START = datetime(2024, 6, 1, tzinfo=UTC)
STUDY_END = datetime(2025, 6, 17, tzinfo=UTC)


def ingest_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned bars from the provider's downloads to CSV and read them back."""
    input_paths = DOWNLOADS.path_in(data_dir), DOWNLOAD_ROWS.path_in(data_dir)
    return ingest.ingest_downloads(spark, *input_paths, scratch_folder(spark, "ingest"))


def flatten_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each response row into one row per ticker, pivoting its (field, ticker) cells into OHLCV columns."""
    flattened_df = downloads.flatten_columns(DOWNLOAD_ROWS.load(spark, data_dir))
    return flattened_df.select("download_id", "row_no", *BAR_KEY, *OHLCV)


def check_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the response for each download and ticker as valid, empty or missing a field."""
    downloads_df = DOWNLOADS.load(spark, data_dir)
    return downloads.validate_responses(
        downloads_df,
        downloads.filter_requested_rows(
            downloads_df, DOWNLOAD_ROWS.load(spark, data_dir)
        ),
    )


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored bars in the study period for every symbol in any download request."""
    requests_df = downloads.explode_requests(DOWNLOADS.load(spark, data_dir))
    return bars.select_bars(
        PRICE_BARS.load(spark, data_dir), requests_df, STUDY_START, STUDY_END
    )


def requested_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars covered by download requests, with the number of matching requests per bar."""
    return bars.select_requested_bars(
        PRICE_BARS.load(spark, data_dir),
        downloads.explode_requests(DOWNLOADS.load(spark, data_dir)),
    )


def read_bar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV archive lines into typed bars and quarantine invalid lines with a rejection reason."""
    return ingest.import_csv_archive(
        spark, BAR_CSV_LINES.path_in(data_dir), scratch_folder(spark, "archive")
    )


def export_bar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bar store to CSV files with headers and read it back."""
    return ingest.export_csv(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "export")
    )


def series_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bars of each series."""
    return bars.get_earliest_bars(bars.select_ohlcv(PRICE_BARS.load(spark, data_dir)))


def resample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the tick feed into hourly bars."""
    return resample.resample_ticks(PRICE_TICKS.load(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored bars into four-hour, daily and weekly bars."""
    return resample.roll_up_bars(PRICE_BARS.load(spark, data_dir))


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates into the bar store and return each bar with its merge outcome."""
    input_paths = PRICE_BARS.path_in(data_dir), BAR_UPDATES.path_in(data_dir)
    return store.upsert_bars(spark, *input_paths, scratch_folder(spark, "store")).drop(
        "received_at"
    )


def audit_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing values, invalid OHLC prices and gaps per series."""
    return bars.audit(PRICE_BARS.load(spark, data_dir))


def tick_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of quoted symbols and the tick arrival latency per day."""
    return profile_tick_feed(PRICE_TICKS.load(spark, data_dir))
