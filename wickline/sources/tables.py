"""Input table schemas, with batch and stream readers that validate paths and required columns."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wickline.checks import require_columns, require_path
from wickline.columns import PRICES
from wickline.errors import MissingInputError
from wickline.storage import is_file


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as a single file or a directory of files."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns. A missing table or column raises an error instead of producing nulls."""
        require_path(spark, path, f"{self.name} table")
        df = _read_parquet(spark, path)
        if df is None:
            raise MissingInputError(f"The {self.name} table at {path} has no files.")
        return self.conform(df, path)

    def conform(self, df: DataFrame, source_name: str) -> DataFrame:
        """Select and cast the declared columns. `source_name` identifies `df` in missing-column errors."""
        require_columns(df, self.columns, source_name)
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.columns.items()
            )
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under `data_dir`."""
        return self.read(spark, self.path_in(data_dir))

    def stream(self, spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream that picks up files as they are added to its directory."""
        require_path(spark, path, f"{self.name} table")
        if (existing := _read_parquet(spark, path)) is not None:
            require_columns(existing, self.columns, path)
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file source only accepts directories and globs, so convert a single file's path to a glob.
        return reader.parquet(
            f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
        )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read Parquet files with an inferred schema, or return None if the directory has no files yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


_BAR_COLUMNS = {
    "symbol": "string",
    "ts": "timestamp",
    **dict.fromkeys(PRICES, "double"),
    "volume": "bigint",
}

PRICE_BARS = Table("price_bars", _BAR_COLUMNS)
BAR_UPDATES = Table(
    "bar_updates", {"update_id": "bigint", **_BAR_COLUMNS, "received_at": "timestamp"}
)
PRICE_TICKS = Table(
    "price_ticks",
    {
        "tick_id": "bigint",
        "symbol": "string",
        "ts": "timestamp",
        "price": "double",
        "quantity": "bigint",
        "received_at": "timestamp",
    },
)
DOWNLOADS = Table(
    "downloads",
    {
        "download_id": "bigint",
        "tickers": "array<string>",
        "start_date": "date",
        "end_date": "date",
        "fetched_at": "timestamp",
    },
)
DOWNLOAD_ROWS = Table(
    "download_rows",
    {
        "download_id": "bigint",
        "row_no": "int",
        "ts": "timestamp",
        "cells": "array<struct<field: string, ticker: string, amount: double>>",
    },
)
BAR_CSV_LINES = Table(
    "bar_csv_lines",
    {"file_id": "bigint", "line_no": "bigint", "symbol": "string", "line": "string"},
)
TRAINING_RUNS = Table(
    "training_runs",
    {
        "run_id": "bigint",
        "symbol": "string",
        "horizon": "int",
        "threshold": "double",
        "started_at": "timestamp",
    },
)
EPOCH_LOGS = Table(
    "epoch_logs",
    {
        "run_id": "bigint",
        "step": "int",
        "loss": "double",
        "val_loss": "double",
        "logged_at": "timestamp",
    },
)
SCORED_SAMPLES = Table(
    "scored_samples",
    {
        "run_id": "bigint",
        "symbol": "string",
        "ts": "timestamp",
        "split": "string",
        "target": "int",
        "probability": "array<double>",
    },
)
NETWORK_MATRICES = (
    "lstm1_fwd",
    "lstm1_bwd",
    "lstm2_fwd",
    "lstm2_bwd",
    "dense1",
    "dense2",
)
SAVED_MODELS = Table(
    "saved_models",
    {
        "model_name": "string",
        "horizon": "int",
        "threshold": "double",
        "features": "array<string>",
        **dict.fromkeys(NETWORK_MATRICES, "array<array<double>>"),
    },
)
