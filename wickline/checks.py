"""Fail-fast input validation with errors that identify what is missing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wickline.errors import EmptyInputError, MissingColumnError, MissingInputError
from wickline.storage import exists


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise MissingInputError, naming the input and its location, if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"No {description} at {path}.")


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Return the DataFrame, or raise MissingColumnError listing the missing columns."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise MissingColumnError(
            f"Missing from {description}: {', '.join(missing_columns)}."
        )
    return df


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return the DataFrame, or raise EmptyInputError if it is empty."""
    if df.isEmpty():
        raise EmptyInputError(f"There are no {description}.")
    return df
