"""Test helpers for comparing results and running SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.models.history import TrainingCheckpoint


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def side_by_side(run, cases):
    """Run cases concurrently and yield futures keyed by case. Small sequential Spark jobs leave most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run, case) for case in cases}
        pool.shutdown(cancel_futures=True)


def interrupt_training_after(monkeypatch, n_passes):
    """Interrupt training once after it checkpoints `n_passes` passes. Return a list tracking the saved pass counts."""
    original_record = TrainingCheckpoint.record
    pass_counts = []

    def record_and_interrupt(checkpoint, state):
        original_record(checkpoint, state)
        pass_counts.append(len(state["passes"]))
        if pass_counts[-1] == n_passes and pass_counts.count(n_passes) == 1:
            raise InterruptedError

    monkeypatch.setattr(TrainingCheckpoint, "record", record_and_interrupt)
    return pass_counts


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).arrow().read_all()


def to_pandas(result, *sort_columns):
    """Convert a Spark DataFrame or Arrow table to pandas, sorted by the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    pdf = table.to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def assert_rows_equal(actual, expected, atol=1e-9):
    """Assert that rows match in any order, comparing floats with relative tolerance 1e-9 and absolute tolerance `atol`."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected)
    sort_fields = [
        field
        for field in actual.schema
        if not (_is_floating_type(field.type) or pa.types.is_list(field.type))
    ]
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if _is_floating_type(actual_col.type):
            np.testing.assert_allclose(
                _to_float_array(actual_col),
                _to_float_array(expected_col),
                rtol=1e-9,
                atol=atol,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"{name}: {actual_col.diff(expected_col.cast(actual_col.type))[:500]}"


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(result):
    if isinstance(result, pd.DataFrame):
        return pa.Table.from_pandas(result, preserve_index=False)
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_floating_type(dtype):
    return (
        _is_floating_type(dtype.value_type)
        if pa.types.is_list(dtype)
        else pa.types.is_floating(dtype)
    )


def _to_float_array(array):
    if pa.types.is_list(array.type):
        return _to_float_array(array.flatten())
    return array.drop_null().to_numpy(zero_copy_only=False).astype(float)
