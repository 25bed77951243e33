"""Arrow helpers for running NumPy code on bounded groups of rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnValues = Mapping[str, Any]

# Just below the upper limit of glibc's dynamic mmap threshold; see M_MMAP_THRESHOLD in mallopt(3).
_REUSED_BYTES = 31 * 2**20


@cache
def reuse_freed_memory() -> None:
    """Make this process retain about 60 MB of freed memory for later allocations.

    By default glibc returns each temporary matrix's memory to the OS, and the resulting page faults cost about as
    much as the computation. Freeing one large array raises its trim threshold to twice that array's size.
    """
    np.empty(_REUSED_BYTES, np.uint8)


def _to_struct_type(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnValues | None],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each group. It must return a mapping of column names to values, or None to emit no rows.

    Each group is loaded into memory, so the grouping keys must bound its size.
    """
    schema = _to_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        reuse_freed_memory()
        columns = func(group)
        return (
            arrow_schema.empty_table()
            if columns is None
            else pa.table(dict(columns), schema=arrow_schema)
        )

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def create_local_df(
    spark: SparkSession, rows: Sequence[ColumnValues], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model weights, with a single partition so it is written as one file."""
    schema = _to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def sort_table_by(table: pa.Table, column: str) -> pa.Table:
    """Sort ascending by `column` if needed. Spark usually preserves order within a group but does not guarantee it."""
    values = table[column].to_numpy()
    return table if np.all(values[:-1] <= values[1:]) else table.sort_by(column)


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
