"""Read wide-format provider downloads: one row per timestamp and one column per field and ticker.

Column labels have two levels, as in `{"ts": ..., "Open": {"EUR/USD": 1.07, "BTC": 61000.5}, "High": {...}}`. Tickers
vary by frame, so an archive has no common schema, and schema merging would produce a column for every ticker in the
market. Instead, each field is read as a map from ticker to value and unpivoted row by row.
"""

import ast
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wickline.checks import require_path
from wickline.errors import WicklineError
from wickline.sources.downloads import FIELDS, with_clean_values

FRAME_COLUMNS = ("download_id", "row_no", "ts")

_VALUE_MAP_TYPE = "map<string, double>"
_SCHEMA = "download_id bigint, row_no int, ts timestamp, " + ", ".join(
    f"{name} {_VALUE_MAP_TYPE}" for name in FIELDS.values()
)
_MAX_CELLS_PER_BATCH = 2**20


def read_wide_frames(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read wide frames from the `download_id=N` partitions under `path`, with a ticker-to-value map per bar field.

    Each frame has `row_no` and `ts` columns and may span several files. `json` files are line-delimited and splittable.
    `parquet` files have one struct per field, or pandas MultiIndex column names such as `('Open', 'BTC')`. Spark's
    Parquet reader applies one schema to all files, so each file is instead parsed separately within a task.

    JSON frames may also share files directly under `path`, with a `download_id` on each line. For large archives of
    small frames, this avoids the overhead of listing and opening many small files.
    """
    require_path(spark, path, "wide frames")
    if file_format == "json":
        return (
            spark.read.schema(_SCHEMA)
            .options(mode="FAILFAST", timeZone="UTC")
            .json(path)
        )
    if file_format != "parquet":
        raise WicklineError(f"Wide frames are json or parquet, not {file_format}.")
    files = spark.read.format("binaryFile").load(path)
    download_id = (
        F.col("download_id") if "download_id" in files.columns else F.lit(None)
    )
    contents = files.select("content", download_id.cast("long").alias("download_id"))
    return contents.mapInArrow(_read_parquet_batches, _SCHEMA)


def unpivot_fields(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per input row and ticker, like `flatten_columns`, keeping `id_columns`. Does not shuffle.

    Each bar field is either a struct with one member per ticker or a map keyed by ticker. Labels are matched exactly,
    including case and special characters. Other fields are ignored.
    """
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    columns = {
        field.name: (F.col(f"c{i}"), field.dataType)
        for i, field in enumerate(df.schema)
    }
    cells = F.expr("CAST(map() AS map<string, array<struct<amount: double>>>)")
    for field_index, field in enumerate(FIELDS.values()):
        value_map = _cast_to_map(*columns[field]) if field in columns else F.lit(None)
        cells = _append_cell(
            cells,
            field_index,
            F.coalesce(
                value_map.cast(_VALUE_MAP_TYPE), F.create_map().cast(_VALUE_MAP_TYPE)
            ),
        )

    exploded_df = positional_df.select(
        *(columns[name][0].alias(name) for name in id_columns),
        F.explode(cells).alias("symbol", "_cells"),
    )
    values = {name: F.col("_cells")[i]["amount"] for i, name in enumerate(FIELDS)}
    presence_flags = {
        f"has_{name}": F.col("_cells")[i].isNotNull() for i, name in enumerate(FIELDS)
    }
    return with_clean_values(
        exploded_df.withColumns(values | presence_flags).drop("_cells")
    )


def _cast_to_map(column: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StructType):
        return column
    # Access struct fields by position, since tickers that differ only in case are ambiguous to Spark.
    positional_struct = column.cast(
        f"struct<{', '.join(f'm{i}: double' for i in range(len(data_type)))}>"
    )
    return F.map_from_arrays(
        F.lit(data_type.names),
        F.array(*(positional_struct[f"m{i}"] for i in range(len(data_type)))),
    )


def _append_cell(cells: Column, field_index: int, value_map: Column) -> Column:
    """Append one field's value to each ticker's cell array, or null if the ticker is missing from that field."""
    new_cells = F.transform_values(
        value_map, lambda _, value: F.struct(value.alias("amount"))
    )
    null_padding = F.array_repeat(F.lit(None), field_index)
    return F.map_zip_with(
        cells,
        new_cells,
        lambda _, acc, cell: F.concat(F.coalesce(acc, null_padding), F.array(cell)),
    )


def _read_parquet_batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_batch in files:
        for content, download_id in zip(
            file_batch["content"], file_batch["download_id"]
        ):
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            for batch in file.iter_batches(
                max(1, _MAX_CELLS_PER_BATCH // file.metadata.num_columns),
                use_threads=False,
            ):
                index_columns = {
                    "download_id": pa.repeat(download_id, len(batch)),
                    "row_no": batch["row_no"].cast(pa.int32()),
                }
                index_columns["ts"] = batch["ts"].cast(pa.timestamp("us", "UTC"))
                multiindex_columns = list(_iter_multiindex_columns(batch))
                map_columns = {
                    field: _build_map_array(multiindex_columns, field, len(batch))
                    for field in FIELDS.values()
                }
                yield pa.record_batch(index_columns | map_columns)


def _iter_multiindex_columns(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, str, pa.Array]]:
    """Yield `(field, ticker, values)` for each column with a two-level label."""
    for name, column in zip(batch.column_names, batch.columns):
        if pa.types.is_struct(column.type):
            yield from (
                (name, member.name, values)
                for member, values in zip(column.type, column.flatten())
            )
        elif name.startswith("("):
            yield *ast.literal_eval(name), column


def _build_map_array(
    multiindex_columns: list[tuple[str, str, pa.Array]], target_field: str, n_rows: int
) -> pa.MapArray:
    columns = {
        ticker: values
        for field, ticker, values in reversed(multiindex_columns)
        if field == target_field
    }
    stacked = pa.chunked_array(
        [values.cast(pa.float64(), safe=False) for values in columns.values()],
        pa.float64(),
    )
    row_indices, ticker_indices = np.indices((n_rows, len(columns))).reshape(2, -1)
    tickers = pa.array(list(columns), pa.string()).take(ticker_indices)
    values = stacked.take(ticker_indices * n_rows + row_indices)
    return pa.MapArray.from_arrays(
        np.arange(n_rows + 1) * len(columns), tickers, values.combine_chunks()
    )
