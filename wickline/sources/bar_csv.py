"""Bar CSV files with headers: a lossless export, and a strict parser for archives that may be malformed."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wickline.checks import require_columns, require_path
from wickline.columns import BAR_KEY, OHLCV, PRICES, quoted
from wickline.functions.numeric import nan_to_null
from wickline.operators.bars import normalize_column_names
from wickline.operators.latest import latest_per_key
from wickline.operators.lookup import join_lookup
from wickline.sources.tables import PRICE_BARS
from wickline.storage import limit_codegen_method_size, materialize

TIME_COLUMN = "Datetime"
BAR_VALUE_TYPES = {column: PRICE_BARS.columns[column] for column in OHLCV}

# These options let any symbol, and any timestamp at microsecond precision, round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# A file that may contain quoted line breaks is not splittable, so cap the records per file.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "lineSep": "\n",
    "maxRecordsPerFile": 1_000_000,
}
_READ_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Valid field formats in archived CSV files.
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]([01]\d|2[0-3]):[0-5]\d"
_DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++(\.0)?"
_NULL_VALUES = ("", "NaN")

_HEADER_NAMES = (TIME_COLUMN, *OHLCV)


def write_series_csv(df: DataFrame, path: str) -> None:
    """Write bars or features as CSV, overwriting existing output. The column order is timestamp, values, symbol.

    Null and NaN become empty fields.
    """
    value_columns = [
        (
            nan_to_null(F.col(quoted(name)))
            if dtype == "double"
            else F.col(quoted(name))
        ).alias(name)
        for name, dtype in df.dtypes
        if name not in BAR_KEY
    ]
    writer = df.select(
        F.col("ts").alias(TIME_COLUMN), *value_columns, "symbol"
    ).write.mode("overwrite")
    with limit_codegen_method_size(df.sparkSession):
        writer.options(**_CSV_OPTIONS, **_WRITE_OPTIONS).csv(path)


def read_series_csv(
    spark: SparkSession,
    path: str,
    values: dict[str, str] | None = BAR_VALUE_TYPES,
    symbol: str | None = None,
    time_column: str = TIME_COLUMN,
) -> DataFrame:
    """Read well-formed CSV files with a common header, such as `write_series_csv` output, resolving columns by name.

    `values` maps the columns to read to their types; None reads all value columns, in header order, as doubles. Files
    without a symbol column are read as a single series named `symbol`. A missing column, a header mismatch between
    files, or an unparseable field raises an error.
    """
    require_path(spark, path, "CSV files")
    raw = spark.read.options(**_CSV_OPTIONS).csv(path)
    header = require_columns(
        normalize_column_names(raw), [time_column, *(values or ())], path
    ).columns
    values = values or {
        name: "double" for name in header if name not in (time_column, "symbol")
    }
    dtypes = {time_column: "timestamp", **values}
    fields = StructType.fromDDL(
        ", ".join(f"c{i} {dtypes.get(name, 'string')}" for i, name in enumerate(header))
    )
    schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(raw.columns, fields)]
    )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **_READ_OPTIONS)
    # Only symbols can contain line breaks. Files without that column are splittable and may use any line ending.
    reader = (
        reader.options(multiLine=True, lineSep="\n") if "symbol" in header else reader
    )
    df = reader.csv(path).toDF(*fields.names)
    columns = dict(zip(header, map(F.col, fields.names)))
    # Spark reads an empty string as null, and a stored symbol is never null.
    symbol_col = F.coalesce(columns.get("symbol", F.lit(symbol)), F.lit(""))
    return df.select(
        symbol_col.alias("symbol"),
        columns[time_column].alias("ts"),
        *(columns[v].alias(v) for v in values),
    )


def read_file_lines(
    spark: SparkSession, path: str, symbol: str | None = None
) -> DataFrame:
    """Read single-symbol text files as numbered lines for `parse_lines`, using the file path as `file_id`.

    The symbol comes from a `symbol=NAME` partition directory, falling back to `symbol`. Large files are split across
    tasks: each numbers its own lines, and the numbers are then offset by the line counts of the preceding splits.
    """
    require_path(spark, path, "CSV files")
    is_partitioned = "symbol" in spark.read.text(path).columns
    raw = spark.read.schema(
        "value string, symbol string" if is_partitioned else "value string"
    ).text(path, lineSep="\n")
    numbered = raw.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("number"),
        F.coalesce(
            F.col("symbol") if is_partitioned else F.lit(symbol), F.lit("")
        ).alias("symbol"),
        F.col("value").alias("line"),
    )
    lines = materialize(numbered, "lines")
    splits = lines.groupBy("file_id", "part").agg(
        F.count("*").alias("n"), F.max("number").alias("last")
    )
    offset = F.sum("n").over(Window.partitionBy("file_id").orderBy("part")) - F.col(
        "last"
    )
    with_offsets = join_lookup(
        lines,
        splits.select("file_id", "part", offset.alias("shift")),
        ["file_id", "part"],
        salt_by=None,
    )
    return with_offsets.selectExpr(
        "file_id", "number + shift AS line_no", "symbol", "line"
    )


def deduplicate_lines(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines read from disk by symbol and timestamp, keeping the last line of the last file.

    Files are ordered by the numeric value of their `file_id=N` partition directory, then by path.
    """
    file_no = F.regexp_extract("file_id", r"/file_id=(-?\d+)/", 1).try_cast("long")
    with_file_no = valid_lines.withColumn("file_no", file_no)
    return latest_per_key(
        with_file_no, BAR_KEY, ["file_no", "file_id", "line_no"]
    ).select(*BAR_KEY, *OHLCV)


def parse_lines(lines: DataFrame, time_column: str = TIME_COLUMN) -> DataFrame:
    """Parse the lines (file_id, line_no, symbol, line) of single-symbol files, resolving fields by header name.

    All lines except valid headers are returned. Lines that are not `accepted` keep their raw text and have a rejection
    `reason`. If a file's header is missing or invalid, all of its lines are rejected.
    """
    tokenized = lines.withColumn(
        "fields", F.split(F.regexp_replace("line", r"\r\z", ""), ",")
    )
    with_headers = join_lookup(
        tokenized,
        _parse_headers(tokenized, time_column),
        ["file_id"],
        "left",
        salt_by="line_no",
    )
    raw_fields = with_headers.selectExpr(
        "*", *(f"get(fields, at_{name}) AS text_{name}" for name in _HEADER_NAMES)
    )
    typed = raw_fields.withColumns(
        {
            "ts": _parse_timestamp(F.col(f"text_{TIME_COLUMN}")),
            **{
                price: _null_unless_matches(
                    F.col(f"text_{price}"), _DECIMAL_PATTERN
                ).try_cast("double")
                for price in PRICES
            },
            "volume": F.substring_index(
                _null_unless_matches(F.col("text_volume"), _INTEGER_PATTERN), ".", 1
            ).try_cast("long"),
        }
    )
    reason = (
        F.when(F.col("n_fields").isNull(), "file has no header")
        .when(~F.col("is_sound"), "header does not name each bar column once")
        .when(F.size("fields") != F.col("n_fields"), "wrong number of fields")
        .when(F.col("ts").isNull(), "bad time")
    )
    for name in OHLCV:
        reason = reason.when(
            F.col(name).isNull() & ~F.col(f"text_{name}").isin(*_NULL_VALUES),
            f"bad {name}",
        )
    validated = typed.filter("line_no != 1 OR NOT is_sound").withColumn(
        "reason", reason
    )
    status_exprs = (
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
        "reason IS NULL AS accepted",
    )
    return validated.selectExpr("file_id", "line_no", *BAR_KEY, *OHLCV, *status_exprs)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the accepted rows from `parse_lines`, without the validation columns."""
    return parsed.filter("accepted").drop("reason", "line", "accepted")


def _parse_headers(tokenized: DataFrame, time_column: str) -> DataFrame:
    """Return each header's field count, the index of each bar column, and whether each appears exactly once."""
    labels = dict(zip(_HEADER_NAMES, (time_column, *OHLCV)))
    n_fields = F.size("fields")
    is_valid = reduce(
        operator.and_,
        (
            n_fields - F.size(F.array_remove("fields", label)) == 1
            for label in labels.values()
        ),
    )
    positions = {
        f"at_{name}": F.array_position("fields", label).cast("int") - 1
        for name, label in labels.items()
    }
    header_columns = {"n_fields": n_fields, "is_sound": is_valid} | positions
    return (
        tokenized.filter("line_no = 1")
        .withColumns(header_columns)
        .select("file_id", *header_columns)
    )


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def _parse_timestamp(text: Column) -> Column:
    return _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast("timestamp")
