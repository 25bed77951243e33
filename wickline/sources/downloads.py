"""Convert provider responses, whose columns are labelled (field, ticker), into bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY, OHLCV, PRICES
from wickline.functions.numeric import finite_or_null, truncate_to_long
from wickline.functions.times import utc_midnight
from wickline.operators.latest import latest_per_key
from wickline.operators.lookup import join_lookup

# The provider's field name for each bar column.
FIELDS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}

_REQUEST_KEY = ("download_id", "symbol")


def explode_requests(downloads: DataFrame) -> DataFrame:
    """Return one row per download and distinct requested ticker, with the ticker as `symbol`."""
    return downloads.withColumn(
        "symbol", F.explode(F.array_distinct(F.array_compact("tickers")))
    ).drop("tickers")


def flatten_columns(download_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Pivot cells to one row per response row and ticker, with a column per field.

    The `has_*` flags mark which fields were present. If cells share a label, the first is used. Non-finite amounts
    become null. `extra_columns` are passed through.
    """
    cells = download_rows.select(
        "download_id",
        "row_no",
        "ts",
        *extra_columns,
        F.posexplode("cells").alias("position", "cell"),
    )
    aggregates = [
        F.expr(sql)
        for column, field in FIELDS.items()
        for sql in (
            f"min_by(cell.amount, if(cell.field = '{field}', position, NULL)) AS {column}",
            f"bool_or(cell.field <=> '{field}') AS has_{column}",
        )
    ]
    with_symbol = cells.withColumn("symbol", F.col("cell.ticker")).filter(
        "symbol IS NOT NULL"
    )
    return with_clean_values(
        with_symbol.groupBy("download_id", "row_no", *BAR_KEY, *extra_columns).agg(
            *aggregates
        )
    )


def with_clean_values(flat_rows: DataFrame) -> DataFrame:
    """Replace non-finite prices with null and truncate the volume to a 64-bit integer."""
    prices = {price: finite_or_null(F.col(price)) for price in PRICES}
    return flat_rows.withColumns(prices | {"volume": truncate_to_long(F.col("volume"))})


def filter_requested_rows(downloads: DataFrame, download_rows: DataFrame) -> DataFrame:
    """Return flattened response rows for the requested tickers and date range, with their download's `fetched_at`.

    Unrequested rows and cells are filtered out before any cell is exploded or shuffled.
    """
    joined = join_lookup(download_rows, downloads, ["download_id"], salt_by="row_no")
    in_range = (F.col("ts") >= utc_midnight("start_date")) & (
        F.col("ts") < utc_midnight("end_date")
    )
    requested_cells = F.expr(
        "filter(cells, cell -> array_contains(tickers, cell.ticker))"
    )
    return flatten_columns(
        joined.filter(in_range).withColumn("cells", requested_cells), "fetched_at"
    )


def validate_responses(downloads: DataFrame | None, flat_rows: DataFrame) -> DataFrame:
    """Return row counts, missing fields and a `status` (empty, missing_field or ok) per download and ticker.

    Covers the tickers requested in `downloads` or, if it is None, those present in `flat_rows`.
    """
    stats = flat_rows.groupBy(*_REQUEST_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count(F.coalesce(*PRICES)).alias("n_priced"),
        *(F.bool_or(f"has_{column}").alias(f"has_{column}") for column in FIELDS),
    )
    missing_fields_sql = ", ".join(
        f"if(has_{column}, NULL, '{field}')" for column, field in FIELDS.items()
    )
    status_sql = "CASE WHEN n_priced = 0 THEN 'empty' WHEN missing_fields != '' THEN 'missing_field' ELSE 'ok' END"
    ticker_stats = (
        stats
        if downloads is None
        else explode_requests(downloads).join(stats, list(_REQUEST_KEY), "left")
    )
    return (
        ticker_stats.fillna({"n_rows": 0, "n_priced": 0})
        .selectExpr(
            *_REQUEST_KEY,
            "n_rows",
            "n_priced",
            f"concat_ws(',', {missing_fields_sql}) AS missing_fields",
        )
        .withColumn("status", F.expr(status_sql))
    )


def select_latest_bars(
    flat_rows: DataFrame,
    checks: DataFrame,
    order_by: Sequence[str] = ("fetched_at", "download_id", "row_no"),
) -> DataFrame:
    """Return the latest bar per symbol and timestamp from valid responses, with its `download_id`."""
    valid_keys = checks.filter("status = 'ok'").select(*_REQUEST_KEY)
    valid_rows = join_lookup(
        flat_rows.dropna(how="all", subset=list(PRICES)),
        valid_keys,
        _REQUEST_KEY,
        "left_semi",
        salt_by="row_no",
    )
    latest_bars = latest_per_key(
        valid_rows.select(*BAR_KEY, *OHLCV, *order_by), BAR_KEY, order_by
    )
    return latest_bars.select(*BAR_KEY, *OHLCV, "download_id")
