"""Jobs that write feature tables and training samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.checks import require_columns, require_path, require_rows
from wickline.columns import BAR_KEY, OHLCV, SERIES_KEY, quoted
from wickline.operators.arrow import create_local_df
from wickline.operators.features import (
    FEATURES,
    INDICATOR_COLUMNS,
    build_features,
    drop_incomplete,
)
from wickline.operators.labels import TRAINING_LABELS, Labelling
from wickline.operators.resample import roll_up_bars
from wickline.operators.samples import (
    Samples,
    to_feature_vectors,
    build_labelled_samples,
    collect_sequences,
    materialize_feature_table,
)
from wickline.sources.bar_csv import read_series_csv, write_series_csv
from wickline.sources.tables import PRICE_BARS
from wickline.storage import exists, materialize, write_table

# Adjacent samples share all but one row. Disable dictionary encoding so Zstandard can compress these long repeats.
_SAMPLE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "maxRecordsPerFile": "1000000",
}


def store_features(
    spark: SparkSession, bars: str, output: str, as_csv: bool = False
) -> DataFrame:
    """Build features from bars, write them to `output`/features as Parquet or CSV with a header, and read them back."""
    features = build_features(
        require_rows(PRICE_BARS.read(spark, bars), f"bars at {bars}")
    )
    path = f"{output}/features"
    return write_feature_csv(features, path) if as_csv else write_table(features, path)


def store_series_features(
    spark: SparkSession,
    bars: str,
    output: str,
    keys: Sequence[str] = SERIES_KEY,
    ts: str = "ts",
) -> DataFrame:
    """Build and write features for Parquet bars, with each series identified by `keys` and ordered by `ts`.

    Overwrites `output`/features with the key columns, the timestamp and all 81 features.
    """
    require_path(spark, bars, "bars")
    bars_df = require_columns(spark.read.parquet(bars), [*keys, ts, *OHLCV], bars)
    ohlcv_columns = (F.col(name).cast(PRICE_BARS.columns[name]) for name in OHLCV)
    series_df = bars_df.select(*map(quoted, [*keys, ts]), *ohlcv_columns)
    return write_table(
        build_features(series_df, keys=keys, ts=ts), f"{output}/features"
    )


def store_timeframe_features(spark: SparkSession, bars: str, output: str) -> DataFrame:
    """Write 4-hour, daily and weekly bars to `output`/timeframes, then write one feature table for all of them."""
    resampled_df = roll_up_bars(PRICE_BARS.read(spark, bars)).withColumnRenamed(
        "ts", "period_start"
    )
    write_table(resampled_df, f"{output}/timeframes")
    return store_series_features(
        spark, f"{output}/timeframes", output, ("symbol", "bar_size"), "period_start"
    )


def write_feature_csv(features_df: DataFrame, path: str) -> DataFrame:
    """Write a feature table as CSV with a header, overwriting existing output, and read it back."""
    write_series_csv(features_df, path)
    value_types = {
        name: dtype for name, dtype in features_df.dtypes if name not in BAR_KEY
    }
    return read_series_csv(features_df.sparkSession, path, value_types)


def list_available_features(spark: SparkSession, data: str) -> tuple[str, ...]:
    """Return the feature names at `data`: the non-key columns of a feature table, or all 81 for raw bars."""
    features_df = _read_feature_table(spark, data)
    return (
        FEATURES
        if features_df is None
        else tuple(name for name in features_df.columns if name not in BAR_KEY)
    )


def read_features(
    spark: SparkSession, data: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read `close` and the given features from a Parquet or CSV feature table, or build them from raw Parquet bars.

    Feature table rows missing any of these values are dropped. CSV input is materialized so it is parsed only once.
    """
    features_df = _read_feature_table(spark, data)
    if features_df is None:
        return materialize_feature_table(PRICE_BARS.read(spark, data), features)
    columns = list(dict.fromkeys([*features, "close"]))
    valid_df = drop_incomplete(
        require_columns(features_df, columns, data).selectExpr(
            *BAR_KEY, *map(quoted, columns)
        )
    )
    return materialize(valid_df, "features") if _is_csv(spark, data) else valid_df


def read_samples(
    spark: SparkSession,
    data: str,
    labelling: Labelling,
    features: Sequence[str] | None = None,
) -> Samples:
    """Return unscaled, labelled samples of the given features, which default to `list_available_features`."""
    features = features or list_available_features(spark, data)
    return build_labelled_samples(
        to_feature_vectors(read_features(spark, data, features), features),
        features,
        labelling,
    )


def store_dataset(
    spark: SparkSession,
    data: str,
    output: str,
    labelling: Labelling = TRAINING_LABELS,
    scale_on_train: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Write labelled, scaled and split 24-bar samples to `output`/samples, each with its full feature matrix in `x`.

    Also writes the `feature_order` and `scaler` tables. Look-ahead values used for labels never leak into features.
    For large datasets use `packed`, which stores the same matrices as bytes and is much faster; see
    `collect_sequences`.
    """
    samples, scaler = read_samples(spark, data, labelling).scaled(scale_on_train)
    feature_order = [
        {"position": position, "feature": name}
        for position, name in enumerate(samples.features)
    ]
    write_table(
        create_local_df(spark, feature_order, "position int, feature string"),
        f"{output}/feature_order",
    )
    scaler.save(f"{output}/scaler")
    return write_table(
        collect_sequences(samples, packed).drop("label_ts"),
        f"{output}/samples",
        _SAMPLE_WRITE_OPTIONS,
    )


def _is_csv(spark: SparkSession, data: str) -> bool:
    return data.endswith(".csv") or exists(spark, f"{data}/*.csv")


def _read_feature_table(spark: SparkSession, data: str) -> DataFrame | None:
    """Read the feature table at `data`, or return None if it contains Parquet bars with no indicator columns."""
    require_path(spark, data, "bars or features")
    if _is_csv(spark, data):
        return read_series_csv(spark, data, values=None)
    df = spark.read.parquet(data)
    return df if any(name in df.columns for name in INDICATOR_COLUMNS) else None
