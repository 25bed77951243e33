"""Min-max scaling of feature vectors per symbol.

MLlib's scaler fits one range for all rows and maps a constant to 0.5. Price levels differ by orders of
magnitude between symbols, so each symbol gets its own range here, and a constant maps to 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.checks import require_columns, require_path
from wickline.columns import BAR_KEY, quoted
from wickline.operators.lookup import Lookup
from wickline.operators.segments import Segments

VECTOR_COLUMN = "features"

_NARROW_INT_TYPES = ("tinyint", "smallint", "int")


def assemble_feature_vector(
    df: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select `passthrough_cols` and assemble the features, in order, into one array of doubles."""
    require_columns(df, features, "the feature table")
    return df.selectExpr(
        *passthrough_cols,
        f"array({', '.join(f'double({quoted(name)})' for name in features)}) AS {VECTOR_COLUMN}",
    )


def assemble_compact_vector(
    df: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Assemble a feature vector like `assemble_feature_vector`, but preserve narrow integer types.

    Consecutive narrow integer features, such as pattern flags, keep their type until `widen_vectors` is applied.
    """
    dtypes = dict(require_columns(df, features, "the feature table").dtypes)
    type_groups = groupby(
        features,
        lambda name: dtypes[name] if dtypes[name] in _NARROW_INT_TYPES else "double",
    )
    array_exprs = [
        f"array({', '.join(f'{dtype}({quoted(name)})' for name in names)})"
        for dtype, names in type_groups
    ]
    if len(array_exprs) < 2:
        return assemble_feature_vector(df, features, passthrough_cols)
    return df.selectExpr(
        *passthrough_cols, f"struct({', '.join(array_exprs)}) AS {VECTOR_COLUMN}"
    )


def to_double_array(vectors: DataFrame) -> Column:
    """Return the vector column, compact or not, as a single array of doubles."""
    dtype = vectors.schema[VECTOR_COLUMN].dataType
    if not isinstance(dtype, StructType):
        return F.col(VECTOR_COLUMN)
    return F.concat(
        *(F.col(VECTOR_COLUMN)[field].cast("array<double>") for field in dtype.names)
    )


def widen_vectors(vectors: DataFrame) -> DataFrame:
    """Replace the vector column with its `array<double>` representation."""
    return vectors.withColumn(VECTOR_COLUMN, to_double_array(vectors))


@dataclass(frozen=True)
class MinMaxScaler:
    """Per-symbol scaler holding each feature's range (`lowest`, `highest`) and the latest fitted timestamp (`fitted_until`)."""

    features: tuple[str, ...]
    ranges: Lookup

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "MinMaxScaler":
        """Fit the ranges from the feature columns, falling back to an assembled feature vector."""
        ranges = _aggregate_per_feature(
            df, features, "max(ts) AS fitted_until", lowest="min", highest="max"
        )
        return cls(tuple(features), Lookup.of(ranges))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MinMaxScaler":
        """Load a saved scaler."""
        require_path(spark, path, "scaler")
        ranges = spark.read.parquet(path)
        features = tuple(ranges.schema["lowest"].metadata["features"])
        return cls(features, Lookup.of(ranges))

    def save(self, path: str) -> None:
        """Write the ranges to Parquet, with one row per symbol and the feature order in the schema metadata."""
        self.ranges.frame.withMetadata(
            "lowest", {"features": self.features}
        ).write.mode("overwrite").parquet(path)

    @property
    def steps(self) -> Lookup:
        """Per-symbol scaling parameters: the offset `lowest` and the divisor `span`."""
        span = F.expr(
            "zip_with(lowest, highest, (low, high) -> if(high = low, 1, high - low)) AS span"
        )
        return self.ranges.select("symbol", "lowest", span)

    def require_features(self, features: Sequence[str]) -> None:
        """Raise ValueError unless the scaler was fitted on these features, in the same order."""
        if self.features != tuple(features):
            raise ValueError("The scaler was fitted on other features.")

    def scaled_means(self, df: DataFrame) -> Lookup:
        """Compute the per-symbol `means` of the scaled features. `df` must be the data the scaler was fitted on."""
        means_df = _aggregate_per_feature(
            df, self.features, "max(ts) AS ts", means="avg"
        )
        # Clip the means, since rounding error can push a constant feature's mean outside its zero-width range.
        clipped_means = F.expr(
            "transform(means, (x, i) -> least(greatest(x, lowest[i]), highest[i]))"
        ).alias(VECTOR_COLUMN)
        clipped_df = self.ranges.join_to(means_df, ["symbol"], salt_by=None).select(
            *BAR_KEY, clipped_means
        )
        return Lookup.of(
            self.transform(clipped_df).selectExpr("symbol", f"{VECTOR_COLUMN} AS means")
        )

    def transform(
        self, vectors: DataFrame, feature_range: tuple[float, float] = (0.0, 1.0)
    ) -> DataFrame:
        """Scale the vectors without clipping. A zero range is treated as 1. Rows with unknown symbols are dropped."""
        lower, upper = feature_range
        scale_expr = (
            "x / s"
            if feature_range == (0, 1)
            else f"{lower}D + {upper - lower}D * (x / s)"
        )
        scaled = F.expr(
            f"zip_with(zip_with({VECTOR_COLUMN}, lowest, (x, low) -> x - low), span, (x, s) -> {scale_expr})"
        )
        return (
            self.steps.join_to(widen_vectors(vectors), ["symbol"])
            .withColumn(VECTOR_COLUMN, scaled)
            .select(*vectors.columns)
        )


def compute_minmax_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the minimum, maximum and bar count, with one row per symbol and feature."""
    ranges = _aggregate_per_feature(
        df, features, "count(*) AS n_bars", min_value="min", max_value="max"
    )
    named_ranges = ranges.withColumn("feature", F.lit(list(features)))
    return named_ranges.select(
        "symbol", F.inline(F.arrays_zip("feature", "min_value", "max_value")), "n_bars"
    )


def scale_minmax(
    df: DataFrame,
    features: Sequence[str],
    fit_on: DataFrame | None = None,
    feature_range: tuple[float, float] = (0.0, 1.0),
) -> DataFrame:
    """Replace the feature columns with scaled values, using ranges fitted on `fit_on` (default: `df`)."""
    passthrough_cols = [name for name in df.columns if name not in features]
    scaler = MinMaxScaler.fit(df if fit_on is None else fit_on, features)
    scaled_df = scaler.transform(
        assemble_feature_vector(df, features, passthrough_cols), feature_range
    )
    return scaled_df.selectExpr(
        *passthrough_cols,
        *(f"{VECTOR_COLUMN}[{i}] AS {name}" for i, name in enumerate(features)),
    )


def with_rolling_minmax_scale(
    series: Segments, features: Sequence[str], window_size: int
) -> Segments:
    """Add a feature vector scaled by each feature's range over the last `window_size` rows.

    This needs no fitting and reads no future bars, so it suits models that must avoid look-ahead bias.
    """
    minmax_exprs = {
        f"_{agg_func}_{name}": f"double({agg_func}({name}) {series.over(window_size)})"
        for name in features
        for agg_func in ("min", "max")
    }
    scaled_exprs = (
        f"coalesce(try_divide({name} - _min_{name}, _max_{name} - _min_{name}), 0)"
        for name in features
    )
    return series.with_formulas(minmax_exprs).with_formulas(
        {VECTOR_COLUMN: f"array({', '.join(scaled_exprs)})"}
    )


def _aggregate_per_feature(
    df: DataFrame, features: Sequence[str], *extra_aggs: str, **agg_funcs: str
) -> DataFrame:
    """Aggregate by symbol, returning one array of per-feature results for each of `agg_funcs`, plus `extra_aggs`.

    This is a single aggregation, in which each input task reduces its rows to one per symbol before the shuffle.
    """
    if VECTOR_COLUMN in df.columns and not set(features) <= set(df.columns):
        df, feature_exprs = widen_vectors(df), [
            f"{VECTOR_COLUMN}[{i}]" for i in range(len(features))
        ]
    else:
        dtypes = dict(require_columns(df, features, "the feature table").dtypes)
        types_to_cast = ("string", "boolean")
        feature_exprs = [
            f"double({quoted(name)})" if dtypes[name] in types_to_cast else quoted(name)
            for name in features
        ]
    array_exprs = (
        f"array({', '.join(f'double({agg_func}({expr}))' for expr in feature_exprs)}) AS {name}"
        for name, agg_func in agg_funcs.items()
    )
    return df.groupBy("symbol").agg(*map(F.expr, (*array_exprs, *extra_aggs)))
