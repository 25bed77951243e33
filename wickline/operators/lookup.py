"""Lookup joins that choose a join strategy from the measured size of the lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.storage import checkpoint_with_metrics

BROADCAST_BYTES_CONFIG_KEY = "spark.wickline.broadcastBytes"
SALT_ROWS_CONFIG_KEY = "spark.wickline.saltRows"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_SALT_ROWS = 1_000_000
_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, such as price ranges per symbol. `n_bytes` is a rough upper bound on its size."""

    frame: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint a DataFrame of numeric, datetime, string and flat array columns and estimate its size."""
        df, metrics = checkpoint_with_metrics(
            df, n_bytes=f"sum({' + '.join(map(_estimate_size_expr, *zip(*df.dtypes)))})"
        )
        return cls(df, metrics["n_bytes"] or 0)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.n_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= get_broadcast_limit(self.frame.sparkSession)

    def select(self, *columns: Column | str) -> "Lookup":
        """Select columns from the lookup table, keeping the original size estimate."""
        return replace(self, frame=self.frame.select(*columns))

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        salt_by: str | None = "ts",
        row_weight: int = 1,
    ) -> DataFrame:
        """Join the lookup table to `df`, using a broadcast join if it is small and a sort-merge join otherwise.

        Join keys may be skewed, so rows are counted per key before a shuffle and hot keys are salted with a hash
        of the `salt_by` column. Pass None to skip salting when every key is known to have few rows.
        For packed rows, `row_weight` is the number of logical rows that each one represents.
        """
        if self.is_small:
            return df.join(F.broadcast(self.frame), list(on), how)
        if salt_by is None:
            return df.join(self.frame.hint("merge"), list(on), how)

        hot_keys = F.broadcast(self._hot_keys(df, on, row_weight))

        def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
            return (
                input_df.join(hot_keys, list(on), "left")
                .fillna({"_salts": 1})
                .selectExpr("*", salt_expr)
                .drop("_salts")
            )

        salted = with_salt(df, f"pmod(hash({salt_by}), _salts) AS _salt")
        replicated_lookup = with_salt(
            self.frame, "explode(sequence(0, _salts - 1)) AS _salt"
        )
        return salted.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
            "_salt"
        )

    def _hot_keys(self, df: DataFrame, on: Sequence[str], row_weight: int) -> DataFrame:
        """Return the keys that exceed the per-task row limit, with their number of salt buckets in `_salts`.

        The limit scales with the total row count, so at most `_MAX_HOT_KEYS` keys are broadcast.
        """
        counts = df.groupBy(*on).agg(F.expr(f"count(*) * {row_weight} AS _n"))
        counts, metrics = checkpoint_with_metrics(counts, total="sum(_n)")
        min_rows_per_task = int(
            df.sparkSession.conf.get(SALT_ROWS_CONFIG_KEY, str(_DEFAULT_SALT_ROWS))
        )
        rows_per_task = max(min_rows_per_task, (metrics["total"] or 0) // _MAX_HOT_KEYS)
        return counts.filter(f"_n > {rows_per_task}").selectExpr(
            *on, f"int(ceil(_n / {rows_per_task})) AS _salts"
        )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    return int(
        spark.conf.get(BROADCAST_BYTES_CONFIG_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str | None = "ts",
) -> DataFrame:
    """Estimate the size of `lookup_df` and join it to `df`; see `Lookup.join_to`."""
    return Lookup.of(lookup_df).join_to(df, on, how, salt_by)


def _estimate_size_expr(column: str, kind: str) -> str:
    """Build a SQL expression estimating a value's bytes in a hash table, including amortized row overhead."""
    if kind in ("string", "binary"):
        return f"16L + coalesce(octet_length({column}), 0)"
    if kind == "array<string>":
        return f"16L + 16L * coalesce(array_size({column}), 0) + octet_length(concat_ws('', {column}))"
    return (
        f"16L + 8L * coalesce(array_size({column}), 0)"
        if kind.startswith("array")
        else "16L"
    )
