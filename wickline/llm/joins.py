"""Skew-resistant joins that keep partitions balanced when one key has a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.lookup import Lookup
from wickline.storage import checkpoint_with_metrics

# Keys with fewer rows than this are never worth handling as hot keys.
_MIN_HOT_KEY_ROWS = 256


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def skew_join_groups(df: DataFrame, groups: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join `df` to `groups`, which must have at most one row per key, with the group size in `n_rows`.

    Hot keys (those with more rows than an average partition) are fewer than the partitions, so they are broadcast and
    their rows avoid the shuffle. Only the remaining rows are shuffled. Rows without a matching group are dropped.
    """
    groups, metrics = checkpoint_with_metrics(
        groups, total="sum(n_rows)", largest="max(n_rows)"
    )
    skew_threshold = max(
        _MIN_HOT_KEY_ROWS,
        (metrics["total"] or 0) // get_shuffle_partitions(df.sparkSession),
    )
    join_keys = list(on)
    group_attributes = groups.drop("n_rows")
    if (metrics["largest"] or 0) <= skew_threshold:
        return df.join(group_attributes, join_keys)
    hot_groups = groups.filter(F.col("n_rows") > skew_threshold).drop("n_rows")
    cold_rows = df.join(
        F.broadcast(hot_groups.select(*join_keys)), join_keys, "left_anti"
    )
    return df.join(F.broadcast(hot_groups), join_keys).unionByName(
        cold_rows.join(group_attributes, join_keys)
    )


def filter_by_keys(
    df: DataFrame, lookup: Lookup, join_keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Keep the rows whose keys are in `lookup` (`left_semi`) or not (`left_anti`), preserving the input columns."""
    keyed_rows = df.select(
        F.struct("*").alias("row"),
        *(key.alias(name) for name, key in join_keys.items())
    )
    return lookup.join_to(keyed_rows, list(join_keys), how, salt_by=None).select(
        "row.*"
    )
