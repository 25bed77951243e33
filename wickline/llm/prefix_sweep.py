"""Join keys to all matching prefixes using a sort-merge range join in Spark SQL.

In sorted order, the keys with a given prefix form an interval, and any two such intervals are nested or disjoint. A sweep
over the endpoints and keys therefore only needs a stack: a start event pushes, an end event pops, and a key reads it.

Events are range-partitioned evenly, one range per task. Each range gets a start event for every interval still open at
its lower bound. Keys are salted so that duplicates of a skewed key can be split across ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.expressions import is_sampled
from wickline.llm.joins import get_shuffle_partitions
from wickline.storage import checkpoint_with_metrics

_SAMPLES_PER_RANGE = 32

# Neither byte occurs in UTF-8. The first terminates a key; the second sorts after everything that may follow a prefix.
_KEY_END = b"\xfe"
_INTERVAL_END = b"\xff"


def with_prefix_stack(
    df: DataFrame, key: Column, salt: Column, prefixes: DataFrame
) -> DataFrame:
    """Add a `stack` column with the `value` of every `prefix` that matches the row's key, shortest prefix first.

    Prefixes must be distinct, and both prefixes and keys must be non-null. `salt` is an integer that distinguishes rows.
    `df` is scanned three times, so it should be materialized.
    """
    prefixes, metrics = checkpoint_with_metrics(
        prefixes, n="count(*)", longest="max(octet_length(prefix))"
    )
    # Truncate keys before sorting, since bytes beyond the longest prefix cannot affect a match.
    truncated_key = F.substring(key.cast("binary"), 1, metrics["longest"] or 0)
    sort_key = F.concat(truncated_key, F.lit(_KEY_END), F.hex(salt).cast("binary"))
    points = df.select(sort_key.alias("place"), F.struct("*").alias("row"))
    start = F.col("prefix").cast("binary")
    intervals = prefixes.select(
        start.alias("place"),
        F.concat(start, F.lit(_INTERVAL_END)).alias("end"),
        "value",
    )

    n_ranges = get_shuffle_partitions(df.sparkSession)
    bounds = _sample_range_bounds(
        points.select("place").union(intervals.select("place")),
        df.count() + metrics["n"],
        n_ranges,
    )
    interval_events = _build_interval_events(intervals, bounds)
    max_depth = (
        _with_stack_depth(interval_events, n_ranges).agg(F.max("depth")).first()[0] or 1
    )

    key_events = points.withColumns(
        {"range": _find_range_index("place", bounds), "step": F.lit(0)}
    )
    events = _with_stack_depth(
        interval_events.unionByName(key_events, allowMissingColumns=True), n_ranges
    )
    # Each stack level holds the value most recently pushed at that depth.
    levels = [
        F.last(
            F.when(F.expr(f"step = 1 AND depth = {depth}"), F.col("value")),
            ignorenulls=True,
        ).over(_running_window())
        for depth in range(1, max_depth + 1)
    ]
    events_with_stack = events.withColumn(
        "stack", F.slice(F.array(*levels), 1, F.col("depth"))
    )
    return events_with_stack.filter("step = 0").select("row.*", "stack")


def _running_window() -> Window:
    return (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_stack_depth(events: DataFrame, n_ranges: int) -> DataFrame:
    """Add the `depth` of the stack after each event."""
    return events.repartitionById(n_ranges, "range").withColumn(
        "depth", F.sum("step").over(_running_window()).cast("int")
    )


def _build_interval_events(intervals: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Emit a start event in every range an interval overlaps, and an end event in the last one."""
    range_index = F.explode(
        F.sequence(_find_range_index("place", bounds), _find_range_index("end", bounds))
    )
    start_events = intervals.select(
        range_index.alias("range"), "place", F.lit(1).alias("step"), "value"
    )
    return start_events.union(
        intervals.select(
            _find_range_index("end", bounds), "end", F.lit(-1), F.lit(None)
        )
    )


def _sample_range_bounds(
    sort_keys: DataFrame, n_keys: int, n_ranges: int
) -> list[bytes]:
    """Estimate bounds for equally sized ranges from a sample. They affect only partition balance, not results."""
    fraction = n_ranges * _SAMPLES_PER_RANGE / max(n_keys, 1)
    sample = sorted(
        bytes(row.place)
        for row in sort_keys.filter(is_sampled(fraction, "place")).collect()
    )
    return sorted(
        {sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample}
    )


def _find_range_index(key_column: str, bounds: list[bytes]) -> Column:
    """Count the bounds less than or equal to the sort key, using binary search."""
    if not bounds:
        return F.lit(0)
    literals = ", ".join(f"X'{bound.hex()}'" for bound in bounds)
    strides = ", ".join(
        str(1 << power) for power in reversed(range(len(bounds).bit_length()))
    )
    condition = f"get(array({literals}), n + stride - 1) <= `{key_column}`"
    return F.expr(
        f"aggregate(array({strides}), 0, (n, stride) -> if({condition}, n + stride, n))"
    )
