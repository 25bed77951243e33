"""Sum per-task vectors, such as gradients, without collecting them all on one node.

Each task splits its vector into shards, which are shuffled and summed in parallel with a tree reduction. This bounds
the input to each reducer regardless of model size or task count.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.arrow import ColumnValues, map_groups

# Partial sums are merged in groups of this size until at most this many per key remain to collect.
_FAN_IN = 16
_VALUES_PER_SHARD = 2**14


def sum_partition_vectors(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    n_partitions: int,
) -> np.ndarray | None:
    """Apply `map_fn` to each partition and sum the resulting vectors in float64. Return None if there are none."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = iter(map_fn(batches))
        if (first := next(vectors, None)) is not None:
            total = first.astype(np.float64)
            for vector in vectors:
                total += vector
            offsets = np.arange(0, len(total), _VALUES_PER_SHARD)
            shards = [
                total[offset : offset + _VALUES_PER_SHARD].tobytes()
                for offset in offsets
            ]
            yield pa.record_batch({"shard": offsets, "vector": shards})

    partials_df = df.mapInArrow(sum_partition, "shard long, vector binary")
    collected = tree_reduce_vectors(partials_df, ["shard"], n_partitions).toArrow()
    totals = {}
    for shard, vector in zip(collected["shard"].to_pylist(), collected["vector"]):
        totals[shard] = totals.get(shard, 0) + np.frombuffer(vector.as_buffer())
    return (
        np.concatenate([totals[shard] for shard in sorted(totals)]) if totals else None
    )


def tree_reduce_vectors(
    partials_df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Tree-reduce one `vector` per key and partition to at most `_FAN_IN` partial sums per key."""
    partition_id = F.spark_partition_id()
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partials_df = sum_vectors_by_key(
            partials_df.withColumn("part", partition_id % n_partitions), [*keys, "part"]
        )
        partition_id = F.col("part")
    return partials_df.drop("part")


def sum_vectors_by_key(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the serialized float64 vectors in the `vector` column by key. Expects only a few vectors per key."""

    def sum_group(group: pa.Table) -> ColumnValues:
        total = sum(np.frombuffer(vector.as_buffer()) for vector in group["vector"])
        return {key: group[key][:1] for key in keys} | {"vector": [total.tobytes()]}

    partials_df = partials_df.select(*keys, "vector")
    return map_groups(partials_df, keys, sum_group, partials_df.schema)


@contextmanager
def shared(spark: SparkSession, weights: Any) -> Iterator[Broadcast]:
    """Broadcast model weights for one step and destroy the broadcast on exit. Its size does not grow with the data."""
    broadcast_weights = spark.sparkContext.broadcast(weights)
    try:
        yield broadcast_weights
    finally:
        broadcast_weights.destroy()
