"""Compute corpus-wide counts for the fingerprints of each document.

A corpus has about as many fingerprints as words, so one row per fingerprint would be far larger than the text. Instead:

1. Documents are partitioned into blocks of a few megabytes, even if most rows are duplicates.
2. Each block pre-aggregates its fingerprints and emits one packed row per bucket. A fingerprint is shuffled once per
   block, regardless of its frequency, and without its position.
3. Each bucket merges the partial counts and returns to each block the totals that are greater than one.
4. Each block recomputes its fingerprints and looks up their totals.

The texts are shuffled once; steps 2 and 4 read the same shuffle files. Blocks and buckets grow in number, not in size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.buffers import (
    from_binary,
    lengths_to_offsets,
    offsets_to_parent_indices,
    releasing,
    row_size,
    to_binary,
)
from wickline.llm.joins import get_shuffle_partitions
from wickline.operators.arrow import ColumnValues, map_groups
from wickline.storage import materialize

BLOCK_BYTES_SETTING = "spark.wickline.textBlockBytes"

_BLOCK_BYTES = 8 * 2**20
_MAX_BLOCKS_PER_TASK = 32
_MAX_COUNT = 2**32 - 1
_MESSAGE_SCHEMA = "block int, bucket int, keys binary, counts binary"


class Fingerprints(Protocol):
    """The fingerprints of a block's texts."""

    keys: np.ndarray
    """The part of each fingerprint that is shuffled."""
    routes: np.ndarray
    """Extra bits used only for bucketing, so a key needs to be unique within its bucket, not across the corpus."""


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a `text` column and an assigned `block` id. Block `b` is in partition `b % n_tasks`."""

    frame: DataFrame
    n_blocks: int
    n_tasks: int

    @classmethod
    def of(cls, df: DataFrame) -> "TextBlocks":
        """Partition the rows into blocks of a few megabytes. Eagerly runs a Spark job to measure the input size."""
        spark = df.sparkSession
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(_BLOCK_BYTES)))
        keyed, total_bytes = _with_partition_keys(df, block_bytes)
        min_blocks = max(1, math.ceil(total_bytes / block_bytes))
        n_tasks = max(
            get_shuffle_partitions(spark), math.ceil(min_blocks / _MAX_BLOCKS_PER_TASK)
        )
        n_blocks = n_tasks * math.ceil(min_blocks / n_tasks)
        block = F.pmod("ticket", F.lit(n_blocks)).cast("int").alias("block")
        return cls(
            keyed.select(block, *df.columns).repartitionById(n_tasks, "block"),
            n_blocks,
            n_tasks,
        )


def map_with_counts[T: Fingerprints](
    docs: DataFrame,
    fingerprint: Callable[[pa.ChunkedArray], T],
    key_type: type,
    finalize: Callable[[pa.ChunkedArray, T, np.ndarray], ColumnValues],
    schema: str,
) -> DataFrame:
    """Call `finalize` with each block's document ids, its fingerprints, and their counts across all of `docs`."""
    text_blocks = TextBlocks.of(docs.select("doc_id", "text"))
    blocks = text_blocks.frame
    n_blocks = text_blocks.n_blocks
    n_tasks = text_blocks.n_tasks
    partials = map_groups(
        blocks,
        ["block"],
        lambda rows: releasing(_emit_partial_counts, fingerprint, n_blocks, rows),
        _MESSAGE_SCHEMA,
    )
    buckets = partials.repartitionById(n_tasks, "bucket")
    totals = map_groups(
        buckets,
        ["bucket"],
        lambda rows: releasing(_merge_bucket_counts, key_type, rows),
        _MESSAGE_SCHEMA,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_block(rows: pa.Table, block_totals: pa.Table) -> pa.Table:
        hashes = fingerprint(rows["text"])
        counts = _look_up_counts(
            _composite_keys(hashes.keys, hashes.routes % n_blocks),
            block_totals,
            key_type,
        )
        return pa.table(
            dict(finalize(rows["doc_id"], hashes, counts)), schema=arrow_schema
        )

    totals_by_block = totals.repartitionById(n_tasks, "block").groupBy("block")
    cogrouped = blocks.groupBy("block").cogroup(totals_by_block)
    return cogrouped.applyInArrow(
        lambda rows, block_totals: releasing(process_block, rows, block_totals), schema
    )


def _with_partition_keys(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a `ticket` partition key, and their total size in bytes.

    The key is a hash of the row, so partitioning is deterministic across task retries. If the duplicates of one row
    would fill a block, a generated row id is hashed instead and the result is materialized to keep the keys stable.
    """
    keyed = df.withColumn("ticket", F.xxhash64(*df.columns))
    key_sizes = keyed.groupBy("ticket").agg(
        F.sum(row_size()).alias("together"), F.max(row_size()).alias("once")
    )
    total_bytes, max_duplicate_bytes = key_sizes.agg(
        F.sum("together"), F.expr("max(together - once)")
    ).first()
    if (max_duplicate_bytes or 0) > block_bytes:
        keyed = materialize(
            keyed.withColumn("ticket", F.xxhash64(F.monotonically_increasing_id())),
            "numbered-texts",
        )
    return keyed, total_bytes or 0


def _composite_keys(keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Combine each key and its bucket id into a single 64-bit key."""
    return keys.astype(np.uint64) ^ (buckets.astype(np.uint64) << 32)


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values in a sorted, non-empty array."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def _emit_partial_counts(
    fingerprint: Callable, n_buckets: int, block: pa.Table
) -> ColumnValues | None:
    hashes = fingerprint(block["text"])
    if not len(hashes.keys):
        return None
    buckets = (hashes.routes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    keys, buckets = hashes.keys[order], buckets[order]
    bucket_offsets = _run_offsets(buckets)
    for bucket_keys in np.split(keys, bucket_offsets[1:-1]):
        bucket_keys.sort()
    key_offsets = _run_offsets(_composite_keys(keys, buckets))
    offsets = np.searchsorted(key_offsets, bucket_offsets)
    return {
        "block": np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
        "bucket": buckets[bucket_offsets[:-1]],
        "keys": to_binary(keys[key_offsets[:-1]], offsets),
        "counts": to_binary(np.diff(key_offsets).astype(np.uint32), offsets),
    }


def _merge_bucket_counts(key_type: type, bucket: pa.Table) -> ColumnValues:
    keys, offsets = from_binary(bucket["keys"], key_type)
    counts, _ = from_binary(bucket["counts"], np.uint32)
    order = np.argsort(keys)
    key_offsets = _run_offsets(keys[order])
    sums = np.add.reduceat(counts[order], key_offsets[:-1], dtype=np.int64)
    totals = np.empty(len(keys), np.uint32)
    totals[order] = np.repeat(np.minimum(sums, _MAX_COUNT), np.diff(key_offsets))

    is_duplicate = totals > 1
    lengths = np.diff(lengths_to_offsets(is_duplicate)[offsets])
    has_duplicates = lengths > 0
    offsets = lengths_to_offsets(lengths[has_duplicates])
    return {
        "block": bucket["block"].filter(has_duplicates),
        "bucket": bucket["bucket"].filter(has_duplicates),
        "keys": to_binary(keys[is_duplicate], offsets),
        "counts": to_binary(totals[is_duplicate], offsets),
    }


def _look_up_counts(
    query_keys: np.ndarray, totals: pa.Table, key_type: type
) -> np.ndarray:
    """Look up the count of each composite key in `totals`, defaulting to 1."""
    if not len(totals):
        return np.ones(len(query_keys), np.uint32)
    keys, offsets = from_binary(totals["keys"], key_type)
    counts, _ = from_binary(totals["counts"], np.uint32)
    index_keys = _composite_keys(
        keys, totals["bucket"].to_numpy()[offsets_to_parent_indices(offsets)]
    )
    order = np.argsort(index_keys)
    index_keys = index_keys[order]
    counts = counts[order]
    positions = np.minimum(np.searchsorted(index_keys, query_keys), len(index_keys) - 1)
    return np.where(index_keys[positions] == query_keys, counts[positions], 1)
