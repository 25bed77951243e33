"""Partition training samples into global batches, each processed in parallel across the whole cluster.

Each batch is split into micro-batches of a few dozen samples. Micro-batch membership depends only on the data, so its
gradient is bit-identical whichever task computes it, and the number of tasks can scale with the cluster. Each batch has
its own directory in shared storage: a step reads nothing else, and executor loss only affects that executor's share of
the step.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import FIRST_MONDAY, WEEK
from wickline.models.blocks import Block, Blocks, unpack
from wickline.models.sums import sum_partition_vectors
from wickline.operators.arrow import ColumnValues, map_groups, reuse_freed_memory
from wickline.operators.segments import SERIES_ROWS
from wickline.operators.splits import DEFAULT_HOLDOUT, TRAIN
from wickline.storage import checkpoint, scratch_folder

# Controls how many tasks Spark uses to read files. Defaults to one per core.
MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"

_SAMPLES_PER_MICRO_BATCH = 64
# Micro-batches are built from hash buckets (the `lane` column) of about this many samples, which bounds task memory.
_SAMPLES_PER_BUCKET = 8192
_SAMPLES_PER_TASK = 50_000
# Keep row groups small, as a reader holds a full row group in memory.
_MICRO_BATCH_WRITE_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.enable.dictionary": "false",
}

_RUN_SCHEMA = (
    "batch long, symbol string, seq_idx long, n long, values binary, target binary"
)
_MICRO_BATCH_SCHEMA = "batch long, place long, values binary, samples binary"
_SAMPLE_DTYPE = np.dtype([("first_row", "<i4"), ("target", "<i4"), ("key", "<u8")])

Schedule = Callable[[Block], np.ndarray]
"""Maps each training sample in a block to its batch id."""


def schedule_by_week(block: Block) -> np.ndarray:
    """Assign samples to one batch per UTC week, starting on Monday."""
    return (
        block["ts"] - np.datetime64(0, "us") - np.timedelta64(FIRST_MONDAY)
    ) // np.timedelta64(WEEK)


def schedule_by_progress(n_batches: int, block: Block) -> np.ndarray:
    """Assign samples to evenly sized batches, each covering the next contiguous range of every series."""
    n_train = max(
        (block.fact(SERIES_ROWS) - block.length) * DEFAULT_HOLDOUT.train_share, 1
    )
    return np.minimum(block["seq_idx"] * n_batches // n_train, n_batches - 1).astype(
        np.int64
    )


@dataclass(frozen=True)
class MicroBatch:
    """Input windows of shape (sample, row, feature), their targets, and a deterministic key for each sample."""

    windows: np.ndarray
    target: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class Batch:
    """The stored micro-batches of one global batch."""

    parcels: DataFrame
    n_samples: int
    n_tasks: int
    row_type: np.dtype

    def sum(self, map_fn: Callable[[MicroBatch], np.ndarray]) -> np.ndarray:
        """Apply `map_fn` to each micro-batch and sum the resulting vectors."""
        read_micro_batches = partial(read_parcels, self.row_type)
        return sum_partition_vectors(
            self.parcels,
            lambda batches: map(map_fn, read_micro_batches(batches)),
            self.n_tasks,
        )


def materialize_batches(
    blocks: Blocks, schedule: Schedule, precision: type = np.float32
) -> list[Batch]:
    """Write each training sample once to Parquet, partitioned by batch. Return the non-empty batches in order."""
    spark = blocks.frame.sparkSession
    row_type = np.dtype((precision, (len(blocks.features),)))
    runs = checkpoint(
        blocks.holding(TRAIN).frame.mapInArrow(
            partial(_split_into_runs, schedule, precision), _RUN_SCHEMA
        )
    )
    # Safe to collect: the number of batches is bounded by the calendar or the training plan.
    batch_sizes = dict(sorted(runs.groupBy("batch").sum("n").collect()))
    if not batch_sizes:
        return []
    parallelism = int(
        spark.conf.get(MIN_PARTITIONS_CONFIG_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    bucket_counts = {
        batch_id: math.ceil(n / _SAMPLES_PER_BUCKET)
        for batch_id, n in batch_sizes.items()
    }
    task_counts = {
        batch_id: max(
            min(parallelism, _choose_micro_batch_count(n)),
            math.ceil(n / _SAMPLES_PER_TASK),
        )
        for batch_id, n in batch_sizes.items()
    }
    task_offsets = dict(
        zip(batch_sizes, np.cumsum([0, *task_counts.values()]).tolist())
    )

    def build_lookup_expr(values_by_batch: dict[int, int]) -> str:
        return f"map({', '.join(f'{batch_id}L, {value}' for batch_id, value in values_by_batch.items())})[batch]"

    bucketed_runs = runs.withColumn(
        "lane",
        F.expr(f"pmod(xxhash64(symbol, seq_idx), {build_lookup_expr(bucket_counts)})"),
    )
    bucketed_runs = bucketed_runs.repartition(blocks.n_partitions, "batch", "lane")
    micro_batches = map_groups(
        bucketed_runs,
        ["batch", "lane"],
        partial(_pack_micro_batches, row_type),
        _MICRO_BATCH_SCHEMA,
    )
    with_task_ids = micro_batches.withColumn(
        "task",
        F.expr(
            f"int({build_lookup_expr(task_offsets)} + place % {build_lookup_expr(task_counts)})"
        ),
    )
    output_path = f"{scratch_folder(spark, 'batches')}/parcels"
    writer = (
        with_task_ids.repartitionById(max(task_counts.values()), "task")
        .select("batch", "values", "samples")
        .write
    )
    writer.options(**_MICRO_BATCH_WRITE_OPTIONS).partitionBy("batch").parquet(
        output_path
    )

    reader = spark.read.schema("values binary, samples binary")
    return [
        Batch(
            reader.parquet(f"{output_path}/batch={batch_id}"),
            n,
            task_counts[batch_id],
            row_type,
        )
        for batch_id, n in batch_sizes.items()
    ]


def read_parcels(
    row_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[MicroBatch]:
    """Deserialise rows of `Batch.parcels` into micro-batches."""
    reuse_freed_memory()
    for batch in batches:
        for stored_values, stored_samples in zip(batch["values"], batch["samples"]):
            values = np.frombuffer(stored_values.as_buffer(), row_type)
            samples = np.frombuffer(stored_samples.as_buffer(), _SAMPLE_DTYPE)
            first_row = samples["first_row"]
            windows = values[
                first_row[:, None] + np.arange(len(values) - first_row[-1])
            ]
            yield MicroBatch(windows, samples["target"], samples["key"])


def _choose_micro_batch_count(n_samples: int) -> int:
    """Return the micro-batch count, rounded up to a power of two so it divides evenly across common core counts."""
    return 1 << (math.ceil(n_samples / _SAMPLES_PER_MICRO_BATCH) - 1).bit_length()


def _split_into_runs(
    schedule: Schedule, precision: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split blocks into runs of consecutive training samples with the same batch id."""
    for block in unpack(batches):
        block = block.only(TRAIN)
        batch_ids, target, seq_idx = (
            schedule(block),
            block["target"].astype(np.int8),
            block["seq_idx"],
        )
        boundaries = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(block)]
        runs = [
            {
                "batch": batch_ids[start],
                "symbol": block.fact("symbol"),
                "seq_idx": seq_idx[start],
                "n": end - start,
                "values": block.values[start : end + block.length - 1]
                .astype(precision)
                .tobytes(),
                "target": target[start:end].tobytes(),
            }
            for start, end in pairwise(boundaries)
        ]
        yield pa.RecordBatch.from_pylist(runs)


def _pack_micro_batches(row_type: np.dtype, lane: pa.Table) -> ColumnValues:
    """Sort a bucket's runs and pack them into evenly sized micro-batches. Overlapping windows still share rows."""
    runs = lane.sort_by([("symbol", "ascending"), ("seq_idx", "ascending")]).to_pylist()
    values = np.frombuffer(b"".join(run["values"] for run in runs), row_type)
    run_sizes = [run["n"] for run in runs]
    n_context = (len(values) - sum(run_sizes)) // len(runs)

    samples = np.zeros(sum(run_sizes), _SAMPLE_DTYPE)
    samples["first_row"] = np.arange(len(samples)) + n_context * np.repeat(
        np.arange(len(runs)), run_sizes
    )
    samples["target"] = np.frombuffer(b"".join(run["target"] for run in runs), np.int8)
    first_keys = (
        (zlib.crc32(run["symbol"].encode()) << 31) + run["seq_idx"] for run in runs
    )
    samples["key"] = np.concatenate(
        [key + np.arange(n, dtype=np.uint64) for key, n in zip(first_keys, run_sizes)]
    )

    micro_batches = np.array_split(samples, _choose_micro_batch_count(len(samples)))
    value_buffers = [
        values[
            micro_batch["first_row"][0] : micro_batch["first_row"][-1] + n_context + 1
        ].tobytes()
        for micro_batch in micro_batches
    ]
    for micro_batch in micro_batches:
        micro_batch["first_row"] -= micro_batch["first_row"][0]
    return {
        "batch": np.full(len(micro_batches), runs[0]["batch"]),
        "place": runs[0]["lane"] * len(micro_batches) + np.arange(len(micro_batches)),
        "values": value_buffers,
        "samples": [micro_batch.tobytes() for micro_batch in micro_batches],
    }
