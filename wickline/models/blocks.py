"""Pack samples into blocks for vectorized computation, with a few hundred consecutive samples of one series per row.

A block stores each feature row once, so it is about 1/20 the size of the materialized sequences and is transferred
to Python as a single buffer. Training aggregates over blocks, and scoring maps over them.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from wickline.errors import MissingColumnError
from wickline.models.sums import sum_partition_vectors
from wickline.operators.arrow import (
    ColumnValues,
    map_groups,
    reuse_freed_memory,
    sort_table_by,
    matrix_to_list_array,
    to_matrix,
)
from wickline.operators.lookup import Lookup
from wickline.operators.samples import ROWS_PER_BLOCK, Samples
from wickline.operators.scaling import VECTOR_COLUMN, MinMaxScaler
from wickline.operators.segments import IS_OWNED, ROW_INDEX, SEGMENT_ID, SERIES_ROWS
from wickline.storage import checkpoint

# Blocks with pattern flags are mostly zeros. LZ4 decompression is faster than sending them to Python uncompressed.
_CODEC = "lz4"


@dataclass(frozen=True)
class Block:
    """Consecutive samples of one series. Sample i spans rows i to i + length - 1 of `values`."""

    values: np.ndarray
    samples: pa.StructArray
    record: pa.RecordBatch

    def __len__(self) -> int:
        return len(self.samples)

    def __getitem__(self, column: str) -> np.ndarray:
        """Return a column with one value per sample."""
        return self.samples.field(column).to_numpy(zero_copy_only=False)

    @property
    def length(self) -> int:
        """The sequence length, in rows per sample."""
        return len(self.values) - len(self) + 1

    @property
    def windows(self) -> np.ndarray:
        """A sliding window view of shape (sample, row, feature), with consecutive samples adjacent in memory."""
        return sliding_window_view(
            np.asfortranarray(self.values), self.length, axis=0
        ).transpose(0, 2, 1)

    def fact(self, column: str) -> Any:
        """Return a block-level value, such as the symbol or a joined lookup column."""
        return self.record[column][0].as_py()

    def in_split(self, split: str) -> np.ndarray:
        """Return a boolean mask of the samples in a split."""
        return pc.equal(self.samples.field("split"), split).to_numpy(
            zero_copy_only=False
        )

    def only(self, *splits: str) -> "Block":
        """Slice the block to the given splits, which must be adjacent and match at least one sample."""
        indices = np.flatnonzero(sum(map(self.in_split, splits)))
        first, last = indices[0], indices[-1]
        return replace(
            self,
            values=self.values[first : last + self.length],
            samples=self.samples[first : last + 1],
        )

    def with_features(self, indices: Sequence[int]) -> "Block":
        """Select features by index, in the given order."""
        unchanged = list(indices) == list(range(self.values.shape[1]))
        return self if unchanged else replace(self, values=self.values[:, indices])


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize rows of `Blocks.frame` into blocks, scaling them if scaler columns are present."""
    reuse_freed_memory()
    for batch in batches:
        for i in range(len(batch)):
            record = batch.slice(i, 1)
            yield Block(_decode_values(record), batch["samples"][i].values, record)


def _decode_values(record: pa.RecordBatch) -> np.ndarray:
    height = record["height"][0].as_py()
    width = record["width"][0].as_py()
    names = record.schema.names
    if "values" not in names:
        return np.empty((height, 0))
    buffer = record["values"][0].as_buffer()
    n_bytes = 8 * height * width
    values = np.frombuffer(
        pa.decompress(buffer, n_bytes, _CODEC) if len(buffer) < n_bytes else buffer
    ).reshape(height, width)
    if "span" in names:
        values = values - record["lowest"][0].values.to_numpy()
        values /= record["span"][0].values.to_numpy()
    return values


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with one row per block, along with its feature order and optional scaler."""

    frame: DataFrame
    features: tuple[str, ...]
    length: int
    n_partitions: int
    scaler: MinMaxScaler | None = None

    @classmethod
    def of(cls, samples: Samples, scaler: MinMaxScaler | None = None) -> "Blocks":
        """Pack samples into blocks, optionally applying a previously fitted scaler."""
        return cls._from_packed(_pack(samples, measured=F.lit(False)), samples, scaler)

    @classmethod
    def scaled(cls, samples: Samples, train_only: bool = False) -> "Blocks":
        """Pack samples and min-max scale them per symbol. With `train_only`, fit only on rows before the test split.

        The scaler is fitted on per-block min and max vectors, so rows are scanned once. The result is checkpointed.
        """
        packed_df = checkpoint(
            _pack(
                samples, measured=samples.precedes_test if train_only else F.lit(True)
            )
        )
        scaler = MinMaxScaler.fit(
            packed_df.select(
                "symbol", "ts", F.explode("extremes").alias(VECTOR_COLUMN)
            ),
            samples.features,
        )
        blocks = cls._from_packed(packed_df, samples, scaler)
        return blocks if scaler.ranges.is_small else blocks.stored()

    @classmethod
    def _from_packed(
        cls, packed_df: DataFrame, samples: Samples, scaler: MinMaxScaler | None
    ) -> "Blocks":
        df = packed_df.filter("size(samples) > 0").drop("ts", "extremes")
        blocks = cls(df, samples.features, samples.length, samples.n_tasks, scaler)
        if scaler is None:
            return blocks
        scaler.require_features(samples.features)
        return blocks.with_facts(scaler.steps)

    def with_facts(self, lookup: Lookup) -> "Blocks":
        """Join a lookup table on symbol, dropping unmatched blocks."""
        joined_df = lookup.join_to(
            self.frame, ["symbol"], salt_by=SEGMENT_ID, row_weight=ROWS_PER_BLOCK
        )
        return replace(
            self,
            frame=(
                joined_df
                if lookup.is_small
                else joined_df.repartition(self.n_partitions, "symbol", SEGMENT_ID)
            ),
        )

    def stored(self) -> "Blocks":
        """Checkpoint the blocks to shared storage to avoid recomputing them every epoch."""
        return replace(self, frame=checkpoint(self.frame))

    def holding(self, *splits: str) -> "Blocks":
        """Filter to blocks with at least one sample in any of the given splits."""
        return replace(
            self,
            frame=self.frame.filter(
                F.arrays_overlap("samples.split", F.lit(list(splits)))
            ),
        )

    def without_features(self) -> "Blocks":
        """Drop the feature values. The remaining metadata is enough to count samples."""
        return replace(
            self,
            frame=self.frame.drop("values", "lowest", "span"),
            features=(),
            scaler=None,
        )

    def positions(self, features: Sequence[str]) -> list[int]:
        """Return the column indices of the given features."""
        if missing := [name for name in features if name not in self.features]:
            raise MissingColumnError(f"Missing from the samples: {', '.join(missing)}.")
        return [self.features.index(name) for name in features]

    def score(
        self,
        predict_fn: Callable[[Block], np.ndarray],
        features: Sequence[str] | None = None,
        splits: Sequence[str] = (),
        with_last_sum: bool = False,
    ) -> DataFrame:
        """Return each sample with its `probability` from `predict_fn`, optionally selecting `features` and `splits`.

        The optional `last_sum` column is the sum of each sample's latest feature row, a checksum of the model inputs.
        """
        feature_indices = self.positions(
            self.features if features is None else features
        )
        sample_schema = self.frame.schema["samples"].dataType.elementType
        schema = StructType([self.frame.schema["symbol"], *sample_schema]).add(
            "probability", ArrayType(DoubleType())
        )
        schema = schema.add("last_sum", DoubleType()) if with_last_sum else schema
        names = schema.names

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in unpack(batches):
                block = (block.only(*splits) if splits else block).with_features(
                    feature_indices
                )
                symbols = pa.repeat(block.record["symbol"][0], len(block))
                checksums = (
                    [block.values[block.length - 1 :].sum(axis=1)]
                    if with_last_sum
                    else []
                )
                yield pa.record_batch(
                    [
                        symbols,
                        *block.samples.flatten(),
                        matrix_to_list_array(predict_fn(block)),
                        *checksums,
                    ],
                    names=names,
                )

        return (self.holding(*splits) if splits else self).frame.mapInArrow(
            score_blocks, schema
        )

    def sum(self, map_fn: Callable[[Block], np.ndarray]) -> np.ndarray | None:
        """Apply `map_fn` to each block and sum the resulting vectors. Return None if there are no blocks."""
        return sum_partition_vectors(
            self.frame, lambda batches: map(map_fn, unpack(batches)), self.n_partitions
        )


def _pack(samples: Samples, measured: Column) -> DataFrame:
    """Build one row per block, with its last `ts` and the min and max (`extremes`) of owned rows matching `measured`."""
    block_columns = ["symbol", "ts", SEGMENT_ID, SERIES_ROWS]
    sample_columns = samples.sample_columns
    length = samples.length

    def pack_segment(table: pa.Table) -> ColumnValues:
        table = sort_table_by(table, ROW_INDEX)
        vector_parts = (
            table[VECTOR_COLUMN].flatten()
            if pa.types.is_struct(table[VECTOR_COLUMN].type)
            else [table[VECTOR_COLUMN]]
        )
        values = np.hstack(list(map(to_matrix, vector_parts)), dtype=np.float64)
        end_indices = np.flatnonzero(table["_ends_sample"])
        block = {name: table[name][-1:] for name in block_columns}
        block |= {
            "height": [0],
            "width": [values.shape[1]],
            "values": [b""],
            "samples": [[]],
            "extremes": [[]],
        }
        if len(fit_values := values[table["_measured"].to_numpy()]):
            block["extremes"] = [[fit_values.min(axis=0), fit_values.max(axis=0)]]
        if len(end_indices):
            sample_metadata = (
                table.select(sample_columns)
                .take(end_indices)
                .to_struct_array()
                .combine_chunks()
            )
            block["samples"] = pa.ListArray.from_arrays(
                [0, len(end_indices)], sample_metadata
            )
            sample_rows = values[end_indices[0] - length + 1 : end_indices[-1] + 1]
            raw_bytes = sample_rows.tobytes()
            should_compress = (
                np.sum(sample_rows[1:] == sample_rows[:-1]) > sample_rows.size / 2
            )
            payload = (
                min(raw_bytes, pa.compress(raw_bytes, _CODEC, asbytes=True), key=len)
                if should_compress
                else raw_bytes
            )
            block |= {"height": [len(sample_rows)], "values": [payload]}
        return block

    segments = samples.in_blocks(as_doubles=False)
    is_owned = F.col(IS_OWNED)
    flag_columns = (is_owned & F.col("seq_idx").isNotNull()).alias("_ends_sample"), (
        is_owned & measured
    ).alias("_measured")
    df = segments.frame.select(
        *dict.fromkeys([*block_columns, *sample_columns]),
        ROW_INDEX,
        VECTOR_COLUMN,
        *flag_columns,
    )
    schema = (
        StructType([df.schema[name] for name in block_columns])
        .add("height", "integer")
        .add("width", "integer")
        .add("values", "binary")
        .add(
            "samples",
            ArrayType(StructType([df.schema[name] for name in sample_columns])),
        )
        .add("extremes", ArrayType(ArrayType(DoubleType())))
    )
    return map_groups(df, segments.keys, pack_segment, schema)
