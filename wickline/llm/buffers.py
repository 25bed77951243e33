"""Flat NumPy representations of text columns for vectorized batch processing.

Ragged arrays are stored as values and offsets: item `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.operators.arrow import ColumnValues

_ROW_OVERHEAD_BYTES = 32

# Any odd multiplier has an inverse modulo 2^64. This one is 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def releasing[T](function: Callable[..., T], *arguments: object) -> T:
    """Call a memory-intensive function, run `release_memory`, and return the function's result."""
    result = function(*arguments)
    release_memory()
    return result


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnValues]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each partition's Arrow batches. It must yield mappings of column name to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, schema)


def row_size() -> Column:
    """Return the byte length of `text` plus a fixed per-row overhead, so empty texts have a nonzero size."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES


def total_text_size(docs: DataFrame) -> int:
    """Return the sum of `row_size` over all rows."""
    return docs.agg(F.sum(row_size())).first()[0] or 0


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that no slice exceeds `max_bytes` of `text` by more than its last row."""
    for batch in batches:
        _, offsets = from_binary(batch["text"])
        _, slice_starts = np.unique(offsets[:-1] // max_bytes, return_index=True)
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to values and offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary column from values and offsets without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class Words:
    """A batch of texts, tokenized on ASCII whitespace and dictionary-encoded."""

    data: np.ndarray
    """Concatenated UTF-8 bytes of the texts."""
    text_offsets: np.ndarray
    """Byte offsets delimiting each text in `data`."""
    starts: np.ndarray
    """Start offset of each word in `data`."""
    offsets: np.ndarray
    """Word offsets delimiting each text."""
    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    """Index of each word in `vocabulary`."""

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, text_offsets = from_binary(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = to_binary(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            data,
            text_offsets,
            starts,
            offsets,
            encoded.dictionary,
            encoded.indices.to_numpy(),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """Lazily yield two independent 64-bit Rabin-Karp hashes of each word span `[start, end)`.

        Each hash is a polynomial over the word hashes modulo 2^64. Prefix sums replace the rolling update, so every
        span takes constant time regardless of its length.
        """
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self.vocabulary.to_numpy(zero_copy_only=False))
        )
        inverse_powers = np.cumprod(
            np.full(len(self.codes), _INVERSE_HASH_BASE, np.uint64)
        )
        end_powers = np.cumprod(np.full(len(self.codes), _HASH_BASE, np.uint64))[
            ends - 1
        ]
        for word_hashes in np.frombuffer(digests, "<u8").reshape(-1, 2).T:
            prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
            np.cumsum(word_hashes[self.codes] * inverse_powers, out=prefix_sums[1:])
            yield (prefix_sums[ends] - prefix_sums[starts]) * end_powers
