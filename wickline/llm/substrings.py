"""Remove passages that occur more than once anywhere in a corpus (Lee et al., 2022), by hashing every word window."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.buffers import Words, lengths_to_offsets, ranges, to_binary, to_list
from wickline.llm.counting import map_with_counts
from wickline.operators.arrow import ColumnValues

WINDOW_WORDS = 35

_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, text string"""


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window of `window_size` words that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal `removed` spans (0-based word
    positions, end exclusive) and the `text` without those words and their trailing whitespace. All occurrences are
    removed, including the first. Duplicates are detected in the original text, not in the text left after removal.

    Null text is treated as empty, and texts shorter than a window are unchanged. IDs are passed through and may be
    null; a duplicate row counts as another occurrence of its text. Empty input produces an empty result. Each text is
    processed in full by a single task, so task memory grows with text length.

    Windows are compared by a 64-bit hash within buckets of about a million windows, assigned by a second hash. The
    false positive probability per window is therefore about 1e-13, regardless of corpus size.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word.")
    return map_with_counts(
        docs,
        partial(_Windows.of, window_size),
        np.uint64,
        _remove_repeated_spans,
        _SCHEMA,
    )


@dataclass(frozen=True)
class _Windows:
    """The sliding word windows of the texts in a block. `first` holds the starting word index of each window."""

    words: Words
    length: int
    first: np.ndarray
    keys: np.ndarray
    routes: np.ndarray

    @classmethod
    def of(cls, window_size: int, texts: pa.ChunkedArray) -> "_Windows":
        words = Words.of(texts)
        starts = ranges(
            words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0)
        )
        keys, bucket_hashes = words.run_hashes(starts, starts + window_size)
        return cls(words, window_size, starts, keys, bucket_hashes >> 32)


def _remove_repeated_spans(
    doc_ids: pa.ChunkedArray, windows: _Windows, counts: np.ndarray
) -> ColumnValues:
    words = windows.words
    doc_indices, starts, ends = _merge(
        windows.first[counts > 1], windows.length, words.offsets
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(doc_ids) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_indices], ends - words.offsets[doc_indices]],
        ["start", "end"],
    )

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_offsets[doc_indices + 1],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return {
        "doc_id": doc_ids,
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed": to_list(spans, span_offsets),
        "text": to_binary(
            words.data[keep_mask],
            words.text_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        ),
    }


def _merge(
    starts: np.ndarray, window_size: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows within a document. Return each span's document index, start and end."""
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window_size) | (np.diff(doc_indices) != 0)
    return (
        doc_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + window_size,
    )
