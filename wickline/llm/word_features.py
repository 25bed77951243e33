"""Extract sparse word and word-stem count features from texts."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.buffers import Words, lengths_to_offsets, ranges

# Word prefixes of these lengths are also features, so that a model can generalise to unseen word forms.
_STEM_LENGTHS = (4, 5, 6)
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Long texts contain many words by chance, so values are length-normalised, mildly enough that one passage still counts.
_TYPICAL_WORD_COUNT = 200
_DAMPING_POWER = 0.25

_ENTRY_DTYPE = np.dtype([("row", "<i4"), ("column", "<i4"), ("value", "<f8")])


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> "SparseRows":
        """Deserialise a matrix written by `to_bytes`."""
        records = np.frombuffer(data, _ENTRY_DTYPE)
        return cls(
            records[0].item()[:2], *(records[name][1:] for name in _ENTRY_DTYPE.names)
        )

    @classmethod
    def stacked(cls, matrices: Iterable["SparseRows"]) -> "SparseRows":
        """Vertically stack one or more matrices with the same number of columns."""
        shapes, rows, columns, values = zip(
            *(
                (matrix.shape, matrix.rows, matrix.columns, matrix.values)
                for matrix in matrices
            )
        )
        row_offsets = lengths_to_offsets([n_rows for n_rows, _ in shapes])
        entries = map(
            np.concatenate, (list(map(np.add, rows, row_offsets)), columns, values)
        )
        return cls((row_offsets[-1], shapes[0][1]), *entries)

    def to_bytes(self) -> bytes:
        """Serialise the matrix as a shape header followed by its entries."""
        entries = np.rec.fromarrays(
            [self.rows, self.columns, self.values], _ENTRY_DTYPE
        )
        return np.array((*self.shape, 0), _ENTRY_DTYPE).tobytes() + entries.tobytes()

    def with_constant(self, value: float) -> "SparseRows":
        """Return the matrix with a constant column appended."""
        n_rows, n_columns = self.shape
        new_entries = (
            np.arange(n_rows),
            np.full(n_rows, n_columns),
            np.full(n_rows, value),
        )
        return SparseRows(
            (n_rows, n_columns + 1),
            *map(np.append, (self.rows, self.columns, self.values), new_entries)
        )

    def dense(self, first_row: int, n_rows: int, columns: np.ndarray) -> np.ndarray:
        """Return the given columns of up to `n_rows` rows as a dense matrix. There must be no duplicate entries."""
        column_map = np.full(self.shape[1], -1)
        column_map[columns] = np.arange(len(columns))
        mask = (
            (column_map[self.columns] >= 0)
            & (self.rows >= first_row)
            & (self.rows < first_row + n_rows)
        )
        matrix = np.zeros((min(n_rows, self.shape[0] - first_row), len(columns)))
        matrix[self.rows[mask] - first_row, column_map[self.columns[mask]]] = (
            self.values[mask]
        )
        return matrix

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product `X @ weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product `X.T @ weights`."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def minus(self, other: "SparseRows") -> "SparseRows":
        """Subtract `other` element-wise, dropping zero entries from the result."""
        n_columns = self.shape[1]
        flat_indices = np.concatenate(
            [
                self.rows * n_columns + self.columns,
                other.rows * n_columns + other.columns,
            ]
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([self.values, -other.values]), len(unique_indices)
        )
        return SparseRows(
            self.shape,
            *np.divmod(unique_indices[values != 0], n_columns),
            values[values != 0]
        )


def extract_word_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return a document-term matrix and its vocabulary, which defaults to all features found in the texts.

    A feature is a lowercased alphanumeric term, or a prefix of one followed by a hyphen. Its value is
    log(1 + count), scaled down for long texts.
    """
    words = Words.of(texts)
    feature_names, word_indices = _featurize_words(words.vocabulary.cast(pa.string()))
    vocabulary = feature_names.unique() if vocabulary is None else vocabulary
    columns = pc.index_in(feature_names, vocabulary).fill_null(-1).to_numpy()
    columns, word_indices = columns[columns >= 0], word_indices[columns >= 0]
    columns = columns[np.argsort(word_indices, kind="stable")]
    features_per_word = np.bincount(word_indices, minlength=len(words.vocabulary))

    features_per_occurrence = features_per_word[words.codes]
    matched_positions = np.flatnonzero(features_per_occurrence)
    rows = np.repeat(
        np.searchsorted(words.offsets, matched_positions, side="right") - 1,
        features_per_occurrence[matched_positions],
    )
    feature_indices = columns[
        ranges(
            lengths_to_offsets(features_per_word)[words.codes[matched_positions]],
            features_per_occurrence[matched_positions],
        )
    ]
    flat_indices, counts = np.unique(
        rows * len(vocabulary) + feature_indices, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    values = (
        np.log1p(counts)
        / (1 + words.counts[rows] / _TYPICAL_WORD_COUNT) ** _DAMPING_POWER
    )
    return SparseRows((len(texts), len(vocabulary)), rows, columns, values), vocabulary


def _featurize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the term and stem features of raw words, and the index of each feature's source word."""
    term_lists = pc.split_pattern_regex(pc.utf8_lower(words), _SEPARATOR_PATTERN)
    terms = term_lists.flatten()
    parent_indices = term_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    feature_names = [terms.filter(lengths > 0)]
    word_indices = [parent_indices[lengths > 0]]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms.filter(lengths >= length), 0, length)
        feature_names.append(pc.binary_join_element_wise(stems, "-", ""))
        word_indices.append(parent_indices[lengths >= length])
    return pa.concat_arrays(feature_names), np.concatenate(word_indices)
