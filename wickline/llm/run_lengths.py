"""Run-length encoding for count columns. Rare terms have few distinct counts, so sorting them produces long runs."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from wickline.llm.buffers import lengths_to_offsets, to_binary


@dataclass(frozen=True)
class Runs:
    """A run-length encoded column in which `values[i]` repeats up to row `ends[i]` (exclusive)."""

    ends: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sparse(
        cls, row_indices: np.ndarray, values: np.ndarray, n_rows: int
    ) -> "Runs":
        """Encode a sparse column that is zero except at `row_indices`, which must be in ascending order."""
        ends = np.append(np.column_stack([row_indices, row_indices + 1]), n_rows)
        values = np.append(np.column_stack([np.zeros_like(values), values]), 0)
        is_nonempty = np.diff(ends, prepend=0) > 0
        ends = ends[is_nonempty]
        values = values[is_nonempty]
        is_run_end = np.diff(values, append=-1) != 0
        return cls(ends[is_run_end], values[is_run_end])

    def intersect(self, other: "Runs") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the intervals where both columns are constant, as (lengths, values of `self`, values of `other`)."""
        ends = np.concatenate([self.ends, other.ends])
        # A stable sort detects the two presorted runs and merges them in linear time.
        order = np.argsort(ends, kind="stable")
        lengths = np.diff(ends[order], prepend=0)
        interval_indices = np.flatnonzero(lengths)
        run_indices = lengths_to_offsets(order < len(self.ends))[interval_indices]
        return (
            lengths[interval_indices],
            self.values[run_indices],
            other.values[interval_indices - run_indices],
        )


def run_length_encode_columns(
    rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, n_columns: int
) -> list[Runs]:
    """Run-length encode each column of a sparse matrix, after sorting the rows so that identical rows are adjacent.

    The matrix is given in coordinate (COO) format with positive entries only. Row indices are 0-based, and every row
    must have at least one entry.
    """
    row_major_order = np.argsort(rows * n_columns + columns)
    sort_keys = (
        np.column_stack([columns[row_major_order], counts[row_major_order]])
        .astype(">u8")
        .ravel()
    )
    sorted_rows = pc.sort_indices(
        to_binary(sort_keys, 2 * lengths_to_offsets(np.bincount(rows)))
    ).to_numpy()
    row_ranks = np.argsort(sorted_rows)[rows]
    column_major_order = np.argsort(columns * len(sorted_rows) + row_ranks)
    entries_by_column = np.split(
        column_major_order, np.cumsum(np.bincount(columns, minlength=n_columns))[:-1]
    )
    return [
        Runs.of_sparse(row_ranks[entries], counts[entries], len(sorted_rows))
        for entries in entries_by_column
    ]
