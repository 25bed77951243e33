"""Build word shingle sets ordered for prefix filtering, and compare small batches by exact Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wickline.llm.buffers import (
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_list,
)
from wickline.llm.counting import map_with_counts
from wickline.operators.arrow import ColumnValues

# Matrix multiplication is faster than counting pairs once a posting list has more than this fraction of the sets.
_LONG_POSTING_LIST_RATIO = 1 / 8

_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, shared array<bigint>, n_prefix int, n_listed bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have Jaccard similarity >= `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum number of shingles that a set of this size must share with a matching set."""
        return -(-size * self.ratio.numerator // self.ratio.denominator)

    def largest_partner(self, size: int) -> int:
        """Return the size of the largest set that can match a set of this size."""
        return int(size / self.ratio)

    def link_matrix(self, sets: pa.Table) -> np.ndarray:
        """Return the adjacency matrix of matches among rows from `build_shingle_sets`, excluding self-matches.

        An optional `weights` column gives the number of shingles that each `shared` value represents.
        """
        shared = sets["shared"].combine_chunks()
        weights = (
            sets["weights"].combine_chunks().flatten().to_numpy()
            if "weights" in sets.column_names
            else None
        )
        overlap = _compute_pairwise_overlaps(
            shared.flatten().to_numpy(),
            lengths_to_offsets(shared.value_lengths().to_numpy()),
            weights,
        )
        sizes = sets["n_shingles"].to_numpy()
        is_match = (
            overlap * self.ratio.denominator
            >= (sizes[:, None] + sizes - overlap) * self.ratio.numerator
        )
        np.fill_diagonal(is_match, False)
        return is_match


def build_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles` and the columns needed for a similarity join.

    - `digest` is a fingerprint of the set. It is null if the set cannot match any other, because it is empty or too
      many of its shingles are unique to the document. This prunes most documents.
    - `shared` holds the 64-bit hashes of shingles that also occur in other documents, by ascending document frequency.
    - `n_prefix` is the prefix length. Matching sets share at least one shingle in their prefixes, at least two if the
      prefixes are extended by one, and so on.
    - `n_listed` is the sum of the document frequencies of the prefix shingles.
    """
    extract_shingles = partial(_Shingles.of, similarity.shingle_words)
    return map_with_counts(
        docs,
        extract_shingles,
        np.uint32,
        partial(_summarize_shingle_sets, similarity),
        _SCHEMA,
    )


@dataclass(frozen=True)
class _Shingles:
    """The sorted, distinct shingle hashes of each text in a block.

    32-bit keys are enough for counting: a collision only inflates a shingle's frequency, and does so consistently
    across documents.
    """

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shingle_size: int, texts: pa.ChunkedArray) -> "_Shingles":
        words = Words.of(pc.ascii_lower(texts))
        n_shingles = np.maximum(
            words.counts - shingle_size + 1, np.minimum(words.counts, 1)
        )
        starts = ranges(words.offsets[:-1], n_shingles)
        hashes = next(
            words.run_hashes(
                starts,
                starts + np.repeat(np.minimum(words.counts, shingle_size), n_shingles),
            )
        )
        offsets = lengths_to_offsets(n_shingles)
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets] = True
        return cls(
            hashes[is_first_occurrence[:-1]],
            lengths_to_offsets(is_first_occurrence[:-1])[offsets],
        )

    @property
    def keys(self) -> np.ndarray:
        return self.hashes.astype(np.uint32)

    @property
    def routes(self) -> np.ndarray:
        return self.hashes >> 32


def _summarize_shingle_sets(
    similarity: SimilarityConfig,
    doc_ids: pa.ChunkedArray,
    sets: _Shingles,
    counts: np.ndarray,
) -> ColumnValues:
    sizes = np.diff(sets.offsets)
    n_shared = np.diff(lengths_to_offsets(counts > 1)[sets.offsets])
    n_prefix = np.where(
        sizes > 0, np.maximum(n_shared - similarity.least_overlap(sizes) + 1, 0), 0
    )
    candidate_mask = n_prefix > 0

    shared_indices = np.flatnonzero((counts > 1) & np.repeat(candidate_mask, sizes))
    offsets = lengths_to_offsets(n_shared * candidate_mask)
    # The sort is stable, so shingles with the same document frequency stay in hash order.
    shared_indices = shared_indices[
        np.lexsort((counts[shared_indices], offsets_to_parent_indices(offsets)))
    ]
    cumulative_counts = lengths_to_offsets(counts[shared_indices])
    digests = [
        xxhash.xxh3_128_digest(hashes.tobytes()) if is_candidate else None
        for hashes, is_candidate in zip(
            np.split(sets.hashes, sets.offsets[1:-1]), candidate_mask
        )
    ]
    return {
        "doc_id": doc_ids,
        "n_shingles": sizes,
        "digest": digests,
        "shared": to_list(sets.hashes[shared_indices].view(np.int64), offsets),
        "n_prefix": n_prefix,
        "n_listed": cumulative_counts[offsets[:-1] + n_prefix]
        - cumulative_counts[offsets[:-1]],
    }


def _compute_pairwise_overlaps(
    values: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    """Compute the optionally weighted intersection size of each pair of distinct sets by scanning posting lists."""
    n_sets = len(offsets) - 1
    order = np.argsort(values)
    set_ids = offsets_to_parent_indices(offsets)[order]
    _, lengths = np.unique(values[order], return_counts=True)
    list_weights = (
        np.ones(len(lengths))
        if weights is None
        else weights[order[lengths_to_offsets(lengths)[:-1]]].astype(float)
    )
    is_long = lengths > max(1, _LONG_POSTING_LIST_RATIO * n_sets)

    overlaps = np.zeros(n_sets * n_sets)
    list_ends = np.repeat(np.cumsum(lengths), lengths)
    entry_weights = np.repeat(list_weights, lengths)
    entries = np.flatnonzero(np.repeat(~is_long, lengths))
    distance = 1
    while len(entries := entries[entries + distance < list_ends[entries]]):
        np.add.at(
            overlaps,
            set_ids[entries] * n_sets + set_ids[entries + distance],
            entry_weights[entries],
        )
        distance += 1
    overlaps = overlaps.reshape(n_sets, n_sets)

    incidence = np.zeros((n_sets, is_long.sum()))
    incidence[
        set_ids[np.repeat(is_long, lengths)],
        offsets_to_parent_indices(lengths_to_offsets(lengths[is_long])),
    ] = 1
    weighted_incidence = (
        incidence if weights is None else incidence * list_weights[is_long]
    )
    return overlaps + overlaps.T + weighted_incidence @ incidence.T
