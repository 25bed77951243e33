"""BPE merge rules: lookahead computation and vectorized merging over batches of words.

Merges are applied in rank order, each from left to right. Unread input can affect preceding tokens only through a
chain of merges of increasing rank, each reaching one token further back. The longest chain is a property of the
merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from wickline.llm.buffers import lengths_to_offsets, ranges

NO_TOKEN = -1

_NO_RANK = _SEPARATOR = np.iinfo(np.int32).max
_STALE = -1
# Approximate number of bytes by which the merge window advances through a long word.
_STRIDE = 1024

Merge = tuple[bytes, bytes]


def required_lookahead(merges: Sequence[Merge]) -> int:
    """Return an upper bound on the bytes that must follow a token before further input can no longer change it.

    `lookahead[t]` is the maximum distance from the start of the first unstable token to the end of the input read so
    far, when that token is `t`. A merge propagates the instability to the token on its left.
    """
    lookahead: dict[bytes, int] = defaultdict(int)
    for left, right in merges:
        lookahead[left] = max(lookahead[left], len(left) + lookahead[right])
        lookahead[left + right] = max(lookahead[left + right], lookahead[left])
    return max(lookahead.values(), default=0)


@dataclass(frozen=True)
class Merges:
    """BPE merge rules compiled to lookup arrays over token ids."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    """Sorted mergeable pairs, each packed into one integer. The last entry is a sentinel that never matches."""
    ranks: np.ndarray
    """Merge rank of each entry in `pairs`."""
    products: np.ndarray
    """Merged token id, indexed by rank."""
    longest: int
    """Maximum token length in bytes."""
    lookahead: int

    @classmethod
    def of(cls, merges: Sequence[Merge], token_ids: Mapping[bytes, int]) -> "Merges":
        """Compile merges given in rank order. A token must be created before any merge uses it."""
        creation_ranks = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            creation_ranks.get(part, -1) > rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise ValueError(
                "A merge uses a token that a later one makes, so the list has no known lookahead."
            )
        # Duplicate merges use the rank of the last occurrence, as in the `tokenizers` library.
        pair_ranks = {
            token_ids[left] << 32 | token_ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        pairs, ranks = np.array(
            [*sorted(pair_ranks.items()), (np.iinfo(np.int64).max, _NO_RANK)]
        ).T
        return cls(
            np.array([token_ids[bytes([byte])] for byte in range(256)], np.int32),
            pairs.copy(),
            ranks.astype(np.int32),
            np.array([token_ids[left + right] for left, right in merges], np.int32),
            max(map(len, creation_ranks), default=1),
            required_lookahead(merges),
        )

    def apply(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Tokenize the given words and return the id of the token starting at each byte of `data`, or `NO_TOKEN`.

        Each word is merged one window at a time. The next window starts after the last finalized token.
        """
        tokens = np.full(len(data), NO_TOKEN, np.int32)
        while len(starts):
            window_ends = np.minimum(
                ends, starts + self.lookahead + self.longest + _STRIDE
            )
            self._merge(data, starts, window_ends, tokens)
            cutoffs = window_ends[window_ends < ends] - self.lookahead
            ends = ends[window_ends < ends]
            starts = cutoffs - np.argmax(
                tokens[cutoffs[:, None] - np.arange(self.longest)] != NO_TOKEN, axis=1
            )
        return tokens

    def _merge(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Tokenize windows into `tokens` in place. Each iteration applies every window's lowest-rank merge, if any."""
        sizes = ends - starts + 1
        byte_offsets = ranges(starts, sizes)
        ids = self.byte_ids[data.take(byte_offsets, mode="clip")]
        ids[np.cumsum(sizes) - 1] = _SEPARATOR
        is_byte = ids != _SEPARATOR
        tokens[byte_offsets[is_byte]] = ids[is_byte]
        ranks = np.full(len(ids), _STALE, np.int32)
        while len(sizes):
            stale_indices = np.flatnonzero(ranks == _STALE)
            ranks[stale_indices] = self._rank(
                ids[stale_indices], ids.take(stale_indices + 1, mode="clip")
            )
            offsets = lengths_to_offsets(sizes)[:-1]
            min_ranks = np.minimum.reduceat(ranks, offsets)
            is_active = min_ranks != _NO_RANK
            keep_mask = np.repeat(is_active, sizes)
            positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, sizes)))
            )

            ids[positions] = tokens[byte_offsets[positions]] = self.products[
                ranks[positions]
            ]
            tokens[byte_offsets[positions + 1]] = NO_TOKEN
            ranks[positions] = ranks[positions - 1] = _STALE
            keep_mask[positions + 1] = False
            sizes = (
                sizes
                - np.diff(np.searchsorted(positions, offsets), append=len(positions))
            )[is_active]
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            byte_offsets = byte_offsets[keep_mask]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_RANK)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]
