"""Pack documents into training sequences under multiple constraints, using vector best-fit (Panigrahy et al., 2011).

A piece's demand has three dimensions: its token count, one document slot, and its attention cost, which is its length
squared when cross-document attention is masked. Pieces are placed longest first. Among the sequences with enough
capacity in every dimension, a piece is assigned to the one that minimises the weighted norm of the remaining capacity
(`norm`), or to the one whose remaining capacity is best aligned with its demand (`dot`).

Only piece metadata is shuffled. Pieces are hash-partitioned into groups of a fixed target size, so each group has the
length distribution of the whole corpus and is packed independently.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.tokens import (
    LONGEST_FIRST_SORT_KEYS,
    PIECE_SCHEMA,
    MAX_SEQUENCE_TOKENS,
    Tokenizer,
    tokenize_into_pieces,
)
from wickline.operators.arrow import ColumnValues, map_groups
from wickline.storage import checkpoint_with_metrics

PIECES_PER_GROUP = 16_384


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic used to assign pieces to sequences."""

    max_tokens: int = MAX_SEQUENCE_TOKENS
    max_documents: int = 128
    max_attention: int | None = None
    """Maximum sum of squared piece lengths. Defaults to the cost of one full-length piece."""
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    """Weights for the unused fractions of token, document and attention capacity. The first drives packing density."""
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if (
            min(self.capacity) < 1
            or min(self.weights) < 0
            or not any(self.weights)
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(
                "Limits must be positive, weights not negative or all zero, and the rule norm or dot."
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        max_attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, max_attention


DENSE_PACKING = PackingConfig()


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packing: PackingConfig = DENSE_PACKING,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack the output of `tokenize_into_pieces`, adding a `sequence_id` and a contiguous, zero-based token `offset`.

    `sequence_attention` is the total attention cost of the piece's sequence, which a trainer can use to balance steps.
    A null or empty text yields one token. A piece that alone exceeds the attention limit gets its own sequence.
    Ids may be null. Documents are deduplicated on id and text. Ties are broken by id, so the result does not depend on
    row order or partitioning. Empty input yields an empty result.
    """
    pieces, metrics = checkpoint_with_metrics(
        tokenize_into_pieces(docs, tokenizer, packing.max_tokens).distinct(),
        n="count(*)",
    )
    n_groups = max(1, math.ceil(metrics["n"] / pieces_per_group))
    grouped_pieces = pieces.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece", "text_hash"), F.lit(n_groups))
    )
    schema = (
        f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint, sequence_attention bigint"
    )
    return map_groups(grouped_pieces, ["group"], partial(_pack, packing), schema)


def vector_best_fit(
    lengths: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces to sequences in input order. Return each piece's zero-based sequence index and token offset."""
    capacity = np.array(packing.capacity, float)
    weights = np.array(packing.weights) / capacity**2
    remaining = np.tile(capacity[:, None], len(lengths))
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_open = 0
    for i, demand in enumerate(
        np.column_stack([lengths, np.ones(len(lengths)), np.square(lengths)])
    ):
        candidates = np.flatnonzero(remaining[0, :n_open] >= demand[0])
        candidates = candidates[
            (remaining[1, candidates] >= demand[1])
            & (remaining[2, candidates] >= demand[2])
        ]
        if len(candidates):
            best_idx = candidates[
                np.argmin(
                    _compute_fit_cost(
                        remaining[:, candidates], demand, weights, packing.rule
                    )
                )
            ]
        else:
            best_idx, n_open = n_open, n_open + 1
        sequence_ids[i], offsets[i] = best_idx, capacity[0] - remaining[0, best_idx]
        remaining[:, best_idx] -= demand
    return sequence_ids, offsets


def _compute_fit_cost(
    remaining: np.ndarray, demand: np.ndarray, weights: np.ndarray, rule: str
) -> np.ndarray:
    """Compute the cost of fitting `demand` into each column of remaining capacity. Lower is better."""
    if rule == "norm":
        return weights @ np.square(remaining - demand[:, None])
    return -((weights * demand) @ remaining) / np.sqrt(weights @ np.square(remaining))


def _pack(packing: PackingConfig, group: pa.Table) -> ColumnValues:
    pieces = group.drop_columns("group").sort_by(LONGEST_FIRST_SORT_KEYS)
    lengths = pieces["length"].to_numpy()
    sequence_ids, offsets = vector_best_fit(lengths, packing)
    assignments = {
        "sequence_id": (group["group"][0].as_py() << 32) + sequence_ids,
        "offset": offsets,
    }
    assignments["sequence_attention"] = np.bincount(
        sequence_ids, np.square(lengths)
    ).astype(np.int64)[sequence_ids]
    return dict(zip(pieces.column_names, pieces.columns)) | assignments
