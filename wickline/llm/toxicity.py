"""Score documents for toxicity with a classifier that mitigates identity term bias.

The model is a sparse logistic regression on words and word stems. Identity terms are overrepresented in abusive text,
so a naive model learns to flag them. Counterfactual logit pairing (Garg et al., 2019) prevents that: the identity terms
in the labelled texts are swapped, and any change in the score is penalised. Texts without an identity term have one
prepended, so the penalty covers every term, regardless of which ones appear in the labelled data.

Spark samples the labelled texts, selects features, builds the training examples and aggregates their derivatives.
Scoring is a single pass over the full texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.buffers import map_batches, slice_batches
from wickline.llm.expressions import text_or_empty
from wickline.llm.identity_terms import IdentitySwaps
from wickline.llm.sparse_logistic import EXAMPLE_SCHEMA, Objective, minimize, sigmoid
from wickline.llm.word_features import SparseRows, extract_word_features
from wickline.operators.arrow import ColumnValues
from wickline.storage import checkpoint, checkpoint_with_metrics

# Minimum ratio of a feature's frequency in toxic versus clean texts. Excludes common words and keeps examples sparse.
_MIN_LIFT = 3

_SCORING_SLICE_BYTES = 8 * 2**20
_TRAINING_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier."""

    max_rows: int = 20_000
    """Maximum number of labelled texts to train on. Each class is capped at half of this."""
    sparsity: float = 0.5
    """L1 penalty, relative to the loss of a single average document."""
    ridge: float = 0.002
    """L2 penalty. Spreads the weight across features that always co-occur."""
    pairing: float = 1.0
    """Weight of the mean squared change in log-odds under swaps, relative to the mean loss. Set to 0 to disable."""
    swaps: IdentitySwaps = IdentitySwaps()

    def __post_init__(self) -> None:
        if self.ridge <= 0 or min(self.sparsity, self.pairing) < 0:
            raise ValueError("The ridge must be positive, and no other cost negative.")


FAIR_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose log-odds are `bias` plus the weighted sum of the features from `extract_word_features`."""

    weights: dict[str, float]
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = FAIR_TRAINING_CONFIG,
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Class weights are balanced. Other labels and null ids are ignored, and texts are deduplicated per label. If
        either class is missing, the model predicts the smoothed toxic rate for every text. Weights are non-negative,
        so no amount of harmless text can outweigh an insult.
        """
        sample, sample_metrics = checkpoint_with_metrics(
            _sample_labelled_texts(docs, labels, config),
            n="count(*)",
            n_toxic="sum(toxic)",
        )
        n_toxic = sample_metrics["n_toxic"] or 0
        n_clean = sample_metrics["n"] - n_toxic
        if not n_toxic or not n_clean:
            return cls({}, float(np.log((n_toxic + 0.5) / (n_clean + 1))))

        identity_terms = pa.array(
            [term for term_group in config.swaps.terms for term in term_group],
            pa.string(),
        )
        features = sorted(
            {
                *_select_features_by_lift(sample, n_toxic, n_clean),
                *extract_word_features(identity_terms)[1].to_pylist(),
            }
        )
        examples = map_batches(
            sample,
            partial(_build_training_examples, features, config.swaps),
            EXAMPLE_SCHEMA,
        )
        examples, example_metrics = checkpoint_with_metrics(
            examples, n_changes="sum(n_changes)"
        )
        n_texts = sample_metrics["n"]
        pairing_weight = config.pairing / example_metrics["n_changes"]
        penalties = config.sparsity / n_texts, config.ridge / n_texts
        objective = Objective(
            (0.5 / n_clean, 0.5 / n_toxic), pairing_weight, *penalties
        )
        *weights, bias = minimize(examples, n_texts, len(features), objective).tolist()
        return cls(
            {feature: weight for feature, weight in zip(features, weights) if weight},
            bias,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its `doc_id` and a `score` from 0 to 1, based only on its text.

        Null or empty texts are scored from the bias alone, and long texts are not truncated. Ids are passed through,
        so they may be null or duplicated. Empty input yields an empty result.
        """
        return map_batches(
            docs.select("doc_id", "text"), self._score, "doc_id bigint, score double"
        )

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
        vocabulary = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))
        for batch in slice_batches(batches, _SCORING_SLICE_BYTES):
            matrix, _ = extract_word_features(batch["text"], vocabulary)
            yield {
                "doc_id": batch["doc_id"],
                "score": sigmoid(matrix.times(weights) + self.bias),
            }


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample at most `max_rows` distinct (`text`, `toxic`) pairs, with the text hash as `digest`."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    labelled = checkpoint(
        texts.select("doc_id", "digest")
        .distinct()
        .join(valid_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    max_per_label = config.max_rows // 2
    clean, toxic = (
        labelled.filter(F.col("toxic") == label).orderBy("digest").limit(max_per_label)
        for label in (0, 1)
    )
    return (
        texts.drop("doc_id").join(F.broadcast(clean.union(toxic)), "digest").distinct()
    )


def _select_features_by_lift(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> list[str]:
    """Return the features that occur in multiple toxic texts, with a lift of at least `_MIN_LIFT` over clean texts."""
    counts = map_batches(
        sample, _count_features, "feature string, in_toxic bigint, in_all bigint"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("in_all").alias("in_all")
    )
    toxic_count = F.col("in_toxic")
    total_count = F.col("in_all")
    selected = totals.filter(
        (toxic_count > 1)
        & (toxic_count / n_toxic >= _MIN_LIFT * (total_count - toxic_count) / n_clean)
    )
    return [row.feature for row in selected.select("feature").collect()]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
    for batch in slice_batches(batches, _TRAINING_SLICE_BYTES):
        matrix, features = extract_word_features(batch["text"])
        toxic_feature_indices = matrix.columns[
            batch["toxic"].to_numpy()[matrix.rows] == 1
        ]
        yield {
            "feature": features,
            "in_toxic": np.bincount(toxic_feature_indices, minlength=len(features)),
            "in_all": np.bincount(matrix.columns, minlength=len(features)),
        }


def _build_training_examples(
    features: list[str], swaps: IdentitySwaps, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnValues]:
    vocabulary = pa.array(features, pa.string())
    for batch in slice_batches(batches, _TRAINING_SLICE_BYTES):
        feature_deltas = SparseRows.stacked(
            extract_word_features(after, vocabulary)[0].minus(
                extract_word_features(before, vocabulary)[0]
            )
            for before, after in _generate_counterfactuals(batch, swaps)
        )
        yield {
            "labels": [batch["toxic"].to_numpy().astype(np.uint8).tobytes()],
            "texts": [extract_word_features(batch["text"], vocabulary)[0].to_bytes()],
            "changes": [feature_deltas.to_bytes()],
            "n_changes": [feature_deltas.shape[0]],
        }


def _generate_counterfactuals(
    batch: pa.RecordBatch, swaps: IdentitySwaps
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield pairs of text arrays that differ only in their identity terms. Every text appears in at least one pair."""
    texts = batch["text"].to_pylist()
    identity_matches = pc.match_substring_regex(batch["text"], swaps.regex).to_pylist()
    pairs_per_text = []
    for text, digest, has_identity_term in zip(
        texts, batch["digest"].to_pylist(), identity_matches
    ):
        swapped_pairs = (
            [(text, variant) for variant in swaps.variants(text)]
            if has_identity_term
            else []
        )
        pairs_per_text.append(
            swapped_pairs or [tuple(f"{term} {text}" for term in swaps.pair(digest))]
        )
    for pair_batch in zip_longest(*pairs_per_text):
        before, after = zip(*filter(None, pair_batch))
        yield pa.array(before), pa.array(after)
