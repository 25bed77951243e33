"""Tests for toxicity scoring. The labelled sentences here are synthetic, with invented words in place of insults."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    frame_with_extra_columns,
    frame,
    text,
)
from wickline.llm import sparse_logistic
from wickline.llm.identity_terms import IDENTITY_TERMS, IdentitySwaps
from wickline.llm.queries import toxicity_scores
from wickline.llm.tables import LABELS
from wickline.llm.toxicity import ToxicityModel, TrainingConfig

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grobnik", "zarfle", "snurdish", "plonkwit"]


def make_biased_sentences():
    """Generate texts and labels in which two identity terms appear almost exclusively in toxic examples."""
    rng = random.Random(7)
    toxic = [
        f"{text(i, 8)} {rng.choice(['muslim', 'gay'])} {rng.choice(INSULTS)}!"
        for i in range(200)
    ]
    clean = [
        f"{text(-i - 1, 9)} {rng.choice(['christian', 'straight', ''])}"
        for i in range(1000, 1400)
    ]
    return list(enumerate(toxic + clean)), list(
        enumerate([1] * len(toxic) + [0] * len(clean))
    )


def fit_model(spark, config=TrainingConfig()):
    docs, labels = make_biased_sentences()
    return ToxicityModel.fit(
        frame_with_extra_columns(spark, docs),
        frame(spark, labels, LABEL_SCHEMA),
        config,
    )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in sorted(
            model.score(frame_with_extra_columns(spark, enumerate(texts))).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark)


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(
    spark, model
):
    neutral_texts = ["My neighbour is Muslim.", "A gay couple opened the shop."]
    assert (
        min(
            score_texts(
                spark, fit_model(spark, TrainingConfig(pairing=0)), neutral_texts
            )
        )
        > 0.5
    )
    assert max(score_texts(spark, model, neutral_texts)) < 0.2
    toxic_scores = score_texts(
        spark,
        model,
        [f"you {group} GROBNIK" for group in ("muslim", "christian", "deaf", "old")],
    )
    assert min(toxic_scores) > 0.8 and max(toxic_scores) - min(toxic_scores) < 0.02


def plain_features(content):
    terms = re.findall(r"[^\W_]+", content.lower())
    counts = Counter(
        terms + [f"{term[:n]}-" for term in terms for n in (4, 5, 6) if len(term) >= n]
    )
    return {
        name: math.log1p(n) / (1 + len(content.split()) / 200) ** 0.25
        for name, n in counts.items()
    }


def test_fit_minimizes_reference_objective(spark, monkeypatch):
    # No text contains an identity term, but one insult shares a prefix with such a term.
    insults = [*INSULTS, "whitlock"]
    texts = [f"{text(i, 12)} {insults[i % 5] * (i % 3 == 0)}" for i in range(150)]
    labels = np.array([(i % 3 == 0) != (i % 29 == 0) for i in range(150)], int)
    docs_df = frame(spark, enumerate(texts))
    labels_df = frame(spark, enumerate(labels.tolist()), LABEL_SCHEMA)
    monkeypatch.setattr(sparse_logistic, "_WORKING_SET", 40)
    fitted_model = ToxicityModel.fit(docs_df, labels_df)

    feature_rows = list(map(plain_features, texts))
    clean_counts, toxic_counts = (
        Counter(name for i in np.flatnonzero(labels == y) for name in feature_rows[i])
        for y in (0, 1)
    )
    class_ratio = (1 - labels).sum() / labels.sum()
    feature_names = {
        name
        for name, n in toxic_counts.items()
        if n > 1 and n * class_ratio >= 3 * clean_counts[name]
    }
    feature_names = sorted(
        feature_names | plain_features(" ".join(sum(IDENTITY_TERMS, ()))).keys()
    )

    def vectorize(input_texts):
        return np.array(
            [
                [row.get(name, 0) for name in feature_names]
                for row in map(plain_features, input_texts)
            ]
        )

    pairs = [
        (IdentitySwaps().pair(text_hash), content)
        for text_hash, content in docs_df.selectExpr("xxhash64(text)", "text").collect()
    ]
    feature_deltas = np.subtract(
        *(
            vectorize(f"{terms[side]} {content}" for terms, content in pairs)
            for side in (1, 0)
        )
    )
    weights = np.array([fitted_model.weights.get(name, 0) for name in feature_names])
    predictions = 1 / (1 + np.exp(-vectorize(texts) @ weights - fitted_model.bias))
    assert (
        fitted_model.weights.keys() <= set(feature_names)
        and feature_deltas.any(axis=1).all()
    )
    assert score_texts(spark, fitted_model, texts) == pytest.approx(predictions)

    residuals = (predictions - labels) * 0.5 / np.bincount(labels)[labels]
    gradient = vectorize(texts).T @ residuals + (
        2 * feature_deltas.T @ feature_deltas @ weights + 0.5 + 2 * 0.002 * weights
    ) / len(texts)
    assert (
        abs(residuals.sum()) < 1e-6
        and np.abs(gradient[weights > 0]).max() < 1e-6
        and gradient.min() > -1e-6
    )

    swapped_texts = ["a white neighbour", "an asian neighbour"]
    unpaired_model = ToxicityModel.fit(docs_df, labels_df, TrainingConfig(pairing=0))
    assert (
        np.ptp(score_texts(spark, fitted_model, swapped_texts))
        < 0.001
        < 0.02
        < np.ptp(score_texts(spark, unpaired_model, swapped_texts))
    )


def test_detects_unseen_word_forms_and_insults_at_end_of_long_text(spark, model):
    long_text = "word " * 100_000
    clean_score, *toxic_scores = score_texts(
        spark,
        model,
        [long_text, long_text + " ".join(INSULTS), "zarflers and snurdishness"],
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_identity_swaps_replace_whole_terms_only():
    variants = IdentitySwaps((("cat", "dog", "hen"),)).variants("A Cat, a category")
    assert sorted(variants) == ["A dog, a category", "A hen, a category"]
    assert IdentitySwaps().variants("nobody is named") == []


def test_scores_edge_case_null_and_duplicate_rows(crowded, model):
    rows = [(None, content) for content in EDGE_CASE_TEXTS] * 2
    scores = [
        row.score
        for row in model.score(frame_with_extra_columns(crowded, rows)).collect()
    ]
    assert scores == pytest.approx([1 / (1 + math.exp(-model.bias))] * len(rows))


def test_fit_ignores_row_order_duplicates_and_invalid_labels(crowded, model):
    docs, labels = make_biased_sentences()
    docs += [*docs[:50], (None, "zarfle"), (900, "zarfle"), (901, "zarfle")]
    labels += [*labels[:20], (None, 0), (900, None), (901, 2), (902, 1)]
    refitted_model = ToxicityModel.fit(
        frame(crowded, docs[::-1]), frame(crowded, labels, LABEL_SCHEMA)
    )
    assert (refitted_model.weights, refitted_model.bias) == (
        pytest.approx(model.weights),
        pytest.approx(model.bias),
    )


def test_scores_are_constant_without_labels_or_predictive_features(spark):
    docs_df = frame(spark, [(1, None), (2, "zarfle")])
    for labels in ([], [(1, 0)], [(1, 0), (2, 1)]):
        assert (
            ToxicityModel.fit(docs_df, frame(spark, labels, LABEL_SCHEMA)).weights == {}
        )
    empty_model = ToxicityModel.fit(frame(spark, []), frame(spark, [], LABEL_SCHEMA))
    assert empty_model.score(frame(spark, [])).count() == 0
    assert max(score_texts(spark, empty_model, [None, "zarfle"])) < 0.5


def test_classifies_held_out_documents_accurately(spark):
    large_data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = (
        toxicity_scores(spark, large_data_dir)
        .filter("held_out")
        .join(LABELS.load(spark, large_data_dir), "doc_id")
    )
    # Low-quality documents may still be labelled toxic even though none of their original words remain.
    counts = row_counts(
        scored_df.filter("quality = 1 OR toxic = 0"), "toxic", "predicted"
    )
    assert counts[1, 0] + counts[0, 1] <= 0.05 * counts[1, 1]
