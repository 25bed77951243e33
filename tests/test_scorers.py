"""Tests for scoring sequences with user-defined models and evaluating them on custom classes."""

import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.market import bars_frame, random_walk_bars, write_tables
from tests.support import assert_rows_equal, to_pandas
from wickline.models.blocks import Blocks
from wickline.models.scorers import StoredScorer
from wickline.operators.labels import ReturnBands
from wickline.operators.metrics import evaluation_report, with_outcome
from wickline.operators.samples import build_bar_samples, collect_sequences
from wickline.plans import models


@pytest.fixture
def weights(tmp_path):
    """Save a weight matrix that maps 24 bars to four scores and return its path."""
    np.save(
        tmp_path / "my weights.npy", np.random.default_rng(0).normal(size=(24 * 5, 4))
    )
    return f"{tmp_path}/my weights.npy"


def classify_into_five_bands(returns):
    return np.select(
        [returns < -0.002, returns < -0.0005, returns > 0.002, returns > 0.0005],
        [0, 1, 4, 3],
        2,
    )


@pytest.mark.parametrize(
    "fixtures",
    [("spark", "data_dir"), ("large_scale", "odd_dir")],
    ids=["samples", "odd rows"],
)
def test_trend_line_scorer_is_evaluated_on_five_classes(request, fixtures):
    spark, tables_dir = map(request.getfixturevalue, fixtures)
    scored = []
    for _, rows in brute_force.load_complete_bars(tables_dir).groupby("symbol"):
        rows = brute_force.label_rows(
            rows.assign(change=(rows.close.shift(-6) - rows.close) / rows.close)
        )
        if len(window_ends := np.flatnonzero(rows.split == "test")):
            slopes = np.array(
                [
                    np.polyfit(range(24), rows.close[end - 23 : end + 1], 1)[0]
                    for end in window_ends
                ]
            )
            test_rows = rows.iloc[window_ends]
            predicted = classify_into_five_bands(6 * slopes / test_rows.close)
            scored.append(
                test_rows.assign(
                    target=classify_into_five_bands(test_rows.change),
                    prediction=predicted,
                )
            )
    assert_rows_equal(
        models.evaluate_custom_scorer(spark, tables_dir),
        brute_force.class_report(pd.concat(scored), range(5)),
    )


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_each_worker_loads_weights_once(request, session, weights, tmp_path):
    def load_model(file):
        (tmp_path / f"load-{os.getpid()}-{uuid.uuid4().hex}").touch()
        matrix = np.lib.format.read_array(file)
        return lambda windows: windows.reshape(len(windows), -1) @ matrix

    bars = [bar for i in range(40) for bar in random_walk_bars(f"S{i}", 35, seed=i)]
    samples = build_bar_samples(bars_frame(request.getfixturevalue(session), bars))
    classes = [7, -1, 0, 30]
    blocks = Blocks.of(samples)
    scored = to_pandas(
        StoredScorer(load_model, weights).score(blocks, classes), "symbol", "ts"
    )

    worker_pids = [path.name.split("-")[1] for path in tmp_path.glob("load-*")]
    assert 1 <= len(worker_pids) == len(set(worker_pids)) <= blocks.n_partitions < 40
    expected = np.array(
        [
            np.concatenate(x)
            for x in to_pandas(collect_sequences(samples), "symbol", "ts").x
        ]
    ) @ np.load(weights)
    np.testing.assert_allclose(np.stack(scored.probability), expected)
    assert (
        scored.prediction.tolist() == np.take(classes, expected.argmax(axis=1)).tolist()
    )


def test_return_on_band_boundary_maps_to_class_nearer_zero(spark):
    returns = spark.sql(
        "SELECT explode(array(-0.3D, -0.2D, -0.1D, 0D, 0.1D, 0.2D, 0.3D, NULL)) AS change"
    )
    classes = returns.select(
        ReturnBands(1, (-0.2, -0.1, 0.1, 0.2)).classify(F.col("change"))
    ).collect()
    assert [label for (label,) in classes] == [0, 1, 2, 2, 2, 3, 4, None]


def test_report_includes_classes_with_no_samples(spark):
    rng = np.random.default_rng(0)
    classes = [40, -2, 7, 0, 3]
    probability = rng.dirichlet(np.ones(5), 500) * [1, 1, 0, 1, 1]
    rows = pd.DataFrame(
        {
            "symbol": rng.choice(["A", "B"], 500),
            "target": rng.choice([40, -2, 0, 3, 99], 500),
        }
    )
    scored = spark.createDataFrame(rows.assign(probability=probability.tolist()))
    report = to_pandas(
        evaluation_report(
            with_outcome(scored, classes), ["symbol"], classes, with_loss=True
        )
    )

    rows = rows.assign(prediction=np.take(classes, probability.argmax(axis=1)))[
        rows.target != 99
    ]
    assert_rows_equal(
        report.drop(columns="loss"), brute_force.class_report(rows, classes)
    )
    rows["loss"] = -np.log(probability[rows.index, rows.target.map(classes.index)])
    losses = rows.groupby(["symbol", "target"], as_index=False).loss.mean()
    assert_rows_equal(report[["symbol", "target", "loss"]].dropna(), losses)
