import numpy as np
import pytest

from tests import brute_force
from tests.market import bars_frame, bars_from_ohlc, random_walk_bars, write_tables
from tests.support import to_pandas
from wickline.jobs.datasets import store_dataset, store_features
from wickline.operators.features import FEATURES
from wickline.operators.labels import Labelling, compute_trend_labels
from wickline.operators.samples import (
    to_feature_vectors,
    build_labelled_samples,
    collect_sequences,
)
from wickline.operators.scaling import VECTOR_COLUMN, scale_minmax
from wickline.operators.splits import split_chronologically
from wickline.sources.tables import PRICE_BARS


def frame_from_closes(spark, closes):
    return bars_frame(spark, bars_from_ohlc("X", [(close,) * 4 for close in closes]))


def test_return_equal_to_threshold_is_labelled_hold(spark):
    closes = [1000, 997, 1000, 998, 1000, 1002, 1000, 1003, 0, 5]
    labels = to_pandas(
        compute_trend_labels(frame_from_closes(spark, closes), Labelling(1, 0.002)),
        "ts",
    )
    assert labels.class_name[::2].tolist() == ["Sell", "Hold", "Hold", "Buy", None]


def test_label_config_rejects_zero_horizon():
    with pytest.raises(ValueError, match="ahead"):
        Labelling(0, 0.002)


def test_chronological_split_sizes(spark):
    splits = to_pandas(
        split_chronologically(frame_from_closes(spark, range(21))), "ts"
    ).split
    assert splits.tolist() == ["train"] * 14 + ["val"] * 2 + ["test"] * 5


def test_scaling_to_custom_range_maps_constant_column_to_lower_bound(spark):
    bars = bars_frame(
        spark, bars_from_ohlc("X", [(7, 7, 7, close) for close in (1, 2, 3)])
    )
    scaled = to_pandas(
        scale_minmax(bars, ["open", "close"], feature_range=(-1.0, 1.0)), "ts"
    )
    assert (scaled.open.tolist(), scaled.close.tolist()) == ([-1, -1, -1], [-1, 0, 1])


@pytest.mark.parametrize(("keep_last", "firsts"), [(False, [1, 2]), (True, [1, 2, 3])])
def test_final_window_is_included_only_with_keep_last(spark, keep_last, firsts):
    vectors = to_feature_vectors(frame_from_closes(spark, range(1, 7)), ["close"])
    samples = build_labelled_samples(
        vectors, ["close"], Labelling(1, 0.0), length=3, keep_last=keep_last
    )
    windows = [
        np.concatenate(x).tolist()
        for x in to_pandas(collect_sequences(samples), "ts").x
    ]
    assert windows == [[first, first + 1, first + 2] for first in firsts]


def test_train_only_scaling_does_not_clip_test_values(spark):
    samples = build_labelled_samples(
        to_feature_vectors(frame_from_closes(spark, range(1, 15)), ["close"]),
        ["close"],
        Labelling(1, 0.0),
        3,
    )
    scaled, _ = samples.scaled(train_only=True)
    windows = to_pandas(collect_sequences(scaled), "ts")
    last_closes = windows.x.map(lambda x: x[-1][0])
    assert last_closes[windows.split != "test"].max() == 1
    assert last_closes[windows.split == "test"].min() > 1


def test_smallint_features_stay_compact_until_collected_as_doubles_in_feature_order(
    spark,
):
    features = ["close", "up", "down", "open"]
    df = frame_from_closes(spark, range(1, 6)).selectExpr(
        "*", "200S AS up", "-100S AS down"
    )
    samples = build_labelled_samples(
        to_feature_vectors(df, features), features, Labelling(1, 0.0), length=3
    )
    assert "array<smallint>" in dict(samples.rows.dtypes)[VECTOR_COLUMN]
    assert [row.x for row in collect_sequences(samples).collect()] == [
        [[price, 200, -100, price] for price in (1, 2, 3)]
    ]


def test_stored_dataset_contains_full_feature_matrix_and_feature_order(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in",
        price_bars=random_walk_bars("enough", 80) + random_walk_bars("too short", 79),
    )
    store_features(spark, PRICE_BARS.path_in(tables_dir), str(tmp_path))
    store_dataset(spark, f"{tmp_path}/features", str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/samples")
    assert to_pandas(
        spark.read.parquet(f"{tmp_path}/feature_order"), "position"
    ).feature.tolist() == list(FEATURES)

    (sample,) = stored.collect()
    rows = brute_force.label_rows(
        brute_force.load_feature_table(tables_dir).query("symbol == 'enough'")
    )
    assert (sample.symbol, sample.split, sample.target) == (
        "enough",
        "test",
        rows.target[23],
    )
    np.testing.assert_allclose(
        sample.x, brute_force.min_max_scale(rows, list(FEATURES))[:24], atol=1e-9
    )


def test_packed_samples_contain_full_feature_matrices(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in",
        price_bars=random_walk_bars("two blocks", 600)
        + random_walk_bars("too short", 79),
    )
    store_dataset(spark, PRICE_BARS.path_in(tables_dir), str(tmp_path), packed=True)
    stored = to_pandas(spark.read.parquet(f"{tmp_path}/samples"), "seq_idx")

    expected, windows = brute_force.build_dataset(
        brute_force.load_feature_table(tables_dir), list(FEATURES)
    )
    assert (stored.split.tolist(), stored.target.tolist()) == (
        expected.split.tolist(),
        expected.target.tolist(),
    )
    np.testing.assert_allclose(
        [np.frombuffer(x, "<f8").reshape(24, 81) for x in stored.x], windows, atol=1e-9
    )
    sums = windows.sum(axis=2)
    np.testing.assert_allclose(
        stored[["first_sum", "last_sum", "total_sum"]].T,
        [sums[:, 0], sums[:, -1], sums.sum(1)],
    )
