"""Single-node reference implementations of sample preparation and model inference, used to verify the Spark jobs."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.support import run_sql, to_pandas
from wickline.plans.bars_sql import SERIES_CTE
from wickline.plans.indicators_sql import FEATURE_TABLE

LENGTH = 24
PROBABILITIES = ["p_sell", "p_hold", "p_buy"]


def load_saved_networks(data_dir):
    rows = pq.read_table(f"{data_dir}/saved_models.parquet").to_pylist()
    return {
        row["model_name"]: row
        | {
            name: np.array(row[name])
            for name in row
            if name.startswith(("lstm", "dense"))
        }
        for row in rows
    }


def load_complete_bars(data_dir):
    sql = f"WITH {SERIES_CTE} SELECT * EXCLUDE (i, m) FROM series WHERE volume IS NOT NULL"
    return to_pandas(run_sql(sql, data_dir), "symbol", "ts")


def load_feature_table(data_dir):
    return to_pandas(run_sql(FEATURE_TABLE, data_dir), "symbol", "ts")


def min_max_scale(df, features, fitted_on=None):
    fit_values = (df if fitted_on is None else fitted_on)[features].to_numpy(float)
    data_range = fit_values.max(axis=0) - fit_values.min(axis=0)
    return (df[features].to_numpy(float) - fit_values.min(axis=0)) / np.where(
        data_range == 0, 1, data_range
    )


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def _lstm(weights, inputs):
    output = cell = np.zeros(weights.shape[1] // 4)
    for x in inputs:
        i, f, g, o = np.split(np.concatenate([x, output, [1]]) @ weights, 4)
        cell = _sigmoid(f) * cell + _sigmoid(i) * np.tanh(g)
        output = _sigmoid(o) * np.tanh(cell)
        yield output


def predict(network, window):
    forward = list(_lstm(network["lstm1_fwd"], window))
    backward = list(_lstm(network["lstm1_bwd"], window[::-1]))
    lstm1_output = np.hstack([forward, backward[::-1]])
    *_, forward = _lstm(network["lstm2_fwd"], lstm1_output)
    *_, backward = _lstm(network["lstm2_bwd"], lstm1_output[::-1])
    hidden = np.maximum(np.concatenate([forward, backward, [1]]) @ network["dense1"], 0)
    exp_logits = np.exp(np.append(hidden, 1) @ network["dense2"])
    return exp_logits / exp_logits.sum()


def predict_signals(network, series_df, scaled, end_indices):
    """Yield the predicted signal for each full window of a series that ends at one of `end_indices`."""
    for end in end_indices:
        if end >= LENGTH - 1:
            probs = predict(network, scaled[end - LENGTH + 1 : end + 1])
            bar = series_df.iloc[end]
            yield {
                "symbol": bar.symbol,
                "ts": bar.ts,
                **dict(zip(PROBABILITIES, probs)),
                "prediction": probs.argmax(),
            }


def label_rows(df, horizon=6, threshold=0.002):
    """Return the labeled rows of one series, with `split` set on each row that ends a sample."""
    forward_return = (df.close.shift(-horizon) - df.close) / df.close.where(
        df.close != 0
    )
    target = np.select(
        [forward_return > threshold, forward_return < -threshold], [2, 0], 1
    )
    df = df.assign(target=target, label_ts=df.ts.shift(-horizon))[
        forward_return.notna()
    ].reset_index(drop=True)
    n_samples = max(len(df) - LENGTH, 0)
    n_train_val = int(0.8 * n_samples)
    n_train = int(0.9 * n_train_val)
    splits = (
        ["train"] * n_train
        + ["val"] * (n_train_val - n_train)
        + ["test"] * (n_samples - n_train_val)
    )
    return df.assign(
        split=pd.Series(
            splits, index=range(LENGTH - 1, LENGTH - 1 + n_samples), dtype=object
        )
    )


def samples(features_df, horizon=6, threshold=0.002):
    """Return the last row of every sample across all series."""
    labeled_dfs = [
        label_rows(df, horizon, threshold) for _, df in features_df.groupby("symbol")
    ]
    return pd.concat(
        [df for df in labeled_dfs if len(df) > LENGTH], ignore_index=True
    ).dropna(subset="split")


def build_dataset(features_df, features):
    """Return the last row of every sample and the scaled input sequences, in matching order."""
    sample_dfs, windows = [], []
    for _, series_df in features_df.groupby("symbol"):
        if len(series_df := label_rows(series_df)) > LENGTH:
            sample_dfs.append(series_df.dropna(subset="split"))
            scaled = min_max_scale(series_df, features)
            windows += [
                scaled[end - LENGTH + 1 : end + 1] for end in sample_dfs[-1].index
            ]
    return pd.concat(sample_dfs, ignore_index=True), np.array(windows)


def class_weights(samples_df):
    counts = np.bincount(samples_df.target[samples_df.split != "test"], minlength=3)
    return counts.sum() / (np.count_nonzero(counts) * np.maximum(counts, 1))


def predict_test_signals(network, features_df, horizon, threshold):
    """Return the predicted signal and target for every test sample."""
    records = []
    for _, series_df in features_df.groupby("symbol"):
        series_df = label_rows(series_df, horizon, threshold)
        if len(end_indices := np.flatnonzero(series_df.split == "test")):
            signals = predict_signals(
                network,
                series_df,
                min_max_scale(series_df, network["features"]),
                end_indices,
            )
            records += [
                signal | {"target": target}
                for signal, target in zip(signals, series_df.target[end_indices])
            ]
    return pd.DataFrame(
        records, columns=["symbol", "ts", *PROBABILITIES, "prediction", "target"]
    )


def f1_scores(scored_df, classes=range(3)):
    def f1(label):
        actual = scored_df.target == label
        predicted = scored_df.prediction == label
        return 2 * (actual & predicted).sum() / max(actual.sum() + predicted.sum(), 1)

    return [f1(label) for label in classes]


def class_report(scored_df, classes):
    """Return the confusion matrix row and classification metrics for each symbol and class."""
    reports = []
    for symbol, df in scored_df.groupby("symbol"):
        pair_counts = Counter(zip(df.target, df.prediction))
        confusion = np.array(
            [[pair_counts[y_true, y_pred] for y_pred in classes] for y_true in classes]
        )
        f1 = f1_scores(df, classes)
        support = confusion.sum(axis=1)
        predicted = confusion.sum(axis=0)
        tp = np.diag(confusion)
        report = {
            "symbol": symbol,
            "target": list(classes),
            "predictions": confusion.tolist(),
            "support": support,
        }
        report |= {
            "precision": tp / np.maximum(predicted, 1),
            "recall": tp / np.maximum(support, 1),
            "f1": f1,
        }
        report |= {
            "accuracy": tp.sum() / len(df),
            "macro_f1": np.mean(f1),
            "weighted_f1": support @ f1 / len(df),
        }
        reports.append(pd.DataFrame(report))
    return pd.concat(reports)


def evaluation_report(scored_df):
    """Return the `class_report` for Sell, Hold and Buy, with class names added."""
    report = class_report(scored_df, range(3))
    counts = dict(
        zip(
            ["pred_sell", "pred_hold", "pred_buy"],
            np.array(report.pop("predictions").tolist()).T,
        )
    )
    return report.assign(
        class_name=np.take(["Sell", "Hold", "Buy"], report.target), **counts
    )


def linear_prediction(weights, window):
    """Predict a class with a linear model from the window's latest row and its 6-row and 24-row means."""
    inputs = np.concatenate(
        [window[-1], window[-6:].mean(axis=0), window.mean(axis=0), [1]]
    )
    sell_logit, buy_logit = weights.reshape(2, -1) @ inputs
    return np.argmax([sell_logit, 0, buy_logit])


def cross_entropy_losses(scored_df):
    return -np.log(
        scored_df[PROBABILITIES].to_numpy(float)[
            np.arange(len(scored_df)), scored_df.target.to_numpy(int)
        ]
    )


def weighted_train_loss(scored_df):
    """Return the mean training loss, weighted by inverse class frequency in the train and val splits."""
    counts = scored_df.target[scored_df.split != "test"].value_counts()
    train_df = scored_df[scored_df.split == "train"]
    return np.average(
        cross_entropy_losses(train_df), weights=1 / counts[train_df.target]
    )
