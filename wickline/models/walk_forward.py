"""Walk-forward evaluation: each quarter is scored by a model trained only on data available before it starts."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.functions.classes import CLASSES
from wickline.functions.times import utc_day
from wickline.models.blocks import Block, Blocks
from wickline.models.linear import build_pooled_inputs, probabilities
from wickline.models.linear_training import Task, fit_models
from wickline.operators.arrow import create_local_df
from wickline.operators.labels import TRAINING_LABELS, Labelling
from wickline.operators.samples import build_causal_bar_samples


def score_walk_forward(
    bars: DataFrame, label_config: Labelling = TRAINING_LABELS
) -> DataFrame:
    """Return one row per sample with its `probability`, skipping UTC quarters with no earlier labels to train on.

    `fold_start` is the quarter's first day and `n_train` is its model's training set size. Bars are scaled using
    only their own history. The models for all folds share each pass over the samples.
    """
    blocks = Blocks.of(build_causal_bar_samples(bars, label_config)).stored()
    quarter = F.trunc(utc_day("ts"), "quarter").alias("fold_start")
    timestamps = blocks.frame.select(F.explode("samples.ts").alias("ts"))
    fold_starts = sorted(
        row.fold_start for row in timestamps.select(quarter).distinct().collect()
    )
    cutoffs = np.array(fold_starts, dtype="datetime64[us]")
    fits = fit_models(
        blocks,
        [
            Task(blocks.features, partial(_split_masks_at_cutoff, cutoff))
            for cutoff in cutoffs
        ],
    )

    def predict(block: Block) -> np.ndarray:
        inputs = build_pooled_inputs(block)
        fold_ids = np.searchsorted(cutoffs, block["ts"], side="right") - 1
        predictions = np.full((len(block), len(CLASSES)), np.nan)
        for fold in np.unique(fold_ids):
            if fits[fold] is not None:
                predictions[fold_ids == fold] = probabilities(
                    fits[fold].best, inputs[fold_ids == fold]
                )
        return predictions

    fold_rows = [
        {"fold_start": start, "n_train": fit.history.n_train}
        for start, fit in zip(fold_starts, fits)
        if fit
    ]
    # Safe to broadcast: one row per calendar quarter, regardless of data volume.
    folds = F.broadcast(
        create_local_df(bars.sparkSession, fold_rows, "fold_start date, n_train bigint")
    )
    scored = blocks.score(predict).select("*", quarter).join(folds, "fold_start")
    return scored.select(*BAR_KEY, "fold_start", "n_train", "target", "probability")


def _split_masks_at_cutoff(
    instant: np.datetime64, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    return block["label_ts"] < instant, np.zeros(len(block), dtype=bool)
