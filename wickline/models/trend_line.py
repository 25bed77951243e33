"""Baseline model that extrapolates a least-squares trend line fitted to a sequence's close prices.

It also serves as an example of a `StoredScorer`: a weights file plus a loader function.
"""

from typing import BinaryIO

import numpy as np
from pyspark.sql import SparkSession

from wickline.columns import OHLCV
from wickline.models.history import decode, encode
from wickline.models.scorers import PredictFn
from wickline.operators.labels import ReturnBands
from wickline.operators.samples import SEQUENCE_LENGTH
from wickline.storage import write_bytes


def save_trend_line(
    spark: SparkSession, path: str, bands: ReturnBands, length: int = SEQUENCE_LENGTH
) -> None:
    """Save the return bands and the weights that map close prices to the projected change over the horizon."""
    offsets = np.arange(length) - (length - 1) / 2
    weights = bands.horizon * offsets / (offsets @ offsets)
    write_bytes(
        spark,
        path,
        encode({"weights": weights, "bounds": bands.bounds, "classes": bands.classes}),
    )


def load_trend_line(file: BinaryIO) -> PredictFn:
    """Load a scorer that classifies the projected change relative to the last close. It expects unscaled bars."""
    params = decode(file.read())
    weights = params["weights"]
    bounds = params["bounds"]
    classes = params["classes"]

    def predict(sequences: np.ndarray) -> np.ndarray:
        closes = sequences[:, :, OHLCV.index("close")]
        returns = (closes @ weights / closes[:, -1])[:, None]
        return classes[
            np.where(bounds < 0, returns >= bounds, returns > bounds).sum(axis=1)
        ]

    return predict
