"""Run batch inference on the library's sequences with an externally trained model.

The caller supplies a function that loads a scorer from a file. Each Python worker calls it once and stores the
result in the cache used by `predict_batch_udf`. Unlike with that API, sequences are not materialized before transfer
to Python: the scorer receives views over a block's rows, which transfers 1/24 of the data.
"""

import io
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.errors import MissingInputError
from wickline.functions.classes import argmax_class
from wickline.models.blocks import Block, Blocks
from wickline.operators.lookup import get_broadcast_limit
from wickline.storage import get_file_size, get_qualified_uri, is_file, read_bytes

PredictFn = Callable[[np.ndarray], np.ndarray]
"""Maps sequences of shape (sample, row, feature), oldest row first, to a label or row of class scores per sample."""


@dataclass(frozen=True)
class StoredScorer:
    """A user-supplied model, defined by a weights file and a function to `load` it."""

    load: Callable[[BinaryIO], PredictFn]
    weights: str

    def require_weights(self, spark: SparkSession) -> None:
        """Raise `MissingInputError` with the file path if the weights file is missing."""
        if not is_file(spark, self.weights):
            raise MissingInputError(f"No weights at {self.weights}.")

    def score(self, blocks: Blocks, classes: Sequence[int]) -> DataFrame:
        """Return each sample with its scores (`probability`) and top class (`prediction`).

        Ties resolve in `classes` order. Labels returned by the scorer are one-hot encoded; invalid output is an error.
        """
        self.require_weights(blocks.frame.sparkSession)
        predict_fn = partial(
            _predict_with_scorer,
            uuid.uuid4(),
            self._opener(blocks.frame.sparkSession),
            self.load,
            tuple(classes),
        )
        return blocks.score(predict_fn).withColumn(
            "prediction", argmax_class(F.col("probability"), classes)
        )

    def _opener(self, spark: SparkSession) -> Callable[[], BinaryIO]:
        """Return a function that opens the weights file on a worker.

        Small files are read with the session's credentials and broadcast. Workers read large files directly.
        """
        if get_file_size(spark, self.weights) > get_broadcast_limit(spark):
            return partial(_open_shared_file, get_qualified_uri(spark, self.weights))
        broadcast_weights = spark.sparkContext.broadcast(
            read_bytes(spark, self.weights)
        )
        return lambda: io.BytesIO(broadcast_weights.value)


def _open_shared_file(uri: str) -> BinaryIO:
    file_system, path = FileSystem.from_uri(quote(uri, safe=":/@"))
    return file_system.open_input_file(path)


def _predict_with_scorer(
    key: uuid.UUID,
    open_weights: Callable[[], BinaryIO],
    load: Callable,
    classes: tuple[int, ...],
    block: Block,
) -> np.ndarray:
    if (predict_fn := ModelCache.get(key)) is None:
        with open_weights() as file:
            ModelCache.add(key, predict_fn := load(file))
    predictions = np.asarray(predict_fn(block.windows))
    if predictions.shape == (len(block),) and np.isin(predictions, classes).all():
        return (predictions[:, None] == classes).astype(np.float64)
    if (
        predictions.shape == (len(block), len(classes))
        and np.isfinite(predictions).all()
    ):
        return predictions.astype(np.float64)
    raise ValueError(
        f"A scorer must give each sequence one of the classes {classes}, or a finite score for each."
    )
