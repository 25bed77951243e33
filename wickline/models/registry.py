"""Save and load versioned models.

A model path contains numbered versions. The latest committed version is the current model, so saving replaces the
previous model atomically. Each version consists of plain tables: `model`, `history`, `class_weights` and, if the
samples were scaled by fitted ranges, `scaler`. A network's `model` table uses the `saved_models` schema.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wickline.errors import MissingInputError
from wickline.functions.classes import CLASS_NAMES, CLASSES
from wickline.models.history import History
from wickline.models.linear import LinearModel
from wickline.models.network import Network
from wickline.models.sequence import SequenceModel
from wickline.operators.arrow import create_local_df
from wickline.operators.labels import Labelling
from wickline.operators.scaling import MinMaxScaler
from wickline.sources.tables import NETWORK_MATRICES, SAVED_MODELS
from wickline.storage import VersionedStore, exists

Model = LinearModel | SequenceModel | Network

_LINEAR_SCHEMA = "horizon int, threshold double, features array<string>, weights array<double>, trailing_scale boolean"
_SEQUENCE_SCHEMA = """horizon int, threshold double, features array<string>,
    coefficients array<double>, intercepts array<double>, n_train bigint, objective double"""

_logger = logging.getLogger(__name__)


def save_model(
    spark: SparkSession,
    path: str,
    model: Model,
    history: History,
    scaler: MinMaxScaler | None,
) -> None:
    """Save a model as the latest version at `path`."""
    with VersionedStore(spark, path).writing() as version_dir:
        write_model(spark, version_dir, model, history)
        if scaler is not None:
            scaler.save(f"{version_dir}/scaler")


def write_weights(spark: SparkSession, version_dir: str, model: Model) -> None:
    """Write the single-row `model` table that `read_model` loads."""
    if isinstance(model, Network):
        row = {
            name: list(matrix) for name, matrix in zip(NETWORK_MATRICES, model.matrices)
        }
        row = row | {"model_name": model.name}
        schema = SAVED_MODELS.schema
    elif isinstance(model, SequenceModel):
        row = {
            "coefficients": model.coefficients.ravel(),
            "intercepts": model.intercepts,
        }
        row = row | {"n_train": model.n_train, "objective": model.objective}
        schema = _SEQUENCE_SCHEMA
    else:
        row = {"weights": model.weights, "trailing_scale": model.trailing_scale}
        schema = _LINEAR_SCHEMA
    model_df = create_local_df(
        spark, [row | {"features": model.features, **vars(model.labelling)}], schema
    )
    model_df.write.mode("overwrite").parquet(f"{version_dir}/model")


def write_model(
    spark: SparkSession, version_dir: str, model: Model, history: History
) -> None:
    """Write the model, training history and class weights to a version directory."""
    write_weights(spark, version_dir, model)
    class_weights = [
        {
            "target": label,
            "class_name": CLASS_NAMES[label],
            "n": int(count),
            "weight": float(weight),
        }
        for label, count, weight in zip(
            CLASSES, history.class_counts.sum(axis=0), history.class_weights
        )
        if count
    ]
    _logger.info(
        "Best pass %d of %d, with class weights %s",
        history.best_step,
        len(history.passes),
        class_weights,
    )
    tables = {
        "history": history.curve(spark),
        "class_weights": create_local_df(
            spark,
            class_weights,
            "target int, class_name string, n bigint, weight double",
        ),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{version_dir}/{name}")


def load_model(spark: SparkSession, path: str, name: str | None = None) -> Model:
    """Load the current model at `path` or, if `name` is given, that network from a table of saved networks."""
    if name is None:
        return read_model(spark, resolve_model_folder(spark, path))
    networks = load_networks(spark, path, name) if exists(spark, path) else []
    if not networks:
        raise MissingInputError(f"No model named {name} at {path}.")
    return networks[0]


def load_networks(
    spark: SparkSession, path: str, name: str | None = None
) -> list[Network]:
    """Collect saved networks to the driver. The table is small and does not grow with the data."""
    models_df = SAVED_MODELS.read(spark, path)
    rows = (
        models_df if name is None else models_df.filter(F.col("model_name") == name)
    ).toArrow()
    return [_row_to_model(rows.slice(i, 1)) for i in range(len(rows))]


def resolve_model_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the current model version at `path`."""
    return VersionedStore(spark, path).current_path("model")


def read_model(spark: SparkSession, version_dir: str) -> Model:
    """Read the model from a version directory."""
    return _row_to_model(spark.read.parquet(f"{version_dir}/model").toArrow())


def load_scaler(spark: SparkSession, path: str) -> MinMaxScaler:
    """Load the scaler saved with the current model at `path`."""
    return MinMaxScaler.load(spark, f"{resolve_model_folder(spark, path)}/scaler")


def _row_to_model(row: pa.Table) -> Model:
    features = tuple(row["features"][0].as_py())
    label_config = Labelling(row["horizon"][0].as_py(), row["threshold"][0].as_py())
    if "weights" in row.column_names:
        return LinearModel(
            features,
            label_config,
            row["weights"][0].values.to_numpy(),
            row["trailing_scale"][0].as_py(),
        )
    if "coefficients" in row.column_names:
        coefficients, intercepts = (
            row[name][0].values.to_numpy() for name in ("coefficients", "intercepts")
        )
        n_train, objective = (row[name][0].as_py() for name in ("n_train", "objective"))
        coefficients = coefficients.reshape(-1, len(features), len(CLASSES))
        return SequenceModel(
            features, label_config, coefficients, intercepts, n_train, objective
        )
    matrices = tuple(
        np.stack(row[name][0].values.to_numpy(zero_copy_only=False))
        for name in NETWORK_MATRICES
    )
    return Network(row["model_name"][0].as_py(), features, label_config, matrices)
