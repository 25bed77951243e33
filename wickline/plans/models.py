"""Queries that train, score and evaluate classifiers. Their models are saved in shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import datasets, pipelines, scoring, stages, training
from wickline.models import evaluation
from wickline.models.registry import load_networks
from wickline.models.scoring import signals
from wickline.models.trend_line import load_trend_line, save_trend_line
from wickline.models.walk_forward import score_walk_forward
from wickline.operators.labels import EVALUATION_LABELS, FIVE_BANDS, TRAINING_LABELS
from wickline.operators.splits import TEST, VAL
from wickline.sources.tables import (
    BAR_UPDATES,
    DOWNLOAD_ROWS,
    DOWNLOADS,
    PRICE_BARS,
    SAVED_MODELS,
)
from wickline.storage import scratch_folder

# Names of the saved networks that take OHLCV values and all 81 features, respectively.
BAR_NETWORK = "bars5"
FULL_NETWORK = "full81"


def train_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier on all features, and score every sample with the saved model."""
    run = training.train_trend_model(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "model")
    )
    return signals(run.scored_samples(), "split", "target")


def train_full_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear classifier on full 24 x 81 sequences, and return each feature's weight by lag."""
    return training.train_sequence_model(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "model")
    )


def saved_pipeline_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit features, windows, scaler and classifier as one Spark ML pipeline, reload it, and score every window."""
    bars_path = PRICE_BARS.path_in(data_dir)
    pipeline_path = scratch_folder(spark, "pipeline")
    pipelines.train_pipeline(spark, bars_path, pipeline_path, scale_on_train=True)
    return pipelines.score_with_pipeline(spark, bars_path, pipeline_path)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then reload and evaluate it with its saved label settings and scaler."""
    work_dir = scratch_folder(spark, "roundtrip")
    datasets.store_features(spark, PRICE_BARS.path_in(data_dir), work_dir)
    training.train_trend_model(
        spark, f"{work_dir}/features", f"{work_dir}/model", scale_on_train=True
    )
    return scoring.evaluate_model(
        spark, f"{work_dir}/model", f"{work_dir}/features", saved_scaler=True
    )


def train_recurrent_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the bidirectional LSTM network, and score the test samples with the saved network."""
    run = training.train_network(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "model")
    )
    return signals(run.scored_samples(TEST), "target")


def train_and_evaluate_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the bidirectional LSTM network, and report its metrics on every split."""
    return training.train_and_evaluate_network(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "model")
    )


def fine_tune_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved full-feature network on the stored bars week by week, and score the val and test samples."""
    paths = (
        PRICE_BARS.path_in(data_dir),
        SAVED_MODELS.path_in(data_dir),
        scratch_folder(spark, "model"),
    )
    run = training.fine_tune_network(spark, *paths, FULL_NETWORK, TRAINING_LABELS)
    return signals(run.scored_samples(VAL, TEST), "split", "target").drop("prediction")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-epoch learning curve of a classifier trained on OHLCV bars with early stopping."""
    run = training.train_bar_model(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "model")
    )
    return run.learning_curve().drop("accuracy")


def train_symbol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a classifier per symbol, and score that symbol's samples with it."""
    scored = training.train_symbol_models(
        spark, PRICE_BARS.path_in(data_dir), scratch_folder(spark, "models")
    )
    return signals(scored, "split", "target").drop("prediction")


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quarter's samples with a model trained only on earlier data."""
    return signals(
        score_walk_forward(PRICE_BARS.load(spark, data_dir)),
        "fold_start",
        "n_train",
        "target",
    ).drop("prediction")


def compare_training_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test results for both label settings, with and without the range and stochastic features."""
    return evaluation.compare_training_settings(PRICE_BARS.load(spark, data_dir))


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every 24-bar window with the saved OHLCV network."""
    return scoring.score_bars(
        spark, PRICE_BARS.path_in(data_dir), SAVED_MODELS.path_in(data_dir), BAR_NETWORK
    )


def score_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new bars with a saved network and a scaler that was fitted and saved before they arrived."""
    bars_path = PRICE_BARS.path_in(data_dir)
    models_path = SAVED_MODELS.path_in(data_dir)
    scaler_path = scratch_folder(spark, "scaler")
    scoring.store_scaler(spark, bars_path, models_path, scaler_path, BAR_NETWORK)
    return scoring.score_updates(
        spark,
        bars_path,
        BAR_UPDATES.path_in(data_dir),
        models_path,
        scaler_path,
        BAR_NETWORK,
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved full-feature network's confusion matrix and metrics per symbol, using the evaluation labels."""
    models_path = SAVED_MODELS.path_in(data_dir)
    bars_path = PRICE_BARS.path_in(data_dir)
    return scoring.evaluate_model(
        spark, models_path, bars_path, FULL_NETWORK, EVALUATION_LABELS
    )


def evaluate_custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a saved trend-line baseline as a custom scorer, and evaluate it per symbol on five return classes."""
    weights_path = f"{scratch_folder(spark, 'scorer')}/trend_line.npz"
    save_trend_line(spark, weights_path, FIVE_BANDS)
    return scoring.evaluate_scorer(
        spark, PRICE_BARS.path_in(data_dir), load_trend_line, weights_path, FIVE_BANDS
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the importance of prices, volume, each indicator and candlestick patterns to the saved full-feature network."""
    models_path = SAVED_MODELS.path_in(data_dir)
    bars_path = PRICE_BARS.path_in(data_dir)
    return scoring.feature_importance(
        spark, models_path, bars_path, FULL_NETWORK, TRAINING_LABELS
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics of all saved networks, each with its own features and label settings."""
    networks = load_networks(spark, SAVED_MODELS.path_in(data_dir))
    return evaluation.compare_networks(PRICE_BARS.load(spark, data_dir), networks)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, features, training and evaluation on the downloads, and summarize them per symbol."""
    work_dir = scratch_folder(spark, "stages")
    stages.run_stages(
        spark, work_dir, DOWNLOADS.path_in(data_dir), DOWNLOAD_ROWS.path_in(data_dir)
    )
    return stages.stage_summary(spark, work_dir)
