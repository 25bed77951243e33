"""Command-line interface with one subcommand per job, plus `query` for the built-in queries."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.errors import WicklineError
from wickline.jobs import datasets, ingest, pipelines, scoring, stages, store, training
from wickline.models.network_training import TrainingPlan
from wickline.operators.labels import Labelling, ReturnBands
from wickline.plans import bars, candles, indicators, metrics, models, samples, streams
from wickline.session import build_session
from wickline.streaming.bars import stream_bar_upserts, stream_hourly_bars
from wickline.streaming.features import stream_feature_signals
from wickline.streaming.monitoring import stream_daily_confusion
from wickline.streaming.refresh import stream_model_refresh
from wickline.streaming.runner import Pace
from wickline.streaming.series import (
    stream_indicators,
    stream_pattern_alerts,
    stream_trend_labels,
)
from wickline.streaming.signals import stream_latest_signals

QUERIES = {
    name: function
    for module in (bars, indicators, candles, samples, models, metrics, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a directory of tables."""
    if query not in QUERIES:
        raise WicklineError(
            f"No query named {query}. The queries are: {', '.join(sorted(QUERIES))}."
        )
    return QUERIES[query](spark, data_dir)


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "stages": stages.run_stages,
    "ingest": ingest.ingest_downloads,
    "ingest-wide": ingest.ingest_wide_frames,
    "import-csv": ingest.import_csv,
    "import-archive": ingest.import_csv_archive,
    "process-csv": ingest.process_bar_files,
    "export-csv": ingest.export_csv,
    "upsert": store.upsert_bars,
    "features": datasets.store_features,
    "series-features": datasets.store_series_features,
    "timeframe-features": datasets.store_timeframe_features,
    "start-features": store.start_feature_store,
    "refresh-features": store.refresh_features,
    "dataset": datasets.store_dataset,
    "train": training.train_trend_model,
    "train-and-evaluate": training.train_and_evaluate,
    "train-on-sequences": training.train_sequence_model,
    "train-on-bars": training.train_bar_model,
    "train-network": training.train_network,
    "train-and-evaluate-network": training.train_and_evaluate_network,
    "fine-tune": training.fine_tune_network,
    "train-pipeline": pipelines.train_pipeline,
    "train-per-symbol": training.train_symbol_models,
    "evaluate": scoring.evaluate_model,
    "evaluate-scorer": scoring.evaluate_scorer,
    "importance": scoring.feature_importance,
    "score": scoring.score_bars,
    "score-pipeline": pipelines.score_with_pipeline,
    "fit-scaler": scoring.store_scaler,
    "score-updates": scoring.score_updates,
    "stream-bars": stream_hourly_bars,
    "stream-upserts": stream_bar_upserts,
    "stream-indicators": stream_indicators,
    "stream-alerts": stream_pattern_alerts,
    "stream-labels": stream_trend_labels,
    "stream-signals": stream_latest_signals,
    "stream-feature-signals": stream_feature_signals,
    "stream-confusion": stream_daily_confusion,
    "stream-refresh": stream_model_refresh,
}


def _labelling(text: str) -> Labelling:
    horizon, threshold = text.split(",")
    return Labelling(int(horizon), float(threshold))


def _bands(text: str) -> ReturnBands:
    horizon, *bounds = text.split(",")
    return ReturnBands(int(horizon), tuple(map(float, bounds)))


def _names(text: str) -> list[str]:
    return text.split(",")


def _plan(text: str) -> TrainingPlan:
    return TrainingPlan(
        **dict(
            zip(("max_passes", "batch_size", "max_batches"), map(int, text.split(",")))
        )
    )


# CLI options for structured job parameters: parameter name -> (flag, converter, metavar, help text).
_OPTIONS = {
    "labelling": (
        "--labels",
        _labelling,
        "HORIZON,THRESHOLD",
        "rows ahead and the return that is a move, as 6,0.002",
    ),
    "plan": (
        "--plan",
        _plan,
        "PASSES[,SAMPLES[,STEPS]]",
        "most passes, fewest samples a step, most steps a pass",
    ),
    "penalty": ("--penalty", float, "COST", "the cost of the squared coefficients"),
    "classes": (
        "--classes",
        _bands,
        "HORIZON,BOUND,...",
        "rows ahead and the returns that part the classes",
    ),
    "features": (
        "--features",
        _names,
        "NAME,...",
        "the features that the scorer reads, in order",
    ),
    "keys": ("--keys", _names, "NAME,...", "the columns that identify a series"),
    "pace": (
        "--every",
        lambda text: Pace(interval=text),
        "INTERVAL",
        "keep running, with a step every '1 minute'",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that maps each job's required parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="wickline", description="Price-bar analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            default=None,
            help="write the result to a new Parquet folder",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name in _OPTIONS:
        flag, converter, metavar, help_text = _OPTIONS[parameter.name]
        parser.add_argument(
            flag, dest=parameter.name, type=converter, metavar=metavar, help=help_text
        )
    elif parameter.name == "load":
        parser.add_argument(
            "load",
            type=pkgutil.resolve_name,
            help="a scorer's loader, as module:function",
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    else:
        action = "store_true" if parameter.default is False else "store"
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", action=action)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, preview or save its result, and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    job = COMMANDS[arguments.pop("command")]
    output_path = arguments.pop("save")
    try:
        result = job(build_session(arguments.pop("master")), **arguments)
    except WicklineError as error:
        print(f"wickline: {error}", file=sys.stderr)
        return 1
    if isinstance(result, training.TrainingRun):
        result = result.learning_curve()
    if result is not None and output_path is not None:
        result.write.parquet(output_path)
    elif result is not None:
        result.show()
    return 0
