"""End-to-end pipeline from provider downloads to test metrics, in four stages that share only persisted outputs.

    work/ingest/vN     CSV bars and failed tickers
    work/features/vN   the feature table
    work/train/vN      the model directory and sample counts per symbol and split
    work/evaluate/vN   test metrics per symbol and class

Version numbers increase monotonically across all stages. A stage is up to date if its version is higher than that of
its upstream stage, so rerunning a stage makes the downstream stages stale. Incomplete versions are never read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.errors import MissingInputError
from wickline.functions.classes import CLASSES, per_class_columns
from wickline.jobs.ingest import ingest_downloads
from wickline.jobs.scoring import evaluate_model
from wickline.jobs.training import train_network, train_trend_model
from wickline.operators.features import build_features
from wickline.operators.labels import EVALUATION_LABELS
from wickline.operators.splits import TRAIN, VAL
from wickline.sources.bar_csv import read_series_csv
from wickline.storage import VersionedStore

STAGES = ("ingest", "features", "train", "evaluate")


def run_stages(
    spark: SparkSession,
    work: str,
    downloads: str | None = None,
    download_rows: str | None = None,
    only: str | None = None,
    network: bool = False,
) -> None:
    """Run all stale stages in order, or just the stage named by `only`, even if it is up to date.

    The train stage fits the linear classifier or, with `network`, the much more expensive LSTM network.
    """
    if only not in (None, *STAGES):
        raise ValueError(f"Unknown stage {only}; the stages are {', '.join(STAGES)}.")
    runner = _StageRunner(spark, work, downloads, download_rows, network)
    handlers: dict[str, Callable[[str], None]] = {
        "ingest": runner.ingest,
        "features": runner.features,
        "train": runner.train,
        "evaluate": runner.evaluate,
    }
    latest_versions = {stage: runner.versions(stage).newest() or 0 for stage in STAGES}
    for stage, upstream in zip(STAGES, (None, *STAGES)):
        if stage == only or (
            only is None and latest_versions[stage] <= latest_versions.get(upstream, 0)
        ):
            latest_versions[stage] = max(latest_versions.values()) + 1
            with runner.versions(stage).writing(latest_versions[stage]) as output_dir:
                handlers[stage](output_dir)


def stage_summary(spark: SparkSession, work: str) -> DataFrame:
    """Return per-stage record counts for each ingested symbol, plus its accuracy if it has test samples."""
    runner = _StageRunner(spark, work)
    class_supports = (
        F.sum(F.when(F.col("target") == label, F.col("support"))) for label in CLASSES
    )
    metrics_by_symbol = runner.table("evaluate", "metrics").groupBy("symbol")
    summary_df = runner.bars().groupBy("symbol").agg(F.count("*").alias("n_bars"))
    for counts_df in (
        runner.table("features", "features")
        .groupBy("symbol")
        .agg(F.count("*").alias("n_features")),
        runner.table("train", "sample_counts"),
        metrics_by_symbol.agg(
            F.sum("support").alias("n_test"),
            *(
                support.alias(name)
                for support, name in zip(class_supports, per_class_columns("n"))
            ),
            F.max("accuracy").alias("accuracy"),
        ),
    ):
        summary_df = summary_df.join(counts_df, "symbol", "left")
    return summary_df.fillna(
        0, subset=[name for name in summary_df.columns if name.startswith("n_")]
    )


@dataclass(frozen=True)
class _StageRunner:
    """Runs pipeline stages. Each reads completed upstream outputs and writes to the given directory."""

    spark: SparkSession
    work: str
    downloads: str | None = None
    download_rows: str | None = None
    network: bool = False

    def versions(self, stage: str) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.work}/{stage}")

    def output(self, stage: str) -> str:
        version = self.versions(stage).newest()
        if version is None:
            raise MissingInputError(
                f"Run the {stage} stage first: it has no finished output in {self.work}."
            )
        return self.versions(stage).path(version)

    def table(self, stage: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.output(stage)}/{name}")

    def bars(self) -> DataFrame:
        return read_series_csv(self.spark, f"{self.output('ingest')}/bars")

    def ingest(self, output_dir: str) -> None:
        if self.downloads is None or self.download_rows is None:
            raise MissingInputError(
                "The ingest stage needs the locations of the downloads and of their rows."
            )
        ingest_downloads(self.spark, self.downloads, self.download_rows, output_dir)

    def features(self, output_dir: str) -> None:
        build_features(self.bars()).write.mode("overwrite").parquet(
            f"{output_dir}/features"
        )

    def train(self, output_dir: str) -> None:
        job = train_network if self.network else train_trend_model
        run = job(
            self.spark, f"{self.output('features')}/features", f"{output_dir}/model"
        )
        splits_df = run.blocks.frame.select(
            "symbol", F.explode("samples.split").alias("split")
        )
        split_counts = [
            F.count_if(F.col("split") == split).alias(f"n_{split}")
            for split in (TRAIN, VAL)
        ]
        splits_df.groupBy("symbol").agg(*split_counts).write.mode("overwrite").parquet(
            f"{output_dir}/sample_counts"
        )

    def evaluate(self, output_dir: str) -> None:
        features_path = f"{self.output('features')}/features"
        model_path = f"{self.output('train')}/model"
        metrics_df = evaluate_model(
            self.spark, model_path, features_path, labelling=EVALUATION_LABELS
        )
        metrics_df.write.mode("overwrite").parquet(f"{output_dir}/metrics")
