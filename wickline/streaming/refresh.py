"""Incrementally train the linear trend classifier as streamed bars make new labels available.

Earlier samples are never reread. They are summarized by a quadratic approximation of their loss, the `Prior`, which
regularizes the weights as strongly as those samples would (an online Laplace approximation).
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY, OHLCV
from wickline.functions.bars import is_complete
from wickline.models.blocks import Block, Blocks
from wickline.models.history import (
    METRIC_SUMS_SIZE,
    Scores,
    decode,
    encode,
    compute_metric_sums,
)
from wickline.models.linear import (
    Fit,
    LinearModel,
    Prior,
    curvature,
    build_pooled_inputs,
    probabilities,
)
from wickline.models.linear_training import Task, fit_models
from wickline.models.registry import write_model
from wickline.operators.arrow import create_local_df
from wickline.operators.bars import deduplicate_bars
from wickline.operators.labels import TRAINING_LABELS, Labelling
from wickline.operators.lookup import join_lookup
from wickline.operators.samples import (
    SEQUENCE_LENGTH,
    Samples,
    build_causal_bar_samples,
)
from wickline.operators.splits import TEST, TRAIN
from wickline.operators.upsert import accepted_updates, unversioned, winning_versions
from wickline.sources.tables import BAR_UPDATES, PRICE_BARS
from wickline.storage import VersionedStore, checkpoint, read_bytes, write_bytes
from wickline.streaming.log import AppendLog
from wickline.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_REPORT_SCHEMA = """version int, n_samples bigint, n_passes int, loss_before double, accuracy_before double,
    loss double, accuracy double"""


def stream_model_refresh(
    spark: SparkSession,
    bars: str,
    updates: str,
    output: str,
    labelling: Labelling = TRAINING_LABELS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Train version 0 on the stored bars, then a new version for each micro-batch that yields newly labelled samples.

    Models are saved to `output`/model, so the latest version can score bars while the job runs, and `read_bar_store`
    returns the updated bars. Each sample is trained on once, as soon as new or backfilled bars complete its sequence
    and label. Corrections affect only the samples trained on afterwards.

    The model uses the five OHLCV columns, each scaled over a trailing window. Fitted scaling ranges and full-history
    indicators are avoided because their values would change for samples already used in training.
    """
    refresher = _ModelRefresher(spark, output, labelling)
    refresher.start(PRICE_BARS.read(spark, bars))
    run_stream(spark, BAR_UPDATES, updates, output, pace, refresher.process)
    return read_model_versions(spark, output)


def read_model_versions(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per model version, with its new sample count and metrics on them before and after training.

    The metrics before training are out-of-sample, so they measure the performance of the model in use at the time.
    """
    model_store = VersionedStore(spark, f"{output}/model")
    return spark.read.schema(_REPORT_SCHEMA).parquet(
        *(f"{model_store.path(version)}/report" for version in model_store.numbers())
    )


@dataclass(frozen=True)
class _ModelRefresher:
    spark: SparkSession
    output: str
    labelling: Labelling

    @property
    def store(self) -> AppendLog:
        # A bar with a zero close stays in its series but has no label, so it does not count towards sequence length.
        return AppendLog(
            self.spark,
            f"{self.output}/store",
            winning_versions,
            is_complete() & (F.col("close") != 0),
        )

    @property
    def learnt(self) -> AppendLog:
        """The log of sample keys (symbol and timestamp), recorded under the step that trained on them."""
        return AppendLog(self.spark, f"{self.output}/learnt")

    @property
    def models(self) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.output}/model")

    def start(self, bars: DataFrame) -> None:
        if not self.learnt.versions.has(0):
            self.store.append(0, unversioned(deduplicate_bars(bars)))
            samples = build_causal_bar_samples(
                self.store.read(), self.labelling, keep_last=True
            )
            self._learn(0, _assign_train_split(samples, samples.rows, F.lit(True)))
            self.learnt.append(0, _select_sample_keys(samples))

    def process(self, batch_df: DataFrame, step: int) -> None:
        incoming_bars = checkpoint(winning_versions(accepted_updates(batch_df)))
        self.store.append(step, incoming_bars)
        self._learn(step, self._newly_labelled(incoming_bars, step))

    def _newly_labelled(self, incoming_bars: DataFrame, step: int) -> Samples:
        """Build samples around the incoming bars and assign those not used by an earlier step to the train split."""
        # A bar can complete a label one horizon earlier, whose sequence and scaling window need further lookback. It
        # can also complete a sequence that ends after it, whose label needs another horizon of lookahead.
        horizon = self.labelling.horizon
        lookback = SEQUENCE_LENGTH - 1
        nearby_bars = self.store.before(step + 1).near(
            incoming_bars, n_earlier=horizon + 2 * lookback, n_later=lookback + horizon
        )
        samples = build_causal_bar_samples(
            checkpoint(nearby_bars), self.labelling, keep_last=True
        )
        new_keys = self.learnt.admit(
            step, _select_sample_keys(samples), BAR_KEY
        ).withColumn("is_new", F.lit(True))
        return _assign_train_split(
            samples,
            join_lookup(samples.rows, new_keys, BAR_KEY, "left", salt_by=None),
            F.col("is_new"),
        )

    def _learn(self, step: int, samples: Samples) -> None:
        """Train and save this step's model version, unless it is already committed or there is nothing to train on."""
        if self.models.has(step):
            return
        prior = self._prior()
        blocks = Blocks.of(samples).holding(TRAIN).stored()
        (fit,) = fit_models(blocks, [Task(OHLCV, prior=prior)])
        if fit is None:
            return
        prior_metric_sums, hessian = np.split(
            blocks.sum(partial(_compute_metrics_and_hessian, prior, fit)),
            [METRIC_SUMS_SIZE],
        )
        posterior = Prior(
            fit.best, prior.curvature + hessian.reshape(prior.curvature.shape)
        )
        history = fit.history
        prior_scores = Scores.of(prior_metric_sums, np.zeros(METRIC_SUMS_SIZE))
        report = {
            "version": step,
            "n_samples": history.n_train,
            "n_passes": len(history.passes),
            "loss_before": prior_scores.loss,
            "accuracy_before": prior_scores.accuracy,
            "loss": history.best.loss,
            "accuracy": history.best.accuracy,
        }
        with self.models.writing(step) as version_dir:
            write_model(
                self.spark,
                version_dir,
                LinearModel(OHLCV, self.labelling, fit.best, trailing_scale=True),
                history,
            )
            write_bytes(self.spark, f"{version_dir}/prior.npz", encode(vars(posterior)))
            create_local_df(self.spark, [report], _REPORT_SCHEMA).write.mode(
                "overwrite"
            ).parquet(f"{version_dir}/report")

    def _prior(self) -> Prior:
        latest_version = self.models.newest()
        if latest_version is None:
            return Prior.flat(len(OHLCV))
        return Prior(
            **decode(
                read_bytes(self.spark, f"{self.models.path(latest_version)}/prior.npz")
            )
        )


def _select_sample_keys(samples: Samples) -> DataFrame:
    return samples.rows.filter("seq_idx IS NOT NULL").select(*BAR_KEY)


def _assign_train_split(samples: Samples, df: DataFrame, is_train: Column) -> Samples:
    """Return `samples` with the rows of `df`, putting `is_train` rows in the train split. Training ignores the rest."""
    split_df = df.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))
    return replace(samples, rows=split_df.select(*samples.rows.columns))


def _compute_metrics_and_hessian(prior: Prior, fit: Fit, block: Block) -> np.ndarray:
    """Return the prior weights' metric sums on the new samples, concatenated with those samples' flattened Hessian."""
    is_new = block.in_split(TRAIN)
    inputs = build_pooled_inputs(block)[is_new]
    target = block["target"][is_new]
    sample_weights = fit.history.class_weights[target]
    prior_metric_sums = compute_metric_sums(
        probabilities(prior.weights, inputs), target, sample_weights
    )
    return np.concatenate(
        [
            prior_metric_sums,
            curvature(inputs, probabilities(fit.best, inputs), sample_weights).ravel(),
        ]
    )
