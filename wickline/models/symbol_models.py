"""Per-symbol linear models. The models are stored in a DataFrame, so they scale to any number of symbols."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.classes import CLASSES
from wickline.models.blocks import Block, Blocks, unpack
from wickline.models.history import count_classes, decode, encode
from wickline.models.linear import Fit, build_pooled_inputs, probabilities
from wickline.models.linear_training import by_split
from wickline.models.sums import sum_vectors_by_key, tree_reduce_vectors
from wickline.operators.arrow import ColumnValues, map_groups, sort_table_by
from wickline.operators.lookup import Lookup
from wickline.operators.samples import ROWS_PER_BLOCK
from wickline.operators.segments import SEGMENT_ID, SERIES_ROWS
from wickline.storage import checkpoint

MODEL_SCHEMA = """symbol string, n_train bigint, n_passes int, best_step int,
    class_weights array<double>, weights array<double>"""

# Series with at most this many feature values (tens of megabytes of model inputs) are fitted in a single task.
MAX_LOCAL_FIT_VALUES = 1_000_000

_BLOCKS_PER_RUN = 32
_FIT_SCHEMA = f"{MODEL_SCHEMA}, is_decided boolean, state binary"


def fit_symbol_models(
    blocks: Blocks, local_fit_values: int = MAX_LOCAL_FIT_VALUES
) -> DataFrame:
    """Fit a model for each symbol that has training samples and return one row each with its best weights.

    Short series are trained within a single task. Long series stay distributed and are trained together, with
    each pass running as Spark jobs. Both paths produce the same model.
    """
    is_short = F.col(SERIES_ROWS) * len(blocks.features) <= local_fit_values
    fits = map_groups(
        blocks.frame.filter(is_short), ["symbol"], _fit_in_task, _FIT_SCHEMA
    )
    long_series = blocks.frame.filter(~is_short)
    if not long_series.isEmpty():
        fits = fits.unionByName(_fit_distributed(replace(blocks, frame=long_series)))
    return fits.drop("is_decided", "state")


def score_with_symbol_models(blocks: Blocks, models: DataFrame) -> DataFrame:
    """Score each sample with its symbol's model. Symbols without a model are dropped."""
    weights = Lookup.of(models.select("symbol", "weights"))
    blocks_with_weights = replace(
        blocks, frame=_join_blocks_by_symbol(blocks.frame, weights)
    )
    return blocks_with_weights.score(
        lambda block: probabilities(
            np.array(block.fact("weights")), build_pooled_inputs(block)
        )
    )


def _join_blocks_by_symbol(blocks: DataFrame, lookup: Lookup) -> DataFrame:
    return lookup.join_to(
        blocks, ["symbol"], salt_by=SEGMENT_ID, row_weight=ROWS_PER_BLOCK
    )


def _fit_in_task(series: pa.Table) -> ColumnValues | None:
    blocks = list(unpack(sort_table_by(series, SEGMENT_ID).to_batches()))
    block_arrays = [
        (build_pooled_inputs(block), block["target"], *by_split(block))
        for block in blocks
    ]
    inputs, target, train_mask, val_mask = map(np.concatenate, zip(*block_arrays))
    if not train_mask.any():
        return None
    fit = Fit.start(
        count_classes(target, train_mask, val_mask), blocks[0].values.shape[1]
    )
    while not fit.is_decided:
        fit = fit.advance(fit.measure(inputs, target, train_mask, val_mask))
    return _fit_to_row(series, fit)


def _fit_distributed(blocks: Blocks) -> DataFrame:
    """Train across the cluster. Each pass joins active fits to their blocks and updates them from summed statistics."""
    n_features = len(blocks.features)

    def sum_class_counts(series: Iterable[Block]) -> np.ndarray:
        return sum(count_classes(block["target"], *by_split(block)) for block in series)

    def sum_fit_stats(series: Iterable[Block]) -> np.ndarray:
        fit, sums = None, 0
        for block in series:
            fit = fit or Fit.from_state(decode(block.fact("state")))
            sums += fit.measure(
                build_pooled_inputs(block), block["target"], *by_split(block)
            )
        return sums

    def init_fit(row: pa.Table) -> ColumnValues | None:
        counts = (
            np.frombuffer(row["vector"][0].as_buffer())
            .astype(np.int64)
            .reshape(2, len(CLASSES))
        )
        return (
            _fit_to_row(row, Fit.start(counts, n_features)) if counts[0].any() else None
        )

    def update_fit(row: pa.Table) -> ColumnValues:
        fit = Fit.from_state(decode(row["state"][0].as_py()))
        return _fit_to_row(
            row,
            (
                fit
                if fit.is_decided
                else fit.advance(np.frombuffer(row["vector"][0].as_buffer()))
            ),
        )

    # Colocate consecutive blocks of a symbol so that each task has few partial sums to shuffle.
    partitioned = blocks.frame.repartition(
        blocks.n_partitions, "symbol", F.expr(f"{SEGMENT_ID} DIV {_BLOCKS_PER_RUN}")
    )
    partitioned = checkpoint(partitioned.sortWithinPartitions("symbol", SEGMENT_ID))
    fits = map_groups(
        _sum_per_symbol(partitioned, sum_class_counts, blocks.n_partitions),
        ["symbol"],
        init_fit,
        _FIT_SCHEMA,
    )
    while True:
        fits = checkpoint(fits)
        active_fits = Lookup.of(fits.filter("NOT is_decided").select("symbol", "state"))
        if active_fits.is_empty:
            return fits
        sums = _sum_per_symbol(
            _join_blocks_by_symbol(partitioned, active_fits),
            sum_fit_stats,
            blocks.n_partitions,
        )
        fits_with_sums = fits.select("symbol", "state").join(
            sums.hint("merge"), "symbol", "left"
        )
        fits = map_groups(fits_with_sums, ["symbol"], update_fit, _FIT_SCHEMA)


def _sum_per_symbol(
    blocks: DataFrame,
    aggregate_fn: Callable[[Iterable[Block]], np.ndarray],
    n_partitions: int,
) -> DataFrame:
    """Apply `aggregate_fn` to each symbol's consecutive blocks within a partition, then sum the results per symbol."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for symbol, series in groupby(
            unpack(batches), key=lambda block: block.fact("symbol")
        ):
            yield pa.record_batch(
                {
                    "symbol": [symbol],
                    "vector": [aggregate_fn(series).astype(np.float64).tobytes()],
                }
            )

    partial_sums = blocks.mapInArrow(
        aggregate_partition, "symbol string, vector binary"
    )
    return sum_vectors_by_key(
        tree_reduce_vectors(partial_sums, ["symbol"], n_partitions), ["symbol"]
    )


def _fit_to_row(source: pa.Table, fit: Fit) -> ColumnValues:
    history = fit.history
    return {
        "symbol": source["symbol"][:1],
        "n_train": [history.n_train],
        "n_passes": [len(history.passes)],
        "best_step": [history.best_step],
        "class_weights": [history.class_weights],
        "weights": [fit.best],
        "is_decided": [fit.is_decided],
        "state": [encode(fit.to_state())],
    }
