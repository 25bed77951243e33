"""Exponential moving averages over whole series, computed as a prefix scan of affine maps in Spark SQL.

Each row maps the previous average to `decay * average + input`. These maps compose, so they can be scanned level by
level (Blelloch, "Prefix Sums and Their Applications", 1990):

1. Within a block of rows, each input is weighted by its decay to the end of the block. The running sum of the weighted
   inputs, divided by the current row's weight, is the average for a block starting from zero. Block size is limited
   to keep the weights far from underflow, and no weight exceeds 1, so nothing overflows.
2. Within a segment, each block adds the decayed totals of the preceding blocks.
3. A segment's final state is `transition_matrix @ initial_state + contribution`. A first pass over the long series
   computes the contributions, and a fold over these few rows yields each segment's initial state, which is combined
   with its first input. Unsplit series skip this level.

The last two levels look back until the weights underflow to zero in double precision, so no history is truncated.
"""

import math
from collections import ChainMap
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.segments import (
    UNBOUNDED_FRAME,
    IS_OWNED,
    ROW_INDEX,
    SEGMENT_ID,
    CUMULATIVE_FRAME,
    Formulas,
    Segments,
    over,
)

INITIAL_STATE = "_resume_state"

_POSITION = "_place"
# Weights within a block never fall below 2^-512. The smallest positive double is 2^-1074.
_BLOCK_BITS = 512
_UNDERFLOW_BITS = 1075


@dataclass(frozen=True)
class ExponentialAverage:
    """Exponential moving average of `source` (a column or an earlier average), less the earlier average `minus` if set.

    Inputs begin at row `first_row`. The average is seeded with the simple mean of the first `seed_rows` inputs,
    or with zero if `seed_rows` is 0. Rows before the seed is complete hold intermediate values.
    """

    name: str
    source: str
    alpha: float
    first_row: int = 0
    seed_rows: int = 0
    minus: str | None = None

    @property
    def warm_up(self) -> int:
        """Index of the first row whose input has weight `alpha`."""
        return self.first_row + self.seed_rows

    @property
    def inputs(self) -> tuple[str, ...]:
        """The columns and averages that this average depends on."""
        return (self.source,) if self.minus is None else (self.source, self.minus)

    @property
    def decay(self) -> float:
        """The factor applied to the previous average on each row."""
        return 1 - self.alpha

    @property
    def memory(self) -> int:
        """The number of rows after which an input's weight underflows to zero."""
        return math.ceil(_UNDERFLOW_BITS * self._half_life)

    @property
    def block_rows(self) -> int:
        """The block size in rows. It is a power of two, so the blocks of all averages nest and share one sort."""
        return 2 ** int(math.log2(max(_BLOCK_BITS * self._half_life, 1)))

    @property
    def _half_life(self) -> float:
        return -1 / math.log2(self.decay) if self.decay else 0.0

    def layers(self, series: Segments, initial_value: str) -> tuple[Formulas, Formulas]:
        """Return the SQL expressions for the per-block sums and for the average.

        `initial_value` is an expression for the previous average on rows that have an initial state.
        """
        decay = _double_literal(self.decay)
        block_size = self.block_rows
        input_expr = f"({' - '.join(self.inputs)})"
        contribution = f"""coalesce({decay} * {initial_value}, 0) + CASE
            WHEN NOT {IS_OWNED} OR {ROW_INDEX} < {self.first_row} THEN 0
            WHEN {ROW_INDEX} >= {self.warm_up} THEN {_double_literal(self.alpha)} * {input_expr}
            ELSE {input_expr} / {max(self.seed_rows, 1)} / pow({decay}, {self.warm_up - 1} - {ROW_INDEX}) END"""
        weight = f"pow({decay}, {block_size - 1} - {_POSITION} % {block_size})"

        depth = (
            series.order.index(_block_column(block_size)) + 1
            if _block_column(block_size) in series.order
            else 0
        )
        block_keys = (*series.keys, *series.order[:depth])
        order = series.order[depth:]
        running_sum_col = f"{self.name}_so_far"
        total_col = f"{self.name}_total"
        sum_exprs = {
            running_sum_col: f"sum(({contribution}) * {weight}) {over(block_keys, order, CUMULATIVE_FRAME)}"
        }
        average_expr = f"{running_sum_col} / {weight}"
        if n_prior_blocks := min(
            math.ceil(self.memory / block_size), (series.most_rows - 1) // block_size
        ):
            sum_exprs[total_col] = (
                f"sum(({contribution}) * {weight}) {over(block_keys, order, UNBOUNDED_FRAME)}"
            )
            decayed_totals = (
                f"{_double_literal(self.decay ** (i * block_size))} * lag({total_col}, {(i + 1) * block_size}, 0D) {series.over()}"
                for i in range(n_prior_blocks)
            )
            average_expr += f" + {_double_literal(self.decay**block_size)} / {weight} * ({' + '.join(decayed_totals)})"
        return sum_exprs, {self.name: average_expr}


@dataclass(frozen=True)
class LatchedAverage:
    """An average sampled at `first_row` and at each later row with a nonzero `trigger`, and forward-filled in between."""

    name: str
    source: str
    trigger: str
    first_row: int

    @property
    def warm_up(self) -> int:
        """Index of the first row whose value may be forward-filled."""
        return self.first_row + 1

    @property
    def inputs(self) -> tuple[str, ...]:
        """The source average and trigger column that this value depends on."""
        return self.source, self.trigger

    @property
    def fires(self) -> str:
        """SQL predicate for the rows that update the value."""
        return (
            f"({IS_OWNED} AND ({ROW_INDEX} <= {self.first_row} OR {self.trigger} != 0))"
        )

    def layers(self, series: Segments, initial_value: str) -> tuple[Formulas, Formulas]:
        """Return an empty mapping of block sums and the SQL expression for the latched value.

        `initial_value` is an expression for the previous value on rows that have an initial state.
        """
        update_expr = f"if({self.fires}, {self.source}, {initial_value})"
        return {}, {
            self.name: f"last({update_expr}, true) {over(series.keys, series.order, CUMULATIVE_FRAME)}"
        }


Recurrence = ExponentialAverage | LatchedAverage


def apply_recurrences(series: Segments, recurrences: Sequence[Recurrence]) -> Segments:
    """Add one column per recurrence. The values are only valid on owned rows.

    To resume from saved state, put the saved values, in the order of `recurrences`, into the array column
    `INITIAL_STATE` on the first owned row of each series.
    """
    if INITIAL_STATE not in series.frame.columns:
        series = series.with_formulas({INITIAL_STATE: "CAST(NULL AS array<double>)"})
    if series.is_cut:
        predecessors = replace(
            series, frame=series.frame.filter(series.has_successor())
        )
        series = series.with_facts(
            _compute_initial_states(
                _scan_within_segments(predecessors, recurrences), recurrences
            )
        )
        series = series.with_columns(
            {
                INITIAL_STATE: F.expr(
                    f"if({ROW_INDEX} = _opening_row, _opening, {INITIAL_STATE})"
                )
            }
        )
    return _scan_within_segments(series, recurrences)


def _scan_within_segments(
    series: Segments, recurrences: Sequence[Recurrence]
) -> Segments:
    """Evaluate the recurrences independently per segment, starting from its `INITIAL_STATE`, or from zeros if unset."""
    block_sizes = sorted(
        {average.block_rows for average in _filter_averages(recurrences)}, reverse=True
    )
    block_exprs = {
        _block_column(size): f"{_POSITION} DIV {size}"
        for size in block_sizes
        if size < series.most_rows
    }
    series = series.with_formulas(
        {_POSITION: f"row_number() {series.over()} - 1"}
    ).with_formulas(block_exprs)
    series = replace(series, order=(*block_exprs, *series.order))
    for stage in _group_into_stages(recurrences):
        layers = (
            recurrence.layers(
                series, f"{INITIAL_STATE}[{recurrences.index(recurrence)}]"
            )
            for recurrence in stage
        )
        for formulas in zip(*layers):
            series = series.with_formulas(ChainMap(*formulas))
    return series


def _group_into_stages(recurrences: Sequence[Recurrence]) -> Iterator[list[Recurrence]]:
    """Yield the recurrences in topological order, grouped into stages that depend only on earlier stages."""
    pending = {recurrence.name: recurrence for recurrence in recurrences}
    while ready := [
        name
        for name, recurrence in pending.items()
        if pending.keys().isdisjoint(recurrence.inputs)
    ]:
        yield [pending.pop(name) for name in ready]


def _compute_initial_states(
    predecessors: Segments, recurrences: Sequence[Recurrence]
) -> DataFrame:
    """Given independently scanned segments, compute the initial state and first row index of each one's successor."""
    averages = _filter_averages(recurrences)
    latches = [
        recurrence
        for recurrence in recurrences
        if isinstance(recurrence, LatchedAverage)
    ]
    last_values = (
        f"max_by({recurrence.name}, {ROW_INDEX}) AS {recurrence.name}"
        for recurrence in recurrences
    )
    step_counts = (
        f"max(if({latch.fires}, {ROW_INDEX}, NULL)) - min({ROW_INDEX}) + 1 AS {latch.name}_steps"
        for latch in latches
    )
    summaries = predecessors.own_rows().groupBy(*predecessors.keys)
    summaries = summaries.agg(
        *map(
            F.expr,
            (f"max({ROW_INDEX}) + 1 AS _opening_row", *last_values, *step_counts),
        )
    )

    lookback_segments = math.ceil(
        max(average.memory for average in averages) / predecessors.size
    )
    contributions = f"array({', '.join(average.name for average in averages)})"
    recent_contributions = f"collect_list({contributions}) {over(predecessors.by, [SEGMENT_ID], f'ROWS {lookback_segments} PRECEDING')}"
    transition_exprs = (
        " + ".join(
            [
                f"added[{i}]",
                *(
                    f"{_double_literal(coeff)} * before[{j}]"
                    for j, coeff in enumerate(row)
                    if coeff
                ),
            ]
        )
        for i, row in enumerate(_compute_transition_matrix(averages, predecessors.size))
    )
    fold_expr = f"aggregate({recent_contributions}, array_repeat(0D, {len(averages)}), (before, added) -> array({', '.join(transition_exprs)}))"
    final_states = summaries.selectExpr("*", f"{fold_expr} AS _closing")

    state_exprs = {average.name: f"_closing[{i}]" for i, average in enumerate(averages)}
    decays = {average.name: _double_literal(average.decay) for average in averages}
    latch_updates = {}
    for latch in latches:
        initial_state = (
            f"lag({state_exprs[latch.source]}) {over(predecessors.by, [SEGMENT_ID])}"
        )
        decayed_state = (
            f"pow({decays[latch.source]}, {latch.name}_steps) * {initial_state}"
        )
        latch_updates[latch.name] = F.expr(
            f"{latch.name} + coalesce({decayed_state}, 0)"
        )
        state_exprs[latch.name] = (
            f"last({latch.name}, true) {over(predecessors.by, [SEGMENT_ID], CUMULATIVE_FRAME)}"
        )
    initial_state = f"array({', '.join(state_exprs[recurrence.name] for recurrence in recurrences)}) AS _opening"
    states_df = final_states.withColumns(latch_updates).selectExpr(
        *predecessors.keys, "_opening_row", initial_state
    )
    return states_df.withColumn(SEGMENT_ID, F.col(SEGMENT_ID) + 1)


def _compute_transition_matrix(
    averages: Sequence[ExponentialAverage], n_rows: int
) -> np.ndarray:
    """Return the transition matrix that advances a state by `n_rows` rows with no new input."""
    index_by_name = {average.name: i for i, average in enumerate(averages)}
    step_matrix = np.diag([average.decay for average in averages])
    for i, average in enumerate(averages):
        for name, sign in zip(average.inputs, (1, -1)):
            if name in index_by_name:
                step_matrix[i] += (
                    sign * average.alpha * step_matrix[index_by_name[name]]
                )
    return np.linalg.matrix_power(step_matrix, n_rows)


def _filter_averages(recurrences: Sequence[Recurrence]) -> list[ExponentialAverage]:
    return [
        recurrence
        for recurrence in recurrences
        if isinstance(recurrence, ExponentialAverage)
    ]


def _block_column(size: int) -> str:
    return f"_block_{size}"


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"
