"""Append-only Parquet tables for streaming jobs, where each micro-batch writes only its changes.

Step N of a job writes version N using only its input and earlier versions. Replay after a restart is therefore
idempotent: the step either finds its version committed or rewrites the same rows, with no data loss or duplicates.

Rows may arrive arbitrarily late, so no watermark could safely evict anything from Spark's state store. Keeping history
in tables instead leaves the executors stateless. Tables are partitioned by period, and a step reads only the partitions
that contain its rows or their neighbours, which it finds through an index of each symbol's periods.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.columns import BAR_KEY
from wickline.errors import MissingInputError
from wickline.operators.bars import top_n_bars_by_time
from wickline.operators.latest import latest_per_key
from wickline.operators.lookup import Lookup
from wickline.periods import (
    PERIOD,
    day_number,
    list_periods,
    period_number,
    read_periods,
    write_periods,
)
from wickline.storage import VersionedStore, checkpoint

_STEP = "_step"
_DAY = "_day"
_SYMBOL_PERIOD_KEY = ["symbol", PERIOD]

# Tiered compaction: every 16th version compacts the previous 15, every 256th the previous 255, and so on. Readers open
# only a few dozen versions however long the job has run, and each row is rewritten only a few times.
_MERGE_EVERY = 16


def newest_per_bar(rows: DataFrame) -> DataFrame:
    """Return the row from the latest step for each bar. For use as `AppendLog.combine`."""
    return latest_per_key(rows, BAR_KEY, [_STEP])


def newest_per_symbol(rows: DataFrame) -> DataFrame:
    """Return the row from the latest step for each symbol. For use as `AppendLog.combine`."""
    return latest_per_key(rows, ["symbol"], [_STEP])


@dataclass(frozen=True)
class AppendLog:
    """An append-only log of rows with `symbol` and `ts`, written by steps 1, 2, ... Step 0 may hold an initial load."""

    spark: SparkSession
    path: str
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    """Merges rows from multiple steps into their current state. Must be safe to reapply to its own output."""
    is_neighbour: Column | None = None
    """Predicate for the rows that `Past.near` counts as neighbours. The period index is written only if this is set."""
    regroup: bool = True
    """See `write_periods`. Compacted versions are always repartitioned to merge small files."""

    @property
    def versions(self) -> VersionedStore:
        return VersionedStore(self.spark, self.path)

    def append(self, step: int, rows: DataFrame) -> None:
        """Write a step's combined rows unless already committed. Every step must append, even if `rows` is empty."""
        if self.versions.has(step):
            return
        rows = rows.withColumn(_STEP, F.lit(step))
        if versions_to_compact := list(
            _iter_covering_versions(step - _count_steps_in_version(step) + 1, step - 1)
        ):
            rows = self.combine(
                rows.unionByName(Past(self, versions_to_compact).scan().drop(_DAY))
            )
            rows = (
                rows if _STEP in rows.columns else rows.withColumn(_STEP, F.lit(step))
            )
        with self.versions.writing(step) as version_dir:
            # An integer day column gets Parquet statistics regardless of the session's output timestamp type.
            write_periods(
                rows.withColumn(_DAY, day_number()),
                f"{version_dir}/rows",
                self.regroup or bool(versions_to_compact),
            )
            if self.is_neighbour is not None:
                period_groups = (
                    Past(self, [step])
                    .scan()
                    .groupBy("symbol", period_number().alias(PERIOD))
                )
                index = period_groups.agg(
                    F.count("*").alias("n_rows"),
                    F.count_if(self.is_neighbour).alias("n_neighbours"),
                )
                index.write.mode("overwrite").parquet(f"{version_dir}/index")

    def read(self) -> DataFrame:
        """Read the table as of the latest committed step."""
        step = self.versions.newest()
        if step is None:
            raise MissingInputError(f"No streaming result at {self.path}.")
        snapshot = self.before(step + 1)
        return (
            self.combine(snapshot.scan())
            if len(snapshot.numbers) > 1
            else snapshot.scan()
        ).drop(_STEP, _DAY)

    def before(self, step: int) -> "Past | None":
        """Return a snapshot of the log before `step`, or None if there are no earlier steps."""
        versions = list(
            _iter_covering_versions(0 if self.versions.has(0) else 1, step - 1)
        )
        return Past(self, versions) if versions else None

    def admit(self, step: int, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate by `keys` within the batch and against earlier steps, then append and return the new rows."""
        snapshot = self.before(step)
        deduplicated_df = rows.dropDuplicates(list(keys))
        self.append(
            step,
            (
                deduplicated_df
                if snapshot is None
                else snapshot.unseen(deduplicated_df, keys)
            ),
        )
        return self.added_by(step)

    def added_by(self, step: int) -> DataFrame:
        """Read the rows written by a committed step."""
        return Past(self, [step]).scan().filter(F.col(_STEP) == step).drop(_STEP, _DAY)


@dataclass(frozen=True)
class Past:
    """A read-only view of selected log versions, with support for partition pruning."""

    log: AppendLog
    numbers: Sequence[int]

    def scan(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the given periods, or all periods by default, without applying `combine`."""
        spark, paths = self.log.spark, self._paths("rows")
        partitions = [
            (path, period) for path in paths for period in list_periods(spark, path)
        ]
        return read_periods(
            spark,
            paths[0],
            [
                partition
                for partition in partitions
                if periods is None or partition[1] in periods
            ],
        )

    def unseen(self, incoming_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the incoming rows with new keys. Duplicates share a timestamp, so only matching days are scanned."""
        incoming_df = checkpoint(incoming_df)
        days, periods = incoming_df.agg(
            F.collect_set(day_number()), F.collect_set(period_number())
        ).first()
        existing_df = self.scan(periods).filter(
            f"{_DAY} IN ({', '.join(map(str, days)) or 'NULL'})"
        )
        return incoming_df.join(existing_df.select(*keys), list(keys), "left_anti")

    def of_symbols(self, symbols: DataFrame) -> DataFrame:
        """Read the combined rows for the given symbols."""
        return self._combined(
            self.scan().join(symbols.select("symbol"), "symbol", "left_semi")
        )

    def near(
        self, anchors: DataFrame, n_earlier: int, n_later: int | None
    ) -> DataFrame:
        """Read the combined rows of the whole periods surrounding each `symbol` and `ts` in `anchors`.

        The periods cover `n_earlier` preceding and `n_later` following neighbours, or all following rows if `n_later`
        is None. The returned series has gaps between anchors that are far apart.
        """
        period_lookup = Lookup.of(self._periods_near(anchors, n_earlier, n_later))
        periods = period_lookup.frame.agg(F.collect_set(PERIOD)).first()[0]
        rows = period_lookup.join_to(
            self.scan(periods).withColumn(PERIOD, period_number()),
            _SYMBOL_PERIOD_KEY,
            "left_semi",
        )
        return self._combined(rows.drop(PERIOD))

    def around(self, anchors: DataFrame, reach: int) -> DataFrame:
        """Like `near`, but trim the rows outside each period's anchor range.

        Only the first and last `reach` rows are kept on each side of the range, and in periods without anchors.
        """
        anchor_ranges = anchors.groupBy("symbol", period_number().alias(PERIOD))
        anchor_ranges = Lookup.of(
            anchor_ranges.agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
        )
        nearby_rows = self.near(anchors, reach, reach)
        rows = anchor_ranges.join_to(
            nearby_rows.withColumn(PERIOD, period_number()), _SYMBOL_PERIOD_KEY, "left"
        )
        out_of_range = rows.filter(
            "(ts BETWEEN _first AND _last) IS NOT TRUE"
        ).withColumn("_side", F.expr("ts > _last"))
        boundary_dfs = [
            top_n_bars_by_time(
                out_of_range, reach, direction, by=[*_SYMBOL_PERIOD_KEY, "_side"]
            )
            for direction in ("ASC", "DESC")
        ]
        dfs = (
            df.select(*nearby_rows.columns)
            for df in (*boundary_dfs, rows.filter("ts BETWEEN _first AND _last"))
        )
        return reduce(DataFrame.union, dfs).dropDuplicates(list(BAR_KEY))

    def _periods_near(
        self, anchors: DataFrame, n_earlier: int, n_later: int | None
    ) -> DataFrame:
        """Return each symbol's anchor periods, plus the periods needed to cover the requested neighbour counts."""
        anchor_periods = anchors.select(
            "symbol", period_number().alias(PERIOD), F.lit(True).alias("is_marked")
        ).distinct()
        index = self.log.spark.read.parquet(*self._paths("index")).join(
            anchor_periods.select("symbol"), "symbol", "left_semi"
        )
        # Versions may duplicate or invalidate each other's rows, so this count is a lower bound for the period.
        min_neighbours = F.expr(
            "greatest(max(n_neighbours) - sum(n_rows - n_neighbours), 0) AS n"
        )
        period_groups = index.unionByName(
            anchor_periods, allowMissingColumns=True
        ).groupBy(*_SYMBOL_PERIOD_KEY)
        asc_window, desc_window = (
            Window.partitionBy("symbol").orderBy(order(PERIOD))
            for order in (F.asc, F.desc)
        )
        period_counts = period_groups.agg(
            min_neighbours, F.bool_or("is_marked").alias("is_marked")
        )
        period_offsets = period_counts.withColumn(
            "end", F.sum("n").over(asc_window)
        ).withColumn("start", F.expr("end - n"))
        rows_until_anchor = F.min(F.expr("if(is_marked, start, NULL)")).over(
            desc_window
        ) - F.col("end")
        rows_since_anchor = F.col("start") - F.max(
            F.expr("if(is_marked, end, NULL)")
        ).over(asc_window)
        is_near = (rows_until_anchor < n_earlier) | (
            rows_since_anchor.isNotNull()
            if n_later is None
            else rows_since_anchor < n_later
        )
        return (
            period_offsets.withColumn("is_near", is_near)
            .filter("is_near OR is_marked")
            .select(*_SYMBOL_PERIOD_KEY)
        )

    def _paths(self, table: str) -> list[str]:
        return [
            f"{self.log.versions.path(version)}/{table}" for version in self.numbers
        ]

    def _combined(self, rows: DataFrame) -> DataFrame:
        # A single version needs no merging, since its rows were combined before being written.
        return (self.log.combine(rows) if len(self.numbers) > 1 else rows).drop(
            _STEP, _DAY
        )


def _count_steps_in_version(step: int) -> int:
    """Return the number of steps covered by this step's version after compaction."""
    n_steps = 1
    while step and step % (n_steps * _MERGE_EVERY) == 0:
        n_steps *= _MERGE_EVERY
    return n_steps


def _iter_covering_versions(first: int, last: int) -> Iterator[int]:
    """Yield the versions that together cover steps `first` through `last`, in descending order."""
    while last >= first:
        yield last
        last -= _count_steps_in_version(last)
