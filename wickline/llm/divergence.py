"""Audit how each source's term distribution diverges from the other sources and from its language overall.

A group is a (language, source) pair. Each term in the language's vocabulary gets a smoothed probability per group,
scaled by 10^9: p = 1 + floor(10^9 * (count + 1) / (total + vocabulary size)). The divergence of p from q is the
chi-square term floor((p - q)^2 / q). All arithmetic is exact.

Comparing two groups involves every term, even those that neither uses. The vocabulary is therefore sharded, and each
shard is sorted so that terms with equal counts are adjacent. Each group's column of counts is run-length encoded, and
pairs of columns are compared run by run rather than term by term. The pairwise comparison of sources is tiled, so the
work per task is bounded regardless of how many terms and sources a language has.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.buffers import releasing
from wickline.llm.expressions import text_or_empty
from wickline.llm.joins import get_shuffle_partitions
from wickline.llm.ranking import top_n_per_group
from wickline.llm.run_lengths import Runs, run_length_encode_columns
from wickline.llm.term_counts import term_counts
from wickline.operators.arrow import ColumnValues, map_groups
from wickline.operators.lookup import Lookup
from wickline.storage import materialize

SHARD_CELLS_SETTING = "spark.wickline.shardCells"
TILE_SOURCES_SETTING = "spark.wickline.tileSources"
SCALE = 10**9

_GROUP_KEY = ["lang", "source"]
_MIN_SHARD_CELLS, _MAX_SHARD_CELLS = 2**11, 2**19
_SHARDS_PER_TASK = 4
_TILE_SOURCES = 64
_COLUMN_SCHEMA = "lang string, shard bigint, number int, ends binary, counts binary"
_SUM_SCHEMA = "lang string, source string, item string, value bigint"


@dataclass(frozen=True)
class SourceProfiles:
    """Term counts for every (language, source) group in a corpus."""

    cells: DataFrame
    """One row per group and vocabulary `term` it uses, with the group's `count` and the language's `lang_count`."""
    groups: Lookup
    """Per-group statistics: source index `number`, `n_sources`, `mass`, `lang_mass` and the language's `n_cells`."""

    @classmethod
    def of(cls, docs: DataFrame, min_docs: int = 3) -> "SourceProfiles":
        """Build profiles from `term_counts`. A language's vocabulary is its terms in at least `min_docs` documents.

        A null text, language or source is treated as an empty string. Long texts are not truncated, and duplicate rows
        are each counted. Groups with no terms are still included.
        """
        texts = docs.select(
            *(text_or_empty(name).alias(name) for name in (*_GROUP_KEY, "text"))
        )
        term_window = Window.partitionBy("lang", "term")
        lang_totals = {
            "lang_count": F.sum("count").over(term_window),
            "n_docs": F.sum("n_docs").over(term_window),
        }
        vocab_counts = (
            term_counts(texts)
            .withColumns(lang_totals)
            .filter(F.col("n_docs") >= min_docs)
        )
        cells = materialize(vocab_counts.drop("n_docs"), "term-counts")

        counts = cells.select(*_GROUP_KEY, "count").unionByName(
            texts.select(*_GROUP_KEY), allowMissingColumns=True
        )
        totals = counts.groupBy(*_GROUP_KEY).agg(
            F.expr("coalesce(sum(count), 0) AS total"), F.expr("count(count) AS n")
        )
        vocab_sizes = cells.groupBy("lang").agg(F.count_distinct("term").alias("size"))
        groups = totals.join(vocab_sizes, "lang", "left").fillna({"size": 0})
        stats = groups.selectExpr(
            *_GROUP_KEY,
            "row_number() OVER (PARTITION BY lang ORDER BY source) - 1 AS number",
            "count(*) OVER (PARTITION BY lang) AS n_sources",
            "total + size AS mass",
            "sum(total) OVER (PARTITION BY lang) + size AS lang_mass",
            "sum(n) OVER (PARTITION BY lang) AS n_cells",
        )
        return cls(cells, Lookup.of(stats))

    def pair_divergences(self) -> DataFrame:
        """Return each group's divergence (`value`) from every other source (`item`) in the same language.

        `rank` orders by descending value, with ties in UTF-8 order. If the vocabulary is empty, every value is 0.
        """
        spark = self.cells.sparkSession
        tile_size = int(spark.conf.get(TILE_SOURCES_SETTING, str(_TILE_SOURCES)))
        stats = self.groups.select(*_GROUP_KEY, "number", "n_sources", "mass")
        columns = stats.join_to(
            self.run_length_columns(), ["lang", "number"], salt_by="shard"
        )
        tiles = columns.selectExpr(
            "*",
            f"number DIV {tile_size} AS tile",
            f"explode(sequence(0, (n_sources - 1) DIV {tile_size})) AS other",
        )
        tile_pairs = tiles.withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        keys = ["lang", "shard", "low", "high"]
        sums = map_groups(
            tile_pairs.repartition(get_shuffle_partitions(spark), *keys),
            keys,
            _partial_divergences,
            _SUM_SCHEMA,
        )
        pairs = sums.groupBy(*_GROUP_KEY, "item").agg(F.sum("value").alias("value"))
        rank_window = Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
        return pairs.withColumn("rank", F.row_number().over(rank_window))

    def overused_terms(self, n: int = 200) -> DataFrame:
        """Return each group's `n` most overrepresented terms versus its language, ranked as in `pair_divergences`."""
        cells = self.groups.select(*_GROUP_KEY, "mass", "lang_mass").join_to(
            self.cells, _GROUP_KEY, salt_by="term"
        )
        probs = cells.withColumns(
            {
                "p": _smoothed_share("count", "mass"),
                "q": _smoothed_share("lang_count", "lang_mass"),
            }
        )
        scored = probs.filter("p > q").selectExpr(
            *_GROUP_KEY, "term AS item", "(p - q) * (p - q) DIV q AS value"
        )
        return top_n_per_group(scored, _GROUP_KEY, [F.desc("value")], "item", n)

    def run_length_columns(self) -> DataFrame:
        """Return run-length encoded `ends` (int32) and `counts` (int64) per language, shard and source `number`."""
        spark = self.cells.sparkSession
        n_tasks = get_shuffle_partitions(spark)
        default_size = min(
            max(self.cells.count() // (n_tasks * _SHARDS_PER_TASK), _MIN_SHARD_CELLS),
            _MAX_SHARD_CELLS,
        )
        shard_size = int(spark.conf.get(SHARD_CELLS_SETTING, str(default_size)))

        stats = self.groups.select(*_GROUP_KEY, "number", "n_sources", "n_cells")
        shard_expr = f"pmod(xxhash64(term), ceil(n_cells / {shard_size})) AS shard"
        cells = stats.join_to(self.cells, _GROUP_KEY, salt_by="term")
        cells = cells.selectExpr(
            "lang", shard_expr, "n_sources", "term", "number", "count"
        )
        # Add a placeholder row with a null term so that a language with an empty vocabulary still gets one shard.
        placeholders = stats.frame.filter("n_cells = 0 AND number = 0").selectExpr(
            "lang", "0L AS shard", "n_sources"
        )
        shards = cells.unionByName(placeholders, allowMissingColumns=True).repartition(
            n_tasks, "lang", "shard"
        )
        return map_groups(
            shards,
            ["lang", "shard"],
            lambda rows: releasing(_encode_shard, rows),
            _COLUMN_SCHEMA,
        )


def audit_sources(docs: DataFrame, min_docs: int = 3, n_terms: int = 200) -> DataFrame:
    """Union `pair_divergences` (part `pair`) and `overused_terms` (part `term`). Empty input returns no rows."""
    profiles = SourceProfiles.of(docs, min_docs)
    pairs = profiles.pair_divergences().withColumn("part", F.lit("pair"))
    terms = profiles.overused_terms(n_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select(*_GROUP_KEY, "part", "item", "value", "rank")


def _smoothed_share(count: str, mass: str) -> Column:
    """Return the scaled, smoothed probability. Decimals are slow, so they are used only if int64 would overflow."""
    long_expr, decimal_expr = (
        f"{SCALE} * ({expr} + 1) DIV {mass}"
        for expr in (count, f"CAST({count} AS decimal(20, 0))")
    )
    return F.expr(f"1 + if({count} < {2**63 // SCALE}, {long_expr}, {decimal_expr})")


def _encode_shard(rows: pa.Table) -> ColumnValues:
    n_sources = rows["n_sources"][0].as_py()
    cells = rows.drop_null()
    term_ids = cells["term"].combine_chunks().dictionary_encode().indices
    matrix = (
        column.to_numpy().astype(np.int64)
        for column in (term_ids, cells["number"], cells["count"])
    )
    columns = run_length_encode_columns(*matrix, n_sources)
    return {
        "lang": pa.repeat(rows["lang"][0], n_sources),
        "shard": pa.repeat(rows["shard"][0], n_sources),
        "number": np.arange(n_sources),
        "ends": [runs.ends.astype("<i4").tobytes() for runs in columns],
        "counts": [runs.values.astype("<i8").tobytes() for runs in columns],
    }


def _partial_divergences(meeting: pa.Table) -> ColumnValues | None:
    """Compute one shard's partial divergences in both directions, for source pairs within a tile or across two."""
    tiles: dict[int, list[tuple[str, Runs]]] = {}
    for column in meeting.select(
        ["tile", "source", "ends", "counts", "mass"]
    ).to_pylist():
        counts, inverse_indices = np.unique(
            np.frombuffer(column["counts"], "<i8"), return_inverse=True
        )
        probs = np.array(
            [1 + SCALE * (count + 1) // column["mass"] for count in counts.tolist()],
            np.int64,
        )
        runs = Runs(np.frombuffer(column["ends"], "<i4"), probs[inverse_indices])
        tiles.setdefault(column["tile"], []).append((column["source"], runs))

    pairs = (
        product(*tiles.values()) if len(tiles) > 1 else combinations(*tiles.values(), 2)
    )
    sums = []
    for (source, source_runs), (other, other_runs) in pairs:
        lengths, p, q = source_runs.intersect(other_runs)
        # A group's scaled probabilities sum to about 10^9, so these sums stay well below 2^63.
        squared_diffs = (p - q) ** 2
        sums += [
            (source, other, lengths @ (squared_diffs // q)),
            (other, source, lengths @ (squared_diffs // p)),
        ]
    if not sums:
        return None
    return {"lang": pa.repeat(meeting["lang"][0], len(sums))} | dict(
        zip(("source", "item", "value"), zip(*sums))
    )
