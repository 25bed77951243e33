"""Exact, size-aware Jaccard similarity self-join on word shingles (Deng, Tao and Li, 2018).

Identical sets are deduplicated first. Each remaining set is then indexed by its prefix of rarest shingles: a *small*
set under every fixed-size subset of the prefix, a *large* set under each individual shingle. The size boundary between
them minimises the estimated cost. Sets that meet the similarity threshold always share a key.

Posting lists are never expanded into pairs. Lists that begin with the same set form a *candidate group* (or
neighbourhood), to which each member is shuffled once, and a task counts overlaps using an inverted index. A group that
is too large for one task is split into *blocks* (`tile` in column names) that are compared pairwise. When only
connected components are needed, sets already known to be connected are not compared again, so the cost of a large
near-duplicate cluster is linear in its size. The posting lists of a large group that stays disconnected are split by
progressively larger subsets; see `loose_families`.

All functions here lowercase ASCII letters and tokenize on ASCII whitespace. A text shorter than the shingle size
yields one shingle. A null or blank text yields none and matches nothing; a row with a null `doc_id` also matches
nothing. Rows with the same `doc_id` are one graph node. Empty input gives an empty result. A very long text is
processed whole by one task, and its set counts as several when sizing blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.components import connected_components
from wickline.llm.joins import filter_by_keys, skew_join_groups
from wickline.llm.loose_families import split_candidate_groups, compress_shingle_sets
from wickline.llm.shingles import SimilarityConfig, build_shingle_sets
from wickline.operators.arrow import ColumnValues, map_groups, sort_table_by
from wickline.operators.lookup import Lookup
from wickline.storage import checkpoint, checkpoint_with_metrics, materialize

TILE_SETS_SETTING = "spark.wickline.tileSets"

DEFAULT_SIMILARITY = SimilarityConfig()

# Target number of sets per block. A set with more than `_TILE_SET_SHINGLES` shingles counts as several.
_TILE_SETS = 512
_TILE_SET_SHINGLES = 1024

# A candidate group is loosely connected if more than this many blocks lie outside its largest known component.
_LOOSE_TILES = 3

# Cost model, in shuffled rows; a subset costs one. A single shingle is less selective than a subset, so it tends to
# add a candidate group too. Its posting list entries are scanned in memory, which is about 100 times faster.
_POSTING_COST = 2.0
_LIST_ENTRY_COST = 0.01
_MAX_LIGHT_SHINGLES = 1024


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    size_boundary: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) per input row.

    Sets of up to `size_boundary` shingles are treated as small. The boundary affects only performance, and by default
    is chosen by the cost model.
    """
    join = _Join.of(docs, similarity, size_boundary)
    with_components = join.documents.join(join.components(), "doc_id", "left")
    return with_components.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    size_boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the exact duplicates of each set.

    A set is identified by its smallest `doc_id`. The first DataFrame has `doc_id` < `other_id` for each similar pair;
    the second has `doc_id` and `original_id` for each additional document with the same set.
    """
    join = _Join.of(docs, similarity, size_boundary)
    block_pairs = _build_block_pairs(join.members.withColumn("is_core", F.lit(False)))
    return join.compare(block_pairs, _all_edges).distinct(), join.copies.distinct()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`. Rows with a null id are kept.

    If several rows share that id, keep the one whose JSON serialisation sorts first.
    """
    groups = near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy(
        "doc_id", F.expr("doc_id = component_id AS stays")
    ).count()
    duplicate_ids = Lookup.of(id_counts.filter("NOT stays OR count > 1").drop("count"))
    join_keys = {"doc_id": F.col("doc_id")}
    unique_docs = filter_by_keys(docs, duplicate_ids, join_keys, "left_anti")
    repeated_ids = Lookup.of(duplicate_ids.frame.filter("stays"))
    if repeated_ids.is_empty:
        return unique_docs
    first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    return unique_docs.union(
        filter_by_keys(docs, repeated_ids, join_keys, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the cost-minimising set size up to which to enumerate subsets instead of scanning posting lists."""
    subset_cost = F.expr("n_prefix * (n_prefix + 1) / 2")
    scan_cost = F.col("n_prefix") * _POSTING_COST + F.col("n_listed") * _LIST_ENTRY_COST
    by_size = sets.filter(F.col("n_shingles") <= _MAX_LIGHT_SHINGLES).groupBy(
        "n_shingles"
    )
    sizes, cost_deltas = zip(
        (0, 0.0), *sorted(by_size.agg(F.sum(subset_cost - scan_cost)).collect())
    )
    return min(zip(accumulate(cost_deltas), sizes))[1]


@dataclass(frozen=True)
class _Join:
    """The state of a similarity join after candidate generation."""

    similarity: SimilarityConfig
    documents: DataFrame
    """`doc_id` and `n_shingles` of every input row."""
    copies: DataFrame
    """`doc_id` and `original_id` of the rows whose shingle set duplicates that of a smaller id."""
    sets: DataFrame
    """The rows from `build_shingle_sets` that are eligible for matching, keyed by `set_id`."""
    members: DataFrame
    """Candidate group membership: `pivot` (group id), `set_id`, `doc_id` and `load` (fraction of a block used)."""

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityConfig, size_boundary: int | None
    ) -> "_Join":
        sets_with_ids = build_shingle_sets(docs, similarity).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
        all_sets = materialize(sets_with_ids, "shingle-sets")
        sets = all_sets.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        canonical_sets = checkpoint(
            sets.groupBy("digest").agg(
                F.min("doc_id").alias("original_id"),
                F.min_by("set_id", "doc_id").alias("set_id"),
                F.count("*").alias("n_rows"),
            )
        )
        duplicates = skew_join_groups(
            sets.select("digest", "doc_id"),
            canonical_sets.filter("n_rows > 1"),
            ["digest"],
        )
        prefixes = sets.selectExpr(
            "set_id",
            "doc_id",
            "n_shingles",
            "n_prefix",
            "n_listed",
            "slice(shared, 1, n_prefix + 1) AS prefix",
        )
        distinct_sets = materialize(
            prefixes.join(canonical_sets.select("set_id"), "set_id", "left_semi"),
            "prefixes",
        )
        size_boundary = (
            choose_size_boundary(distinct_sets)
            if size_boundary is None
            else size_boundary
        )

        sets_per_block = int(
            docs.sparkSession.conf.get(TILE_SETS_SETTING, str(_TILE_SETS))
        )
        load = F.ceil(F.col("n_shingles") / _TILE_SET_SHINGLES) / sets_per_block
        members = _candidate_neighbourhoods(
            _build_postings(distinct_sets, similarity, size_boundary)
        )
        return cls(
            similarity,
            all_sets.select("doc_id", "n_shingles"),
            duplicates.filter("doc_id > original_id").select("doc_id", "original_id"),
            sets.select("set_id", "doc_id", "n_shingles", "shared"),
            members.join(
                distinct_sets.select("set_id", "doc_id", load.alias("load")), "set_id"
            ),
        )

    def compare(
        self,
        block_pairs: DataFrame,
        pick: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Compare the sets per `pivot` and `meeting`, returning the edges `pick` selects from the adjacency matrix."""
        candidates = block_pairs.select("pivot", "meeting", "set_id").join(
            self.sets, "set_id"
        )
        find_pairs = partial(_find_similar_pairs, self.similarity, pick)
        edges = map_groups(
            candidates,
            ["pivot", "meeting"],
            find_pairs,
            "doc_id bigint, other_id bigint",
        )
        return edges.filter("doc_id < other_id")

    def components(self) -> DataFrame:
        """Compute the `connected_components` of the similarity graph.

        The first round compares each block only with the next. This fully resolves groups of up to three blocks and
        connects the bulk of larger ones. The second round compares the sets outside a larger group's largest component
        with every block, unless there are so many that the group is loosely connected.
        """
        sized_members, metrics = checkpoint_with_metrics(
            _with_num_blocks(self.members), most="max(n_tiles)"
        )
        large_groups = sized_members.filter("n_tiles > 3")
        has_large_groups = (metrics["most"] or 0) > 3
        first_round = (
            sized_members.filter("n_tiles <= 3").unionByName(
                _with_num_blocks(_select_first_round_members(large_groups))
            )
            if has_large_groups
            else sized_members
        )
        ring_pairs_sql = (
            "array(pmod(hash(set_id), n_tiles), pmod(hash(set_id) + 1L, n_tiles))"
        )
        block_pairs = first_round.selectExpr(
            "*", f"explode(if(n_tiles <= 2, array(0L), {ring_pairs_sql})) AS meeting"
        )
        initial_components = connected_components(
            self.compare(block_pairs, _spanning_edges).union(self.copies)
        )
        if not has_large_groups:
            return initial_components
        unresolved = large_groups.join(initial_components, "doc_id", "left")
        flagged_members = _with_core_flags(
            unresolved.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        )
        flagged_members, metrics = checkpoint_with_metrics(
            flagged_members, any_loose="bool_or(is_loose)"
        )
        edges = self.compare(
            _build_block_pairs(flagged_members.filter("NOT is_loose")), _spanning_edges
        )
        if metrics["any_loose"]:
            edges = edges.union(self._loose_links(flagged_members.filter("is_loose")))
        return connected_components(edges.union(initial_components))

    def _loose_links(self, members: DataFrame) -> DataFrame:
        """Find spanning edges for loosely connected groups by comparing compressed sets within split posting lists."""
        sets = (
            members.select("set_id", "component_id", "load")
            .distinct()
            .join(self.sets, "set_id")
        )
        compressed_sets = materialize(
            compress_shingle_sets(materialize(sets, "loose-sets")), "trait-sets"
        )
        block_pairs = _build_block_pairs(
            _with_core_flags(
                checkpoint(split_candidate_groups(compressed_sets, self.similarity))
            )
        )
        compressed_join = replace(
            self, sets=compressed_sets.select(*self.sets.columns, "weights")
        )
        return compressed_join.compare(block_pairs, _spanning_edges)


def _build_postings(
    sets: DataFrame, similarity: SimilarityConfig, size_boundary: int
) -> DataFrame:
    """Build a posting per `set_id` and `key`. A posting list is searched only if `probes` is true for some entry.

    Small sets probe by shingle pairs. They are indexed by single shingles only so that large sets can find them, and
    only if their size allows such a match. Sets tiny enough to match on one shared shingle are treated as large.
    """
    size = F.col("n_shingles")
    prefix = F.col("prefix")
    max_tiny_size = similarity.largest_partner(1)
    is_small = size.between(max_tiny_size + 1, size_boundary)
    is_indexed = (size >= similarity.least_overlap(size_boundary + 1)) | (
        size <= similarity.largest_partner(max_tiny_size)
    )

    def hash_pairs(shingle: Column, position: Column) -> Column:
        return F.transform(
            F.slice(prefix, 1, position),
            lambda preceding: F.xxhash64(preceding, shingle),
        )

    subset_keys = F.when(is_small, F.flatten(F.transform(prefix, hash_pairs)))
    shingle_keys = F.when(is_indexed, F.slice(prefix, 1, F.col("n_prefix")))
    keys_by_kind = sets.select(
        "set_id",
        "n_shingles",
        F.posexplode(F.array(subset_keys, shingle_keys)).alias("kind", "keys"),
    )
    return keys_by_kind.select(
        "set_id",
        ((F.col("kind") == 0) | ~is_small).alias("probes"),
        F.explode("keys").alias("key"),
    )


def _candidate_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Pair each `set_id` with the `pivot` (smallest set id) of every probed posting list it shares with another set."""
    list_stats = postings.groupBy("key").agg(
        F.min("set_id").alias("pivot"),
        F.count("*").alias("n_rows"),
        F.bool_or("probes").alias("is_searched"),
    )
    probed_lists = list_stats.filter("is_searched AND n_rows > 1").drop("is_searched")
    return (
        skew_join_groups(postings.drop("probes"), probed_lists, ["key"])
        .select("pivot", "set_id")
        .distinct()
    )


def _with_num_blocks(members: DataFrame) -> DataFrame:
    """Add `n_tiles`, the number of blocks in each member's candidate group."""
    members = checkpoint(members)
    group_sizes = members.groupBy("pivot").agg(
        F.ceil(F.sum("load")).alias("n_tiles"), F.count("*").alias("n_rows")
    )
    return skew_join_groups(members, group_sizes, ["pivot"])


def _select_first_round_members(members: DataFrame) -> DataFrame:
    """Keep each set in one candidate group, plus a one-block sample of each group to connect it to the others."""
    is_first_group = F.expr("`pivot` = min(`pivot`) OVER (PARTITION BY set_id)")
    is_sampled = F.pmod(F.xxhash64("pivot", "set_id"), "n_tiles") == 0
    return (
        members.withColumn("stays", is_first_group | is_sampled)
        .filter("stays")
        .drop("stays", "n_tiles")
    )


def _with_core_flags(members: DataFrame) -> DataFrame:
    """Flag each group's largest known component as `is_core`, and loosely connected groups as `is_loose`."""
    component_sizes = members.groupBy("pivot", "component_id").agg(
        F.sum("load").alias("load"), F.count("*").alias("n_rows")
    )
    group_stats = component_sizes.groupBy("pivot").agg(
        F.max_by("component_id", "load").alias("core"),
        (F.sum("load") - F.max("load") > _LOOSE_TILES).alias("is_loose"),
        F.sum("n_rows").alias("n_rows"),
    )
    return skew_join_groups(members, group_stats, ["pivot"]).withColumn(
        "is_core", F.expr("component_id = core")
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Hash each group's core and non-core sets into separate blocks, and pair any two blocks unless both are core."""
    members = checkpoint(members.select("pivot", "set_id", "load", "is_core"))
    group_sizes = members.groupBy("pivot").agg(
        F.expr("ceil(sum(if(is_core, 0, load))) AS n_loose"),
        F.expr("ceil(sum(if(is_core, load, 0))) AS n_core"),
        F.count("*").alias("n_rows"),
    )
    block_pairs = skew_join_groups(
        members, group_sizes.filter("n_loose > 0"), ["pivot"]
    ).selectExpr(
        "pivot",
        "set_id",
        "if(is_core, n_loose + pmod(hash(set_id), n_core), pmod(hash(set_id), n_loose)) AS tile",
        "explode(sequence(0, if(is_core, n_loose, n_loose + n_core) - 1)) AS partner",
    )
    return block_pairs.withColumn(
        "meeting",
        F.expr("shiftleft(least(tile, partner), 32) + greatest(tile, partner)"),
    )


def _find_similar_pairs(
    similarity: SimilarityConfig, pick: Callable, sets: pa.Table
) -> ColumnValues:
    sets = sort_table_by(sets, "doc_id")
    doc_ids = sets["doc_id"].to_numpy()
    src_indices, dst_indices = pick(similarity.link_matrix(sets))
    return {"doc_id": doc_ids[src_indices], "other_id": doc_ids[dst_indices]}


def _all_edges(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.triu(links))


def _spanning_edges(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge to each non-isolated node from the lowest-indexed node in its connected component."""
    root = np.full(len(links), -1)
    connected_nodes = np.flatnonzero(links.any(axis=1))
    for start in connected_nodes:
        frontier = [start] if root[start] < 0 else []
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(links[frontier].any(axis=0) & (root < 0))
    return root[connected_nodes], connected_nodes
