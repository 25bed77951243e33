"""Split the posting lists of loosely connected groups: sets that overlap but rarely match, such as templated pages.

Shingles that occur in exactly the same sets are first merged into a weighted *feature* (the `trait` column), so a
filled-in template compresses to about one feature per slot. Matching pairs are then searched for only under their first
shared features, rarest first. Each posting list starts with one feature as its key, and is split by the next shared
feature for as long as that reduces the cost.

A set is added to a list only if, without the features it has skipped, it can still reach the similarity threshold with
the list's smallest set. Lists contained in one known component are pruned. Neither filter can lose an edge between two
components.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.joins import skew_join_groups
from wickline.llm.shingles import SimilarityConfig
from wickline.storage import checkpoint, materialize

# A posting list of n blocks replicates each of its sets n times. A split is attempted if it creates at most
# `_ENTRIES_PER_COPY` narrow rows per replica, and is accepted if it leaves at most `_MAX_SPLIT_COST_RATIO` of the cost,
# which also bounds the number of splits.
_ENTRIES_PER_COPY = 2
_MAX_SPLIT_COST_RATIO = 0.75
_SHORT_LIST_BLOCKS = 2

_SET_COLUMNS = ("set_id", "component_id", "n_shingles", "load")


def compress_shingle_sets(sets: DataFrame) -> DataFrame:
    """Replace each set's `shared` shingles with weighted features, preserving pairwise overlaps.

    `weights` holds each feature's shingle count, and `rests` the suffix sums of those weights. Sets that share no
    shingle with another set are dropped.
    """
    set_shingles = sets.select("set_id", F.explode("shared").alias("shingle"))
    shingle_stats = set_shingles.groupBy("shingle").agg(
        F.expr("bit_xor(xxhash64(set_id)) AS trait"), F.count("*").alias("n_rows")
    )
    shared_shingles = shingle_stats.filter("n_rows > 1").withColumn(
        "n_holders", F.col("n_rows")
    )
    by_feature = skew_join_groups(set_shingles, shared_shingles, ["shingle"]).groupBy(
        "set_id", "n_holders", "trait"
    )
    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("n_holders"), F.desc("trait")
    )
    feature_weights = by_feature.agg(F.expr("int(count(*)) AS weight")).withColumn(
        "rest", F.sum("weight").over(suffix_window)
    )
    sorted_features = F.sort_array(
        F.collect_list(F.struct("n_holders", "trait", "weight", "rest"))
    )
    features = feature_weights.groupBy("set_id").agg(sorted_features.alias("traits"))
    feature_arrays = features.selectExpr(
        "set_id",
        "traits.trait AS shared",
        "traits.weight AS weights",
        "traits.rest AS rests",
    )
    return sets.select(*_SET_COLUMNS, "doc_id").join(feature_arrays, "set_id")


def split_candidate_groups(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group the output of `compress_shingle_sets` so that matching sets in different components share a `pivot`."""
    root_postings = sets.selectExpr(
        "*", "0L AS key", "0 AS next", "0L AS matched", "0L AS smallest"
    )
    postings = _expand_posting_lists(
        _with_prefix_extensions(root_postings, similarity), similarity
    )
    final_postings = []
    is_short = F.col("n_tiles") <= _SHORT_LIST_BLOCKS
    while True:
        postings = materialize(postings, "list-entries")
        final_postings.append(postings.filter(is_short))
        if postings.filter(~is_short).isEmpty():
            return _merge_posting_lists(
                materialize(
                    reduce(DataFrame.unionByName, final_postings), "short-lists"
                )
            )
        unsplit_postings, postings = _split(
            postings.filter(~is_short), sets, similarity
        )
        final_postings.append(unsplit_postings)


def _can_reach_threshold(similarity: SimilarityConfig, overlap: str) -> str:
    """Build a SQL predicate for whether `overlap` is enough to match a set with at least `smallest` shingles."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_overlap_sql = f"({overlap}) * {denominator} >= n_shingles * {numerator}"
    return f"{min_overlap_sql} AND ({overlap}) * {numerator + denominator} >= (n_shingles + smallest) * {numerator}"


def _with_prefix_extensions(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `steps`: a prefix extension for each feature that could be the next one shared with a matching set.

    `matched` is the total weight of a posting's key, and `next` is the feature index to resume from. An extension past
    the last feature covers matches that share no further features.
    """
    max_overlap_sql = "matched + coalesce(get(rests, i), 0)"
    positions_sql = f"filter(sequence(next, size(shared)), i -> {_can_reach_threshold(similarity, max_overlap_sql)})"
    extension_sql = f"""struct(
        xxhash64(key, get(shared, i)) AS key, least(i + 1, size(shared)) AS next,
        matched + coalesce(get(weights, i), 0) AS matched, {max_overlap_sql} AS reach)"""
    return postings.withColumn(
        "steps", F.expr(f"transform({positions_sql}, i -> {extension_sql})")
    )


def _expand_posting_lists(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Explode `steps` into postings, each with its `parent` key and its list's `smallest`, `pivot` and `n_tiles`."""
    exploded = postings.selectExpr(*_SET_COLUMNS, "key AS parent", "inline(steps)")
    spans_components = F.expr("min(component_id) < max(component_id) AS is_mixed")
    n_rows = F.count("*").alias("n_rows")
    min_sizes = exploded.groupBy("key").agg(
        F.min("n_shingles").alias("smallest"), spans_components, n_rows
    )
    with_min_size = skew_join_groups(
        exploded, min_sizes.filter("is_mixed").drop("is_mixed"), ["key"]
    )
    candidates = checkpoint(
        with_min_size.filter(_can_reach_threshold(similarity, "reach")).drop("reach")
    )
    agg_exprs = F.min("set_id").alias("pivot"), F.ceil(F.sum("load")).alias("n_tiles")
    list_stats = candidates.groupBy("key").agg(*agg_exprs, spans_components, n_rows)
    return skew_join_groups(
        candidates, list_stats.filter("is_mixed").drop("is_mixed"), ["key"]
    )


def _split(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Split posting lists where it reduces the cost enough. Return the unsplit postings and the sublist postings."""
    extended = _with_prefix_extensions(
        postings.join(sets.select("set_id", "shared", "weights", "rests"), "set_id"),
        similarity,
    )
    extended = extended.select(*_SET_COLUMNS, "key", "n_tiles", "steps")
    should_try_split = F.expr(
        f"sum(size(steps)) <= {_ENTRIES_PER_COPY} * sum(n_tiles) AS is_tried"
    )
    agg_exprs = F.sum("n_tiles").alias("cost"), F.count("*").alias("n_rows")
    list_stats = checkpoint(extended.groupBy("key").agg(should_try_split, *agg_exprs))
    split_candidates = skew_join_groups(
        extended, list_stats.filter("is_tried").select("key", "n_rows"), ["key"]
    )
    sublists = checkpoint(
        _expand_posting_lists(checkpoint(split_candidates), similarity)
    )

    by_parent = sublists.groupBy(F.col("parent").alias("key"))
    split_costs = by_parent.agg(
        F.sum("n_tiles").alias("split_cost"), F.count("*").alias("n_entries")
    )
    should_split = F.expr(
        f"is_tried AND coalesce(split_cost, 0) <= {_MAX_SPLIT_COST_RATIO} * cost"
    )
    decisions = list_stats.join(split_costs, "key", "left").withColumn(
        "is_split", should_split
    )
    unsplit_keys = decisions.filter("NOT is_split").select("key", "n_rows")
    split_keys = decisions.filter("is_split AND n_entries > 0").selectExpr(
        "key AS parent", "n_entries AS n_rows"
    )
    return skew_join_groups(postings, unsplit_keys, ["key"]), skew_join_groups(
        sublists, split_keys, ["parent"]
    )


def _merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Convert posting lists to candidate groups, merging those with the same `pivot` unless that adds replication."""
    members = postings.groupBy("pivot", "set_id", "load").agg(
        F.sum("n_tiles").alias("copies"), F.count("*").alias("n")
    )
    should_merge = F.expr("count(*) * ceil(sum(load)) <= sum(copies) AS is_merged")
    flagged_postings = skew_join_groups(
        postings,
        members.groupBy("pivot").agg(should_merge, F.sum("n").alias("n_rows")),
        ["pivot"],
    )
    return flagged_postings.selectExpr(
        "if(is_merged, pivot, key) AS pivot", "set_id", "component_id", "load"
    ).distinct()
