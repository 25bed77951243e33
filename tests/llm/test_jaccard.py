import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    row_counts,
    frame_with_extra_columns,
    apply_random_edits,
    frame,
    random_words,
    text,
)
from wickline.llm.components import connected_components
from wickline.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from wickline.llm.shingles import SimilarityConfig


def make_duplicate_clusters():
    """Build edge-case texts, small and large clusters above and below the threshold, and a near-duplicate chain."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two  Words",
        "école école Straße 😀 汉字",
        "a " * 4,
        "a " * 5,
    ]
    for size in (5, 6, 7, 8, 9, 12, 16, 25, 60, 300):
        words = random_words(size, size + 3)
        texts += [" ".join(words[:end]) for end in range(size, size + 4)]
        texts += [
            " ".join(apply_random_edits(words, seed, 1 + seed * size // 100))
            for seed in range(5)
        ]
    texts += [
        " ".join(apply_random_edits(random_words("hot", 100), seed, seed % 5))
        for seed in range(90)
    ]
    texts += [
        " ".join(random_words("chain", 200)[start : start + 60])
        for start in range(0, 100, 6)
    ]
    texts += [f"{text('passage', 60)} {text(seed, 5 + seed)}" for seed in range(30)]
    texts += [
        text("long", 30_000),
        " ".join(apply_random_edits(random_words("long", 30_000), 1, 500)),
    ]
    random.Random(0).shuffle(texts)
    return [(3 * i - 100, content) for i, content in enumerate(texts)]


def expected_groups(docs, similarity=SimilarityConfig()):
    shingle_sets = {
        doc_id: brute_force.shingles(content, similarity.shingle_words)
        for doc_id, content in docs
    }
    component_ids = brute_force.components(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets, similarity.threshold)
    )
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def test_groups_match_brute_force(session):
    assert row_counts(
        near_duplicate_groups(
            frame_with_extra_columns(session, make_duplicate_clusters())
        )
    ) == expected_groups(make_duplicate_clusters())


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(), 0),
        (SimilarityConfig(), 22),
        (SimilarityConfig(), 400),
        (SimilarityConfig(2, 0.3), 12),
        (SimilarityConfig(3, 1.0), 5),
    ],
)
def test_finds_all_similar_pairs_for_any_size_boundary(crowded, similarity, boundary):
    shingle_sets = {
        doc_id: brute_force.shingles(content, similarity.shingle_words)
        for doc_id, content in make_duplicate_clusters()
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    pairs_df, duplicates_df = similar_pairs(
        frame(crowded, make_duplicate_clusters()), similarity, boundary
    )
    assert row_counts(pairs_df) == Counter(
        brute_force.find_similar_pairs(
            {i: shingle_sets[i] for i in canonical_ids.values()}, similarity.threshold
        )
    )
    assert row_counts(duplicates_df) == Counter(
        (i, canonical_ids[shingles])
        for i, shingles in shingle_sets.items()
        if shingles and canonical_ids[shingles] != i
    )


def test_similarity_threshold_is_inclusive(spark):
    docs = [(1, text(1, 104)), (2, text(1, 79)), (3, text(2, 104)), (4, text(2, 78))]
    assert set(row_counts(near_duplicate_groups(frame(spark, docs)))) == {
        (1, 100, 1),
        (2, 75, 1),
        (3, 100, 3),
        (4, 74, 4),
    }


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(list_length):
        rows = [
            (size, size // 4 + 1, (size // 4 + 1) * list_length)
            for size in range(1, 500)
        ]
        return choose_size_boundary(
            frame(spark, rows, "n_shingles bigint, n_prefix int, n_listed bigint")
        )

    assert (
        0 < compute_boundary(2) < compute_boundary(500) < compute_boundary(5000) < 499
    )


def test_deduplication_keeps_one_row_per_group(session):
    near_duplicate = " ".join(apply_random_edits(random_words(1, 200), 0, 2))
    rows = [
        (5, text(1, 200)),
        (3, near_duplicate),
        (3, near_duplicate),
        (9, text(2, 50)),
        (7, None),
        (8, ""),
        (None, near_duplicate),
        (None, near_duplicate),
    ]
    docs = frame_with_extra_columns(session, rows).withColumn(
        "meta.tags", F.create_map(F.lit("kind"), F.lit("unordered"))
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert row_counts(deduplicated_df, "doc_id") == {
        (3,): 1,
        (9,): 1,
        (7,): 1,
        (8,): 1,
        (None,): 2,
    }
    assert_columns_preserved(deduplicated_df, docs)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [*zip(chain, chain[1:]), *((2500, leaf) for leaf in range(2000, 3000))]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    component_ids = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        frame(spark, edges, "one bigint, other bigint")
    )
    assert row_counts(components_df) == Counter(
        (node, root) for node, root in component_ids.items() if node != root
    )
