import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpus import row_counts, frame, random_words
from wickline.llm.jaccard import near_duplicate_groups
from wickline.llm.loose_families import split_candidate_groups, compress_shingle_sets
from wickline.llm.shingles import SimilarityConfig
from wickline.storage import checkpoint

SETS_SCHEMA = "set_id bigint, doc_id bigint, component_id bigint, n_shingles bigint, load double, shared array<bigint>"


def make_templated_texts(n_texts, n_values, most_cut=0):
    """Generate texts from a 120-word template with 12 slots, dropping up to `most_cut` trailing words from each."""
    rng, texts = random.Random(n_texts), []
    for _ in range(n_texts):
        words = list(random_words("template", 120))
        words[4::10] = [
            f"slot{slot}value{rng.randrange(n_values)}" for slot in range(12)
        ]
        texts.append(" ".join(words[: 120 - rng.randint(0, most_cut)]))
    return texts


def build_shingle_sets(texts):
    return {
        set_id: brute_force.shingles(content, 5) for set_id, content in enumerate(texts)
    }


def build_trait_sets(
    spark, sets, sets_per_tile, get_component_id=lambda set_id: set_id
):
    shingle_ids = {
        shingle: i
        for i, shingle in enumerate(sorted(frozenset().union(*sets.values())))
    }
    rows = [
        (
            i,
            i,
            get_component_id(i),
            len(shingles),
            1 / sets_per_tile,
            [shingle_ids[shingle] for shingle in shingles],
        )
        for i, shingles in sets.items()
    ]
    return checkpoint(
        compress_shingle_sets(checkpoint(spark.createDataFrame(rows, SETS_SCHEMA)))
    )


def collect_neighbourhoods(traits_df):
    set_ids_by_pivot = defaultdict(list)
    for row in split_candidate_groups(traits_df, SimilarityConfig()).collect():
        set_ids_by_pivot[row.pivot].append(row.set_id)
    return [sorted(ids) for ids in set_ids_by_pivot.values()]


def test_near_duplicate_groups_of_templated_texts_match_brute_force(crowded):
    texts = make_templated_texts(400, 3, most_cut=6)
    sets = build_shingle_sets(texts)
    component_ids = brute_force.components(
        sets, brute_force.find_similar_pairs(sets, 0.75)
    )
    assert (
        len(sets) / 4 < len(set(component_ids.values())) < 3 * len(sets) / 4
    ), "many texts link, and many do not"
    groups_df = near_duplicate_groups(frame(crowded, list(enumerate(texts))))
    assert row_counts(groups_df) == Counter(
        (i, len(sets[i]), component_ids[i]) for i in sets
    )


@pytest.mark.parametrize("n_values", [2, 12])
def test_compression_shrinks_shingle_sets_and_preserves_similar_pairs(spark, n_values):
    sets = build_shingle_sets(make_templated_texts(80, n_values))
    similarity = SimilarityConfig(threshold=0.45)
    traits_table = build_trait_sets(spark, sets, 8).orderBy("set_id").toArrow()
    assert max(map(len, traits_table["shared"].to_pylist())) <= 13
    adjacency = similarity.link_matrix(traits_table)
    expected = set(brute_force.find_similar_pairs(sets, similarity.threshold))
    assert (
        expected
        and {pair for pair in combinations(sets, 2) if adjacency[pair]} == expected
    )


def test_splitting_groups_keeps_similar_pairs_and_prunes_most_candidates(spark):
    # These texts match on a single shared passage, so there is no other feature to split them on.
    single_passage_texts = [
        " ".join([*random_words("passage", 100), f"ending{i}"]) for i in range(30)
    ]
    sets = build_shingle_sets([*make_templated_texts(900, 5), *single_passage_texts])
    candidate_pairs = {
        pair
        for ids in collect_neighbourhoods(build_trait_sets(spark, sets, 4))
        for pair in combinations(ids, 2)
    }
    assert set(brute_force.find_similar_pairs(sets, 0.75)) <= candidate_pairs
    assert len(candidate_pairs) < 0.15 * len(sets) * (len(sets) - 1) / 2


def test_drops_candidate_groups_within_a_known_component(spark):
    other_template_texts = [
        content.upper().replace(" ", "x ") for content in make_templated_texts(40, 2)
    ]
    sets = build_shingle_sets([*make_templated_texts(60, 2), *other_template_texts])
    assert (
        collect_neighbourhoods(
            build_trait_sets(spark, sets, 8, lambda set_id: int(set_id >= 60))
        )
        == []
    )
