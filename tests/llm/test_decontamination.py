import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    row_counts,
    frame_with_extra_columns,
    frame,
    random_words,
    text,
)
from wickline.llm.decontamination import (
    OverlapConfig,
    benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
# The benchmark items are synthetic; the last is a sequence of consecutive CJK code points.
CJK_TEXT = "".join(map(chr, range(0x4E00, 0x4E20)))
BENCHMARK_ITEMS = [
    text("a", 40),
    text("b", 13),
    text("c", 10),
    text("d", 9),
    None,
    "",
    text("a", 40),
    "Why, Watson?",
    CJK_TEXT,
]


def replace_words(words, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(8, 0, 8), OverlapConfig(10, 2, 5)]
)
def test_masks_tolerate_every_allowed_substitution_set(overlap):
    shifted_masks = [
        {shift + i for i in mask}
        for mask in overlap.masks
        for shift in range(overlap.window - mask[-1])
    ]
    for substituted in combinations(range(overlap.window), overlap.substitutions):
        assert any(positions.isdisjoint(substituted) for positions in shifted_masks)


def test_detects_overlap_with_any_three_substitutions_but_not_four(spark):
    substitution_sets = [*combinations(range(13), 3), *combinations(range(13), 4)]
    docs = frame(
        spark,
        [
            (len(positions), replace_words(random_words("b", 13), positions))
            for positions in substitution_sets
        ],
    )
    report_df = contamination_report(
        docs, frame(spark, enumerate(BENCHMARK_ITEMS), BENCHMARK_SCHEMA)
    )
    assert row_counts(report_df, "doc_id", "contaminated", "item_id") == {
        (3, True, 1): 286,
        (4, False, None): 715,
    }


def test_overlaps_match_brute_force(session):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *BENCHMARK_ITEMS,
        ",\n".join(random_words("a", 40)).upper(),
        f"{text('long', 20_000)} {BENCHMARK_ITEMS[2]}",
    ]
    for seed in range(60):
        passage = replace_words(
            random_words("a", 40)[rng.randrange(20) :], rng.sample(range(40), seed // 3)
        )
        texts.append(
            f"{text(seed, seed % 7)} {passage} {text(-seed, seed % 5)} {BENCHMARK_ITEMS[seed % 4]}"
        )
    positions_by_doc = {}
    docs = frame_with_extra_columns(session, enumerate(texts))
    benchmark_df = frame(session, enumerate(BENCHMARK_ITEMS), BENCHMARK_SCHEMA)
    for row in benchmark_overlaps(docs, benchmark_df).collect():
        positions_by_doc.setdefault(row.doc_id, []).extend(range(row.start, row.end))
    for doc_id, content in enumerate(texts):
        assert sorted(positions_by_doc.get(doc_id, [])) == sorted(
            brute_force.overlap_positions(content, BENCHMARK_ITEMS)
        )


def test_short_items_require_full_match_and_cjk_items_match_by_character(spark):
    cases = {
        f"{text(1, 20)} {BENCHMARK_ITEMS[3].upper()}. {text(2, 20)}": (3, 9),
        replace_words(random_words("d", 9), [4]): (None, 0),
        "But why Watson": (7, 2),
        "why not, Watson": (None, 0),
        f"see{CJK_TEXT[:7]}好{CJK_TEXT[8:20]}。": (8, 20),
    }
    report_df = contamination_report(
        frame(spark, enumerate(cases)),
        frame(spark, enumerate(BENCHMARK_ITEMS), BENCHMARK_SCHEMA),
    )
    assert [
        (row.item_id, row.n_overlap_words) for row in sorted(report_df.collect())
    ] == list(cases.values())


def test_rows_with_duplicate_or_null_ids_are_checked_independently(session):
    clean_rows = [
        (1, text(1, 30)),
        (None, text(2, 30)),
        (2, None),
        (2, None),
        (None, None),
    ]
    contaminated_rows = [
        (1, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (3, BENCHMARK_ITEMS[2]),
        (3, BENCHMARK_ITEMS[2]),
    ]
    docs = frame_with_extra_columns(session, clean_rows + contaminated_rows)
    benchmark_df = frame_with_extra_columns(
        session, [(None, item) for item in BENCHMARK_ITEMS], BENCHMARK_SCHEMA
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert row_counts(clean_df, "doc_id", "text") == Counter(clean_rows)
    assert_columns_preserved(clean_df, docs)
    report_df = contamination_report(docs, benchmark_df)
    assert row_counts(
        report_df.filter("contaminated"), "doc_id", "n_overlap_words"
    ) == {(1, 40): 1, (None, 13): 1, (3, 10): 2}


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        contamination_report(
            frame(spark, []), frame(spark, enumerate(BENCHMARK_ITEMS), BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert drop_contaminated(
        frame(spark, enumerate(BENCHMARK_ITEMS)), frame(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(BENCHMARK_ITEMS)
