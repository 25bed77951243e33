from collections import Counter
from itertools import pairwise

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    frame_with_extra_columns,
    frame,
    text,
)
from wickline.llm.substrings import remove_repeated_passages

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{text(seed, seed)}\n{text('common', 50)}\t{text(-seed, 7 * seed)} "
        for seed in range(12)
    ),
    f"{text(20, 10)} {text('just enough', 35)} end",
    f"{text('just enough', 35)}",
    f"{text('too short', 34)} one",
    f"{text('too short', 34)} other",
    f"{text('own', 40)} between {text('own', 40)}",
    f"{text('left', 36)} {text('right', 36)}",
    text("left", 36),
    text("right", 36).replace(" ", "  "),
    text("right", 36).upper(),
    f"{text('long', 40_000)} {text('common', 50)}",
]


@pytest.mark.parametrize("window", [35, 3])
def test_removal_matches_brute_force(session, window):
    ngram_counts = Counter(
        ngram
        for content in TEXTS
        for ngram in brute_force.ngrams(brute_force.words(content), window)
    )
    rows = sorted(
        remove_repeated_passages(
            frame_with_extra_columns(session, enumerate(TEXTS)), window
        ).collect()
    )
    for row, content in zip(rows, TEXTS, strict=True):
        words = brute_force.words(content)
        removed_positions = brute_force.repeated_ngram_positions(
            words, window, ngram_counts
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert brute_force.words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert {
            i for start, end in row.removed for i in range(start, end)
        } == removed_positions
        assert all(
            span.end < next_span.start for span, next_span in pairwise(row.removed)
        )
        assert removed_positions or row.text == (content or "")


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = frame(
        spark, [(1, text(1, 40)), (1, text(1, 40)), (None, text(2, 40)), (None, None)]
    )
    result = row_counts(
        remove_repeated_passages(docs_df), "doc_id", "n_words", "n_removed"
    )
    assert result == {(1, 40, 40): 2, (None, 40, 0): 1, (None, 0, 0): 1}


def test_removes_heavily_duplicated_passage_and_preserves_unique_text(crowded):
    docs_df = frame(
        crowded,
        [(1, text(1, 40))] * 600
        + [(2, text(2, 40)), (3, f"{text(3, 5)} {text(1, 40)}")],
    )
    result = row_counts(
        remove_repeated_passages(docs_df), "doc_id", "n_words", "n_removed"
    )
    assert result == {(1, 40, 40): 600, (2, 40, 0): 1, (3, 45, 40): 1}


def test_handles_empty_input(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
