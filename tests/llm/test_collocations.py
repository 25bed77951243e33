import random
import re
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    frame_with_extra_columns,
    frame,
)
from wickline.llm import collocations, phrase_counts, ranking
from wickline.llm.collocations import MiningConfig, top_collocations
from wickline.llm.phrase_counts import frequent_phrases

SCHEMA = "doc_id bigint, text string, lang string"
SAMPLE_PHRASES = [
    "New York",
    "by and large",
    "over and over and over again now",
    "ÉCOLE école",
    "😀 ￮",
    "￮ 😀",
]


def random_phrase_text(seed, n):
    rng = random.Random(seed)
    fragments = [*"ba de fi go hu ka and new over".split(), *SAMPLE_PHRASES]
    return "".join(
        rng.choice(fragments)
        + rng.choice([" "] * 12 + [*".,;:!?\n\v\f\r\t", "  ", ". "])
        for _ in range(n)
    )


ROWS = [
    (i, random_phrase_text(i, 150), ["en", "en", "de", None, "und", ""][i % 6])
    for i in range(60)
]
ROWS += [(100 + i, content, "en") for i, content in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (None, random_phrase_text(99, 20_000), "en"),
    (200, "...", "silent"),
    *[(201, "same row again", "de")] * 6,
]


def count_phrases(rows, max_words):
    """Count phrase occurrences per language. The empty phrase stores the language's total word count."""
    counts = Counter()
    for _, content, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            (content or "").translate(brute_force.ASCII_LOWERCASE_TABLE),
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            phrases = [()] * len(words) + [
                ngram
                for n in range(max_words)
                for ngram in brute_force.ngrams(words, n + 1)
            ]
            counts.update(
                ("und" if lang is None else lang, phrase) for phrase in phrases
            )
    return counts


def rank_collocations(counts, config, n_top):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, phrase), count in candidates.items()
        for length in range(2, len(phrase))
        for subphrase in brute_force.ngrams(phrase, length)
        if 100 * count >= config.absorbed_percent * counts[lang, subphrase]
    }
    scored_rows = []
    for lang, phrase in candidates.keys() - subsumed:
        count, n_words = counts[lang, phrase], counts[lang, ()]
        split_counts = [
            (counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        left, right = min(
            split_counts,
            key=lambda split: 1000 * count * n_words // (split[0] * split[1]),
        )
        scored_rows.append(
            (
                lang,
                " ".join(phrase),
                count,
                left,
                right,
                n_words,
                1000 * count * n_words // (left * right),
            )
        )
    ranks, result = Counter(), Counter()
    for lang, *row in sorted(
        scored_rows, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= n_top:
            result[lang, ranks[lang], *row] = 1
    return result


@pytest.mark.parametrize(
    ("mining", "n_top"),
    [(MiningConfig(min_count=5), 10**6), (MiningConfig(3, 4, absorbed_percent=60), 25)],
)
def test_collocations_match_brute_force(session, mining, n_top, monkeypatch):
    monkeypatch.setattr(ranking, "_FAN_IN", 2)
    result_df = top_collocations(
        frame_with_extra_columns(session, ROWS, SCHEMA), n_top, mining
    )
    assert row_counts(result_df) == rank_collocations(
        count_phrases(ROWS, mining.max_words), mining, n_top
    )


@pytest.mark.parametrize("bits", [0, 6])
def test_hash_collisions_are_resolved_by_phrase_text(crowded, bits, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_BUCKET_BITS", bits)
    counts = count_phrases(ROWS, 3).items()
    expected = [
        (lang, " ".join(phrase) or None, n)
        for (lang, phrase), n in counts
        if n >= 7 or not phrase
    ]
    assert row_counts(frequent_phrases(frame(crowded, ROWS, SCHEMA), 7, 3)) == Counter(
        expected
    )


def test_drops_phrase_subsumed_by_longer_phrase(spark):
    rows = [(i, "Statue of Liberty. of course", "en") for i in range(100)] + [
        (100, "of liberty", "en")
    ]
    assert row_counts(
        top_collocations(frame(spark, rows, SCHEMA)),
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ) == {
        (1, "statue of liberty", 100, 100, 101, 502, 4970): 1,
        (2, "of liberty", 101, 201, 101, 502, 2497): 1,
        (3, "of course", 100, 201, 100, 502, 2497): 1,
    }


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = {
        (): 10**15 + 37,
        ("a",): 3 * 10**13 + 1,
        ("b",): 7 * 10**12 + 3,
        ("a", "b"): 6 * 10**12 + 11,
    }
    rows = [("en", " ".join(phrase) or None, n) for phrase, n in counts.items()]
    counts_df = frame(spark, rows, "lang string, phrase string, count bigint")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert row_counts(top_collocations(counts_df)) == rank_collocations(
        {("en", phrase): n for phrase, n in counts.items()}, MiningConfig(), 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "en")]])
def test_empty_input_returns_no_collocations(spark, rows):
    assert top_collocations(frame(spark, rows, SCHEMA)).collect() == []
