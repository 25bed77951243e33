import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    frame_with_extra_columns,
    frame,
    text,
)
from wickline.llm import divergence
from wickline.llm.divergence import SourceProfiles, audit_sources
from wickline.llm.run_lengths import run_length_encode_columns
from wickline.llm.tables import DOCUMENTS

SCHEMA = "doc_id bigint, text string, lang string, source string"
SOURCES = ["web", "web", "web", "news", "é", "😀", "￮", None, "", "wiki", "forum"]

ROWS = [
    (i, text(i, 120), ["en", "de", None][i % 3], SOURCES[i % 11]) for i in range(99)
]
ROWS += [
    (100 + i, content, "en", "odd") for i, content in enumerate(EDGE_CASE_TEXTS * 3)
]
ROWS += [
    (None, text(7, 30_000).title() + " A1b_c{d}`e@f[g]", "en", "long"),
    *[(200, "Twice twice", "de", "web")] * 3,
]
ROWS += [
    (201, None, "en", "silent"),
    (202, "42", "en", "mute"),
    (203, "alone", "only", "one"),
]
ROWS += [(204, "rare words", "no vocabulary", "a"), (205, "rare", "no vocabulary", "b")]


def count_terms_by_source(rows, min_docs=3):
    """Count terms per language and source, keeping those found in at least `min_docs` of the language's documents."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, content, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
            (content or "").translate(brute_force.ASCII_LOWERCASE_TABLE),
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    vocabulary = {
        lang: [term for term, n in terms.items() if n >= min_docs]
        for lang, terms in doc_freqs.items()
    }
    return {
        lang: {
            source: {term: term_counts[term] for term in vocabulary[lang]}
            for source, term_counts in sources.items()
        }
        for lang, sources in counts.items()
    }


def expected_audit(counts_by_lang, n_terms):
    def smooth_and_normalize(counts):
        total = sum(counts.values()) + len(counts)
        return {
            term: 1 + 10**9 * (count + 1) // total for term, count in counts.items()
        }

    result = Counter()
    for lang, sources in counts_by_lang.items():
        distributions = {
            source: smooth_and_normalize(counts) for source, counts in sources.items()
        }
        q = smooth_and_normalize(
            {
                term: sum(counts[term] for counts in sources.values())
                for term in next(iter(distributions.values()))
            }
        )
        for source, p in distributions.items():
            pair_scores = {
                item: sum((p[t] - other[t]) ** 2 // other[t] for t in p)
                for item, other in distributions.items()
                if item != source
            }
            term_scores = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in p
                if sources[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, n_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda pair: (-pair[1], pair[0].encode())
                )[:limit]
                result.update(
                    (lang, source, part, *pair, rank)
                    for rank, pair in enumerate(ranked, 1)
                )
    return result


def test_audit_matches_brute_force(session):
    assert row_counts(
        audit_sources(frame_with_extra_columns(session, ROWS, SCHEMA), n_terms=30)
    ) == expected_audit(count_terms_by_source(ROWS), 30)


def test_term_probabilities_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = {
        "a": {"x": 10**13 + 7, "y": 1, "z": 9_223_372_036},
        "b": {"x": 2, "y": 3 * 10**14, "z": 9_223_372_035},
    }
    rows = [
        ("en", source, term, n, 3)
        for source, term_counts in counts.items()
        for term, n in term_counts.items()
    ]
    counts_df = frame(
        spark,
        rows,
        "lang string, source string, term string, count bigint, n_docs bigint",
    )
    monkeypatch.setattr(divergence, "term_counts", lambda _: counts_df)
    docs = frame(spark, [(1, "", "en", "a"), (2, "", "en", "b")], SCHEMA)
    assert row_counts(audit_sources(docs)) == expected_audit({"en": counts}, 200)


def test_empty_input_returns_empty_audit(spark):
    assert audit_sources(frame(spark, [], SCHEMA)).collect() == []


@settings(max_examples=100, deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(0, 40), st.integers(2, 4)),
        elements=st.sampled_from([0, 0, 1, 2, 300]),
    )
)
def test_run_length_encoding_preserves_rows_and_groups_duplicates(matrix):
    matrix = matrix[matrix.any(axis=1)]
    columns = run_length_encode_columns(
        *np.nonzero(matrix), matrix[matrix > 0], matrix.shape[1]
    )
    rows = list(
        zip(
            *(np.repeat(runs.values, np.diff(runs.ends, prepend=0)) for runs in columns)
        )
    )
    assert sorted(rows) == sorted(map(tuple, matrix))
    assert sum(row != prev_row for row, prev_row in zip(rows, [None, *rows])) == len(
        set(rows)
    )
    assert all(np.diff(runs.values).all() for runs in columns)

    lengths, left_values, right_values = columns[0].intersect(columns[1])
    assert list(
        zip(np.repeat(left_values, lengths), np.repeat(right_values, lengths))
    ) == [row[:2] for row in rows]


def test_run_length_encoding_compresses_term_counts(spark, data_dir):
    columns = (
        SourceProfiles.of(DOCUMENTS.load(spark, data_dir))
        .run_length_columns()
        .collect()
    )
    run_ends = [np.frombuffer(column.ends, "<i4") for column in columns]
    assert sum(map(len, run_ends)) < sum(ends[-1] for ends in run_ends) / 3
