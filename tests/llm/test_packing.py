"""Tests for tokenization, scalar and vector best-fit packing, and token shards and tables."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    frame_with_extra_columns,
    frame,
    text,
)
from wickline.errors import MissingInputError
from wickline.llm.best_fit import pack_best_fit
from wickline.llm.queries import packed_pieces, token_sequences
from wickline.llm.tables import DOCUMENTS
from wickline.llm.token_shards import (
    Shard,
    read_sequences,
    read_token_table,
    write_token_shards,
    write_token_table,
)
from wickline.llm.tokens import Encoder, Tokenizer
from wickline.llm.vector_packing import PackingConfig, pack_documents, vector_best_fit

TOKENIZER = Tokenizer.load()
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_str(TOKENIZER.definition)
ENCODER = Encoder(TOKENIZER.definition)

DOCS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            " a" * 63,
            " a" * 64,
            " a" * 127,
            "! <|endoftext|> !",
            text("long", 8000),
        ]
    ),
    *((100 + size, text(size, size)) for size in range(70)),
    (None, "no id"),
]

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    *"'.,aé1…😀<",
    "  ",
    "'s",
    "'r",
    "e",
    "<|endoftext|>",
]


def reference_token_ids(content):
    return [*REFERENCE_TOKENIZER.encode(content or "", add_special_tokens=False).ids, 0]


def assert_valid_packing(rows, docs, packing):
    expected = Counter()
    for doc_id, content in set(docs):
        ids = np.array(reference_token_ids(content), "<u4")
        ends = range(len(ids), 0, -packing.max_tokens)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    assert Counter(row[:5] for row in rows) == expected

    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    for lengths in sequences.values():
        assert (
            sum(lengths) <= packing.max_tokens and len(lengths) <= packing.max_documents
        )
        assert len(lengths) == 1 or np.dot(lengths, lengths) <= packing.capacity[2]
    assert all(
        row.sequence_attention == np.square(sequences[row.sequence_id]).sum()
        for row in rows
    )
    return len(sequences) * packing.max_tokens / sum(row.length for row in rows)


def unpack_sequences(sequences, key_column="doc_ids"):
    """Reassemble each document's token IDs from its packed pieces."""
    pieces = [
        (doc_id, piece, start, row.input_ids[begin:end])
        for row in sequences
        for doc_id, piece, start, (begin, end) in zip(
            row[key_column], row.pieces, row.starts, pairwise(row.cu_seqlens)
        )
    ]
    tokens_by_doc = defaultdict(list)
    for doc_id, _, start, ids in sorted(pieces, key=lambda piece: piece[1]):
        assert start == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += ids
    return tokens_by_doc


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.just(" ") | st.text(max_size=2)
        ).map("".join),
        min_size=2,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    batches = ENCODER.encode([pa.array(texts[:1]), pa.array(texts[1:])])
    ids = [
        part.tolist()
        for values, offsets in batches
        for part in np.split(values, offsets[1:-1])
    ]
    assert ids == [reference_token_ids(content)[:-1] for content in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = Tokenizer.load(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    ).definition
    ((ids, offsets),) = Encoder(definition).encode([pa.array([None, "Two  Words\n"])])
    expected = (
        tokenizers.Tokenizer.from_str(definition)
        .encode("Two  Words\n", add_special_tokens=False)
        .ids
    )
    assert (ids.tolist(), offsets.tolist()) == (expected, [0, 0, len(expected)])


def test_missing_tokenizer_error_includes_filename(tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        Tokenizer.load(f"{tmp_path}/absent.json")


@pytest.mark.parametrize(
    "packing",
    [
        PackingConfig(64),
        PackingConfig(64, 3, 1500),
        PackingConfig(64, 3, 1500, (1, 1, 1), "dot"),
    ],
)
def test_packing_preserves_tokens_and_respects_limits(crowded, packing):
    docs = DOCS + DOCS[:20]
    assert_valid_packing(
        pack_documents(
            frame_with_extra_columns(crowded, docs), TOKENIZER, packing, 150
        ).collect(),
        docs,
        packing,
    )


def test_packing_is_independent_of_row_order_and_partitioning(spark, crowded):
    input_dfs = frame(spark, DOCS).coalesce(1), frame(crowded, DOCS[::-1])
    expected, actual = (
        row_counts(pack_documents(docs_df, TOKENIZER, PackingConfig(64), 150))
        for docs_df in input_dfs
    )
    assert expected == actual


def test_weights_determine_choice_among_feasible_sequences():
    def assign_last_piece(weights):
        return vector_best_fit(
            np.array([90, 40, 30, 15, 5]), PackingConfig(100, 4, weights=weights)
        )[0][-1]

    assert (
        assign_last_piece((1, 0, 0)),
        assign_last_piece((0, 1, 0)),
        assign_last_piece((0, 0, 1)),
    ) == (0, 1, 0)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_assigns_pieces_to_best_fit_sequence_when_all_constraints_are_binding(rule):
    packing = PackingConfig(100, 4, 3600, (1.0, 0.3, 0.6), rule)
    lengths = random.Random(5).choices(range(1, 60), k=300)
    remaining_capacities = []
    violations = set()

    def compute_fit_cost(remaining, demand):
        dimensions = list(
            zip(
                packing.weights,
                np.divide(remaining, packing.capacity),
                np.divide(demand, packing.capacity),
            )
        )
        if rule == "norm":
            return sum(
                weight * (free - required) ** 2 for weight, free, required in dimensions
            )
        dot_product = sum(
            weight * free * required for weight, free, required in dimensions
        )
        return (
            -dot_product
            / sum(weight * free**2 for weight, free, _ in dimensions) ** 0.5
        )

    for length, sequence_id in zip(
        lengths, vector_best_fit(np.array(lengths), packing)[0]
    ):
        demand = np.array([length, 1, length**2])
        violations |= {tuple(remaining < demand) for remaining in remaining_capacities}
        if feasible_costs := {
            i: compute_fit_cost(remaining, demand)
            for i, remaining in enumerate(remaining_capacities)
            if all(remaining >= demand)
        }:
            assert feasible_costs[sequence_id] == pytest.approx(
                min(feasible_costs.values()), abs=1e-12
            )
        else:
            assert sequence_id == len(remaining_capacities)
            remaining_capacities.append(np.array(packing.capacity))
        remaining_capacities[sequence_id] -= demand
    assert violations >= {
        (True, False, False),
        (False, True, False),
        (False, False, True),
    }


def test_preserves_near_duplicate_texts_with_same_doc_id(spark, tmp_path):
    docs = [
        (doc_id, f"{prefix} {text(1, 400)}")
        for doc_id, prefix in ((None, "a"), (None, "b"), (-1, "c"), (-1, "d"))
    ]
    assert_valid_packing(
        pack_documents(frame(spark, docs), TOKENIZER, PackingConfig(64)).collect(),
        docs,
        PackingConfig(64),
    )
    write_token_shards(frame(spark, docs), str(tmp_path), TOKENIZER, 64)
    sequences = read_sequences(spark, str(tmp_path)).collect()
    assert sorted(unpack_sequences(sequences, "text_hashes").values()) == sorted(
        reference_token_ids(content) for _, content in docs
    )
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {None, -1}


def test_sample_corpus_packs_within_one_percent_of_optimal(spark, data_dir):
    docs = list(row_counts(DOCUMENTS.load(spark, data_dir), "doc_id", "text"))
    assert (
        assert_valid_packing(
            packed_pieces(spark, data_dir).collect(), docs, PackingConfig()
        )
        < 1.01
    )
    sequences = token_sequences(spark, data_dir).collect()
    assert unpack_sequences(sequences) == {
        doc_id: reference_token_ids(content) for doc_id, content in docs
    }
    assert 2048 * len(sequences) < 1.01 * sum(row.n_tokens for row in sequences)


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_best_fit_selects_fullest_feasible_bin(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    bin_loads = Counter()
    for size, (bin_id, offset) in zip(
        sizes, pack_best_fit(sizes, capacity), strict=True
    ):
        assert (
            offset
            == bin_loads[bin_id]
            == max((n for n in bin_loads.values() if n + size <= capacity), default=0)
        )
        bin_loads[bin_id] += size


def test_shards_round_trip_all_documents(session, tmp_path):
    root = f"{tmp_path}/with space"
    manifest = write_token_shards(
        frame_with_extra_columns(session, DOCS + DOCS[:20]), root, TOKENIZER, 60, 20_000
    ).collect()
    sequences = read_sequences(session, root).collect()
    assert unpack_sequences(sequences) == {
        doc_id: reference_token_ids(content) for doc_id, content in DOCS
    }
    assert len(manifest) > 1 and sum(shard.n_sequences for shard in manifest) == len(
        sequences
    )
    for row in sequences:
        assert row.input_ids[row.n_tokens :] == [0] * (60 - row.n_tokens)
        assert row.position_resets == [start for start in row.cu_seqlens if start < 60]

    shard = Shard.load(manifest[0].folder)
    positions = np.concatenate(
        [np.arange(length) for length in np.diff(shard.cu_seqlens)]
    )
    assert np.array_equal(shard.position_ids().ravel(), positions)
    matrices = [
        np.load(file, mmap_mode="r") for file in Path(root).rglob("input_ids.npy")
    ]
    assert {(matrix.dtype.str, matrix.shape[1]) for matrix in matrices} == {("<u2", 60)}


def test_token_table_matches_shards(session, tmp_path):
    docs_df = frame_with_extra_columns(session, DOCS + DOCS[:20])
    root = f"{tmp_path}/table"
    write_token_shards(docs_df, f"{tmp_path}/shards", TOKENIZER, 60, 20_000)
    written_rows = write_token_table(docs_df, root, TOKENIZER, 60, 20_000).collect()
    assert unpack_sequences(written_rows) == {
        doc_id: reference_token_ids(content) for doc_id, content in DOCS
    }
    assert sorted(written_rows) == sorted(
        read_sequences(session, f"{tmp_path}/shards").collect()
    )
    assert sorted(written_rows) == sorted(read_token_table(session, root).collect())
    assert write_token_table(frame(session, []), root, TOKENIZER).isEmpty()
    assert read_token_table(session, root).isEmpty()


def test_shard_files_are_independent_of_row_order_and_partitioning(
    spark, crowded, tmp_path
):
    write_token_shards(frame(spark, DOCS), str(tmp_path), TOKENIZER, 60, 20_000)
    write_token_shards(frame(crowded, DOCS[::-1]), str(tmp_path), TOKENIZER, 60, 20_000)
    first, second = (
        [file.read_bytes() for file in sorted(version.rglob("*.npy"))]
        for version in tmp_path.iterdir()
    )
    assert first == second


def test_preserves_token_ids_wider_than_16_bits(spark, tmp_path):
    write_token_shards(
        frame(spark, [(1, "a")]),
        str(tmp_path),
        Tokenizer(TOKENIZER.definition, 70_000),
        3,
    )
    assert read_sequences(spark, str(tmp_path)).first().input_ids == [
        reference_token_ids("a")[0],
        70_000,
        70_000,
    ]


def test_handles_empty_input(spark, tmp_path):
    assert pack_documents(frame(spark, []), TOKENIZER).count() == 0
    assert write_token_shards(frame(spark, []), str(tmp_path), TOKENIZER).count() == 0
    assert read_sequences(spark, str(tmp_path)).count() == 0
