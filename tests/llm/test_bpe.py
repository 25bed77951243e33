"""Test the streaming BPE encoder and decoder against the `tokenizers` library and a sequential merge reference."""

import hashlib
import json
import random
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    frame_with_extra_columns,
    frame,
    text,
)
from wickline.errors import WicklineError
from wickline.llm import queries
from wickline.llm.bpe import Decoder, Encoder, Vocabulary, decode_ids, encode_texts
from wickline.llm.bpe_merges import NO_TOKEN, Merges, required_lookahead
from wickline.llm.tokens import Tokenizer

TOKENIZER_DEFINITION = Tokenizer.load().definition
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_str(TOKENIZER_DEFINITION)
VOCABULARY = Vocabulary.parse(TOKENIZER_DEFINITION)

SPACES = [*" \n\t\xa0\x1c\x85", "  "]
FRAGMENTS = (
    "a s t ll re v e 1 23 ' ! . é 汉 😀 ² <|endoftext|> <|end <| |> the ing".split()
    + SPACES
)
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=150).map(
    "".join
)
NO_END_OFFSETS = np.array([], np.int64)


def expected_ids(content, library=REFERENCE_TOKENIZER):
    return library.encode(content or "", add_special_tokens=False).ids


def encode_streaming(texts, chunk_bytes, vocabulary=VOCABULARY):
    """Encode `texts` as one chunked stream and return each text's token ids and the peak buffer size in bytes."""
    data = "".join(texts).encode()
    text_ends = np.cumsum([len(content.encode()) for content in texts])
    encoder, ids, offsets, max_buffered = Encoder(vocabulary), [], [0], 0
    for start in range(0, len(data) + 1, chunk_bytes):
        pending_ends = text_ends[len(offsets) - 1 :]
        emitted, ends = encoder.feed(
            data[start : start + chunk_bytes],
            pending_ends[pending_ends <= start + chunk_bytes] - start,
        )
        offsets += list(len(ids) + ends)
        ids += emitted.tolist()
        max_buffered = max(max_buffered, len(encoder.held))
    return [ids[start:end] for start, end in zip(offsets, offsets[1:])], max_buffered


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == (left, right):
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


def compile_merges(merges):
    id_to_token = list(
        dict.fromkeys(
            [bytes([byte]) for byte in range(256)]
            + [left + right for left, right in merges]
        )
    )
    return (
        Merges.of(
            merges, {token: token_id for token_id, token in enumerate(id_to_token)}
        ),
        id_to_token,
    )


def apply_merges(merges, id_to_token, word):
    ids = merges.apply(
        np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
    )
    return [id_to_token[token_id] for token_id in ids[ids != NO_TOKEN]]


def random_merges(rng):
    tokens, merges = [b"a", b"b", b"c"], []
    while len(merges) < 12:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    return merges


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=60), min_size=1, max_size=4),
    st.sampled_from([7, 50, 10_000]),
)
def test_token_ids_match_reference_for_any_chunk_size(texts, chunk_bytes):
    assert encode_streaming(texts, chunk_bytes)[0] == list(map(expected_ids, texts))


def test_unicode_character_classes_match_reference():
    code_points = [
        cp
        for cp in (*range(0x3100), *range(0x3100, 0x110000, 61))
        if not 0xD800 <= cp < 0xE000
    ]
    content = "".join(f"{chr(cp)}'s {chr(cp)}" for cp in code_points)
    assert encode_streaming([content], 100_000)[0] == [expected_ids(content)]


@pytest.mark.parametrize(
    "alphabet", ["a", "ACGT", "etaoinshr", " ", " \n", "=-'", "0123", "汉字é"]
)
def test_very_long_word_is_encoded_in_constant_memory(alphabet):
    word = "".join(random.Random(1).choices(alphabet, k=8000)) + "s"
    for chunk_bytes in (301, 100_000):
        ids, max_buffered = encode_streaming([word], chunk_bytes)
        assert ids == [expected_ids(word)]
        assert max_buffered <= VOCABULARY.lookahead + VOCABULARY.merges.longest + 8


def test_tokens_are_emitted_as_soon_as_lookahead_is_available():
    content = text(3, 60).encode()
    encoder = Encoder(VOCABULARY)
    emitted = []
    token_ends = np.cumsum(
        [
            len(VOCABULARY.spellings[token_id].as_py())
            for token_id in expected_ids(content.decode())
        ]
    )
    for n_fed in range(1, len(content) + 1):
        emitted += encoder.feed(content[n_fed - 1 : n_fed], NO_END_OFFSETS)[0].tolist()
        assert len(emitted) == np.sum(token_ends <= n_fed - VOCABULARY.lookahead)
    assert emitted and emitted == expected_ids(content.decode())[: len(emitted)]


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    merges = random_merges(rng)
    lookahead = required_lookahead(merges)
    word = bytes(rng.choices(b"abc", k=2500))
    expected = reference_bpe_merge(word, merges)
    assert apply_merges(*compile_merges(merges), word) == expected
    for prefix_length in range(lookahead, 200):
        n_finalized = np.sum(
            np.cumsum(list(map(len, expected))) <= prefix_length - lookahead
        )
        assert (
            reference_bpe_merge(word[:prefix_length], merges)[:n_finalized]
            == expected[:n_finalized]
        )


def test_merge_chain_requires_full_lookahead():
    alphabet = bytes(range(40, 140))
    chain = [
        (alphabet[i : i + 1], alphabet[i + 1 : i + 2]) for i in reversed(range(99))
    ]
    assert required_lookahead(chain) == 99
    assert (
        reference_bpe_merge(alphabet, chain)[0]
        != reference_bpe_merge(alphabet[:-1], chain)[0]
    )

    merges, id_to_token = compile_merges(chain)
    words = [padding + alphabet * 30 for padding in (b"", b"!")]
    expected = [reference_bpe_merge(word, chain) for word in words]
    assert [apply_merges(merges, id_to_token, word) for word in words] == expected
    assert [
        apply_merges(replace(merges, lookahead=10), id_to_token, word) for word in words
    ] != expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=40))
def test_incremental_decoding_matches_reference(ids):
    decoder = Decoder(VOCABULARY)
    decoded = (
        "".join(decoder.feed(np.array([token_id])) for token_id in ids)
        + decoder.finish()
    )
    assert decoded == REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("added", [[], ["<|end", "<|endoftext|>!", " 's é"]])
def test_custom_special_tokens_use_leftmost_longest_match(added):
    library = tokenizers.Tokenizer.from_str(
        json.dumps(json.loads(TOKENIZER_DEFINITION) | {"added_tokens": []})
    )
    library.add_special_tokens(added)
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS + added, k=200))
        for seed in range(20)
    ]
    assert encode_streaming(texts, 97, Vocabulary.parse(library.to_str()))[0] == [
        expected_ids(content, library) for content in texts
    ]


def test_rejects_non_streamable_tokenizers():
    with pytest.raises(WicklineError, match="normalizer"):
        Vocabulary.parse(
            json.dumps(
                json.loads(TOKENIZER_DEFINITION) | {"normalizer": {"type": "Lowercase"}}
            )
        )
    with pytest.raises(ValueError, match="later"):
        compile_merges([(b"ab", b"c"), (b"a", b"b")])


def test_encoder_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['wickline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(Encoder(VOCABULARY)),
        check=True,
    )


def test_encode_decode_round_trip(session):
    texts = [
        *EDGE_CASE_TEXTS,
        text(1, 30_000),
        "it's<|endoftext|>",
        "<|endof",
        "text|>",
        "",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded_df = encode_texts(
        frame_with_extra_columns(session, rows), VOCABULARY, chunk_bytes=5000
    )
    decoded_df = decode_ids(encoded_df, VOCABULARY, chunk_ids=11).selectExpr(
        "doc_id", "string(ids)", "text"
    )
    expected = [
        (doc_id, str(expected_ids(content)), content or "") for doc_id, content in rows
    ]
    assert sorted(row_counts(decoded_df).elements(), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input_null_texts_and_invalid_ids(spark):
    assert (
        decode_ids(encode_texts(frame(spark, []), VOCABULARY), VOCABULARY).count() == 0
    )
    assert [
        row.ids
        for row in encode_texts(
            frame(spark, [(1, None), (2, "")]), VOCABULARY
        ).collect()
    ] == [[], []]
    id_lists = [None, [], [64, None, -5, 99_999, 65], expected_ids("😀")[:-1]]
    invalid_df = spark.createDataFrame(
        [(ids, "old") for ids in id_lists], "ids array<int>, text string"
    )
    assert [row.text for row in decode_ids(invalid_df, VOCABULARY).collect()] == [
        "",
        "",
        "ab",
        "�",
    ]


def test_round_trip_query_hashes_ids_and_decoded_text(spark, data_dir):
    def sha256_hex(content):
        return hashlib.sha256(content.encode()).hexdigest()

    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ids_by_doc = {doc["doc_id"]: expected_ids(doc["text"]) for doc in docs}
    assert set(row_counts(queries.token_round_trip(spark, data_dir))) == {
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in ids_by_doc.items()
    }
