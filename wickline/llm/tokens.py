"""Tokenize documents and split those that exceed the training sequence length into pieces."""

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.errors import MissingInputError
from wickline.llm.buffers import (
    from_binary,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    releasing,
    slice_batches,
    to_binary,
    to_list,
)
from wickline.llm.expressions import text_or_empty
from wickline.operators.arrow import ColumnValues

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_SEQUENCE_TOKENS = 2048

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, text_hash bigint"
LONGEST_FIRST_SORT_KEYS = [
    ("length", "descending"),
    *((name, "ascending") for name in ("doc_id", "start", "text_hash")),
]

# One word lookup table is built per _SHARED_BYTES of text; token ids are gathered for _SLICE_BYTES at a time.
_SHARED_BYTES = 48 * 2**20
_SLICE_BYTES = 2 * 2**20
_WORDS_PER_CALL = 512
_TEXTS_PER_CALL = 32

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_PUNCTUATION_BYTES = frozenset(f"{punctuation}\n".encode())


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition in the `tokenizers` JSON format, and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int = 0

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> "Tokenizer":
        """Load a tokenizer file, by default the byte-level one in `$TOKENIZER_DIR`. Only the driver needs the file."""
        file = (
            Path(path)
            if path
            else Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), DEFAULT_TOKENIZER_FILE)
        )
        if not file.is_file():
            raise MissingInputError(
                f"No tokenizer at {file}. Name its file, or set {TOKENIZER_DIR_ENV_VAR}."
            )
        return cls(file.read_text(encoding="utf-8"), end_id)

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype, uint16 or uint32, that fits every token id."""
        max_id = max(
            self.end_id,
            *tokenizers.Tokenizer.from_str(self.definition).get_vocab().values(),
        )
        return np.dtype("<u2" if max_id < 2**16 else "<u4")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    id_type: np.dtype | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `max_tokens` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids_crc32` and `text_hash`. If `id_type` is set, a binary `ids` column also holds the token ids in that dtype.

    The end id is appended to every document, so a null or empty text yields one token. When a document is split, only
    its first piece may be shorter than `max_tokens`. The checksum is computed over little-endian 32-bit ids.
    `text_hash` covers the full text and distinguishes the pieces of documents with duplicate or null ids.
    """
    if max_tokens < 1:
        raise ValueError("A sequence needs room for a token.")
    schema = PIECE_SCHEMA if id_type is None else f"{PIECE_SCHEMA}, ids binary"
    texts = docs.select(
        "doc_id", "text", F.xxhash64(text_or_empty()).alias("text_hash")
    )
    return map_batches(
        texts, partial(_tokenize_batches, tokenizer, max_tokens, id_type), schema
    )


def _tokenize_batches(
    tokenizer: Tokenizer,
    max_tokens: int,
    id_type: np.dtype | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnValues]:
    encoder = None
    for batch in slice_batches(batches, _SHARED_BYTES):
        encoder = encoder or Encoder(tokenizer.definition)
        chunks = list(slice_batches([batch], _SLICE_BYTES))
        for chunk, (ids, offsets) in zip(
            chunks, encoder.encode([chunk["text"] for chunk in chunks])
        ):
            ids = np.insert(ids, offsets[1:], tokenizer.end_id).astype("<u4")
            lengths = np.diff(offsets) + 1
            n_pieces = -(-lengths // max_tokens)
            doc_idx = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
            piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
            end = lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
            start = np.maximum(end - max_tokens, 0)
            piece_offsets = lengths_to_offsets(end - start)
            columns = {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": start,
                "length": end - start,
                "ids_crc32": list(map(zlib.crc32, np.split(ids, piece_offsets[1:-1]))),
                "text_hash": chunk["text_hash"].take(doc_idx),
            }
            yield (
                columns
                if id_type is None
                else columns | {"ids": to_binary(ids.astype(id_type), piece_offsets)}
            )


class Encoder:
    """Produces exactly the same ids as the `tokenizers` library, but deduplicates words first where that is safe.

    A plain byte-level BPE tokenizer always starts a new token at a space followed by non-whitespace, and at a
    punctuation mark or newline after a letter. Text after such a boundary never affects the tokens before it.
    Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._works_by_word = _is_plain_byte_level_bpe(config)
        if self._works_by_word:
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            # A byte-level vocabulary uses one character per byte, so a token's length is its size in bytes.
            id_to_token = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added_tokens
            self._token_bytes = np.zeros(max(id_to_token) + 1, np.int32)
            self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
            self._begins_word = np.ones(256, bool)
            self._begins_word[
                _WHITESPACE_LEAD_BYTES
                + [content[0] for content in added_tokens.values()]
            ] = False
            self._ends_word = np.isin(
                np.arange(256),
                list(_PUNCTUATION_BYTES.difference(*added_tokens.values())),
            )

    def encode(self, chunks: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each array of texts."""
        if not self._works_by_word:
            yield from (
                self._encode_whole(texts.fill_null("").to_pylist()) for texts in chunks
            )
            return
        distinct_words, codes, word_offsets = releasing(self._distinct_words, chunks)
        lookup_table = to_list(*releasing(self._encode_words, distinct_words))
        yield from map(partial(_gather_token_ids, lookup_table), codes, word_offsets)

    def _distinct_words(
        self, chunks: list[pa.Array]
    ) -> tuple[pa.Array, list[np.ndarray], tuple[np.ndarray, ...]]:
        """Return the distinct words, along with each chunk's dictionary codes and per-text word offsets."""
        words, word_offsets = zip(*map(self._split, chunks))
        # Append an empty word so that Arrow has a value to encode even if all texts are empty.
        encoded = (
            pa.chunked_array([*words, [b""]], pa.large_binary())
            .dictionary_encode()
            .combine_chunks()
        )
        return (
            encoded.dictionary,
            np.split(encoded.indices.to_numpy(), np.cumsum(list(map(len, words)))),
            word_offsets,
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of length `len(data) + 1` marking spaces guaranteed to start a token in their own string."""
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[: max(len(data) - 1, 0)] = (
            data[:-1] == 0x20
        ) & self._begins_word[data[1:]]
        is_word_start[offsets - 1] = False
        return is_word_start

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping leading spaces. Return the words and per-text word offsets."""
        data, offsets = from_binary(texts)
        return _split_into_fragments(data, offsets, self._word_starts(data, offsets))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words, first splitting them at punctuation to deduplicate further."""
        data, offsets = from_binary(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_LETTER[data[:-1]] & self._ends_word[data[1:]]
        fragments, fragment_offsets = _split_into_fragments(data, offsets, is_boundary)
        encoded = fragments.dictionary_encode()
        return _gather_token_ids(
            to_list(*self._encode_strung(encoded.dictionary)),
            encoded.indices.to_numpy(),
            fragment_offsets,
        )

    def _encode_strung(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate words to encode many per call, then recover per-word offsets from the token byte lengths."""
        data, offsets = from_binary(words)
        is_boundary = ~self._word_starts(data, offsets)[offsets]
        is_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binary(data, offsets[is_boundary]).cast(pa.large_string()).to_pylist()
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(encoding.ids, np.uint32)
            for text_batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(text_batch), add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


def _split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split strings before each boundary byte. Return the fragments and per-string fragment offsets."""
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def _gather_token_ids(
    table: pa.ListArray, codes: np.ndarray, firsts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up fragment `codes` in `table`. Return the flattened token ids and per-string offsets."""
    ids = table.take(codes)
    return ids.values.to_numpy(), ids.offsets.to_numpy()[firsts].astype(np.int64)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the config describes a plain byte-level BPE tokenizer that preserves every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )
