"""Streaming byte-level BPE encoder and decoder.

The encoder accepts byte chunks with arbitrary boundaries. It emits a token once the vocabulary's lookahead has been
read past it and buffers only the trailing bytes, so its state is bounded regardless of text or word length.
The decoder buffers only the bytes of an incomplete character. Both match the output of the `tokenizers` library.
"""

import codecs
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.errors import WicklineError
from wickline.llm.bpe_merges import NO_TOKEN, Merges
from wickline.llm.bpe_words import MAX_CHARACTER_BYTES, Splitter
from wickline.llm.buffers import (
    from_binary,
    map_batches,
    lengths_to_offsets,
    release_memory,
    to_binary,
    to_list,
)
from wickline.llm.tokens import Tokenizer
from wickline.operators.arrow import ColumnValues

CHUNK_BYTES = 2 * 2**20
CHUNK_IDS = 2**16

# A byte-level vocabulary maps printable bytes to themselves and the rest, in order, to code points starting at 256.
_PRINTABLE = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer compiled for streaming encoding and decoding."""

    merges: Merges
    splitter: Splitter
    special_ids: dict[bytes, int]
    spellings: pa.LargeBinaryArray
    """Decoded bytes, indexed by token id."""

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Compile a tokenizer file, by default the byte-level one in `$TOKENIZER_DIR`."""
        return cls.parse(Tokenizer.load(path).definition)

    @classmethod
    def parse(cls, definition: str) -> "Vocabulary":
        """Compile a definition in the JSON format of the `tokenizers` library. Truncation and padding are ignored."""
        config = json.loads(definition)
        if unsupported := _unsupported_options(config):
            raise WicklineError(
                f"Only plain byte-level BPE can be streamed. This has {', '.join(unsupported)}."
            )
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {
            token: _token_to_bytes(token) for token in model["vocab"] | added_tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        bytes_to_id = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        id_to_bytes = {
            token_id: token_bytes[token]
            for token, token_id in (model["vocab"] | added_tokens).items()
        }
        special_ids = {
            content.encode(): token_id for content, token_id in added_tokens.items()
        }
        return cls(
            Merges.of(
                [(token_bytes[left], token_bytes[right]) for left, right in pairs],
                bytes_to_id,
            ),
            Splitter.of(list(special_ids)),
            special_ids,
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
        )

    @property
    def lookahead(self) -> int:
        """Number of bytes that must follow a token before it is final, covering pre-tokenization and merging."""
        return self.splitter.lookahead + self.merges.lookahead


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for every row, even if `doc_id` is duplicated or null.

    Null or empty text yields no ids. Special token strings in the text are encoded as those tokens. No shuffle is
    required. Apart from the rows themselves, task memory depends only on `chunk_bytes`, not on text length.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk needs room for a byte.")
    encode = partial(_encode_batches, vocabulary, chunk_bytes)
    return map_batches(
        docs_df.select("doc_id", "text"), encode, "doc_id bigint, ids array<int>"
    )


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, chunk_ids: int = CHUNK_IDS
) -> DataFrame:
    """Decode `ids`, including special tokens, into a `text` column, replacing any existing one.

    Null or empty `ids` decode to an empty string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)

        def decode_document(ids: np.ndarray) -> str:
            parts = [
                decoder.feed(ids[start : start + chunk_ids])
                for start in range(0, len(ids), chunk_ids)
            ]
            return "".join(parts) + decoder.finish()

        for batch in batches:
            ids, offsets = (
                batch.values.fill_null(NO_TOKEN).to_numpy(),
                batch.offsets.to_numpy(),
            )
            yield pa.array(
                map(decode_document, np.split(ids, offsets)[1:-1]),
                pa.string(),
                size=len(batch),
            )
        release_memory()

    return encoded_df.withColumn("text", decode(F.coalesce("ids", F.array())))


class Encoder:
    """Incrementally encodes a stream of UTF-8 texts into token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._lengths = np.diff(from_binary(vocabulary.spellings)[1]).astype(np.int32)
        self._lengths[list(vocabulary.special_ids.values())] = list(
            map(len, vocabulary.special_ids)
        )
        self.held = b""
        """Buffer of pending bytes, prefixed by a few finalized bytes that only serve as pre-tokenization context."""
        self._n_settled = 0

    def feed(
        self, chunk: bytes, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the next chunk. `text_ends` holds the ascending byte offsets at which texts end within it.

        Return the newly finalized token ids and the end offset of each of those texts within the ids.
        """
        data = self.held + chunk
        text_ends = text_ends + len(self.held)
        complete_chars, _ = codecs.utf_8_decode(data)
        word_offsets = self._vocabulary.splitter.cuts(complete_chars, text_ends)
        pending_offsets = np.append(
            self._n_settled, word_offsets[word_offsets > self._n_settled]
        )
        ids = self._word_ids(to_binary(np.frombuffer(data, np.uint8), pending_offsets))
        token_offsets = self._n_settled + lengths_to_offsets(self._lengths[ids])

        emit_limit = max(
            len(data) - self._vocabulary.lookahead, self._n_settled, *text_ends[-1:]
        )
        n_ids = np.searchsorted(token_offsets, emit_limit, side="right") - 1
        self._hold(data, int(token_offsets[n_ids]), word_offsets)
        return ids[:n_ids], np.searchsorted(token_offsets, text_ends)

    def _word_ids(self, words: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of the words. Merges are applied once per distinct word."""
        encoded = words.dictionary_encode()
        special_ids = self._vocabulary.special_ids
        data, offsets = from_binary(encoded.dictionary)
        special_indices = pc.index_in(
            encoded.dictionary, pa.array(list(special_ids), pa.large_binary())
        )
        is_regular = special_indices.is_null().to_numpy(zero_copy_only=False)
        tokens = self._vocabulary.merges.apply(
            data, offsets[:-1][is_regular], offsets[1:][is_regular]
        )
        tokens[offsets[:-1][~is_regular]] = np.take(
            list(special_ids.values()), special_indices.drop_null()
        )
        starts = np.flatnonzero(tokens != NO_TOKEN)
        return (
            to_list(tokens[starts], np.searchsorted(starts, offsets))
            .take(encoded.indices)
            .values.to_numpy()
        )

    def _hold(self, data: bytes, finalized_end: int, word_offsets: np.ndarray) -> None:
        word_start = word_offsets[
            np.searchsorted(word_offsets, finalized_end, side="right") - 1
        ]
        start = max(word_start, finalized_end - MAX_CHARACTER_BYTES)
        while start > word_start and data[start] & 0xC0 == 0x80:
            start -= 1
        self.held, self._n_settled = data[start:], finalized_end - start


class Decoder:
    """Incrementally decodes token ids into text. A character spanning several tokens is emitted with the last one."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = vocabulary.spellings
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next token ids and return the completed characters."""
        data, _ = from_binary(
            self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
        )
        return self._characters.decode(data.tobytes())

    def finish(self) -> str:
        """Flush the decoder at the end of a text, returning U+FFFD for any incomplete character."""
        return self._characters.decode(b"", final=True)


def _encode_batches(
    vocabulary: Vocabulary, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnValues]:
    encoder = Encoder(vocabulary)
    for batch in batches:
        data, offsets = from_binary(batch["text"])
        n_emitted, pending_ids = 0, []
        for start in range(0, max(len(data), 1), chunk_bytes):
            n_complete = np.searchsorted(offsets[1:], start + chunk_bytes, side="right")
            text_ends = offsets[1:][n_emitted:n_complete] - start
            ids, ends = encoder.feed(
                data[start : start + chunk_bytes].tobytes(), text_ends
            )
            if len(ends):
                id_lists = to_list(
                    np.concatenate([*pending_ids, ids]),
                    np.append(0, ends + sum(map(len, pending_ids))),
                )
                yield {"doc_id": batch["doc_id"][n_emitted:n_complete], "ids": id_lists}
                n_emitted = n_complete
                pending_ids = []
                ids = ids[ends[-1] :]
            pending_ids.append(ids)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_BYTE_OF.get, token))
        if _BYTE_OF.keys() >= set(token)
        else token.encode()
    )


def _unsupported_options(config: dict) -> list[str]:
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    options = {
        "a normalizer": config["normalizer"],
        "another way to find words": splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True),
        "a prefixed space": splitter.get("add_prefix_space"),
        "another decoder": (config["decoder"] or {}).get("type") != "ByteLevel",
        "another model": model.get("type") != "BPE"
        or not _BYTE_OF.keys() <= model["vocab"].keys(),
        "marks on subwords": model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        "merges that may be skipped": model.get("dropout")
        or model.get("ignore_merges"),
        "added tokens that depend on their surroundings": any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        ),
        "added tokens that are matched in two passes": len(
            {token["normalized"] for token in added_tokens}
        )
        > 1,
    }
    return [name for name, is_used in options.items() if is_used]
