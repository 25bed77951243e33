"""Compute exact counts of the frequent phrases in a corpus, materializing text only for frequent fingerprints.

1. Partition documents into blocks of a few megabytes and compute each n-gram's Rabin-Karp fingerprint from polynomial
   prefix hashes. Compare occurrences with equal fingerprints word by word and aggregate matches into one record: the
   fingerprint, the count, and a pointer to one occurrence.
2. Shuffle the records to buckets and sum the counts by fingerprint. Collisions can only increase a sum, so there are no
   false negatives. Send the records of frequent fingerprints back to their source blocks.
3. Resolve the pointers to phrase text within each block and shuffle the phrases to the buckets.
4. Aggregate again by phrase text to resolve fingerprint collisions. Phrases become Spark rows only at this point, with
   one row per phrase.

Text is shuffled once; steps 1 and 3 reuse the same shuffle files. Blocks and buckets scale in number, not in size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.buffers import (
    Words,
    from_binary,
    lengths_to_offsets,
    ranges,
    releasing,
    to_binary,
    to_list,
)
from wickline.llm.counting import TextBlocks
from wickline.llm.parcels import PACKED_RECORDS_SCHEMA, Post
from wickline.operators.arrow import ColumnValues, map_groups

UNKNOWN_LANGUAGE = "und"

# Fingerprint bits per bucket. With a few million records per bucket, collisions add less than one to a sum on average.
_BUCKET_BITS = 24
# Phrases cannot span these punctuation marks or line breaks.
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + _PHRASE_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(_PHRASE_DELIMITERS)).encode(),
)

_COUNT_SCHEMA = "lang string, phrase string, count bigint"


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return the `count` per `lang` of each `phrase` of up to `max_words` words with at least `min_count` occurrences.

    Text is split into segments at punctuation and line breaks, then into words at spaces and tabs. ASCII letters are
    lowercased. Overlapping occurrences are counted. Each language with any words also gets a null-phrase row holding its
    total word count. A null language becomes `und`. Each text is processed in full by one task, regardless of length.
    """
    spark = docs.sparkSession
    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    blocks = TextBlocks.of(docs.select("doc_id", language, "text"))
    buckets_per_length = math.ceil(blocks.n_blocks / 2)
    counter = _FingerprintCounter(
        min_count,
        max_words,
        buckets_per_length,
        fingerprints=Post.of(
            spark,
            max_words * buckets_per_length,
            "fingerprint",
            "count",
            "block",
            "first",
        ),
        pointers=Post.of(spark, blocks.n_blocks, "bucket", "count", "first"),
        phrases=Post.of(spark, max_words * buckets_per_length, "count", has_text=True),
    )
    batch_schema = to_arrow_schema(StructType.fromDDL(PACKED_RECORDS_SCHEMA))

    def apply_by_key(
        rows: DataFrame,
        key: str,
        function: Callable,
        schema: str = PACKED_RECORDS_SCHEMA,
    ) -> DataFrame:
        return map_groups(rows, [key], partial(releasing, function), schema)

    def resolve_pointers(rows: pa.Table, pointer_batches: pa.Table) -> pa.Table:
        return pa.table(
            dict(releasing(counter.spell, rows, pointer_batches)), schema=batch_schema
        )

    fingerprints = counter.fingerprints.deliver(
        apply_by_key(blocks.frame, "block", counter.fingerprint), blocks.n_tasks
    )
    pointers = counter.pointers.deliver(
        apply_by_key(fingerprints, "address", counter.select), blocks.n_tasks
    )
    candidates = (
        blocks.frame.groupBy("block")
        .cogroup(pointers.groupBy("address"))
        .applyInArrow(resolve_pointers, PACKED_RECORDS_SCHEMA)
    )
    return apply_by_key(
        counter.phrases.deliver(candidates, blocks.n_tasks),
        "address",
        counter.verify,
        _COUNT_SCHEMA,
    )


@dataclass(frozen=True)
class _Block:
    """A tokenized block of documents. Texts are sorted so that word positions are deterministic across reads."""

    words: Words
    languages: pa.Array
    language: np.ndarray
    """Index into `languages` for each word."""

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        rows = rows.sort_by([("lang", "ascending"), ("text", "ascending")])
        data, offsets = from_binary(rows["text"])
        words = Words.of(
            to_binary(
                np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
                offsets,
            )
        )
        encoded = rows["lang"].combine_chunks().dictionary_encode()
        return cls(
            words,
            encoded.dictionary,
            np.repeat(encoded.indices.to_numpy(), words.counts),
        )

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its segment, inclusive."""
        breaks = np.concatenate(
            [np.flatnonzero(self.words.data == ord("\n")), self.words.text_offsets]
        )
        bounds = np.searchsorted(self.words.starts, np.sort(breaks))
        return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(self.language))

    @property
    def language_hashes(self) -> np.ndarray:
        return np.array(
            [
                xxhash.xxh3_64_intdigest(name.encode())
                for name in self.languages.to_pylist()
            ],
            np.uint64,
        )

    def fingerprints(self, first: np.ndarray, n_words: int) -> np.ndarray:
        """Hash each n-gram together with its language."""
        return (
            next(self.words.run_hashes(first, first + n_words))
            + self.language_hashes[self.language[first]]
        )

    def changes(self, first: np.ndarray, n_words: int) -> np.ndarray:
        """Return the indices of n-grams whose words or language differ from the previous n-gram in the list."""
        differs = np.diff(self.language[first], prepend=-1) != 0
        for offset in range(n_words):
            differs |= np.diff(self.words.codes[first + offset], prepend=-1) != 0
        return np.flatnonzero(differs)


@dataclass(frozen=True)
class _FingerprintCounter:
    """Aggregates n-gram counts by fingerprint, using separate buckets for each n-gram length."""

    min_count: int
    max_words: int
    buckets_per_length: int
    fingerprints: Post
    pointers: Post
    phrases: Post

    def fingerprint(self, rows: pa.Table) -> ColumnValues:
        """Fingerprint all n-grams in a block and pack the records into batches."""
        block = _Block.of(rows)
        block_id = rows["block"][0].as_py()
        remaining_words, batches = block.room(), []
        for n_words in range(1, self.max_words + 1):
            records = self._records(
                block, np.flatnonzero(remaining_words >= n_words), n_words
            )
            records["block"] = np.full(len(records["first"]), block_id, np.uint32)
            batches.append(self.fingerprints.send(pa.table(records), block_id))
        return {
            name: [value for columns in batches for value in columns[name]]
            for name in batches[0]
        }

    def select(self, batches: pa.Table) -> ColumnValues:
        """Filter a bucket to its frequent fingerprints and address their pointers to the source blocks."""
        records = self.fingerprints.open(batches)
        _, group_ids = np.unique(records["fingerprint"], return_inverse=True)
        frequent = records.filter(
            np.bincount(group_ids, records["count"])[group_ids] >= self.min_count
        )
        pointers = frequent.rename_columns({"block": "address", "address": "bucket"})
        return self.pointers.send(pointers, batches["address"][0].as_py())

    def spell(self, rows: pa.Table, batches: pa.Table) -> ColumnValues:
        """Resolve a block's pointers to newline-separated phrase and language. An empty phrase holds the word total."""
        block = _Block.of(rows)
        pointers = self.pointers.open(batches)
        bucket, count, first = (
            pointers[name].to_numpy().astype(np.int64)
            for name in ("bucket", "count", "first")
        )
        n_words = bucket // self.buckets_per_length + 1
        language_ids = np.arange(len(block.languages))
        words = block.words.vocabulary.take(
            block.words.codes[ranges(first, n_words)]
        ).cast(pa.string())
        phrases = pc.binary_join(
            to_list(words, lengths_to_offsets(np.append(n_words, 0 * language_ids))),
            " ",
        )
        languages = block.languages.take(np.append(block.language[first], language_ids))
        records = {
            "address": np.append(
                bucket,
                (block.language_hashes % self.buckets_per_length).astype(np.int64),
            ),
            "count": np.append(
                count, np.bincount(block.language, minlength=len(language_ids))
            ),
            "text": pc.binary_join_element_wise(phrases, languages, "\n"),
        }
        return self.phrases.send(pa.table(records), rows["block"][0].as_py())

    def verify(self, batches: pa.Table) -> ColumnValues:
        """Aggregate a bucket by phrase text and drop false positives caused by fingerprint collisions."""
        totals = (
            self.phrases.open(batches)
            .group_by("text", use_threads=False)
            .aggregate([("count", "sum")])
        )
        parts = pc.split_pattern(totals["text"].cast(pa.string()), "\n", max_splits=1)
        count = totals["count_sum"]
        phrase = pc.list_element(parts, 0)
        lang = pc.list_element(parts, 1)
        is_total = pc.equal(phrase, "")
        columns = {
            "lang": lang,
            "phrase": pc.if_else(is_total, None, phrase),
            "count": count,
        }
        is_frequent = count.to_numpy() >= np.where(is_total, 1, self.min_count)
        return {name: column.filter(is_frequent) for name, column in columns.items()}

    def _records(
        self, block: _Block, first: np.ndarray, n_words: int
    ) -> dict[str, np.ndarray]:
        """Build count records for the n-grams starting at positions `first`, sorted by bucket and fingerprint."""
        hashes = (
            block.fingerprints(first, n_words)
            % (self.buckets_per_length << _BUCKET_BITS)
        ).astype(np.int64)
        order = np.argsort(hashes)
        run_starts = block.changes(first[order], n_words)
        bucket, fingerprint = np.divmod(hashes[order[run_starts]], 1 << _BUCKET_BITS)
        return {
            "address": (n_words - 1) * self.buckets_per_length + bucket,
            "fingerprint": fingerprint,
            "count": np.diff(run_starts, append=len(first)),
            "first": first[order[run_starts]],
        }
