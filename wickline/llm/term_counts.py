"""Compute term and document frequencies for each source in a corpus."""

from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.buffers import (
    Words,
    from_binary,
    map_batches,
    offsets_to_parent_indices,
    slice_batches,
    to_binary,
)
from wickline.operators.arrow import ColumnValues

_SLICE_BYTES = 8 * 2**20

# Lowercases ASCII letters and replaces all other ASCII characters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters else ord(" ")
    for byte in range(256)
).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """Return the term frequency (`count`) and document frequency (`n_docs`) per `lang`, `source` and `term`.

    `lang` and `source` must not be null. A term is a sequence of lowercased ASCII letters and any non-ASCII characters.
    Counts are pre-aggregated map-side, so frequent terms and large sources do not skew the shuffle.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnValues]:
        return map(_count_slice_terms, slice_batches(batches, _SLICE_BYTES))

    schema = "lang string, source string, term string, count bigint, n_docs bigint"
    partial_counts = map_batches(
        docs.select("lang", "source", "text"), count_partition_terms, schema
    )
    return partial_counts.groupBy("lang", "source", "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "n_docs"))
    )


def _count_slice_terms(rows: pa.RecordBatch) -> ColumnValues:
    rows = rows.sort_by([("lang", "ascending"), ("source", "ascending")])
    lang_codes, source_codes = (
        rows[name].dictionary_encode().indices.to_numpy() for name in ("lang", "source")
    )
    group_ids = np.cumsum(
        (np.diff(lang_codes, prepend=0) != 0) | (np.diff(source_codes, prepend=0) != 0)
    )
    data, offsets = from_binary(rows["text"])
    terms = Words.of(
        to_binary(
            np.frombuffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8),
            offsets,
        )
    )

    term_doc_keys, counts = np.unique(
        terms.codes.astype(np.int64) * len(rows)
        + offsets_to_parent_indices(terms.offsets),
        return_counts=True,
    )
    term_codes, doc_indices = np.divmod(term_doc_keys, len(rows))
    run_starts = np.flatnonzero(
        np.diff(term_codes * len(rows) + group_ids[doc_indices], prepend=-1)
    )
    return {
        "lang": rows["lang"].take(doc_indices[run_starts]),
        "source": rows["source"].take(doc_indices[run_starts]),
        "term": terms.vocabulary.take(term_codes[run_starts]),
        "count": np.add.reduceat(counts, run_starts),
        "n_docs": np.diff(run_starts, append=len(term_doc_keys)),
    }
