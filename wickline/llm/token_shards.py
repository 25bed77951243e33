"""Write a corpus as packed token matrices that a trainer can memory-map.

Document pieces are hash-partitioned into shards, and each shard is packed using best-fit decreasing. A shard is a
directory of NumPy files, described by `Shard`. Each write creates a numbered version under the root, containing the
shards and a `manifest` table, which becomes visible only once complete. Tasks are idempotent: a shard's content depends
only on its pieces, and each file is written to a temporary path and then renamed.

Tasks access the root through PyArrow, which supports shared mounts, HDFS, S3, GCS and Azure. If access requires the
session's Hadoop configuration and credentials, use `write_token_table` to write the same sequences as Parquet via Spark.
"""

import io
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.best_fit import pack_best_fit
from wickline.llm.buffers import from_binary, map_batches, total_text_size, to_list
from wickline.llm.tokens import (
    LONGEST_FIRST_SORT_KEYS,
    MAX_SEQUENCE_TOKENS,
    Tokenizer,
    tokenize_into_pieces,
)
from wickline.operators.arrow import ColumnValues, map_groups, matrix_to_list_array
from wickline.storage import VersionedStore, get_qualified_uri, write_table

SHARD_TEXT_BYTES = 32 * 2**20

# Sentinel for padding and null IDs in the fields of `Shard.segments`.
NONE = -1

_SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("piece", "<i4"),
        ("start", "<i8"),
        ("text_hash", "<i8"),
        ("has_id", "?"),
    ]
)
_TOKENS_PER_BATCH = 2**20

_MANIFEST_SCHEMA = "shard int, n_sequences bigint, n_pieces bigint, n_tokens bigint"
_SEQUENCE_SCHEMA = """shard int, row int, n_tokens int, input_ids array<int>, cu_seqlens array<int>,
    position_resets array<int>, doc_ids array<bigint>, pieces array<int>, starts array<bigint>,
    text_hashes array<bigint>"""


@dataclass(frozen=True)
class Shard:
    """The arrays of one shard. A segment is a piece of a document, or the padding at the end of a sequence."""

    input_ids: np.ndarray
    """Token IDs with one row per sequence, padded with the EOS token ID."""
    cu_seqlens: np.ndarray
    """The start offset of each segment in the flattened matrix, followed by the end offset of the last."""
    position_resets: np.ndarray
    """A bitmask with one bit per token, packed by row, set where position IDs reset to 0."""
    segments: np.ndarray
    """Per-segment metadata: source `doc_id` (valid if `has_id`), `text_hash`, `piece` index and `start` offset."""

    @classmethod
    def load(cls, shard_dir: str) -> "Shard":
        """Load a shard from a directory."""
        file_system, path = _open(shard_dir)

        def load_array(name: str) -> np.ndarray:
            with file_system.open_input_file(f"{path}/{name}.npy") as file:
                return np.load(io.BytesIO(file.read()))

        return cls(*(load_array(field.name) for field in fields(cls)))

    def save(self, shard_dir: str) -> None:
        """Save the shard to a directory."""
        file_system, path = _open(shard_dir)
        file_system.create_dir(path)
        for name, array in vars(self).items():
            temp_path = f"{path}/.{name}-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as file:
                np.save(file, array)
            file_system.move(temp_path, f"{path}/{name}.npy")

    def reset_mask(self) -> np.ndarray:
        """Unpack `position_resets` into a boolean matrix."""
        return np.unpackbits(
            self.position_resets, axis=1, count=self.input_ids.shape[1]
        ).view(bool)

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment."""
        column_indices = np.arange(self.input_ids.shape[1], dtype=np.int32)
        return column_indices - np.maximum.accumulate(
            self.reset_mask() * column_indices, axis=1
        )


def write_token_shards(
    docs: DataFrame,
    root: str,
    tokenizer: Tokenizer,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Write all documents as a new version under `root` and return its manifest (see `read_manifest`).

    Long documents are split by `tokenize_into_pieces`, never truncated. Null or empty text produces one token. IDs may
    be null or non-unique, and rows are deduplicated on ID and text. Ties are broken by ID, so the output is independent
    of input order and partitioning. Empty input produces a version with no shards.
    """
    spark = docs.sparkSession
    id_type = tokenizer.id_type
    pieces = _partition_pieces_by_shard(docs, tokenizer, max_tokens, shard_text_bytes)
    with VersionedStore(spark, root).writing() as version:
        write_shard = partial(
            _write_shard,
            get_qualified_uri(spark, version),
            max_tokens,
            id_type,
            tokenizer.end_id,
        )
        map_groups(pieces, ["shard"], write_shard, _MANIFEST_SCHEMA).write.mode(
            "overwrite"
        ).parquet(f"{version}/manifest")
    return read_manifest(spark, root)


def write_token_table(
    docs: DataFrame,
    root: str,
    tokenizer: Tokenizer,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Pack documents as in `write_token_shards`, write the sequences as Parquet and return the written table.

    The table has the same rows as `read_sequences` and is stored as a new version under `root`. Spark performs the
    write, so any file system accessible to the session is supported.
    """

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.Table.from_batches(batches).sort_by(LONGEST_FIRST_SORT_KEYS)
        for columns in _iter_shard_sequences(
            pieces["shard"][0].as_py(), _pack(pieces, max_tokens, id_type, pad_id)
        ):
            yield pa.record_batch(dict(columns), schema=arrow_schema)

    id_type = tokenizer.id_type
    pad_id = tokenizer.end_id
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))
    shards = _partition_pieces_by_shard(
        docs, tokenizer, max_tokens, shard_text_bytes
    ).groupBy("shard")
    with VersionedStore(docs.sparkSession, root).writing() as version:
        return write_table(
            shards.applyInArrow(pack_shard, _SEQUENCE_SCHEMA), f"{version}/sequences"
        )


def read_token_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version committed by `write_token_table` under `root`."""
    return spark.read.schema(_SEQUENCE_SCHEMA).parquet(
        f"{VersionedStore(spark, root).current_path('token table')}/sequences"
    )


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest manifest, with one row per shard: `shard`, `n_sequences`, `n_pieces`, `n_tokens` and `folder`."""
    version = get_qualified_uri(
        spark, VersionedStore(spark, root).current_path("token shards")
    )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{version}/manifest")
    return manifest.withColumn(
        "folder", F.concat(F.lit(version), F.format_string("/shard-%08d", "shard"))
    )


def read_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version's shards as a DataFrame with one row per sequence.

    The columns are `shard`, `row`, `n_tokens` (excluding padding), `input_ids` (padded), `cu_seqlens` (from 0 to
    `n_tokens`), `position_resets` (token indices, including padding), `doc_ids`, `pieces`, `starts` and `text_hashes`.
    """
    manifest = read_manifest(spark, root)
    shards = manifest.select("shard", "folder").repartitionById(
        max(1, manifest.count()), "shard"
    )
    return map_batches(shards, _read_shards, _SEQUENCE_SCHEMA)


def _partition_pieces_by_shard(
    docs: DataFrame, tokenizer: Tokenizer, max_tokens: int, shard_text_bytes: int
) -> DataFrame:
    """Tokenize documents and return the deduplicated pieces with their token IDs, in one partition per `shard`."""
    n_shards = max(1, math.ceil(total_text_size(docs) / shard_text_bytes))
    shard_id = F.pmod(F.xxhash64("doc_id", "piece", "text_hash"), F.lit(n_shards)).cast(
        "int"
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer, max_tokens, tokenizer.id_type
    ).withColumn("shard", shard_id)
    return pieces.repartitionById(n_shards, "shard").distinct()


def _open(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to a PyArrow file system and path."""
    is_local_path = location.startswith("/")
    return FileSystem.from_uri(
        location
        if is_local_path
        else quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_shard(
    version: str, max_tokens: int, id_type: np.dtype, pad_id: int, pieces: pa.Table
) -> ColumnValues:
    shard_id = pieces["shard"][0].as_py()
    shard = _pack(pieces.sort_by(LONGEST_FIRST_SORT_KEYS), max_tokens, id_type, pad_id)
    shard.save(f"{version}/shard-{shard_id:08d}")
    return {
        "shard": [shard_id],
        "n_sequences": [len(shard.input_ids)],
        "n_pieces": [len(pieces)],
        "n_tokens": [pieces["length"].to_numpy().sum()],
    }


def _pack(pieces: pa.Table, max_tokens: int, id_type: np.dtype, pad_id: int) -> Shard:
    token_ids, piece_offsets = from_binary(pieces["ids"], id_type)
    lengths = np.diff(piece_offsets)
    row_indices, column_offsets = np.array(
        pack_best_fit(lengths.tolist(), max_tokens)
    ).T
    starts = row_indices * max_tokens + column_offsets
    input_ids = np.full((row_indices.max() + 1, max_tokens), pad_id, id_type)
    for start, piece in zip(starts, np.split(token_ids, piece_offsets[1:-1])):
        input_ids.reshape(-1)[start : start + len(piece)] = piece

    cu_seqlens = np.unique(np.concatenate([starts, starts + lengths, [input_ids.size]]))
    segments = np.full(len(cu_seqlens) - 1, NONE, _SEGMENT_DTYPE)
    segments["has_id"], segment_indices = False, np.searchsorted(cu_seqlens, starts)
    segments["has_id"][segment_indices] = pieces["doc_id"].is_valid().to_numpy()
    for name in ("doc_id", "piece", "start", "text_hash"):
        segments[name][segment_indices] = pieces[name].fill_null(NONE).to_numpy()
    reset_mask = np.zeros(input_ids.size, bool)
    reset_mask[cu_seqlens[:-1]] = True
    return Shard(
        input_ids,
        cu_seqlens,
        np.packbits(reset_mask.reshape(input_ids.shape), axis=1),
        segments,
    )


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
    for batch in batches:
        for entry in batch.to_pylist():
            yield from _iter_shard_sequences(
                entry["shard"], Shard.load(entry["folder"])
            )


def _iter_shard_sequences(shard_id: int, shard: Shard) -> Iterator[ColumnValues]:
    n_rows, seq_len = shard.input_ids.shape
    row_offsets = np.arange(n_rows + 1) * seq_len
    is_piece = shard.segments["piece"] != NONE
    pieces = shard.segments[is_piece]
    ends = (shard.cu_seqlens[1:][is_piece] - 1) % seq_len + 1
    list_offsets = np.searchsorted(shard.cu_seqlens[:-1][is_piece], row_offsets)
    reset_indices = np.flatnonzero(shard.reset_mask())
    columns = {
        "shard": np.full(n_rows, shard_id),
        "row": np.arange(n_rows),
        "n_tokens": ends[list_offsets[1:] - 1],
        "cu_seqlens": to_list(
            np.insert(ends, list_offsets[:-1], 0), list_offsets + np.arange(n_rows + 1)
        ),
        "position_resets": to_list(
            reset_indices % seq_len, np.searchsorted(reset_indices, row_offsets)
        ),
        "doc_ids": to_list(
            pa.array(pieces["doc_id"].copy(), mask=~pieces["has_id"]), list_offsets
        ),
        "pieces": to_list(pieces["piece"].copy(), list_offsets),
        "starts": to_list(pieces["start"].copy(), list_offsets),
        "text_hashes": to_list(pieces["text_hash"].copy(), list_offsets),
    }
    rows_per_batch = max(1, _TOKENS_PER_BATCH // seq_len)
    for start in range(0, n_rows, rows_per_batch):
        row_slice = slice(start, start + rows_per_batch)
        input_ids = matrix_to_list_array(shard.input_ids[row_slice].astype(np.int32))
        yield {name: values[row_slice] for name, values in columns.items()} | {
            "input_ids": input_ids
        }
