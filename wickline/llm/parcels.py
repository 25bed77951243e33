"""Shuffle large numbers of small records as compressed batches, one batch per row.

A Spark row is several times the size of a fingerprint or a phrase, so each task sends one batch per destination address.
Records are serialized by byte plane, which makes constant and sorted values compress well.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wickline.llm.buffers import from_binary, lengths_to_offsets, releasing, to_binary
from wickline.operators.arrow import ColumnValues, map_groups, sort_table_by

FAN_OUT_CONFIG_KEY = "spark.wickline.parcelsPerBlock"
PACKED_RECORDS_SCHEMA = "address int, n_records int, n_bytes bigint, content binary"

_FAN_OUT = 2**14
_CODEC = "zstd"


@dataclass(frozen=True)
class Post:
    """Shuffles batched records by integer address. A record has an `address`, other 32-bit `fields` and optional `text`."""

    fields: tuple[str, ...]
    has_text: bool
    addresses_per_relay: int

    @classmethod
    def of(
        cls, spark: SparkSession, n_addresses: int, *fields: str, has_text: bool = False
    ) -> "Post":
        """Configure the shuffle. Above the fan-out limit, add an intermediate relay stage to avoid tiny batches."""
        is_direct = n_addresses <= int(
            spark.conf.get(FAN_OUT_CONFIG_KEY, str(_FAN_OUT))
        )
        return cls(
            ("address", *fields),
            has_text,
            1 if is_direct else math.isqrt(n_addresses) + 1,
        )

    def send(self, records: pa.Table, sender_id: int) -> ColumnValues:
        """Pack one sender's records into batches. Senders are assigned round-robin to the relays for an address range."""
        return self._pack(
            records, self.addresses_per_relay, sender_id % self.addresses_per_relay
        )

    def deliver(self, batches: DataFrame, n_partitions: int) -> DataFrame:
        """Shuffle all batches for address `a` to partition `a % n_partitions`."""
        if self.addresses_per_relay > 1:
            relay_batches = batches.repartitionById(n_partitions, "address")
            batches = map_groups(
                relay_batches,
                ["address"],
                lambda rows: releasing(self._relay, rows),
                PACKED_RECORDS_SCHEMA,
            )
        return batches.repartitionById(n_partitions, "address")

    def open(self, batches: pa.Table) -> pa.Table:
        """Decompress and unpack batches into a table of records."""
        bounds = lengths_to_offsets(batches["n_records"].to_numpy())
        codec = pa.Codec(_CODEC)
        texts = [np.empty(0, np.uint8)]
        values = np.empty((len(self.fields) + self.has_text, bounds[-1]), "<u4")
        for (start, end), n_bytes, content in zip(
            pairwise(bounds), batches["n_bytes"].to_pylist(), batches["content"]
        ):
            data = np.frombuffer(
                codec.decompress(content.as_buffer(), n_bytes), np.uint8
            )
            planes = _view_byte_planes(values, start, end)
            planes[:] = data[: planes.size].reshape(planes.shape)
            texts.append(data[planes.size :].copy())
        text_column = (
            {"text": to_binary(np.concatenate(texts), lengths_to_offsets(values[-1]))}
            if self.has_text
            else {}
        )
        return pa.table(dict(zip(self.fields, values)) | text_column)

    def _relay(self, batches: pa.Table) -> ColumnValues:
        return self._pack(self.open(batches), 1, 0)

    def _pack(
        self, records: pa.Table, addresses_per_batch: int, relay_offset: int
    ) -> ColumnValues:
        records, codec = sort_table_by(records, "address"), pa.Codec(_CODEC)
        columns = [records[name].to_numpy() for name in self.fields]
        text, offsets = from_binary(records["text"]) if self.has_text else (None, None)
        values = np.array(
            [*columns, np.diff(offsets)] if self.has_text else columns, "<u4"
        )
        addresses = (
            columns[0].astype(np.int32) // addresses_per_batch * addresses_per_batch
            + relay_offset
        )
        bounds = np.append(np.flatnonzero(np.diff(addresses, prepend=-1)), len(records))

        batches = {
            "address": addresses[bounds[:-1]],
            "n_records": np.diff(bounds),
            "n_bytes": [],
            "content": [],
        }
        for start, end in pairwise(bounds):
            data = _view_byte_planes(values, start, end).tobytes()
            if self.has_text:
                data += text[offsets[start] : offsets[end]].tobytes()
            batches["n_bytes"].append(len(data))
            batches["content"].append(codec.compress(data, asbytes=True))
        return batches


def _view_byte_planes(values: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return a byte view of records `start:end` with axes (field, byte, record)."""
    return (
        values.view(np.uint8)
        .reshape(len(values), -1, values.itemsize)[:, start:end]
        .transpose(0, 2, 1)
    )
