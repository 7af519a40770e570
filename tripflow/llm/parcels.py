"""Shuffle billions of tiny records as a few compressed rows.

A Spark row costs several times the dozen bytes of a hash and a count. So the input is grouped into
*shards*, and each shard packs all its records for one *bucket* into a single row, a *message*.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripflow.llm.arrays import run_start_mask, lengths_to_offsets

MESSAGE_SCHEMA = "receiver bigint, sender bigint, parcel binary"

_KEYS_PER_BUCKET = 1_000_000
_REQUEST_DTYPE = np.dtype([("gap", np.uint64), ("value", np.int64)])


def pack_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress fixed-width records, so that small values take little space."""
    byte_planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode the records in a payload produced by :func:`pack_records`."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return byte_planes.T.copy().view(dtype).ravel()


def group_by_receiver(
    receivers: np.ndarray, records: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Group records by receiver, preserving their order within each group."""
    order = np.argsort(receivers, kind="stable")
    receivers, records = receivers[order], records[order]
    offsets = [*np.flatnonzero(run_start_mask(receivers)).tolist(), len(order)]
    return [
        (int(receivers[start]), records[start:end]) for start, end in pairwise(offsets)
    ]


def build_message_table(
    sender: int, batches: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    """Build a :data:`MESSAGE_SCHEMA` table from ``(receiver, records)`` pairs."""
    rows = [
        {"receiver": receiver, "sender": sender, "parcel": pack_records(records)}
        for receiver, records in batches
    ]
    types = {"receiver": pa.int64(), "sender": pa.int64(), "parcel": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema(types))


def deliver(
    shards: DataFrame,
    messages: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup the rows of each ``shard`` with its incoming messages and apply ``handler``."""
    return (
        shards.groupBy("shard")
        .cogroup(messages.groupBy("receiver"))
        .applyInArrow(handler, schema)
    )


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregate values by hashed key across shards and send each shard the results for its keys.

    Values are reduced with ``combine``. Each shard pre-aggregates locally, so even a hot key sends
    its bucket only one record per shard. Keys are truncated for the shuffle: about one in 300,000
    collides with an unrelated key and shares its aggregate, but equal keys always get the same one.
    """

    expected_keys: int
    combine: np.ufunc

    def ask(self, shard: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """Build one shard's request messages from its pre-aggregated keys and values."""
        distinct_keys, aggregates, _ = self._totals(keys, values)
        bucket_count = max(16, math.ceil(self.expected_keys / _KEYS_PER_BUCKET))
        receivers = distinct_keys // np.uint64(2**64 // bucket_count + 1)
        requests = np.empty(len(distinct_keys), _REQUEST_DTYPE)
        requests["gap"] = distinct_keys >> np.uint64(
            max(0, 26 - bucket_count.bit_length())
        )
        requests["value"] = aggregates
        batches = group_by_receiver(receivers, requests)
        for _, batch in batches:
            batch["gap"][1:] = np.diff(batch["gap"])
        return build_message_table(shard, batches)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Build response messages holding each global aggregate minus the shard's local value."""

        def aggregate_bucket(messages: pa.Table) -> pa.Table:
            batches = [
                unpack_records(payload, _REQUEST_DTYPE)
                for payload in messages["parcel"].to_pylist()
            ]
            keys = np.concatenate([np.cumsum(batch["gap"]) for batch in batches])
            values = np.concatenate([batch["value"] for batch in batches])
            _, aggregates, inverse = self._totals(keys, values)
            deltas = np.split(
                aggregates[inverse] - values,
                lengths_to_offsets(list(map(len, batches)))[1:-1],
            )
            senders = messages["sender"].to_pylist()
            return build_message_table(
                messages["receiver"][0].as_py(), zip(senders, deltas)
            )

        return requests.groupBy("receiver").applyInArrow(
            aggregate_bucket, MESSAGE_SCHEMA
        )

    def read(
        self, responses: pa.Table, keys: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return the global aggregate for each key.

        ``keys`` and ``values`` must match those passed to :meth:`ask`.
        """
        _, aggregates, inverse = self._totals(keys, values)
        payloads = responses.sort_by("sender")["parcel"].to_pylist()
        if payloads:
            aggregates += np.concatenate(
                [unpack_records(payload, aggregates.dtype) for payload in payloads]
            )
        return aggregates[inverse]

    def _totals(self, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct keys, their aggregates, and each key's index among them."""
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        inverse = np.empty(len(keys), np.int64)
        inverse[order] = np.cumsum(is_run_start) - 1
        aggregates = self.combine.reduceat(
            values[order].astype(np.int64), np.flatnonzero(is_run_start)
        )
        return keys[order[is_run_start]], aggregates, inverse
