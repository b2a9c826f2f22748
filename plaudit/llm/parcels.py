"""Batched shuffling of records that are only a few bytes each, roughly one per word of a corpus.

One Spark row per record would be mostly overhead. Instead, each task packs all its records for an
``address`` (the shuffle key) into one compressed payload row, and a ``groupBy`` collects the
payloads for each address.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PAYLOAD_SCHEMA = "address bigint, records binary"


def pack_records(records: np.ndarray, addresses: np.ndarray) -> pa.Table:
    """Pack a structured array into one compressed payload per address, preserving record order."""
    order = np.argsort(addresses, kind="stable")
    unique_addresses, starts = np.unique(addresses[order], return_index=True)
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    # Transpose to group bytes by position (byte shuffle), so sorted and small values compress well.
    payloads = [compress(part.T.copy()) for part in np.split(record_bytes, starts)[1:]]
    columns = [
        pa.array(unique_addresses.astype(np.int64)),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, ["address", "records"])


def unpack_records(payloads: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decompress the payloads and concatenate their records in order."""
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [
        b"",
        *(decompress(payload.as_buffer()) for payload in payloads["records"]),
    ]
    parts = [
        np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
        for buffer in buffers
    ]
    return np.frombuffer(b"".join(part.T.flatten() for part in parts), dtype)


def make_records(
    dtype: np.dtype, n_records: int, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array from the given field values."""
    records = np.empty(n_records, dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def apply_per_address(
    payloads: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Group payloads by address and apply ``func`` to each group. Addresses are zero-based."""
    # Groups are few and large, so assign them round-robin: hash partitioning would cause skew.
    n_partitions = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = payloads.selectExpr("*", "int(address) AS turn").repartitionById(
        n_partitions, "turn"
    )
    return partitioned.groupBy("turn").applyInArrow(lambda group: func(group), schema)
