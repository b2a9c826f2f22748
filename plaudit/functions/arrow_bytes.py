"""Serialise Arrow tables to binary blobs that Spark can move without per-row processing."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq

# Strings use prefix compression, and integer bytes are split into streams by significance.
# Other columns are dictionary-encoded.
_ENCODINGS = {
    pa.string(): "DELTA_BYTE_ARRAY",
    pa.int32(): "BYTE_STREAM_SPLIT",
    pa.int64(): "BYTE_STREAM_SPLIT",
}


def to_bytes(data: pa.Table | pa.RecordBatch) -> bytes:
    """Serialise the data and its schema as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, data.schema, options=options) as writer:
        writer.write(data)
    return sink.getvalue().to_pybytes()


def from_bytes(packed: bytes) -> pa.Table:
    """Deserialise the output of :func:`to_bytes`."""
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def to_parquet(data: pa.Table | pa.RecordBatch, varied: Sequence[str] = ()) -> bytes:
    """Serialise as Parquet, smaller than :func:`to_bytes` for short text, small numbers and nulls.

    ``varied`` lists float columns whose cardinality is too high for dictionary encoding.
    """
    table = pa.table(data)
    sink = pa.BufferOutputStream()
    flat_schema = table.flatten().schema
    encodings = {
        field.name: _ENCODINGS[field.type]
        for field in flat_schema
        if field.type in _ENCODINGS
    }
    encodings |= dict.fromkeys(varied, "BYTE_STREAM_SPLIT")
    pq.write_table(
        table,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=[name for name in flat_schema.names if name not in encodings],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def from_parquet(packed: bytes) -> pa.Table:
    """Deserialise the output of :func:`to_parquet`."""
    return pq.ParquetFile(pa.BufferReader(packed)).read(use_threads=False)
