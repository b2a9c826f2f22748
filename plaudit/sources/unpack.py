"""Restore landed dumps to files with their original names.

Spark's writers generate their own file names, so tasks write these files through Arrow's file
systems. Each file is written to a hidden temporary path and then moved to a final path determined
only by its rows. Writes are therefore idempotent: retrying a task or a whole call produces no
partial or duplicate output files.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from posixpath import dirname

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from plaudit.sources.file_names import escape_file_name
from plaudit.sources.filesystem import qualify_path

# Size of the line id range covered by each part file.
IDS_PER_PART = 500_000

# Whole files are hash-partitioned across this many subfolders.
N_SUBFOLDERS = 16


def unpack_lines(
    lines_df: DataFrame, folder: str, ids_per_piece: int = IDS_PER_PART
) -> int:
    """Write ``(line_id, file_name, line)`` rows as files, gzipped if named ``.gz``.

    A large file is split into consecutive parts with the same name in different subfolders, so it
    can be read in parallel even if compressed. Returns the number of part files.
    """
    part_expr = f"(line_id - pmod(line_id, {ids_per_piece:d})) div {ids_per_piece:d}"
    parts_df = lines_df.selectExpr(
        "*", f"format_string('lines-%015d', {part_expr}) AS subfolder"
    )
    partition_keys = ("subfolder", "file_name")
    sorted_df = parts_df.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "line_id"
    )
    return _write_files(sorted_df.withColumn("text", concat("line", lit("\n"))), folder)


def unpack_files(files_df: DataFrame, folder: str) -> int:
    """Write ``(file_name, content)`` rows as one file each. Returns the number of files."""
    subfolder_expr = (
        f"concat('files-', pmod(xxhash64(file_name), {N_SUBFOLDERS})) AS subfolder"
    )
    return _write_files(
        files_df.selectExpr(subfolder_expr, "file_name", "content AS text"), folder
    )


def _write_files(df: DataFrame, folder: str) -> int:
    # Arrow uses the "s3" scheme where Hadoop uses "s3a".
    uri = qualify_path(df.sparkSession, folder).replace("s3a:", "s3:", 1)
    filesystem, root = FileSystem.from_uri(uri)
    filesystem.create_dir(root)
    chunks_df = df.selectExpr(
        "concat(subfolder, '/', file_name) AS file", "binary(text) AS text"
    )
    counts_df = chunks_df.mapInArrow(partial(_write_partition, uri), "n_files bigint")
    return counts_df.agg(F.sum("n_files")).first()[0] or 0


def _write_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    n_files = 0
    for relative_path, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        subfolder, name = relative_path.split("/", 1)
        path = f"{root}/{subfolder}/{escape_file_name(name)}"
        _write_file(filesystem, path, map(itemgetter(1), chunks))
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the path and a zero-copy slice of the text buffer for each run of rows from one file."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        file_runs = pc.run_end_encode(batch["file"])
        _, offsets, data = texts.buffers()
        boundaries = np.frombuffer(offsets, np.int64)[
            texts.offset + np.append(0, file_runs.run_ends)
        ]
        yield from zip(
            file_runs.values.to_pylist(),
            (data[start:end] for start, end in pairwise(boundaries)),
        )


def _write_file(filesystem: FileSystem, path: str, chunks: Iterable[pa.Buffer]) -> None:
    """Write a file if it does not exist. Raise if an existing file has a different fingerprint."""
    filesystem.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as file:
        if path.endswith(".gz"):
            with gzip.GzipFile(
                "", "wb", compresslevel=1, fileobj=file, mtime=0
            ) as gzip_file:
                gzip_file.writelines(chunks)
        else:
            file.writelines(chunks)
    if not filesystem.get_file_info(path).is_file:
        filesystem.move(temp_path, path)
        return
    fingerprints_match = _file_fingerprint(
        filesystem, temp_path, path
    ) == _file_fingerprint(filesystem, path, path)
    filesystem.delete_file(temp_path)
    if not fingerprints_match:
        raise FileExistsError(f"{path} is there already, with other content")


def _file_fingerprint(filesystem: FileSystem, path: str, name: str) -> int | bytes:
    """Return the file size or, for gzip, the trailer (CRC-32 and uncompressed size)."""
    with filesystem.open_input_file(path) as file:
        return file.read_at(8, file.size() - 8) if name.endswith(".gz") else file.size()
