"""Linear model weights, stored as a table and also as an array when small enough to broadcast.

Both representations apply to sparse vectors stored in ``indices`` and ``values`` columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from plaudit.functions.arrow_bytes import from_parquet, to_parquet
from plaudit.functions.sql import to_aliased_columns
from plaudit.operators.lookup import FIELD_BYTES, MAX_LOCAL_ROWS, Lookup
from plaudit.runtime.settings import MAX_BROADCAST_BYTES


class Weights(Protocol):
    """A mapping from feature index to weight."""

    def table(self) -> DataFrame:
        """Return the ``(index, weight)`` table. Missing indices have weight 0."""

    def dot(
        self,
        vectors: DataFrame,
        keep_cols: Sequence[str],
        index_ranges: Mapping[str, range],
    ) -> DataFrame:
        """Return ``keep_cols`` and the dot product of values and weights over each index range.

        ``keep_cols`` must uniquely identify a row.
        """


@dataclass(frozen=True)
class WeightArray:
    """Weights that are broadcast to the executors to avoid a shuffle."""

    rows: DataFrame
    indices: np.ndarray
    weights: np.ndarray

    def table(self) -> DataFrame:
        return self.rows

    @cached_property
    def _sent(self) -> tuple[Broadcast, int]:
        # A worker holds one copy of a broadcast, whereas closure data also keeps a pickled copy.
        dense, offset = _to_dense(self.indices, self.weights, default=0)
        return self.rows.sparkSession.sparkContext.broadcast(dense), offset

    def dot(
        self,
        vectors: DataFrame,
        keep_cols: Sequence[str],
        index_ranges: Mapping[str, range],
    ) -> DataFrame:
        weights_bc, offset = self._sent

        def compute_dot_products(indices: pa.Array, values: pa.Array) -> pa.Array:
            row_ids = pc.list_parent_indices(indices).to_numpy()
            flat_indices = indices.flatten().to_numpy()
            products = (
                weights_bc.value.take(flat_indices - offset, mode="clip")
                * values.flatten().to_numpy()
            )
            masks = (
                (flat_indices >= r.start) & (flat_indices < r.stop)
                for r in index_ranges.values()
            )
            sums = [
                np.bincount(row_ids, products * mask, len(indices)) for mask in masks
            ]
            return pa.StructArray.from_arrays(sums, list(index_ranges))

        dot_udf = arrow_udf(
            compute_dot_products, ", ".join(f"{name} double" for name in index_ranges)
        )
        return vectors.withColumn("_sums", dot_udf("indices", "values")).selectExpr(
            *keep_cols, "_sums.*"
        )


@dataclass(frozen=True)
class WeightTable:
    """Weights that stay distributed and are joined to the exploded vectors by feature index."""

    lookup: Lookup

    def table(self) -> DataFrame:
        return self.lookup.rows

    def dot(
        self,
        vectors: DataFrame,
        keep_cols: Sequence[str],
        index_ranges: Mapping[str, range],
    ) -> DataFrame:
        entries = self.lookup.settle(vectors).selectExpr(
            *keep_cols, "inline_outer(arrays_zip(indices, values)) AS (index, value)"
        )
        sum_exprs = {
            name: f"sum(if(index >= {r.start} AND index < {r.stop}, value * weight, 0D))"
            for name, r in index_ranges.items()
        }
        weighted = self.lookup.attach(entries, ["index"], keep_unknown=True).fillna(
            0, ["weight"]
        )
        return weighted.groupBy(*keep_cols).agg(*to_aliased_columns(**sum_exprs))


def make_index_lookup(
    indices: np.ndarray, values: np.ndarray, default: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vectorised lookup from ``indices`` to ``values`` that falls back to ``default``."""
    dense, offset = _to_dense(indices, values, default)
    return lambda query_indices: dense.take(query_indices - offset, mode="clip")


def _to_dense(
    indices: np.ndarray, values: np.ndarray, default: float
) -> tuple[np.ndarray, int]:
    """Return ``(dense, offset)`` such that the value for index ``i`` is ``dense[i - offset]``."""
    min_index, max_index = (indices.min(), indices.max()) if len(indices) else (0, 0)
    # Pad both ends so that out-of-range indices clip to the default value.
    dense = np.full(max_index - min_index + 3, default, values.dtype)
    dense[indices - min_index + 1] = values
    return dense, min_index - 1


def weights_from_table(table: Lookup) -> Weights:
    """Build weights from a stored ``(index, weight)`` table, choosing a representation by size."""
    if not _fits_as_array(table):
        return WeightTable(table)
    if table.n_rows <= MAX_LOCAL_ROWS:
        return WeightArray(
            table.rows, *(col.to_numpy() for col in table.rows.toArrow().columns)
        )
    chunks = [
        from_parquet(blob)
        for (blob,) in table.rows.mapInArrow(_pack_weights, "run binary").collect()
    ]
    indices = np.concatenate([chunk["gap"].to_numpy().cumsum() for chunk in chunks])
    return WeightArray(
        table.rows, indices, pa.concat_tables(chunks)["weight"].to_numpy()
    )


def _pack_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of weights to a single Parquet blob with delta-encoded indices."""
    for batch in batches:
        indices, weights = batch.take(pc.sort_indices(batch[0])).columns
        chunk = pa.table(
            {"gap": np.diff(indices.to_numpy(), prepend=0), "weight": weights}
        )
        yield pa.record_batch({"run": [to_parquet(chunk, varied=["weight"])]})


def weights_from_arrays(
    spark: SparkSession, indices: np.ndarray, weights: np.ndarray
) -> Weights:
    """Build weights from a solver's output arrays, choosing a representation by size."""
    table = Lookup.of_numbers(spark, pa.table({"index": indices, "weight": weights}))
    if not _fits_as_array(table):
        return WeightTable(table)
    return WeightArray(table.rows, indices, weights)


def _fits_as_array(table: Lookup) -> bool:
    """Return whether the weights fit within the broadcast size limit.

    Only one value per feature is broadcast, regardless of the width of the source table.
    """
    return table.n_rows * FIELD_BYTES <= MAX_BROADCAST_BYTES.of(table.rows.sparkSession)
