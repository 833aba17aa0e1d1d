"""Exact top-k cosine similarity between two sets of vectors, computed in tiles of bounded size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TILE_ROWS = 1024
MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# Matrix products may round differently between calls, so pairs this close to the top-k cutoff remain candidates.
_ROUNDING_TOLERANCE = 1e-9
# Vectors with the same direction all tie, so every pair across two tiles can be a candidate. Score them in batches.
_PAIRS_PER_BATCH = 4096


class Tile(NamedTuple):
    """A batch of vectors stored as float64 rows, with their ids and L2 norms (`lengths`)."""

    ids: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table | pa.RecordBatch) -> "Tile":
        """Build a tile from `vectors(vec_id, embedding)`, which must not be empty."""
        return cls(
            np.asarray(vectors["vec_id"]), *_to_matrix_and_norms(vectors["embedding"])
        )

    def take(self, indices: np.ndarray) -> "Tile":
        """Return a tile of the vectors at the given indices."""
        return Tile(*[column[indices] for column in self])


def iter_slices(
    vectors: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield consecutive slices of at most `TILE_ROWS` rows."""
    return (
        vectors.slice(start, TILE_ROWS) for start in range(0, len(vectors), TILE_ROWS)
    )


def normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the embeddings as a matrix of L2-normalized rows."""
    matrix, norms = _to_matrix_and_norms(embeddings)
    return matrix / norms[:, None]


def top_k_matches(tile_pairs: Iterable[tuple[Tile, Tile]], k: int) -> pa.RecordBatch:
    """Return each query's top `k` matches across `(queries, vectors)` tile pairs, excluding self-matches.

    Requires at least one pair. Ties go to the lower id, and scores are bit-identical regardless of tiling.
    """
    match_columns = zip(
        *[_top_k_in_pair(queries, vectors, k) for queries, vectors in tile_pairs]
    )
    return pa.record_batch(
        _top_k_per_query(*map(np.concatenate, match_columns), k), schema=MATCH_SCHEMA
    )


def _to_matrix_and_norms(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a float64 matrix and its row norms. Each row is scaled by a power of two so squaring cannot overflow."""
    values = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    scaled = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _top_k_in_pair(left: Tile, right: Tile, k: int) -> list[np.ndarray]:
    approx_scores = (left.rows / left.lengths[:, None]) @ (
        right.rows / right.lengths[:, None]
    ).T
    approx_scores[left.ids[:, None] == right.ids] = -np.inf
    cutoff_index = max(0, len(right.ids) - k)
    cutoffs = np.maximum(
        np.partition(approx_scores, cutoff_index, axis=1)[:, [cutoff_index]], -1
    )
    rows, columns = np.nonzero(approx_scores >= cutoffs - _ROUNDING_TOLERANCE)
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch] = (left.rows[rows[batch]] * right.rows[columns[batch]]).sum(
            axis=1
        )
    return _top_k_per_query(
        left.ids[rows],
        right.ids[columns],
        scores / (left.lengths[rows] * right.lengths[columns]),
        k,
    )


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort((ids, -scores, query_ids))
    sorted_query_ids = query_ids[order]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return [query_ids[top_indices], ids[top_indices], scores[top_indices]]
