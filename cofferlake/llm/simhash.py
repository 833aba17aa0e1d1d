"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparisons.

Two fingerprints at Hamming distance r have popcounts at most r apart, so tile pairs whose popcounts differ
by more are pruned. The same bound holds when the 64 bits are split into segments: the per-segment popcount
differences sum to at most r. Larger corpora use more segments and so prune a larger fraction of tile pairs.
This keeps the cost per fingerprint nearly constant without affecting the result.

Only distinct fingerprints are tiled, so a group of exact duplicates costs the same as one document.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, xxhash64

from cofferlake.llm.rows import document_key, unwrap_rows, wrap_rows
from cofferlake.llm.texts import iter_chunks, apply_text_udf
from cofferlake.operators.bloom import split_by_bloom_filter
from cofferlake.operators.dedup import first_per_key
from cofferlake.operators.graph import connected_components
from cofferlake.operators.joins import join_skewed
from cofferlake.storage import materialize

HASH_SEED = 42
TILE_ROWS = 1024

_MAX_SEGMENTS = 16
# Approximate cost of shuffling a fingerprint to one more tile, measured in comparisons.
_SHUFFLE_COST = 500


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    counts as one shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def _shingles(text: str, size: int) -> Iterator[Iterator[bytes]]:
    words: list[bytes] = []
    word_count = 0
    for chunk in iter_chunks(text):
        chunk_words = chunk.encode().lower().split()
        words = words[max(0, len(words) - size + 1) :] + chunk_words
        word_count += len(chunk_words)
        yield map(b" ".join, zip(*[words[start:] for start in range(size)]))
    if 0 < word_count < size:
        yield iter([b" ".join(words)])


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each row of `docs_df(doc_id, text)`.

    Documents are connected if their fingerprints differ in at most `radius` bits. `component_id` is the
    minimum id in the connected component, and is null only if all its ids are null. Texts with no words
    form one group.
    """
    return _with_canonical_keys(docs_df, shingle_words, radius).selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, even if rows or ids are duplicated.

    Groups are defined as in `find_near_duplicate_groups`. Rows that a Bloom filter proves to be both
    canonical and unique bypass the shuffle.
    """
    duplicates_df = materialize(
        _with_canonical_keys(docs_df, shingle_words, radius)
        .groupBy("document", expr("document = keeper AS stays"))
        .count()
        .where("count > 1 OR NOT stays")
    )
    unique_df, candidates_df = split_by_bloom_filter(
        wrap_rows(docs_df, document=document_key()), duplicates_df, "document"
    )
    deduped_df = first_per_key(
        candidates_df, ["document"], [xxhash64(expr("string(row)"))]
    )
    return unwrap_rows(
        unique_df.unionByName(
            deduped_df.join(duplicates_df.where("NOT stays"), "document", "left_anti")
        )
    )


def _with_canonical_keys(
    docs_df: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return `(document, fingerprint, keeper)` for each row.

    `document` is the row's `document_key`, and `keeper` is the minimum key in its group, with null ids last.
    """
    fingerprint_col = apply_text_udf(
        lambda text: fingerprint(text, shingle_words), "long", "text"
    )
    fingerprints_df = materialize(
        docs_df.select(
            document_key().alias("document"), fingerprint_col.alias("fingerprint")
        )
    )
    min_document = expr(
        "min(struct(document.doc_id IS NULL AS has_no_id, document)) AS first"
    )
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(min_document))

    components_df = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), radius)
    )
    connected_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    component_min_df = connected_df.groupBy("component").agg(
        F.min("first").alias("least")
    )
    canonical_df = distinct_df.join(
        join_skewed(connected_df, component_min_df, ["component"]).select(
            "fingerprint", "least"
        ),
        "fingerprint",
        "left",
    ).selectExpr("fingerprint", "coalesce(least, first).document AS keeper")
    return join_skewed(fingerprints_df, canonical_df, ["fingerprint"])


def find_hamming_edges(
    fingerprints_df: DataFrame,
    radius: int,
    tile_rows: int = TILE_ROWS,
    segments: int | None = None,
) -> DataFrame:
    """Return edges `(src, dst)` with the same connected components as all fingerprint pairs within `radius`.

    Fingerprints with the same segment popcounts form a cell, which is hash-partitioned into tiles of about
    `tile_rows` rows. Each tile is joined to the tiles of its own and nearby cells, and those pairs are compared.

    Args:
        fingerprints_df: Distinct values in a `fingerprint` column.
        segments: Number of popcount segments per fingerprint. Defaults to the lowest estimated cost.
    """
    widths = _segment_widths(
        segments or _choose_segment_count(fingerprints_df.count(), radius)
    )
    popcount_terms = [
        f"bit_count(shiftleft(fingerprint, {start}) & shiftleft(-1L, {64 - width})) * {stride}L"
        for start, width, stride in zip(
            accumulate(widths, initial=0), widths, _cell_strides(widths)
        )
    ]
    cells_df = fingerprints_df.selectExpr(
        "fingerprint", f"{' + '.join(popcount_terms)} AS cell"
    )
    tile_counts_df = materialize(
        cells_df.groupBy("cell").agg(
            expr(f"int(ceil(count(*) / {tile_rows})) AS tiles")
        )
    )
    tiles_df = (
        join_skewed(cells_df, tile_counts_df, ["cell"])
        .groupBy("cell", expr("pmod(hash(fingerprint), tiles) AS tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in _neighbour_cell_offsets(widths, radius)
    )
    probe_tiles_df = (
        tiles_df.selectExpr("*", f"explode(array({offsets_sql})) AS step")
        .selectExpr(
            "cell + step AS cell",
            "IF(step = 0, tile, 0) AS first_tile",
            "members AS visitors",
        )
        .join(tile_counts_df, "cell")
        .selectExpr(
            "cell", "explode(sequence(first_tile, tiles - 1)) AS tile", "visitors"
        )
    )
    pairs_df = probe_tiles_df.join(tiles_df, ["cell", "tile"]).select(
        "visitors", "members"
    )
    return pairs_df.mapInArrow(
        lambda batches: (_compare_tiles(batch, radius) for batch in batches),
        "src long, dst long",
    )


def _segment_widths(segments: int) -> list[int]:
    return [(64 + index) // segments for index in range(segments)]


def _cell_strides(widths: Sequence[int]) -> list[int]:
    """Return the mixed-radix strides that encode the segment popcounts as a single cell id."""
    return [prod(width + 1 for width in widths[:index]) for index in range(len(widths))]


def _neighbour_cell_offsets(widths: Sequence[int], radius: int) -> list[int]:
    """Return the non-negative cell id offsets reachable by flipping at most `radius` bits."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in _cell_strides(widths)
            for sign in (-1, 1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _choose_segment_count(fingerprint_count: int, radius: int) -> int:
    def estimate_cost(segments: int) -> float:
        widths = _segment_widths(segments)
        collision_probability = prod(
            comb(2 * width, width) / 4**width for width in widths
        )
        return len(_neighbour_cell_offsets(widths, radius)) * (
            _SHUFFLE_COST + fingerprint_count * collision_probability
        )

    return next(
        (
            n
            for n in range(1, _MAX_SEGMENTS)
            if estimate_cost(n) <= estimate_cost(n + 1)
        ),
        _MAX_SEGMENTS,
    )


def _compare_tiles(tile_pairs: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    forests = [np.empty((2, 0), np.uint64)]
    for pair in zip(*tile_pairs.columns):
        left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
        matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
        if matches.size:
            forests.append(
                _spanning_forest(
                    np.stack([left[matches // len(right)], right[matches % len(right)]])
                )
            )
    return pa.record_batch(
        list(_spanning_forest(np.hstack(forests)).view(np.int64)), ["src", "dst"]
    )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a `(2, n)` edge array to at most one edge per node, pointing to its component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, edges.shape[1])
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    non_root_mask = nodes != nodes[root]
    return np.stack([nodes[non_root_mask], nodes[root[non_root_mask]]])
