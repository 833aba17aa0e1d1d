"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Each curve sorts all vectors by a Hilbert key. The orderings are range-partitioned and split into blocks of
equal size. A query is compared with the vectors in its search windows on every curve, and the candidates
are merged and ranked by exact cosine similarity.

The first window covers the blocks around the query's key, which is sufficient for clustered data. However,
a high-dimensional curve passes near the same point many times, at distant keys, so a query can also probe
the curve sections with the nearest centroids. The window radius and probe count depend on the data, and
are tuned by measuring the recall of sampled queries against a brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    mode,
    posexplode_outer,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cofferlake.llm.cosine import (
    MATCH_SCHEMA,
    Tile,
    top_k_matches,
    iter_slices,
    normalize_embeddings,
)
from cofferlake.llm.hilbert import Curves
from cofferlake.llm.rows import top_n_per_key, with_positions
from cofferlake.operators.joins import join_lookup
from cofferlake.operators.sequences import join_as_of
from cofferlake.storage import IterativeMaterializer, materialize

# Approximate limit on vector components per task, applied separately to its curve range and its queries.
GROUP_VALUES = 2**22
# Target minimum number of ranges per curve, even if the curve would fit in fewer tasks.
MIN_CURVE_RANGES = 8
# Limit on the total components of a curve's section centroids, which are shipped with every task.
CENTRE_VALUES = 2**18

# Unit vectors are quantized to integer multiples of this step so that their sum is order-independent.
_QUANTIZATION_STEP = 2**-20


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for vector indexing and search.

    Attributes:
        neighbours: Number of neighbours returned per query.
        curves: Number of curves, each over `axes` projected dimensions of `bits` bits (at most 16).
            Each curve adds a shuffle of the vectors, which costs more than widening the search windows.
        block_rows: Number of vectors per block. Search windows consist of whole blocks.
        fit_rows: Maximum number of vectors used to centre and scale the curves, sampled by id hash.
        tuning_queries: Maximum number of queries used to measure recall, also sampled by id hash.
        recall: Target fraction of the sampled queries' true neighbours that the windows must contain.
    """

    neighbours: int = 5
    curves: int = 3
    axes: int = 16
    bits: int = 12
    block_rows: int = 256
    fit_rows: int = 4096
    tuning_queries: int = 256
    recall: float = 0.96
    seed: int = 0


class SearchWindows(NamedTuple):
    """Per-curve search scope: `reach` blocks on each side of the query's block, plus the `probes` nearest sections.

    `recall` is the recall measured on the sampled queries with these settings.
    """

    reach: int
    probes: int
    recall: float


@dataclass(frozen=True)
class Sections:
    """Each curve's `blocks` grouped into sections of `span` blocks, with unit centroids `centres[curve, section]`."""

    blocks: int
    span: int
    centres: np.ndarray

    @classmethod
    def measure(
        cls, vectors: DataFrame, num_curves: int, num_blocks: int, dimensions: int
    ) -> "Sections":
        """Compute section centroids from `vectors(embedding, blocks)`, pre-aggregating within each task."""
        span = ceil(num_blocks / max(1, CENTRE_VALUES // dimensions))
        shape = num_curves, ceil(num_blocks / span), dimensions

        def sum_by_section(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, np.int64)
            for batch in batches:
                quantized = np.rint(
                    normalize_embeddings(batch["embedding"]) / _QUANTIZATION_STEP
                ).astype(np.int64)
                for curve_sums, block_ids in zip(
                    sums,
                    np.asarray(batch["blocks"].flatten()).reshape(-1, num_curves).T,
                ):
                    np.add.at(curve_sums, block_ids // span, quantized)
            indices = np.flatnonzero(sums)
            yield pa.record_batch([indices, sums.flat[indices]], ["cell", "total"])

        partial_sums = vectors.select("embedding", "blocks").mapInArrow(
            sum_by_section, "cell long, total long"
        )
        indices, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
        centroids = np.zeros(shape)
        centroids.flat[np.asarray(indices)] = np.asarray(totals)
        return cls(
            num_blocks,
            span,
            centroids / np.maximum(np.linalg.norm(centroids, axis=2, keepdims=True), 1),
        )

    def by_nearness(self, unit_vector: np.ndarray, curve: int) -> np.ndarray:
        """Return a curve's section indices in descending order of centroid similarity to `unit_vector`."""
        return np.argsort(-(self.centres[curve] @ unit_vector), kind="stable")

    def visited(
        self,
        unit_vector: np.ndarray,
        curve: int,
        query_block: int,
        windows: SearchWindows,
    ) -> np.ndarray:
        """Return the block ids in a query's search windows on one curve, in ascending order."""
        blocks = np.arange(
            max(0, query_block - windows.reach), query_block + windows.reach + 1
        )
        if windows.probes:
            section_starts = (
                self.by_nearness(unit_vector, curve)[: windows.probes] * self.span
            )
            blocks = np.union1d(
                blocks, np.add.outer(section_starts, np.arange(self.span))
            )
        return blocks[blocks < self.blocks]


@dataclass(frozen=True)
class CurveIndex:
    """An index of materialized `vectors(vec_id, embedding, blocks)`, with each vector's block id on every curve.

    `starts(curve, key, home)` contains the first key of each block.
    """

    search: SearchConfig
    curves: Curves
    sections: Sections
    vectors: DataFrame
    starts: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, config: SearchConfig = SearchConfig()
    ) -> "CurveIndex":
        """Build an index from the output of `filter_valid_vectors`, which must not be empty.

        Among identical vectors, only those with the lowest ids can be returned as neighbours. The rest
        are dropped so that heavy duplication cannot saturate a search window or skew a task.
        """
        if config.block_rows <= config.neighbours:
            raise ValueError("a block must hold more vectors than are asked for")
        materializer = IterativeMaterializer()
        candidates = materializer.materialize(
            top_n_per_key(vectors, "embedding", "vec_id", config.neighbours + 1)
        )
        sample = normalize_embeddings(
            _sample_vectors(candidates, config.fit_rows, config.seed).toArrow()[
                "embedding"
            ]
        )
        curves = Curves.fit(
            sample, config.curves, config.axes, config.bits, config.seed
        )

        keys = _with_hilbert_keys(candidates, curves).drop("embedding")
        entries = with_positions(keys, "curve", ["key", "vec_id"]).selectExpr(
            "*",
            f"position DIV {config.block_rows} AS block",
            f"position % {config.block_rows} = 0 AS is_first",
        )
        blocks = entries.groupBy("vec_id").agg(
            expr("sort_array(collect_list(struct(curve, block))).block AS blocks")
        )
        indexed = materializer.materialize(candidates.join(blocks, "vec_id"))
        sections = Sections.measure(
            indexed,
            config.curves,
            ceil(indexed.count() / config.block_rows),
            sample.shape[1],
        )
        block_starts = (
            entries.where("is_first")
            .groupBy("curve", "key")
            .agg(F.max("block").alias("home"))
        )
        return cls(config, curves, sections, indexed, block_starts)

    def locate(self, queries: DataFrame) -> DataFrame:
        """Return `(vec_id, embedding, curve, home)`, where `home` is the block containing the query's key."""
        located = join_as_of(
            materialize(_with_hilbert_keys(queries, self.curves)),
            self.starts,
            "curve",
            "key",
            "vec_id",
        )
        return materialize(
            located.selectExpr(
                "vec_id", "embedding", "curve", "coalesce(home, 0) AS home"
            )
        )

    def tune(self, located: DataFrame) -> SearchWindows:
        """Return the search windows with the fewest blocks that meet the target recall on sampled queries."""
        config, sections = self.search, self.sections
        sample = _sample_vectors(
            located.where("curve = 0"), config.tuning_queries, config.seed
        )
        ground_truth = exact_neighbours(
            self.vectors, sample.toArrow(), config.neighbours
        )
        targets = self.vectors.join(broadcast(ground_truth), "vec_id").selectExpr(
            "query_id AS vec_id", "rank", "blocks"
        )
        pairs = (
            located.join(broadcast(targets), "vec_id")
            .withColumn("block", expr("blocks[curve]"))
            .toArrow()
        )
        if not pairs.num_rows:
            return SearchWindows(reach=1, probes=0, recall=1.0)

        pairs = pairs.sort_by(
            [(name, "ascending") for name in ("vec_id", "rank", "curve")]
        )
        distances_and_ranks = [
            (
                abs(block - query_block),
                1
                + np.argmax(
                    sections.by_nearness(vector, curve) == block // sections.span
                ),
            )
            for (vector, curve, query_block), block in zip(
                _iter_query_locations(pairs), pairs["block"].to_pylist()
            )
        ]
        block_distances, section_ranks = (
            np.reshape(distances_and_ranks, (-1, config.curves, 2)).min(axis=1).T
        )

        def tune_probes(radius: int) -> SearchWindows:
            required_probes = np.sort(
                np.where(block_distances <= radius, 0, section_ranks)
            )
            probes = int(
                required_probes[ceil(config.recall * len(required_probes)) - 1]
            )
            return SearchWindows(
                radius, probes, float(np.mean(required_probes <= probes))
            )

        options = map(tune_probes, sorted({1, *block_distances.tolist()} - {0}))
        return min(
            options,
            key=lambda windows: (
                2 * windows.reach + windows.probes * sections.span,
                windows.probes,
            ),
        )

    def visits(
        self, located: DataFrame, windows: SearchWindows, width: int
    ) -> DataFrame:
        """Return the blocks to search per query and `width`-block range: `(vec_id, embedding, curve, stretch, blocks)`."""
        sections = self.sections
        query_cols = ["vec_id", "embedding", "curve"]

        def explode_by_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, query in enumerate(_iter_query_locations(batch)):
                    blocks = sections.visited(*query, windows)
                    range_ids, offsets = np.unique(blocks // width, return_index=True)
                    range_blocks = pa.ListArray.from_arrays(
                        np.append(offsets, len(blocks)), blocks
                    )
                    query_rows = batch.select(query_cols).take(
                        np.full(len(range_ids), row_index)
                    )
                    yield query_rows.append_column(
                        "stretch", pa.array(range_ids)
                    ).append_column("blocks", range_blocks)

        return located.mapInArrow(
            explode_by_range,
            f"{located.select(query_cols).schema.toDDL()}, stretch long, blocks array<long>",
        )

    def nearest(self, located: DataFrame, windows: SearchWindows) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for the top-k matches in each query's search windows.

        A query is sent once to each curve range it searches. A range is replicated, and its queries salted,
        only if it receives more queries than `GROUP_VALUES` allows in one task.
        """
        k = self.search.neighbours
        group_rows = max(1, GROUP_VALUES // len(self.curves.centre))
        width = max(
            1,
            min(
                ceil(self.sections.blocks / MIN_CURVE_RANGES),
                group_rows // self.search.block_rows,
            ),
        )
        range_key = expr(f"stretch * {self.search.curves} + curve")
        group_cols = ["place", "copy"]
        query_ranges = materialize(
            self.visits(located, windows, width).withColumn("place", range_key)
        )
        salt_counts = materialize(
            query_ranges.groupBy("place").agg(
                expr(f"int(ceil(count(*) / {group_rows})) AS copies")
            )
        )
        salted_queries = join_lookup(query_ranges, salt_counts, "place").withColumn(
            "copy", expr("pmod(hash(vec_id), copies)")
        )
        entries = (
            self.vectors.selectExpr(
                "vec_id", "embedding", "posexplode(blocks) AS (curve, block)"
            )
            .withColumn("stretch", expr(f"block DIV {width}"))
            .withColumn("place", range_key)
        )
        replicas = join_lookup(entries, salt_counts, "place").withColumn(
            "copy", expr("explode(sequence(0, copies - 1))")
        )
        left, right = (
            df.select(
                *[
                    col(name).alias(name)
                    for name in (*group_cols, "vec_id", "embedding", block_col)
                ]
            ).groupBy(*group_cols)
            for df, block_col in ((salted_queries, "blocks"), (replicas, "block"))
        )

        def search_group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_curve_range(queries, candidates, k), MATCH_SCHEMA
            )

        return _merge_top_k(
            left.cogroup(right).applyInArrow(
                search_group, from_arrow_schema(MATCH_SCHEMA)
            ),
            k,
        )


def filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """Return the valid rows of `vectors(vec_id, embedding)`, deduplicated by id.

    Drops null ids and vectors that are null, are all zeros, contain a null or non-finite value, or do not have
    `dimensions` components (by default the most common length). A duplicate id keeps the vector that sorts first.
    """
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    if dimensions is None:
        dimensions = valid_df.agg(mode(size("embedding"), deterministic=True)).first()[
            0
        ]
    return top_n_per_key(
        valid_df.where(size("embedding") == lit(dimensions)), "vec_id", "embedding", 1
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate nearest neighbours as `(query_id, rank, vec_id, score)`.

    Both inputs have `(vec_id, embedding)` and are passed through `filter_valid_vectors`. A query never matches
    its own id. Ranks start at 1, ties are broken by lowest id, and `score` is the cosine similarity in double
    precision. If there are fewer vectors than requested, all are returned.
    """
    valid_df = filter_valid_vectors(vectors)
    if valid_df.isEmpty():
        return valid_df.selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score"
        )
    index = CurveIndex.build(valid_df, config)
    located = index.locate(filter_valid_vectors(queries, len(index.curves.centre)))
    return index.nearest(located, index.tune(located))


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a small query set by a batched brute-force scan of already validated vectors."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_tile in map(Tile.of, iter_slices(queries)):
                yield top_k_matches(
                    ((query_tile, Tile.of(chunk)) for chunk in iter_slices(batch)), k
                )

    return _merge_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(
            search_partition, from_arrow_schema(MATCH_SCHEMA)
        ),
        k,
    )


def _search_curve_range(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k matches in a curve range, comparing each block only with the queries that search it."""
    block_ids = np.asarray(candidates["block"])
    tiles = {
        block: Tile.of(candidates.filter(block_ids == block))
        for block in np.unique(block_ids)
    }
    for chunk in iter_slices(queries):
        query_tile, block_lists = Tile.of(chunk), chunk["blocks"].combine_chunks()
        query_rows, query_blocks = np.repeat(
            np.arange(len(chunk)), block_lists.value_lengths()
        ), np.asarray(block_lists.flatten())
        pairs = (
            (query_tile.take(query_rows[query_blocks == block]), tiles[block])
            for block in np.unique(query_blocks)
        )
        yield top_k_matches(pairs, k)


def _iter_query_locations(
    located: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, int, int]]:
    return zip(
        normalize_embeddings(located["embedding"]),
        located["curve"].to_pylist(),
        located["home"].to_pylist(),
    )


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> DataFrame:
    return (
        vectors.select("vec_id", "embedding")
        .orderBy(xxhash64("vec_id", lit(seed)))
        .limit(sample_size)
    )


def _with_hilbert_keys(vectors: DataFrame, curves: Curves) -> DataFrame:
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(map(bytes, row))
                for row in curves.keys(normalize_embeddings(embeddings))
            ],
            pa.list_(pa.binary()),
        )

    curve_keys = arrow_udf(compute_keys, "array<binary>")("embedding")
    return vectors.select("*", posexplode_outer(curve_keys).alias("curve", "key"))


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top-k distinct matches per query. Each task prunes to its local top k before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(f"rank <= {k}")
        .distinct()
    )
