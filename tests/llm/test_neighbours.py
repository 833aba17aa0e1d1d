from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cofferlake.llm import cosine, neighbours
from cofferlake.llm.hilbert import hilbert_keys
from cofferlake.llm.neighbours import (
    CurveIndex,
    SearchConfig,
    exact_neighbours,
    nearest_neighbours,
    filter_valid_vectors,
)
from cofferlake.llm.queries import embedding_neighbours
from cofferlake.operators.frames import literal_table
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import read_table_records, with_clashing_columns


def table(spark, rows):
    return literal_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def compute_recall(neighbours_df, matrix, every):
    """Return recall@5 against exact search, asserting that ranks and scores are correct regardless of recall."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows, hits = collect_rows(neighbours_df), []
    for query_id in range(0, len(matrix), every):
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        _, ranks, ids, scores = zip(*[row for row in rows if row[0] == query_id])
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert (
            scores == pytest.approx(similarities[list(ids)], abs=1e-12)
            and query_id not in ids
        )
        similarities[query_id] = -2
        hits += [
            neighbour_id in ids
            for neighbour_id in np.argsort(-similarities, kind="stable")[:5]
        ]
    assert len(rows) == len(hits)
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_keys_are_unique_and_consecutive_cells_are_adjacent(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


@pytest.mark.parametrize(
    ("noise", "sections", "reaches", "max_share"),
    [
        (0.1, 100, range(1, 3), 0.2),
        (100, 100, range(1, 40), 0.7),
        (100, 15, range(1, 40), 1.3),
    ],
    ids=["clustered", "even", "even in long sections"],
)
def test_tunes_search_windows_to_target_recall(
    spark, monkeypatch, noise, sections, reaches, max_share
):
    monkeypatch.setattr(neighbours, "GROUP_VALUES", 80 * 32)
    monkeypatch.setattr(neighbours, "CENTRE_VALUES", sections * 32)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(199, 32))[np.arange(4000) % 199] + noise * rng.normal(
        size=(4000, 32)
    )
    vectors = table(spark, enumerate(matrix.tolist()))
    index = CurveIndex.build(vectors, SearchConfig(block_rows=40, tuning_queries=100))
    located_queries = index.locate(vectors.where("vec_id % 20 = 0"))
    windows = index.tune(located_queries)
    result = index.nearest(located_queries, windows)

    assert windows.reach in reaches and windows.recall >= SearchConfig.recall
    blocks_visited = index.visits(located_queries, windows, width=1).count()
    assert blocks_visited <= max_share * 200 * index.sections.blocks
    assert compute_recall(result, matrix, every=20) >= 0.9
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


def test_top_k_matches_are_independent_of_tile_size(monkeypatch):
    matrix = np.random.default_rng(2).integers(1, 4, size=(100, 3)).astype(float)
    vectors = pa.table({"vec_id": np.arange(100)[::-1], "embedding": matrix.tolist()})

    def compute_matches():
        return cosine.top_k_matches(
            product(map(cosine.Tile.of, cosine.iter_slices(vectors)), repeat=2), 5
        )

    single_tile_matches = compute_matches()
    monkeypatch.setattr(cosine, "TILE_ROWS", 7)
    assert compute_matches() == single_tile_matches and len(single_tile_matches) == 500


@pytest.mark.parametrize(
    "group_rows", [100, 5000], ids=["copied stretches", "several tiles of queries"]
)
def test_probing_all_blocks_matches_brute_force(
    spark, monkeypatch, nothing_fits_broadcast, group_rows
):
    monkeypatch.setattr(neighbours, "GROUP_VALUES", group_rows * 6)
    vectors = table(
        spark, enumerate(np.random.default_rng(3).normal(size=(1100, 6)).tolist())
    )
    index = CurveIndex.build(vectors, SearchConfig(block_rows=64))
    result = index.nearest(
        index.locate(vectors),
        neighbours.SearchWindows(reach=1, probes=index.sections.blocks, recall=1),
    )
    assert collect_rows(result) == collect_rows(
        exact_neighbours(vectors, vectors.toArrow(), 5)
    )


def test_validates_vectors_with_unique_ids_without_shuffle(spark):
    vectors = spark.range(100).selectExpr(
        "id AS vec_id", "array(double(id), 1D) AS embedding"
    )
    assert "Exchange" not in get_physical_plan(filter_valid_vectors(vectors))


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    matrix = np.random.default_rng(1).normal(size=(900, 8))
    matrix[::3] = matrix[0]
    vectors = table(spark, enumerate(matrix.tolist()))
    result = collect_rows(
        nearest_neighbours(
            vectors, vectors.where("vec_id IN (3, 600)"), SearchConfig(block_rows=16)
        )
    )
    assert [row[2] for row in result] == [0, 6, 9, 12, 15, 0, 3, 6, 9, 12]


def test_parallel_vectors_have_neighbours_with_similarity_one(spark):
    vectors = table(
        spark,
        [(vec_id, [3.0 * (vec_id + 1), 4.0 * (vec_id + 1)]) for vec_id in range(600)],
    )
    result = collect_rows(
        nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0")), "score"
    )
    assert result == [(1.0,)] * 300


def test_excludes_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1e-300]),
        (1, [0.0, 1e-300]),
        (2, [-1e300, 0.0]),
    ]
    valid += [(3, [0.0, -2.0]), (3, [1.0, 0.0])]
    vectors = with_clashing_columns(
        table(spark, [*valid, (None, [1.0, 0.0]), *enumerate(invalid, start=10)])
    )
    result = nearest_neighbours(vectors, vectors.where("vec_id NOT IN (1, 2, 3)"))
    assert collect_rows(result) == [(0, 1, 1, 0), (0, 2, 3, 0), (0, 3, 2, -1)]


@pytest.mark.parametrize(("vectors", "queries"), [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_candidates_or_queries(spark, vectors, queries):
    single_vector = table(spark, [(0, [1.0, 2.0])])
    result = nearest_neighbours(
        single_vector.limit(vectors), single_vector.limit(queries)
    )
    assert result.isEmpty()
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )


def test_embedding_neighbours_meet_target_recall(spark, medium_extracts):
    matrix = np.array(
        [row["embedding"] for row in read_table_records(medium_extracts, "embeddings")]
    )
    assert (
        compute_recall(embedding_neighbours(spark, medium_extracts), matrix, every=50)
        >= 0.9
    )
