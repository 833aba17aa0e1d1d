from bisect import bisect
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, xxhash64

from cofferlake.llm import sharding
from cofferlake.llm.queries import shard_manifest
from cofferlake.llm.sharding import assign_shards, write_shards
from tests.compare import largest_partition_share, get_physical_plan, collect_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    read_table_records,
    with_clashing_columns,
)


def get_shard_assignments(spark, num_rows, num_shards, **options):
    return dict(
        collect_rows(
            assign_shards(spark.range(num_rows), "id", num_shards, **options),
            "id",
            "shard",
        )
    )


def assert_balanced_and_gapless(rows, num_shards):
    shard_slots = sorted((row.shard, row.slot) for row in rows)
    assert shard_slots == sorted(
        (i % num_shards, i // num_shards) for i in range(len(rows))
    )


@pytest.mark.parametrize(("slack", "capacity"), [(0, 500), (0.25, 625)])
def test_keys_skip_only_full_shards_on_hash_ring(spark, slack, capacity):
    assignments = get_shard_assignments(spark, 4000, 8, virtual_nodes=2, slack=slack)
    (ring_hashes, ring_shards), loads, overflow_count = (
        zip(*sharding._build_hash_ring(spark, 8, 2)),
        Counter(assignments.values()),
        0,
    )
    for key, key_hash in spark.range(4000).select("id", xxhash64("id")).collect():
        probe_order = (ring_shards * 2)[bisect(ring_hashes, key_hash) :]
        skipped_shards = probe_order[: probe_order.index(assignments[key])]
        assert all(loads[shard] == capacity for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert max(loads.values()) == capacity and overflow_count > 0


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    baseline = get_shard_assignments(spark, 20_000, 16)
    more_shards = get_shard_assignments(spark, 20_000, 17)
    more_rows = get_shard_assignments(spark, 20_200, 16)
    assert (
        sum(more_shards[key] != shard for key, shard in baseline.items())
        < 2 * 20_000 / 17
    )
    assert (
        sum(more_rows[key] != shard for key, shard in baseline.items()) < 0.02 * 20_000
    )


def test_skewed_rows_are_balanced_regardless_of_input_partitioning(
    spark, many_partitions
):
    df = spark.range(0, 6000, 1, 16).selectExpr(
        "IF(id % 3 = 0, NULL, id DIV 2) AS key", "id % 3 AS value"
    )
    sharded_df = assign_shards(df, "key", 16)
    assert_balanced_and_gapless(sharded_df.collect(), 16)
    assert largest_partition_share(sharded_df) < 0.3
    assert collect_rows(sharded_df) == collect_rows(
        assign_shards(df.repartition(3), "key", 16)
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "", "same", "same", "long " * 500_000]], ids=["none", "odd"]
)
def test_fewer_rows_than_shards(spark, texts):
    docs = with_clashing_columns(
        documents(spark, texts, ids=[None] * len(texts))
    ).withColumn("shard", create_map())
    sharded_rows = assign_shards(docs, "doc_id", 16).collect()
    assert len(sharded_rows) == len(texts)
    assert_balanced_and_gapless(sharded_rows, 16)
    if texts:
        assert_clashing_columns_kept(sharded_rows)


def test_written_shards_are_sorted_by_slot(spark, tmp_path, many_partitions):
    write_shards(assign_shards(spark.range(300), "id", 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_manifest_lists_every_document_without_python_udfs(spark, medium_extracts):
    manifest = shard_manifest(spark, medium_extracts)
    assert_balanced_and_gapless(manifest.collect(), 16)
    docs = read_table_records(medium_extracts, "documents")
    expected = [
        (doc["doc_id"], len(doc["text"].encode()) + 1, "rows", None) for doc in docs
    ]
    assert collect_rows(manifest, "doc_id", "size", "law", "grown_shard") == sorted(
        expected
    )
    assert not [
        operator
        for operator in ("Python", "Arrow", "RDD", "NestedLoop")
        if operator in get_physical_plan(manifest)
    ]
