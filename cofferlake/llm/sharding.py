"""Sharding by consistent hashing with bounded loads, using only built-in Spark functions.

Each shard owns many virtual nodes on a hash ring, and each key maps to the next node clockwise. If that
node's shard is full, the key overflows clockwise to the first shard with spare capacity (Mirrokni, Thorup
and Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018). This guarantees balanced shards, and
adding a shard or more rows reassigns few keys.

All keys in an arc (the hash range preceding a node) probe the same sequence of nodes. Overflow is therefore
allocated from per-arc counts, as runs of consecutive keys, and each row only needs its position in its arc.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from cofferlake.llm.rows import count_at_most, unwrap_rows, with_positions, wrap_rows

_RUNS_TYPE = (
    "array<struct<arc: int, first: long, size: long, shard: int, first_slot: long>>"
)


def assign_shards(
    rows: DataFrame,
    key: str,
    num_shards: int,
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add a `shard` column and a `slot` column, a contiguous zero-based index within the shard.

    Null is treated like any other key. Rows with the same key map to the same node and overflow like other
    rows. They are ordered by content, so the result does not depend on the input partitioning.
    The data collected and broadcast is bounded by `num_shards * virtual_nodes`. The input is read twice,
    so materialize it first if it is expensive to compute.

    Args:
        slack: Fraction by which a shard may exceed the mean size, which lets more keys stay on their
            original node. With zero slack, shard row counts differ by at most one.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    spark = rows.sparkSession
    points, node_shards = zip(*_build_hash_ring(spark, num_shards, virtual_nodes))
    ring = expr(f"array({', '.join(f'{point}L' for point in points)})")
    # Identical rows are interchangeable; the source partition id only serves to split large groups of duplicates.
    hashed_df = wrap_rows(
        rows,
        point=xxhash64(key),
        content=xxhash64(struct("*").cast("string")),
        origin=spark_partition_id(),
    ).withColumn("arc", count_at_most(ring, col("point")) % len(points))
    positioned_df = with_positions(hashed_df, "arc", ["point", "content", "origin"])

    arc_counts = dict(positioned_df.groupBy("arc").count().collect())
    runs = list(
        _allocate_runs(
            arc_counts,
            node_shards,
            _shard_capacities(sum(arc_counts.values()), num_shards, slack),
        )
    )
    runs_df = spark.range(1).select(
        inline(from_json(lit(json.dumps(runs)), _RUNS_TYPE))
    )
    assigned_df = positioned_df.join(broadcast(runs_df), "arc").where(
        "position >= first AND position < first + size"
    )
    return unwrap_rows(
        assigned_df, shard=col("shard"), slot=expr("first_slot + position - first")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return sorted `(point, shard)` pairs for all virtual nodes. A shard's points do not depend on `num_shards`."""
    nodes_df = spark.range(num_shards * virtual_nodes, numPartitions=1)
    return sorted(
        nodes_df.selectExpr(
            "xxhash64('node', id)", f"int(id DIV {virtual_nodes})"
        ).collect()
    )


def _shard_capacities(row_count: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [ceil((1 + slack) * row_count / num_shards)] * num_shards
    return [
        row_count // num_shards + (shard < row_count % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_runs(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[dict[str, int]]:
    """Yield the runs of keys allocated from each arc to each shard. Unallocated keys advance one node per round."""
    loads, pending, offset = [0] * len(capacities), dict(sorted(arc_counts.items())), 0
    while pending:
        for arc, remaining in pending.items():
            shard = node_shards[(arc + offset) % len(node_shards)]
            if size := min(remaining, capacities[shard] - loads[shard]):
                start = arc_counts[arc] - remaining
                yield {
                    "arc": arc,
                    "first": start,
                    "size": size,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                loads[shard] += size
                pending[arc] -= size
        pending, offset = {
            arc: remaining for arc, remaining in pending.items() if remaining
        }, offset + 1
