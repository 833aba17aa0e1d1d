"""Helpers for keying, wrapping, searching and numbering rows using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    call_function,
    col,
    get,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cofferlake.operators.bloom import split_by_bloom_filter
from cofferlake.storage import materialize


def document_key() -> Column:
    """Return a non-null join key that uses a text hash to distinguish documents with null or duplicate ids."""
    # Nullable fields make the key's type match a key read from Parquet, so joining them needs no extra shuffle.
    return struct("doc_id", when(isnotnull("text"), xxhash64("text")).alias("digest"))


def wrap_rows(rows: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `helper_cols` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in helper_cols.items()]
    )


def unwrap_rows(rows: DataFrame, **added: Column) -> DataFrame:
    """Restore the columns nested by `wrap_rows`, together with the `added` columns."""
    row = col("row")
    for name, column in added.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def top_n_per_key(rows: DataFrame, key_col: str, order_col: str, n: int) -> DataFrame:
    """Return the first `n` rows per `key_col`, ordered by `order_col`.

    Intended for wide rows with few duplicate keys. The input is scanned up to three times. Only key hashes
    are shuffled for counting. For a key over the limit, each task shuffles at most `n` rows.
    """
    hashed = wrap_rows(
        rows, key=col(key_col), order=col(order_col), digest=xxhash64(key_col)
    )
    over_limit_hashes = materialize(
        hashed.groupBy("digest").count().where(col("count") > n)
    )
    if over_limit_hashes.isEmpty():
        return rows
    within_limit, candidates = split_by_bloom_filter(
        hashed, over_limit_hashes, "digest"
    )
    ranked = candidates.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("order"))
    )
    return unwrap_rows(within_limit).unionByName(
        unwrap_rows(ranked.where(col("place") <= n))
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_count - 1) <= value, next_count).otherwise(
            count
        )

    top_bit = length(F.bin(array_size(sorted_array))) - 1
    return aggregate(sequence(top_bit, lit(0)), lit(0), advance)


def with_positions(
    rows: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add `position`, the zero-based row number per group, for a bounded number of non-null groups of any size.

    Rows are range-partitioned, numbered within each partition and materialized, which keeps the numbering
    stable if an executor is lost. One offset per (partition, group) pair is broadcast, so the number of
    offsets is at most the partition count plus the group count.
    """
    partitioned = rows.repartitionByRange(group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols
    )
    numbered = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - col("size")
    offsets = (
        numbered.groupBy(group_col, "_range")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first"))
        .select(group_col, "_range", (preceding_count - col("first")).alias("_offset"))
    )
    return numbered.join(broadcast(offsets), [group_col, "_range"]).selectExpr(
        *rows.columns, "_serial + _offset AS position"
    )
