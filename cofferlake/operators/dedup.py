"""Deduplication by key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, count, desc_nulls_last, lit

from cofferlake.operators import skew
from cofferlake.operators.bloom import split_by_bloom_filter
from cofferlake.operators.joins import fits_broadcast
from cofferlake.storage import materialize


def build_sort_order(
    latest: Sequence[str] = (), smallest: Sequence[str] = ()
) -> list[Column]:
    """Build a sort order: `latest` columns descending, then `smallest` columns ascending, with nulls last."""
    return [desc_nulls_last(name) for name in latest] + [
        asc_nulls_last(name) for name in smallest
    ]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark plans the row number filter as a window group limit before the shuffle, so each task
    emits at most one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def deduplicate_mostly_unique(
    rows: DataFrame, key: str, order: Sequence[Column]
) -> DataFrame:
    """Deduplicate wide rows like `first_per_key`, sorting and shuffling only possible duplicates.

    For large tables, keys are counted eagerly to find the duplicates.
    """
    if fits_broadcast(rows):
        return first_per_key(rows, [key], order)
    duplicate_keys_df = materialize(
        rows.groupBy(key)
        .agg(count("*").alias("_copies"))
        .where("_copies > 1")
        .select(key)
    )
    unique_df, candidates_df = split_by_bloom_filter(rows, duplicate_keys_df, key)
    return unique_df.unionByName(first_per_key(candidates_df, [key], order))


def first_per_key_in_small_tasks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], sized_by: DataFrame
) -> DataFrame:
    """Deduplicate like `first_per_key` without sorting entire scan partitions.

    Only hot keys are deduplicated before the shuffle.

    Args:
        sized_by: A cheap-to-scan DataFrame with roughly the same keys and key counts as `rows`. Scanned eagerly.
    """
    row_count = sized_by.count()
    if row_count <= skew.ROWS_PER_TASK:
        return first_per_key(rows, keys, order)
    hot_keys_df = skew.describe_hot_keys(
        sized_by.select(*keys), keys, count("*").alias("_copies")
    )
    if hot_keys_df is not None:
        flagged_df = skew.join_hot_keys(rows, hot_keys_df, keys)
        deduped_hot_df = first_per_key(
            flagged_df.where("_copies IS NOT NULL"), keys, order
        )
        rows = (
            flagged_df.where("_copies IS NULL")
            .unionByName(deduped_hot_df)
            .drop("_copies")
        )
    return first_per_key(
        skew.repartition_by_row_count(rows, keys, row_count), keys, order
    )


def select_upsert_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return the incoming rows that rank first for their key. Existing rows take precedence on ties.

    If `sized_by` is given, rows are ranked with `first_per_key_in_small_tasks`.
    """
    combined_df = existing_df.select(
        *incoming_df.columns, lit(False).alias("_is_new")
    ).unionByName(incoming_df.withColumn("_is_new", lit(True)))
    deduplicate = (
        first_per_key
        if sized_by is None
        else partial(first_per_key_in_small_tasks, sized_by=sized_by)
    )
    return (
        deduplicate(combined_df, keys, [*order, asc("_is_new")])
        .where("_is_new")
        .drop("_is_new")
    )
