"""Joins that broadcast only after a size check, and otherwise salt hot keys to handle skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from cofferlake.operators.bloom import split_by_bloom_filter, apply_bloom_filter
from cofferlake.operators.skew import (
    SAMPLED_PER_SHARE,
    join_hot_keys,
    describe_hot_keys,
    repartition_by_row_count,
)
from cofferlake.storage import materialize

# Lookup tables have a separate limit because most rows reference a few of their keys, which would skew a shuffle.
LOOKUP_BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Maximum row count for broadcasting a key-only DataFrame, equivalent to about 100 MB in memory.
MAX_BROADCAST_KEYS = 1_000_000

_BYTES_PER_UNIT = {"k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if it is switched off."""
    threshold = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    if threshold[-1] in _BYTES_PER_UNIT:
        return int(threshold[:-1]) * _BYTES_PER_UNIT[threshold[-1]]
    return int(threshold)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a lookup table such as rates, branches or products, or use `join_skewed` if it is too large."""
    if estimate_size_bytes(lookup_df) <= LOOKUP_BROADCAST_LIMIT_BYTES:
        return df.join(broadcast(lookup_df), key, how)
    return join_skewed(df, lookup_df, [key], how)


def join_skewed(
    df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
    small_tasks: bool = False,
) -> DataFrame:
    """Join `df` to a parent table on keys that may be arbitrarily skewed.

    `parent_df` is broadcast if it fits the session's broadcast threshold. Otherwise each hot key is
    salted in proportion to its row count, and its parent row is replicated for each salt value.
    Adaptive query execution is not sufficient here: it splits a skewed join only if both sides come
    directly from a shuffle, which is not true of a side that was just deduplicated on the join key.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        sample_from: A DataFrame with roughly the same keys as `df` that is cheaper to scan.
        small_tasks: Count the rows and size partitions accordingly, for joins followed by a sort or aggregation.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of an unmatched parent")
    if fits_broadcast(parent_df):
        return df.join(broadcast(parent_df), list(keys), how)

    sample_source_df = df if sample_from is None else sample_from

    def join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        if small_tasks:
            row_count = sample_source_df.count()
            left_df = repartition_by_row_count(left_df, on, row_count)
            right_df = repartition_by_row_count(right_df, on, row_count)
        return left_df.join(right_df, on, how)

    salt_count_agg = ceil(count("*") / SAMPLED_PER_SHARE).cast("int").alias("_ways")
    hot_keys_df = describe_hot_keys(
        sample_source_df.select(*keys), keys, salt_count_agg
    )
    if hot_keys_df is None:
        return join(df, parent_df, list(keys))
    # The first non-key column is usually the row id, and the partition id distinguishes identical rows.
    # Unlike a random salt, both are stable across task retries.
    row_id_cols = [name for name in df.columns if name not in keys][:1]
    salt_count = expr("coalesce(_ways, 1)")
    salted_df = join_hot_keys(df, hot_keys_df, keys).withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *row_id_cols), salt_count)
    )
    replicated_df = join_hot_keys(parent_df, hot_keys_df, keys).withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return join(
        salted_df.drop("_ways"), replicated_df.drop("_ways"), [*keys, "_salt"]
    ).drop("_salt")


def prefilter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a large table to the rows that may match a batch, without shuffling the table.

    The result contains every existing row whose `key` is in the batch, and may include false positives.
    The batch's key range is pushed down to the Parquet scan for data skipping, and a Bloom filter on
    its keys removes nearly all remaining non-matches. Small tables are returned unchanged.
    """
    if fits_broadcast(existing_df):
        return existing_df
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return apply_bloom_filter(
        existing_df.where(col(key).between(min_key, max_key)), batch_df, key
    )


def anti_join_batch(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose keys are not in the batch. Only Bloom filter matches are shuffled."""
    batch_keys_df = batch_df.select(*keys)
    if fits_broadcast(batch_keys_df):
        return existing_df.join(broadcast(batch_keys_df), list(keys), "left_anti")
    unmatched_df, candidates_df = split_by_bloom_filter(
        existing_df, batch_keys_df, keys[0]
    )
    return unmatched_df.unionByName(
        candidates_df.join(batch_keys_df, list(keys), "left_anti")
    )


def find_unmatched_keys(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Eagerly materialize the distinct non-null keys of `df` missing from `reference_df`, shuffling only keys."""
    # Aggregation avoids a sort, and each task emits a hot key once. Spark would push an anti join below `distinct`.
    combined_df = df.selectExpr(key, "false AS _is_known").union(
        reference_df.selectExpr(key, "true")
    )
    keys_df = (
        combined_df.where(isnotnull(key))
        .groupBy(key)
        .agg(F.max("_is_known").alias("_is_known"))
    )
    return materialize(keys_df.where("NOT _is_known").select(key))


def anti_join_parents(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows with no match in `parent_df`, which is counted eagerly. Handles skewed keys.

    Small key sets are broadcast. For larger ones, only Bloom filter matches are shuffled.
    """
    parent_keys_df = parent_df.select(key)
    if parent_keys_df.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(parent_keys_df), key, "left_anti").select(*df.columns)
    unmatched_df, candidates_df = split_by_bloom_filter(df, parent_keys_df, key)
    return unmatched_df.unionByName(
        join_skewed(candidates_df, parent_keys_df, [key], "left_anti")
    )


def join_with_match_flag(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str, keys_df: DataFrame
) -> DataFrame:
    """Left join a parent table with unique keys, adding `flag_col`: true for matched rows and null otherwise.

    If both sides are large and `parent_df` has only the key column, the unmatched keys are broadcast
    to avoid shuffling `df`, provided that there are few enough of them.

    Args:
        keys_df: A cheap-to-scan DataFrame containing at least all the keys in `df`.
    """
    if parent_df.columns == [key] and not (
        fits_broadcast(parent_df) or fits_broadcast(keys_df)
    ):
        unmatched_keys_df = find_unmatched_keys(keys_df, parent_df, key)
        if unmatched_keys_df.count() <= MAX_BROADCAST_KEYS:
            flagged_df = df.join(
                broadcast(unmatched_keys_df.withColumn("_is_unknown", lit(True))),
                key,
                "left",
            )
            return flagged_df.withColumn(
                flag_col, when(isnotnull(key) & isnull("_is_unknown"), True)
            ).drop("_is_unknown")
    return join_skewed(
        df,
        parent_df.withColumn(flag_col, lit(True)),
        [key],
        "left",
        keys_df,
        small_tasks=True,
    )
