"""A Bloom filter stored as a small DataFrame, for prefiltering a scan by a key set too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum rows per filter, each a 64-bit block. Ten million keys give a 1% false positive rate.
MAX_BLOCKS = 2**21

# Beyond this many keys, the false positive rate is around 50% and filtering is not worth the extra scan.
MAX_USEFUL_KEYS = 32 * MAX_BLOCKS


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return all rows whose `key` is in `keys_df`, plus some false positives, without shuffling `df`.

    With `how="left_anti"`, return the complement: rows whose key is definitely not in `keys_df`.
    """
    block_sql = f"(xxhash64({key}) & {MAX_BLOCKS - 1})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_df = keys_df.groupBy(expr(f"{block_sql} AS _block")).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    return df.join(
        broadcast(bloom_df),
        expr(f"{block_sql} = _block AND (({mask_sql}) & ~_bits) = 0"),
        how,
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely not in `keys_df` and possible matches, using two scans.

    If there are too many keys for the filter to be effective, all rows are returned as possible matches.
    """
    if keys_df.count() > MAX_USEFUL_KEYS:
        return df.limit(0), df
    return apply_bloom_filter(df, keys_df, key, "left_anti"), apply_bloom_filter(
        df, keys_df, key
    )
