"""Union, deduplication and upsert operations on DataFrames with compatible schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from tallymill.operators.skew import fits_broadcast, skew_safe_join

# Maximum number of rows in a broadcast Bloom filter (64 MB). It stays selective up to about 30 million keys.
BLOOM_WORDS = 2**22


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``pad`` is true, fill missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def latest_per_key(df: DataFrame, key: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each key, using map-side partial aggregation."""
    values = struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(max_by(values, sequence_col).alias("_latest"))
    return latest.select(*key, "_latest.*").select(*df.columns)


def upsert_by_key(
    target: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus the target rows with no matching key. Key comparison is null-safe.

    The target is usually much larger than the incoming batch. If the incoming keys are too large to
    broadcast, a Bloom filter lets most target rows skip the shuffle, and only possible matches are anti-joined.
    """
    keys = incoming.select(*key)
    dfs, candidates = [incoming], target
    if not fits_broadcast(keys):
        unmatched, candidates = split_by_bloom_filter(target, keys)
        dfs.append(unmatched)
    unmatched_candidates = skew_safe_join(
        candidates, keys.distinct(), key, "left_anti", match_nulls=True, probe=target
    )
    return union_all([unmatched_candidates, *dfs])


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches of ``keys``. Each key sets three bits of one word."""
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(BLOOM_WORDS))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return joined.filter(~might_match).select(*df.columns), joined.filter(
        might_match
    ).select(*df.columns)
