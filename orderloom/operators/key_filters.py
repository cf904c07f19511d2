"""Bloom filters for prefiltering a table by a set of keys without shuffling it.

A filter is a table of 64-bit words in which each key sets three bits of one word. Its row count is
bounded regardless of the number of keys, so it can always be broadcast. There are no false
negatives, even for null keys. The false positive rate is about 1% at two million keys and rises as
the filter fills up, so filtering must be followed by an exact join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ADDRESS_BITS = 19


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on `keys`. It can only be applied to keys of the same data types."""
    word_index, mask = _word_index_and_mask_sql(keys)
    return df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )


def apply_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the rows that pass `bloom_filter`, or those that fail it if `how` is 'anti'."""
    return df.join(F.broadcast(bloom_filter), F.expr(_might_contain_sql(keys)), how)


def build_bloom_filter_sql(table: str, keys: Sequence[str]) -> str:
    """Return the Spark SQL equivalent of `build_bloom_filter`."""
    word_index, mask = _word_index_and_mask_sql(keys)
    return (
        f"SELECT {word_index} AS _word, bit_or({mask}) AS _bits FROM {table} GROUP BY 1"
    )


def apply_bloom_filter_sql(
    table: str, bloom_filter: str, keys: Sequence[str], how: str = "semi"
) -> str:
    """Return the Spark SQL equivalent of `apply_bloom_filter`."""
    return f"SELECT /*+ BROADCAST({bloom_filter}) */ * FROM {table} {how} JOIN {bloom_filter} ON {_might_contain_sql(keys)}"


def _word_index_and_mask_sql(keys: Sequence[str]) -> tuple[str, str]:
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return (
        f"shiftrightunsigned({key_hash}, {64 - _ADDRESS_BITS})",
        f"({' | '.join(bits)})",
    )


def _might_contain_sql(keys: Sequence[str]) -> str:
    word_index, mask = _word_index_and_mask_sql(keys)
    return f"{word_index} = _word AND ({mask} & ~_bits) = 0"
