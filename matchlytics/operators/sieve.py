"""Bloom filters that prune irrelevant rows before the shuffle of a join or aggregation.

A filter is stored as a table of at most 2**19 words of 256 bits, so it can be broadcast regardless
of the number of keys. There are no false negatives. The false positive rate is under 1% at ten
million keys and 25% at forty million, so an exact step always follows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.skew import lookup
from matchlytics.sources.tables import estimate_size_bytes

# A table of up to this many bytes on disk is cheaper to shuffle in full than to prefilter.
SMALL_TABLE_SETTING = "spark.matchlytics.smallTableBytes"
_SMALL_TABLE_BYTES = 4 * 1024 * 1024
_WORD_NO_BITS = 19
# The 64-bit lanes of a word. A key sets one bit in each.
_LANE_COLUMNS = tuple(f"_lane_{n}" for n in range(4))


def is_small(table: DataFrame) -> bool:
    """Return whether a table's file size shows it is too small to benefit from a Bloom filter."""
    threshold_bytes = table.sparkSession.conf.get(
        SMALL_TABLE_SETTING, str(_SMALL_TABLE_BYTES)
    )
    return estimate_size_bytes(table) <= int(threshold_bytes)


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter from the rows of ``keys``, treating null as a regular value."""
    word_index, masks = _get_word_index_and_masks(keys.columns)
    lane_aggregates = (
        F.expr(f"bit_or({mask}) AS {lane}") for lane, mask in masks.items()
    )
    return keys.groupBy(F.expr(f"{word_index} AS _word_no")).agg(*lane_aggregates)


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches. Each result scans ``rows``.

    The key columns must have the same order and types as those used to build the filter.
    """
    word_index, masks = _get_word_index_and_masks(keys)
    probed = rows.join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = _word_no"), "left"
    )
    # Coalescing keeps this an outer join. Spark would push a later semi-join below an inner join.
    bit_checks = (
        f"(coalesce({lane}, 0) & {mask}) != 0" for lane, mask in masks.items()
    )
    might_match = F.expr(" AND ".join(bit_checks))
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def candidates(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match a row of ``keys`` on its columns, and possibly false positives."""
    return (
        rows
        if is_small(rows)
        else split_by_bloom_filter(rows, keys.columns, build_bloom_filter(keys))[0]
    )


def sparse_lookup(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, ``left_semi`` or ``left_anti`` ``lookup`` where few fact rows match.

    Rows ruled out by the Bloom filter skip the shuffle. Both sides may be scanned twice, so derive
    them from materialized tables.
    """
    lookup_keys = other.select(*keys)
    if is_small(facts) or facts.select(*keys).dtypes != lookup_keys.dtypes:
        return lookup(facts, other, keys, how)
    possible_matches, unmatched = split_by_bloom_filter(
        facts, keys, build_bloom_filter(lookup_keys)
    )
    joined = lookup(possible_matches, other, keys, how)
    if how in ("left", "left_anti"):
        return unmatched.unionByName(joined, allowMissingColumns=True)
    return joined


def _get_word_index_and_masks(keys: Sequence[str]) -> tuple[str, dict[str, str]]:
    """Return SQL expressions for a key's word index and its bit mask in each lane."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    masks = (
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(len(_LANE_COLUMNS))
    )
    return f"shiftrightunsigned({key_hash}, {64 - _WORD_NO_BITS})", dict(
        zip(_LANE_COLUMNS, masks)
    )
