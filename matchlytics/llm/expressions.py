"""Array column expressions that remain efficient on very large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def running_totals(amounts: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are built in blocks.
    """

    def scan_block(values: Column, offset: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(values, 1, offset), F.lit(0), lambda acc, x: acc + x
        )
        return F.aggregate(
            F.slice(values, offset + 1, _BLOCK_SIZE),
            F.array(prefix_sum),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
            lambda acc: F.slice(acc, 2, _BLOCK_SIZE),
        )

    def compute_prefix_sums(values: Column) -> Column:
        block_offsets = F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK_SIZE))
        return F.flatten(
            F.transform(block_offsets, lambda offset: scan_block(values, offset))
        )

    return let(amounts, compute_prefix_sums)
