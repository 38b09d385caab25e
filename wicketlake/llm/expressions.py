"""Shared column expressions for strings and arrays."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    ceil,
    element_at,
    flatten,
    greatest,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    sqrt,
    transform,
    translate,
    when,
)


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = F.length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it inside lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Fold an integer array starting from 0 and return all n + 1 accumulator values in order.

    Appending to an array copies it, so the scan runs in blocks of about sqrt(n) values.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        states = aggregate(
            block,
            F.array(initial),
            lambda acc, x: array_append(acc, combine(_last_element(acc), x)),
        )
        return F.slice(states, 2, size(block))

    def scan_in_blocks(items: Column) -> Column:
        length = greatest(size(items), lit(1))
        block_size = ceil(sqrt(length)).cast("int")
        return aggregate(
            sequence(lit(1), length, block_size),
            F.array(F.array(lit(0))),
            lambda acc, i: array_append(
                acc,
                scan_block(
                    F.slice(items, i, block_size), _last_element(_last_element(acc))
                ),
            ),
            flatten,
        )

    return let(values, scan_in_blocks)


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given 0-based positions, in linear time."""

    def select_remaining(array: Column) -> Column:
        keep_indices = array_except(transform(array, lambda _, index: index), positions)
        return transform(keep_indices, lambda index: array[index])

    return let(items, select_remaining)


def _last_element(array: Column) -> Column:
    return element_at(array, -1)
