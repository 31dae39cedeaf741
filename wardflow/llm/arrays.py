"""Array expressions that Spark lacks, built from its higher-order functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from wardflow.functions.columns import constant_array


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it on each use in a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running total. ``combine`` must be associative.

    The stride doubles at each step (Hillis-Steele), giving O(n log n) work. Appending to an accumulator is O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)

        def combine_at_stride(element: Column, index: Column) -> Column:
            return when(index < stride, element).otherwise(
                combine(acc[index - stride], element)
            )

        return transform(acc, combine_at_stride)

    def run_scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, run_scan)


def bucket_index(
    bounds: Sequence, value: Column, element_type: str = "string"
) -> Column:
    """Count the ``bounds`` less than or equal to ``value`` using binary search. ``bounds`` must be sorted ascending."""
    bounds_array = constant_array(bounds, element_type)
    strides = constant_array(
        [1 << exponent for exponent in reversed(range(len(bounds).bit_length()))], "int"
    )

    def binary_search(key: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds_array, index + stride - 1) <= key, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return let(value, binary_search)
