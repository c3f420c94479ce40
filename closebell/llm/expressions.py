"""Array and string column expressions that run in near-linear time, even on very long values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it on each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Return the exclusive prefix scan of a numeric array, starting from 0. Defaults to a prefix sum.

    Appending to an array copies it, so the scan runs within blocks and then across them.
    """
    zero = F.lit(0).cast("long")

    def scan_block(block: Column, initial: Column) -> Column:
        running_totals = F.aggregate(
            block,
            F.array(initial).cast("array<long>"),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )
        return F.slice(running_totals, 1, F.size(block))

    def scan_across_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, zero, combine)
        )
        return F.flatten(
            F.zip_with(
                blocks,
                let(block_totals, lambda totals: scan_block(totals, zero)),
                scan_block,
            )
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(array), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(array, start + 1, _SCAN_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_across_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each non-overlapping regex match, from left to right.

    Offsets are zero-based code point positions, with exclusive ends. The pattern must not produce empty matches.
    """

    def build_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(
            exclusive_scan(F.array_append(segment_lengths, 0)), 2, F.size(values)
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: span(end - F.length(value), end, value=value),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def span(start: Column, end: Column, **fields: Column) -> Column:
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in fields.items())
    )


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) so ``cut`` can slice it without scanning from the start."""
    return F.encode(text, "UTF-32")


def cut(encoded: Column, start: Column, end: Column) -> Column:
    """Decode code points ``[start, end)`` of an ``encode_utf32`` value. An empty range gives an empty string."""
    byte_slice = F.substring(
        encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
    )
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")
