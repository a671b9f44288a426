"""Column expressions for per-document arrays that use only built-in functions and run in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, in O(log n) passes (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `(start, end, ...)` structs, keeping the other fields of each group's first span."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            ordered, lambda span, i: (i == 0) | (span["start"] > F.get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(
                F.get(ordered, i + 1)["start"] > end, F.lit(True)
            ),
        )
        return F.zip_with(
            first_spans, ends, lambda span, end: span.withField("end", end)
        )

    return let(
        F.sort_array(spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest), lambda ends: merge(ordered, ends)
        ),
    )


def replace_spans(
    utf8: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Decode `utf8`, replacing each byte span with `replacement_fn(span)`. `spans` must be sorted and non-overlapping."""

    def rebuild(data: Column, byte_spans: Column) -> Column:
        def get_text_before(span_index: Column) -> Column:
            start = F.coalesce(F.get(byte_spans, span_index - 1)["end"], F.lit(0))
            end = F.coalesce(
                F.get(byte_spans, span_index)["start"], F.octet_length(data)
            )
            return F.substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        parts = F.transform(
            byte_spans,
            lambda span, i: F.concat(get_text_before(i), replacement_fn(span)),
        )
        return F.concat(F.concat_ws("", parts), get_text_before(F.size(byte_spans)))

    return let(
        utf8, lambda data: let(spans, lambda byte_spans: rebuild(data, byte_spans))
    )
