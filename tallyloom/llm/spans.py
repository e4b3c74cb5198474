"""Column expressions for span arrays: structs with a 0-based ``start`` and exclusive ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.llm.columns import between, bind_once, total


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. A gap occurs wherever a start exceeds the prior end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind_once(
        bind_once(
            spans,
            lambda bound: span(
                F.sort_array(bound["start"]), F.sort_array(bound["end"])
            ),
        ),
        merge,
    )


def total_span_length(merged_spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return total(F.transform(merged_spans, lambda s: s["end"] - s["start"]))


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Return the spans whose ``kind`` is in ``kinds``."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans that have a ``kind`` field as comma-separated ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def slices_outside_spans(items: Column, merged_spans: Column) -> Column:
    """Return the slices of ``items`` before, between and after sorted, non-overlapping spans."""

    def slice_gaps(bound: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), bound["spans"]["end"])
        ends = F.concat(bound["spans"]["start"], F.array(F.size(bound["items"])))
        return F.zip_with(
            starts, ends, lambda start, end: between(bound["items"], start, end)
        )

    return bind_once(
        F.struct(items.alias("items"), merged_spans.alias("spans")), slice_gaps
    )


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each contiguous range of code points covered by ``spans`` with ``placeholder``."""
    # Slicing a character array is linear overall; each substring() would rescan from the start.
    unredacted_slices = slices_outside_spans(F.split(text, ""), merge_spans(spans))
    parts = F.transform(unredacted_slices, lambda chars: F.array_join(chars, ""))
    return F.when(F.size(spans) > 0, F.array_join(parts, placeholder)).otherwise(text)
