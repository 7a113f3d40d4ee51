"""Remove spans from documents. A span is the range [`start`, `stop`) in bytes, words or lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "doc long, start int, stop int"


def with_span_bounds(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's span bounds as independently sorted `starts` and `stops` arrays."""
    bounds = spans.groupBy("doc").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("stop")).alias("stops"),
    )
    bounds_or_empty = {
        name: F.coalesce(name, F.array()) for name in ("starts", "stops")
    }
    return rows.join(bounds, "doc", "left").withColumns(bounds_or_empty)


def kept_ranges(size: Column) -> Column:
    """Return the ranges of [0, `size`) not covered by any span, as (`start`, `length`) structs.

    Requires the columns added by `with_span_bounds`. Spans may overlap: a gap exists exactly where
    the n-th stop comes before the next start.
    """
    gaps = F.zip_with(
        F.array_prepend("stops", 0),
        F.array_append("starts", size),
        lambda stop, start: F.struct(
            stop.alias("start"), (start - stop).alias("length")
        ),
    )
    return F.filter(gaps, lambda gap: gap["length"] > 0)


def kept_elements(elements: Column) -> Column:
    """Return the array elements not covered by any span."""
    ranges = kept_ranges(F.size(elements))
    return F.flatten(
        F.transform(ranges, lambda r: F.slice(elements, r["start"] + 1, r["length"]))
    )


def count_merged_spans() -> Column:
    """Count the spans after merging those that overlap or are adjacent."""
    inner_gaps = F.filter(kept_ranges(F.lit(0)), lambda gap: gap["start"] > 0)
    return (F.size(inner_gaps) + F.least(F.size("starts"), F.lit(1))).cast("long")
