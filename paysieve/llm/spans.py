"""Column expressions for arrays of spans: structs with a ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"


def spans_or_empty(spans: str) -> Column:
    return F.coalesce(F.col(spans), F.array().cast(SPANS_TYPE))


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(key, start, end)`` ranges into ``(key, spans)`` rows.

    Each group holds the ranges of one text, so its size is bounded by the text length.
    """
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges.withColumn("opens", is_new_span)
        .withColumn("run", F.sum("opens").over(cumulative_window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted disjoint ``spans``; some may be empty."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
