"""Detect and remove benchmark passages by n-gram overlap, using only DataFrame functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
``WINDOW_WORDS`` consecutive words of a benchmark item, or the whole item if it is shorter.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.frames import (
    attach,
    content_hash,
    force_eager_evaluation,
    settle,
    text_or_empty,
    unique_column_name,
)
from paysieve.llm.spans import (
    total_span_length,
    complement_spans,
    merge_spans,
    spans_or_empty,
)
from paysieve.operators.lookups import Lookup
from paysieve.workspace import Staging

WINDOW_WORDS = 13
# A document is contaminated when at least 1/N of its words match the benchmark.
CONTAMINATION_RATIO_DENOMINATOR = 20
CONTAMINATION_COLUMNS = ("n_words", "hit_spans", "n_hit", "item_ids", "contaminated")

# Listed individually: Java regex uses a lookup table for single characters but tests each range.
_NON_WORD_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = rf"[^{_NON_WORD_CHARS}]+"
_PREFIX_WORDS = 5
# Caps the row count of the broadcast prefix filter, regardless of benchmark size.
_PREFIX_FILTER_SLOTS = 1 << 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
    text_col: str = "text",
) -> DataFrame:
    """Add ``CONTAMINATION_COLUMNS`` by matching against a ``benchmark`` of ``(item_id, text)``.

    ``hit_spans`` holds the zero-based word ranges covered by matching windows. ``item_ids`` lists
    the distinct matching items, sorted as strings; an item with a null id still produces matches
    but is not listed. Null texts on either side have no words and never match.
    """
    with Staging(docs.sparkSession) as staging:
        windows = settle(_build_benchmark_windows(benchmark, window_words), staging)
        texts = docs.select(text_or_empty(text_col).alias("text"))
        matches = settle(_find_window_matches(texts, windows), staging)
        matched_items = (
            Lookup.measure(windows.select("window", "item_id"), ["window"])
            .join(matches.select("key", "window"), "inner")
            .groupBy("key")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        spans = merge_spans(matches).withColumnRenamed("spans", "hit_spans")
        overlaps = settle(spans.join(matched_items, "key"))

    # Count words before the join, so reports that omit the text column do not shuffle it.
    n_words = F.regexp_count(text_or_empty(text_col), F.lit(_WORD)).cast("long")
    n_hit = F.col("n_hit")
    return (
        attach(
            docs.withColumn("n_words", n_words),
            content_hash(text_or_empty(text_col)),
            overlaps,
        )
        .withColumns(
            {
                "hit_spans": spans_or_empty("hit_spans"),
                "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
            }
        )
        .withColumn("n_hit", total_span_length(F.col("hit_spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (ratio_denominator * n_hit >= F.col("n_words")),
        )
    )


def remove_contamination(annotated: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rows flagged by ``find_contamination`` and remove matched words from the rest.

    Each word is removed along with its trailing punctuation and whitespace. Texts with no matches
    are left unchanged.
    """
    # Segment 0 is the text before the first word; the rest are words with trailing separators.
    segments_col = unique_column_name(annotated, "pieces")
    word_start = rf"(?<=[{_NON_WORD_CHARS}])(?=[^{_NON_WORD_CHARS}])"
    has_match = F.col("n_hit") > 0
    segments = F.when(
        has_match, F.split(F.concat(F.lit(" "), text_or_empty(text_col)), word_start)
    )

    clean_parts = F.transform(
        complement_spans(F.col("hit_spans"), F.size(segments_col) - 1),
        lambda gap: F.array_join(
            F.slice(segments_col, gap["start"] + 2, gap["end"] - gap["start"]), ""
        ),
    )
    clean_text = F.concat(
        F.substr(F.col(segments_col)[0], F.lit(2)), F.array_join(clean_parts, "")
    )
    return (
        annotated.filter(~F.col("contaminated"))
        .withColumn(segments_col, segments)
        .withColumn(text_col, F.when(has_match, clean_text).otherwise(F.col(text_col)))
        .drop(segments_col)
    )


def _words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct ``(item_id, window, length)`` rows for the benchmark."""
    length = F.least(F.size("words"), F.lit(window_words))
    return (
        benchmark.select(F.col("item_id").cast("string"), _words(text_or_empty("text")))
        .filter(F.size("words") > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .select(
            "item_id",
            F.array_join(F.slice("words", F.col("start"), length), " ").alias("window"),
            length.alias("length"),
        )
        .distinct()
    )


def _find_window_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``(key, start, end, window)`` for each window occurrence in each distinct text.

    Every word position is prefiltered against a broadcast set of window prefix hashes. Only the
    few remaining candidates are expanded to full strings and compared with the windows.
    """
    prefix_length = min(windows.agg(F.min("length")).first()[0] or 1, _PREFIX_WORDS)

    def hash_prefix(words: Column, start: Column) -> Column:
        prefix_words = (F.get(words, start + i) for i in range(prefix_length))
        return F.pmod(F.xxhash64(*prefix_words), F.lit(_PREFIX_FILTER_SLOTS)).alias(
            "opening"
        )

    prefix_filter = windows.groupBy(hash_prefix(F.split("window", " "), F.lit(0))).agg(
        F.collect_set("length").alias("lengths")
    )
    start, length = F.col("start"), F.col("length")
    candidates = (
        texts.select(
            force_eager_evaluation(
                content_hash(F.col("text")).alias("key"), _words(F.col("text"))
            )
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words"))))
        .select("*", hash_prefix(F.col("words"), start))
        .join(F.broadcast(prefix_filter), "opening")
        .withColumn("length", F.explode("lengths"))
        .filter(start + length <= F.size("words"))
        .select(
            "key",
            "start",
            (start + length).alias("end"),
            F.array_join(F.slice("words", start + 1, length), " ").alias("window"),
        )
    )
    return (
        Lookup.measure(windows.select("window"), ["window"])
        .join(candidates, "semi")
        .distinct()
    )
