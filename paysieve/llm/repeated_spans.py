"""Exact substring deduplication: remove every byte covered by a long repeated substring.

The suffix array of a corpus does not fit on one machine, so the corpus is sharded such that
identical substrings are co-located. The *anchor* of a window of ``length`` bytes is its minimizer:
the fixed-width substring with the smallest hash. Adjacent windows usually share an anchor and form
a *chunk* (an element of the ``pieces`` column), and chunks are sharded by anchor. Chunks whose
anchor occurs only once cannot repeat and are never shuffled. A suffix array per shard then finds
the repeated windows exactly.

Duplicate texts and chunks are shuffled once, along with a copy count. A skewed anchor that still
has too many distinct chunks is split by processing those chunks recursively with wider anchors. At
the maximum width an anchor is a whole window, so every group ends up small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    run_starts,
    iter_slices,
    window_hashes,
)
from paysieve.llm.frames import (
    attach,
    content_hash,
    compute_num_groups,
    force_eager_evaluation,
    prepare_workers,
    settle,
    allow_skew_join,
    utf8_or_empty,
)
from paysieve.llm.spans import complement_spans, merge_spans, spans_or_empty
from paysieve.llm.suffix_array import permuted_lcp, suffix_array
from paysieve.workspace import Staging

REPEAT_BYTES = 400
SHARD_BYTES = 2 * 1024 * 1024

_POSITION_BITS = 16
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_RANGES_SCHEMA = "key binary, start int, end int"
_CHUNKS_SCHEMA = "key binary, size int, pieces array<struct<anchor:bigint,start:int,size:int,places:int>>"


def find_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``repeats``: the maximal zero-based UTF-8 byte spans covered by repeated substrings.

    Every occurrence counts, including the first and overlapping ones, within or across documents,
    so a duplicate row is covered entirely. Matches never cross a document boundary. Null texts and
    texts shorter than ``length`` have no repeats. ``shard_bytes`` only affects task size.
    """
    if not 1 <= length <= 1 << (_POSITION_BITS - 1):
        raise ValueError(
            f"the length must be from 1 to {1 << (_POSITION_BITS - 1)} bytes"
        )
    prepare_workers(docs.sparkSession)
    key = content_hash(utf8_or_empty(text))
    strings = docs.select(
        key.alias("key"), utf8_or_empty(text).alias("bytes"), F.lit(1).alias("copies")
    )
    with Staging(docs.sparkSession) as staging:
        ranges = _RepeatFinder(length, shard_bytes, staging).ranges(
            strings, max(length // 4, 1)
        )
        repeats = settle(merge_spans(ranges).withColumnRenamed("spans", "repeats"))
    return attach(docs, key, repeats).withColumn("repeats", spans_or_empty("repeats"))


def remove_repeated_bytes(text: str = "text", repeats: str = "repeats") -> Column:
    """Return the text without its repeated spans, as binary since a span may split a character."""

    def remove_spans(content: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return F.substring(
                content, gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string")

        return F.array_join(
            F.transform(
                complement_spans(F.col(repeats), F.length(content)), extract_gap
            ),
            "",
        )

    # Binding the text to a lambda argument encodes it once rather than once per gap.
    return F.transform(F.array(utf8_or_empty(text)), remove_spans)[0].cast("binary")


@dataclass(frozen=True)
class _RepeatFinder:
    length: int
    shard_bytes: int
    staging: Staging

    def ranges(self, strings: DataFrame, width: int) -> DataFrame:
        """Return the repeated ranges ``(key, start, end)`` of ``(key, bytes, copies)`` rows."""
        chunk_metadata = settle(
            strings.mapInArrow(
                partial(_chunk_batches, self.length, width),
                f"{_CHUNKS_SCHEMA}, copies bigint",
            )
            .groupBy("key", "size")
            .agg(F.sum("copies").alias("copies"), F.first("pieces").alias("pieces")),
            self.staging,
        )
        duplicate_ranges = chunk_metadata.filter("copies > 1").select(
            "key", F.lit(0).alias("start"), F.col("size")
        )

        chunks = settle(
            self._pieces_that_may_repeat(strings, chunk_metadata), self.staging
        )
        distinct_chunks = chunks.groupBy("key", "anchor").agg(
            F.first("bytes").alias("bytes"), F.sum("copies").alias("copies")
        )
        chunk_ranges = self._ranges_by_anchor(
            settle(distinct_chunks, self.staging), width
        )
        return (
            chunks.join(chunk_ranges, "key")
            .selectExpr(
                "owner AS key", "offset + start AS start", "offset + end AS end"
            )
            .union(duplicate_ranges)
        )

    @staticmethod
    def _pieces_that_may_repeat(
        strings: DataFrame, chunk_metadata: DataFrame
    ) -> DataFrame:
        chunks = chunk_metadata.select("key", "copies", F.inline("pieces"))
        repeated_anchors = (
            chunks.groupBy("anchor").agg(F.sum("places").alias("n")).filter("n > 1")
        )
        candidates = (
            chunks.join(allow_skew_join(repeated_anchors), "anchor", "semi")
            .groupBy("key", "copies")
            .agg(F.collect_list(F.struct("anchor", "start", "size")).alias("pieces"))
        )
        content = F.substring("bytes", F.col("start") + 1, F.col("size")).alias("bytes")
        return (
            strings.select("key", "bytes")
            .dropDuplicates(["key"])
            .join(candidates, "key")
            .select(
                force_eager_evaluation(
                    F.col("key").alias("owner"), "bytes", "copies", "pieces"
                )
            )
            .select("*", F.inline("pieces"))
            .select(
                "owner", F.col("start").alias("offset"), "anchor", "copies", content
            )
            .withColumn("key", content_hash(F.col("bytes")))
        )

    def _ranges_by_anchor(self, chunks: DataFrame, width: int) -> DataFrame:
        anchor_stats = chunks.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("load"), F.count("*").alias("n")
        )
        length = self.length
        is_skewed = (
            (F.col("load") > self.shard_bytes // 2)
            & (F.col("n") > 1)
            & (width < length)
        )
        total_bytes, n_skewed = anchor_stats.agg(
            F.sum("load"), F.count_if(is_skewed)
        ).first()
        skewed_anchors = allow_skew_join(anchor_stats.filter(is_skewed))

        n_shards = compute_num_groups(
            chunks.sparkSession, total_bytes or 0, self.shard_bytes
        )
        ranges = (
            (chunks.join(skewed_anchors, "anchor", "anti") if n_skewed else chunks)
            .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
            .applyInArrow(
                lambda shard: _find_repeats_in_shard(shard, length), _RANGES_SCHEMA
            )
        )
        if not n_skewed:
            return ranges
        next_width = length - (length - width) // 6
        return ranges.union(
            self.ranges(chunks.join(skewed_anchors, "anchor", "semi"), next_width)
        )


def _find_repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the ranges of the shard's chunks that are covered by repeated windows.

    A duplicated chunk is covered entirely. It is indexed only if it shares an anchor with a unique
    chunk, because it may contain that chunk's windows.
    """
    is_unique = pc.equal(shard["copies"], 1)
    duplicates = shard.filter(pc.invert(is_unique))
    starts = np.zeros(len(duplicates), np.int32)
    ends = pc.binary_length(duplicates["bytes"])
    indexed = shard.filter(pc.is_in(shard["anchor"], shard["anchor"].filter(is_unique)))
    results = [
        (duplicates["key"], starts, ends),
        _find_repeats_by_suffix_array(indexed, length),
    ]
    return pa.concat_tables(
        pa.table(list(ranges), ["key", "start", "end"]) for ranges in results
    )


def _find_repeats_by_suffix_array(
    chunks: pa.Table, length: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(pc.binary_length(chunks["bytes"]).to_numpy() + 1)
    joined = b"\0".join([*chunks["bytes"].to_pylist(), b"\0"])
    text = np.frombuffer(joined, np.uint8).astype(np.int16) + _FIRST_BYTE
    text[offsets[1:] - 1], text[-1] = _SEPARATOR, _END

    predecessors, lcp = permuted_lcp(text, suffix_array(text))
    is_repeated = lcp >= length
    is_repeated[predecessors[is_repeated]] = True
    # Exclude windows that overlap a separator.
    is_repeated[(offsets[1:, None] - np.arange(1, length + 1)).ravel()] = False

    run_start, run_end = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    chunk_idx = np.searchsorted(offsets, run_start, "right") - 1
    starts, ends = (
        np.array([run_start, run_end - 1 + length]) - offsets[chunk_idx]
    ).astype(np.int32)
    return chunks["key"].take(chunk_idx), starts, ends


def _chunk_batches(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["bytes"]):
            rows = batch[row_slice]
            rows = rows.filter(
                pc.greater_equal(pc.binary_length(rows["bytes"]), length)
            )
            if not len(rows):
                continue
            row_metadata = [
                _chunk_content(content, length, width)
                for content in rows["bytes"].to_pylist()
            ]
            anchors, *int_columns = np.concatenate(row_metadata, axis=1)
            chunks = pa.StructArray.from_arrays(
                [anchors, *(column.astype(np.int32) for column in int_columns)],
                ["anchor", "start", "size", "places"],
            )
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "size": pc.binary_length(rows["bytes"]),
                    "pieces": to_list_array(
                        sizes_to_offsets([meta.shape[1] for meta in row_metadata]),
                        chunks,
                    ),
                    "copies": rows["copies"].cast(pa.int64()),
                }
            )


def _chunk_content(content: bytes, length: int, width: int) -> np.ndarray:
    """Return chunk metadata as four rows: anchor, start, size and anchor occurrence count."""
    symbols = np.frombuffer(content, np.uint8)
    segment_size = 1 << _POSITION_BITS
    hashes_per_window = length - width + 1
    metadata = []
    for offset in range(0, len(symbols) - length + 1, segment_size - length + 1):
        hashes = window_hashes(symbols[offset : offset + segment_size], width).view(
            np.int64
        )
        # Store the position in the low bits so that ties resolve to the leftmost hash.
        minima = _sliding_minimum(
            hashes & -segment_size | np.arange(len(hashes)), hashes_per_window
        )
        changes = run_starts(minima)
        anchors = hashes[minima[changes] & (segment_size - 1)]

        # In periodic text the anchor's position changes with every window but its value does not.
        same_chunk = (anchors[1:] == anchors[:-1]) & (
            changes[1:] // length == changes[:-1] // length
        )
        first_idx = np.flatnonzero(np.append(True, ~same_chunk))
        starts = changes[first_idx]
        sizes = np.append(starts[1:], len(minima)) - starts + length - 1
        anchor_counts = np.append(first_idx[1:], len(changes)) - first_idx
        metadata.append([anchors[first_idx], starts + offset, sizes, anchor_counts])
    return np.concatenate(metadata, axis=1)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
