"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

Texts are grouped into blocks. Each block pre-aggregates its shingle counts and shuffles them to
hash buckets. Each bucket sums the partial counts and returns document frequencies only for shingles
found in more than one text. A shingle present in every text therefore costs one entry per block,
while the vast majority, which occur in a single text, cost one hash and are never sent back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_python_list,
    run_starts,
    iter_slices,
    from_list_array,
    window_hashes,
)
from paysieve.llm.frames import compute_num_groups, prepare_workers

BLOCK_BYTES = 4 * 1024 * 1024
# Bytes of input text per shingle-counting bucket.
BUCKET_BYTES = 8 * 1024 * 1024

VECTORS_SCHEMA = """key binary, shingles array<bigint>, weights array<float>, total double, shared double,
    plain_weights array<float>, plain_total double, plain_shared double"""
# Column prefix for each weighting scheme: TF-IDF and raw term frequency.
WEIGHTING_PREFIXES = ("", "plain_")

_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def build_shingle_vectors(
    texts: DataFrame, shingle_words: int, min_shared_ratio: float
) -> DataFrame:
    """Build ``VECTORS_SCHEMA`` vectors from distinct texts ``(key, text, size)``.

    A shingle's weight is its term frequency times ``1 + ln((1 + n_texts) / (1 + doc_freq))``.
    ``total`` is the weight of all shingles. Only shingles that also occur in another text are
    listed, in sorted order, and ``shared`` is their weight. The ``plain_`` columns use raw term
    frequency. Texts whose ``shared / total`` is below ``min_shared_ratio`` under both weightings
    are dropped, since that ratio is an upper bound on their similarity to any other text.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    n_texts, total_size = texts.agg(F.count("*"), F.sum("size")).first()
    n_blocks, n_buckets = (
        compute_num_groups(spark, total_size or 0, n)
        for n in (BLOCK_BYTES, BUCKET_BYTES)
    )

    def count_block(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, shingle_words, n_buckets)

    def vectorize_block(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _build_block_vectors(
            block, shared_counts, shingle_words, n_texts, min_shared_ratio
        )

    def group_by_block() -> GroupedData:
        block = F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block")
        return texts.select("key", "text", block).groupBy("block")

    shared_counts = (
        group_by_block()
        .applyInArrow(
            count_block, "bucket bigint, asker bigint, shingles binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _count_shared_shingles,
            "asker bigint, shingles array<bigint>, counts array<bigint>",
        )
    )
    return (
        group_by_block()
        .cogroup(shared_counts.groupBy("asker"))
        .applyInArrow(vectorize_block, VECTORS_SCHEMA)
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted shingle hashes of each text, including duplicates.

    Texts are lowercased and split on non-alphanumeric ASCII characters. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text without words yields none.
    """
    for row_slice in iter_slices(texts, BLOCK_BYTES):
        lowercased = pc.utf8_lower(texts[row_slice])
        _, offsets, content = lowercased.buffers()
        normalized = pa.py_buffer(
            _ASCII_PUNCTUATION_TO_SPACE[np.frombuffer(content, np.uint8)]
        )
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(
                pa.StringArray.from_buffers(len(lowercased), offsets, normalized)
            )
        )
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        vocabulary = to_python_list(words.dictionary)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        empty_hash = xxhash.xxh3_64_intdigest(b"")

        for word_hashes in np.split(
            hashes[words.indices.to_numpy()], word_lists.offsets.to_numpy()[1:-1]
        ):
            if word_hashes[0] == empty_hash:
                yield np.empty(0, np.int64)
            else:
                yield np.sort(
                    window_hashes(
                        word_hashes, min(shingle_words, len(word_hashes))
                    ).view(np.int64)
                )


def _count_block_shingles(
    block: pa.Table, shingle_words: int, n_buckets: int
) -> pa.Table:
    """Return the block's shingles and their partial document frequencies, one row per bucket."""
    hashes_per_text = hash_shingles(block["text"].combine_chunks(), shingle_words)
    occurrences = np.sort(
        np.concatenate([hashes[run_starts(hashes)] for hashes in hashes_per_text])
    )
    starts = run_starts(occurrences)
    shingles = occurrences[starts]
    counts = np.diff(starts, append=len(occurrences)).astype(np.int32)

    buckets = shingles // math.ceil(2**64 / max(n_buckets, 3))
    bucket_starts = run_starts(buckets)
    offsets = np.append(bucket_starts, len(buckets))
    return pa.table(
        {
            "bucket": buckets[bucket_starts],
            "asker": pa.repeat(block["block"][0], len(bucket_starts)),
            "shingles": to_binary_array(
                offsets, _encode_delta_planes(shingles, offsets)
            ),
            "counts": to_binary_array(offsets, counts),
        }
    )


def _encode_delta_planes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Delta-encode each ascending run and split it into byte planes so high bytes compress well."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    planes = np.empty_like(deltas)
    for plane, indices in enumerate(_plane_indices(offsets)):
        planes.view(np.uint8)[indices] = deltas.view(np.uint8)[plane::8]
    return planes


def _decode_delta_planes(planes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    deltas = np.column_stack(
        [planes[indices] for indices in _plane_indices(offsets)]
    ).view(np.int64)
    prefix_sums = sizes_to_offsets(deltas.ravel())
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def _plane_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    sizes = np.diff(offsets)
    base, stride = np.repeat(7 * offsets[:-1], sizes), np.repeat(sizes, sizes)
    base += np.arange(len(base))
    return (base + plane * stride for plane in range(8))


def _count_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Return each block's shingles that occur in multiple texts, with document frequencies."""
    input_offsets = sizes_to_offsets(
        pc.binary_length(bucket["shingles"]).to_numpy() // 8
    )
    planes = np.frombuffer(b"".join(to_python_list(bucket["shingles"])), np.uint8)
    shingles = _decode_delta_planes(planes, input_offsets)
    counts = np.frombuffer(b"".join(to_python_list(bucket["counts"])), np.int32)
    order = np.argsort(shingles)
    starts = run_starts(shingles[order])
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    doc_freqs = np.empty(len(shingles), np.int64)
    doc_freqs[order] = np.repeat(sums, np.diff(starts, append=len(shingles)))

    shared_idx = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_idx, input_offsets)
    columns = {
        "asker": bucket["asker"],
        "shingles": to_list_array(offsets, shingles[shared_idx]),
        "counts": to_list_array(offsets, doc_freqs[shared_idx]),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _build_block_vectors(
    block: pa.Table,
    shared_counts: pa.Table,
    shingle_words: int,
    n_texts: int,
    min_shared_ratio: float,
) -> pa.Table:
    hashes_per_text = list(hash_shingles(block["text"].combine_chunks(), shingle_words))
    occurrences = np.concatenate(hashes_per_text)
    text_idx = np.repeat(
        np.arange(len(block)), [len(hashes) for hashes in hashes_per_text]
    )
    starts = run_starts(occurrences, text_idx)
    shingles, text_idx = occurrences[starts], text_idx[starts]

    lookup_idx = pc.index_in(
        shingles, value_set=pa.array(from_list_array(shared_counts["shingles"])[1])
    )
    doc_freqs = np.append(from_list_array(shared_counts["counts"])[1], 1)[
        lookup_idx.fill_null(-1).to_numpy()
    ]
    idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs))
    term_freqs = np.diff(starts, append=len(occurrences))
    weights = [(term_freqs * idf).astype(np.float32), term_freqs.astype(np.float32)]

    is_shared = doc_freqs > 1
    shared_text_idx = text_idx[is_shared]
    totals = np.array([np.bincount(text_idx, w, len(block)) for w in weights], float)
    shared_totals = np.array(
        [np.bincount(shared_text_idx, w[is_shared], len(block)) for w in weights], float
    )
    is_candidate = (
        (shared_totals > 0) & (shared_totals >= min_shared_ratio * totals)
    ).any(axis=0)
    output_mask = is_shared & is_candidate[text_idx]
    offsets = sizes_to_offsets(
        np.bincount(text_idx[output_mask], minlength=len(block))[is_candidate]
    )
    columns = {
        "key": block["key"].filter(is_candidate),
        "shingles": to_list_array(offsets, shingles[output_mask]),
    }
    for i, prefix in enumerate(WEIGHTING_PREFIXES):
        columns[f"{prefix}weights"] = to_list_array(offsets, weights[i][output_mask])
        columns[f"{prefix}total"] = totals[i, is_candidate]
        columns[f"{prefix}shared"] = shared_totals[i, is_candidate]
    return pa.table(columns)
