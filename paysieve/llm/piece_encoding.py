"""SentencePiece encoding and decoding, with oversized texts distributed across tasks.

Texts are split into fixed-size chunks regardless of piece boundaries. The *state* at a chunk
boundary is the piece covering the preceding character. Each chunk yields a transfer matrix holding
the best path score from each start state to each end state. Max-plus matrix multiplication is
associative, so a tree reduction finds the state at every boundary, after which each chunk is
encoded independently. A text that fits in one chunk is encoded directly, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.frames import (
    attach,
    content_hash,
    map_texts,
    prepare_workers,
    settle,
    text_or_empty,
    with_struct_fields,
)
from paysieve.llm.piece_lattice import Lattice, Vocabulary, to_code_points
from paysieve.workspace import Staging

CHUNK_CHARACTERS = 32_768

_CHUNKS_SCHEMA = "key binary, number bigint, before string, body string, after string"
_MATRICES_SCHEMA = (
    "key binary, number bigint, overhangs array<bigint>, matrix array<double>"
)
_BOUNDARIES_SCHEMA = "key binary, number bigint, skipped bigint, overhang bigint"
# Matches the span between the first and last word starts.
_WHOLE_WORDS = re.compile(r"(?<=[^ ]) .*[^ ](?= )", re.DOTALL)


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    text: str = "text",
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Tokenize with a serialized unigram or BPE ``model``, adding ``ids`` and ``round_trip``.

    Null or empty text yields no ids. ``round_trip`` is true if the ids decode to the original text.
    It is false when encoding is lossy, e.g. for U+2581, which the model treats as a space. Unigram
    ties are broken arbitrarily. Without byte fallback, each unknown character yields one id.
    """
    if chunk_characters < _vocabulary(model).longest:
        raise ValueError("a chunk must be at least as long as the longest piece")
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    content = text_or_empty(text)

    def encode_batch(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(broadcast_model.value)
        ids = vocabulary.encode(
            [vocabulary.normalise(raw_text) for raw_text in texts.to_pylist()]
        )
        round_trip = pc.equal(vocabulary.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    is_oversized = F.length(content) > chunk_characters
    encoded = map_texts(
        spark, encode_batch, "ids array<int>, round_trip boolean", content
    )
    regular_docs = with_struct_fields(docs.filter(~is_oversized), encoded)

    oversized_docs = docs.filter(is_oversized)
    texts = oversized_docs.select(
        content_hash(content).alias("key"), content.alias("text")
    )
    ids = _encode_in_chunks(
        texts.dropDuplicates(["key"]), broadcast_model, chunk_characters
    )
    oversized_docs = attach(oversized_docs, content_hash(content), ids)
    return regular_docs.union(
        oversized_docs.withColumn(
            "round_trip", _decode_ids(docs, broadcast_model, "ids") == content
        )
    )


def decode_pieces(df: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Decode token ids into a ``text`` column.

    A null array decodes to an empty string. Null or out-of-range ids decode as the unknown piece.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return df.withColumn("text", _decode_ids(df, broadcast_model, ids))


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_state_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the boundary states on a best path through ``matrices`` from state 0 to state 0.

    Adjacent matrices are multiplied in a tree reduction. During backtracking, the start and end
    states of each product determine its middle state.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_state_path(
        [*(max_plus(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), start, end in zip(pairs, outer_states, outer_states[1:]):
        states += [start, int(np.argmax(left[start] + right[:, end]))]
    return states + outer_states[len(pairs) :]


def transfer_matrix(
    vocabulary: Vocabulary, before: str, body: str, after: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk's transfer matrix and how far each end state extends into ``after``.

    Whole words in the middle of the chunk are skipped, as they add the same score to every entry.
    """
    margin = vocabulary.longest
    if match := _WHOLE_WORDS.search(body, margin, max(len(body) - margin, 0)):
        body = body[: match.start()] + body[match.end() :]

    entry_positions = np.zeros(1, np.int64)
    entry_pieces = np.array([vocabulary.unknown])
    if before:
        _, entry_positions, entry_pieces = _boundary_states(
            vocabulary, before, body[:margin]
        )
    shape = (len(body) + 1, len(entry_pieces))
    entry_indices = (entry_positions, np.arange(len(entry_pieces)))
    best_scores = np.full(shape, -np.inf)
    last_pieces = np.full(shape, vocabulary.unknown, np.int32)
    best_scores[entry_indices], last_pieces[entry_indices] = 0, entry_pieces
    Lattice(vocabulary, [body]).forward(best_scores, last_pieces)
    if not after:
        return best_scores[[-1]].T, np.zeros(1, np.int64)

    starts, overhangs, exit_pieces = _boundary_states(vocabulary, body[-margin:], after)
    positions = len(body) + starts
    return (
        best_scores[positions]
        + vocabulary.weights(last_pieces[positions], exit_pieces[:, None])
    ).T, overhangs


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _boundary_states(
    vocabulary: Vocabulary, left: str, right: str
) -> tuple[np.ndarray, ...]:
    """Return the boundary-relative starts and ends, and ids, of pieces covering ``left[-1]``."""
    starts, ends, pieces = vocabulary.occurrences(to_code_points(left + right))
    at_boundary = (starts < len(left)) & (ends >= len(left))
    return (
        starts[at_boundary] - len(left),
        ends[at_boundary] - len(left),
        pieces[at_boundary],
    )


def _encode_in_chunks(texts: DataFrame, model: Broadcast, size: int) -> DataFrame:
    """Encode distinct texts in chunks and return ``(key, ids)``.

    Until the final aggregation, only the small transfer matrices are grouped by text.
    """
    spark = texts.sparkSession

    def encode_segments(segments: pa.Array) -> pa.Array:
        return _vocabulary(model.value).encode(segments.to_pylist())

    with Staging(spark) as staging:
        chunks = texts.mapInArrow(
            partial(_split_into_chunks, model, size), _CHUNKS_SCHEMA
        )
        chunks = settle(chunks.repartition("key", "number"), staging)
        matrices = chunks.mapInArrow(
            partial(_compute_transition_matrices, model), _MATRICES_SCHEMA
        )
        boundaries = settle(
            matrices.groupBy("key").applyInArrow(
                _resolve_chunk_boundaries, _BOUNDARIES_SCHEMA
            ),
            staging,
        )

        segment = F.substr(
            F.concat("body", F.left("after", "overhang")), F.col("skipped") + 1
        )
        sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "ids")))
        return settle(
            chunks.join(boundaries, ["key", "number"])
            .select(
                "key",
                "number",
                map_texts(spark, encode_segments, "array<int>", segment).alias("ids"),
            )
            .groupBy("key")
            .agg(F.flatten(sorted_chunks["ids"]).alias("ids"))
        )


def _split_into_chunks(
    model: Broadcast, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(model.value)
    margin = vocabulary.longest
    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            normalised = vocabulary.normalise(text.as_py())
            for chunk_index, start in enumerate(
                range(0, max(len(normalised), 1), size)
            ):
                chunk = {
                    "key": key,
                    "number": chunk_index,
                    "before": normalised[max(start - margin, 0) : start],
                    "body": normalised[start : start + size],
                    "after": normalised[start + size : start + size + margin],
                }
                yield pa.RecordBatch.from_pylist([chunk])


def _compute_transition_matrices(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Cache results: a run of one character produces the most expensive chunks, all identical.
    cached_transfer_matrix = lru_cache(maxsize=16)(
        partial(transfer_matrix, _vocabulary(model.value))
    )
    for batch in batches:
        chunks = batch.select(["before", "body", "after"]).to_pylist()
        matrices, overhangs = zip(
            *(cached_transfer_matrix(**chunk) for chunk in chunks)
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "number": batch["number"],
                "overhangs": list(overhangs),
                "matrix": [matrix.ravel() for matrix in matrices],
            }
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return how many characters each chunk skips at its start and takes from the next chunk."""
    chunks = chunks.sort_by("number")
    overhangs = chunks["overhangs"].to_pylist()
    flat_matrices = (matrix.values.to_numpy() for matrix in chunks["matrix"])
    matrices = [
        matrix.reshape(-1, len(ends)) for matrix, ends in zip(flat_matrices, overhangs)
    ]
    best_overhangs = [
        ends[state]
        for ends, state in zip(overhangs, find_best_state_path(matrices)[1:])
    ]
    boundaries = {"skipped": [0, *best_overhangs[:-1]], "overhang": best_overhangs}
    return pa.table({"key": chunks["key"], "number": chunks["number"], **boundaries})


def _decode_ids(df: DataFrame, model: Broadcast, ids_col: str) -> Column:
    def decode(id_lists: pa.Array) -> pa.Array:
        return _vocabulary(model.value).decode(id_lists)

    return map_texts(df.sparkSession, decode, "string", F.col(ids_col))
