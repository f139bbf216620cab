"""Store a corpus as a single stream of bit-packed token ids, in ascending order of document id.

Token directory layout::

    blocks/        Parquet; each row is a block of whole documents
      part           id of the partition that wrote the block
      offset         number of ids preceding the block in its partition
      n_ids          number of ids in the block
      doc_ids        documents in the block
      doc_offsets    start offset of each document in the block, followed by n_ids
      packed         token ids in the ``bit_packing`` format
    manifest.json  bits per id and the start offset of each partition; written last

Partitions are encoded in parallel with partition-relative offsets, so the text is shuffled and
encoded only once, and Spark's commit protocol discards the output of failed tasks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from paysieve.errors import SourceNotFoundError
from paysieve.files import Folder
from paysieve.functions.literals import constant_array
from paysieve.llm import bit_packing
from paysieve.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    to_python_list,
    iter_slices,
    from_list_array,
)
from paysieve.llm.frames import freeing_shuffles, prepare_workers, text_or_empty
from paysieve.llm.word_cache import WordCache

BLOCK_IDS = 1 << 15

_MANIFEST = "manifest.json"
_BLOCKS_SCHEMA = (
    "part int, offset bigint, n_ids int, doc_ids array<bigint>, doc_offsets array<int>, "
    "packed binary"
)
# A reader holds one row group at a time, so this bounds its memory.
_ROW_GROUP_BYTES = 8 * 1024 * 1024
# Pre-tokenizer regex of tokenizers that drop whitespace and never merge tokens across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> TokenFiles:
    """Encode each text without special tokens, append ``end_id``, and write a new token directory.

    A null or empty text produces only ``end_id``. Null keys sort first; rows with duplicate keys
    are all written, ordered by a hash of the text. An empty table produces an empty stream.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    width = bit_packing.bits_needed(max_id + 1)

    # The partition id lets the range partitioner split heavily duplicated rows to avoid skew.
    sort_keys = ["doc_id", F.xxhash64("text"), "task"]
    encode = partial(
        _encode_blocks, spark.sparkContext.broadcast(tokenizer_json), end_id, width
    )
    blocks = (
        docs.select(
            F.col(key).cast("bigint").alias("doc_id"),
            text_or_empty(text).alias("text"),
            F.spark_partition_id().alias("task"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode, _BLOCKS_SCHEMA)
    )
    with freeing_shuffles(spark):
        writer = blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(f"{path}/blocks", compression="none")

    written_blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    sizes = dict(written_blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    part_starts = sizes_to_offsets(
        [sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)]
    )
    manifest = {"bits_per_id": width, "part_starts": part_starts.tolist()}
    Folder(spark, path).publish_text(_MANIFEST, json.dumps(manifest))
    return TokenFiles.open(spark, path)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a fully written token directory."""

    blocks: DataFrame
    bits_per_id: int
    part_starts: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenFiles:
        folder = Folder(spark, path)
        if not folder.exists(_MANIFEST):
            raise SourceNotFoundError(f"{path} holds no completely written token files")
        blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
        return cls(blocks, **json.loads(folder.read_text(_MANIFEST)))

    @property
    def n_ids(self) -> int:
        return self.part_starts[-1]

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, ids)`` for each document; ``start`` is its stream offset.

        ``ids`` are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
        """
        prepare_workers(self.blocks.sparkSession)
        unpack = partial(_unpack_documents, self.bits_per_id)
        schema = "doc_id bigint, start bigint, ids binary"
        return self._placed(self.blocks).mapInArrow(unpack, schema)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, clamped to the bounds of the stream.

        Only overlapping partitions are read, and only the requested ids are unpacked.
        """
        start, stop = max(start, 0), min(stop, self.n_ids)
        if start >= stop:
            return np.empty(0, np.uint32)
        first_part, last_part = (
            np.searchsorted(self.part_starts, [start, stop - 1], "right") - 1
        ).tolist()
        blocks = (
            self._placed(
                self.blocks.filter(F.col("part").between(first_part, last_part))
            )
            .filter((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
            .select("start", "n_ids", "packed")
        )
        return np.concatenate(
            [
                bit_packing.unpack(
                    packed,
                    self.bits_per_id,
                    max(start - offset, 0),
                    min(stop - offset, n_ids),
                )
                for offset, n_ids, packed in sorted(blocks.collect())
            ]
        )

    def _placed(self, blocks: DataFrame) -> DataFrame:
        part_start = constant_array(self.part_starts, "bigint")[F.col("part")]
        return blocks.withColumn("start", part_start + F.col("offset"))


def _encode_blocks(
    tokenizer_json: Broadcast,
    end_id: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(tokenizer_json.value)
    offset = 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][row_slice])
            for block_slice in iter_slices(encoded, BLOCK_IDS):
                doc_offsets, ids = from_list_array(encoded[block_slice])
                ids = np.insert(ids, doc_offsets[1:], end_id)
                doc_offsets = (doc_offsets + np.arange(len(doc_offsets))).astype(
                    np.int32
                )
                doc_ids = batch["doc_id"][row_slice][block_slice]
                yield pa.record_batch(
                    {
                        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                        "offset": pa.array([offset], pa.int64()),
                        "n_ids": pa.array([len(ids)], pa.int32()),
                        "doc_ids": to_list_array([0, len(doc_ids)], doc_ids),
                        "doc_offsets": to_list_array(
                            [0, len(doc_offsets)], doc_offsets
                        ),
                        "packed": pa.array([bit_packing.pack(ids, width)], pa.binary()),
                    }
                )
                offset += len(ids)


def _unpack_documents(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            doc_offsets = batch["doc_offsets"][row].values.to_numpy().astype(np.int64)
            ids = bit_packing.unpack(
                batch["packed"][row].as_py(), width, 0, int(doc_offsets[-1])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][row].values,
                    "start": batch["start"][row].as_py() + doc_offsets[:-1],
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(ids, doc_offsets[1:-1])
                    ],
                }
            )


class _Encoder:
    """Wraps a Hugging Face ``tokenizers`` tokenizer to encode Arrow arrays."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if _is_wordwise(json.loads(tokenizer_json)):
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
            fragment_cache = WordCache(self._encode_words)
            self._cache = WordCache(
                lambda words: fragment_cache.encode(_split_trailing_punctuation(words))
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(pc.ascii_split_whitespace(texts))
        return pa.array(
            [self._ids(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, using a newline token to delimit each word's ids."""
        joined_texts = (
            "\n".join([*to_python_list(words[batch]), ""])
            for batch in iter_slices(words, 8192)
        )
        ids = np.concatenate([self._ids(text) for text in joined_texts])
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return to_list_array(np.append(0, ends), ids[~is_delimiter])

    def _ids(self, text: str) -> np.ndarray:
        encoding, *_ = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> _Encoder:
    return _Encoder(tokenizer_json)


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """Split off each word's trailing comma or period where ``_WORD_PATTERN`` would also split."""
    return pc.split_pattern(
        pc.replace_substring_regex(words, r"([A-Za-z])([.,])$", r"\1 \2"), " "
    )


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_split = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_split.get("pattern") == {"Regex": _WORD_PATTERN}
        and (first_split["behavior"], first_split["invert"]) == ("Removed", True)
        and not config["model"].get("dropout")
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    )
