"""Exact maximum inner product search for large sets of queries and vectors.

Vectors are hash-partitioned into shards of bounded size, and each shard's M-tree is stored as a
table of pages. Queries are batched into blocks of bounded size. Each task searches one tree for one
block and emits only each query's top k, so neither side is broadcast and query-vector pairs are
never enumerated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import from_list_array
from paysieve.llm.frames import compute_num_groups, prepare_workers, settle
from paysieve.llm.mtree import MTree, Page
from paysieve.operators.ordering import top_n_per_group

SCALE = 1024
# Target number of vector elements per shard and per query block.
SHARD_NUMBERS, BLOCK_NUMBERS = 1 << 21, 1 << 18

_MAX_SQUARED_NORM = 2.0**62
_PAGE_ARRAYS = ("vectors", "to_parent", "radii", "targets")
_PAGES_SCHEMA = (
    "shard bigint, page bigint, longest double, is_leaf boolean, vectors array<bigint>, "
    "to_parent array<double>, radii array<double>, targets array<bigint>"
)


def quantise_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """Return ``(id, vector)`` with each component x quantised to the integer floor(scale * x).

    Drops rows with a null id, a null vector, a null or non-finite component, or a scaled norm of
    2^31 or more, whose scores could overflow 64 bits.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return df.filter(
        F.col(id_col).isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    ).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


@dataclass(frozen=True)
class VectorIndex:
    pages: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, elements_per_shard: int = SHARD_NUMBERS
    ) -> VectorIndex:
        """Index the output of ``quantise_vectors``. Duplicate rows count as separate candidates."""
        spark = vectors.sparkSession
        prepare_workers(spark)
        num_shards = compute_num_groups(
            spark, _count_vector_elements(vectors), elements_per_shard
        )
        # Salt the hash with the partition id to spread heavily duplicated rows across shards.
        shard = F.pmod(
            F.xxhash64("id", "vector", F.spark_partition_id()), F.lit(num_shards)
        )
        pages = (
            vectors.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(_build_index_pages, _PAGES_SCHEMA)
        )
        return cls(settle(pages), num_shards)

    def search(
        self, queries: DataFrame, top_k: int, elements_per_block: int = BLOCK_NUMBERS
    ) -> DataFrame:
        """Return up to ``top_k`` best matches per query as ``(query_id, rank, vec_id, score)``.

        Ties go to the smaller id, and rows with the query's own id are excluded. Shorter vectors
        are zero-padded. Duplicate queries are answered once; distinct queries that share an id are
        ranked separately.
        """
        if top_k < 1:
            raise ValueError("at least one result must be asked for")
        num_blocks = max(
            math.ceil(_count_vector_elements(queries) / elements_per_block), 1
        )
        replicated_queries = (
            queries.distinct()
            .withColumn("variant", F.xxhash64("vector"))
            .withColumn("block", F.pmod(F.xxhash64("id", "variant"), F.lit(num_blocks)))
            .withColumn("shard", _explode_range(self.shards))
        )
        candidates = (
            self.pages.withColumn("block", _explode_range(num_blocks))
            .groupBy("shard", "block")
            .cogroup(replicated_queries.groupBy("shard", "block"))
            .applyInArrow(
                lambda pages, block: _search_shard(pages, block, top_k),
                "query_id bigint, variant bigint, vec_id bigint, score bigint",
            )
        )
        sort_order = [F.desc("score"), "vec_id"]
        ranked = top_n_per_group(
            candidates, ["query_id", "variant"], sort_order, top_k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def _count_vector_elements(vectors: DataFrame) -> int:
    return vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0


def _explode_range(count: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))
    )


def _build_index_pages(shard: pa.Table) -> pa.Table:
    offsets, components = from_list_array(shard["vector"])
    lengths = np.diff(offsets)
    vectors = np.zeros((len(shard), lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = components

    tree = MTree.build(shard["id"].to_numpy(), vectors)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(tree.pages)),
            "page": np.arange(len(tree.pages)),
            "longest": [tree.longest] * len(tree.pages),
            "is_leaf": [page.is_leaf for page in tree.pages],
            **{
                name: [getattr(page, name).ravel() for page in tree.pages]
                for name in _PAGE_ARRAYS
            },
        }
    )


def _load_tree(pages: pa.Table) -> MTree:
    def read_page(row: int) -> Page:
        vectors, *entry_arrays = (
            pages[name][row].values.to_numpy() for name in _PAGE_ARRAYS
        )
        num_entries = len(entry_arrays[0])
        vectors = vectors.reshape(num_entries, len(vectors) // num_entries)
        return Page(pages["is_leaf"][row].as_py(), vectors, *entry_arrays)

    page_order = np.argsort(pages["page"].to_numpy())
    return MTree([read_page(row) for row in page_order], pages["longest"][0].as_py())


def _search_shard(pages: pa.Table, queries: pa.Table, top_k: int) -> pa.Table:
    results = []
    if len(pages):
        tree, (offsets, components) = _load_tree(pages), from_list_array(
            queries["vector"]
        )
        for query_id, vector in zip(
            queries["id"].to_pylist(), np.split(components, offsets[1:])
        ):
            results.append(tree.search(vector, top_k, query_id))

    query_indices = np.repeat(
        np.arange(len(results)), [len(result.ids) for result in results]
    )
    empty = np.empty(0, np.int64)
    return pa.table(
        {
            "query_id": queries["id"].take(query_indices),
            "variant": queries["variant"].take(query_indices),
            "vec_id": np.concatenate([empty, *(result.ids for result in results)]),
            "score": np.concatenate([empty, *(result.scores for result in results)]),
        }
    )
