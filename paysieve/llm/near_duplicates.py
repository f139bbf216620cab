"""Near-duplicate document clustering using weighted MinHash over TF-IDF word shingles.

Identical texts collapse into one graph node. Nodes whose signatures match in any band share an LSH
bucket, and two nodes in a bucket get an edge if their exact weighted Jaccard similarity meets the
threshold. Each connected component is a cluster, identified by ``class_id``.

The more near duplicates a text has, the more TF-IDF downweights their shared shingles relative to
their edits. Texts are therefore also hashed and compared by raw shingle counts, which do not depend
on the rest of the corpus. A match under either weighting creates an edge.

Comparing all pairs in a bucket would be quadratic, so each member is first compared with a single
pivot, which resolves a bucket of near duplicates in linear time. If a bucket still spans several
clusters, its members are compared with those of the other clusters in tiles of bounded size. The
resulting clusters are the same as those from an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import to_list_array, iter_slices, from_list_array
from paysieve.llm.components import connected_components
from paysieve.llm.frames import attach, content_hash, settle, text_or_empty
from paysieve.llm.shingle_vectors import WEIGHTING_PREFIXES, build_shingle_vectors
from paysieve.llm.weighted_sampling import weighted_samples
from paysieve.workspace import Staging

# Weights are single-precision, so a similarity exactly at the threshold may come out just below.
_EPSILON = 1e-6


@dataclass(frozen=True)
class NearDuplicates:
    """Cluster and deduplicate documents using MinHash LSH.

    With the defaults, LSH misses about 1 in 13,000 pairs at the threshold. ``tile_shingles`` only
    affects task size: it is the total vector length on one side of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    tile_shingles: int = 100_000

    def classes(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add ``class_id`` (the cluster's minimum ``key``) and ``class_size`` (its row count).

        Identical texts always share a cluster and count once in document frequencies. Null text is
        treated as empty, and a text with no words matches only its exact duplicates. ``class_id``
        is null only if every key in the cluster is null.
        """
        with Staging(docs.sparkSession) as staging:
            texts = settle(self._rooted_texts(docs, key, text, staging), staging)
            clusters = texts.groupBy("root").agg(
                F.min("least_id").alias("class_id"), F.sum("copies").alias("class_size")
            )
            joined = texts.join(settle(clusters, staging), "root")
            cluster_lookup = settle(joined.select("key", "class_id", "class_size"))
        return attach(docs, _text_key(text), cluster_lookup)

    def deduplicate(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the row with the smallest key (nulls last) from each cluster, unchanged.

        Exactly one row is kept when keys tie, including when whole rows are duplicated.
        """

        def build_dedup_key(text_key: Column, row_key: Column) -> Column:
            return F.concat(text_key, F.to_json(F.array(row_key)).cast("binary")).alias(
                "identity"
            )

        with Staging(docs.sparkSession) as staging:
            canonical = F.min(F.struct(F.isnull("least_id"), "least_id", "key"))
            clusters = self._rooted_texts(docs, key, text, staging).groupBy("root")
            canonical_keys = settle(
                clusters.agg(
                    build_dedup_key(canonical["key"], canonical["least_id"])
                ).drop("root")
            )

        # Including the row key spreads duplicate texts across partitions, while duplicate rows
        # are combined map-side before the shuffle.
        return (
            docs.select(
                build_dedup_key(_text_key(text), F.col(key)), F.struct("*").alias("row")
            )
            .groupBy("identity")
            .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
            .join(canonical_keys, "identity")
            .select("row.*")
        )

    def _rooted_texts(
        self, docs: DataFrame, key: str, text: str, staging: Staging
    ) -> DataFrame:
        """Return ``(key, least_id, copies, root)`` per distinct text; ``root`` is its cluster."""
        rows = docs.select(_text_key(text), text_or_empty(text), key).toDF(
            "key", "text", "id"
        )
        texts = rows.groupBy("key").agg(
            F.min("id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("text").alias("text"),
        )
        texts = settle(texts.withColumn("size", F.octet_length("text")), staging)
        vectors = build_shingle_vectors(
            texts, self.shingle_words, self.threshold - _EPSILON
        )
        vectors = settle(vectors.withColumn("node", _node_id()), staging)
        members = settle(self._bucket_members(vectors), staging)

        edges = self._verified(self._pivot_tiles(members, staging), vectors)
        roots = connected_components(edges, staging)
        tiles = self._remaining_tiles(members, roots, staging)
        extra_edges = settle(self._verified(tiles, vectors), staging)
        if not extra_edges.isEmpty():
            roots = connected_components(roots.union(extra_edges), staging)

        roots = roots.select(
            _key_from_node("node").alias("key"), _key_from_node("root").alias("root")
        )
        texts_with_roots = texts.select("key", "least_id", "copies").join(
            roots, "key", "left"
        )
        return texts_with_roots.withColumn("root", F.coalesce("root", "key"))

    def _bucket_members(self, vectors: DataFrame) -> DataFrame:
        """Return one ``(node, length, bucket)`` row per node, LSH band and weighting."""

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in iter_slices(batch["shingles"]):
                    yield self._buckets(batch[batch_slice])

        schema = "node binary, length bigint, buckets array<bigint>"
        bucketed = vectors.mapInArrow(assign_buckets, schema)
        bucket = F.explode(F.array_distinct("buckets")).alias("bucket")
        return bucketed.select("node", "length", bucket)

    def _buckets(self, vectors: pa.RecordBatch) -> pa.RecordBatch:
        offsets, _ = from_list_array(vectors["shingles"])
        buckets = np.hstack(
            [self._bands(vectors, prefix) for prefix in WEIGHTING_PREFIXES]
        ).view(np.int64)
        bucket_lists = to_list_array(
            np.arange(len(vectors) + 1) * buckets.shape[1], buckets.ravel()
        )
        columns = {
            "node": vectors["node"],
            "length": np.diff(offsets),
            "buckets": bucket_lists,
        }
        return pa.record_batch(columns)

    def _bands(self, vectors: pa.RecordBatch, prefix: str) -> np.ndarray:
        offsets, shingles = from_list_array(vectors["shingles"])
        _, weights = from_list_array(vectors[f"{prefix}weights"])
        unshared_weights = (
            vectors[f"{prefix}total"].to_numpy() - vectors[f"{prefix}shared"].to_numpy()
        )

        buckets = np.empty((len(vectors), self.bands), np.uint64)
        for row, key in enumerate(vectors["key"].to_pylist()):
            row_slice = slice(offsets[row], offsets[row + 1])
            elements = shingles[row_slice]
            element_weights = weights[row_slice]
            if unshared_weights[row] > 0:
                # Shingles unique to this text can be sampled but never match another text.
                # A single placeholder with their total weight has the same sampling probability.
                elements = np.append(elements, np.frombuffer(key, np.int64, 1))
                element_weights = np.append(element_weights, unshared_weights[row])
            signature = weighted_samples(
                elements, element_weights, self.bands * self.samples_per_band
            )
            buckets[row] = signature.reshape(self.bands, -1).sum(axis=1)
        return buckets

    def _pivot_tiles(self, members: DataFrame, staging: Staging) -> DataFrame:
        """Build tiles pairing each bucket's pivot (minimum node) with batches of other members."""
        pivots = settle(
            members.groupBy("bucket").agg(F.min("node").alias("pivot")), staging
        )
        candidates = (
            members.join(pivots, "bucket")
            .filter("node != pivot")
            .drop("bucket")
            .distinct()
        )
        candidates = settle(candidates, staging)
        tile_counts = settle(
            candidates.groupBy("pivot").agg(self._sides(F.sum("length"))), staging
        )
        tile = F.xxhash64("pivot", F.pmod(F.xxhash64("node"), F.col("sides"))).alias(
            "tile"
        )
        roles = F.expr("stack(2, pivot, true, node, false) AS (node, probes)")
        tiles = candidates.join(tile_counts, "pivot").select(tile, roles).distinct()
        return tiles.withColumn("root", F.col("node"))

    def _remaining_tiles(
        self, members: DataFrame, roots: DataFrame, staging: Staging
    ) -> DataFrame:
        """Build tiles pairing nodes outside a bucket's largest cluster with all bucket members."""
        members = members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        unresolved_buckets = (
            members.groupBy("bucket", "root")
            .agg(F.count("*").alias("n"), F.sum("length").alias("length"))
            .groupBy("bucket")
            .agg(
                F.max(F.struct("length", "root"))["root"].alias("largest"),
                self._sides(F.sum("length")),
                self._sides(F.sum("length") - F.max("length")).alias("probe_sides"),
                # The pivot pass has already compared the only pair in a two-node bucket.
                ((F.count("*") > 1) & (F.sum("n") > 2)).alias("is_open"),
            )
            .filter("is_open")
        )

        def assign_tiles(
            block_count_col: str, other_block_count_col: str, is_probe: bool
        ) -> Column:
            block = F.pmod(F.xxhash64("node"), F.col(block_count_col))
            return F.transform(
                F.sequence(F.lit(0).cast("long"), F.col(other_block_count_col) - 1),
                lambda other: F.struct(
                    F.xxhash64(
                        "bucket", *((block, other) if is_probe else (other, block))
                    ).alias("tile"),
                    F.lit(is_probe).alias("probes"),
                ),
            )

        candidate_tiles = assign_tiles("sides", "probe_sides", False)
        all_tiles = F.concat(
            candidate_tiles, assign_tiles("probe_sides", "sides", True)
        )
        assignments = F.when(
            F.col("root") == F.col("largest"), candidate_tiles
        ).otherwise(all_tiles)
        joined = members.join(settle(unresolved_buckets, staging), "bucket")
        return joined.select("node", "root", F.inline(assignments))

    def _sides(self, num_shingles: Column) -> Column:
        return F.ceil(num_shingles / self.tile_shingles).alias("sides")

    def _verified(self, tiles: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return edges between the roots of similar nodes, given ``(tile, node, root, probes)``."""
        threshold = self.threshold - _EPSILON
        weight_cols = [
            prefix + name
            for prefix in WEIGHTING_PREFIXES
            for name in ("weights", "total")
        ]
        return (
            tiles.join(vectors.select("node", "shingles", *weight_cols), "node")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _find_spanning_edges(tile, threshold),
                "one binary, other binary",
            )
        )


def _text_key(text_col: str) -> Column:
    return content_hash(text_or_empty(text_col)).alias("key")


def _node_id() -> Column:
    """Prefix the key with a byte that sorts mostly shared texts first; they are the best pivots."""
    unshared_score = F.floor((1 - F.col("shared") / F.col("total")) * 255)
    return F.concat(F.unhex(F.hex(F.greatest(unshared_score, F.lit(0)))), F.col("key"))


def _key_from_node(node_col: str) -> Column:
    return F.substr(node_col, F.lit(2))


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe with the tile's candidates and return only edges that merge clusters."""
    # Sort so that a retried task produces the same edges.
    tile = tile.sort_by("node")
    offsets, shingles = from_list_array(tile["shingles"])
    is_probe = tile["probes"].to_numpy()
    candidates = np.flatnonzero(~is_probe)
    unique_shingles, columns = np.unique(shingles, return_inverse=True)
    candidate_mask = np.repeat(~is_probe, np.diff(offsets))
    candidate_columns = columns[candidate_mask]
    candidate_starts = (
        np.cumsum(np.diff(offsets)[candidates]) - np.diff(offsets)[candidates]
    )
    weightings = []
    for prefix in WEIGHTING_PREFIXES:
        _, weights = from_list_array(tile[f"{prefix}weights"])
        weightings.append(
            (weights, weights[candidate_mask], tile[f"{prefix}total"].to_numpy())
        )

    roots = tile["root"].combine_chunks().dictionary_encode()
    labels = roots.indices.to_numpy().copy()
    edges = []
    probe_vector = np.zeros(len(unique_shingles), np.float32)
    for probe in np.flatnonzero(is_probe):
        if (labels[candidates] == labels[probe]).all():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        is_similar = np.zeros(len(candidates), bool)
        for weights, candidate_weights, totals in weightings:
            probe_vector[columns[probe_slice]] = weights[probe_slice]
            min_weights = np.minimum(
                probe_vector.take(candidate_columns), candidate_weights
            )
            intersection = np.add.reduceat(
                min_weights, candidate_starts, dtype=np.float64
            )
            is_similar |= intersection >= threshold * (
                totals[probe] + totals[candidates] - intersection
            )
        probe_vector[columns[probe_slice]] = 0

        labels_to_merge = list(
            set(labels[candidates[is_similar]].tolist()) - {labels[probe]}
        )
        edges += [(labels[probe], label) for label in labels_to_merge]
        if labels_to_merge:
            labels[np.isin(labels, labels_to_merge)] = labels[probe]

    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"one": roots.dictionary.take(src), "other": roots.dictionary.take(dst)}
    )
