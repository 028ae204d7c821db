"""Cluster near-duplicate documents using LSH over banded DartMinHash signatures.

1. Exact duplicates collapse into one node. Nodes with a matching signature band share a bucket.
2. Each node is compared exactly with the lowest-weight node in its bucket. If all are similar to
   it, the bucket is connected and none of its other pairs could change the clusters.
3. Nodes in the remaining buckets may still be similar to each other. Most share only boilerplate,
   so an all-pairs comparison would be quadratic and largely wasted. Prefix filtering (Xiao et al.,
   2008) rules out most pairs using their rarest shingles. The remaining candidates are compared
   first with a pivot node, and then pairwise if they are still in different clusters.

Bucket sizes are not capped. Two similar texts end up in one cluster unless no band matches.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import (
    factorize_hashes,
    build_list_array,
    mark_run_starts,
    build_struct_array,
)
from assayline.llm.blocks import (
    Blocks,
    decode_messages,
    encode_count_requests,
    aggregate_counts,
)
from assayline.llm.columns import (
    fingerprint,
    positional_column_names,
    batched_arrow_udf,
    text_or_empty,
)
from assayline.llm.dart_minhash import (
    MAX_TEXTS,
    WeightedSets,
    compute_band_keys,
    compute_signatures,
    compute_weighted_jaccard,
    build_weighted_shingles,
)
from assayline.llm.texts import iter_row_slices
from assayline.operators.components import connected_components
from assayline.operators.skew import join_lookup, join_salted
from assayline.session import Scratch, materialize

_SLICE_BYTES = 2**19
_BLOCK_BYTES = 4 * 2**20
_POSTINGS_SCHEMA = "shingle bigint, node bigint, weight double, reach double"

# Allows for rounding error in weight sums, so that a pair exactly at the threshold still matches.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: weighted Jaccard similarity of at least ``threshold`` on ``width``-word shingles.

    A pair with similarity s has no matching band with probability ``(1 - s ** rows) ** bands``. By
    default that is 5 in 100,000 at the threshold, and 2 in ten billion at 0.9.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 25
    rows: int = 5


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id`` and ``class_id``, the lowest id in its cluster.

    Identical texts always share a cluster, and a null text is treated as empty. A text without words
    matches only its exact duplicates. Rows with null or duplicate ids are clustered by their text; a
    cluster whose ids are all null has a null ``class_id``. Other columns are dropped.
    """
    hashed_docs = docs.select(
        "doc_id", fingerprint(text_or_empty()).alias("fingerprint")
    )
    clusters = _cluster_texts(docs, similarity).select("fingerprint", "class_id")
    return join_lookup(hashed_docs, clusters, ["fingerprint"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per cluster (see :func:`find_duplicate_clusters`).

    All columns are preserved.
    """
    column_names = positional_column_names(docs, "doc_id", "text")
    hashed_docs = docs.toDF(*column_names).withColumn(
        "fingerprint", fingerprint(text_or_empty())
    )
    duplicates = (
        _cluster_texts(docs, similarity)
        .filter(~F.col("is_first"))
        .select("fingerprint")
    )
    return (
        join_lookup(hashed_docs, duplicates, ["fingerprint"], "left_anti")
        .groupBy("fingerprint")
        .agg(
            F.min_by(
                F.struct(*column_names), F.struct(F.isnull("doc_id"), "doc_id")
            ).alias("row")
        )
        .select("row.*")
        .toDF(*docs.columns)
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``fingerprint``, ``class_id`` and ``is_first`` per text with exact or near duplicates."""
    hashed_docs = docs.select(
        "doc_id", "text", fingerprint(text_or_empty()).alias("fingerprint")
    )
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        nodes = scratch.store(_build_signature_nodes(hashed_docs, similarity))
        star_edges = scratch.store(_build_bucket_star_edges(nodes, scratch))
        candidate_nodes = nodes.join(
            star_edges.select("node").distinct(), "node"
        ).select("fingerprint", "node")
        texts = join_lookup(
            hashed_docs.select("fingerprint", "text"), candidate_nodes, ["fingerprint"]
        )
        texts = scratch.store(texts.select("node", "text").dropDuplicates(["node"]))
        components = _CandidateVerifier(texts, similarity, scratch).components(
            star_edges
        )

        members = nodes.join(components, "node", "left")
        members = members.filter(
            F.col("component").isNotNull() | (F.col("copies") > 1)
        ).select(
            "doc_id", "fingerprint", F.coalesce("component", "node").alias("component")
        )
        members = scratch.store(members)
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")
        representatives = members.groupBy("component").agg(
            F.min("doc_id").alias("class_id"),
            F.min_by("fingerprint", sort_key).alias("first"),
        )
        clusters = join_lookup(members, representatives, ["component"]).select(
            "fingerprint",
            "class_id",
            (F.col("fingerprint") == F.col("first")).alias("is_first"),
        )
        return materialize(clusters, "classes")


def _build_signature_nodes(
    hashed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    schema = "weight double, buckets array<bigint>"
    lsh_udf = batched_arrow_udf(
        partial(_compute_lsh_buckets, similarity), schema, _SLICE_BYTES, max_rows=64
    )
    return (
        hashed_docs.select("doc_id", "fingerprint", lsh_udf("text").alias("signed"))
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("signed.weight").alias("weight"),
            F.first("signed.buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_bucket_star_edges(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each member of a multi-node bucket with the bucket's lowest-weight node as ``other``."""
    sort_key = F.shiftleft(F.floor("weight"), 32) + F.crc32("fingerprint")
    members = nodes.select(
        "node", sort_key.alias("order"), F.explode("buckets").alias("bucket")
    )
    pivots = (
        members.groupBy("bucket")
        .agg(F.min_by("node", "order").alias("other"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return join_lookup(members.drop("order"), scratch.store(pivots), ["bucket"])


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs among ``texts`` (``node``, ``text``) by their exact similarity."""

    texts: DataFrame
    similarity: SimilarityConfig
    scratch: Scratch

    def components(self, star_edges: DataFrame) -> DataFrame:
        compared_pairs = self._compare(star_edges)
        large_bucket_edges = star_edges.filter(F.col("size") > 2)
        unresolved_buckets = large_bucket_edges.join(
            compared_pairs.filter("NOT similar"), ["node", "other"]
        ).select("bucket")
        unresolved_nodes = join_lookup(
            large_bucket_edges, unresolved_buckets.distinct(), ["bucket"]
        ).select("node")
        unresolved_nodes = self.scratch.store(
            self.texts.join(unresolved_nodes.distinct(), "node")
        )
        if unresolved_nodes.isEmpty():
            return connected_components(_select_similar_edges(compared_pairs))

        postings = self._prefix_postings(unresolved_nodes)
        new_pairs = postings.select("node", "other").join(
            compared_pairs, ["node", "other"], "left_anti"
        )
        compared_pairs = compared_pairs.union(self._compare(new_pairs))
        components = connected_components(_select_similar_edges(compared_pairs))

        labelled_postings = postings.join(components, "node", "left")
        labelled_postings = labelled_postings.withColumn(
            "component", F.coalesce("component", "node")
        )
        remaining_pairs = self.scratch.store(
            _find_cross_cluster_pairs(self.scratch.store(labelled_postings))
        )
        new_edges = (
            remaining_pairs
            if remaining_pairs.isEmpty()
            else _select_similar_edges(self._compare(remaining_pairs))
        )
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.union(new_edges))
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Compute ``similar`` for each (``node``, ``other``) pair. ``other`` may be a hot join key."""
        is_similar_udf = batched_arrow_udf(
            partial(_are_similar, self.similarity),
            "boolean",
            _SLICE_BYTES,
            MAX_TEXTS // 2,
        )
        pairs = (
            pairs.select("node", "other")
            .filter(F.col("node") != F.col("other"))
            .distinct()
        )
        other_texts = self.texts.toDF("other", "other_text")
        text_pairs = join_salted(pairs, other_texts, ["other"]).join(
            self.texts.hint("merge"), "node"
        )
        is_similar = is_similar_udf("text", "other_text").alias("similar")
        return self.scratch.store(text_pairs.select("node", "other", is_similar))

    def _prefix_postings(self, texts: DataFrame) -> DataFrame:
        """Index each node by its prefix: the shingles that could be the rarest it shares with a match.

        ``reach`` is the maximum weight that such a match can have. ``other`` is the posting list's
        pivot: the node with the highest reach-to-weight ratio, and so the most likely match.
        """
        blocks = Blocks.of(texts.withColumnRenamed("node", "doc_id"), _BLOCK_BYTES)
        requests = blocks.ask(partial(_count_shingles, self.similarity, blocks.count))
        counts = aggregate_counts(requests, blocks.count)
        postings = blocks.receive(
            counts, partial(_build_prefix_postings, self.similarity), _POSTINGS_SCHEMA
        )
        postings = self.scratch.store(postings)
        pivots = postings.groupBy("shingle").agg(
            F.max_by("node", F.col("reach") / F.col("weight")).alias("other"),
            F.min("weight").alias("other_weight"),
            F.max("reach").alias("other_reach"),
            F.count("*").alias("size"),
        )
        shared_postings = join_lookup(
            postings, pivots.filter(F.col("size") > 1), ["shingle"]
        )
        return self.scratch.store(
            shared_postings.filter(_within_weight_bounds()).select(
                *postings.columns, "other"
            )
        )


def _select_similar_edges(compared_pairs: DataFrame) -> DataFrame:
    return compared_pairs.filter("similar").select("node", "other")


def _within_weight_bounds() -> Column:
    return (F.col("other_weight") <= F.col("reach")) & (
        F.col("weight") <= F.col("other_reach")
    )


def _find_cross_cluster_pairs(labelled_postings: DataFrame) -> DataFrame:
    """Return the candidate pairs that satisfy the weight bounds and span two clusters.

    Each such pair includes an outlier: a node outside the cluster of its posting list's pivot.
    Outliers are rare, which keeps the join small.
    """
    is_pivot = F.col("node") == F.col("other")
    members = labelled_postings.filter(~is_pivot).select(
        "shingle", "node", "weight", "reach", "component"
    )
    pivots = labelled_postings.filter(is_pivot).select("shingle", "component")
    outliers = join_lookup(members, pivots, pivots.columns, "left_anti")
    outliers = outliers.select(*members.columns).toDF(
        "shingle", "other", "other_weight", "other_reach", "other_component"
    )
    return (
        join_salted(members, outliers, ["shingle"])
        .filter(
            _within_weight_bounds() & (F.col("component") != F.col("other_component"))
        )
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        .distinct()
    )


def _compute_lsh_buckets(
    similarity: SimilarityConfig, texts: pa.Array
) -> pa.StructArray:
    shingles = build_weighted_shingles(texts, similarity.width)
    band_keys = compute_band_keys(
        compute_signatures(shingles, similarity.bands * similarity.rows),
        similarity.rows,
    )
    weights = shingles.totals()
    doc_indices = np.repeat(np.flatnonzero(weights), similarity.bands)
    buckets = build_list_array(doc_indices, band_keys[weights > 0].ravel(), len(texts))
    return build_struct_array(weight=weights, buckets=buckets)


def _are_similar(
    similarity: SimilarityConfig, texts: pa.Array, others: pa.Array
) -> pa.Array:
    encoded_texts = pa.concat_arrays([texts, others]).dictionary_encode()
    shingles = build_weighted_shingles(encoded_texts.dictionary, similarity.width)
    scores = compute_weighted_jaccard(
        shingles, *encoded_texts.indices.to_numpy().reshape(2, -1)
    )
    return pa.array(scores >= similarity.threshold - _TOLERANCE)


def _build_block_shingles(docs: pa.Table, width: int) -> WeightedSets:
    parts = []
    for row_slice in iter_row_slices(docs["text"], _SLICE_BYTES, MAX_TEXTS):
        shingles = build_weighted_shingles(docs["text"][row_slice], width)
        parts.append(
            (shingles.owners + row_slice.start, shingles.elements, shingles.weights)
        )
    return WeightedSets(*map(np.concatenate, zip(*parts, strict=True)), len(docs))


def _count_shingles(
    similarity: SimilarityConfig, buckets: int, block: int, docs: pa.Table
) -> pa.Table:
    shingle_hashes = _build_block_shingles(docs, similarity.width).elements
    return encode_count_requests(
        *np.unique(shingle_hashes << 8, return_counts=True), block, buckets
    )


def _build_prefix_postings(
    similarity: SimilarityConfig, block: int, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    shingles = _build_block_shingles(docs, similarity.width)
    doc_frequencies = decode_messages(answers, np.int64)[0][
        factorize_hashes(shingles.elements)[1]
    ]
    rarest_first = np.argsort(shingles.owners << 40 | doc_frequencies, kind="stable")
    weights = shingles.weights[rarest_first]
    totals = shingles.totals()[shingles.owners]
    preceding_weight = np.cumsum(weights) - weights
    remaining_weight = (
        totals
        - preceding_weight
        + np.maximum.accumulate(preceding_weight * mark_run_starts(shingles.owners))
    )

    # If this is the rarest shingle that two texts share, their overlap is at most ``remaining_weight``.
    threshold = similarity.threshold - 1000 * _TOLERANCE
    is_indexed = (doc_frequencies[rarest_first] > 1) & (
        remaining_weight >= threshold * totals
    )
    return pa.table(
        {
            "shingle": shingles.elements[rarest_first][is_indexed].view(np.int64),
            "node": docs["doc_id"].take(shingles.owners[is_indexed]),
            "weight": totals[is_indexed],
            "reach": (remaining_weight * (1 + threshold) / threshold - totals)[
                is_indexed
            ],
        }
    )
