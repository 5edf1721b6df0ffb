"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

Candidate pairs are never materialised. Documents that share a band are grouped into a *tile*, a
bounded-size batch that one UDF call verifies with matrix products, emitting at most one edge per document.

1. Exact duplicates are linked by digest, and only one representative of each is processed further.
2. All LSH buckets with the same minimum id (the anchor) form a neighbourhood. Most fit in one tile.
   An oversized neighbourhood is hash-partitioned into several tiles, and its hubs are replicated to each.
   Hubs are the few members that appear in the most buckets, such as the original of many edited copies.
   This connects a large cluster at linear cost.
3. Documents still in different clusters are compared across the tiles of an oversized neighbourhood.
   A document can only match another cluster if the weight of its shingles found in other clusters meets
   the threshold, which prunes documents that only share a passage. The few remaining candidates are
   compared with all other members, block by block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    length,
    max_by,
    min_by,
    pmod,
    sha2,
    shiftleft,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from review_lakehouse.llm import probminhash
from review_lakehouse.llm.expressions import indices, sanitize_text
from review_lakehouse.llm.narrow_joins import join_narrow
from review_lakehouse.llm.workers import prepare_workers, iter_strings
from review_lakehouse.operators.components import connected_components
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.operators.ranking import top_k_per_group
from review_lakehouse.operators.sizing import get_shuffle_partitions
from review_lakehouse.sources.storage import materialize

# Floating-point tolerances for the single-precision bounds and for the exact similarity.
_BOUND_SLACK, _EXACT_SLACK = 1e-3, 1e-9
# Minimum load per document, in shingles. This bounds the number of documents in a block.
_LEAST_LOAD = 2_048
_HUBS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares a band with probability 1 - (1 - s^``rows``)^``bands``: by default
    0.9999 at the threshold. ``block_shingles`` bounds the memory per task and does not affect recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    block_shingles: int = 1 << 19

    def shingles(self, text: str) -> probminhash.Shingles:
        return probminhash.weighted_shingles(text, self.shingle_words)


def near_duplicate_classes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Map each integer id to its ``class_id``, the minimum id in its connected component of near duplicates.

    Texts without words, including null and empty ones, are duplicates only if they are equal. Rows that
    share an id are treated as one document and produce one row. Rows with a null id are dropped.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select(
        col(id_column).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    ).dropna()
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")

    exact_duplicates = _duplicates_with_min_id(
        sketches.select("id", "digest"), "digest"
    ).filter(col("id") != col("lowest"))
    exact_duplicates = materialize(exact_duplicates, "copies")
    unique_sketches = join_narrow(
        sketches, exact_duplicates.drop("lowest"), ["id", "digest"], "left_anti"
    )
    edges = exact_duplicates.select("id", "lowest").union(
        _find_near_duplicate_links(texts, unique_sketches, similarity)
    )
    return _with_component_labels(sketches.select("id").distinct(), edges).toDF(
        id_column, "class_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, with all its columns. Rows with a null id are dropped.

    If several rows share an id, the one with the longest text is kept. Ties go to the row whose JSON sorts first.
    """
    clusters = near_duplicate_classes(documents, id_column, text, similarity)
    ids_to_drop = clusters.filter(col(id_column) != col("class_id"))
    ids_to_drop = ids_to_drop.select(
        col(id_column).cast(documents.schema[id_column].dataType)
    )
    deduped = join_narrow(
        documents.dropna(subset=id_column), ids_to_drop, [id_column], "left_anti"
    ).select(documents["*"])
    repeated_ids = (
        documents.groupBy(col(id_column).alias("id")).count().filter(col("count") > 1)
    )
    if repeated_ids.isEmpty():
        return deduped

    repeated_ids = repeated_ids.select(col("id").alias(id_column))
    unique_id_rows = join_narrow(
        deduped, repeated_ids, [id_column], "left_anti"
    ).select(deduped["*"])
    repeated_id_rows = join_narrow(
        deduped, repeated_ids, [id_column], "left_semi"
    ).select(deduped["*"])
    candidates = repeated_id_rows.select(
        id_column, -length(sanitize_text(text)), struct("*")
    ).toDF("id", "brevity", "row")
    longest_per_id = candidates.groupBy("id").agg(
        min_by("row", struct("brevity", to_json("row"))).alias("row")
    )
    return unique_id_rows.union(longest_per_id.select("row.*"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf("load bigint, buckets array<bigint>")
    def sketch_udf(column: pa.Array) -> pa.Array:
        rows = [
            (
                max(len(shingles.hashes), _LEAST_LOAD),
                probminhash.band_keys(shingles, similarity.bands, similarity.rows),
            )
            for shingles in map(similarity.shingles, iter_strings(column))
        ]
        return pa.array(
            rows, pa.struct({"load": pa.int64(), "buckets": pa.list_(pa.int64())})
        )

    sketches = texts.select(
        "id",
        unhex(sha2("text", 256)).alias("digest"),
        sketch_udf("text").alias("sketch"),
    )
    return sketches.select("id", "digest", "sketch.*")


def _find_near_duplicate_links(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    doc_buckets = sketches.select("id", "load", explode("buckets").alias("bucket"))
    members = _duplicates_with_min_id(doc_buckets, "bucket").groupBy(
        col("lowest").alias("anchor"), "id", "load"
    )
    members = materialize(members.agg(count("*").alias("buckets")), "neighbours")
    block_counts = materialize(
        members.groupBy("anchor").agg(
            _block_count(col("load"), similarity).alias("blocks")
        ),
        "sizes",
    )
    candidates = join_narrow(
        texts, members.select("id").distinct(), ["id"], "left_semi"
    )
    candidates = materialize(candidates.distinct(), "candidate-texts")

    members = lookup_join(members, block_counts, ["anchor"])
    edges = materialize(
        _verify(_assign_intra_block_tiles(members), candidates, similarity), "links"
    )
    if block_counts.filter(col("blocks") > 1).isEmpty():
        return edges
    oversized = materialize(
        _with_component_labels(members.filter(col("blocks") > 1), edges), "crowd"
    )
    return edges.union(
        _verify(
            _assign_cross_block_tiles(oversized, candidates, similarity),
            candidates,
            similarity,
        )
    )


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign documents to one tile per block, replicating hubs to every tile of their neighbourhood.

    A document in several oversized neighbourhoods is assigned to the largest. The cross-block pass covers the rest.
    """
    oversized = members.filter(col("blocks") > 1)
    hubs = top_k_per_group(oversized, ["anchor"], [desc("buckets"), "id"], _HUBS)
    largest_per_doc = top_k_per_group(
        oversized, ["id"], [desc("blocks"), "anchor"], 1
    ).drop("place")
    assignments = (
        members.filter(col("blocks") == 1)
        .union(largest_per_doc)
        .withColumn("tile", _assign_block(col("blocks")))
    )
    replicated_hubs = hubs.drop("place").withColumn(
        "tile", explode(indices(col("blocks")))
    )
    return assignments.union(replicated_hubs).select(
        "anchor", "tile", "id", col("id").alias("label")
    )


def _assign_cross_block_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign two-block tiles that compare each candidate outside a neighbourhood's largest cluster with all members.

    Neighbourhoods with the same largest cluster are merged to avoid shuffling its members once per neighbourhood.
    """
    cluster_sizes = members.groupBy("anchor", "label").count()
    largest_clusters = cluster_sizes.groupBy("anchor").agg(
        max_by("label", struct("count", "label")).alias("largest")
    )
    members = lookup_join(
        members, materialize(largest_clusters, "largest-classes"), ["anchor"]
    )
    is_outside_largest = (col("label") != col("largest")).alias("outside")
    members = members.select(
        col("largest").alias("anchor"), "id", "label", "load", is_outside_largest
    ).distinct()
    members = _prune_candidates(materialize(members, "crowd"), texts, similarity)

    block_counts = members.groupBy("anchor").agg(
        _block_count(when(col("outside"), col("load")).otherwise(0), similarity).alias(
            "outer"
        ),
        _block_count(when(col("outside"), 0).otherwise(col("load")), similarity).alias(
            "inner"
        ),
    )
    outer_blocks = col("outer")
    inner_blocks = col("inner")
    members = lookup_join(
        members, materialize(block_counts.filter(outer_blocks > 0), "sizes"), ["anchor"]
    )
    block = when(col("outside"), _assign_block(outer_blocks)).otherwise(
        outer_blocks + _assign_block(inner_blocks)
    )
    paired_block = explode(
        indices(
            when(col("outside"), outer_blocks + inner_blocks).otherwise(outer_blocks)
        )
    )
    block_pairs = members.withColumns({"block": block, "partner": paired_block}).filter(
        col("block") != col("partner")
    )
    tile_id = shiftleft(least("block", "partner").cast("bigint"), 32) + greatest(
        "block", "partner"
    )
    return block_pairs.select("anchor", tile_id.alias("tile"), "id", "label")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop documents outside the largest cluster that share too little shingle weight with other clusters to match."""

    @arrow_udf("hashes array<bigint>, weights array<double>")
    def shingles_udf(column: pa.Array) -> pa.Array:
        rows = [
            (hashes.view(np.int64), weights)
            for hashes, weights in map(similarity.shingles, iter_strings(column))
        ]
        return pa.array(
            rows,
            pa.struct(
                {"hashes": pa.list_(pa.int64()), "weights": pa.list_(pa.float64())}
            ),
        )

    def explode_shingles(documents: DataFrame) -> DataFrame:
        entries = inline(arrays_zip("shingles.hashes", "shingles.weights")).alias(
            "hash", "weight"
        )
        return documents.withColumn("shingles", shingles_udf("text")).select(
            "id", "label", entries
        )

    documents = (
        members.groupBy("id", "label")
        .agg(F.max("outside").alias("outside"))
        .join(texts, "id")
    )
    documents = materialize(
        documents.repartition(get_shuffle_partitions(texts), "id"), "crowd-texts"
    )
    hash_flags = (
        explode_shingles(documents)
        .groupBy("hash")
        .agg((F.min("label") < F.max("label")).alias("spans_classes"))
    )
    cross_cluster_hashes = materialize(
        hash_flags.filter("spans_classes").select("hash"), "spanning-shingles"
    )
    shared_shingles = explode_shingles(documents.filter("outside")).join(
        cross_cluster_hashes, "hash", "left_semi"
    )
    shared_weights = shared_shingles.groupBy("id").agg(F.sum("weight").alias("reach"))
    candidates = materialize(
        shared_weights.filter(col("reach") >= similarity.threshold - _EXACT_SLACK),
        "reachable",
    )
    return members.filter(~col("outside")).unionByName(
        members.filter("outside").join(candidates, "id", "left_semi")
    )


def _verify(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the labels of documents that share a tile and meet the similarity threshold.

    ``seats`` holds the document-to-tile assignments.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = [similarity.shingles(text) for text in iter_strings(tile["text"])]
        candidate_mask = np.triu(
            probminhash.similarity_bounds(shingles)
            >= similarity.threshold - _BOUND_SLACK,
            1,
        )
        labels = tile["label"].to_numpy()
        roots = labels.copy()
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            for j in np.flatnonzero(candidate_mask[i] & (roots != roots[i])):
                low, high = sorted(roots[[i, j]])
                if low < high and is_near_duplicate(shingles[i], shingles[j]):
                    roots[roots == high] = low
        return pa.table(
            {"id": labels[labels != roots], "lowest": roots[labels != roots]}
        )

    def is_near_duplicate(
        left: probminhash.Shingles, right: probminhash.Shingles
    ) -> bool:
        return (
            probminhash.probability_jaccard(left, right)
            >= similarity.threshold - _EXACT_SLACK
        )

    tiled_texts = seats.join(texts, "id").repartition(
        get_shuffle_partitions(texts), "anchor", "tile"
    )
    return tiled_texts.groupBy("anchor", "tile").applyInArrow(
        find_tile_edges, "id bigint, lowest bigint"
    )


def _duplicates_with_min_id(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is shared by multiple ids, with the key's minimum id as ``lowest``."""
    id_ranges = df.groupBy(key).agg(
        F.min("id").alias("lowest"), F.max("id").alias("highest")
    )
    duplicate_keys = id_ranges.filter(col("lowest") < col("highest")).select(
        key, "lowest"
    )
    return join_narrow(df, duplicate_keys, [key])


def _with_component_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).toDF("id", "label")
    return df.join(components, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )


def _block_count(load: Column, similarity: SimilarityConfig) -> Column:
    return ceil(F.sum(load) / similarity.block_shingles).cast("int")


def _assign_block(blocks: Column) -> Column:
    return pmod(xxhash64("id"), blocks).cast("int")
