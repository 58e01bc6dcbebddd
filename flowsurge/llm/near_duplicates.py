"""Cluster near-duplicate documents using MinHash LSH with Bayesian verification.

The pairs in a bucket are never enumerated, since one cluster may contain much of the corpus.

1. Documents with identical shingle sets are linked to the first, which represents them from there.
2. Each member of an LSH bucket is compared with the bucket's first. This connects most clusters.
3. In a bucket that still spans several clusters, documents outside the largest one are compared
   with all members. This resolves every candidate pair, so bucket sizes need no cap.

Comparisons run in tiles of bounded size. Only the third step can take superlinear time, when many
documents are highly similar but still below the threshold.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.llm.batches import Columns, map_batches
from flowsurge.llm.documents import (
    ROW_KEY_SCHEMA,
    select_row_key_and_text,
    pack_documents,
)
from flowsurge.llm.minhash import (
    NearDuplicateRule,
    shingle_sets,
    minhash_signatures,
    find_tile_edges,
)
from flowsurge.operators.graphs import connected_components
from flowsurge.operators.joins import prefilter
from flowsurge.operators.salting import with_group_totals
from flowsurge.session import materialise_as_parquet

# Approximate number of shingles on each side of a tile, at eight bytes each.
TILE_SHINGLES = 1 << 19
# Per-document overhead added to its shingle count, which also bounds the documents per tile.
DOCUMENT_WEIGHT = 512

SKETCH_SCHEMA = (
    f"row {ROW_KEY_SCHEMA}, n_shingles long, digest binary, signature binary"
)


def find_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a
    shingle is one shingle. Each match is verified on the full sets of 64-bit shingle hashes, and
    the threshold is inclusive. Every input row produces one output row. Null and empty texts match
    nothing. Rows with the same id are treated as one document, with the matches of all its texts.
    A row with a null id has a null cluster and is kept.

    Args:
        docs: Rows of ``doc_id`` and ``text``.
        rule: The similarity threshold and LSH parameters.
        tile_shingles: The tile size in shingles. It does not affect the result.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
        and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    clusters = _cluster_duplicates(docs, rule, tile_shingles)
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def remove_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return each cluster's first document with all its columns, deduplicating repeated rows."""
    clusters = _cluster_duplicates(docs, rule, TILE_SHINGLES)
    duplicate_keys = materialise_as_parquet(
        clusters.filter("not kept").select("row"), "copies"
    )
    # One aggregation drops near duplicates and repeated rows; a join would shuffle the texts twice.
    return (
        pack_documents(docs)
        .unionByName(duplicate_keys, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.first("doc").alias("doc"), F.every(F.col("doc").isNotNull()).alias("kept")
        )
        .filter("kept")
        .select("doc.*")
    )


def _cluster_duplicates(
    docs: DataFrame, rule: NearDuplicateRule, tile_shingles: int
) -> DataFrame:
    texts = select_row_key_and_text(docs)
    sketches = materialise_as_parquet(
        _compute_sketches(texts, rule, SKETCH_SCHEMA), "sketches"
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    first_per_digest = F.min(
        F.struct("doc_id", "row", "n_shingles", "signature")
    ).alias("first")
    representatives = (
        valid_sketches.groupBy("digest")
        .agg(first_per_digest)
        .select("digest", "first.*")
    )
    representatives = materialise_as_parquet(representatives, "originals")
    exact_matches = valid_sketches.join(
        representatives.select("digest", F.col("doc_id").alias("original")), "digest"
    )

    members = materialise_as_parquet(_shared_buckets(representatives, rule), "members")
    candidate_keys = materialise_as_parquet(
        representatives.join(members, "doc_id", "left_semi").select("row"), "wanted"
    )
    candidates = (
        prefilter(texts, F.col("row"), candidate_keys)
        .dropDuplicates(["row"])
        .join(candidate_keys, "row", "left_semi")
        .transform(_compute_sketches, rule, f"{SKETCH_SCHEMA}, shingles binary")
        .transform(materialise_as_parquet, "candidates")
    )

    hub_edges = _verify_candidates(_hub_tiles(members, tile_shingles), candidates, rule)
    initial_components = connected_components(
        hub_edges.union(exact_matches.select("doc_id", "original"))
    )
    initial_components = initial_components.toDF("doc_id", "label")
    label = F.coalesce("label", "doc_id")
    labelled = members.join(initial_components, "doc_id", "left").withColumn(
        "label", label
    )
    merged_components = connected_components(
        _verify_candidates(_unmatched_tiles(labelled, tile_shingles), candidates, rule)
    )

    clustered = (
        sketches.dropna(subset="doc_id")
        .join(initial_components, "doc_id", "left")
        .withColumn("label", label)
        .join(merged_components.toDF("label", "root"), "label", "left")
        .withColumn("component_id", F.coalesce("root", "label"))
    )
    all_docs = clustered.unionByName(
        sketches.filter("doc_id is null"), allowMissingColumns=True
    )
    return all_docs.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _compute_sketches(
    texts: DataFrame, rule: NearDuplicateRule, schema: str
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], rule.shingle_words)
        return {
            "row": batch["row"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "signature": [
                row.tobytes()
                for row in minhash_signatures(sets, rule.bands * rule.rows)
            ],
            "shingles": [shingles.tobytes() for shingles in sets],
        }

    return map_batches(texts, sketch_batch, schema).withColumn(
        "doc_id", F.col("row.doc_id")
    )


def _shared_buckets(representatives: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return the members of each multi-document LSH ``bucket``, with its smallest id as ``hub``."""
    band = F.col("band")
    band_hashes = F.substring("signature", band * rule.rows + 1, rule.rows)
    weight = F.col("n_shingles") + DOCUMENT_WEIGHT
    entries = representatives.withColumn(
        "band", F.explode(F.lit(list(range(rule.bands))))
    ).select(
        "doc_id", weight.alias("weight"), F.xxhash64(band, band_hashes).alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id"), F.sum("weight"), F.count("*"))
        .toDF("bucket", "hub", "bucket_weight", "size")
        .filter(F.col("size") > 1)
        .drop("size")
        .transform(materialise_as_parquet, "buckets")
    )
    return prefilter(entries, F.col("bucket"), shared_buckets.select("bucket")).join(
        shared_buckets, "bucket"
    )


def _hub_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles that each pair a hub with a subset of the members of its buckets."""
    hub_pairs = (
        members.filter(F.col("doc_id") != F.col("hub"))
        .groupBy("doc_id", "hub")
        .agg(F.max("bucket_weight").alias("weight"))
        .withColumn(
            "tile", F.xxhash64("hub", _split_index(F.col("weight"), tile_shingles))
        )
    )
    tile_members = hub_pairs.select(
        "tile", "hub", F.explode(F.array("hub", "doc_id")).alias("doc_id")
    )
    is_probe = (F.col("doc_id") == F.col("hub")).alias("is_probe")
    return tile_members.select(
        "tile", "doc_id", F.col("doc_id").alias("label"), is_probe
    ).distinct()


def _unmatched_tiles(labelled: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles that pair documents outside a bucket's largest cluster with all bucket members.

    A tile is a pair of cells. A document has one cell for all its buckets, so two documents that
    share many buckets are still compared in only one tile.
    """
    largest_clusters = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label")).alias("leader"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    unresolved = materialise_as_parquet(
        labelled.join(materialise_as_parquet(largest_clusters, "leaders"), "bucket"),
        "undecided",
    )
    members = materialise_as_parquet(
        unresolved.join(_assign_cells(unresolved, tile_shingles), "doc_id"), "placed"
    )
    unmatched = members.filter(F.col("label") != F.col("leader.label"))

    def assign_tiles(
        docs: DataFrame, other_docs: DataFrame, is_probe: bool
    ) -> DataFrame:
        other_cells = other_docs.select(
            "bucket", F.col("cell").alias("host")
        ).distinct()
        tile = F.xxhash64("cell", "host") if is_probe else F.xxhash64("host", "cell")
        return docs.join(materialise_as_parquet(other_cells, "cells"), "bucket").select(
            tile.alias("tile"), "doc_id", "label", F.lit(is_probe).alias("is_probe")
        )

    return (
        assign_tiles(unmatched, members, True)
        .union(assign_tiles(members, unmatched, False))
        .distinct()
    )


def _assign_cells(unresolved: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each document a ``cell``, separating a large cluster from its unmatched candidates."""
    assignments = (
        unresolved.groupBy("doc_id", "label")
        .agg(F.max("leader")["label"].alias("home"), F.max("weight").alias("weight"))
        .withColumn("is_stray", F.col("label") != F.col("home"))
    )
    with_totals = with_group_totals(
        assignments, ["home", "is_stray"], "doc_id", F.sum, total="weight"
    )
    cell = F.xxhash64("home", "is_stray", _split_index(F.col("total"), tile_shingles))
    return with_totals.select("doc_id", cell.alias("cell"))


def _split_index(group_weight: Column, tile_shingles: int) -> Column:
    """Return a document's partition index when its group is hash-partitioned to fit into tiles."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(group_weight / tile_shingles))


def _verify_candidates(
    tile_members: DataFrame, candidates: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return the verified near-duplicate edges within each ``tile``, as pairs of labels."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = list(find_tile_edges(tile, rule))
        endpoints = [
            pa.array([edge[side] for edge in edges], pa.int64()) for side in (0, 1)
        ]
        return pa.table(endpoints, ["probe", "other"])

    return (
        tile_members.join(
            candidates.select("doc_id", "signature", "shingles"), "doc_id"
        )
        .groupBy("tile")
        .applyInArrow(verify_tile, "probe long, other long")
    )
