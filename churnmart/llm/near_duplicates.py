"""Near-duplicate detection using min-max hash LSH, verified by exact Jaccard similarity.

1. Exact duplicates collapse into one node, and nodes that share a band form a bucket.
2. Each node is compared with the lowest-id node that it shares a bucket with. This connects most of
   a near-duplicate cluster at linear cost, regardless of its size.
3. Buckets that still span multiple components are resolved exhaustively.

Comparisons run in tiles of bounded size, which return spanning trees rather than all similar pairs.
One group may hold a large share of all documents, so joins on a bucket or group are salted to
handle skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.llm import blocks
from churnmart.llm.components import connected_components
from churnmart.llm.documents import select_unique_texts, exclude_documents
from churnmart.llm.minmax_hash import (
    band_keys,
    shingle_hashes,
    shingle_sets,
    compute_signatures,
)
from churnmart.operators.joins import build_prefilter, salted_lookup_join
from churnmart.runtime import checkpoint
from churnmart.sources.scratch import Materializer, work_tables

# Fixed per-document cost, added to its shingle count when sizing a tile.
DOCUMENT_OVERHEAD = 200

# Buckets above this size that share a core mostly hold the same nodes, so they form one group.
SMALL_BUCKET_SIZE = 16

# Member roles within a group. Core-core and distant-distant pairs need no comparison.
CORE, FRINGE, DISTANT = range(3)

TILE_KEYS = ["group", "first_block", "second_block"]


@dataclass(frozen=True)
class NearDuplicateRule:
    """Documents match if their shingle sets have a Jaccard similarity of at least `min_percent`.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. By default
    this false negative rate is 5 in a million at the threshold, and far lower above it. A tile is
    two blocks of about `block_shingles` shingles each.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows: int = 6
    block_shingles: int = 400_000


def find_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's lowest id) and `kept`.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size
    is one shingle. A null or blank text has no shingles, matches nothing, and is kept. Long texts
    are not truncated. The threshold is inclusive. Input is deduplicated as in
    `deduplicate_documents`, empty input gives empty output, and other columns are ignored.
    """
    texts = select_unique_texts(docs)
    with work_tables(docs.sparkSession, "near-duplicates") as save:
        sketches = save(_compute_sketches(texts, rule))
        nodes = (
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
        )
        components = _find_verified_components(
            _find_candidate_buckets(nodes, save), texts, rule, save
        )
        component = F.coalesce("component", "node", "doc_id")
        node_components = nodes.drop("buckets").join(components, "node", "left")
        return checkpoint(
            salted_lookup_join(
                sketches, node_components, ["digest", "n_shingles"], ["doc_id"]
            )
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, rule).filter(~F.col("kept"))
    )


def _compute_sketches(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    n_permutations = -(-rule.bands * rule.rows // 2)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_blocks(batches, blocks.MEGABYTE // 2):
            words = blocks.split_words(block["text"], blocks.BY_WHITESPACE)
            signatures = compute_signatures(words, rule.shingle_words, n_permutations)
            keys = band_keys(signatures, rule.bands, rule.rows).ravel()
            buckets = pa.FixedSizeListArray.from_arrays(keys, rule.bands).cast(
                pa.list_(pa.int64())
            )
            shingle_counts = pa.array(
                np.diff(shingle_sets(words, rule.shingle_words)[1])
            )
            id_columns = block.drop_columns("text")
            yield id_columns.append_column("n_shingles", shingle_counts).append_column(
                "buckets", buckets
            )

    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        sketch_batches,
        "doc_id long, digest binary, n_shingles long, buckets array<long>",
    )


def _find_candidate_buckets(nodes: DataFrame, save: Materializer) -> DataFrame:
    """Return `bucket`, `node`, `n_shingles` and `leader` (lowest node) for multi-node buckets."""
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    candidate_buckets = save(buckets.filter(F.col("n") > 1))
    return save(
        salted_lookup_join(
            members, candidate_buckets, ["bucket"], ["node"], "inner", size="n"
        ).drop("n")
    )


def _find_verified_components(
    bucket_members: DataFrame,
    texts: DataFrame,
    rule: NearDuplicateRule,
    save: Materializer,
) -> DataFrame:
    """Return `node` and `component` for nodes connected to a lower-id node by verified edges."""
    leaders = save(
        bucket_members.groupBy("node", "n_shingles").agg(
            F.min("leader").alias("leader")
        )
    )
    texts = build_prefilter(leaders, ["node"])(texts.toDF("node", "text"))
    candidates = save(texts.join(leaders, "node", "semi"))

    edges = _confirmed_links(_group_by_leader(leaders), candidates, rule, save)
    first_pass = connected_components(edges, save)
    members = _mark_dissimilar(
        save(_group_unresolved_buckets(bucket_members, first_pass, save)),
        candidates,
        rule,
        save,
    )
    second_pass = connected_components(
        _confirmed_links(members, candidates, rule, save), save
    )

    remapped = salted_lookup_join(
        first_pass, second_pass.toDF("component", "merged"), ["component"], ["node"]
    )
    return remapped.select(
        "node", F.coalesce("merged", "component").alias("component")
    ).union(second_pass)


def _group_by_leader(leaders: DataFrame) -> DataFrame:
    """Build one group per leader, in which followers only need to be compared with the leader."""
    followers = leaders.filter(F.col("node") != F.col("leader")).withColumnRenamed(
        "leader", "group"
    )
    leader_rows = followers.groupBy("group").agg(
        F.lit(0).cast("long").alias("n_shingles")
    )
    return (
        followers.withColumn("role", F.lit(CORE))
        .unionByName(
            leader_rows.withColumns({"node": F.col("group"), "role": F.lit(FRINGE)})
        )
        .withColumn("component", F.col("node"))
    )


def _group_unresolved_buckets(
    bucket_members: DataFrame, components: DataFrame, save: Materializer
) -> DataFrame:
    """Group the buckets that span multiple components, using the largest component as the core.

    Small buckets share a group if they have the same members; large ones only need the same core.
    """
    component = F.coalesce("component", "node").alias("component")
    with_components = bucket_members.join(components, "node", "left")
    members = save(with_components.select("bucket", "node", "n_shingles", component))
    is_small = F.sum("nodes") <= SMALL_BUCKET_SIZE
    largest_component = F.max(F.struct("nodes", "component"))["component"]
    groups = save(
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("roster"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.sum("nodes").alias("n"),
            largest_component.alias("core"),
            F.xxhash64(largest_component, F.when(is_small, F.bit_xor("roster"))).alias(
                "group"
            ),
        )
        .filter(F.col("components") > 1)
    )
    role = (
        F.when(F.col("component") == F.col("core"), CORE)
        .otherwise(FRINGE)
        .alias("role")
    )
    group_members = salted_lookup_join(
        members, groups, ["bucket"], ["node"], "inner", size="n"
    )
    return group_members.select(
        "group", "node", "n_shingles", "component", role
    ).distinct()


def _mark_dissimilar(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateRule, save: Materializer
) -> DataFrame:
    """Prune pairwise comparisons within a large fringe, such as pages that share a template.

    Shingles unique to one node across the oversized groups cannot be in any intersection within
    those groups. For threshold t, if they exceed (1 - t) / (1 + t) of each of two sets, the
    similarity is below t, so such fringe nodes are marked `DISTANT`. Above 1 - t, a fringe node
    matches nothing in the group and is dropped from it. A node may still share those shingles in
    its other groups, so those groups are left unchanged.
    """
    fringe_by_group = members.filter(F.col("role") == FRINGE).groupBy("group")
    fringe_weights = fringe_by_group.agg(
        F.sum(F.col("n_shingles") + DOCUMENT_OVERHEAD).alias("weight")
    )
    oversized_groups = fringe_weights.filter(F.col("weight") > 2 * rule.block_shingles)
    if oversized_groups.count() == 0:
        return members

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_blocks(batches, blocks.MEGABYTE):
            words = blocks.split_words(block["text"], blocks.BY_WHITESPACE)
            hashes, counts = shingle_hashes(words, rule.shingle_words)
            nodes = block["node"].take(blocks.parent_indices(counts))
            yield pa.record_batch({"node": nodes, "shingle": hashes.astype(np.int64)})

    with_weights = salted_lookup_join(members, oversized_groups, ["group"], ["node"])
    in_oversized_group = F.col("weight").isNotNull()
    # Hash collisions can only undercount unique shingles, which at worst adds comparisons.
    unique_counts = (
        texts.join(with_weights.filter(in_oversized_group), "node", "semi")
        .mapInArrow(explode_shingles, "node long, shingle long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter(F.col("node") == F.col("last"))
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    n_unique = F.zeroifnull(F.when(in_oversized_group, F.col("private")))
    limit = F.col("n_shingles") * (100 - rule.min_percent)
    is_distant = (F.col("role") == FRINGE) & (
        n_unique * (100 + rule.min_percent) > limit
    )
    return save(
        with_weights.join(unique_counts, "node", "left")
        .filter((F.col("role") == CORE) | (n_unique * 100 <= limit))
        .withColumn("role", F.when(is_distant, DISTANT).otherwise(F.col("role")))
        .select(*members.columns)
    )


def _confirmed_links(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateRule, save: Materializer
) -> DataFrame:
    """Return edges (`a`, `b`) that connect the components of all similar members in each group."""
    return (
        salted_lookup_join(
            save(_assign_tiles(members, rule)), texts, ["node"], TILE_KEYS, "inner"
        )
        .select(*TILE_KEYS, "component", "text")
        .groupBy(*TILE_KEYS)
        .applyInArrow(lambda tile: find_spanning_edges(tile, rule), "a long, b long")
    )


def _assign_tiles(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return each member's `node` and `component` once per tile it is in, keyed by `TILE_KEYS`.

    Within a group, each role is hash-partitioned into blocks, numbered in role order. Two blocks
    form a tile if their members need to be compared.
    """
    role, block = F.col("role"), F.col("block")
    weight = F.col("n_shingles") + DOCUMENT_OVERHEAD
    block_counts = [
        F.zeroifnull(
            F.ceil(F.sum(F.when(role == role_id, weight)) / rule.block_shingles)
        )
        for role_id in (CORE, FRINGE, DISTANT)
    ]
    groups = members.groupBy("group").agg(F.array(*block_counts).alias("blocks"))
    with_block_counts = salted_lookup_join(members, groups, ["group"], ["node"])
    n_core, n_fringe, n_distant = (
        F.col("blocks")[role_id] for role_id in (CORE, FRINGE, DISTANT)
    )
    first_block = F.get(F.array(F.lit(0), n_core, n_core + n_fringe), role)
    partner_blocks = F.sequence(
        F.when(role == CORE, n_core).otherwise(0),
        n_core + n_fringe + F.when(role == DISTANT, 0).otherwise(n_distant) - 1,
    )
    return (
        with_block_counts.filter(n_fringe + n_distant > 0)
        .withColumn(
            "block", first_block + F.pmod(F.xxhash64("node"), F.get("blocks", role))
        )
        .withColumn("partner", F.explode(F.array_remove(partner_blocks, block)))
        .select(
            "group",
            F.least(block, "partner").alias("first_block"),
            F.greatest(block, "partner").alias("second_block"),
            "node",
            "component",
        )
    )


def find_spanning_edges(tile: pa.Table, rule: NearDuplicateRule) -> pa.Table:
    """Return the edges of a star graph for each set of components that the tile's texts connect.

    Breadth-first search compares each text only with unvisited texts, so near duplicates cost about
    one exact comparison each.
    """
    words = blocks.split_words(tile["text"].combine_chunks(), blocks.BY_WHITESPACE)
    shingles, offsets = shingle_sets(words, rule.shingle_words)
    is_shared = np.bincount(shingles) > 1
    bit_indices = np.cumsum(is_shared)
    n_bits = is_shared.sum() + 1
    min_percent = rule.min_percent

    unvisited = []
    for component, doc_shingles in zip(
        tile["component"].to_pylist(), np.split(shingles, offsets[1:-1])
    ):
        shared_shingles = doc_shingles[is_shared[doc_shingles]]
        if 100 * len(shared_shingles) >= min_percent * len(doc_shingles):
            mask = np.zeros(n_bits, bool)
            mask[bit_indices[shared_shingles]] = True
            unvisited.append(
                (component, len(doc_shingles), int.from_bytes(np.packbits(mask)))
            )

    edges = []
    while unvisited:
        visited = [unvisited.pop()]
        for _, size, mask in visited:
            candidates, unvisited = unvisited, []
            for candidate in candidates:
                intersection_size = (mask & candidate[2]).bit_count()
                is_similar = 100 * intersection_size >= min_percent * (
                    size + candidate[1] - intersection_size
                )
                (visited if is_similar else unvisited).append(candidate)
        root, *leaves = sorted({component for component, _, _ in visited})
        edges += [(root, component) for component in leaves]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
