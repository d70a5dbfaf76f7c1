"""Exact similarity verification within candidate groups of any size.

A group that fits in one block is compared in a single task. In larger groups, near-duplicates of
each centre are first clustered in one pass, leaving only cross-cluster edges to find. A prefix
filter selects the few sets that could have such an edge and assigns them to buckets, which are
compared block by block. No step drops an edge that would change the connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.clusters import assign_clusters
from tillroll.llm.components import EDGE_SCHEMA, star_edges
from tillroll.llm.prefix_filter import BucketRole, buckets, merge_buckets
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.selection import selective_join
from tillroll.llm.shingles import pairwise_intersection_sizes, meets_jaccard_threshold
from tillroll.llm.totals import aggregate_for_skew_join
from tillroll.sources.scratch import materialize

_SETS_PER_BLOCK = 500


def verify_candidate_links(
    sets: DataFrame,
    oversized_nodes: DataFrame,
    similarity: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Return edges with the same connectivity as all in-group pairs meeting the Jaccard threshold.

    ``sets`` is a materialized table of ``group``, ``id`` and ``shingles``. ``oversized_nodes`` has
    each ``id`` in a ``node`` of likely similar sets, and that node's ``size``. It is only an
    optimization hint.
    """
    weight = F.greatest(F.size("shingles"), F.lit(block_shingles // _SETS_PER_BLOCK))
    sets = sets.withColumn("weight", weight / block_shingles)
    large_groups = (
        sets.groupBy("group")
        .agg(F.sum("weight").alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    large_groups = materialize(large_groups.select("group"), "large-groups")
    small_group_edges = _compare(
        sets.join(large_groups, "group", "left_anti"), ["group"], similarity
    )
    if large_groups.isEmpty():
        return small_group_edges

    members = assign_clusters(
        sets.join(large_groups, "group"), oversized_nodes, similarity
    )
    block_pairs = _replicate_to_block_pairs(sets, buckets(members, similarity))
    cross_cluster_edges = _compare(block_pairs, ["bucket", "low", "high"], similarity)
    cluster_edges = members.where(F.col("id") != F.col("cluster")).select(
        "id", "cluster"
    )
    return small_group_edges.union(cluster_edges).union(cross_cluster_edges)


def _compare(sets: DataFrame, keys: list[str], similarity: Fraction) -> DataFrame:
    def link_similar_sets(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        shingles = RaggedArray.of_lists(block["shingles"].combine_chunks())
        overlaps = pairwise_intersection_sizes(shingles)
        sizes = shingles.lengths
        is_match = meets_jaccard_threshold(
            overlaps, sizes[:, None] + sizes - overlaps, similarity
        )
        return star_edges(block["id"].to_numpy(), *np.nonzero(np.triu(is_match, 1)))

    return (
        sets.select(*keys, "id", "shingles")
        .groupBy(*keys)
        .applyInArrow(link_similar_sets, EDGE_SCHEMA)
    )


def _replicate_to_block_pairs(sets: DataFrame, entries: DataFrame) -> DataFrame:
    """Replicate each set to every block pair (``low``, ``high``) it belongs to in a bucket."""
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return (
        selective_join(
            sets.select("id", "shingles"), _choose_cheaper_bucketing(entries), "id"
        )
        .withColumn("partner", F.explode(F.sequence("first_partner", "last_partner")))
        .withColumns({"low": low, "high": high})
    )


def _choose_cheaper_bucketing(entries: DataFrame) -> DataFrame:
    """Merge a group's buckets if that reduces shuffle volume. Connectivity is the same either way.

    Duplicates truncated at different offsets fill hundreds of buckets with nearly the same sets.
    """
    assignments = _assign_blocks(entries)
    weight = F.col("weight")
    num_copies = F.sum(F.col("last_partner") - F.col("first_partner") + 1).alias(
        "copies"
    )
    # A merged bucket's block count is its total weight, plus up to one partial block per role.
    is_merge_cheaper = F.sum(weight) * (F.sum(weight) + len(BucketRole)) < F.sum(
        weight * F.col("copies")
    )
    copy_counts = assignments.groupBy("group", "id", "weight").agg(num_copies)
    groups_to_merge = (
        copy_counts.groupBy("group")
        .agg(is_merge_cheaper.alias("tangled"))
        .where("tangled")
    )
    if groups_to_merge.isEmpty():
        return assignments
    groups_to_merge = materialize(groups_to_merge, "tangled-groups")
    merged = _assign_blocks(
        merge_buckets(entries.join(groups_to_merge, "group", "left_semi"))
    )
    return assignments.join(groups_to_merge, "group", "left_anti").unionByName(merged)


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Materialize each entry's ``block`` and the range of blocks it must be compared with.

    A bucket's blocks are ordered by role: visitors (compared with hosts), mixers (compared with
    mixers and hosts), then hosts. Buckets with identical members and roles, such as those from one
    shared passage, are deduplicated.
    """
    role = F.col("role")
    content_hash = F.bit_xor(F.xxhash64("id", "role")).alias("content")
    block_counts = [
        F.ceil(F.sum(F.when(role == r.value, F.col("weight")).otherwise(0.0))).alias(
            r.name
        )
        for r in BucketRole
    ]
    visitor_blocks, mixer_blocks, host_blocks = (F.col(r.name) for r in BucketRole)
    zero = F.lit(0)
    host_start = visitor_blocks + mixer_blocks
    block_offset = F.pmod(
        F.xxhash64("id"), F.array(visitor_blocks, mixer_blocks, host_blocks)[role]
    )
    assignments = entries.join(
        aggregate_for_skew_join(entries, "bucket", content_hash, *block_counts),
        "bucket",
    ).select(
        "group",
        "id",
        "weight",
        F.col("content").alias("bucket"),
        (F.array(zero, visitor_blocks, host_start)[role] + block_offset).alias("block"),
        F.array(host_start, visitor_blocks, zero)[role].alias("first_partner"),
        (
            F.array(host_start + host_blocks, host_start + host_blocks, host_start)[
                role
            ]
            - 1
        ).alias("last_partner"),
    )
    has_partners = F.col("first_partner") <= F.col("last_partner")
    return materialize(assignments.where(has_partners).distinct(), "placed")
