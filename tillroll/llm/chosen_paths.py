"""Candidate generation for a set similarity join, using chosen-path trees.

Based on Christiani, Pagh and Sivertsen (2018). Each node hashes its path to select MinHash tokens
and partitions its members by their values. A node branches twice, each time on as many tokens as a
pair at the threshold matches with about 50% probability. Such pairs tend to share a node at any
depth, while less similar pairs separate quickly. Small nodes compare all signatures pairwise.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import ceil, comb, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import EDGE_SCHEMA, star_edges
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.selection import selective_join
from tillroll.llm.shingles import SIGNATURE_DTYPE, SIGNATURE_LENGTH
from tillroll.llm.totals import aggregate_for_skew_join
from tillroll.sources.scratch import materialize

_BRANCHING_FACTOR = 2
_MAX_TOKENS_PER_STEP = 8


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest parameters to find a pair at the ``similarity`` threshold with probability ``recall``.

    A node with at most ``leaf_size`` members is a leaf. If a node is still oversized at depth
    ``levels``, its members match on so many tokens that all of them are treated as candidates.
    """

    similarity: float
    recall: float = 0.9999
    leaf_size: int = 64
    levels: int = 3

    @property
    def tokens_per_step(self) -> int:
        if self.similarity**_MAX_TOKENS_PER_STEP >= 1 / _BRANCHING_FACTOR:
            return _MAX_TOKENS_PER_STEP
        return max(floor(log(1 / _BRANCHING_FACTOR, self.similarity)), 1)

    @property
    def trees(self) -> int:
        """Number of trees needed for the target recall, even if a pair must pass every level."""
        match_prob = self.similarity**self.tokens_per_step
        survival_prob = 1.0
        for _ in range(self.levels):
            survival_prob = 1 - (1 - match_prob * survival_prob) ** _BRANCHING_FACTOR
        return (
            1
            if survival_prob >= self.recall
            else ceil(log(1 - self.recall, 1 - survival_prob))
        )

    @property
    def fewest_equal_tokens(self) -> int:
        """Minimum number of matching signature tokens for a candidate pair.

        A pair at the threshold fails this check with probability at most ``(1 - recall) / 100``.
        """
        p = self.similarity
        pmf = (
            comb(SIGNATURE_LENGTH, n) * p**n * (1 - p) ** (SIGNATURE_LENGTH - n)
            for n in range(SIGNATURE_LENGTH)
        )
        return sum(cdf <= (1 - self.recall) / 100 for cdf in accumulate(pmf))


def candidates(
    signatures: DataFrame, forest: ChosenPathForest
) -> tuple[DataFrame, DataFrame]:
    """Return edges connecting candidate sets, and one row per member of each oversized node.

    ``signatures`` is a materialized table of ``id`` and ``signature``. Node sizes are computed by
    aggregation, and only leaves have their members collected. Each node emits at most one edge per
    member rather than all pairs.
    """
    members = signatures.withColumn(
        "parents", F.sequence(F.lit(1), F.lit(forest.trees))
    )
    leaves = []
    for level in range(1, forest.levels + 1):
        nodes = _with_node_stats(_expand_child_nodes(members, forest.tokens_per_step))
        leaves.append(nodes.where(F.col("size") <= forest.leaf_size))
        oversized = nodes.where(F.col("size") > forest.leaf_size)
        if level == forest.levels or oversized.isEmpty():
            break
        parents = oversized.groupBy("id").agg(F.collect_list("node").alias("parents"))
        members = selective_join(signatures, materialize(parents, "parents"), "id")
    leaf_edges = _compare_leaves(reduce(DataFrame.union, leaves), signatures, forest)
    return leaf_edges.union(oversized.select("id", "first").distinct()), oversized.drop(
        "first"
    )


def _expand_child_nodes(members: DataFrame, num_tokens: int) -> DataFrame:
    """Assign each member to child nodes under each of its parents."""
    path = F.col("path")

    def sample_token(seed: int) -> Column:
        index = F.pmod(F.xxhash64(path, F.lit(seed)), SIGNATURE_LENGTH).cast("int")
        return F.substring(
            "signature",
            index * SIGNATURE_DTYPE.itemsize + 1,
            F.lit(SIGNATURE_DTYPE.itemsize),
        )

    paths = F.array(
        *(F.xxhash64("parent", F.lit(branch)) for branch in range(_BRANCHING_FACTOR))
    )
    return (
        members.select("id", "signature", F.explode("parents").alias("parent"))
        .withColumn("path", F.explode(paths))
        .select(
            F.xxhash64(path, *map(sample_token, range(num_tokens))).alias("node"), "id"
        )
    )


def _with_node_stats(nodes: DataFrame) -> DataFrame:
    """Add each node's size and minimum member id, dropping single-member nodes."""
    stats = aggregate_for_skew_join(
        nodes, "node", F.count("*").alias("size"), F.min("id").alias("first")
    )
    return materialize(nodes.join(stats.where(F.col("size") > 1), "node"), "nodes")


def _compare_leaves(
    leaves: DataFrame, signatures: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Compare signatures within each distinct leaf, since most trees produce duplicate leaves."""
    leaf_sets = leaves.groupBy("node").agg(
        F.sort_array(F.collect_set("id")).alias("ids")
    )
    leaf_sets = leaf_sets.select("ids").distinct()
    members = leaf_sets.select(
        F.xxhash64("ids").alias("leaf"), F.explode("ids").alias("id")
    )
    by_leaf = members.join(signatures, "id").groupBy("leaf")
    min_matches = forest.fewest_equal_tokens
    return by_leaf.applyInArrow(
        lambda leaf: _link_similar_signatures(leaf, min_matches), EDGE_SCHEMA
    )


def _link_similar_signatures(leaf: pa.Table, min_matches: int) -> pa.Table:
    leaf = leaf.sort_by("id")
    tokens = RaggedArray.of_bytes(leaf["signature"].combine_chunks()).values.view(
        SIGNATURE_DTYPE
    )
    tokens = tokens.reshape(-1, SIGNATURE_LENGTH)
    match_counts = (tokens[:, None] == tokens).sum(axis=2)
    return star_edges(leaf["id"].to_numpy(), *np.nonzero(match_counts >= min_matches))
