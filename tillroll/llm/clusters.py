"""Cluster most of a large group of near-duplicates with at most two comparisons per set."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.selection import selective_join
from tillroll.llm.shingles import meets_jaccard_threshold
from tillroll.llm.totals import aggregate_for_skew_join
from tillroll.sources.scratch import materialize


def assign_clusters(
    sets: DataFrame, oversized_nodes: DataFrame, similarity: Fraction
) -> DataFrame:
    """Materialize each set's ``cluster``, an id it is connected to by verified edges.

    Each set is compared with the centre of its ``group``: the member whose ``oversized_nodes`` have
    the largest total size. Sets below the threshold are retried against the most common centre of
    their own nodes, so each variant of a heavily duplicated text forms its own cluster. The output
    replaces ``shingles`` with ``size`` (their count) and ``own`` (those not in the group's centre).
    """
    scores = oversized_nodes.groupBy("id").agg(F.sum("size").alias("company"))
    centre = F.max_by(F.struct("id", "shingles"), F.struct("company", "id")).alias(
        "centre"
    )
    centres = materialize(
        sets.join(scores, "id", "left").groupBy("group").agg(centre), "centres"
    )
    members = materialize(
        _compare_to_centres(sets.join(centres, "group"), similarity), "centred"
    )

    assignments = _most_common_heads(
        members.where(~F.col("is_close")), oversized_nodes, scores
    )
    node_centres = selective_join(
        sets, assignments.select(F.col("head").alias("id")).distinct(), "id"
    )
    node_centres = node_centres.select(
        F.col("id").alias("head"), F.struct("id", "shingles").alias("centre")
    )
    retry_sets = selective_join(sets, assignments, "id").join(
        materialize(node_centres, "head-sets"), "head"
    )

    comparisons = members.unionByName(
        _compare_to_centres(retry_sets.drop("head"), similarity)
    )
    edges = comparisons.where("is_close").select(
        F.col("id").alias("u"), F.col("centre").alias("v")
    )
    members = members.drop("centre", "is_close").join(
        connected_components(edges), "id", "left"
    )
    members = members.withColumn("cluster", F.coalesce("root", "id")).drop("root")
    return materialize(members, "clusters")


def _compare_to_centres(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Check each set's Jaccard similarity to its ``centre``, keeping only the centre's id."""
    size = F.size("shingles").cast("long")
    diff_size = F.size("own").cast("long")
    is_close = meets_jaccard_threshold(
        size - diff_size, F.size("centre.shingles") + diff_size, similarity
    )
    return (
        sets.withColumn("own", F.array_except("shingles", "centre.shingles"))
        .withColumns({"size": size, "is_close": is_close, "centre": F.col("centre.id")})
        .drop("shingles")
    )


def _most_common_heads(
    unmatched: DataFrame, oversized_nodes: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the most common node centre (``head``) across each unmatched set's oversized nodes.

    A set is dropped if that is the set itself or the centre it was already compared with.
    """
    node_centre = F.max_by("id", F.struct("company", "id")).alias("head")
    node_centres = aggregate_for_skew_join(
        oversized_nodes.join(scores, "id"), "node", node_centre
    )
    assignments = (
        oversized_nodes.join(unmatched.select("id", "centre"), "id")
        .join(node_centres, "node")
        .groupBy("id", "centre")
        .agg(F.mode("head", deterministic=True).alias("head"))
        .where((F.col("head") != F.col("id")) & (F.col("head") != F.col("centre")))
    )
    return materialize(assignments.drop("centre"), "nearest-heads")
