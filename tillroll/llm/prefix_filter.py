"""Prune a large group to the sets that could still link two of its clusters.

Applies prefix and positional filtering (Xiao et al., 2008) to the shingles not in the group's
centre. Shingles that occur in only one cluster are dropped, and the rest are sorted by descending
frequency. Two sets are compared in the bucket of the last such shingle they share, or in the
group's default bucket if they share none. That shingle's position in a set bounds their overlap,
and hence the size of a matching set. All bounds are exact, so no cross-cluster link is missed.
"""

from enum import IntEnum
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shingles import meets_jaccard_threshold
from tillroll.llm.totals import aggregate_for_skew_join
from tillroll.sources.scratch import materialize

_SET_COLUMNS = ("group", "id", "cluster", "weight", "size")


class BucketRole(IntEnum):
    """Which sets a set is compared with in a bucket. Hosts belong to the bucket's largest cluster."""

    VISITOR = 0  # Compared with hosts only.
    MIXER = 1  # Compared with hosts and other mixers.
    HOST = 2  # Compared with all non-hosts.


def buckets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a materialized table with each set's ``role`` in each of its candidate buckets.

    Any two linked ``members`` of different clusters share a ``bucket``, in roles that are compared.
    """
    return _assign_roles(_build_bucket_entries(members, threshold))


def merge_buckets(entries: DataFrame) -> DataFrame:
    """Merge entries from ``buckets`` into one bucket per group, preserving all candidate pairs."""
    max_partner_size = F.max("largest_partner").alias("largest_partner")
    return _assign_roles(
        entries.groupBy(*_SET_COLUMNS)
        .agg(max_partner_size)
        .withColumn("bucket", F.col("group"))
    )


def _assign_roles(entries: DataFrame) -> DataFrame:
    entries = materialize(entries, "prefixes")
    min_size = F.min("size").alias("size")
    max_partner_size = F.max("largest_partner").alias("largest_partner")
    clusters = entries.groupBy("bucket", "cluster").agg(
        F.count("*").alias("sets"), min_size, max_partner_size
    )
    largest_cluster = F.max_by("cluster", F.struct("sets", "cluster")).alias("host")
    is_host = F.col("cluster") == F.col("host")
    bucket_bounds = aggregate_for_skew_join(
        clusters.join(
            aggregate_for_skew_join(clusters, "bucket", largest_cluster), "bucket"
        ),
        "bucket",
        F.min("host").alias("host"),
        _size_bounds(is_host).alias("hosts"),
        _size_bounds(~is_host).alias("guests"),
    )
    role = (
        F.when(is_host & _passes_size_filter("guests"), BucketRole.HOST.value)
        .when(~is_host & _passes_size_filter("guests"), BucketRole.MIXER.value)
        .when(~is_host & _passes_size_filter("hosts"), BucketRole.VISITOR.value)
    )
    roles = entries.join(bucket_bounds, "bucket").select(
        *entries.columns, role.alias("role")
    )
    return materialize(roles.dropna(), "roles")


def _build_bucket_entries(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and candidate bucket, with its ``largest_partner`` size bound."""
    postings = members.select(
        "group", "id", "cluster", F.explode("own").alias("shingle")
    )
    postings = postings.select(
        "id", "cluster", F.xxhash64("group", "shingle").alias("bucket")
    )
    is_shared = (F.min("cluster") != F.max("cluster")).alias("is_shared")
    shared_buckets = aggregate_for_skew_join(
        postings, "bucket", F.count("*").alias("holders"), is_shared
    ).where("is_shared")
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct("holders", "bucket")), asc=False
    )["bucket"]
    buckets_by_set = (
        postings.join(shared_buckets, "bucket")
        .groupBy("id")
        .agg(sorted_buckets.alias("shared"))
    )

    bucket_ids = F.array_prepend(F.coalesce("shared", F.array()), F.xxhash64("group"))
    size = F.col("size")
    max_overlap = F.col("in_centre") + F.col("place")
    scaled_size_sum = max_overlap * (threshold.numerator + threshold.denominator)
    max_partner_size = (
        F.call_function("div", scaled_size_sum, F.lit(threshold.numerator)) - size
    )
    return (
        members.withColumn("in_centre", size - F.size("own"))
        .join(buckets_by_set, "id", "left")
        .select("*", F.posexplode(bucket_ids).alias("place", "bucket"))
        .where(meets_jaccard_threshold(max_overlap, size, threshold))
        .select(*_SET_COLUMNS, "bucket", max_partner_size.alias("largest_partner"))
    )


def _size_bounds(condition: Column) -> Column:
    return F.struct(
        F.min(F.when(condition, F.col("size"))).alias("size"),
        F.max(F.when(condition, F.col("largest_partner"))).alias("largest_partner"),
    )


def _passes_size_filter(side: str) -> Column:
    """Check that ``side`` has a set within this set's size bound, and one whose bound it fits."""
    has_set_within_bound = F.col(f"{side}.size") <= F.col("largest_partner")
    return has_set_within_bound & (F.col("size") <= F.col(f"{side}.largest_partner"))
