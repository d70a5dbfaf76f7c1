"""Item co-occurrence and frequent itemsets, with exact counts and no limit on basket size.

A basket is an array of distinct items, so its size is bounded by the product catalog. Items are
sorted by ascending frequency and paired only with later items, which minimizes the work for
high-frequency items.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import union_all
from tillroll.sources.partitioning import hint_sort_merge
from tillroll.sources.scratch import materialize

MIN_BASKETS = 5

# Approximate number of basket items that a task buffers when counting pairs.
CHUNK_SIZE = 500_000


def _baskets(sales: DataFrame, lines: DataFrame, min_baskets: int) -> DataFrame:
    """Materialize one row per sale that has lines, with ``items`` and promoted IDs in ``offer``.

    Each item includes ``scans``, its line count across all receipts. Items with fewer than
    ``min_baskets`` scans cannot appear in any result and are pruned.
    """
    scan_counts = lines.groupBy("item_id").agg(F.count("*").alias("scans"))
    frequent_items = materialize(
        scan_counts.where(F.col("scans") >= min_baskets), "item_scans"
    )
    is_frequent = F.col("scans").isNotNull()
    item = F.when(is_frequent, F.struct("scans", "item_id"))
    promo_item_id = F.when(is_frequent & F.col("was_on_promo"), F.col("item_id"))
    baskets = (
        lines.join(frequent_items, "item_id", "left")
        .groupBy("transaction_id")
        .agg(
            F.collect_set(item).alias("items"),
            F.collect_set(promo_item_id).alias("offer"),
        )
        .join(hint_sort_merge(sales), "transaction_id", "left_semi")
        .withColumn("items", F.sort_array("items"))
    )
    return materialize(baskets, "baskets")


def _make_pair_counter(
    chunk_size: int,
) -> Callable[[Iterable], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that counts co-occurrences of each item with later items.

    The closure references nothing from this package, so executors need only NumPy and Arrow.
    """

    def count_chunk_pairs(baskets: pa.ListArray) -> pa.RecordBatch:
        # Flatten all baskets into one array. Positions below are indices into that array.
        item_ids, on_promo = baskets.flatten().flatten()
        on_promo = on_promo.to_numpy(zero_copy_only=False)
        encoded = item_ids.dictionary_encode()
        item_codes = encoded.indices.to_numpy()
        basket_sizes = baskets.value_lengths().to_numpy()
        basket_end = np.repeat(basket_sizes.cumsum(), basket_sizes)

        sort_order = np.argsort(item_codes)
        pair_counts = []
        for positions in np.split(
            sort_order, np.flatnonzero(np.diff(item_codes[sort_order])) + 1
        ):
            # For each occurrence of this item, gather all later positions in the same basket.
            suffix_sizes = basket_end[positions] - positions - 1
            partner_positions = np.repeat(
                basket_end[positions] - suffix_sizes.cumsum(), suffix_sizes
            ) + np.arange(suffix_sizes.sum())
            partners, inverse = np.unique(
                item_codes[partner_positions], return_inverse=True
            )
            either_on_promo = on_promo[partner_positions] | np.repeat(
                on_promo[positions], suffix_sizes
            )
            promo_counts = np.bincount(
                inverse[either_on_promo], minlength=len(partners)
            )
            item = np.full(len(partners), item_codes[positions[0]])
            pair_counts.append([item, partners, np.bincount(inverse), promo_counts])
        items, partners, basket_counts, promo_counts = np.concatenate(
            pair_counts, axis=1
        )
        return pa.record_batch(
            [
                encoded.dictionary.take(items),
                encoded.dictionary.take(partners),
                basket_counts,
                promo_counts,
            ],
            names=["item", "partner", "baskets", "promo_baskets"],
        )

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, item_count = [], 0
        for batch in batches:
            buffer.append(batch["items"])
            item_count += len(batch["items"].values)
            if item_count >= chunk_size:
                yield count_chunk_pairs(pa.concat_arrays(buffer))
                buffer, item_count = [], 0
        if buffer:
            yield count_chunk_pairs(pa.concat_arrays(buffer))

    return count_pairs


def _frequent_pairs(baskets: DataFrame, min_baskets: int, chunk_size: int) -> DataFrame:
    """Return ordered (``item``, ``partner``) pairs found in at least ``min_baskets`` baskets.

    Baskets are neither exploded into pairs nor shuffled. Each task pre-aggregates its pairs and
    shuffles only the partial counts, whose size is bounded by the product catalog.
    """
    candidate_ids = F.filter("items", lambda item: item["scans"] >= min_baskets)[
        "item_id"
    ]
    flagged_items = F.transform(
        candidate_ids,
        lambda item: F.struct(
            item.alias("id"), F.array_contains("offer", item).alias("offered")
        ),
    )
    return (
        baskets.where(F.size(candidate_ids) > 1)
        .select(flagged_items.alias("items"))
        .mapInArrow(
            _make_pair_counter(chunk_size),
            "item string, partner string, baskets long, promo_baskets long",
        )
        .groupBy("item", "partner")
        .agg(
            F.sum("baskets").alias("baskets"),
            F.sum("promo_baskets").alias("promo_baskets"),
        )
        .where(F.col("baskets") >= min_baskets)
    )


def item_pairs(
    sales: DataFrame,
    lines: DataFrame,
    min_baskets: int = MIN_BASKETS,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = _baskets(sales, lines, min_baskets)
    item_counts = (
        baskets.select(F.explode("items.item_id").alias("item_id"))
        .groupBy("item_id")
        .count()
    )
    pairs = _frequent_pairs(baskets, min_baskets, chunk_size).select(
        F.least("item", "partner").alias("item_a"),
        F.greatest("item", "partner").alias("item_b"),
        "baskets",
        "promo_baskets",
    )
    count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.join(item_counts.toDF("item_a", "baskets_a"), "item_a")
        .join(item_counts.toDF("item_b", "baskets_b"), "item_b")
        .select(*pairs.columns, "baskets_a", "baskets_b")
        .withColumn("lift", F.col("baskets") * float(baskets.count()) / count_product)
    )


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Explode ``options``, appending each item to ``prefix`` and keeping only later options."""
    return projected_baskets.select(
        "*", F.posexplode("options").alias("place", "item")
    ).select(
        F.concat("prefix", F.array("item")).alias("prefix"),
        F.slice("options", F.col("place") + 2, F.size("options")).alias("options"),
    )


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Materialize same-size frequent itemsets by ``prefix``, with last items in ``endings``."""
    suffixes = F.collect_list(F.struct("partner", "baskets")).alias("endings")
    return materialize(itemsets.groupBy("prefix").agg(suffixes), "frequent_sets")


def frequent_itemsets(
    sales: DataFrame,
    lines: DataFrame,
    min_support: float = 0.001,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return itemsets of two or more items that meet both ``min_support`` and ``min_baskets``.

    Itemsets grow from the frequent pairs by one item per pass, as in Apriori: each candidate joins
    two frequent itemsets that differ only in their last item. ``projected_baskets`` has one row per
    basket and extendable prefix, and is pruned on every pass.
    """
    baskets = _baskets(sales, lines, min_baskets)
    total_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    pairs = _frequent_pairs(baskets, min_count, CHUNK_SIZE)
    levels = [_group_by_prefix(pairs.withColumn("prefix", F.array("item")))]
    projected_baskets = baskets.select(
        F.array().alias("prefix"), F.col("items.item_id").alias("options")
    )
    while not (
        extendable_prefixes := levels[-1].where(F.size("endings") > 1)
    ).isEmpty():
        projected_baskets = materialize(
            _extend_prefixes(projected_baskets)
            .join(extendable_prefixes, "prefix")
            .select(
                "prefix",
                F.array_intersect("options", "endings.partner").alias("options"),
            )
            .where(F.size("options") > 1),
            "holders",
        )
        candidate_counts = (
            _extend_prefixes(projected_baskets)
            .select("prefix", F.explode("options").alias("partner"))
            .groupBy("prefix", "partner")
            .agg(F.count("*").alias("baskets"))
        )
        levels.append(
            _group_by_prefix(candidate_counts.where(F.col("baskets") >= min_count))
        )
    return (
        union_all(levels)
        .select("prefix", F.inline("endings"))
        .select(
            F.sort_array(F.concat("prefix", F.array("partner"))).alias("item_ids"),
            (F.size("prefix") + 1).alias("set_size"),
            "baskets",
            F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
        )
    )
