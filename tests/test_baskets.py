"""Check item pairs and frequent itemsets against brute-force results."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import (
    assert_matches_definition,
    line,
    receipt,
    rows,
    run_sql,
    sources,
)
from tillroll.definitions import render_definition
from tillroll.operators.baskets.affinity import frequent_itemsets, item_pairs
from tillroll.operators.baskets.queries import frequent_basket_itemsets
from tillroll.operators.sales.valid import valid_sales
from tillroll.sources.tables import load_parquet_sources


def test_frequent_itemsets_match_brute_force_search(spark, data_dir):
    baskets_by_item = defaultdict(set)
    for basket, item, _ in rows(
        run_sql(data_dir, render_definition("basket_contents"))
    ):
        baskets_by_item[item].add(basket)
    baskets = set().union(*baskets_by_item.values())
    min_support_count = max(5, math.ceil(len(baskets) / 1000))

    def mine_itemsets(prefix, prefix_baskets):
        for item in sorted(baskets_by_item):
            matching_baskets = prefix_baskets & baskets_by_item[item]
            if (not prefix or item > prefix[-1]) and len(
                matching_baskets
            ) >= min_support_count:
                itemset = [*prefix, item]
                if prefix:
                    yield itemset, len(itemset), len(matching_baskets), len(
                        matching_baskets
                    ) / len(baskets)
                yield from mine_itemsets(itemset, matching_baskets)

    assert rows(frequent_basket_itemsets(spark, data_dir)) == list(
        mine_itemsets([], baskets)
    )


@pytest.mark.parametrize("chunk_size", [7, 120])
def test_pair_counts_are_independent_of_chunk_size(spark, awkward_dir, chunk_size):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    data = load_parquet_sources(session, awkward_dir)
    pairs = item_pairs(valid_sales(data.receipts), data.lines, chunk_size=chunk_size)
    assert_matches_definition(pairs, awkward_dir, "basket_item_pairs")


def test_item_pairs_does_not_truncate_large_baskets(spark):
    items = [f"I{i:03d}" for i in range(300)]
    orders = {f"T{i}": items[i:] for i in range(5)}
    data = sources(
        spark,
        pos_transactions=[receipt(transaction_id=order_id) for order_id in orders],
        transaction_items=[
            line(order_id, item)
            for order_id, order_items in orders.items()
            for item in order_items
        ],
    )
    pairs = item_pairs(data.receipts, data.lines)
    assert rows(pairs, "item_a", "item_b") == list(combinations(items[4:], 2))


def test_frequent_itemsets_handles_basket_containing_every_item(spark):
    items = [f"I{i:04d}" for i in range(3000)]
    orders = {f"{item}-{i}": [item] for item in items for i in range(4)}
    orders |= {f"bundle-{i}": items[:5] for i in range(4)} | {"everything": items}
    data = sources(
        spark,
        pos_transactions=[receipt(transaction_id=order_id) for order_id in orders],
        transaction_items=[
            line(order_id, item)
            for order_id, order_items in orders.items()
            for item in order_items
        ],
    )
    expected_itemsets = [
        list(subset) for size in range(2, 6) for subset in combinations(items[:5], size)
    ]
    itemsets_df = frequent_itemsets(data.receipts, data.lines, min_support=0)
    assert rows(itemsets_df, "item_ids", "baskets") == [
        (itemset, 5) for itemset in sorted(expected_itemsets)
    ]
