"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted,
    documents,
    create_df,
    random_text,
)
from tillroll.llm import confirmation, queries
from tillroll.llm.chosen_paths import ChosenPathForest
from tillroll.llm.components import EDGE_SCHEMA, connected_components
from tillroll.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def apply_word_edits(text: str, edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def reference_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_near_duplicates(texts: list, config: SimilarityConfig) -> list[dict]:
    shingle_sets = []
    k = config.words
    threshold = Fraction(str(config.similarity))
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - k + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + k]) for start in starts})
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": root,
            "kept": i == root,
        }
        for i, root in enumerate(reference_component_roots(len(shingle_sets), edges))
    ]


def test_matches_brute_force_on_edge_case_long_and_borderline_texts(spark):
    words = [f"w{i}" for i in range(104)]
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    texts = [
        " ".join(words),
        at_threshold,
        below_threshold,
        "THE  same\ntwice",
        "\u00c9 a",
        "\u00e9 a",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        None,
        "",
        LONG_TEXTS[0],
        apply_word_edits(LONG_TEXTS[0], 500, 1),
    ]
    docs = documents(spark, texts, "id", "kept", "row_key", "signature", "group")
    actual = collect_sorted(find_near_duplicates(docs))
    assert actual == brute_force_near_duplicates(texts, SimilarityConfig())
    assert [row["component_id"] for row in actual[:3]] == [0, 0, 2]


def test_matches_brute_force_on_large_clusters_chains_and_boilerplate(spark):
    base = random_text(1, 150)
    footer = random_text(2, 120)
    texts = [apply_word_edits(base, 1 + seed % 8, seed) for seed in range(200)] + [
        base
    ] * 100
    texts += [
        apply_word_edits(text, 1, seed + 1000) for seed, text in enumerate(texts[:40])
    ]
    texts += [f"{random_text(seed, 25)} {footer}" for seed in range(300, 400)]
    texts += [apply_word_edits(text, 1, seed) for seed, text in enumerate(texts[-10:])]
    texts.append(random_text(3, 150))
    for seed in range(60):
        texts.append(apply_word_edits(texts[-1], 3, seed))
    for seed in range(500, 600):
        texts += [
            random_text(seed, 160),
            apply_word_edits(random_text(seed, 160), 4, seed),
        ]
    random.Random(0).shuffle(texts)
    config = SimilarityConfig(
        words=3, similarity=0.85, leaf_size=8, block_shingles=5000
    )
    actual = collect_sorted(
        find_near_duplicates(documents(spark, texts).repartition(4), config)
    )
    assert actual == brute_force_near_duplicates(texts, config)


@pytest.fixture
def confirm(spark, monkeypatch):
    """Return a function that verifies the shingle sets of a single candidate group.

    It returns each set's component root (the smallest reachable id) and the number of rows sent
    to blocks for pairwise comparison.
    """
    compared_dfs = []
    original_compare = confirmation._compare
    monkeypatch.setattr(
        confirmation,
        "_compare",
        lambda df, *args: compared_dfs.append(df) or original_compare(df, *args),
    )

    def run(
        shingle_sets: list[list[int]], node_members: list[tuple[int, int]]
    ) -> tuple[list[int], int]:
        rows = [(0, set_id, shingles) for set_id, shingles in enumerate(shingle_sets)]
        shingles_df = create_df(
            spark, rows, "group long, id long, shingles array<long>"
        )
        node_sizes = Counter(node for node, _ in node_members)
        node_rows = [(node, set_id, node_sizes[node]) for node, set_id in node_members]
        nodes_df = create_df(spark, node_rows, "node long, id long, size long")
        edges_df = confirmation.verify_candidate_links(
            shingles_df, nodes_df, Fraction(4, 5), block_shingles=2000
        )
        roots = reference_component_roots(len(shingle_sets), edges_df.collect())
        return roots, sum(df.count() for df in compared_dfs)

    return run


def test_skips_pairwise_comparison_for_near_duplicates_and_singletons_in_large_group(
    confirm,
):
    near_duplicates = [[*range(100), -i] for i in range(1, 200)]
    singletons = [[*range(60), *range(1000 * i, 1000 * i + 40)] for i in range(1, 200)]
    # These would match a set containing only their shared shingles, but the group has no such set.
    singletons += [
        [*range(85), *range(-1000 * i, 15 - 1000 * i)] for i in range(1, 200)
    ]
    roots, n_compared = confirm(near_duplicates + singletons, [(0, 0)])
    assert roots == [0] * len(near_duplicates) + list(
        range(len(near_duplicates), len(near_duplicates + singletons))
    )
    assert n_compared == 0


def test_skips_pairwise_comparison_for_duplicates_of_multiple_versions(confirm):
    versions = [
        [*range(85), *range(100 * version, 100 * version + 15)] for version in (1, 2, 3)
    ]
    shingle_sets = [[*versions[i % 3], -1 - i] for i in range(600)]
    roots, n_compared = confirm(shingle_sets, [(i % 3, i) for i in range(600)])
    assert roots == [0, 1, 2] * 200
    assert n_compared == 0


def test_duplicate_pairs_far_from_group_centre_are_compared_only_with_each_other(
    confirm,
):
    near_duplicates = [[*range(100), -i] for i in range(1, 200)]
    passages = [range(1000 * i, 1000 * i + 20) for i in range(1, 200)]
    paired_sets = [
        [*range(80), *passage, -passage[position]]
        for passage in passages
        for position in (0, 1)
    ]
    roots, n_compared = confirm(near_duplicates + paired_sets, [(0, 0)])
    assert roots == [0] * len(near_duplicates) + [
        len(near_duplicates) + n - n % 2 for n in range(len(paired_sets))
    ]
    assert n_compared <= 2 * len(paired_sets)


def test_truncated_copies_are_not_shuffled_once_per_shingle(confirm):
    shingle_sets = [list(range(length)) for length in range(100, 200)]
    roots, n_compared = confirm(shingle_sets, [(0, 0)])
    n_blocks = sum(map(len, shingle_sets)) / 2000
    assert roots == [0] * len(shingle_sets)
    assert n_compared <= len(shingle_sets) * (n_blocks + 3)


@pytest.mark.parametrize("added_from", [10, 400])
def test_matches_brute_force_on_mutated_sets_near_threshold(confirm, added_from):
    rng = random.Random(added_from)
    shingle_sets = [set(range(50))]
    while len(shingle_sets) < 700:
        parent = rng.choice(
            [shingle_sets[0], shingle_sets[0], rng.choice(shingle_sets)]
        )
        removed = rng.sample(sorted(parent), rng.randint(2, 12))
        added = rng.sample(range(100, 100 + added_from), rng.randint(0, 8))
        shingle_sets.append(parent.difference(removed).union(added))
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    node_members = [(-node, 0) for node in range(1, 4)]
    node_members += [
        (node, set_id) for set_id in range(1, 700) for node in rng.sample(range(20), 2)
    ]
    roots, _ = confirm([list(shingles) for shingles in shingle_sets], node_members)
    assert roots == reference_component_roots(len(shingle_sets), edges)
    assert 100 < len(set(roots)) < 600


def test_handles_null_ids_and_duplicate_rows(spark):
    text_a, text_b, text_c = (random_text(seed, 100) for seed in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (9, text_a + " more"),
        (None, text_a),
        (None, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c), (3, None), (4, None)]
    docs = create_df(spark, rows, "doc_id long, text string").withColumn(
        "row_key", F.lit("mine")
    )
    actual = [tuple(row) for row in drop_near_duplicates(docs).collect()]
    expected = [(7, text_a), (None, text_b), (None, text_c), (3, None), (4, None)]
    assert sorted(actual, key=str) == sorted(
        ((*row, "mine") for row in expected), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathForest(0.8, 0.9).trees
        < ChosenPathForest(0.8, 0.9999).trees
        < ChosenPathForest(0.8, 0.9999, levels=6).trees
    )
    assert (ChosenPathForest(1.0).trees, ChosenPathForest(1.0).fewest_equal_tokens) == (
        1,
        128,
    )
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)


def test_connected_components_spanning_multiple_tasks(spark):
    node_ids = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(node_ids[:199], node_ids[1:200]),
        *((node_ids[200], leaf) for leaf in node_ids[201:400]),
    ]
    edges += [
        *zip(node_ids[400::2], node_ids[401::2]),
        (node_ids[0], node_ids[0]),
        edges[0],
    ]
    components_df = connected_components(
        create_df(spark, edges, EDGE_SCHEMA), edges_per_task=150
    )
    assert [
        row["root"] for row in collect_sorted(components_df, "id")
    ] == reference_component_roots(600, edges)


def test_query_matches_sql_definition(spark, sample_dir):
    result = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "near_duplicate_groups")
