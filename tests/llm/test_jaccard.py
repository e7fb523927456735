import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from windrow.llm import jaccard
from windrow.llm.components import connected_components
from windrow.llm.jaccard import drop_near_duplicates, with_similarity_groups
from windrow.llm.signature_tree import build_tree, link_sets, find_similar_node_pairs
from windrow.operators import skew

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def generate_near_duplicates() -> list[tuple]:
    """Generate a large near-duplicate group, a chain of cumulative edits, small groups, and texts sharing a prefix."""
    rng = random.Random(1)
    base = generate_text(rng, 120)
    prefix = generate_text(rng, 30)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(150)),
        *chain,
        *[base] * 20,
    ]
    texts += [f"{prefix} {generate_text(rng, rng.randint(1, 12))}" for _ in range(40)]
    for text in [generate_text(rng, rng.randint(5, 200)) for _ in range(30)]:
        texts += [text, apply_random_edits(rng, text, rng.randint(1, 4))]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "threshold, width, tile_shingles",
    [("0.8", 5, 1 << 18), ("0.8", 5, 6000), ("0.5", 2, 9000)],
)
def test_groups_and_links_match_brute_force(spark, threshold, width, tile_shingles):
    rows = generate_near_duplicates()
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = with_similarity_groups(
        docs_df,
        threshold=float(threshold),
        shingle_words=width,
        tile_shingles=tile_shingles,
    )
    assert_same_rows(
        result_df.select(COLUMNS), brute_force.similarity_groups(rows, threshold, width)
    )


def test_links_match_brute_force_when_groups_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(skew, "_MIN_HOT_ROWS", 1)
    rows = generate_near_duplicates()
    result_df = with_similarity_groups(
        create_documents_df(spark, rows), tile_shingles=6000
    )
    assert_same_rows(
        result_df.select(COLUMNS), brute_force.similarity_groups(rows, "0.8", 5)
    )


def test_links_large_near_duplicate_group_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*args):
        raise AssertionError("two tiles were compared")

    monkeypatch.setattr(jaccard, "link_sets", fail_if_called)
    words = [f"w{i}" for i in range(150)]
    rows = [
        (i, " ".join([*words[: i % 150], f"own{i}", *words[i % 150 + 1 :]]))
        for i in range(3000)
    ]
    counts_df = (
        with_similarity_groups(create_documents_df(spark, rows))
        .groupBy(*COLUMNS[1:])
        .count()
    )
    assert_same_rows(counts_df, [(146, 0, 2999, 3000)])


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:12])), (3, " ".join(words[3:]))]
    result_df = with_similarity_groups(create_documents_df(spark, rows))
    assert_same_rows(
        result_df.select(COLUMNS), [(1, 10, 1, 1), (2, 8, 1, 1), (3, 7, 3, 0)]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(2), 80)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, ""),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, f"{text} more"), (7, None), (8, ""), (None, "alone")],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_same_rows(
        with_similarity_groups(create_documents_df(spark, rows)).select(COLUMNS),
        [(1, 0, 1, 0)] * len(rows),
    )


@pytest.mark.parametrize("seed", range(20))
def test_tree_traversal_finds_all_similar_pairs(seed):
    rng = random.Random(seed)
    base_sets = [set(rng.sample(range(300), 40)) for _ in range(3)]
    changes = [
        rng.sample(range(300), rng.randint(0, seed % 9))
        for _ in range(rng.randint(2, 90))
    ]
    sets = [rng.choice(base_sets) ^ set(change) for change in changes]
    sizes = np.array([len(s) for s in sets])
    weights = np.array([rng.randint(1, 3) for _ in sets])
    tiles = np.array_split(np.arange(len(sets)), 1 + seed % 2)
    link_counts, groups = link_sets(
        np.concatenate([*map(list, sets)]), sizes, sizes, weights, tiles, Fraction(4, 5)
    )

    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for b in sets] for a in sets]
    )
    tile_ids = (
        np.arange(len(sets))
        if len(tiles) == 1
        else np.isin(np.arange(len(sets)), tiles[0])
    )
    adjacency &= tile_ids[:, None] != tile_ids
    assert link_counts.tolist() == (adjacency @ weights).tolist()
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(len(sets), dtype=bool), len(sets)
    )
    assert (reachable == (groups[:, None] == groups)).all()


def test_whole_subtrees_are_pruned_or_accepted_without_visiting_their_leaves():
    bitmaps = np.repeat(np.array([[0x00FF], [0xFF00]], np.uint64), 16, axis=0)
    tree = build_tree(bitmaps, np.full(32, 8), np.ones(32, np.int64), capacity=32)
    [(height, left_nodes, right_nodes)] = find_similar_node_pairs(
        tree, tree, Fraction(4, 5)
    )
    assert (height, left_nodes.tolist(), right_nodes.tolist()) == (2, [0, 1], [0, 1])


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((node, 500) for node in range(200, 300)),
        (700, 700),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 300), 500]),
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "one BIGINT, other BIGINT")),
        expected,
    )
