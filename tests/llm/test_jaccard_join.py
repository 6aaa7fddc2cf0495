import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from rosterfold.llm.groups import TILE_MEMBERS, map_groups
from rosterfold.llm.jaccard_join import JaccardJoin
from rosterfold.llm.voronoi import NUM_PIVOTS, MetricJoin, join_regions
from tests.build import df_from_tuples
from tests.compare import rows
from tests.llm import corpus

THREE_QUARTERS = Fraction(3, 4)


def shingles(text: str | None, length: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    count = max(len(words) - length + 1, min(len(words), 1))
    return frozenset(tuple(words[i : i + length]) for i in range(count))


def brute_force_links(sets: list, threshold: Fraction) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return {
        (j, i) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    }


def label_connected_components(num_nodes: int, links) -> list[int]:
    labels = list(range(num_nodes))
    for pair in links:
        low, high = sorted(labels[node] for node in pair)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def make_mutated_sets(seed: int, count: int) -> list[set[int]]:
    """Generate sets by slightly mutating earlier ones, to cover the full range of distances."""
    rng = random.Random(seed)
    sets = [set(range(20)), set(range(100, 130))]
    while len(sets) < count:
        mutated = corpus.apply_random_edits(
            rng, rng.choice(sets), rng.randrange(9), range(1000)
        )
        sets.append(set(mutated))
    return sets


def near_copies(seed: int) -> list:
    rng = random.Random(seed)
    template = corpus.random_words(rng, 60)
    edit_words = corpus.random_words(rng, 500)
    word_lists = [corpus.random_words(rng, n) for n in (3, 8, 12, 30, 66, 70, 130, 400)]
    word_lists += [
        template + corpus.random_words(rng, rng.randrange(25)) for _ in range(40)
    ]
    word_lists += [corpus.random_words(rng, 40, vocabulary=2) for _ in range(20)]
    while len(word_lists) < 220:
        word_lists.append(
            corpus.apply_random_edits(
                rng, rng.choice(word_lists), rng.randrange(4), edit_words
            )
        )
    texts = [rng.choice([str.upper, str])(" ".join(words)) for words in word_lists]
    return [*texts, *corpus.EDGE_CASE_TEXTS, "", "A", "a b c", "a b b c", "É", "é"]


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (50, 75, 90, 100)]
)
def test_in_memory_region_join_matches_brute_force(threshold):
    sets = make_mutated_sets(11, 400)
    expected = brute_force_links(sets, threshold)

    def find_links(host_mask: np.ndarray, every_link: bool) -> set:
        join = MetricJoin(threshold, every_link)
        pairs = join.join_region(np.arange(400), host_mask, pa.array(map(sorted, sets)))
        return {(max(pair), min(pair)) for pair in pairs.tolist() if pair[0] != pair[1]}

    full_mask = np.ones(400, bool)
    partial_mask = np.arange(400) % 3 == 0
    assert find_links(full_mask, True) == expected
    assert find_links(partial_mask, True) == {
        (a, b) for a, b in expected if partial_mask[a] or partial_mask[b]
    }
    assert label_connected_components(
        400, find_links(full_mask, False)
    ) == label_connected_components(400, expected)


def link_single_region(spark, sets: list, every_link: bool) -> list[tuple]:
    sets_df = df_from_tuples(
        spark, "node long, elements array<long>", list(enumerate(map(sorted, sets)))
    )
    region_df = sets_df.selectExpr("0L AS region", "node", "true AS host")
    links_df = join_regions(region_df, sets_df, MetricJoin(THREE_QUARTERS, every_link))
    return list(map(tuple, links_df.collect()))


def test_oversized_region_is_split_across_tasks_without_losing_links(spark, configure):
    configure({TILE_MEMBERS: 20})
    sets = make_mutated_sets(12, 400)
    expected = brute_force_links(sets, THREE_QUARTERS)
    assert set(link_single_region(spark, sets, every_link=True)) == expected
    spanning_links = link_single_region(spark, sets, every_link=False)
    assert label_connected_components(
        400, spanning_links
    ) == label_connected_components(400, expected)


def test_near_duplicate_cluster_produces_linear_number_of_links(spark):
    sets = [{*range(30), 100 + i} for i in range(1500)]
    links = link_single_region(spark, sets, every_link=False)
    assert len(links) <= NUM_PIVOTS * len(sets)
    assert set(label_connected_components(len(sets), links)) == {0}


@pytest.mark.parametrize(
    "join, tile", [(JaccardJoin(), 12), (JaccardJoin(Fraction(2, 5), 2), 128)]
)
def test_components_match_brute_force(spark, configure, join, tile):
    configure({TILE_MEMBERS: tile})
    texts = near_copies(tile)
    sets = [shingles(text, join.shingle_words) for text in texts]
    result = rows(join.components(corpus.make_documents(spark, texts)).sort("doc_id"))
    assert [row["n_shingles"] for row in result] == list(map(len, sets))
    expected = label_connected_components(
        len(sets), brute_force_links(sets, join.threshold)
    )
    assert [row["component_id"] for row in result] == expected


def test_copies_linked_only_through_original_avoid_all_pairs_comparison(spark):
    rng = random.Random(20)
    original = corpus.random_words(rng, 150)
    edit_words = corpus.random_words(rng, 50)
    copies = [
        corpus.apply_random_edits(rng, original, 3, edit_words) for _ in range(3000)
    ]
    input_df = corpus.make_documents(
        spark, [" ".join(words) for words in [*copies, original]]
    )
    row_counts = []

    def map_groups_spy(members_df, *args):
        row_counts.append(members_df.count())
        return map_groups(members_df, *args)

    with mock.patch("rosterfold.llm.voronoi.map_groups", map_groups_spy):
        assert {
            row["component_id"] for row in rows(JaccardJoin().components(input_df))
        } == {0}
    assert sum(row_counts) < 3 * len(copies)


def test_pairs_returns_all_links_and_node_membership(spark):
    # The last two texts have a Jaccard similarity of exactly 3/4.
    texts = [*near_copies(13), "k l m n o p q", "k l m n o p q r"]
    sets = list(map(shingles, texts))
    links_df, members_df = JaccardJoin().pairs(corpus.make_documents(spark, texts))
    nodes = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert dict(members_df.collect()) == dict(enumerate(nodes))
    expected = [
        (a, b)
        for a, b in brute_force_links(sets, THREE_QUARTERS)
        if a in nodes and b in nodes
    ]
    assert sorted(map(tuple, links_df.collect())) == sorted(expected)
    assert (len(texts) - 1, len(texts) - 2) in expected


def test_drops_near_duplicates_with_long_texts_null_ids_and_duplicate_rows(spark):
    rng = random.Random(14)
    prefix, suffix_a, suffix_b = (
        " ".join(corpus.random_words(rng, 100_000)) for _ in range(3)
    )
    texts = [
        f"{prefix} {suffix_a}",
        f"{prefix} {suffix_a} more",
        f"{prefix} {suffix_b}",
        "x",
        "X",
        "y",
        "y",
        "z",
    ]
    input_df = corpus.make_documents(
        spark, [*texts, None, None], [2, 1, 3, None, 4, 5, 5, None, 6, 7]
    )
    result = rows(
        JaccardJoin().drop_near_copies(corpus.with_clashing_columns(input_df))
    )
    assert Counter(row["doc_id"] for row in result) == Counter([1, 3, 4, 5, None, 6, 7])
    corpus.assert_keeps_clashing_columns(result)
