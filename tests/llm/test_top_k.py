import math
import random

import numpy as np
import pytest

from rosterfold.llm import top_k
from tests.build import df_from_tuples
from tests.compare import rows
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    def saturating_dot(left, right):
        return max(-(2**63), min(sum(a * b for a, b in zip(left, right)), 2**63 - 1))

    def rank_candidates(query_id, query):
        return sorted(
            (-saturating_dot(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )

    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            rank_candidates(query_id, query)[:k], 1
        )
    )


def run_top_k_search(spark, queries: list, candidates: list, k: int) -> list[tuple]:
    input_dfs = (
        corpus.with_clashing_columns(df_from_tuples(spark, VECTOR_SCHEMA, data))
        for data in (queries, candidates)
    )
    return sorted(map(tuple, top_k.search(*input_dfs, k).collect()))


@pytest.mark.parametrize("block", [2**21, 2**10])
def test_matches_brute_force(spark, configure, block):
    configure({top_k.BLOCK_COMPONENTS: block})
    rng = random.Random(3)
    vectors = [
        [rng.randint(-bound, bound) for _ in range(45)] for bound in [1, 900] * 150
    ]
    vectors += [vectors[1]] * 150 + [[0] * 45, [], [7, -7], [5] * 45]
    candidates = list(enumerate(vectors, -3))
    queries = candidates[::15] + candidates[-4:-1]
    queries = list(dict(queries).items())
    assert run_top_k_search(spark, queries, candidates, 10) == brute_force_top_k(
        queries, candidates, 10
    )


def test_large_scores_are_exact_or_saturate_on_overflow(spark):
    large = 2**30
    vectors = [
        [large, 1],
        [large, 2],
        [large, 3],
        [2**62, 0],
        [-(2**62), 0],
        [-(2**61), 0],
        [0, 1],
    ]
    input_rows = list(enumerate(vectors))
    for k in (2, 5, 10):
        assert run_top_k_search(spark, input_rows, input_rows, k) == brute_force_top_k(
            input_rows, input_rows, k
        )


def test_handles_null_and_duplicate_rows(spark):
    input_rows = [
        (1, [1]),
        (1, [1]),
        (2, [3]),
        (2, [3]),
        (None, [9]),
        (3, None),
        (4, [9, None]),
    ]
    assert run_top_k_search(spark, input_rows[:2] + input_rows[4:], input_rows, 5) == [
        (1, 1, 2, 3),
        (1, 2, 2, 3),
    ]
    assert (
        run_top_k_search(spark, [], input_rows, 5)
        == run_top_k_search(spark, input_rows, [], 5)
        == []
    )


def test_quantization_floors_values_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    input_df = df_from_tuples(
        spark, "vec_id long, embedding array<float>", list(enumerate(embeddings))
    )
    assert [row["vector"] for row in rows(top_k.quantize_embeddings(input_df))] == [
        [512, -1],
        [],
    ]


def test_bounds_tighten_from_coarse_to_fine_and_prune_candidates():
    steps = np.random.default_rng(4).integers(-20, 21, (2000, 64))
    vectors = steps.cumsum(axis=1)
    summaries = [
        top_k.summarize_segments(vectors, length) for length in top_k.SEGMENT_LENGTHS
    ]
    distances = [
        np.linalg.norm(level - level[0], axis=1) for level in [*summaries, vectors]
    ]
    assert (np.diff(distances, axis=0) > -1e-6).all()
    unpruned = top_k.CandidateBlock(vectors).survivors(vectors[0], np.arange(2000), 10)
    assert (
        set(np.argsort(vectors @ vectors[0])[-10:]) <= set(unpruned)
        and len(unpruned) < 40
    )
