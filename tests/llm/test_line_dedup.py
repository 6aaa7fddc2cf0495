import random
from collections import Counter
from functools import cache
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from rosterfold.llm import edit_join
from rosterfold.llm.arrays import flatten_code_points
from rosterfold.llm.edit_distance import banded_distances
from rosterfold.llm.edit_join import (
    SEGMENT_LINES,
    EditTolerance,
    signatures,
    similar_lines,
)
from rosterfold.llm.groups import TILE_MEMBERS
from rosterfold.llm.line_dedup import remove_repeated_lines
from tests.build import df_from_tuples
from tests.compare import rows
from tests.llm import corpus

ALPHABET = list("abé東 ")


@cache
def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def are_similar(left: str, right: str, tolerance: EditTolerance) -> bool:
    max_distance = min(
        min(len(left), len(right)) // tolerance.characters_per_edit, tolerance.max_edits
    )
    return (
        abs(len(left) - len(right)) <= max_distance
        and levenshtein(left, right) <= max_distance
    )


def mutate_line(rng: random.Random, line: str, num_edits: int) -> str:
    return "".join(corpus.apply_random_edits(rng, line, num_edits, ALPHABET))


def make_line_clusters(seed: int, cluster_size: int) -> list[str]:
    rng = random.Random(seed)
    base_lines = [
        "".join(rng.choices(ALPHABET, k=n)) for n in (2, 9, 12, 20, 29, 32, 47, 64)
    ]
    base_lines += ["a" * 40, "ab" * 18]
    return [
        mutate_line(rng, base, rng.randrange(5))
        for base in base_lines
        for _ in range(cluster_size)
    ]


@pytest.mark.parametrize("limit", [0, 1, 3, 8, 31])
def test_banded_distances_match_full_levenshtein(limit):
    lines = ["", "", *make_line_clusters(limit, 7)]
    left, right = np.array(list(combinations(range(len(lines)), 2))).T
    expected = [
        min(levenshtein(lines[a], lines[b]), limit + 1) for a, b in zip(left, right)
    ]
    distances = banded_distances(
        *flatten_code_points(pa.array(lines)), left, right, limit
    )
    assert distances.tolist() == expected


@pytest.mark.parametrize(
    "tolerance",
    [EditTolerance(), EditTolerance(0), EditTolerance(2, 2), EditTolerance(6, 3)],
)
def test_line_always_probes_an_indexed_segment_of_a_similar_shorter_line(tolerance):
    rng = random.Random(7)
    for _ in range(600):
        line = "".join(
            chr(rng.randrange(0x100, 0x900)) for _ in range(rng.randrange(70))
        )
        pair = sorted(
            [line, mutate_line(rng, line, int(tolerance.edits(len(line))))], key=len
        )
        if are_similar(*pair, tolerance):
            line_indices, buckets, is_indexed = signatures(pa.array(pair), tolerance)
            assert set(buckets[(line_indices == 0) & is_indexed]) & set(
                buckets[line_indices == 1]
            )


@pytest.fixture(params=["plain", "tiled", "refined"])
def strategy(request, configure, monkeypatch):
    """Run each join strategy, forcing the large-bucket code paths on small inputs."""
    if request.param != "plain":
        configure({TILE_MEMBERS: 3})
    if request.param == "refined":
        configure({SEGMENT_LINES: 4})
        monkeypatch.setattr(edit_join, "_cost", mock.Mock(side_effect=[1, 0]))


def test_similar_lines_returns_each_pair_exactly_once(spark, strategy):
    lines = list(enumerate(make_line_clusters(8, 15) + [""] * 6))
    expected = [
        (j, i, levenshtein(a, b))
        for (i, a), (j, b) in combinations(lines, 2)
        if are_similar(a, b, EditTolerance())
    ]
    pairs_df = similar_lines(df_from_tuples(spark, "id long, text string", lines))
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_remove_repeated_lines_matches_brute_force(spark, strategy):
    rng = random.Random(9)
    line_pool = [
        *make_line_clusters(8, 15),
        "",
        " \t",
        *(" ".join(corpus.random_words(rng, 5)) for _ in range(40)),
    ]
    texts = corpus.EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(line_pool, k=5)) for _ in range(50)
    ]
    result = rows(
        remove_repeated_lines(corpus.make_documents(spark, texts)).sort("doc_id")
    )

    seen_lines = set()
    for row, text in zip(result, texts, strict=True):
        lines, removed_indices = (text or "").split("\n"), []
        for index, line in enumerate(lines):
            if line.strip(" \t\r\x0b\x0c"):
                removed_indices += [index] * any(
                    are_similar(line, seen, EditTolerance()) for seen in seen_lines
                )
                seen_lines.add(line)
        expected_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        assert (row["n_lines"], row["removed_lines"]) == (len(lines), removed_indices)
        assert row["text"] == (None if text is None else expected_text)


@pytest.mark.parametrize(
    "varying, expected", [(30, 0), (1, 4999)], ids=["template", "near_copies"]
)
def test_lines_with_shared_boilerplate_avoid_all_pairs_comparison(
    spark, varying, expected
):
    rng = random.Random(19)

    def make_line(index: int) -> str:
        author_chars = [chr(0x4E00 + index), *rng.choices("abcdefghij", k=varying - 1)]
        return f"This entry was posted by {''.join(author_chars)} and has been filed under general news."

    lines_df = df_from_tuples(
        spark, "id long, text string", [(n, make_line(n)) for n in range(5000)]
    )
    with mock.patch.object(
        edit_join, "map_groups", wraps=edit_join.map_groups
    ) as map_groups_spy:
        assert edit_join.lines_with_predecessor(lines_df).count() == expected
    assert (
        sum(call.args[0].count() for call in map_groups_spy.call_args_list) < 10 * 5000
    )


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = " ".join(corpus.random_words(random.Random(10), 8_000))
    texts = [long_line, f"x{long_line}yz", f"four{long_line}", "again\n" * 50_000]
    result = rows(
        remove_repeated_lines(corpus.make_documents(spark, texts)).sort("doc_id")
    )
    assert [row["text"] for row in result] == [
        long_line,
        "",
        f"four{long_line}",
        "again\n",
    ]


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    texts = ["a\nb", "b\nc", "a\nd", "e\nc", "e\nc"]
    ids = [None, 1, 1, 2, 2]
    input_df = corpus.with_clashing_columns(corpus.make_documents(spark, texts, ids))
    result = rows(remove_repeated_lines(input_df))
    assert Counter(row["text"] for row in result) == Counter(
        ["a\nb", "c", "d", "e", "e"]
    )
    corpus.assert_keeps_clashing_columns(result)
