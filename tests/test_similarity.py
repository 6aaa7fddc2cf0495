import random
import string
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import functions as F

from rosterfold.functions.trigrams import name_key
from rosterfold.operators import joins, similarity
from rosterfold.operators.similarity import NameIndex
from rosterfold.runtime.limits import MAX_NAMES_PER_SIGNATURE
from tests import plain
from tests.awkward import NAMES
from tests.build import df_from_tuples


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 8)))


def random_name_variant(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(0, 2 + len(name) // 15)):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", " ", "e", " b "])
            + name[pos + rng.randrange(2) :]
        )
    return name


def create_name_keys_df(spark, names: list[tuple[str, str]]):
    names_df = df_from_tuples(spark, "team string, name string", names)
    return names_df.select("team", name_key(F.col("name")).alias("name_key"))


@pytest.fixture(scope="module")
def sides(spark):
    """Return both join inputs and their trigram overlaps, computed by brute force.

    Misspelled variants of synthetic names of 1 to 60 words put many pairs near any threshold.
    """
    rng = random.Random(0)
    word_counts = [1, 2, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 12, 60] * 2
    base_names = [
        " ".join(random_word(rng) for _ in range(num_words))
        for num_words in word_counts
    ]

    def make_join_input():
        names = [
            *NAMES,
            *(random_name_variant(rng, name) for name in base_names for _ in range(16)),
        ]
        return create_name_keys_df(
            spark, [(rng.choice("aaab"), name) for name in names]
        )

    left_df = make_join_input()
    right_df = make_join_input()
    left_trigrams, right_trigrams = (
        {tuple(row): plain.trigrams(row.name_key) for row in df.collect()}
        for df in (left_df, right_df)
    )
    pairs = [
        (left_team, left_key, right_key, len(a & b), len(a | b))
        for (left_team, left_key), a in left_trigrams.items()
        for (right_team, right_key), b in right_trigrams.items()
        if left_team == right_team and a & b
    ]
    return left_df, right_df, pairs


@pytest.mark.parametrize(
    ("threshold", "max_names"),
    [
        *(
            (ratio, MAX_NAMES_PER_SIGNATURE.default)
            for ratio in ("1/10", "1/2", "3/5", "3/4", "4/5", "1")
        ),
        *((ratio, 0) for ratio in ("3/4", "4/5", "9/10")),
        ("4/5", 9),
    ],
)
def test_similarity_join_returns_exactly_the_pairs_meeting_threshold(
    sides, configure, threshold, max_names
):
    configure({MAX_NAMES_PER_SIGNATURE: max_names})
    left_df, right_df, pairs = sides
    result_df = NameIndex.of(right_df, Fraction(threshold), ["team"]).similar(left_df)
    expected = [pair for pair in pairs if Fraction(*pair[3:]) >= Fraction(threshold)]
    assert len(expected) > 20
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


@pytest.mark.parametrize(
    ("threshold", "max_names", "share"),
    [("1/2", 0, 0.02), ("4/5", 10**6, 0.05), ("4/5", 0, 0.001)],
)
def test_dissimilar_names_rarely_collide_despite_common_word(
    spark, configure, threshold, max_names, share
):
    configure({MAX_NAMES_PER_SIGNATURE: max_names})
    rng = random.Random(1)

    def random_long_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    names = [
        ("a", f"{random_long_word() if n % 3 else 'maria'} {random_long_word()}")
        for n in range(1500)
    ]
    signatures_df = NameIndex.of(
        create_name_keys_df(spark, names), Fraction(threshold), ["team"]
    ).signatures
    collisions = (
        signatures_df.groupBy("signature")
        .count()
        .selectExpr("sum(count * (count - 1))")
        .first()[0]
    )
    assert collisions < share * len(names) ** 2


def test_names_sharing_two_words_use_refined_signatures_and_salted_join(spark):
    rng = random.Random(2)

    def make_join_input():
        suffixes = (
            "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(20_000)
        )
        return create_name_keys_df(
            spark, [("a", f"Christopher Montgomery {suffix}") for suffix in suffixes]
        )

    with mock.patch.object(
        similarity, "salted_join", wraps=similarity.salted_join
    ) as join_spy:
        similarity.find_similar_keys(
            make_join_input(), make_join_input(), Fraction(4, 5), ["team"]
        )
    left_df, right_df = (df.select("signature") for df in join_spy.call_args.args[:2])
    assert left_df.join(right_df, "signature").count() < 0.005 * 20_000**2


def test_threshold_must_be_positive(sides):
    with pytest.raises(ValueError, match="threshold"):
        NameIndex.of(sides[0], Fraction(0))


@pytest.mark.parametrize("threshold", ["1/2", "3/5", "4/5"])
def test_small_block_has_one_signature_per_name(spark, threshold):
    rng = random.Random(3)
    teams = ["small"] * 50 + ["large"] * 300
    names_df = create_name_keys_df(
        spark,
        [
            (team, f"{random_word(rng)} {random_word(rng)} {random_word(rng)}")
            for team in teams
        ],
    )
    signatures_df = NameIndex.of(names_df, Fraction(threshold), ["team"]).signatures
    counts = dict(signatures_df.groupBy("team").count().collect())
    assert counts["small"] == 50
    assert counts["large"] > 300


def test_signature_shared_by_hundreds_of_names_is_not_replicated(spark):
    rng = random.Random(4)
    names = ("".join(rng.choices("abc", k=12)) for _ in range(1500))
    names_df = create_name_keys_df(spark, [("a", name) for name in names])
    index = NameIndex.of(names_df, Fraction(1, 2), ["team"])
    assert (
        not index.signatures.groupBy("signature").count().where("count > 200").isEmpty()
    )
    with mock.patch.object(joins, "lookup", wraps=joins.lookup) as lookup_spy:
        index.similar(names_df)
    assert lookup_spy.call_args.args[1].count() == index.signatures.count()
