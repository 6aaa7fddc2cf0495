"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.build import df_from_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's   they'll\tWE'VE \n\n x \r\ny\x0b\x0cz  ",
    "naïve Straße ΟΔΟΣ İstanbul e\u0301 東京 🙂🙂 ١٢٣",
    "no\u00a0break \u00a0 wide \u2003\u3000 gap \u0085 next \x1c\x00 end",
    "<|endoftext|> 12345 3.14, (a/b) -- 'S 's",
    "\U000323b0 \U0001e6c0x",
]

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row doc member content digest salt key stratum rank slice fraction count first place lines "
    "size host path rule verdict cut spans shard slot score token_ids n_words prediction rejected"
).split()


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Create a multi-partition documents DataFrame, with IDs from 0 unless `ids` is given."""
    records = list(zip(ids or range(len(texts)), texts, strict=True))
    return df_from_tuples(spark, "doc_id long, text string", records).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(name)
        for name in [*CLASHING_COLUMNS, "a.b c"]
        if name not in df.columns
    }
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))})


def assert_keeps_clashing_columns(
    result: list[dict], overwritten: set[str] = frozenset()
) -> None:
    assert result
    for row in result:
        assert all(
            row[name] == name for name in {*CLASHING_COLUMNS, "a.b c"} - overwritten
        )
        assert row["tags"] == [("k", 1)]


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, items: list, num_edits: int, alphabet: list
) -> list:
    """Return a copy of the items with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randrange(len(items) + 1)
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + num_deleted] = rng.choices(alphabet, k=num_inserted)
    return items
