"""Classify job titles into standard roles using manually labelled titles.

A labelled title keeps its majority role. Other titles are classified by a weighted k-nearest
neighbours vote on string similarity, after stripping trailing locations and company names. This
generalizes labels to typos, abbreviations and other variants while separating similar-looking roles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.contacts import blank_to_null
from rosterfold.functions.trigrams import name_key
from rosterfold.learning.designations import normalize_title
from rosterfold.operators.joins import lookup
from rosterfold.operators.lookups import top_k_similar
from rosterfold.operators.windows import first_per_key
from rosterfold.runtime.scratch import materialize

NUM_NEIGHBOURS = 5
# Low enough to match a five-letter title with two letters transposed.
MIN_SIMILARITY = Fraction(1, 5)

# Weight similarity much more heavily than label frequency.
_VOTE_WEIGHT_SQL = "pow(similarity, 4) * log1p(votes)"


def normalized_title() -> Column:
    """Return `designation` in the form used for labels: trimmed and lowercased, or null if blank."""
    return F.lower(blank_to_null(F.col("designation"))).alias("title")


def get_complete_labels(labels: DataFrame) -> DataFrame:
    """Return the distinct labels with a non-null `label_id`, `title`, `role` and `labelled_at`."""
    return (
        labels.select("label_id", normalized_title(), "role", "labelled_at")
        .dropna()
        .distinct()
    )


def get_majority_roles(labels: DataFrame) -> DataFrame:
    """Return the most frequent `role` for each `title` in the output of `get_complete_labels`."""
    return _majority_vote(labels, "title", F.count("*")).drop("votes")


def with_roles(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `role` of each record's designation, learned from the output of `get_complete_labels`.

    `basis` is `none` if the title is missing, `labelled` if it has a label, and otherwise `inferred`.
    A title with no similar labelled title falls back to the most common role.
    """
    labels = materialize(labels)
    records_with_title = records.withColumn("title", normalized_title())
    title_key = name_key(normalize_title(F.col("title")))
    titles = (
        records_with_title.select("title")
        .dropna()
        .distinct()
        .join(get_majority_roles(labels), "title", "left")
    )
    titles = materialize(titles.withColumn("name_key", title_key))

    examples = materialize(
        _majority_vote(
            labels.withColumn("name_key", title_key), "name_key", F.count("*")
        )
    )
    examples = examples.withColumn("example", F.col("name_key"))
    unlabelled = titles.where("role IS NULL").select("name_key").distinct()
    neighbours = top_k_similar(
        unlabelled, examples, "example", NUM_NEIGHBOURS, MIN_SIMILARITY
    )
    # Decimal sums are order-independent, so tie-breaking is deterministic across runs.
    predictions = _majority_vote(
        neighbours, "name_key", F.sum(F.expr(_VOTE_WEIGHT_SQL).cast("decimal(18, 12)"))
    )
    most_common_role = labels.agg(F.mode("role", deterministic=True)).scalar()
    roles = lookup(
        titles,
        predictions.selectExpr("name_key", "role AS guess"),
        ["name_key"],
        "left",
    )
    resolved_roles = roles.select(
        "title",
        F.coalesce("role", "guess", most_common_role).alias("role"),
        F.expr("IF(role IS NULL, 'inferred', 'labelled') AS basis"),
    )
    return lookup(
        records_with_title, materialize(resolved_roles), ["title"], "left"
    ).fillna({"basis": "none"})


def _majority_vote(df: DataFrame, key: str, votes: Column) -> DataFrame:
    """Return the `role` with the most `votes` per key. Ties go to the role that sorts first."""
    vote_totals = df.groupBy(key, "role").agg(votes.alias("votes"))
    return first_per_key(vote_totals, [key], [F.desc("votes"), "role"])
