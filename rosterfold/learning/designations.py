"""Clustering of free-text job titles into roles, without a reference dictionary.

The method is frequency-based: a typo, an abbreviation or a form with an affix is much rarer than
the title it derives from, while two distinct titles that look alike are both common. Each variant
is linked to its most frequent parent title, and each connected component forms a role.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.components import connected_components
from rosterfold.operators.joins import lookup
from rosterfold.operators.members import extract_listings
from rosterfold.operators.windows import first_per_key
from rosterfold.runtime.scratch import materialize

# A parent title must be at least this many times as frequent as its variants.
DOMINANCE_RATIO = 3
# A word such as "senior" counts as an affix if it forms rarer variants of at least this many titles.
MIN_TITLES_PER_AFFIX = 3
# Shorter titles are treated as acronyms, where a one-letter difference means a different role.
MIN_TYPO_LENGTH = 5

# Text after these delimiters is a location or a company name, not part of the title.
_TRAILER_PATTERN = r"(?s)(?<=\S)(\s*[|(@]|\s+(-|at)\s).*"
_EDGE_COLUMNS = ("node", "parent.node AS other", "parent.uses AS other_uses")


def count_designation_uses(
    rosters: DataFrame, members: DataFrame, golden: DataFrame
) -> DataFrame:
    """Count each non-blank `designation` in all three tables (`uses`) and in golden (`golden_records`)."""
    return (
        extract_listings(rosters)
        .selectExpr("member_designation AS designation", "false AS in_golden")
        .union(members.selectExpr("member_designation", "false"))
        .union(golden.selectExpr("designation", "true"))
        .where("trim(designation) != ''")
        .groupBy("designation")
        .agg(
            F.count("*").alias("uses"), F.count_if("in_golden").alias("golden_records")
        )
    )


def group_designations(designation_counts: DataFrame) -> DataFrame:
    """Assign each `count_designation_uses` row a `role`: the most frequent spelling in its cluster."""
    spellings = materialize(
        designation_counts.withColumn("node", normalize_title(F.col("designation")))
    )
    titles = spellings.groupBy("node").agg(F.sum("uses").alias("uses"))
    titles = materialize(titles.withColumn("words", F.split("node", " ")))
    spelling_edges = materialize(
        _find_typo_edges(titles).union(_find_abbreviation_edges(titles))
    )
    # Exclude spelling variants, or "listing" would count as an affix of every misspelling of "agent".
    edges = spelling_edges.union(
        _find_affix_edges(titles.join(spelling_edges, "node", "left_anti"), titles)
    )
    parent_edges = first_per_key(edges, ["node"], [F.desc("other_uses"), "other"])
    clustered = materialize(connected_components(spellings, parent_edges))
    most_frequent_first = F.expr("struct(-uses, length(designation), designation)")
    roles = clustered.groupBy("component").agg(
        F.min_by(F.trim("designation"), most_frequent_first).alias("role"),
        F.sum("uses").alias("role_uses"),
        F.count("*").alias("role_spellings"),
    )
    return lookup(clustered, roles, ["component"]).select(
        "designation", "role", "uses", "golden_records", "role_uses", "role_spellings"
    )


def normalize_title(designation: Column) -> Column:
    """Return the lowercase words before any location or company suffix, or the whole text if none."""
    text = F.lower(F.trim(designation))
    cleaned = F.regexp_replace(F.regexp_replace(text, _TRAILER_PATTERN, ""), "['’]", "")
    words = F.concat_ws(
        " ", F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    )
    return F.coalesce(F.nullif(words, F.lit("")), text)


def _with_parent(keyed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join the most frequent candidate per `key` as `parent`, keeping rows that meet `DOMINANCE_RATIO`."""
    most_frequent = first_per_key(candidates, ["key"], [F.desc("uses"), "node"])
    parents = most_frequent.select("key", F.struct("*").alias("parent"))
    return lookup(keyed, parents, ["key"]).where(
        f"parent.uses >= {DOMINANCE_RATIO} * uses"
    )


def _find_typo_edges(titles: DataFrame) -> DataFrame:
    """Link titles that are equal, ignoring spaces, after deleting at most one letter from each."""
    keyed = titles.selectExpr(
        "node", "uses", "replace(node, ' ') AS letters"
    ).selectExpr(
        "node",
        "uses",
        """explode(transform(sequence(0, length(letters)),
            i -> xxhash64(left(letters, i) || substr(letters, i + 2)))) AS key""",
    )
    return _with_parent(
        keyed, keyed.where(F.length("node") >= MIN_TYPO_LENGTH)
    ).selectExpr(*_EDGE_COLUMNS)


def _find_abbreviation_edges(titles: DataFrame) -> DataFrame:
    """Link titles that differ by one abbreviated or suffixed word, such as "assoc", "mgr" or "leader"."""
    keyed = titles.selectExpr("*", "posexplode(words) AS (place, word)").selectExpr(
        "node",
        "uses",
        "word",
        """explode(transform(array(left(word, 2) || '-', left(word, 1) || '-' || right(word, 1)),
            stub -> xxhash64(transform(words, (w, i) -> IF(i = place, stub, w))))) AS key""",
    )
    keyed = keyed.where(F.col("word").rlike(r"\A\p{L}{2,}\z"))
    # Length of the longest prefix of the word that is a subsequence of the parent's word.
    matched_length = "aggregate(split(parent.word, ''), 0, (n, c) -> n + int(c = substr(word, n + 1, 1)))"
    has_suffix = (
        "contains(node, ' ') AND word IN (parent.word || 's', parent.word || 'er')"
    )
    edges = _with_parent(keyed, keyed).where(
        f"{matched_length} >= length(word) OR {has_suffix}"
    )
    return edges.selectExpr(*_EDGE_COLUMNS)


def _find_affix_edges(unmatched_titles: DataFrame, titles: DataFrame) -> DataFrame:
    """Link unmatched titles that consist of another title plus a leading or trailing affix word."""
    keyed = unmatched_titles.where("size(words) > 1").selectExpr(
        "node",
        "uses",
        """stack(2, words[0], substring_index(node, ' ', 1 - size(words)),
            element_at(words, -1), substring_index(node, ' ', size(words) - 1)) AS (word, key)""",
    )
    candidate_edges = _with_parent(
        keyed, titles.selectExpr("node", "uses", "node AS key")
    )
    affixes = (
        candidate_edges.groupBy("word")
        .count()
        .where(F.col("count") >= MIN_TITLES_PER_AFFIX)
    )
    return lookup(candidate_edges, affixes, ["word"], "left_semi").selectExpr(
        *_EDGE_COLUMNS
    )
