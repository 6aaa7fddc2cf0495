"""URL allowlist and blocklist filtering for lists of any size, using only DataFrame functions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These
expressions are equi-joined to the rules on a prefix of their SHA-256 hash, and matches are verified
against the full digest. The most specific matching rule determines the verdict.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.llm.columns import ascii_lower, wrap_row, unwrap_row
from rosterfold.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rule table for `classify_urls` from (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule` and the `verdict`.

    `rules` has `verdict`, `host` and `path` columns. A rule matches its host and all subdomains
    when the URL's path starts with the rule's path. The longest rule takes precedence, then the
    longer host, then block over allow. If no rule matches, the verdict is `default`.

    The host follows the first `://`, includes any port, and has its ASCII letters lowercased. A
    null URL, or one without `://`, has an empty host and path. Duplicate pages get the same
    verdict. A null rule path is treated as empty, and rules without a host or verdict are ignored.
    Either table may be empty, and URLs may be of any length. Input columns with the same name as an
    output column are overwritten; the rest are preserved.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError(f"a hash prefix has 1 to 7 bytes, not {prefix_bytes}")
    url = F.coalesce("url", F.lit(""))
    parsed = wrap_row(
        pages,
        host=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    ).withColumn("host", ascii_lower(F.col("host")))
    rules = rules.where("host != '' AND verdict IS NOT NULL").select(
        "verdict",
        ascii_lower(F.col("host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )

    precedence = F.struct(
        F.length(F.concat("suffix", "prefix")),
        F.length("suffix"),
        F.col("verdict") == BLOCK,
        F.concat("suffix", "prefix").alias("rule"),
        "verdict",
    )
    hashed_rules = _hash_expressions(rules, prefix_bytes).select(
        "short_hash",
        F.col("digest").alias("rule_digest"),
        precedence.alias("precedence"),
    )
    best_matches = (
        _hash_expressions(
            _expand_url_expressions(parsed.select("host", "path"), rules), prefix_bytes
        )
        .join(hashed_rules, "short_hash")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("best"))
    )
    return unwrap_row(
        lookup(parsed, best_matches, ["host", "path"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", F.lit(default)),
    )


def _count_host_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each `host` and `path` into its candidate host `suffix` and path `prefix` pairs.

    Only label counts and path lengths that occur in the rules are generated. The longest rule
    therefore bounds the number of expressions, however long the URL is.
    """
    rule_sizes = rules.agg(
        F.collect_set(_count_host_labels("suffix")), F.collect_set(F.length("prefix"))
    )
    label_counts, path_lengths = (
        F.lit(sizes).cast("array<int>") for sizes in rule_sizes.first()
    )
    return (
        urls.withColumn("labels", F.explode(label_counts))
        .where(F.col("labels") <= _count_host_labels("host"))
        .withColumn("characters", F.explode(path_lengths))
        .where("characters <= length(path)")
        .selectExpr(
            "host",
            "path",
            "substring_index(host, '.', -labels) AS suffix",
            "left(path, characters) AS prefix",
        )
    )


def _hash_expressions(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    # "?" is a safe delimiter because it cannot occur in a URL's host or path.
    with_digest = expressions.withColumn(
        "digest", F.sha2(F.concat_ws("?", "suffix", "prefix"), 256)
    )
    short_hash = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    return with_digest.withColumn("short_hash", short_hash)
