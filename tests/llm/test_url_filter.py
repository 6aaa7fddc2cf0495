import random

import pytest

from rosterfold.llm.queries import URL_RULES
from rosterfold.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tests.build import df_from_tuples
from tests.compare import rows
from tests.llm import corpus

RULES_SCHEMA = "verdict string, host string, path string"

# Synthetic URLs, each mapped to its expected (host, path, matched rule, verdict).
URL_CASES = {
    "https://a.example.net/en/1?x=/de/": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "HTTP://Example.NET/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://example.net?q=/": ("example.net", "", None, ALLOW),
    "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
    "http://magnet/": ("magnet", "/", None, ALLOW),
    "://net/#/x": ("net", "/", "net/", BLOCK),
    "x://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", ALLOW),
    "a?b=http://example.com/de/://c": (
        "example.com",
        "/de/://c",
        "example.com/de/",
        BLOCK,
    ),
    "x://"
    + "a." * 9999
    + "net"
    + "/b" * 9999: ("a." * 9999 + "net", "/b" * 9999, "net/", BLOCK),
    "example.net/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def create_pages_df(spark, urls):
    return df_from_tuples(
        spark, "page_id long, url string", [(None, url) for url in urls]
    )


def test_parses_and_classifies_known_urls(spark):
    pages_df = corpus.with_clashing_columns(
        create_pages_df(spark, [*URL_CASES, *URL_CASES])
    )
    result = rows(classify_urls(pages_df, create_rule_table(spark, URL_RULES)))
    assert len(result) == 2 * len(URL_CASES)
    for row in result:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == URL_CASES[
            row["url"]
        ]
    corpus.assert_keeps_clashing_columns(result, {"host", "path", "rule", "verdict"})


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_large_rule_set_matches_brute_force_despite_prefix_collisions(
    spark, configure, prefix_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(15)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path()) for _ in range(600)]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(500)]
    classified_df = classify_urls(
        create_pages_df(spark, urls),
        df_from_tuples(spark, RULES_SCHEMA, rules),
        BLOCK,
        prefix_bytes,
    )
    for row in rows(classified_df):
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for verdict, host, path in rules
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["verdict"], row["rule"]) == max(
            matching_rules, default=(BLOCK, None)
        )[-2:]


def test_handles_incomplete_rules_and_empty_rule_set(spark):
    pages_df = create_pages_df(spark, ["http://a.test", None])
    incomplete_rules = [
        (BLOCK, None, "/"),
        (BLOCK, "", ""),
        (None, "a.test", ""),
        (BLOCK, "TEST", None),
    ]
    for rules, expected in ((incomplete_rules, [ALLOW, BLOCK]), ([], [ALLOW, ALLOW])):
        classified_df = classify_urls(
            pages_df, df_from_tuples(spark, RULES_SCHEMA, rules)
        ).sort("url")
        assert [row["verdict"] for row in rows(classified_df)] == expected
