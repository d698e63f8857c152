"""Test URL verdicts against brute-force matching and the Bloom filter cascade against an exact set.

All URLs are synthetic.
"""

import random
import re
from collections import Counter

import pytest

from splitbook.definitions import get_definition_sql
from splitbook.llm.bloom import build_cascade
from splitbook.llm.queries import URL_RULES, url_verdicts
from splitbook.llm.url_filter import apply_url_rules
from tests.llm.corpus import make_df
from tests.support import assert_tables_equal, data_folder, rows_of, run_sql

RULE_SCHEMA = "host string, path string, verdict string"
VERDICT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def reference_verdict(url, rules, default):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(suffix + prefix), verdict == "block", suffix + prefix, verdict)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


@pytest.fixture
def standard_rules(spark):
    return make_df(spark, [tuple(rule.values()) for rule in URL_RULES], RULE_SCHEMA)


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe = spark.range(60_000).selectExpr(
        "id", "cast(string(id % 40000) as binary) as key"
    )
    members = universe.filter("id % 10 = 0 and id < 40000")
    cascade = build_cascade(members.select("key"), universe.select("key"))
    actual = cascade.contains([str(i).encode() for i in range(40_000)])
    assert actual.tolist() == [i % 10 == 0 for i in range(40_000)]
    assert len(cascade.levels) >= 3
    assert sum(words.nbytes for words, _ in cascade.levels) < 2 * 4000


@pytest.mark.parametrize("rules_per_pass", [1000, 150])
def test_verdicts_match_reference_for_random_rules_and_urls(spark, rules_per_pass):
    rng = random.Random(1)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "test"], k=rng.randint(max_labels - 2, max_labels)
            )
        )

    def generate_path(max_chars):
        return "/" + "".join(
            rng.choices("xyé/", k=rng.randint(max_chars // 3, max_chars))
        )

    rules = [
        (generate_host(4), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [f"https://{generate_host(5)}{generate_path(5)}" for _ in range(3000)]
    pages = make_df(spark, zip(urls), "url string")
    rules_df = make_df(spark, rules, RULE_SCHEMA)
    verdicts_df = apply_url_rules(
        pages, rules_df, default="block", rules_per_pass=rules_per_pass
    )
    assert rows_of(verdicts_df, *VERDICT_COLUMNS) == Counter(
        reference_verdict(url, rules, "block") for url in urls
    )


def test_edge_case_urls_match_expected_verdicts(spark, standard_rules):
    long_host = "a." * 50_000 + "com"
    long_path = "/de/" + "x" * 500_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "http://WWW.Example.ORG/es/#x",
            "www.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        (
            "http://example.org/en/19?a",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "://É.com/fr/\nhttp://x.com/de/",
            "É.com",
            "/fr/\nhttp://x.com/de/",
            "com/fr/",
            "allow",
        ),
        (f"x://{long_host}{long_path}", long_host, long_path, "com/de/", "block"),
    ] * 2
    pages = make_df(spark, [row[:1] for row in expected], "url string")
    pages = pages.selectExpr("*", "1 as host", "2 as RULE", "3 as _best")
    verdicts_df = apply_url_rules(pages, standard_rules)
    assert rows_of(verdicts_df, *VERDICT_COLUMNS, "_best") == Counter(
        (*row, 3) for row in expected
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_handles_invalid_and_conflicting_rules(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("b.te", "st/", "block"),
        ("test", "", "?"),
    ]
    rules_df = make_df(
        spark,
        [("A.test", None, "allow"), ("a.test", "", "block"), *invalid_rules],
        RULE_SCHEMA,
    )
    pages = make_df(
        spark, zip(["http://x.a.test", "http://b.test/", None]), "url string"
    )
    actual = apply_url_rules(pages, rules_df).select("rule", "verdict").collect()
    assert actual == [("a.test", "block"), (None, "allow"), (None, "allow")]


def test_handles_empty_pages_or_rules(spark, standard_rules):
    pages = make_df(spark, [("http://example.org/es/",)], "url string")
    assert apply_url_rules(pages.limit(0), standard_rules).collect() == []
    assert apply_url_rules(pages, standard_rules.limit(0)).first()[-2:] == (
        None,
        "allow",
    )


def test_verdicts_match_reference_sql_on_provided_dataset(spark):
    data_dir = data_folder("sf0.1")
    assert_tables_equal(
        url_verdicts(spark, data_dir),
        run_sql(get_definition_sql("url_verdicts"), data_dir),
    )
