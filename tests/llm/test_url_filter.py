"""Tests for URL allow/block rules. All URLs are synthetic."""

import itertools
import random
import re

import pytest
from pyspark.errors import PySparkException

from hazeline.llm.queries import URL_RULES
from hazeline.llm.url_filter import apply_url_rules
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import sort_rows, get_physical_plan, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "host string, path string, verdict string"
LONG_PATH = "/en/" + "x/" * 100_000
CASES = [
    (
        "https://example.com/en/a?x=1#y",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "HTTP://a.WWW.Example.COM/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    (
        "http://É.example.net/fr/?to=http://example.com/",
        "É.example.net",
        "/fr/",
        "net/fr/",
        "block",
    ),
    ("://net/es/", "net", "/es/", "net/es/", "block"),
    (
        "http://example.com" + LONG_PATH,
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def brute_force_match(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (url, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (url, None, "block")
    )


def test_expected_verdicts_with_duplicates_null_ids_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [(None, case[0]) for case in CASES * 2])
    )
    result_df = apply_url_rules(pages, make_df(spark, RULE_SCHEMA, URL_RULES * 2))
    assert collect_sorted(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CASES * 2)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Pandas", "MapInArrow", "NestedLoop")
    )


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_many_rules_match_brute_force_even_when_hash_prefixes_collide(
    spark, no_broadcast, prefix_bytes
):
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3, 4)
        for labels in itertools.product(["a", "b", "ab"], repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for n in range(4)
            for chars in itertools.product("xy/", repeat=n)
        ),
    ]
    rules = [
        (rng.choice(hosts[:39]), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(1500)]
    pages = make_df(spark, PAGE_SCHEMA, enumerate(urls))
    result_df = apply_url_rules(
        pages, make_df(spark, RULE_SCHEMA, rules), "block", prefix_bytes=prefix_bytes
    )
    assert collect_sorted(result_df, "url", "rule", "verdict") == sort_rows(
        brute_force_match(url, rules) for url in urls
    )


def test_rule_requires_host_but_not_path_and_block_wins_ties(spark):
    rules = make_df(
        spark,
        RULE_SCHEMA,
        [(None, "/", "block"), ("Test", None, "allow"), ("test", "", "block")],
    )
    result_df = apply_url_rules(
        make_df(spark, PAGE_SCHEMA, [(1, "http://a.test"), (2, "file:///a")]), rules
    )
    assert collect_sorted(result_df, "page_id", "rule", "verdict") == [
        (1, "test", "block"),
        (2, None, "allow"),
    ]


def test_unknown_verdict_raises_error(spark):
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(
            make_df(spark, PAGE_SCHEMA, []),
            make_df(spark, RULE_SCHEMA, [("test", "/", "maybe")]),
        )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_df(spark, PAGE_SCHEMA, []), make_df(spark, RULE_SCHEMA, URL_RULES)
        ).count()
        == 0
    )
    result_df = apply_url_rules(
        make_df(spark, PAGE_SCHEMA, [(1, "http://a.test/")]),
        make_df(spark, RULE_SCHEMA, []),
    )
    assert collect_sorted(result_df, "rule", "verdict") == [(None, "allow")]
