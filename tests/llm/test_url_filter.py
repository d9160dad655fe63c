"""Tests for URL rule matching against a brute-force reference implementation."""

import random
import re
from collections import Counter
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import PySparkException

from tests.builders import create_df, collect_records
from tickframe.llm.queries import URL_RULES
from tickframe.llm.url_filter import classify_urls, build_rule_index, create_rules_df


def pages(spark, urls):
    rows = (
        {"page_id": page_id, "url": url, "host": 1, "rule": 1, "token": 1}
        for page_id, url in urls
    )
    return create_df(
        spark, rows, "page_id bigint, url string, host int, rule int, token int"
    )


def matches_rule(rule, host, path):
    rule_host, slash, rule_path = rule.removesuffix("$").partition("/")
    rule_host = rule_host.lower() or "*"
    rule_path = slash + rule_path + "*" * (not rule.endswith("$"))
    return (
        fnmatchcase(host, rule_host) or fnmatchcase(host, f"*.{rule_host}")
    ) and fnmatchcase(path, rule_path)


def test_applies_longest_matching_rule_and_handles_edge_cases(spark, capsys):
    expected = {
        "https://WWW.Example.ORG/es/x?q=1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123#top": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://a.net/x.com/de/?u=http://b.com/de/": (
            "a.net",
            "/x.com/de/",
            None,
            "allow",
        ),
        "x://É\n.COM/de/\n": ("É\n.com", "/de/\n", "com/de/", "block"),
        "http://com/de/"
        + "a/" * 50_000: ("com", "/de/" + "a/" * 50_000, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, [(None, url) for url in expected] * 2),
        create_rules_df(spark, [*URL_RULES, ("block", None)]),
    )
    assert Counter(map(tuple, classified_df.collect())) == {
        (None, url, *result): 2 for url, result in expected.items()
    }
    classified_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_rule_index_matches_brute_force_with_auto_broadcast_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    names = ["a", "ab", "b", "a-b", "c+", "(1)"]

    def generate_host_and_path(names, n_labels):
        labels, segments = (
            rng.choices(names, k=k) for k in (n_labels, rng.randrange(4))
        )
        return ".".join(labels), "".join(f"/{segment}" for segment in segments)

    urls = [generate_host_and_path(names, rng.randint(1, 3)) for _ in range(600)]
    patterns = [
        "".join(
            generate_host_and_path([*names, "A", "a*", "*b"], rng.choice([1, 2, 2, 3]))
        )
        for _ in range(150)
    ]
    rules = [
        (rng.choice(["allow", "block"]), rule + rng.choice(["", "", "$"]))
        for rule in [*patterns, "/*-*", "/b/a"]
    ]
    classified_rows = collect_records(
        classify_urls(
            pages(spark, enumerate(f"http://{h}{p}" for h, p in urls)),
            create_rules_df(spark, rules),
            "block",
        )
    )
    for row in classified_rows:
        matching_rules = [
            (len(rule), verdict, rule)
            for verdict, rule in rules
            if matches_rule(rule, *urls[row["page_id"]])
        ]
        assert (row["verdict"], row["rule"]) == max(
            matching_rules, default=(0, "block", None)
        )[1:]
    assert (
        len(classified_rows) == 600
        and len({row["rule"] for row in classified_rows}) > 30
    )


def test_skew_join_splits_hot_url_across_tasks(spark, configure, capsys):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    url_expr = "if(id % 100 = 0, 'http://a.org/' || id, 'http://a.com/de/') AS url"
    classified_df = classify_urls(
        spark.range(0, 20_000, 1, 4).selectExpr("id AS page_id", url_expr),
        create_rules_df(spark, URL_RULES),
    )
    assert Counter(row.verdict for row in classified_df.collect()) == {
        "allow": 200,
        "block": 19_800,
    }
    classified_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_rule_is_indexed_by_rarest_literal_token(spark):
    tokens = create_df(
        spark,
        (
            {"token": token}
            for token in "* * * * .org .org .org .news .news /ads".split()
        ),
        "token string",
    )
    rules = create_rules_df(
        spark,
        [
            ("block", rule)
            for rule in ("news.org/ads/", "news.org/ads", "n*.org/", "/a*")
        ],
    )
    token_by_rule = {
        row["rule"]: row["token"]
        for row in collect_records(build_rule_index(rules, tokens))
    }
    assert token_by_rule == {
        "news.org/ads/": "/ads",
        "news.org/ads": ".news",
        "n*.org/": ".org",
        "/a*": "*",
    }


def test_empty_tables_and_unknown_verdicts(spark):
    single_page_df = pages(spark, [(1, "http://a.org/")])
    assert classify_urls(pages(spark, []), create_rules_df(spark, URL_RULES)).isEmpty()
    assert (
        classify_urls(single_page_df, create_rules_df(spark, [])).first().verdict
        == "allow"
    )
    with pytest.raises(PySparkException, match="Neither allow nor block"):
        classify_urls(single_page_df, create_rules_df(spark, [("maybe", "org/")]))
