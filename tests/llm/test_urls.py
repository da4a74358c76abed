"""Tests for URL rules (against a brute-force reference), blocklists and the Bloom filter. All URLs are synthetic."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_multiset, make_df, collect_rows
from tests.llm.texts import with_conflicting_columns
from trackloom import cli
from trackloom.llm import jobs
from trackloom.llm.bloom import build_filter, probe_filter
from trackloom.llm.urls import canonicalize_url, apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "allow"),
    ("a.test", "/es/", "block"),
    ("a.test", "/es/", "allow"),
    ("a.test", "/en/1", "block"),
    ("m.a.test", "/en/1", "allow"),
    ("b.example", "", "block"),
]


def by_every_rule(url: str | None, rules: list[tuple] = RULES) -> tuple:
    host, path = (re.findall(r"://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = host.encode().lower().decode()
    matches = [
        (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize(
    "max_bytes", [64, 1 << 20], ids=["overfull filter", "roomy filter"]
)
def test_applies_longest_matching_rule_without_false_positives(spark, max_bytes):
    hosts = [
        "a.test",
        "M.A.Test",
        "xa.test",
        "test",
        "a.test:80",
        "b.example",
        "É.example",
        ".test",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/x?q=/en/1",
        "/en/12#top",
        "/ES/",
        "?u=http://a.test/es/",
        "/" + "y" * 100_000,
    ]
    urls = [
        *(f"https://{host}{path}" for host, path in product(hosts, paths)),
        None,
        "",
        "a.test/es/",
    ] * 2
    pages = with_conflicting_columns(
        make_df(spark, "url string", zip(urls)), "host", "keys", "verdict", "best"
    )
    rules = make_df(
        spark,
        RULES_SCHEMA,
        [*RULES, *RULES, (None, "/", "block"), ("test", "/es", None)],
    )
    blocklist = spark.range(5_000).selectExpr("'http://listed.example/' || id AS url")
    result = apply_url_rules(pages, rules, blocklist, max_bytes=max_bytes)
    assert collect_multiset(
        result, "url", "host", "path", "rule", "verdict"
    ) == Counter(map(by_every_rule, urls))
    assert result.columns == [*pages.columns, "path", "rule", "listed"]


def test_matches_rules_across_subdomain_depths_and_path_lengths(spark):
    hosts = ["s." * depth + "a.test" for depth in range(8)]
    rules = [
        (host, "/" + "é" * n, ("allow", "block")[n % 2])
        for depth, host in enumerate(hosts)
        for n in range(depth, 900, depth + 2)
    ]
    urls = [
        f"http://{host}/{'é' * n}x"
        for host in [*hosts, "s.s.b.test"]
        for n in (0, 1, 7, 60, 2_000)
    ]
    result = apply_url_rules(
        make_df(spark, "url string", zip(urls)), make_df(spark, RULES_SCHEMA, rules)
    )
    expected = Counter(by_every_rule(url, rules) for url in urls)
    assert (
        collect_multiset(result, "url", "host", "path", "rule", "verdict") == expected
    )


def test_blocklist_blocks_equivalent_urls_unless_allowed_by_rule(spark):
    blocklist = make_df(
        spark,
        "url string",
        zip(["http://c.example/p?a=1&b=2", "http://a.test/p", None, "junk"] * 2),
    )
    verdicts = {
        "HTTPS://me@WWW.C.example.:443//p/?b=2&utm_source=x&a=1#top": ("block", True),
        "http://c.example/p?a=1": ("allow", False),
        "http://c.example/P?a=1&b=2": ("allow", False),
        "http://a.test/p": ("allow", True),
        "junk": ("allow", False),
    }
    pages = make_df(spark, "url string", zip(verdicts))
    assert collect_rows(pages.select(canonicalize_url(F.col("url"))))[::4] == [
        "c.example/p?a=1&b=2",
        None,
    ]
    result = apply_url_rules(pages, make_df(spark, RULES_SCHEMA, RULES), blocklist)
    assert {
        url: tuple(rest)
        for url, *rest in collect_rows(result, "url", "verdict", "listed")
    } == verdicts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(60_000).selectExpr("id", "string(id) AS key")
    blocks = build_filter(keys.filter("id < 20000").select("key"))
    matched_ids = collect_rows(
        keys.filter(F.size(probe_filter(spark, blocks, F.array("key"))) > 0), "id"
    )
    assert set(range(20_000)) <= set(matched_ids) and len(matched_ids) < 20_200


def test_cli_applies_url_rules_from_stored_tables(spark, tmp_path):
    tables = {
        "pages": make_df(
            spark,
            "page_id bigint, url string",
            [(1, "http://a.test/"), (2, "http://c.example")],
        ),
        "url_rules": make_df(spark, RULES_SCHEMA, RULES),
        "blocked_urls": make_df(spark, "url string", [("https://c.example/",)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    cli.main(
        ["judged_pages", str(tmp_path), "--save", str(tmp_path / "out")],
        cli.discover_jobs(jobs),
    )
    result = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(collect_rows(result, "page_id", "verdict")) == [
        (1, "allow"),
        (2, "block"),
    ]


def test_empty_tables(spark):
    empty_rules = make_df(spark, RULES_SCHEMA, [])
    empty_urls = make_df(spark, "url string", [])
    assert (
        apply_url_rules(empty_urls, make_df(spark, RULES_SCHEMA, RULES)).collect() == []
    )
    pages = make_df(spark, "url string", [("http://a.test/",)])
    assert collect_rows(
        apply_url_rules(pages, empty_rules, empty_urls), "rule", "verdict"
    ) == [(None, "allow")]
