"""The URLs and rules in this module are synthetic test data."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyglass.llm import duckdb_sql, queries
from tallyglass.llm.bloom_cascade import BloomCascade
from tallyglass.llm.settings import URL_RULES
from tallyglass.llm.url_filter import classify_urls
from tests.comparison import assert_matches_sql, assert_rows, get_physical_plan
from tests.frames import make_df
from tests.llm.corpus import with_clashing_columns

EXTRA_RULES = [
    ("block", "Bad.Test", None),
    ("allow", "bad.test", ""),
    ("allow", "a.test", "/"),
    ("block", "test", "/xy"),
    *[
        ("block", None, "/"),
        ("maybe", "net", "/"),
        ("block", "net", "x"),
        (None, "net", "/"),
    ],
]
EXPECTED_DECISIONS = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, "allow"),
    (
        "http://WWW.Example.ORG/es/a#b",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    (
        "http://example.org/en/17?a",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://myexample.org/en/1", "myexample.org", "/en/1", "org/", "allow"),
    ("http://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("://com/de/?u=http://org/", "com", "/de/", "com/de/", "block"),
    ("ftp://example.net/x", "example.net", "/x", None, "allow"),
    ("http://bad.test", "bad.test", "", "bad.test", "block"),
    ("http://a.test/xyz", "a.test", "/xyz", "a.test/", "allow"),
    (f"x://{'a.' * 50_000}org/", f"{'a.' * 50_000}org", "/", "org/", "allow"),
] * 2


def rules(spark, rows):
    return make_df(spark, "verdict string, host string, path string", rows)


@pytest.fixture(scope="module")
def pages(spark):
    return with_clashing_columns(
        make_df(spark, "url string", [row[:1] for row in EXPECTED_DECISIONS])
    )


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    all_keys_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 20 == 0
    key = F.col("key")
    cascade = BloomCascade.build(all_keys_df.filter(is_member), all_keys_df, 60_000)
    lookups = cascade.levels[0].may_contain(key), cascade.contains(key)
    first_level_errors, cascade_errors = all_keys_df.agg(
        *(F.count_if(lookup != is_member) for lookup in lookups)
    ).first()
    assert first_level_errors > 100 and cascade_errors == 0
    assert 8 * sum(len(level.words) for level in cascade.levels) < 10 * 3000


@pytest.mark.parametrize("rules_per_pass", [100, 3])
def test_longest_matching_rule_takes_precedence(spark, pages, rules_per_pass):
    rules_df = rules(spark, [*URL_RULES, *EXTRA_RULES, *URL_RULES])
    classified_df = classify_urls(pages, rules_df, rules_per_pass=rules_per_pass)
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        EXPECTED_DECISIONS,
    )


def test_handles_empty_rules_or_pages(spark, pages):
    classified_df = classify_urls(pages, rules(spark, []), default="block")
    assert_rows(
        classified_df.select("rule", "verdict"),
        [(None, "block")] * len(EXPECTED_DECISIONS),
    )
    assert classify_urls(pages.limit(0), rules(spark, URL_RULES)).isEmpty()


def test_query_matches_sql_without_join_shuffle_or_python_udf(spark, large_data):
    verdicts_df = queries.url_verdicts(spark, large_data)
    assert_matches_sql(verdicts_df, duckdb_sql.URL_VERDICTS_SQL, large_data)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(verdicts_df))


def test_query_matches_brute_force(spark, tmp_path):
    def reference_classify(url):
        host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for verdict, domain, prefix in URL_RULES
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host.lower(), path, *max(matching_rules, default=(0, None, "allow"))[1:]

    hosts = [
        "org",
        "Example.ORG",
        "a.example.org",
        "anexample.org",
        "x.com",
        "xcom",
        "org.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/ES/",
        "/en/12",
        "/en/2",
        "/fr/a",
        "/de/",
        "?/de/",
        "/de#/",
    ]
    urls = list(enumerate(map("".join, product(["https://", ""], hosts, paths))))
    make_df(spark, "page_id long, url string", urls).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_rows(
        queries.url_verdicts(spark, str(tmp_path)),
        [(n, *reference_classify(url)) for n, url in urls],
    )
