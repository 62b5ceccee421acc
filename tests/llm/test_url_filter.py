"""Tests for URL filtering: parsing, canonicalization, rules, and the blocklist's Bloom filter."""

import re

import pytest
from pyspark.sql.functions import col, format_string, when

from deedflow.llm.blocked_bloom import BlockedBloomFilter
from deedflow.llm.url_filter import Rule, classify_urls
from tests.llm.corpora import collect_by_key, table, with_clashing_columns
from tests.rows import largest_partition_fraction, get_formatted_plan, values


def create_pages_df(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def run_url_filter(spark, urls, columns, blocklist=(), rules=()):
    pages_df = with_clashing_columns(create_pages_df(spark, urls))
    results = collect_by_key(
        classify_urls(pages_df, create_pages_df(spark, blocklist), rules), "page_id"
    )
    return {url: tuple(map(results[n].get, columns)) for n, url in enumerate(urls)}


def generate_numbered_pages(df, page_number):
    url = format_string("http://site.example/%d", page_number)
    return df.select(col("id").alias("page_id"), url.alias("url"))


def test_parses_and_canonicalizes_urls(spark):
    long_path = "/" + "x" * 300_000
    expected = {
        None: ("", "", ""),
        "": ("", "", ""),
        "a.example/no-scheme": ("", "", ""),
        "://": ("", "", ""),
        "HTTP://WWW.A.Example": ("www.a.example", "", "a.example"),
        "http://É.example/Path/": ("É.example", "/Path/", "É.example/Path"),
        "https://me@a.example.:443//x//y#z": (
            "me@a.example.:443",
            "//x//y",
            "a.example/x/y",
        ),
        "http://a.example:81?b=2&utm_source=x&&a=1": (
            "a.example:81",
            "",
            "a.example:81?a=1&b=2",
        ),
        "http://a.example#/x?y": ("a.example", "", "a.example"),
        "x/y?to=http://b.example/l\nm://c": (
            "b.example",
            "/l\nm://c",
            "b.example/l\nm:/c",
        ),
        f"http://a.example{long_path}": (
            "a.example",
            long_path,
            f"a.example{long_path}",
        ),
    }
    assert (
        run_url_filter(spark, expected, ["host", "path", "canonical_url"]) == expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [
        Rule("block", "test"),
        Rule("allow", "shop.test", "/en/"),
        Rule("block", "b.example", "/ab"),
        Rule("allow", "a.b.example", "/"),
    ]
    blocklist = [
        "https://www.bad.example/x/?utm_medium=mail",
        "http://shop.test/en/1",
        None,
        "junk",
    ]
    expected = {
        "http://test/": ("test/", "block"),
        "http://shop.test": (None, "allow"),
        "http://contest/": (None, "allow"),
        "http://m.SHOP.test/en/": ("shop.test/en/", "allow"),
        "http://shop.test/en/1": ("shop.test/en/", "allow"),
        "http://shop.test/EN/": ("test/", "block"),
        "http://workshop.test/en/": ("test/", "block"),
        "http://a.b.example/abc": ("a.b.example/", "allow"),
        "http://BAD.example/x#top": (None, "block"),
        "http://bad.example/x?page=2": (None, "allow"),
        "junk": (None, "allow"),
        None: (None, "allow"),
    }
    assert (
        run_url_filter(spark, expected, ["rule", "verdict"], blocklist * 2, rules)
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(
        spark.range(10_000), 10_000, bits_per_key=16, max_bytes=1 << 20
    )
    passed_ids = values(
        bloom.screen(spark.range(60_000), "id", "passes").filter("passes"), "id"
    )
    assert passed_ids[:10_000] == list(range(10_000)) and len(passed_ids) < 10_150


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_join_removes_false_positives_without_skew_from_hot_url(
    spark, as_if_large, max_filter_bytes
):
    page_number = when(col("id") % 2 == 0, 7).otherwise(col("id"))
    pages_df = generate_numbered_pages(spark.range(20_000), page_number)
    blocklist_df = generate_numbered_pages(spark.range(0, 20_000, 7), "id")
    result_df = classify_urls(pages_df, blocklist_df, max_filter_bytes=max_filter_bytes)
    blocked_ids = values(result_df.filter("verdict = 'block'"), "page_id")
    assert blocked_ids == [n for n in range(20_000) if n % 2 == 0 or n % 7 == 0]
    assert "ShuffledHashJoin" in get_formatted_plan(result_df) and not re.search(
        "Python|Arrow", get_formatted_plan(result_df)
    )
    assert largest_partition_fraction(result_df) < 0.25


def test_classifies_every_row_including_null_ids(spark):
    pages_df = table(
        spark, "page_id long, url string", [(None, "http://a.example")] * 2
    )
    assert (
        values(classify_urls(pages_df, pages_df), "page_id", "verdict")
        == [(None, "block")] * 2
    )
    assert classify_urls(create_pages_df(spark, []), pages_df).isEmpty()
