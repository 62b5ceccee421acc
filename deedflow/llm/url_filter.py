"""URL-based page filtering, using only native DataFrame functions.

A small set of host and path rules takes precedence. Any other page is blocked if its canonical URL
is on a blocklist, which may be arbitrarily large. A Bloom filter rules out most pages map-side, so
only candidate matches are shuffled into a hash join with the blocklist to remove false positives.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from deedflow.llm.blocked_bloom import BlockedBloomFilter
from deedflow.llm.corpus import materialize, materialize_and_count
from deedflow.llm.urls import canonical_url, extract_host, extract_path
from deedflow.operators.joins import skew_aware_join


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: float = 16,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Allow or block each page's ``url`` by ``rules``, falling back to a ``blocklist`` lookup.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the matching ``rule`` or null,
    ``verdict``, ``canonical_url`` and ``listed`` (whether it is on the blocklist). The longest
    matching rule wins; ties go to the longer host, then to the earlier rule. ``max_filter_bytes``
    caps the broadcast size of the Bloom filter. Neither it nor ``bits_per_url`` affects the result.

    Null or malformed URLs are allowed in ``pages`` and ignored in ``blocklist``. Null ids and
    duplicate rows are classified like any other row, and extra columns are ignored.
    """
    blocked_urls = blocklist.select(
        canonical_url("url").alias("canonical_url")
    ).distinct()
    blocked_urls, num_blocked_urls = materialize_and_count(
        blocked_urls.filter(col("canonical_url") != ""), "listed-urls"
    )
    bloom_filter = BlockedBloomFilter.of(
        blocked_urls, num_blocked_urls, bits_per_url, max_filter_bytes
    )
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        canonical_url("url").alias("canonical_url"),
    )
    screened = materialize(
        bloom_filter.screen(parsed, "canonical_url", "is_possible"), "screened-urls"
    )
    blocklist_lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates = screened.filter("is_possible")
    joined = skew_aware_join(
        candidates, blocklist_lookup, ["canonical_url"], "left", spread_by="page_id"
    )
    return (
        joined.unionByName(screened.filter("NOT is_possible"), allowMissingColumns=True)
        .fillna({"listed": False})
        .withColumn("fitting", _match_rule(rules))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            "coalesce(fitting.verdict, if(listed, 'block', 'allow')) AS verdict",
            "canonical_url",
            "listed",
        )
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    def build_match_expr(rule: Rule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(rule.path), result)

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(build_match_expr, rules_by_priority), no_match)
