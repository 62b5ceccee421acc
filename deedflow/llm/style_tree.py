"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The outlines of a host's pages are merged into one tree. An element is important if the layout of
its children (its style) varies across pages, and a content node is important if its text varies;
both are measured by entropy. Low-importance subtrees are the site template and are pruned from
each page.

The tree is a DataFrame with one row per node, built by aggregation, so no task has to hold all of
a host's pages in memory.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    length,
    lit,
    log,
    nullif,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from deedflow.llm.corpus import or_empty, read_corpus, materialize
from deedflow.llm.page_outline import Outline
from deedflow.llm.page_pruning import Pruning
from deedflow.llm.tasks import Record, map_records, repartition_small_input
from deedflow.llm.urls import extract_host
from deedflow.operators.joins import skew_aware_join

_OUTLINE_SCHEMA = """
    page_id long, url string, block_nodes array<int>, blocks array<string>,
    nodes array<struct<key: long, parent: int, style: long, role: byte, chars: long,
                       link_chars: long, has_headline: boolean>>"""


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``nodes``, text ``blocks`` and each block's node index (``block_nodes``)."""
    fallback_site = concat(lit(" "), xxhash64("html"))
    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(nullif(extract_host("url"), lit("")), fallback_site).alias("site"),
        or_empty("html"),
    )
    return map_records(
        repartition_small_input(input_df), _parse_outlines, _OUTLINE_SCHEMA
    )


def _parse_outlines(pages: Iterator[Record]) -> Iterator[Record]:
    for page in pages:
        outline = Outline(page.pop("site"), page.pop("html"))
        yield page | {
            "block_nodes": [node_idx for node_idx, _ in outline.blocks],
            "blocks": [text for _, text in outline.blocks],
            "nodes": [
                (
                    n.key,
                    n.parent,
                    n.style(),
                    n.role,
                    n.chars,
                    n.link_chars,
                    n.has_headline,
                )
                for n in outline.nodes
            ],
        }


def build_site_style_tree(outlines_df: DataFrame) -> DataFrame:
    """Aggregate page outlines into a site style tree with one row per node ``key``.

    ``pages`` is the number m of distinct pages containing the node, ``styles`` is its number of
    distinct styles, and ``importance`` ranges from 0 to 1. Entropies use log base m, and a node
    found on only one page has importance 1.

    An element's importance is the entropy of its styles. A content node's importance is 1 minus
    the length-weighted mean entropy of its blocks' distributions over pages.
    """

    def build_block_feature(node_idx: Column, text: Column) -> Column:
        key = col("nodes")[node_idx]["key"].alias("key")
        return struct(key, xxhash64(text).alias("block"), length(text).alias("chars"))

    page_features_df = outlines_df.select(
        transform("nodes", lambda node: struct(node.key, node.style)).alias("styles"),
        array_distinct(zip_with("block_nodes", "blocks", build_block_feature)).alias(
            "features"
        ),
    )
    distinct_pages_df = materialize(page_features_df.distinct(), "page-features")
    count = col("count")
    style_stats_df = (
        distinct_pages_df.select(inline("styles"))
        .toDF("key", "style")
        .groupBy("key", "style")
        .count()
        .groupBy("key")
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("styles"),
            (F.sum(count * log(count)) / F.sum(count)).alias("style_sameness"),
        )
    )
    total_chars = count * col("chars")
    content_stats_df = (
        distinct_pages_df.select(inline("features"))
        .groupBy("key", "block", "chars")
        .count()
        .groupBy("key")
        .agg(
            (F.sum(total_chars * log(count)) / F.sum(total_chars)).alias(
                "block_sameness"
            )
        )
    )
    redundancy = try_divide(coalesce("block_sameness", "style_sameness"), log("pages"))
    return style_stats_df.join(content_stats_df, "key", "left").select(
        "key",
        "pages",
        "styles",
        F.round(1 - coalesce(redundancy, lit(0)), 9).alias("importance"),
    )


def extract_main_text(pages: DataFrame, pruning: Pruning = Pruning()) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line between them. A page with no main text or null ``html`` gets an
    empty string. A page without a host is treated as its own site. Duplicate pages count once in
    the tree, but each produces an output row, as do pages with a null ID. Extra columns are ignored.
    """
    outlines_df = materialize(outline_pages(pages), "outlines").withColumn(
        "layout", xxhash64("nodes.key")
    )
    tree_df = materialize(
        build_site_style_tree(outlines_df).filter(col("pages") > 1), "style-tree"
    )
    # Join the tree once per layout: pages with the same nodes need the same tree rows, and a site
    # has few distinct layouts.
    layout_keys_df = outlines_df.select(
        "layout", explode("nodes.key").alias("key")
    ).distinct()
    layouts_df = (
        skew_aware_join(layout_keys_df, tree_df, ["key"], "inner", spread_by="layout")
        .groupBy("layout")
        .agg(collect_list(struct(*tree_df.columns)).alias("site_nodes"))
    )
    enriched_df = skew_aware_join(
        outlines_df, materialize(layouts_df, "layouts"), ["layout"], "left", "page_id"
    )
    return map_records(
        enriched_df,
        partial(_prune_pages, pruning),
        "page_id long, url string, text string",
    )


def _prune_pages(pruning: Pruning, pages: Iterator[Record]) -> Iterator[Record]:
    for page in pages:
        site_tree = {node["key"]: node for node in page["site_nodes"] or ()}
        is_kept = pruning.kept_nodes(page["nodes"], site_tree)
        blocks = compress(
            page["blocks"], (is_kept[node_idx] for node_idx in page["block_nodes"])
        )
        yield {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": "\n\n".join(blocks),
        }


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page, removing menus, ads and other site boilerplate."""
    texts_df = extract_main_text(read_corpus(spark, corpus_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))
