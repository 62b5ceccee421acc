"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input tables directory.
Every stage except the last returns documents with an unchanged schema.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from deedflow.llm.corpus import read_corpus, materialize
from deedflow.llm.exact_dedup import drop_exact_duplicates
from deedflow.llm.mixing import STANDARD_MIXTURE, sample_documents
from deedflow.llm.near_dedup import drop_near_duplicates
from deedflow.llm.packing import describe_pieces, pack_documents
from deedflow.llm.quality import drop_low_quality_documents, build_quality_rules
from deedflow.session import get_or_create_session
from deedflow.sources.scratch import temporary_scratch

# Limit to one epoch so mixing cannot reintroduce duplicates; the weights decide which 20% to drop.
MIXTURE = replace(STANDARD_MIXTURE, share=0.8, max_epochs=1)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return drop_low_quality_documents(
        docs, build_quality_rules(spark, docs, tables_dir)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document from each group of exact duplicates."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents to match the target domain, language and source weights."""
    return sample_documents(docs, MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack documents into sequences; return one row per chunk with its position and token ids."""
    return describe_pieces(pack_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents in ``tables_dir``, materializing each stage's output."""
    docs = read_corpus(spark, tables_dir)
    for stage_name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, tables_dir), stage_name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and any labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = get_or_create_session("corpus pipeline")
    with temporary_scratch(spark):
        run(spark, args.tables).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
