"""Quality filtering: keep documents whose lines are mostly content rather than boilerplate.

A conditional random field (CRF) labels each document's sequence of lines, so ambiguous lines tend
to get the same label as their neighbours. Documents are evaluated independently, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from deedflow.llm import arrays
from deedflow.llm.corpus import select_id_and_text, read_corpus
from deedflow.llm.crf import ChainModel
from deedflow.llm.lines import PRIOR_WEIGHTS, Lines
from deedflow.llm.tasks import Record, map_batches, repartition_small_input
from deedflow.sources import files

UNTRAINED_MODEL = ChainModel(tuple(PRIOR_WEIGHTS.values()), switch_cost=1.5)

_QUALITY_RESULT_SCHEMA = """
    doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, kept boolean, content_share double,
    boilerplate_lines array<long>"""

_RUNS_PER_CHAIN = 4
# Document-level labels are noisy at the line level, so regularize strongly toward the prior.
_PRIOR_STRENGTH = 30.0


@dataclass(frozen=True)
class QualityRules:
    """The line classifier and the thresholds that a document must meet.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are part of a word trigram that repeats within it. Otherwise
    it is kept if content lines account for at least ``min_content_share`` of its word characters.
    """

    model: ChainModel = UNTRAINED_MODEL
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    def judge(self, texts: pa.Array) -> Record:
        """Compute the ``evaluate_documents`` columns, except ``doc_id``, for a batch of texts."""
        lines = Lines(texts)
        is_content = self.model.decode(lines.features(), lines.bounds)
        n_words, word_chars, content_chars, n_repeat_words = (
            arrays.segment_sums(values, lines.bounds)
            for values in (
                lines.n_words,
                lines.n_chars,
                lines.n_chars * is_content,
                lines.n_repeat_words,
            )
        )
        is_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        base_failed = (n_words < self.min_words) | is_repetitive
        content_share = content_chars / np.maximum(word_chars, 1)
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": arrays.segment_sums(lines.n_symbols, lines.bounds),
            "n_dup_lines": arrays.segment_counts(lines.is_duplicate, lines.bounds),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= self.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(~is_content)[lines.bounds],
                lines.number[~is_content],
            ),
        }


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics for each input row: ``doc_id``, the base counts, ``base_failed``,
    ``kept``, ``content_share`` and ``boilerplate_lines`` (line numbers).

    Null or empty text has counts of 0 and fails the base rules. Duplicate rows and rows with null
    IDs are evaluated like any other row. Extra columns are ignored.
    """
    return map_batches(
        repartition_small_input(select_id_and_text(documents)),
        lambda batch: {"doc_id": batch["doc_id"], **rules.judge(batch["text"])},
        _QUALITY_RESULT_SCHEMA,
    )


def drop_low_quality_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all columns unchanged."""
    return map_batches(
        repartition_small_input(documents),
        lambda batch: batch.filter(rules.judge(batch["text"])["kept"]),
        documents.schema,
    )


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 1000,
    run_lines: int = 12,
) -> ChainModel:
    """Train the line classifier on documents whose ``quality`` in ``labels`` is 1 or 0.

    Lines from high-quality documents are labelled as content, and lines from low-quality documents
    as boilerplate. Runs of lines from both classes are concatenated into training sequences, from
    which the model also learns the label transition cost. The sample is capped at
    ``sample_per_class`` documents per class, selected by ID hash, and ``run_lines`` consecutive
    lines per document.

    Other label values and labels without a matching document are ignored. Returns
    ``UNTRAINED_MODEL`` if either class has no lines.
    """
    texts_df = select_id_and_text(documents)
    doc_labels_df = (
        labels.select("doc_id", col("quality").cast("int"))
        .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    positive_df, negative_df = (
        doc_labels_df.filter(col("quality") == quality)
        .orderBy("draw")
        .limit(sample_per_class)
        for quality in (1, 0)
    )
    features_df = map_batches(
        texts_df.join(broadcast(positive_df.union(negative_df)), "doc_id"),
        lambda batch: _extract_training_features(batch, run_lines),
        "draw long, quality int, features array<double>",
    )
    deduplicated_df = features_df.groupBy("draw", "quality").agg(
        F.max("features").alias("features")
    )
    sample = deduplicated_df.toArrow().sort_by("draw")
    features = sample["features"].combine_chunks()
    run_lengths = features.value_lengths().to_numpy() // len(PRIOR_WEIGHTS)
    is_content = np.repeat(sample["quality"].to_numpy() == 1, run_lengths)
    if is_content.all() or not is_content.any():
        return UNTRAINED_MODEL
    chain_offsets = np.append(
        arrays.lengths_to_offsets(run_lengths)[:-1:_RUNS_PER_CHAIN], len(is_content)
    )
    feature_matrix = features.flatten().to_numpy().reshape(len(is_content), -1)
    return UNTRAINED_MODEL.fitted(
        feature_matrix, is_content, chain_offsets, _PRIOR_STRENGTH
    )


def _extract_training_features(batch: pa.RecordBatch, run_lines: int) -> Record:
    """Extract features for a run of up to ``run_lines`` lines from each document.

    Notices and duplicate lines are skipped because the document-level label says nothing about them.
    """
    lines = Lines(batch["text"])
    skip_flag_indices = [
        list(PRIOR_WEIGHTS).index(name) for name in ("is_duplicate", "is_notice")
    ]
    features_by_doc = np.split(lines.features(), lines.bounds[1:-1])
    runs = []
    for id_hash, features in zip(
        batch["draw"].to_pylist(), features_by_doc, strict=True
    ):
        usable_features = features[~features[:, skip_flag_indices].any(axis=1)]
        start = id_hash % max(1, len(usable_features) - run_lines + 1)
        runs.append(usable_features[start : start + run_lines].ravel())
    return {"draw": batch["draw"], "quality": batch["quality"], "features": runs}


def build_quality_rules(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> QualityRules:
    """Return the default rules, with a model trained on the corpus's ``labels`` table if it exists."""
    if not files.exists(spark, f"{corpus_dir}/labels.parquet"):
        return QualityRules()
    return QualityRules(
        fit_line_model(documents, read_corpus(spark, corpus_dir, "labels"))
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Evaluate every document in the corpus against the base rules and the content share threshold."""
    documents = read_corpus(spark, corpus_dir)
    return evaluate_documents(
        documents, build_quality_rules(spark, documents, corpus_dir)
    ).drop("boilerplate_lines")
