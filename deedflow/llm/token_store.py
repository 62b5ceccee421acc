"""A compressed store of token ids with random access to any range of documents.

A store is a directory with two Parquet tables. ``shards`` has one row per group of consecutive
documents, with their token ids compressed into one ``Grammar``; its binary columns are
little-endian uint32 arrays. ``index`` has one row per write partition (``part``), with that
partition's global token offset. It is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, crc32, substring

from deedflow.llm import arrays
from deedflow.llm.corpus import select_id_and_text, read_corpus
from deedflow.llm.grammar import SYMBOL_DTYPE, Grammar, compress
from deedflow.llm.tasks import Record, to_columnar_batches, map_partitions
from deedflow.llm.tokens import encoder_for, tokenizer_file
from deedflow.operators.ordering import running_in_small_groups, sum_before
from deedflow.sources.scratch import new_scratch_path

_SHARD_SCHEMA = """
    part int, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, doc_tokens array<long>,
    first_rule long, rules binary, lengths binary, sequence binary"""
_INDEX_SCHEMA = "part int, part_start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Length of the text prefix used to range-partition rows with null or duplicate ids. Spark collects
# a sample of the partition keys, so they must be short.
_BOUNDARY_CHARS = 32

# Writing a store is CPU-heavy but needs little memory, so workers get a larger encoding cache.
_CACHE_BYTES = 128 << 20

# Rows are large, so keep row groups small and check their size after every row.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    documents: DataFrame,
    store_path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 500_000,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them sorted by ``doc_id``.

    ``store_path`` must be a new location. A shard is closed once it reaches ``shard_tokens``
    tokens, and documents are never split across shards. A null or empty text is stored as just
    ``end_id``. Rows with duplicate ids are all kept, ordered by text, and null ids sort last.
    Extra columns are ignored.
    """
    id_order = asc_nulls_last("doc_id")
    sorted_docs = (
        select_id_and_text(documents)
        .repartitionByRange(id_order, substring("text", 1, _BOUNDARY_CHARS))
        .sortWithinPartitions(id_order, "text")
    )
    resolved_tokenizer_path = tokenizer_file(tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        return to_columnar_batches(
            _compress_shards(
                _encode_shards(batches, resolved_tokenizer_path, end_id, shard_tokens)
            ),
            rows_per_batch=1,
        )

    shards = map_partitions(sorted_docs, build_shards, _SHARD_SCHEMA)
    shards.write.options(**_WRITER_OPTIONS).parquet(f"{store_path}/shards")
    written_shards = _read_shards(documents.sparkSession, store_path)
    partition_totals = written_shards.groupBy("part").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    index = running_in_small_groups(
        partition_totals, ["part"], part_start=sum_before("n_tokens")
    )
    index.select("part", "part_start").fillna(0).write.parquet(f"{store_path}/index")


def read_token_store(
    spark: SparkSession, store_path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per stored document, optionally filtered to an inclusive ``doc_id`` range.

    The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and
    ``ids`` (token ids as little-endian uint32). Only the requested documents are decompressed.
    """
    shards = _read_shards(spark, store_path)
    if id_range:
        min_id, max_id = id_range
        shards = shards.filter(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
    # Safe to broadcast: the index has one row per write task, regardless of data size.
    index = broadcast(spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_path}/index"))
    return map_partitions(
        shards.join(index, "part"), partial(_decode_shards, id_range), _DOCUMENT_SCHEMA
    )


def _read_shards(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{store_path}/shards")


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Tokenize the documents and yield one list of ``(doc_id, token_ids)`` pairs per shard."""
    shard, num_tokens = [], 0
    for batch in batches:
        token_ids, offsets = encoder_for(
            tokenizer_path, memo_bytes=_CACHE_BYTES
        ).encode(batch["text"], end_id)
        for doc_id, doc_token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            shard.append((doc_id, doc_token_ids))
            num_tokens += len(doc_token_ids)
            if num_tokens >= shard_tokens:
                yield shard
                shard, num_tokens = [], 0
    if shard:
        yield shard


def _compress_shards(
    shards: Iterator[list[tuple[int | None, np.ndarray]]],
) -> Iterator[Record]:
    token_offset = 0
    for shard in shards:
        doc_ids, encoded_docs = zip(*shard)
        non_null_doc_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
        token_ids = np.concatenate(encoded_docs)
        grammar = compress(token_ids)
        yield {
            "part": TaskContext.get().partitionId(),
            "start_in_part": token_offset,
            "n_tokens": len(token_ids),
            "first_doc_id": min(non_null_doc_ids, default=None),
            "last_doc_id": max(non_null_doc_ids, default=None),
            "doc_ids": doc_ids,
            "doc_tokens": list(map(len, encoded_docs)),
            "first_rule": grammar.first_rule,
            "rules": grammar.rules.tobytes(),
            "lengths": grammar.lengths.tobytes(),
            "sequence": grammar.sequence.tobytes(),
        }
        token_offset += len(token_ids)


def _decode_shards(
    id_range: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Record]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        start, stop = 0, len(shard["doc_ids"])
        if id_range:
            non_null_doc_ids = [
                doc_id for doc_id in shard["doc_ids"] if doc_id is not None
            ]
            start = np.searchsorted(non_null_doc_ids, id_range[0])
            stop = max(start, np.searchsorted(non_null_doc_ids, id_range[1], "right"))
        rules, lengths, sequence = (
            np.frombuffer(shard[name], SYMBOL_DTYPE)
            for name in ("rules", "lengths", "sequence")
        )
        grammar = Grammar(shard["first_rule"], rules.reshape(-1, 2), lengths, sequence)
        offsets = arrays.lengths_to_offsets(shard["doc_tokens"])[start : stop + 1]
        token_ids = grammar.expand(offsets[0], offsets[-1])
        yield {
            "doc_id": shard["doc_ids"][start:stop],
            "start": shard["part_start"] + shard["start_in_part"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": arrays.to_binary_array(
                token_ids, (offsets - offsets[0]) * SYMBOL_DTYPE.itemsize
            ),
        }


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through a token store; return each document's offset, size and CRC."""
    store_path = new_scratch_path(spark, "token-store")
    write_token_store(read_corpus(spark, data_dir), store_path, end_id=2)
    stored_docs = read_token_store(spark, store_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
