"""Pack documents into full training sequences with balanced compute cost.

With attention masked to each piece of a sequence, one long piece costs more than several short ones
of the same total length. Documents are hash-partitioned into pools by id and text, which also
avoids skew from null or duplicate ids. Within each pool, pieces are assigned greedily, longest
first, to the lowest-cost sequence that still has room.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from deedflow.llm.corpus import select_id_and_text, read_corpus
from deedflow.llm.tasks import Record, to_columnar_batches, map_partitions
from deedflow.llm.tokens import TOKEN_ID_DTYPE, encoder_for, tokenizer_file
from deedflow.session import shuffle_partitions

_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, cost double, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""

# Per-document overhead added to the text size when sizing pools.
_BYTES_PER_DOCUMENT = 64
_SEQUENCE_IDS_PER_POOL = 1 << 32


class Piece(NamedTuple):
    """A contiguous span of a document's tokens. ``document`` is its index within the pool."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class Packing:
    """Configuration and cost model for packing sequences of ``capacity`` tokens.

    A piece of n tokens costs ``n + attention_cost * n**2``. The default models a transformer with
    hidden size 768, where attention takes about n / (6 * hidden size) times the compute of the
    other layers.
    """

    capacity: int = 1024
    end_id: int = 0
    pad_id: int = 0
    attention_cost: float = 1 / (6 * 768)

    def __post_init__(self):
        if self.capacity < 1:
            raise ValueError("a sequence must have room for one id at least")

    def cost(self, length: int) -> float:
        """Estimate the cost of training on a piece of ``length`` tokens."""
        return length + self.attention_cost * length**2

    def padded_length(self, n_tokens: int) -> int:
        """Return the padded length: ``n_tokens`` if it is a power of two, else ``capacity``."""
        return n_tokens if n_tokens.bit_count() == 1 else self.capacity

    def assign(self, lengths: list[int]) -> list[list[Piece]]:
        """Bin-pack documents of the given lengths into the minimum number of sequences.

        Each document first fills as many full sequences as it can. Its remainder is split further
        only if it fits in no sequence, in which case it fills the one with the most free space.
        """
        full_sequences = [
            [Piece(doc_index, start, self.capacity)]
            for doc_index, length in enumerate(lengths)
            for start in range(0, length - self.capacity + 1, self.capacity)
        ]
        remainders = [(length % self.capacity, length) for length in lengths]
        piece_heap = [
            (-remainder, i, length - remainder)
            for i, (remainder, length) in enumerate(remainders)
            if remainder
        ]
        heapify(piece_heap)
        shared_sequences = [
            [] for _ in range(-(sum(entry[0] for entry in piece_heap) // self.capacity))
        ]
        # Sequences that fit the current piece go in a min-heap by cost, the rest in a max-heap by
        # free space.
        cost_heap = [
            (0.0, seq_index, self.capacity)
            for seq_index in range(len(shared_sequences))
        ]
        space_heap = []
        while piece_heap:
            neg_length, doc_index, start = heappop(piece_heap)
            pending_length = -neg_length
            while space_heap and (-space_heap[0][0] >= pending_length or not cost_heap):
                heappush(cost_heap, heappop(space_heap)[1])
            cost, seq_index, free_space = heappop(cost_heap)
            length = min(pending_length, free_space)
            shared_sequences[seq_index].append(Piece(doc_index, start, length))
            if length < free_space:
                remaining_space = free_space - length
                heappush(
                    space_heap,
                    (
                        -remaining_space,
                        (cost + self.cost(length), seq_index, remaining_space),
                    ),
                )
            if length < pending_length:
                heappush(
                    piece_heap, (length - pending_length, doc_index, start + length)
                )
        return full_sequences + shared_sequences


def pack_documents(
    documents: DataFrame,
    packing: Packing = Packing(),
    tokenizer_path: str | None = None,
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenize the documents, append the end token to each, and pack them into sequences.

    Returns one row per sequence with ``sequence_id``, ``n_tokens`` (before padding), ``cost``,
    ``ids`` (padded token ids as little-endian uint32) and ``pieces``. Each piece records its
    ``offset`` in the sequence and its ``start`` in the document.

    Each pool holds about ``pool_bytes`` of text and adds less than one sequence of padding. The
    result does not depend on partitioning. A null or empty text has only the end token. Every row
    is packed, including duplicates and rows with a null id. Extra columns are ignored.
    """
    texts = select_id_and_text(documents)
    total_bytes = texts.agg(
        F.sum(octet_length("text").cast("long") + _BYTES_PER_DOCUMENT)
    ).first()[0]
    n_pools = math.ceil((total_bytes or 1) / pool_bytes)
    pooled_texts = (
        texts.withColumn(
            "pool", pmod(xxhash64("doc_id", "text"), lit(n_pools)).cast("int")
        )
        .repartitionById(
            min(n_pools, shuffle_partitions(documents.sparkSession)), "pool"
        )
        .sortWithinPartitions("pool", "doc_id", "text")
    )
    resolved_path = tokenizer_file(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        return to_columnar_batches(
            _pack_pools(
                _encode_pools(batches, resolved_path, packing.end_id, pool_bytes),
                packing,
            )
        )

    return map_partitions(pooled_texts, pack_partition, _SEQUENCE_SCHEMA)


def _encode_pools(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, max_tokens: int
) -> Iterator[tuple[int, list]]:
    """Yield each pool's tokenized documents, in multiple chunks if it exceeds ``max_tokens``."""
    current_pool, chunk, chunk_tokens = None, [], 0
    for batch in batches:
        token_ids, bounds = encoder_for(tokenizer_path).encode(batch["text"], end_id)
        documents = zip(batch["doc_id"].to_pylist(), np.split(token_ids, bounds[1:-1]))
        for pool, document in zip(batch["pool"].to_pylist(), documents):
            if chunk and (pool != current_pool or chunk_tokens > max_tokens):
                yield current_pool, chunk
                chunk, chunk_tokens = [], 0
            current_pool = pool
            chunk.append(document)
            chunk_tokens += len(document[1])
    if chunk:
        yield current_pool, chunk


def _pack_pools(
    pools: Iterable[tuple[int, list]], packing: Packing
) -> Iterator[Record]:
    sequence_id = 0
    for pool, documents in pools:
        sequence_id = max(sequence_id, pool * _SEQUENCE_IDS_PER_POOL)
        for pieces in packing.assign([len(token_ids) for _, token_ids in documents]):
            yield {
                "sequence_id": sequence_id,
                **_build_padded_sequence(pieces, documents, packing),
            }
            sequence_id += 1


def _build_padded_sequence(
    pieces: list[Piece], documents: list, packing: Packing
) -> Record:
    n_tokens = sum(piece.length for piece in pieces)
    padded_ids = np.full(
        packing.padded_length(n_tokens), packing.pad_id, TOKEN_ID_DTYPE
    )
    piece_metadata, offset = [], 0
    for doc_index, start, length in pieces:
        doc_id, token_ids = documents[doc_index]
        padded_ids[offset : offset + length] = token_ids[start : start + length]
        piece_metadata.append((doc_id, start, length, len(token_ids), offset))
        offset += length
    return {
        "n_tokens": n_tokens,
        "cost": sum(packing.cost(piece.length) for piece in pieces),
        "ids": padded_ids.tobytes(),
        "pieces": piece_metadata,
    }


def describe_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, with its ``ids`` and their CRC-32."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    piece_token_ids = substring(
        "ids", col("offset") * bytes_per_token + 1, col("length") * bytes_per_token
    )
    checksum = crc32("ids").alias("ids_crc32")
    return (
        sequences.select("sequence_id", "ids", inline("pieces"))
        .withColumn("ids", piece_token_ids)
        .select(
            "doc_id",
            "start",
            "length",
            checksum,
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the location of each piece."""
    return describe_pieces(pack_documents(read_corpus(spark, folder))).drop("ids")
