"""Tests for sequence packing: exactly-once token coverage, fill rate and lowest-cost placement."""

from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from deedflow.llm.corpus import read_corpus
from deedflow.llm.packing import (
    Packing,
    Piece,
    describe_pieces,
    pack_documents,
    packed_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    collect_by_key,
    token_ids_crc32,
    create_documents_df,
    decode_token_ids,
    generate_prose,
    with_clashing_columns,
)
from tests.rows import collect_sorted_dicts, values


def brute_force_packing(packing, lengths):
    """Pack documents shorter than the sequence capacity, scanning all sequences for each placement."""
    sequences = [[] for _ in range(-(-sum(lengths) // packing.capacity))]
    pending = [Piece(doc_index, 0, length) for doc_index, length in enumerate(lengths)]

    def remaining_capacity(sequence):
        return packing.capacity - sum(piece.length for piece in sequence)

    while pending:
        pending.sort(key=lambda piece: (-piece.length, piece.document))
        doc_index, start, pending_length = pending.pop(0)
        length = min(pending_length, max(map(remaining_capacity, sequences)))
        candidates = (
            sequence for sequence in sequences if remaining_capacity(sequence) >= length
        )
        cheapest = min(
            candidates, key=lambda pieces: sum(packing.cost(p.length) for p in pieces)
        )
        cheapest.append(Piece(doc_index, start, length))
        if length < pending_length:
            pending.append(Piece(doc_index, start + length, pending_length - length))
    return sequences


@FAST_SETTINGS
@given(st.lists(st.integers(1, 15), max_size=30))
def test_assigns_longest_piece_to_cheapest_sequence_with_capacity(lengths):
    packing = Packing(capacity=16, attention_cost=0.25)
    assert packing.assign(lengths) == brute_force_packing(packing, lengths)


def test_sample_packs_every_token_once_with_high_fill_rate(
    spark, sample_folder, library_ids
):
    texts = values(read_corpus(spark, sample_folder), "doc_id", "text")
    ids_by_doc = {doc_id: [*library_ids(text), 0] for doc_id, text in texts}
    pieces = collect_sorted_dicts(packed_pieces(spark, sample_folder))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_lengths[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == token_ids_crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.997 * 1024 * len(sequence_lengths)


def test_edge_case_packing_is_independent_of_partitioning(spark, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 30_000)]),
        *[(99, generate_prose(2, 90))] * 60,
        (None, "no id"),
    ]
    input_df = create_documents_df(spark, rows)
    packing = Packing(capacity=100, end_id=5, pad_id=7)
    sequences = collect_by_key(
        pack_documents(input_df, packing, pool_bytes=9000), "sequence_id"
    )
    repartitioned_df = with_clashing_columns(input_df.repartition(3))
    assert (
        collect_by_key(
            pack_documents(repartitioned_df, packing, pool_bytes=9000), "sequence_id"
        )
        == sequences
    )

    actual = defaultdict(list)
    expected = defaultdict(list)
    for sequence in sequences.values():
        ids = decode_token_ids(sequence["ids"])
        n_tokens = sequence["n_tokens"]
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
        for piece in sequence["pieces"]:
            piece_ids = ids[piece["offset"] :][: piece["length"]]
            actual[piece["doc_id"]] += enumerate(piece_ids, piece["start"])
    for doc_id, text in rows:
        expected[doc_id] += enumerate([*library_ids(text), 5])
    assert all(
        sorted(actual[doc_id]) == sorted(tokens) for doc_id, tokens in expected.items()
    )


def test_null_and_duplicate_ids_do_not_skew_partitions(spark, as_if_large):
    input_df = create_documents_df(
        spark, [([None, 7][n % 2], generate_prose(n, 40)) for n in range(400)]
    )
    pieces_df = describe_pieces(pack_documents(input_df, pool_bytes=5000))
    partition_sizes = Counter(
        values(pieces_df.selectExpr("spark_partition_id() AS task"), "task")
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_power_of_two_length_is_not_padded_and_empty_input_yields_no_sequences(spark):
    assert list(
        map(len, values(pack_documents(create_documents_df(spark, ["a b c"])), "ids"))
    ) == [4 * 4]
    assert pack_documents(create_documents_df(spark, [])).isEmpty()


def test_invalid_utf8_is_packed_as_replacement_characters(spark, library_ids):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    input_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(unhex('61FF62')) AS text"
    )
    (ids,) = values(describe_pieces(pack_documents(input_df)), "ids")
    assert decode_token_ids(ids) == [*library_ids("a\ufffdb"), 0]
