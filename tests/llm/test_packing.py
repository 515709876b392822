"""Test that sequence packing preserves all tokens, leaves no gaps and uses best-fit placement."""

import math
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdshort.llm import queries
from holdshort.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from holdshort.llm.vocabularies import as_pre_token
from holdshort.llm.words import SpanCache, split_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    generate_text,
    with_conflicting_columns,
)


def assert_contiguous_packing(pieces, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_closes_fullest_bin_first():
    packer = BestFitPacker(capacity=10, open_bins=2)
    assert [packer.place(length) for length in (8, 6, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_lookup_matches_linear_scan_of_open_bins(lengths, open_bins):
    packer, free_capacities = BestFitPacker(20, open_bins), []
    for length in lengths:
        free_capacity = min(
            (capacity for capacity in free_capacities if capacity >= length), default=20
        )
        if free_capacity < 20:
            free_capacities.remove(free_capacity)
        if free_capacity > length:
            free_capacities = [
                *sorted(free_capacities)[len(free_capacities) == open_bins :],
                free_capacity - length,
            ]
        assert packer.place(length)[1] == 20 - free_capacity


def test_rejects_oversized_piece():
    with pytest.raises(ValueError):
        BestFitPacker(10, 2).place(11)


@settings(deadline=None, max_examples=300)
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_tokenizing_spans_matches_tokenizing_full_text(tokenizer, text):
    spans, _ = split_spans(pa.array([text]))
    assert [
        token for span in spans.to_pylist() for token in tokenizer.encode(span).ids
    ] == tokenizer.encode(text).ids


def test_as_pre_token_matches_pre_tokenizer(tokenizer):
    pre_tokens = {
        word: as_pre_token(word)
        for word in (f" a{chr(code_point)}b" for code_point in range(0x600))
    }
    assert pre_tokens[" aéb"] and not pre_tokens[" a×b"]
    for word, pre_token in pre_tokens.items():
        assert pre_token is None or [pre_token] == [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)
        ]


def test_cache_eviction_does_not_change_results():
    cache = SpanCache(lambda spans: (span.encode() for span in spans), 1000)
    texts = [generate_text(1, 200), "", generate_text(2, 50)]
    for _ in range(3):
        data, offsets = cache(pa.array(texts))
        assert [
            part.tobytes().decode() for part in np.split(data, offsets[1:-1])
        ] == texts


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, generate_text(0, 30_000)]
    docs = with_conflicting_columns(
        documents(spark, texts), "ids", "piece", "end", "key", "length", "offset"
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs, capacity=64), lanes=3, capacity=64, open_bins=4
    ).cache()
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert_contiguous_packing(pieces, 64)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        tokens_by_doc[piece.doc_id] += struct.unpack_from(
            f"<{piece.length}I", sequences[piece.sequence_id], 4 * piece.offset
        )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 0]
        for doc_id, text in enumerate(texts)
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, ["one", "one", None], doc_id=[7, 7, None])
    pieces = pack_pieces(tokenize_and_split(docs), lanes=1).collect()
    assert sorted((row.doc_id or 0, row.length) for row in pieces) == [
        (0, 1),
        (7, 2),
        (7, 2),
    ]
    assert assert_contiguous_packing(pieces, 2048) == 1
    assert pack_pieces(tokenize_and_split(docs.limit(0)), lanes=1).isEmpty()


def test_packing_is_near_optimal_on_generated_documents(
    spark, data_dir, generated, tokenizer
):
    pieces = queries.packed_pieces(spark, str(data_dir)).collect()
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(row.text or "").ids, 0]
        for doc_id, row in generated.items()
    }
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_tokens)
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_contiguous_packing(pieces, 2048) <= 1.03 * math.ceil(
        total_tokens / 2048
    )
