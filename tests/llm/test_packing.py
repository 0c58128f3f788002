from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ludolake.llm import tokens
from ludolake.llm.bin_patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from ludolake.llm.packing import pack, sequences
from ludolake.llm.tokens import WORD_TOKENIZER, tokenize_and_chunk, get_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

CAPACITY = 30
hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=500
)


@cache
def fewest_bins(items, rooms=()):
    if not items:
        return len(rooms)
    options = [(*rooms, CAPACITY - items[0])]
    options += [
        (*rooms[:i], free_space - items[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(option)))
        for option in options
        if min(option) >= 0
    )


def count_packed_lengths(packing):
    return Counter(length for pattern in packing.elements() for length in pattern)


@hypothesis_settings
@given(
    st.lists(st.integers(1, CAPACITY), max_size=9)
    | st.lists(st.integers(6, 16), max_size=10)
)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining = reduce_by_dominance(Counter(lengths), CAPACITY)
    assert count_packed_lengths(fixed_bins) + remaining == Counter(lengths)
    assert all(sum(pattern) <= CAPACITY for pattern in fixed_bins)
    assert fixed_bins.total() + fewest_bins(tuple(remaining.elements())) == fewest_bins(
        tuple(lengths)
    )


@hypothesis_settings
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_packing_matches_per_item_best_fit(lengths):
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        free_spaces = sorted([*free_spaces, CAPACITY])
        free_spaces[
            next(i for i, free_space in enumerate(free_spaces) if free_space >= length)
        ] -= length
    packing = best_fit_decreasing(Counter(lengths), CAPACITY)
    assert count_packed_lengths(packing) == Counter(lengths)
    loads = sorted(
        CAPACITY - free_space for free_space in free_spaces if free_space < CAPACITY
    )
    assert sorted(map(sum, packing.elements())) == loads


def test_dominant_singles_pairs_and_triples_are_fixed_in_bulk():
    fixed_bins, remaining = reduce_by_dominance(
        {29: 5, 22: 10**9, 8: 10**9, 12: 1, 10: 1, 7: 1}, CAPACITY
    )
    assert (fixed_bins, remaining) == ({(29,): 5, (22, 8): 10**9, (12, 10, 7): 1}, {})


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 257)}
    packing = plan_bins(histogram, 256)
    assert len(packing) <= 4 * len(histogram)
    assert packing.total() < 1.001 * 10**12


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(tokens, "CACHED_WORDS", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 63,
        "x " * 64,
        "it's é ́e ΟΔΟΣ a<|endoftext|>b\x1cc",
    ]
    texts += [generate_text(seed, seed) for seed in range(90)] + ["same"] * 70
    chunks_df = tokenize_and_chunk(
        documents(spark, enumerate(texts)), get_tokenizer_path(name), 64, 0, by_word
    )
    packed_df = pack(chunks_df, 64)
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in sequences(packed_df).collect()
    }
    assert sorted(sequence_tokens) == list(range(len(sequence_tokens)))
    assert max(map(len, sequence_tokens.values())) == 64
    assert len(sequence_tokens) <= sum(map(len, sequence_tokens.values())) // 64 + 2

    doc_tokens = defaultdict(list)
    for chunk in packed_df.orderBy("doc_id", "piece").collect():
        assert chunk.start == len(doc_tokens[chunk.doc_id]) == 64 * chunk.piece
        doc_tokens[chunk.doc_id] += sequence_tokens[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    expected = [
        [*encode(text or "", add_special_tokens=False).ids, 0] for text in texts
    ]
    assert doc_tokens == dict(enumerate(expected))


def test_duplicate_chunks_and_invalid_lengths(spark):
    rows = [(1, 0, 2), (1, 0, 2), (None, None, 2), (2, 0, None), (3, 0, 7), (4, 0, 0)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length int")
    packed_df = pack(with_conflicting_columns(chunks_df), 6)
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset")
    assert placements == [(None, None)] * 3 + [(0, 0), (0, 2), (0, 4)]
    assert_extra_columns_preserved(packed_df, ("offset",))


def test_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), get_tokenizer_path(WORD_TOKENIZER), 64
    )
    assert pack(chunks_df, 64).collect() == []
