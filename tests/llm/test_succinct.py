"""Test the succinct data structures against naive reference implementations."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ludolake.llm.anchors import split_at_anchors
from ludolake.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    expand_ranges,
    sort_order,
)
from ludolake.llm.packets import pack, unpack
from ludolake.llm.succinct.bits import BitVector, EliasFano
from ludolake.llm.succinct.fm_index import FmIndex
from ludolake.llm.succinct.run_index import RunIndex
from ludolake.llm.succinct.suffixes import build_suffix_array
from ludolake.llm.succinct.trie import (
    Level,
    lookup_paths,
    open_trie,
    quantise,
    save_trie,
)
from ludolake.llm.texts import Texts
from tests.llm.corpora import generate_text

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
symbol_strings = st.lists(
    st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=5
)
byte_strings = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=30).map(bytes)


def integers(values) -> np.ndarray:
    return np.array(values, np.int64)


def make_texts(strings) -> Texts:
    return Texts.of(pa.array(strings, pa.binary()))


@hypothesis_settings
@given(
    st.lists(
        st.tuples(*[st.integers(0, max_value) for max_value in (3, 2**62, 2**30)]),
        min_size=1,
    )
)
def test_sort_order_is_stable_for_any_key_width(rows):
    order = sort_order(*map(integers, zip(*rows, strict=True)))
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_packets_round_trip(columns):
    assert [
        column.tolist() for column in unpack(pack(*map(integers, columns)))
    ] == columns


def test_adjacent_and_overlapping_spans_merge_only_within_a_group():
    spans = [(0, 5, 9), (0, 0, 5), (0, 1, 2), (0, 10, 11), (1, 0, 1)]
    merged = merge_spans(*map(integers, zip(*spans, strict=True)))
    assert np.transpose(merged).tolist() == [[0, 0, 9], [0, 10, 11], [1, 0, 1]]


@hypothesis_settings
@given(st.lists(st.lists(st.sampled_from(b"ab \n\x00")).map(bytes), min_size=1))
def test_words_respect_text_boundaries_and_hash_by_content(strings):
    words = make_texts(strings).words()
    expected = [word for string in strings for word in string.split()]
    assert words.counts.tolist() == [len(string.split()) for string in strings]
    assert words.spelled.to_arrow().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@hypothesis_settings
@given(st.lists(st.booleans(), max_size=300))
def test_rank_and_select(bits):
    vector = BitVector.of(np.array(bits, bool))
    assert (
        vector.rank(np.arange(len(bits) + 1)).tolist()
        == lengths_to_offsets(integers(bits)).tolist()
    )
    assert vector.select(np.arange(sum(bits))).tolist() == np.flatnonzero(bits).tolist()


@hypothesis_settings
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**50), min_size=1).map(sorted))
def test_elias_fano_access_and_successor(values):
    sequence = EliasFano.of(integers(values))
    assert sequence.get(np.arange(len(values))).tolist() == values
    targets = [max(value + delta, 0) for value in values for delta in (-1, 0, 1, 2**20)]
    indices, is_exact_match = sequence.successor(integers(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_exact_match.tolist() == [target in values for target in targets]


@hypothesis_settings
@given(symbol_strings, st.sampled_from([1, 2**20]))
def test_suffixes_are_sorted_up_to_their_terminator(strings, scale):
    text = [symbol * scale for string in strings for symbol in (*string, 0)]
    expected = sorted(
        range(len(text)), key=lambda start: text[start : text.index(0, start)]
    )
    assert build_suffix_array(integers(text)).tolist() == expected


@hypothesis_settings
@given(symbol_strings, st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(strings, pattern):
    text = [symbol for string in strings for symbol in (*string, 0)]
    index = FmIndex(integers(text), sample_rate=5)
    encoded_pattern = integers([symbol * (symbol in text) for symbol in pattern])
    rows = expand_ranges(
        *index.search(encoded_pattern, integers([0]), integers([len(pattern)]))
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(rows).tolist()) == expected


@hypothesis_settings
@given(
    st.lists(st.tuples(st.lists(byte_strings, min_size=1), byte_strings), min_size=1)
)
def test_matching_statistics_are_computed_per_group(groups):
    indexed = [
        (group_id, string)
        for group_id, (group_strings, _) in enumerate(groups)
        for string in group_strings
    ]
    group_ids, strings = zip(*indexed, strict=True)
    index = RunIndex(make_texts(strings), integers(group_ids))
    queries = make_texts([query for _, query in groups])
    expected = [
        sum(
            any(query[start : end + 1] in string for string in group_strings)
            for end in range(start, len(query))
        )
        for group_strings, query in groups
        for start in range(len(query))
    ]
    assert (
        index.matching_statistics(queries, np.arange(len(groups))).tolist() == expected
    )


def test_duplicate_texts_do_not_increase_run_count():
    text = generate_text(1, 40).encode()
    single_index, duplicated_index = (
        RunIndex(make_texts([text] * n), np.zeros(n, np.int64)) for n in (1, 100)
    )
    assert single_index.runs == duplicated_index.runs


@settings(hypothesis_settings, max_examples=10)
@given(st.integers(8, 60))
def test_every_window_is_in_one_piece_and_equal_windows_share_an_anchor(window):
    strings = [
        b"",
        generate_text(1, 30_000, 12).encode(),
        b"short",
        b"z" * 200,
        generate_text(2, 99, 12).encode(),
    ]
    splits = split_at_anchors(make_texts(strings), window)
    seen = []
    anchor_by_window = {}
    for row, start, length, anchor in np.transpose(
        list(vars(splits).values())
    ).tolist():
        for offset in range(start, start + length - window + 1):
            seen.append((row, offset))
            assert (
                anchor_by_window.setdefault(
                    strings[row][offset : offset + window], anchor
                )
                == anchor
            )
    assert seen == [
        (row, offset)
        for row, string in enumerate(strings)
        for offset in range(len(string) - window + 1)
    ]


def test_quantisation_error_is_less_than_bin_width():
    values = np.random.default_rng(0).normal(size=5_000)
    codes, codebook = quantise(values, 8)
    assert codes.itemsize == 1
    assert np.abs(codebook[codes] - values).max() < np.ptp(values) / 256


def test_memory_mapped_trie_lookup(tmp_path):
    levels = [
        Level.of(integers([2]), integers([0, 7]), np.array([0.5, 1.5]), bits=8),
        Level.of(
            integers([2, 1]), integers([3, 9, 0]), np.array([-1.0, 2.0, 4.0]), bits=12
        ),
    ]
    save_trie(levels, uri := (tmp_path / "small.trie").as_uri())
    mapped_trie = open_trie(uri)
    assert not mapped_trie[1].codes.flags.writeable
    paths = [(0, 3), (0, 9), (0, 10), (0, 0), (5, 3), (7, 0), (7, 3)]
    unigram_nodes, bigram_nodes = lookup_paths(
        mapped_trie, list(map(integers, zip(*paths, strict=True)))
    )
    assert unigram_nodes.tolist() == [0, 0, 0, 0, -1, 1, 1]
    assert bigram_nodes.tolist() == [0, 1, -1, -1, -1, 2, -1]
    assert mapped_trie[1].values(np.arange(3)).tolist() == [-1.0, 2.0, 4.0]
