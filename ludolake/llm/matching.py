"""Task-local search for chunk windows that also occur in an earlier document."""

import numpy as np
import pyarrow as pa

from ludolake.llm.arrays import (
    bit_width,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
    run_start_mask,
    runs,
    slice_by_size,
    segment_sums,
)
from ludolake.llm.succinct.run_index import RunIndex
from ludolake.llm.texts import Texts

CHUNKS_PER_INDEX = 12_000

# A chunk is a span of a document. Its text is kept while unmatched and set to null once matched.
CHUNK_SCHEMA = pa.schema(
    [
        ("anchor", pa.int64()),
        ("doc", pa.int64()),
        ("variant", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("text", pa.binary()),
    ]
)


def split_by_match(chunks: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Split chunks into runs of windows that do or do not match an earlier document in the batch."""
    texts = Texts.of(chunks["text"])
    matched = _find_matched_windows(chunks, window_size)
    window_counts = texts.lengths - window_size + 1
    rows = segment_ids(window_counts)
    run_starts, run_lengths = runs(rows, matched)
    rows = rows[run_starts]
    lengths = run_lengths + window_size - 1
    is_unmatched = ~matched[run_starts]
    relative_starts = run_starts - lengths_to_offsets(window_counts)[rows]
    unmatched_texts = texts.spans(
        (texts.offsets[rows] + relative_starts)[is_unmatched], lengths[is_unmatched]
    )
    return pa.record_batch(
        [
            *chunks.select(["anchor", "doc", "variant"]).take(rows).columns,
            chunks["start"].to_numpy()[rows] + relative_starts,
            lengths,
            unmatched_texts.to_arrow().take(
                pa.array(np.cumsum(is_unmatched) - 1, mask=~is_unmatched)
            ),
        ],
        schema=CHUNK_SCHEMA,
    )


def _find_matched_windows(chunks: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Return a mask of the chunk windows that also occur in a chunk of an earlier document.

    For each anchor, the first document is indexed and the others are queried against it. Fully
    matched chunks contain no new windows and are pruned. The remaining documents are repeatedly
    bisected, indexing the earlier half and querying with the later half, so each document is
    compared with every earlier one once and never with itself.
    """
    anchors = chunks["anchor"].to_numpy()
    doc_ids = chunks["doc"].to_numpy()
    encoded_texts = chunks["text"].dictionary_encode()
    window_counts = chunks["length"].to_numpy() - window_size + 1
    offsets = lengths_to_offsets(window_counts)
    matched = np.zeros(offsets[-1], bool)
    has_unmatched = np.ones(len(chunks), bool)

    def rank_docs_per_anchor(rows: np.ndarray) -> np.ndarray:
        ranks = np.cumsum(run_start_mask(anchors[rows], doc_ids[rows]))
        return ranks - np.maximum.accumulate(ranks * run_start_mask(anchors[rows]))

    def mark_matches(
        rows: np.ndarray, subgroup_ids: np.ndarray, is_query: np.ndarray
    ) -> None:
        group_starts, group_sizes = runs(anchors[rows], subgroup_ids)
        has_both_sides = (
            ~is_query[group_starts] & is_query[group_starts + group_sizes - 1]
        )
        group_starts = group_starts[has_both_sides]
        group_sizes = group_sizes[has_both_sides]
        for group_slice in slice_by_size(group_sizes, CHUNKS_PER_INDEX):
            batch_indices = expand_ranges(
                group_starts[group_slice], group_sizes[group_slice]
            )
            query_rows = rows[batch_indices[is_query[batch_indices]]]
            window_indices = expand_ranges(
                offsets[query_rows], window_counts[query_rows]
            )
            strings = encoded_texts.take(rows[batch_indices])
            group_ids = segment_ids(group_sizes[group_slice])
            matched[window_indices] |= _find_long_matches(
                strings, group_ids, is_query[batch_indices], window_size
            )
            has_unmatched[query_rows] = (
                segment_sums(matched[window_indices], window_counts[query_rows])
                < window_counts[query_rows]
            )

    rows = np.lexsort([doc_ids, anchors])
    is_query = rank_docs_per_anchor(rows) > 0
    mark_matches(rows, np.zeros_like(rows), is_query)
    rows = rows[is_query & has_unmatched[rows]]
    ranks = rank_docs_per_anchor(rows)
    for level in reversed(range(bit_width(ranks))):
        rows, ranks = rows[has_unmatched[rows]], ranks[has_unmatched[rows]]
        mark_matches(rows, ranks >> level + 1, (ranks >> level & 1).astype(bool))
    return matched


def _find_long_matches(
    strings: pa.DictionaryArray,
    group_ids: np.ndarray,
    is_query: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return a mask of the query windows that occur in a non-query string of the same group.

    Strings are deduplicated on each side of a group, so each is indexed or queried only once.
    """
    num_distinct = len(strings.dictionary)
    keys = group_ids * num_distinct + strings.indices.to_numpy()
    index_keys, _ = np.unique_counts(keys[~is_query])
    query_keys, inverse_indices = np.unique_inverse(keys[is_query])
    indexed_texts, queries = (
        Texts.of(strings.dictionary.take(key % num_distinct))
        for key in (index_keys, query_keys)
    )
    match_lengths = RunIndex(
        indexed_texts, index_keys // num_distinct
    ).matching_statistics(queries, query_keys // num_distinct)
    starts = expand_ranges(
        queries.offsets[inverse_indices],
        queries.lengths[inverse_indices] - window_size + 1,
    )
    return match_lengths[starts] >= window_size
