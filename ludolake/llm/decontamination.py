"""Detect and remove benchmark contamination using an FM-index over each corpus shard."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    sort_array,
    when,
)

from ludolake.llm.arrays import (
    merge_spans,
    segment_ids,
    expand_ranges,
    run_start_mask,
    runs,
    sort_order,
    segment_sums,
)
from ludolake.llm.frames import utf8_bytes, settle, with_struct_fields
from ludolake.llm.sharding import assign_shards, stored_size
from ludolake.llm.succinct.fm_index import FmIndex
from ludolake.llm.succinct.suffixes import add_terminators
from ludolake.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    Texts,
    Words,
    lists,
    make_struct_array,
    text_slices,
)
from ludolake.sources.scratch import release

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20
SAMPLE_RATE = 16

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CONTAMINATION_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "item_ids": "array<string>",
    "word_spans": _SPANS_TYPE,
    "byte_spans": _SPANS_TYPE,
    "clean_text": "binary",
}


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with its ``text`` overlap with benchmark items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Any word in
    a matched window counts as a hit. Adds ``n_words``, ``n_hit``, the sorted distinct ``item_ids``
    as strings, the merged hits as ``word_spans`` and ``byte_spans``, and ``clean_text`` with those
    spans removed.

    Each task indexes its documents in shards of ``shard_bytes``, so the corpus is never shuffled.
    The benchmark is sized and broadcast in blocks of about ``block_bytes``, with one pass over the
    corpus per block.

    Edge cases: null or empty text in either table has no words; ``clean_text`` is null for null
    text. A text larger than ``shard_bytes`` gets its own shard. Rows are processed independently,
    so ids may be null or duplicated. Duplicate items are listed once; an item with a null id can
    match but is not listed. An empty corpus returns no rows, and an empty benchmark produces no
    hits. Existing columns with the output names are replaced; all others are preserved.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    result_df, materialized_dfs = docs_df, []
    spans = array().cast(_SPANS_TYPE)
    item_ids = array().cast("array<string>")
    for block_index, block in enumerate(
        _iter_benchmark_blocks(benchmark_df, block_bytes)
    ):
        if block_index:
            result_df = settle(result_df.drop("clean_text"))
            release(*materialized_dfs)
            materialized_dfs = [result_df]
        broadcast_block = docs_df.sparkSession.sparkContext.broadcast(block)
        search_udf = _make_search_udf(broadcast_block, window_words, shard_bytes)
        result_df = with_struct_fields(
            result_df,
            search_udf(utf8_bytes(), spans, item_ids),
            list(_CONTAMINATION_FIELDS),
        )
        spans = col("word_spans")
        item_ids = col("item_ids")
    return result_df.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "clean_text": when(
                col("text").isNotNull(), col("clean_text").cast("string")
            ),
        }
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), utf8_bytes().alias("text")
    )
    row_size = stored_size() + stored_size("item_id")
    num_blocks = (items_df.agg(F.sum(row_size)).first()[0] or 0) // block_bytes + 1
    if num_blocks == 1:
        yield items_df.toArrow()
        return
    sharded_df = settle(assign_shards(items_df, num_blocks, row_size, order="item_id"))
    for block_index in range(num_blocks):
        yield sharded_df.filter(col("shard") == block_index).select(
            "item_id", "text"
        ).toArrow()


@dataclass(frozen=True)
class _Windows:
    """Distinct benchmark windows, stored as spans of ``words``, and the items containing each."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "_Windows":
        words = _words(Texts.of(block["text"].combine_chunks()))
        word_ids, vocabulary = words.numbered()
        window_sizes = np.minimum(words.counts, window_words)
        window_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
        starts = expand_ranges(words.offsets[:-1], window_counts)
        item_indices = segment_ids(window_counts)
        lengths = window_sizes[item_indices]
        word_columns = [
            word_ids[starts + np.minimum(offset, lengths - 1)]
            for offset in range(window_words)
        ]
        order = sort_order(lengths, *word_columns)
        run_starts, run_lengths = runs(
            *(column[order] for column in (lengths, *word_columns))
        )
        distinct_indices = order[run_starts]
        window_items = lists(item_indices[order], run_lengths)
        item_ids = block["item_id"].combine_chunks()
        return cls(
            vocabulary,
            word_ids,
            starts[distinct_indices],
            lengths[distinct_indices],
            window_items,
            item_ids,
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, starting word offset and window index of each match in a shard."""
        word_ids, vocabulary = words.numbered()
        index = FmIndex(add_terminators(word_ids + 1, words.offsets), SAMPLE_RATE)
        symbols = pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
        first_rows, match_counts = index.search(
            symbols[self.words], self.starts, self.lengths
        )
        positions = index.locate(expand_ranges(first_rows, match_counts))
        text_starts = words.offsets + np.arange(len(words.offsets))
        rows = np.searchsorted(text_starts, positions, "right") - 1
        return rows, positions - text_starts[rows], segment_ids(match_counts)

    def holders(
        self, rows: np.ndarray, window_indices: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (row index, item id) pairs for the given matches."""
        rows, window_indices = _distinct_pairs(rows, window_indices)
        item_indices = self.items.take(window_indices)
        rows = np.repeat(rows, item_indices.value_lengths().to_numpy())
        rows, item_indices = _distinct_pairs(rows, item_indices.flatten().to_numpy())
        return rows, self.item_ids.take(item_indices)


def _make_search_udf(
    broadcast_block: Broadcast, window_words: int, shard_bytes: int
) -> Callable[..., Column]:
    """Build a UDF that searches a text and merges in the spans and item ids of previous passes."""

    @arrow_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _CONTAMINATION_FIELDS.items()
        )
    )
    def search(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        windows = _Windows.of(broadcast_block.value, window_words)
        for texts, spans, item_ids in batches:
            for shard in text_slices(texts, shard_bytes):
                yield _find_contamination(
                    windows, Texts.of(texts[shard]), spans[shard], item_ids[shard]
                )

    return search


def _find_contamination(
    windows: _Windows, texts: Texts, prev_spans: pa.Array, prev_item_ids: pa.Array
) -> pa.Array:
    words = _words(texts)
    hit_rows, starts, hit_windows = windows.occurrences(words)
    prev_starts, prev_ends = prev_spans.flatten().flatten()
    rows, starts, ends = merge_spans(
        np.concatenate([hit_rows, segment_ids(prev_spans.value_lengths().to_numpy())]),
        np.concatenate([starts, prev_starts]),
        np.concatenate([starts + windows.lengths[hit_windows], prev_ends]),
    )
    span_counts = np.bincount(rows, minlength=len(texts))
    first_words = words.offsets[rows] + starts
    last_words = words.offsets[rows] + ends - 1
    byte_starts = words.starts[first_words] - texts.offsets[rows]
    byte_ends = (words.starts + words.spelled.lengths)[last_words] - texts.offsets[rows]

    item_rows, new_ids = windows.holders(hit_rows, hit_windows)
    item_rows = np.concatenate(
        [item_rows, segment_ids(prev_item_ids.value_lengths().to_numpy())]
    )
    all_ids = pa.concat_arrays([new_ids, prev_item_ids.flatten()]).take(
        sort_order(item_rows)
    )
    return make_struct_array(
        n_words=words.counts,
        n_hit=segment_sums(ends - starts, span_counts),
        item_ids=lists(all_ids, np.bincount(item_rows, minlength=len(texts))),
        word_spans=lists(make_struct_array(start=starts, end=ends), span_counts),
        byte_spans=lists(
            make_struct_array(start=byte_starts, end=byte_ends), span_counts
        ),
        clean_text=texts.without(rows, byte_starts, byte_ends).to_arrow(),
    )


def _words(texts: Texts) -> Words:
    return texts.lower().words(ASCII_NON_ALPHANUMERIC)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = sort_order(left, right)
    order = order[run_start_mask(left[order], right[order])]
    return left[order], right[order]
