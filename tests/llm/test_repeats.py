import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from ludolake.llm import repeats
from ludolake.llm.anchors import split_at_anchors
from ludolake.llm.repeats import deduplicated_text, remove_repeats
from ludolake.llm.texts import Texts
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.events import recorded

COLUMNS = ("n_bytes", "n_removed", "spans", "kept_bytes")


def brute_force_repeats(rows, window):
    first_ranks, results = {}, []
    ranked_rows = [
        (2**63 if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    for rank, doc_id, text in sorted(ranked_rows, key=lambda row: row[0]):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_ranks.setdefault(text[start : start + window], rank) < rank:
                removed_mask[start : start + window] = b"\x01" * window
        spans = tuple(run.span() for run in re.finditer(b"\x01+", removed_mask))
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(text), sum(removed_mask), spans, kept_bytes))
    return Counter(results)


def found(spark, rows, **options):
    result = remove_repeats(documents(spark, rows), **options).select(
        "doc_id", *COLUMNS
    )
    return Counter(
        (*row[:3], tuple(map(tuple, row[3])), row[4]) for row in result.collect()
    )


def test_matches_brute_force_for_copies_edits_passages_and_edge_cases(spark):
    base_text = generate_text(0, 400)
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[apply_random_edits(base_text, seed, seed % 9) for seed in range(30)],
        *[
            f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30)}"
            for seed in range(2, 30)
        ],
        *["q" * 49, "q" * 49, "r" * 50, "r" * 50, passage[:30], passage[30:60]],
        generate_text(99, 40_000) + base_text,
    ]
    rows = [(position * 37 % 101 - 50, text) for position, text in enumerate(texts)]
    rows += [
        (None, base_text),
        (None, generate_text(70, 50)),
        (900, generate_text(70, 50)),
    ]
    rows += [
        (500, generate_text(71, 50)),
        (500, generate_text(71, 50)),
        (500, generate_text(71, 40) + passage),
    ]
    assert found(spark, rows) == brute_force_repeats(rows, 50)


@pytest.mark.parametrize(("window", "max_pieces"), [(21, 4_096), (50, 2)])
def test_dense_matches_with_small_blocks_and_split_anchors(
    spark, monkeypatch, window, max_pieces
):
    monkeypatch.setattr(repeats, "TEXT_BLOCK_BYTES", 3_000)
    monkeypatch.setattr(repeats, "PIECE_BLOCK_BYTES", 8_000)
    shared_line = "a line that is in every single document"
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 60, 4)} {shared_line} {generate_text(doc_id + 500, 9, 30)}",
        )
        for doc_id in range(150)
    ]
    result = found(spark, rows, min_match=window, max_pieces=max_pieces)
    assert result == brute_force_repeats(rows, window)


def test_removal_ending_mid_character_leaves_valid_utf8(spark):
    shared_prefix = "s" * 60
    result = remove_repeats(
        documents(spark, [(1, shared_prefix + "é"), (2, shared_prefix + "è end")])
    )
    assert_extra_columns_preserved(result, COLUMNS)
    row = result.filter("doc_id = 2").select("kept_bytes", deduplicated_text()).first()
    assert tuple(row) == (b"\xa8 end", " end")


def test_empty_input(spark):
    assert found(spark, []) == Counter()


def test_earlier_passage_is_removed_from_all_rows_sharing_an_id(spark, monkeypatch):
    passage = generate_text(0, 100)
    monkeypatch.setattr(repeats, "TEXT_BLOCK_BYTES", 2 * len(passage.encode()) + 10)
    rows = [(7, passage + " a"), (1, passage), (7, passage + " b")]
    single_partition_df = spark.createDataFrame(
        rows, "doc_id long, text string"
    ).coalesce(1)
    actual_rows = collect_sorted_rows(
        remove_repeats(single_partition_df), "doc_id", "kept_bytes"
    )
    assert actual_rows == [(1, passage.encode()), (7, b" a"), (7, b" b")]


def test_removal_drops_partial_characters_and_preserves_intact_ones(spark):
    # The removed span includes the last byte of the character before the passage and the first byte of the one after it.
    passage = generate_text(7, 40)
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    rows = [
        (1, f"one ©{passage}ä"),
        (2, f"{replacement_char} two é{passage}ü {replacement_char} end"),
    ]
    deduplicated_df = remove_repeats(documents(spark, rows)).select(
        "doc_id", deduplicated_text()
    )
    assert dict(deduplicated_df.collect()) == {
        1: rows[0][1],
        2: f"{replacement_char} two  {replacement_char} end",
    }


def test_texts_are_sent_to_python_only_in_small_arrow_batches(spark, monkeypatch):
    rows = [
        (doc_id, f"{generate_text(doc_id // 2, 2_000)} end") for doc_id in range(600)
    ]
    docs = documents(spark, rows).coalesce(1)
    total_bytes = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def check_batch_size(batch):
            assert batch.nbytes < 3 * 2**20
            total_bytes.add(batch.nbytes)
            return batch

        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    result = remove_repeats(docs)
    with recorded(spark) as execution:
        kept_bytes_by_id = dict(result.select("doc_id", "kept_bytes").collect())
    assert kept_bytes_by_id == {
        row[0]: row[-1] for row in brute_force_repeats(rows[::2], 50)
    } | {doc_id: b"" for doc_id, _ in rows[1::2]}
    assert total_bytes.value > 6 * 2**20
    assert not any("Python" in node or "Arrow" in node for node in execution.nodes)
    assert spark.conf.get(config_key) == original_value


def test_splitting_at_anchors_has_bounded_peak_memory():
    block_size = repeats.TEXT_BLOCK_BYTES
    data = np.random.default_rng(0).integers(256, size=block_size, dtype=np.uint8)
    texts = Texts(data, np.arange(0, block_size + 1, 4_096))
    tracemalloc.start()
    try:
        splits = split_at_anchors(texts, 50)
        pieces = texts.spans(texts.offsets[splits.rows] + splits.starts, splits.lengths)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * block_size
    assert (np.bincount(splits.rows, splits.lengths - 49) == 4_096 - 49).all()
    assert pieces.to_arrow()[-1].as_py() == data[-splits.lengths[-1] :].tobytes()
