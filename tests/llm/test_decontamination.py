from collections import Counter

import pytest

from ludolake.llm.decontamination import decontaminate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    tokenize_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(text, items):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, matched_ids - {None})))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "block_bytes": 900}])
def test_hits_match_brute_force(spark, sizes):
    items = [(key, generate_text(key, 8 + 3 * key)) for key in range(12)]
    items += [items[3], (100, items[9][1]), (None, "one two"), (20, None), (21, "?!")]
    items += [(22, "HA ha"), (23, "lo"), (24, "École")]
    words = items[11][1].split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:9]),
        " ".join(words[9:18]),
        generate_text(50, 30_000),
    ]
    for key, item in items[:12]:
        variant = item.upper() if key % 4 == 0 else item.replace(" ", ", ")[key:]
        texts.append(f"{generate_text(key + 60, key)} {variant} {items[key // 2][1]}")
    rows = [*enumerate(texts), (None, texts[-1]), (1, texts[-2]), (1, texts[-2])]
    result = decontaminate(
        documents(spark, rows), benchmark(spark, items), **sizes
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result
    ) == Counter((key, *brute_force_contamination(text, items)) for key, text in rows)
    for row in result:
        assert (
            len(tokenize_words(row.clean_text, WORD_PATTERN)) == row.n_words - row.n_hit
        )
        assert row.n_hit or row.clean_text == row.text


def test_overlapping_hits_are_removed_as_one_span(spark):
    benchmark_df = benchmark(spark, [(1, "b c d"), (2, "d e")])
    result_df = decontaminate(documents(spark, [(1, "é, B-c d; e. f")]), benchmark_df)
    row = result_df.first()
    assert (row.word_spans, row.byte_spans, row.clean_text) == (
        [(1, 5)],
        [(4, 12)],
        "é, . f",
    )
    assert_extra_columns_preserved(result_df, ("n_words", "item_ids"))


def test_empty_tables(spark):
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    row = decontaminate(documents(spark, [(1, "a")]), benchmark(spark, [])).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (1, 0, [], "a")
