from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from ludolake.llm.minhash import MinHasher
from ludolake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import collect_sorted_rows
from tests.events import recorded
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    tokenize_words,
)


def shingles(text, width):
    words = tokenize_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_duplicates(rows, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingle_sets
    )


@pytest.mark.parametrize(("width", "percent", "small_bucket"), [(3, 85, 8), (5, 80, 1)])
def test_groups_match_brute_force_for_clusters_chains_and_edge_cases(
    spark, width, percent, small_bucket
):
    chain = [generate_text(1, 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 3))
    outlier = apply_random_edits(generate_text(0, 150), 0, 7)
    texts = [
        *EDGE_CASE_TEXTS,
        *[text and text.upper() for text in EDGE_CASE_TEXTS],
        *[
            apply_random_edits(generate_text(0, 150), seed, seed % 8)
            for seed in range(120)
        ],
        *[apply_random_edits(outlier, seed, 2) for seed in range(4)],
        *[
            f"{generate_text(2, 100)} {generate_text(seed, seed)}"
            for seed in range(3, 40)
        ],
        *chain,
    ]
    rows = [(position * 89 % 211 - 20, text) for position, text in enumerate(texts)]
    result = near_duplicate_groups(
        documents(spark, rows), percent, MinHasher(width), small_bucket
    )
    assert collect_sorted_rows(result) == brute_force_near_duplicates(
        rows, width, percent
    )


def test_copies_similar_only_to_highest_id_original_avoid_quadratic_shuffle(spark):
    num_copies = 600
    original = [f"word{i}" for i in range(200)]

    def make_edited_copy(doc_id):
        edit_positions = Random(doc_id).sample(range(len(original)), 10)
        return " ".join(
            f"{doc_id}:{i}" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    docs = documents(
        spark,
        enumerate([*map(make_edited_copy, range(num_copies)), " ".join(original)]),
    )
    hasher = MinHasher(1)
    with recorded(spark) as execution:
        groups = collect_sorted_rows(
            near_duplicate_groups(docs, 85, hasher), "component_id"
        )
    assert groups == [(0,)] * (num_copies + 1)
    assert (
        max(map(sum, execution.shuffle_reads.values())) <= 2 * hasher.bands * num_copies
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = enumerate(
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ]
    )
    result = near_duplicate_groups(documents(spark, rows), 85, MinHasher(1))
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("bits", [1, 2])
def test_similarity_estimate_corrects_for_hash_collisions(spark, bits):
    hasher = MinHasher(3, bits=bits)
    pairs = [
        (
            generate_text(seed, 300),
            apply_random_edits(generate_text(seed, 300), seed, 12 * seed),
        )
        for seed in range(30)
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    signatures = [hasher.sketch(col(name)).signature for name in pairs_df.columns]
    for left, right, estimate in pairs_df.select(
        "*", hasher.similarity(*signatures)
    ).collect():
        left = shingles(left, 3)
        right = shingles(right, 3)
        jaccard = len(left & right) / len(left | right)
        assert abs(estimate - jaccard) <= 4 * hasher.standard_error(jaccard)


def test_duplicate_and_null_ids(spark):
    text = generate_text(0, 20)
    docs = documents(spark, [(1, text), (1, text), (2, text), (None, text)])
    groups = collect_sorted_rows(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    )
    assert groups == [(None, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (1,)]
    assert_extra_columns_preserved(deduplicated_df, ())


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
