"""Test abusive word list learning. The words and labels in the inline test data are synthetic."""

import re

import pytest

from ludolake.llm.quality import RULES, learnt_abuse_rule, run_cascade
from ludolake.llm.word_lists import learn_abusive_words
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN = [(doc_id, generate_text(doc_id, 80, 50)) for doc_id in range(40)]
TOXIC = [
    (doc_id, generate_text(doc_id, 80, 50) + " Grümp!" + " blarg" * (doc_id % 2))
    for doc_id in range(40, 52)
]
LABELS = [(doc_id, 0) for doc_id, _ in CLEAN] + [(doc_id, 1) for doc_id, _ in TOXIC]


@pytest.fixture
def learn(spark):
    def learn_words(rows, labels, **limits):
        labels_df = with_conflicting_columns(
            spark.createDataFrame(labels, "doc_id long, toxic int")
        )
        return learn_abusive_words(documents(spark, rows), labels_df, **limits)

    return learn_words


def test_learns_abusive_words_despite_duplicates_and_edge_cases(learn):
    duplicate_rows = [(doc_id, "harmless") for doc_id in range(100, 120)]
    rows = [
        *CLEAN,
        *TOXIC,
        *TOXIC,
        *duplicate_rows,
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "grümp"),
    ]
    edge_case_labels = [(doc_id, 1) for doc_id in range(100, 300)] + [
        (None, 0),
        (40, None),
        (0, 1),
    ]
    assert learn(rows, LABELS + edge_case_labels) == ["grümp", "blarg"]


def test_respects_sample_size_and_word_list_limits(learn):
    assert learn(CLEAN + TOXIC, LABELS, max_words=1) == ["grümp"]
    assert learn(CLEAN + TOXIC, LABELS, labelled_rows=2) == []


@pytest.mark.parametrize(
    ("rows", "labels"), [([], LABELS), (TOXIC, []), (TOXIC, LABELS)]
)
def test_learns_no_words_unless_both_classes_are_present(learn, rows, labels):
    assert learn(rows, labels) == []


def test_abuse_rule_keeps_documents_below_match_threshold(spark):
    texts = [
        generate_text(0, num_words) + " Grümp!" * num_matches
        for num_words, num_matches in ((80, 3), (80, 2), (400, 3))
    ]
    result = run_cascade(
        documents(spark, enumerate(texts)), [learnt_abuse_rule(["grümp"])]
    )
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
    ]
    assert not re.search("Python|Arrow", get_physical_plan(result))


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark, samples):
    docs, labels = (
        spark.read.parquet(f"{samples}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    rule = learnt_abuse_rule(learn_abusive_words(docs, labels.filter("doc_id % 3 > 0")))
    held_out_df = docs.join(labels.filter("doc_id % 3 = 0 AND quality = 1"), "doc_id")
    verdicts = run_cascade(held_out_df, [*RULES, rule]).filter("NOT base_failed")
    keep_rate_by_label = dict(
        verdicts.selectExpr("toxic", "int(kept)").groupBy("toxic").avg("kept").collect()
    )
    assert keep_rate_by_label[1] < 0.15 and keep_rate_by_label[0] > 0.995
