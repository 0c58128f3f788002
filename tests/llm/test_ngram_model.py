import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ludolake.llm import ngram_shards
from ludolake.llm.ngram_model import NgramModel, Smoothing, train_and_score
from ludolake.llm.packets import pack
from ludolake.llm.vocabulary import FIRST_WORD, Frequencies
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.events import recorded
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, tokenize_words

START, END = 0, 1


class ReferenceNgramModel:
    """Dictionary-based reference model that applies the smoothing formula to each token."""

    def __init__(self, texts):
        self.counts, self.contexts = Counter(), Counter()
        for text in texts:
            for trigram in self.trigrams(text):
                self.counts.update(trigram[start:] for start in range(3))
                self.contexts.update(trigram[start:-1] for start in range(3))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def trigrams(text):
        tokens = [START, START, *tokenize_words(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:], strict=False))

    def probability(self, ngram):
        total = self.contexts[()]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (total + len(self.words) + 1)
        expected_count = total * math.prod(
            self.contexts[(word,)] / total for word in ngram[:-1]
        )
        prior_strength = 8 * max(expected_count, 1) ** 0.75
        smoothed_count = self.counts[ngram] + prior_strength * self.probability(
            ngram[1:]
        )
        return smoothed_count / (self.contexts[ngram[:-1]] + prior_strength)

    def result(self, text):
        ngrams = self.trigrams(text)
        base_score, score = (
            sum(math.log10(self.probability(g[n:])) for g in ngrams) for n in (2, 0)
        )
        num_known = sum(self.counts[ngram[2:]] > 0 for ngram in ngrams)
        return len(ngrams), num_known, self.contexts[()], base_score, score


def make_corpus():
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 5 * seed, 300) for seed in range(60)],
    ]
    texts += [generate_text(seed, 200).replace(" ", " of the ") for seed in range(9)]
    return [*enumerate(texts), (4, texts[4]), (None, generate_text(99, 40))]


def assert_scores(scores, rows, reference, per_token_tolerance):
    texts, actual_rows = dict(rows), scores.collect()
    assert Counter(row.doc_id for row in actual_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual_rows:
        *counts, base_score, score = reference.result(texts[row.doc_id])
        assert [row.n_tokens, row.n_known, row.train_tokens] == counts
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert row.score == pytest.approx(score, abs=per_token_tolerance * row.n_tokens)


@pytest.mark.parametrize(("bits", "per_token"), [(16, 1e-4), (8, 0.02)])
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, bits, per_token):
    monkeypatch.setattr(ngram_shards, "LOOKUPS_PER_STEP", 50)
    rows = make_corpus()
    reference = ReferenceNgramModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    )
    model, scores = train_and_score(
        documents(spark, rows),
        col("doc_id") % 3 > 0,
        Smoothing(bits=bits),
        str(tmp_path),
        700,
    )
    assert_scores(scores, rows, reference, per_token)
    assert all(
        is_held_out == (doc_id is None or doc_id % 3 == 0)
        for doc_id, is_held_out, *_ in scores.collect()
    )
    assert model.layout.hot_lanes.max() > 2
    assert len(list(tmp_path.glob("*.trie"))) == model.tries.count() > 8
    num_trigrams = sum(len(ngram) == 3 for ngram in reference.counts)
    assert model.tries.agg(F.sum("trigrams")).first()[0] == num_trigrams

    unseen_rows = [(1, generate_text(500, 300)), (2, "entirely new words")]
    loaded_model = NgramModel.load(spark, str(tmp_path))
    assert_scores(
        loaded_model.score(documents(spark, unseen_rows)),
        unseen_rows,
        reference,
        per_token,
    )


@pytest.mark.parametrize("shards", [8, 24, 60])
def test_hot_bigram_is_found_after_any_word(spark, shards):
    # The repeated text and its edited copies are synthetic test data.
    repeated_text = "please read the terms"
    other_words = [f"word{n}" for n in range(60)]
    train_texts = [*[repeated_text] * 3_000, " ".join(other_words)]
    edited_texts = [
        repeated_text.replace("please", word) for word in [*other_words, "unknown"]
    ]
    rows = list(enumerate(train_texts + edited_texts))
    reference = ReferenceNgramModel(train_texts)
    model, scores = train_and_score(
        documents(spark, rows),
        col("doc_id") < len(train_texts),
        Smoothing(bits=16),
        shard_tokens=math.ceil(reference.contexts[()] / shards),
    )
    assert model.layout.shards >= shards and model.layout.hot_lanes.max() > 2
    assert_scores(scores, rows, reference, 1e-4)


@pytest.mark.parametrize(
    "context", [(START, START), ("of", "the"), ("new", "lo"), ("lo", "new")]
)
def test_smoothed_probabilities_sum_to_one(context):
    reference = ReferenceNgramModel(text for _, text in make_corpus())
    next_words = [*reference.words, "any unknown word"]
    assert sum(
        reference.probability((*context, word)) for word in next_words
    ) == pytest.approx(1)


def test_joining_lookup_results_does_not_shuffle_tokens(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(1, "two words"), (1, "two words"), (2, None), (None, "unknown")]
    _, scores = train_and_score(documents(spark, rows), col("doc_id") == 1)
    exchange_inputs = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(scores, "formatted")
    )
    assert exchange_inputs and not any(
        re.search(r"\b(tokens|ids)#", columns) for columns in exchange_inputs
    )
    assert_scores(scores, rows, ReferenceNgramModel(["two words"] * 2), 0.02)


def test_counting_keeps_one_block_in_memory_at_a_time():
    num_tokens = 200_000
    words = np.arange(5_000)
    empty = np.zeros(0, np.int64)
    word_indices = np.random.default_rng(1).choice(words, num_tokens)
    block = {
        "learn": [True] * 100,
        "tokens": pack(np.full(100, num_tokens // 100), word_indices),
        "ids": [pack(words, words + FIRST_WORD)],
    }
    blocks = pa.RecordBatch.from_pylist(
        [block | {"block": block_id} for block_id in range(3)]
    )
    layout = ngram_shards.ModelLayout(
        Frequencies.of({120: len(words)}, 300), Smoothing(), 8, empty, empty
    )
    tracemalloc.start()
    try:
        assert sum(map(len, ngram_shards.send_counts(layout, iter([blocks])))) == 3 * 8
        assert tracemalloc.get_traced_memory()[1] < 140 * num_tokens
    finally:
        tracemalloc.stop()


def test_edge_case_scores_match_reference_with_small_blocks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    rows = [*make_corpus(), *[(300, "never learnt")] * 4, *[(303, None)] * 4]
    reference = ReferenceNgramModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    )
    _, scores = train_and_score(
        documents(spark, rows), col("doc_id") % 3 > 0, Smoothing(bits=16)
    )
    assert_scores(scores, rows, reference, 1e-4)


def test_empty_training_set(spark):
    _, scores = train_and_score(documents(spark, [(1, "two words")]), lit(False))
    assert collect_sorted_rows(scores) == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_empty_input(spark):
    assert train_and_score(documents(spark, []), lit(True))[1].collect() == []
