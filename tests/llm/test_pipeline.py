import numpy as np
import pytest
from pyspark.sql.functions import col, concat, length, lit, raise_error, when
from tokenizers import Tokenizer

import corpus_pipeline
from ludolake.llm.tokens import WORD_TOKENIZER, get_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)

QUESTION = generate_text(100, 25)
PASSAGE = generate_text(101, 60)


def make_corpus(spark, rows):
    metadata_columns = {"lang": lit(None).cast("string"), "source": lit("web")}
    metadata_columns["n_chars"] = length("text").cast("long")
    return documents(spark, rows).withColumns(metadata_columns)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_packed_tokens_exclude_duplicate_contaminated_and_low_quality_text(
    spark, folder
):
    unique_texts = [generate_text(seed, 150) for seed in range(5)]
    texts = {
        0: unique_texts[0],
        1: f"{unique_texts[1]} {PASSAGE}",
        2: f"{unique_texts[2]}:{PASSAGE}",
        3: f"{unique_texts[3]} ({QUESTION})",
        4: unique_texts[4].upper(),
        5: unique_texts[0],
        6: apply_random_edits(unique_texts[0], 0, 1),
        7: None,
    }
    make_corpus(spark, texts.items()).write.parquet(f"{folder}/documents.parquet")
    expected_texts = {
        0: unique_texts[0],
        1: texts[1],
        2: f"{unique_texts[2]}:",
        3: f"{unique_texts[3]} ()",
    }
    encode = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER)).encode
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert {
        chunk.doc_id: np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks
    } == {
        doc_id: [*encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 20, 20]),
        ("near_dedup", [None, *range(8), 20]),
        ("suffix_dedup", [None, *range(8), 20, 20]),
        ("decontamination", [None, *range(8), 20, 20]),
        ("packing", [None, *range(8), 20, 20]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_corpus(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, generate_text(0, 80)),
            *[(20, generate_text(1, 80))] * 2,
        ],
    )
    result = stage(spark, docs, folder)
    if name == "packing":
        result = result.filter("piece = 0")
    else:
        input_df = docs.select(*corpus_pipeline.DOCUMENT_COLUMNS)
        assert result.dtypes == input_df.dtypes
        assert set(collect_sorted_rows(result)) <= set(collect_sorted_rows(input_df))
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == kept
    assert stage(spark, make_corpus(spark, []), folder).collect() == []


def test_resumes_from_checkpoint_and_restarts_when_input_changes(
    spark, folder, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def append_stage_name(spark, docs, folder):
            started_stages.append(name)
            should_fail = lit(len(started_stages) == 2) & (col("doc_id") == 1)
            text = when(should_fail, raise_error("stopped")).otherwise(
                concat("text", lit(name))
            )
            return docs.select("doc_id", text.alias("text"))

        return name, append_stage_name

    def run():
        return collect_sorted_rows(
            corpus_pipeline.run_with_checkpoints(spark, folder, f"{folder}/results")
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage("a"), make_stage("b")])
    make_corpus(spark, [(1, "x")]).write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(match="stopped"):
        run()
    assert run() == run() == [(1, "xab")]
    assert started_stages == ["a", "b", "b"]

    make_corpus(spark, [(2, "y")]).write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    assert run() == [(1, "xab"), (2, "yab")]
