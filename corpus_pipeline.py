"""From raw documents to packed training sequences, in five stages.

Each stage consumes the output of the previous one. All but the last return the ``documents``
columns and drop any others. Empty input produces empty output. Handling of nulls, long texts and
duplicate rows is documented on each stage or on its underlying operator.
"""

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, when

from ludolake.llm.decontamination import decontaminate
from ludolake.llm.frames import materialize_and_clean_up, materialize_once
from ludolake.llm.near_duplicates import drop_near_duplicates
from ludolake.llm.packing import SEQUENCE_TOKENS, pack
from ludolake.llm.quality import evaluate_quality
from ludolake.llm.queries import build_quality_rules
from ludolake.llm.repeats import deduplicated_text, remove_repeats
from ludolake.llm.tokens import WORD_TOKENIZER, tokenize_and_chunk, get_tokenizer_path
from ludolake.session import get_session
from ludolake.sources import files
from ludolake.sources.inputs import (
    input_fingerprint,
    input_path,
    read_with_inferred_schema,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
INPUTS = ("documents", "benchmark", "labels")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    evaluated_df = evaluate_quality(
        docs.select(*DOCUMENT_COLUMNS), build_quality_rules(docs, sf_dir)
    )
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group and drop exact duplicate rows."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS)).distinct()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping documents left empty."""
    deduplicated_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS))
    return _apply_trimmed_text(
        deduplicated_df,
        deduplicated_text(),
        removed=col("n_removed"),
        of=col("n_bytes"),
    )


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the benchmark, dropping documents left with no words."""
    benchmark_df = read_with_inferred_schema(spark, sf_dir, "benchmark")
    decontaminated_df = decontaminate(docs.select(*DOCUMENT_COLUMNS), benchmark_df)
    return _apply_trimmed_text(
        decontaminated_df, col("clean_text"), removed=col("n_hit"), of=col("n_words")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    return pack(
        tokenize_and_chunk(
            docs, get_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, by_word=True
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline like :func:`run`, checkpointing each stage under ``output``.

    Checkpoints are keyed by a fingerprint of the input files. An interrupted job resumes from the
    last completed stage. If the input changes, it starts over and leaves old checkpoints in place.
    """
    available_inputs = [
        name for name in INPUTS if files.get_size_bytes(spark, input_path(sf_dir, name))
    ]
    version = input_fingerprint(spark, sf_dir, *available_inputs)[:16]
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_dir = files.join(output, version, name)
        docs = materialize_once(
            spark, checkpoint_dir, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for the results of the stages"
    )
    options = parser.parse_args()
    packed_df = run_with_checkpoints(get_session(), options.input, options.output)
    packed_df.agg(
        count_if(col("piece") == 0).alias("documents"),
        F.sum("length").alias("tokens"),
        count_if(col("offset") == 0).alias("sequences"),
    ).show()


def _apply_trimmed_text(
    docs: DataFrame, text: Column, removed: Column, of: Column
) -> DataFrame:
    """Update the text and length of trimmed documents, dropping those that were fully removed."""
    is_trimmed = removed > 0
    return (
        docs.filter(~is_trimmed | (removed < of))
        .withColumn("text", when(is_trimmed, text).otherwise(col("text")))
        .withColumn(
            "n_chars", when(is_trimmed, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


if __name__ == "__main__":
    main()
