"""Queries that run the corpus operators on an input directory's tables and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from ludolake.llm.decontamination import decontaminate
from ludolake.llm.extraction import extract_main_text
from ludolake.llm.frames import utf8_bytes
from ludolake.llm.language import identify_language, train_prototypes
from ludolake.llm.minhash import MinHasher
from ludolake.llm.near_duplicates import near_duplicate_groups
from ludolake.llm.ngram_model import train_and_score
from ludolake.llm.packing import SEQUENCE_TOKENS, pack
from ludolake.llm.quality import RULES, Rule, evaluate_quality, learnt_abuse_rule
from ludolake.llm.repeats import remove_repeats
from ludolake.llm.sharding import assign_shards, stored_size
from ludolake.llm.tokens import WORD_TOKENIZER, tokenize_and_chunk, get_tokenizer_path
from ludolake.llm.word_lists import learn_abusive_words
from ludolake.sources import files
from ludolake.sources.inputs import input_path, read_with_inferred_schema

SHARDS = 16


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_with_inferred_schema(spark, sf_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = _read_documents(spark, sf_dir)
    evaluated_df = evaluate_quality(docs, build_quality_rules(docs, sf_dir))
    return evaluated_df.select("doc_id", *stat_cols, "base_failed", "kept")


def build_quality_rules(docs: DataFrame, input_dir: str) -> tuple[Rule, ...]:
    """Return the default rules, plus an abuse rule learned from ``labels`` when available."""
    spark = docs.sparkSession
    if not files.get_size_bytes(spark, input_path(input_dir, "labels")):
        return RULES
    words = learn_abusive_words(
        docs, read_with_inferred_schema(spark, input_dir, "labels")
    )
    return (*RULES, learnt_abuse_rule(words)) if words else RULES


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents, in id order, to 16 shards of nearly equal byte size."""
    sizes_df = _read_documents(spark, sf_dir).select(
        "doc_id", stored_size().alias("size"), crc32(utf8_bytes()).alias("text_crc32")
    )
    return assign_shards(sizes_df, SHARDS, col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's spans of 50+ bytes seen in earlier documents, and hash the rest."""
    return remove_repeats(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on two thirds of the documents."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _in_fold(1, of=3))
    prototypes = train_prototypes(docs.filter(~col("held_out")))
    return identify_language(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs that share 85% of their three-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, sf_dir), 85, MinHasher(shingle_words=3)
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the documents."""
    _, scores = train_and_score(_read_documents(spark, sf_dir), ~_in_fold(2, of=7))
    return scores


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    benchmark = read_with_inferred_schema(spark, sf_dir, "benchmark")
    return decontaminate(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk with its position in a 2048-token training sequence."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        _read_documents(spark, sf_dir), tokenizer_path, SEQUENCE_TOKENS, by_word=True
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, sf_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
