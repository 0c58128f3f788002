"""Learn a quality rule's word list from labelled documents, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    conv,
    count_if,
    desc,
    every,
    explode,
    left,
    length,
    lit,
    lower,
    md5,
    regexp_extract_all,
)

from ludolake.llm.frames import materialize_and_observe, text_or_empty
from ludolake.sources.scratch import release

LABELLED_ROWS = 20_000
MAX_WORDS = 5_000
MAX_WORD_CHARS = 64

# A listed word must occur in at least MIN_TOXIC_TEXTS toxic texts, be at least MIN_LIFT times as
# common in toxic texts as in clean ones, and occur in fewer than one in CLEAN_ONE_IN clean texts.
MIN_TOXIC_TEXTS = 5
MIN_LIFT = 20
CLEAN_ONE_IN = 500


def letter_words(text: Column) -> Column:
    """Extract lowercased runs of Unicode letters from a text."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def learn_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    labelled_rows: int = LABELLED_ROWS,
    max_words: int = MAX_WORDS,
) -> list[str]:
    """Return the words, in any language, that distinguish ``toxic`` documents from clean ones.

    The list is fitted on a deterministic sample of about ``labelled_rows`` ids, capped at twice
    that number. It has at most ``max_words`` entries, by descending toxic document frequency.

    Edge cases: labels with a null id, a null ``toxic`` value or no matching document are ignored.
    Duplicate texts count once. An id or text with conflicting labels is treated as clean. The list
    is empty unless both classes are present.
    """
    sampled_labels = _sample_labels(labels, labelled_rows)
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    class_counts = count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias(
        "in_clean"
    )
    texts, (n_toxic, n_clean) = materialize_and_observe(
        labelled_docs.groupBy("text").agg(every("toxic").alias("toxic")),
        array(*class_counts),
    )
    word = explode(array_distinct(letter_words(col("text")))).alias("word")
    top_words = (
        texts.select("toxic", word)
        .filter(length("word") <= MAX_WORD_CHARS)
        .groupBy("word")
        .agg(*class_counts)
        .filter(col("in_toxic") >= MIN_TOXIC_TEXTS)
        .filter(col("in_toxic") * n_clean >= MIN_LIFT * col("in_clean") * n_toxic)
        .filter(CLEAN_ONE_IN * col("in_clean") < n_clean)
        .orderBy(desc("in_toxic"), "word")
        .take(max_words)
    )
    release(texts)
    return [row.word for row in top_words]


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    id_hash = conv(left(md5(col("doc_id").cast("string")), lit(8)), 16, 10).cast("long")
    sampled = valid_labels.filter(
        id_hash < sample_size * 2**32 // max(valid_labels.count(), 1)
    )
    return (
        sampled.groupBy("doc_id")
        .agg(every("toxic").alias("toxic"))
        .limit(2 * sample_size)
    )
