"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and intermediate column names that may collide with input columns.
CONFLICTING_COLUMNS = (
    "size",
    "shard",
    "Slot",
    "row",
    "place",
    "part",
    "count",
    "kept",
    "N_WORDS",
    "stats",
    "found",
    "spans",
    "doc",
    "variant",
    "node",
    "score",
    "block",
    "learn",
    "lane",
    "serial",
    "slots",
    "offset",
    "verdict",
    "capture",
    "pattern",
    "item_ids",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "one two",
    "no break ÉCOLE École \U0001f600 漢字 nul\x00byte",
    "a" * 30_000,
    "ha " * 3_000,
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random words, with frequencies skewed towards low word IDs."""
    rng = random.Random(seed)
    return " ".join(_word(int(vocab_size ** rng.random())) for _ in range(num_words))


def _word(word_id: int) -> str:
    syllables = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "zi", "pu")
    return "".join(syllables[int(digit)] for digit in str(word_id))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = [
            _word(rng.randrange(10**6)) for _ in range(rng.randrange(3))
        ]
    return " ".join(words)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split the text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) pairs, adding the conflicting columns."""
    ids, texts = zip(*rows, strict=True) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def assert_extra_columns_preserved(result_df: DataFrame, added) -> None:
    """Assert that column names are unique and extra columns not in ``added`` are unchanged."""
    names = [name.lower() for name in result_df.columns]
    assert len(names) == len(set(names))
    row = result_df.first()
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in added
    )
