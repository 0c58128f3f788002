"""A corpus-wide trigram language model, sharded across Elias-Fano tries."""

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, least, lit

from ludolake.llm import ngram_shards as tasks
from ludolake.llm.frames import estimate_num_partitions, settle
from ludolake.llm.ngram_shards import ModelLayout, Smoothing
from ludolake.llm.packets import shuffle_packets
from ludolake.llm.vocabulary import Frequencies, Vocabulary, build_word_blocks
from ludolake.sources import files
from ludolake.sources.scratch import release, temporary_folder

SHARD_TOKENS = 1_000_000

# Caps the number of hot pairs: at most N pairs can each make up more than 1/N of a corpus.
MAX_HOT_PAIRS = 100_000

_LAYOUT_FILE = "layout.json"
_TEXT_KEY_SCHEMA = "block long, row long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """A vocabulary and a table of trie metadata: ``shard``, ``path``, ``trigrams``, ``bytes``."""

    vocabulary: Vocabulary
    tries: DataFrame
    layout: ModelLayout

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model that :func:`train_and_score` saved to ``folder``."""
        layout_json = files.read_text(spark, files.join(folder, _LAYOUT_FILE))
        if layout_json is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        fields = json.loads(layout_json, object_hook=_lists_to_arrays)
        frequencies = Frequencies(**fields.pop("frequencies"))
        layout = ModelLayout(
            frequencies, Smoothing(**fields.pop("smoothing")), **fields
        )
        words, tries = (
            spark.read.parquet(files.join(folder, name)) for name in ("words", "tries")
        )
        return cls(Vocabulary(words, frequencies), tries, layout)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the same columns as :func:`train_and_score`."""
        blocks = build_word_blocks(docs, lit(False))
        encoded = self.vocabulary.encode(blocks)
        release(blocks)
        return self.score_blocks(encoded)

    def score_blocks(self, encoded: DataFrame) -> DataFrame:
        """Score encoded blocks by looking up trigrams in their shards and summing per text.

        Terms that depend only on unigram counts are computed map-side, so no block is shuffled.
        """
        requests = encoded.mapInArrow(
            partial(tasks.send_lookups, self.layout),
            "shard long, block long, packet binary",
        )
        # A sort-merge join groups each task's packets by shard, so it reads one trie at a time.
        routed = requests.join(
            self.tries.select("shard", "path").hint("merge"), "shard"
        )
        responses = settle(
            routed.mapInArrow(tasks.answer_lookups, "block long, packet binary")
        )
        gains = shuffle_packets(responses, "block").mapInArrow(
            tasks.total_gains, f"{_TEXT_KEY_SCHEMA}, gain double"
        )
        partial_scores = encoded.mapInArrow(
            partial(tasks.total_scores, self.layout),
            f"{_TEXT_KEY_SCHEMA}, {_SCORES_SCHEMA}",
        )
        # Force a sort-merge join: Spark only knows the gains' packed size and might broadcast them.
        joined = partial_scores.join(gains.hint("merge"), ["block", "row"], "left")
        score = col("score") + coalesce("gain", lit(0.0))
        return joined.withColumn("score", score).drop("block", "row", "gain")


def train_and_score(
    docs: DataFrame,
    is_train: Column,
    smoothing: Smoothing = Smoothing(),
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[NgramModel, DataFrame]:
    """Train on every ``text`` for which ``is_train`` is true, then score all texts.

    Tokens are the ASCII-lowercased words plus one end token. The scores contain each row's
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and the text's log10 probability under the unigram model (``base_score``) and the full model
    (``score``). No word or n-gram is pruned, and neither the vocabulary nor a trie is broadcast.
    There is one trie per ``shard_tokens`` training tokens, and hot word pairs are salted across
    shards. The model is temporary unless given a new ``folder`` that all executors can access.

    Edge cases: a null or empty text consists of just the end token, and long texts are not
    truncated. A null ``is_train`` is treated as false. Rows are counted and scored independently,
    so ids may be null or duplicated. Without training data, all scores are 0. Empty input returns
    no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    blocks = build_word_blocks(docs, is_train)
    vocabulary = Vocabulary.count(blocks)
    encoded = vocabulary.encode(blocks)
    release(blocks)

    num_shards = estimate_num_partitions(
        spark, vocabulary.frequencies.tokens, shard_tokens
    )
    layout = ModelLayout(
        vocabulary.frequencies,
        smoothing,
        num_shards,
        *_find_hot_pairs(encoded, num_shards),
    )
    if folder:
        vocabulary.words.write.parquet(files.join(folder, "words"))
    fs, path = files.resolve_path(spark, folder or temporary_folder(spark))
    build_tries = partial(
        tasks.build_tries, layout, fs.makeQualified(path).toUri().toString()
    )
    counts = encoded.mapInArrow(
        partial(tasks.send_counts, layout), "shard long, packet binary"
    )
    tries = shuffle_packets(counts, "shard").mapInArrow(
        build_tries, "shard long, path string, trigrams long, bytes long"
    )
    model = NgramModel(vocabulary, settle(tries), layout)
    if folder:
        model.tries.write.parquet(files.join(folder, "tries"))
        layout_json = json.dumps(asdict(layout), default=np.ndarray.tolist)
        files.create_text(spark, files.join(folder, _LAYOUT_FILE), layout_json)
    return model, model.score_blocks(encoded)


def _lists_to_arrays(fields: dict) -> dict:
    return {
        name: np.array(value, np.int64) if isinstance(value, list) else value
        for name, value in fields.items()
    }


def _find_hot_pairs(
    encoded: DataFrame, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word pairs that would skew a shard, and the number of salt values for each.

    Counts are approximate, as they only include blocks in which the pair is frequent. This is
    enough to balance the shards, and affects scores only through per-shard quantization.
    """
    one_in = min(4 * num_shards, MAX_HOT_PAIRS)
    num_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 1
    hot_pairs = (
        encoded.mapInArrow(
            partial(tasks.frequent_pairs, one_in), "pair long, times long"
        )
        .groupBy("pair")
        .agg(
            least(ceil(F.sum("times") / num_tokens * one_in), lit(num_shards)).alias(
                "lanes"
            )
        )
        .filter(col("lanes") > 1)
        .toArrow()
        .sort_by("pair")
    )
    return hot_pairs["pair"].to_numpy(), hot_pairs["lanes"].to_numpy()
