"""A corpus as blocks of word numbers, and a vocabulary that numbers all words by frequency."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from ludolake.llm.arrays import lengths_to_offsets, runs
from ludolake.llm.frames import utf8_bytes, settle, with_index_per_key
from ludolake.llm.packets import shuffle_packets, pack, unpack
from ludolake.llm.texts import Texts, lists, text_slices
from ludolake.sources.scratch import release

BLOCK_BYTES = 8 * 2**20

# Token ids that are no words. Words follow, the most frequent first.
UNKNOWN, START, END, FIRST_WORD = range(4)

_BLOCK_SCHEMA = (
    "doc_ids array<long>, learn array<boolean>, n_tokens long, tokens binary, "
    "words array<binary>, counts array<long>"
)


@dataclass(frozen=True)
class Frequencies:
    """How often each token id occurs in the training text.

    Words are numbered by falling count, so the count is a step function of the id: ``counts[i]``
    from ``first_ids[i]`` on. N tokens have fewer than sqrt(2N) different counts, which bounds it.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, words_by_count: dict[int, int], texts: int) -> "Frequencies":
        steps = [
            (0, 1),
            (0, 1),
            (texts, 1),
            *sorted(words_by_count.items(), reverse=True),
        ]
        counts, sizes = np.array(steps, np.int64).T
        tokens = int(counts @ sizes)
        distinct = int(sizes[counts > 0].sum())
        return cls(lengths_to_offsets(sizes)[:-1], counts, tokens, distinct)

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def as_context(self, ids: np.ndarray) -> np.ndarray:
        """How often each token is followed by another. A text has as many starts as ends."""
        return self.count(np.where(ids == START, END, np.where(ids == END, START, ids)))

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """The add-one estimate for tokens of these counts; all unknown words are one token."""
        return (counts + 1) / (self.tokens + self.distinct + 1)


@dataclass(frozen=True)
class Vocabulary:
    """Every ``word`` of the training text with its ``id``, as a table of any size."""

    words: DataFrame
    frequencies: Frequencies

    @classmethod
    def count(cls, blocks: DataFrame) -> "Vocabulary":
        """Count the training words of some :func:`word_blocks`."""
        counted = settle(
            blocks.select(inline(arrays_zip("words", "counts")).alias("word", "times"))
            .filter(col("times") > 0)
            .groupBy("word")
            .agg(F.sum("times").alias("times"))
        )
        texts = blocks.agg(F.sum(size(array_remove("learn", False)))).first()[0] or 0
        frequencies = Frequencies.of(
            dict(counted.groupBy("times").count().collect()), texts
        )
        steps = pa.table(
            {"times": frequencies.counts, "first_id": frequencies.first_ids}
        )
        numbered = with_index_per_key(counted, "times", ["word"], "serial").join(
            broadcast(blocks.sparkSession.createDataFrame(steps[FIRST_WORD:])), "times"
        )
        words = settle(
            numbered.select("word", (col("first_id") + col("serial")).alias("id"))
        )
        release(counted)
        return cls(words, frequencies)

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Give :func:`word_blocks` the ``ids`` of their words. See :func:`read_tokens`.

        A word is looked up once per block, however often it occurs there.
        """
        asked = blocks.select("block", posexplode("words").alias("place", "word"))
        found = shuffle_packets(asked.join(self.words, "word").drop("word"), "block")
        answers = found.mapInArrow(_pack_ids, "block long, packet binary")
        ids = settle(answers.groupBy("block").agg(collect_list("packet").alias("ids")))
        encoded = settle(blocks.drop("words", "counts").join(ids, "block", "left"))
        release(ids)
        return encoded


def build_word_blocks(
    docs: DataFrame, learn: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per ``block`` of whole texts: its distinct ``words`` and the texts in their terms.

    Words are split at ASCII white space, with A to Z in lower case. ``counts`` says how often each
    is in the texts to ``learn`` from.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], block_bytes):
                block = batch[rows]
                words = Texts.of(block["text"]).lower().words()
                places, distinct = words.numbered()
                learnt = np.repeat(
                    block["learn"].to_numpy(zero_copy_only=False), words.counts
                )
                yield pa.record_batch(
                    {
                        "doc_ids": _as_single_list(block["doc_id"]),
                        "learn": _as_single_list(block["learn"]),
                        "n_tokens": [len(places) + len(block)],
                        "tokens": [pack(words.counts, places)],
                        "words": _as_single_list(distinct),
                        "counts": _as_single_list(
                            np.bincount(places[learnt], minlength=len(distinct))
                        ),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(learn, lit(False)).alias("learn"),
        utf8_bytes().alias("text"),
    )
    blocks = texts.mapInArrow(split, _BLOCK_SCHEMA)
    return settle(blocks.withColumn("block", monotonically_increasing_id()))


@dataclass(frozen=True)
class Tokens:
    """The token ids of a block's texts end to end, each text closed by :data:`END`."""

    block: int
    ids: np.ndarray
    lengths: np.ndarray
    learn: np.ndarray

    def before(self, column: np.ndarray, opening: int = START) -> np.ndarray:
        """A column over the tokens, moved on by one, with ``opening`` where a text begins."""
        moved = np.roll(column, 1)
        moved[lengths_to_offsets(self.lengths)[:-1]] = opening
        return moved


def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    """Inside a task: the blocks of :meth:`Vocabulary.encode`."""
    for batch in batches:
        for row in range(len(batch)):
            counts, places = unpack(batch["tokens"][row].as_py())
            ids = np.full(places.max(initial=0) + 1, UNKNOWN)
            for known, found in map(unpack, batch["ids"][row].as_py() or ()):
                ids[known] = found
            yield Tokens(
                batch["block"][row].as_py(),
                np.insert(ids[places], np.cumsum(counts), END),
                counts + 1,
                batch["learn"][row].values.to_numpy(zero_copy_only=False),
            )


def _pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, places, ids = (
            batch[name].to_numpy() for name in ("block", "place", "id")
        )
        for start, length in zip(*runs(blocks), strict=True):
            rows = slice(start, start + length)
            packet = pack(places[rows], ids[rows])
            yield pa.record_batch({"block": [blocks[start]], "packet": [packet]})


def _as_single_list(values: np.ndarray | pa.Array) -> pa.Array:
    return lists(values, np.array([len(values)]))
