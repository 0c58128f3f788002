"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from ludolake.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
    segment_sums,
)
from ludolake.llm.frames import text_or_empty
from ludolake.llm.texts import Texts, lists, text_slices

# A tokenizer that splits on whitespace and discards it.
WORD_TOKENIZER = "word_bpe_49k.json"

BLOCK_BYTES = 4 * 2**20
WORDS_PER_CALL = 2_000
CACHED_WORDS = 1_000_000

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into chunks of up to ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (packed as little-endian uint32). Only a document's last
    chunk may be shorter than ``max_length``.

    ``by_word`` encodes each distinct word once, which is several times faster. It produces the same
    ids only if the tokenizer splits on whitespace and discards it.

    Edge cases: a null or empty text yields one chunk containing ``eos_id``. Rows are chunked
    independently, so ``doc_id`` may be null or duplicated. Empty input returns no rows. Other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": source.read()}
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = (_WordEncoder if by_word else _TextEncoder)(
                worker_state["definition"]
            )
        for batch in batches:
            for rows in text_slices(batch["text"], BLOCK_BYTES):
                ids, counts = worker_state["encoder"].encode(batch["text"][rows])
                ids = np.insert(ids, np.cumsum(counts), eos_id)
                yield _split_into_chunks(
                    batch["doc_id"][rows], ids, counts + 1, max_length
                )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECES)


class _TextEncoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        encode = self.tokenizer.encode
        encoded = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        ids = pa.array(encoded, pa.list_(pa.uint32()))
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64)


class _WordEncoder(_TextEncoder):
    """An encoder that caches the token ids of the first :data:`CACHED_WORDS` distinct words."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        # Sorted word hashes and the cache index of each.
        self._hashes = np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Texts.of(texts).words()
        word_indices, distinct_words = words.numbered()
        ids = self._look_up(distinct_words).take(word_indices)
        return ids.flatten().to_numpy(), segment_sums(
            ids.value_lengths().to_numpy(), words.counts
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        word_texts = Texts.of(words)
        hashes = word_texts.hashes(word_texts.offsets[:-1], word_texts.lengths)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order], "right")
        cache_indices = np.empty_like(order)
        cache_indices[order] = self._places[insert_positions - 1]
        is_new = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )[order]
        new_words = words.take(order[is_new])
        batch_starts = range(0, len(new_words), WORDS_PER_CALL)
        new_ids = [
            self._spell_out(new_words[start : start + WORDS_PER_CALL])
            for start in batch_starts
        ]
        ids = pa.concat_arrays([self._ids, *new_ids])
        cache_indices[order[is_new]] = new_indices = np.arange(len(self._ids), len(ids))
        if len(self._words) < CACHED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
            self._hashes = np.insert(
                self._hashes, insert_positions[is_new], hashes[order[is_new]]
            )
            self._places = np.insert(
                self._places, insert_positions[is_new], new_indices
            )
        return ids.take(cache_indices)

    def _spell_out(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return lists(np.array(encoded.ids, np.uint32), counts)


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-counts // max_length)
    rows = segment_ids(chunk_counts)
    chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    lengths = np.minimum(counts[rows] - chunk_indices * max_length, max_length)
    packed = Texts(
        ids.astype("<u4", copy=False).view(np.uint8), lengths_to_offsets(4 * lengths)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": lengths,
            "ids": packed.to_arrow(),
        }
    )
