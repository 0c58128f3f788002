"""Language identification using hyperdimensional profiles of letter n-grams.

See Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016). Each letter maps
to a random vector of +1 and -1. An n-gram vector is the product (binding) of its letter vectors,
each rotated by its position. A text profile is the sum (bundling) of its n-gram vectors, and a
language prototype is the sum of its text profiles.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, posexplode

from ludolake.llm.arrays import mix, segment_ids, slice_by_size
from ludolake.llm.frames import text_or_empty, with_struct_fields
from ludolake.llm.texts import Texts, make_struct_array

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

BLOCK_BYTES = 2**19
BLOCK_TEXTS = 256
GRAMS_PER_PRODUCT = 2_048

_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profiles. Letter vectors are derived by hashing, so any script works."""

    dimensions: int = 2_048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            self.dimensions < 64
            or self.dimensions % 64
            or not 1 <= self.gram_letters <= 3
        ):
            raise ValueError(
                "dimensions must be a multiple of 64, and n-grams have 1 to 3 letters"
            )

    def profiles(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, profile vectors) batches. A text with no letters gets a zero vector."""
        sizes = np.maximum(Texts.of(texts).lengths, BLOCK_BYTES // BLOCK_TEXTS)
        for row_slice in slice_by_size(sizes, BLOCK_BYTES):
            yield row_slice, self._bundle(texts[row_slice])

    def _bundle(self, texts: pa.Array) -> np.ndarray:
        """Sum the n-gram vectors of each text, encoding each distinct n-gram only once."""
        rows, ngrams = self._grams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        distinct_ngrams = encoded.dictionary.to_numpy()
        flat_indices = ngram_ids.astype(np.int64) * len(texts) + rows
        profiles = np.zeros((len(texts), self.dimensions), np.float32)
        for start in range(0, len(distinct_ngrams), GRAMS_PER_PRODUCT):
            batch = distinct_ngrams[start : start + GRAMS_PER_PRODUCT]
            batch_indices = flat_indices[
                (ngram_ids >= start) & (ngram_ids < start + len(batch))
            ] - start * len(texts)
            counts = np.bincount(
                batch_indices, minlength=len(batch) * len(texts)
            ).astype(np.float32)
            profiles += counts.reshape(len(batch), len(texts)).T @ self._bind(batch)
        return profiles

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and packed n-grams containing a letter. Non-letters count as spaces."""
        padding = " " * (self.gram_letters - 1)
        padded = [padding + text + padding for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), "<u4"
        )
        letters = (code_points * np.strings.isalpha(code_points.view("<U1"))).astype(
            np.int64
        )
        rows = segment_ids(np.array([len(text) for text in padded]))
        ngrams = np.zeros(len(rows), np.int64)
        for position in range(self.gram_letters):
            ngrams = (
                ngrams << _CODE_POINT_BITS | letters[position : position + len(rows)]
            )
        return rows[ngrams != 0], ngrams[ngrams != 0]

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's vector. A set bit represents -1, so multiplication is XOR."""
        word_indices = np.arange(self.dimensions // 64, dtype=np.uint64)
        packed_vectors = np.zeros((len(ngrams), len(word_indices)), np.uint64)
        for position in range(self.gram_letters):
            letters = (
                ngrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
            )
            letter_vectors = mix(
                mix(letters + (self.seed << _CODE_POINT_BITS))[:, None] + word_indices
            )
            packed_vectors ^= np.roll(letter_vectors, position, axis=1)
        bits = np.unpackbits(packed_vectors.astype("<u8").view(np.uint8), axis=1)
        return (1 - 2 * bits.view(np.int8)).astype(np.float32)


@dataclass(frozen=True)
class Prototypes:
    """One unit vector per language, in the same order as ``languages``."""

    encoder: Encoder
    languages: tuple[str, ...]
    vectors: np.ndarray


def train_prototypes(docs_df: DataFrame, encoder: Encoder = Encoder()) -> Prototypes:
    """Train one prototype per ``lang`` by summing the profiles of its ``text`` values.

    Each task pre-aggregates its rows and emits one vector per language. The sums are integers, so
    they are independent of partitioning. To bound the model size, more than :data:`MAX_LANGUAGES`
    distinct labels raise ``ValueError``.

    Edge cases: rows with a null label or no letters have no effect. Duplicate rows are counted
    each time. Empty input yields no languages. Other columns are ignored.
    """
    labelled_df = docs_df.select(
        col("lang").cast("string"), _valid_text().alias("text")
    ).dropna()
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(encoder.dimensions, np.int64))
        for batch in batches:
            for row_slice, profiles in encoder.profiles(batch["text"]):
                for lang, profile in zip(
                    batch["lang"][row_slice].to_pylist(), profiles, strict=True
                ):
                    totals[lang] += profile.astype(np.int64)
        for lang, total in totals.items():
            yield pa.record_batch({"lang": [lang], "total": [total]})

    dimension_sums = (
        labelled_df.mapInArrow(sum_profiles, "lang string, total array<long>")
        .select("lang", posexplode("total").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    totals = (
        dimension_sums["value"]
        .to_numpy()
        .reshape(-1, encoder.dimensions)
        .astype(np.float64)
    )
    norms = np.linalg.norm(totals, axis=1)
    languages = dimension_sums["lang"].unique().filter(pa.array(norms > 0)).to_pylist()
    return Prototypes(
        encoder, tuple(languages), totals[norms > 0] / norms[norms > 0, None]
    )


def identify_language(docs_df: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add each ``text``'s nearest language as ``lang_pred`` and its cosine similarity as ``score``.

    Edge cases: text that is null or has no letters gets 'und' with score 0, as does all text if
    the model has no languages. Negative similarities are clipped to 0, and ties go to the first
    language. Long texts are not truncated. Rows are processed independently, so ids may be null or
    duplicated. Empty input returns no rows. Existing columns with the output names are replaced;
    all others are preserved.
    """
    encoder = prototypes.encoder
    labels = pa.array([*prototypes.languages, UNDETERMINED])
    broadcast_vectors = docs_df.sparkSession.sparkContext.broadcast(prototypes.vectors)

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, profiles in encoder.profiles(texts):
                norms = np.linalg.norm(
                    profiles.astype(np.float64), axis=1, keepdims=True
                )
                similarities = (
                    profiles @ broadcast_vectors.value.T / np.maximum(norms, 1)
                ).round(12)
                undetermined_scores = np.where(norms == 0, np.inf, -np.inf)
                best_indices = np.hstack([similarities, undetermined_scores]).argmax(
                    axis=1
                )
                yield make_struct_array(
                    lang_pred=labels.take(best_indices),
                    score=similarities.max(axis=1, initial=0),
                )

    return with_struct_fields(
        docs_df, predict_language(_valid_text()), ["lang_pred", "score"]
    )


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())
