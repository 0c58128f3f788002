"""Exact substring deduplication against earlier documents, using run-length indexes.

The corpus is too large to index in one task, so it is partitioned by content. Identical windows
have the same anchor, and all chunks with that anchor are matched in one small index.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    decode,
    encode,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    shiftleft,
    struct,
    substr,
    transform,
    try_validate_utf8,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ludolake.functions.binding import let
from ludolake.llm.anchors import MIN_WINDOW, split_at_anchors
from ludolake.llm.arrays import (
    merge_spans,
    mix,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
    run_start_mask,
    runs,
    slice_by_size,
    sort_order,
    segment_sums,
)
from ludolake.llm.frames import (
    limit_arrow_batch_bytes,
    utf8_bytes,
    estimate_num_partitions,
    settle,
    materialize_and_clean_up,
    unique_column_name,
    with_struct_fields,
)
from ludolake.llm.matching import CHUNK_SCHEMA, split_by_match
from ludolake.llm.packets import (
    group_by_destination,
    shuffle_packets,
    iter_packet_groups,
    pack,
    unpack_all,
)
from ludolake.llm.texts import Texts, lists, make_struct_array, text_slices
from ludolake.operators.joins import join_lookup
from ludolake.sources.scratch import release

MIN_MATCH_BYTES = 50
MAX_PIECES_PER_ANCHOR = 4_096

BUCKET_BYTES = 16 * 2**20
TEXT_BLOCK_BYTES = 8 * 2**20
PIECE_BLOCK_BYTES = 4 * 2**20
BATCH_BYTES = 2 * 2**20

_PIECES = from_arrow_schema(CHUNK_SCHEMA)
_PACKETS = "bucket long, packet binary"
_PIECE_LISTS = "doc long, variant long, anchors array<long>, starts array<long>, lengths array<long>"
_FINGERPRINT_BITS = 31
_SPANS = "array<struct<start: long, end: long>>"
_REMOVAL = ["n_bytes", "n_removed", "spans", "kept_bytes"]
# Partial UTF-8 characters: leading continuation bytes, or a truncated sequence at the end.
_BROKEN_ENDS = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame,
    min_match: int = MIN_MATCH_BYTES,
    max_pieces: int = MAX_PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove each ``min_match``-byte window of ``text`` that also occurs under a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges, in UTF-8 bytes) and
    ``kept_bytes``; see :func:`deduplicated_text`. Matches are computed on the original input and
    never cross text boundaries. Hashes are only used for partitioning: every removed byte is
    verified against the bytes of an earlier text.

    Anchors are shuffled first, so only chunks whose anchor occurs in another document are indexed.
    Each task matches its chunks locally before shuffling the rest, which reduces skew from frequent
    passages. An anchor that still has more than ``max_pieces`` chunks is split into individual
    windows, keyed by content.

    Edge cases: a null text is treated as empty, and a text shorter than ``min_match`` is unchanged.
    Long texts are not truncated. Rows with the same ``doc_id``, including duplicate rows, are not
    deduplicated against each other, nor is a text against itself. A null ``doc_id`` sorts last.
    Empty input returns no rows. Columns named like the added ones are overwritten; all others are
    preserved.
    """
    if min_match < MIN_WINDOW:
        raise ValueError(f"a match must have at least {MIN_WINDOW} bytes")
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    text_hash = xxhash64(utf8_bytes())
    texts_df = docs.select(
        doc_id.alias("doc"), text_hash.alias("variant"), utf8_bytes().alias("text")
    )
    match_col = unique_column_name(docs, "found")
    packed_matches = collect_set(shiftleft("start", 32) + col("length"))
    spans = arrow_udf(_merge_matches, _SPANS)(packed_matches).alias("spans")
    with limit_arrow_batch_bytes(docs.sparkSession, BATCH_BYTES):
        matches = materialize_and_clean_up(
            docs.sparkSession,
            lambda: _find_repeated_spans(texts_df, min_match, max_pieces)
            .groupBy("doc", "variant")
            .agg(spans),
        ).select(struct("*").alias(match_col))
    join_condition = (doc_id == col(match_col).doc) & (
        text_hash == col(match_col).variant
    )
    joined_df = docs.join(matches, join_condition, "left")
    removal_fields = _build_removal_fields(
        coalesce(col(match_col).spans, array().cast(_SPANS))
    )
    return with_struct_fields(joined_df, removal_fields, _REMOVAL).drop(match_col)


def deduplicated_text() -> Column:
    """Return ``text`` without its ``spans`` or any partial characters left at their boundaries.

    Segments are repaired separately, or fragments of two characters could combine into a third.
    """

    def repair_utf8(segment: Column) -> Column:
        trimmed_latin1 = regexp_replace(decode(segment, "ISO-8859-1"), _BROKEN_ENDS, "")
        trimmed = encode(trimmed_latin1, "ISO-8859-1").cast("string")
        return coalesce(
            try_validate_utf8(segment.cast("string")), make_valid_utf8(trimmed)
        )

    return array_join(transform(_retained_segments(col("spans")), repair_utf8), "")


def _build_removal_fields(spans: Column) -> Column:
    """Build the output fields without Python UDFs, as batch size is unbounded in the caller's job."""
    zero = lit(0).cast("long")
    n_removed = aggregate(
        spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    # These casts preserve the raw bytes, including partial UTF-8 characters.
    kept_bytes = array_join(_retained_segments(spans).cast("array<string>"), "").cast(
        "binary"
    )
    return struct(length(utf8_bytes()).cast("long"), n_removed, spans, kept_bytes)


def _retained_segments(spans: Column) -> Column:
    """Return the byte segments of ``text`` before, between and after the spans."""

    def extract_segments(text: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], length(text).cast("long"))
        return zip_with(
            starts, ends, lambda start, end: substr(text, start + 1, end - start)
        )

    return let(utf8_bytes(), extract_segments)


def _find_repeated_spans(
    texts_df: DataFrame, window: int, max_pieces: int
) -> DataFrame:
    """Return spans covering all repeated windows, as chunk rows with null ``text``."""
    candidates_df = settle(_find_candidate_chunks(texts_df, window))
    candidate_texts_df = texts_df.join(candidates_df, ["doc", "variant"])
    local_df = settle(
        candidate_texts_df.mapInArrow(partial(_match_within_blocks, window), _PIECES)
    )
    release(candidates_df)

    is_unmatched = col("text").isNotNull()
    unmatched_df = local_df.where(is_unmatched)
    anchor_counts = unmatched_df.groupBy("anchor").count()
    skewed_anchors = settle(
        anchor_counts.where(col("count") > max_pieces).select("anchor")
    )
    regular_df, skewed_df = (
        join_lookup(unmatched_df, skewed_anchors, "anchor", how)
        for how in ("anti", "semi")
    )
    exploded_df = settle(
        skewed_df.mapInArrow(partial(_explode_windows, window), _PIECES)
    )
    partitioned_df = regular_df.unionByName(
        exploded_df.where(is_unmatched)
    ).repartition("anchor")
    sorted_df = partitioned_df.sortWithinPartitions("anchor", "doc")
    global_matches_df = settle(
        sorted_df.mapInArrow(partial(_match_by_anchor, window), _PIECES)
    )
    return (
        local_df.unionByName(exploded_df)
        .where(~is_unmatched)
        .unionByName(global_matches_df)
    )


def _find_candidate_chunks(texts_df: DataFrame, window: int) -> DataFrame:
    """Return, per document, the chunks whose anchor may also occur in another document."""
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    buckets = estimate_num_partitions(texts_df.sparkSession, total_bytes, BUCKET_BYTES)
    fingerprints_df = texts_df.mapInArrow(
        partial(_emit_anchor_fingerprints, window, buckets), _PACKETS
    )
    shared_df = shuffle_packets(fingerprints_df, "bucket").mapInArrow(
        partial(_emit_shared_anchors, buckets), _PACKETS
    )
    return shuffle_packets(shared_df, "bucket").mapInArrow(
        _collect_chunks_by_doc, _PIECE_LISTS
    )


def _emit_anchor_fingerprints(window: int, buckets: int, batches: Batches) -> Batches:
    """Route a fingerprint of each anchor to the anchor's bucket.

    An anchor found in two documents of a block is known to be shared. To avoid bucket skew, it is
    sent to its bucket only once and its remaining chunks are partitioned by document.
    """
    for block in _rebatch_by_size(batches, TEXT_BLOCK_BYTES):
        chunks = split_at_anchors(Texts.of(block["text"]), window)
        doc_ids = block["doc"].to_numpy()
        text_hashes = block["variant"].to_numpy()
        fingerprints = chunks.anchors % (buckets << _FINGERPRINT_BITS)
        is_shared, is_first = _flag_shared_keys(
            doc_ids[chunks.rows], fingerprints, known=np.zeros(len(fingerprints), bool)
        )
        doc_buckets = _hash_to_bucket(doc_ids, text_hashes, buckets)[chunks.rows]
        destinations = np.where(
            is_shared & ~is_first, doc_buckets, fingerprints >> _FINGERPRINT_BITS
        )
        columns = fingerprints << 1 | is_shared, chunks.starts, chunks.lengths
        yield from _build_packets(
            destinations, doc_ids, text_hashes, chunks.rows, columns
        )


def _emit_shared_anchors(buckets: int, batches: Batches) -> Batches:
    """Route chunks whose fingerprint occurs in multiple documents to their document's bucket."""
    for _, packet_rows in iter_packet_groups(batches, "bucket"):
        doc_ids, text_hashes, counts, flagged_keys, *spans = unpack_all(
            row["packet"] for row in packet_rows
        )
        rows, fingerprints = segment_ids(counts), flagged_keys >> 1
        is_shared, _ = _flag_shared_keys(
            doc_ids[rows], fingerprints, known=flagged_keys & 1 == 1
        )
        rows = rows[is_shared]
        columns = [column[is_shared] for column in (fingerprints, *spans)]
        destinations = _hash_to_bucket(doc_ids, text_hashes, buckets)[rows]
        yield from _build_packets(destinations, doc_ids, text_hashes, rows, columns)


def _collect_chunks_by_doc(batches: Batches) -> Batches:
    """Collect each document's chunks in offset order, dropping copies from duplicate rows."""
    for _, packet_rows in iter_packet_groups(batches, "bucket"):
        doc_ids, text_hashes, counts, *columns = unpack_all(
            row["packet"] for row in packet_rows
        )
        order = np.lexsort([text_hashes, doc_ids])
        run_starts, run_lengths = runs(doc_ids[order], text_hashes[order])
        chunk_idx = expand_ranges(lengths_to_offsets(counts)[order], counts[order])
        rows, starts = (
            np.repeat(segment_ids(run_lengths), counts[order]),
            columns[1][chunk_idx],
        )
        unique_idx = sort_order(rows, starts)
        unique_idx = unique_idx[run_start_mask(rows[unique_idx], starts[unique_idx])]
        list_cols = [
            lists(column[chunk_idx[unique_idx]], np.bincount(rows[unique_idx]))
            for column in columns
        ]
        names = ["doc", "variant", "anchors", "starts", "lengths"]
        yield pa.record_batch(
            [doc_ids[order[run_starts]], text_hashes[order[run_starts]], *list_cols],
            names,
        )


def _hash_to_bucket(
    doc_ids: np.ndarray, text_hashes: np.ndarray, buckets: int
) -> np.ndarray:
    return (mix(doc_ids ^ text_hashes) % np.uint64(buckets)).view(np.int64)


def _build_packets(
    destinations: np.ndarray,
    doc_ids: np.ndarray,
    text_hashes: np.ndarray,
    rows: np.ndarray,
    columns: Sequence[np.ndarray],
) -> Batches:
    """Pack chunk ``columns`` by bucket, storing each document key (indexed by ``rows``) once."""
    packets = {}
    for bucket, chunk_idx in group_by_destination(destinations):
        run_starts, counts = runs(rows[chunk_idx])
        doc_idx = rows[chunk_idx[run_starts]]
        packets[bucket] = pack(
            doc_ids[doc_idx],
            text_hashes[doc_idx],
            counts,
            *(c[chunk_idx] for c in columns),
        )
    if packets:
        yield pa.record_batch(
            {"bucket": list(packets), "packet": list(packets.values())}
        )


def _flag_shared_keys(
    doc_ids: np.ndarray, keys: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag keys found or ``known`` to be in multiple documents, and each key's first record."""
    order = sort_order(keys)
    run_starts, counts = runs(keys[order])
    shared_counts = segment_sums(
        known[order]
        | (doc_ids[order] != np.repeat(doc_ids[order[run_starts]], counts)),
        counts,
    )
    is_shared, is_first = np.zeros((2, len(doc_ids)), bool)
    is_shared[order] = np.repeat(shared_counts > 0, counts)
    is_first[order[run_starts]] = True
    return is_shared, is_first


def _match_within_blocks(window: int, batches: Batches) -> Batches:
    """Extract the candidate chunks from the texts and match them within each block."""
    for block in _rebatch_by_size(batches, TEXT_BLOCK_BYTES):
        texts = Texts.of(block["text"])
        rows = segment_ids(block["starts"].value_lengths().to_numpy())
        anchors, starts, lengths = (
            block[name].flatten().to_numpy()
            for name in ("anchors", "starts", "lengths")
        )
        for subset in slice_by_size(lengths, PIECE_BLOCK_BYTES):
            keys = block.select(["doc", "variant"]).take(rows[subset]).columns
            text = texts.spans(
                texts.offsets[rows[subset]] + starts[subset], lengths[subset]
            )
            columns = [
                anchors[subset],
                *keys,
                starts[subset],
                lengths[subset],
                text.to_arrow(),
            ]
            yield split_by_match(pa.record_batch(columns, schema=CHUNK_SCHEMA), window)


def _explode_windows(window: int, batches: Batches) -> Batches:
    """Explode chunks into one per window, anchored by its content hash, and match them locally."""
    for block in _rebatch_by_size(batches, PIECE_BLOCK_BYTES // 16):
        texts = Texts.of(block["text"])
        counts = texts.lengths - window + 1
        offsets = expand_ranges(texts.offsets[:-1], counts)
        rows = segment_ids(counts)
        lengths = np.full(len(rows), window)
        columns = [
            texts.hashes(offsets, lengths).view(np.int64),
            *block.select(["doc", "variant"]).take(rows).columns,
            expand_ranges(block["start"].to_numpy(), counts),
            lengths,
            texts.spans(offsets, lengths).to_arrow(),
        ]
        yield split_by_match(pa.record_batch(columns, schema=CHUNK_SCHEMA), window)


def _match_by_anchor(window: int, batches: Batches) -> Batches:
    """Yield the matches among chunks, which must be sorted by anchor and document.

    An anchor may continue into the next block, so its first unmatched chunk for each distinct text
    is carried over.
    """
    carryover = []
    for block in _rebatch_by_size(batches, PIECE_BLOCK_BYTES):
        chunks = split_by_match(
            pa.concat_batches([*carryover, block.cast(CHUNK_SCHEMA)]), window
        )
        yield chunks.filter(chunks["text"].is_null())
        is_last_anchor = pc.equal(chunks["anchor"], block["anchor"][-1])
        unmatched = chunks.filter(pc.and_(is_last_anchor, chunks["text"].is_valid()))
        carryover = [
            unmatched.take(pc.index_in(unmatched["text"].unique(), unmatched["text"]))
        ]


def _merge_matches(matches: pa.Array) -> pa.Array:
    """Merge each document's matches (start and length packed in a long) into sorted disjoint spans."""
    starts, lengths = np.divmod(matches.flatten().to_numpy(), 2**32)
    rows = segment_ids(matches.value_lengths().to_numpy())
    rows, starts, ends = merge_spans(rows, starts, starts + lengths)
    return lists(
        make_struct_array(start=starts, end=ends),
        np.bincount(rows, minlength=len(matches)),
    )


def _rebatch_by_size(batches: Batches, max_bytes: int) -> Batches:
    """Split or combine batches so that each holds about ``max_bytes`` of text."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch]) if remainder else batch
        blocks = [combined[rows] for rows in text_slices(combined["text"], max_bytes)]
        yield from blocks[:-1]
        remainder = blocks[-1:]
    yield from remainder
