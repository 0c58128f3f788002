"""Executor-side functions that count trigrams, build each shard's trie and serve lookups from it.

Each order is smoothed towards the next lower order with strength s (MacKay and Peto, 1995)::

    P(w | h) = (count(h w) + s(h) * P(w | shorter h)) / (count(h) + s(h))

and the lowest order uses add-one smoothing. In factored form, the probability of w after u v is
P(w), times the backoff weights of v and of u v, times a gain if v w was seen, times another if
u v w was. The weight of u v is applied one token early, at v (Heafield et al., 2012), which leaves
a text's total score unchanged. Apart from unigram counts, everything needed to score a token is
then on the trie path v, w, u, so the model is sharded by word pair and each token queries only
one shard.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ludolake.llm.arrays import (
    mix,
    segment_ids,
    expand_ranges,
    runs,
    sort_order,
    segment_sums,
)
from ludolake.llm.packets import group_by_destination, iter_packet_groups, pack, unpack
from ludolake.llm.succinct.trie import Level, lookup_paths, open_trie, save_trie
from ludolake.llm.vocabulary import (
    END,
    START,
    UNKNOWN,
    Frequencies,
    Tokens,
    read_tokens,
)

LOOKUPS_PER_STEP = 500_000

# Shards return fixed-point scores in this unit, so totals do not depend on summation order.
SCORE_UNIT = 2.0**-20

# Sentinel for a trigram's first word: the row holds the total count of the last two words.
_PAIR_TOTAL = UNKNOWN

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: s(h) is ``scale`` times a power of the expected count of h.

    The expected count is derived from unigram counts, so s(h) grows like the number of distinct
    successors of a context. Log probabilities are quantized to ``bits`` bits, at most 16.
    """

    scale: float = 8.0
    exponent: float = 0.75
    bits: int = 8

    def __post_init__(self):
        if self.scale <= 0 or not 1 <= self.bits <= 16:
            raise ValueError("the scale must be positive, and codes have 1 to 16 bits")

    def strength(self, expected_counts: np.ndarray) -> np.ndarray:
        return self.scale * np.maximum(expected_counts, 1) ** self.exponent


@dataclass(frozen=True)
class ModelLayout:
    """Model metadata shared with every task.

    ``hot_pairs`` is sorted, and ``hot_lanes`` holds the number of shards each is salted across.
    """

    frequencies: Frequencies
    smoothing: Smoothing
    shards: int
    hot_pairs: np.ndarray
    hot_lanes: np.ndarray

    def lanes(self, pairs: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hot_pairs, pairs)
        is_hot = np.append(self.hot_pairs, -1)[indices] == pairs
        return np.where(is_hot, np.append(self.hot_lanes, 1)[indices], 1)

    def pair_strength(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        frequencies = self.frequencies
        first_prob = frequencies.as_context(first) / max(frequencies.tokens, 1)
        return self.smoothing.strength(first_prob * frequencies.as_context(second))


def frequent_pairs(one_in: int, batches: Batches) -> Batches:
    """Yield the word pairs whose relative frequency in a block exceeds ``1 / one_in``."""
    for tokens in read_tokens(batches):
        pairs, counts = np.unique_counts(_hash_pairs(*_trigram_paths(tokens)[:2]))
        is_frequent = counts * one_in > len(tokens.ids)
        yield pa.record_batch(
            {"pair": pairs[is_frequent], "times": counts[is_frequent]}
        )


def send_counts(layout: ModelLayout, batches: Batches) -> Batches:
    """Emit each block's trigram counts. A hot pair's total is replicated to all of its shards."""
    for tokens in read_tokens(batches):
        if packets := _build_count_packets(layout, tokens):
            yield pa.record_batch(
                {"shard": list(packets), "packet": list(packets.values())}
            )


def _build_count_packets(layout: ModelLayout, tokens: Tokens) -> dict[int, bytes]:
    """Build a block's packet for each shard. Its arrays are freed before the next block is read."""
    middle, last, first, counts = _count_training_trigrams(tokens)
    num_salts = layout.lanes(_hash_pairs(middle, last))
    starts, lengths = runs(middle, last)
    replicas = np.where(num_salts[starts] > 1, num_salts[starts], 0)
    hot_idx = np.repeat(starts, replicas)
    salt = np.insert(
        first % num_salts, hot_idx, expand_ranges(np.zeros_like(replicas), replicas)
    )
    counts = np.insert(
        counts, hot_idx, np.repeat(segment_sums(counts, lengths), replicas)
    )
    del num_salts, starts, lengths, replicas
    first = np.insert(first, hot_idx, _PAIR_TOTAL)
    middle, last = np.insert(middle, hot_idx, middle[hot_idx]), np.insert(
        last, hot_idx, last[hot_idx]
    )
    return {
        shard: pack(np.diff(middle[idx], prepend=0), last[idx], first[idx], counts[idx])
        for shard, idx in group_by_destination(
            (_hash_pairs(middle, last) + salt) % layout.shards
        )
    }


def _count_training_trigrams(tokens: Tokens) -> list[np.ndarray]:
    is_train = np.repeat(tokens.learn, tokens.lengths)
    paths = [words[is_train] for words in _trigram_paths(tokens)]
    return _sum_by_key(*paths, np.ones(is_train.sum(), np.int8))


def build_tries(layout: ModelLayout, folder: str, batches: Batches) -> Batches:
    """Aggregate each shard's counts incrementally and write its trie."""
    for shard, packet_rows in iter_packet_groups(batches, "shard"):
        parts = []
        for chunk in _iter_unpacked_batches(packet_rows, 2 * LOOKUPS_PER_STEP):
            parts += [[np.cumsum(deltas), *rest] for _, (deltas, *rest) in chunk]
            parts = [_sum_by_key(*map(np.concatenate, zip(*parts, strict=True)))]
        levels = _levels(layout, *parts.pop())
        path = f"{folder}/shard-{shard:07}.trie"
        sizes = {
            "trigrams": [levels[-1].words.count],
            "bytes": [save_trie(levels, path)],
        }
        yield pa.record_batch({"shard": [shard], "path": [path], **sizes})


def send_lookups(layout: ModelLayout, batches: Batches) -> Batches:
    """Emit per-shard lookup requests, grouped by text, for trigrams ending in two known words."""
    for tokens in read_tokens(batches):
        middle, last, first = _trigram_paths(tokens)
        known_idx = np.flatnonzero((middle != UNKNOWN) & (last != UNKNOWN))
        pairs = _hash_pairs(middle[known_idx], last[known_idx])
        rows = segment_ids(tokens.lengths)
        shards = (pairs + first[known_idx] % layout.lanes(pairs)) % layout.shards
        packets = {}
        for shard, idx in group_by_destination(shards):
            token_idx = known_idx[idx]
            starts, counts = runs(rows[token_idx])
            deltas = np.diff(rows[token_idx[starts]], prepend=0)
            packets[shard] = pack(
                middle[token_idx], last[token_idx], first[token_idx], counts, deltas
            )
        if packets:
            blocks = [tokens.block] * len(packets)
            yield pa.record_batch(
                {
                    "shard": list(packets),
                    "block": blocks,
                    "packet": list(packets.values()),
                }
            )


def answer_lookups(batches: Batches) -> Batches:
    """Look up each packet's trigrams and sum the values along their trie paths per text."""
    for path, packet_rows in iter_packet_groups(batches, "path"):
        levels = open_trie(path)
        for chunk in _iter_unpacked_batches(packet_rows, LOOKUPS_PER_STEP):
            rows, columns = zip(*chunk, strict=True)
            *paths, counts, deltas = zip(*columns, strict=True)
            scores = _score_paths(levels, [np.concatenate(words) for words in paths])
            totals = segment_sums(scores, np.concatenate(counts))
            responses = map(
                pack, deltas, np.split(totals, np.cumsum([len(arr) for arr in deltas]))
            )
            yield pa.record_batch(
                {"block": [row["block"] for row in rows], "packet": [*responses]}
            )


def total_gains(batches: Batches) -> Batches:
    """Sum the shard responses for each text, keyed by ``block`` and ``row``."""
    for block, packet_rows in iter_packet_groups(batches, "block"):
        responses = (unpack(row["packet"]) for row in packet_rows)
        parts = [(np.cumsum(deltas), totals) for deltas, totals in responses]
        rows, gains = _sum_by_key(*map(np.concatenate, zip(*parts, strict=True)))
        yield pa.record_batch(
            {
                "block": np.full(len(rows), block),
                "row": rows,
                "gain": gains * SCORE_UNIT,
            }
        )


def total_scores(layout: ModelLayout, batches: Batches) -> Batches:
    """Sum each text's terms that depend only on unigram counts. ``score`` excludes the gain."""
    frequencies = layout.frequencies
    start = np.array([START])
    (num_texts,) = frequencies.as_context(start)
    start_backoff = _log_backoff_weights(num_texts, layout.pair_strength(start, start))
    for batch in batches:
        for row, tokens in enumerate(read_tokens([batch])):
            counts = frequencies.count(tokens.ids)
            base_scores = segment_sums(
                np.log10(frequencies.probability(counts)), tokens.lengths
            )
            context_counts = tokens.before(counts, num_texts)
            backoffs = _log_backoff_weights(
                context_counts, layout.smoothing.strength(context_counts)
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(base_scores), tokens.block),
                    "row": np.arange(len(base_scores)),
                    "doc_id": batch["doc_ids"][row].values,
                    "held_out": ~tokens.learn,
                    "n_tokens": tokens.lengths,
                    "n_known": segment_sums(counts > 0, tokens.lengths),
                    "train_tokens": np.full(len(base_scores), frequencies.tokens),
                    "base_score": base_scores,
                    "score": base_scores
                    + start_backoff
                    + segment_sums(backoffs, tokens.lengths),
                }
            )


def _levels(
    layout: ModelLayout,
    middle: np.ndarray,
    last: np.ndarray,
    first: np.ndarray,
    counts: np.ndarray,
) -> list[Level]:
    """Build the trie levels from a shard's sorted trigram counts.

    A hot pair gets a node in every shard it is salted across, even those that received none of its
    trigrams: at scoring time the pair may follow any word, and only that word's shard is queried.
    """
    frequencies = layout.frequencies
    bits = layout.smoothing.bits
    is_trigram = first != _PAIR_TOTAL
    starts, lengths = runs(middle, last)
    pair_counts = np.where(
        is_trigram[starts], segment_sums(counts, lengths), counts[starts]
    )
    num_trigrams = segment_sums(is_trigram, lengths)
    word_starts, num_successors = runs(middle[starts])
    words = middle[starts[word_starts]]

    word_counts = frequencies.as_context(words)
    strengths = layout.smoothing.strength(word_counts)
    unigram_prob = frequencies.probability(frequencies.count(last[starts]))
    prior = np.repeat(strengths, num_successors) * unigram_prob
    bigram_prob = (pair_counts + prior) / np.repeat(
        word_counts + strengths, num_successors
    )
    context_counts = pair_counts * (last[starts] != END)
    backoffs = _log_backoff_weights(
        context_counts, layout.pair_strength(middle[starts], last[starts])
    )
    trigram_prior = layout.pair_strength(
        first[is_trigram], middle[is_trigram]
    ) * np.repeat(bigram_prob, num_trigrams)
    return [
        Level.of(np.array([len(words)]), words, np.zeros(len(words)), bits=0),
        Level.of(
            num_successors,
            last[starts],
            np.log10(1 + pair_counts / prior) + backoffs,
            bits,
        ),
        Level.of(
            num_trigrams,
            first[is_trigram],
            np.log10(1 + counts[is_trigram] / trigram_prior),
            bits,
        ),
    ]


def _score_paths(levels: list[Level], paths: list[np.ndarray]) -> np.ndarray:
    order = sort_order(*paths)
    scores = np.zeros(len(order))
    nodes_by_level = lookup_paths(levels, [words[order] for words in paths])
    for level, nodes in zip(levels[1:], nodes_by_level[1:], strict=True):
        scores[order[nodes >= 0]] += level.values(nodes[nodes >= 0])
    return np.rint(scores / SCORE_UNIT).astype(np.int64)


def _log_backoff_weights(counts: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """Return the log10 of the probability mass each context reserves for the lower order."""
    return -np.log10(1 + counts / strengths)


def _trigram_paths(tokens: Tokens) -> list[np.ndarray]:
    """Return the trigram ending at each token, in trie order: middle, last, first word."""
    middle = tokens.before(tokens.ids)
    return [middle, tokens.ids, tokens.before(middle)]


def _hash_pairs(middle: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (mix(middle << 32 ^ last) >> np.uint64(2)).view(np.int64)


def _sum_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Sum the last column, grouped and sorted by all other columns."""
    order = sort_order(*columns[:-1])
    *keys, counts = (column[order] for column in columns)
    starts, lengths = runs(*keys)
    counts = segment_sums(counts, lengths)
    return [*(key[starts] for key in keys), counts]


def _iter_unpacked_batches(
    rows: Iterable[dict], chunk_size: int
) -> Iterator[list[tuple[dict, list[np.ndarray]]]]:
    """Yield rows with their unpacked packets, in chunks of roughly ``chunk_size`` records."""
    chunk, num_records = [], 0
    for row in rows:
        chunk.append((row, columns := unpack(row["packet"])))
        num_records += len(columns[0])
        if num_records >= chunk_size:
            yield chunk
            chunk, num_records = [], 0
    if chunk:
        yield chunk
