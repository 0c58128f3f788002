"""Quality filters, run as a short-circuiting rule cascade. Uses only DataFrame functions."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    greatest,
    lit,
    lower,
    regexp_count,
    size,
    struct,
    when,
)

from ludolake.functions.binding import let
from ludolake.llm.frames import settle, text_or_empty, with_struct_fields
from ludolake.llm.text_statistics import STATISTICS, compute_text_statistics
from ludolake.llm.word_lists import letter_words
from ludolake.sources.scratch import release

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 2_000

# Lower bound, in seconds, on a rule's measured run time over the whole sample.
TIMER_RESOLUTION = 0.005

# Common English insults and terms of abuse, in lowercase.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` takes the text and its statistics struct; null counts as a pass."""

    name: str
    rejects: Callable[[Column, Column], Column]


def character_rule(name: str, char_class: str, percent: int) -> Rule:
    """Reject a text if over ``percent`` percent of its word characters are in ``char_class``."""

    def exceeds_threshold(text: Column, stats: Column) -> Column:
        match_count = regexp_count(text, lit(f"[{char_class}]")).cast("long")
        return 100 * match_count > percent * stats.word_chars

    return Rule(name, exceeds_threshold)


def abuse_rule(words: Sequence[str] = ABUSIVE_WORDS, words_per_hit: int = 400) -> Rule:
    """Reject a text if more than one in ``words_per_hit`` words is on a lowercase blocklist."""
    pattern = r"\b(?:" + "|".join(rf"\Q{word}\E" for word in words) + r")\b"

    def is_abusive(text: Column, stats: Column) -> Column:
        def exceeds_threshold(lowered: Column) -> Column:
            is_candidate = exists(lit(list(words)), lambda word: lowered.contains(word))
            return is_candidate & (
                regexp_count(lowered, lit(pattern)) > stats.n_words / words_per_hit
            )

        return let(lower(text), exceeds_threshold)

    return Rule("abuse", is_abusive)


def learnt_abuse_rule(
    words: Sequence[str], min_hits: int = 3, words_per_hit: int = 100
) -> Rule:
    """Reject a text with at least ``min_hits`` blocklist hits and over one per ``words_per_hit`` words.

    A learned blocklist includes false positives, so this requires more hits than :func:`abuse_rule`.
    Each word is looked up in a hash set, so the cost does not grow with the size of the list.
    """

    def is_abusive(text: Column, stats: Column) -> Column:
        hits = size(F.filter(letter_words(text), lambda word: word.isin(list(words))))
        return hits > greatest(stats.n_words / words_per_hit, lit(min_hits - 1))

    return Rule("learnt_abuse", is_abusive)


RULES = (
    Rule("symbols", lambda _, stats: 10 * stats.n_symbols > stats.n_words),
    Rule("duplicate_lines", lambda _, stats: 2 * stats.n_dup_lines > stats.n_lines),
    Rule("short_words", lambda _, stats: stats.word_chars < 2 * stats.n_words),
    Rule("long_words", lambda _, stats: stats.word_chars > 12 * stats.n_words),
    character_rule("shouting", r"\p{Lu}", percent=30),
    character_rule("digits", "0-9", percent=30),
    abuse_rule(),
)


@dataclass(frozen=True)
class RuleProfile:
    """Cost and selectivity of the rules, measured on a sample.

    ``seconds`` is each rule's run time. ``verdicts`` counts documents by the set of rules that
    reject them, so it also captures the overlap between rules.
    """

    seconds: Mapping[str, float]
    verdicts: Mapping[frozenset[str], int]

    def order(self) -> list[str]:
        """Order rules greedily by rejections per second among documents that pass earlier rules."""
        remaining_costs, passing_counts, ordered = (
            dict(self.seconds),
            dict(self.verdicts),
            [],
        )

        def priority(name: str) -> tuple[float, float]:
            rejected = sum(
                count for names, count in passing_counts.items() if name in names
            )
            return rejected / remaining_costs[name], -remaining_costs[name]

        while remaining_costs:
            best = max(remaining_costs, key=priority)
            ordered.append(best)
            del remaining_costs[best]
            passing_counts = {
                names: count
                for names, count in passing_counts.items()
                if best not in names
            }
        return ordered


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> RuleProfile:
    """Time each rule and count its rejections on a random sample of about ``sample_rows`` rows."""
    sampled_docs = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    stats_df = with_struct_fields(
        sampled_docs.select(text_or_empty().alias("text")),
        struct(compute_text_statistics(col("text"))),
        ["stats"],
    )
    sample_df = settle(
        stats_df.filter(~_fails_base_checks(col("stats"))).hint("rebalance")
    )
    predicates = {rule.name: rule.rejects(col("text"), col("stats")) for rule in rules}

    def time_predicate(predicate: Column) -> float:
        start = time.perf_counter()
        sample_df.select(predicate).write.format("noop").mode("append").save()
        return time.perf_counter() - start

    failed_rules = array_compact(
        array(*[when(predicate, name) for name, predicate in predicates.items()])
    )
    rejection_counts = sample_df.groupBy(failed_rules.alias("names")).count().collect()
    timings = {
        name: time_predicate(predicate) for name, predicate in predicates.items()
    }
    overhead = time_predicate(lit(True))
    release(sample_df)
    return RuleProfile(
        {
            name: max(elapsed - overhead, TIMER_RESOLUTION)
            for name, elapsed in timings.items()
        },
        {frozenset(names): count for names, count in rejection_counts},
    )


def run_cascade(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules in the given order, adding the same columns as :func:`evaluate_quality`."""

    def apply_rules(stats: Column) -> Column:
        rejected_by = when(_fails_base_checks(stats), "base")
        for rule in rules:
            rejected_by = rejected_by.when(
                rule.rejects(text_or_empty(), stats), rule.name
            )
        counts = [stats[name] for name in STATISTICS]
        return let(
            rejected_by,
            lambda reason: struct(
                *counts, _fails_base_checks(stats), reason.isNull(), reason
            ),
        )

    output_cols = [*STATISTICS, "base_failed", "kept", "rejected_by"]
    return with_struct_fields(
        docs, let(compute_text_statistics(text_or_empty()), apply_rules), output_cols
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Add ``text`` statistics and the result of the quality rules to each row.

    ``base_failed`` is true for a text with fewer than 50 words, or with over half of its words in
    repeated phrases. Other texts are checked against the rules until one rejects them, ordered by
    rejections per second as measured by :func:`profile_rules`. ``kept`` does not depend on that
    order; ``rejected_by`` (the rule name or 'base') does. The corpus is never shuffled.

    Edge cases: a null or empty text has no words and fails the base checks. Long texts are not
    truncated. Rows are evaluated independently, so ids may be null or duplicated. Empty input
    returns no rows. Columns named like the added ones are overwritten; all others are preserved.
    """
    rules_by_name = {rule.name: rule for rule in rules}
    if len(rules_by_name) < len(rules):
        raise ValueError("rules must have distinct names")
    order = profile_rules(docs, rules, sample_rows).order()
    log.info("quality rules run in this order: %s", ", ".join(order))
    return run_cascade(docs, [rules_by_name[name] for name in order])


def _fails_base_checks(stats: Column) -> Column:
    is_repetitive = 100 * stats.n_repeat_words > MAX_REPEATED_PERCENT * stats.n_words
    return (stats.n_words < MIN_WORDS) | is_repetitive
