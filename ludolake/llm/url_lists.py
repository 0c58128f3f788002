"""Point-in-time matching of captures against a URL blocklist, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    last,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
)

from ludolake.functions.binding import let
from ludolake.llm.frames import (
    settle,
    materialize_and_observe,
    unique_column_name,
    with_struct_fields,
)
from ludolake.operators.frames import union_all
from ludolake.operators.joins import join_lookup
from ludolake.operators.ordering import SLICE, with_next, with_range_buckets

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
VERDICT_COLUMNS = ("blocked", "pattern", "category", "valid_from", "valid_to")

# Scheme and userinfo are optional. The capture groups are the host and the path.
_URL_REGEX = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_TIMELINE_ORDER = ("pattern", "at", "url")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into validity intervals (SCD Type 2).

    An entry has a ``pattern`` (a host with an optional path), an ``action`` ('block', 'allow' or
    'remove'), a ``category`` and ``listed_at``. It is valid from that time (``valid_from``) until
    the pattern's next entry (``valid_to``, exclusive, null if there is none). A removal only closes
    the previous interval. Pattern comparison ignores scheme, port, query and host case.

    Edge cases: entries without a host, a timestamp or a known action are ignored. For entries with
    the same pattern and timestamp, precedence is block, then allow, then remove, with ties broken
    by the greatest category. Duplicate entries count once.
    """
    priority = array_position(lit([REMOVE, ALLOW, BLOCK]), lower("action"))
    labels, segments = _parts(col("pattern"))
    entry = struct(
        priority.alias("strength"), lower("action").alias("action"), "category"
    )
    changes = settle(
        entries.filter(
            (size(labels) > 0) & (priority > 0) & col("listed_at").isNotNull()
        )
        .groupBy(
            _format_pattern(labels, segments).alias("pattern"),
            col("listed_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
    )
    bucketed = with_range_buckets(changes, ["pattern", "valid_from"])
    return (
        with_next(bucketed, "pattern", ["valid_from"], ["valid_from"])
        .filter(col("entry.action") != REMOVE)
        .select(
            "pattern",
            "entry.action",
            "entry.category",
            "valid_from",
            col("next.valid_from").alias("valid_to"),
        )
    )


def apply_url_list(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate each capture (``url``, ``fetched_at``) with the list entry in effect at fetch time.

    A pattern matches its host and all subdomains, and its path and all subpaths. Among matching
    entries valid at fetch time, the one with the longest host and then the longest path is
    selected. Adds ``blocked`` and the selected entry's ``pattern``, ``category``,
    ``valid_from`` and ``valid_to``, which are null if no entry applies. See
    :func:`build_validity_intervals` for the entry schema.

    Edge cases: a capture without a host or a timestamp matches no entry and is not blocked.
    Duplicate captures are preserved. Empty ``captures`` returns no rows, and empty ``entries``
    blocks nothing. Existing columns with the added names are overwritten; all others pass through.
    """
    labels, segments = _parts(col("pattern"))
    max_depths_expr = array(F.max(size(labels)), F.max(size(segments)))
    intervals, max_depths = materialize_and_observe(
        build_validity_intervals(entries), max_depths_expr
    )
    url = col("url").cast("string")
    fetched_at = col("fetched_at").cast("timestamp")
    candidate_patterns = _covering_patterns(url, *(depth or 0 for depth in max_depths))
    distinct_captures = (
        captures.select(url.alias("url"), fetched_at.alias("at")).dropna().distinct()
    )
    probes = distinct_captures.withColumn("pattern", explode(candidate_patterns))
    matched_probes = join_lookup(
        probes, intervals.select("pattern").distinct(), "pattern", "left_semi"
    )

    is_blocked = (col("action") == BLOCK).alias("blocked")
    key_col = unique_column_name(captures, "capture")
    verdict_col = unique_column_name(captures, "verdict")
    most_specific_entry = max_by(
        struct(is_blocked, *VERDICT_COLUMNS[1:]), array(size(labels), size(segments))
    )
    verdicts = settle(
        _join_as_of(matched_probes, intervals)
        .groupBy(struct("url", "at").alias(key_col))
        .agg(most_specific_entry.alias(verdict_col))
    )
    join_condition = (url == col(key_col).url) & (fetched_at == col(key_col)["at"])
    joined = captures.join(verdicts, join_condition, "left")
    verdict_fields = [col(verdict_col)[name] for name in VERDICT_COLUMNS]
    verdict_struct = struct(
        coalesce(verdict_fields[0], lit(False)), *verdict_fields[1:]
    )
    return with_struct_fields(joined, verdict_struct, VERDICT_COLUMNS).drop(
        key_col, verdict_col
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe (``pattern``, ``at``, ``url``) to its pattern's interval valid at that time.

    Probes and intervals are unioned into one timeline and the latest interval is forward-filled,
    so a probe is never paired with a pattern's other intervals. To handle skew, the timeline is
    split into evenly sized range buckets, even within a hot pattern, and each bucket carries over
    the last interval from the preceding buckets.
    """
    entry = struct("pattern", "valid_from", "valid_to", "action", "category").alias(
        "entry"
    )
    interval_starts = intervals.select("pattern", col("valid_from").alias("at"), entry)
    # Interval starts have a null url, so they sort before probes with the same timestamp.
    timeline = with_range_buckets(
        settle(union_all([interval_starts, probes])), _TIMELINE_ORDER
    )
    preceding_buckets = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carryover = (
        timeline.groupBy(SLICE)
        .agg(F.max("entry").alias("last"))
        .select(SLICE, F.max("last").over(preceding_buckets).alias("inherited"))
    )
    running_window = (
        Window.partitionBy(SLICE)
        .orderBy(*_TIMELINE_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_entry = coalesce(
        last("entry", ignorenulls=True).over(running_window), "inherited"
    )
    is_active = coalesce(col("at") < col("latest.valid_to"), lit(True))
    return (
        timeline.join(carryover, SLICE)
        .withColumn("latest", latest_entry)
        .filter(
            col("url").isNotNull()
            & (col("latest.pattern") == col("pattern"))
            & is_active
        )
        .select("url", "at", "latest.*")
    )


def _parts(url: Column) -> tuple[Column, Column]:
    """Split a URL into its lowercased host labels and its path segments."""
    host, path = (regexp_extract(url, _URL_REGEX, group) for group in (1, 2))
    return array_remove(split(lower(host), r"\."), ""), array_remove(
        split(path, "/"), ""
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Generate all patterns that match a URL, up to the list's maximum host and path depths."""

    def build_patterns(parts: Column) -> Column:
        labels, segments = parts[0], parts[1]
        host_depths = sequence(lit(0), least(size(labels), lit(max_labels)))
        path_depths = sequence(lit(0), least(size(segments), lit(max_segments)))

        def build_host_patterns(n_labels: Column) -> Column:
            host = F.slice(labels, -n_labels, n_labels)
            return transform(
                path_depths,
                lambda depth: _format_pattern(host, F.slice(segments, 1, depth)),
            )

        return flatten(transform(array_remove(host_depths, 0), build_host_patterns))

    return let(array(*_parts(url)), build_patterns)
