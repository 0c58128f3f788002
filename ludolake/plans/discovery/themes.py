"""Detect themes: communities of tags that co-occur on the same games.

Uses label propagation between tags and games, guided by bipartite modularity (Barber and Clark,
"Detecting network communities by propagating labels under constraints", 2009). Tag-to-tag pairs
are never built, so each iteration processes one row per game-tag edge.
"""

import itertools
import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ludolake.operators.joins import join_lookup
from ludolake.operators.picks import last_per_key
from ludolake.operators.records import get_distinct_members
from ludolake.schemas import TAG
from ludolake.sources.scratch import materialize, materialize_and_measure, release

log = logging.getLogger(__name__)

# Minimum game count for a core tag (one that can form a theme), regardless of catalogue size.
MIN_CORE_GAMES = 8

# Minimum lift for a tag to join a theme: the theme's vote share among the tag's games, relative to
# its share among all games.
RESOLUTION = 3.0

# Propagation stops when no label changes, or when the change count reaches no new minimum for this
# many consecutive iterations. Tags that still change are oscillating between two themes.
MAX_STALLED_ITERATIONS = 3

# Broadcast labels for up to this many core tags. Above that, a shuffle join gives the same result.
MAX_BROADCAST_TAGS = 500_000

EDGES_PER_TASK = 500_000


def detect_tag_themes(bronze: DataFrame, resolution: float = RESOLUTION) -> DataFrame:
    """Assign every tag a ``theme``, named after the theme's most frequent tag.

    Core tags form the themes. A rare tag joins the theme that is dominant in most of its games.
    A tag associated with no theme, such as a generic tag used across all kinds of games, becomes
    a singleton theme. ``affinity`` is the fraction of a tag's games in which its theme is dominant.
    """
    pairs = materialize(get_distinct_members(bronze, TAG))
    is_core = col("game_count") >= MIN_CORE_GAMES
    game_counts = pairs.groupBy("tag_name").agg(count("*").alias("game_count"))
    tags = materialize(
        game_counts.withColumns(
            {"is_core": is_core, "tag": monotonically_increasing_id()}
        )
    )
    core = tags.filter("is_core")
    with _build_graph(pairs, core) as graph:
        labels, dominant_labels = _propagate_labels(graph, core, resolution)

    label_support = (
        join_lookup(pairs, dominant_labels, "game_id")
        .groupBy("tag_name", "favourite")
        .count()
    )
    affinity = col("count") / col("game_count")
    matches_tag_label = col("favourite") == col("label")
    is_member = when(col("is_core"), matches_tag_label).otherwise(affinity > 0.5)
    members = materialize(
        join_lookup(label_support, tags.join(labels, "tag", "left"), "tag_name")
        .filter(is_member)
        .select("tag_name", "game_count", "favourite", affinity.alias("affinity"))
    )
    themes = members.groupBy("favourite").agg(
        min_by("tag_name", struct(-col("game_count"), "tag_name")).alias("theme"),
        count("*").alias("theme_size"),
    )
    assignments = join_lookup(members.drop("game_count"), themes, "favourite")
    return tags.join(assignments, "tag_name", "left").select(
        "tag_name",
        coalesce("theme", "tag_name").alias("theme"),
        coalesce("theme_size", lit(1)).alias("theme_size"),
        "game_count",
        "is_core",
        "affinity",
    )


@dataclass(frozen=True)
class _GameTagGraph:
    """Bipartite graph whose ``edges`` link a ``game_id`` to a core ``tag`` ID.

    When ``few_tags`` is true, edges stay partitioned and sorted by game and labels are broadcast.
    In that case no game can have more than ``MAX_BROADCAST_TAGS`` edges.
    """

    edges: DataFrame
    few_tags: bool

    def join_tags(
        self, df: DataFrame, lookup: DataFrame, key: str = "tag"
    ) -> DataFrame:
        """Join a lookup table that has at most one row per core tag."""
        if self.few_tags:
            return df.join(broadcast(lookup), key)
        return join_lookup(df, lookup, key)

    def join_games(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join a lookup table that has at most one row per game."""
        if self.few_tags:
            return df.join(lookup.hint("merge"), "game_id")
        return join_lookup(df, lookup, "game_id")

    def labelled(self, labels: DataFrame) -> DataFrame:
        """Return the edges joined with their tag's ``label``."""
        return self.join_tags(self.edges, labels.select("tag", "label"))


@contextmanager
def _build_graph(pairs: DataFrame, core: DataFrame) -> Iterator[_GameTagGraph]:
    """Build the graph and persist its edges for reuse across iterations."""
    num_tags, num_edges = core.agg(count("*"), F.sum("game_count")).first()
    tag_ids = core.select("tag_name", "tag")
    if num_tags > MAX_BROADCAST_TAGS:
        edges = join_lookup(pairs, tag_ids, "tag_name").drop("tag_name")
        yield _GameTagGraph(materialize(edges), few_tags=False)
        return
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        (num_edges or 1) / (parallelism * EDGES_PER_TASK)
    )
    edges = pairs.join(broadcast(tag_ids), "tag_name").drop("tag_name")
    partitioned_edges = (
        edges.repartition(num_partitions, "game_id")
        .sortWithinPartitions("game_id")
        .persist()
    )
    try:
        partitioned_edges.count()
        yield _GameTagGraph(partitioned_edges, few_tags=True)
    finally:
        partitioned_edges.unpersist()


def _propagate_labels(
    graph: _GameTagGraph, core: DataFrame, resolution: float
) -> tuple[DataFrame, DataFrame]:
    """Return the labels of core tags with positive gain, and each game's dominant label."""
    labels = materialize(core.select("tag", xxhash64("tag_name").alias("label")))
    min_changed, stall_count = math.inf, 0
    for iteration in itertools.count():
        label_votes, total_votes = materialize_and_measure(
            _aggregate_label_votes(graph, labels, iteration), F.sum("votes")
        )
        change_count_expr = count_if(col("label") != col("former"))
        best_labels = _select_best_labels(
            graph, label_votes, resolution / (total_votes or 1)
        )
        new_labels, num_changed = materialize_and_measure(
            best_labels, change_count_expr
        )
        release(labels, label_votes)
        labels, min_changed, stall_count = (
            new_labels,
            min(min_changed, num_changed),
            0 if num_changed < min_changed else stall_count + 1,
        )
        if iteration and (not num_changed or stall_count == MAX_STALLED_ITERATIONS):
            break
    log.info(
        "themes settled after %d passes, with %d tags undecided",
        iteration + 1,
        num_changed,
    )
    dominant_labels = _get_dominant_labels(graph.labelled(labels), iteration)
    positive_gain_labels = labels.filter(col("gain") > 0).select("tag", "label")
    return positive_gain_labels, materialize(
        dominant_labels.select("game_id", "favourite")
    )


def _get_dominant_labels(labelled_edges: DataFrame, iteration: int) -> DataFrame:
    """Return each game's most frequent label (``favourite``), its frequency and the tag count.

    All labels tie in the first iteration, so ties are broken by a per-game hash. Later iterations
    use the same tie-breaker for all games, or co-occurring tags would swap labels indefinitely.
    """
    tie_breaker = xxhash64("label") if iteration else xxhash64("game_id", "label")
    dominant = F.max(struct("count", tie_breaker, "label"))
    label_counts = labelled_edges.groupBy("game_id", "label").count()
    return label_counts.groupBy("game_id").agg(
        dominant["label"].alias("favourite"),
        dominant["count"].alias("holders"),
        F.sum("count").alias("tags"),
    )


def _aggregate_label_votes(
    graph: _GameTagGraph, labels: DataFrame, iteration: int
) -> DataFrame:
    """Sum weighted ``votes`` per tag and ``label``, with each game voting for its dominant label.

    The weight excludes the tag being scored, so a tag cannot reinforce its own label.
    """
    other_tag_count = col("holders") - (col("label") == col("favourite")).cast("int")
    # Use integer weights so that sums are order-independent and reruns are deterministic.
    weight = floor(1_000_000 * other_tag_count / col("tags"))
    labelled_edges = graph.labelled(labels)
    votes = graph.join_games(
        labelled_edges, _get_dominant_labels(labelled_edges, iteration)
    )
    label_votes = votes.groupBy("tag", "label", "favourite").agg(F.sum(weight))
    return label_votes.toDF("tag", "former", "label", "votes")


def _select_best_labels(
    graph: _GameTagGraph, label_votes: DataFrame, penalty: float
) -> DataFrame:
    """Select each tag's label by highest modularity gain (observed minus scaled expected votes)."""
    votes_with_totals = label_votes
    for key in ("label", "tag"):
        totals = label_votes.groupBy(key).agg(F.sum("votes").alias(f"of_{key}"))
        votes_with_totals = graph.join_tags(votes_with_totals, totals, key)
    gain = col("votes") - penalty * col("of_label") * col("of_tag")
    gains = votes_with_totals.select("tag", "former", "label", gain.alias("gain"))
    return last_per_key(gains, ["tag"], ["gain", "label"])
