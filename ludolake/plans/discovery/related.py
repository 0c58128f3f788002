"""Related-game recommendations based on shared tags."""

from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from ludolake.functions.numbers import power_of_two_floor
from ludolake.operators.bipartite import EDGES_PER_PARTITION, degree_column_name, flow
from ludolake.operators.joins import join_lookup
from ludolake.operators.picks import top_n_per_group
from ludolake.operators.records import get_distinct_members
from ludolake.operators.similarity import find_similar_sets
from ludolake.schemas import TAG
from ludolake.sources.scratch import materialize, release

MIN_TAGS = 5
MIN_SIMILARITY = Fraction(7, 10)
SIMILAR_PER_GAME = 5

SEED_GAMES = 100
WALK_STEPS = 10
DAMPING = 0.85
CHECKPOINT_INTERVAL = 2


def similar_games(bronze: DataFrame) -> DataFrame:
    """Return up to five similar games per game, ranked by the Jaccard similarity of their tags.

    Identical tag sets are deduplicated before the similarity search. Each matching set is then
    mapped back to a few representative games.
    """
    games = materialize(_build_tag_sets(materialize(get_distinct_members(bronze, TAG))))
    tag_sets = materialize(
        games.groupBy("tokens").agg(
            F.min("game_id").alias("set_id"), count("*").alias("copies")
        )
    )
    set_members = materialize(
        join_lookup(games, tag_sets, "tokens").select("game_id", "set_id")
    )

    duplicate_sets = tag_sets.filter(col("copies") > 1)
    self_matches = duplicate_sets.select("set_id", "set_id", size("tokens"), lit(1.0))
    set_matches = find_similar_sets(tag_sets, MIN_SIMILARITY, SIMILAR_PER_GAME).union(
        self_matches
    )

    # Keep one extra candidate per set, because a game's match with itself is filtered out below.
    candidate_limit = SIMILAR_PER_GAME + 1
    representatives = top_n_per_group(
        set_members, ["set_id"], [asc("game_id")], candidate_limit
    ).select(col("set_id").alias("other_id"), col("game_id").alias("similar_id"))
    similarity_order = [desc("jaccard"), asc("similar_id")]
    candidates = join_lookup(set_matches, representatives, "other_id")
    top_candidates = top_n_per_group(
        candidates, ["set_id"], similarity_order, candidate_limit
    )
    pairs = join_lookup(set_members, top_candidates, "set_id").filter(
        col("game_id") != col("similar_id")
    )
    return top_n_per_group(
        pairs, ["game_id"], similarity_order, SIMILAR_PER_GAME
    ).select("game_id", "similar_id", col("shared").alias("shared_tags"), "jaccard")


def _build_tag_sets(pairs: DataFrame) -> DataFrame:
    """Collect the tags of each game that could have a match, sorted by ascending frequency.

    A game with more than twice as many tags as any other cannot meet the similarity threshold.
    Size outliers are pruned before collecting, because a game that was ingested many times can
    have an unbounded number of tags.
    """
    size_bucket = power_of_two_floor(col("count"))
    tag_counts = materialize(
        pairs.groupBy("game_id").count().filter(col("count") >= MIN_TAGS)
    )
    bucket_counts = Counter(dict(tag_counts.groupBy(size_bucket).count().collect()))
    eligible_buckets = [
        n
        for n in bucket_counts
        if bucket_counts[n // 2] + bucket_counts[n] + bucket_counts[n * 2] > 1
    ]

    eligible_games = tag_counts.filter(size_bucket.isin(eligible_buckets))
    encoded_pairs = join_lookup(_encode_tags(pairs), eligible_games, "game_id", "semi")
    tags_by_frequency = sort_array(
        collect_list(struct(degree_column_name("tag"), "tag"))
    )
    return encoded_pairs.groupBy("game_id").agg(
        tags_by_frequency["tag"].alias("tokens")
    )


def _encode_tags(pairs: DataFrame) -> DataFrame:
    """Replace each tag name with a numeric ``tag`` ID and the tag's degree."""
    degrees = pairs.groupBy("tag_name").agg(count("*").alias(degree_column_name("tag")))
    tags = materialize(degrees.withColumn("tag", monotonically_increasing_id()))
    return join_lookup(pairs, tags, "tag_name").drop("tag_name")


def compute_personalized_pagerank(
    bronze: DataFrame, edges_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Compute each tagged game's personalized PageRank ``score``, seeded by the most owned games.

    Each step propagates scores from games to tags and back, so game-to-game pairs are never built.
    """
    pairs = materialize(get_distinct_members(bronze, TAG))
    games = materialize(
        pairs.groupBy("game_id").agg(count("*").alias(degree_column_name("game_id")))
    )
    edges = materialize(join_lookup(_encode_tags(pairs), games, "game_id"))

    owner_counts = bronze.groupBy(col("id").alias("game_id")).agg(
        F.max("added").alias("added")
    )
    tagged_games = owner_counts.join(games, "game_id", "semi")
    most_owned = tagged_games.orderBy(desc_nulls_last("added"), "game_id")
    seed_ids = [row.game_id for row in most_owned.take(SEED_GAMES)]
    is_seed = col("game_id").isin(seed_ids)
    restart_weight = when(is_seed, 1 / max(len(seed_ids), 1)).otherwise(0.0)
    damped_score = DAMPING * col("amount") + (1 - DAMPING) * restart_weight

    scores = games.filter(is_seed).withColumn("amount", restart_weight)
    checkpoints = []
    with (
        flow(edges, "game_id", "tag", edges_per_part) as to_tags,
        flow(edges, "tag", "game_id", edges_per_part) as to_games,
    ):
        for step in range(1, WALK_STEPS + 1):
            propagated_scores = to_games.send(to_tags.send(scores))
            scores = propagated_scores.withColumn("amount", damped_score)
            if step % CHECKPOINT_INTERVAL == 0 or step == WALK_STEPS:
                scores = materialize(scores)
                release(*checkpoints)
                checkpoints = [scores]

    score = coalesce("amount", lit(0.0)).alias("score")
    return games.join(scores, "game_id", "left").select(
        "game_id", is_seed.alias("is_seed"), score
    )
