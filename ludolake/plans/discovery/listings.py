"""Title-based record linkage: cluster games into duplicate listings and franchises."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    flatten,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    size,
    struct,
    trim,
)

from ludolake.functions.cleaning import blank_to_null, name_set, parse_date
from ludolake.functions.text import ascii_lower
from ludolake.functions.titles import entry_kind, title_stem
from ludolake.operators.components import build_star_edges, with_components
from ludolake.operators.joins import join_lookup
from ludolake.operators.picks import first_per_key
from ludolake.operators.records import (
    clean_values,
    ingestion_order_columns,
    parse_lists,
)
from ludolake.schemas import GENRE, TAG
from ludolake.sources.scratch import materialize


def find_duplicate_clusters(bronze_df: DataFrame) -> DataFrame:
    """Cluster duplicate listings and return each game's ``cluster_id`` and ``cluster_size``.

    Two ids are linked if their records share a slug, or both title and release date. Title matching
    ignores surrounding spaces and ASCII case. Clusters are the connected components of these links.
    """
    normalized_title = ascii_lower(trim(blank_to_null(col("name"))))
    match_keys = array(
        concat(lit("slug "), blank_to_null(col("slug"))),
        concat(parse_date(col("released")).cast("string"), normalized_title),
    )
    node_keys_df = bronze_df.select(
        col("id").alias("node"), explode(match_keys).alias("key")
    ).dropna()
    games_df = bronze_df.select(col("id").alias("game_id")).distinct()
    return with_components(
        games_df, "game_id", build_star_edges(node_keys_df), "cluster"
    )


def assign_franchises(bronze_df: DataFrame) -> DataFrame:
    """Assign each game to a franchise, named after the franchise's shortest title.

    Two games are linked if they share a genre or a tag, and their title stems are equal or differ
    by one trailing word ("Iron Tide Zero"). A stem match alone is not enough, except for games with
    no genres or tags, which are matched by stem only.
    """
    games_df = materialize(_get_titled_games(bronze_df))
    titles_df = games_df.select(
        "game_id", "name", "released", entry_kind(col("name")).alias("kind")
    )
    components_df = materialize(
        with_components(
            titles_df, "game_id", _build_franchise_edges(games_df), "franchise"
        )
    )

    title = trim("name")
    shortest_title = min_by(title, struct(length(title), "game_id")).alias(
        "franchise_name"
    )
    is_singleton = col("franchise_size") == 1
    multi_game_df = components_df.filter(~is_singleton)
    named_df = join_lookup(
        multi_game_df,
        multi_game_df.groupBy("franchise_id").agg(shortest_title),
        "franchise_id",
    )
    return named_df.unionByName(
        components_df.filter(is_singleton).withColumn("franchise_name", title)
    )


def _get_titled_games(bronze_df: DataFrame) -> DataFrame:
    """Return each game's first record, preferring those with a title, and add the title ``stem``."""
    order_cols = ingestion_order_columns(bronze_df)
    records_df = clean_values(
        bronze_df.select("id", "name", "released", "genres", "tags", *order_cols)
    )
    first_records_df = first_per_key(
        records_df, ["game_id"], [col("name").isNull(), *order_cols]
    )
    return first_records_df.withColumn("stem", title_stem(col("name")))


def _build_franchise_edges(games_df: DataFrame) -> DataFrame:
    """Build edges between games by title stem and shared genre or tag.

    Genre and tag lists are parsed only for games that have a stem match.
    """
    stem_prefix = nullif(regexp_extract("stem", r"^(.+ .+) [^ ]+$", 1), lit(""))
    blocking_key = explode(array_compact(array("stem", stem_prefix)))
    nodes_df = games_df.select(col("game_id").alias("node"), "stem", "genres", "tags")
    candidate_edges_df = build_star_edges(
        nodes_df.withColumn("key", blocking_key), col("key") == col("stem")
    )

    parsed_df = parse_lists(
        nodes_df.join(candidate_edges_df, "node", "semi"), [GENRE, TAG]
    )
    traits = name_set(flatten(array_compact(array("genres", "tags"))))
    node_traits_df = materialize(
        parsed_df.select("node", "stem", traits.alias("traits"))
    )
    by_stem_df = node_traits_df.withColumn("sought", blocking_key)
    is_full_stem = col("sought") == col("stem")

    by_trait_df = by_stem_df.withColumn("trait", explode("traits"))
    trait_edges_df = build_star_edges(
        by_trait_df.withColumn("key", struct("sought", "trait")), is_full_stem
    )
    no_traits_df = node_traits_df.filter(size("traits") == 0)
    stem_edges_df = build_star_edges(
        by_stem_df.withColumn("key", col("sought")), is_full_stem
    )
    return trait_edges_df.union(stem_edges_df.join(no_traits_df, "node", "semi"))
