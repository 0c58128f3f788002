"""DuckDB reference queries for the discovery jobs that have a single correct result."""

from ludolake.plans.shared_sql import (
    ascii_lower,
    bronze_pairs,
    clean_records,
    extract_json_names,
    blank_to_null,
    valid_date,
)

DUPLICATE_LISTING_CLUSTERS = f"""
WITH RECURSIVE listings AS (
    SELECT DISTINCT id, {blank_to_null("slug")} AS slug, {valid_date("released")} AS released,
        trim({ascii_lower(blank_to_null("name"))}, ' ') AS title
    FROM bronze_games),
links AS (
    SELECT a.id, b.id AS other FROM listings a JOIN listings b USING (slug)
    UNION SELECT a.id, b.id FROM listings a JOIN listings b USING (title, released)),
reached AS (
    SELECT id AS game_id, id FROM listings
    UNION SELECT game_id, other FROM reached JOIN links USING (id))
SELECT game_id, min(id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY game_id
"""

_WALK_STEPS = ",".join(f"""
step_{step + 1} AS MATERIALIZED (
    SELECT game_id, 0.85 * sum(passed_on) + 0.15 * any_value(start) AS score
    FROM (
        SELECT game_id, avg(score / tags) OVER (PARTITION BY tag_name) AS passed_on
        FROM pairs JOIN step_{step} USING (game_id))
    JOIN games USING (game_id) GROUP BY game_id)""" for step in range(10))

RELATED_GAMES_WALK = f"""
WITH pairs AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS tags FROM {bronze_pairs("tags", "tag_name")}),
games AS MATERIALIZED (
    SELECT id AS game_id, row_number() OVER (ORDER BY max(added) DESC NULLS LAST, id) <= 100
        AS is_seed, is_seed::INTEGER / least(count(*) OVER (), 100) AS start
    FROM bronze_games WHERE id IN (SELECT game_id FROM pairs) GROUP BY id),
step_0 AS (SELECT game_id, start AS score FROM games), {_WALK_STEPS}
SELECT game_id, is_seed, score FROM games JOIN step_10 USING (game_id)
"""

PLATFORM_FAMILIES = f"""
WITH games AS MATERIALIZED (
    SELECT id, platforms, {extract_json_names("parent_platforms", "$.platform.name")} AS parents
    FROM {clean_records("bronze_games")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1),
on_platforms AS (
    SELECT *, count(*) OVER (PARTITION BY platform_name) AS game_count
    FROM (SELECT id, unnest(list_distinct(platforms)) AS platform_name FROM games)),
in_families AS (
    SELECT *, count(*) OVER (PARTITION BY family_name) AS family_games
    FROM (SELECT id, unnest(list_distinct(parents)) AS family_name FROM games)
    WHERE trim(family_name, ' ') <> '')
SELECT platform_name, family_name, game_count, count(*) / game_count AS share
FROM on_platforms JOIN in_families USING (id)
GROUP BY platform_name, family_name, game_count, family_games
QUALIFY row_number() OVER (
    PARTITION BY platform_name ORDER BY count(*) DESC, family_games, family_name) = 1
"""
