"""DuckDB SQL equivalents of the full-load queries."""

from ludolake.plans.shared_sql import (
    CRAWLS,
    GOLD_VALUE_COLUMNS,
    METRICS,
    RECORD_FIELDS,
    SERVED_PAIRS,
    USABLE_BRONZE,
    bronze_pairs,
    clean_records,
    members,
    explode_record_fields,
)

_LANDED = """(
    SELECT crawl_id, page, generate_subscripts(results, 1)::INTEGER AS slot,
        unnest(results) AS record
    FROM answers JOIN stops USING (crawl_id)
    WHERE outcome <> 'failed' AND page >= 1 AND page < stop_page)"""

INGEST_PAGES_TO_BRONZE = f"""
WITH {CRAWLS}
SELECT crawl_id, page, slot, {RECORD_FIELDS} FROM {_LANDED}
"""

LAND_UNKNOWN_FIELDS = f"""
WITH {CRAWLS}
SELECT crawl_id, page, slot, try_cast(record ->> 'id' AS BIGINT) AS id,
    field_name, json_type, field_value
FROM {explode_record_fields(_LANDED, "crawl_id, page, slot")}
WHERE field_name = 'record_no'
   OR field_name NOT IN (SELECT column_name FROM (DESCRIBE bronze_games))
"""

_GAMES_AND_PAIRS = f"""
usable AS MATERIALIZED {USABLE_BRONZE},
games AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1),
pairs AS (SELECT DISTINCT dimension, game_id, member_name FROM {members("usable")})"""

BRONZE_TO_SILVER = f"""
WITH {_GAMES_AND_PAIRS},
keyed AS (
    SELECT *, dense_rank() OVER (PARTITION BY dimension ORDER BY member_name) AS member_id
    FROM pairs)
SELECT table_name, game_id, member_id, member_name, slug, name, released, tba, esrb_name, {METRICS}
FROM (
    SELECT 'silver_dim_games' AS table_name, game_id, slug, name, released, tba, esrb_name
    FROM games
    UNION ALL BY NAME
    SELECT 'silver_fact_game_metrics' AS table_name, game_id, {METRICS} FROM games
    UNION ALL BY NAME
    SELECT DISTINCT 'silver_dim_' || dimension AS table_name, member_id, member_name FROM keyed
    UNION ALL BY NAME
    SELECT 'silver_fact_game_' || dimension AS table_name, game_id, member_id FROM keyed)
"""

SILVER_TO_GOLD = f"""
WITH {_GAMES_AND_PAIRS}
SELECT table_name, game_id, member_name, {GOLD_VALUE_COLUMNS}
FROM (
    SELECT 'gold_games' AS table_name, game_id, {GOLD_VALUE_COLUMNS} FROM games
    UNION ALL BY NAME
    SELECT 'gold_game_' || dimension || 's' AS table_name, game_id, member_name FROM pairs)
"""

FULL_REFRESH = f"""
WITH landed AS MATERIALIZED ({INGEST_PAGES_TO_BRONZE}),
usable AS MATERIALIZED (SELECT * FROM {clean_records("landed")} WHERE usable AND id IS NOT NULL),
counts AS (
    SELECT game_id, list_unique(flatten(list(genres)))::BIGINT AS genre_count,
        list_unique(flatten(list(platforms)))::BIGINT AS platform_count,
        list_unique(flatten(list(stores)))::BIGINT AS store_count
    FROM usable GROUP BY game_id)
SELECT game_id, {GOLD_VALUE_COLUMNS}, genre_count, platform_count, store_count
FROM usable JOIN counts USING (game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY crawl_id, page, slot) = 1
"""

EXPORT_BY_RELEASE_YEAR = f"""
WITH games AS (
    SELECT game_id, coalesce(year(released)::VARCHAR, 'undated') AS shard FROM served_games)
SELECT table_name, shard, count(*) AS row_count, count(DISTINCT game_id) AS game_count
FROM (
    SELECT 'gold_games' AS table_name, game_id, shard FROM games
    UNION ALL
    SELECT 'gold_game_' || dimension || 's', game_id, shard
    FROM {SERVED_PAIRS} JOIN (SELECT DISTINCT * FROM games) USING (game_id))
GROUP BY ALL
"""

_EXPLODED = f"""(
    SELECT *, unnest(stores) AS store_name FROM (
        SELECT *, unnest(platforms) AS platform_name FROM (
            SELECT *, unnest(genres) AS genre_name FROM {USABLE_BRONZE})))"""

FLAT_SILVER = f"""
SELECT id, genre_name, platform_name, store_name, slug, name, released, tba, esrb_name, {METRICS}
FROM {_EXPLODED}
QUALIFY row_number() OVER (
    PARTITION BY id, genre_name, platform_name, store_name ORDER BY record_no) = 1
"""

DEDUP_REPORT = f"""
SELECT (SELECT count(*) FROM bronze_games) AS bronze_rows,
    (SELECT count(*) FROM {USABLE_BRONZE}) AS usable_rows,
    count(*) AS flat_rows,
    count(DISTINCT (id, genre_name, platform_name, store_name)) AS kept_rows,
    flat_rows - kept_rows AS removed_rows,
    count(DISTINCT id) AS game_count
FROM {_EXPLODED}
"""

TAG_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY tag_name) AS tag_id, tag_name, count(*) AS game_count
FROM {bronze_pairs("tags", "tag_name")}
GROUP BY tag_name
"""
