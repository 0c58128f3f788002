"""DuckDB reference queries for the first-run output of the incremental jobs."""

from ludolake.plans.shared_sql import (
    GOLD_VALUE_COLUMNS,
    KNOWN_MEMBERS,
    LATEST_UPDATES,
    METRICS,
    SERVED_PAIRS,
    USABLE_BRONZE,
    clean_records,
    round_half_up,
    members,
    to_utc,
)

INCREMENTAL_REFRESH = f"""
WITH records AS MATERIALIZED (
    SELECT * FROM {USABLE_BRONZE}
    UNION ALL BY NAME
    SELECT * EXCLUDE (updated), updated AS edited, date_trunc('month', {to_utc("received_at")}) AS load
    FROM {clean_records("bronze_updates")} WHERE usable),
ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY id ORDER BY edited DESC NULLS LAST, update_no DESC NULLS LAST) AS place
    FROM records),
winners AS (SELECT * FROM ranked WHERE place = 1),
games AS (SELECT * FROM winners QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1),
keys AS (
    SELECT dimension, member_name, row_number() OVER (
        PARTITION BY dimension ORDER BY min(coalesce(load, '-infinity')), member_name) AS member_id
    FROM {members("records")} GROUP BY 1, 2),
pairs AS (
    SELECT DISTINCT dimension, game_id, member_id, member_name
    FROM {members("winners")} JOIN keys USING (dimension, member_name))
SELECT table_name, game_id, member_id, member_name, slug, name, released, tba, esrb_name, {METRICS}
FROM (
    SELECT 'silver_dim_games' AS table_name, game_id, slug, name, released, tba, esrb_name
    FROM games
    UNION ALL BY NAME SELECT 'silver_fact_game_metrics' AS table_name, game_id, {METRICS} FROM games
    UNION ALL BY NAME SELECT 'gold_games' AS table_name, game_id, {GOLD_VALUE_COLUMNS} FROM games
    UNION ALL BY NAME
    SELECT 'silver_dim_' || dimension AS table_name, member_id, member_name FROM keys
    UNION ALL BY NAME
    SELECT 'silver_fact_game_' || dimension AS table_name, game_id, member_id FROM pairs
    UNION ALL BY NAME
    SELECT 'gold_game_' || dimension || 's' AS table_name, game_id, member_name FROM pairs)
"""

STABLE_DIMENSION_KEYS = f"""
SELECT dimension,
    coalesce(member_id, coalesce(max(member_id) OVER (PARTITION BY dimension), 0)
        + row_number() OVER (PARTITION BY dimension, member_id ORDER BY member_name)) AS member_id,
    member_name,
    CASE WHEN member_id IS NULL THEN 'new' WHEN loaded THEN 'kept' ELSE 'unused' END AS status
FROM {KNOWN_MEMBERS}
FULL JOIN (SELECT DISTINCT dimension, member_name, true AS loaded FROM {members(USABLE_BRONZE)})
    USING (dimension, member_name)
"""

UPSERT_SERVED_GAMES = f"""
WITH latest AS MATERIALIZED {LATEST_UPDATES}
SELECT game_id, {GOLD_VALUE_COLUMNS}, 'kept' AS origin FROM served_games ANTI JOIN latest USING (game_id)
UNION ALL
SELECT game_id, {GOLD_VALUE_COLUMNS},
    CASE WHEN game_id IN (SELECT game_id FROM served_games) THEN 'updated' ELSE 'inserted' END
FROM latest
"""

_OLD_AND_NEW_PAIRS = f"""
latest AS MATERIALIZED {LATEST_UPDATES},
old_pairs AS {SERVED_PAIRS},
new_pairs AS (
    SELECT * FROM old_pairs ANTI JOIN latest USING (game_id)
    UNION SELECT dimension, game_id, member_name FROM {members("latest")})"""

SYNC_SERVED_PAIRS = f"""
WITH {_OLD_AND_NEW_PAIRS}
SELECT *, 'insert' AS change FROM (FROM new_pairs EXCEPT FROM old_pairs)
UNION ALL SELECT *, 'delete' FROM (FROM old_pairs EXCEPT FROM new_pairs)
"""


def _matrix_cells_sql(pairs_table: str, flag_column: str) -> str:
    return f"""(
    SELECT DISTINCT game_id, g.member_name AS genre_name, p.member_name AS platform_name,
        true AS {flag_column}
    FROM {pairs_table} g JOIN {pairs_table} p USING (game_id)
    WHERE g.dimension = 'genre' AND p.dimension = 'platform')"""


INCREMENTAL_MATRIX_COUNTS = f"""
WITH {_OLD_AND_NEW_PAIRS}
SELECT genre_name, platform_name, count(was_in) AS old_count,
    count(*) FILTER (was_in IS NULL) AS entered, count(*) FILTER (is_in IS NULL) AS departed,
    count(is_in) AS new_count
FROM {_matrix_cells_sql("old_pairs", "was_in")}
FULL JOIN {_matrix_cells_sql("new_pairs", "is_in")} USING (game_id, genre_name, platform_name)
GROUP BY ALL
"""

REFRESH_DIFF = f"""
WITH loaded AS (
    SELECT game_id, (name, released, esrb_name) AS attributes, ({METRICS}) AS metrics
    FROM {USABLE_BRONZE} QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1),
served AS (
    SELECT game_id, (name, released, esrb_name) AS attributes, ({METRICS}) AS metrics
    FROM served_games)
SELECT game_id,
    CASE WHEN count(served.game_id) = 0 THEN 'added'
         WHEN count(loaded.game_id) = 0 THEN 'removed'
         WHEN bool_or(served.attributes IS NOT DISTINCT FROM loaded.attributes
                      AND served.metrics IS NOT DISTINCT FROM loaded.metrics) THEN 'same'
         WHEN bool_or(served.attributes IS NOT DISTINCT FROM loaded.attributes) THEN 'metrics'
         ELSE 'attributes' END AS change
FROM loaded FULL JOIN served USING (game_id) GROUP BY 1
"""

_RATING_BUCKET = f"""CASE WHEN rating > 5 THEN 'off scale'
    WHEN rating > 0 THEN ({round_half_up("rating", 2)})::VARCHAR ELSE 'unrated' END"""

LOAD_DRIFT = f"""
WITH usable AS MATERIALIZED {USABLE_BRONZE},
games AS (
    SELECT false AS is_new, released, esrb_name, rating FROM served_games
    UNION ALL SELECT true, released, esrb_name, rating FROM usable
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1),
entries AS (
    SELECT false AS is_new, dimension, member_name FROM {SERVED_PAIRS}
    UNION ALL SELECT true, dimension, member_name FROM {members("usable")} GROUP BY id, 2, 3
    UNION ALL SELECT is_new, 'year', coalesce(year(released)::VARCHAR, 'undated') FROM games
    UNION ALL SELECT is_new, 'esrb', esrb_name FROM games
    UNION ALL SELECT is_new, 'rating', {_RATING_BUCKET} FROM games),
bars AS (
    SELECT dimension, member_name, count(*) FILTER (NOT is_new) AS served,
        count(*) FILTER (is_new) AS loaded,
        (2 * served + 1) / sum(2 * served + 1) OVER (PARTITION BY dimension) AS old_share,
        (2 * loaded + 1) / sum(2 * loaded + 1) OVER (PARTITION BY dimension) AS new_share
    FROM entries GROUP BY 1, 2)
SELECT dimension, member_name, served, loaded,
    (new_share - old_share) * ln(new_share / old_share) AS drift,
    sum(drift) OVER (PARTITION BY dimension) AS dimension_drift
FROM bars
"""

_EDITS = clean_records(
    "(SELECT DISTINCT * FROM bronze_updates WHERE updated IS NOT NULL)"
)

GAME_ATTRIBUTE_HISTORY = f"""
WITH starts AS (
    SELECT * FROM {_EDITS}
    QUALIFY (name, released, tba, esrb_name) IS DISTINCT FROM
        lag((name, released, tba, esrb_name)) OVER (PARTITION BY id ORDER BY updated, update_no))
SELECT game_id, row_number() OVER versions AS version_no, name, released, tba, esrb_name,
    updated AS valid_from, lead(updated) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW versions AS (PARTITION BY id ORDER BY updated, update_no)
"""

RELEASE_SLIPS = f"""
SELECT game_id, first(released ORDER BY updated, update_no) AS first_date,
    last(released ORDER BY updated, update_no) AS last_date,
    count(*) FILTER (released > previous) AS postponed,
    count(*) FILTER (released < previous) AS brought_forward, last_date - first_date AS slip_days
FROM (
    SELECT *, lag(released) OVER (PARTITION BY id ORDER BY updated, update_no) AS previous
    FROM {_EDITS} WHERE released IS NOT NULL)
GROUP BY game_id HAVING min(released) < max(released)
"""

MONTH_END_METRICS = f"""
WITH edits AS (SELECT *, date_trunc('month', {to_utc("updated")})::DATE AS edited_in FROM {_EDITS})
SELECT game_id, month_start, {METRICS},
    count(*) FILTER (edited_in = month_start) OVER (PARTITION BY id, month_start) AS update_count
FROM edits JOIN (SELECT DISTINCT edited_in AS month_start FROM edits) ON edited_in <= month_start
QUALIFY row_number() OVER (PARTITION BY id, month_start ORDER BY updated DESC, update_no DESC) = 1
"""

WEEKLY_TRENDING_GAMES = f"""
WITH closings AS (
    SELECT date_trunc('week', {to_utc("updated")})::DATE AS week_start, id AS game_id,
        last(added ORDER BY updated, update_no) AS closing_added
    FROM bronze_updates WHERE updated IS NOT NULL AND added IS NOT NULL GROUP BY 1, 2),
gains AS (
    SELECT *, closing_added::HUGEINT
        - lag(closing_added) OVER (PARTITION BY game_id ORDER BY week_start) AS gain
    FROM closings QUALIFY gain > 0)
SELECT week_start,
    row_number() OVER (
        PARTITION BY week_start ORDER BY least(gain, {2**63 - 1}) DESC, game_id)::INTEGER AS place,
    game_id, closing_added, least(gain, {2**63 - 1})::BIGINT AS gain
FROM gains QUALIFY place <= 10
"""
