"""DuckDB reference SQL for the data quality queries."""

from itertools import permutations

from ludolake.plans.shared_sql import (
    CRAWLS,
    KNOWN_MEMBERS,
    METRICS,
    RECORD_FIELDS,
    REQUESTS,
    SERVED_PAIRS,
    USABLE_BRONZE,
    ascii_lower,
    clean_records,
    parse_raw_records,
    blank_to_null,
    members,
    median,
    explode_record_fields,
    valid_date,
    valid_json,
)

CRAWL_AUDIT = f"""
WITH {CRAWLS}
SELECT crawl_id, outcome, stop_page,
    (SELECT coalesce(sum(len(results)), 0) FROM answers
     WHERE answers.crawl_id = stops.crawl_id AND page >= 1 AND page < stop_page
    )::BIGINT AS record_count,
    count(DISTINCT page) FILTER (page > stop_page) AS ignored_pages,
    count(*) AS requests,
    count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status IS NULL) AS network_errors
FROM stops JOIN requests USING (crawl_id)
GROUP BY stops.crawl_id, outcome, stop_page
"""

CRAWL_COVERAGE = f"""
WITH {CRAWLS},
announced AS (
    SELECT DISTINCT crawl_id,
        try_cast({valid_json("body")} ->> 'count' AS BIGINT) AS announced_games
    FROM api_responses SEMI JOIN answers USING (crawl_id, page, attempt) WHERE page = 1),
landed AS (
    SELECT crawl_id, try_cast(unnest(results) ->> 'id' AS BIGINT) AS id
    FROM answers JOIN stops USING (crawl_id) WHERE page >= 1 AND page < stop_page)
SELECT crawl_id, outcome, announced_games, count(DISTINCT id) AS landed_games,
    count(id) - landed_games AS repeated_records,
    announced_games - least(announced_games, landed_games) AS missing_games
FROM stops LEFT JOIN announced USING (crawl_id) LEFT JOIN landed USING (crawl_id)
WHERE outcome <> 'failed' GROUP BY 1, 2, 3
"""

RETRY_AUDIT = f"""
WITH requests AS (SELECT DISTINCT crawl_id, page, attempt, fetched_at, status FROM api_responses),
timed AS (
    SELECT this.*, (epoch_us(this.fetched_at) - epoch_us(earlier.fetched_at)) / 1000000 AS gap
    FROM requests this LEFT JOIN requests earlier ON earlier.crawl_id = this.crawl_id
        AND earlier.page = this.page AND earlier.attempt = this.attempt - 1)
SELECT attempt, count(*) AS requests, count(*) FILTER (status = 200) AS succeeded,
    count(*) FILTER (gap < least(2 ** (attempt - 1), 60)) AS too_early,
    {median("gap")} AS median_gap_seconds
FROM timed GROUP BY attempt
"""

LOAD_RECONCILIATION = f"""
WITH {CRAWLS},
fetched AS MATERIALIZED (
    SELECT crawl_id, page, attempt, {RECORD_FIELDS}
    FROM (SELECT *, unnest(results) AS record FROM requests)),
judged AS (
    SELECT id,
        CASE WHEN answers.status IS NULL THEN 1 WHEN outcome = 'failed' THEN 2
             WHEN page < 1 OR page >= stop_page THEN 3 WHEN id IS NULL THEN 4
             WHEN NOT usable THEN 5 ELSE 6 END AS reached
    FROM {clean_records("fetched")} JOIN stops USING (crawl_id)
    LEFT JOIN answers USING (crawl_id, page, attempt)),
ended AS (
    SELECT CASE WHEN reached = 6 AND row_number() OVER (PARTITION BY reached, id) = 1 THEN 7
        ELSE reached END AS last_step
    FROM judged)
SELECT fate, step, count(last_step) AS record_count
FROM (VALUES ('not_the_answer', 1), ('failed_crawl', 2), ('after_stop', 3), ('no_id', 4),
    ('unusable', 5), ('duplicate', 6), ('kept', 7)) steps(fate, step)
LEFT JOIN ended ON step = last_step GROUP BY 1, 2
"""

FEED_LATENESS = """
WITH timed AS (
    SELECT DISTINCT update_no, id, epoch_us(received_at) - epoch_us(updated) AS delay
    FROM bronze_updates WHERE updated IS NOT NULL)
SELECT deadline, count(id) AS late_updates, count(DISTINCT id) AS late_games,
    count(id) / (SELECT nullif(count(*), 0) FROM timed) AS late_share
FROM (VALUES ('minute', 60), ('hour', 3600), ('day', 86400), ('week', 604800),
    ('fortnight', 1209600)) deadlines(deadline, allowed)
LEFT JOIN timed ON delay / 1000000 > allowed GROUP BY deadline
"""

API_FIELD_CENSUS = f"""
WITH records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, *
    FROM (SELECT fetched_at, unnest(results) AS record FROM {REQUESTS})
    WHERE json_type(record) = 'OBJECT'),
present AS MATERIALIZED (
    SELECT record_no, field_name, json_type FROM {explode_record_fields("records", "record_no")}),
expected AS (
    SELECT record_no, fetched_at,
        unnest((SELECT list(DISTINCT field_name) FROM present)) AS field_name
    FROM records)
SELECT field_name, coalesce(json_type, 'absent') AS json_type,
    count(*) AS record_count, min(fetched_at) AS first_seen,
    field_name IN (SELECT column_name FROM (DESCRIBE bronze_games)) AS in_bronze
FROM expected LEFT JOIN present USING (record_no, field_name)
GROUP BY 1, 2
"""

PRUNE_BRONZE_COLUMNS = """
SELECT column_name, filled_rows,
    CASE WHEN filled_rows = 0 THEN 'all_null'
         WHEN column_name IN (
            'tags', 'parent_platforms', 'ratings', 'added_by_status', 'short_screenshots',
            'background_image', 'saturated_color', 'dominant_color', 'updated', 'rating_top',
            'metacritic', 'suggestions_count', 'user_game', 'clip') THEN 'unused'
         ELSE 'kept' END AS fate
FROM (
    UNPIVOT (
        SELECT count(COLUMNS(*))
        FROM (SELECT * REPLACE (nullif(rating::VARCHAR, 'nan') AS rating) FROM bronze_games))
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
"""

CLEANING_AUDIT = f"""
WITH applied AS (
    UNPIVOT (
        SELECT id, trim(slug, ' ') = '' AS blank_slug, trim(name, ' ') = '' AS blank_name,
            released IS NOT NULL AND {valid_date("released")} IS NULL AS bad_date,
            isnan(rating) AS nan_rating, list_contains(platforms, 'PC') AS pc_recoded,
            len([1 FOR n IN list_concat(genres, platforms, stores) IF {blank_to_null("n")} IS NULL]) > 0
                AS nameless_member,
            esrb_name = 'Not Rated' AS esrb_not_rated, {blank_to_null("esrb_name")} IS NULL AS esrb_missing
        FROM {parse_raw_records("bronze_games")})
    ON COLUMNS(* EXCLUDE id) INTO NAME rule_name VALUE applies)
SELECT rule_name, count(id) FILTER (applies) AS row_count,
    count(DISTINCT id) FILTER (applies) AS game_count
FROM (
    SELECT unnest(['blank_slug', 'blank_name', 'bad_date', 'nan_rating', 'pc_recoded',
        'nameless_member', 'esrb_not_rated', 'esrb_missing']) AS rule_name)
LEFT JOIN applied USING (rule_name)
GROUP BY rule_name
"""


def _state(column: str) -> str:
    return f"""CASE WHEN stored_{column} IS NULL THEN 'missing' WHEN len({column}) > 0 THEN 'ok'
        WHEN len({column}) = 0 THEN 'empty' ELSE 'malformed' END AS {column}_state"""


QUARANTINE_UNUSABLE_RECORDS = f"""
WITH stored AS (
    SELECT *, genres AS stored_genres, platforms AS stored_platforms, stores AS stored_stores
    FROM bronze_games)
SELECT DISTINCT record_no, id, {_state("genres")}, {_state("platforms")}, {_state("stores")},
    NOT bool_or(usable) OVER (PARTITION BY id) AS game_lost
FROM {clean_records("stored")} QUALIFY NOT usable
"""

CONFLICTING_VERSIONS = f"""
SELECT id, count(DISTINCT record_no) AS record_count,
    min(record_no) AS first_record_no, max(record_no) AS last_record_no,
    count(DISTINCT (slug, name, released, tba, esrb_rating)) AS attribute_versions,
    count(DISTINCT ({METRICS})) AS metric_versions,
    count(DISTINCT (genres, platforms, stores)) AS list_versions
FROM bronze_games GROUP BY id HAVING record_count > 1
"""

NAME_VARIANTS = rf"""
WITH spellings AS (
    SELECT dimension, member_name, count(DISTINCT id) AS game_count,
        regexp_replace({ascii_lower("member_name")}, '[ \t\n\r_-]', '', 'g') AS plain,
        CASE WHEN dimension = 'platform' AND plain = 'pc' THEN 'windows' ELSE plain END AS meaning
    FROM {members(clean_records("bronze_games"))} GROUP BY 1, 2)
SELECT dimension, member_name, game_count, first(member_name) OVER usual AS usual_name,
    first(game_count) OVER usual AS usual_count
FROM spellings
WINDOW usual AS (PARTITION BY dimension, meaning ORDER BY game_count DESC, member_name)
QUALIFY member_name <> usual_name
"""

SERVED_INTEGRITY_CHECK = f"""
WITH pairs AS {SERVED_PAIRS},
dimensions AS (SELECT unnest(['genre', 'platform', 'store']) AS checked)
SELECT *, violations = 0 AS passed FROM (
    SELECT 'served_games' AS table_name, 'repeated_id' AS check_name, count(*) AS violations
    FROM (SELECT 1 FROM served_games GROUP BY game_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'served_games', 'rating_range', count(*) FROM served_games WHERE rating < 0 OR rating > 5
    UNION ALL
    SELECT 'served_games', 'negative_playtime', count(*) FROM served_games WHERE playtime < 0
    UNION ALL
    SELECT 'served_games', 'no_' || checked, (
        SELECT count(DISTINCT game_id) FROM served_games
        WHERE game_id NOT IN (SELECT game_id FROM pairs WHERE dimension = checked))
    FROM dimensions
    UNION ALL
    SELECT 'served_' || checked || 's', 'orphan', (
        SELECT count(*) FROM pairs ANTI JOIN served_games USING (game_id) WHERE dimension = checked)
    FROM dimensions
    UNION ALL
    SELECT 'served_' || checked || 's', 'unknown_name', (
        SELECT count(*) FROM pairs ANTI JOIN {KNOWN_MEMBERS} USING (dimension, member_name)
        WHERE dimension = checked)
    FROM dimensions)
"""

_GAME_TABLES = {
    "silver_dim_games": "game_id, slug, name, released, tba, esrb_name",
    "silver_fact_game_metrics": f"game_id, {METRICS}",
}

_COLUMN_PAIRS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{left}' AS determinant, '{right}' AS dependent,
        count(*) AS group_count, count(*) FILTER (variants > 1) AS conflicting_groups,
        coalesce(sum(size - largest), 0)::BIGINT AS violating_rows,
        CASE WHEN conflicting_groups > 0 THEN 'fails'
             WHEN max(size) > 1 THEN 'holds' ELSE 'unique' END AS verdict
    FROM (
        SELECT count(*) AS variants, sum(n) AS size, max(n) AS largest
        FROM (SELECT {left}, count(*) AS n FROM games GROUP BY {left}, {right}) GROUP BY {left})"""
    for table, columns in _GAME_TABLES.items()
    for left, right in permutations(columns.split(", "), 2)
)

COLUMN_DEPENDENCIES = f"""
WITH games AS MATERIALIZED (
    SELECT * FROM {USABLE_BRONZE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1)
{_COLUMN_PAIRS}
"""
