"""DuckDB reference queries for each stream's expected result after processing all of its input."""

from ludolake.plans.shared_sql import (
    GOLD_VALUE_COLUMNS,
    KNOWN_MEMBERS,
    LATEST_UPDATES,
    METRICS,
    RECORD_FIELDS,
    REQUESTS,
    clean_records,
    members,
    to_utc,
)

STREAM_LAND_PAGES = f"""
SELECT crawl_id, page, attempt, slot::INTEGER AS slot, {RECORD_FIELDS}
FROM (
    SELECT crawl_id, page, attempt, generate_subscripts(results, 1) AS slot,
        unnest(results) AS record
    FROM {REQUESTS})
"""

STREAM_CRAWL_PROGRESS = f"""
WITH fetched AS MATERIALIZED (
    SELECT crawl_id, page, arg_min(len(results), attempt) AS size
    FROM {REQUESTS} WHERE results IS NOT NULL GROUP BY 1, 2),
walked AS (
    SELECT crawl_id, max(fetched_at) AS last_seen,
        unnest(generate_series(1, count(*) + 1))::INTEGER AS page
    FROM api_responses GROUP BY crawl_id),
stops AS (
    SELECT crawl_id, page AS next_page, size IS NOT NULL AS finished, last_seen
    FROM walked LEFT JOIN fetched USING (crawl_id, page) WHERE coalesce(size, 0) = 0
    QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY page) = 1)
SELECT crawl_id, next_page, finished,
    coalesce(sum(size) FILTER (page >= 1 AND page < next_page), 0)::BIGINT AS ready_records,
    coalesce(sum(size) FILTER (page > next_page), 0)::BIGINT AS waiting_records, last_seen
FROM stops LEFT JOIN fetched USING (crawl_id) GROUP BY crawl_id, next_page, finished, last_seen
"""

_UPDATES = clean_records("(SELECT DISTINCT * FROM bronze_updates)")

STREAM_CLEAN_UPDATES = f"""
SELECT update_no, game_id, updated, slug, name, released, tba, esrb_name, {METRICS}
FROM {_UPDATES} WHERE usable
"""

STREAM_LATEST_GAMES = (
    f"SELECT game_id, {GOLD_VALUE_COLUMNS}, updated, update_no FROM {LATEST_UPDATES}"
)

STREAM_MEMBER_COUNTS = f"""
SELECT dimension, member_name, count(DISTINCT id) AS game_count
FROM {members(LATEST_UPDATES)} GROUP BY 1, 2
"""

STREAM_DAILY_ACTIVITY = f"""
SELECT {to_utc("updated")}::DATE AS edit_date, count(*) AS update_count,
    count(DISTINCT id) AS game_count,
    count(*) FILTER (received_at > updated + INTERVAL 1 HOUR) AS late_count,
    floor(max(epoch_us(received_at) - epoch_us(updated)) / 1000000)::BIGINT AS max_delay_seconds
FROM {_UPDATES} WHERE updated IS NOT NULL GROUP BY 1
"""

STREAM_RATING_ALERTS = f"""
SELECT update_no, game_id, updated,
    lag(rating) OVER (PARTITION BY id ORDER BY updated, update_no) AS previous_rating, rating
FROM {_UPDATES} WHERE updated IS NOT NULL AND rating > 0
QUALIFY previous_rating - rating >= 0.5
"""

STREAM_UNKNOWN_NAMES = f"""
SELECT dimension, member_name, min(received_at) AS first_received,
    count(DISTINCT update_no) AS update_count, count(DISTINCT id) AS game_count
FROM {members(_UPDATES)} ANTI JOIN {KNOWN_MEMBERS} USING (dimension, member_name) GROUP BY 1, 2
"""
