"""DuckDB SQL fragments for the cleaning rules, shared by the ``sql`` modules' reference queries.

The reference queries define each expected result as simply as possible, without regard to scale.
Tests compare the Spark jobs against them. They read views named after the input tables and share
no code with the jobs.
"""

import string

METRICS = "rating, ratings_count, reviews_text_count, added, playtime, reviews_count"
GOLD_VALUE_COLUMNS = (
    "name, released, esrb_name, rating, playtime, ratings_count, reviews_text_count, "
    "reviews_count, added"
)


def valid_json(text: str) -> str:
    """Cast text to JSON, or null if invalid. Rejects trailing commas, which DuckDB would accept."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    has_trailing_comma = rf"regexp_matches({without_strings}, ',\s*[\]}}]')"
    return f"(CASE WHEN json_valid({text}) AND NOT {has_trailing_comma} THEN {text} END)::JSON"


def blank_to_null(text: str) -> str:
    return f"CASE WHEN trim({text}, ' ') <> '' THEN {text} END"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def valid_date(text: str) -> str:
    is_iso = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({text} AS DATE) END"


def extract_json_names(column: str, path: str) -> str:
    value = valid_json(column)
    elements = (
        f"CASE json_type({value}) WHEN 'ARRAY' THEN json_extract({value}, '$[*]') "
        f"WHEN 'OBJECT' THEN [{value}] END"
    )
    return f"[json_extract_string(element, '{path}') FOR element IN {elements}]"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def round_half_up(number: str, scale: int) -> str:
    return f"floor({scale} * ({number})::DOUBLE + 0.5) / {scale}"


def median(values: str) -> str:
    """Return an aggregate expression for the median, as the mean of the middle two values."""
    sorted_values = f"list_sort(list({values}) FILTER ({values} IS NOT NULL))"
    count = f"count({values})"
    return f"({sorted_values}[({count} + 1) // 2]::DOUBLE + {sorted_values}[{count} // 2 + 1]) / 2"


def parse_raw_records(table: str) -> str:
    """Return a subquery that parses the list columns and age rating without cleaning them."""
    return f"""(
    SELECT * REPLACE (
        {extract_json_names("genres", "$.name")} AS genres,
        {extract_json_names("platforms", "$.platform.name")} AS platforms,
        {extract_json_names("stores", "$.store.name")} AS stores
    ), json_extract_string({valid_json("esrb_rating")}, '$.name') AS esrb_name
    FROM {table})"""


def clean_records(table: str) -> str:
    """Return a subquery that applies the cleaning rules and adds ``game_id`` and ``usable``."""
    return f"""(
    SELECT * REPLACE (
        {blank_to_null("slug")} AS slug,
        {blank_to_null("name")} AS name,
        {valid_date("released")} AS released,
        CASE WHEN NOT isnan(rating) THEN rating END AS rating,
        coalesce(nullif({blank_to_null("esrb_name")}, 'Not Rated'), 'Everyone') AS esrb_name,
        [{blank_to_null("n")} FOR n IN genres] AS genres,
        [CASE WHEN n = 'PC' THEN 'Windows' ELSE {blank_to_null("n")} END FOR n IN platforms] AS platforms,
        [{blank_to_null("n")} FOR n IN stores] AS stores
    ), id AS game_id,
    coalesce(len(genres) > 0 AND len(platforms) > 0 AND len(stores) > 0, false) AS usable
    FROM {parse_raw_records(table)})"""


def members(records: str) -> str:
    """Explode cleaned records into one row per ``dimension`` and non-null ``member_name``."""
    return f"""(
    SELECT * FROM (
        SELECT *, 'genre' AS dimension, unnest(genres) AS member_name FROM {records}
        UNION ALL SELECT *, 'platform', unnest(platforms) FROM {records}
        UNION ALL SELECT *, 'store', unnest(stores) FROM {records}
    ) WHERE member_name IS NOT NULL)"""


def bronze_pairs(list_column: str, name_column: str) -> str:
    """Return a subquery of the distinct ``game_id`` and name pairs in a bronze list column."""
    return f"""(
    SELECT DISTINCT * FROM (
        SELECT id AS game_id, unnest({extract_json_names(list_column, "$.name")}) AS {name_column}
        FROM bronze_games
    ) WHERE trim({name_column}, ' ') <> '')"""


def explode_record_fields(records: str, key: str) -> str:
    """Explode the JSON ``record`` into one row per field, keeping a duplicate field's last value."""
    return f"""(
    SELECT *, CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
                   WHEN kind = 'varchar' THEN 'string' ELSE kind END AS json_type
    FROM (
        SELECT *, unnest(json_keys(record)) AS field_name,
            generate_subscripts(json_keys(record), 1) AS field_no,
            lower(unnest(json_type(record, '$.*'))) AS kind,
            coalesce(unnest(json_extract(record, '$.*'))::VARCHAR, 'null') AS field_value
        FROM {records} WHERE json_type(record) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY {key}, field_name ORDER BY field_no DESC) = 1)"""


USABLE_BRONZE = f"(SELECT * FROM {clean_records('bronze_games')} WHERE usable)"

LATEST_UPDATES = f"""(
    SELECT * FROM {clean_records("bronze_updates")} WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated DESC NULLS LAST, update_no DESC) = 1)"""

KNOWN_MEMBERS = """(
    SELECT 'genre' AS dimension, genre_id AS member_id, genre_name AS member_name FROM known_genres
    UNION ALL SELECT 'platform', platform_id, platform_name FROM known_platforms
    UNION ALL SELECT 'store', store_id, store_name FROM known_stores)"""

SERVED_PAIRS = """(
    SELECT 'genre' AS dimension, game_id, genre_name AS member_name FROM served_genres
    UNION ALL SELECT 'platform', game_id, platform_name FROM served_platforms
    UNION ALL SELECT 'store', game_id, store_name FROM served_stores)"""

GENRE_PAIRS = "(SELECT DISTINCT * FROM served_genres)"
PLATFORM_PAIRS = "(SELECT DISTINCT * FROM served_platforms)"
STORE_PAIRS = "(SELECT DISTINCT * FROM served_stores)"

LISTED_GAMES = """(
    SELECT * FROM served_games
    WHERE game_id IN (SELECT game_id FROM served_genres)
      AND game_id IN (SELECT game_id FROM served_platforms))"""

# Deduplicated requests. ``results`` is null unless the response is a JSON object with status 200.
REQUESTS = f"""(
    SELECT crawl_id, page, attempt, fetched_at, status,
        CASE WHEN status = 200 AND json_type(parsed) = 'OBJECT'
             THEN json_extract(parsed, '$.results[*]') END AS results
    FROM (SELECT *, {valid_json("body")} AS parsed FROM (SELECT DISTINCT * FROM api_responses)))"""

RECORD_FIELDS = """
    try_cast(record ->> 'id' AS BIGINT) AS id, record ->> 'slug' AS slug, record ->> 'name' AS name,
    record ->> 'released' AS released, try_cast(record ->> 'tba' AS BOOLEAN) AS tba,
    try_cast(record ->> 'rating' AS DOUBLE) AS rating,
    try_cast(record ->> 'ratings_count' AS BIGINT) AS ratings_count,
    try_cast(record ->> 'reviews_text_count' AS BIGINT) AS reviews_text_count,
    try_cast(record ->> 'added' AS BIGINT) AS added,
    try_cast(record ->> 'playtime' AS BIGINT) AS playtime,
    try_cast(record ->> 'reviews_count' AS BIGINT) AS reviews_count,
    record ->> 'genres' AS genres, record ->> 'platforms' AS platforms,
    record ->> 'stores' AS stores, record ->> 'esrb_rating' AS esrb_rating"""

# CTEs: ``requests``, ``answers`` (first terminal response per page), ``stops`` (stop page per crawl).
CRAWLS = f"""
requests AS MATERIALIZED {REQUESTS},
answers AS (
    SELECT * FROM requests WHERE attempt <= 5 AND status <> 429
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page ORDER BY attempt) = 1),
walked AS (
    SELECT crawl_id, unnest(generate_series(1, count(*) + 1))::INTEGER AS page
    FROM requests GROUP BY crawl_id),
stops AS (
    SELECT crawl_id, page AS stop_page,
        CASE WHEN results IS NOT NULL THEN 'complete'
             WHEN logged THEN 'failed' ELSE 'unfinished' END AS outcome
    FROM walked
    LEFT JOIN (SELECT DISTINCT crawl_id, page, true AS logged FROM requests) USING (crawl_id, page)
    LEFT JOIN answers USING (crawl_id, page)
    WHERE coalesce(len(results), 0) = 0
    QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY page) = 1)"""
