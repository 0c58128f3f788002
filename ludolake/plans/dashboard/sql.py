"""DuckDB reference SQL for the dashboard queries. Single-chart queries set all filters to '%'."""

from ludolake.plans.shared_sql import (
    GENRE_PAIRS,
    LISTED_GAMES,
    PLATFORM_PAIRS,
    SERVED_PAIRS,
    round_half_up,
    median,
)

_POSITIVE_RATING = "CASE WHEN rating > 0 THEN rating END"
_POSITIVE_PLAYTIME = "CASE WHEN playtime > 0 THEN playtime END"
_RATING_BUCKET = f"({round_half_up('rating', 2)})::DECIMAL(3, 1)"
_PAIR_JOINS = (
    f"JOIN {GENRE_PAIRS} USING (game_id) JOIN {PLATFORM_PAIRS} USING (game_id)"
)

_KPI_AGGREGATES = f"""
    count(DISTINCT game_id) AS total_games,
    {round_half_up(median(_POSITIVE_RATING), 100)} AS median_rating,
    {round_half_up(median(_POSITIVE_PLAYTIME), 10)} AS median_playtime_hrs,
    count(DISTINCT genre_name) AS total_genres,
    count(DISTINCT platform_name) AS total_platforms"""

_DISPLAY_COLUMNS = f"""
    name AS game, year(released)::INTEGER AS year, esrb_name AS esrb,
    {round_half_up("rating", 100)} AS rating, playtime AS playtime_hrs, ratings_count, reviews_count"""

_RATING_SORT_ORDER = """rating DESC, ratings_count DESC NULLS LAST, game_id, name, year(released),
    esrb_name, playtime, reviews_count"""


def _ranked_members_sql(dimension: str) -> str:
    return f"""(
    SELECT {dimension}_name,
        row_number() OVER (ORDER BY count(*) DESC, {dimension}_name) AS {dimension}_place
    FROM (SELECT DISTINCT * FROM served_{dimension}s) GROUP BY {dimension}_name)"""


_MATRIX_JOINS = f"""{_PAIR_JOINS}
    JOIN {_ranked_members_sql("genre")} USING (genre_name) JOIN {_ranked_members_sql("platform")} USING (platform_name)"""


def _top_members_sql(dimension: str) -> str:
    return f"""
SELECT {dimension}_name, count(DISTINCT game_id) AS game_count
FROM {LISTED_GAMES} JOIN served_{dimension}s USING (game_id)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def _state_selection_sql(
    genre: str = "genre", platform: str = "platform", year: str = "year_release"
) -> str:
    """Build a subquery of each state's matching rows. Arguments override its filter patterns."""
    return f"""(
    SELECT state_id, served_games.* FROM filter_states JOIN served_games
        ON esrb_name LIKE esrb AND coalesce(year(released)::VARCHAR, '%') LIKE {year}
    WHERE (state_id, game_id) IN (
            SELECT state_id, game_id FROM filter_states JOIN served_genres
            ON genre_name LIKE {genre})
      AND (state_id, game_id) IN (
            SELECT state_id, game_id FROM filter_states JOIN served_platforms
            ON platform_name LIKE {platform}))"""


FILTER_OPTIONS = f"""
WITH choices AS (
    SELECT 'year' AS filter_name, year(released)::VARCHAR AS option_value FROM served_games
    UNION SELECT 'esrb', esrb_name FROM served_games
    UNION SELECT dimension, member_name FROM {SERVED_PAIRS} WHERE dimension <> 'store')
SELECT *, (CASE filter_name
    WHEN 'year' THEN row_number() OVER (PARTITION BY filter_name ORDER BY option_value DESC)
    ELSE row_number() OVER (PARTITION BY filter_name ORDER BY option_value) END)::INTEGER AS place
FROM choices WHERE option_value IS NOT NULL
"""

KPIS = f"SELECT {_KPI_AGGREGATES} FROM {LISTED_GAMES} {_PAIR_JOINS}"

TOP_GENRES = _top_members_sql("genre")
TOP_PLATFORMS = _top_members_sql("platform")
TOP_STORES = _top_members_sql("store")

GENRE_PLATFORM_MATRIX = f"""
SELECT genre_name, platform_name, count(DISTINCT game_id) AS game_count
FROM served_games {_MATRIX_JOINS}
WHERE genre_place <= 10 AND platform_place <= 8
GROUP BY ALL ORDER BY 1, 3 DESC, 2
"""

_PIVOT_COLUMNS = ", ".join(
    f"count(DISTINCT game_id) FILTER (platform_place = {rank}) AS platform_{rank}"
    for rank in range(1, 9)
)

MATRIX_PIVOT = f"""
SELECT genre_name, {_PIVOT_COLUMNS},
    (SELECT coalesce(string_agg(platform_name, '|' ORDER BY platform_place), '')
     FROM {_ranked_members_sql("platform")} WHERE platform_place <= 8) AS series_names
FROM {_ranked_members_sql("genre")}
LEFT JOIN (SELECT genre_name, platform_place, game_id FROM served_games {_MATRIX_JOINS})
    USING (genre_name)
WHERE genre_place <= 10
GROUP BY genre_name
"""

RATING_BY_GENRE_PLATFORM = f"""
SELECT genre_name, platform_name, {round_half_up(median("rating"), 100)} AS median_rating
FROM served_games {_MATRIX_JOINS}
WHERE genre_place <= 8 AND platform_place <= 5 AND rating > 0
GROUP BY 1, 2 ORDER BY 1, 2
"""

GAMES_PER_YEAR = f"""
SELECT year(released)::INTEGER AS release_year, count(DISTINCT game_id) AS game_count
FROM {LISTED_GAMES} WHERE year(released) < 2029 GROUP BY 1 ORDER BY 1
"""

RATING_DIST = f"""
SELECT {_RATING_BUCKET} AS rating_bucket, count(DISTINCT game_id) AS game_count
FROM {LISTED_GAMES} WHERE rating > 0 GROUP BY 1 ORDER BY 1
"""

RATING_VS_PLAYTIME = f"""
SELECT rating, playtime_hrs, esrb
FROM (SELECT {_DISPLAY_COLUMNS} FROM {LISTED_GAMES} WHERE rating > 0 AND playtime > 0)
"""

_TOP_RATED_GAMES = f"""(
    SELECT row_number() OVER (ORDER BY {_RATING_SORT_ORDER})::INTEGER AS place, *
    FROM {LISTED_GAMES} WHERE rating > 0 QUALIFY place <= 100)"""

TOP_GAMES = f"SELECT place, {_DISPLAY_COLUMNS} FROM {_TOP_RATED_GAMES} ORDER BY place"

SEARCH_TOP_GAMES = f"""
WITH best AS (
    SELECT row_number() OVER (
            ORDER BY rating DESC, ratings_count DESC NULLS LAST, game_id, name, esrb_name
        )::INTEGER AS place, game_id, name AS game, esrb_name AS esrb
    FROM {LISTED_GAMES} WHERE rating > 0 QUALIFY place <= 100)
SELECT ((row_number() OVER found - 1) // 20 + 1)::INTEGER AS page_no,
    ((row_number() OVER found - 1) % 20 + 1)::INTEGER AS row_no, *
FROM best WHERE regexp_matches(game, '[oO][rR]') OR regexp_matches(esrb, '[oO][rR]')
WINDOW found AS (ORDER BY place)
"""

DASHBOARD_BUILD = f"""
WITH choices AS ({FILTER_OPTIONS})
SELECT *, (SELECT count(DISTINCT game_id) FROM {LISTED_GAMES}) AS total_games
FROM (
    SELECT filter_name || '_options' AS dataset, count(option_value) AS row_count
    FROM (SELECT unnest(['year', 'genre', 'platform', 'esrb']) AS filter_name)
    LEFT JOIN choices USING (filter_name) GROUP BY filter_name
    UNION ALL SELECT 'kpis', 1
    UNION ALL SELECT 'top_genres', count(*) FROM ({TOP_GENRES})
    UNION ALL SELECT 'top_platforms', count(*) FROM ({TOP_PLATFORMS})
    UNION ALL SELECT 'top_stores', count(*) FROM ({TOP_STORES})
    UNION ALL SELECT 'genre_platform_matrix', count(*) FROM ({GENRE_PLATFORM_MATRIX})
    UNION ALL SELECT 'rating_by_genre_platform', count(*) FROM ({RATING_BY_GENRE_PLATFORM})
    UNION ALL SELECT 'games_per_year', count(*) FROM ({GAMES_PER_YEAR})
    UNION ALL SELECT 'rating_dist', count(*) FROM ({RATING_DIST})
    UNION ALL SELECT 'rating_vs_playtime', count(*) FROM ({RATING_VS_PLAYTIME})
    UNION ALL SELECT 'top_games', count(*) FROM ({TOP_GAMES}))
"""

FILTER_CUBE = f"""
WITH games AS (
    SELECT game_id, rating, esrb_name, unnest(list_append(years, NULL)) AS release_year
    FROM (
        SELECT game_id, rating, unnest([esrb_name, NULL]) AS esrb_name,
            list_distinct([year(released)::INTEGER]) AS years
        FROM served_games))
SELECT genre_name, platform_name, esrb_name, release_year,
    count(DISTINCT game_id) AS game_count, {median(_POSITIVE_RATING)} AS median_rating
FROM games
JOIN (FROM served_genres UNION SELECT game_id, NULL FROM served_genres) USING (game_id)
JOIN (FROM served_platforms UNION SELECT game_id, NULL FROM served_platforms) USING (game_id)
GROUP BY 1, 2, 3, 4
"""

STATE_SELECTION = f"SELECT DISTINCT state_id, game_id FROM {_state_selection_sql()}"

STATE_KPIS = f"""
SELECT state_id, {_KPI_AGGREGATES}
FROM filter_states LEFT JOIN (FROM {_state_selection_sql()} {_PAIR_JOINS}) USING (state_id)
GROUP BY state_id
"""

STATE_TOP_MEMBERS = f"""
WITH charted AS (
    SELECT 'genre' AS dimension, state_id, game_id FROM {_state_selection_sql(genre="'%'")}
    UNION SELECT 'platform', state_id, game_id FROM {_state_selection_sql(platform="'%'")}
    UNION SELECT 'store', state_id, game_id FROM {_state_selection_sql()})
SELECT state_id, dimension,
    row_number() OVER (
        PARTITION BY state_id, dimension ORDER BY count(*) DESC, member_name)::INTEGER AS place,
    member_name, count(*) AS game_count
FROM charted JOIN (SELECT DISTINCT * FROM {SERVED_PAIRS}) USING (dimension, game_id)
GROUP BY state_id, dimension, member_name QUALIFY place <= 10
"""

_MATRIX_RATING = (
    f"CASE WHEN genre_place <= 8 AND platform_place <= 5 THEN {_POSITIVE_RATING} END"
)

STATE_MATRICES = f"""
SELECT state_id, genre_name, platform_name, count(DISTINCT game_id) AS game_count,
    {round_half_up(median(_MATRIX_RATING), 100)} AS median_rating
FROM {_state_selection_sql()} {_MATRIX_JOINS}
WHERE genre_place <= 10 AND platform_place <= 8
GROUP BY 1, 2, 3
"""

STATE_HISTOGRAMS = f"""
SELECT state_id, chart, bucket, count(DISTINCT game_id) AS game_count
FROM (
    SELECT state_id, game_id, 'year' AS chart, year(released)::VARCHAR AS bucket
    FROM {_state_selection_sql(year="'%'")} WHERE year(released) < 2029
    UNION ALL
    SELECT state_id, game_id, 'rating', {_RATING_BUCKET}::VARCHAR FROM {_state_selection_sql()} WHERE rating > 0)
GROUP BY ALL
"""

STATE_SCATTER = f"""
SELECT state_id, rating, playtime_hrs, esrb
FROM (SELECT state_id, {_DISPLAY_COLUMNS} FROM {_state_selection_sql()} WHERE rating > 0 AND playtime > 0)
"""

STATE_TOP_GAMES = f"""
SELECT state_id, place, game_id, {_DISPLAY_COLUMNS}
FROM (
    SELECT row_number() OVER (PARTITION BY state_id ORDER BY {_RATING_SORT_ORDER})::INTEGER AS place, *
    FROM {_state_selection_sql()} WHERE rating > 0 QUALIFY place <= 100)
"""
