"""DuckDB reference queries for the exact analyses."""

from ludolake.plans.shared_sql import (
    GENRE_PAIRS,
    LISTED_GAMES,
    METRICS,
    PLATFORM_PAIRS,
    STORE_PAIRS,
    bronze_pairs,
    extract_json_names,
    round_half_up,
    median,
    valid_json,
)

TOP_GAMES_PER_GENRE_YEAR = f"""
WITH entries AS (
    SELECT game_id, year(released)::INTEGER AS release_year, rating, ratings_count
    FROM served_games WHERE rating > 0 AND year(released) < 2029
    QUALIFY row_number() OVER (
        PARTITION BY game_id, release_year ORDER BY rating DESC, ratings_count DESC NULLS LAST) = 1)
SELECT genre_name, release_year,
    row_number() OVER (
        PARTITION BY genre_name, release_year
        ORDER BY rating DESC, ratings_count DESC NULLS LAST, game_id)::INTEGER AS place,
    game_id, rating, ratings_count
FROM entries JOIN {GENRE_PAIRS} USING (game_id) QUALIFY place <= 3
"""

WEIGHTED_GAME_RANKING = f"""
WITH entries AS (
    SELECT game_id, rating, ratings_count FROM served_games WHERE rating > 0 AND ratings_count > 0
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ratings_count DESC, rating DESC) = 1)
SELECT *, rank() OVER (ORDER BY score DESC) AS place
FROM (
    SELECT *, (ratings_count * rating + 25 * (SELECT {median("rating")} FROM entries))
        / (ratings_count::DOUBLE + 25) AS score
    FROM entries)
"""

TOP_TAGS_PER_GENRE = f"""
WITH genres AS (
    SELECT *, count(*) OVER (PARTITION BY genre_name) AS genre_games
    FROM {bronze_pairs("genres", "genre_name")})
SELECT genre_name,
    row_number() OVER (PARTITION BY genre_name ORDER BY count(*) DESC, tag_name)::INTEGER AS place,
    tag_name, count(*) AS game_count, count(*) / genre_games AS share
FROM genres JOIN {bronze_pairs("tags", "tag_name")} USING (game_id)
GROUP BY genre_name, genre_games, tag_name QUALIFY place <= 10
"""

GENRE_SHARE_BY_YEAR = f"""
WITH releases AS (
    SELECT DISTINCT game_id, year(released)::INTEGER AS release_year
    FROM served_games WHERE year(released) < 2029),
years AS (SELECT release_year, count(*) AS year_games FROM releases GROUP BY 1),
shares AS (
    SELECT genre_name, release_year, count(*) AS game_count, year_games,
        count(*) / year_games AS share
    FROM releases JOIN {GENRE_PAIRS} USING (game_id) JOIN years USING (release_year)
    GROUP BY genre_name, release_year, year_games)
SELECT shares.*,
    CASE WHEN shares.release_year - 1 IN (SELECT release_year FROM years)
         THEN coalesce(previous.share, 0) END AS previous_share,
    (sum(shares.game_count) OVER (PARTITION BY shares.genre_name ORDER BY shares.release_year)
    )::BIGINT AS running_count
FROM shares LEFT JOIN shares previous
    ON previous.genre_name = shares.genre_name AND previous.release_year = shares.release_year - 1
"""

PLATFORM_LIFECYCLE = f"""
WITH counts AS (
    SELECT platform_name, year, count(*) AS games,
        sum(games) OVER (PARTITION BY platform_name ORDER BY year) AS so_far,
        sum(games) OVER (PARTITION BY platform_name) AS total
    FROM (SELECT game_id, min(year(released))::INTEGER AS year FROM served_games GROUP BY 1)
    JOIN {PLATFORM_PAIRS} USING (game_id) WHERE year < 2029 GROUP BY 1, 2)
SELECT platform_name, sum(games)::BIGINT AS game_count, min(year) AS first_year,
    max(year) AS last_year, first(year ORDER BY games DESC, year) AS peak_year,
    max(games) AS peak_games, min(year) FILTER (2 * so_far >= total) AS half_year,
    min(year) FILTER (10 * so_far >= 9 * total) AS tail_year
FROM counts GROUP BY 1
"""

LIBRARY_STATUS_BY_GENRE = f"""
WITH games AS (
    SELECT list_distinct({extract_json_names("genres", "$.name")}) AS genres,
        {valid_json("added_by_status")} AS statuses
    FROM bronze_games QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1),
entries AS (
    SELECT genre_name, unnest(json_keys(statuses)) AS status, unnest(statuses ->> '$.*') AS number
    FROM (SELECT unnest(genres) AS genre_name, statuses FROM games)
    WHERE trim(genre_name, ' ') <> '')
SELECT genre_name, status, count(*) AS games, sum(number::BIGINT)::DECIMAL(38, 0) AS libraries,
    libraries / sum(libraries) OVER (PARTITION BY genre_name) AS share
FROM entries WHERE regexp_full_match(number, '[0-9]+') AND try_cast(number AS BIGINT) > 0
GROUP BY 1, 2
"""

CRITIC_PLAYER_GAP = """
WITH games AS (
    SELECT id AS game_id, metacritic, rating
    FROM bronze_games QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1)
SELECT *,
    (rank() OVER critics - 1 + count(*) OVER critics) / 2 / count(*) OVER () AS critic_standing,
    (rank() OVER players - 1 + count(*) OVER players) / 2 / count(*) OVER () AS player_standing,
    player_standing - critic_standing AS gap
FROM games WHERE metacritic > 0 AND rating > 0 AND NOT isnan(rating)
WINDOW critics AS (ORDER BY metacritic), players AS (ORDER BY rating)
"""

GENRE_AFFINITY = f"""
WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY genre_name) AS games FROM {GENRE_PAIRS})
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS shared_games,
    count(*) / (a.games + b.games - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT game_id) FROM pairs) / (a.games * b.games) AS lift
FROM pairs a JOIN pairs b USING (game_id) WHERE a.genre_name < b.genre_name
GROUP BY 1, 2, a.games, b.games
"""

STORE_EXCLUSIVES = f"""
WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY game_id) AS stores FROM {STORE_PAIRS}),
closest AS (
    SELECT a.store_name, b.store_name AS closest_store, count(*) AS shared
    FROM pairs a JOIN pairs b USING (game_id) WHERE a.store_name <> b.store_name GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY a.store_name ORDER BY shared DESC, b.store_name) = 1)
SELECT store_name, count(*) AS game_count,
    count(*) / (SELECT count(DISTINCT game_id) FROM pairs) AS coverage,
    count(*) FILTER (stores = 1) AS exclusive_games,
    closest_store, coalesce(shared, 0) AS shared_games
FROM pairs LEFT JOIN closest USING (store_name) GROUP BY store_name, closest_store, shared
"""

FREQUENT_PLATFORM_SETS = f"""
WITH RECURSIVE pairs AS {PLATFORM_PAIRS},
total AS (SELECT count(DISTINCT game_id) AS games FROM pairs),
supporters AS (
    SELECT DISTINCT game_id, []::VARCHAR[] AS names FROM pairs
    UNION ALL
    SELECT game_id, list_append(names, platform_name) FROM supporters JOIN pairs USING (game_id)
    WHERE len(names) = 0 OR platform_name > names[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY names, platform_name) >= (FROM total))
SELECT array_to_string(names, '|') AS platform_set, len(names)::INTEGER AS set_size,
    count(*) AS game_count, count(*) / (FROM total) AS support
FROM supporters WHERE len(names) > 0 GROUP BY names
"""

RATING_PLAYTIME_DENSITY = f"""
SELECT esrb_name, ({round_half_up("rating", 2)})::DECIMAL(3, 1) AS rating_bucket,
    list_max([1::BIGINT << n FOR n IN range(63) IF (1::BIGINT << n) <= playtime]) AS playtime_from,
    count(*) AS point_count, point_count / sum(point_count) OVER (PARTITION BY esrb_name) AS share
FROM {LISTED_GAMES} WHERE rating > 0 AND playtime > 0 GROUP BY 1, 2, 3
"""


def _average_rank_sql(metric: str) -> str:
    window_spec = f"(PARTITION BY genre_name ORDER BY {metric})"
    return f"(rank() OVER {window_spec} + count(*) OVER {window_spec}) / 2 AS {metric}_rank"


_BOTH_HAVE_VARIANCE = "min(rating) < max(rating) AND min(playtime) < max(playtime)"

RATING_PLAYTIME_CORRELATION = f"""
SELECT genre_name, count(*) AS point_count,
    CASE WHEN {_BOTH_HAVE_VARIANCE} THEN corr(rating, playtime) END AS pearson,
    CASE WHEN {_BOTH_HAVE_VARIANCE} THEN corr(rating_rank, playtime_rank) END AS spearman
FROM (
    SELECT genre_name, rating, playtime, {_average_rank_sql("rating")}, {_average_rank_sql("playtime")}
    FROM served_games JOIN {GENRE_PAIRS} USING (game_id) WHERE rating > 0 AND playtime > 0)
GROUP BY 1
"""


def _metric_distribution_sql(metric: str) -> str:
    return f"""
SELECT '{metric}' AS metric, count(*) AS value_count, avg(x) AS mean,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.99) AS p99,
    stddev_pop(x) AS std_dev,
    CASE WHEN min(x) < max(x) THEN avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 END AS skewness
FROM (SELECT {metric}::DOUBLE AS x, x - avg(x) OVER () AS deviation FROM served_games WHERE x > 0)
"""


METRIC_SHAPE = "UNION ALL".join(map(_metric_distribution_sql, METRICS.split(", ")))

PLAYTIME_OUTLIERS = f"""
WITH played AS (FROM served_games JOIN {GENRE_PAIRS} USING (game_id) WHERE playtime > 0),
quartiles AS (
    SELECT genre_name, quantile_cont(playtime, 0.25) AS q1, quantile_cont(playtime, 0.75) AS q3
    FROM played GROUP BY 1)
SELECT DISTINCT genre_name, game_id, playtime, q3 + 3 * (q3 - q1) AS fence
FROM played JOIN quartiles USING (genre_name) WHERE playtime > fence
"""
