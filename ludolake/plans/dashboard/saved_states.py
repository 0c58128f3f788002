"""Compute the dashboard datasets for all saved filter states at once.

Instead of joining games to states, each row carries an integer bitmask, ``states``, with a bit set
for each state it matches. Rows are pre-aggregated by bitmask and only the small aggregate is
exploded per state, so twenty states cost about as much as one.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bit_or, col, count, desc, lit, when

from ludolake.functions.calendar import timeline_year
from ludolake.functions.numbers import positive_or_null, rating_bucket, round_half_up
from ludolake.functions.text import matches
from ludolake.operators.frames import explode_labelled_rows, union_all
from ludolake.operators.joins import join_lookup
from ludolake.operators.masks import MAX_CHOICES, build_bitmask, explode_bitmask
from ludolake.operators.pairs import (
    MEMBER_KEY,
    union_member_pairs,
    collect_name_lists,
    deduplicate_pairs_by_game,
    rows_and_games,
)
from ludolake.operators.picks import top_n_per_group
from ludolake.operators.quantiles import Histogram
from ludolake.plans.dashboard import charts, headline
from ludolake.plans.dashboard.matrices import (
    CELL_KEYS,
    COUNT_MATRIX_LIMITS,
    RATING_MATRIX_LIMITS,
    Axes,
)
from ludolake.plans.dashboard.selection import (
    DIMENSION_FILTER_FLAGS,
    FILTER_FLAGS,
    Filters,
)
from ludolake.schemas import GENRE, PLATFORM, Dimension
from ludolake.sources.gold import Gold
from ludolake.sources.scratch import materialize


@dataclass(frozen=True)
class StateBatch:
    """The gold tables and a batch of filter states, keyed by ``state_id``, that fits in one bitmask."""

    gold: Gold
    settings: Mapping[int, Filters]

    def ids(self) -> Column:
        """Return the array of state ids in bit order."""
        return lit(list(self.settings)).cast("array<bigint>")

    def by_row(self, all_years: bool = False) -> Column:
        """Return the bitmask of states whose ESRB and year filters match a games table row."""
        row_filters = [
            Filters(esrb=state.esrb, year=state.year)
            for state in self.settings.values()
        ]
        return build_bitmask(
            row_filters, lambda filters: filters.accepts_row(all_years)
        )

    def by_name(self, dimension: Dimension) -> Column:
        """Return the bitmask of states that match a row of the genre or platform pair table."""
        patterns = [getattr(state, dimension.name) for state in self.settings.values()]
        return build_bitmask(patterns, partial(matches, col(dimension.name_column)))

    def lists(self) -> DataFrame:
        """Collect each game's ``genres`` and ``platforms``, with bitmasks of the states they match."""
        mask_aggs = {
            flag: bit_or(self.by_name(dim))
            for flag, dim in DIMENSION_FILTER_FLAGS.items()
        }
        return collect_name_lists(self.gold, [GENRE, PLATFORM], **mask_aggs)

    def profiles(self, with_rows: bool = True) -> DataFrame:
        """Return one row per game, with a bitmask of matching states for each filter flag."""
        mask_dfs = {
            flag: self.gold.pairs(dimension).withColumn(flag, self.by_name(dimension))
            for flag, dimension in DIMENSION_FILTER_FLAGS.items()
        }
        if with_rows:
            mask_dfs["by_row"] = self.gold.games.select(
                "game_id", self.by_row().alias("by_row")
            )
        by_game = union_all(mask_dfs.values()).groupBy("game_id")
        return by_game.agg(*[bit_or(flag).alias(flag) for flag in mask_dfs])

    def rows(self, name_lists_df: DataFrame | None = None) -> DataFrame:
        """Return game rows matching any state, with their ``states`` and name lists, if provided."""
        lookup_df = (
            self.profiles(with_rows=False) if name_lists_df is None else name_lists_df
        )
        flagged_df = self.gold.games.withColumn("by_row", self.by_row())
        return _filter_selected_rows(join_lookup(flagged_df, lookup_df, "game_id"))

    def spread(self, df: DataFrame) -> DataFrame:
        """Explode the ``states`` bitmask into one row per ``state_id``."""
        return explode_bitmask(df, "states", self.ids(), "state_id")

    def count_games(self, games_df: DataFrame, *keys: str) -> DataFrame:
        """Compute ``game_count`` per state and key. Expects one row per game and key."""
        per_state_df = self.spread(games_df.groupBy("states", *keys).count())
        return per_state_df.groupBy("state_id", *keys).agg(
            F.sum("count").alias("game_count")
        )


def compute_for_all_states(
    build_dataset: Callable[[StateBatch], DataFrame], gold: Gold, states_df: DataFrame
) -> DataFrame:
    """Compute a dataset for all saved states, in batches.

    States are safe to collect to the driver because they are settings and do not grow with the data.
    """
    columns = ("state_id", "genre", "platform", "esrb", "year_release")
    settings = [
        (state_id, Filters(*patterns))
        for state_id, *patterns in states_df.select(*columns).collect()
    ]
    return union_all(
        build_dataset(StateBatch(gold, dict(settings[start : start + MAX_CHOICES])))
        for start in range(0, max(len(settings), 1), MAX_CHOICES)
    )


def selection(states: StateBatch) -> DataFrame:
    """Return one row per state and matching game."""
    return states.spread(_filter_selected_rows(states.profiles())).select(
        "state_id", "game_id"
    )


def kpis(states: StateBatch) -> DataFrame:
    """Compute the KPIs for each state, including states that match no games."""
    flagged_df = states.gold.games.withColumn("by_row", states.by_row())
    combined_df = rows_and_games(
        flagged_df, *headline.MEDIAN_METRICS, "by_row", by_row=bit_or("by_row")
    )
    per_mask_df = (
        headline.build_kpi_contributions(
            _filter_selected_rows(join_lookup(combined_df, states.lists(), "game_id")),
            "states",
        )
        .groupBy("states", "figure", "member_name", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    state_ids_df = combined_df.sparkSession.tvf.explode(states.ids()).toDF("state_id")
    return headline.aggregate_kpis(
        union_all([states.spread(per_mask_df), state_ids_df]), ["state_id"]
    )


def top_members(states: StateBatch) -> DataFrame:
    """Return the top genres, platforms and stores per state. Each chart ignores its own filter."""
    cross_filter_mask = (
        when(col("dimension") == GENRE.name, _passing("by_platform", "by_row"))
        .when(col("dimension") == PLATFORM.name, _passing("by_genre", "by_row"))
        .otherwise(_passing(*FILTER_FLAGS))
    )
    pairs_df = deduplicate_pairs_by_game(union_member_pairs(states.gold)).join(
        states.profiles(), "game_id"
    )
    counts_df = states.count_games(
        pairs_df.withColumn("states", cross_filter_mask), *MEMBER_KEY
    )
    sort_order = [desc("game_count"), asc("member_name")]
    top_df = top_n_per_group(
        counts_df, ["state_id", "dimension"], sort_order, charts.TOP_MEMBERS
    )
    return top_df.select("state_id", "dimension", "place", "member_name", "game_count")


def both_matrices(states: StateBatch) -> DataFrame:
    """Compute the count matrix per state, with medians for cells that are also in the rating matrix."""
    name_lists_df = materialize(states.lists())
    axes = Axes.of(name_lists_df)
    game_masks_df = states.gold.games.groupBy("game_id").agg(
        bit_or(states.by_row()).alias("by_row")
    )
    games_df = axes.in_cells(
        _filter_selected_rows(game_masks_df.join(name_lists_df, "game_id")),
        COUNT_MATRIX_LIMITS,
    )
    rated_df = axes.in_cells(
        states.rows(name_lists_df).filter(col("rating") > 0), RATING_MATRIX_LIMITS
    )
    per_mask_dfs = [
        games_df.groupBy("states", *CELL_KEYS).agg(count("*").alias("games")),
        rated_df.groupBy("states", *CELL_KEYS, "rating").agg(
            count("*").alias("weight")
        ),
    ]
    per_state_df = states.spread(union_all(per_mask_dfs))
    histogram = Histogram.of(
        per_state_df, ["state_id", *CELL_KEYS], "rating", sums=["games"]
    )
    cells_df = histogram.medians(F.sum("games").alias("game_count"))
    return cells_df.withColumn("median_rating", round_half_up(col("median"), 2)).drop(
        "median"
    )


def histograms(states: StateBatch) -> DataFrame:
    """Compute each state's release year histogram (ignoring the year filter) and rating histogram."""
    chart_columns = {
        "year": {
            "bucket": timeline_year(col("released")).cast("string"),
            "by_row": states.by_row(all_years=True),
        },
        "rating": {
            "bucket": rating_bucket(positive_or_null("rating")).cast("string"),
            "by_row": states.by_row(),
        },
    }
    games_df = (
        states.gold.games.select(
            "game_id", explode_labelled_rows("chart", chart_columns)
        )
        .dropna(subset=["bucket"])
        .groupBy("game_id", "chart", "bucket")
        .agg(bit_or("by_row").alias("by_row"))
        .join(states.profiles(with_rows=False), "game_id")
    )
    return states.count_games(_filter_selected_rows(games_df), "chart", "bucket")


def scatter(states: StateBatch) -> DataFrame:
    """Return the rating vs. playtime scatter points for each state."""
    points_df = charts.format_for_display(
        states.rows().filter(charts.is_scatter_point())
    )
    return states.spread(points_df).select("state_id", *charts.POINT_COLUMNS)


def top_games(states: StateBatch) -> DataFrame:
    """Return the top-rated games for each state.

    A row in a state's top N is also in the top N for its bitmask, so only those rows are exploded.
    """
    rated_df = charts.format_for_display(states.rows().filter(col("rating") > 0))
    sort_order = charts.get_rating_sort_order(*charts.GAME_COLUMNS)
    candidates_df = states.spread(
        top_n_per_group(rated_df, ["states"], sort_order, charts.TOP_GAMES)
    )
    top_df = top_n_per_group(candidates_df, ["state_id"], sort_order, charts.TOP_GAMES)
    return top_df.select("state_id", "place", "game_id", *charts.GAME_COLUMNS)


def _passing(*flags: str) -> Column:
    """Return the bitmask of states for which a row matches all the given filter flags."""
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), map(col, flags))


def _filter_selected_rows(df: DataFrame) -> DataFrame:
    """Add the ``states`` bitmask and keep rows that match at least one state."""
    return df.withColumn("states", _passing(*FILTER_FLAGS)).filter(col("states") != 0)
