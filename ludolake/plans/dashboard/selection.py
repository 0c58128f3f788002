"""The dashboard's four cross-filters and the games they select.

A game must satisfy three predicates, each on a separate table: at least one of its genres, one of
its platforms and one of its rows must match. The two pair tables are unioned and aggregated by game
rather than joined, which avoids genre-platform fan-out and hot keys on popular names.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count

from ludolake.functions.calendar import year_label
from ludolake.functions.text import LIKE_WILDCARD, matches
from ludolake.operators.frames import union_all
from ludolake.operators.joins import join_lookup
from ludolake.operators.pairs import (
    count_game_versions,
    collect_name_lists,
    rows_and_games,
)
from ludolake.schemas import GENRE, PLATFORM, Dimension
from ludolake.sources.gold import Gold
from ludolake.sources.scratch import materialize

DIMENSION_FILTER_FLAGS = {"by_genre": GENRE, "by_platform": PLATFORM}
FILTER_FLAGS = (*DIMENSION_FILTER_FLAGS, "by_row")


@dataclass(frozen=True)
class Filters:
    """A filter state. Each field is a pattern matched against the whole value; ``%`` matches all.

    ``genre`` and ``platform`` select games with a matching name without removing their other
    names. Even ``%`` requires at least one name. ``esrb`` and ``year`` must match on the same row
    of a game, and a row without a release date matches only when all years are selected.
    """

    genre: str = LIKE_WILDCARD
    platform: str = LIKE_WILDCARD
    esrb: str = LIKE_WILDCARD
    year: str = LIKE_WILDCARD

    def accepts_name(self, dimension: Dimension) -> Column:
        """Build the filter predicate for the genre or platform pair table."""
        return matches(col(dimension.name_column), getattr(self, dimension.name))

    def accepts_row(self, all_years: bool = False) -> Column:
        """Build the ESRB and year filter predicate for the games table."""
        matches_esrb = matches(col("esrb_name"), self.esrb)
        if all_years or self.year == LIKE_WILDCARD:
            return matches_esrb
        return matches_esrb & matches(
            year_label(col("released"), LIKE_WILDCARD), self.year
        )


NO_FILTERS = Filters()


@dataclass(frozen=True)
class Selection:
    """Filtered views of the gold tables for one filter state, used as chart inputs.

    Once populated, ``lists`` holds every game's ``genres`` and ``platforms`` with their filter flags.
    """

    gold: Gold
    filters: Filters = NO_FILTERS
    lists: DataFrame | None = None

    def with_names(self, reused: bool = False) -> "Selection":
        """Return a selection whose rows and versions include their game's full name lists.

        Set ``reused`` to materialize the lists eagerly when several consumers will read them.
        """
        if self.lists is not None:
            return self
        flag_aggs = {
            flag: bool_or(self.filters.accepts_name(dim))
            for flag, dim in DIMENSION_FILTER_FLAGS.items()
        }
        name_lists_df = collect_name_lists(self.gold, [GENRE, PLATFORM], **flag_aggs)
        return replace(
            self, lists=materialize(name_lists_df) if reused else name_lists_df
        )

    def rows(self) -> DataFrame:
        """Return all selected rows of the games table, including duplicates."""
        return join_lookup(
            self._accepted(), self._passing(DIMENSION_FILTER_FLAGS), "game_id"
        )

    def rows_and_games(self, *columns: str) -> DataFrame:
        """Return ``columns`` for each selected row, plus one ``is_game`` row per selected game."""
        combined_df = rows_and_games(self._accepted(), *columns)
        return join_lookup(
            combined_df, self._passing(DIMENSION_FILTER_FLAGS), "game_id"
        )

    def versions(self, *columns: str | Column, all_years: bool = False) -> DataFrame:
        """Group selected rows by game and ``columns`` (e.g. year), with row counts in ``copies``."""
        versions_df = count_game_versions(self._accepted(all_years), *columns)
        return versions_df.join(self._passing(DIMENSION_FILTER_FLAGS), "game_id")

    def pairs(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's pairs for games that match every filter except that dimension's."""
        other_flags = {
            flag: dim
            for flag, dim in DIMENSION_FILTER_FLAGS.items()
            if dim != dimension
        }
        games_df = count_game_versions(self._accepted()).join(
            self._passing(other_flags), "game_id"
        )
        return self.gold.pairs(dimension).join(games_df, "game_id", "semi")

    def _accepted(self, all_years: bool = False) -> DataFrame:
        return self.gold.games.filter(self.filters.accepts_row(all_years))

    def _passing(self, flags: Mapping[str, Dimension]) -> DataFrame:
        """Return one row per game that matches all the given dimension filters.

        If ``lists`` is not populated, only matching pairs are read.
        """
        if self.lists is not None:
            return self.lists.filter(" AND ".join(flags)).drop(*DIMENSION_FILTER_FLAGS)
        matched_pairs_df = union_all(
            self.gold.pairs(dim).filter(self.filters.accepts_name(dim))
            for dim in flags.values()
        )
        flag_aggs = [
            (count(dim.name_column) > 0).alias(flag) for flag, dim in flags.items()
        ]
        return (
            matched_pairs_df.groupBy("game_id")
            .agg(*flag_aggs)
            .filter(" AND ".join(flags))
            .drop(*flags)
        )
