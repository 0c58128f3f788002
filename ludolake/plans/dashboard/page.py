"""Write all datasets of the dashboard page for one filter state."""

from pyspark.sql import SparkSession

from ludolake.operators.frames import run_in_parallel
from ludolake.plans.dashboard import charts, headline, matrices
from ludolake.plans.dashboard.selection import Filters, Selection
from ludolake.schemas import GENRE, PLATFORM, STORE
from ludolake.sources.gold import Gold, serving_table
from ludolake.sources.scratch import temporary_tables
from ludolake.sources.tables import Manifest


@temporary_tables()
def build_page(
    spark: SparkSession, gold: Gold, filters: Filters, output: str
) -> list[Manifest]:
    """Register the gold tables for SQL and overwrite the 14 datasets in ``output``.

    Each game's name lists and filter flags are computed once and shared by all charts.
    """
    gold = gold.register(spark)
    selection = Selection(gold, filters).with_names(reused=True)
    dataset_builders = {
        "kpis": lambda: headline.kpis(selection),
        "rating_by_genre_platform": lambda: matrices.rating_by_genre_platform(
            selection
        ),
        "genre_platform_matrix": lambda: matrices.genre_platform_matrix(selection),
        "top_genres": lambda: charts.get_top_members(selection, GENRE),
        "top_platforms": lambda: charts.get_top_members(selection, PLATFORM),
        "top_stores": lambda: charts.get_top_members(selection, STORE),
        "games_per_year": lambda: charts.games_per_year(selection),
        "rating_dist": lambda: charts.rating_dist(selection),
        "rating_vs_playtime": lambda: charts.rating_vs_playtime(selection),
        "top_games": lambda: charts.top_games(selection),
        "year_options": lambda: charts.year_options(gold),
        "genre_options": lambda: charts.name_options(gold, GENRE),
        "platform_options": lambda: charts.name_options(gold, PLATFORM),
        "esrb_options": lambda: charts.esrb_options(gold),
    }
    return run_in_parallel(
        spark,
        lambda name: serving_table(spark, output, name).write(dataset_builders[name]()),
        dataset_builders,
    )
