"""The command line: ``python -m ludolake COMMAND``, or ``ludolake/__main__.py`` on a cluster."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ludolake.functions.text import LIKE_WILDCARD
from ludolake.plans.dashboard.page import build_page
from ludolake.plans.dashboard.selection import Filters
from ludolake.plans.incremental.keys import KeyLedger
from ludolake.plans.incremental.loads import apply_load
from ludolake.plans.incremental.merges import apply_updates
from ludolake.plans.medallion.bronze import land
from ludolake.plans.medallion.export import export, export_by_year
from ludolake.plans.medallion.gold import build_gold
from ludolake.plans.medallion.queries import full_refresh
from ludolake.plans.medallion.silver import build_silver, keys_by_name
from ludolake.registry import QUERIES
from ludolake.schemas import BRONZE_GAMES, LANDED_BRONZE
from ludolake.session import get_session
from ludolake.sources.crawler import MAX_PAGES, Crawler
from ludolake.sources.gold import Gold
from ludolake.sources.inputs import input_path, read_validated_input
from ludolake.sources.lake import Lake
from ludolake.streaming.feed import Pace

Options = argparse.Namespace

FOLDER_HELP = {
    "input": "folder of the input tables",
    "root": "storage root of the lake",
    "serving": "folder of the exported gold tables",
    "output": "folder of the dashboard's datasets",
}


def run_crawl(spark: SparkSession, options: Options) -> None:
    """Fetch pages from the list service and append them to the log of responses."""
    key = os.environ[options.key_variable] if options.key_variable else ""
    urls = list(enumerate(options.url, start=time.time_ns() // 1000))
    slices = spark.createDataFrame(urls, "crawl_id bigint, url string")
    responses = Crawler(key, options.max_pages, options.connections).crawl(slices)
    responses.write.mode("append").parquet(input_path(options.input, "api_responses"))


def run_ingest(spark: SparkSession, options: Options) -> None:
    """Land the log of responses as the bronze table."""
    land(
        read_validated_input(spark, options.input, "api_responses"),
        Lake(spark, options.root),
    )


def run_silver(spark: SparkSession, options: Options) -> None:
    """Clean and normalise the lake's bronze table into silver."""
    lake = Lake(spark, options.root)
    assign_keys = KeyLedger(lake).assign if options.keep_keys else keys_by_name
    build_silver(
        lake.table("bronze", BRONZE_GAMES).read(LANDED_BRONZE), lake, assign_keys
    )


def run_gold(spark: SparkSession, options: Options) -> None:
    """Join the lake's silver tables into gold."""
    build_gold(Lake(spark, options.root))


def run_export(spark: SparkSession, options: Options) -> None:
    """Copy the lake's gold tables to the serving folder."""
    publish = export_by_year if options.by_year else export
    publish(spark, Gold.in_lake(Lake(spark, options.root)), options.serving)


def run_refresh(spark: SparkSession, options: Options) -> None:
    """Run ingest, silver, gold and export, resuming after a stop."""
    full_refresh(spark, options.input, options.root, options.serving)


def run_merge(spark: SparkSession, options: Options) -> None:
    """Merge refetched records into the lake's gold tables."""
    apply_updates(
        read_validated_input(spark, options.input, "bronze_updates"),
        Lake(spark, options.root),
    )


def run_load(spark: SparkSession, options: Options) -> None:
    """Apply refetched records, as one load, to silver, gold and the serving folder."""
    updates = read_validated_input(
        spark, options.input, "bronze_updates", optional=["received_at"]
    )
    apply_load(updates, Lake(spark, options.root), options.serving)


def run_dashboard(spark: SparkSession, options: Options) -> None:
    """Write the dashboard's datasets from the serving folder."""
    build_page(
        spark,
        Gold.exported(spark, options.serving),
        _build_filters(options),
        options.output,
    )


def run_query(spark: SparkSession, options: Options) -> None:
    """Run one named query over the input tables, and show or save its result."""
    query = QUERIES[options.name]
    given = vars(options) | {
        "filters": _build_filters(options),
        "pace": Pace(interval=options.interval),
    }
    accepted = inspect.signature(query).parameters
    result = query(
        spark, options.input, **{k: v for k, v in given.items() if k in accepted and v}
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ludolake", description="Jobs of the game catalogue."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run, *required: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for folder in (*required, *optional):
            added.add_argument(
                f"--{folder}", required=folder in required, help=FOLDER_HELP[folder]
            )
        return added

    crawl = command(run_crawl, "input")
    crawl.add_argument(
        "--url", action="append", required=True, help="one slice of the catalogue"
    )
    crawl.add_argument(
        "--key-variable", help="environment variable that holds the service's key"
    )
    crawl.add_argument(
        "--max-pages", type=int, default=MAX_PAGES, help="pages per slice"
    )
    crawl.add_argument(
        "--connections", type=int, help="pages at once; by default one per core"
    )
    command(run_ingest, "input", "root")
    silver = command(run_silver, "root")
    silver.add_argument(
        "--keep-keys", action="store_true", help="never change a key once given"
    )
    command(run_gold, "root")
    publish = command(run_export, "root", "serving")
    publish.add_argument(
        "--by-year", action="store_true", help="one folder per release year"
    )
    command(run_refresh, "input", "root", "serving")
    command(run_merge, "input", "root")
    command(run_load, "input", "root", "serving")
    dashboard = command(run_dashboard, "serving", "output")

    query = command(run_query, "input", optional=("root", "serving", "output"))
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--save", help="new folder for the result, which is otherwise shown"
    )
    query.add_argument("--term", help="text to search for")
    query.add_argument(
        "--interval", help="keep a stream running, with a batch this often"
    )
    for filtered in (dashboard, query):
        for name in ("genre", "platform", "esrb", "year"):
            filtered.add_argument(
                f"--{name}", default=LIKE_WILDCARD, help=f"pattern for the {name}"
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ludolake").setLevel(logging.INFO)
    options.run(get_session(), options)


def _build_filters(options: Options) -> Filters:
    return Filters(options.genre, options.platform, options.esrb, options.year)
