"""Bronze record audits: cleaning rule impact, quarantine and conflicting duplicates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count_distinct,
    count_if,
    exists,
    isnan,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from ludolake.functions import cleaning
from ludolake.operators.frames import explode_labelled_rows, named
from ludolake.operators.joins import join_lookup
from ludolake.operators.records import ingestion_order_columns, parse_raw_lists
from ludolake.schemas import LIST_COLUMNS, METRICS, PLATFORM
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize, temporary_tables

QUARANTINE_TABLE = "bronze_games_quarantine"
LIST_STATE_COLUMNS = tuple(f"{name}_state" for name in LIST_COLUMNS)


def get_cleaning_rules() -> dict[str, Column]:
    """Return each rule's predicate over uncleaned records with parsed lists and age rating."""

    def is_missing(name: Column) -> Column:
        return cleaning.blank_to_null(name).isNull()

    released = col("released")
    age_rating = col("esrb_name")
    platforms_to_rename = lit([source_name for source_name, _ in PLATFORM.renames])
    return {
        "blank_slug": cleaning.is_blank(col("slug")),
        "blank_name": cleaning.is_blank(col("name")),
        "bad_date": released.isNotNull() & cleaning.parse_date(released).isNull(),
        "nan_rating": isnan("rating"),
        "pc_recoded": arrays_overlap(PLATFORM.plural, platforms_to_rename),
        "nameless_member": reduce(
            or_, [exists(name, is_missing) for name in LIST_COLUMNS]
        ),
        "esrb_not_rated": age_rating == cleaning.NOT_RATED,
        "esrb_missing": is_missing(age_rating),
    }


def audit_cleaning_rules(bronze: DataFrame) -> DataFrame:
    """Count the rows and games affected by each cleaning rule, with zeros if it never applies."""
    rules = get_cleaning_rules()
    per_game = (
        parse_raw_lists(bronze)
        .withColumn("esrb_name", cleaning.raw_age_rating(col("esrb_rating")))
        .select("id", *[predicate.alias(name) for name, predicate in rules.items()])
        .groupBy("id")
        .agg(*[count_if(name).alias(name) for name in rules])
    )
    counts = {
        name: {
            "row_count": coalesce(F.sum(name), lit(0)),
            "game_count": count_if(col(name) > 0),
        }
        for name in rules
    }
    return per_game.select(explode_labelled_rows("rule_name", counts))


def classify_list_state(raw_json: Column, parsed_names: Column) -> Column:
    """Classify a list as 'ok', 'empty', 'missing' or 'malformed' from its JSON and parsed names."""
    return (
        when(raw_json.isNull(), "missing")
        .when(parsed_names.isNull(), "malformed")
        .when(size(parsed_names) == 0, "empty")
        .otherwise("ok")
    )


@temporary_tables()
def quarantine(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the quarantine table with the records that silver cannot use, and return it.

    Records are deduplicated and stored unchanged, with the state of each list and a ``game_lost``
    flag that is true if the game has no usable record. For usable records, only the id is staged.
    """
    states = {
        f"{name}_state": classify_list_state(col(f"raw.{name}"), col(name))
        for name in LIST_COLUMNS
    }
    classified = parse_raw_lists(bronze.withColumn("raw", struct("*"))).withColumns(
        states
    )
    is_unusable = reduce(or_, [col(state) != "ok" for state in LIST_STATE_COLUMNS])
    rejected_struct = when(is_unusable, struct("raw.*", *LIST_STATE_COLUMNS)).alias(
        "rejected"
    )

    staged = materialize(classified.select("id", rejected_struct))
    usable = staged.filter(col("rejected").isNull())
    usable_games = usable.select("id", lit(False).alias("game_lost")).distinct()
    rejected = staged.filter(col("rejected").isNotNull()).select("rejected.*")
    flagged = join_lookup(
        rejected.dropDuplicates(ingestion_order_columns(bronze)),
        usable_games,
        "id",
        "left",
    )
    table = lake.table("bronze", QUARANTINE_TABLE)
    table.write(flagged.fillna({"game_lost": True}))
    return table.read()


def find_conflicting_versions(bronze: DataFrame) -> DataFrame:
    """Count the distinct versions, before cleaning, of each game ingested more than once.

    Long text is compared by its SHA-256 digest to keep shuffled rows small.
    """

    def hash_columns(*columns: str) -> Column:
        return unhex(sha2(to_json(struct(*columns)), 256))

    versions = {
        "attribute_versions": hash_columns(
            "slug", "name", "released", "tba", "esrb_rating"
        ),
        "metric_versions": struct(*METRICS),
        "list_versions": hash_columns(*LIST_COLUMNS),
    }
    record_range = {
        "first_record_no": F.min("record_no"),
        "last_record_no": F.max("record_no"),
    }
    duplicate_games = (
        bronze.groupBy("id")
        .agg(*named(record_range))
        .filter("first_record_no < last_record_no")
    )
    records = bronze.select("id", "record_no", *named(versions))
    version_counts = (
        join_lookup(records, duplicate_games, "id")
        .groupBy(*duplicate_games.columns)
        .agg(
            count_distinct("record_no").alias("record_count"),
            *[count_distinct(name).alias(name) for name in versions],
        )
    )
    return version_counts.select("id", "record_count", *record_range, *versions)
