"""The catalogue's data model: its list-valued dimensions and the declared schema of each table."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dimension:
    """A many-to-many attribute of games, provided by the source as a JSON list of named members.

    ``name_path`` is the path to the name field within a list element. ``renames`` holds
    (source name, canonical name) pairs.
    """

    name: str
    name_path: tuple[str, ...]
    renames: tuple[tuple[str, str], ...] = ()

    @property
    def plural(self) -> str:
        """Name of the list column."""
        return f"{self.name}s"

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def name_column(self) -> str:
        return f"{self.name}_name"

    @property
    def key_table(self) -> str:
        """The silver dimension table that maps each name to its surrogate key."""
        return f"silver_dim_{self.name}"

    @property
    def bridge_table(self) -> str:
        """The silver bridge table that links games to surrogate keys."""
        return f"silver_fact_game_{self.name}"

    @property
    def pair_table(self) -> str:
        """The gold table that links games to member names."""
        return f"gold_game_{self.plural}"

    @property
    def key_schema(self) -> StructType:
        return build_schema(**{self.id_column: LONG, self.name_column: STRING})

    @property
    def bridge_schema(self) -> StructType:
        return build_schema(game_id=LONG, **{self.id_column: LONG})

    @property
    def pair_schema(self) -> StructType:
        return build_schema(game_id=LONG, **{self.name_column: STRING})


GENRE = Dimension("genre", ("name",))
PLATFORM = Dimension("platform", ("platform", "name"), renames=(("PC", "Windows"),))
STORE = Dimension("store", ("store", "name"))
TAG = Dimension("tag", ("name",))
FAMILY = Dimension("parent_platform", ("platform", "name"))

# The lists that a record must have to be loaded into silver and gold.
DIMENSIONS = (GENRE, PLATFORM, STORE)
LIST_COLUMNS = tuple(dimension.plural for dimension in DIMENSIONS)

_METRIC_TYPES = dict(
    rating=DOUBLE,
    ratings_count=LONG,
    reviews_text_count=LONG,
    added=LONG,
    playtime=LONG,
    reviews_count=LONG,
)
METRICS = tuple(_METRIC_TYPES)
MAX_RATING = 5.0

# Source fields that the catalogue is built from. Nested values are JSON strings.
_CORE_TYPES = dict(
    id=LONG,
    slug=STRING,
    name=STRING,
    released=STRING,
    tba=BOOLEAN,
    **_METRIC_TYPES,
    genres=STRING,
    platforms=STRING,
    stores=STRING,
    esrb_rating=STRING,
)
CORE_FIELDS = tuple(_CORE_TYPES)

# Source fields that are ingested into bronze but not propagated to silver or gold.
_UNUSED_TYPES = dict(
    tags=STRING,
    parent_platforms=STRING,
    ratings=STRING,
    added_by_status=STRING,
    short_screenshots=STRING,
    background_image=STRING,
    saturated_color=STRING,
    dominant_color=STRING,
    updated=STRING,
    rating_top=LONG,
    metacritic=LONG,
    suggestions_count=LONG,
    user_game=STRING,
    clip=STRING,
)
UNUSED_FIELDS = tuple(_UNUSED_TYPES)

RECORD = build_schema(**_CORE_TYPES, **_UNUSED_TYPES)

# The fields that bronze stores as JSON strings, and its catch-all column for undeclared fields.
NESTED_FIELDS = (
    *LIST_COLUMNS,
    "esrb_rating",
    "tags",
    "parent_platforms",
    "ratings",
    "added_by_status",
    "short_screenshots",
)
UNKNOWN_FIELDS = "unknown_fields"

RESPONSES = build_schema(
    crawl_id=LONG, page=INT, attempt=INT, fetched_at=TIMESTAMP, status=INT, body=STRING
)
BRONZE = build_schema(**_CORE_TYPES, **_UNUSED_TYPES, record_no=LONG)
LANDED_BRONZE = build_schema(
    crawl_id=LONG, page=INT, slot=INT, **_CORE_TYPES, **_UNUSED_TYPES
)
UPDATES = build_schema(
    update_no=LONG, **_CORE_TYPES, updated=TIMESTAMP, received_at=TIMESTAMP
)
FILTER_STATES = build_schema(
    state_id=LONG, genre=STRING, platform=STRING, esrb=STRING, year_release=STRING
)

BRONZE_GAMES = "bronze_games"
SILVER_GAMES = "silver_dim_games"
SILVER_METRICS = "silver_fact_game_metrics"
GOLD_GAMES = "gold_games"

SILVER = {
    SILVER_GAMES: build_schema(
        game_id=LONG,
        slug=STRING,
        name=STRING,
        released=DATE,
        tba=BOOLEAN,
        esrb_name=STRING,
    ),
    **{dimension.key_table: dimension.key_schema for dimension in DIMENSIONS},
    SILVER_METRICS: build_schema(game_id=LONG, **_METRIC_TYPES),
    **{dimension.bridge_table: dimension.bridge_schema for dimension in DIMENSIONS},
}

GOLD = {
    GOLD_GAMES: build_schema(
        game_id=LONG,
        name=STRING,
        released=DATE,
        esrb_name=STRING,
        rating=DOUBLE,
        playtime=LONG,
        ratings_count=LONG,
        reviews_text_count=LONG,
        reviews_count=LONG,
        added=LONG,
    ),
    **{dimension.pair_table: dimension.pair_schema for dimension in DIMENSIONS},
}
GOLD_COLUMNS = tuple(GOLD[GOLD_GAMES].names)
