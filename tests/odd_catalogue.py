"""A small catalogue with frequent data quality issues, skewed so one game has a third of the rows.

All data is synthetic, and the malformed JSON is intentional.
"""

import json
import math
from datetime import date, timedelta
from random import Random

from ludolake.schemas import (
    DIMENSIONS,
    FAMILY,
    GENRE,
    METRICS,
    PLATFORM,
    STORE,
    TAG,
    Dimension,
)
from tests.builders import (
    bronze,
    day,
    api_record,
    element,
    landed,
    api_response,
    served,
    update,
)

GAMES = 90
HOT_GAME_ID = 7

# The last two genres sort differently by code point and by UTF-16 code unit.
NAMES = {
    GENRE: [
        "Puzzle",
        "puzzle",
        " Puzzle",
        "Racing",
        "100% Run",
        "Cut\\Paste",
        "Hack 'n' Haul",
    ]
    + ['Say "Hi"', "A_B", "AxB", "Rêverie", "\t", "Ａrcade", "\U0001f3ae"],
    PLATFORM: [
        "PC",
        "Windows",
        "pc",
        "PC ",
        "Box 1",
        "Box 2",
        "Box 12",
        "Dock",
        "Phone",
        "A|B",
    ],
    STORE: ["Corner Shop", "corner-shop", "Kiosk", "Market"],
    FAMILY: ["Desk", "Box", "Pocket"],
    TAG: [f"tag {number}" for number in range(9)],
}
TITLES = [
    None,
    "",
    "  ",
    "\t",
    " Orchard ",
    "ORCHARD",
    "orchard",
    "Ørchard",
    "Harbor" * 500,
]
DATES = [
    "1999-12-31",
    "2019-03-01",
    "2020-02-29",
    "2020-07-04",
    "2028-12-31",
    "2029-01-01",
]
BAD_DATES = [
    None,
    "",
    " ",
    "2021-02-29",
    "2020-13-45",
    "2020-1-5",
    "2020",
    "2020-05-17T10:00",
]
AGE_RATINGS = ["Teen", "Teen", "Mature", "Everyone", "For All", " Teen"]
BAD_AGE_RATINGS = [
    None,
    "",
    "null",
    "{}",
    '{"name": " "}',
    '{"name": "Not Rated"}',
    '{"name": "Te',
]
BAD_AGE_RATINGS += [
    '{"name": "Teen"}, {"name": "X"}',
    '{"id": 1, "id": 1, "name": "Mature"}',
]
STATUSES = [
    None,
    {},
    {"owned": 3, "wished": 0, "beaten": 1},
    {"owned": 2**63 - 1, "beaten": 2**31},
]
RATINGS = [None, 0.0, -1.0, 0.2, 1.005, 2.675, 3.25, 3.75, 4.25, 4.5, 5.0]
COUNTS = [
    None,
    0,
    -1,
    1,
    2,
    3,
    4,
    7,
    8,
    40,
    41,
    10**12,
    2 * 10**18,
    2**63 - 1,
    -(2**63),
]
FILTER_PATTERNS = [
    ("%", "%", "%", "%"),
    ("%", "%", "%", "%"),
    ("Puzzle", "Windows", "%", "%"),
    ("_uzzle", "Box _", "%", "%"),
    ("Cut\\Paste", "%", "%", "%"),
    ("Hack 'n' Haul", "%", "Teen", "%"),
    ("A_B", "%", "%", "20%"),
    ("_", "%", "%", "_"),
    ("%", "%", "%een", "2020"),
    ("nothing\\", "%", "%", "%"),
    ("%e", "%o%", "%e%e%", "202_"),
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    records = bronze(
        *(landed(game_id, **_generate_landed_fields(rng)) for game_id in _ids(rng, 270))
    )
    filter_columns = ("genre", "platform", "esrb", "year_release")
    return {
        "api_responses": _with_duplicates(rng, _generate_responses(rng)),
        "bronze_games": _with_duplicates(rng, records),
        "bronze_updates": _with_duplicates(rng, _generate_updates(rng)),
        "filter_states": [
            {"state_id": 10 * index, **dict(zip(filter_columns, patterns, strict=True))}
            for index, patterns in enumerate(FILTER_PATTERNS)
        ],
        **_generate_serving_tables(rng),
        **{
            f"known_{dimension.plural}": _generate_known_keys(dimension)
            for dimension in DIMENSIONS
        },
    }


def make_malformed_lists(dimension: Dimension) -> list[str | None]:
    """Return malformed and edge-case JSON values for a dimension's list column."""
    item = json.dumps(element(dimension, "Odd"))
    invalid = [
        None,
        "",
        " ",
        "[]",
        "null",
        "7",
        '"Odd"',
        f"[{item}",
        f"[{item[:-2]}",
        f"[{item}] x",
    ]
    invalid += [
        f"[{item}][]",
        f"[{item}]".replace('"', "'"),
        f"[{item},]",
        f'[{item}],"x":1',
    ]
    invalid += [
        f"{item},{item}",
        f'[{item}],"genres":[{{"name":"Injected"}}]',
        f"[{item}]}}}}",
    ]
    missing_name = ["{}", "[null]", "[{}]", f"[[{item}]]", json.dumps([item])]
    return [*invalid, *missing_name, item, f"[1, {item}]", f" [{item}]\n"]


def _ids(rng: Random, count: int) -> list[int]:
    return [
        HOT_GAME_ID if n % 3 == 0 else rng.randrange(-5, GAMES) for n in range(count)
    ]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))


def _generate_metrics(rng: Random) -> dict:
    return {
        name: rng.choice(RATINGS if name == "rating" else COUNTS) for name in METRICS
    }


def _generate_fields(rng: Random) -> dict:
    list_fields = {
        dimension.plural: rng.choices([*names, None, " "], k=rng.randint(1, 4))
        for dimension, names in NAMES.items()
    }
    return {
        "slug": rng.choice([None, " ", f"slug-{rng.randrange(4 * GAMES)}"]),
        "name": rng.choice([rng.choice(TITLES), f"Title {rng.randrange(GAMES)}"]),
        "released": rng.choice(DATES * 3 + BAD_DATES),
        "tba": rng.choice([None, False, True]),
        "esrb_rating": {"id": None, "name": rng.choice(AGE_RATINGS)},
        "added_by_status": rng.choice(STATUSES),
        "metacritic": rng.choice([None, 0, 40, 75, 75, 99]),
        **_generate_metrics(rng),
        **list_fields,
        "tags": rng.sample(NAMES[TAG], rng.randint(0, 7))
        + [f"rare {rng.randrange(60)}"],
    }


def _generate_landed_fields(rng: Random) -> dict:
    bad_values = {
        dimension.plural: make_malformed_lists(dimension) for dimension in NAMES
    }
    bad_values |= {
        "esrb_rating": BAD_AGE_RATINGS,
        "rating": [math.nan, math.inf, -math.inf, 100.0],
    }
    overrides = {
        name: rng.choice(values)
        for name, values in bad_values.items()
        if rng.random() < 0.2
    }
    return _generate_fields(rng) | overrides


def _generate_updates(rng: Random) -> list[dict]:
    rows = []
    for update_id, game_id in enumerate(_ids(rng, 240)):
        day_offset = rng.choice(
            [None, -5, -0.001, 0, 0, 6.999, 7, 20, 26.99, 27, 90, 91]
        )
        delay = timedelta(seconds=rng.choice([-0.5, 0, 3600, 3600.5, 10**6]))
        fields = _generate_landed_fields(rng) | {
            "received_at": day(day_offset or 0) + delay
        }
        if rng.random() < 0.6:
            fields |= {
                "name": "Steady",
                "released": None,
                "tba": None,
                "esrb_rating": None,
            }
        rows.append(update(update_id, game_id, day_offset, **fields))
    return rows


def _generate_responses(rng: Random) -> list[dict]:
    def generate_results() -> list[dict]:
        games = [
            api_record(game_id, **_generate_fields(rng))
            for game_id in _ids(rng, rng.randint(1, 4))
        ]
        edge_cases = [
            api_record(None),
            {"id": 3},
            api_record(4, stores=[], extra={"new": [1]}),
            None,
        ]
        return games + rng.sample(edge_cases, rng.randint(0, 1))

    bodies = [
        None,
        "",
        "<html>",
        "[]",
        '{"results": [{"id": 1',
        '{"results": []} x',
        "{}",
    ]
    bodies += ['{"results": []}', '{"results": null}', '{"results": {"id": 1}}']
    bodies += ['{"results": [{"id": 1}]},"x":1']
    faults = [{"status": 500}, {"status": 429}, *({"body": body} for body in bodies)]
    rows = []
    for crawl_id in range(1, 41):
        for page in [
            page for page in range(1, rng.randint(2, 7)) if rng.random() < 0.93
        ]:
            final_attempt = rng.choice([1] * 12 + [2, 2, 3, 5, 6])
            for attempt in range(1, final_attempt):
                status = rng.choice([None, 429])
                rows.append(
                    api_response(
                        crawl_id, page, [], attempt=attempt, status=status, body=None
                    )
                )
            for attempt in range(
                final_attempt, final_attempt + rng.choice([1, 1, 1, 2])
            ):
                fault = rng.choice(faults) if rng.random() < 0.2 else {}
                rows.append(
                    api_response(
                        crawl_id, page, generate_results(), attempt=attempt, **fault
                    )
                )
    return rows


def _generate_serving_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_game(game_id: int) -> dict:
        game_rng = Random(game_id)
        sizes = [0, 1, 1, 2, 2, 3, 4]
        return {
            "game_id": game_id,
            "name": rng.choice(TITLES),
            "released": rng.choice([None, *map(date.fromisoformat, DATES)]),
            "esrb_name": rng.choice(AGE_RATINGS),
            **_generate_metrics(rng),
            **{
                dim.plural: game_rng.sample(NAMES[dim], game_rng.choice(sizes))
                for dim in DIMENSIONS
            },
        }

    gold = served(*map(generate_game, _ids(rng, 240)))
    gold["served_games"] = [row for row in gold["served_games"] if row["game_id"] % 11]
    return {name: _with_duplicates(rng, rows) for name, rows in gold.items()}


def _generate_known_keys(dimension: Dimension) -> list[dict]:
    names = [] if dimension == STORE else ["Out of use", *NAMES[dimension][1::2]]
    return [
        {dimension.id_column: 50 - 3 * index, dimension.name_column: name}
        for index, name in enumerate(names)
    ]
