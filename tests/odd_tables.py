"""Generate random input tables from small pools of edge-case values, so collisions are frequent.

All data is synthetic, including the malformed CSV and JSON. The tables satisfy only the
constraints that jobs may rely on: keys and non-nullable columns.
"""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from random import Random

from tests.support import InputFolder

TEXTS = [
    "a",
    "A",
    "a ",
    " ",
    "",
    "공예",
    "😀",
    "～",
    'say "hi"',
    "x,y",
    "back\\",
    "two\nlines",
    "#1",
]
TIMES = [
    "2025-03-09 02:30:00",
    "2025-11-11 23:59:59.999999",
    "2025-11-12 00:00:00",
    "2025-12-07 23:00:00",
    "2025-12-08 00:00:00.000001",
    "2025-12-29 02:00:00",
]
LATER_TIMES = ["2025-12-29 02:00:01", "2025-12-30", "2025-12-31", "2026-01-01"]
VIEW_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2025-10-04",
    "2025-12-31",
    "2026-01-01",
]
SYMBOLS = ["0000001", "0000002", "007", "7", "", " 7", 'q"x']
MOVIE_IDS = [-3, 0, 1, 2, 3, 4, 5, 11, 12, 2**40]
USER_IDS = [-1, 1, 2, 3, 4, 5, 6, 7, 2**41]
RATINGS = [None, 1.0, 5.9, 6.0, 7.0, 7.9, 8.0, 10.0]
ABSENT = object()

_BAD_DAYS = [
    "2025-02-30",
    "2025-1-5",
    "2025/01/05",
    " 2025-01-05",
    "2025-01-05 10:00",
    "total",
]
_BAD_INTEGERS = ["+7", " 7", "7.0", "1,000", "-", "7x", "٧", str(2**63)]


def populate_edge_case_rows(inputs: InputFolder, seed: int) -> None:
    """Add up to a few hundred rows to each input table, split across two files."""
    random = Random(seed)
    for generate_tables in (
        _generate_shop_tables,
        _generate_price_tables,
        _generate_landed_files,
        _generate_api_responses,
        _generate_warehouse_tables,
    ):
        for name, rows in generate_tables(random).items():
            random.shuffle(rows)
            inputs.add(name, rows[::2])
            inputs.add(name, rows[1::2])


def _draw(random: Random, *pools: list) -> tuple:
    return tuple(map(random.choice, pools))


def _maybe_edge_case(random: Random, default, *edge_cases, odds: float = 0.08):
    return random.choice(edge_cases) if random.random() < odds else default


def _with_duplicates(random: Random, rows: list) -> list:
    return rows + random.choices(rows, k=len(rows) // 5)


def _date_at_offset(offset: int) -> date:
    return date(2025, 10, 20) + timedelta(days=offset)


def _generate_shop_tables(random: Random) -> dict[str, list]:
    user_ids = [999, 1000, 1234, 1234, 1234, 2000, 2001, 5000]
    actions = ["login", "view", "LOGIN", "click ", "", None]
    dates = [
        None,
        "1500-01-01",
        "2025-09-29",
        *["2025-11-11"] * 9,
        *map(_date_at_offset, range(25)),
    ]
    categories = [
        None,
        "Toys",
        "toys ",
        "",
        "date",
        "a.b`",
        "공예",
        "pets",
        *["toys"] * 9,
    ]
    quantities = [None, -2, 0, 1, 4, 5, 9, 10, 100_000]
    prices = [None, -1, 0, 1, 2, 99, 2**31 - 1]
    products = [None, *TEXTS]
    timestamps = [None, *TIMES]
    sales = [
        _draw(random, dates, categories, products, quantities, prices)
        for _ in range(300)
    ]
    return {
        "user_logs": [
            (n * 2**33, *_draw(random, user_ids, actions, timestamps))
            for n in range(90)
        ],
        "shop_sales": [
            (n * n - 50, *sale, random.choice(timestamps))
            for n, sale in enumerate(_with_duplicates(random, sales))
        ],
    }


def _generate_price_tables(random: Random) -> dict[str, list]:
    def make_bar_values() -> tuple:
        volumes = [1, 1, 2, 4, 9, 30, 1001]
        base_ohlcv = _draw(random, [98, 100], [100, 103], [95, 98, 100], [100], volumes)
        change_rate = random.choice([0.0, -0.0, 0.05, -0.05, 0.0499, 0.3, 1e-7])
        ohlcv = [
            _maybe_edge_case(random, value, None, 0, -5, 200, odds=0.03)
            for value in base_ohlcv
        ]
        return (
            *ohlcv,
            _maybe_edge_case(random, change_rate, None, math.nan, odds=0.03),
        )

    bar_counts = dict(zip(SYMBOLS, [60, 45, 20, 5, 4, 1]))
    bars = [
        (symbol, _date_at_offset(n), *make_bar_values())
        for symbol, count in bar_counts.items()
        for n in range(count)
    ]
    bars += [("halted", _date_at_offset(n), 0, 0, 0, 0, 0, 0.0) for n in range(21)]
    bars += [
        ("blank", _date_at_offset(0)),
        ("blank", _date_at_offset(1), None, None, None, None, None, math.nan),
    ]
    dates = [None, *map(_date_at_offset, range(-3, 80, 3))]
    updates = [
        (
            n,
            *_draw(random, [None, *SYMBOLS], dates),
            *make_bar_values(),
            random.choice(TIMES),
        )
        for n in range(120)
    ]
    return {"daily_bars": bars, "bar_updates": _with_duplicates(random, updates)}


def _generate_landed_files(random: Random) -> dict[str, list]:
    def make_field(column: str) -> str:
        if column in ("Date", "date"):
            text = _maybe_edge_case(
                random, str(_date_at_offset(random.randrange(58, 63))), "", *_BAD_DAYS
            )
        elif column in ("Symbol", "category", "product", "memo, long"):
            text = random.choice(
                SYMBOLS if column == "Symbol" else [*TEXTS, "cr\r\nlf"]
            )
        elif column == "Change":
            text = _maybe_edge_case(
                random, "-0.05", "", "3", "5e-05", "NaN", "1.", "5%", odds=0.3
            )
        else:
            default = random.choice(["", "-0", "007", "12", str(2**31 - 1)])
            text = _maybe_edge_case(
                random, default, str(2**31), *_BAD_INTEGERS, odds=0.04
            )
        return maybe_quote(text)

    def maybe_quote(text: str) -> str:
        should_quote = (
            any(character in text for character in ',"\n') or random.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def make_csv(columns: list[str]) -> str:
        variants = (
            random.sample(columns, len(columns)),
            columns[1:],
            columns[:-1],
            [*columns, "Note"],
        )
        header = _maybe_edge_case(
            random, columns, *variants, [name.upper() for name in columns], odds=0.3
        )
        lines = [",".join(map(maybe_quote, header))]
        for _ in range(random.randrange(6)):
            record = [make_field(name) for name in header]
            lines.append(
                ",".join(
                    _maybe_edge_case(
                        random, record, record[:3], record * 2, [], odds=0.2
                    )
                )
            )
        newline = random.choice(["\n", "\r\n"])
        text = (
            _maybe_edge_case(random, "", newline)
            + newline.join(lines)
            + random.choice(["", newline, newline * 2])
        )
        return random.choice(["", "\N{BYTE ORDER MARK}"]) + _maybe_edge_case(
            random, text, "", newline
        )

    columns_by_prefix = {
        "bars/": ["Symbol", "Date", "Open", "High", "Low", "Close", "Volume", "Change"],
        "sales/": ["date", "category", "product", "quantity", "price"],
        "": ["date", "memo, long", "Change"],
    }
    file_names = [
        "a.csv",
        "A.csv",
        "새 파일.csv",
        "a.csv/b",
        "../up.csv",
        "",
        "_x.gz",
        "%41",
        "n" * 300,
    ]
    file_events = []
    for n in range(110):
        prefix = random.choice(["bars/", "bars/", "sales/", "sales/", ""])
        file_name = random.choice([*file_names, *[f"{n}.csv"] * 9])
        file_events.append(
            (
                n,
                prefix + file_name,
                random.choice(TIMES),
                make_csv(columns_by_prefix[prefix]),
            )
        )
    return {"landed_files": _with_duplicates(random, file_events)}


def _generate_api_responses(random: Random) -> dict[str, list]:
    def make_text():
        return _maybe_edge_case(random, random.choice(TEXTS), None, ABSENT, odds=0.15)

    def make_integer():
        default = random.choice([1, 2, "3", "-4", "05", 2**31 - 1, -(2**31)])
        return _maybe_edge_case(
            random, default, None, ABSENT, "", 1.5, 2.0, True, [1], 2**31, odds=0.25
        )

    def make_date():
        return _maybe_edge_case(
            random, "2024-02-29", None, ABSENT, "", 20240229, *_BAD_DAYS, odds=0.2
        )

    def make_movie():
        return {
            "id": _maybe_edge_case(
                random, random.choice([*MOVIE_IDS, 77, 78]), None, ABSENT, "5", 5.0
            ),
            "title": _maybe_edge_case(random, make_text(), "😀" * 255, "x" * 256, 7),
            "original_title": _maybe_edge_case(random, make_text(), "x" * 256, False),
            "release_date": make_date(),
            "overview": _maybe_edge_case(random, make_text(), ["plot"]),
            "popularity": _maybe_edge_case(
                random, 1.0005, None, ABSENT, 3, 9999999.9995, "1", odds=0.3
            ),
            "vote_average": _maybe_edge_case(
                random, 7.95, None, ABSENT, -0.05, 1e-07, 99.95, odds=0.3
            ),
            "vote_count": _maybe_edge_case(
                random, 2**40, None, ABSENT, 1.5, 2**63, "n/a", odds=0.2
            ),
            "adult": _maybe_edge_case(
                random, True, None, ABSENT, False, 0, "true", odds=0.2
            ),
            "extra": {"id": [None]},
        }

    def make_genre():
        genre_id = _maybe_edge_case(
            random, random.randrange(9), None, ABSENT, "1", 1.0, odds=0.2
        )
        return {
            "id": genre_id,
            "name": _maybe_edge_case(random, make_text(), "가" * 50, "x" * 51),
        }

    def make_league():
        return {
            "idLeague": make_integer(),
            "strLeague": make_text(),
            "strSport": make_text(),
        }

    def make_match():
        keys = ("strTime", "strHomeTeam", "strAwayTeam", "strVenue", "strLeague")
        return {"dateEvent": make_date(), **{key: make_text() for key in keys}}

    def make_standing():
        stat_names = "Rank Points Played Win Draw Loss GoalsFor GoalsAgainst GoalDifference".split()
        return {
            "strTeam": make_text(),
            **{f"int{name}": make_integer() for name in stat_names},
        }

    def make_body(list_key: str, make_entry) -> str | None:
        entries = [
            _maybe_edge_case(
                random,
                {k: v for k, v in make_entry().items() if v is not ABSENT},
                None,
                5,
                {},
            )
            for _ in range(random.randrange(8))
        ]
        payload = _maybe_edge_case(
            random, {list_key: entries}, {}, {list_key: None}, {list_key: "none"}
        )
        json_options = {
            "ensure_ascii": random.random() < 0.5,
            "indent": _maybe_edge_case(random, None, 1),
        }
        valid_json = json.dumps(payload, **json_options)
        return _maybe_edge_case(
            random,
            valid_json,
            None,
            "",
            "null",
            "<html>",
            valid_json[:-1],
            valid_json + "}",
            f"[{valid_json}]",
        )

    endpoints = {
        "movie_page": ("results", make_movie),
        "movie_detail": ("genres", make_genre),
        "genre_list": ("genres", make_genre),
        "leagues": ("countries", make_league),
        "fixtures": ("events", make_match),
        "standings": ("table", make_standing),
    }
    rows = []
    for n, endpoint in enumerate([*endpoints] * 30):
        request_fields = _draw(
            random, [1, 2], [None, 77, *MOVIE_IDS], [None, *range(7)], TIMES
        )
        rows.append(
            (
                n,
                endpoint,
                *request_fields,
                _maybe_edge_case(random, 200, 503, None),
                make_body(*endpoints[endpoint]),
            )
        )
    return {"api_responses": rows}


def _generate_warehouse_tables(random: Random) -> dict[str, list]:
    texts, timestamps = [None, *TEXTS], [None, *TIMES]
    view_pools = [*MOVIE_IDS, 77, *[11] * 6], [*USER_IDS, 88, 1, 1, 1], VIEW_DAYS

    def make_update(n: int) -> tuple:
        run_no = random.choice([1, 2, 5])
        required = (random.randrange(170, 260), *_draw(random, *view_pools))
        optional = _draw(
            random, RATINGS, [None, 1, 3], [None, TIMES[-1], *LATER_TIMES[:run_no]]
        )
        return (
            n,
            run_no,
            *(_maybe_edge_case(random, value, None, odds=0.04) for value in required),
            *optional,
        )

    movie_pools = (
        texts,
        [None, "2001-01-01"],
        texts,
        [None, 0, 1.001],
        RATINGS,
        [None, 3],
        [None, True],
    )
    age_groups = [None, "20s", "30s", "30S", "60+"]
    movie_genres = {_draw(random, [*MOVIE_IDS[2:], 77], range(10)) for _ in range(40)}
    return {
        "movies": [
            (movie_id, *_draw(random, TEXTS, *movie_pools, timestamps))
            for movie_id in MOVIE_IDS
        ],
        "genres": [(n, *_draw(random, TEXTS, timestamps)) for n in range(9)],
        "movie_genres": sorted(movie_genres),
        "viewers": [
            (user_id, *_draw(random, TEXTS, age_groups, texts, timestamps))
            for user_id in USER_IDS
        ],
        "view_logs": [
            (n, *_draw(random, *view_pools, RATINGS, [None, 1, 2, 3], timestamps))
            for n in range(200)
        ],
        "view_updates": _with_duplicates(random, [make_update(n) for n in range(150)]),
    }
