"""Test report jobs on a small synthetic dataset against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from math import nan, sqrt

import pytest

from tallymill.jobs import all_jobs
from tests.support import (
    BOM,
    InputFolder,
    assert_same_rows,
    response,
    collect_sorted_rows,
)

JOBS = all_jobs()

MON, TUE, WED, THU, FRI, SAT = (date(2025, 3, day) for day in range(3, 9))
MARCH = date(2025, 3, 1)
NOON = datetime(2025, 3, 3, 12)
HEADER = "Symbol,Date,Open,High,Low,Close,Volume"


def at(time_str):
    return datetime.fromisoformat(f"2025-03-03 {time_str}")


def team(name, rank, points):
    return {"strTeam": name, "intRank": rank, "intPoints": points}


INPUT_TABLES = {
    "shop_sales": [
        (1, MON, "toys", "kite", 10, 101, "2025-03-03"),
        (2, MON, "toys", "kite", 10, 101, "2025-03-13"),
        (3, TUE, "toys", "ball", 5, -10, "2025-03-04"),
        (4, WED, "toys", "ball", 1, 30, None),
        (5, MON, "Toys", "doll", None, 7, "2025-03-03"),
        (6, TUE, None, "lost", 2, 3, "2025-03-04"),
        (7, None, "", "huge", 100_000, 100_000, "2025-03-04"),
    ],
    "user_logs": [
        (2, 1234, "purchase", at("10:00:00")),
        (1, 1234, None, at("10:00:00")),
        (3, 1234, "purchase", at("10:00:00")),
        (4, 1234, "PURCHASE", at("10:30:00")),
        (5, 1234, "click ", at("11:00:01")),
        (6, 1234, "", None),
        (7, 2000, "login", at("23:50:00")),
        (8, 2000, "", "2025-03-04 00:10:00"),
        (9, 2001, "view", None),
    ],
    "daily_bars": [
        ("A", MON, 100, 105, 100, 100, 1_000, 0.05),
        ("A", TUE, None, 90, 110, 120, 0, 0.2),
        ("A", THU, 0, 50, None, 60, 5_000, nan),
        ("A", FRI, 70, 70, -1, None, None, -0.05),
        ("B", MON, 10, 10, 10, 10, 2, None),
        ("B", TUE, 10, 10, 10, 10, 2, nan),
        ("B", WED, 10, 10, 10, 10, 3, 0.01),
        ("B", THU, 10, 10, 10, 10, 3, 0.0),
    ],
    "bar_updates": [
        *[(1, "B", FRI, 1, 1, 1, 99, 1, 0.5, "2025-03-08")] * 2,
        (2, "B", FRI, 1, 1, 1, 5, 1, -0.05, "2025-03-08"),
        (3, "B", MON, 1, 1, 1, 20, 1, 0.0, "2025-03-09"),
        *[(4, None, FRI, 1, 1, 1, 1, 1, 0.0, "2025-03-09")] * 2,
        (5, "C", MON, 1, 1, 1, 7, 1, nan, "2025-03-09"),
    ],
    "landed_files": [
        *[
            (
                1,
                "bars/good.csv",
                NOON,
                f"{BOM}{HEADER}\r\n\r\nB,2025-03-07,,12,9,11,5,surplus",
            )
        ]
        * 2,
        (
            2,
            "bars/bad.csv",
            NOON,
            f"{HEADER}\nC,2025-03-07,1,1,1,1,1\nC,2025-02-30,1,1,1,1,1\n",
        ),
        (3, "bars/empty.csv", NOON, ""),
        (4, "misc/a.csv", NOON, 'i,"n,n",d,t,e\n-1,1,2024-02-29,1\n"2",2.5,," 2",\n'),
    ],
    "api_responses": [
        response(
            1,
            "standings",
            {"table": [team("N", "2", 3), team("S", 1, "x")]},
            league_id=4,
        ),
        response(
            2,
            "standings",
            {
                "table": [
                    team("N", 1, "6"),
                    team("N", 9, 9),
                    team("S", 2, 4),
                    team("W", 3, 0),
                ]
            },
            league_id=4,
        ),
        response(3, "standings", {"table": []}, league_id=4),
        response(
            4,
            "leagues",
            {"countries": [{"idLeague": "4", "strLeague": "Old", "strSport": "S"}]},
        ),
        response(
            5,
            "leagues",
            {"countries": [{"idLeague": 4, "strLeague": "New"}, {"idLeague": "x"}]},
        ),
        response(6, "leagues", {"countries": [{"idLeague": 5}]}, http_status=500),
        response(7, "leagues", '{"countries": [{"idLeague": 6}]} <html>'),
    ],
    "movies": [
        (1, "Twin", None, None, None, 5.0, 8.0),
        (2, "Twin", None, None, None, 5.0, None),
        (3, "Solo", None, None, None, None, 6.0),
    ],
    "genres": [(10, "Drama"), (11, "Drama")],
    "movie_genres": [(1, 10), (1, 11), (2, 99), (9, 10)],
    "viewers": [
        (1, "ann", "20s", "north"),
        (2, "bo", None, None),
        (3, "cy", "20s", "North"),
    ],
    "view_logs": [
        (1, 1, 1, SAT, 8.0, 2),
        (2, 1, 1, MON, None, None),
        (3, 2, 1, MON, 5.0, 2),
        (4, 1, 2, "2023-12-31", 2.0, 1),
        (5, 9, 7, MON, 10.0, 2),
    ],
    "view_updates": [(1, 1, None, 1), (1, 1, None, 1), (2, 1, 1, None, 1)],
}

# Maps each job name, optionally followed by the columns to compare, to its expected rows.
EXPECTED_RESULTS = {
    "category_sales": [("", 10**10, 1e10), ("Toys", 0, None), ("toys", 2_000, 500.0)],
    "weekday_sales": [
        ("Monday", 0, 2_020, 1_010.0),
        ("Tuesday", 1, -44, -22.0),
        ("Wednesday", 2, 30, 30.0),
    ],
    "date_category_sales": [
        (MON, "Toys", 0),
        (MON, "toys", 2_020),
        (TUE, "toys", -50),
        (WED, "toys", 30),
    ],
    "distinct_dates": [(MON,), (TUE,), (WED,)],
    "sales_describe column_name value_count min_value q1 q2 q3": [
        ("quantity", 6, 1.0, 2.75, 7.5, 10.0),
        ("price", 7, -10.0, 5.0, 30.0, 101.0),
    ],
    "sales_trend_spikes": [
        ("Toys", MON, 0, None, None, True),
        ("toys", MON, 2_020, None, None, True),
        ("toys", TUE, -50, None, None, False),
        ("toys", WED, 30, None, None, False),
    ],
    "sales_pivot_filled sale_date toys pets unlisted": [
        (MON, 2_020, 0, 0),
        (TUE, -50, 0, 0),
        (WED, 30, 0, 0),
    ],
    "monthly_discount_impact": [
        (MARCH, "toys", 4, 3, 2_000, Decimal("199.5"), Decimal("1800.5"))
    ],
    "late_sales_lines": [(0, 4, 966, False), (10, 1, 1_010, True), (None, 1, 30, None)],
    "repeated_sales_impact": [(MON, "toys", 1, 1_010, 2_020)],
    "user_range_counts": [(1234, 6), (2000, 2)],
    "recent_user_events place log_id": list(enumerate([5, 4, 1, 2, 3, 6], 1)),
    "recent_events_all_users place log_id event_count": [
        *((place, log_id, 6) for place, log_id in enumerate([5, 4, 1, 2, 3, 6], 1)),
        *[(1, 8, 2), (2, 7, 2), (1, 9, 1)],
    ],
    "check_accepted_actions": [("", 2), ("PURCHASE", 1), ("click ", 1)],
    "repeated_events": [(1234, "purchase", at("10:00:00"), 2, 1)],
    "activity_sessions": [
        (1234, 1, at("10:00:00"), at("10:30:00"), None, "PURCHASE", 4, 2),
        (1234, 2, at("11:00:01"), at("11:00:01"), "click ", "click ", 1, 0),
        (2000, 1, at("23:50:00"), datetime(2025, 3, 4, 0, 10), "login", "", 2, 0),
    ],
    "bar_rule_violations": [
        *(
            ("A", TUE, rule)
            for rule in ("high_below_low", "close_out_of_range", "volume_not_positive")
        ),
        ("A", THU, "close_out_of_range"),
        ("A", FRI, "negative_price"),
    ],
    "wide_range_bars": [("A", MON, 105, 100, 5.0)],
    "market_anomaly_days": [
        (MON, 2, 0, 1, 0, 0, 1),
        (TUE, 2, 1, 1, 0, 0, 0),
        (WED, 1, 0, 0, 0, 0, 0),
        (THU, 2, 1, 0, 0, 1, 0),
        (FRI, 1, 1, 0, 1, 0, 0),
    ],
    "monthly_bars": [
        ("A", MARCH, 4, 100, 105, -1, 60, 6_000),
        ("B", MARCH, 4, 10, 10, 10, 10, 10),
    ],
    "price_derived_query ma_5 volume_ma_5 price_range price_range_pct_open": [
        *[
            (100.0, 1_000.0, 5, 5.0),
            (110.0, 500.0, -20, None),
            (280 / 3, 2_000.0, None, None),
        ],
        (280 / 3, 2_000.0, 71, 7_100 / 70),
        *((10.0, volume, 0, 0.0) for volume in (2.0, 2.0, 7 / 3, 2.5)),
    ],
    "check_unique_bar_keys": [("B", FRI, 3)],
    "series_summary": [
        ("A", 4, MON, FRI, 105, -1, 2_000.0, "2,000", 5, 0),
        ("B", 4, MON, THU, 10, 10, 2.5, "2", 2, 1),
    ],
    "describe_bars column_name value_count q2": [
        *[("open_price", 7, 10.0), ("high_price", 8, 30.0), ("low_price", 7, 10.0)],
        *[("close_price", 7, 10.0), ("volume", 7, 3.0), ("change_rate", 5, 0.01)],
    ],
    "missing_trading_days": [("A", TUE, THU, 1)],
    "change_rate_mismatches": [("B", WED, 0.01, 0.0)],
    "stream_latest_indicators": [
        ("A", FRI, None, None, None, "fall"),
        ("B", FRI, 5, 11.0, None, "fall"),
        ("C", MON, 7, None, None, "none"),
    ],
    "stream_audit_log": [
        (1, "bars/good.csv", NOON, 1, 7, "success"),
        (2, "bars/bad.csv", NOON, 2, 7, "failed"),
        (3, "bars/empty.csv", NOON, 0, 0, "failed"),
    ],
    "stream_monthly_bars": [
        ("A", MARCH, 4, 100, 105, -1, 60, 6_000),
        ("B", MARCH, 5, 10, 12, 9, 11, 15),
    ],
    "csv_file_profile arrival_id row_count column_count": [
        (1, 2, 7),
        (2, 2, 7),
        (3, 0, 0),
        (4, 2, 5),
    ],
    "response_health endpoint state response_count entry_count": [
        *[("standings", "usable", 2, 6), ("standings", "empty", 1, 0)],
        *[
            ("leagues", "usable", 2, 3),
            ("leagues", "failed", 1, 0),
            ("leagues", "malformed", 1, 0),
        ],
    ],
    "football_leagues": [(4, "New", None)],
    "standings_movement": [
        (4, "N", 1, 6, 1, 3),
        (4, "S", 2, 4, -1, None),
        (4, "W", 3, 0, None, None),
    ],
    "view_history_union origin view_id": [
        *(("stored", view_id) for view_id in range(1, 6)),
        *(("update", view_id) for view_id in (1, None, None)),
    ],
    "movie_genre_names": [(1, 10, "Twin", "Drama"), (1, 11, "Twin", "Drama")],
    "avg_genres_per_movie": [(4, 3, 4 / 3)],
    "top_popular_movies place movie_id": [(1, 1), (2, 2), (3, 3)],
    "check_required_values column_name failures": [
        *[("view_id", 2), ("movie_id", 1), ("user_id", 2), ("view_date", 3)],
    ],
    "row_counts": [
        *[("movies", 3), ("genres", 2), ("movie_genres", 4)],
        *[("viewers", 3), ("view_logs", 5), ("calendar", 731)],
    ],
    "viewers_per_age_group": [("20s", 2), (None, 1)],
    "top_regions": [(1, "North", 1), (2, "north", 1), (3, None, 1)],
    "view_star_join view_id title username": [
        *[
            (1, "Twin", "ann"),
            (2, "Twin", "ann"),
            (3, "Twin", "ann"),
            (4, "Twin", "bo"),
        ],
    ],
    "rating_stats": [(5, 6.25, 2, 10)],
    "view_count_distribution": [(1, 1, 20.0), (2, 3, 60.0), (None, 1, 20.0)],
    "top_viewed_titles": [(1, "Twin", 4, 5.0)],
    "top_movies_per_region": [
        ("north", 1, 1, "Twin", 2, 8.0),
        ("north", 2, 2, "Twin", 1, 5.0),
    ],
    "genre_audience_mart": [
        (MARCH, genre_id, "20s", "Drama", 2, 3, 1, 8.0) for genre_id in (10, 11)
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = InputFolder(tmp_path_factory.mktemp("examples"))
    for table_name, rows in INPUT_TABLES.items():
        folder.add(table_name, rows)
    return folder.path


@pytest.mark.parametrize(
    "example", EXPECTED_RESULTS, ids=lambda example: example.split()[0]
)
def test_job_output_matches_expected_rows(spark, data_dir, example):
    job_name, *columns = example.split()
    assert_same_rows(
        collect_sorted_rows(JOBS[job_name](spark, data_dir), *columns),
        EXPECTED_RESULTS[example],
    )


@pytest.mark.parametrize(
    ("name", "condition", "expected"),
    [
        (
            "csv_column_types",
            "arrival_id > 2",
            [
                (4, 1, "i", "integer", 2, 0),
                (4, 2, "n,n", "number", 2, 0),
                (4, 3, "d", "date", 1, 1),
                (4, 4, "t", "text", 2, 0),
                (4, 5, "e", "empty", 0, 2),
            ],
        ),
        (
            "weekend_viewing",
            "quarter = 1",
            [(2024, 1, 26, 65, 0, 0), (2025, 1, 26, 64, 1, 3)],
        ),
        (
            "viewing_calendar",
            "is_weekend AND view_rows > 0",
            [(SAT, 2025, 3, 8, 1, 5, "Saturday", True, 1)],
        ),
        (
            "indicator_null_profile",
            "column_name IN ('change_rate', 'ma_5')",
            [("change_rate", 8, 3), ("ma_5", 8, 8)],
        ),
        (
            "describe_bars",
            "column_name = 'change_rate'",
            [("change_rate", 5, 0.042, sqrt(0.03628 / 4), -0.05, 0.0, 0.01, 0.05, 0.2)],
        ),
    ],
)
def test_filtered_job_output_matches_expected_rows(
    spark, data_dir, name, condition, expected
):
    assert_same_rows(
        collect_sorted_rows(JOBS[name](spark, data_dir).filter(condition)), expected
    )
