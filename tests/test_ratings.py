"""Test the rating model against a closed-form solution and its predictions on held-out ratings."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tallymill.plans.ratings import shortlists
from tallymill.plans.ratings.effects import estimate_effects, summarize_history
from tallymill.plans.ratings.estimates import adjusted_movie_ratings, rating_prediction
from tallymill.plans.ratings.recommendations import movie_recommendations
from tallymill.plans.ratings.shortlists import recommend_top_unwatched
from tallymill.plans.ratings.tastes import fit_als
from tallymill.sources.scratch import Snapshot
from tests.support import (
    InputFolder,
    assert_same_rows,
    get_physical_plan,
    read_report,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)


def assert_matches_exact_solution(spark, data_dir):
    query = "SELECT movie_id, user_id, rating::DOUBLE FROM view_logs WHERE rating IS NOT NULL"
    movie_ids, user_ids, ratings = map(
        np.array, zip(*run_sql(query, data_dir).fetchall())
    )
    movies, movie_idx, counts = np.unique(
        movie_ids, return_inverse=True, return_counts=True
    )
    user_idx = np.unique(user_ids, return_inverse=True)[1] + len(movies)
    matrix = 10 * np.eye(user_idx.max() + 1)
    rhs = np.zeros(user_idx.max() + 1)
    for row_idx in (movie_idx, user_idx):
        np.add.at(rhs, row_idx, ratings - ratings.mean())
        for col_idx in (movie_idx, user_idx):
            np.add.at(matrix, (row_idx, col_idx), 1)
    solution = ratings.mean() + np.linalg.solve(matrix, rhs)[: len(movies)]

    actual = collect_sorted_rows(adjusted_movie_ratings(spark, data_dir))
    assert [row[:2] for row in actual] == list(zip(movies, counts))
    assert [row[2] for row in actual] == pytest.approx(solution, rel=0, abs=1e-8)


def test_adjusted_ratings_on_sample_data(spark):
    assert_matches_exact_solution(spark, sample_dir("sf0.01"))


@pytest.mark.usefixtures("as_if_large")
def test_adjusted_ratings_on_edge_case_data_with_skewed_keys(spark, odd_dir):
    assert_matches_exact_solution(spark, odd_dir)


def test_adjusted_ratings_when_repeated_pairs_make_effects_nearly_collinear(
    spark, inputs
):
    ratings = [(1, 1, 9.0)] * 3_000 + [(2, 2, 2.0)] * 1_000 + [(1, 2, 5.0), (3, 3, 1.0)]
    views = [
        (n, movie, user, "2025-01-01", rating)
        for n, (movie, user, rating) in enumerate(ratings)
    ]
    inputs.add("view_logs", views)
    assert_matches_exact_solution(spark, inputs.path)


def test_no_ratings_yields_no_adjustments_and_midpoint_prediction(spark, inputs):
    inputs.add("view_logs", [(1, 1, 1, "2025-10-01")])
    assert adjusted_movie_ratings(spark, inputs.path).isEmpty()
    assert collect_sorted_rows(rating_prediction(spark, inputs.path)) == [
        (1, 1, 1, 5.5)
    ]


def test_predictions_beat_mean_baseline_on_held_out_ratings(spark, out):
    data_dir = sample_dir("sf0.01")
    result_df = rating_prediction(spark, data_dir, out_dir=out)
    predicted = dict(collect_sorted_rows(result_df, "view_id", "predicted_rating"))
    query = """
        SELECT view_id, rating::DOUBLE, avg(rating) FILTER (view_date < '2025-10-01') OVER ()
        FROM view_logs QUALIFY view_date >= '2025-10-01'
    """
    held_out = run_sql(query, data_dir).fetchall()
    assert sorted(predicted) == sorted(view_id for view_id, *_ in held_out)
    assert all(1 <= rating <= 10 for rating in predicted.values())

    errors = [
        (predicted[n] - rating, mean - rating) for n, rating, mean in held_out if rating
    ]
    rmse, baseline_rmse = np.sqrt(np.mean(np.square(errors), axis=0))
    assert rmse < 0.7 * baseline_rmse
    assert read_report(out, "rating_prediction") == pytest.approx(
        {"held_out_ratings": len(errors), "rmse": rmse, "baseline_rmse": baseline_rmse}
    )


def test_held_out_ratings_do_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(held_out_rating):
        folder = InputFolder(tmp_path / str(held_out_rating))
        train_rows = [(n, n % 3, n % 4, "2025-09-30", 1.0 + n % 10) for n in range(30)]
        held_out_rows = [
            (100 + n, n % 5, n % 7, "2025-10-01", held_out_rating) for n in range(35)
        ]
        folder.add("view_logs", train_rows + held_out_rows)
        return collect_sorted_rows(rating_prediction(spark, folder.path))

    assert_same_rows(get_predictions(10.0), get_predictions(None))


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(shortlists, "LONGEST_SHORTLIST", 64)
    rng = Random(7)

    def sample_factors():
        return (
            [round(rng.gauss(0, 4)) / 8 for _ in range(3)]
            if rng.random() < 0.9
            else None
        )

    user_factors = {user: sample_factors() for user in range(200)}
    movies = {n: (rng.randint(-4, 4) / 2, sample_factors()) for n in range(-150, 150)}
    watched = {
        user: rng.sample(list(movies), rng.choice([0, 3, 20, 297]))
        for user in user_factors
    }

    def get_top_five(user):
        user_vector = user_factors[user] or [0] * 3
        scores = {
            n: effect + np.dot(movie_vector or [0] * 3, user_vector)
            for n, (effect, movie_vector) in movies.items()
        }
        return sorted(set(movies) - set(watched[user]), key=lambda n: (-scores[n], n))[
            :5
        ]

    for user in range(0, 200, 4):
        watched[user] += get_top_five(user)[:3]
    recs_df = recommend_top_unwatched(
        spark.createDataFrame(
            list(user_factors.items()), "user_id long, taste array<double>"
        ),
        spark.createDataFrame(
            [(n, *movies[n]) for n in movies],
            "movie_id long, movie_effect double, traits array<double>",
        ),
        spark.createDataFrame(
            [(m, u) for u in watched for m in watched[u]], "movie_id long, user_id long"
        ),
        count=5,
    )
    assert collect_sorted_rows(recs_df, "user_id", "place", "movie_id") == [
        (user, *rec) for user in watched for rec in enumerate(get_top_five(user), 1)
    ]


def test_recommendations_match_preferences_of_two_user_segments(spark, inputs):
    rng = Random(11)
    views = [
        (movie, user) for user in range(120) for movie in rng.sample(range(60), 16)
    ]
    inputs.add("movies", [(n, f"Movie {n}") for n in range(60)])
    inputs.add("viewers", [(n, "someone") for n in range(120)])
    inputs.add(
        "view_logs",
        [
            (n, m, u, "2025-01-01", 9.0 if m % 2 == u % 2 else 3.0)
            for n, (m, u) in enumerate(views)
        ],
    )
    recs = movie_recommendations(spark, inputs.path).collect()
    assert len(recs) == 120 * 5
    assert np.mean([rec.movie_id % 2 == rec.user_id % 2 for rec in recs]) > 0.95


def assert_recommends_unseen_known_movies(spark, data_dir, out_dir=None):
    query = """
        SELECT user_id, list(movie_id)
        FROM viewers CROSS JOIN movies ANTI JOIN view_logs USING (user_id, movie_id) GROUP BY 1
    """
    unseen_by_user = dict(run_sql(query, data_dir).fetchall())
    recs_by_user = defaultdict(list)
    for user_id, *rec in collect_sorted_rows(
        movie_recommendations(spark, data_dir, out_dir=out_dir)
    ):
        recs_by_user[user_id].append(rec)
    assert set(recs_by_user) == set(unseen_by_user)
    for user_id, recs in recs_by_user.items():
        ranks, movie_ids, _, ratings = zip(*recs)
        assert ranks == tuple(range(1, min(len(unseen_by_user[user_id]), 5) + 1))
        assert len(set(movie_ids).intersection(unseen_by_user[user_id])) == len(ranks)
        assert list(ratings) == sorted(ratings, reverse=True)
        assert 1 <= ratings[-1] <= ratings[0] <= 10
    return recs_by_user


def test_personalized_model_beats_global_ranking_on_held_out_ratings(spark, out):
    recs_by_user = assert_recommends_unseen_known_movies(
        spark, sample_dir("sf0.01"), out
    )
    assert (
        len({tuple(rec[1] for rec in recs) for recs in recs_by_user.values()})
        > len(recs_by_user) / 4
    )
    metrics = read_report(out, "movie_recommendations")
    assert metrics["personal_rmse"] < 0.97 * metrics["common_rmse"]
    assert metrics["personal_top_rating"] > metrics["common_top_rating"]


def test_recommendations_do_not_depend_on_broadcasts_or_partitions(
    request, spark, configure, odd_dir
):
    baseline_recs = assert_recommends_unseen_known_movies(spark, odd_dir)
    request.getfixturevalue("as_if_large")
    configure("spark.sql.shuffle.partitions", "3")
    expected = [
        (user_id, *rec) for user_id, recs in baseline_recs.items() for rec in recs
    ]
    assert_same_rows(
        collect_sorted_rows(movie_recommendations(spark, odd_dir)), expected
    )


@pytest.mark.parametrize(("movie_count", "rating"), [(0, None), (7, None), (7, 8.0)])
def test_recommendations_handle_cold_start(spark, inputs, movie_count, rating):
    inputs.add("movies", [(n, "Same title") for n in range(movie_count)])
    inputs.add("viewers", [(1, "watcher"), (2, "newcomer")])
    inputs.add("view_logs", [(1, 0, 1, "2025-01-01", rating)])
    assert_recommends_unseen_known_movies(spark, inputs.path)


def test_no_effects_or_factors_are_broadcast(spark, monkeypatch):
    def capture_plan_and_write(snapshot, df):
        plans.append(get_physical_plan(df))
        original_write(snapshot, df)

    plans, original_write = [], Snapshot._write
    monkeypatch.setattr(Snapshot, "_write", capture_plan_and_write)
    views_df = spark.range(200).selectExpr(
        "id % 13 movie_id", "id % 17 user_id", "id % 9 rating"
    )
    history = summarize_history(views_df)
    with_effects_df = estimate_effects(history).attach(history.rated)
    residuals_df = with_effects_df.selectExpr(
        "*", "excess - movie_effect - viewer_effect surprise"
    )
    factors_snapshot = Snapshot(
        fit_als(residuals_df, sweeps=2).attach(history.rated), "attached"
    )
    assert factors_snapshot.rows.dropna().count() == 200
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
