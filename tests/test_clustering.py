"""Tests for the clustered activity log: data skipping and incident tracing over any time range."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from tallymill.operators.clustering import interleave_bits
from tallymill.plans.activity import incidents
from tallymill.plans.activity.incidents import (
    cluster_activity_log,
    events_between,
    trace_incident,
)
from tallymill.plans.activity.lookups import user_point_lookup
from tallymill.plans.activity.retention import activity_retention
from tests.support import (
    assert_matches_reference_sql,
    list_data_files,
    collect_sorted_rows,
)

NEW_YEAR = datetime(2025, 1, 1)
DAY = timedelta(days=1)
ROWS = 600_000


def rows_read(lookup):
    """Run the query and return the scan's output row count after Parquet data skipping."""
    lookup.collect()
    scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_z_order_interleaves_key_bits(spark):
    points_df = spark.createDataFrame([(0b1100, 0b1010), (4095, 0)], "x long, y long")
    assert collect_sorted_rows(points_df.select(interleave_bits(["x", "y"]))) == [
        (0b11100100,),
        (0xAAAAAA,),
    ]


def test_clustering_enables_data_skipping_by_both_day_and_user(spark, tmp_path, out):
    # User IDs are all even and non-uniformly distributed; one hot key has a third of the rows.
    spark.range(ROWS).selectExpr(
        "id AS log_id",
        "if(id % 3 = 0, 1234, 2 * bigint(pow(pmod(hash(id), 5000), 3))) AS user_id",
        "'view' AS action_name",
        "timestampadd(SECOND, pmod(xxhash64(id), 365 * 86400), TIMESTAMP_NTZ '2025') created_at",
    ).write.parquet(str(tmp_path / "user_logs.parquet"))
    assert cluster_activity_log(spark, str(tmp_path), out_dir=out).count() == ROWS

    clustered_df = spark.read.parquet(str(out / "clustered/user_logs.parquet"))
    for start in (NEW_YEAR + n * DAY for n in (3, 100, 314)):
        assert (
            0 < rows_read(events_between(clustered_df, start, start + DAY)) < ROWS / 6
        )
    for user_id in (2 * n**3 for n in (700, 2345, 4999)):
        lookups = (
            user_point_lookup(spark, out / "clustered", user_id=user_id + n)
            for n in (0, 1)
        )
        scanned_on_hit, scanned_on_miss = map(rows_read, lookups)
        assert 0 < scanned_on_hit < ROWS / 6 and scanned_on_miss == 0

    footers = list(map(pq.read_metadata, list_data_files(out, ".parquet")))
    assert max(footer.num_rows for footer in footers) < 0.3 * ROWS
    assert sum(footer.num_row_groups for footer in footers) > 100


@pytest.mark.parametrize("most_named", [0, 1_000])
def test_trace_incident_runs_standalone_for_any_time_range(
    spark, inputs, out, monkeypatch, most_named
):
    monkeypatch.setattr(incidents, "MOST_NAMED_USERS", most_named)
    random, hour = Random(4), timedelta(hours=1)
    times = [None, *(NEW_YEAR + n * hour for n in range(20, 30))]
    log_rows = [
        (n, n % 40, random.choice(["a", None]), random.choice(times))
        for n in range(150)
    ]
    inputs.add("user_logs", log_rows)
    cluster_activity_log(spark, inputs.path, out_dir=out)

    for start, end in [
        (times[3], times[6]),
        (times[1], times[5]),
        (times[2], times[2]),
    ]:
        expected = []
        for user_id in range(40):
            user_events = [
                (ts, n, action) for n, user, action, ts in log_rows if user == user_id
            ]
            sorted_events = [
                (n, action, ts)
                for ts, n, action in sorted(e for e in user_events if e[0])
            ]
            before = [
                (None,) * 3,
                *(event for event in sorted_events if event[2] < start),
            ]
            after = [
                *(event for event in sorted_events if event[2] >= end),
                (None,) * 3,
            ]
            if in_range_count := sum(start <= ts < end for *_, ts in sorted_events):
                expected.append(
                    (user_id, in_range_count, len(user_events), *before[-1], *after[0])
                )
        assert (
            collect_sorted_rows(trace_incident(spark, out, start=start, end=end))
            == expected
        )


def test_trace_requires_clustered_log_and_rerun_overwrites_it(spark, inputs, out):
    with pytest.raises(FileNotFoundError, match="cluster_activity_log"):
        trace_incident(spark, out)
    for log_id in (1, 2):
        inputs.add("user_logs", [(log_id, 2**63 - log_id, None, None)])
        clustered_df = cluster_activity_log(spark, inputs.path, out_dir=out)
        assert_matches_reference_sql(clustered_df, "cluster_activity_log", inputs.path)


def test_retention_weeks_start_on_monday_and_span_year_boundary(spark, inputs):
    sunday = "2024-12-29 23:59:59"
    monday = "2024-12-30"
    events = [
        (1, "view", sunday),
        (2, None, sunday),
        (1, "purchase", "2025-01-12 12:00"),
    ]
    events += [
        (1, "purchase", "2025-01-06"),
        (3, "Purchase", monday),
        (3, "view", "2025-01-05"),
    ]
    inputs.add(
        "user_logs",
        [(n, *event) for n, event in enumerate([*events, (4, "view", None)])],
    )
    cohorts = collect_sorted_rows(activity_retention(spark, inputs.path))
    assert [(str(week), *rest) for week, *rest in cohorts] == [
        ("2024-12-23", 0, 2, 2, 0, 100),
        ("2024-12-23", 2, 2, 1, 1, 50),
        ("2024-12-30", 0, 1, 1, 0, 100),
    ]
