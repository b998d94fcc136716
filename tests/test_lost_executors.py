"""Test that jobs produce the same results after losing cached or shuffle data on executors."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.jobs import all_jobs
from tests.support import assert_matches_reference_sql, simulate_executor_loss


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    ["load_viewers", "indicator_refresh", "movie_insert_ignore", "stream_daily_sales"],
)
def test_job_recovers_from_executor_loss_before_each_write(
    spark, odd_dir, monkeypatch, name
):
    original_save = DataFrameWriter.save
    save_calls = []

    def save_after_executor_loss(writer, *args, **kwargs):
        simulate_executor_loss(spark)
        save_calls.append(args)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_after_executor_loss)
    assert_matches_reference_sql(all_jobs()[name](spark, odd_dir), name, odd_dir)
    assert save_calls
