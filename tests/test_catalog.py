"""Tests for the warehouse catalog: cross-session visibility, upsert shuffles and crash recovery."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.plans.warehouse.models import MODELS
from tallymill.plans.warehouse.publishing import (
    publish_view_facts,
    warehouse_catalog_run,
)
from tallymill.sources import filesystem
from tallymill.sources.catalog import BucketedTable, Catalog
from tallymill.sources.schema import TableSpec, by_month
from tests.support import (
    assert_matches_reference_sql,
    list_data_files,
    get_physical_plan,
    read_report,
    collect_sorted_rows,
    stopping_at,
)

SPEC = TableSpec(
    "things", {"id": "bigint", "day": "date", "v": "string"}, ("id",), by_month("day")
)
JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
STORED_ROWS = [(1, JAN, "old"), (2, FEB, "old"), (3, FEB, "old"), (4, None, "old")]
CHANGED_ROWS = [(2, FEB, "new"), (4, MAR, "moved"), (5, MAR, "new")]
MERGED_ROWS = sorted([STORED_ROWS[0], STORED_ROWS[2], *CHANGED_ROWS])


@pytest.fixture
def things(spark):
    return lambda rows: spark.createDataFrame(rows, SPEC.ddl)


@pytest.fixture
def table(spark, things, tmp_path):
    bucketed_table = BucketedTable(Catalog(spark, str(tmp_path / "it's here")), SPEC)
    bucketed_table.create(things(STORED_ROWS), buckets=3)
    return bucketed_table


def read_via_sql(spark, table):
    return collect_sorted_rows(
        spark.newSession().sql(f"SELECT id, day, v FROM {table.name}")
    )


def test_models_are_visible_across_sessions_and_view_reflects_later_runs(
    spark, inputs, out
):
    inputs.add("movies", [(1, "Rated", None, None, None, 1, 8.0), (2, "Unrated")])
    inputs.add("viewers", [(5, "someone", "20s", "north")])
    inputs.add(
        "view_logs",
        [(1, 1, 5, "2025-01-31", 4, 1, "2025-12-01"), (2, 9, 9, "2025-01-01")],
    )
    inputs.add("view_updates", [(1, 1, 3, 1, 5, "2025-01-02", 5, 2, "2025-12-02")])
    warehouse_catalog_run(spark, inputs.path, out_dir=out, database="movies_and_more")

    def new_session():
        session = spark.newSession()
        session.sql("USE movies_and_more")
        return session

    table_types = {
        table.name: table.tableType for table in new_session().catalog.listTables()
    }
    assert table_types == {
        **dict.fromkeys(MODELS, "EXTERNAL"),
        "monthly_viewing": "VIEW",
    }
    counts = [
        new_session().sql(f"SELECT count(*) FROM {name}").first()[0] for name in MODELS
    ]
    assert counts == [2, 0, 0, 731, 1, 3, 2]
    assert collect_sorted_rows(new_session().sql("SELECT * FROM monthly_viewing")) == [
        (JAN, "north", "Excellent", 2, 9, 3),
        (JAN, None, None, 1, None, None),
    ]
    data_tests_df = spark.read.parquet(str(out / "reports/data_tests"))
    assert_matches_reference_sql(data_tests_df, "warehouse_data_tests", inputs.path)

    inputs.add(
        "view_updates", [(2, 2, 1, 2, None, "2025-02-02", None, 3, "2025-12-03")]
    )
    publish_view_facts(spark, inputs.path, out_dir=out, database="movies_and_more")
    view_df = new_session().sql("SELECT * FROM monthly_viewing")
    assert (FEB, None, "Poor", 1, None, 3) in collect_sorted_rows(view_df)
    assert_matches_reference_sql(view_df, "warehouse_catalog_run", inputs.path)

    fact_files = list_data_files(out / "catalog/fact_viewlog", ".parquet")
    rerun_df = warehouse_catalog_run(
        spark, inputs.path, out_dir=out, database="movies_and_more"
    )
    assert_matches_reference_sql(rerun_df, "warehouse_catalog_run", inputs.path)
    assert list_data_files(out / "catalog/fact_viewlog", ".parquet") == fact_files
    assert read_report(out, "published_facts")["runs"] == []

    spark.sql("DROP DATABASE movies_and_more CASCADE")
    for statement in (out / "catalog/definitions.sql").read_text().split(";\n")[:-1]:
        spark.newSession().sql(statement)
    assert_matches_reference_sql(
        new_session().table("monthly_viewing"), "warehouse_catalog_run", inputs.path
    )


def test_rerun_completes_interrupted_run_and_applies_later_runs(spark, odd_dir, out):
    with stopping_at(DataFrameWriter, "insertInto"):
        publish_view_facts(spark, odd_dir, out_dir=out)
    assert_matches_reference_sql(
        publish_view_facts(spark, odd_dir, out_dir=out), "publish_view_facts", odd_dir
    )


@pytest.mark.usefixtures("as_if_large")
def test_non_broadcast_upsert_does_not_shuffle_target_table(
    spark, table, things, tmp_path, monkeypatch
):
    original_save, plans = BucketedTable._save, []

    def capture_plan_and_save(self, df, *args):
        plans.append(get_physical_plan(df))
        original_save(self, df, *args)

    monkeypatch.setattr(BucketedTable, "_save", capture_plan_and_save)
    january_partition = tmp_path / "it's here/things/day_month=202501"
    files_before = list_data_files(january_partition, ".parquet")
    table.upsert(things(CHANGED_ROWS))

    target_scan = re.search(
        r"SortMergeJoin.*?LeftAnti(.*?)FileScan([^\n]*)", plans[0], re.DOTALL
    )
    assert (
        "Exchange" not in plans[0][: target_scan.end()]
        and "Bucketed: true" in target_scan[2]
    )
    assert read_via_sql(spark, table) == MERGED_ROWS
    assert (
        files_before and list_data_files(january_partition, ".parquet") == files_before
    )
    assert {path.name for path in january_partition.parents[1].iterdir()} == {
        "database",
        "things",
    }


@pytest.mark.parametrize("is_forgotten", [False, True])
@pytest.mark.parametrize("is_staged", [False, True])
def test_interrupted_upsert_is_atomic_even_if_catalog_entry_is_lost(
    spark, table, things, is_staged, is_forgotten
):
    crash_point = (
        (DataFrameWriter, "insertInto") if is_staged else (filesystem, "write_text")
    )
    with stopping_at(*crash_point):
        table.upsert(things(CHANGED_ROWS))
    if is_forgotten:
        spark.sql(f"DROP TABLE {table.name}")
    table.upsert(things([(3, JAN, "later")]))
    other_rows = [
        row for row in (MERGED_ROWS if is_staged else STORED_ROWS) if row[0] != 3
    ]
    assert read_via_sql(spark, table) == sorted([*other_rows, (3, JAN, "later")])


def test_rejects_database_with_mismatched_location_or_invalid_name(spark, out):
    for name, expected_error in {
        "default": "lies in",
        "a`; b": "takes letters",
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            Catalog(spark, str(out), name)
