"""The cleaning job and the writers of the clean zone: rows written and read
back equal plain SQL over the landed tables, reruns replace instead of
doubling, and the file layout follows the chosen option."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tripmill import jobs
from tripmill import schema as S
from tripmill.operators import analytics as A
from tripmill.operators import clean as C
from tripmill.plans import clean_job as J
from tripmill.plans import write as W
from tripmill.session import run_dir
from tests.conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name", ["raw_to_clean", "write_table", "replay_months"])
def test_clean_table_equals_clean_rows(spark, sf_dir, con, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), con, C.CLEAN_ROWS_SQL)


def test_rejected_trips_equal_the_rows_the_rules_drop(spark, sf_dir, con):
    assert_same_rows(jobs.rejected_trips(spark, sf_dir), con, C.REJECTED_TRIPS_SQL)


def test_materialized_metric_equals_the_metric(spark, sf_dir, con):
    assert_same_rows(jobs.materialize_metric(spark, sf_dir), con, A.DAILY_TRIP_VOLUME_SQL)


def test_rerun_replaces_and_append_adds(spark, small_dir):
    raw = jobs.raw_trips(spark, small_dir)
    path = f"{run_dir(spark, 'rerun')}/clean"
    table = "clean_yellow_tripdata_rerun"
    first = J.raw_to_clean(spark, raw, path, table=table).count()
    assert J.raw_to_clean(spark, raw, path, table=table).count() == first
    assert J.raw_to_clean(spark, raw, path, table=table, mode="append").count() == 2 * first


def test_default_layout_is_one_file_per_month(spark, small_dir):
    report = jobs.write_partitioned(spark, small_dir)
    assert report.where(F.col("file_count") != 1).count() == 0


def test_balanced_layout_bounds_files_and_keeps_every_row(spark, small_dir):
    raw = jobs.raw_trips(spark, small_dir)
    path = f"{run_dir(spark, 'balanced')}/clean"
    got = J.raw_to_clean(spark, raw, path, table="clean_yellow_tripdata_balanced",
                         one_file_per_partition=False, max_records_per_file=40)
    expected = C.clean_rows(raw).select(*S.CLEAN_COLUMNS)
    assert got.count() == expected.count()
    assert got.select(*S.CLEAN_COLUMNS).exceptAll(expected).count() == 0
    report = W.folder_report(spark, path)
    assert report.where(F.col("max_file_rows") > 40).count() == 0
    assert report.where(F.col("file_count") > 1).count() > 0


def test_write_balanced_laws(spark, small_dir):
    report = jobs.write_balanced(spark, small_dir).collect()
    clean = jobs.clean_trips(spark, small_dir)
    per_month = {(r.pickup_year, r.pickup_month): r["count"]
                 for r in clean.groupBy(*S.PARTITION_KEYS).count().collect()}
    assert {(r.pickup_year, r.pickup_month): r.row_count for r in report} == per_month
    assert all(r.max_file_rows <= 50000 and r.file_count * 50000 >= r.row_count for r in report)


def test_replay_clears_a_listed_month_with_no_rows(spark, small_dir):
    raw, table, _ = jobs._clean_table(spark, small_dir, "replay_empty")
    before = spark.table(table).where("pickup_year != 2024 OR pickup_month != 3").count()
    J.replay_months(spark, raw.where(F.lit(False)), table, [(2024, 3)])
    after = spark.table(table)
    assert after.where("pickup_year = 2024 AND pickup_month = 3").count() == 0
    assert after.count() == before
