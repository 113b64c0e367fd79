"""Each job that has reference SQL returns the same rows as DuckDB over the
same landed tables."""

from __future__ import annotations

import pytest

from tripmill import jobs
from tripmill.operators import analytics as A
from tripmill.operators import clean as C
from tripmill.operators import feeds as FD
from tripmill.operators import quality as Q
from tripmill.plans import catalog as CAT
from tripmill.plans import clean_job as J
from tripmill.plans import maintain as M
from tripmill.sources import raw as R
from tests.conftest import assert_same_rows, duck

CASES = {
    "row_count": Q.ROW_COUNT_SQL,
    "time_range": Q.TIME_RANGE_SQL,
    "violation_counts": Q.VIOLATION_COUNTS_SQL,
    "table_profile": Q.TABLE_PROFILE_SQL,
    "raw_sanity_checks": Q.RAW_SANITY_CHECKS_SQL,
    "null_counts": Q.NULL_COUNTS_SQL,
    "month_window_counts": Q.MONTH_WINDOW_COUNTS_SQL,
    "late_rows_by_file": Q.LATE_ROWS_BY_FILE_SQL,
    "duplicate_groups": Q.DUPLICATE_GROUPS_SQL,
    "rejects_by_file": Q.REJECTS_BY_FILE_SQL,
    "impossible_speeds": Q.IMPOSSIBLE_SPEEDS_SQL,
    "deduplicate": C.DEDUPLICATE_SQL,
    "project_columns": C.PROJECT_COLUMNS_SQL,
    "drop_missing": C.DROP_MISSING_SQL,
    "keep_positive": C.KEEP_POSITIVE_SQL,
    "keep_ordered": C.KEEP_ORDERED_SQL,
    "keep_years": C.KEEP_YEARS_SQL,
    "keep_month_window": C.KEEP_MONTH_WINDOW_SQL,
    "enforce_types": C.ENFORCE_TYPES_SQL,
    "repair_values": C.REPAIR_VALUES_SQL,
    "enrich_trips": C.ENRICH_TRIPS_SQL,
    "top_zones_by_revenue": A.TOP_ZONES_BY_REVENUE_SQL,
    "top_zones_named": A.TOP_ZONES_NAMED_SQL,
    "revenue_by_borough": A.REVENUE_BY_BOROUGH_SQL,
    "tip_patterns": A.TIP_PATTERNS_SQL,
    "revenue_by_payment_type": A.REVENUE_BY_PAYMENT_TYPE_SQL,
    "daily_trip_volume": A.DAILY_TRIP_VOLUME_SQL,
    "week_over_week": A.WEEK_OVER_WEEK_SQL,
    "year_over_year": A.YEAR_OVER_YEAR_SQL,
    "top_routes_by_fare": A.TOP_ROUTES_BY_FARE_SQL,
    "feed_outages": FD.FEED_OUTAGES_SQL,
    "rideshare_vs_taxi": FD.RIDESHARE_VS_TAXI_SQL,
    "merge_trip_feeds": FD.MERGE_FEEDS_SQL,
    "revised_figures": M.REVISED_FIGURES_SQL,
    "publish_checked_files": M.PUBLISH_CHECKED_FILES_SQL,
    "reconcile_counts": Q.RECONCILE_COUNTS_SQL,
    "reconcile_by_partition": Q.RECONCILE_BY_PARTITION_SQL,
    "scan_partitions": R.SCAN_PARTITIONS_SQL,
    "union_drifted_batches": R.UNION_DRIFTED_BATCHES_SQL,
    "raw_to_clean_strict": J.RAW_TO_CLEAN_STRICT_SQL,
    "clean_all_batches": J.CLEAN_ALL_BATCHES_SQL,
    "discover_partitions": CAT.DISCOVER_PARTITIONS_SQL,
}


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, con, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), con, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    """The same comparison over the small tables full of NULLs, repeated rows
    and repeated keys."""
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_con, CASES[name])
