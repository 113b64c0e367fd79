"""Runnable jobs: each takes a session and the folder holding the landed tables
(``yellow_trips.parquet``, ``taxi_zones.parquet`` and so on) and returns its
result as a DataFrame. Jobs that write tables place them in a fresh folder under
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill import schema as S
from tripmill.operators import analytics as A
from tripmill.operators import clean as C
from tripmill.operators import feeds as FD
from tripmill.operators import quality as Q
from tripmill.plans import catalog as CAT
from tripmill.plans import clean_job as J
from tripmill.plans import maintain as M
from tripmill.plans import write as W
from tripmill.session import run_dir, table_path
from tripmill.sources import exports as X
from tripmill.sources import raw as R


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def raw_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "yellow_trips")


def clean_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw trips passing the default rules, with the clean derived columns."""
    return C.clean_rows(raw_trips(spark, sf_dir))


# ------------------------------------------------------------- quality checks
def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.row_count(raw_trips(spark, sf_dir))


def time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.time_range(raw_trips(spark, sf_dir))


def violation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.violation_counts(raw_trips(spark, sf_dir))


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.table_profile(raw_trips(spark, sf_dir))


def raw_sanity_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.raw_sanity_checks(raw_trips(spark, sf_dir))


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.null_counts(raw_trips(spark, sf_dir))


def month_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.month_window_counts(raw_trips(spark, sf_dir), "2024-01")


def late_rows_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.late_rows_by_file(raw_trips(spark, sf_dir))


def rejects_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.rejects_by_file(raw_trips(spark, sf_dir))


def impossible_speeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.impossible_speeds(raw_trips(spark, sf_dir))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.duplicate_groups(raw_trips(spark, sf_dir))


def deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.deduplicate(raw_trips(spark, sf_dir))


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.preview(raw_trips(spark, sf_dir), 10)


# ------------------------------------------------------------- row transforms
def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.project(raw_trips(spark, sf_dir))


def drop_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.drop_missing(raw_trips(spark, sf_dir))


def keep_positive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.keep_positive(raw_trips(spark, sf_dir))


def keep_ordered(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.keep_ordered(raw_trips(spark, sf_dir))


def keep_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.keep_years(raw_trips(spark, sf_dir))


def keep_month_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.keep_month_window(raw_trips(spark, sf_dir), "file")


def enforce_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.enforce_types(read_table(spark, sf_dir, "yellow_trips_2025"), S.RAW_SCHEMA)


def repair_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.repair_values(raw_trips(spark, sf_dir))


def enrich_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.enrich(raw_trips(spark, sf_dir))


# ------------------------------------------------------------- analytics
def top_zones_by_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.top_zones_by_revenue(clean_trips(spark, sf_dir), 10)


def top_zones_named(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.top_zones_named(clean_trips(spark, sf_dir), read_table(spark, sf_dir, "taxi_zones"), 10)


def revenue_by_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.revenue_by_borough(clean_trips(spark, sf_dir), read_table(spark, sf_dir, "taxi_zones"))


def revenue_by_payment_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.revenue_by_payment_type(clean_trips(spark, sf_dir))


def tip_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.tip_patterns(clean_trips(spark, sf_dir))


def daily_trip_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.daily_trip_volume(clean_trips(spark, sf_dir))


def week_over_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.week_over_week(clean_trips(spark, sf_dir))


def year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.year_over_year(clean_trips(spark, sf_dir))


def top_routes_by_fare(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.top_routes_by_fare(clean_trips(spark, sf_dir), 10, 1)


def fare_quantiles_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.fare_quantiles_by_month(clean_trips(spark, sf_dir))


def duration_quantiles_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.duration_quantiles_by_hour(clean_trips(spark, sf_dir))


def distinct_routes_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.distinct_routes_by_month(clean_trips(spark, sf_dir))


def feed_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return FD.feed_outages([raw_trips(spark, sf_dir), read_table(spark, sf_dir, "yellow_trips_2025")])


def rideshare_vs_taxi(spark: SparkSession, sf_dir: str) -> DataFrame:
    return FD.rideshare_vs_taxi([raw_trips(spark, sf_dir), read_table(spark, sf_dir, "yellow_trips_2025")],
                                read_table(spark, sf_dir, "rideshare_trips"))


# ------------------------------------------------------------- sources and catalog
def infer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CAT.schema_rows(spark, CAT.infer_schema(spark, table_path(sf_dir, "yellow_trips_2025")))


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    CAT.create_database(spark, J.RAW_DB, "Raw trip files, registered in place")
    name = CAT.register_path(spark, table_path(sf_dir, "yellow_trips"), f"{J.RAW_DB}.yellow_trips")
    return R.scan_table(spark, name)


def union_drifted_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.union_drifted_batches([raw_trips(spark, sf_dir), read_table(spark, sf_dir, "yellow_trips_2025")])


def file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.file_inventory(read_table(spark, sf_dir, "landed_files"),
                            [raw_trips(spark, sf_dir), read_table(spark, sf_dir, "yellow_trips_2025")])


def missing_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.missing_months(read_table(spark, sf_dir, "landed_files"))


# ------------------------------------------------------------- clean zone
def _clean_table(spark: SparkSession, sf_dir: str, job: str) -> tuple[DataFrame, str, str]:
    """Run the cleaning job into a fresh folder; return (raw, table name, root)."""
    root = run_dir(spark, job)
    raw = raw_trips(spark, sf_dir)
    J.raw_to_clean(spark, raw, f"{root}/clean/{J.CLEAN_TABLE}")
    return raw, f"{J.CLEAN_DB}.{J.CLEAN_TABLE}", root


def raw_to_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.table(_clean_table(spark, sf_dir, "raw_to_clean")[1])


def raw_to_clean_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_dir(spark, "raw_to_clean_strict")
    return J.raw_to_clean(spark, raw_trips(spark, sf_dir), f"{root}/clean/{J.CLEAN_TABLE}_strict",
                          table=f"{J.CLEAN_TABLE}_strict", rules=J.strict_rules)


def clean_all_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_dir(spark, "clean_all_batches")
    both = R.union_drifted_batches([raw_trips(spark, sf_dir), read_table(spark, sf_dir, "yellow_trips_2025")])
    return J.raw_to_clean(spark, both, f"{root}/clean/{J.CLEAN_TABLE}_all", table=f"{J.CLEAN_TABLE}_all")


def publish_checked_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    both = R.union_drifted_batches([raw_trips(spark, sf_dir), read_table(spark, sf_dir, "yellow_trips_2025")])
    return M.publish_checked_files(spark, read_table(spark, sf_dir, "landed_files"), both,
                                   run_dir(spark, "publish_checked_files"))


def rejected_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw, _, root = _clean_table(spark, sf_dir, "rejected_trips")
    return J.write_rejects(spark, raw, f"{root}/clean/rejected_yellow_tripdata")


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return J.clean_and_reconcile(spark, raw_trips(spark, sf_dir), f"{run_dir(spark, 'reconcile_counts')}/clean/{J.CLEAN_TABLE}")


def reconcile_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw, table, _ = _clean_table(spark, sf_dir, "reconcile_by_partition")
    return Q.reconcile_by_partition(raw, spark.table(table))


def cluster_clean_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clean table with each month in order of pickup zones; its rows and files by zone."""
    return M.cluster_table(spark, _clean_table(spark, sf_dir, "cluster_clean_table")[1])


def merge_trip_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Taxi and rideshare trips as one table."""
    taxi = R.union_drifted_batches([raw_trips(spark, sf_dir), read_table(spark, sf_dir, "yellow_trips_2025")])
    return J.merge_feeds(spark, taxi, read_table(spark, sf_dir, "rideshare_trips"), f"{run_dir(spark, 'merge_trip_feeds')}/clean/all_trips")


def revised_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zone revenues published before the files of 2025 landed and again afterwards."""
    root, newer = run_dir(spark, "revised_figures"), read_table(spark, sf_dir, "yellow_trips_2025")
    M.publish_figures(spark, J.default_rules(raw_trips(spark, sf_dir)), root, "2025-01", anew=True)
    both = R.union_drifted_batches([raw_trips(spark, sf_dir), newer])
    return M.publish_figures(spark, J.default_rules(both), root, "2025-01")


def describe_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CAT.describe_table(spark, _clean_table(spark, sf_dir, "describe_table")[1])


def discover_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, table, _ = _clean_table(spark, sf_dir, "discover_partitions")
    fresh = f"{J.CLEAN_DB}.{J.CLEAN_TABLE}_discovered"
    CAT.register_partitioned(spark, fresh, CAT.location_of(spark, table), spark.table(table).schema)
    return CAT.discover_partitions(spark, fresh)


def scan_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.scan_partitions(spark, _clean_table(spark, sf_dir, "scan_partitions")[1], [(2024, 1), (2023, 1)])


def replay_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw, table, _ = _clean_table(spark, sf_dir, "replay_months")
    return J.replay_months(spark, raw, table, [(2024, 1)])


def repartition_by(spark: SparkSession, sf_dir: str) -> DataFrame:
    return W.partition_placement(W.repartition_by(clean_trips(spark, sf_dir)))


def write_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'write_partitioned')}/clean"
    W.write_partitioned(clean_trips(spark, sf_dir), path)
    return W.folder_report(spark, path).select(*S.PARTITION_KEYS, "file_count", "row_count")


def write_balanced(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'write_balanced')}/clean"
    W.write_balanced(clean_trips(spark, sf_dir), path, max_records=50000)
    return W.folder_report(spark, path).select(*S.PARTITION_KEYS, "file_count", "max_file_rows", "row_count")


def write_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_dir(spark, "write_table")
    CAT.create_database(spark, J.CLEAN_DB, "Cleaned trips, partitioned by pickup year and month")
    name = f"{J.CLEAN_DB}.{J.CLEAN_TABLE}_written"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return W.write_table(spark, clean_trips(spark, sf_dir), J.CLEAN_DB, f"{J.CLEAN_TABLE}_written",
                         f"{root}/clean/{J.CLEAN_TABLE}")


def materialize_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_dir(spark, "materialize_metric")
    return W.materialize_metric(spark, A.daily_trip_volume(clean_trips(spark, sf_dir)), "daily_trip_volume", root)


# ------------------------------------------------------------- text exports
def csv_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "trip_csv_lines")


def json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "trip_json_lines")


def csv_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return X.csv_problems(X.csv_records(csv_lines(spark, sf_dir)))


def json_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return X.json_problems(X.json_objects(json_lines(spark, sf_dir)))


def infer_csv_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CAT.schema_rows(spark, X.infer_csv_schema(csv_lines(spark, sf_dir)))


def csv_to_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    return W.convert_export(spark, X.csv_records(csv_lines(spark, sf_dir)), X.csv_rows, X.csv_wrong_width,
                            run_dir(spark, "csv_to_parquet"))


def json_to_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    return W.convert_export(spark, X.json_objects(json_lines(spark, sf_dir)), X.json_rows, X.json_malformed,
                            run_dir(spark, "json_to_parquet"))


def backfill_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw, table, root = _clean_table(spark, sf_dir, "backfill_exports")
    exports = [W.convert_export(spark, X.csv_records(csv_lines(spark, sf_dir)), X.csv_rows, X.csv_wrong_width,
                                f"{root}/exports/csv"),
               W.convert_export(spark, X.json_objects(json_lines(spark, sf_dir)), X.json_rows, X.json_malformed,
                                f"{root}/exports/json")]
    return J.backfill_exports(spark, table, raw, exports)
