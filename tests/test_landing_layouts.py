"""Raw files in several feed folders, across the schema change, and writes that
must not lose rows."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tripmill.operators import clean as C
from tripmill.plans import catalog as CAT
from tripmill.plans import clean_job as J
from tripmill.plans import maintain as M
from tripmill.plans import write as W
from tripmill.sources import raw as R
from tripmill.streaming import incremental as INC


def land(rows, folder, name):
    """Write rows as one file of the given name; returns its path."""
    made = f"{folder}/{name}-parts"
    rows.coalesce(1).write.parquet(made)
    part = next(f for f in os.listdir(made) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.link(f"{made}/{part}", f"{folder}/{name}")
    return f"{folder}/{name}"


@pytest.fixture()
def feeds(spark, small_dir, tmp_path):
    """Two feed folders that hold the same months, one of them also a 2025 file."""
    trips = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    later = spark.read.parquet(f"{small_dir}/yellow_trips_2025.parquet")
    root, total = tmp_path / "raw" / "yellow_tripdata", 0
    for feed in ("f000", "f001"):
        for month in ("2024-01", "2024-02"):
            rows = trips.filter(F.col("source_file").contains(month))
            total += rows.count()
            os.makedirs(root / feed, exist_ok=True)
            os.link(land(rows, str(tmp_path / feed), f"yellow_tripdata_{month}.parquet"), root / feed / f"yellow_tripdata_{month}.parquet")
    return str(root), total, later


def test_every_feed_folder_is_read(spark, feeds):
    root, total, _ = feeds
    assert R.scan_parquet(spark, root).count() == total
    assert R.scan_months(spark, root, ["2024-01", "2024-02"]).count() == total
    CAT.create_database(spark, "layout_raw", "test")
    assert spark.table(CAT.register_table(spark, root, "layout_raw")).count() == total


def test_one_folder_spans_the_schema_change(spark, feeds, tmp_path):
    root, total, later = feeds
    january = later.filter(F.col("source_file").contains("2025-01"))
    os.link(land(january, str(tmp_path / "new"), "yellow_tripdata_2025-01.parquet"), f"{root}/f001/yellow_tripdata_2025-01.parquet")
    both = R.scan_parquet(spark, root)
    assert both.count() == total + january.count()
    assert both.filter("cbd_congestion_fee is not null").count() == january.filter("cbd_congestion_fee is not null").count()
    assert R.scan_months(spark, root, ["2024-02", "2025-01"]).groupBy("source_month").count().count() == 2


def test_stream_reads_files_with_old_times(spark, feeds, tmp_path):
    root, total, _ = feeds
    late = f"{root}/f001/yellow_tripdata_2024-02.parquet"
    held = str(tmp_path / "held.parquet")
    os.rename(late, held)
    clean = lambda: INC.clean_incremental(spark, root, str(tmp_path / "clean"), str(tmp_path / "checkpoint")).count()
    first = clean()
    month_ago = time.time() - 30 * 86400
    os.utime(held, (month_ago, month_ago))
    os.rename(held, late)
    second = clean()
    assert second > first and clean() == second


def land_january(later, tmp_path, root):
    """Land a file of the newer schema; returns its rows."""
    january = later.filter(F.col("source_file").contains("2025-01"))
    os.link(land(january, str(tmp_path / "new"), "yellow_tripdata_2025-01.parquet"), f"{root}/f001/yellow_tripdata_2025-01.parquet")
    return january


def test_stream_carries_on_across_the_schema_change(spark, feeds, tmp_path):
    root, _, later = feeds
    clean = lambda: INC.clean_across_schemas(spark, root, str(tmp_path / "clean"), str(tmp_path / "checkpoint"))
    first = clean().count()
    january = land_january(later, tmp_path, root)
    month_ago = time.time() - 30 * 86400
    os.utime(f"{root}/f001/yellow_tripdata_2025-01.parquet", (month_ago, month_ago))
    new = C.clean_rows(january)
    assert clean().count() == clean().count() == first + new.count()
    fees = lambda rows: rows.agg(F.count("cbd_congestion_fee")).first()[0]
    assert fees(clean()) == fees(new) > 0


def test_stream_of_empty_objects_writes_no_rows(spark, tmp_path):
    os.makedirs(tmp_path / "raw")
    (tmp_path / "raw" / "yellow_tripdata_2023-07.parquet").touch()
    assert INC.clean_across_schemas(spark, str(tmp_path / "raw"), str(tmp_path / "clean"), str(tmp_path / "checkpoint")).count() == 0


def test_followed_table_gains_landed_files(spark, feeds, tmp_path):
    root, total, later = feeds
    CAT.create_database(spark, "layout_raw", "test")
    name = CAT.register_path(spark, root, "layout_raw.followed")
    earlier = M.rows_by_file(spark, name, str(tmp_path / "first"))
    january = land_january(later, tmp_path, root)
    report = M.follow_raw_folder(spark, name, earlier).collect()
    assert sum(r.rows_before for r in report) == total
    assert {r.rows_after for r in report if r.rows_before == 0} == {january.count()}
    assert spark.table(name).count() == total + january.count()
    again = M.follow_raw_folder(spark, name, M.rows_by_file(spark, name, str(tmp_path / "second"))).collect()
    assert all(r.rows_before == r.rows_after for r in again) and len(again) == len(report)


def test_update_without_new_files_rewrites_nothing(spark, feeds, tmp_path):
    root, _, later = feeds
    J.raw_to_analytics(spark, root, str(tmp_path / "lake"))
    land_january(later, tmp_path, root)
    first = {r.table_name: r for r in M.update_analytics(spark, root, str(tmp_path / "lake")).collect()}
    assert first[J.CLEAN_TABLE].rows_after > first[J.CLEAN_TABLE].rows_before
    names = [f"{J.CLEAN_DB}.{J.CLEAN_TABLE}", *(f"{J.ANALYTICS_DB}.{m}" for m in J.METRICS)]
    files = lambda: [sorted(spark.table(n).inputFiles()) for n in names]
    stored = files()
    second = M.update_analytics(spark, root, str(tmp_path / "lake")).collect()
    assert all(r.rows_before == r.rows_after for r in second) and files() == stored


def test_update_after_a_failed_run_adds_no_row_twice(spark, feeds, tmp_path, monkeypatch):
    root, _, later = feeds
    lake = str(tmp_path / "lake")
    J.raw_to_analytics(spark, root, lake)
    land_january(later, tmp_path, root)
    with monkeypatch.context() as m:
        m.setattr(J, "record_files", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            M.update_analytics(spark, root, lake)
    updated = {r.table_name: r.rows_after for r in M.update_analytics(spark, root, lake).collect()}
    raw = R.scan_parquet(spark, root)
    assert updated[J.CLEAN_TABLE] == C.clean_rows(raw).count()
    assert updated["daily_trip_volume"] == C.clean_rows(raw).select(F.to_date("tpep_pickup_datetime")).distinct().count()


def test_append_keeps_files_without_a_catalog_entry(spark, small_dir, tmp_path):
    trips = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    part = lambda month: trips.filter(F.col("source_file").contains(month))
    save = lambda month: J.raw_to_clean(spark, part(month), str(tmp_path / "clean"), "layout_clean", "trips", mode="append").count()
    first = save("2024-01")
    spark.sql("DROP TABLE layout_clean.trips")
    assert save("2024-02") > first


def test_failed_replace_keeps_the_old_rows(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS layout_clean")
    W.replace_table(spark, spark.range(5), "layout_clean", "numbers", str(tmp_path / "numbers"))
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        W.replace_table(spark, broken, "layout_clean", "numbers", str(tmp_path / "numbers"))
    assert spark.table("layout_clean.numbers").count() == 5
