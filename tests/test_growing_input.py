"""Many small files, and months too large for a task's memory, cost no more than their rows."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tripmill import jobs
from tripmill import schema as S
from tripmill.operators import clean as C
from tripmill.operators import quality as Q
from tripmill.plans import clean_job as J
from tripmill.plans import write as W
from tripmill.session import run_dir
from tripmill.streaming import incremental as INC


@pytest.fixture
def small_files(spark, small_dir, tmp_path):
    jobs.raw_trips(spark, small_dir).repartition(30).write.parquet(f"{tmp_path}/landed")
    return f"{tmp_path}/landed"


def batches(checkpoint) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits"))


def test_a_run_compares_all_new_files_with_the_table_at_once(spark, small_files, tmp_path):
    spark.sql(f"DROP TABLE IF EXISTS {J.CLEAN_DB}.clean_at_once")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {J.CLEAN_DB}")
    got = INC.clean_unseen(spark, small_files, f"{J.CLEAN_DB}.clean_at_once", f"{tmp_path}/clean", f"{tmp_path}/checkpoint")
    record = [c for c in S.CLEAN_COLUMNS if c != S.SOURCE_FILE]
    assert got.count() == J.default_rules(spark.read.parquet(small_files)).select(*record).distinct().count()
    assert batches(f"{tmp_path}/checkpoint") == 1


def test_small_files_share_a_batch(spark, small_files, tmp_path):
    INC.stream_daily_volume(spark, small_files, f"{tmp_path}/volume", f"{tmp_path}/checkpoint")
    assert batches(f"{tmp_path}/checkpoint") == 1


@pytest.mark.parametrize("grouped", [Q.duplicate_groups, C.deduplicate])
def test_rows_are_moved_before_they_are_grouped(spark, small_dir, grouped):
    plan = grouped(jobs.raw_trips(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_months_are_written_without_sorting(spark, small_dir, tmp_path, monkeypatch):
    seen, write = [], DataFrameWriter.save

    def save(self, path):
        clean.createOrReplaceTempView("clean_to_write")
        seen.append(spark.sql("EXPLAIN INSERT INTO clean_unsorted SELECT * FROM clean_to_write").first()[0])
        write(self, path)

    clean = J.default_rules(jobs.raw_trips(spark, small_dir)).select(*S.CLEAN_COLUMNS)
    spark.sql("DROP TABLE IF EXISTS clean_unsorted")
    clean.limit(0).write.partitionBy(*S.PARTITION_KEYS).option("path", f"{tmp_path}/empty").saveAsTable("clean_unsorted")
    monkeypatch.setattr(DataFrameWriter, "save", save)
    W.write_partitioned(clean, f"{tmp_path}/clean")
    assert len(seen) == 1 and "WriteFiles" in seen[0] and "Sort" not in seen[0]
    report = W.folder_report(spark, f"{tmp_path}/clean").collect()
    assert all(r.file_count == 1 for r in report) and sum(r.row_count for r in report) == clean.count()
