"""Replacing corrected files and merging small ones keep every other row of the clean table."""

from pyspark.sql import functions as F

from tripmill import jobs
from tripmill import schema as S
from tripmill.plans import clean_job as J
from tripmill.plans import maintain as M
from tripmill.session import run_dir
from tests.conftest import norm_rows


def rows(table):
    return norm_rows(table.select(*S.CLEAN_COLUMNS).collect())


def test_a_corrected_file_leaves_no_old_row(spark, small_dir):
    raw = jobs.raw_trips(spark, small_dir)
    file = raw.where(F.col(S.SOURCE_FILE).contains("2024-12")).select(S.SOURCE_FILE).distinct()
    # Made up for the test: the first upload was a month late, so it alone reaches 2025.
    late = F.col(S.SOURCE_FILE).contains("2024-12")
    first = raw.withColumns({c: F.when(late, F.col(c) + F.expr("INTERVAL 31 DAYS")).otherwise(F.col(c))
                             for c in (S.PICKUP, S.DROPOFF)})
    path = f"{run_dir(spark, 'corrected')}/clean"
    J.raw_to_clean(spark, first, path, table="clean_corrected")
    want = rows(J.default_rules(raw))
    for _ in range(2):
        assert rows(M.replace_files(spark, f"{J.CLEAN_DB}.clean_corrected", raw, file)) == want


def test_compaction_keeps_rows_and_bounds_files(spark, small_dir):
    raw = jobs.raw_trips(spark, small_dir)
    path, name = f"{run_dir(spark, 'compact')}/clean", f"{J.CLEAN_DB}.clean_compact"
    J.raw_to_clean(spark, raw.where("vendorid = 1"), path, table="clean_compact")
    J.raw_to_clean(spark, raw.where("vendorid <> 1"), path, table="clean_compact", mode="append")
    before = rows(spark.table(name))
    for bound in (1_000_000, 40):
        for r in M.compact_table(spark, name, bound).collect():
            assert r.max_file_rows <= bound
            assert r.file_count == 1 if r.row_count <= bound else r.file_count <= -(-2 * r.row_count // bound)
        assert rows(spark.table(name)) == before
        files = set(spark.table(name).inputFiles())
        M.compact_table(spark, name, bound)
        assert set(spark.table(name).inputFiles()) == files
