"""Tables stay whole while they are replaced, follow new schemas, and lose or repeat no row."""

import threading

import pytest
from pyspark.sql import functions as F

from tests.conftest import norm_rows
from tripmill import jobs
from tripmill import schema as S
from tripmill.plans import catalog as CAT
from tripmill.plans import clean_job as J
from tripmill.plans import maintain as M
from tripmill.plans import write as W
from tripmill.session import run_dir, settings


def test_readers_of_a_replaced_table_never_fail(spark, tmp_path):
    done, seen = threading.Event(), []

    def read():
        while not done.is_set():
            try:
                seen.append(spark.table("upkeep.numbers").agg(F.sum("n"), F.count("n")).first()[:])
            except Exception as error:
                seen.append(error)

    CAT.create_database(spark, "upkeep")
    save = lambda k: W.materialize_metric(spark, spark.range(100).select((F.col("id") * 0 + k).alias("n")), "numbers", str(tmp_path), "upkeep")
    save(1)
    reader = threading.Thread(target=read)
    reader.start()
    for k in (2, 3, 4):
        save(k)
    done.set()
    reader.join()
    assert len(seen) > 5 and set(seen) <= {(100 * k, 100) for k in (1, 2, 3, 4)}
    # The folder reads like the table: only the last version is left.
    assert spark.read.parquet(f"{tmp_path}/analytics/numbers").groupBy("n").count().collect() == [(4, 100)]


def test_many_files_are_registered_in_few_jobs(spark, tmp_path):
    folder, context = str(tmp_path / "many"), spark.sparkContext
    spark.range(400).selectExpr("id", "cast(id as int) n").repartition(400).write.parquet(f"{folder}/old")
    spark.range(40).selectExpr("id", "id / 2 n", "1 extra").repartition(40).write.parquet(f"{folder}/two")
    CAT.create_database(spark, "upkeep")
    context.setJobGroup("register", "register many files")
    CAT.register_path(spark, folder, "upkeep.many")
    context.setJobGroup("read", "read them")
    assert len(context.statusTracker().getJobIdsForGroup("register")) < 60
    assert dict(spark.table("upkeep.many").dtypes) == {"id": "bigint", "n": "double", "extra": "int"}
    assert spark.table("upkeep.many").agg(F.count("*"), F.count("extra"), F.sum("n")).first()[:] == (440, 40, 79800 + 390)


@pytest.mark.parametrize("wider", [False, True])
def test_new_columns_and_wider_values_reach_the_clean_table(spark, small_dir, wider):
    raw = jobs.raw_trips(spark, small_dir)
    path, table = f"{run_dir(spark, 'absorb')}/clean", f"{J.CLEAN_DB}.clean_absorbed"
    J.raw_to_clean(spark, raw, path, table="clean_absorbed")
    # Made up for the test: a file with a new column and, if wider, half passengers and a NaN.
    new = raw.where("vendorid = 1").limit(60).withColumns({S.SOURCE_FILE: F.lit("new"), "surcharge": F.lit(0.75)})
    if wider:
        count = F.when(F.col("pulocationid") % 2 == 0, F.lit(float("nan"))).otherwise(F.col("passenger_count") + 0.5)
        new = new.withColumn("passenger_count", count)
    new = spark.createDataFrame(new.collect(), new.schema)
    want = norm_rows(J.default_rules(raw.withColumn("surcharge", F.lit(None).cast("double")))
                     .unionByName(J.default_rules(new)).collect())
    for _ in range(2):  # repeating it changes nothing
        held = spark.table(table).drop(S.DURATION, *S.PARTITION_KEYS).schema
        batch = new.select(*[c for c in held.names if c in new.columns], *[c for c in new.columns if c not in held.names])
        M.absorb_rows(spark, table, batch, path)
        got = spark.table(table)
        assert norm_rows(got.select(*raw.columns, "surcharge", S.DURATION, *S.PARTITION_KEYS).collect()) == want


def test_a_wider_type_moves_only_new_rows(spark, small_dir, monkeypatch):
    raw, path = jobs.raw_trips(spark, small_dir), f"{run_dir(spark, 'widened')}/clean"
    J.raw_to_clean(spark, raw, path, table="clean_widened")
    # Made up for the test: a file that counts passengers in fractions.
    new = raw.where("vendorid = 1").withColumns({S.SOURCE_FILE: F.lit("new"), "passenger_count": F.col("passenger_count") + 0.5})
    plans, save = [], W.save

    def watched(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        save(df, *args, **options)

    monkeypatch.setattr(W, "save", watched)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as if there were very many new rows
        M.absorb_rows(spark, f"{J.CLEAN_DB}.clean_widened", new, path)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
    assert plans[0].index("Union") < plans[0].index("hashpartitioning(pickup_year")


@pytest.mark.parametrize("bound", [2, 7, 50_000])
def test_clustered_months_keep_rows_in_order_and_files_small(spark, small_dir, bound):
    J.raw_to_clean(spark, jobs.raw_trips(spark, small_dir).where("pulocationid % 5 = 1"), f"{run_dir(spark, 'cluster')}/clean", table="clean_clustered")
    table = f"{J.CLEAN_DB}.clean_clustered"
    before = norm_rows(spark.table(table).collect())
    report = M.cluster_table(spark, table, bound).collect()
    assert norm_rows(spark.table(table).collect()) == before
    assert sum(r.trip_count for r in report) == len(before)
    assert all(r.file_count <= 1 + -(-2 * r.trip_count // bound) for r in report)
    for r in W.file_report(spark.table(table)).collect():
        assert r.max_file_rows <= bound and r.file_count <= -(-2 * r.row_count // bound)
    rows = spark.table(table).select("_metadata.file_path", "_metadata.row_index", "pulocationid").collect()
    assert [r.pulocationid for r in sorted(rows, key=lambda r: r[:2])] == [r.pulocationid for r in sorted(rows, key=lambda r: (r[0], r[2]))]


def test_trips_sent_again_count_once(spark, odd_dir):
    raw = jobs.raw_trips(spark, odd_dir)
    J.raw_to_clean(spark, raw.limit(0), f"{run_dir(spark, 'unseen')}/clean", table="clean_unseen")
    table, record = f"{J.CLEAN_DB}.clean_unseen", [c for c in S.CLEAN_COLUMNS if c != S.SOURCE_FILE]
    want = norm_rows(J.default_rules(raw).groupBy(*record).agg(F.min(S.SOURCE_FILE)).collect())
    again = raw.withColumn(S.SOURCE_FILE, F.concat(F.lit("z"), S.SOURCE_FILE))
    for batch in (raw, again.unionByName(raw), again):
        M.add_unseen_trips(spark, table, batch)
        assert norm_rows(spark.table(table).select(*record, S.SOURCE_FILE).collect()) == want
