"""The cleaning job and the jobs built around it.

``raw_to_clean`` is one Catalyst plan from scan to write: the rules become one
filter next to the scan, the derived columns one projection, and the only
shuffle is the hash exchange on the partition keys before the write.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmill import schema as S
from tripmill.operators import analytics as A
from tripmill.operators import clean as C
from tripmill.operators import feeds as FD
from tripmill.operators import quality as Q
from tripmill.plans import catalog as CAT
from tripmill.plans import write as W
from tripmill.session import settings
from tripmill.sources import files as FS
from tripmill.sources import raw as R

RAW_DB, CLEAN_DB, ANALYTICS_DB = "taxi_raw", "taxi_clean", "taxi_analytics"
CLEAN_TABLE = "clean_yellow_tripdata"

Rules = Callable[[DataFrame], DataFrame]


def default_rules(raw: DataFrame) -> DataFrame:
    return C.clean_rows(raw)


def strict_rules(raw: DataFrame) -> DataFrame:
    """Default rules, then each pickup inside its file's month, then exact repeats removed."""
    return C.deduplicate(C.keep_month_window(C.clean_rows(raw), "file"))


def clean_columns(df: DataFrame) -> list[str]:
    """Data columns in input order, then duration, then the partition keys."""
    tail = [S.DURATION] + S.PARTITION_KEYS
    return [c for c in df.columns if c not in tail] + tail


def raw_to_clean(spark: SparkSession, raw: DataFrame, path: str, database: str = CLEAN_DB,
                 table: str = CLEAN_TABLE, mode: str = "overwrite", rules: Rules = default_rules,
                 one_file_per_partition: bool | None = True, max_records_per_file: int | None = None) -> DataFrame:
    """Clean raw trips and write them as a month-partitioned Snappy Parquet table.

    ``mode='overwrite'`` (default) replaces the whole table, so a rerun never
    doubles rows; ``'append'`` adds to it. Raw files are only read. Returns the
    table read back by name.

    By default each month is one file, written by one task. For large inputs
    pass ``one_file_per_partition=False`` (months are spread over many tasks)
    and a ``max_records_per_file`` bound. See ``write.arrange`` for None.
    """
    CAT.create_database(spark, database, "Cleaned trips, partitioned by pickup year and month")
    clean = rules(raw)
    clean = clean.select(*clean_columns(clean))
    if mode == "append":
        return W.write_table(spark, clean, database, table, path, S.PARTITION_KEYS, "append",
                             one_file_per_partition, max_records_per_file)
    return W.replace_table(spark, clean, database, table, path, S.PARTITION_KEYS, one_file_per_partition,
                           max_records_per_file)


def clean_and_reconcile(spark: SparkSession, raw: DataFrame, path: str, **options) -> DataFrame:
    """``raw_to_clean``, reporting what each cleaning step kept beside the rows stored.

    The steps are counted while the rows pass through to the writer, so the raw table is
    read once. A task that runs again after a lost executor may be counted twice; then
    ``counts_match`` is false although no row is missing, and ``quality.reconcile_counts``
    counts anew."""
    seen = Observation("cleaning steps")
    stored = raw_to_clean(spark, raw.observe(seen, *Q.cleaning_steps(raw)), path, **options)
    steps = stored.agg(F.count(F.lit(1)).alias("stored_rows")) \
        .select(*[F.lit(seen.get[c]).cast("bigint").alias(c) for c in ("raw_rows", "after_missing", "after_values", "after_years")], "stored_rows")
    return steps.withColumn("counts_match", F.col("after_years") == F.col("stored_rows"))


def write_rejects(spark: SparkSession, raw: DataFrame, path: str, database: str = CLEAN_DB,
                  table: str = "rejected_yellow_tripdata") -> DataFrame:
    """Quarantine the raw rows the default rules drop, each with the first rule it fails."""
    CAT.create_database(spark, database, "Cleaned trips, partitioned by pickup year and month")
    rejects = C.tag_rejects(raw).where(F.col("reject_reason").isNotNull())
    return W.replace_table(spark, rejects, database, table, path, ())


def merge_feeds(spark: SparkSession, taxi: DataFrame, rideshare: DataFrame, path: str, database: str = CLEAN_DB,
                table: str = "all_trips") -> DataFrame:
    """Clean taxi and rideshare trips and write them as one month-partitioned table, which a
    rerun replaces."""
    CAT.create_database(spark, database, "Cleaned trips, partitioned by pickup year and month")
    return W.replace_table(spark, FD.merge_feeds(taxi, rideshare), database, table, path, S.PARTITION_KEYS,
                           one_file_per_partition=False, max_records_per_file=W.MAX_RECORDS)


def insert_partitions(spark: SparkSession, rows: DataFrame, table: str, max_records_per_file: int = 0) -> None:
    """Replace the partitions that ``rows`` touch and leave the others alone. Old files
    go when all new ones are written; ``rows`` may come from the table itself."""
    with settings(spark, W.UNSORTED | {"spark.sql.sources.partitionOverwriteMode": "dynamic",
                                       "spark.sql.files.maxRecordsPerFile": str(max_records_per_file)}):
        rows.write.insertInto(table, overwrite=True)


def overwrite_partitions(spark: SparkSession, rows: DataFrame, table: str,
                         months: Sequence[tuple[int, int]] | None, one_file_per_partition: bool = False) -> None:
    """Replace exactly the partitions in ``months`` (or those ``rows`` touch). A large
    month is written by several tasks, in files of bounded length.

    Partitions with new rows are replaced by one dynamic-overwrite insert; the
    set of partitions written is observed during that same job. Listed months
    that received no rows are then cleared by a static overwrite with no rows.
    """
    cols = spark.table(table).columns
    seen = Observation("written_partitions")
    observed = rows.select(*cols).observe(seen, F.collect_set(F.struct(*S.PARTITION_KEYS)).alias("keys"))
    insert_partitions(spark, W.arrange(observed, S.PARTITION_KEYS, one_file_per_partition), table, W.MAX_RECORDS)
    written = {(r["pickup_year"], r["pickup_month"]) for r in (seen.get.get("keys") or [])}
    no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                        for f in spark.table(table).schema.fields if f.name not in S.PARTITION_KEYS)
    for y, m in months or []:
        if (y, m) not in written:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (pickup_year={int(y)}, pickup_month={int(m)}) "
                      f"SELECT {no_rows} WHERE false")


def replay_months(spark: SparkSession, raw: DataFrame, table: str,
                  months: Sequence[tuple[int, int]] = ((2024, 1),), rules: Rules = default_rules,
                  one_file_per_partition: bool = False) -> DataFrame:
    """Rebuild the listed months of the clean table from all raw rows.

    Every raw file is read, because a month's rows arrive in several files. Each
    listed partition becomes exactly the rows passing ``rules`` with that pickup
    month (empty if none); other partitions are untouched. Safe to repeat.
    """
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("pickup_year") == y) & (F.col("pickup_month") == m))
    overwrite_partitions(spark, rules(raw).where(cond), table, months, one_file_per_partition)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def backfill_exports(spark: SparkSession, table: str, raw: DataFrame, exports: Sequence[DataFrame],
                     rules: Rules = default_rules, one_file_per_partition: bool = False) -> DataFrame:
    """Merge older exports into the clean table, rewriting only touched partitions.

    A partition touched by at least one clean export row is rebuilt from the
    clean rows of every source with that pickup month, so late Parquet rows of
    that month stay and a rerun gives the same rows. The touched months are few and
    stated as literals, so no raw row is shuffled to find out whether it belongs to one.
    """
    export_rows = reduce(DataFrame.unionByName, exports)
    months = [tuple(r) for r in rules(export_rows).select(*S.PARTITION_KEYS).distinct().collect()]
    return replay_months(spark, raw.unionByName(export_rows), table, months, rules, one_file_per_partition)


METRICS: dict[str, Rules] = {
    "top_zones_by_revenue": A.top_zones_by_revenue,
    "tip_patterns": A.tip_patterns,
    "daily_trip_volume": A.daily_trip_volume,
    "week_over_week": A.week_over_week,
    "top_routes_by_fare": A.top_routes_by_fare,
    "year_over_year": A.year_over_year,
}
# Averages over all trips are renewed from sums by month, kept beside the clean table:
# the table of sums, what it holds of clean rows, and how its metric comes from it.
SUMMED: dict[str, tuple[str, Rules, Rules]] = {
    "tip_patterns": ("tip_sums_by_month", A.tip_sums_by_month, A.tip_patterns_of),
    "top_routes_by_fare": ("route_fares_by_month", A.route_fares_by_month, A.top_routes_of),
}
CLEANED_FILES = "cleaned_files"


def raw_to_analytics(spark: SparkSession, raw_folder: str, root: str) -> DataFrame:
    """The whole flow: databases, raw table over the files in place, the clean
    table, and every metric table under ``<root>/analytics/<metric>/``.

    Returns (table_name, row_count) for the clean table and each metric, counted
    by reading each table back by name. A rerun replaces every table. The files
    that went in are recorded last, for later updates.
    """
    CAT.create_database(spark, RAW_DB, "Raw trip files, registered in place")
    CAT.create_database(spark, CLEAN_DB, "Cleaned trips, partitioned by pickup year and month")
    CAT.create_database(spark, ANALYTICS_DB, "Aggregate tables, one per metric")
    files, root = FS.data_files(spark, raw_folder), root.rstrip("/")
    raw_name = CAT.register_table(spark, raw_folder, RAW_DB, "raw_")
    clean = raw_to_clean(spark, spark.table(raw_name), f"{root}/clean/{CLEAN_TABLE}")
    for sums, summed, _ in SUMMED.values():
        W.replace_table(spark, summed(clean), CLEAN_DB, sums, f"{root}/clean/{sums}", S.PARTITION_KEYS, settle=False)
    for metric, compute in METRICS.items():
        rows = SUMMED[metric][2](spark.table(f"{CLEAN_DB}.{SUMMED[metric][0]}")) if metric in SUMMED else compute(clean)
        W.materialize_metric(spark, rows, metric, root, ANALYTICS_DB, settle=False)
    record_files(spark, files, root)
    settle_lake(spark)
    return table_counts(spark)


def settle_lake(spark: SparkSession) -> None:
    """Remove the rows that a run has replaced, once for all tables."""
    kept = [CLEAN_TABLE, CLEANED_FILES, *(sums for sums, _, _ in SUMMED.values())]
    W.settle_tables(spark, [*(f"{CLEAN_DB}.{t}" for t in kept), *(f"{ANALYTICS_DB}.{m}" for m in METRICS)])


def record_files(spark: SparkSession, files: Sequence[str], root: str) -> None:
    """Store the paths of all raw files that the clean table and the metrics hold."""
    W.replace_table(spark, spark.createDataFrame([(f,) for f in files], "path string"), CLEAN_DB, CLEANED_FILES,
                    f"{root.rstrip('/')}/clean/{CLEANED_FILES}", settle=False)


def table_counts(spark: SparkSession) -> DataFrame:
    """Rows of the clean table and of each metric table: (table_name, row_count)."""
    tables = {CLEAN_TABLE: CLEAN_DB} | dict.fromkeys(METRICS, ANALYTICS_DB)
    counts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, database in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the jobs write.
_FILE_MONTH_START_SQL = ("TRY_CAST(regexp_extract(source_file, 'yellow_tripdata_(\\d{4}-\\d{2})\\.[A-Za-z]+$', 1)"
                         " || '-01' AS TIMESTAMP)")
RAW_TO_CLEAN_STRICT_SQL = (
    f"SELECT DISTINCT * FROM ({C.CLEAN_ROWS_SQL}) WHERE tpep_pickup_datetime >= {_FILE_MONTH_START_SQL}"
    f" AND tpep_pickup_datetime < {_FILE_MONTH_START_SQL} + INTERVAL 1 MONTH")
CLEAN_ALL_BATCHES_SQL = (
    f"SELECT *, {C.DURATION_SQL} AS trip_duration_minutes,"
    " CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,"
    " CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month"
    f" FROM ({R.UNION_DRIFTED_BATCHES_SQL}) WHERE {C.CLEAN_RULES_SQL}")
