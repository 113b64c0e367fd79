"""Jobs that keep the tables right as files arrive: follow the raw folder, hold back
bad files, replace corrected ones, update the metrics, and merge small data files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill import schema as S
from tripmill.functions import money
from tripmill.operators import analytics as A
from tripmill.operators import clean as C
from tripmill.plans import catalog as CAT
from tripmill.plans import clean_job as J
from tripmill.plans import write as W
from tripmill.session import settings
from tripmill.sources import files as FS
from tripmill.sources import raw as R

KEYS = S.PARTITION_KEYS
BLOCK = 1_000_000  # rows of a data file that are ranked together
MONTHLY_FILE = r"(^|/)yellow_tripdata_\d{4}-\d{2}\.parquet$"


def _in_months(months: Iterable[tuple[int, int]]) -> Column:
    """Whether a row lies in one of the months; literals, so the scan prunes to them."""
    found = F.lit(False)
    for year, month in months:
        found = found | ((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
    return found


def publish_checked_files(spark: SparkSession, landed: DataFrame, trips: DataFrame, root: str,
                          table: str = f"{J.CLEAN_TABLE}_checked", max_reject_pct: int = 10) -> DataFrame:
    """Publish the clean rows of those landed monthly files that pass a check.

    A file without rows is ``empty``; one that loses more than ``max_reject_pct``
    percent of its rows to the cleaning rules is ``held``. Every file is judged, and
    the verdicts are stored, before any row is written. The clean table is replaced as
    a whole. Returns one row per file with the rows read back from the table."""
    files = landed.where(F.col("file_path").rlike(MONTHLY_FILE)).select("file_path").distinct()
    checked = (trips.groupBy(F.col(S.SOURCE_FILE).alias("file_path"))
               .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(C.reject_reason(trips).isNull()).alias("clean_rows")))
    lost = F.lit(100) * (F.col("raw_rows") - F.col("clean_rows"))
    status = (F.when(F.col("raw_rows") == 0, "empty").when(lost > max_reject_pct * F.col("raw_rows"), "held")
              .otherwise("published"))
    files.join(checked, "file_path", "left").na.fill(0, ["raw_rows", "clean_rows"]) \
        .withColumn("status", status).write.parquet(f"{root}/file-checks")
    verdicts = spark.read.parquet(f"{root}/file-checks")
    passed = verdicts.where("status = 'published'").select(F.col("file_path").alias(S.SOURCE_FILE))
    clean = J.raw_to_clean(spark, trips.join(passed, S.SOURCE_FILE, "left_semi"), f"{root}/clean/{table}", table=table)
    stored = clean.groupBy(F.col(S.SOURCE_FILE).alias("file_path")).agg(F.count(F.lit(1)).alias("published_rows"))
    return (verdicts.join(stored, "file_path", "left").na.fill(0, ["published_rows"])
            .select("file_path", "raw_rows", "clean_rows", "status", "published_rows"))


def uploaded_again(landed: DataFrame) -> DataFrame:
    """Files that the listing holds more than once, as ``source_file``."""
    return (landed.groupBy(F.col("file_path").alias(S.SOURCE_FILE)).agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1").select(S.SOURCE_FILE))


def replace_files(spark: SparkSession, table: str, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Replace what the clean table holds of ``files (source_file)`` by their clean rows in ``raw``.

    Only months that hold old rows of these files or receive new ones are rewritten;
    other files' rows there stay, and a month left without rows ends empty."""
    _replace_files(spark, table, raw.join(files, S.SOURCE_FILE, "left_semi"), files)
    return spark.table(table)


def _replace_files(spark: SparkSession, table: str, raw: DataFrame, files: DataFrame) -> None:
    """Put the clean rows of ``raw`` in place of those of ``files``."""
    stored = spark.table(table)
    new = J.default_rules(raw).select(*stored.columns)
    old = stored.join(files, S.SOURCE_FILE, "left_semi")
    months = _months(old.select(*KEYS).union(new.select(*KEYS)))
    _renew_months(spark, table, new, files, months)


def _months(rows: DataFrame) -> list[tuple[int, int]]:
    return [tuple(r) for r in rows.select(*KEYS).distinct().collect()]


def _renew_months(spark: SparkSession, table: str, new: DataFrame, files: DataFrame, months: list[tuple[int, int]]) -> None:
    """Rewrite these months with the rows of other files that they hold, and the new ones."""
    stored = spark.table(table)
    others = stored.where(_in_months(months)).join(files, S.SOURCE_FILE, "left_anti").select(*stored.columns)
    J.overwrite_partitions(spark, others.unionByName(new), table, months)
    spark.catalog.refreshTable(table)


def _files_of(raw: DataFrame) -> DataFrame:
    """The raw files that rows come from: a short list, however many rows there are."""
    return F.broadcast(raw.select(S.SOURCE_FILE).distinct())


def _widened(stored: DataFrame, raw: DataFrame, new: DataFrame) -> DataFrame:
    """The stored rows of other files than those of ``raw``, under its types, and the ``new`` ones.

    Stored rows lie together by month already, so they stay in the tasks that read them. Only
    new rows are shuffled."""
    shape = T.StructType([*raw.schema, *(f for f in stored.schema if f.name in (S.DURATION, *KEYS))])
    others = stored.join(_files_of(raw), S.SOURCE_FILE, "left_anti")
    return R.align_to(others, shape).unionByName(W.repartition_by(new))


def absorb_rows(spark: SparkSession, table: str, raw: DataFrame, path: str) -> list[tuple[int, int]]:
    """Add the clean rows of new files to the clean table, under the columns of both.

    ``raw`` holds whole files. A column that only the files have is added to the table, where
    older rows read NULL; one that only the table has stays. If the files widen a type, which
    stored Parquet files can't take on, the table is written once more under ``path`` with the
    wider type and replaced at a stroke. Otherwise only months that receive rows are rewritten.
    Repeating a run that failed adds nothing twice, provided the files are still the same.
    Returns the months that received rows."""
    stored = spark.table(table)
    files, new = _files_of(raw), J.default_rules(raw)
    months = _months(new)
    held = {f.name: f.dataType for f in stored.schema}
    added = [f for f in raw.schema if f.name not in held]
    columns = [*raw.columns, S.DURATION, *KEYS]
    if any(held.get(f.name, f.dataType) != f.dataType for f in raw.schema):
        database, name = table.split(".")
        W.replace_table(spark, _widened(stored, raw, new.select(*columns)), database, name, path, KEYS,
                        one_file_per_partition=None, settle=False)
    elif months:
        if added:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in added)})")
        _renew_months(spark, table, new.select(*spark.table(table).columns), files, months)
    return months


def update_analytics(spark: SparkSession, raw_folder: str, root: str) -> DataFrame:
    """Bring the clean table and the metric tables that ``raw_to_analytics`` built under
    ``root`` up to date with the raw files that landed since.

    Only new files are cleaned, and their new columns and wider types reach the clean table
    (see ``absorb_rows``). Of the clean table, the metrics read only the months that received
    rows: figures by day or month are computed anew for those, comparisons of periods come from
    the daily counts, and averages over all trips from sums kept by month. New files are
    recorded last: a run that failed is made good by the next one, and a run without new files
    changes nothing. Returns (table_name, rows_before, rows_after)."""
    before = {r.table_name: r.row_count for r in J.table_counts(spark).collect()}
    known = {r.path for r in spark.table(f"{J.CLEAN_DB}.{J.CLEANED_FILES}").collect()}  # one row per file
    landed = FS.data_files(spark, raw_folder)
    new = [f for f in landed if f not in known]
    if new:
        clean = f"{J.CLEAN_DB}.{J.CLEAN_TABLE}"
        held = T.StructType([f for f in spark.table(clean).schema.fields if f.name not in (S.DURATION, *KEYS)])
        months = absorb_rows(spark, clean, R.read_files(spark, new, base=held), f"{root.rstrip('/')}/clean/{J.CLEAN_TABLE}")
        if months:
            _update_metrics(spark, spark.table(clean), months, root)
        J.record_files(spark, sorted(known.union(new)), root)
        J.settle_lake(spark)
    after = {r.table_name: r.row_count for r in J.table_counts(spark).collect()}
    return spark.createDataFrame([(t, n, after[t]) for t, n in before.items()],
                                 "table_name string, rows_before long, rows_after long")


def _update_metrics(spark: SparkSession, clean: DataFrame, months: list[tuple[int, int]], root: str) -> None:
    save = lambda metric, df: W.materialize_metric(spark, df, metric, root, J.ANALYTICS_DB, settle=False)
    stored = lambda metric: spark.table(f"{J.ANALYTICS_DB}.{metric}")
    day = F.col("pickup_date")
    by_day = lambda days: days.withColumns({"pickup_year": F.year(day), "pickup_month": F.month(day)})
    changed = clean.where(_in_months(months))

    zones = stored("top_zones_by_revenue").where(~_in_months(months))
    save("top_zones_by_revenue", zones.unionByName(J.METRICS["top_zones_by_revenue"](changed)))
    days = by_day(stored("daily_trip_volume")).where(~_in_months(months)).drop(*KEYS)
    days = save("daily_trip_volume", days.unionByName(J.METRICS["daily_trip_volume"](changed)))
    save("week_over_week", A.weekly_change(days))
    save("year_over_year", A.yearly_change(by_day(days).groupBy(*KEYS).agg(F.sum("trip_count").alias("trip_count"))))
    for metric, (sums, summed, total) in J.SUMMED.items():
        table = f"{J.CLEAN_DB}.{sums}"
        J.overwrite_partitions(spark, summed(changed), table, months)
        spark.catalog.refreshTable(table)
        save(metric, total(spark.table(table)))


def rows_by_file(spark: SparkSession, table: str, path: str) -> DataFrame:
    """The rows that a table gives for each raw file now, stored at ``path``."""
    spark.table(table).groupBy(S.SOURCE_FILE).agg(F.count(F.lit(1)).alias("row_count")).write.parquet(path)
    return spark.read.parquet(path)


def follow_raw_folder(spark: SparkSession, table: str, earlier: DataFrame) -> DataFrame:
    """Bring a table registered over a raw folder up to date with the files that landed
    below it since, new columns and wider types included. The files stay as they are.

    Returns (source_file, rows_before, rows_after): the rows that the table gave for each
    file when ``earlier`` was taken by ``rows_by_file``, and those it gives now."""
    CAT.refresh_table(spark, table)
    none = F.lit(0).cast("long")
    before = earlier.select(S.SOURCE_FILE, F.col("row_count").alias("rows_before"), none.alias("rows_after"))
    after = spark.table(table).groupBy(S.SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows_after")) \
        .select(S.SOURCE_FILE, none.alias("rows_before"), "rows_after")
    return before.unionByName(after).groupBy(S.SOURCE_FILE) \
        .agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))


def compact_table(spark: SparkSession, table: str, max_records: int = 1_000_000) -> DataFrame:
    """Merge the small data files of each month, with at most ``max_records`` rows a file.

    A month is rewritten only if it has more files than twice its rows need, or a file
    above the bound, so a second run rewrites nothing. Old files are removed once the
    new ones are complete. Returns files and rows per month afterwards."""
    needed = F.ceil(F.col("row_count") / max_records)
    allowed = F.when(needed == 1, 1).otherwise(F.ceil(2 * F.col("row_count") / max_records))
    months = (W.file_report(spark.table(table))
              .where((F.col("file_count") > allowed) | (F.col("max_file_rows") > max_records))
              .select(*KEYS, needed.cast("int").alias("needed")).collect())
    if months:
        parts = F.create_map(*[F.lit(x) for m in months for x in (m.pickup_year * 100 + m.pickup_month, m.needed)])
        # A row's place in its file spreads a large month evenly, and alike when a task is repeated.
        part = F.pmod(F.col("_metadata.row_index"), parts[F.col("pickup_year") * 100 + F.col("pickup_month")])
        stored = spark.table(table)
        rows = (stored.where(_in_months((m.pickup_year, m.pickup_month) for m in months))
                .select(*stored.columns, part.alias("_part")).repartition(*KEYS, "_part").drop("_part"))
        J.insert_partitions(spark, rows, table, max_records)
        spark.catalog.refreshTable(table)
    return W.file_report(spark.table(table)).select(*KEYS, "row_count", "file_count", "max_file_rows")


def cluster_table(spark: SparkSession, table: str, max_records: int = 50_000, column: str = "pulocationid") -> DataFrame:
    """Rewrite each month in order of a whole-number column, such as the pickup zone, in files
    of ``max_records`` rows. A question about one zone then opens few files, and Parquet's
    statistics skip most of each.

    Every row gets its place in the month's order. Places come from counts by value and by
    block of the old files, and from a rank within each block, so no task sorts a whole month
    or zone. Old files are removed once the new ones are complete. Returns, for each month and
    value, the rows and the data files that hold them."""
    stored, meta = spark.table(table), F.col("_metadata")
    block = [*KEYS, "_value", "_file", "_block"]
    rows = stored.select(*stored.columns, F.coalesce(column, F.lit(-1)).alias("_value"), meta["file_path"].alias("_file"),
                         F.floor(meta["row_index"] / BLOCK).alias("_block"), meta["row_index"].alias("_index"))
    before = Window.partitionBy(*KEYS).orderBy("_value", "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_n")) \
        .select(*block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.row_number().over(Window.partitionBy(*block).orderBy("_index")) - 1
    placed = rows.join(starts, block).withColumn("_part", F.floor(place / max_records))
    ordered = placed.repartition(*KEYS, "_part").sortWithinPartitions(*KEYS, "_part", "_value").select(*stored.columns)
    J.insert_partitions(spark, ordered, table, max_records)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*KEYS, column, F.col("_metadata.file_path").alias("_file")) \
        .groupBy(*KEYS, column).agg(F.count(F.lit(1)).alias("trip_count"), F.count_distinct("_file").alias("file_count"))


def add_unseen_trips(spark: SparkSession, table: str, raw: DataFrame) -> None:
    """Add the clean rows of ``raw``, which has its columns, that the clean table doesn't hold yet.

    Rows are the same if they are equal in all columns but ``source_file``; NULL equals NULL
    and NaN equals NaN. Of repeats that arrive together, the one with the first file name is
    added. Only stored months that the rows belong to are read, and none is rewritten, so
    repeating a run that failed adds what it had left out.

    New and stored rows are grouped together, so each is moved once. In place of its file's
    name a new row carries the name's rank, from 1, and a stored one 0."""
    stored = spark.table(table)
    record = [c for c in stored.columns if c not in (S.SOURCE_FILE, S.DURATION, *KEYS)]
    new = J.default_rules(raw)
    found = new.select(S.SOURCE_FILE, *KEYS).distinct().collect()  # for each file the few months that it reaches
    ordered = [*sorted({r[0] for r in found} - {None}), None]
    names = F.broadcast(spark.createDataFrame([(n, i) for i, n in enumerate(ordered, 1)], "_name string, _rank int"))
    ranked = new.join(names, F.col(S.SOURCE_FILE).eqNullSafe(F.col("_name"))).select(*record, "_rank")
    held = stored.where(_in_months({r[1:] for r in found})).select(*record, F.lit(0).alias("_rank"))
    first = C.gather(ranked.unionByName(held), record).groupBy(*record).agg(F.min("_rank").alias("_rank")).where("_rank > 0")
    unseen = first.join(names, "_rank").withColumnRenamed("_name", S.SOURCE_FILE)
    with settings(spark, W.UNSORTED):
        J.default_rules(unseen).select(*stored.columns).write.insertInto(table)
    spark.catalog.refreshTable(table)


def publish_figures(spark: SparkSession, clean: DataFrame, root: str, first_new_month: str, anew: bool = False) -> DataFrame:
    """Publish trips and revenue by month and pickup zone, and report which figures of months
    before ``first_new_month`` (YYYY-MM) differ from the last publication in their trips.

    A figure that a publication lacks counts as 0. The report is kept, as the new publication
    takes the old one's place. With ``anew`` there is nothing to compare with."""
    zone = [*KEYS, "pulocationid"]
    CAT.create_database(spark, J.ANALYTICS_DB, "Aggregate tables, one per metric")
    name, report = f"{J.ANALYTICS_DB}.zone_revenue", f"{root.rstrip('/')}/reports/revised-{uuid.uuid4().hex[:12]}"
    figures = A.zone_revenue(clean).select(*zone, F.col("trip_count").alias("trips"), money.as_double(F.col("revenue_cents")).alias("revenue"))
    last = figures.limit(0) if anew or not W.table_exists(spark, name) else spark.table(name)
    none = {"trips": F.lit(0).cast("bigint"), "revenue": F.lit(0.0)}
    side = lambda rows, mine, other: rows.select(*zone, *[F.col(c).alias(f"{mine}_{c}") for c in none], *[v.alias(f"{other}_{c}") for c, v in none.items()])
    W.materialize_metric(spark, figures, "zone_revenue_next", root, J.ANALYTICS_DB)
    figures = spark.table(f"{J.ANALYTICS_DB}.zone_revenue_next")
    both = side(last, "old", "new").unionByName(side(figures, "new", "old"))
    columns = ["old_trips", "new_trips", "old_revenue", "new_revenue"]
    year, month = map(int, first_new_month.split("-"))
    both.groupBy(*zone).agg(*[F.sum(c).alias(c) for c in columns]) \
        .where((F.col("old_trips") != F.col("new_trips")) & (F.col("pickup_year") * 12 + F.col("pickup_month") < year * 12 + month)) \
        .write.parquet(report)
    W.materialize_metric(spark, figures, "zone_revenue", root, J.ANALYTICS_DB)
    return spark.read.parquet(report)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables: rows per file once the newer files have
# landed beside the older ones, and the report of checked files.
FOLLOW_RAW_FOLDER_SQL = """
SELECT source_file, CAST(sum(old) AS BIGINT) AS rows_before, count(*) AS rows_after
FROM (SELECT source_file, 1 AS old FROM yellow_trips UNION ALL SELECT source_file, 0 FROM yellow_trips_2025)
GROUP BY source_file
"""
PUBLISH_CHECKED_FILES_SQL = f"""
WITH files AS (SELECT DISTINCT file_path FROM landed_files
               WHERE regexp_matches(file_path, '(^|/)yellow_tripdata_\\d{{4}}-\\d{{2}}\\.parquet$')),
trips AS (SELECT source_file, coalesce({C.CLEAN_RULES_SQL}, false) AS ok FROM ({R.UNION_DRIFTED_BATCHES_SQL})),
n AS (SELECT file_path, count(source_file) AS raw_rows, count(*) FILTER (ok) AS clean_rows
      FROM files LEFT JOIN trips ON source_file = file_path GROUP BY file_path),
s AS (SELECT *, CASE WHEN raw_rows = 0 THEN 'empty' WHEN 100 * (raw_rows - clean_rows) > 10 * raw_rows THEN 'held'
                     ELSE 'published' END AS status FROM n)
SELECT *, CASE WHEN status = 'published' THEN clean_rows ELSE 0 END AS published_rows FROM s
"""
# Clean trips in which records that arrived more than once, or in several files, count once.
UNSEEN_TRIPS_SQL = (f"SELECT * REPLACE (min(source_file) AS source_file) FROM ({C.CLEAN_ROWS_SQL})"
                    " GROUP BY ALL")
_FIGURES_SQL = ("SELECT pickup_year, pickup_month, pulocationid, count(*) AS trips,"
                " CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM ({}) GROUP BY ALL")
REVISED_FIGURES_SQL = f"""
WITH o AS ({_FIGURES_SQL.format(C.CLEAN_ROWS_SQL)}), n AS ({_FIGURES_SQL.format(J.CLEAN_ALL_BATCHES_SQL)})
SELECT pickup_year, pickup_month, pulocationid, coalesce(o.trips, 0) AS old_trips, coalesce(n.trips, 0) AS new_trips,
       coalesce(o.revenue, 0) AS old_revenue, coalesce(n.revenue, 0) AS new_revenue
FROM o FULL JOIN n USING (pickup_year, pickup_month, pulocationid)
WHERE coalesce(o.trips, 0) <> coalesce(n.trips, 0) AND pickup_year < 2025
"""
