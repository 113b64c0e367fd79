"""Writers for the clean and analytics zones.

The clean zone is Snappy Parquet partitioned by pickup year and month. By
default each partition is written as one file: the rows are hash-partitioned on
the partition keys first, so one task owns each month. For months too large for
one task, ``write_balanced`` rebalances instead (adaptive execution splits
skewed keys across tasks) and bounds every file by a record count.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill import schema as S
from tripmill.plans import catalog as CAT
from tripmill.session import settings
from tripmill.sources import files as FS

SLOT = "slot"
MAX_RECORDS = 20_000_000  # rows of one data file, where months aren't written as one file
# Data files that one task keeps open. Its rows go straight to the file of their month; only if
# they belong to more months than this does Spark sort the rest, which holds them in memory.
UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
GRACE = 2.0  # seconds that readers of replaced rows have to finish


def repartition_by(df: DataFrame, keys: Sequence[str] = S.PARTITION_KEYS) -> DataFrame:
    """Hash-partition rows so all rows sharing ``keys`` sit in one partition."""
    return df.repartition(*keys)


def partition_placement(df: DataFrame, keys: Sequence[str] = S.PARTITION_KEYS) -> DataFrame:
    """Per key value: rows, and how many in-memory partitions hold them."""
    return (df.withColumn("_pid", F.spark_partition_id())
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("row_count"),
                   F.count_distinct("_pid").cast("bigint").alias("partition_count")))


def arrange(df: DataFrame, keys: Sequence[str], one_file_per_partition: bool | None = True) -> DataFrame:
    """Place rows for a partitioned write.

    With ``one_file_per_partition`` every key value goes to one task, which then
    writes one file for it. Otherwise rows are rebalanced on the keys: adaptive
    execution splits a key too large for one task over several and merges small
    ones, so a month holding a third of all rows is written in parallel. With None
    rows stay where they are: each task writes a file for every key value it holds.
    """
    if not keys or one_file_per_partition is None:
        return df
    if one_file_per_partition:
        return repartition_by(df, keys)
    return df.hint("rebalance", *keys)


def save(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite", max_records_per_file: int | None = None) -> None:
    """Write rows as Snappy Parquet from the tasks that hold them, without sorting them by ``keys``."""
    writer = df.write.mode(mode).format("parquet").option("compression", "snappy")
    if keys:
        writer = writer.partitionBy(*keys)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    with settings(df.sparkSession, UNSORTED):
        writer.save(path)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str] = S.PARTITION_KEYS,
                      mode: str = "overwrite", one_file_per_partition: bool = True,
                      max_records_per_file: int | None = None) -> None:
    """Write Snappy Parquet into ``key=value`` folders (values unpadded)."""
    save(arrange(df, keys, one_file_per_partition), path, keys, mode, max_records_per_file)


def write_balanced(df: DataFrame, path: str, keys: Sequence[str] = S.PARTITION_KEYS,
                   max_records: int = 50000, mode: str = "overwrite") -> None:
    """Write partitioned Parquet with no file above ``max_records`` rows.

    ``rebalance`` shuffles on the keys but lets adaptive execution split a hot
    key over several tasks, so a month holding a third of all rows does not
    land on a single writer.
    """
    write_partitioned(df, path, keys, mode, one_file_per_partition=False, max_records_per_file=max_records)


def folder_report(spark: SparkSession, path: str, keys: Sequence[str] = S.PARTITION_KEYS) -> DataFrame:
    """Per partition folder: data files, rows, and the rows of the largest file."""
    return file_report(spark.read.parquet(path), keys)


def file_report(stored: DataFrame, keys: Sequence[str] = S.PARTITION_KEYS) -> DataFrame:
    """``folder_report`` of a table or folder that has been opened already."""
    per_file = (stored
                .select(*keys, F.col("_metadata.file_path").alias("_file"))
                .groupBy(*keys, "_file").agg(F.count(F.lit(1)).alias("_rows")))
    return per_file.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.max("_rows").alias("max_file_rows"),
        F.sum("_rows").cast("bigint").alias("row_count"))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_table(spark: SparkSession, df: DataFrame, database: str, table: str, path: str,
                keys: Sequence[str] = S.PARTITION_KEYS, mode: str = "overwrite",
                one_file_per_partition: bool | None = False, max_records_per_file: int | None = MAX_RECORDS) -> DataFrame:
    """Write rows to ``path`` and create or update the catalog table in the same step.
    A large partition is written by several tasks, in files of bounded length.

    The first write creates an external table over ``path``, partitioned by
    ``keys`` (data columns first, keys last). Later writes match the existing
    table's columns by name: ``overwrite`` replaces the content, ``append`` adds.
    """
    name = f"{database}.{table}"
    out = arrange(df, keys, one_file_per_partition)
    if not table_exists(spark, name):
        # Files may be there already, from a session whose catalog is gone.
        save(out, path, keys, mode, max_records_per_file)
        _define(spark, name, path, df.schema, keys)
    else:
        cols = spark.table(name).columns
        writer = out.select(*cols).write
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        with settings(spark, UNSORTED):
            writer.insertInto(name, overwrite=(mode == "overwrite"))
    return spark.table(name)


def _define(spark: SparkSession, name: str, path: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """An external table over ``path``. Its partitions are the folders found there, not a
    list in the catalog, so one change of the location moves the table as a whole."""
    managed = "spark.sql.hive.manageFilesourcePartitions"
    with settings(spark, {managed: "false"}):
        spark.catalog.createTable(name, path, "parquet", schema) if not keys else \
            CAT.register_partitioned(spark, name, path, schema, keys)


def _slot(spark: SparkSession, name: str, path: str) -> int | None:
    """Which of the two slots below ``path`` the table reads, if any."""
    if not table_exists(spark, name):
        return None
    location = unquote(CAT.location_of(spark, name))
    return next((n for n in (0, 1) if location.endswith(f"{FS.strip_scheme(path).rstrip('/')}/{SLOT}={n}")), None)


def replace_table(spark: SparkSession, df: DataFrame, database: str, table: str, path: str,
                  keys: Sequence[str] = (), one_file_per_partition: bool | None = True,
                  max_records_per_file: int | None = None, settle: bool = True) -> DataFrame:
    """Replace a table's content without a moment in which readers find none.

    The table reads one of two folders below ``path``, ``slot=0`` and ``slot=1``. New rows,
    which may come from the table itself, are written to the other; then the table's location
    is changed in one step. A failed run leaves the old rows in place. Afterwards the replaced
    rows are removed (see ``settle_tables``), so ``path`` can also be read as a folder. Only a
    table whose columns change is defined anew, in the moment between two statements."""
    name = f"{database}.{table}"
    target = f"{path.rstrip('/')}/{SLOT}={1 if _slot(spark, name, path) == 0 else 0}"
    save(arrange(df, keys, one_file_per_partition), target, keys, max_records_per_file=max_records_per_file)
    shape = lambda fields: [(f.name, f.dataType) for f in fields]
    wanted = [f for f in df.schema if f.name not in keys] + [df.schema[k] for k in keys]
    described = {c.name for c in spark.catalog.listColumns(name) if c.isPartition} if table_exists(spark, name) else None
    if described == set(keys) and shape(spark.table(name).schema) == shape(wanted):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        _define(spark, name, target, df.schema, keys)
    if settle:
        settle_tables(spark, [name])
    return spark.table(name)


def settle_tables(spark: SparkSession, names: Sequence[str], grace: float = GRACE) -> None:
    """Remove the rows that ``replace_table`` has replaced in these tables.

    Readers that began before have ``grace`` seconds to finish; give it the length of your
    longest query. Spark's overwrite empties the slot, which stays as an empty folder."""
    replaced = []
    for name in names:
        base, _, slot = unquote(CAT.location_of(spark, name)).rpartition(f"/{SLOT}=")
        other = f"{base}/{SLOT}={1 - int(slot)}"
        try:
            if spark.read.schema(spark.table(name).schema).parquet(other).inputFiles():
                replaced.append((name, other))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    if replaced:
        time.sleep(grace)
    for name, other in replaced:
        spark.createDataFrame([], spark.table(name).schema).coalesce(1).write.mode("overwrite").parquet(other)


def materialize_metric(spark: SparkSession, df: DataFrame, metric: str, root: str,
                       database: str = "taxi_analytics", keys: Sequence[str] = (), settle: bool = True) -> DataFrame:
    """Store a metric as Parquet under ``<root>/analytics/<metric>/`` and register
    it as ``<database>.<metric>``, replacing any earlier table and files. The folder
    reads like the table, with a column ``slot`` besides."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} COMMENT 'Aggregate tables, one per metric'")
    return replace_table(spark, df, database, metric, f"{root.rstrip('/')}/analytics/{metric}", keys,
                         one_file_per_partition=False, settle=settle)


def convert_export(spark: SparkSession, parsed: DataFrame, rows, rejects, root: str) -> DataFrame:
    """Write an export's loadable rows as Snappy Parquet under ``<root>/parquet``
    and its unloadable lines under ``<root>/quarantine``; return the rows read
    back. ``rows`` and ``rejects`` split the parsed lines.

    The parse is stored once and both outputs read it, so the text is parsed a
    single time however many sinks there are.
    """
    staged = f"{root}/parsed"
    parsed.write.mode("overwrite").parquet(staged)
    again = spark.read.parquet(staged)
    rows(again).write.mode("overwrite").option("compression", "snappy").parquet(f"{root}/parquet")
    rejects(again).write.mode("overwrite").option("compression", "snappy").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/parquet")
