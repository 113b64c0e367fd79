"""Readers for the raw landing zone and the clean zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill import schema as S
from tripmill.functions import timecols as tc
from tripmill.operators import clean as C
from tripmill.plans import catalog as CAT
from tripmill.sources import files as FS

MONTHLY_NAME = r"^yellow_tripdata_(\d{4}-\d{2})\.parquet$"


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole registered table, by catalog name."""
    return spark.table(name)


def read_files(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None,
               source_month: bool = False, base: T.StructType | None = None) -> DataFrame:
    """The files' rows under one schema: the given one, or that of all files merged, after
    the columns of ``base``. Files are read together with those that store the same columns,
    then aligned, so a folder may span a schema change."""
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for path, stored in FS.file_schemas(spark, paths).items():
        groups.setdefault(stored.json(), (stored, []))[1].append(path)
    if schema is None:
        schema = CAT.merge_schemas([stored for stored, _ in groups.values()], base)
    out = None
    for stored, members in groups.values():
        rows = spark.read.schema(stored).parquet(*members)
        target = schema
        if source_month:
            rows = rows.withColumn("source_month", F.regexp_extract(F.col("_metadata.file_name"), MONTHLY_NAME, 1))
            target = T.StructType([*schema.fields, T.StructField("source_month", T.StringType())])
        rows = align_to(rows, target)
        out = rows if out is None else out.unionByName(rows)
    return out if out is not None else spark.createDataFrame([], schema)


def scan_parquet(spark: SparkSession, root: str, exclusions: Sequence[str] = FS.DEFAULT_EXCLUSIONS,
                 schema: T.StructType | None = None) -> DataFrame:
    """Every Parquet file under ``root`` as one table, minus excluded paths.

    Exclusions are globs on the path below ``root``; they are applied to the
    listing, before any file is opened. Zero-byte objects hold no rows and are
    skipped. Without a schema, the files' merged schema is used.
    """
    paths = FS.data_files(spark, root, exclusions, suffix=None)
    return read_files(spark, paths, schema)


def scan_months(spark: SparkSession, root: str, months: Sequence[str] = ("2024-01", "2024-02"),
                schema: T.StructType | None = None) -> DataFrame:
    """Rows of the monthly files ``yellow_tripdata_YYYY-MM.parquet`` for the
    requested months, plus ``source_month`` taken from the file name. A month may
    have several files, as in the subfolders of several feeds; all are read.

    Files are chosen by name, not by row content. A requested month with no
    file, or only an empty object, raises ``FileNotFoundError`` naming it.
    """
    wanted = sorted(set(months))
    listing = (FS.list_files(spark, root)
               .where(F.col("file_name").rlike(MONTHLY_NAME) & (F.col("size_bytes") > 0)
                      & ~FS.excluded(F.col("rel_path"), FS.DEFAULT_EXCLUSIONS))
               .withColumn("month", F.regexp_extract("file_name", MONTHLY_NAME, 1))
               .where(F.col("month").isin(wanted)))
    found = listing.select("month", "path").collect()
    missing = sorted(set(wanted) - {r.month for r in found})
    if missing:
        raise FileNotFoundError(f"no monthly file for {', '.join(missing)} under {root}")
    return read_files(spark, sorted(r.path for r in found), schema if schema is not None else S.RAW_SCHEMA, source_month=True)


def scan_partitions(spark: SparkSession, table: str,
                    months: Sequence[tuple[int, int]] = ((2024, 1), (2023, 1))) -> DataFrame:
    """Rows of the listed (pickup_year, pickup_month) partitions of the clean table.

    The predicate is on partition columns only, so the scan prunes to the
    listed folders.
    """
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("pickup_year") == y) & (F.col("pickup_month") == m))
    return spark.table(table).where(cond)


def scan_raw_partitions(spark: SparkSession, root: str,
                        months: Sequence[tuple[int, int]] = ((2024, 1), (2024, 2)),
                        schema: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """Raw files laid out under ``year=YYYY/month=MM/`` folders: the folders
    become integer ``year`` and ``month`` columns, and only listed ones are read."""
    full = T.StructType(list(schema.fields) + [T.StructField("year", T.IntegerType()),
                                               T.StructField("month", T.IntegerType())])
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return spark.read.schema(full).parquet(root).where(cond)


def align_to(df: DataFrame, target: T.StructType) -> DataFrame:
    """Select ``target``'s columns from ``df`` by lower-cased name, casting where
    types differ and filling absent columns with NULL."""
    have = {c.lower(): (c, t) for c, t in df.dtypes}
    cols = []
    for f in target.fields:
        hit = have.get(f.name.lower())
        if hit is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif hit[1] == f.dataType.simpleString():
            cols.append(F.col(f"`{hit[0]}`").alias(f.name))
        else:
            cols.append(F.col(f"`{hit[0]}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_drifted_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Batches with drifting schemas as one DataFrame: columns aligned by
    lower-cased name in first-seen order, types widened, absent columns NULL."""
    merged = CAT.merge_schemas([b.schema for b in batches])
    out = align_to(batches[0], merged)
    for b in batches[1:]:
        out = out.unionByName(align_to(b, merged))
    return out


def latest_uploads(landed: DataFrame) -> DataFrame:
    """One row per object path: its latest upload (largest ``landed_at``)."""
    latest = F.max_by(F.struct("file_name", "size_bytes", "landed_at", "etag"), "landed_at")
    return landed.groupBy("file_path").agg(latest.alias("u")).select("file_path", "u.*")


def file_inventory(landed: DataFrame, trips: Sequence[DataFrame]) -> DataFrame:
    """Per landed ``.parquet`` object: name, size of its latest upload, and the
    trip rows that came from it (0 for objects holding no rows).

    Trip rows are reduced to one count per source file before the join, so the
    join sees one row per file on each side.
    """
    objects = (latest_uploads(landed).where(F.col("file_name").endswith(".parquet"))
               .select("file_path", "file_name", "size_bytes"))
    counts = None
    for t in trips:
        c = t.select(F.col(S.SOURCE_FILE).alias("file_path"))
        counts = c if counts is None else counts.unionByName(c)
    per_file = counts.groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))
    return (objects.join(per_file, "file_path", "left")
                   .select("file_path", "file_name", "size_bytes",
                           F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


USABLE_NAME = r"^yellow_tripdata_(\d{4}-\d{2})\.(parquet|csv|jsonl)$"


def missing_months(landed: DataFrame) -> DataFrame:
    """Per feed folder, calendar months between its first and last usable
    monthly file that have no usable file (latest upload non-empty)."""
    usable = (latest_uploads(landed)
              .where(F.col("file_name").rlike(USABLE_NAME) & (F.col("size_bytes") > 0))
              .select(F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("folder"),
                      F.to_date(F.concat(F.regexp_extract("file_name", USABLE_NAME, 1), F.lit("-01"))).alias("d"))
              .distinct())
    spans = usable.groupBy("folder").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    every = spans.select("folder", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("d"))
    return (every.join(usable, ["folder", "d"], "left_anti")
                 .select("folder", F.date_format("d", "yyyy-MM").alias("month")))


def month_of_file(path_col: str = S.SOURCE_FILE) -> F.Column:
    return tc.month_of_path(F.col(path_col))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the readers return.
# The clean table's partitions for (2024, 1) and (2023, 1).
SCAN_PARTITIONS_SQL = (f"SELECT * FROM ({C.CLEAN_ROWS_SQL}) WHERE (pickup_year = 2024 AND pickup_month = 1)"
                       " OR (pickup_year = 2023 AND pickup_month = 1)")

# Columns whose type the newer schema widened, and the DuckDB types of the rest.
_WIDENED_SQL = {"vendorid": "BIGINT", "passenger_count": "DOUBLE", "ratecodeid": "DOUBLE"}
_DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR",
               "timestamp_ntz": "TIMESTAMP"}


def _aligned_sql(table: str, present: set[str]) -> str:
    cols = []
    for f in S.RAW_SCHEMA.fields:
        t = _WIDENED_SQL.get(f.name, _DUCK_TYPES[f.dataType.simpleString()])
        value = f.name if f.name in present else "NULL"
        cols.append(f"CAST({value} AS {t}) AS {f.name}")
    fee = "cbd_congestion_fee" if "cbd_congestion_fee" in present else "NULL"
    cols.append(f"CAST({fee} AS DOUBLE) AS cbd_congestion_fee")
    return f"SELECT {', '.join(cols)} FROM {table}"


UNION_DRIFTED_BATCHES_SQL = (
    _aligned_sql("yellow_trips", set(S.RAW_COLUMNS)) + " UNION ALL "
    + _aligned_sql("yellow_trips_2025", (set(S.RAW_COLUMNS) - {"store_and_fwd_flag"}) | {"cbd_congestion_fee"}))

_LATEST_UPLOADS_SQL = ("SELECT file_path, arg_max(file_name, landed_at) AS file_name,"
                       " arg_max(size_bytes, landed_at) AS size_bytes FROM landed_files GROUP BY file_path")
FILE_INVENTORY_SQL = (
    "SELECT l.file_path, l.file_name, l.size_bytes, coalesce(r.n, 0) AS row_count"
    f" FROM ({_LATEST_UPLOADS_SQL}) l LEFT JOIN (SELECT source_file, count(*) AS n FROM"
    " (SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM yellow_trips_2025)"
    " GROUP BY source_file) r ON r.source_file = l.file_path WHERE l.file_name LIKE '%.parquet'")
MISSING_MONTHS_SQL = (
    "WITH usable AS (SELECT DISTINCT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,"
    " regexp_extract(file_name, '^yellow_tripdata_(\\d{4}-\\d{2})\\.(parquet|csv|jsonl)$', 1) AS month"
    f" FROM ({_LATEST_UPLOADS_SQL})"
    " WHERE size_bytes > 0 AND regexp_matches(file_name, '^yellow_tripdata_(\\d{4}-\\d{2})\\.(parquet|csv|jsonl)$')),"
    " spans AS (SELECT folder, unnest(generate_series(CAST(min(month) || '-01' AS DATE),"
    " CAST(max(month) || '-01' AS DATE), INTERVAL 1 MONTH)) AS d FROM usable GROUP BY folder)"
    " SELECT folder, strftime(d, '%Y-%m') AS month FROM spans"
    " WHERE (folder, strftime(d, '%Y-%m')) NOT IN (SELECT (folder, month) FROM usable)")
