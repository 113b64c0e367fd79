"""Cleaning rules and enrichment of raw trip rows.

Each rule is a pure ``DataFrame -> DataFrame`` transform over built-in
expressions, so chained rules collapse into one filter that Catalyst pushes
towards the Parquet scan. The predicates are also exposed as columns, so that
quarantine and reconciliation jobs evaluate exactly the same logic in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill import schema as S
from tripmill.functions import timecols as tc


# ---------------------------------------------------------------- predicates
def present(df: DataFrame, columns: Iterable[str] = S.REQUIRED_COLUMNS) -> Column:
    """True when every listed column is non-NULL and, for doubles, not NaN."""
    types = dict(df.dtypes)
    conds = []
    for c in columns:
        cond = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return _all(conds)


def positive(columns: Iterable[str] = S.POSITIVE_COLUMNS) -> Column:
    """True when every listed column is strictly above 0 (NULL fails, NaN passes)."""
    return F.coalesce(_all([F.col(c) > 0 for c in columns]), F.lit(False))


def ordered(start: str = S.PICKUP, end: str = S.DROPOFF) -> Column:
    """True when ``end`` is strictly later than ``start`` (NULL fails)."""
    return F.coalesce(F.col(end) > F.col(start), F.lit(False))


def plausible_year(ts: str = S.PICKUP, lo: int = S.YEAR_LO, hi: int = S.YEAR_HI) -> Column:
    """True when the calendar year of ``ts`` is in ``[lo, hi]`` (NULL fails).

    Written as a range on the raw column rather than ``year(ts)`` so that the
    comparison can be pushed to the Parquet reader.
    """
    t = F.col(ts)
    return F.coalesce((t >= tc.year_start(lo)) & (t < tc.year_start(hi + 1)), F.lit(False))


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


# ---------------------------------------------------------------- row filters
def drop_missing(df: DataFrame, required: Iterable[str] = S.REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any required column is NULL or NaN."""
    return df.dropna(how="any", subset=list(required))


def keep_positive(df: DataFrame, columns: Iterable[str] = S.POSITIVE_COLUMNS) -> DataFrame:
    """Keep rows whose listed columns are all strictly positive."""
    return df.where(positive(columns))


def keep_ordered(df: DataFrame, start: str = S.PICKUP, end: str = S.DROPOFF) -> DataFrame:
    """Keep rows whose end time is strictly after their start time."""
    return df.where(ordered(start, end))


def keep_years(df: DataFrame, lo: int = S.YEAR_LO, hi: int = S.YEAR_HI, ts: str = S.PICKUP) -> DataFrame:
    """Keep rows whose pickup year lies in ``[lo, hi]``; the dropoff is not tested."""
    return df.where(plausible_year(ts, lo, hi))


def keep_month_window(df: DataFrame, month: str = "file", ts: str = S.PICKUP,
                      source: str = S.SOURCE_FILE) -> DataFrame:
    """Keep pickups inside a month: a literal 'YYYY-MM', or ``'file'`` for the
    month named by each row's own source file."""
    m = tc.month_of_path(F.col(source)) if month == "file" else F.lit(month)
    return df.where(F.coalesce(tc.in_month(ts, m), F.lit(False)))


def clean_rules(df: DataFrame, lo: int = S.YEAR_LO, hi: int = S.YEAR_HI) -> DataFrame:
    """The default cleaning rules in order: missing fields, positive values,
    ordered times, plausible years."""
    return (df.transform(drop_missing)
              .transform(keep_positive)
              .transform(keep_ordered)
              .transform(keep_years, lo, hi))


# ---------------------------------------------------------------- quarantine
REJECT_REASONS = ["missing_field", "nonpositive_value", "dropoff_not_after_pickup", "year_out_of_range"]


def reject_reason(df: DataFrame, lo: int = S.YEAR_LO, hi: int = S.YEAR_HI) -> Column:
    """The first default rule a row fails, or NULL when it passes them all."""
    return (F.when(~present(df), F.lit(REJECT_REASONS[0]))
             .when(~positive(), F.lit(REJECT_REASONS[1]))
             .when(~ordered(), F.lit(REJECT_REASONS[2]))
             .when(~plausible_year(lo=lo, hi=hi), F.lit(REJECT_REASONS[3])))


def tag_rejects(df: DataFrame, lo: int = S.YEAR_LO, hi: int = S.YEAR_HI) -> DataFrame:
    """Every row with ``reject_reason`` appended (NULL for rows that are kept)."""
    return df.withColumn("reject_reason", reject_reason(df, lo, hi))


# ---------------------------------------------------------------- enrichment
def add_partition_keys(df: DataFrame, ts: str = S.PICKUP) -> DataFrame:
    return df.withColumns({"pickup_year": tc.pickup_year(ts), "pickup_month": tc.pickup_month(ts)})


def enrich(df: DataFrame) -> DataFrame:
    """Append pickup year and month, both epoch seconds, and duration in minutes."""
    return df.withColumns({
        "pickup_year": tc.pickup_year(S.PICKUP),
        "pickup_month": tc.pickup_month(S.PICKUP),
        "pickup_epoch_seconds": tc.epoch_seconds(S.PICKUP),
        "dropoff_epoch_seconds": tc.epoch_seconds(S.DROPOFF),
    }).withColumn(
        S.DURATION,
        (F.col("dropoff_epoch_seconds") - F.col("pickup_epoch_seconds")).cast("double") / F.lit(60.0),
    )


def clean_derived(df: DataFrame) -> DataFrame:
    """The clean table's derived columns: duration, then the partition keys."""
    return df.withColumns({
        S.DURATION: tc.duration_minutes(S.PICKUP, S.DROPOFF),
        "pickup_year": tc.pickup_year(S.PICKUP),
        "pickup_month": tc.pickup_month(S.PICKUP),
    })


def clean_rows(raw: DataFrame, lo: int = S.YEAR_LO, hi: int = S.YEAR_HI) -> DataFrame:
    """Raw rows that pass the default rules, with the clean table's derived columns."""
    return raw.transform(clean_rules, lo, hi).transform(clean_derived)


# ---------------------------------------------------------------- typing and repair
def project(df: DataFrame, columns: Iterable[str | tuple[str, str]] | None = None,
            derived: Mapping[str, Column] | None = None) -> DataFrame:
    """Select columns, optionally as ``(name, alias)`` pairs, then append derived
    columns. By default every column is kept and pickup year and month are added."""
    cols = list(df.columns) if columns is None else list(columns)
    picked = [F.col(c).alias(c) if isinstance(c, str) else F.col(c[0]).alias(c[1]) for c in cols]
    if derived is None:
        derived = {"pickup_year": tc.pickup_year(S.PICKUP), "pickup_month": tc.pickup_month(S.PICKUP)}
    return df.select(*picked, *[expr.alias(name) for name, expr in derived.items()])


_INTEGRAL = {"int": T.IntegerType(), "bigint": T.LongType()}


def _fit(col: Column, source: str, target: T.DataType) -> Column:
    """Convert a column to ``target``; values that do not fit become NULL."""
    tname = target.simpleString()
    if source in ("double", "float") and tname in _INTEGRAL:
        # Drop the fraction toward zero; NaN, infinite or out-of-range become NULL.
        in_range = ~F.isnan(col) & (F.abs(col) < F.lit(9.2e18))
        whole = F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col))
        return F.when(in_range, whole).try_cast(tname)
    return col.try_cast(target)


def enforce_types(df: DataFrame, target: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """Cast a batch to a canonical schema, matching names case-insensitively.

    Columns absent from the batch appear as NULL; extra columns are dropped;
    values that do not fit the target type become NULL instead of failing.
    """
    by_lower = {c.lower(): (c, t) for c, t in df.dtypes}
    out = []
    for field in target.fields:
        hit = by_lower.get(field.name.lower())
        if hit is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            name, dtype = hit
            src = F.col(f"`{name}`")
            if dtype == field.dataType.simpleString():
                out.append(src.alias(field.name))
            else:
                out.append(_fit(src, dtype, field.dataType).alias(field.name))
    return df.select(*out)


def repair_values(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Fill NULLs of listed columns from caller-supplied defaults; NaN stays."""
    defaults = dict(S.REPAIR_DEFAULTS if defaults is None else defaults)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(dict(df.dtypes)[c])) for c, v in defaults.items()})


def gather(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Bring rows that are equal in these columns together, before they are grouped by them.

    Grouping would otherwise begin where the rows are read. Where few rows repeat, that shrinks
    nothing and keeps almost every row that a task reads in memory."""
    return df.repartition(*[F.col(f"`{c}`") for c in columns])


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL, NaN equals NaN)."""
    return gather(df, df.columns).dropDuplicates()


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables (registered as views by name) that
# state what the transforms above return; tests compare the two.

def _epoch_seconds_sql(ts: str) -> str:
    us = f"epoch_us({ts})"
    return f"(({us} - (({us} % 1000000) + 1000000) % 1000000) // 1000000)"


def is_nan_sql(c: str) -> str:
    """NaN test that survives DuckDB's use of Parquet statistics: isnan() on a
    bare column is folded to false when the statistics record no NaN, and
    they never do, so the value goes through text first."""
    return f"isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE))"


RAW_COLUMNS_SQL = ", ".join(S.RAW_COLUMNS)

MISSING_OK_SQL = (
    "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"
    f" AND fare_amount IS NOT NULL AND NOT {is_nan_sql('fare_amount')}"
    f" AND total_amount IS NOT NULL AND NOT {is_nan_sql('total_amount')}")
POSITIVE_OK_SQL = "fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND passenger_count > 0"
ORDERED_OK_SQL = "tpep_dropoff_datetime > tpep_pickup_datetime"
YEARS_OK_SQL = "year(tpep_pickup_datetime) BETWEEN 2009 AND 2025"
CLEAN_RULES_SQL = f"({MISSING_OK_SQL}) AND ({POSITIVE_OK_SQL}) AND ({ORDERED_OK_SQL}) AND ({YEARS_OK_SQL})"
DURATION_SQL = (f"CAST({_epoch_seconds_sql('tpep_dropoff_datetime')} - {_epoch_seconds_sql('tpep_pickup_datetime')}"
                " AS DOUBLE) / CAST(60 AS DOUBLE)")

# Raw trips that pass the default rules, with the clean table's derived columns.
CLEAN_ROWS_SQL = (
    f"SELECT {RAW_COLUMNS_SQL}, {DURATION_SQL} AS trip_duration_minutes,"
    " CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,"
    " CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month"
    f" FROM yellow_trips WHERE {CLEAN_RULES_SQL}")

DROP_MISSING_SQL = f"SELECT * FROM yellow_trips WHERE {MISSING_OK_SQL}"
KEEP_POSITIVE_SQL = f"SELECT * FROM yellow_trips WHERE {POSITIVE_OK_SQL}"
KEEP_ORDERED_SQL = f"SELECT * FROM yellow_trips WHERE {ORDERED_OK_SQL}"
KEEP_YEARS_SQL = f"SELECT * FROM yellow_trips WHERE {YEARS_OK_SQL}"
KEEP_MONTH_WINDOW_SQL = (
    "SELECT * FROM yellow_trips WHERE tpep_pickup_datetime >= CAST(regexp_extract(source_file,"
    " 'yellow_tripdata_(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP)"
    " AND tpep_pickup_datetime < CAST(regexp_extract(source_file, 'yellow_tripdata_(\\d{4}-\\d{2})', 1)"
    " || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH")
PROJECT_COLUMNS_SQL = (
    f"SELECT {RAW_COLUMNS_SQL}, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,"
    " CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month FROM yellow_trips")
ENRICH_TRIPS_SQL = (
    f"SELECT {RAW_COLUMNS_SQL}, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,"
    " CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,"
    f" {_epoch_seconds_sql('tpep_pickup_datetime')} AS pickup_epoch_seconds,"
    f" {_epoch_seconds_sql('tpep_dropoff_datetime')} AS dropoff_epoch_seconds,"
    f" {DURATION_SQL} AS trip_duration_minutes FROM yellow_trips")
REPAIR_VALUES_SQL = (
    "SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, coalesce(passenger_count, 1) AS passenger_count,"
    " trip_distance, coalesce(ratecodeid, 1) AS ratecodeid, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,"
    " pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,"
    " improvement_surcharge, total_amount, coalesce(congestion_surcharge, 0.0) AS congestion_surcharge,"
    " coalesce(airport_fee, 0.0) AS airport_fee, source_file FROM yellow_trips")
DEDUPLICATE_SQL = "SELECT DISTINCT * FROM yellow_trips"
REJECTED_TRIPS_SQL = (
    f"SELECT {RAW_COLUMNS_SQL}, CASE WHEN NOT ({MISSING_OK_SQL}) THEN 'missing_field'"
    f" WHEN NOT coalesce({POSITIVE_OK_SQL}, false) THEN 'nonpositive_value'"
    f" WHEN NOT coalesce({ORDERED_OK_SQL}, false) THEN 'dropoff_not_after_pickup'"
    " ELSE 'year_out_of_range' END AS reject_reason"
    f" FROM yellow_trips WHERE NOT coalesce({CLEAN_RULES_SQL}, false)")


def _int_fit_sql(c: str, t: str) -> str:
    return (f"CASE WHEN isnan({c}) OR abs({c}) >= 9.2e18 THEN NULL ELSE TRY_CAST(trunc({c}) AS {t}) END")


ENFORCE_TYPES_SQL = (
    f"SELECT {_int_fit_sql('VendorID', 'INTEGER')} AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,"
    f" {_int_fit_sql('passenger_count', 'BIGINT')} AS passenger_count, trip_distance,"
    f" {_int_fit_sql('RatecodeID', 'BIGINT')} AS ratecodeid, CAST(NULL AS VARCHAR) AS store_and_fwd_flag,"
    " PULocationID AS pulocationid, DOLocationID AS dolocationid, payment_type, fare_amount, extra, mta_tax,"
    " tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,"
    " Airport_fee AS airport_fee, source_file FROM yellow_trips_2025")
