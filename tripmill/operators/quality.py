"""Data-quality checks over raw and clean trip tables.

Every check is a single aggregation, so each scans its input once and the
partial aggregates are combined map-side before the (one-row) exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill import schema as S
from tripmill.functions import timecols as tc
from tripmill.operators import clean as C


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def row_count(df: DataFrame) -> DataFrame:
    """All rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("trip_count"))


def time_range(df: DataFrame, ts: str = S.PICKUP) -> DataFrame:
    """Earliest and latest value of a time column, ignoring NULLs."""
    return df.agg(F.min(ts).alias("earliest_pickup"), F.max(ts).alias("latest_pickup"))


def violation_columns() -> list[Column]:
    """The four impossible-value counts; NULL and NaN never count."""
    return [
        _count_if(F.col("passenger_count") == 0).alias("zero_passenger_trips"),
        _count_if(F.col("trip_distance") <= 0).alias("nonpositive_distance"),
        _count_if(F.col("fare_amount") < 0).alias("negative_fare"),
        _count_if(F.col("total_amount") < 0).alias("negative_total"),
    ]


VIOLATION_NAMES = ["zero_passenger_trips", "nonpositive_distance", "negative_fare", "negative_total"]


def violation_counts(df: DataFrame) -> DataFrame:
    """Impossible passenger, distance, fare and total values, in one pass.

    These are exploratory checks, not the cleaning rules: zero fares and NULLs
    are not counted here although the cleaning drops them.
    """
    return df.agg(*violation_columns())


def table_profile(df: DataFrame, ts: str = S.PICKUP) -> DataFrame:
    """Row count with earliest and latest pickup, in one aggregation."""
    return df.agg(F.count(F.lit(1)).alias("trip_count"),
                  F.min(ts).alias("earliest_pickup"), F.max(ts).alias("latest_pickup"))


def raw_sanity_checks(df: DataFrame, ts: str = S.PICKUP) -> DataFrame:
    """Profile and impossible-value counts of a raw table in one pass."""
    return df.agg(F.count(F.lit(1)).alias("trip_count"),
                  F.min(ts).alias("earliest_pickup"), F.max(ts).alias("latest_pickup"),
                  *violation_columns())


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per column with the number of NULLs (NaN is not NULL).

    All counts come from one aggregation; the single wide row is then unpivoted.
    """
    cols = list(df.columns) if columns is None else list(columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)")


def month_window_columns(ts: str, month: Column) -> list[Column]:
    t = F.col(ts)
    start, nxt = tc.month_start(month), tc.next_month_start(month)
    return [
        _count_if(t < start).alias("n_before"),
        _count_if((t >= start) & (t < nxt)).alias("n_inside"),
        _count_if(t >= nxt).alias("n_after"),
        F.count_if(t.isNull()).alias("n_missing"),
    ]


def month_window_counts(df: DataFrame, month: str = "2024-01", ts: str = S.PICKUP,
                        source: str = S.SOURCE_FILE) -> DataFrame:
    """For the rows of one monthly file, pickups before, inside and after its
    month, and missing pickups."""
    batch = df.where(tc.month_of_path(F.col(source)) == F.lit(month))
    return batch.agg(*month_window_columns(ts, F.lit(month)))


def late_rows_by_file(df: DataFrame, ts: str = S.PICKUP, source: str = S.SOURCE_FILE) -> DataFrame:
    """Per source file, pickups before, inside and after the file's month, and missing."""
    keyed = df.select(source, ts).withColumn("source_month", tc.month_of_path(F.col(source)))
    return (keyed.groupBy(source, "source_month")
                 .agg(*month_window_columns(ts, F.col("source_month"))))


def rejects_by_file(df: DataFrame, source: str = S.SOURCE_FILE) -> DataFrame:
    """Per source file: rows read, rows the default cleaning rules keep, and
    rows dropped by each rule, each dropped row charged to the first rule it
    fails. The columns add up: raw_rows = kept_rows + the four reject counts."""
    reason = C.reject_reason(df).alias("_reason")
    return (df.select(source, reason)
              .groupBy(source)
              .agg(F.count(F.lit(1)).alias("raw_rows"),
                   F.count_if(F.col("_reason").isNull()).alias("kept_rows"),
                   *[F.count_if(F.col("_reason") == r).alias(r) for r in C.REJECT_REASONS]))


# Fastest speed, in miles per hour, that a metered city trip can average.
MAX_PLAUSIBLE_MPH = 100.0


def implied_mph(ts_start: str = S.PICKUP, ts_end: str = S.DROPOFF, distance: str = "trip_distance") -> Column:
    """Distance over duration in miles per hour, using the whole-second duration
    of the clean table; NULL unless both the duration and the distance are
    positive (a NaN distance has no speed)."""
    hours = tc.duration_minutes(ts_start, ts_end) / F.lit(60.0)
    d = F.col(distance)
    return F.when((hours > 0) & (d > 0) & ~F.isnan(d), d / hours)


def impossible_speeds(df: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH,
                      source: str = S.SOURCE_FILE) -> DataFrame:
    """Per source file: trips that have a speed (positive duration and distance),
    those faster than ``max_mph``, and the fastest implied speed.

    Absurd distances and near-zero durations pass the cleaning rules, so this
    report is where they show up. One aggregation per file, partial map-side.
    """
    return (df.select(source, implied_mph().alias("_mph"))
              .groupBy(source)
              .agg(F.count("_mph").alias("timed_trips"),
                   F.count_if(F.col("_mph") > max_mph).alias("impossible_speeds"),
                   F.max("_mph").alias("max_mph")))


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Each row that occurs more than once, with its number of copies."""
    return (C.gather(df, df.columns).groupBy(*[F.col(f"`{c}`") for c in df.columns])
              .agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` unchanged rows; with ``order_by`` the first ``n`` under that order, NULLs last."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def cleaning_steps(raw: DataFrame) -> list[Column]:
    """Aggregates that count all raw rows and the survivors of each cleaning step."""
    p_missing = C.present(raw)
    p_values = p_missing & C.positive() & C.ordered()
    p_years = p_values & C.plausible_year()
    return [F.count(F.lit(1)).alias("raw_rows"), _count_if(p_missing).alias("after_missing"),
            _count_if(p_values).alias("after_values"), _count_if(p_years).alias("after_years")]


def reconcile_counts(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Raw rows, survivors of each cleaning step, and stored clean rows, counted anew.

    The step counts come from one cumulative aggregation over the raw rows; the
    stored count is a second one-row aggregation joined on a constant key.
    """
    steps = raw.agg(*cleaning_steps(raw))
    kept = stored.agg(F.count(F.lit(1)).alias("stored_rows"))
    one = F.lit(1).alias("_one")
    return (steps.select("*", one).join(kept.select("*", one), "_one").drop("_one")
                 .withColumn("counts_match", F.col("after_years") == F.col("stored_rows")))


def reconcile_by_partition(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Per pickup month, rows the rules should keep against rows stored."""
    expected = (raw.transform(C.clean_rules).transform(C.add_partition_keys)
                   .groupBy(*S.PARTITION_KEYS).agg(F.count(F.lit(1)).alias("expected_rows")))
    got = stored.groupBy(*S.PARTITION_KEYS).agg(F.count(F.lit(1)).alias("stored_rows"))
    return (expected.join(got, S.PARTITION_KEYS, "full_outer")
                    .select(*S.PARTITION_KEYS,
                            F.coalesce("expected_rows", F.lit(0)).cast("bigint").alias("expected_rows"),
                            F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"))
                    .withColumn("match", F.col("expected_rows") == F.col("stored_rows")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the checks return.
_VIOLATIONS_SQL = (
    "count(*) FILTER (WHERE passenger_count = 0) AS zero_passenger_trips,"
    " count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance,"
    " count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,"
    " count(*) FILTER (WHERE total_amount < 0) AS negative_total")
ROW_COUNT_SQL = "SELECT count(*) AS trip_count FROM yellow_trips"
TIME_RANGE_SQL = ("SELECT min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup"
                  " FROM yellow_trips")
VIOLATION_COUNTS_SQL = f"SELECT {_VIOLATIONS_SQL} FROM yellow_trips"
TABLE_PROFILE_SQL = ("SELECT count(*) AS trip_count, min(tpep_pickup_datetime) AS earliest_pickup,"
                     " max(tpep_pickup_datetime) AS latest_pickup FROM yellow_trips")
RAW_SANITY_CHECKS_SQL = ("SELECT count(*) AS trip_count, min(tpep_pickup_datetime) AS earliest_pickup,"
                         f" max(tpep_pickup_datetime) AS latest_pickup, {_VIOLATIONS_SQL} FROM yellow_trips")
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM yellow_trips"
    for c in S.RAW_COLUMNS)
_SOURCE_MONTH_SQL = "regexp_extract(source_file, 'yellow_tripdata_(\\d{4}-\\d{2})\\.[A-Za-z]+$', 1)"
_WINDOW_SQL = (
    "count(*) FILTER (WHERE tpep_pickup_datetime < m0) AS n_before,"
    " count(*) FILTER (WHERE tpep_pickup_datetime >= m0 AND tpep_pickup_datetime < m0 + INTERVAL 1 MONTH) AS n_inside,"
    " count(*) FILTER (WHERE tpep_pickup_datetime >= m0 + INTERVAL 1 MONTH) AS n_after,"
    " count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS n_missing")
MONTH_WINDOW_COUNTS_SQL = (
    f"SELECT {_WINDOW_SQL} FROM (SELECT *, TIMESTAMP '2024-01-01 00:00:00' AS m0 FROM yellow_trips"
    f" WHERE {_SOURCE_MONTH_SQL} = '2024-01')")
LATE_ROWS_BY_FILE_SQL = (
    f"SELECT source_file, source_month, {_WINDOW_SQL} FROM (SELECT *, {_SOURCE_MONTH_SQL} AS source_month,"
    f" CAST({_SOURCE_MONTH_SQL} || '-01' AS TIMESTAMP) AS m0 FROM yellow_trips) GROUP BY source_file, source_month")
REJECTS_BY_FILE_SQL = (
    "SELECT source_file, count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS kept_rows,"
    " count(*) FILTER (WHERE reason = 'missing_field') AS missing_field,"
    " count(*) FILTER (WHERE reason = 'nonpositive_value') AS nonpositive_value,"
    " count(*) FILTER (WHERE reason = 'dropoff_not_after_pickup') AS dropoff_not_after_pickup,"
    " count(*) FILTER (WHERE reason = 'year_out_of_range') AS year_out_of_range"
    f" FROM (SELECT source_file, CASE WHEN coalesce({C.CLEAN_RULES_SQL}, false) THEN NULL"
    f" WHEN NOT ({C.MISSING_OK_SQL}) THEN 'missing_field'"
    f" WHEN NOT coalesce({C.POSITIVE_OK_SQL}, false) THEN 'nonpositive_value'"
    f" WHEN NOT coalesce({C.ORDERED_OK_SQL}, false) THEN 'dropoff_not_after_pickup'"
    " ELSE 'year_out_of_range' END AS reason FROM yellow_trips) GROUP BY source_file")
RECONCILE_COUNTS_SQL = (
    "SELECT count(*) AS raw_rows,"
    f" count(*) FILTER (WHERE {C.MISSING_OK_SQL}) AS after_missing,"
    f" count(*) FILTER (WHERE ({C.MISSING_OK_SQL}) AND ({C.POSITIVE_OK_SQL}) AND ({C.ORDERED_OK_SQL})) AS after_values,"
    f" count(*) FILTER (WHERE {C.CLEAN_RULES_SQL}) AS after_years,"
    f" (SELECT count(*) FROM ({C.CLEAN_ROWS_SQL})) AS stored_rows,"
    f" count(*) FILTER (WHERE {C.CLEAN_RULES_SQL}) = (SELECT count(*) FROM ({C.CLEAN_ROWS_SQL})) AS counts_match"
    " FROM yellow_trips")
# A table written by the cleaning job holds, per month, exactly the rows the rules keep.
RECONCILE_BY_PARTITION_SQL = (
    "SELECT pickup_year, pickup_month, count(*) AS expected_rows, count(*) AS stored_rows, true AS match"
    f" FROM ({C.CLEAN_ROWS_SQL}) GROUP BY ALL")
_HOURS_SQL = f"(({C.DURATION_SQL}) / CAST(60 AS DOUBLE))"
IMPOSSIBLE_SPEEDS_SQL = (
    "SELECT source_file, count(mph) AS timed_trips, count(*) FILTER (WHERE mph > 100.0) AS impossible_speeds,"
    " max(mph) AS max_mph FROM (SELECT source_file,"
    f" CASE WHEN {_HOURS_SQL} > 0 AND trip_distance > 0"
    f" AND NOT {C.is_nan_sql('trip_distance')}"
    f" THEN trip_distance / {_HOURS_SQL} END AS mph FROM yellow_trips) GROUP BY source_file")
DUPLICATE_GROUPS_SQL = (f"SELECT *, count(*) AS copies FROM yellow_trips GROUP BY ALL HAVING count(*) > 1")
