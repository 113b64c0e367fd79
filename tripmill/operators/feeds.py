"""Reports that compare the raw feeds: days without delivery, and taxi beside
rideshare volume.

Both reduce the trips to one count per day or month first; what follows works on
calendar-sized tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill import schema as S
from tripmill.functions import timecols as tc
from tripmill.operators import clean as C

KEYS = S.PARTITION_KEYS


def feed_outages(feeds: list[DataFrame], min_share: float = 0.5) -> DataFrame:
    """Dates on which a feed folder delivered less than ``min_share`` of its usual trips.

    Every date of each month that the folder has a file for is judged, those without
    any trip included. Usual is the median count of the folder's dates with the same
    weekday in the same month. Pickups in months without a file play no part."""
    trips = reduce(DataFrame.unionByName, [f.select(S.PICKUP, S.SOURCE_FILE) for f in feeds])
    counts = (trips.groupBy(S.SOURCE_FILE, F.to_date(S.PICKUP).alias("pickup_date"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.regexp_extract(S.SOURCE_FILE, r"^(.*)/[^/]*$", 1).alias("folder"),
                      tc.month_of_path(S.SOURCE_FILE).alias("file_month"), "pickup_date", "n"))
    first = F.to_date(F.concat("file_month", F.lit("-01")))
    delivered = counts.select("folder", "pickup_date", "n", F.lit(False).alias("expected"))
    calendar = (counts.where(F.col("file_month").isNotNull()).select("folder", "file_month").distinct()
                .select("folder", F.explode(F.sequence(first, F.last_day(first))).alias("pickup_date"),
                        F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("expected")))
    daily = (delivered.unionByName(calendar).groupBy("folder", "pickup_date")
             .agg(F.sum("n").alias("trip_count"), F.max("expected").alias("expected")).where("expected"))
    same_days = Window.partitionBy("folder", F.trunc("pickup_date", "month"), F.weekday("pickup_date"))
    return (daily.withColumn("usual_count", F.median("trip_count").over(same_days))
            .where(F.col("trip_count") < min_share * F.col("usual_count"))
            .select("folder", "pickup_date", "trip_count", "usual_count"))


def clean_rideshare(trips: DataFrame) -> DataFrame:
    """Rideshare trips that pass those of the taxi cleaning rules that apply to them."""
    return (trips.transform(C.drop_missing, ["pickup_datetime", "dropoff_datetime", "passenger_fare"])
            .transform(C.keep_positive, ["passenger_fare", "trip_miles"])
            .transform(C.keep_ordered, "pickup_datetime", "dropoff_datetime")
            .transform(C.keep_years, ts="pickup_datetime"))


def merge_feeds(taxi: DataFrame, rideshare: DataFrame) -> DataFrame:
    """The clean trips of both feeds in the columns that they share, values unchanged."""
    def trips(rows: DataFrame, service: str, operator: Column, names: dict[str, str]) -> DataFrame:
        pickup, dropoff = names["pickup_datetime"], names["dropoff_datetime"]
        return rows.select(F.lit(service).alias("service"), operator.alias("operator"),
                           *[F.col(old).alias(new) for new, old in names.items()], S.SOURCE_FILE,
                           tc.duration_minutes(pickup, dropoff).alias(S.DURATION),
                           tc.pickup_year(pickup).alias("pickup_year"), tc.pickup_month(pickup).alias("pickup_month"))

    zones = {"pulocationid": "pulocationid", "dolocationid": "dolocationid"}
    one = trips(C.clean_rules(taxi), "taxi", F.col("vendorid").cast("string"),
                {"pickup_datetime": S.PICKUP, "dropoff_datetime": S.DROPOFF, **zones, "trip_miles": "trip_distance",
                 "fare": "fare_amount", "tips": "tip_amount", "tolls": "tolls_amount"})
    two = trips(clean_rideshare(rideshare), "rideshare", F.col("company"),
                {"pickup_datetime": "pickup_datetime", "dropoff_datetime": "dropoff_datetime", **zones,
                 "trip_miles": "trip_miles", "fare": "passenger_fare", "tips": "tips", "tolls": "tolls"})
    return one.unionByName(two)


def _change(now: str, before: str) -> Column:
    return F.try_divide(F.lit(100.0) * (F.col(now) - F.col(before)), F.col(before))


def rideshare_vs_taxi(taxi: list[DataFrame], rideshare: DataFrame) -> DataFrame:
    """Monthly trips of both kinds, the rideshare percentage, and each kind's change
    against the same month a year earlier (NULL if that month had no trips)."""
    def monthly(trips: DataFrame, pickup: str, kind: str) -> DataFrame:
        return (trips.groupBy(tc.pickup_year(pickup).alias("pickup_year"), tc.pickup_month(pickup).alias("pickup_month"))
                .agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(kind)))

    counts = reduce(DataFrame.unionByName, [monthly(C.clean_rules(t), S.PICKUP, "taxi") for t in taxi]
                    + [monthly(clean_rideshare(rideshare), "pickup_datetime", "rideshare")])

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    months = counts.groupBy(*KEYS).agg(total("taxi").alias("taxi_trips"), total("rideshare").alias("rideshare_trips"))
    # Within one calendar month the years are the order, so a range of one year back
    # finds last year's count even if other years are missing.
    year_before = Window.partitionBy("pickup_month").orderBy("pickup_year").rangeBetween(-1, -1)
    return (months.withColumns({"_taxi": F.sum("taxi_trips").over(year_before),
                                "_rideshare": F.sum("rideshare_trips").over(year_before)})
            .select(*KEYS, "taxi_trips", "rideshare_trips",
                    (F.lit(100.0) * F.col("rideshare_trips") / (F.col("taxi_trips") + F.col("rideshare_trips")))
                    .alias("rideshare_pct"),
                    _change("taxi_trips", "_taxi").alias("taxi_change_pct"),
                    _change("rideshare_trips", "_rideshare").alias("rideshare_change_pct")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the reports return.
FEED_OUTAGES_SQL = """
WITH trips AS (
  SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder, CAST(tpep_pickup_datetime AS DATE) AS d,
         regexp_extract(source_file, 'yellow_tripdata_(\\d{4}-\\d{2})\\.[A-Za-z]+$', 1) AS month
  FROM (SELECT source_file, tpep_pickup_datetime FROM yellow_trips
        UNION ALL SELECT source_file, tpep_pickup_datetime FROM yellow_trips_2025)),
months AS (SELECT DISTINCT folder, CAST(month || '-01' AS DATE) AS first FROM trips WHERE month <> ''),
days AS (SELECT folder, CAST(unnest(generate_series(first, last_day(first), INTERVAL 1 DAY)) AS DATE) AS d FROM months),
daily AS (SELECT days.folder, days.d, count(trips.d) AS n FROM days
          LEFT JOIN trips ON trips.folder = days.folder AND trips.d = days.d GROUP BY ALL),
usual AS (SELECT *, median(n) OVER (PARTITION BY folder, date_trunc('month', d), isodow(d)) AS u FROM daily)
SELECT folder, d AS pickup_date, n AS trip_count, CAST(u AS DOUBLE) AS usual_count FROM usual WHERE n < 0.5 * u
"""
RIDESHARE_VS_TAXI_SQL = f"""
WITH trips AS (
  SELECT tpep_pickup_datetime AS t, 1 AS taxi FROM yellow_trips WHERE {C.CLEAN_RULES_SQL}
  UNION ALL SELECT tpep_pickup_datetime, 1 FROM yellow_trips_2025 WHERE {C.CLEAN_RULES_SQL}
  UNION ALL SELECT pickup_datetime, 0 FROM rideshare_trips
  WHERE pickup_datetime IS NOT NULL AND NOT {C.is_nan_sql('passenger_fare')} AND passenger_fare > 0 AND trip_miles > 0
    AND dropoff_datetime > pickup_datetime AND year(pickup_datetime) BETWEEN 2009 AND 2025),
m AS (SELECT CAST(year(t) AS INTEGER) AS y, CAST(month(t) AS INTEGER) AS mo, count(*) FILTER (taxi = 1) AS a,
             count(*) FILTER (taxi = 0) AS b FROM trips GROUP BY ALL)
SELECT m.y AS pickup_year, m.mo AS pickup_month, m.a AS taxi_trips, m.b AS rideshare_trips,
       CAST(100 AS DOUBLE) * m.b / (m.a + m.b) AS rideshare_pct,
       CAST(100 AS DOUBLE) * (m.a - p.a) / nullif(p.a, 0) AS taxi_change_pct,
       CAST(100 AS DOUBLE) * (m.b - p.b) / nullif(p.b, 0) AS rideshare_change_pct
FROM m LEFT JOIN m p ON p.y = m.y - 1 AND p.mo = m.mo
"""
MERGE_FEEDS_SQL = f"""
WITH trips AS (
  SELECT 'taxi' AS service, CAST(vendorid AS VARCHAR) AS operator, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, pulocationid, dolocationid, trip_distance AS trip_miles,
         fare_amount AS fare, tip_amount AS tips, tolls_amount AS tolls, source_file
  FROM yellow_trips WHERE {C.CLEAN_RULES_SQL}
  UNION ALL SELECT 'taxi', CAST(VendorID AS VARCHAR), tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
         DOLocationID, trip_distance, fare_amount, tip_amount, tolls_amount, source_file
  FROM yellow_trips_2025 WHERE {C.CLEAN_RULES_SQL}
  UNION ALL SELECT 'rideshare', company, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles,
         passenger_fare, tips, tolls, source_file FROM rideshare_trips
  WHERE pickup_datetime IS NOT NULL AND NOT {C.is_nan_sql('passenger_fare')} AND passenger_fare > 0 AND trip_miles > 0
    AND dropoff_datetime > pickup_datetime AND year(pickup_datetime) BETWEEN 2009 AND 2025)
SELECT *, {C.DURATION_SQL.replace('tpep_', '')} AS trip_duration_minutes,
       CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
FROM trips
"""
