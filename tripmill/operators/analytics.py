"""Business metrics over clean trip rows.

Each metric aggregates first (partial aggregation runs map-side, so a hot pickup
zone never concentrates raw rows in one task) and only then ranks, joins or
compares periods, on results whose size is bounded by months x zones or by days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill import schema as S
from tripmill.functions import money
from tripmill.operators.clean import CLEAN_ROWS_SQL as _CLEAN

KEYS = S.PARTITION_KEYS


def _trips() -> F.Column:
    return F.count(F.lit(1)).alias("trip_count")


def _with_keys(clean: DataFrame) -> DataFrame:
    if "pickup_year" in clean.columns:
        return clean
    return clean.withColumns({"pickup_year": F.year(S.PICKUP).cast("int"),
                              "pickup_month": F.month(S.PICKUP).cast("int")})


def zone_revenue(clean: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup month and pickup zone."""
    return (_with_keys(clean).groupBy(*KEYS, "pulocationid")
            .agg(_trips(), money.exact_sum("total_amount").alias("revenue_cents")))


def top_zones_by_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` pickup zones by revenue within each pickup month.

    Ties go to the lower zone id; ranks have no gaps. The window runs over the
    aggregated (month, zone) rows, at most 265 per month.
    """
    w = Window.partitionBy(*KEYS).orderBy(F.col("revenue_cents").desc(), F.col("pulocationid").asc())
    return (zone_revenue(clean)
            .withColumn("revenue_rank", F.row_number().over(w))
            .where(F.col("revenue_rank") <= k)
            .select(*KEYS, "pulocationid", "trip_count",
                    money.as_double(F.col("revenue_cents")).alias("revenue"),
                    F.col("revenue_rank").cast("int")))


def top_zones_named(clean: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """``top_zones_by_revenue`` labelled with zone and borough names as stored."""
    names = zones.select(F.col("locationid").alias("_loc"), "zone", "borough")
    top = top_zones_by_revenue(clean, k)
    return (top.join(names, top["pulocationid"] == names["_loc"], "left")
               .select(*KEYS, "pulocationid", "zone", "borough", "trip_count", "revenue", "revenue_rank"))


def revenue_by_borough(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips and exact revenue per pickup borough.

    Trips are first reduced to (month, zone) totals, so the join with the zone
    lookup sees at most months x 265 rows however large the trip table is.
    """
    per_zone = zone_revenue(clean)
    lookup = zones.select(F.col("locationid").alias("_loc"), "borough")
    return (per_zone.join(lookup, per_zone["pulocationid"] == lookup["_loc"], "left")
                    .groupBy(*KEYS, "borough")
                    .agg(F.sum("trip_count").cast("bigint").alias("trip_count"),
                         money.as_double(F.sum("revenue_cents")).alias("revenue")))


def _tip_pct() -> F.Column:
    return F.try_divide(F.lit(100.0) * F.col("tip_amount"), F.col("fare_amount"))


def _tip_times() -> list[F.Column]:
    return [(F.weekday(S.PICKUP) + 1).cast("int").alias("day_of_week"), F.hour(S.PICKUP).cast("int").alias("pickup_hour")]


def tip_patterns(clean: DataFrame) -> DataFrame:
    """Mean tip percentage of fare per weekday (Monday 1) and pickup hour."""
    return clean.groupBy(*_tip_times()).agg(_trips(), F.round(F.avg(_tip_pct()), 4).alias("avg_tip_pct"))


def tip_sums_by_month(clean: DataFrame) -> DataFrame:
    """What ``tip_patterns`` needs to know of each pickup month."""
    return _with_keys(clean).groupBy(*KEYS, *_tip_times()) \
        .agg(_trips(), F.sum(_tip_pct()).alias("pct_sum"), F.count(_tip_pct()).alias("pct_count"))


def tip_patterns_of(sums: DataFrame) -> DataFrame:
    """``tip_patterns`` from the sums by month."""
    mean = F.try_divide(F.sum("pct_sum"), F.sum("pct_count").cast("double"))
    return sums.groupBy("day_of_week", "pickup_hour").agg(F.sum("trip_count").alias("trip_count"), F.round(mean, 4).alias("avg_tip_pct"))


def revenue_by_payment_type(clean: DataFrame) -> DataFrame:
    """Monthly trips, exact revenue and mean tip percentage of fare per payment type.

    Meters record card tips but rarely cash tips, so tipping is best read per
    payment type. One aggregation over (month, payment type).
    """
    return (_with_keys(clean).groupBy(*KEYS, "payment_type")
            .agg(_trips(), money.exact_sum("total_amount").alias("_revenue"), F.round(F.avg(_tip_pct()), 4).alias("_tip"))
            .select(*KEYS, "payment_type", "trip_count", money.as_double(F.col("_revenue")).alias("revenue"),
                    F.col("_tip").alias("avg_tip_pct")))


def daily_trip_volume(clean: DataFrame) -> DataFrame:
    """Trips per calendar pickup date; dates without trips have no row."""
    return clean.groupBy(F.to_date(S.PICKUP).alias("pickup_date")).agg(_trips())


def _change_pct(cur: str, prior: str) -> F.Column:
    return F.try_divide(F.lit(100.0) * (F.col(cur) - F.col(prior)).cast("double"), F.col(prior).cast("double"))


def against_earlier(counts: DataFrame, keys: list[str], earlier: dict[str, F.Column]) -> DataFrame:
    """Each period's ``trip_count`` with that of the period ``earlier`` maps it to.

    ``earlier`` gives, per key column, the expression that moves a period to
    the later period it is compared with (for example the date seven days on).
    Every period row is sent twice, as itself and as the prior of that later
    period, and the two copies are regrouped. ``counts`` is computed once, so
    the trip table is scanned once, and the regrouping shuffles only the
    aggregated periods. A later period with no earlier row gets NULL.
    """
    none = F.lit(None).cast("bigint")
    as_current = F.struct(*[F.col(k).alias(k) for k in keys],
                          F.col("trip_count").alias("trip_count"), none.alias("prior_count"))
    as_prior = F.struct(*[earlier.get(k, F.col(k)).alias(k) for k in keys],
                        none.alias("trip_count"), F.col("trip_count").alias("prior_count"))
    both = counts.select(F.inline(F.array(as_current, as_prior)))
    return (both.groupBy(*keys)
                .agg(F.max("trip_count").alias("trip_count"), F.max("prior_count").alias("prior_count"))
                .where(F.col("trip_count").isNotNull())
                .select(*keys, "trip_count", "prior_count",
                        _change_pct("trip_count", "prior_count").alias("change_pct")))


def week_over_week(clean: DataFrame) -> DataFrame:
    """Each day's trips against the date exactly seven days earlier.

    The earlier day is found by calendar arithmetic, not by row position, so a
    missing day gives NULL instead of shifting the comparison.
    """
    return weekly_change(daily_trip_volume(clean))


def weekly_change(days: DataFrame) -> DataFrame:
    """``week_over_week`` from the trips per day."""
    return against_earlier(days, ["pickup_date"], {"pickup_date": F.date_add("pickup_date", 7)})


def monthly_volume(clean: DataFrame) -> DataFrame:
    return _with_keys(clean).groupBy(*KEYS).agg(_trips())


def year_over_year(clean: DataFrame) -> DataFrame:
    """Each month's trips against the same month one year earlier."""
    return yearly_change(monthly_volume(clean))


def yearly_change(months: DataFrame) -> DataFrame:
    """``year_over_year`` from the trips per month."""
    return against_earlier(months, KEYS, {"pickup_year": (F.col("pickup_year") + 1).cast("int")})


def _route_fares(clean: DataFrame, *keys: str) -> DataFrame:
    return clean.groupBy(*keys, "pulocationid", "dolocationid").agg(_trips(), money.exact_sum("fare_amount").alias("fare_cents"))


def top_routes_by_fare(clean: DataFrame, k: int = 10, min_trips: int = 1) -> DataFrame:
    """The ``k`` directed zone pairs with the highest mean fare.

    Ties go to the lower pickup zone, then the lower drop-off zone. The final
    ordering is a top-k over the aggregated pairs (at most 265 x 265 rows).
    """
    return _top_routes(_route_fares(clean), k, min_trips)


def route_fares_by_month(clean: DataFrame) -> DataFrame:
    """What ``top_routes_by_fare`` needs to know of each pickup month."""
    return _route_fares(_with_keys(clean), *KEYS)


def top_routes_of(fares: DataFrame, k: int = 10, min_trips: int = 1) -> DataFrame:
    """``top_routes_by_fare`` from the fares by month."""
    routes = fares.groupBy("pulocationid", "dolocationid") \
        .agg(F.sum("trip_count").alias("trip_count"), F.sum("fare_cents").alias("fare_cents"))
    return _top_routes(routes, k, min_trips)


def _top_routes(routes: DataFrame, k: int, min_trips: int) -> DataFrame:
    means = routes.where(F.col("trip_count") >= min_trips) \
        .select("pulocationid", "dolocationid", "trip_count",
                money.exact_mean(F.col("fare_cents"), F.col("trip_count")).alias("avg_fare"))
    return means.orderBy(F.col("avg_fare").desc(), "pulocationid", "dolocationid").limit(k)


def fare_quantiles_by_month(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; its rank error is 1/accuracy of the group size.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (_with_keys(clean).groupBy(*KEYS).agg(_trips(), q.alias("_q"))
            .select(*KEYS, "trip_count", F.col("_q")[0].alias("fare_p50"),
                    F.col("_q")[1].alias("fare_p90"), F.col("_q")[2].alias("fare_p99")))


def duration_quantiles_by_hour(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile trip duration per pickup hour."""
    q = F.percentile_approx(S.DURATION, [0.5, 0.9], accuracy)
    return (clean.groupBy(F.hour(S.PICKUP).cast("int").alias("pickup_hour")).agg(_trips(), q.alias("_q"))
                 .select("pickup_hour", "trip_count", F.col("_q")[0].alias("duration_p50"),
                         F.col("_q")[1].alias("duration_p90")))


def distinct_routes_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct directed zone pairs per pickup month (HyperLogLog++)."""
    pair = F.col("pulocationid").cast("bigint") * F.lit(100000) + F.col("dolocationid").cast("bigint")
    return (_with_keys(clean).groupBy(*KEYS)
            .agg(_trips(), F.approx_count_distinct(pair, rsd).cast("double").alias("est_distinct_routes")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the metrics return.
_REV = "sum(CAST(total_amount AS DECIMAL(18,2)))"
TOP_ZONES_BY_REVENUE_SQL = (
    f"WITH c AS ({_CLEAN}), z AS (SELECT pickup_year, pickup_month, pulocationid, count(*) AS trip_count,"
    f" {_REV} AS rev FROM c GROUP BY ALL), r AS (SELECT *, row_number() OVER (PARTITION BY pickup_year,"
    " pickup_month ORDER BY rev DESC, pulocationid) AS rk FROM z)"
    " SELECT pickup_year, pickup_month, pulocationid, trip_count, CAST(rev AS DOUBLE) AS revenue,"
    " CAST(rk AS INTEGER) AS revenue_rank FROM r WHERE rk <= 10")
TOP_ZONES_NAMED_SQL = (
    f"SELECT t.pickup_year, t.pickup_month, t.pulocationid, z.zone, z.borough, t.trip_count, t.revenue,"
    f" t.revenue_rank FROM ({TOP_ZONES_BY_REVENUE_SQL}) t LEFT JOIN taxi_zones z ON z.locationid = t.pulocationid")
REVENUE_BY_BOROUGH_SQL = (
    f"SELECT pickup_year, pickup_month, z.borough, count(*) AS trip_count, CAST({_REV} AS DOUBLE) AS revenue"
    f" FROM ({_CLEAN}) c LEFT JOIN taxi_zones z ON z.locationid = c.pulocationid GROUP BY ALL")
TIP_PATTERNS_SQL = (
    "SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week,"
    " CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count,"
    " round(avg(CAST(100 AS DOUBLE) * tip_amount / fare_amount), 4) AS avg_tip_pct"
    f" FROM ({_CLEAN}) GROUP BY ALL")
REVENUE_BY_PAYMENT_TYPE_SQL = (
    f"SELECT pickup_year, pickup_month, payment_type, count(*) AS trip_count, CAST({_REV} AS DOUBLE) AS revenue,"
    " round(avg(CAST(100 AS DOUBLE) * tip_amount / fare_amount), 4) AS avg_tip_pct"
    f" FROM ({_CLEAN}) GROUP BY ALL")
DAILY_TRIP_VOLUME_SQL = (f"SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count"
                         f" FROM ({_CLEAN}) GROUP BY ALL")
WEEK_OVER_WEEK_SQL = (
    f"WITH d AS ({DAILY_TRIP_VOLUME_SQL}) SELECT d.pickup_date, d.trip_count, p.trip_count AS prior_count,"
    " CAST(100 AS DOUBLE) * CAST(d.trip_count - p.trip_count AS DOUBLE) / CAST(p.trip_count AS DOUBLE) AS change_pct"
    " FROM d LEFT JOIN d p ON p.pickup_date = d.pickup_date - INTERVAL 7 DAY")
YEAR_OVER_YEAR_SQL = (
    f"WITH m AS (SELECT pickup_year, pickup_month, count(*) AS trip_count FROM ({_CLEAN}) GROUP BY ALL)"
    " SELECT m.pickup_year, m.pickup_month, m.trip_count, p.trip_count AS prior_count,"
    " CAST(100 AS DOUBLE) * CAST(m.trip_count - p.trip_count AS DOUBLE) / CAST(p.trip_count AS DOUBLE) AS change_pct"
    " FROM m LEFT JOIN m p ON p.pickup_year = m.pickup_year - 1 AND p.pickup_month = m.pickup_month")
TOP_ROUTES_BY_FARE_SQL = (
    "SELECT pulocationid, dolocationid, count(*) AS trip_count,"
    " CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_fare"
    f" FROM ({_CLEAN}) GROUP BY ALL HAVING count(*) >= 1 ORDER BY avg_fare DESC, pulocationid, dolocationid LIMIT 10")
