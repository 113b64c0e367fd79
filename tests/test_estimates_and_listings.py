"""Approximate metrics against exact brute-force answers, the preview against
the table, and the raw-zone listings against plain SQL."""

from __future__ import annotations

import pytest

from tripmill import jobs
from tripmill.operators import clean as C
from tripmill.operators import quality as Q
from tripmill.sources import raw as R
from tests.conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    c = duck(sf_dir)
    c.execute(f"CREATE VIEW clean AS {C.CLEAN_ROWS_SQL}")
    c.execute("CREATE VIEW clean_h AS SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour FROM clean")
    return c


def _within_rank(con, view, group_sql, value_col, value, q, n):
    """True when ``value`` occurs in the group and one of its ascending ranks is
    within q*n +/- 0.01*n, widened by one rank because a rank is a whole number
    and q*n need not be (a 5-row group has no rank within 2.5 +/- 0.05)."""
    below, upto = con.execute(
        f"SELECT count(*) FILTER (WHERE {value_col} < ?), count(*) FILTER (WHERE {value_col} <= ?)"
        f" FROM {view} WHERE {group_sql}", [value, value]).fetchone()
    present = upto > below
    slack = 0.01 * n + 1
    return present and below + 1 <= q * n + slack and upto >= q * n - slack


def test_fare_quantiles_within_rank_error(spark, sf_dir, con):
    rows = jobs.fare_quantiles_by_month(spark, sf_dir).collect()
    exact = dict(((y, m), n) for y, m, n in con.execute(
        "SELECT pickup_year, pickup_month, count(*) FROM clean GROUP BY ALL").fetchall())
    assert {(r.pickup_year, r.pickup_month): r.trip_count for r in rows} == exact
    for r in rows:
        group = f"pickup_year = {r.pickup_year} AND pickup_month = {r.pickup_month}"
        for q, v in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            assert _within_rank(con, "clean", group, "fare_amount", v, q, r.trip_count), (r, q)


def test_duration_quantiles_within_rank_error(spark, sf_dir, con):
    rows = jobs.duration_quantiles_by_hour(spark, sf_dir).collect()
    exact = dict(con.execute("SELECT pickup_hour, count(*) FROM clean_h GROUP BY ALL").fetchall())
    assert {r.pickup_hour: r.trip_count for r in rows} == exact
    for r in rows:
        group = f"pickup_hour = {r.pickup_hour}"
        for q, v in ((0.5, r.duration_p50), (0.9, r.duration_p90)):
            assert _within_rank(con, "clean_h", group, "trip_duration_minutes", v, q, r.trip_count), (r, q)


def test_distinct_routes_within_five_percent(spark, sf_dir, con):
    exact = {(y, m): (n, d) for y, m, n, d in con.execute(
        "SELECT pickup_year, pickup_month, count(*), count(DISTINCT (pulocationid, dolocationid))"
        " FROM clean GROUP BY ALL").fetchall()}
    rows = jobs.distinct_routes_by_month(spark, sf_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, d = exact[(r.pickup_year, r.pickup_month)]
        assert r.trip_count == n
        assert abs(r.est_distinct_routes - d) <= 0.05 * d


def test_preview_returns_unchanged_rows(spark, sf_dir):
    raw = jobs.raw_trips(spark, sf_dir)
    rows = jobs.preview(spark, sf_dir)
    assert rows.count() == 10
    assert rows.exceptAll(raw).count() == 0


def test_ordered_preview_is_the_first_rows(spark, sf_dir, con):
    got = Q.preview(jobs.raw_trips(spark, sf_dir), 10, ["tpep_pickup_datetime", "fare_amount"])
    want = con.execute("SELECT * FROM yellow_trips ORDER BY tpep_pickup_datetime NULLS LAST,"
                       " fare_amount NULLS LAST LIMIT 10").fetchall()
    got_keys = [(r.tpep_pickup_datetime, r.fare_amount) for r in got.collect()]
    assert got_keys == [(w[1], w[10]) for w in want]


@pytest.mark.parametrize("name,sql", [("file_inventory", R.FILE_INVENTORY_SQL),
                                      ("missing_months", R.MISSING_MONTHS_SQL)])
def test_listings_match_sql(spark, sf_dir, con, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), con, sql)


@pytest.mark.parametrize("name,sql", [("file_inventory", R.FILE_INVENTORY_SQL),
                                      ("missing_months", R.MISSING_MONTHS_SQL)])
def test_listings_match_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), sql)
