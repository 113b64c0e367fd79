"""Verdicts on page captures equal plain SQL over the landed tables, and hold for odd rows."""

from datetime import datetime, timedelta

import duckdb
import pytest

from tripmill.llm import queries, url_rules


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_verdicts_equal_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    con = duckdb.connect()
    for t in ("page_captures", "url_filter_list"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    got = queries.filter_captures(spark, path)
    assert got.columns == ["capture_id", "verdict", "entry_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(con.execute(url_rules.CAPTURE_VERDICTS_SQL).fetchall(), key=repr)


def test_overlapping_entries_and_odd_rows(spark):
    # Invented addresses and list entries.
    day = [datetime(2024, 1, 1) + timedelta(days=i) for i in range(9)]
    entries = spark.createDataFrame(
        [(1, "Bad.test", "block", day[1], None), (2, "bad.test", "allow", day[3], day[5]), (3, "bad.test", "block", day[3], day[5]),
         (4, "ok.bad.test", "allow", day[2], day[4]), (5, "bad.test", "allow", day[6], day[6]), (6, None, "block", day[0], None),
         (7, "test", "block", None, None)],
        "entry_id long, domain string, action string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    asked = [("http://bad.test", 0, None), ("http://bad.test:80?x", 1, 1), ("HTTP://u:p@BAD.test/", 3, 2), ("http://a.bad.test#t", 5, 1),
             ("http://ok.bad.test", 3, 4), ("http://ok.bad.test", 4, 2), ("http://bad.test", 6, 1), ("http://notbad.test", 4, None),
             ("http://good.test/http://bad.test", 4, None), ("http://a@b@bad.test", 2, 1), (None, 4, None), ("http://bad.test", None, None)]
    captures = spark.createDataFrame([(i, u, None if d is None else day[d], "x") for i, (u, d, _) in enumerate(asked)],
                                     "capture_id long, url string, fetched_at timestamp_ntz, host string")
    want = {1: "block", 2: "allow", 4: "allow", None: "allow"}
    assert sorted(map(tuple, url_rules.capture_verdicts(captures, entries).collect())) == [(i, want[e], e) for i, (_, _, e) in enumerate(asked)]
    assert url_rules.capture_verdicts(captures.limit(0), entries).count() == 0
    assert {r.verdict for r in url_rules.capture_verdicts(captures, entries.limit(0)).collect()} == {"allow"}
