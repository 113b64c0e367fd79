"""URL filter lists that change over time, applied as they stood at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOST = r"^[^:/?#]*://(?:[^/?#]*@)?([^/:?#@]+)"


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without a final dot; null if it has none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated entries ``(domain, verdict, listed_at)`` into the intervals in which
    each holds: from its date to the next entry for the same domain. A null verdict
    takes the domain off the list. Of entries with one date the greatest verdict
    holds; entries without a domain or date are ignored."""
    entries = entries.filter("domain is not null and listed_at is not null") \
        .groupBy(F.lower("domain").alias("domain"), "listed_at").agg(F.max("verdict").alias("verdict"))
    until = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return entries.select("domain", "verdict", F.col("listed_at").alias("since"), until.alias("until")).filter("verdict is not null")


def find_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Give every capture the list entry that decided about it at the time of its fetch.

    Takes ``captures`` with ``url`` and ``fetched_at``, and ``intervals`` with ``domain``
    in lower case, ``since``, ``until`` (not included; null: no end), ``entry_id`` and
    ``verdict``. An entry covers its domain and all subdomains. Of the entries in force
    the longest domain decides, then the latest start, then the lowest id. Returns
    ``row`` (a struct of the capture's columns, so that no name can clash), ``host`` and
    ``entry`` (a struct of the interval's columns); the last is null where no entry was
    in force, or the URL or time is missing. Repeated captures all stay.

    Entries are found once for each host and time, so copies of a capture and pages of
    a large site fetched together are joined only once.
    """
    rows = captures.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"), F.col("fetched_at").alias("at"))
    labels = F.split("host", r"\.")
    depth = F.size(labels)
    parents = F.transform(F.sequence(F.lit(1), depth), lambda i: F.array_join(F.slice(labels, i, depth), "."))
    asked = rows.filter("host is not null and at is not null").select("host", "at").distinct()
    active = asked.withColumn("domain", F.explode(parents)).join(intervals, "domain") \
        .filter("since <= at and (until is null or at < until)")
    entry = F.struct("domain", "since", "entry_id", "verdict")
    found = active.groupBy(F.col("host").alias("found_host"), F.col("at").alias("found_at")) \
        .agg(F.max_by(entry, F.struct(F.length("domain"), "since", -F.col("entry_id"))).alias("entry"))
    return rows.join(found, (F.col("host") == F.col("found_host")) & (F.col("at") == F.col("found_at")), "left") \
        .select("row", "host", "entry")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Verdicts by a list that is kept as dated changes, see ``validity``. Returns ``row``
    and ``host`` as ``find_entries`` does, ``verdict``, ``domain`` (of the entry) and
    ``listed_at``."""
    intervals = validity(entries).withColumn("entry_id", F.lit(0))
    return find_entries(captures, intervals) \
        .select("row", "host", "entry.verdict", "entry.domain", F.col("entry.since").alias("listed_at"))


def capture_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether a filter list blocks each capture: ``capture_id``, ``verdict`` (``allow``
    where no entry was in force) and ``entry_id``. Takes ``entries`` with ``entry_id``,
    ``domain``, ``action``, ``valid_from`` and ``valid_to``; those without a domain or a
    start are never in force."""
    intervals = entries.select(F.lower("domain").alias("domain"), F.col("valid_from").alias("since"),
                               F.col("valid_to").alias("until"), "entry_id", F.col("action").alias("verdict"))
    return find_entries(captures, intervals) \
        .select("row.capture_id", F.coalesce("entry.verdict", F.lit("allow")).alias("verdict"), "entry.entry_id")


CAPTURE_VERDICTS_SQL = r"""
WITH hosts AS (
    SELECT capture_id, fetched_at,
           lower(regexp_replace(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host
    FROM page_captures
), matches AS (
    SELECT capture_id, action, entry_id,
           row_number() OVER (PARTITION BY capture_id ORDER BY length(domain) DESC, valid_from DESC, entry_id) AS place
    FROM hosts JOIN url_filter_list
      ON fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)
     AND (host = lower(domain) OR ends_with(host, '.' || lower(domain)))
)
SELECT capture_id, coalesce(action, 'allow') AS verdict, entry_id
FROM page_captures LEFT JOIN (SELECT * FROM matches WHERE place = 1) USING (capture_id)
"""
