"""File listings of storage folders, as DataFrames and path lists.

Listing goes through Spark's ``binaryFile`` source with only path, size and time
selected, so no file content is read: exclusion rules and month selection are
applied to paths before any Parquet file is opened. Names starting with ``_`` or
``.`` (markers such as ``_SUCCESS``) are skipped by Spark's file index.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_EXCLUSIONS = ["**/_SUCCESS", "**/tmp/**"]
MONTH = re.compile(r"(?<!\d)(?:19|20)\d\d-(?:0[1-9]|1[0-2])(?!\d)")


def glob_to_regex(pattern: str) -> str:
    """Translate a path glob (``**`` any depth, ``*`` and ``?`` within a segment)
    into an anchored regular expression."""
    out, i = [], 0
    while i < len(pattern):
        if pattern.startswith("**/", i):
            out.append("(?:.*/)?")
            i += 3
        elif pattern.startswith("**", i):
            out.append(".*")
            i += 2
        elif pattern[i] == "*":
            out.append("[^/]*")
            i += 1
        elif pattern[i] == "?":
            out.append("[^/]")
            i += 1
        else:
            out.append(re.escape(pattern[i]))
            i += 1
    return "^" + "".join(out) + "$"


def strip_scheme(path: str) -> str:
    """A path without its store, as ``/a`` in ``file:/a``."""
    parsed = urlparse(path)
    return parsed.path if parsed.scheme else path


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: full ``path``, ``rel_path`` below root, ``size_bytes``, ``modified``."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified")))
    base = strip_scheme(root).rstrip("/") + "/"
    rel = F.regexp_extract(F.col("path"), "^.*?" + re.escape(base) + "(.*)$", 1)
    return listing.withColumn("rel_path", rel).withColumn("file_name", F.regexp_extract("path", "([^/]+)$", 1))


def excluded(rel_path: F.Column, exclusions: Iterable[str]) -> F.Column:
    cond = F.lit(False)
    for pattern in exclusions:
        cond = cond | rel_path.rlike(glob_to_regex(pattern))
    return cond


def data_files(spark: SparkSession, root: str, exclusions: Sequence[str] = DEFAULT_EXCLUSIONS,
               suffix: str | None = ".parquet") -> list[str]:
    """Paths of non-empty files under ``root`` that match no exclusion pattern.

    Only paths reach the driver; their number is that of the files, which a
    Spark scan plans on the driver in any case.
    """
    files = list_files(spark, root).where(~excluded(F.col("rel_path"), exclusions) & (F.col("size_bytes") > 0))
    if suffix:
        files = files.where(F.col("file_name").endswith(suffix))
    return sorted(r.path for r in files.select("path").collect())


def file_schemas(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> dict[str, T.StructType]:
    """The schema under which each file can be read.

    Parquet files that fit one schema share it; a file without one of its columns has
    NULLs there. Executors read the footers of many files in one job, so the number of jobs
    grows with the number of schema changes, not with that of files."""
    if fmt != "parquet":
        return {p: spark.read.format(fmt).load(p).schema for p in paths}
    month = lambda path: max(MONTH.findall(path.rsplit("/", 1)[-1]), default="")
    in_time = sorted(paths, key=lambda p: (month(p), p))  # a change then parts two runs of files
    return {p: schema for group, schema in _alike(spark, in_time) for p in group}


def _alike(spark: SparkSession, paths: Sequence[str]) -> list[tuple[list[str], T.StructType]]:
    """Groups of files with their schema, which the first file by path has in full. Files
    that don't fit together are halved until they do."""
    if not paths:
        return []
    first = spark.read.parquet(min(paths)).schema
    if len(paths) == 1:
        return [(list(paths), first)]
    try:
        if spark.read.option("mergeSchema", "true").parquet(*paths).schema == first:
            return [(list(paths), first)]
    except Exception as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    half = len(paths) // 2
    groups: list[tuple[list[str], T.StructType]] = []
    for group, schema in _alike(spark, paths[:half]) + _alike(spark, paths[half:]):
        same = next((g for g, s in groups if s == schema), None)
        if same is None:
            groups.append((group, schema))
        else:
            same.extend(group)
    return groups
