"""Benchmark passages in documents, by a prefix-filtered join of word shingles.
Built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmill.llm.components import store
from tripmill.session import run_dir

WINDOW = 10
SHINGLE = 3


def words(text: Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    plain = F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
        .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.filter(F.split(F.coalesce(plain, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _shingles(words: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position on."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.lit(size), *[F.get(words, i + k) for k in range(size)]))


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def contaminated_spans(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find every occurrence of every benchmark window in the documents.

    A window is ``WINDOW`` consecutive words of an item, or the whole item if it is
    shorter. Its shingles are ordered by how often the documents hold them, and since
    an occurrence has all of them, the rarest one is a sufficient prefix to join on. Its
    place gives the only possible start, which must leave room for the window in the
    document; then all other shingles must stand in their places.

    Returns the documents as ``(doc_id, key, n_words)`` and the occurrences as ``(key,
    start, size, item_ids)``, where ``key`` is a hash of id and text.
    """
    folder = run_dir(docs.sparkSession, "decontaminate")
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    part = F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda i: F.slice("words", i + 1, size))
    windows = items.select("item_id", F.explode(part).alias("words")) \
        .groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids")) \
        .withColumn("size", F.size("words")).withColumn("window", F.xxhash64("words"))
    pieces = F.when(F.size("words") >= SHINGLE, _shingles(F.col("words"), SHINGLE))
    for k in range(SHINGLE - 1, 0, -1):
        pieces = F.when(F.size("words") == k, _shingles(F.col("words"), k)).otherwise(pieces)
    windows = store(windows.select("window", "size", "item_ids", pieces.alias("shingles")), f"{folder}/windows")
    sizes = [r[0] for r in windows.select(F.least("size", F.lit(SHINGLE))).distinct().collect()]  # SHINGLE rows at most

    key = _key()
    known = windows.select(F.explode("shingles").alias("shingle")).distinct()
    texts = docs.select("doc_id", key.alias("key"), words(F.col("text")).alias("words"))
    counted = store(texts.select("doc_id", "key", F.size("words").cast("long").alias("n_words")), f"{folder}/documents")
    hashed = [texts.select("key", F.size("words").alias("n"), F.posexplode(_shingles(F.col("words"), k)).alias("at", "shingle")) for k in sizes]
    hits = docs.sparkSession.createDataFrame([], "key long, n int, at int, shingle long")
    for rows in hashed:
        hits = hits.unionByName(rows.join(known, "shingle", "left_semi"))
    hits = store(hits, f"{folder}/hits")

    common = hits.groupBy("shingle").count()
    rarest = windows.select("window", "size", F.posexplode("shingles").alias("offset", "shingle")).join(common, "shingle") \
        .groupBy("window").agg(F.min_by(F.struct("shingle", "offset", "size"), F.struct("count", "offset")).alias("first"),
                               F.count("*").alias("found")).select("window", "first.*", "found") \
        .filter(F.col("found") == F.greatest(F.col("size") - SHINGLE + 1, F.lit(1)))
    start = F.col("at") - F.col("offset")
    tried = hits.join(rarest, "shingle").filter((start >= 0) & (start + F.col("size") <= F.col("n"))) \
        .select("key", "window", start.alias("start"), "size").distinct()
    needed = tried.join(windows.select("window", F.posexplode("shingles").alias("offset", "shingle")), "window") \
        .withColumn("at", F.col("start") + F.col("offset"))
    held = needed.join(hits.select("key", "at", "shingle").distinct(), ["key", "at", "shingle"]) \
        .groupBy("key", "window", "start", "size").count() \
        .filter(F.col("count") == F.greatest(F.col("size") - SHINGLE + 1, F.lit(1)))
    return counted, held.join(windows.select("window", "item_ids"), "window").select("key", "start", "size", "item_ids")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in a benchmark.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of the benchmark.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of any window), ``n_items``, ``items_sha256`` (of the items' ids in text
    order, comma-joined) and ``contaminated``. Null and empty texts have no words, in
    documents and items alike; repeated rows get equal results.
    """
    counted, spans = contaminated_spans(docs, benchmark)
    earlier = Window.partitionBy("key").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    new = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce("reached", F.lit(0))))
    hit = spans.withColumn("reached", F.max(end).over(earlier)).groupBy("key") \
        .agg(F.sum(new).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"))
    return counted.join(hit, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", F.array().cast("array<string>"))).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of the benchmark, with all their
    columns. Null and empty texts stay; repeated rows stay or go alike."""
    _, spans = contaminated_spans(docs, benchmark)
    rows = docs.select(F.struct(*docs.columns).alias("row"), _key().alias("key"))
    return rows.join(spans.select("key").distinct(), "key", "left_anti").select("row.*")
