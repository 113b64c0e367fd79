"""Near-duplicate texts by exact Jaccard similarity of their word-shingle sets.

The join enumerates partition signatures. Sets are banded by size, the space of
shingle hashes is cut into parts, and each set signs its first occupied parts:
one more than two similar sets can differ in, plus a reserve. Sets that are
similar enough therefore agree on at least one whole part, so equal signatures
find every pair of them, and exact intersection then decides.

Frequent passages give some signatures to very many texts. Such crowded signatures
are set aside: a set whose reserve covers its crowded ones is still found through
the others. Only sets that are crowded nearly everywhere, as in large families of
near copies, are compared within their family: first with its leader, and then, in
blocks of bounded size, with the members that the links so far may leave apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmill.llm.components import components, store
from tripmill.llm.listed import maybe_listed
from tripmill.llm.shingles import mix, shingle_sets
from tripmill.session import run_dir

U = np.uint64
CROWD = 16
BLOCK = 1024
FEATURES = "doc_id long, n_shingles long, node long, reserve int, key long"


def signatures(shingles: np.ndarray, min_percent: int) -> tuple[np.ndarray, int]:
    """Signatures of one sorted set, and its reserve: how many of them a similar
    set shares at least.

    If 100 * |A and B| >= min_percent * |A or B|, then A and B differ in at most
    ``n * (100 - min_percent) // min_percent`` elements for n = |A| and for n = |B|.
    """
    n = len(shingles)
    differ = lambda size: size * (100 - min_percent) // min_percent
    if differ(n) == 0:
        return np.zeros(0, U), 1
    band, found, reserve = n.bit_length() - 1, [], n
    for b in {band, (n + differ(n)).bit_length() - 1}:
        parts = differ(2 << b) * 7 // 5 + 12
        part = ((shingles >> U(32)) * U(parts)) >> U(32)
        first = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1))
        signed = mix(np.add.reduceat(mix(shingles), first) + mix(part[first] + U(b << 40)))
        signed = signed[:differ(n) * 6 // 5 + 3]
        reserve = min(reserve, len(signed) - differ(n))
        found.append(signed)
        if len(signed) <= differ(n):  # too few occupied parts: all such sets of a band meet
            found.append(np.array([b], U))
    return np.concatenate(found), reserve


def _fingerprint(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + U(len(shingles))], U)).view(np.int64)[0])


def _features(size: int, min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _fingerprint(s) if len(s) else None, signatures(s, min_percent)[1])
                    for s in shingle_sets(batch.column(1), size)]
            counts, nodes, reserves = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(reserves, pa.int32()),
                 batch.column(2)], ["doc_id", "n_shingles", "node", "reserve", "key"])
    return run


def _signed(size: int, min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task sign only once
        for batch in batches:
            nodes, signed = [], [np.zeros(0, U)]
            for shingles in shingle_sets(batch.column(0), size):
                if (node := _fingerprint(shingles)) in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(node)
                nodes.append(node)
                signed.append(signatures(shingles, min_percent)[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(signed).view(np.int64)),
                 pa.array(np.repeat(np.array(nodes, np.int64), [len(x) for x in signed[1:]]))], ["signature", "node"])
    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature: every pair of nodes with a signature that few
    share, and each node of a crowded one beside its leader, the smallest node."""
    sign, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
    crowd, leader = None, 0

    def out(a, b, crowded):
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(np.full(len(a), crowded))],
                                          ["a", "b", "crowded"])

    def closed(sign, node):
        if not len(sign):
            return
        first = np.concatenate(([0], np.flatnonzero(sign[1:] != sign[:-1]) + 1))
        size = np.diff(np.append(first, len(sign)))
        at = np.repeat(size, size)
        if (many := at > CROWD).any():
            yield out(np.repeat(node[first], size)[many], node[many], True)
        last = np.repeat(first + size, size)
        for k in range(1, CROWD):
            i = np.flatnonzero((at <= CROWD) & (np.arange(len(at)) + k < last))
            if not len(i):
                break
            yield out(node[i], node[i + k], False)

    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        sign, node = np.concatenate((sign, new[0])), np.concatenate((node, new[1]))
        keep = np.concatenate(([True], (sign[1:] != sign[:-1]) | (node[1:] != node[:-1])))
        sign, node = sign[keep], node[keep]
        if crowd is not None:  # a crowd that began in an earlier batch
            n = int(np.searchsorted(sign, crowd, "right"))
            if n:
                yield out(np.full(n, leader), node[:n], True)
            sign, node = sign[n:], node[n:]
            if len(sign):
                crowd = None
        if not len(sign):
            continue
        tail = int(np.searchsorted(sign, sign[-1], "left"))
        yield from closed(sign[:tail], node[:tail])
        sign, node = sign[tail:], node[tail:]
        if len(sign) > CROWD:
            crowd, leader = sign[0], node[0]
            yield out(np.full(len(node), leader), node, True)
            sign, node = sign[:0], node[:0]
    yield from closed(sign, node)


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _similar(common, a, b, min_percent: int):
    return 100 * common >= min_percent * (a + b - common)


def _compare_blocks(min_percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the rows of one block and those of another."""
        some, others = rows[rows["first"]], rows[~rows["first"]]
        if some.empty or others.empty:
            return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
        sizes = [x.shingles.str.len().to_numpy() for x in (some, others)]
        values = np.concatenate([*some.shingles, *others.shingles])
        row = np.repeat(np.arange(len(rows)), np.concatenate(sizes))
        order = np.argsort(values, kind="stable")
        values, row = values[order], row[order]
        # Only values that different nodes of both blocks hold can be common.
        first = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1))
        node = np.concatenate((some.node, others.node))[row]
        shared = (np.minimum.reduceat(row, first) < len(some)) & (np.maximum.reduceat(row, first) >= len(some)) \
            & (np.minimum.reduceat(node, first) != np.maximum.reduceat(node, first))
        if not shared.any():
            return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
        kept = np.repeat(shared, np.diff(np.append(first, len(values))))
        values, row = values[kept], row[kept]
        place = np.cumsum(np.concatenate(([0], values[1:] != values[:-1])))
        common, width = np.zeros((len(some), len(others)), np.float32), 4096
        for at in range(0, int(place[-1]) + 1, width):
            i, j = np.searchsorted(place, (at, at + width))
            has = np.zeros((len(rows), width), np.float32)
            has[row[i:j], place[i:j] - at] = 1
            common += has[:len(some)] @ has[len(some):].T
        similar = _similar(common, sizes[0][:, None], sizes[1][None, :], min_percent)
        return _stars(similar, some.node.to_numpy(), others.node.to_numpy())
    return run


def _stars(similar: np.ndarray, some: np.ndarray, others: np.ndarray) -> pd.DataFrame:
    """Each connected part of a block's links as a star, which has as few rows as
    the part has nodes."""
    found, waiting = [], similar.any(axis=1)
    while waiting.any():
        root = int(waiting.argmax())
        rows = np.zeros(len(some), bool)
        rows[root], n = True, 0
        while n < rows.sum():
            n = rows.sum()
            columns = similar[rows].any(axis=0)
            rows |= similar[:, columns].any(axis=1)
        found.append((some[root], np.union1d(some[rows], others[columns])))
        waiting &= ~rows
    links = pd.DataFrame({"a": np.repeat([a for a, _ in found], [len(b) for _, b in found]).astype(np.int64),
                          "b": np.concatenate([np.zeros(0, np.int64), *(b for _, b in found)])})
    return links[links.a != links.b]


def jaccard_links(docs: DataFrame, size: int = 5, min_percent: int = 80) -> tuple[DataFrame, DataFrame, str]:
    """Links that connect all similar shingle sets of ``docs (doc_id, text)``, directly
    or through others.

    Returns the documents as ``(doc_id, key, n_shingles, node)``, where ``key`` is a hash
    of id and text, the links as ``(a, b)`` over nodes, and the folder that holds them. A node stands for one
    distinct set, named by a 64-bit fingerprint; copies share it.
    """
    folder = run_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"), _key().alias("key"))
    features = store(docs.mapInArrow(_features(size, min_percent), FEATURES), f"{folder}/features")
    meetings = docs.select("text").mapInArrow(_signed(size, min_percent), "signature long, node long") \
        .repartition("signature").sortWithinPartitions("signature", "node") \
        .mapInArrow(_meetings, "a long, b long, crowded boolean")
    meetings = store(meetings.groupBy("a", "b", "crowded").count(), f"{folder}/meetings")

    nodes = features.filter("node is not null").groupBy("node") \
        .agg(F.min("key").alias("key"), F.max("n_shingles").alias("n"), F.min("reserve").alias("reserve"))
    crowded = meetings.filter("crowded").groupBy(F.col("b").alias("node")).agg(F.sum("count").alias("crowds"))
    nodes = store(nodes.join(crowded, "node", "left")
                  .select("node", "key", "n", "reserve", (F.col("reserve") - F.coalesce("crowds", F.lit(0))).alias("left")),
                  f"{folder}/nodes")
    of = lambda c: nodes.select(F.col("node").alias(c), F.col("n").alias(f"{c}_n"), F.col("left").alias(f"{c}_left"))
    pairs = meetings.filter("not crowded").join(of("a"), "a").join(of("b"), "b") \
        .filter(F.col("count") >= F.least("a_left", "b_left")) \
        .filter(100 * F.least("a_n", "b_n") >= min_percent * F.greatest("a_n", "b_n")).select("a", "b")
    # An exposed node has too few other signatures. It may still do without as many
    # crowded ones as its reserve allows, and keeps the leaders it meets most.
    exposed = meetings.filter("crowded").join(nodes.filter("left < 1").select(F.col("node").alias("b"), "reserve"), "b")
    without = F.sum("count").over(Window.partitionBy("b").orderBy("count", "a"))
    exposed = store(exposed.withColumn("without", without).filter("without >= reserve").select("a", "b"), f"{folder}/exposed")
    families = store(meetings.filter("crowded").select("a", "b").join(exposed.select("a").distinct(), "a", "left_semi"),
                     f"{folder}/families")
    pairs = store(pairs.unionByName(exposed).filter("a != b").distinct(), f"{folder}/pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(families.select("b")).distinct().join(nodes, "node")
    wanted = store(wanted.select("key"), f"{folder}/wanted")
    sets = store(maybe_listed(docs.select("key", "text"), wanted).filter("listed").join(wanted, "key", "left_semi")
                 .dropDuplicates(["key"]).select("text").mapInArrow(_sets(size), "node long, n long, shingles array<long>"),
                 f"{folder}/sets")
    of = lambda c: sets.select(F.col("node").alias(c), F.col("n").alias(f"{c}_n"), F.col("shingles").alias(f"{c}_set"))
    checked = pairs.join(of("b"), "b").join(of("a"), "a") \
        .select("a", "b", "a_n", "b_n", F.size(F.array_intersect("a_set", "b_set")).alias("common"))
    links = store(checked.filter(_similar(F.col("common"), F.col("a_n"), F.col("b_n"), min_percent)).select("a", "b"),
                  f"{folder}/links")
    # A leader's links connect most of its family. What they can't decide is compared:
    # exposed nodes without such a link with all members, the others with those members
    # that do without this leader, unless other links already connect them with it.
    strays = exposed.join(links, ["a", "b"], "left_anti")
    joined = components(links, f"{folder}/joined")
    of = lambda c: joined.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label"))
    apart = families.join(exposed, ["a", "b"], "left_anti").join(of("a"), "a").join(of("b"), "b", "left") \
        .filter(~F.col("a_label").eqNullSafe(F.col("b_label"))).select("a", "b")
    more = _between(strays, families, sets, min_percent) \
        .unionByName(_between(exposed.join(links, ["a", "b"], "left_semi"), apart, sets, min_percent))
    more = store(more.distinct(), f"{folder}/family-links")
    links = joined.filter("node != label").select(F.col("label").alias("a"), F.col("node").alias("b"))
    return features.select("doc_id", "key", "n_shingles", "node"), links.unionByName(more), folder


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), size))
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            values = np.concatenate([*sets, np.zeros(0, U)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_fingerprint(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["node", "n", "shingles"])
    return run


def _between(some: DataFrame, others: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links between ``some`` and ``others`` of each family, block by block."""
    blocks = lambda rows, name: rows.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    counts = blocks(some, "some_blocks").join(blocks(others, "other_blocks"), "a")
    own = lambda n: F.pmod(F.xxhash64("b"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    x = some.join(counts, "a").select("a", "b", own("some_blocks").alias("i"), every("other_blocks").alias("j"), F.lit(True).alias("first"))
    y = others.join(counts, "a").select("a", "b", every("some_blocks").alias("i"), own("other_blocks").alias("j"), F.lit(False).alias("first"))
    rows = x.unionByName(y).join(sets.select(F.col("node").alias("b"), "shingles"), "b").withColumnRenamed("b", "node")
    return rows.groupBy("a", "i", "j").applyInPandas(_compare_blocks(min_percent), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are similar, directly or through
    others.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row
    per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest doc_id reachable by links, its own included). Two
    documents link when ``100 * |A and B| >= min_percent * |A or B|``. Texts that
    are null, empty or all white space have an empty set and link with nothing.
    Repeated rows are copies of each other; an empty table gives an empty result.
    """
    rows, links, folder = jaccard_links(docs, size, min_percent)
    labels = components(links, folder)
    first = rows.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    first = first.join(labels, "node", "left").select("node", "first", F.coalesce("label", "node").alias("label"))
    smallest = first.groupBy("label").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "label").select("node", "component_id")
    return rows.join(named, "node", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, min_percent: int = 80) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest
    doc_id; null ids come last. Texts without words are in no group and stay."""
    rows, links, folder = jaccard_links(docs, size, min_percent)
    labels = components(links, folder)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "copies")
    first = rows.filter("node is not null").groupBy("node", "doc_id", "key").agg(F.count("*").alias("copies")) \
        .groupBy("node").agg(F.min(order).alias("first"))
    kept = first.join(labels, "node", "left").groupBy(F.coalesce("label", "node")).agg(F.min("first").alias("first")) \
        .select("first.key", "first.copies")
    # Most rows stay and needn't be moved. The others are left out or, if the kept row is there
    # more than once, replaced by one of them.
    changed = rows.filter("node is not null").select("key").distinct().join(kept, "key", "left") \
        .filter("copies is null or copies > 1").select("key", F.col("copies").isNotNull().alias("repeated"))
    changed = store(changed, f"{folder}/changed")
    keyed = maybe_listed(docs.select(F.struct(*docs.columns).alias("row"), _key().alias("key")), changed)
    found = keyed.filter("listed").join(changed, "key", "left")
    return keyed.filter("not listed").select("row.*").unionByName(found.filter("repeated is null").select("row.*")) \
        .unionByName(found.filter("repeated").dropDuplicates(["key"]).select("row.*"))
