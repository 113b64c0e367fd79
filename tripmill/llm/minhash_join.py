"""Near copies of texts by an inverted join over MinHash signatures.

A signature has 64 coordinates. Each is posted under its number and value, and two sets with a
Jaccard similarity of 0.8 agree on 51 of them on average; fewer than 32 has a chance of 2 in
10^8. Two sets that agree on 32 still share a coordinate when each leaves out its 31 most
common ones. So common passages, which fill long posting lists, are skipped, and only what is
left is joined.

All holders of one posting form a family around its smallest member. They are compared with
that member first, which joins most of a family in as many comparisons as it has members.
Only those that the links found so far leave apart are compared with the others. In every
comparison collisions of coordinates are counted first; pairs with enough are then decided by
their whole sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmill.llm.components import components, store
from tripmill.llm.shingles import mix, shingle_sets
from tripmill.session import run_dir

U = np.uint64
COORDINATES = 64
MATCHES = 32
SLICE = 1 << 18  # set elements hashed at a time
SMALL = 400  # comparisons of a family that are written out as pairs
ROWS, ELEMENTS = 1024, 1_000_000  # of one side of a block in larger families

_MASKS = mix(np.arange(1, COORDINATES + 1, dtype=U))
_FACTORS = mix(_MASKS) | U(1)


def fingerprint(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + U(len(shingles))], U)).view(np.int64)[0])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest 32-bit hash of each set under each coordinate's hash function; the sets
    aren't empty."""
    out = np.zeros((len(sets), COORDINATES), np.uint32)
    sizes = np.array([len(s) for s in sets])
    row = 0
    while row < len(sets):
        stop = row + max(1, int(np.searchsorted(np.cumsum(sizes[row:]), SLICE, "right")))
        values = np.concatenate(sets[row:stop])
        first = np.concatenate(([0], np.cumsum(sizes[row:stop])[:-1]))
        for k in range(COORDINATES):
            hashed = ((values ^ _MASKS[k]) * _FACTORS[k]) >> U(32)
            out[row:stop, k] = np.minimum.reduceat(hashed, first)
        row = stop
    return out.view(np.int32)


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, signed, waiting, held = [], [], [], [], 0
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                nodes.append(fingerprint(shingles) if len(shingles) else None)
                if len(shingles):
                    waiting.append(shingles)
                    held += len(shingles)
                if held > SLICE:
                    signed.append(signatures(waiting))
                    waiting, held = [], 0
            if waiting:
                signed.append(signatures(waiting))
            values = np.concatenate(signed).ravel() if signed else np.zeros(0, np.int32)
            ends = np.concatenate(([0], np.cumsum([COORDINATES if n else 0 for n in counts]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["doc_id", "key", "n_shingles", "node", "signature"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), size))
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            values = np.concatenate([*sets, np.zeros(0, U)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([fingerprint(s) for s in sets], pa.int64()),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["node", "shingles"])
    return run


def _posted(signature: Column) -> Column:
    """Each coordinate's number and value as one number."""
    return F.transform(signature, lambda value, k: k.cast("long") * F.lit(1 << 32) + value)


def postings(nodes: DataFrame) -> DataFrame:
    """For ``nodes (node, signature)``: the members of each family, ``(leader, node)``.

    Coordinates that no other node shares are left out, and of each node's others, the most
    common ones that a pair with enough collisions can do without."""
    rows = nodes.select("node", F.explode(_posted(F.col("signature"))).alias("posting"))
    usage = rows.groupBy("posting").agg(F.count("*").alias("holders"), F.min("node").alias("leader")).filter("holders > 1")
    common = Window.partitionBy("node").orderBy(F.desc("holders"), "posting")
    return rows.join(usage, "posting").withColumn("place", F.row_number().over(common)) \
        .filter(F.col("place") >= MATCHES).select("leader", "node").distinct()


def _similar(common, a, b, min_percent: int):
    return 100 * common >= min_percent * (a + b - common)


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs (a, b)`` that have enough collisions and, on their whole sets, are similar."""
    of = lambda c: nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"{c}_n"), F.col("signature").alias(f"{c}_signature"))
    collisions = F.size(F.array_intersect(_posted(F.col("a_signature")), _posted(F.col("b_signature"))))
    met = pairs.join(of("a"), "a").join(of("b"), "b") \
        .filter(100 * F.least("a_n", "b_n") >= min_percent * F.greatest("a_n", "b_n")) \
        .filter(collisions >= MATCHES).select("a", "b", "a_n", "b_n")
    of = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set"))
    return met.join(of("a"), "a").join(of("b"), "b") \
        .filter(_similar(F.size(F.array_intersect("a_set", "b_set")), F.col("a_n"), F.col("b_n"), min_percent)).select("a", "b")


def _compare_blocks(min_percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the strays of one block and the members of another that stand apart.
        What a link joins is one group from then on, so a block has fewer links than groups."""
        codes, labels = pd.factorize(rows["label"])
        rows, group = rows.assign(code=codes), np.arange(len(labels))
        strays, members = rows[rows["stray"]], rows[~rows["stray"]]
        found = []
        if len(strays) and len(members):
            one, two = (np.stack(x.signature.to_list()) for x in (strays, members))
            met = np.zeros((len(one), len(two)), np.uint8)
            for k in range(COORDINATES):
                met += one[:, k, None] == two[None, :, k]
            code, node, sets = members.code.to_numpy(), members.node.to_numpy(), members.shingles.to_numpy()
            for i, stray in enumerate(strays.itertuples()):
                near = np.flatnonzero((met[i] >= MATCHES) & (group[code] != group[stray.code]))
                if not len(near):
                    continue
                sizes = np.array([len(sets[j]) for j in near])
                values, own = np.concatenate(sets[near]), np.sort(stray.shingles)
                shared = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
                common = np.add.reduceat(shared, np.concatenate(([0], np.cumsum(sizes)[:-1])), dtype=np.int64)
                near = near[_similar(common, sizes, len(own), min_percent)]
                joined, first = np.unique(group[code[near]], return_index=True)
                group[np.isin(group, joined)] = group[stray.code]
                found += [(stray.node, node[j]) for j in near[first]]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
    return run


def _apart(families: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Families that are not all linked yet: their members with labels, the strays marked
    (members outside the largest linked group), and how many strays and blocks there are."""
    named = labels.join(nodes.select("node", "n_shingles"), "node", "right") \
        .select("node", "n_shingles", F.coalesce("label", "node").alias("label"))
    rows = families.join(named, "node")
    largest = rows.groupBy("leader", "label").agg(F.struct(F.count("*"), "label").alias("size")) \
        .groupBy("leader").agg(F.max("size")["label"].alias("main"), F.count("*").alias("labels"))
    rows = rows.join(largest.filter("labels > 1"), "leader") \
        .select("leader", "node", "label", "n_shingles", (F.col("label") != F.col("main")).alias("stray"))
    size = lambda rows: F.ceil(F.greatest(F.count(F.when(rows, 1)) / ROWS, F.sum(F.when(rows, F.col("n_shingles"))) / ELEMENTS)).cast("int")
    sizes = rows.groupBy("leader").agg(F.count_if("stray").alias("strays"), F.count("*").alias("members"),
                                       size(F.col("stray")).alias("stray_blocks"), size(F.lit(True)).alias("member_blocks"))
    return rows.join(sizes, "leader")


def _between_strays(apart: DataFrame, nodes: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links of strays with members of other labels."""
    few = F.col("strays") * F.col("members") <= SMALL
    gathered = apart.filter(few).groupBy("leader") \
        .agg(F.collect_list(F.struct("node", "label", "stray")).alias("members"))
    pairs = gathered.select("members", F.explode(F.filter("members", lambda m: m.stray)).alias("s")) \
        .select("s", F.explode("members").alias("m")).filter("s.label != m.label") \
        .select(F.least("s.node", "m.node").alias("a"), F.greatest("s.node", "m.node").alias("b")).distinct()

    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    side = lambda rows, i, j, stray: rows.select("leader", "node", "label", i.alias("i"), j.alias("j"), F.lit(stray).alias("stray"))
    many = apart.filter(~few)
    blocks = side(many.filter("stray"), own("stray_blocks"), every("member_blocks"), True) \
        .unionByName(side(many, every("stray_blocks"), own("member_blocks"), False))
    compared = blocks.join(nodes.select("node", "signature"), "node").join(sets, "node") \
        .groupBy("leader", "i", "j").applyInPandas(_compare_blocks(min_percent), "a long, b long")
    return _confirmed(pairs, nodes, sets, min_percent).unionByName(compared)


def near_copies(docs: DataFrame, size: int = 4, min_percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are similar, directly or through others.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input
    row: ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest doc_id
    reachable by links, its own included) and ``kept`` (whether that is its own). Two documents
    link when ``100 * |A and B| >= min_percent * |A or B|``. Texts that are null, empty or all
    white space have an empty set, link with nothing and are kept. Repeated rows are copies of
    each other and are kept or left alike; a row without an id is never kept for its group.
    An empty table gives an empty result.
    """
    folder = run_dir(docs.sparkSession, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"), F.xxhash64("doc_id", "text").alias("key"))
    rows = store(docs.mapInArrow(_features(size), "doc_id long, key long, n_shingles long, node long, signature array<int>"), f"{folder}/rows")
    nodes = rows.filter("node is not null").groupBy("node") \
        .agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"),
             F.first("signature").alias("signature"))
    nodes = store(nodes, f"{folder}/nodes")
    families = store(postings(nodes), f"{folder}/families")
    wanted = families.select("node").union(families.select("leader")).distinct().join(nodes, "node").select("key")
    sets = store(docs.join(wanted, "key", "left_semi").select("text").mapInArrow(_sets(size), "node long, shingles array<long>")
                 .dropDuplicates(["node"]), f"{folder}/sets")

    pairs = families.filter("leader != node").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    links = store(_confirmed(pairs, nodes, sets, min_percent), f"{folder}/links")
    labels = components(links, f"{folder}/first")
    apart = store(_apart(families, nodes, labels), f"{folder}/apart")
    more = store(_between_strays(apart, nodes, sets, min_percent), f"{folder}/more-links")
    if not more.isEmpty():
        found = labels.filter("node != label").select(F.col("label").alias("a"), F.col("node").alias("b"))
        labels = components(found.unionByName(more), f"{folder}/second")

    named = nodes.select("node", "doc_id").join(labels, "node", "left").select("node", "doc_id", F.coalesce("label", "node").alias("label"))
    smallest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "label").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.drop("signature").join(named, "node", "left") \
        .select("doc_id", "n_shingles", component.alias("component_id"),
                (F.col("node").isNull() | F.coalesce(F.col("doc_id") == component, F.lit(False))).alias("kept"))
