"""The trie of conversation prefixes: what conversations share from their first turn on.

A node is a distinct sequence of first turns, named by a 64-bit fingerprint. Totals over
subtrees are found by time-forward processing: nodes are sorted deepest level first, and each
sends its totals to its parent through a priority queue that spills to disk.

The trie is cut into shards first. Nodes that very many conversations share form its top,
which holds a few thousand nodes at any scale. What hangs below is one shard for each branch,
so no branch grows with the share of conversations that begin alike. Shards are processed side
by side, and the top after them, from the totals of the shards' roots."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.components import store
from tripmill.session import run_dir

ROOT = 0
SHARED = 1000  # a node of the top has more conversations than this,
TOP = 4000  # and more than the table's rows divided by this, so the top has fewer nodes than this
BUCKET = 4096
TOTALS = ("n_children", "n_leaves", "saved")


class TotalsQueue:
    """Totals on their way to parents, taken out in the order of the parents' names.

    Totals for one parent are added up. Beyond ``most`` rows they go to a sorted run in a
    temporary file, which disappears with the task."""

    def __init__(self, most: int = 1_000_000):
        self.most, self.held, self.size, self.runs = most, [], 0, []

    def push(self, parents: np.ndarray, totals: np.ndarray) -> None:
        self.held.append(np.vstack((parents, totals)))
        self.size += len(parents)
        if self.size > self.most:
            run = self._sorted()
            file = tempfile.TemporaryFile()
            run.tofile(file)
            file.flush()
            self.runs.append([np.memmap(file, np.int64, "r", shape=run.shape), 0])

    def _sorted(self) -> np.ndarray:
        rows = np.hstack(self.held)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        first = np.flatnonzero(np.concatenate(([True], rows[0, 1:] != rows[0, :-1])))
        self.held, self.size = [], 0
        return np.vstack((rows[0, first], np.add.reduceat(rows[1:], first, axis=1)))

    def pop(self, parents: np.ndarray) -> np.ndarray:
        """The totals for these parents, which are sorted and follow those taken before."""
        if self.held:
            self.runs.append([self._sorted(), 0])
        found = np.zeros((len(TOTALS), len(parents)), np.int64)
        for run in self.runs:
            rows, start = run
            run[1] = stop = start + int(np.searchsorted(rows[0, start:], parents[-1], "right"))
            np.add.at(found, (slice(None), np.searchsorted(parents, rows[0, start:stop])), rows[1:, start:stop])
        return found


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the totals of nodes that are sorted deepest first, then by name.

    A node comes with what it has by itself or from other shards. The root of a shard sends
    nothing, as its parent is elsewhere."""
    level, waiting, coming = None, TotalsQueue(), TotalsQueue()
    for batch in batches:
        if not len(batch):
            continue
        node, depth, parent, shard = (batch.column(c).fill_null(ROOT).to_numpy() for c in ("node", "depth", "parent", "shard"))
        totals = np.vstack([batch.column(c).to_numpy(zero_copy_only=False) for c in TOTALS])
        edges = np.flatnonzero(np.concatenate(([True], depth[1:] != depth[:-1], [True])))
        for i, j in zip(edges[:-1], edges[1:]):
            if depth[i] != level:
                level, waiting, coming = depth[i], coming, TotalsQueue()
            own = totals[:, i:j]
            own += waiting.pop(node[i:j])
            own[1, own[0] == 0] = 1
            sends = node[i:j] != shard[i:j]
            if sends.any():
                coming.push(parent[i:j][sends], np.vstack((np.ones(sends.sum(), np.int64), own[1:, sends])))
        at = {c: batch.schema.get_field_index(c) for c in TOTALS}
        columns = batch.columns
        for c, values in zip(TOTALS, totals):
            columns[at[c]] = pa.array(values)
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _complete(nodes: DataFrame) -> DataFrame:
    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_pass_up, nodes.schema)


def prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes: ``(conv_id, depth, node, parent, chars, last)``, without
    the root. Turns are ordered by ``turn``, null first; equal ones by a hash of role and text."""
    said = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", "turn", said.alias("said"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said")
    placed = rows.withColumns({"depth": F.row_number().over(order).cast("long"), "last": F.lead("said").over(order).isNull()}) \
        .withColumn("step", F.xxhash64("depth", "said"))
    node = F.expr("bit_xor(step)").over(Window.partitionBy("conv_id").orderBy("depth"))
    return placed.withColumn("node", node) \
        .select("conv_id", "depth", "node", F.col("node").bitwiseXOR(F.col("step")).alias("parent"), "chars", "last")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns (conv_id, turn, role, text)``.

    ``conversations (conv_id)`` also names those without a turn; they belong to the root. The
    result has one row per node: ``node`` and ``parent`` (fingerprints; the root is 0 and has no
    parent), ``depth``, ``conv_id`` (its smallest member), ``parent_conv_id``, ``n_convs``
    (conversations that begin with it), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree, itself included) and ``saved``: over its subtree, the characters of each node's
    last turn times the conversations that needn't store it again. The second result holds the
    node at which each conversation ends: ``(node, conv_id)``.

    Null roles and texts count as empty. Repeated turns count as further turns. Other columns
    are ignored. Without any conversation both results are empty."""
    folder = run_dir(turns.sparkSession, "prefix-trie")
    paths = store(prefixes(turns), f"{folder}/paths")
    every = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    every = store(every.distinct(), f"{folder}/conversations")
    none = F.lit(0).cast("long")
    nodes = paths.groupBy("node").agg(F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
                                      F.count("*").alias("n_convs"), F.min("chars").alias("chars"))
    root = every.agg(F.lit(ROOT).cast("long").alias("node"), none.alias("depth"), F.lit(None).cast("long").alias("parent"),
                     F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), none.alias("chars")).filter("n_convs > 0")
    nodes = nodes.unionByName(root).select("node", "depth", "parent", "conv_id", "n_convs", none.alias("n_children"),
                                           none.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    nodes = store(nodes, f"{folder}/nodes")

    is_top = (F.col("n_convs") > max(SHARED, paths.count() // TOP)) | (F.col("node") == ROOT)
    top = nodes.filter(is_top)
    names = F.broadcast(top.select("node"))  # fewer than TOP and the root
    # Each conversation leaves the top at one node, the root of the shard that its own nodes are in.
    left = paths.join(names.withColumnRenamed("node", "parent"), "parent", "left_semi").join(names, "node", "left_anti") \
        .select("conv_id", F.col("node").alias("shard"))
    below = nodes.filter(~is_top).join(left, "conv_id").select(*nodes.columns, "shard").repartition("shard")
    below = store(_complete(below), f"{folder}/shards")
    sums = below.filter("node = shard").groupBy(F.col("parent").alias("node")) \
        .agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("more"))
    add = lambda total, more: (F.col(total) + F.coalesce(more, F.lit(0))).alias(total)
    top = top.join(sums, "node", "left") \
        .select("node", "depth", "parent", "conv_id", "n_convs", add("n_children", "children"), add("n_leaves", "leaves"),
                add("saved", "more"), F.lit(ROOT).cast("long").alias("shard"))
    whole = below.unionByName(_complete(top.coalesce(1))).drop("shard")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = paths.filter("last").select("node", "conv_id")
    turnless = every.join(ends, "conv_id", "left_anti").select(F.lit(ROOT).cast("long").alias("node"), "conv_id")
    return whole.join(parents, "parent", "left"), ends.unionByName(turnless)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's parts joined by commas, from rows sorted by node and part."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if key != node:
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], ["node", "sha256"])


def digest_members(ends: DataFrame) -> DataFrame:
    """For each node of ``ends (node, conv_id)``, the lower-case SHA-256 of its conversations'
    ids in ascending order, joined by commas: ``(node, sha256)``.

    A digest has to be taken in order, so one task takes a node's. It reads text that other
    tasks have joined, one row for up to 4096 ids, and keeps none of it."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return ends.groupBy("node", F.floor(F.col("conv_id") / BUCKET).alias("part")).agg(F.array_join(ids, ",").alias("ids")) \
        .repartition("node").sortWithinPartitions("node", "part").mapInArrow(_digests, "node long, sha256 string")
