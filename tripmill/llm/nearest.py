"""Exact top-k search by inner product, as a Voronoi k-nearest-neighbour join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIVOTS = 32
RINGS = 32
BLOCK = 20_000


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _assign(pivots: np.ndarray, norm2: float, size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest pivot of each vector and the distance to it. A last coordinate
        gives all data vectors the same length; queries have 0 there."""
        for rows in batches:
            x = _matrix(rows.vector, size)
            last = np.where(rows["query"], 0, np.sqrt(np.maximum(0, norm2 - (x * x).sum(axis=1))))
            x = np.column_stack((x, last))
            d2 = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
            cell = d2.argmin(axis=1)
            yield rows.assign(cell=cell.astype(np.int32), distance=np.sqrt(np.maximum(0, d2.min(axis=1))))
    return run


def _local(k: int, size: int):
    def run(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The k best rows of one data block for each query that needs the block."""
        found, x, ids = [], _matrix(data.vector, size), data.vec_id.to_numpy()
        for at in range(0, len(queries) if len(data) else 0, 256):
            part = queries.iloc[at:at + 256]
            scores = _matrix(part.vector, size) @ x.T
            for own, line in zip(part.vec_id, scores):
                line[ids == own] = -np.inf
                near = np.flatnonzero(line >= np.partition(line, -k)[-k]) if len(line) > k else np.arange(len(line))
                near = near[ids[near] != own]
                near = near[np.lexsort((ids[near], -line[near]))][:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near], "score": line[near].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(np.int64)
    return run


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query its k highest integer inner products with all other vectors.

    Takes ``vec_id long`` and ``embedding array<float>``; ``is_query`` is a condition
    on ``vec_id``. Components become ``floor(scale * x)``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id, and a
    query with fewer than k candidates gets them all. Vectors that are null or hold
    null or non-finite components take no part; shorter ones count as padded with 0;
    repeated rows are candidates of their own, except for a query of the same id.
    Sums must stay below 2**53, where doubles are exact.

    With all data vectors brought to one length by an extra coordinate, a higher
    product is a smaller distance. Queries and data go to the nearest of ``PIVOTS``
    sampled vectors. Counts of data by cell and ring of distance bound how far a
    cell's queries can have to look, and by the triangle inequality a group of
    queries is copied only to the rings within that bound. Each block then finds its
    k best, and the best of those are the result.
    """
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    finite = F.col("embedding").isNotNull() & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = vectors.filter(F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull()) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v)
    size, norm2 = rows.agg(F.max(F.size("vector")), F.max(norm)).first()
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score long"
    if not size:
        return spark.createDataFrame([], result)
    sample = pd.DataFrame({"vector": [r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]})
    pivots = _matrix(sample.vector, size)
    pivots = np.column_stack((pivots, np.sqrt(np.maximum(0, norm2 - (pivots * pivots).sum(axis=1)))))

    kind = "vec_id long, vector array<double>, query boolean, cell int, distance double"
    assigned = lambda r, query: r.withColumn("query", F.lit(query)).mapInPandas(_assign(pivots, norm2, size), kind).drop("query")
    width = 4 * float(np.sqrt(norm2 + 1)) / RINGS
    ring = F.floor(F.col("distance") / width).cast("int")
    data = assigned(rows, False).withColumn("ring", ring)
    queries = assigned(rows.filter(is_query), True)
    rings = data.groupBy("cell", "ring").count().toPandas()  # PIVOTS * RINGS rows at most
    groups = queries.groupBy("cell").agg(F.max("distance").alias("radius")).toPandas()
    own = rows.filter(is_query).groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0
    enough = k + own  # so many rows hold k others for each query, however often its own id is repeated
    between = np.sqrt(np.maximum(0, ((pivots[:, None] - pivots) ** 2).sum(axis=2)))
    plan = []
    for cell, radius in zip(groups.cell, groups.radius):
        apart = between[cell][rings.cell]
        most = (apart + radius + (rings.ring + 1) * width).to_numpy()
        order = np.argsort(most)
        last = np.searchsorted(np.cumsum(rings["count"].to_numpy()[order]), enough)
        bound = most[order][last] if rings["count"].sum() >= enough else np.inf
        least = np.maximum(apart - radius - (rings.ring + 1) * width, rings.ring * width - apart - radius)
        plan += [(int(cell), int(c), int(r), int(n)) for c, r, n, d in zip(rings.cell, rings.ring, rings["count"], least) if d <= bound * (1 + 1e-9) + 1e-6]
    if not plan:
        return spark.createDataFrame([], result)
    plan = spark.createDataFrame(plan, "cell int, to_cell int, to_ring int, rows long")
    blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
    sizes = plan.select(F.col("to_cell").alias("cell"), F.col("to_ring").alias("ring"), blocks.alias("blocks")).distinct()
    data = data.join(sizes, ["cell", "ring"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")) \
        .select("vec_id", "vector", "cell", "ring", "block")
    queries = queries.join(plan, "cell").select("vec_id", "vector", F.col("to_cell").alias("cell"), F.col("to_ring").alias("ring"),
                                                F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    keys = ["cell", "ring", "block"]
    best = data.groupBy(*keys).cogroup(queries.distinct().groupBy(*keys)).applyInPandas(_local(k, size), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
