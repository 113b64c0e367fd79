"""Shards that all follow the mixture of sources, by proportional interleaving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_GROUP = 20_000


def _before(order: str, within: list[str]) -> Column:
    """Rows in the groups before each one."""
    window = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("count").over(window), F.lit(0))


def interleave(rows: DataFrame, strata: str, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` whose sizes differ by one at most and whose
    mixture of ``strata`` values matches that of the whole table.

    Rows are shuffled by a seeded hash of their values and ranked within their
    stratum; the rank divided by the stratum's size spreads each stratum evenly, and
    the order by that fraction is cut into equal parts. Returns ``row`` (a struct of
    the input's columns, so that no name can clash), ``shard`` and ``slot``, the
    place within the shard from 0. A null stratum is a stratum of its own; repeated
    rows each get a place; an empty table gives an empty result.

    No stratum is ever sorted in one task: ranks come from counts of small hash
    groups plus a row number inside each group.
    """
    total = rows.count()
    groups = total // ROWS_PER_GROUP + 1
    rows = rows.select(F.struct("*").alias("row"), F.col(strata).alias("stratum"),
                       F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns]).alias("mixed")) \
        .withColumn("part", F.pmod("mixed", F.lit(groups)))
    parts = rows.groupBy("stratum", "part").count()
    sizes = parts.groupBy(F.col("stratum").alias("own")).agg(F.sum("count").alias("size"))
    parts = parts.withColumn("before", _before("part", ["stratum"])) \
        .join(sizes, F.col("stratum").eqNullSafe(F.col("own"))) \
        .select(F.col("stratum").alias("own"), F.col("part").alias("own_part"), "before", "size")
    inside = Window.partitionBy("stratum", "part").orderBy("mixed")
    ranked = rows.withColumn("number", F.row_number().over(inside)) \
        .join(parts, F.col("stratum").eqNullSafe(F.col("own")) & (F.col("part") == F.col("own_part"))) \
        .select("row", "mixed", ((F.col("before") + F.col("number") - 0.5) / F.col("size")).alias("fraction")) \
        .withColumn("part", F.floor(F.col("fraction") * groups))
    parts = ranked.groupBy("part").count()
    parts = parts.select(F.col("part").alias("own_part"), _before("part", []).alias("before"))
    inside = Window.partitionBy("part").orderBy("fraction", "mixed")
    place = F.col("before") + F.col("number") - 1
    return ranked.withColumn("number", F.row_number().over(inside)).join(parts, F.col("part") == F.col("own_part")) \
        .select("row", place.alias("place")).withColumn("shard", F.expr(f"(place * {shards}L) div {max(total, 1)}L").cast("int")) \
        .select("row", "shard", (F.col("place") - F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")).alias("slot"))
