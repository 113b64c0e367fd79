"""Find the rows of a wide table whose key is in a list without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 25
_BIT = "cast(pmod(key, 64) as int)"


def maybe_listed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``listed``: true wherever ``key``, a 64-bit hash, is in
    ``keys (key)``, and for a few other rows, which a join then tells apart.

    The keys are marked in a map of ``PLACES`` bits. That bounds what each executor receives,
    however many keys there are; with more of them, more other rows are marked by chance."""
    word = F.shiftright(F.pmod("key", F.lit(PLACES)), 6).alias("word")
    marks = keys.select(word, F.expr(f"shiftleft(1L, {_BIT})").alias("mark")).groupBy("word").agg(F.bit_or("mark").alias("marks"))
    return rows.select("*", word).join(F.broadcast(marks), "word", "left") \
        .select(*rows.columns, F.expr(f"coalesce(shiftright(marks, {_BIT}) & 1L, 0L) = 1L").alias("listed"))
