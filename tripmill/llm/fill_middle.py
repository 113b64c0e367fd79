"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Cuts fall between units, which are runs of ASCII letters and single other characters. The
UTF-8 bytes of many texts are put in four classes and indexed by one wavelet matrix. Ranks of
the classes that begin a unit add up to the units before any position, so bisection on ranks
finds each cut, and ranks of continuation bytes turn it into a count of characters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill.llm.shingles import text_buffer
from tripmill.llm.wavelet import WaveletMatrix
from tripmill.llm.words import slices

# Classes of bytes: another character's first byte, a run's first letter, its further letters,
# and continuation bytes.
OTHER, FIRST, INNER, CONTINUED = range(4)

MARKS = ("<P>", "<S>", "<M>")

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte; runs of letters end where a text starts."""
    letter = _LETTER[data]
    after = np.concatenate(([False], letter[:-1]))
    after[starts[starts < len(data)]] = False
    return np.where(letter, np.where(after, INNER, FIRST), np.where(data & 0xC0 == 0x80, CONTINUED, OTHER)).astype(np.uint8)


def find_cuts(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its two cuts.

    With n units, a draw cuts behind the first ``draw % (n + 1)`` of them."""
    data, offsets = text_buffer(texts)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    index = WaveletMatrix(byte_classes(data, offsets[:-1]), 2)
    begun = lambda at: index.rank(OTHER, at) + index.rank(FIRST, at)
    first, last = offsets[:-1], offsets[1:]
    before = begun(first)
    units = begun(last) - before

    def cut(wanted: np.ndarray) -> np.ndarray:
        """The last place with no more than the wanted units before it, which is where the
        next unit starts or the text ends."""
        low, high = first.copy(), last.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = begun(middle) - before <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low - first - index.rank(CONTINUED, low) + index.rank(CONTINUED, first)

    one, two = (d % (units + 1) for d in draws)
    return units, cut(np.minimum(one, two)), cut(np.maximum(one, two))


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("units", "prefix", "upto")]))
def _cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    found = [(np.zeros(0, np.int64),) * 3]
    for row, part in slices(texts):
        draws = tuple(x[row:row + len(part)].to_numpy(zero_copy_only=False) for x in (one, two))
        found.append(find_cuts(part, draws))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], ["units", "prefix", "upto"])


def draw(key: str, seed: int, number: int) -> Column:
    """An unsigned 32-bit number that depends on seed and key only; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange the whole text of each row of ``docs (doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``n`` (units of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. In form ``psm`` the marked prefix and
    suffix stand before the middle, in ``spm`` the suffix comes first. ``plain_percent`` of
    the texts stay as they are, as do empty texts and those that hold a mark; their form is
    ``plain`` and their lengths are null. Cuts and form depend on ``doc_id`` and ``seed``, so
    repeated rows come out alike. A null text counts as empty. Other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), *[draw("doc_id", seed, k).alias(f"h{k + 1}") for k in range(4)]) \
        .withColumn("cut", _cuts("text", "h1", "h2"))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains("text", F.lit(mark))
    form = F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= 100 - plain_percent), "plain") \
        .when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm")
    first, upto = F.col("cut.prefix").cast("int"), F.col("cut.upto").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, upto - first)
    suffix = F.substring("text", upto + 1, F.length("text"))
    p, s, m = map(F.lit, MARKS)
    output = F.when(F.col("form") == "plain", F.col("text")) \
        .when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle)) \
        .otherwise(F.concat(s, suffix, p, prefix, m, middle))
    length = lambda value: F.when(F.col("form") != "plain", value)
    return rows.withColumn("form", form) \
        .select("doc_id", F.col("cut.units").alias("n"), "form", length(F.col("cut.prefix")).alias("prefix_chars"),
                length(F.col("cut.upto") - F.col("cut.prefix")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged. No text with a mark was, so the marks of
    an output are its own."""
    parts = F.split(output, "|".join(MARKS), -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
