"""Language identification with a string kernel.

The kernel of two texts is the normalised number of distinct byte n-grams (one to
three bytes, letters only, lower case) that both hold. A Nyström approximation over
landmark texts turns it into features for one-versus-rest kernel ridge regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmill.llm.shingles import text_buffer

PER_LANGUAGE = 300
LANDMARKS = 256
GRAMS = 30_000  # of the landmarks' n-grams, the most frequent are kept; raise it for many languages
LEAST = 0.18  # short texts in a learned language score more, texts in another script less
RIDGE = 1e-2
CODES = (1 << 24) + (1 << 16) + (1 << 8)

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 0x20
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def grams(text: np.ndarray) -> np.ndarray:
    """Codes of all 1- to 3-byte grams of a text's bytes, with repeats."""
    b = _FOLD[np.concatenate(([0x20], text, [0x20]))]
    return np.concatenate((b + np.uint32((1 << 24) + (1 << 16)), ((b[:-1] << 8) | b[1:]) + np.uint32(1 << 24),
                           (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]))


@dataclass(frozen=True)
class Model:
    languages: list[str]
    kept: np.ndarray  # codes of the landmarks' grams
    weights: np.ndarray  # a row for each gram, a column for each language


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        found = [np.unique(grams(data[a:b])).astype(np.int32) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["lang", "grams"])


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model | None:
    """Fit on up to ``per_language`` different whole texts of each language, those with
    the smallest hashes, so that training needs the same memory at any size of the table.
    Takes ``text`` and ``lang``; returns None when there is nothing to learn."""
    labelled = labelled.filter("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = labelled.select("lang", "key").distinct().withColumn("place", place).filter(F.col("place") <= per_language)
    # As few keys as there will be texts on the driver; broadcast, so that no other text is shuffled.
    sample = labelled.join(F.broadcast(chosen), ["lang", "key"], "left_semi").dropDuplicates(["lang", "key"]).select("lang", "text") \
        .mapInArrow(_present, "lang string, grams array<int>").collect()
    if not sample:
        return None
    sample.sort(key=lambda r: (len(r.grams), r.grams))
    languages = sorted({r.lang for r in sample})
    by_language = {k: [np.array(r.grams) for r in sample if r.lang == k] for k in languages}
    each = max(1, LANDMARKS // len(languages))
    landmarks = [x for v in by_language.values() for x in v[::max(1, len(v) // each)][:each]]
    kept, times = np.unique(np.concatenate(landmarks), return_counts=True)
    kept = np.sort(kept[np.argsort(-times, kind="stable")[:GRAMS]])

    def presence(sets):
        out = np.zeros((len(sets), len(kept)), np.float32)
        for row, s in zip(out, sets):
            row[np.searchsorted(kept, s[np.isin(s, kept)])] = 1
        return out / np.sqrt(np.maximum(1, out.sum(axis=1, keepdims=True)))

    z = presence(landmarks)
    values, vectors = np.linalg.eigh((z @ z.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.concatenate([presence(v) @ z.T for v in by_language.values()]) @ root
    y = np.repeat(np.eye(len(languages)), [len(v) for v in by_language.values()], axis=0)
    weigh = 1 / np.repeat([len(v) for v in by_language.values()], [len(v) for v in by_language.values()])[:, None]
    ridge = RIDGE / len(x) * np.eye(x.shape[1])
    solved = np.linalg.solve(x.T @ (weigh * x) + ridge, x.T @ (weigh * y))
    return Model(languages, kept.astype(np.int32), (z.T @ (root @ solved)).astype(np.float32))


def _predict(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(CODES, -1, np.int16)
        place[model.kept] = np.arange(len(model.kept))
        names = np.array(model.languages, object)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for at in range(0, len(batch), 128):
                rows = range(at, min(at + 128, len(batch)))
                held = np.zeros((len(rows), len(model.kept) + 1), np.float32)
                for line, row in zip(held, rows):
                    for a in range(offsets[row], max(offsets[row + 1], offsets[row] + 1), 1 << 20):  # long texts in parts
                        line[place[grams(data[max(a - 2, offsets[row]):min(a + (1 << 20), offsets[row + 1])])]] = 1
                held = held[:, :-1]
                values = held @ model.weights / np.sqrt(np.maximum(1, held.sum(axis=1, keepdims=True)))
                best[rows], score[rows] = values.argmax(axis=1), values.max(axis=1).clip(0, 1)
            known = batch.column(2).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(known, names[best], "und"), pa.string()), pa.array(np.where(known, score, 0.0))],
                ["key", "lang_pred", "score"])
    return run


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, key: str, model: Model | None) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Returns one row per input row: the column ``key``, ``lang_pred`` and ``score``
    (0 to 1). A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there was nothing to learn from."""
    kind = docs.schema[key].dataType.simpleString()
    if model is None:
        return docs.select(key, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(F.col(key).alias("key"), "text", has_letter().alias("letter")) \
        .mapInArrow(_predict(model), f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def keep_languages(docs: DataFrame, model: Model | None, languages: list[str] | None = None, least: float = LEAST) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages`` (null: any learned one)
    with a score of ``least`` or more, with all their columns. Texts that are null or have
    no letter go. Without a model nothing is known of languages, and all others stay."""
    if model is None:
        return docs.filter(has_letter())
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    wanted = F.col("lang_pred").isin(model.languages if languages is None else languages)
    return predict(rows, "row", model).filter(wanted & (F.col("score") >= least)).select("row.*")
