"""Token ids as compressed binary files with an index for single documents.

A store is a folder with two Parquet tables. ``dictionary`` holds one zstandard
dictionary and its SHA-256. ``packs`` holds rows of a few megabytes: the ids of
consecutive documents, each compressed by itself with that dictionary, beside the
documents' ids, token counts and byte offsets. Reading one document takes one pack
row, found by the range of its ids, and decompresses nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zlib
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmill.llm.words import slices, word_encoder

SAMPLE_DOCS = 1000
SAMPLE_BYTES = 1 << 16
DICTIONARY_BYTES = 1 << 16
PACK_BYTES = 4 << 20
RANGE_BYTES = 64 << 20  # text that one task encodes, about
LEVEL = 1
PACKS = ("part int, pack int, before long, first_doc long, last_doc long, dictionary string, "
         "doc_ids array<long>, n_tokens array<long>, ends array<long>, frames binary")


def _encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int):
    """Document ids with their token ids, end id included, a slice at a time."""
    encoder = word_encoder(path)
    for batch in batches:
        for row, texts in slices(batch.column(1)):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], np.uint32(end_id))
            offsets = offsets + np.arange(len(offsets))
            yield batch.column(0)[row:row + len(texts)].to_pylist(), ids, offsets


def _samples(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, offsets in _encoded(batches, path, end_id):
            parts = [ids[a:b].tobytes()[:SAMPLE_BYTES] for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["ids"])
    return run


def train_dictionary(docs: DataFrame, path: str, end_id: int) -> bytes:
    """A dictionary trained on the serialized ids of about ``SAMPLE_DOCS`` documents,
    chosen by a hash of their id, of at most ``SAMPLE_BYTES`` each. It only affects
    the size of the files."""
    total = max(1, docs.count())
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < SAMPLE_DOCS)
    samples = [bytes(r.ids) for r in chosen.mapInArrow(_samples(path, end_id), "ids binary").limit(2 * SAMPLE_DOCS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: they serve as they are
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def _pack(path: str, end_id: int, data: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(data))
        name, part = hashlib.sha256(data).hexdigest(), TaskContext.get().partitionId()
        pack, before, size, docs, counts, frames = 0, 0, 0, [], [], []

        def row():
            known = [d for d in docs if d is not None]
            values = [part, pack, before, min(known, default=None), max(known, default=None), name,
                      docs, counts, np.cumsum([len(f) for f in frames]), b"".join(frames)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(),
                     pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              [c.split()[0] for c in PACKS.split(", ")])

        for doc_ids, ids, offsets in _encoded(batches, path, end_id):
            for doc, a, b in zip(doc_ids, offsets[:-1], offsets[1:]):
                frame = press.compress(ids[a:b].tobytes())
                docs.append(doc)
                counts.append(int(b - a))
                frames.append(frame)
                size += len(frame)
                if size >= PACK_BYTES:
                    yield row()
                    pack, before, size, docs, counts, frames = pack + 1, before + sum(counts), 0, [], [], []
        if docs:
            yield row()
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of whole texts, each followed by ``end_id``, in ascending
    order of ``doc_id``. A null text counts as empty; rows with a null id come first;
    repeated rows are all written; an empty table gives an empty store. The number of
    ranges of ids grows with the text, so that a task's share of it doesn't."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    data = train_dictionary(docs, tokenizer, end_id)
    spark.createDataFrame([(hashlib.sha256(data).hexdigest(), data)], "dictionary string, data binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(_pack(tokenizer, end_id, data), PACKS) \
        .write.option("compression", "none").parquet(f"{folder}/packs")


def _packs(spark: SparkSession, folder: str) -> tuple[DataFrame, bytes]:
    name, data = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(data).hexdigest() != name:
        raise ValueError(f"the dictionary in {folder} does not match its hash")
    return spark.read.schema(PACKS).parquet(f"{folder}/packs"), bytes(data)


def _unpack(data: bytes, wanted: int | None, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, name = zstandard.ZstdDecompressor(dict_data=_dictionary(data)), hashlib.sha256(data).hexdigest()
        for batch in batches:
            for p in batch.to_pylist():
                if p["dictionary"] != name:
                    raise ValueError(f"a pack needs dictionary {p['dictionary']}, the store has {name}")
                starts = p["start"] + np.cumsum([0, *p["n_tokens"]])
                rows = [(d, int(s), n, press.decompress(p["frames"][a:b], max_output_size=4 * n))
                        for d, s, n, a, b in zip(p["doc_ids"], starts, p["n_tokens"], [0, *p["ends"]], p["ends"])
                        if wanted is None or d == wanted]
                docs, starts, counts, ids = zip(*rows) if rows else ((), (), (), ())
                last = pa.array(map(zlib.crc32, ids), pa.int64()) if digest else \
                    pa.array([np.frombuffer(x, np.uint32).astype(np.int32) for x in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), last],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"])
    return run


def read_tokens(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """Every stored document with ``start`` (ids of all documents before it),
    ``n_tokens`` and its ``ids``, or with ``digest`` their CRC-32 as ``ids_crc32``."""
    packs, data = _packs(spark, folder)
    parts = packs.groupBy("part").agg(F.max_by(F.col("before") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b), "pack").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    packs = packs.join(parts.select("part", F.coalesce(before, F.lit(0)).alias("offset")), "part") \
        .select("dictionary", (F.col("offset") + F.col("before")).alias("start"), "doc_ids", "n_tokens", "ends", "frames")
    last = "ids_crc32 long" if digest else "ids array<int>"
    return packs.mapInArrow(_unpack(data, None, digest), f"doc_id long, start long, n_tokens long, {last}")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> DataFrame:
    """The ids of one document; the pack is found by its range of document ids.
    ``start`` counts from the beginning of its file."""
    packs, data = _packs(spark, folder)
    return packs.filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)) \
        .withColumn("start", F.col("before")) \
        .mapInArrow(_unpack(data, doc_id, False), "doc_id long, start long, n_tokens long, ids array<int>")
