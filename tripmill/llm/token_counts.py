"""Token counts of whole texts, with huge ones encoded in overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.words import slices, word_encoder

CHUNK = 1 << 16
OVERLAP = 256


def _word_starts(encoding) -> tuple[np.ndarray, np.ndarray]:
    """Character offsets of all tokens, and which of them begin a word."""
    starts = np.array([a for a, _ in encoding.offsets], np.int64)
    words = encoding.word_ids
    return starts, np.array([i == 0 or w is None or w != words[i - 1] for i, w in enumerate(words)], bool)


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a long text, from chunks that overlap.

    Each chunk is encoded by itself. Where two neighbours both begin a word at the
    same character, and the first has enough text after it to have seen the word
    end, everything after it encodes alike in the chunk and in the whole text, so the
    counts are spliced there. If an overlap has no such place, it is doubled.
    """
    margin = 8 + max([0, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    starts = range(0, max(1, len(text) - overlap), chunk)
    parts = [_word_starts(e) for e in tokenizer.encode_batch([text[a:a + chunk + overlap] for a in starts], add_special_tokens=False)]
    total, begin = 0, 0
    for k, a in enumerate(starts):
        tokens, heads = parts[k]
        if k + 1 == len(starts):
            return total + int((tokens + a >= begin).sum())
        after, after_heads = parts[k + 1]
        common = np.intersect1d(tokens[heads] + a, after[after_heads] + starts[k + 1])
        common = common[(common > starts[k + 1]) & (common <= a + chunk + overlap - margin)]
        if not len(common):
            return count_in_chunks(tokenizer, text, max(chunk, 2 * overlap), 2 * overlap)
        cut = int(common[-1])
        total += int(((tokens + a >= begin) & (tokens + a < cut)).sum())
        begin = cut
    return total


def _counts(path: str, chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            long = pc.fill_null(pc.greater(pc.utf8_length(batch.column(1)), chunk), False)
            short = pc.if_else(long, pa.scalar(None, batch.column(1).type), batch.column(1))
            for row, part in slices(short):
                counts[row:row + len(part)] = encoder.count(part)
            for row in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
                counts[row] = count_in_chunks(encoder.tokenizer, batch.column(1)[int(row)].as_py(), chunk, overlap)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Tokens of each whole text of ``docs (doc_id, text)``, as the tokenizer file's
    library counts them without added special tokens.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more tokens than ``limit``). A null text counts as empty.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_counts(tokenizer, chunk, overlap), f"doc_id {kind}, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)
