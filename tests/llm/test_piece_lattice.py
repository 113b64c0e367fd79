"""Sampled pieces follow their weights, and long runs without a space are one lattice."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tripmill.llm import piece_sampling
from tripmill.llm.piece_sampling import decode_pieces, lattice, sample_pieces

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def draw(text, times):
    model = lattice(PIECES, 1.0)
    ids, offsets = sample_pieces(model, [text] * times, np.arange(times).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    assert decode_pieces(model, ids, offsets) == [text.encode()] * times
    return model, [tuple(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def test_frequencies_equal_the_weights_of_all_segmentations():
    model, drawn = draw("stone", 20_000)
    weight = dict(zip(model.ids, model.weights))
    surface = {i: model.surface[i] for i in model.ids}
    paths = {(): (b" stone", 1.0)}
    done = {}
    while paths:
        further = {}
        for path, (rest, w) in paths.items():
            for i, s in surface.items():
                if s and rest.startswith(s):
                    step = w * weight[i] * 10.0 ** (len(s) - 1)
                    if len(s) == len(rest):
                        done[(*path, i)] = step
                    else:
                        further[(*path, i)] = rest[len(s):], step
        paths = further
    total, found = sum(done.values()), Counter(drawn)
    assert set(found) <= set(done) and len(done) > 5
    for path, w in done.items():
        share = w / total
        assert abs(found[path] / len(drawn) - share) < 5 * np.sqrt(share / len(drawn)) + 1e-3


def test_pieces_span_every_place_of_a_long_run():
    text = "thestationandtheother" * 480  # 10,080 characters without a space
    model, drawn = draw(text, 12)
    crossed = np.zeros(len(text) + 2, bool)
    for ids in drawn:
        ends = np.cumsum([len(model.surface[i]) for i in ids])
        inside = np.ones(len(crossed), bool)
        inside[np.concatenate(([0], ends))] = False
        crossed |= inside
    # A lattice cut at fixed places would leave every 64th one uncrossed.
    assert abs(crossed[64:len(text):64].mean() - crossed.mean()) < 0.1


def test_loading_hashes_all_pieces_together(monkeypatch):
    calls, add = [], piece_sampling._add
    monkeypatch.setattr(piece_sampling, "_add", lambda h, char: calls.append(len(h)) or add(h, char))
    model = piece_sampling.Lattice(PIECES, 1.0)
    assert len(calls) == model.longest < 100


def test_memory_is_bounded_by_a_part_of_a_batch():
    rng = np.random.default_rng(1)
    words = ["".join(w) for w in rng.choice(list("etaoinshrdlu"), (120_000, 8))]  # made up for the test
    texts = [" ".join(words[k:k + 200]) for k in range(0, len(words), 200)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), pa.array(range(len(texts)))], ["doc_id", "text", "key"])
    encode = piece_sampling._encode(PIECES, 1.0, 0)
    lattice(PIECES, 1.0)
    tracemalloc.start()
    try:
        assert all(all(part.column(3).to_pylist()) for part in encode(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
