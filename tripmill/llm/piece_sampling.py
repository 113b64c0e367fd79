"""Sampled SentencePiece segmentations that repeat and decode without loss.

All ways to cut a text into vocabulary pieces form a lattice. Forward filtering sums
the weight of the paths to each position; backward sampling then draws one path from
the end, each in proportion to its weight. Random numbers come from the row's key, so a
row gets the same pieces in any partition and on any rerun.

No piece spans the end of a word and the space after it, so the lattice of a text is a
chain of word lattices. Each distinct word is filtered once in a batch, and all its
occurrences are sampled together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.shingles import mix
from tripmill.llm.words import slices

U = np.uint64
STRETCH = 64  # forward weights are scaled anew after so many characters of a word
SPACE = 0x2581
BASE = U(0x9E3779B97F4A7C15)
BITS = 20
END = 0xFFFFFFFF  # in place of a character, after the last one of a word


class Lattice:
    """Pieces of a SentencePiece model with their weights.

    The model's pieces are ranked, not weighted; a piece of rank r weighs
    ``(r + 10) ** -sharpness``, as word frequencies do. A character without a piece
    of its own is written as its UTF-8 bytes.
    """

    def __init__(self, path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = np.zeros(256, np.int64)
        self.surface: list[bytes] = [b""] * model.get_piece_size()
        pieces = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.surface[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if "▁" in piece.lstrip("▁"):
                    raise ValueError(f"piece {piece!r} spans two words")
                pieces[piece] = i
                self.surface[i] = piece.replace("▁", " ").encode()
        self.surfaces = pa.array(self.surface, pa.large_binary())
        ranked = sorted(pieces.values(), key=lambda i: -model.get_score(i))
        weight = np.zeros(len(self.surface))
        weight[ranked] = 10.0 ** 1 * (np.arange(len(ranked)) + 10.0) ** -sharpness
        self.ids = np.array(list(pieces.values()))
        self.weights = weight[self.ids]
        self._index(list(pieces))

    def _index(self, pieces: list[str]) -> None:
        """A table of all beginnings of pieces, by hash, and which of them are pieces."""
        sizes = np.array([len(p) for p in pieces])
        self.longest = int(sizes.max())
        self.gains = self.weights * 10.0 ** (sizes - 1)
        chars = np.frombuffer("".join(p.ljust(self.longest, "\0") for p in pieces).encode("utf-32-le"), np.uint32).reshape(-1, self.longest)
        h, keys, whole = np.zeros(len(pieces), U), [], []
        for k in range(self.longest):
            h = _add(h, chars[:, k])
            keys.append(h[sizes > k])
            whole.append(np.where(sizes == k + 1, np.arange(len(pieces)), -1)[sizes > k])
        keys, whole = np.concatenate(keys), np.concatenate(whole)
        order = np.argsort(-whole, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        self.whole = np.append(whole[order][first], -1)
        self.slots = np.searchsorted(keys >> U(64 - BITS), np.arange(1 << BITS, dtype=U)).astype(np.int32)
        self.keys = np.append(keys, ~U(0))

    def _find(self, h: np.ndarray) -> np.ndarray:
        """The place in the table of the first key that is no smaller than each hash."""
        place = self.slots[h >> U(64 - BITS)]
        below = np.flatnonzero(self.keys[place] < h)
        while len(below):
            place[below] += 1
            below = below[self.keys[place[below]] < h[below]]
        return place

    def edges(self, chars: np.ndarray, following: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | float]]:
        """All pieces that fit between the nodes of words: first node, last node, id and weight,
        by length. ``chars`` holds the character after each node, or ``END``, and ``following``
        the node after that. No two pieces of one length end at the same node."""
        at = np.flatnonzero(chars != END)
        to, h, single = at, np.zeros(len(at), U), chars == END
        for k in range(self.longest):
            h = _add(h, chars[to])
            place = self._find(h)
            keep = np.flatnonzero(self.keys[place] == h)
            at, to, h, piece = at[keep], following[to[keep]], h[keep], self.whole[place[keep]]
            hit = np.flatnonzero(piece >= 0)
            if k == 0:
                single[at[hit]] = True
            yield at[hit], to[hit], self.ids[piece[hit]], self.gains[piece[hit]]
        rest = np.flatnonzero(~single)
        yield rest, following[rest], -chars[rest].astype(np.int64) - 1, 1e-3


def _add(h: np.ndarray, char: np.ndarray) -> np.ndarray:
    h = (h ^ (char + U(1))) * BASE
    return h ^ (h >> U(29))


@lru_cache(maxsize=1)
def lattice(path: str, sharpness: float) -> Lattice:
    return Lattice(path, sharpness)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all texts, each after an added space; where words start; and the
    first word of each text. Spaces become the piece mark, and a mark that stands in a
    text becomes a private number, so that it is written as bytes."""
    chars = np.frombuffer("".join(f" {t}" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    gap = chars == 0x20
    chars[chars == SPACE] = SPACE | 1 << 24
    chars[gap] = SPACE
    cut = np.zeros(len(chars) + 1, bool)
    cut[1:-1] = gap[1:] & ~gap[:-1]
    cut[first] = True
    at = np.flatnonzero(cut)
    return chars, at, np.searchsorted(at, first)


def _filter(model: Lattice, own: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """The lattices of distinct words, whose characters ``own`` holds from ``begins`` on.

    A word has a node before each character and one at its end. Nodes are numbered by their
    place in the word, and at each place longer words come first; so the words' first nodes
    have the lowest numbers, and those of one place are filtered together. Returns the last
    node of each word; where each node's edges start; and for each edge the node it comes
    from, its piece, and the share of its node's weight that comes along the edges before it."""
    sizes = np.diff(begins)
    rank = np.empty(len(sizes), np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    reach = len(sizes) - np.concatenate(([0], np.cumsum(np.bincount(sizes))[:-1]))  # words that have each place
    base = np.concatenate(([0], np.cumsum(reach)))
    chars = np.full(base[-1], END, np.uint32)
    chars[base[np.arange(len(own)) - np.repeat(begins[:-1], sizes)] + np.repeat(rank, sizes)] = own
    found = list(model.edges(chars, np.arange(len(chars)) + np.repeat(reach, reach)))

    degree = np.zeros(len(chars), np.int64)
    for _, to, _, _ in found:
        degree[to] += 1
    start = np.concatenate(([0], np.cumsum(degree)))
    node, piece, flow = np.empty(start[-1], np.int32), np.empty(start[-1], np.int32), np.empty(start[-1])
    free = start[:-1].copy()
    while found:
        at, to, ids, weight = found.pop(0)
        edge = free[to]
        node[edge], piece[edge], flow[edge] = at, ids, weight
        free[to] += 1

    total = np.ones(len(chars))
    for k in range(1, len(reach)):
        here, edges = slice(base[k], base[k + 1]), slice(start[base[k]], start[base[k + 1]])
        part = total[node[edges]] * flow[edges]
        total[here] = np.add.reduceat(part, start[here] - edges.start)
        flow[edges] = part / np.repeat(total[here], degree[here])
        if k % STRETCH == 0 and k + 1 < len(reach):  # only the nodes that a piece can still start from matter from here on
            recent = base[max(0, k - model.longest):k + 1, None] + np.arange(reach[k + 1])
            total[recent] /= total[recent].max(axis=0)
    before = np.cumsum(flow) - flow
    before -= np.repeat(before[np.minimum(start[:-1], len(before) - 1)], degree)
    return base[sizes] + rank, start, node, piece, before


def sample_pieces(model: Lattice, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts and the offset at which each text's ids start. ``keys``
    seeds each text."""
    chars, at, first = _words(texts)
    words = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at * 4), pa.py_buffer(chars)]).dictionary_encode()
    index = words.indices.to_numpy(zero_copy_only=False)
    _, offsets, own = words.dictionary.buffers()
    begins = np.frombuffer(offsets, np.int64)[:len(words.dictionary) + 1] // 4
    ends, start, node, piece, before = _filter(model, np.frombuffer(own or b"", np.uint32)[:begins[-1]], begins)

    seed = mix(np.repeat(keys.astype(U), np.diff(first)) + mix((np.arange(len(index)) - np.repeat(first[:-1], np.diff(first))).astype(U)))
    active, state = np.arange(len(index)), ends[index]
    steps, counts = [], np.zeros(len(index), np.int64)
    while len(active):
        draw = (mix(seed[active] + U(len(steps))) >> U(11)).astype(np.float64) * 2.0 ** -53
        edge = start[state + 1] - 1  # long pieces come last and weigh most
        over = np.flatnonzero(before[edge] > draw)
        while len(over):
            edge[over] -= 1
            over = over[before[edge[over]] > draw[over]]
        steps.append((active, piece[edge]))
        counts[active] += 1
        state = node[edge]
        go = np.flatnonzero(state >= len(ends))
        active, state = active[go], state[go]
    last = np.cumsum(counts)
    ids = np.zeros(int(last[-1]) if len(last) else 0, np.int64)
    for k, (which, pieces) in enumerate(steps):
        ids[last[which] - 1 - k] = pieces
    return _spell(model, ids, np.concatenate(([0], last))[first])


def _spell(model: Lattice, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write characters without a piece, held as negative numbers, as bytes."""
    rare = np.flatnonzero(ids < 0)
    if not len(rare):
        return ids, offsets
    spelled = [model.bytes[list(chr(-int(c) - 1 & 0xFFFFFF).encode("utf-8", "surrogatepass"))] for c in ids[rare]]
    width = np.ones(len(ids), np.int64)
    width[rare] = [len(s) for s in spelled]
    ends = np.concatenate(([0], np.cumsum(width)))
    out = np.repeat(ids, width)
    out[np.flatnonzero(out < 0)] = np.concatenate(spelled)
    return out, ends[offsets]


def decode_pieces(model: Lattice, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each row, without the space that encoding added."""
    pieces = model.surfaces.take(pa.array(ids))
    ends = np.frombuffer(pieces.buffers()[1], np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
    data, at = (pieces.buffers()[2] or b"") if len(ids) else b"", ends[offsets]
    whole = memoryview(data)
    return [bytes(whole[a + 1:b]) for a, b in zip(at[:-1], at[1:])]


def _encode(path: str, sharpness: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice(path, sharpness)
        for batch in batches:
            for row, texts in slices(batch.column(1), 1 << 18):
                texts = [t or "" for t in texts.to_pylist()]
                keys = batch.column(2)[row:row + len(texts)].to_numpy(zero_copy_only=False)
                ids, offsets = sample_pieces(model, texts, mix(keys.view(U) + U(seed)))
                same = [a == b.encode() for a, b in zip(decode_pieces(model, ids, offsets), texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:row + len(texts)], pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))), pa.array(same, pa.bool_())],
                    ["doc_id", "n_pieces", "pieces", "lossless"])
    return run


def encode(docs: DataFrame, model: str, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """Sample one segmentation of each whole text of ``docs (doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``n_pieces``, ``pieces`` (ids in the model
    file) and ``lossless``, whether decoding them gives the text back, byte for byte. The
    row's ``doc_id`` seeds it, so repeated rows get equal pieces. A null text counts as
    empty; an empty text is one or no piece, the space that the model puts first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")) \
        .mapInArrow(_encode(model, sharpness, seed), f"doc_id {kind}, n_pieces long, pieces array<int>, lossless boolean")


def _decode(path: str, sharpness: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice(path, sharpness)
        for batch in batches:
            lists = [np.array(x or [], np.int64) for x in batch.column(1).to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int64)
            texts = decode_pieces(model, np.concatenate([np.zeros(0, np.int64), *lists]), offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t.decode() for t in texts], pa.string())], ["doc_id", "text"])
    return run


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The texts of ``encoded (doc_id, pieces)``; null pieces give an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(_decode(model, 1.0), f"doc_id {kind}, text string")
