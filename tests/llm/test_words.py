"""Encoding piece by piece gives what the library gives for whole texts."""

import os
import random

import pyarrow as pa

from tripmill.llm import words

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PARTS = ["a", "B", "don", "'", "'re", "s", "9", "²", ".", ",", "-", " ", "  ", "\n", "\n\n", "\t", "\r", "\x0b", "\x1c", "\x85",
         " ", "　", "́", "é", "中", "😀", "<|endoftext|>", "<|", "|>"]


def test_pieces_encode_like_whole_texts(monkeypatch):
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(20000))]
    encoder = words.WordEncoder(BPE)
    whole = [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for most in (words.MAX_KEPT, 100):  # with few kept pieces, they are learned again for each column
        monkeypatch.setattr(words, "MAX_KEPT", most)
        for at in range(0, len(texts), 5000):
            some = pa.array(texts[at:at + 5000])
            ids, ends = encoder.encode(some)
            assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == whole[at:at + 5000]
            assert encoder.count(some).tolist() == [len(x) for x in whole[at:at + 5000]]
