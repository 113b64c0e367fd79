"""Near copies by MinHash against brute force over small invented texts."""

import random

import numpy as np
import pytest

from tests.llm.test_jaccard_join import brute_force, edited
from tripmill.llm import minhash_join


def run(spark, rows, size=4):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(3)
    found = minhash_join.near_copies(docs, size).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in found)


def invented(rng):
    """Families of edited copies, a passage that many texts share, chains and odd rows."""
    make = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two  Words", "a b c d", "a b c d e", "İstanbul É " * 3, "long text " * 90_000]
    for size in (8, 20, 60, 130, 400):
        base = make(size)
        texts += [edited(rng, base, rng.randrange(0, 2 + size // 20)) for _ in range(12)]
    family, drifting = make(150), make(150)
    texts += [edited(rng, family, rng.randrange(0, 9)) for _ in range(60)]
    texts += [edited(rng, drifting, rng.randrange(0, 30)) for _ in range(40)]
    passage = make(50)
    texts += [" ".join(make(60) + passage) for _ in range(40)]
    chain = make(100)  # each links with the next, the ends don't link
    texts += [" ".join(chain[i:i + 60]) for i in range(0, 40, 4)]
    rng.shuffle(texts)
    return [(i * 7 + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("small", [400, 0])  # with 0 all families are compared in blocks
def test_matches_brute_force(spark, monkeypatch, small):
    monkeypatch.setattr(minhash_join, "SMALL", small)
    monkeypatch.setattr(minhash_join, "ROWS", 16)
    rows = invented(random.Random(5))
    assert run(spark, rows) == brute_force(rows, 4)


def test_repeated_rows_and_no_rows(spark):
    rows = [(4, "a b c d e f g"), (4, "a b c d e f g"), (2, "A b c d e f g"), (9, "other")]
    assert run(spark, rows) == [(2, 4, 2), (4, 4, 2), (4, 4, 2), (9, 1, 9)]
    assert run(spark, []) == []
    docs = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (None, None)], "doc_id long, text string")
    assert sorted(((r.component_id, r.kept) for r in minhash_join.near_copies(docs).collect()), key=repr) == \
        sorted([(3, False), (3, True), (None, True)], key=repr)


def test_coordinates_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    agreed = []
    for _ in range(400):
        common, one, two = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (80, 10, 10))
        a, b = minhash_join.signatures([np.concatenate((common, one)), np.concatenate((common, two))])
        agreed.append((a == b).sum())
    assert abs(np.mean(agreed) - 51.2) < 0.7 and abs(np.std(agreed) - 3.2) < 0.5 and min(agreed) >= 38
