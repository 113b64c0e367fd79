"""Fill-in-the-middle texts against a plain cut by regular expression, and back."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tripmill.llm.fill_middle import fill_in_middle, restore
from tripmill.llm.wavelet import WaveletMatrix

TEXTS = [None, "", "abc", "a  b\n", "Don't stop, über 漢字 😀 x", "<P> marked", "é" * 50, "x" * 3000, "word and 1 " * 9000, "<", "P><S"] * 8


def plain_cut(doc_id, text, seed=1):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), output


def test_texts_are_cut_and_restored(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id here")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, n int").repartition(3)
    found = fill_in_middle(docs)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((plain_cut(*r) for r in rows), key=repr)
    assert {r.form for r in found.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    back = found.select(restore(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted(r.text for r in back) == sorted(t or "" for _, t in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_equal_plain_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 8, n).astype(np.uint8)
        matrix = WaveletMatrix(symbols, 3)
        for s in range(8):
            assert (matrix.rank(s, np.arange(n + 1)) == np.concatenate(([0], np.cumsum(symbols == s)))).all()
