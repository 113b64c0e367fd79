"""Text jobs against brute force, exact round trips and held-out accuracy, over small
invented rows with nulls, empty and long texts, ties and repeated rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmill.llm import (decontaminate, language_id, nearest, personal_data, piece_sampling, sharding, token_counts,
                          token_files, url_rules)

ODD = [None, "", " \t\n", "a", "One  two\n three <|endoftext|> x", "▁x ▁▁ 漢字 😀 é", "x" * 3000, "word and " * 9000, "same", "same"]
BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def table(spark, texts=ODD):
    """Documents with an extra column; the last id is repeated and one is null."""
    ids = [*range(len(texts) - 1), len(texts) - 2][:len(texts)]
    return spark.createDataFrame([(i, t, "extra") for i, t in zip(ids, texts)], "doc_id long, text string, shard string")


def token_ids(text):
    return Tokenizer.from_file(BPE).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(spark):
    rows = token_counts.token_counts(table(spark), BPE, chunk=500, overlap=16).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == \
        sorted((min(i, len(ODD) - 2), len((t or "").encode()), len(token_ids(t))) for i, t in enumerate(ODD))
    assert token_counts.token_counts(table(spark, []), BPE).count() == 0


def test_chunks_widen_until_they_align():
    tokenizer, rng = Tokenizer.from_file(BPE), random.Random(2)
    for text in ["y" * 900, " " * 900, *("".join(rng.choices(["a", " b", "  ", "'re", "<|endoftext|>", "é\n"], k=200)) for _ in range(30))]:
        assert token_counts.count_in_chunks(tokenizer, text, 60, 8) == len(token_ids(text))


def test_token_files_give_the_ids_back(spark, tmp_path):
    for name, texts in (("all", ODD), ("none", [])):
        token_files.write_tokens(table(spark, texts), str(tmp_path / name), BPE, 2)
        rows = sorted(token_files.read_tokens(spark, str(tmp_path / name)).collect(), key=lambda r: r.start)
        assert [r.ids for r in rows] == [token_ids(t) + [2] for t in texts]
        assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    digest = token_files.read_tokens(spark, str(tmp_path / "all"), digest=True).filter("doc_id = 4").first()
    assert digest.ids_crc32 == zlib.crc32(np.array(token_ids(ODD[4]) + [2], "<u4").tobytes())
    assert token_files.read_document(spark, str(tmp_path / "all"), 4).first().ids == token_ids(ODD[4]) + [2]


def test_more_text_makes_more_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "RANGE_BYTES", 500)
    docs = spark.createDataFrame([(i, f"text {i} " * 20) for i in range(60)], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path), BPE, 2)
    assert spark.read.parquet(f"{tmp_path}/packs").select("part").distinct().count() > 12
    rows = sorted(token_files.read_tokens(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(60)]


def test_sampled_pieces_repeat_and_decode(spark):
    docs = table(spark)
    first, again = (piece_sampling.encode(d, PIECES) for d in (docs, docs.repartition(5)))
    rows = sorted((r.doc_id, r.pieces) for r in first.collect())
    assert rows == sorted((r.doc_id, r.pieces) for r in again.collect())
    assert first.filter("not lossless").count() == 0
    assert sorted(r.text for r in piece_sampling.decode(first, PIECES).collect()) == sorted(t or "" for t in ODD)


def test_language_of_held_out_texts(spark):
    words = {"en": "the of and with this that from", "de": "der die und nicht mit eine über", "fr": "le la les des avec être où"}
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(w.split(), k=12)), k) for k, w in words.items() for _ in range(60)]
    rng.shuffle(rows)
    model = language_id.fit(spark.createDataFrame(rows[:90], "text string, lang string"))
    held = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[90:])], "doc_id long, text string")
    right = sum(r.lang_pred == rows[90 + r.doc_id][1] for r in language_id.predict(held, "doc_id", model).collect())
    assert right >= 85
    odd = language_id.predict(table(spark, [None, "", "123 !?", "the and", "the and"]), "doc_id", model).collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd)
    assert language_id.fit(spark.createDataFrame([], "text string, lang string")) is None


def test_languages_of_few_repeated_texts_are_learned(spark):
    rows = [(f"{a}{b} {b}{a}", f"l{i}") for i, (a, b) in enumerate(zip("abcdefghijkl", "mnopqrstuvwx")) for _ in range(400)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert model.languages == sorted({k for _, k in rows})


def test_personal_data_spans(spark):
    # Invented addresses and numbers; the card and account numbers are published examples.
    texts = [None, "", "mail é@x a.b@c.de, a@b.c@d.e", "server 10.0.0.256 and 10.0.0.1.2", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +49 (0)30 123456 now, +1 2", "IBAN DE89 3704 0044 0532 0130 00.", "9" * 20000, "same 1.2.3.4", "same 1.2.3.4"]
    found = {r.doc_id: r for r in personal_data.span_report(table(spark, texts)).collect()}
    assert [found[i].spans for i in range(8)] == ["", "", "email:9:17,email:19:24", "ip:22:30", "card:5:24", "phone:5:21", "iban:5:32", ""]
    assert found[3].base_sha256 == hashlib.sha256(b"ip:22:30").hexdigest()
    from pyspark.sql import functions as F
    clean = personal_data.find_spans(table(spark, texts), "spans").select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t"))
    clean = {r.doc_id: r.t for r in clean.collect()}
    assert (clean[0], clean[4], clean[8]) == (None, "card [CARD] or 4111 1111 1111 1112", "same [IP]")


@pytest.mark.parametrize("text, spans", [
    ("call 030 123 4567 now", ["local_phone"]), ("room 030 123 4567 now", []), ("hotel 030 123 4567", []),
    ("tel" + "x" * 38 + " 030 123 4567", []), ("ho" + "tel " + "x" * 35 + " 030 123 4567", []), ("(0221) 987 654 Telefon", ["local_phone"]),
    ("call on 2024-01-15 or 15/01/2024", []), ("call +1 (654) 555-4136", ["phone"]), ("call 030 123 4567 for order", []),
    ("DE89 3704 0044 0532 0130 00", ["iban"]), ("serial DE89 3704 0044 0532 0130 00", []),
    ("serial of the account DE89 3704 0044 0532 0130 00", ["iban"]), ("order 4111 1111 1111 1111", ["card"])])
def test_words_nearby_decide_about_uncertain_spans(spark, text, spans):
    # Invented numbers; the card and account numbers are published examples.
    row = personal_data.find_spans(table(spark, [text])).first()
    assert [s.kind for s in row.spans] == spans
    assert all(0 <= s.score <= 1 for s in row.spans)


def test_certain_spans_equal_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or max(map(int, found.split("."))) < 256, "card": 16 <= len(digits) <= 19 and luhn,
                "phone": 8 <= len(digits) <= 15}[kind]

    rng = random.Random(7)
    parts = ["a", "é", "@", ".", "+", "-", " ", "(", ")", "1", "25", "300", "4111 1111 1111 1111", "x@y.z", "10.0.0.1", "+49 30 1234", "0" * 16, "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.span_report(docs).collect():
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, texts[row.doc_id]) if holds(k, m[0])]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (texts[row.doc_id], want, row.spans)
    assert personal_data.span_report(docs.limit(0)).count() == 0


def test_texts_in_other_languages_go(spark):
    words = {"en": "the house of water and light", "de": "das Haus und der Wald mit Licht", "fr": "la maison et le jardin avec une porte"}
    rng = random.Random(5)
    make = lambda k: " ".join(rng.choices(words[k].split(), k=30))
    model = language_id.fit(spark.createDataFrame([(make(k), k) for k in words for _ in range(20)], "text string, lang string"))
    texts = [make("en"), make("de"), make("fr"), "это русский текст о погоде", "12 !", None, make("en")]
    kept = lambda *a: sorted(r.text for r in language_id.keep_languages(table(spark, texts), model, *a).collect())
    assert kept() == sorted(texts[:3] + texts[6:])
    assert kept(["en"]) == sorted([texts[0], texts[6]])
    assert language_id.keep_languages(table(spark, texts), model).columns == ["doc_id", "text", "shard"]
    assert language_id.keep_languages(table(spark, []), model).count() == 0


def test_benchmark_windows(spark):
    rng = random.Random(4)
    make = lambda n: [f"w{rng.randrange(40)}" for _ in range(n)]
    items = [make(25), make(10), make(4), make(2), ["É", "x1"], []]
    texts = [" ".join(make(30) + items[i % 5][:rng.randrange(2, 26)] + make(9)) for i in range(40)] + [None, "", "É X1", "é x1", "É X1", "É X1"]
    windows = {tuple(w[i:i + 10]): str(k) for k, w in enumerate(items) for i in range(max(1, len(w) - 9)) if w}
    want = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit = [(a, w) for w in windows for a in range(len(words)) if tuple(words[a:a + len(w)]) == w]
        want.append((min(i, len(texts) - 2), len(words), len({a + k for a, w in hit for k in range(len(w))}), len({windows[w] for _, w in hit})))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    rows = decontaminate.contamination(table(spark, texts), benchmark)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in rows.collect()) == sorted(want)
    assert decontaminate.contamination(table(spark, texts), benchmark.limit(0)).filter("contaminated").count() == 0


def test_top_k_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(150)] + [(200, None), (201, [None] * 6), (202, [float("nan")] * 6)]
    got = nearest.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), "vec_id % 10 = 0", 5).collect()
    x = np.floor(1024 * np.array([v for _, v in vectors[:150]])).astype(int)
    want = []
    for q in range(0, 150, 10):
        order = [j for j in np.lexsort((np.arange(150), -(x @ x[q]))) if j != q][:5]
        want += [(q, k + 1, int(j), int(x[j] @ x[q])) for k, j in enumerate(order)]
    assert sorted(map(tuple, got)) == want
    assert nearest.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_top_k_of_repeated_queries(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-9, 10, (300, 4))
    x[[0, 50]] = [[20, 9, 9, 9], [9, 9, 20, 9]]  # long vectors, so that their copies come first
    ids = np.array([*range(300), *[0] * 2, *[50] * 15])
    x = x[ids]
    vectors = [(int(i), [float(c) / 1024 for c in v]) for i, v in zip(ids, x)]
    got = nearest.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), "vec_id % 50 = 0", 5).collect()
    want = []
    for q in range(0, 300, 50):
        order = [j for j in np.lexsort((ids, -(x @ x[q]))) if ids[j] != q][:5]
        want += [(q, k + 1, int(ids[j]), int(x[j] @ x[q])) for k, j in enumerate(order)]
    assert sorted(map(tuple, got)) == want


def test_shards_follow_the_mixture(spark):
    rows = spark.createDataFrame([(i, ["a", "a", "b", None][i % 4], "x") for i in range(203)] + [(5, "a", "x")], "doc_id long, source string, shard string")
    dealt = sharding.interleave(rows, "source", 10).select("row.source", "shard", "slot").toPandas()
    sizes = dealt.groupby("shard").size()
    assert (len(dealt), len(sizes), sizes.max() - sizes.min()) == (204, 10, 1)
    assert all(sorted(s) == list(range(len(s))) for _, s in dealt.groupby("shard").slot)
    assert dealt[dealt.source == "a"].groupby("shard").size().between(9, 12).all()
    assert sharding.interleave(rows.limit(0), "source", 10).count() == 0


@pytest.mark.parametrize("url, day, verdict", [
    ("http://a.bad.org/x", 1, None), ("http://A.bad.org./x", 3, "block"), ("https://u@bad.org:80", 5, None), ("http://ok.bad.org", 3, "allow"),
    ("http://notbad.org", 3, None), ("no url", 3, None), (None, 3, None), ("http://bad.org", None, None), ("http://bad.org", 2, "block")])
def test_url_verdict_at_fetch_time(spark, url, day, verdict):
    entries = spark.createDataFrame([("bad.org", "block", 2), ("Bad.org", None, 4), ("ok.bad.org", "allow", 1), (None, "block", 1)],
                                    "domain string, verdict string, listed_at int")
    captures = spark.createDataFrame([(url, day, "x")] * 2, "url string, fetched_at int, host string")
    assert [r.verdict for r in url_rules.judge_captures(captures, entries).collect()] == [verdict] * 2
