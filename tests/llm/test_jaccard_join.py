"""Near-duplicate search against brute force over small invented texts."""

import random
import re

from pyspark.sql import functions as F

from tripmill.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tripmill.llm.listed import maybe_listed
from tripmill.session import settings


def brute_force(rows, size=5):
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and label[i] != label[j] and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, label))


def run(spark, rows, size=5):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted(tuple(r) for r in near_duplicates(docs, size).collect())


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_brute_force(spark):
    # Invented texts: families of edited copies, a passage that many texts share,
    # short texts, and odd rows.
    rng = random.Random(5)
    make = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two  Words", "a b c d e", "a b c d e f"]
    for size in (8, 9, 20, 60, 130, 400):
        base = make(size)
        texts += [edited(rng, base, rng.randrange(0, 2 + size // 20)) for _ in range(12)]
    family = make(150)
    texts += [edited(rng, family, rng.randrange(0, 9)) for _ in range(90)]
    long_family = make(150)
    texts += [edited(rng, long_family, rng.randrange(0, 30)) for _ in range(40)]
    passage = make(50)
    texts += [" ".join(make(100) + passage) for _ in range(60)]
    chain = make(100)  # each links with the next, the ends don't link
    texts += [" ".join(chain[i:i + 60]) for i in range(0, 40, 4)]
    texts += ["İstanbul É " * 3, "istanbul é " * 3, "x" * 3_000_000, "long text " * 150_000]
    rng.shuffle(texts)
    rows = [(i * 7 + 3, t) for i, t in enumerate(texts)]
    assert run(spark, rows) == brute_force(rows)


def test_links_between_families_with_different_leaders(spark):
    # Invented words, chosen so that the third and fourth text lead the signatures that the
    # first two share. Each of the first two is similar to one leader, and to the other.
    common = [f"c1261n{i}" for i in range(11)]
    one, two = [*common, "a1261"], [*common, "b1261"]
    texts = [one, two, [w for w in one if w != common[1]] + ["y1703"], [w for w in two if w != common[0]] + ["y2693"]]
    rng = random.Random(1)
    texts += [[w, *(f"f1261x{rng.randrange(10**6)}" for _ in range(11))] for w in common for _ in range(40)]
    # Short texts that drift away from their first one, a word at a time.
    for family in range(3):
        drifting = [[f"d{family}n{i}" for i in range(12)]]
        for _ in range(80):
            drifting.append(list(rng.choice(drifting[-30:])))
            drifting[-1][rng.randrange(12)] = f"d{family}n{rng.randrange(24)}"
        texts += drifting
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    assert run(spark, rows, 1) == brute_force(rows, 1)


def test_repeated_rows_and_no_rows(spark):
    rows = [(4, "a b c d e f g"), (4, "a b c d e f g"), (2, "A b c d e f g"), (9, "other")]
    assert run(spark, rows) == [(2, 3, 2), (4, 3, 2), (4, 3, 2), (9, 1, 9)]
    assert run(spark, []) == []


def test_rows_that_stay_are_not_moved(spark):
    # Invented texts. Rows that were moved by their keys would come back in another order.
    rows = [(i, " ".join(f"n{i}w{k}" for k in range(9))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, rows[7][1])], "doc_id long, text string").coalesce(1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert kept == list(range(300))


def test_every_listed_key_is_marked_and_few_others(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("key"), "id")
    listed = maybe_listed(keys, keys.where("id < 1000").select("key")).where("listed")
    assert listed.where("id < 1000").count() == 1000 and listed.count() < 1010
