"""The trie of conversation prefixes against a plain one in memory. All turns are invented."""

import hashlib
import random

import numpy as np
import pytest

from tripmill.llm import prefix_trie
from tripmill.llm.queries import shared_prefixes

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    nodes, children, totals = {}, {}, {}
    for conv, path in conversations.items():
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append((conv, d == len(path)))
    for path in sorted(nodes, key=len, reverse=True):
        below = children.get(path, [])
        own = (len(nodes[path]) - 1) * len(path[-1][1]) if path else 0
        totals[path] = len(below), sum(totals[c][1] for c in below) or 1, own + sum(totals[c][2] for c in below)
        if path:
            children.setdefault(path[:-1], []).append(path)
    digest = lambda members: hashlib.sha256(",".join(str(c) for c, end in sorted(members) if end).encode()).hexdigest()
    return sorted(((min(m)[0], len(p), min(nodes[p[:-1]])[0] if p else None, len(m), *totals[p], digest(m)) for p, m in nodes.items()), key=repr)


@pytest.mark.parametrize("shared", [1000, 5, 0])  # the fewer, the more of the trie is its top
def test_trie_equals_a_plain_one(spark, monkeypatch, shared):
    monkeypatch.setattr(prefix_trie, "SHARED", shared)
    monkeypatch.setattr(prefix_trie, "BUCKET", 16)
    rng, conversations = random.Random(7), {}
    for conv in range(200):
        turns = tuple((rng.choice(("user", "")), "é" * rng.randrange(3)) for _ in range(rng.randrange(6)))
        conversations[conv * 3] = conversations[rng.randrange(conv) * 3][:3] + turns if conv % 2 else turns
    conversations[601] = (("user", "deep"),) * 400
    rows = [(c, k or None, r or None, t or None, "x") for c, path in conversations.items() for k, (r, t) in enumerate(path)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3]], "conv_id long")
    found = shared_prefixes(spark.createDataFrame(rows, COLUMNS), ids)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(conversations)


def test_no_conversations_and_none_with_turns(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert shared_prefixes(none, none.select("conv_id")).count() == 0
    ids = spark.createDataFrame([(7,), (10,)], "conv_id long")
    assert list(map(tuple, shared_prefixes(none, ids).collect())) == plain_trie({7: (), 10: ()})


def test_spilled_totals_come_back_in_order():
    rng = np.random.default_rng(2)
    queue, want = prefix_trie.TotalsQueue(most=50), np.zeros((3, 40), np.int64)
    for _ in range(30):
        parents, totals = rng.integers(0, 40, 20), rng.integers(0, 9, (3, 20))
        queue.push(parents * 5 - 90, totals)
        np.add.at(want, (slice(None), parents), totals)
    assert len(queue.runs) > 5
    got = [queue.pop(part * 5 - 90) for part in np.array_split(np.arange(40), 7)]
    assert (np.hstack(got) == want).all()
