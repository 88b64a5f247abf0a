"""The conversation trie against plain dictionaries of prefixes."""

import hashlib
import random

from churnlens.llm import conversation_trie as trie


def brute(rows, more=()):
    """Nodes by definition: every distinct sequence of first turns with all that start with it."""
    convs = {c: [] for c in more}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1])):
        convs.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        childless = lambda x: not any(len(y) == len(x) + 1 and y[:-1] == x for y in members)
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(node))))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                    sum(len(x) == len(node) + 1 for x in below), sum(map(childless, below)),
                    sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_turns(seed):
    """Made-up chat turns of few kinds, so that conversations share their beginnings."""
    rng, rows = random.Random(seed), []
    for c in range(150):
        for turn in range(rng.choice([1, 2, 3, 3, 8]) if c % 3 else 2):
            role, text = rng.choice([("user", "hi"), ("user", "héllo"), ("bot", None), (None, "hi"), ("use", "rhi")]) if c % 3 else ("user", "same")
            rows.append((c - 20, turn or None, role, text))
    rng.shuffle(rows)
    return rows


def test_matches_definition(spark, monkeypatch):
    for seed, turns in ((1, 10**6), (2, 20), (3, 90)):
        monkeypatch.setattr(trie, "RANGE_TURNS", turns)
        monkeypatch.setattr(trie, "ROW_IDS", 7)
        rows, more = made_turns(seed), [500, 501, -3]
        df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as depth", "'x' as path").repartition(4)
        extra = spark.createDataFrame([(c,) for c in more], "conv_id long")
        assert sorted(map(tuple, trie.conversation_trie(df, extra).collect()), key=str) == brute(rows, more)
        assert sorted(map(tuple, trie.conversation_trie(df).collect()), key=str) == brute(rows)


def test_repeated_rows_long_conversations_and_none(spark):
    rows = [(1, 1, "user", "a")] * 2 + [(2, 1, "user", "a")] + [(3, i, "user", "b" * (i % 7)) for i in range(3000)] + [(None, 1, "user", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = trie.conversation_trie(df).collect()
    assert len(got) == 1 + 2 + 3000 and max(r.depth for r in got) == 3000
    assert {(r.n_convs, r.n_children, r.n_leaves) for r in got if r.depth == 0} == {(3, 2, 2)}
    assert trie.conversation_trie(df.limit(0)).count() == 0


def test_the_tree_is_balanced():
    tree = trie.TernaryTree()
    for k in trie.median_first(1023):
        tree.insert([k])
    deepest, level = 0, {tree.down[0]: 1}
    for node, at in iter(lambda: level.popitem() if level else None, None):
        deepest = max(deepest, at)
        level |= {x: at + 1 for x in (tree.low[node], tree.high[node]) if x >= 0}
    assert deepest == 10
