"""Exact and near copies against brute force over all pairs, and the cuckoo index on its own."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlens.llm.cuckoo import CuckooIndex, find_exact_copies
from churnlens.llm import near_copies
from churnlens.llm.near_copies import _cells, _sketches, find_near_copies
from churnlens.llm.words import BUCKET_BITS


def test_index_inserts_removes_and_grows():
    index, digests = CuckooIndex(4), [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, d in enumerate(digests):
        index.put(d, i)
    assert index.size == 3000 and all(index.get(d) == i for i, d in enumerate(digests))
    assert all(index.remove(d) for d in digests[::2]) and not index.remove(digests[0])
    assert [index.get(d) for d in digests[:4]] == [None, 1, None, 3] and index.size == 1500
    index.put(digests[0], "again")
    assert index.get(digests[0]) == "again" and len(dict(index.items())) == 1501


def test_exact_copies(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a b", "ab", "a b", "é", " é "] + [rng.choice(["x y", "xy", "x  y", f"t{i}"]) for i in range(60)]
    rows = list(enumerate(texts))
    got = find_exact_copies(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as digest").repartition(4)).orderBy("doc_id").collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    for (i, t), r in zip(rows, got, strict=True):
        bare = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        keep = min(groups[bare])[1]
        assert tuple(r) == (i, keep, len(groups[bare]), i == keep, hashlib.sha256(bare.encode()).hexdigest())


def test_one_of_exactly_repeated_rows_stays(spark):
    got = find_exact_copies(spark.createDataFrame([(1, "a")] * 3 + [(None, "a")], "doc_id long, text string")).collect()
    assert sorted(r.kept for r in got) == [False, False, False, True] and {r.keep_id for r in got} == {1}
    assert find_exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def brute_groups(rows, size, percent):
    sets = {}
    for i, t in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(i, len(sets[i]), find(i)) for i in sorted(sets)]


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(2)
    vocab = [f"w{i}" for i in range(400)]
    texts = [None, "", "One", "one", "one two", "ONE two", "a " * 50, "a b " * 40, "É é"]
    for _ in range(18):
        words = rng.choices(vocab, k=rng.choice([6, 12, 25, 60, 150, 400]))
        for _ in range(rng.randrange(1, 14)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = rng.choice(vocab)
            words = words[:len(words) - rng.randrange(0, 1 + len(words) // 30)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as row", "0 as node").repartition(4)
    for size, percent in ((4, 85), (5, 80)):
        got = [tuple(r) for r in find_near_copies(docs, size, percent).orderBy("doc_id").collect()]
        assert got == brute_groups(rows, size, percent)


@pytest.mark.parametrize(("seed", "percent"), [(1, 85), (2, 70)])
def test_crowded_groups_match_all_pairs(spark, monkeypatch, seed, percent):
    """Edited copies of one template, many of them not similar to it, and texts that share a passage with it."""
    monkeypatch.setattr(near_copies, "CROWD", 12)
    monkeypatch.setattr(near_copies, "BLOCK", 30)
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(400)]
    template = rng.choices(vocab, k=120)
    edited, texts = [template], []
    for _ in range(110):
        words = list(rng.choice(edited) if rng.random() < 0.4 else template)
        for _ in range(rng.randrange(1, 9)):
            words[rng.randrange(len(words))] = rng.choice(vocab)
        edited.append(words)
        texts.append(" ".join(words))
    texts += [" ".join(template[:70] + rng.choices(vocab, k=rng.randrange(0, 30))) for _ in range(50)]
    rows = list(enumerate(texts))
    got = [tuple(r) for r in find_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4, percent).orderBy("doc_id").collect()]
    assert got == brute_groups(rows, 4, percent)


@pytest.mark.parametrize("percent", [60, 61, 66, 70, 75, 80, 85, 99])
def test_sets_at_the_threshold_share_a_cell(percent):
    shingles = np.random.default_rng(3).integers(0, 2**63, 1400, dtype=np.uint64)
    common = np.random.default_rng(4).integers(0, 9, 1 << BUCKET_BITS, dtype=np.uint8)
    for large in [*range(1, 80), *range(80, 1400, 37)]:
        small = -(-large * percent // 100)
        text, cell = _cells(np.r_[shingles[:small], shingles[:large]], np.array([0, small, small + large]), percent, common)
        assert set(cell[text == 0]) & set(cell[text == 1]), (small, large)


def test_a_crowd_of_dissimilar_texts_is_not_paired(spark, monkeypatch):
    """Texts that share half of their words: what is stored on the way grows with their number, not its square."""
    rng = random.Random(9)
    shared = [f"s{i}" for i in range(60)]
    rows = [(i, " ".join(shared + [f"w{rng.randrange(10**6)}" for _ in range(60)])) for i in range(400)]
    made = []
    monkeypatch.setattr(near_copies, "_pairs", lambda rows, a, b, pairs=near_copies._pairs: (made.append(pairs(rows, a, b)), made[-1])[1])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert find_near_copies(docs, 4, 85).where("doc_id <> component_id").count() == 0
    assert sum(x.count() for x in made) < 40 * len(rows)


def test_sketches_tell_long_texts_apart(spark):
    rng = np.random.default_rng(6)
    new = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64)
    long, shorter = new(5000), new(1060)
    sets = [long, np.r_[long[200:], new(200)], np.r_[long[2000:], new(2000)], long[1000:], shorter, shorter[:1000], np.r_[shorter[600:], new(600)]]
    sketches = _sketches(np.concatenate(sets), np.r_[0, np.cumsum([len(x) for x in sets])]).to_pylist()
    same = spark.createDataFrame([(i, k, len(x)) for i, (k, x) in enumerate(zip(sketches, sets, strict=True))], "node long, sketch array<long>, n_shingles long")
    sizes = same.select("node", "n_shingles")
    pairs = sizes.alias("a").join(sizes.alias("b"), F.expr("a.node < b.node and " + near_copies._sizes_fit("a.n_shingles", "b.n_shingles", 75))).selectExpr("a.node a", "b.node b")
    members = sizes.selectExpr("0L hub", "node", "n_shingles", "node root")
    for found in (near_copies._near_sketches(pairs, same, 85), near_copies._near_in_crowds(members, same, 85)):
        assert sorted(map(tuple, found.collect())) == [(0, 1), (4, 5)]


def test_too_low_a_threshold_is_refused(spark):
    with pytest.raises(ValueError, match="from 60"):
        find_near_copies(spark.createDataFrame([(1, "a")], "doc_id long, text string"), percent=50)


def test_no_documents(spark):
    assert find_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sets_of_many_texts_take_little_memory():
    rng = random.Random(2)
    texts = [" ".join(f"word{rng.randrange(3000)}" for _ in range(100)) for _ in range(6000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6000)), pa.array(range(6000)), pa.array(texts)], ["doc_id", "row", "text"])
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in near_copies._set_rows(5, False)(iter([batch]))) == 6000
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()
