"""Repeated passages against a dictionary of all windows."""

import random

from churnlens.llm import passages


def brute(rows, window):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            w = tuple(words[i:i + window])
            if w in seen:
                gone.update(range(i, i + window))
            seen.add(w)
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def made_rows():
    rng = random.Random(5)
    vocab = [f"w{i}é" for i in range(300)]
    phrase = rng.choices(vocab, k=60)
    texts = [None, "", "  \n", "one two three", "a " * 400]
    for i in range(80):
        words = rng.choices(vocab, k=rng.randrange(5, 200))
        if i % 3 == 0:
            a = rng.randrange(0, 30)
            words[10:10] = phrase[a:a + rng.randrange(15, 60)]
        if i % 7 == 0 and texts[-1]:
            words = texts[-1].split()
            words[len(words) // 2] = "edited"
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += [texts[10]] * 5 + [texts[12].replace(" ", " ")]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_matches_all_windows(spark, monkeypatch):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start", "2 as anchor").repartition(5)
    for window in (9, 20):
        got = passages.remove_repeated_passages(docs, window).orderBy("doc_id").collect()
        assert [tuple(r) for r in got] == brute(rows, window)


def test_a_common_anchor_is_split(spark, monkeypatch):
    phrase = " ".join(f"p{i}" for i in range(12))
    rows = [(i, f"a{i // 2} b{i // 2} c{i // 2} d{i // 2} e{i // 2} f{i // 2} g{i // 2} h{i // 2} {phrase} z{i // 3} y{i // 3}") for i in range(60)]
    monkeypatch.setattr(passages, "SHARE", 5)
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == brute(rows, 20)


def test_a_common_window_is_split(spark, monkeypatch):
    phrase = " ".join(f"p{i}" for i in range(20))
    rows = [(i, " ".join([*(f"a{i}_{j}" for j in range(12)), phrase, *(f"z{i}_{j}" for j in range(12))])) for i in range(400)]
    locate = passages._locate

    def bounded(found, window):
        assert len(found) <= 60, "stretches of one anchor are searched all together"
        return locate(found, window)

    monkeypatch.setattr(passages, "SHARE", 20)
    monkeypatch.setattr(passages, "_locate", bounded)
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == brute(rows, 20)


def test_exactly_repeated_rows_are_one_document(spark):
    rows = made_rows()
    rows += [(None, "n" + " n".join(map(str, range(40))))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once, thrice = (sorted(map(str, passages.remove_repeated_passages(d).collect())) for d in (docs, docs.union(docs).union(docs).repartition(5)))
    assert thrice == [r for r in once for _ in range(3)]


def test_empty_table(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
