"""Repetition rules against plain loops over all pairs of positions."""

import random
import re

import pytest

from churnlens.llm.repetition import judge_repetition


def brute(text, covered_percent=40, most=100):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)

    def again(i):
        """Longest run of words from i that also starts elsewhere."""
        best = 0
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best = max(best, n)
        return best

    runs = [again(i) for i in range(len(words))]
    spots = lambda least: len({k for i, n in enumerate(runs) if n >= least for k in range(i, i + n)})
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows, spread, longest = spots(3), spots(8), max([n for n in runs if n >= 8], default=0)
    failed = len(words) < 50 or 100 * windows > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), windows, spread, longest,
            failed, not failed and 100 * spread <= covered_percent * len(words) and longest <= most)


def made_texts():
    rng = random.Random(4)
    vocab = [f"w{i}" for i in range(60)] + ["É#", "<b>", "你好", "a*"]
    texts = [None, "", " \n\t", "a", "a a a a a a", "\n\nx y\nx y\n x y\n", "x" * 5000]
    for k in range(60):
        words = rng.choices(vocab if k % 2 else [f"v{i}" for i in range(900)], k=rng.choice([5, 49, 50, 90, 160]))
        for _ in range(k % 4):
            at, n = rng.randrange(len(words)), rng.randrange(1, 40)
            words[at:at] = words[rng.randrange(len(words)):][:n]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\r\n", "  "]) for w in words))
    return texts + [texts[-1]]


def test_matches_plain_loops(spark):
    rows = list(enumerate(made_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as kept", "1 as n_words").repartition(3)
    for (_, text), r in zip(rows, judge_repetition(docs).orderBy("doc_id").collect(), strict=True):
        assert tuple(r)[1:] == brute(text), repr(text)


def test_a_long_passage_found_twice(spark):
    words = [f"w{i}" for i in range(2000)]
    once, twice = " ".join(words), " ".join(words + words[:150])
    got = judge_repetition(spark.createDataFrame([(1, once), (2, twice), (2, twice), (None, once)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.longest_repeat, r.kept) for r in got) == [(0, 0, True), (1, 0, True), (2, 150, False), (2, 150, False)]


@pytest.mark.parametrize("text", ["word " * 200_000, " ".join(str(i * i % 9973) for i in range(150_000))])
def test_very_long_texts(spark, text):
    (r,) = judge_repetition(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert r.n_words == len(text.split()) and r.base_failed


def test_no_documents(spark):
    assert judge_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
