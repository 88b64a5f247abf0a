"""Quality and toxicity scores: accuracy on texts that were not learned from, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from churnlens.llm.quality import ByteNetwork, halves, score_quality
from churnlens.llm.scoring import labelled_texts
from churnlens.llm.toxicity import WINDOW, CompressionJudge, score_toxicity, toxic_parts, windows

PARTS = ["th", "er", "on", "an", "in", "the", "ing", "re", "at", "nd", "ha", "to", "es", "of"]
# Made-up abuse for the test.
ABUSE = ["blorgface", "snivelling", "wretchbag", "dimwitted"]


def prose(rng, words):
    return " ".join("".join(rng.choices(PARTS, k=rng.randrange(1, 4))) for _ in range(words))


def junk(rng, words):
    return " | ".join(prose(rng, words).split())


def abusive(rng, words):
    found = prose(rng, words).split()
    for i in range(0, len(found), 12):
        found[i] = rng.choice(ABUSE)
    return " ".join(found)


def made_texts(seed, number, odd):
    rng = random.Random(seed)
    labels = np.array([i % 2 for i in range(number)])
    return pa.array([(odd if x else prose)(rng, rng.randrange(30, 300)) for x in labels]), labels


def test_the_network_tells_junk_from_prose():
    texts, odd = made_texts(1, 300, junk)
    network = ByteNetwork().fit(texts, 1 - odd, epochs=8)
    texts, odd = made_texts(2, 200, junk)
    assert ((network.score(texts) >= 0.7) == (odd == 0)).mean() > 0.95


def test_the_network_sees_the_end_of_a_long_text():
    texts, odd = made_texts(1, 300, junk)
    network, rng = ByteNetwork().fit(texts, 1 - odd, epochs=8), random.Random(3)
    clean = prose(rng, 20_000)
    assert network.score(pa.array([clean, clean + junk(rng, 300)])).round().tolist() == [1, 0]


def test_dictionaries_tell_abuse_from_prose():
    texts, toxic = made_texts(1, 300, abusive)
    judge = CompressionJudge().fit(texts, toxic)
    texts, toxic = made_texts(2, 200, abusive)
    assert ((judge.score(texts) >= 0.7) == (toxic == 1)).mean() > 0.95


def test_a_word_is_toxic_by_how_much_more_common_it_is():
    ordinary = [f"a{i} b{i} c{i} d{i}" for i in range(200)] + ["he said blorgface once"]
    toxic = [f"a{i} blorgface" for i in range(12)] + ["copied wretchbag"] * 12  # made-up abuse
    assert toxic_parts(toxic, ordinary) == [b" blorgface "] * 12


def test_every_byte_lies_in_a_window_and_a_half():
    texts = ["", "a", "b" * WINDOW, "c" * (WINDOW + 1), "é" * 700]
    rows, lengths, first = windows(pa.array(texts))
    parts, begin = halves(pa.array(texts))
    for i, t in enumerate(texts):
        assert (lengths[first[i]:first[i + 1]].sum() - 32 * (first[i + 1] - first[i])) >= len(t.encode())
        assert (parts[begin[i]:begin[i + 1], :256] > 0).sum() == len(t.encode())


def test_odd_rows_and_columns(spark):
    rng = random.Random(4)
    rows = [(i, (junk if i % 2 else prose)(rng, 40), "x") for i in range(40)] + [(40, None, "x"), (41, "", "x"), (1, None, "x"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (40, 1), (2, None), (3, 1)], "doc_id long, label int")
    texts, known = labelled_texts(docs, labels, 15, 10_000)
    assert len(texts) == 30 and sorted(known.tolist()) == [0] * 15 + [1] * 15
    for score in (score_quality, score_toxicity):
        got = score(docs, labels).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert {r.score for r in score(docs, labels.where("label = 1")).collect()} == {1.0}
        assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}
        assert score(docs.limit(0), labels).count() == 0
