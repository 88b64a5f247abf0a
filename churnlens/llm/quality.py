"""Quality score of documents: a small byte-level convolutional network, written in numpy.

Filters slide over all bytes of a text.  Their strongest response within each of
many overlapping chunks describes that chunk; a layer of units judges it, the
strongest judgement of each unit over all chunks describes the document, and a
logistic unit combines those into the probability that its quality is good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.scoring import held_out, labelled_texts, with_score
from churnlens.llm.words import utf8
from churnlens.sources.tables import table_path

#: Bytes of half a chunk; a chunk is two neighbouring halves, so each byte lies in two chunks.
HALF = 256
WIDTH, FILTERS, UNITS = 5, 16, 12
#: Bounds of the sample the network is fitted on: documents per label, and characters of one document.
MOST_EXAMPLES, MOST_CHARS = 2000, 20_000
THRESHOLD = 0.7
#: Weight of good examples in training, whatever their number: a text that nothing speaks against scores above the threshold.
GOOD_SHARE = 0.75
#: Few examples are gone through more often, until the network has taken this many steps.
LEAST_STEPS = 600
#: Halves that go through the filters at once.
_AT_ONCE = 256


def halves(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into halves, padded with zero bytes, and the place where each text's halves begin; an empty text has one."""
    data, at = utf8(texts)
    count = np.maximum(1, -(-np.diff(at) // HALF))
    first = np.r_[0, np.cumsum(count)]
    text = np.repeat(np.arange(len(count)), count)
    start = at[text] + (np.arange(len(text)) - first[text]) * HALF
    place = start[:, None] + np.arange(HALF + WIDTH - 1)
    inside = place < at[text + 1][:, None]
    padded = np.r_[data, np.zeros(1, np.uint8)]
    return padded[np.where(inside, place, len(data))], first


class ByteNetwork:
    """Probability that a text is good, from its bytes alone."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), "units": rng.normal(0, 0.4, (FILTERS, UNITS)), "unit_bias": np.zeros(UNITS), "unit_length": np.zeros(UNITS),
            "out": rng.normal(0, 0.4, UNITS), "out_bias": np.zeros(1),
        }
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        filters = self.weights["filters"]
        total = filters[0].take(rows[:, :HALF], axis=0)
        for j in range(1, WIDTH):
            total += filters[j].take(rows[:, j:j + HALF], axis=0)
        return total

    def _judge(self, strongest: np.ndarray, filled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """From the strongest responses in each half: those of chunks, the units, and one probability for each text.

        A chunk of few bytes has weaker ones than a full chunk, so units also learn from its length.
        """
        w = self.weights
        follower = np.arange(len(strongest)) + 1
        last = first[1:] - 1
        follower[last] = np.maximum(last - 1, first[:-1])  # the last half forms its chunk with the one before
        chunks = np.maximum(strongest, strongest[follower])
        length = np.log2(1 + filled + filled[follower] * (follower != np.arange(len(filled)))).astype(np.float32) - 9
        units = np.maximum(chunks @ w["units"] + length[:, None] * w["unit_length"] + w["unit_bias"], 0)
        best = np.maximum.reduceat(units, first[:-1], axis=0)
        return follower, chunks, length, units, best, 1 / (1 + np.exp(-(best @ w["out"] + w["out_bias"])))

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, first = halves(texts)
        strongest = np.concatenate([self._responses(rows[i:i + _AT_ONCE]).max(axis=1) for i in range(0, len(rows), _AT_ONCE)])
        return self._judge(strongest, (rows[:, :HALF] > 0).sum(axis=1), first)[-1].astype(np.float64)

    def _gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        responses = self._responses(rows)
        where = responses.argmax(axis=1)
        strongest = np.take_along_axis(responses, where[:, None], axis=1)[:, 0]
        follower, chunks, length, units, best, probability = self._judge(strongest, (rows[:, :HALF] > 0).sum(axis=1), first)
        text = np.repeat(np.arange(len(labels)), np.diff(first))
        error = (probability - labels) * weight / len(labels)
        # Only the chunk with a unit's strongest judgement, and the byte with a filter's strongest response, learn.
        top = (units == best[text]) & (units > 0)
        to_units = top * error[text, None] * w["out"]
        to_chunks = to_units @ w["units"].T
        own = strongest >= strongest[follower]
        to_halves = to_chunks * own
        np.add.at(to_halves, follower, to_chunks * ~own)
        filters = np.arange(FILTERS)
        change = np.stack([np.bincount((rows[np.arange(len(rows))[:, None], where + j].astype(np.int64) * FILTERS + filters).ravel(),
                                       to_halves.ravel(), 256 * FILTERS).reshape(256, FILTERS) for j in range(WIDTH)])
        return {"filters": change, "units": chunks.T @ to_units, "unit_bias": to_units.sum(axis=0), "unit_length": length @ to_units,
                "out": best.T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 14, batch: int = 32, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Minimise the log loss, good texts weighing GOOD_SHARE of it, by stochastic gradient steps of adapted size (Adam)."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        weight = np.where(labels == 1, GOOD_SHARE / max(labels.mean(), 1e-9), (1 - GOOD_SHARE) / max(1 - labels.mean(), 1e-9))
        epochs = max(epochs, LEAST_STEPS * batch // len(labels))
        steps = epochs * -(-len(labels) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), batch):
                some = order[i:i + batch]
                change = self._gradients(*halves(texts.take(pa.array(some))), labels[some], weight[some])
                step += 1
                for k, g in change.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    size = rate * (1 - step / (steps + 1)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] -= (size * mean[k] / (1 - 0.9**step)).astype(np.float32)
        return self


def score_quality(docs: DataFrame, labels: DataFrame, otherwise: float | None = None) -> DataFrame:
    """`docs` with `score`: the probability, from 0 to 1, that a text is good.

    `labels` (doc_id, label 0 or 1) tells which documents of `docs` to learn
    from; the network is fitted on at most MOST_EXAMPLES of each label.  Null
    and empty texts are scored like any other, as a text of no bytes.  Without
    examples of both labels every score is `otherwise`, by default the share of
    good ones, or 0.5.
    Repeated rows get the same score; other columns pass through, except one
    named `score`, which is replaced.
    """
    texts, known = labelled_texts(docs, labels, MOST_EXAMPLES, MOST_CHARS)
    if len(np.unique(known)) < 2:
        if otherwise is None:
            otherwise = float(known.mean()) if len(known) else 0.5
        return docs.withColumn("score", F.lit(otherwise))
    return with_score(docs, ByteNetwork().fit(texts, known).score)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the documents that quality is learned from: three quarters of those that have one."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.where(~held_out("doc_id", 4, 2)).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it was held out from training."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return score_quality(docs, quality_labels(spark, data_dir)).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
