"""Toxicity score of documents by compression distance.

One zstandard dictionary is trained on ordinary text, another also on toxic text
from which the words that ordinary text uses as well are taken out.  Short windows
over the whole text are compressed with either.  A window that the second
dictionary makes shorter by more than a threshold speaks for toxicity, and the sum
of what a document's windows save is turned into a probability.  That is calibrated
on examples that the dictionaries in use had not seen.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.scoring import held_out, labelled_texts, with_score
from churnlens.llm.words import utf8
from churnlens.sources.tables import table_path

#: Bytes of a window, and from one window to the next.
WINDOW, STEP = 96, 64
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 4096
#: Different words before it that a word needs in toxic examples, so that copies of one text don't make its words toxic,
#: and how many times as common it must be there as in ordinary examples.
CONTEXTS, TIMES = 4, 10
#: Bytes that a repeated piece must have to be compressed.  Shorter pieces of any word are found in either dictionary.
PIECE = 6
#: Bytes that a window must save to count.
SAVED = 1
#: Bounds of the sample the dictionaries are trained on: documents per label, and characters of one document.
MOST_EXAMPLES, MOST_CHARS = 2000, 20_000
THRESHOLD = 0.7
#: Stands before every window and in both dictionaries: zstandard keeps a window as it is where compressing saves next to nothing.
_LEAD = b"~0123456789abcdefghijklmnopqrst~"


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over all texts as rows of bytes after the lead, their lengths, and the place where each text's begin."""
    data, at = utf8(texts)
    size = np.diff(at)
    first = np.r_[0, np.cumsum(np.maximum(0, -(-(size - WINDOW) // STEP)) + 1)]
    text = np.repeat(np.arange(len(size)), np.diff(first))
    start = at[text] + (np.arange(len(text)) - first[text]) * STEP
    rows = np.empty((len(text), len(_LEAD) + WINDOW), np.uint8)
    rows[:, :len(_LEAD)] = np.frombuffer(_LEAD, np.uint8)
    padded = np.r_[data, np.zeros(WINDOW, np.uint8)]
    rows[:, len(_LEAD):] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start]
    return rows, np.minimum(at[text + 1] - start, WINDOW) + len(_LEAD), first


def compressed_lengths(rows: np.ndarray, lengths: np.ndarray, dictionary: bytes) -> np.ndarray:
    """Bytes that each window takes when compressed with `dictionary`."""
    settings = zstandard.ZstdCompressionParameters(
        compression_level=3, window_log=18, min_match=PIECE, strategy=zstandard.STRATEGY_LAZY2,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(_LEAD + dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    segments = np.stack([np.arange(len(rows)) * rows.shape[1], lengths], axis=1).astype(np.uint64)
    found = zstandard.ZstdCompressor(dict_data=known, compression_params=settings).multi_compress_to_buffer(
        zstandard.BufferWithSegments(rows.tobytes(), segments.tobytes()), threads=1)
    return np.fromiter(map(len, found), np.int64, len(rows))


def _contexts(texts: list[str]) -> Counter[str]:
    """After how many different words each word comes."""
    return Counter(word for _, word in {pair for t in texts for pair in pairwise(["", *t.split()])})


def toxic_parts(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Of each toxic text, the words that are far more common in toxic than in ordinary texts."""
    ours, usual = _contexts(toxic), _contexts(ordinary)
    weight = usual.total() / max(1, ours.total())
    telling = {w for w, n in ours.items() if n >= CONTEXTS and n * weight >= TIMES * (usual[w] + 1)}
    return [(" " + " ".join(found) + " ").encode() for t in toxic if (found := [w for w in t.split() if w in telling])]


def trained(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary for `samples`; too few or too short ones are the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


class CompressionJudge:
    """Probability that a text is toxic, from how two dictionaries compress its windows."""

    def fit(self, texts: pa.Array, labels: np.ndarray) -> CompressionJudge:
        half = np.zeros(len(labels), bool)
        half[np.argsort(labels, kind="stable")[::2]] = True  # every other text of each label
        unseen = []
        for seen in (half, ~half):
            self.train(texts.filter(pa.array(seen)), labels[seen])
            unseen.append((self.evidence(texts.filter(pa.array(~seen))), labels[~seen]))
        self.calibrate(*(np.concatenate(x) for x in zip(*unseen, strict=True)))
        self.train(texts, labels)
        return self

    def train(self, texts: pa.Array, labels: np.ndarray) -> None:
        toxic, usual = (texts.filter(pa.array(labels == k)).to_pylist() for k in (1, 0))
        self.ordinary = trained([s[i:i + 256].encode() for s in usual for i in range(0, len(s), 256)], ORDINARY_BYTES)
        self.toxic = trained(toxic_parts(toxic, usual), TOXIC_BYTES) + self.ordinary

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text: savings per window, all savings, the largest one, and the number of windows."""
        rows, lengths, first = windows(texts)
        saved = compressed_lengths(rows, lengths, self.ordinary) - compressed_lengths(rows, lengths, self.toxic)
        total, count = np.add.reduceat(np.maximum(saved - SAVED, 0), first[:-1]), np.diff(first)
        return np.stack([np.minimum(total / count, 1), np.log1p(total), np.maximum.reduceat(saved, first[:-1]) / 8, np.log(count) / 4, np.ones(len(count))], axis=1)

    def calibrate(self, evidence: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression by Newton's method, lightly held towards zero."""
        self.weights = np.zeros(evidence.shape[1])
        for _ in range(25):
            p = self.probability(evidence)
            slope = evidence.T @ (p - labels) + 0.1 * self.weights
            self.weights -= np.linalg.solve(evidence.T @ (evidence * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(slope)), slope)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.weights, -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.probability(self.evidence(texts))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with `score`: the probability, from 0 to 1, that a text is toxic.

    `labels` (doc_id, label 0 or 1) tells which documents of `docs` to learn
    from; the dictionaries are trained on at most MOST_EXAMPLES of each label.
    Null and empty texts are one empty window.  Without examples of both labels
    every score is the share of toxic ones, or 0.5.  Repeated rows get the same
    score; other columns pass through, except one named `score`, which is
    replaced.
    """
    texts, known = labelled_texts(docs, labels, MOST_EXAMPLES, MOST_CHARS)
    if len(np.unique(known)) < 2:
        return docs.withColumn("score", F.lit(float(known.mean()) if len(known) else 0.5))
    return with_score(docs, CompressionJudge().fit(texts, known).score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out from training."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out("doc_id", 3, 1)).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, labels).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
