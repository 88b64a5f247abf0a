"""Personal data in texts: what fixed patterns find, and what a semi-Markov conditional random field adds.

The patterns find email addresses, IP addresses, payment cards and phone numbers
in their usual forms.  The random field looks at the text around digits and at
signs that no pattern covers.  It scores whole candidate spans, by features such
as the number of digits and the shape of their groups, and a dynamic programme
over spans of bounded length chooses boundaries and kinds together.  It finds
forms like `joe (at) mail.example.com`, `10[.]0[.]0[.]7` or `(212) 555-0100`.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import slices
from churnlens.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
#: Longest span that the random field considers, in tokens, and the text it looks at before and after a digit or at sign.
MOST_TOKENS, BEFORE, AFTER = 16, 80, 60
_EXAMPLES = 500

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match always begins with a whole run of digits, so starting inside one is left out.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]+|[\[({]at[\])}]")
# A written-out sign such as (at), [.] or " dot " is one token, so that long disguised addresses stay within the bound.
_TOKEN = re.compile(r"[\[({](?:at|dot|\.)[\])}]|(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9])|[0-9]+|[^\W\d_]+|\s+|.", re.S)
_AT = re.compile(r"@|[\[({]at[\])}]")
_LETTER = re.compile(r"[^\W\d_]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _small(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, number of the kind) that the fixed patterns find, in order."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            found.append((start, free := host.end(), 0))
        at = text.find("@", max(at + 1, free))
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _features(span: str, before: str, after: str) -> list[bool]:
    """What the random field knows of a candidate span and the characters next to it."""
    groups = re.findall(r"[0-9]+", span)
    sizes, number = [len(g) for g in groups], sum(map(len, groups))
    letters = any(c.isalpha() for c in span)
    at = _AT.split(span)
    joints = set(_NOT_DIGIT.findall(span))
    return [
        True, letters, number < 9, number == 10, number == 11, 12 <= number <= 19, number > 19, len(groups) == 1,
        not letters and 12 <= number <= 19 and luhn("".join(groups)) and len(groups) in (3, 4, 5) and min(sizes) >= 2 and len(joints) == 1,
        not letters and len(groups) == 4 and len(joints) == 1 and joints <= {"[.]", "(.)", " . "} and all(map(_small, groups)),
        sizes[-3:] == [3, 3, 4] and len(groups) in (3, 4) and max(map(len, joints)) <= 2, span.startswith(("(", "+", "00")),
        len(at) == 2 and bool(re.fullmatch(r"[\w.%+-]+ ?", at[0], re.A)) and bool(re.fullmatch(r" ?[A-Za-z0-9-]+(?:(?:\.|[\[(](?:\.|dot)[\])]| dot )[A-Za-z0-9-]+)+", at[1])),
        len(at) == 2, span[:1].isspace() or span[-1:].isspace(), not (span[-1:].isalnum() and (span[:1].isalnum() or span[:1] in "+(")),
        before.isalnum() or before in tuple("._-+/@$#=") or before == '"', after.isalnum() or after in tuple("_-/@%=") or after == '"',
        span[:1] != "(" and before == "(", span.count("(") != span.count(")"),
    ]


def candidates(text: str, tokens: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Spans of tokens (first, after) that hold an at sign, or four digits and no letters, with their features."""
    spans, known = [], []
    at_sign = bool(tokens) and _AT.search(text, tokens[0][0], tokens[-1][1])
    for i, (start, _) in enumerate(tokens):
        if text[start].isspace():
            continue
        for j in range(i + 1, min(i + MOST_TOKENS, len(tokens)) + 1):
            end = tokens[j - 1][1]
            span, last = text[start:end], text[end - 1]
            if "\n" in span or (last.isalpha() and not at_sign):
                break
            if not last.isspace() and (_AT.search(span) or (len(_NOT_DIGIT.sub("", span)) >= 4 and not _LETTER.search(span))):
                spans.append((i, j))
                known.append(_features(span, text[start - 1:start], text[end:end + 1]))
    return np.array(spans, np.int64).reshape(-1, 2), np.array(known, float).reshape(-1, len(_features("0", "", "")))


class SpanField:
    """Semi-Markov conditional random field over tokens: each is outside, or in a span of one of KINDS."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves  # by kind and feature; from the label before (outside is last) to a kind

    def _steps(self, spans: np.ndarray, known: np.ndarray, n: int) -> list[list[tuple[int, int, np.ndarray]]]:
        """For each place: the candidates that end there, with a score for every kind."""
        ending: list[list] = [[] for _ in range(n + 1)]
        for k, ((i, j), score) in enumerate(zip(spans.tolist(), known @ self.weights.T, strict=True)):
            ending[j].append((k, i, score))
        return ending

    def decode(self, spans: np.ndarray, known: np.ndarray, n: int) -> list[tuple[int, int, int]]:
        """The best choice of spans: (first token, token after, kind)."""
        outside = len(KINDS)
        best, back = np.full((n + 1, outside + 1), -np.inf), {}
        best[0, outside] = 0
        for j, ending in enumerate(self._steps(spans, known, n)):
            if j:
                before = int(best[j - 1].argmax())
                best[j, outside], back[j, outside] = best[j - 1, before], (j - 1, before)
            for _, i, score in ending:
                reach = best[i][:, None] + self.moves
                for kind, value in enumerate(reach.max(axis=0) + score):
                    if value > best[j, kind]:
                        best[j, kind], back[j, kind] = value, (i, int(reach[:, kind].argmax()))
        found, at = [], (n, int(best[n].argmax()))
        while at[0]:
            before = back[at]
            if at[1] != outside:
                found.append((before[0], at[0], at[1]))
            at = before
        return found[::-1]

    def gradient(self, spans: np.ndarray, known: np.ndarray, n: int, truth: set[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Of the log likelihood of the true spans: what is there minus what the field expects."""
        outside = len(KINDS)
        steps = self._steps(spans, known, n)
        ahead, behind = np.full((n + 1, outside + 1), -np.inf), np.full((n + 1, outside + 1), -np.inf)
        ahead[0, outside], behind[n] = 0, 0
        for j in range(1, n + 1):
            ahead[j, outside] = np.logaddexp.reduce(ahead[j - 1])
            for _, i, score in steps[j]:
                ahead[j, :outside] = np.logaddexp(ahead[j, :outside], np.logaddexp.reduce(ahead[i][:, None] + self.moves, axis=0) + score)
        for j in range(n, 0, -1):
            behind[j - 1] = np.logaddexp(behind[j - 1], behind[j, outside])
            for _, i, score in steps[j]:
                behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.moves + score + behind[j, :outside], axis=1))
        total = np.logaddexp.reduce(ahead[n])
        by_kind, moves = np.zeros((len(spans), outside)), np.zeros_like(self.moves)
        ends = {after: kind for _, after, kind in truth}
        for j in range(1, n + 1):
            for k, i, score in steps[j]:
                expected = np.exp(ahead[i][:, None] + self.moves + score + behind[j, :outside] - total)
                by_kind[k] -= expected.sum(axis=0)
                moves -= expected
                for kind in range(outside):
                    if (i, j, kind) in truth:
                        by_kind[k, kind] += 1
                        moves[ends.get(i, outside), kind] += 1
        return by_kind.T @ known, moves


def _example(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up piece of text with a disguised entity, or with numbers that only look like one."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("aeinorstlmd", k=rng.randrange(2, 9)))
    kind = rng.randrange(9)
    if kind == 0:
        dot = rng.choice([".", "[.]", "(dot)", " dot "])
        text = word() + rng.choice(["", "." + word(), digits(2)]) + rng.choice(["[at]", "(at)", " (at) ", " [at] ", " @ "]) + dot.join([word(), *[word()] * rng.randrange(2), "com"])
    elif kind == 1:
        text = rng.choice(["[.]", "(.)", " . "]).join(str(rng.randrange(256)) for _ in range(4))
    elif kind == 2:
        text = digits(15)
        text = rng.choice("./_").join(re.findall("....", next(text + c for c in "0123456789" if luhn(text + c))))
    elif kind == 3:
        gap = rng.choice("-. ")
        text = rng.choice(["", "", "1" + gap, "001" + gap]) + rng.choice([f"({digits(3)}) ", digits(3) + gap]) + digits(3) + gap + digits(4)
    else:
        text = rng.choice([
            digits(rng.randrange(4, 24)), f"20{digits(2)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}", f"{digits(2)}:{digits(2)}:{digits(2)}.{digits(3)}",
            f"{digits(3)},{digits(3)},{digits(3)}", f"${digits(4)}.{digits(2)}", "".join(rng.choices("0123456789abcdef", k=rng.choice([16, 32, 40]))),
            f"{digits(1)}.{digits(2)}.{digits(1)}.{digits(4)}.{digits(2)}", f"@{word()}", f"{word()} @ {word()}", f"{digits(4)}-{digits(4)}", " ".join(digits(rng.randrange(1, 6)) for _ in range(5)),
            f'"{digits(3)}-{digits(3)}-{digits(4)}-{digits(3)}"', f"{word()}_{digits(3)}_{digits(3)}_{digits(4)}", ".".join(digits(4) for _ in range(3)), f"{digits(4)} + {digits(5)} = {digits(5)}"])
    left = " ".join(word() for _ in range(rng.randrange(3))) + rng.choice([" ", "\n", ": "])
    return left + text + rng.choice([" ", ". ", ", ", "\n"]) + word(), [(len(left), len(left) + len(text), kind)] if kind < 4 else []


@cache
def trained_field(examples: int = _EXAMPLES, epochs: int = 12) -> SpanField:
    """Fitted to made-up examples by gradient steps on their likelihood; the same in every process."""
    rng, data = random.Random(7), []
    for _ in range(examples):
        text, truth = _example(rng)
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        first, after = {s: i for i, (s, _) in enumerate(tokens)}, {e: i + 1 for i, (_, e) in enumerate(tokens)}
        data.append((*candidates(text, tokens), len(tokens), {(first[s], after[e], k) for s, e, k in truth}))
    field = SpanField(np.zeros((len(KINDS), len(_features("0", "", "")))), np.zeros((len(KINDS) + 1, len(KINDS))))
    field.weights[:, 0] = -2
    squares = [np.full_like(w, 1e-3) for w in (field.weights, field.moves)]
    for _ in range(epochs):
        rng.shuffle(data)
        for spans, known, n, truth in data:
            if len(spans):
                for w, g, s in zip((field.weights, field.moves), field.gradient(spans, known, n, truth), squares, strict=True):
                    s += g * g
                    w += 0.5 * g / np.sqrt(s) - 1e-4 * w
    return field


def added_spans(text: str, known: list[Span], field: SpanField) -> list[Span]:
    """Spans that the random field finds outside the known ones."""
    covered, end = [], 0
    for s, e, _ in known:
        if e > end:
            covered.append((max(s, end), end := e))
    regions: list[list[int]] = []
    k = 0
    for m in _MARK.finditer(text):
        s, e = m.span()
        while k < len(covered) and covered[k][1] <= s:
            k += 1
        if k < len(covered) and covered[k][0] < e:
            continue
        # A region never reaches into a known span.
        low = max(s - BEFORE, covered[k - 1][1] if k else 0)
        high = min(e + AFTER, covered[k][0] if k < len(covered) else len(text))
        if regions and low <= regions[-1][1] and not (k and covered[k - 1][0] >= regions[-1][1]):
            regions[-1][1] = high
        else:
            regions.append([low, high])
    found = []
    for low, high in regions:
        tokens = [m.span() for m in _TOKEN.finditer(text, low, high)]
        spans, features = candidates(text, tokens)
        if len(spans):
            found += [(tokens[i][0], tokens[j - 1][1], kind) for i, j, kind in field.decode(spans, features, len(tokens))]
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Returns doc_id, base (spans of the fixed patterns) and spans (those and the
    ones the random field adds), both arrays of kind, start and end, in code
    points with the end exclusive, by start and then by KINDS.  A null text has
    none.  Repeated rows are searched each; other columns are ignored.
    """
    field = trained_field()
    array = "array<struct<kind:string,start:int,end:int>>"

    def listed(spans: list[list[Span]]) -> pa.Array:
        flat = [s for found in spans for s in found]
        start, end, kind = zip(*flat, strict=True) if flat else ((), (), ())
        values = pa.StructArray.from_arrays([pa.array([KINDS[k] for k in kind], pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, spans)]), pa.int32()), values)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts = [t or "" for t in b.column("text").to_pylist()]
            base = [pattern_spans(t) for t in texts]
            both = [sorted(s + added_spans(t, s, field), key=lambda x: (x[0], x[2])) for t, s in zip(texts, base, strict=True)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), listed(base), listed(both)], ["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, f"doc_id long, base {array}, spans {array}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every span of personal data in `text` replaced by its kind in brackets; null texts stay null."""
    field = trained_field()

    def masked(text: str) -> str:
        base, parts, at = pattern_spans(text), [], 0
        for start, end, kind in sorted(base + added_spans(text, base, field), key=lambda x: (x[0], x[2])):
            if start >= at:
                parts += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts = pa.array([None if t is None else masked(t) for t in b.column("text").to_pylist()], pa.string())
            yield b.set_column(b.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(rows, docs.schema)


def _is_kind(kind: str) -> Callable[[F.Column], F.Column]:
    return lambda span: span.kind == kind


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data by kind in every document, and where it stands."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.size(F.filter("base", _is_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
