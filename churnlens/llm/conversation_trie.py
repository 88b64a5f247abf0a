"""Shared beginnings of conversations, as a trie with one node for each distinct sequence of first turns.

Conversations are sorted by their turns and cut into ranges.  Each range numbers
its distinct turns and puts its conversations into a ternary search tree, the
median one first so that the tree stays balanced.  Walking that tree from the
last node to the first adds up members, leaves and savings.  Only nodes on the
way to a range's first or last conversation can have members in other ranges;
those few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: Turns that one range holds, about.
RANGE_TURNS = 200_000
#: Ids of conversations that one row holds while a node's are brought together.
ROW_IDS = 1000

_CODE = 16  # bytes for each turn: 12 of a digest, 4 for the length of its text
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
_TYPES = dict.fromkeys(["conv_id", "depth", "parent_conv_id", *_SUMS, "text_bytes", "shard", "part"], pa.int64()) | {
    "ends_sha256": pa.string(), "key": pa.binary(), "parent_key": pa.binary(), "ends": pa.string()}
_SQL_TYPES = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


class TernaryTree:
    """Sequences of numbers; node 0 stands for the empty one, and each node has a higher number than its parent."""

    def __init__(self) -> None:
        self.key, self.parent, self.low, self.high, self.down = [-1], [-1], [-1], [-1], [-1]

    def _new(self, key: int, parent: int) -> int:
        for column, value in ((self.key, key), (self.parent, parent), (self.low, -1), (self.high, -1), (self.down, -1)):
            column.append(value)
        return len(self.key) - 1

    def insert(self, sequence: list[int]) -> list[int]:
        """The nodes on the way to the sequence's end, which are made where they are missing."""
        way = [0]
        for key in sequence:
            side, at = self.down, way[-1]
            while side[at] >= 0 and self.key[side[at]] != key:
                at = side[at]
                side = self.low if key < self.key[at] else self.high
            if side[at] < 0:
                side[at] = self._new(key, way[-1])
            way.append(side[at])
        return way


def median_first(n: int) -> Iterator[int]:
    """The numbers below n: the middle one, then the middles of both halves, and so on."""
    ranges = deque([(0, n)])
    while ranges:
        first, after = ranges.popleft()
        if first < after:
            middle = (first + after) // 2
            yield middle
            ranges += [(first, middle), (middle + 1, after)]


def _sha(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _rows(columns: dict[str, list]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in _TYPES.items()], list(_TYPES))


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of conversations, sorted by path and conv_id.

    Nodes with a key may have members elsewhere, so their sums leave out children that may, too.
    """
    table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pydict({"path": pa.array([], pa.binary()), "conv_id": pa.array([], pa.int64())})])
    if not table.num_rows:
        return
    paths, conv_id = table.column("path").to_pylist(), table.column("conv_id").to_numpy()
    first = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    last = [*first[1:], len(paths)]
    codes, turns = np.unique(np.frombuffer(b"".join(paths[i] for i in first), f"S{_CODE}"), return_inverse=True)
    at = np.r_[0, np.cumsum([len(paths[i]) // _CODE for i in first])]
    turns = turns.tolist()

    tree, end_of = TernaryTree(), {}
    shared = set()
    for k in median_first(len(first)):
        way = tree.insert(turns[at[k]:at[k + 1]])
        end_of[way[-1]] = k
        if k in (0, len(first) - 1):
            shared.update(way)

    size = [0, *(int.from_bytes(codes[k].ljust(_CODE, b"\0")[-4:], "big") for k in tree.key[1:])]
    nodes = len(size)
    members, least, children, leaves, saved, depth = ([0] * nodes for _ in range(6))
    for node in range(1, nodes):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(nodes - 1, -1, -1):
        if (k := end_of.get(node)) is not None:
            members[node] += last[k] - first[k]
            ids = int(conv_id[first[k]])
            least[node] = min(least[node], ids) if members[node] > last[k] - first[k] else ids
        up = tree.parent[node]
        if up >= 0:
            least[up] = min(least[up], least[node]) if members[up] else least[node]
            members[up] += members[node]
        if node not in shared:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * size[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    key = {0: b""}
    for node in sorted(shared - {0}):
        key[node] = hashlib.blake2b(key[tree.parent[node]] + codes[tree.key[node]].ljust(_CODE, b"\0"), digest_size=16).digest()
    shard = TaskContext.get().partitionId()
    for some in np.array_split(np.arange(nodes), -(-nodes // 10_000)):
        some = some.tolist()
        of = lambda column, some=some: [column[i] for i in some]
        ups = of(tree.parent)
        yield _rows({
            "conv_id": of(least), "depth": of(depth), "n_convs": of(members), "n_children": of(children), "n_leaves": of(leaves), "saved_tokens": of(saved),
            "parent_conv_id": [None if i in shared or up in shared else least[up] for i, up in zip(some, ups, strict=True)],
            "ends_sha256": [None if i in shared else _sha(conv_id[first[end_of[i]]:last[end_of[i]]] if i in end_of else conv_id[:0]) for i in some],
            "key": [key.get(i) for i in some], "parent_key": [key.get(up) for up in ups], "text_bytes": of(size)})
    for node in shared & end_of.keys():
        ids = conv_id[first[end_of[node]]:last[end_of[node]]].tolist()
        parts = [",".join(map(str, ids[i:i + ROW_IDS])) for i in range(0, len(ids), ROW_IDS)]
        yield _rows({"key": [key[node]] * len(parts), "shard": [shard] * len(parts), "part": list(range(len(parts))), "ends": parts})


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key, from its ids in order."""
    held, digest = None, hashlib.sha256()
    for b in batches:
        done = []
        for key, ends in zip(b.column("key").to_pylist(), b.column("ends").to_pylist(), strict=True):
            if key != held:
                if held is not None:
                    done.append((held, digest.hexdigest()))
                held, digest = key, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done])], ["end_key", "digest"])
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array([held], pa.binary()), pa.array([digest.hexdigest()])], ["end_key", "digest"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole sums for the nodes that several ranges share; their number grows with that of the ranges."""
    nodes: dict[bytes, dict] = {}
    for b in batches:
        for row in b.to_pylist():
            node = nodes.setdefault(row["key"], row)
            if node is not row:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for c in _SUMS:
                    node[c] += row[c]
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["text_bytes"]
        if node["depth"]:
            up = nodes[node["parent_key"]]
            node["parent_conv_id"] = up["conv_id"]
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
    if nodes:
        yield pa.RecordBatch.from_pylist(list(nodes.values()), pa.schema(list(_TYPES.items())))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns, the empty one included, with the conversations that start with it.

    `turns` has conv_id, turn, role and text; a conversation's turns are taken in
    the order of `turn`, null first, and in a fixed order where it is equal.
    Two turns are equal if role and text are; null counts as empty.  Repeated rows
    are turns of their own.  `conversations` may name further conv_ids, which
    have no turns if `turns` doesn't hold them.  Rows without a conv_id are left
    out, other columns ignored.  Without conversations there are no nodes.

    Returns conv_id (the smallest member, as in parent_conv_id), depth (turns),
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes at or below it), saved_tokens (bytes of text that storing each node
    once saves, at or below it) and ends_sha256, a digest of the conversations
    that end there: their ascending ids, joined by commas.
    A conversation takes 16 bytes of a task's memory for each turn.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    code = F.concat(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 24),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", code.alias("code")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = stored(rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))
                   .select(F.unhex(F.array_join("turns.code", "")).alias("path"), "conv_id"))
    ranges = max(1, (paths.agg(F.sum(F.length("path") / _CODE + 1)).first()[0] or 0) // RANGE_TURNS)
    schema = ", ".join(f"{c} {_SQL_TYPES[t]}" for c, t in _TYPES.items())
    nodes = stored(paths.repartitionByRange(int(ranges), "path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_range_nodes, schema))

    ends = (nodes.where("ends is not null").select("key", "shard", "part", "ends").repartition("key").sortWithinPartitions("key", "shard", "part")
            .mapInArrow(_join_ends, "end_key binary, digest string"))
    merged = stored(nodes.where("key is not null and ends is null").repartition(1).mapInArrow(_merge, schema))
    whole = merged.join(ends, merged.key == ends.end_key, "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(b""), 256)))
    own = nodes.where("key is null")
    below = (own.where("parent_key is not null").drop("parent_conv_id")
             .join(merged.select(F.col("key").alias("up"), F.col("conv_id").alias("parent_conv_id")), F.col("parent_key") == F.col("up")))
    return whole.select(*_NODE).union(below.select(*_NODE)).union(own.where("parent_key is null").select(*_NODE))
