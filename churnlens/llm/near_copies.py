"""Near copies: documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Each set is folded into a parity sketch: its shingles are dealt to cells by
hash, and a cell keeps the XOR of their hashes.  A shingle that only one of two
sets has changes one cell, so the number of cells in which two sketches differ
never exceeds the sets' symmetric difference.  That difference is bounded by
the threshold and the sizes.  If each set sends one more of its filled cells
than the bound (per band of sizes), the first in an order that holds for all
sets, two similar sets agree in at least one of them.  An equi-join on cells
therefore misses no pair.  Cells with rare shingles come first in that order, so
documents that share only a common passage hardly ever meet.
A second sketch keeps only the parity of each of its cells, at least two for
each shingle.  Its Hamming distance rules out nearly all wrong candidates, and
the real sets decide on the rest.

Large groups need no list of all pairs.  Each document is compared with one hub
per cell, which joins most of a group.  Where many documents of a cell are still
apart, blocks of them are compared by sketch, and only near pairs go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.graph import components
from churnlens.llm.storage import written
from churnlens.llm.words import bucket, commonness, mix, slices, span_hashes, split_words
from churnlens.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 80
#: Below this, similar sets may differ in nearly as many shingles as they have, and no sketch cell is sure to agree.
LEAST_SIMILARITY = 60
#: Sketch cells for each shingle that only one of two similar sets may have.
CELLS = 3
#: Up to so many sets that share a cell are joined pair by pair.  Larger crowds are compared in blocks of so many sets.
CROWD = 50
BLOCK = 4000
#: Least bits of the sketch that candidates are compared by.  Sketches of larger sets are 2, 4, 8... times as long.
SKETCH_BITS = 1024
#: Sets are made of about this many bytes of text at a time, since arrays for them take some hundred bytes for each.
SLICE_BYTES = 1 << 19
#: Ids of eight bytes that may be sent to every executor.
BROADCAST_ROWS = 500_000


@cache
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bands of set sizes: smallest, largest, and number of cells.

    Any two sizes that the threshold allows lie in a common band.
    """
    low, rows = 1, []
    while low < 2**40:
        high = max(low * 2, (100 + percent) // (2 * (100 - percent)) if low == 1 else low + 1)
        rows.append((low, high, _difference(high, high, percent) * CELLS + 2))
        low = max(low + 1, -(-(high + 1) * percent // 100))
    return tuple(np.array(x) for x in zip(*rows, strict=True))


def _difference(a, b, percent: int):
    """Most elements that only one of two similar sets of these sizes can have."""
    return (100 - percent) * (a + b) // (100 + percent)


def shingles_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the number of the text that each is from.

    A text of fewer than `size` words has its whole word sequence as one shingle.
    """
    words = split_words(texts, lower=True)
    hashes, count = words.hashes(), np.diff(words.first)
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), number)
    start = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + words.first[text]
    return span_hashes(hashes, start, start + np.minimum(size, count[text])), text


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and the place where each text's begin."""
    shingles, text = shingles_of(texts, size)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])][:len(text)]
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _cells(shingles: np.ndarray, first: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest filled sketch cells of each text in each of its size bands: text number and cell value.

    `common` has a level for each bucket of shingle hashes; a cell is as rare as its rarest shingle.
    """
    low, high, cells = _bands(percent)
    sizes = np.diff(first)
    texts, values = [], []
    upper = np.searchsorted(low, sizes, "right") - 1
    for step in count():
        band = upper - step
        salt, left = 0, np.flatnonzero((band >= 0) & (sizes > 0) & (high[band] >= sizes))
        if not len(left):
            break
        # One cell more than a similar set can change.
        wanted = _difference(sizes, np.minimum(sizes * 100 // percent, high[band]), percent) + 1
        # A text that fills fewer cells sends them all and is sketched once more with another salt; two such texts meet there.
        while len(left):
            n = sizes[left]
            of = np.repeat(np.arange(len(left)), n)
            token = shingles[np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + first[left][of]]
            many = cells[band[left]].astype(np.uint64)
            cell = mix(token, 2 * salt + 1) % many[of]
            place = of.astype(np.uint64) << np.uint64(32) | cell
            order = np.argsort(place)
            place = place[order]
            cut = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            parity = np.bitwise_xor.reduceat(mix(token, 2 * salt + 2)[order], cut)
            of, cell = (place[cut] >> np.uint64(32)).astype(np.int64), place[cut] & np.uint64(2**32 - 1)
            name = mix(cell + (band[left][of].astype(np.uint64) << np.uint64(40)) + np.uint64(salt << 56))
            value = mix(parity + name)
            rank = np.minimum.reduceat(common[bucket(token)][order], cut).astype(np.uint64) << np.uint64(56) | value >> np.uint64(8)
            by = np.lexsort((rank, of))
            of, value = of[by], value[by]
            filled = np.bincount(of, minlength=len(left))
            early = np.arange(len(of)) - (np.cumsum(filled) - filled)[of] < wanted[left][of]
            texts.append(left[of][early])
            values.append(value[early])
            left, salt = left[filled < wanted[left]], salt + 1
    return (np.concatenate(texts), np.concatenate(values)) if texts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _cell_rows(size: int, percent: int, common: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, most_bytes=SLICE_BYTES):
            text, value = _cells(*shingle_sets(b.column("text"), size), percent, common)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), b.column("row").take(pa.array(text))], ["cell", "row"])
    return rows


def _set_rows(size: int, whole: bool):
    """Per document its number of shingles and a digest of the set, or the set itself."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in slices(batches, most_bytes=SLICE_BYTES):
            if whole:  # an exactly repeated row is sent once
                new = [not (r in seen or seen.add(r)) for r in b.column("row").to_pylist()]
                b = b.filter(pa.array(new, pa.bool_()))
            shingles, first = shingle_sets(b.column("text"), size)
            if whole:
                yield pa.RecordBatch.from_arrays([b.column("row"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))], ["row", "shingles"])
                continue
            sketch = _sketches(shingles, first)
            sums = [np.r_[np.uint64(0), np.cumsum(mix(shingles, salt))] for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("row"), pa.array(np.diff(first)), *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums), sketch],
                                             ["doc_id", "row", "n_shingles", "set_a", "set_b", "sketch"])
    return rows


def _sketches(shingles: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """The parity sketch of each set, with a power of two of bits: a longer one can be folded to the length of a shorter one."""
    sizes = np.diff(first)
    bits = SKETCH_BITS << np.ceil(np.log2(np.maximum(1, 2 * sizes / SKETCH_BITS))).astype(np.int64)
    at = np.r_[0, np.cumsum(bits // 64)]
    place = mix(shingles, 7) & np.repeat(bits - 1, sizes).astype(np.uint64)
    words = np.zeros(at[-1], np.uint64)
    np.bitwise_xor.at(words, np.repeat(at[:-1], sizes) + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(words.view(np.int64)))


def _folded(words: np.ndarray, at: np.ndarray, which: np.ndarray, length: int) -> np.ndarray:
    """The sketches `which`, folded to `length` words each; sketch i has words at[i] to at[i + 1]."""
    out, own = np.empty((len(which), length), np.uint64), (at[1:] - at[:-1])[which]
    for n in np.unique(own):
        some = np.flatnonzero(own == n)
        out[some] = np.bitwise_xor.reduce(words[at[which[some]][:, None] + np.arange(n)].reshape(len(some), -1, length), axis=1)
    return out


def _shared_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by cell and row: the distinct rows of cells that several rows have."""
    held, shared = None, False
    for b in batches:
        if held is not None:
            b = pa.Table.from_batches([held, b]).combine_chunks().to_batches()[0]
        if not b.num_rows:
            continue
        cell, row = b.column("cell").to_numpy(), b.column("row").to_numpy()
        new = np.r_[True, (cell[1:] != cell[:-1]) | (row[1:] != row[:-1])]
        b, cell = b.filter(pa.array(new)), cell[new]
        same = cell[1:] == cell[:-1]
        some = np.r_[shared, same] | np.r_[same, False]
        held, shared = b.slice(len(cell) - 1), bool(some[-1])
        yield b.slice(0, len(cell) - 1).filter(pa.array(some[:-1]))
    if held is not None and shared:
        yield held


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY, key: str | None = None) -> DataFrame:
    """Groups of documents linked by shingle similarity, directly or through others.

    Shingles are `shingle_words` consecutive words, with A-Z lower-cased; a
    shorter text is one shingle.  Two documents link when their sets' overlap is
    at least `percent` per cent of their union.  Returns doc_id, n_shingles and
    component_id, the smallest doc_id of the group.  Texts that are null or
    without words link with nothing, and are their own group.  A null doc_id is
    never the smallest unless the whole group has none.  Repeated rows are
    documents of their own.  Other columns are ignored, but `key` may name one that
    tells documents apart.  It is then returned as row, with `kept`, which is true
    for one document of each group: the one with the smallest doc_id, then key.
    """
    if not LEAST_SIMILARITY <= percent < 100:
        raise ValueError(f"percent must be from {LEAST_SIMILARITY} to 99")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col(key) if key else F.xxhash64("doc_id", "text")).alias("row"), "text")
    sets = written(docs.mapInArrow(_set_rows(shingle_words, False), "doc_id long, row long, n_shingles long, set_a long, set_b long, sketch array<long>"))
    # Documents with the same set act as one from here on; `node` is one of their rows.
    same = written(sets.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("row").alias("node"), F.any_value("sketch").alias("sketch")))
    nodes = written(sets.join(same, ["set_a", "set_b", "n_shingles"], "left").select("doc_id", "row", "n_shingles", "node"))
    node_of = nodes.where("node is not null").select("row", "node", "n_shingles").distinct()

    common = commonness(docs, lambda texts: shingles_of(texts, shingle_words)[0], SLICE_BYTES)
    cells = (docs.mapInArrow(_cell_rows(shingle_words, percent, common), "cell long, row long").repartition("cell").sortWithinPartitions("cell", "row")
             .mapInArrow(_shared_cells, "cell long, row long").join(node_of, "row").select("cell", "node", "n_shingles").distinct())
    groups = _link(written(cells), same, docs, shingle_words, percent)

    grouped = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.where("root is not null").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"))
    row = [F.col("row"), F.coalesce(F.col("row") == F.col("least.row"), F.lit(True)).alias("kept")] if key else []
    return grouped.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"), *row)


def _sizes_fit(a: str, b: str, percent: int) -> str:
    return f"least({a}, {b}) * 100 >= greatest({a}, {b}) * {percent}"


def _link(cells: DataFrame, same: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Groups of the sets that are linked, from the cells that sets share: node and root."""
    crowds = cells.groupBy("cell").agg(F.count("*").alias("sets")).where("sets > 1")
    # A set's changes are its own, so what many others were made from shares most cells with others.
    cells = cells.join(written(cells.join(crowds, "cell").groupBy("node").agg(F.sum("sets").alias("shares"))), "node")
    links = lambda pairs: written(_similar(_near_sketches(pairs, same, percent), docs, size, percent))
    fits = _sizes_fit("n_shingles", "n_other", percent)
    hubs = cells.groupBy("cell").agg(F.max(F.struct("shares", "node", "n_shingles")).alias("hub"))
    met = written(cells.join(hubs, "cell").select("cell", "node", "n_shingles", F.col("hub.node").alias("hub"), F.col("hub.n_shingles").alias("n_other")))
    found = links(written(_pairs(met.where("node <> hub").where(fits), "node", "hub")))

    rooted = met.drop("n_other").join(components(found), "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = rooted.groupBy("cell").agg(F.count("*").alias("sets"), F.min("root").alias("a"), F.max("root").alias("b")).where("a <> b and sets > 2").select("cell", "sets")
    rooted = written(rooted.where("node <> hub").join(apart, "cell"))
    small = rooted.where(F.col("sets") <= CROWD)
    other = small.select("cell", F.col("node").alias("other"), F.col("n_shingles").alias("n_other"), F.col("root").alias("other_root"))
    pairs = _pairs(small.join(other, "cell").where("node < other and root <> other_root").where(fits), "node", "other")
    crowds = _near_in_crowds(rooted.where(F.col("sets") > CROWD), same, percent)
    return components(found.union(links(pairs.union(crowds).distinct())))


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _near_in_crowds(members: DataFrame, same: DataFrame, percent: int) -> DataFrame:
    """Pairs within large crowds whose sketches are near enough for a link.

    A crowd is cut into blocks, and every two blocks are compared by one task, so
    none holds more than two blocks and only near pairs leave it.
    """
    # The cells of one hub hold mostly the same sets, so they are one crowd.
    members = members.select("hub", "node", "n_shingles", "root").distinct()
    members = members.join(members.groupBy("hub").agg(F.count("*").alias("sets")), "hub")
    blocks = F.ceil(F.col("sets") / BLOCK).cast("int")
    own, other = F.pmod(F.hash("node"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = (members.withColumn("own", own).withColumn("other", other).join(same.select("node", "sketch"), "node")
             .select(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("task"), (F.col("own") < F.col("other")).alias("first"),
                     (F.col("own") == F.col("other")).alias("alone"), "node", "n_shingles", "root", "sketch"))

    def near(table: pa.Table) -> pa.Table:
        node, size, root, first = (table.column(c).to_numpy() for c in ("node", "n_shingles", "root", "first"))
        lists = table.column("sketch").combine_chunks()
        words, at = lists.flatten().to_numpy().view(np.uint64), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
        length, sketch = np.diff(at), _folded(words, at, np.arange(len(node)), SKETCH_BITS // 64)
        near_enough = lambda bits, total: bits * (100 + percent) <= total * (100 - percent)
        left = np.arange(len(node)) if table.column("alone")[0].as_py() else np.flatnonzero(first)
        right = left if table.column("alone")[0].as_py() else np.flatnonzero(~first)
        found, step = [np.zeros((0, 2), np.int64)], max(1, 2_000_000 // (SKETCH_BITS // 64 * max(1, len(right))))
        for i in range(0, len(left), step):
            some = left[i:i + step]
            bits = np.bitwise_count(sketch[some][:, None] ^ sketch[right][None]).sum(axis=2, dtype=np.int64)
            n, m = size[some][:, None], size[right][None]
            a, b = np.nonzero(near_enough(bits, n + m) & (np.minimum(n, m) * 100 >= np.maximum(n, m) * percent) & (root[some][:, None] != root[right][None]))
            a, b = some[a], right[b]
            shorter = np.minimum(length[a], length[b])
            for n in np.unique(shorter[shorter > SKETCH_BITS // 64]):
                pairs = np.flatnonzero(shorter == n)
                for of in np.array_split(pairs, len(pairs) * n // 2_000_000 + 1):
                    bits = np.bitwise_count(_folded(words, at, a[of], n) ^ _folded(words, at, b[of], n)).sum(axis=1, dtype=np.int64)
                    shorter[of[~near_enough(bits, size[a[of]] + size[b[of]])]] = 0
            found.append(np.unique(np.sort(np.c_[node[a], node[b]][shorter > 0], axis=1), axis=0))
        a, b = np.concatenate(found).T
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("task").applyInArrow(near, "a long, b long")


def _near_sketches(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose sketches differ in no more bits than similar sets may differ in shingles.

    One set of a pair is less than twice as large as the other, so its sketch is at most twice as long.
    """
    of = lambda x: nodes.select(F.col("node").alias(x), F.col("sketch").alias(f"{x}_sketch"), F.col("n_shingles").alias(f"{x}_size"))
    xor = lambda x, y: F.zip_with(x, y, lambda v, w: v.bitwiseXOR(w))
    half = lambda x, y: F.when(F.size(x) > F.size(y), xor(F.slice(x, 1, F.size(y)), F.slice(x, F.size(y) + 1, F.size(y)))).otherwise(F.col(x))
    bits = F.aggregate(F.zip_with(half("a_sketch", "b_sketch"), half("b_sketch", "a_sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return written(pairs.join(of("a"), "a").join(of("b"), "b")
                  .where(bits * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)).select("a", "b"))


def _chosen_sets(rows: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The shingle sets of some rows."""
    wanted = written(rows.distinct())
    if wanted.count() <= BROADCAST_ROWS:  # else both sides are shuffled, texts included
        wanted = F.broadcast(wanted)
    return docs.select("row", "text").join(wanted, "row", "left_semi").mapInArrow(_set_rows(size, True), "row long, shingles array<long>")


def _similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs whose shingle sets reach the threshold."""
    sets = _chosen_sets(pairs.select(F.col("a").alias("row")).union(pairs.select("b")), docs, size)
    overlap = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(sets.select(F.col("row").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sets.select(F.col("row").alias("b"), F.col("shingles").alias("b_set")), "b")
            .where(overlap * 100 >= (F.size("a_set") + F.size("b_set") - overlap) * percent).select("a", "b").distinct())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their four-word shingles."""
    return find_near_copies(spark.read.parquet(table_path(data_dir, "documents")), shingle_words=4, percent=85)
