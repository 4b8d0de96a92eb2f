"""Compress vectors into short codes: a small codebook for each part of the vector, fitted by Lloyd's method.

Vectors are read once and stored in blocks.  In a block, the parts at each position stand in a balanced
tree whose nodes know their bounding box and the sum of their parts.  Each round puts the codebook's
entries into a second tree and walks down both.  Pairs of nodes too far apart are dropped.  Where a
single entry remains, the node's stored sum is added to it at once.  Parts in leaves that several
entries may claim are compared one by one, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.tables import BROADCAST_ROWS, arrow_map, written
from ledgerkit.llm.vectors import usable_vectors, whole_numbers

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Largest whole component, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Vectors in one stored block, and about how many of its parts share a leaf.
BLOCK_ROWS, LEAF_ROWS = 4096, 16


@dataclass
class Tree:
    """A balanced tree over points; level k has 2**k nodes, each a range of the ordered points.

    ``low``, ``high`` and ``total`` hold one row for each node, the root first, then level by level.
    """

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf: int) -> Tree:
        order, depth = np.arange(len(points)), max(len(points) // leaf, 1).bit_length() - 1
        for level in range(depth):
            at, held = cuts(len(points), level), points[order]
            spread = np.maximum.reduceat(held, at[:-1]) - np.minimum.reduceat(held, at[:-1])
            node = np.repeat(np.arange(len(at) - 1), np.diff(at))
            order = order[np.lexsort((held[np.arange(len(held)), spread.argmax(axis=1)[node]], node))]
        points, first = points[order], cuts(len(points), depth)[:-1]
        low, high, total = ([f.reduceat(points, first)] for f in (np.minimum, np.maximum, np.add))
        for _ in range(depth):
            low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
            high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
            total.insert(0, total[0][::2] + total[0][1::2])
        return cls(order, points, *map(np.concatenate, (low, high, total)))

    @property
    def depth(self) -> int:
        return len(self.low).bit_length() - 1


def cuts(rows: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin among the ordered points, and the end of the last."""
    return np.arange((1 << level) + 1) * rows >> level


class Nearest:
    """The nearest entry of every point of a tree; equally near entries go to the one listed first.

    ``nodes`` are assigned whole to ``node_entries``, the points at ``rows`` one by one to ``row_entries``.
    """

    def __init__(self, tree: Tree, entries: np.ndarray):
        self.tree, self.entries = tree, entries
        # Of equal entries only the first can win.  Copies of the last one fill up the second tree.
        listed = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        filled = listed[np.minimum(np.arange(1 << (len(listed) - 1).bit_length()), len(listed) - 1)]
        book = Tree.build(entries[filled], 1)
        node, unit, level, unit_level, whole = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0, []
        while True:
            a, b = node + (1 << level) - 1, unit + (1 << unit_level) - 1
            up, down = book.high[b] - tree.low[a], tree.high[a] - book.low[b]
            near = (np.maximum(np.maximum(book.low[b] - tree.high[a], tree.low[a] - book.high[b]), 0) ** 2).sum(axis=1)
            far = (np.maximum(up, down) ** 2).sum(axis=1)
            first = np.flatnonzero(np.diff(node, prepend=-1))
            kept = near <= np.repeat(np.minimum.reduceat(far, first), np.diff(first, append=len(node))) if len(node) else near > 0
            node, unit = node[kept], unit[kept]
            if unit_level == book.depth:
                alone = (np.diff(node, prepend=-1) > 0) & (np.diff(node, append=1 << 62) > 0)
                whole.append((node[alone] + (1 << level) - 1, unit[alone]))
                node, unit = node[~alone], unit[~alone]
                if level == tree.depth:
                    break
            if level < tree.depth:
                node, level = np.repeat(node * 2, 2) + np.tile([0, 1], len(node)), level + 1
                unit = np.repeat(unit, 2)
            if unit_level < book.depth:
                node, unit = np.repeat(node, 2), np.repeat(unit * 2, 2) + np.tile([0, 1], len(unit))
                unit_level += 1
            order = np.lexsort((unit, node))
            node, unit = node[order], unit[order]
        self.nodes, chosen = (np.concatenate(x) for x in zip(*whole, strict=True))
        self.node_entries = filled[book.order[chosen]]
        # Points in the other leaves are compared with every entry; the first of equal distances wins.
        at, leaf = cuts(len(tree.points), tree.depth), np.unique(node)
        size = at[leaf + 1] - at[leaf]
        self.rows = np.arange(size.sum()) + np.repeat(at[leaf] - np.cumsum(size) + size, size)
        self.row_entries = ((entries ** 2).sum(axis=1) - 2 * (tree.points[self.rows] @ entries.T)).argmin(axis=1)

    def sums(self) -> np.ndarray:
        """For each entry the number of its points, then their sum."""
        tree = self.tree
        found = np.zeros((len(self.entries), tree.points.shape[1] + 1), np.int64)
        level = np.frexp(self.nodes + 1)[1] - 1
        place = self.nodes + 1 - (1 << level)
        size = ((place + 1) * len(tree.points) >> level) - (place * len(tree.points) >> level)
        np.add.at(found, self.node_entries, np.column_stack([size, tree.total[self.nodes]]))
        np.add.at(found, self.row_entries, np.column_stack([np.ones_like(self.rows), tree.points[self.rows]]))
        return found

    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every point, in the order in which the points were given."""
        tree = self.tree
        code = np.zeros(len(tree.points), np.int64)
        for node, entry in zip((self.nodes + 1).tolist(), self.node_entries.tolist(), strict=True):
            level = node.bit_length() - 1
            place = node - (1 << level)
            code[place * len(code) >> level : (place + 1) * len(code) >> level] = entry
        code[self.rows] = self.row_entries
        given, distance = np.empty_like(code), np.empty_like(code)
        given[tree.order] = code
        distance[tree.order] = ((tree.points - self.entries[code]) ** 2).sum(axis=1)
        return given, distance


def _blocks(rows: DataFrame, parts: int, group_type: str) -> DataFrame:
    """Blocks of vectors, each with its ids, its groups and one tree for each part."""
    names = [f.name for f in fields(Tree)]

    def block(held: list[pa.RecordBatch]) -> dict:
        table = pa.Table.from_batches(held).combine_chunks()
        numbers = whole_numbers(table["vector"].combine_chunks(), SCALE, LARGEST)
        trees = [Tree.build(part, LEAF_ROWS) for part in np.split(numbers, parts, axis=1)]
        size = pa.array([0, table.num_rows], pa.int32())
        return {"ids": pa.ListArray.from_arrays(size, table["id"].combine_chunks()),
                "groups": pa.ListArray.from_arrays(size, table["group"].combine_chunks()),
                **{n: pa.array([[getattr(t, n).astype("<i8" if n == "total" else "<i4").tobytes() for t in trees]], pa.list_(pa.binary()))
                   for n in names}}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, BLOCK_ROWS - size))
                size, batch = size + held[-1].num_rows, batch.slice(held[-1].num_rows)
                if size == BLOCK_ROWS:
                    yield block(held)
                    held, size = [], 0
        if size:
            yield block(held)

    schema = f"ids array<long>, groups array<{group_type}>, " + ", ".join(f"{n} array<binary>" for n in names)
    return written(arrow_map(rows, work, schema), "vector-blocks")


def _trees(batch: pa.RecordBatch, k: int, width: int) -> Iterator[Tree]:
    """The trees of the block in row ``k``, one for each part."""
    for order, *tables, total in zip(*(batch[f.name][k].as_py() for f in fields(Tree)), strict=True):
        small = (np.frombuffer(t, "<i4").astype(np.int64).reshape(-1, width) for t in tables)
        yield Tree(np.frombuffer(order, "<i4"), *small, np.frombuffer(total, "<i8").reshape(-1, width))


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str | None = None,
                     parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, position within the part).

    The codes are a table with ``id_col``, ``code`` (two hex digits for each part), ``error`` (squared distance between
    the vector and what its code stands for, in whole components) and ``group``, the row's value of ``group_col``.
    Codebooks start from the vectors with the smallest ids.  Each round replaces every entry by the mean, rounded
    down, of the parts nearest to it; an entry without parts stays.

    Vectors that are null, or hold a null or non-finite component, are left out, and so are those of another
    length than the one with the smallest id.  Every row counts, also when its id is null or repeated; null ids
    come last as starting vectors.  A table without vectors gives no codes and an empty array.  The length must
    be a multiple of ``parts``, and components beyond 32,768 are an error.
    """
    rows = usable_vectors(table, id_col, vector_col, group=group_col or id_col)
    by_id = F.asc_nulls_last("id"), F.col("vector")
    sample = rows.filter("size(vector) > 0").orderBy(*by_id).first()
    length = len(sample["vector"]) if sample else parts
    if length % parts:
        raise ValueError(f"vectors of length {length} cannot be cut into {parts} equal parts")
    rows, width = rows.filter(F.size("vector") == length), length // parts
    first = rows.orderBy(*by_id).limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    seeds = whole_numbers(first, SCALE, LARGEST).reshape(-1, parts, width)
    books = np.ascontiguousarray(seeds.transpose(1, 0, 2))
    blocks = _blocks(rows, parts, rows.schema["group"].dataType.simpleString())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        found = np.zeros((parts, books.shape[1], width + 1), np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                for part, tree in enumerate(_trees(batch, k, width)):
                    found[part] += Nearest(tree, books[part]).sums()
        place = np.flatnonzero(found)
        yield {"place": place, "total": found.ravel()[place]}

    for _ in range(rounds if len(first) else 0):
        sums = np.zeros((parts, books.shape[1], width + 1), object)
        added = arrow_map(blocks.drop("ids", "groups"), add_up, "place long, total long").groupBy("place").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for row in added.collect():  # one row for each component of the codebooks
            sums.flat[row["place"]] = int(row["total"])
        used = sums[:, :, 0] > 0
        books = books.copy()
        books[used] = (sums[used][:, 1:] // sums[used][:, :1]).astype(np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for k in range(batch.num_rows):
                codes, errors = zip(*(Nearest(t, books[p]).codes() for p, t in enumerate(_trees(batch, k, width))), strict=True)
                text = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                yield {"id": batch["ids"].slice(k, 1).flatten(), "code": [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)],
                       "error": np.sum(errors, axis=0), "group": batch["groups"].slice(k, 1).flatten()}

    group = rows.schema["group"].dataType.simpleString()
    return arrow_map(blocks, encode, f"id long, code string, error long, group {group}").withColumnRenamed("id", id_col), books


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the embeddings table, with the total error of each label and a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), group_col="label")
    codes = written(codes, "vector-codes")
    labels = written(codes.groupBy(F.col("group").alias("label")).agg(F.sum("error").alias("label_error")), "label-errors")
    labels = F.broadcast(labels) if labels.count() <= BROADCAST_ROWS else labels
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes["group"].eqNullSafe(labels["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
