"""The exact k candidates with the largest inner product for each query vector.

All scores are counted into one histogram per query over the whole cluster.  The bin that holds the
k-th largest score becomes the range of the next, finer histogram, until that score is known exactly.
A last pass returns what reaches it, and equal scores are settled by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerkit.llm.tables import arrow_map, written
from ledgerkit.llm.vectors import usable_vectors, whole_numbers
from ledgerkit.session import work_dir

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Queries that one pass over the candidates handles, and bins of each query's histogram.
QUERY_BLOCK, BINS = 2048, 4096
#: Queries whose scores with one batch of candidates are held at once.
AT_ONCE = 256

_NONE = np.iinfo(np.int64).min


def _whole(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, square): whole components and their sum of squares, written once."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if batch.num_rows:
                sizes = batch["vector"].value_lengths()
                for size in sizes.unique().to_pylist():
                    rows = batch.filter(pa.compute.equal(sizes, size))
                    numbers = whole_numbers(rows["vector"], SCALE, 1 << 30)
                    at = pa.array(np.arange(len(numbers) + 1) * size, pa.int32())
                    yield {"id": rows["id"], "vector": pa.ListArray.from_arrays(at, pa.array(numbers.ravel().astype(np.int32))),
                           "square": (numbers.astype(float) ** 2).sum(axis=1)}

    rows = usable_vectors(table, id_col, vector_col).filter("id is not null")
    return written(arrow_map(rows, work, "id long, vector array<int>, square double"), "whole-vectors")


def _numbers(vectors: pa.Array, kind: type) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


class Queries:
    """A block of query vectors, by id, that scores batches of candidates."""

    def __init__(self, table: pa.Table, kind: type):
        table = table.sort_by("id")
        self.ids = table["id"].to_numpy()
        self.vectors = _numbers(table["vector"].combine_chunks(), kind)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """(queries, candidate ids, their scores); a query has no score with its own id."""
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["id"].to_numpy()
            vectors = _numbers(batch["vector"], self.vectors.dtype.type).T
            own = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
            at = np.flatnonzero(self.ids[own] == ids)
            for start in range(0, len(self.ids), AT_ONCE):
                part = slice(start, min(start + AT_ONCE, len(self.ids)))
                found = (self.vectors[part] @ vectors).astype(np.int64)
                here = at[(own[at] >= part.start) & (own[at] < part.stop)]
                found[own[here] - start, here] = _NONE
                yield part, ids, found


def _ranked(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(first, np.diff(first, append=len(query)))
    order = order[rank < k]
    return query[rank < k], score[order], ids[order]


def _least_scores(candidates: DataFrame, shared, count: int, k: int, bound: int) -> np.ndarray:
    """The k-th largest score of each query; ``-bound``, the lowest possible, if there are fewer."""
    low, span = np.full(count, -bound, np.int64), 2 * bound + 1
    needed = np.full(count, k, np.int64)
    settled = np.zeros(count, bool)
    while True:
        width = -(-span // BINS)

        def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            seen = np.zeros((count, BINS), np.int64)
            for part, _, scores in shared.value.scores(batches):
                above = scores - low[part, None]
                query, at = np.nonzero((scores >= low[part, None]) & (above < span))
                place = query * BINS + above[query, at] // width
                seen[part] += np.bincount(place, minlength=len(scores) * BINS).reshape(-1, BINS)
            # A bin below this task's own k-th largest score cannot hold the k-th of all.
            above = np.cumsum(seen[:, ::-1], axis=1)[:, ::-1] - seen
            query, place = np.nonzero((seen > 0) & (above < needed[:, None]))
            yield {"query": query, "bin": place, "needed": needed[query], "scores": seen[query, place]}

        bins = (arrow_map(candidates.select("id", "vector"), histogram, "query long, bin long, needed long, scores long")
                .groupBy("query", "needed", "bin").agg(F.sum("scores").alias("scores")))
        above = F.sum("scores").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("scores")
        held = (bins.withColumn("above", above).filter("above < needed and above + scores >= needed")
                .select("query", "bin", "above").toArrow())  # one row for each query of the block
        query, place = held["query"].to_numpy(), held["bin"].to_numpy()
        settled |= ~np.isin(np.arange(count), query)
        low[query] += place * width
        needed[query] -= held["above"].to_numpy()
        if width == 1 or settled.all():
            return np.where(settled, -bound, low)
        span = width


def top_vectors(queries: DataFrame, candidates: DataFrame, k: int = 10, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """For each query its ``k`` highest inner products among the candidates: query_id, rank, vec_id, score.

    Components count as floor(1024 * x), so scores are whole numbers.  A candidate with the query's own id is
    left out.  Equal scores rank by the smaller id; a query with fewer than ``k`` candidates lists all of them.

    Rows with a null id take no part, nor do null vectors, those that hold a null or non-finite component, and
    those of another length than the query with the smallest id.  Rows that repeat an id are one query, with
    the smallest of their vectors, but candidates of their own.  Components beyond 2**20, or scores too large
    for 64 bits, are an error.
    """
    spark = queries.sparkSession
    asked = written(_whole(queries, id_col, vector_col).filter("size(vector) > 0")
                    .groupBy("id").agg(F.min(F.struct("vector", "square")).alias("one")).select("id", "one.*"), "queries")
    known = _whole(candidates, id_col, vector_col)
    sample = asked.orderBy("id").first()
    length = len(sample["vector"]) if sample else 0
    asked, known = (t.filter(F.size("vector") == length) for t in (asked, known))
    sizes = [t.agg(F.coalesce(F.max("square"), F.lit(0.0)), F.count("*")).first() for t in (asked, known)]
    bound = math.isqrt(int(sizes[0][0]) + 1) * math.isqrt(int(sizes[1][0]) + 1) * 2 + 1
    if bound >= 1 << 61:
        raise ValueError("the inner products do not fit 64 bits")
    kind = np.float64 if bound < 1 << 53 else np.int64  # sums of doubles are exact up to there
    blocks = -(-sizes[0][1] * 5 // (QUERY_BLOCK * 4)) if sizes[0][1] > QUERY_BLOCK else 1
    path = work_dir(spark, "top-vectors")
    for block in range(blocks):
        held = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "vector").toArrow()
        count = held.num_rows
        if not count and block:
            continue
        shared = spark.sparkContext.broadcast(Queries(held, kind)) if count else None
        least = _least_scores(known, shared, count, k, bound) if count else np.zeros(0, np.int64)

        def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            best = [np.zeros(0, np.int64)] * 3
            for part, ids, scores in shared.value.scores(batches):
                query, at = np.nonzero(scores >= least[part, None])
                best = _ranked(*(np.concatenate(x) for x in zip(best, (query + part.start, scores[query, at], ids[at]), strict=True)), k)
            yield {"query_id": shared.value.ids[best[0]], "vec_id": best[2], "score": best[1]}

        schema = "query_id long, vec_id long, score long"
        found = arrow_map(known.select("id", "vector"), reaching, schema) if count else spark.createDataFrame([], schema)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        (found.withColumn("rank", rank).filter(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))
        if shared:
            shared.destroy()
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def run_top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_vectors(vectors.filter("vec_id % 100 = 0"), vectors)
