"""Rank documents for text queries by their terms, in whole numbers.

One pass over the documents keeps, for each shard of them, the posting lists of the terms that the
queries hold, and counts what the weights need.  A second pass searches each shard.  A query's short
lists are added up first, into one list of sums.  That list then joins the long ones, each with an
upper bound of what it can add.  Documents are visited in order, range by range: lists that together
cannot lift a document into the results are only looked up for documents that others brought up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerkit.llm.ragged import row_slices, text_bytes, word_spans
from ledgerkit.llm.tables import arrow_map, written
from ledgerkit.session import work_dir

#: Bytes between terms: all of ASCII but letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Query text, in characters, that one pass over the documents searches for.
BLOCK_CHARS = 4_000_000
#: Postings of one shard, about, and documents in one range of the visit.
SHARD_POSTINGS, RANGE_DOCS = 1_000_000, 4096
#: Lists shorter than this share of a shard's documents are added up first.
SHORT = 1 / 32

#: Stands for a null id, and is last among equal scores.
_NO_ID = (1 << 63) - 1
_LISTS = {"terms": "<i4", "ends": "<i4", "docs": "<i4", "times": "<i4", "ids": "<i8", "lengths": "<i4"}


def _shards(docs: DataFrame, known) -> DataFrame:
    """One row per shard of documents: posting lists of the ``known`` terms, lengths, and counts."""
    def shard(parts: list[tuple[np.ndarray, ...]]) -> dict:
        ids, lengths, doc, term, times = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((doc, term))
        terms, first = np.unique(term[order], return_index=True)
        lists = {"terms": terms, "ends": np.append(first[1:], len(term)) if len(terms) else first, "docs": doc[order],
                 "times": times[order], "ids": ids, "lengths": lengths}
        return {"documents": pa.array([np.count_nonzero(lengths)], pa.int64()), "words": pa.array([lengths.sum()], pa.int64()),
                **{name: pa.array([lists[name].astype(kind).tobytes()], pa.binary()) for name, kind in _LISTS.items()}}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        terms, held, docs_, size = known.value, [], 0, 0
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            ids = batch["id"].to_numpy()
            for start, stop in row_slices(offsets):
                words, _, _, at = word_spans(raw[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start], BETWEEN)
                place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                asked = terms[place] == words
                row = np.repeat(np.arange(stop - start), np.diff(at))[asked]
                pair, times = np.unique(row * len(terms) + place[asked], return_counts=True)
                held.append((ids[start:stop], np.diff(at), pair // len(terms) + docs_, pair % len(terms), times))
                docs_, size = docs_ + stop - start, size + len(pair) + stop - start
                if size >= SHARD_POSTINGS:
                    yield shard(held)
                    held, docs_, size = [], 0, 0
        if held:
            yield shard(held)

    schema = "documents long, words long, " + ", ".join(f"{name} binary" for name in _LISTS)
    return written(arrow_map(docs, work, schema), "posting-lists")


class Entry(NamedTuple):
    """Documents in order, what each of them gains, and the most that any of them can gain."""

    bound: int
    docs: np.ndarray
    scores: Callable[[slice | np.ndarray], np.ndarray]


class Shard:
    """The posting lists of one shard, ready to be searched."""

    def __init__(self, row: dict[str, bytes], documents: int, words: int):
        self.terms, ends, self.docs, self.times, self.ids, lengths = (np.frombuffer(row[n], k).astype(np.int64) for n, k in _LISTS.items())
        self.cuts = np.append(0, ends)
        self.damping = 8 * (25 + 75 * lengths * documents // max(words, 1))
        self.most = self.least = np.zeros(0, np.int64)
        if len(self.terms):
            self.most = self.share(np.maximum.reduceat(self.times, self.cuts[:-1]),
                                   np.minimum.reduceat(self.damping[self.docs], self.cuts[:-1]))

    @staticmethod
    def share(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight: more for frequent terms, less in long documents."""
        return 1_000_000_000 * times // (1000 * times + damping)

    def entry(self, a: int, b: int, weight: int, bound: int) -> Entry:
        docs, times = self.docs[a:b], self.times[a:b]
        return Entry(bound, docs, lambda at: weight * self.share(times[at], self.damping[docs[at]]))

    def entries(self, terms: np.ndarray, weights: np.ndarray) -> list[Entry]:
        """One entry for each long list, and one for the sums of all short ones; lowest bound first."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = (self.terms[at] == terms) & (weights > 0)
        at, weights = at[held], weights[held]
        found = [self.entry(*numbers) for numbers in
                 zip(*(x.tolist() for x in (self.cuts[at], self.cuts[at + 1], weights, weights * self.most[at])), strict=True)]
        short = [e for e in found if len(e.docs) < SHORT * len(self.ids)]
        found = [e for e in found if len(e.docs) >= SHORT * len(self.ids)]
        if short:
            docs = np.concatenate([e.docs for e in short])
            scores = np.concatenate([e.scores(slice(None)) for e in short])
            order = np.argsort(docs, kind="stable")
            first = np.flatnonzero(np.diff(docs[order], prepend=-1))
            sums = np.add.reduceat(scores[order], first)
            found.append(Entry(int(sums.max()), docs[order][first], sums.__getitem__))
        return sorted(found, key=lambda e: e.bound)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, highest first) with the documents of this shard that belong there."""
        entries = self.entries(terms, weights) if len(self.terms) else []
        reach = np.cumsum([e.bound for e in entries])
        for low in range(0, len(self.ids), RANGE_DOCS):
            high = min(low + RANGE_DOCS, len(self.ids))
            least = best[0][-1] if len(best[0]) == k else 1
            leading = int(np.searchsorted(reach, least))  # the entries before this one cannot reach it together
            if leading == len(entries):
                break
            found = np.zeros(high - low, np.int64)
            for e in entries[leading:]:
                here = slice(*np.searchsorted(e.docs, (low, high)))
                found[e.docs[here] - low] += e.scores(here)
            alive = np.flatnonzero(found)
            for e, possible in zip(entries[:leading][::-1], reach[:leading][::-1], strict=True):
                alive = alive[found[alive] + possible >= least]
                at = np.minimum(np.searchsorted(e.docs, alive + low), len(e.docs) - 1)
                hit = e.docs[at] == alive + low
                found[alive[hit]] += e.scores(at[hit])
            alive = alive[found[alive] >= least]
            scores, ids = np.append(best[0], found[alive]), np.append(best[1], self.ids[alive + low])
            order = np.lexsort((ids, -scores))[:k]
            best = scores[order], ids[order]
        return best


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``query_col``, rank, ``id_col`` and score.

    ``queries`` has ``query_col`` and text.  Terms are runs of ASCII letters, digits and all characters beyond ASCII,
    with A-Z lower-cased.  A term counts as often as the query holds it.  Only scores above 0 are listed; equal
    ones rank by the smaller document id, null ids last.

    Null texts have no terms, and documents without terms count nowhere.  Every row is a document or query of
    its own, also when its id is null or repeated.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("query"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = int(asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // BLOCK_CHARS) + 1
    path = work_dir(spark, "search-results")
    for block in range(blocks):
        items = asked.filter(F.pmod(F.xxhash64("query", "text"), F.lit(blocks)) == block).toArrow()
        words, _, _, at = word_spans(*text_bytes(items["text"]), BETWEEN)
        terms, code = np.unique(words, return_inverse=True)
        known = spark.sparkContext.broadcast(terms if len(terms) else np.zeros(1, np.uint64))
        shards = _shards(rows, known)
        documents, total = (int(x or 0) for x in shards.agg(F.sum("documents"), F.sum("words")).first())

        def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            held = np.zeros(len(known.value), np.int64)
            for batch in batches:
                for term, ends in zip(batch["terms"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                    held[np.frombuffer(term, "<i4")] += np.diff(np.frombuffer(ends, "<i4"), prepend=0)
            yield {"term": np.flatnonzero(held), "docs": held[held > 0]}

        holding = np.zeros(len(known.value), np.int64)
        for row in arrow_map(shards.select("terms", "ends"), lengths, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
            holding[row[0]] = row[1]  # one row for each term of this block's queries
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        wanted = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            own = Counter(code[a:b].tolist())
            used = np.array(sorted(own), np.int64)
            wanted.append((used, weight[used] * np.array([own[t] for t in used.tolist()], np.int64)))
        shared = spark.sparkContext.broadcast(wanted)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(shared.value)
            for batch in batches:
                for k_ in range(batch.num_rows):
                    shard = Shard({name: batch[name][k_].as_py() for name in _LISTS}, documents, total)
                    best = [shard.search(*query, found, k) for query, found in zip(shared.value, best, strict=True)]
            yield {"place": np.repeat(np.arange(len(best)), [len(s) for s, _ in best]),
                   "id": np.concatenate([np.zeros(0, np.int64), *(i for _, i in best)]),
                   "score": np.concatenate([np.zeros(0, np.int64), *(s for s, _ in best)])}

        names = spark.createDataFrame(
            list(enumerate(items["query"].to_pylist())), f"place long, query {asked.schema['query'].dataType.simpleString()}")
        rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "id"))
        found = arrow_map(shards.select(*_LISTS), search, "place long, id long, score long").withColumn("rank", rank)
        (found.filter(F.col("rank") <= k).join(F.broadcast(names), "place")
         .select(F.col("query").alias(query_col), "rank", F.nullif("id", F.lit(_NO_ID)).alias(id_col), "score")
         .write.mode("append").parquet(path))
    kinds = dict(queries.dtypes)
    return spark.read.schema(f"{query_col} {kinds[query_col]}, rank int, {id_col} long, score long").parquet(path)


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
