"""Find benchmark passages in documents, also when their parts are reordered or partly changed.

Documents and benchmark items meet on shared seeds of consecutive words.  Each such pair is tiled
greedily: the longest common run of words is marked on both sides, then the longest among what is
left, until only runs shorter than a seed remain.  An item counts as leaked when enough of it is marked.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.ragged import PLACES, mix, row_slices, text_bytes, word_spans
from ledgerkit.llm.tables import arrow_map, keep_ids

#: Words in a seed, and so in the shortest tile.
SEED = 5
#: Share of an item's words that must be marked.
COVERAGE = 0.5
#: Benchmark text, in characters, that one pass over the documents looks for.
BLOCK_CHARS = 16_000_000
#: Pairs of equal seeds that a task lists for one document; beyond that it finds the same tiles without a list.
LISTED_PAIRS = 1_000_000


def seeds(words: np.ndarray) -> np.ndarray:
    """Hash of the ``SEED`` words from each position."""
    count = max(len(words) - SEED + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for k in range(SEED):
        rolled += words[k : k + count] * PLACES[k]
    return mix(rolled)


def tiles(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiles (position here, position there, words) from the pairs of positions with equal seeds."""
    order = np.lexsort((there, here - there))
    here, there = here[order], there[order]
    fresh = np.append(True, (np.diff(here) != 1) | (np.diff(there) != 1))
    first = np.flatnonzero(fresh)
    lengths = np.diff(np.append(first, len(here))) + SEED - 1
    waiting = [(-n, q, p) for n, q, p in zip(lengths.tolist(), there[first].tolist(), here[first].tolist(), strict=True)]
    heapq.heapify(waiting)
    used_here: set[int] = set()
    used_there: set[int] = set()
    found = []
    while waiting:
        n, q, p = heapq.heappop(waiting)
        free = [p + k not in used_here and q + k not in used_there for k in range(-n)]
        if all(free):
            found.append((p, q, -n))
            used_here.update(range(p, p - n))
            used_there.update(range(q, q - n))
            continue
        start = 0
        for k, usable in enumerate([*free, False]):  # what is left of it waits again
            if not usable:
                if k - start >= SEED:
                    heapq.heappush(waiting, (start - k, q + start, p + start))
                start = k + 1
    return found


class Runs:
    """All runs of words of a text that no tile has taken yet, by a running (Karp-Rabin) hash of their seeds."""

    def __init__(self, seed: np.ndarray):
        base = 0x9E3779B97F4A7C15
        grown, undone = (np.cumprod(np.append(np.uint64(1), np.full(len(seed), b, np.uint64)), dtype=np.uint64)
                         for b in (base, pow(base, -1, 1 << 64)))
        self.sums = np.append(np.uint64(0), np.cumsum(seed * grown[:-1], dtype=np.uint64))
        self.undone = undone
        self.used = np.zeros(len(seed) + SEED - 1, bool)

    def free(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the free runs of so many words."""
        taken = np.append(0, np.cumsum(self.used))
        at = np.flatnonzero(taken[words:] == taken[:-words])
        return at, (self.sums[at + words - SEED + 1] - self.sums[at]) * self.undone[at]

    def is_free(self, start: int, words: int) -> bool:
        """Whether a run is still free, given that no tile is shorter than it."""
        return not (self.used[start] or self.used[start + words - 1])


def tiles_by_length(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int]]:
    """The tiles of :func:`tiles` from the seeds of both texts, without listing the pairs of equal seeds.

    The longest run that both texts still share is found by halving, then all runs of that length are
    marked.  Memory grows with the texts alone, also when one word repeats all through both.
    """
    mine, theirs, found = Runs(here), Runs(there), []
    longest = min(len(mine.used), len(theirs.used))
    while True:
        low = SEED - 1
        while low < longest:
            middle = (low + longest + 1) // 2
            if np.isin(theirs.free(middle)[1], mine.free(middle)[1]).any():
                low = middle
            else:
                longest = middle - 1
        if longest < SEED:
            return found
        at, hashes = mine.free(longest)
        order = np.argsort(hashes, kind="stable")
        at, hashes = at[order], hashes[order]
        places, wanted = theirs.free(longest)
        first, last = np.searchsorted(hashes, wanted), np.searchsorted(hashes, wanted, side="right")
        tried: dict[int, int] = {}
        for q, start, stop in zip(places.tolist(), first.tolist(), last.tolist(), strict=True):
            k = tried.get(start, start)
            while k < stop and theirs.is_free(q, longest):
                p = int(at[k])
                k += 1
                if mine.is_free(p, longest):
                    found.append((p, q, longest))
                    mine.used[p : p + longest] = theirs.used[q : q + longest] = True
            tried[start] = k
        longest -= 1


class Items:
    """Benchmark items indexed by their seeds."""

    def __init__(self, items: pa.Table):
        raw, offsets = text_bytes(items["text"])
        words, _, _, at = word_spans(raw, offsets)
        self.ids = items["item"].to_pylist()
        self.sizes = np.diff(at)
        each = [seeds(words[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        seed = np.concatenate([np.zeros(0, np.uint64), *each])
        order = np.argsort(seed, kind="stable")
        self.seed = seed[order]
        self.item = np.repeat(np.arange(len(each)), [len(e) for e in each])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(e)) for e in each)])[order]

    def leaks(self, found: np.ndarray, coverage: float) -> Iterator[tuple[int, int, int]]:
        """(item number, marked words, tiles) for the items that a document with these seeds leaks."""
        low, high = np.searchsorted(self.seed, found), np.searchsorted(self.seed, found, side="right")
        times = high - low
        if not times.any():
            return
        if times.sum() > LISTED_PAIRS:
            yield from self._repetitive_leaks(found, coverage)
            return
        here = np.repeat(np.arange(len(found)), times)
        entry = np.arange(len(here)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        for number in np.unique(self.item[entry]).tolist():
            own = self.item[entry] == number
            there = self.place[entry[own]]
            if self._enough(number, len(np.unique(there)) * SEED, coverage):
                yield from self._leak(number, tiles(here[own], there), coverage)

    def _repetitive_leaks(self, found: np.ndarray, coverage: float) -> Iterator[tuple[int, int, int]]:
        """The same for a document that repeats seeds of the items so often that their pairs cannot be listed."""
        shared = np.bincount(self.item[np.isin(self.seed, found)], minlength=len(self.sizes))
        for number in np.flatnonzero(shared).tolist():
            if self._enough(number, int(shared[number]) * SEED, coverage):
                own = self.item == number
                there = self.seed[own][np.argsort(self.place[own])]
                yield from self._leak(number, tiles_by_length(found, there), coverage)

    def _enough(self, number: int, words: int, coverage: float) -> bool:
        return min(words, self.sizes[number]) >= coverage * self.sizes[number]

    def _leak(self, number: int, marked: list[tuple[int, int, int]], coverage: float) -> Iterator[tuple[int, int, int]]:
        total = sum(n for _, _, n in marked)
        if self._enough(number, total, coverage):
            yield number, total, len(marked)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One row per document and leaked item: ``id_col``, item_id, item_words, matched_words, tiles, coverage.

    ``benchmark`` has item_id and text.  Words are separated by ASCII white space and A-Z are
    lower-cased.  Items and documents shorter than a seed match nothing, null texts count as empty,
    and every row of a repeated or null id is reported.  A large benchmark is searched for in blocks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_CHARS) + 1

    def search(block: DataFrame) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(Items(block.toArrow()))

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            known = shared.value
            for batch in batches:
                raw, offsets = text_bytes(batch["text"])
                ids, found = batch["doc"].to_pylist(), []
                for start, stop in row_slices(offsets):
                    words, _, _, at = word_spans(raw[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
                    rolled = seeds(words)
                    hits = np.append(0, np.cumsum(np.isin(rolled, known.seed)))
                    last = np.maximum(at[1:] - SEED + 1, at[:-1])
                    for k in np.flatnonzero(hits[np.minimum(last, len(rolled))] > hits[np.minimum(at[:-1], len(rolled))]).tolist():
                        found += [(ids[start + k], *leak) for leak in known.leaks(rolled[at[k] : last[k]], coverage)]
                doc, number, words_, count = (list(c) for c in zip(*found, strict=True)) if found else ([], [], [], [])
                item_words = known.sizes[np.array(number, np.int64)]
                yield {"doc": pa.array(doc, pa.int64()), "item_id": pa.array([known.ids[n] for n in number], pa.int64()),
                       "item_words": item_words, "matched_words": np.array(words_, np.int64), "tiles": np.array(count, np.int64),
                       "coverage": np.array(words_, float) / item_words}

        return arrow_map(rows, work, "doc long, item_id long, item_words long, matched_words long, tiles long, coverage double")

    parts = [search(items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)) for k in range(blocks)]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("doc", id_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that leak a benchmark item; rows with a null id stay."""
    return keep_ids(docs, find_leaks(docs, benchmark, coverage).filter("doc_id is not null").select("doc_id").distinct())


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that the documents table leaks."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
