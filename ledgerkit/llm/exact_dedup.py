"""Exact duplicates of incoming documents, against a snapshot of what is already stored.

The digests of a snapshot never change, so each hash bucket of them gets a static binary fuse filter.
Incoming documents are grouped by digest, and each group is screened by the filter of its bucket.  Only
groups that pass are joined with the stored documents and compared byte for byte; all others are new.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.ragged import mix
from ledgerkit.llm.tables import arrow_map, by_ids, sorted_groups, written

#: Distinct digests per bucket, on average, and so keys of one filter.
BUCKET_KEYS = 500_000


class FuseFilter:
    """A 3-wise binary fuse filter with 8-bit fingerprints over distinct 64-bit keys."""

    def __init__(self, seed: int, span: int, segments: int, prints: np.ndarray):
        self.seed, self.span, self.segments, self.prints = seed, span, segments, prints

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = mix(keys + np.uint64(self.seed))
        low = mix(hashed ^ np.uint64(0xA5A5A5A5))
        first = ((hashed >> np.uint64(32)) * np.uint64(self.segments * self.span)) >> np.uint64(32)
        mask = np.uint64(self.span - 1)
        slots = np.stack([first, (first + np.uint64(self.span)) ^ (low & mask),
                          (first + np.uint64(2 * self.span)) ^ (low >> np.uint64(24) & mask)]).astype(np.int64)
        return slots, (low >> np.uint64(56)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Peel keys that are alone in a slot, all of them at once, then set fingerprints in reverse order."""
        keys = np.unique(keys)
        n = max(len(keys), 2)
        span = 1 << max(int(math.log(n) / math.log(3.33) + 2.25), 2)
        room = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))) + span
        segments = max(-(-room // span) - 2, 1)
        for seed in range(1, 1000):
            made = cls(seed * 0x9E3779B1, span, segments, np.zeros((segments + 2) * span, np.uint8))
            slots, prints = made._slots(keys)
            count = np.bincount(slots.ravel(), minlength=len(made.prints))
            names = np.zeros(len(made.prints), np.int64)  # XOR of the keys in a slot: the key, where it is alone
            np.bitwise_xor.at(names, slots.ravel(), np.tile(np.arange(len(keys)), 3))
            order, ready = [], np.flatnonzero(count == 1)
            while len(ready):
                own, at = np.unique(names[ready], return_index=True)
                order.append((own, ready[at]))
                gone = slots[:, own].ravel()
                np.subtract.at(count, gone, 1)
                np.bitwise_xor.at(names, gone, np.tile(own, 3))
                ready = np.unique(gone[count[gone] == 1])
            if sum(len(own) for own, _ in order) == len(keys):
                for own, slot in reversed(order):
                    made.prints[slot] = 0
                    made.prints[slot] = prints[own] ^ np.bitwise_xor.reduce(made.prints[slots[:, own]], axis=0)
                return made
        raise ValueError("no seed gives a filter")

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that are not in the filter; true for one in 256 of the others."""
        slots, prints = self._slots(keys)
        return np.bitwise_xor.reduce(self.prints[slots], axis=0) == prints


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, digest): SHA-256 of the normalised text as lowercase hex."""
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.sha2(normalised(F.col(text_col)), 256).alias("digest"))


def _key(digest: str) -> Column:
    return F.xxhash64(digest)


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of a snapshot's digests: (bucket, seed, span, segments, prints)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for group in sorted_groups(batches, "bucket"):
            made = FuseFilter.build(group["key"].to_numpy().view(np.uint64))
            yield {"bucket": group["bucket"].combine_chunks()[:1], "seed": [made.seed], "span": [made.span],
                   "segments": [made.segments], "prints": [made.prints.tobytes()]}

    keys = snapshot.select(_key("digest").alias("key")).distinct()
    keys = keys.select(F.pmod("key", F.lit(buckets)).cast("int").alias("bucket"), "key")
    return arrow_map(keys.repartition("bucket").sortWithinPartitions("bucket"), build,
                     "bucket int, seed long, span long, segments long, prints binary")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Groups (digest, least, rows) with ``passed``: whether the filter of their bucket may hold the digest."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for group in sorted_groups(batches, "bucket"):
            rows = group.combine_chunks()
            loaded = rows.filter(rows["prints"].is_valid())
            asked = rows.filter(rows["digest"].is_valid())
            held = np.zeros(len(asked), bool)
            if len(loaded) and len(asked):
                one = loaded.slice(0, 1).to_pylist()[0]
                known = FuseFilter(one["seed"], one["span"], one["segments"], np.frombuffer(one["prints"], np.uint8))
                held = known.may_hold(asked["key"].to_numpy().view(np.uint64))
            if len(asked):
                yield {name: asked[name].combine_chunks() for name in ("digest", "least", "rows")} | {"passed": held}

    asked = incoming.select("digest", "least", "rows").withColumn("key", _key("digest"))
    asked = asked.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
    both = asked.unionByName(filters, allowMissingColumns=True)
    return arrow_map(both.repartition("bucket").sortWithinPartitions("bucket"), probe,
                     "digest string, least long, rows long, passed boolean")


def deduplicate(snapshot: DataFrame, incoming: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts of stored and incoming documents; the smallest id of each group stays.

    Texts are equal when they are identical after every run of ASCII white space is read as one space;
    null counts as empty.  Returns one row per row of both tables: ``id_col``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``.  A row with a null id stays only if no row of its group
    has an id.  Rows that repeat the id that stays are all kept.  Other columns are ignored.
    """
    stored = written(digests(snapshot, id_col, text_col), "stored-digests")
    fresh = written(digests(incoming, id_col, text_col), "incoming-digests")
    buckets = stored.count() // BUCKET_KEYS + 1
    filters = written(build_filters(stored, buckets), "digest-filters")

    def groups(rows: DataFrame) -> DataFrame:
        return rows.groupBy("digest").agg(F.min("doc").alias("least"), F.count("*").alias("rows"))

    screened = written(screen(groups(fresh), filters, buckets), "screened")
    passed = screened.filter("passed")

    # One stored and one incoming text for each digest that passed, compared byte for byte.
    def one_each(rows: DataFrame, source: DataFrame, name: str) -> DataFrame:
        chosen = written(rows.join(passed, "digest", "left_semi").groupBy("digest").agg(F.min("doc").alias("doc"))
                         .filter("doc is not null"), "compared")
        texts = by_ids(source.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")),
                       chosen.select("doc").distinct(), ["doc"], "left_semi")
        return (texts.select(F.sha2(normalised(F.col("text")), 256).alias("digest"), normalised(F.col("text")).alias(name))
                .join(chosen, "digest", "left_semi"))

    pairs = one_each(stored, snapshot, "old").join(one_each(fresh, incoming, "new"), "digest")
    if differing := pairs.filter("old <> new").select("digest").head(1):
        raise ValueError(f"different texts share the SHA-256 digest {differing[0][0]}")

    met = groups(stored).join(passed.select("digest", F.col("least").alias("new_least"), F.col("rows").alias("new_rows")), "digest", "full")
    merged = (met.select("digest", F.least("least", "new_least").alias("keep_id"),
                         (F.coalesce("rows", F.lit(0)) + F.coalesce("new_rows", F.lit(0))).alias("group_size"))
              .unionByName(screened.filter("not passed").select("digest", F.col("least").alias("keep_id"), F.col("rows").alias("group_size"))))
    return (stored.unionByName(fresh).join(merged, "digest")
            .select(F.col("doc").alias(id_col), "keep_id", "group_size",
                    F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts in the documents table: half of it, by the hash of the id, is the snapshot, the rest comes in."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stored = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return deduplicate(docs.filter(stored), docs.filter(~stored))
