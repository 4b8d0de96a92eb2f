"""Shared steps of the corpus operators: scratch tables, size-checked joins, connected components."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.session import work_dir

#: Ids are broadcast only while they fit in about this many rows (16 bytes each).
BROADCAST_ROWS = 2_000_000


def ready_workers(spark: SparkSession) -> None:
    """Prepare Python workers for texts: the package can be imported, and Arrow batches are small.

    Workers on this machine import the package from where the driver program found it; a cluster whose
    machines lack it gets it through ``--py-files``.  Batches hold at most 1,000 rows unless the
    session sets its own number, because single texts can be long.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(rows, "10000") == "10000":
        spark.conf.set(rows, "1000")


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files when they end, not when their DataFrames are forgotten."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so no later step computes it again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_ids(df: DataFrame, ids: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join with a written table of ids: broadcast while it is small, shuffled beyond that."""
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, on, how)


def keep_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in the single-column table ``dropped``; null ids stay."""
    key = f"dropped_{uuid.uuid4().hex[:8]}"
    ids = written(dropped.toDF(key), "dropped")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    return docs.join(ids, docs[id_col] == ids[key], "left_anti")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches that arrive sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[-1][key][0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def arrow_map(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """``mapInArrow`` for a function that yields one dict of columns for each output batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns)
        pa.default_memory_pool().release_unused()  # the worker lives on

    ready_workers(df.sparkSession)
    return df.mapInArrow(run, schema)
