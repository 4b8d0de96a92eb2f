"""Upserts into keyed Parquet tables, and stored running totals.

Keyed merges keep, per key, the row that is greatest in an order (newest file
line, latest arrival).  A merge only appends its changes, reduced to one row per
key, so it costs as much as the changes; readers pick the greatest row of each key.
Applying the same changes twice, or in any split into batches, gives the same table.
:func:`compact` rewrites the table now and then, so that reading stays cheap.

Running totals are kept as one partition of per-customer totals for each batch.
A batch that comes again unchanged is skipped, so a merge costs as much as the
batches that are new.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.operators.versions import latest_by
from ledgerkit.schemas import MONEY_SUM
from ledgerkit.sources.tables import read_if_written


_REWRITES = "number int, folder string"


def _current(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and folder of the last complete rewrite, which merges go to; before the first one, ``rows``."""
    complete = read_if_written(spark, f"{root}/rewrites", _REWRITES)
    last = None if complete is None else complete.orderBy(F.desc("number")).first()
    return (last["number"], f"{root}/{last['folder']}") if last else (0, f"{root}/rows")


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The table at ``root``, one row per key; empty before the first merge."""
    rows = read_if_written(spark, _current(spark, root)[1], schema)
    # The limit tells the optimizer that there are no rows, so that it drops joins with them.
    return spark.createDataFrame([], schema).limit(0) if rows is None else latest_by(rows, keys, order)


def merge_latest(root: str, changes: DataFrame, keys: Sequence[str], order: Sequence[str], unique: bool = False) -> DataFrame:
    """Upsert ``changes`` into the table at ``root``: per key the row greatest in ``order`` wins.

    Nulls in the winning row are kept.  ``unique`` changes have one row per key already and are written
    without a shuffle.  Returns the table after the merge.
    """
    spark = changes.sparkSession
    rows = changes if unique else latest_by(changes, keys, order)
    rows.write.mode("append").parquet(_current(spark, root)[1])
    return read_latest(spark, root, changes.schema, keys, order)


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rewrite the table with one stored row per key; no merge may run meanwhile.

    Later merges and reads use the new folder.  Older ones are left for the table's owner to remove when
    no reader needs them.  A rewrite that stops half way is not listed, so it is not used.
    """
    number, folder = _current(spark, root)[0] + 1, f"rows-{uuid.uuid4().hex[:12]}"
    read_latest(spark, root, schema, keys, order).write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(number, folder)], _REWRITES).coalesce(1).write.mode("append").parquet(f"{root}/rewrites")
    return read_latest(spark, root, schema, keys, order)


TOTALS_SCHEMA = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("num_txns", T.LongType()),
    T.StructField("total_sum", MONEY_SUM),
])


BATCH_SCHEMA = T.StructType([*TOTALS_SCHEMA.fields, T.StructField("batch", T.StringType())])


def _batches(spark: SparkSession, root: str) -> DataFrame:
    stored = read_if_written(spark, f"{root}/batches", BATCH_SCHEMA)
    return spark.createDataFrame([], BATCH_SCHEMA) if stored is None else stored


_SIGNATURES = "customers long, num_txns long, fingerprint decimal(38,0), batch string"
#: Customers of one batch that one task writes; larger batches are written by several.
CUSTOMERS_PER_TASK = 5_000_000


def _applied(spark: SparkSession, root: str) -> dict:
    """The stored signature of every batch applied so far; one small row per batch."""
    signed = read_if_written(spark, f"{root}/signatures", _SIGNATURES)
    return {} if signed is None else {r["batch"]: r for r in signed.collect()}


def applied_batches(spark: SparkSession, root: str) -> set:
    return set(_applied(spark, root))


def _signatures(totals: DataFrame) -> DataFrame:
    """Per batch its customers and purchases and a fingerprint of its customers' totals."""
    print_ = F.sum(F.xxhash64("cust_id", "num_txns", "total_sum").cast("decimal(38,0)")).cast("decimal(38,0)")
    return totals.groupBy("batch").agg(F.count(F.lit(1)).alias("customers"), F.sum("num_txns").alias("num_txns"),
                                       print_.alias("fingerprint")).select("customers", "num_txns", "fingerprint", "batch")


def _put_batches(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in place of what the batches they name held before."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def add_purchase_batches(root: str, purchases: DataFrame, batch_col: str = "batch", replace: bool = False) -> DataFrame:
    """Add the per-customer counts and totals of every new batch; returns the totals over all batches.

    ``purchases`` carries a ``batch_col`` (for example the arrival date as text) and holds each of its
    batches whole.  A batch applied before changes nothing when it comes again with the same rows.  If
    its rows differ, ``replace`` puts the new ones in place of the old; without it that is an error,
    because adding them could count purchases twice.
    """
    spark = purchases.sparkSession
    staged = f"{root}/_staging/{uuid.uuid4().hex}"
    (purchases.groupBy("cust_id", F.col(batch_col).cast("string").alias("batch"))
     .agg(F.count(F.lit(1)).alias("num_txns"), F.sum("total").cast(MONEY_SUM).alias("total_sum"))
     .select(*BATCH_SCHEMA.names).write.parquet(staged))
    totals = spark.read.schema(BATCH_SCHEMA).parquet(staged)
    known, given = _applied(spark, root), {r["batch"]: r for r in _signatures(totals).collect()}
    changed = sorted(b for b in given if b in known and given[b] != known[b])
    if changed and not replace:
        raise ValueError(f"batches applied before came with other rows: {', '.join(changed[:5])}")
    fresh = sorted([b for b in given if b not in known] + changed)
    if fresh:
        tasks = max(given[b]["customers"] for b in fresh) // CUSTOMERS_PER_TASK + 1
        part = F.pmod(F.xxhash64("cust_id"), F.lit(tasks))
        _put_batches(totals.where(F.col("batch").isin(fresh)).repartition("batch", part), f"{root}/batches")
        # Signed last: a batch whose writing stopped half way is not known and is written again.
        _put_batches(spark.createDataFrame([given[b] for b in fresh], _SIGNATURES).coalesce(1), f"{root}/signatures")
    return _batches(spark, root).groupBy("cust_id").agg(
        F.sum("num_txns").cast("bigint").alias("num_txns"), F.sum("total_sum").cast(MONEY_SUM).alias("total_sum")
    )
