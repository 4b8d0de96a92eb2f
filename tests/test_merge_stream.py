"""Upsert tables and streaming jobs: batch splits, reruns and restarts give the same result."""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from comparing import canon, data_dir
from ledgerkit.operators import merge, reports, versions
from ledgerkit.schemas import CUSTOMER_LOAD_ORDER


def test_customer_merge_any_split_and_rerun(spark, scratch):
    customers = spark.read.parquet(f"{data_dir('odd')}/customers.parquet")
    expected = canon(versions.customer_latest(customers).collect())
    root = os.path.join(scratch, "customers")
    late = customers.where(F.col("src_file") >= "cust_2026")
    early = customers.where(F.col("src_file") < "cust_2026")
    merge.merge_latest(root, late, ["cust_id"], CUSTOMER_LOAD_ORDER)
    merge.merge_latest(root, early, ["cust_id"], CUSTOMER_LOAD_ORDER)
    again = merge.merge_latest(root, late, ["cust_id"], CUSTOMER_LOAD_ORDER)
    assert canon(again.collect()) == expected


def test_compacted_table_goes_on_with_one_row_per_key(spark, scratch):
    customers = spark.read.parquet(f"{data_dir('odd')}/customers.parquet")
    rule = ["cust_id"], CUSTOMER_LOAD_ORDER
    late = customers.where(F.col("src_file") >= "cust_2026")
    merge.merge_latest(scratch, customers.where(F.col("src_file") < "cust_2026"), *rule)
    merge.merge_latest(scratch, late.limit(20), *rule)
    # A rewrite that stopped before it was listed does not count.
    late.write.parquet(f"{scratch}/rows-stopped")
    before = canon(merge.read_latest(spark, scratch, customers.schema, *rule).collect())
    assert canon(merge.compact(spark, scratch, customers.schema, *rule).collect()) == before
    folder = spark.read.parquet(f"{scratch}/rewrites").first()["folder"]
    assert spark.read.parquet(f"{scratch}/{folder}").count() == len(before)
    assert canon(merge.merge_latest(scratch, late, *rule).collect()) == canon(versions.customer_latest(customers).collect())


def test_totals_batches_apply_once(spark, scratch):
    purchases = spark.read.parquet(f"{data_dir('sf0.001')}/purchases.parquet").withColumn(
        "batch", F.date_format("ingested_at", "yyyy-MM-dd"))
    root = os.path.join(scratch, "totals")
    days = sorted(r[0] for r in purchases.select("batch").distinct().collect())
    merge.add_purchase_batches(root, purchases.where(F.col("batch") <= days[3]))
    merge.add_purchase_batches(root, purchases.where(F.col("batch") <= days[3]))
    final = merge.add_purchase_batches(root, purchases)
    assert canon(final.collect()) == canon(reports.customer_totals(purchases).collect())
    assert merge.applied_batches(spark, root) == set(days)


def test_a_batch_that_comes_with_other_rows_is_never_skipped(spark, scratch):
    rows = [(k, k % 5, D(k), 1, "2026-01-0" + str(1 + k % 2)) for k in range(100)]
    purchases = spark.createDataFrame(rows, "txn_id long, cust_id long, total decimal(18,2), num_items int, batch string")
    root = os.path.join(scratch, "totals")
    merge.add_purchase_batches(root, purchases.where("txn_id < 50"))
    with pytest.raises(ValueError, match="2026-01-01"):
        merge.add_purchase_batches(root, purchases)
    final = merge.add_purchase_batches(root, purchases, replace=True)
    assert canon(final.collect()) == canon(reports.customer_totals(purchases).collect())


def stage_by_day(spark, purchases, folder):
    """Write purchases as one file per arrival day, in arrival order, like a landing stream."""
    (purchases.withColumn("day", F.date_format("ingested_at", "yyyy-MM-dd"))
     .repartition("day").write.partitionBy("day").parquet(folder))
    files = []
    for root, _, names in os.walk(folder):
        files += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    flat = os.path.join(os.path.dirname(folder), "flat")
    os.makedirs(flat)
    for i, f in enumerate(sorted(files)):
        os.link(f, os.path.join(flat, f"part-{i:05d}.parquet"))
    return flat
