"""The purchase fact table: updates in steps, late customer files, and the spread of a hot customer."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from comparing import canon, data_dir
from ledgerkit.operators import facts
from ledgerkit.operators.merge import merge_latest
from ledgerkit.schemas import CUSTOMERS, PURCHASES
from ledgerkit.sources.tables import read_customers, read_purchases


def customers(spark, *rows):
    """(cust_id, country, file, line)"""
    return spark.createDataFrame([(c, None, None, country, None, file, line) for c, country, file, line in rows], CUSTOMERS)


def purchases(spark, *rows):
    """(txn_id, cust_id, day of March bought or None, day of March arrived)"""
    return spark.createDataFrame([(t, c, None, 1, day and datetime(2026, 3, day, 23, 59, tzinfo=UTC), datetime(2026, 3, arrived, tzinfo=UTC))
                                  for t, c, day, arrived in rows], PURCHASES)


def version_of(df):
    return {r.txn_id: (r.version, r.country_code) for r in df.collect()}


def test_version_of_the_day(spark):
    loaded = customers(spark, (1, 5, "cust_20260302_a.csv", 1), (1, None, "cust_20260302_a.csv", 9), (1, None, "cust_20260302_a.csv", 9),
                       (1, 7, "cust_20260304_a.csv", 1), (2, 3, "cust_20260305", 1))
    bought = purchases(spark, (10, 1, 1, 9), (11, 1, 2, 9), (12, 1, 3, 9), (13, 1, 4, 9), (14, None, 4, 9), (15, 1, None, 9), (16, 8, 4, 9),
                       (17, 1, 4, 8), (17, 1, 2, 10), (18, 2, 4, 9), (19, 2, 5, 9))
    assert version_of(facts.purchase_facts(loaded, bought)) == {
        10: (None, None), 11: (2, None), 12: (2, None), 13: (3, 7), 14: (None, None), 15: (None, None), 16: (None, None),
        17: (2, None), 18: (None, None), 19: (1, 3)}


def test_updates_in_steps_equal_one_run(spark, scratch):
    loaded, bought = read_customers(spark, data_dir("odd")), read_purchases(spark, data_dir("odd"))
    expected = canon(facts.purchase_facts(loaded, bought).collect())
    cut = bought.agg(F.percentile_approx("ingested_at", 0.6)).first()[0]
    files = sorted(r[0] for r in loaded.select("src_file").distinct().collect())
    late = F.col("src_file").isin(files[1::3])  # every third file arrives after the others
    folder = f"{scratch}/facts"
    facts.update_purchase_facts(loaded.where(~late), bought.where(F.col("ingested_at") <= cut), folder)
    facts.update_purchase_facts(loaded.where(late), bought.where(F.col("ingested_at") > cut), folder)
    assert canon(facts.read_purchase_facts(spark, folder).collect()) == expected
    versions = facts.read_fact_versions(spark, folder)
    assert versions.count() == loaded.select("cust_id", "src_file", "line_no").distinct().count()
    before = {p: sorted(spark.read.parquet(f"{folder}/{p}/rows").inputFiles()) for p in ("facts", "versions")}
    assert canon(facts.update_purchase_facts(loaded, bought, folder).collect()) == expected
    assert {p: sorted(spark.read.parquet(f"{folder}/{p}/rows").inputFiles()) for p in before} == before


def test_an_update_reads_its_purchases_once_to_look_versions_up(spark, scratch, monkeypatch):
    plans = {}

    def merge(root, changes, *rule, **options):
        plans[root.rpartition("/")[2]] = changes._jdf.queryExecution().executedPlan().toString()
        return merge_latest(root, changes, *rule, **options)

    monkeypatch.setattr(facts, "merge_latest", merge)
    loaded, bought = customers(spark, (1, 5, "cust_20260302_a.csv", 1)), purchases(spark, (10, 1, 1, 9), (11, 1, 2, 9))
    assert version_of(facts.update_purchase_facts(loaded, bought, f"{scratch}/facts")) == {10: (None, None), 11: (1, 5)}
    # What arrived, the stored purchases of changed customers, and the versions by customer and day.
    assert plans["facts"].count("Scan parquet") == 3 and "Window" not in plans["facts"]


def test_purchases_without_ids_and_customers_in_updates(spark, scratch):
    folder = f"{scratch}/facts"
    bought = purchases(spark, (None, 1, 2, 5), (None, 1, 3, 4), (12, None, 3, 4), (13, 1, 3, 4), (13, 1, 3, 4))
    none = version_of(facts.update_purchase_facts(customers(spark), bought, folder))
    assert none == {None: (None, None), 12: (None, None), 13: (None, None)}
    # The customer's first file comes late, with a newer delivery of the purchase that has no id.
    late = customers(spark, (1, 5, "cust_20260302_a.csv", 1), (None, 9, "cust_20260302_a.csv", 2))
    got = facts.update_purchase_facts(late, purchases(spark, (None, 1, 1, 9)), folder)
    assert got.count() == 3 and version_of(got) == {None: (None, None), 12: (None, None), 13: (1, 5)}
    assert version_of(facts.update_purchase_facts(customers(spark), purchases(spark), folder)) == version_of(got)


def test_a_hot_customer_spreads_over_tasks(spark):
    loaded = facts._numbered(customers(spark, (7, 1, "cust_20260301_a.csv", 1)))
    bought = purchases(spark, *((t, 7, 1 + t % 28, 30) for t in range(600)))
    joined = facts.with_valid_version(bought, loaded, broadcast_bytes=0)
    spread = joined.groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert spread.count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert set(version_of(joined).values()) == {(1, 1)}
