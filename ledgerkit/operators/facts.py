"""The purchase fact table: every purchase once, with the customer version that was valid when it happened.

Versions are looked up by customer and day, so the purchases of a customer who makes a large share of
them spread over as many keys as there are days.  An update works on what arrived since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.functions.text import utc_day
from ledgerkit.operators.history import customer_versions
from ledgerkit.operators.kmeans import materialize
from ledgerkit.operators.lookup import DEFAULT_BROADCAST_BYTES, lookup
from ledgerkit.operators.merge import merge_latest, read_latest
from ledgerkit.operators.versions import purchase_latest
from ledgerkit.schemas import CUSTOMER_COLUMNS, CUSTOMERS, PURCHASE_COLUMNS, PURCHASES

_VALID = [T.StructField("version", T.IntegerType()), T.StructField("country_code", T.IntegerType())]
_RUN = T.StructField("run", T.IntegerType())
_FACTS = T.StructType([*PURCHASES.fields, *_VALID, _RUN])
_VERSIONS = T.StructType([*CUSTOMERS.fields, _VALID[0], _RUN])
FACT_COLUMNS = ["txn_id", "cust_id", "total", "num_items", "txn_ts", "version", "country_code"]


def _numbered(customers: DataFrame) -> DataFrame:
    """Customer rows, one for each load position, with the number of their version."""
    return customer_versions(customers).select(
        *CUSTOMER_COLUMNS[:5], F.col("from_file").alias("src_file"), F.col("from_line").alias("line_no"), "version")


def with_valid_version(purchases: DataFrame, versions: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``purchases`` with ``version`` and ``country_code`` of the last customer version loaded by the end of their UTC day.

    Both are null without a customer or time, and when no version was loaded by then.
    """
    following = F.concat(F.lit("cust_"), F.date_format(F.date_add(utc_day("txn_ts"), 1), "yyyyMMdd"))
    purchases = purchases.withColumn("_loaded_before", following)
    asked = purchases.where("cust_id is not null and _loaded_before is not null").select(
        "cust_id", F.col("_loaded_before").alias("at"), F.lit(None).cast("struct<version:int,country_code:int>").alias("held")).distinct()
    loaded = versions.groupBy("cust_id", F.col("src_file").alias("at")).agg(F.max(F.struct("version", "country_code")).alias("held"))
    # A customer has one row for each file and day here, however many purchases were made.  A file named
    # like the day's bound comes after it.
    so_far = Window.partitionBy("cust_id").orderBy("at", F.col("held").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    valid = (asked.unionByName(loaded).withColumn("valid", F.last("held", ignorenulls=True).over(so_far))
             .where("held is null and valid is not null")
             .select(F.concat_ws(" ", "cust_id", "at").alias("_day_of_customer"), "valid.*"))
    valid = materialize(valid, "valid")  # the lookup measures it before it joins it
    keyed = purchases.withColumn("_day_of_customer", F.concat(F.col("cust_id").cast("string"), F.lit(" "), "_loaded_before"))
    return lookup(keyed, valid, "_day_of_customer", broadcast_bytes=broadcast_bytes).drop("_day_of_customer", "_loaded_before")


def purchase_facts(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """The fact table, computed in full."""
    return with_valid_version(purchase_latest(purchases), _numbered(customers)).select(*FACT_COLUMNS)


def read_purchase_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_latest(spark, f"{folder}/facts", _FACTS, ["txn_id"], ["run"]).select(*FACT_COLUMNS)


def read_fact_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The customer versions that the fact table below ``folder`` refers to."""
    return read_latest(spark, f"{folder}/versions", _VERSIONS, ["cust_id", "version"], ["run"]).drop("run")


def update_purchase_facts(customers: DataFrame, purchases: DataFrame, folder: str) -> DataFrame:
    """Bring the fact table and the customer versions below ``folder`` up to date; returns the fact table.

    The inputs may be whole tables or only what arrived since the last update.  New are deliveries later
    than the stored one, and customer rows with a new load position.  A customer file that arrives
    late also changes stored facts, those of its customers.  Without news nothing is written.

    Facts are written before versions: after a stop in between, the next update finds the same
    customer rows new and computes their facts again.
    """
    spark = purchases.sparkSession
    facts = read_latest(spark, f"{folder}/facts", _FACTS, ["txn_id"], ["run"])
    versions = read_fact_versions(spark, folder)

    position = ["cust_id", "src_file", "line_no"]
    loaded = materialize(customers.join(versions.select(*position), position, "left_anti").select(*CUSTOMER_COLUMNS), "loaded")
    touched = materialize(loaded.select("cust_id").distinct(), "touched")
    history = lookup(versions, touched.withColumn("_new", F.lit(True)), "cust_id")
    renumbered = materialize(_numbered(history.where("_new").select(*CUSTOMER_COLUMNS).unionByName(loaded)), "versions")
    current = history.where("_new is null").drop("_new").unionByName(renumbered)

    stored = facts.select("txn_id", F.col("ingested_at").alias("_stored_at"))
    arrived = materialize(purchase_latest(purchases).join(stored, "txn_id", "left")
                          .where("_stored_at is null or ingested_at > _stored_at").select(*PURCHASE_COLUMNS), "arrived")
    ids = arrived.select(F.col("txn_id").alias("_arrived"))
    again = lookup(facts.select(*PURCHASE_COLUMNS), touched, "cust_id", "inner").join(
        ids, F.col("txn_id").eqNullSafe(F.col("_arrived")), "left_anti")
    changed = arrived.unionByName(materialize(again, "again"))
    run = F.lit((facts.agg(F.max("run")).first()[0] or 0) + 1)
    if not changed.isEmpty():
        merge_latest(f"{folder}/facts", with_valid_version(changed, current).withColumn("run", run).select(*_FACTS.names), ["txn_id"], ["run"], unique=True)
    if not loaded.isEmpty():
        merge_latest(f"{folder}/versions", renumbered.withColumn("run", run).select(*_VERSIONS.names), ["cust_id", "version"], ["run"], unique=True)
    return read_purchase_facts(spark, folder)


PURCHASE_FACTS_SQL = """
WITH p AS (SELECT *, 'cust_' || strftime(CAST(txn_ts AS DATE) + 1, '%Y%m%d') AS loaded_before
           FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM purchases) WHERE rn = 1),
v AS (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY src_file, line_no) AS version
      FROM (SELECT DISTINCT cust_id, country_code, src_file, line_no FROM customers)),
valid AS (SELECT txn_id, max(version) AS version FROM p JOIN v ON p.cust_id = v.cust_id AND src_file < loaded_before GROUP BY txn_id)
SELECT txn_id, p.cust_id, total, num_items, txn_ts, valid.version, v.country_code
FROM p LEFT JOIN valid USING (txn_id) LEFT JOIN v ON v.cust_id = p.cust_id AND v.version = valid.version"""
