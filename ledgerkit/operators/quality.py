"""Data checks: country lookup, orphans, repeated ids, duplicate deliveries, unusable rows.

Row-level lookups go through :func:`ledgerkit.operators.lookup.lookup`, which
broadcasts the customer keys only after measuring them and salts hot keys
otherwise.  Counting checks aggregate in two levels so that exact repeats
collapse in the map tasks before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.lookup import DEFAULT_BROADCAST_BYTES, lookup
from ledgerkit.operators.versions import customer_profile
from ledgerkit.schemas import CUSTOMER_LOAD_ORDER, PURCHASE_COLUMNS


def purchases_with_country(customers: DataFrame, purchases: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every purchase with its customer's last country and whether the customer is known.

    The output has exactly one row per purchase row: the dimension has one row per id.
    """
    dim = customer_profile(customers).select("cust_id", "country_code", F.lit(True).alias("known"))
    joined = lookup(purchases.select(*PURCHASE_COLUMNS), dim, "cust_id", "left", broadcast_bytes=broadcast_bytes)
    return joined.select(*PURCHASE_COLUMNS, "country_code", F.coalesce("known", F.lit(False)).alias("known"))


def orphan_purchases(customers: DataFrame, purchases: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Purchases naming a (non-null) customer id that has no row in customers."""
    keys = customers.select("cust_id").distinct().withColumn("_known", F.lit(True))
    candidates = purchases.where(F.col("cust_id").isNotNull()).select(*PURCHASE_COLUMNS)
    joined = lookup(candidates, keys, "cust_id", "left", broadcast_bytes=broadcast_bytes)
    return joined.where(F.col("_known").isNull()).select(*PURCHASE_COLUMNS)


def repeated_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids on more than one row: rows, distinct versions, and whether versions differ.

    ``changed`` compares name, age, country and salary with nulls equal and text
    exact.  Versions differ exactly when the smallest and the largest attribute
    tuple differ, so no distinct count is needed.
    """
    attrs = F.struct("name", "age", "country_code", "salary")
    versions = customers.groupBy("cust_id", *CUSTOMER_LOAD_ORDER).agg(
        F.count(F.lit(1)).alias("n"), F.min(attrs).alias("lo"), F.max(attrs).alias("hi")
    )
    return (
        versions.groupBy("cust_id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
        )
        .where(F.col("rows") > 1)
        .select("cust_id", "rows", "versions", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("changed"))
    )


def duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase ids delivered more than once: rows, distinct arrivals and distinct contents.

    Rows sharing an id and arrival time are identical, so grouping on the id,
    the content and the arrival first collapses exact re-deliveries map-side.
    """
    content = ["cust_id", "total", "num_items", "txn_ts"]
    deliveries = purchases.groupBy("txn_id", *content, "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    versions = deliveries.groupBy("txn_id", *content).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("deliveries")
    )
    return (
        versions.groupBy("txn_id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.sum("deliveries").cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("rows") > 1)
    )


def unusable_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases missing the customer id, the total or the item count, naming what is missing."""
    fields = ["cust_id", "total", "num_items"]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])
    any_null = F.col(fields[0]).isNull() | F.col(fields[1]).isNull() | F.col(fields[2]).isNull()
    return purchases.where(any_null).select("txn_id", "ingested_at", missing.alias("missing"))


def tagged_union(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customer and purchase rows stacked into one table, tagged with their source."""
    left = customers.select(
        F.lit("customer").alias("source"), "cust_id", "name", "salary",
        F.lit(None).cast("decimal(18,2)").alias("total"), F.lit(None).cast("int").alias("num_items"),
    )
    right = purchases.select(
        F.lit("purchase").alias("source"), "cust_id",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("decimal(18,2)").alias("salary"),
        "total", "num_items",
    )
    return left.unionByName(right)


def select_source(tagged: DataFrame, source: str) -> DataFrame:
    """The rows of one source from a tagged union, with that source's columns."""
    cols = ["cust_id", "name", "salary"] if source == "customer" else ["cust_id", "total", "num_items"]
    return tagged.where(F.col("source") == source).select(*cols)


_LAST_ROW = """last_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY src_file DESC, line_no DESC) AS rn
                 FROM customers) WHERE rn = 1)"""

PURCHASES_WITH_COUNTRY_SQL = f"""
WITH {_LAST_ROW}
SELECT p.*, l.country_code, l.cust_id IS NOT NULL AS known
FROM purchases p LEFT JOIN last_row l ON l.cust_id = p.cust_id"""

ORPHAN_PURCHASES_SQL = """
SELECT * FROM purchases p
WHERE p.cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.cust_id = p.cust_id)"""

REPEATED_CUSTOMER_IDS_SQL = """
SELECT cust_id, count(*) AS rows, count(DISTINCT (src_file, line_no)) AS versions,
       count(DISTINCT (name, age, country_code, salary)) > 1 AS changed
FROM customers GROUP BY cust_id HAVING count(*) > 1"""

DUPLICATE_PURCHASES_SQL = """
SELECT txn_id, count(*) AS rows, count(DISTINCT ingested_at) AS deliveries,
       count(DISTINCT (cust_id, total, num_items, txn_ts)) AS versions
FROM purchases GROUP BY txn_id HAVING count(*) > 1"""

UNUSABLE_PURCHASES_SQL = """
SELECT txn_id, ingested_at,
       concat_ws(',', CASE WHEN cust_id IS NULL THEN 'cust_id' END, CASE WHEN total IS NULL THEN 'total' END,
                 CASE WHEN num_items IS NULL THEN 'num_items' END) AS missing
FROM purchases WHERE cust_id IS NULL OR total IS NULL OR num_items IS NULL"""

TAGGED_UNION_SQL = """
SELECT 'customer' AS source, cust_id, name, salary, CAST(NULL AS DECIMAL(18,2)) AS total, CAST(NULL AS INTEGER) AS num_items
FROM customers
UNION ALL
SELECT 'purchase', cust_id, NULL, NULL, total, num_items FROM purchases"""

CUSTOMER_LATEST_SQL = """
SELECT cust_id, name, age, country_code, salary, src_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY src_file DESC, line_no DESC) AS rn FROM customers)
WHERE rn = 1"""

CUSTOMER_EARLIEST_SQL = """
SELECT cust_id, name, age, country_code, salary, src_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY src_file, line_no) AS rn FROM customers)
WHERE rn = 1"""

PURCHASE_LATEST_SQL = """
SELECT txn_id, cust_id, total, num_items, txn_ts, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM purchases)
WHERE rn = 1"""

PURCHASE_EARLIEST_SQL = """
SELECT txn_id, cust_id, total, num_items, txn_ts, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM purchases)
WHERE rn = 1"""


def purchase_corrections(purchases: DataFrame) -> DataFrame:
    """Purchase ids whose deliveries changed content, with the first and the last values.

    A version is a distinct (cust_id, total, num_items, txn_ts), nulls equal.
    Exact re-deliveries collapse into their version in the map tasks; the first
    values are those of the earliest arrival, the last those of the latest.
    """
    content = ["cust_id", "total", "num_items", "txn_ts"]
    versions = purchases.groupBy("txn_id", *content).agg(
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
    )
    return (
        versions.groupBy("txn_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by(F.struct("total", "num_items"), F.col("first_at")).alias("_first"),
            F.max_by(F.struct("total", "num_items"), F.col("last_at")).alias("_last"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .where(F.col("versions") > 1)
        .select(
            "txn_id", "versions",
            F.col("_first.total").alias("first_total"), F.col("_last.total").alias("last_total"),
            F.col("_first.num_items").alias("first_items"), F.col("_last.num_items").alias("last_items"),
            "first_at", "last_at",
        )
    )


PURCHASE_CORRECTIONS_SQL = """
WITH v AS (SELECT txn_id, cust_id, total, num_items, txn_ts, min(ingested_at) AS f, max(ingested_at) AS l
           FROM purchases GROUP BY txn_id, cust_id, total, num_items, txn_ts),
g AS (SELECT txn_id, count(*) AS versions, arg_min({'t': total, 'n': num_items}, f) AS fv,
             arg_max({'t': total, 'n': num_items}, l) AS lv, min(f) AS first_at, max(l) AS last_at
      FROM v GROUP BY txn_id HAVING count(*) > 1)
SELECT txn_id, versions, fv.t AS first_total, lv.t AS last_total, fv.n AS first_items, lv.n AS last_items,
       first_at, last_at FROM g"""
