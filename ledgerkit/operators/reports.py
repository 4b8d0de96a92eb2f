"""Customer and country reports over the customer extract and the purchases.

Purchases are first reduced to one row per customer (count, sum, extremes),
which Spark does with a partial aggregate in every map task.  Only then are they
joined with the customer profile.  A customer that makes a third of all
purchases is therefore one row in the join, and the join is between two tables
of the size of the customer base, never the purchase table.

Each report has a DuckDB SQL statement over the same tables that states the
same result in plain SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.operators.versions import customer_profile
from ledgerkit.schemas import MONEY, MONEY_SUM
from ledgerkit.session import stored

ITEMS_CAP = 10
TOTAL_BOUNDS = (0, 1000)


def customers_in_country_range(customers: DataFrame, lo: int = 2, hi: int = 6) -> DataFrame:
    """Customer rows whose country code lies in [lo, hi], each with a constant one.

    Repeated rows and ids are kept.  The range filter is pushed into the scan.
    """
    return customers.where(F.col("country_code").between(lo, hi)).select(
        "cust_id", F.lit(1).cast("int").alias("one")
    )


def per_customer_purchases(purchases: DataFrame) -> DataFrame:
    """One row per cust_id (null ids as one row): count, sum, smallest items and totals."""
    return purchases.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("num_txns"),
        F.sum("total").alias("total_sum"),
        F.min("num_items").alias("min_items"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Purchase count and exact total per customer id, unknown and null ids included."""
    return per_customer_purchases(purchases).select("cust_id", "num_txns", "total_sum")


def _known_purchases(purchases: DataFrame) -> DataFrame:
    return per_customer_purchases(purchases.where(F.col("cust_id").isNotNull()))


def require_known(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """``purchases`` unchanged, but evaluating it fails naming a customer id absent from ``customers``.

    The check sits in a filter, so the optimizer cannot prune it.  The reports check purchases already
    reduced to one row per customer, so a customer with many purchases is one row in the join.
    """
    known = customers.select("cust_id").distinct().withColumn("_known", F.lit(True))
    checked = purchases.join(known, "cust_id", "left")
    fail = F.raise_error(F.concat(F.lit("purchase names unknown customer "), F.col("cust_id").cast("string")))
    ok = F.when(F.col("cust_id").isNotNull() & F.col("_known").isNull(), fail).otherwise(F.lit(True))
    return checked.where(ok).drop("_known")


def _orphans(purchases: DataFrame, customers: DataFrame, on_orphan: str) -> DataFrame:
    if on_orphan == "error":
        return require_known(purchases, customers)
    if on_orphan != "drop":
        raise ValueError("on_orphan is 'drop' or 'error'")
    return purchases


def customer_summary_with_unknown(customers: DataFrame, purchases: DataFrame, items_cap: int | None = None,
                                  on_orphan: str = "drop", store: bool = False):
    """The customer summary and, as a side output, purchases of unknown customers.

    Returns ``(summary, unknown)``; ``unknown`` has one row per customer id that
    occurs in purchases but not in customers, with its number of purchases.
    Both come from one full outer join of the profile with the per-customer stats.
    With ``store`` the joined rows are written once and both outputs read them back.
    """
    profile = customer_profile(customers).select("cust_id", "name", "salary").withColumn("_known", F.lit(True))
    stats = _orphans(_known_purchases(purchases), customers, on_orphan)
    joined = profile.join(stats, "cust_id", "full")
    if store:
        joined = stored(joined, "customer_summary")
    min_items = F.col("min_items")
    if items_cap is not None:
        min_items = F.coalesce(F.least(min_items, F.lit(items_cap)), F.lit(items_cap))
    summary = joined.where(F.col("_known").isNotNull()).select(
        "cust_id",
        "name",
        "salary",
        F.coalesce("num_txns", F.lit(0)).cast("bigint").alias("num_txns"),
        F.coalesce("total_sum", F.lit(0)).cast(MONEY_SUM).alias("total_sum"),
        min_items.cast("int").alias("min_items"),
    )
    unknown = joined.where(F.col("_known").isNull()).select("cust_id", "num_txns")
    return summary, unknown


def customer_summary(customers: DataFrame, purchases: DataFrame, items_cap: int | None = None,
                     on_orphan: str = "drop") -> DataFrame:
    """One row per customer: first name and salary, purchase count, total and smallest item count.

    Customers without purchases get 0, 0 and a null item count.  ``items_cap``
    restores the legacy limit: the item count never exceeds the cap and is the
    cap when there is none.  Purchases of unknown customers are left out, or
    with ``on_orphan="error"`` fail the job.
    """
    return customer_summary_with_unknown(customers, purchases, items_cap, on_orphan)[0]


def customer_summary_capped(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    return customer_summary(customers, purchases, items_cap=ITEMS_CAP)


def _with_country(customers: DataFrame, purchases: DataFrame, on_orphan: str = "drop") -> DataFrame:
    """Per-customer purchase stats of known customers with their last country."""
    countries = customer_profile(customers).select("cust_id", "country_code")
    return _orphans(_known_purchases(purchases), customers, on_orphan).join(countries, "cust_id", "inner")


def by_country(per_customer: DataFrame) -> DataFrame:
    """Customers and extreme totals per country, from one row per customer."""
    return per_customer.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.min("min_total").cast(MONEY).alias("min_total"),
        F.max("max_total").cast(MONEY).alias("max_total"),
    )


def country_summary(customers: DataFrame, purchases: DataFrame, bounds: tuple[int, int] | None = None,
                    on_orphan: str = "drop") -> DataFrame:
    """Per country: distinct buying customers, smallest and largest purchase total.

    A customer counts for the country of its last row.  ``bounds=(0, 1000)``
    restores the legacy limits: the minimum never above 1000, the maximum never
    below 0.  Purchases of unknown customers are left out, or with
    ``on_orphan="error"`` fail the job.
    """
    grouped = by_country(_with_country(customers, purchases, on_orphan))
    lo_total, hi_total = F.col("min_total"), F.col("max_total")
    if bounds is not None:
        low, high = (F.lit(b).cast(MONEY) for b in bounds)
        lo_total = F.coalesce(F.least(lo_total, high), high)
        hi_total = F.coalesce(F.greatest(hi_total, low), low)
    return grouped.select(
        "country_code",
        "num_customers",
        lo_total.cast(MONEY).alias("min_total"),
        hi_total.cast(MONEY).alias("max_total"),
    )


def country_summary_bounded(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    return country_summary(customers, purchases, bounds=TOTAL_BOUNDS)


def buying_customer_ids(purchases: DataFrame) -> DataFrame:
    """Distinct non-null customer ids of the purchases (deduplicated map-side first)."""
    return purchases.where(F.col("cust_id").isNotNull()).select("cust_id").distinct()


def inactive_customers(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customers with no purchase at all, with the name of their first row."""
    names = customer_profile(customers).select("cust_id", "name")
    return names.join(buying_customer_ids(purchases), "cust_id", "left_anti")


def country_activity(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per country of customers' last rows: customers, active (with a purchase) and inactive."""
    countries = customer_profile(customers).select("cust_id", "country_code")
    active = buying_customer_ids(purchases).withColumn("_active", F.lit(1))
    return (
        countries.join(active, "cust_id", "left")
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("customers"), F.count("_active").alias("active"))
        .select("country_code", "customers", "active", (F.col("customers") - F.col("active")).alias("inactive"))
    )


def top_customers_per_country(customers: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buying customers with the largest purchase total in each country.

    Ties go to the smaller id; a null total ranks last.  Spark applies the rank
    limit inside each task before the shuffle (a partial window group limit),
    so a country's final ranking sees at most ``k`` rows per task.
    """
    per_cust = _with_country(customers, purchases).select("cust_id", "country_code", "total_sum")
    w = Window.partitionBy("country_code").orderBy(F.col("total_sum").desc_nulls_last(), F.col("cust_id").asc())
    return (
        per_cust.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country_code", F.col("rank").cast("int"), "cust_id", F.col("total_sum").cast(MONEY_SUM))
    )


def country_customer_totals(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per country: purchases, buying customers and purchase total of known customers."""
    return _with_country(customers, purchases).groupBy("country_code").agg(
        F.sum("num_txns").cast("bigint").alias("num_txns"),
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("total_sum").cast(MONEY_SUM).alias("total_sum"),
    )


def country_range_totals(customers: DataFrame, purchases: DataFrame, lo: int = 2, hi: int = 6) -> DataFrame:
    """Purchase count and total of buying customers whose last country lies in [lo, hi]."""
    countries = customer_profile(customers).select("cust_id", "country_code").where(F.col("country_code").between(lo, hi))
    return _known_purchases(purchases).join(countries, "cust_id", "inner").select(
        "cust_id", "country_code", "num_txns", F.col("total_sum").cast(MONEY_SUM)
    )


# DuckDB statements over views named like the tables.

_FIRST_ROW = """first_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY src_file, line_no) AS rn
                 FROM customers) WHERE rn = 1)"""
_LAST_ROW = """last_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY src_file DESC, line_no DESC) AS rn
                 FROM customers) WHERE rn = 1)"""

CUSTOMERS_IN_COUNTRY_RANGE_SQL = "SELECT cust_id, 1 AS one FROM customers WHERE country_code BETWEEN 2 AND 6"

CUSTOMER_TOTALS_SQL = "SELECT cust_id, count(*) AS num_txns, sum(total) AS total_sum FROM purchases GROUP BY cust_id"

CUSTOMER_SUMMARY_SQL = f"""
WITH {_FIRST_ROW},
stats AS (SELECT cust_id, count(*) AS n, sum(total) AS s, min(num_items) AS m FROM purchases GROUP BY cust_id)
SELECT f.cust_id, f.name, f.salary, coalesce(n, 0) AS num_txns, coalesce(s, 0) AS total_sum, m AS min_items
FROM first_row f LEFT JOIN stats USING (cust_id)"""

CUSTOMER_SUMMARY_CAPPED_SQL = f"""
WITH {_FIRST_ROW},
stats AS (SELECT cust_id, count(*) AS n, sum(total) AS s, min(num_items) AS m FROM purchases GROUP BY cust_id)
SELECT f.cust_id, f.name, f.salary, coalesce(n, 0) AS num_txns, coalesce(s, 0) AS total_sum,
       CASE WHEN m IS NULL OR m > 10 THEN 10 ELSE m END AS min_items
FROM first_row f LEFT JOIN stats USING (cust_id)"""

COUNTRY_SUMMARY_SQL = f"""
WITH {_LAST_ROW}
SELECT l.country_code, count(DISTINCT p.cust_id) AS num_customers, min(p.total) AS min_total, max(p.total) AS max_total
FROM purchases p JOIN last_row l USING (cust_id) GROUP BY l.country_code"""

COUNTRY_SUMMARY_BOUNDED_SQL = f"""
WITH {_LAST_ROW}
SELECT l.country_code, count(DISTINCT p.cust_id) AS num_customers,
       CASE WHEN min(p.total) IS NULL OR min(p.total) > 1000 THEN 1000 ELSE min(p.total) END AS min_total,
       CASE WHEN max(p.total) IS NULL OR max(p.total) < 0 THEN 0 ELSE max(p.total) END AS max_total
FROM purchases p JOIN last_row l USING (cust_id) GROUP BY l.country_code"""

INACTIVE_CUSTOMERS_SQL = f"""
WITH {_FIRST_ROW}
SELECT cust_id, name FROM first_row
WHERE cust_id NOT IN (SELECT cust_id FROM purchases WHERE cust_id IS NOT NULL)"""

COUNTRY_ACTIVITY_SQL = f"""
WITH {_LAST_ROW},
buyers AS (SELECT DISTINCT cust_id FROM purchases WHERE cust_id IS NOT NULL)
SELECT l.country_code, count(*) AS customers, count(b.cust_id) AS active, count(*) - count(b.cust_id) AS inactive
FROM last_row l LEFT JOIN buyers b USING (cust_id) GROUP BY l.country_code"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
WITH {_LAST_ROW},
per AS (SELECT l.country_code, p.cust_id, sum(p.total) AS total_sum
        FROM purchases p JOIN last_row l USING (cust_id) GROUP BY l.country_code, p.cust_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY total_sum DESC NULLS LAST, cust_id) AS rank
           FROM per)
SELECT country_code, rank, cust_id, total_sum FROM ranked WHERE rank <= 10"""

COUNTRY_CUSTOMER_TOTALS_SQL = f"""
WITH {_LAST_ROW}
SELECT l.country_code, count(*) AS num_txns, count(DISTINCT p.cust_id) AS num_customers, sum(p.total) AS total_sum
FROM purchases p JOIN last_row l USING (cust_id) GROUP BY l.country_code"""

COUNTRY_RANGE_TOTALS_SQL = f"""
WITH {_LAST_ROW}
SELECT p.cust_id, l.country_code, count(*) AS num_txns, sum(p.total) AS total_sum
FROM purchases p JOIN last_row l USING (cust_id)
WHERE l.country_code BETWEEN 2 AND 6 GROUP BY p.cust_id, l.country_code"""


def country_monthly_totals(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per country and UTC calendar month of the purchase: purchases, buying customers, total.

    Purchases are reduced per customer and month before the customer's last
    country is attached, so a hot customer is one row per month in the join.
    Purchases of unknown customers and purchases without a time are left out.
    """
    from ledgerkit.functions.text import utc_day

    month = F.trunc(utc_day("txn_ts"), "month")
    per_cust = (
        purchases.where(F.col("cust_id").isNotNull() & F.col("txn_ts").isNotNull())
        .groupBy("cust_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"))
    )
    countries = customer_profile(customers).select("cust_id", "country_code")
    return per_cust.join(countries, "cust_id", "inner").groupBy("country_code", "month").agg(
        F.sum("n").cast("bigint").alias("num_txns"),
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("s").cast(MONEY_SUM).alias("total_sum"),
    )


COUNTRY_MONTHLY_TOTALS_SQL = f"""
WITH {_LAST_ROW}
SELECT l.country_code, CAST(date_trunc('month', CAST(p.txn_ts AS DATE)) AS DATE) AS month, count(*) AS num_txns,
       count(DISTINCT p.cust_id) AS num_customers, sum(p.total) AS total_sum
FROM purchases p JOIN last_row l USING (cust_id)
WHERE p.txn_ts IS NOT NULL GROUP BY 1, 2"""
