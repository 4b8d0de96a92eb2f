"""Approximate per-country and per-customer statistics from mergeable sketches.

Every estimate is an aggregate whose partial state is a small sketch: map tasks
build one per group, the shuffle moves sketches instead of rows, and the final
step merges them.  No step needs the distinct values or the sorted values of a
group in one place.

* distinct buying customers: HyperLogLog (DataSketches HLL, ``lg_k`` = 14, about
  0.8% standard error; small sets are kept as exact hash lists);
* median and 90th percentile: Greenwald-Khanna (``percentile_approx``) with a
  rank error of 1 / ``accuracy``;
* heavy customers: a frequent-items sketch (``approx_top_k``) whose count error
  is about 3.5 / ``tracked`` of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.operators.lookup import DEFAULT_BROADCAST_BYTES, lookup
from ledgerkit.operators.versions import customer_profile
from ledgerkit.schemas import MONEY

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
HEAVY_TRACKED = 10_000


def _purchases_by_country(customers: DataFrame, purchases: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Purchases of known customers with the country of the customer's last row."""
    dim = customer_profile(customers).select("cust_id", "country_code")
    rows = purchases.where(F.col("cust_id").isNotNull()).select("cust_id", "total")
    return lookup(rows, dim, "cust_id", "inner", broadcast_bytes=broadcast_bytes)


def approx_country_customers(customers: DataFrame, purchases: DataFrame, lg_k: int = HLL_LG_K,
                             broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per country, an HLL estimate of the distinct customers with a purchase.

    Purchases are reduced to one row per customer before they meet the customers' countries.
    """
    buyers = purchases.groupBy("cust_id").agg(F.max("total").alias("total"))
    rows = _purchases_by_country(customers, buyers, broadcast_bytes)
    return rows.groupBy("country_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cust_id", lg_k)).alias("est_customers")
    )


def approx_country_total_quantiles(customers: DataFrame, purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per country, the exact number of totals and approximate median and 90th percentile."""
    rows = _purchases_by_country(customers, purchases, broadcast_bytes).where(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return rows.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "country_code", "n", F.col("_q")[0].cast(MONEY).alias("p50"), F.col("_q")[1].cast(MONEY).alias("p90")
    )


def approx_heavy_customers(purchases: DataFrame, share: float = HEAVY_SHARE, tracked: int = HEAVY_TRACKED,
                           buckets: int = 64) -> DataFrame:
    """Customers with at least ``share`` of the purchases (with a non-null id), with estimated counts.

    Customers are split into ``buckets`` by a hash of the id and each bucket gets
    its own sketch, so the sketches of the map tasks are merged by ``buckets``
    tasks instead of one.  Buckets hold disjoint ids, so a sketch only has to
    find the heavy ids of its bucket; it estimates each count within about
    ``3.5 / tracked`` of the bucket's rows, at most that share of all rows.
    Keeping estimates of at least ``0.95 * share`` of all rows keeps every
    customer at ``share`` and drops every customer below ``0.9 * share``.
    """
    rows = purchases.where(F.col("cust_id").isNotNull()).select("cust_id")
    candidates = int(1 / (0.9 * share)) + 1
    per_bucket = rows.groupBy(F.pmod(F.xxhash64("cust_id"), F.lit(buckets)).alias("bucket")).agg(
        F.expr(f"approx_top_k(cust_id, {candidates}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows")
    )
    with_total = per_bucket.withColumn("total", F.sum("rows").over(Window.partitionBy()))
    return (
        with_total.select(F.explode("top").alias("t"), "total")
        .where(F.col("t.count") >= F.lit(0.95 * share) * F.col("total"))
        .select(F.col("t.item").alias("cust_id"), F.col("t.count").cast("bigint").alias("est_count"))
    )
