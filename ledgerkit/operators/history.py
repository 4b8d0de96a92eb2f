"""Reports over time: customer versions, customers that come back, arrival delays, and monthly runs."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.functions.text import utc_day
from ledgerkit.operators.lookup import DEFAULT_BROADCAST_BYTES
from ledgerkit.operators.quality import purchases_with_country
from ledgerkit.operators.reports import by_country
from ledgerkit.operators.versions import customer_profile
from ledgerkit.session import work_dir
from ledgerkit.sources.tables import read_if_written


def customer_versions(customers: DataFrame) -> DataFrame:
    """Each version of a customer, from the load position where it took effect to the one that replaced it.

    A version is a distinct load position (src_file, line_no) of an id; rows that share one are copies.
    """
    attributes = ["name", "age", "country_code", "salary"]
    single = (customers.groupBy("cust_id", "src_file", "line_no").agg(F.max(F.struct(*attributes)).alias("v"))
              .select("cust_id", "v.*", F.col("src_file").alias("from_file"), F.col("line_no").alias("from_line")))
    order = Window.partitionBy("cust_id").orderBy("from_file", "from_line")
    return single.select("cust_id", F.row_number().over(order).alias("version"), *attributes, "from_file", "from_line",
                         F.lead("from_file").over(order).alias("to_file"), F.lead("from_line").over(order).alias("to_line"),
                         F.lead("from_file").over(order).isNull().alias("is_current"))


CUSTOMER_VERSIONS_SQL = """
SELECT cust_id, row_number() OVER w AS version, name, age, country_code, salary, src_file AS from_file, line_no AS from_line,
       lead(src_file) OVER w AS to_file, lead(line_no) OVER w AS to_line, lead(src_file) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT cust_id, name, age, country_code, salary, src_file, line_no FROM customers)
WINDOW w AS (PARTITION BY cust_id ORDER BY src_file, line_no)"""


def customer_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each cohort, the UTC month of their first purchase, bought in each month.

    Purchases are first reduced to the months of each customer, so repeats do not count.
    """
    month = F.trunc(utc_day("txn_ts"), "month")
    months = (purchases.where(F.col("cust_id").isNotNull() & F.col("txn_ts").isNotNull())
              .groupBy("cust_id").agg(F.collect_set(month).alias("months")))
    active = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "month", size.alias("cohort_size"), "active")


CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT cust_id, CAST(date_trunc('month', CAST(txn_ts AS DATE)) AS DATE) AS month
           FROM purchases WHERE cust_id IS NOT NULL AND txn_ts IS NOT NULL),
c AS (SELECT cust_id, min(month) AS cohort FROM m GROUP BY cust_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, month, cohort_size, count(*) AS active FROM m JOIN c USING (cust_id) JOIN n USING (cohort) GROUP BY ALL"""


def purchase_arrival_delay(customers: DataFrame, purchases: DataFrame,
                           broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per country and UTC day of purchase: exact quantiles of the microseconds until the purchase arrived.

    Equal delays of a group are counted together first; a quantile is the smallest delay that at least
    that share of the group does not exceed.  Unknown customers fall in the group without a country.
    """
    timed = purchases_with_country(customers, purchases.where(F.col("txn_ts").isNotNull()), broadcast_bytes)
    delay = F.unix_micros("ingested_at") - F.unix_micros("txn_ts")
    counted = timed.groupBy("country_code", utc_day("txn_ts").alias("day"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("country_code", "day")
    ranked = counted.withColumns({"n": F.sum("rows").over(group), "upto": F.sum("rows").over(group.orderBy("delay"))})

    def quantile(percent: int) -> F.Column:
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("n"), F.col("delay"))).alias(f"p{percent}_us")

    return ranked.groupBy("country_code", "day", "n").agg(
        quantile(50), quantile(95), quantile(99), F.max("delay").alias("max_us"))


PURCHASE_ARRIVAL_DELAY_SQL = """
WITH last_row AS (SELECT cust_id, country_code FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY src_file DESC, line_no DESC) AS rn FROM customers) WHERE rn = 1),
d AS (SELECT l.country_code, CAST(p.txn_ts AS DATE) AS day, epoch_us(p.ingested_at) - epoch_us(p.txn_ts) AS delay
      FROM purchases p LEFT JOIN last_row l USING (cust_id) WHERE p.txn_ts IS NOT NULL)
SELECT country_code, day, count(*) AS n, quantile_disc(delay, 0.5) AS p50_us, quantile_disc(delay, 0.95) AS p95_us,
       quantile_disc(delay, 0.99) AS p99_us, max(delay) AS max_us FROM d GROUP BY country_code, day"""


# Folders of the monthly runs have the partitions month and run.
_EXTREMES = "cust_id bigint, min_total decimal(18,2), max_total decimal(18,2)"
_SUMMARY = "country_code int, num_customers bigint, min_total decimal(18,2), max_total decimal(18,2)"


def _last_runs(spark: SparkSession, folder: str, schema: str) -> tuple[DataFrame | None, dict[date, int]]:
    """The table below ``folder`` and the last run of each of its months."""
    table = read_if_written(spark, folder, f"{schema}, month date, run int")
    if table is None:
        return None, {}
    return table, dict(table.groupBy("month").agg(F.max("run")).collect())


def country_summary_history(customers: DataFrame, purchases: DataFrame, reports: str, state: str) -> DataFrame:
    """The country summary as the run of each month reports it, from what had arrived by the month's end.

    A run covers one UTC month in which purchases arrived, and sees the customer files loaded before the
    next month.  It adds the month's purchases to the extremes per customer that the run before left
    below ``state``, and writes its report below ``reports``.  A later call takes all purchases or only new
    ones.  It adds them to the state of the last reported month, which may have been incomplete and is
    reported again if it has new purchases, and then runs the new months.  Reports of earlier months stay
    as they are.  Nothing is overwritten: the last run of a month counts.
    """
    spark = purchases.sparkSession
    (_, reported), (known, kept) = _last_runs(spark, reports, _SUMMARY), _last_runs(spark, state, _EXTREMES)
    run = max([0, *reported.values(), *kept.values()]) + 1
    so_far = spark.createDataFrame([], _EXTREMES)
    if reported:
        open_month = max(reported)
        purchases = purchases.where(F.col("ingested_at") >= F.lit(datetime(open_month.year, open_month.month, 1, tzinfo=UTC)))
        if earlier := [m for m in kept if m <= open_month]:
            so_far = known.where((F.col("month") == max(earlier)) & (F.col("run") == kept[max(earlier)])).drop("month", "run")

    # One scan reduces all new purchases to one row per month and customer.
    arrived = work_dir(spark, "arrived")
    (purchases.groupBy(F.trunc(utc_day("ingested_at"), "month").alias("month"), "cust_id")
     .agg(F.min("total").alias("min_total"), F.max("total").alias("max_total")).write.partitionBy("month").parquet(arrived))
    monthly = spark.read.schema(f"{_EXTREMES}, month date").parquet(arrived)
    for month in sorted(r[0] for r in monthly.select("month").distinct().collect()):
        fresh = monthly.where((F.col("month") == month) & F.col("cust_id").isNotNull()).drop("month")
        part = f"month={month}/run={run}"
        (so_far.unionByName(fresh).groupBy("cust_id").agg(F.min("min_total").alias("min_total"), F.max("max_total").alias("max_total"))
         .write.parquet(f"{state}/{part}"))
        so_far = spark.read.schema(_EXTREMES).parquet(f"{state}/{part}")
        following = (month + timedelta(days=31)).replace(day=1)
        seen = customer_profile(customers.where(F.col("src_file") < f"cust_{following:%Y%m}01")).select("cust_id", "country_code")
        by_country(so_far.join(seen, "cust_id")).write.parquet(f"{reports}/{part}")
    return read_country_summaries(spark, reports)


def read_country_summaries(spark: SparkSession, reports: str) -> DataFrame:
    """The report of every month below ``reports``, each from its last run."""
    table, last = _last_runs(spark, reports, _SUMMARY)
    if table is None:
        return spark.createDataFrame([], f"month date, {_SUMMARY}")
    wanted = [f"{month} {run}" for month, run in last.items()]
    return (table.where(F.concat_ws(" ", "month", "run").isin(wanted))
            .select("month", "country_code", "num_customers", "min_total", "max_total"))


COUNTRY_SUMMARY_HISTORY_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', CAST(ingested_at AS DATE)) AS DATE) AS month FROM purchases),
seen AS (SELECT month, cust_id, country_code FROM (
  SELECT m.month, c.cust_id, c.country_code,
         row_number() OVER (PARTITION BY m.month, c.cust_id ORDER BY c.src_file DESC, c.line_no DESC) AS rn
  FROM months m JOIN customers c ON c.src_file < 'cust_' || strftime(m.month + INTERVAL 1 MONTH, '%Y%m') || '01') WHERE rn = 1)
SELECT month, country_code, count(DISTINCT cust_id) AS num_customers, min(total) AS min_total, max(total) AS max_total
FROM seen JOIN purchases p USING (cust_id) WHERE CAST(p.ingested_at AS DATE) < month + INTERVAL 1 MONTH
GROUP BY month, country_code"""
