"""Whom to write to: customers scored by their purchases, and a forecast of who buys next month."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.text import utc_day
from ledgerkit.schemas import MONEY_SUM
from ledgerkit.session import stored
from ledgerkit.sources.tables import read_if_written

SCORES = 5
#: Stands for a missing time; smaller than any timestamp in microseconds.
_NEVER = -(10**18)


def score_bounds(values: DataFrame, scores: int = SCORES) -> dict[str, list[tuple[int, object]]]:
    """For each measure the smallest value of every score above 1, from a table (measure, value).

    A value's score is 1 + floor(scores * share of rows with a smaller value).  Distinct values are counted,
    sorted over all tasks and numbered within each range, so no task sees more than its range.
    """
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranged = stored(counted.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()), "value_ranges")
    measure = Window.partitionBy("measure")
    before_range = measure.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("measure", "range").agg(F.sum("rows").alias("size")).select(
        "measure", "range", F.coalesce(F.sum("size").over(before_range), F.lit(0)).alias("before"), F.sum("size").over(measure).alias("all"))
    earlier = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("before") + F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    scored = ranged.join(ranges, ["measure", "range"]).select("measure", "value", smaller.alias("smaller"), "all")
    lowest = (scored.groupBy("measure", (F.floor(F.lit(scores) * F.col("smaller") / F.col("all")) + 1).alias("score"))
              .agg(F.min("value").alias("value")))
    bounds: dict[str, list[tuple[int, object]]] = {}
    for row in lowest.where("score > 1").collect():  # at most one row per measure and score
        bounds.setdefault(row["measure"], []).append((row["score"], row["value"]))
    return bounds


def customer_rfm(purchases: DataFrame) -> DataFrame:
    """Every buying customer scored from 1 to 5 by last purchase, number of purchases and money spent.

    Equal values get equal scores.  A customer without any purchase time counts as the longest gone.
    """
    customers = stored(purchases.where(F.col("cust_id").isNotNull()).groupBy("cust_id").agg(
        F.max("txn_ts").alias("last_ts"), F.count(F.lit(1)).alias("num_txns"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("total_sum")), "customer_values")
    measures = {
        "r_score": F.coalesce(F.unix_micros("last_ts").cast(MONEY_SUM), F.lit(_NEVER).cast(MONEY_SUM)),
        "f_score": F.col("num_txns").cast(MONEY_SUM),
        "m_score": F.col("total_sum"),
    }
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()]))
    bounds = score_bounds(customers.select(pairs.alias("pair")).select("pair.*"))

    def score(name: str, value: Column) -> Column:
        reached = [F.when(value >= F.lit(low).cast(MONEY_SUM), F.lit(s)) for s, low in bounds.get(name, [])]
        return F.greatest(F.lit(1), F.lit(1), *reached).cast("int").alias(name)

    return customers.select("*", *[score(name, value) for name, value in measures.items()])


CUSTOMER_RFM_SQL = """
WITH c AS (SELECT cust_id, max(txn_ts) AS last_ts, count(*) AS num_txns, coalesce(sum(total), 0) AS total_sum
           FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_ts NULLS FIRST) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY num_txns) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY total_sum) - 1) // count(*) OVER () AS m_score
FROM c"""


# ---------------------------------------------------------------- who buys next month

#: Purchases are counted over these many days before the month to forecast.
RECENT_DAYS = (15, 30, 60, 90)


def _instant(day: date) -> Column:
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def buying_habits(purchases: DataFrame, month: date) -> DataFrame:
    """What was known of each customer when ``month`` began, and whether the customer bought in it or later.

    A purchase was known if it had happened and arrived by then.  Customers without one are left out.
    """
    start = _instant(month)
    known = (F.col("txn_ts") < start) & (F.col("ingested_at") < start)
    age = (F.unix_micros(start) - F.unix_micros("txn_ts")) / 86_400_000_000
    counts = [F.log1p(F.count_if(known & (age <= days))).alias(f"last_{days}") for days in RECENT_DAYS]
    habits = purchases.groupBy("cust_id").agg(
        F.max(F.col("txn_ts") >= start).alias("buys"), F.log1p(F.min(F.when(known, age))).alias("away"), *counts)
    columns = ["away", *[f"last_{days}" for days in RECENT_DAYS]]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(habits.where("away IS NOT NULL")).select(
        "cust_id", "buys", "features")


def return_forecast(purchases: DataFrame, folder: str) -> DataFrame:
    """Each known customer's chance to buy in the month of the latest purchase, beside what happened.

    The model learns from the month before, by what had arrived when the forecast month began, and is saved
    below ``folder``; a later call for the same month uses it again.  Each call adds a line to the table
    ``errors`` there: the mean squared error, and that of giving every customer the same chance.
    Without an earlier month to learn from, each chance is one half.
    """
    spark = purchases.sparkSession
    dated = purchases.where(F.col("cust_id").isNotNull() & F.col("txn_ts").isNotNull()).select("cust_id", "txn_ts", "ingested_at")
    month = dated.agg(F.trunc(utc_day(F.max("txn_ts")), "month")).first()[0]
    if month is None:
        return spark.createDataFrame([], "cust_id bigint, p_buys double, buys boolean")
    path = f"{folder}/model-{month:%Y-%m}"
    if read_if_written(spark, f"{path}/data") is None:
        known = dated.where((F.col("txn_ts") < _instant(month)) & (F.col("ingested_at") < _instant(month)))
        lessons = stored(buying_habits(known, (month - timedelta(days=1)).replace(day=1)), "buying_habits")
        if not lessons.isEmpty():
            learner = LogisticRegression(labelCol="label", family="binomial", regParam=1e-4)
            learner.fit(lessons.withColumn("label", F.col("buys").cast("double"))).save(path)
    habits = buying_habits(dated, month)
    if read_if_written(spark, f"{path}/data") is None:
        forecast = habits.withColumn("p_buys", F.lit(0.5))
    else:
        forecast = LogisticRegressionModel.load(path).transform(habits).withColumn("p_buys", vector_to_array("probability")[1])
    forecast = stored(forecast.select("cust_id", "p_buys", "buys"), "return_forecast")
    bought = F.col("buys").cast("double")
    forecast.agg(F.lit(month).alias("month"), F.count(F.lit(1)).alias("customers"), F.avg((F.col("p_buys") - bought) ** 2).alias("error"),
                 F.var_pop(bought).alias("error_of_equal_chances")).write.mode("append").parquet(f"{folder}/errors")
    return forecast
