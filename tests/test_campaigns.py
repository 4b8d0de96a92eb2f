"""Customer scores and the forecast of returning customers."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from comparing import data_dir
from ledgerkit.operators import campaigns
from ledgerkit.schemas import PURCHASES
from ledgerkit.sources.tables import read_purchases


def test_scores_of_ties_and_missing_times(spark):
    day = datetime(2026, 3, 1, tzinfo=UTC)
    rows = [(k, k, None, 1, None if k < 3 else day, day) for k in range(10)] + [(99, None, None, 1, day, day), (98, 9, None, 1, day, day)]
    found = {r.cust_id: r[3:] for r in campaigns.customer_rfm(spark.createDataFrame(rows, PURCHASES)).collect()}
    assert len(found) == 10
    assert found[0] == (0, 1, 1, 1)  # no purchase time and no amount
    assert found[5] == (0, 2, 1, 1)  # three of ten customers have a smaller time
    assert found[9] == (0, 2, 5, 1)  # nine of ten bought less often
    assert campaigns.customer_rfm(spark.createDataFrame([], PURCHASES)).count() == 0


def test_forecast_ignores_what_came_later(spark, scratch):
    purchases = read_purchases(spark, data_dir("sf0.01"))
    whole = {r.cust_id: r for r in campaigns.return_forecast(purchases, f"{scratch}/whole").collect()}
    begin = F.lit(datetime(2026, 6, 1, tzinfo=UTC))
    late = (F.col("txn_ts") >= begin) | (F.col("ingested_at") >= begin)
    fewer = purchases.where(~late | (F.col("cust_id") % 2 == 0))
    half = {r.cust_id: r for r in campaigns.return_forecast(fewer, f"{scratch}/half").collect()}
    assert whole.keys() == half.keys()
    assert all(abs(whole[c].p_buys - half[c].p_buys) < 1e-6 for c in whole)
    assert not any(r.buys for c, r in half.items() if c % 2)
    again = {r.cust_id: r for r in campaigns.return_forecast(purchases, f"{scratch}/whole").collect()}
    assert again == whole
    errors = spark.read.parquet(f"{scratch}/whole/errors").collect()
    assert len(errors) == 2 and all(e.error < 0.9 * e.error_of_equal_chances for e in errors)


def test_forecast_without_an_earlier_month(spark, scratch):
    day = datetime(2026, 3, 1, tzinfo=UTC)
    before = datetime(2026, 2, 27, tzinfo=UTC)
    rows = [(1, 7, None, 1, before, before), (2, 7, None, 1, day, day), (3, 8, None, 1, before, before), (4, 9, None, 1, day, day)]
    found = campaigns.return_forecast(spark.createDataFrame(rows, PURCHASES), f"{scratch}/new").collect()
    assert sorted(tuple(r) for r in found) == [(7, 0.5, True), (8, 0.5, False)]
    assert campaigns.return_forecast(spark.createDataFrame([], PURCHASES), f"{scratch}/none").count() == 0
