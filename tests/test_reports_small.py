"""Reports on small hand-built tables, including the cases the generated tables rarely reach."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from ledgerkit.operators import quality, reports, versions
from ledgerkit.schemas import CUSTOMERS, PURCHASES

T0 = datetime(2026, 1, 1, 12, 0, 0)


def customers_df(spark, rows):
    full = [(c, n, a, cc, D(s) if s is not None else None, f, ln) for c, n, a, cc, s, f, ln in rows]
    return spark.createDataFrame(full, CUSTOMERS)


def purchases_df(spark, rows):
    full = []
    for i, r in enumerate(rows):
        txn, cust, total, items = r[:4]
        arrived = r[4] if len(r) > 4 else T0
        full.append((txn, cust, D(total) if total is not None else None, items, T0, arrived))
    return spark.createDataFrame(full, PURCHASES)


@pytest.fixture
def shop(spark):
    # made-up customers and purchases for the test
    cust = customers_df(spark, [
        (1, "Ada", 34, 2, "5200.50", "c_01.csv", 1),
        (2, "Bo", 51, 6, "800.00", "c_01.csv", 2),
        (3, "Cy", 27, 1, "9100.25", "c_01.csv", 3),
        (4, "Di", 45, 7, "3000.00", "c_01.csv", 4),
        (10, "Ed", 62, 2, "4100.75", "c_01.csv", 5),
    ])
    txn = purchases_df(spark, [
        (1, 1, "50.25", 5), (2, 1, "100.50", 3), (3, 2, "500.00", 12),
        (4, 3, "1200.00", 1), (5, 3, "1500.00", 7), (6, 10, "900.00", 10),
    ])
    return cust, txn


def nulls_last(row):
    return tuple((v is None, v) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=nulls_last)


def test_country_range_keeps_both_ends(shop):
    cust, _ = shop
    assert rows(reports.customers_in_country_range(cust), "cust_id", "one") == [(1, 1), (2, 1), (10, 1)]


def test_customer_totals(shop):
    _, txn = shop
    got = rows(reports.customer_totals(txn), "cust_id", "num_txns", "total_sum")
    assert got == [(1, 2, D("150.75")), (2, 1, D("500.00")), (3, 2, D("2700.00")), (10, 1, D("900.00"))]


def test_customer_summary_includes_inactive_and_cap(shop):
    cust, txn = shop
    got = rows(reports.customer_summary(cust, txn), "cust_id", "num_txns", "total_sum", "min_items")
    assert got == [(1, 2, D("150.75"), 3), (2, 1, D("500.00"), 12), (3, 2, D("2700.00"), 1),
                   (4, 0, D("0.00"), None), (10, 1, D("900.00"), 10)]
    capped = rows(reports.customer_summary_capped(cust, txn), "cust_id", "min_items")
    assert capped == [(1, 3), (2, 10), (3, 1), (4, 10), (10, 10)]


def test_country_summary_and_bounds(shop):
    cust, txn = shop
    got = rows(reports.country_summary(cust, txn), "country_code", "num_customers", "min_total", "max_total")
    assert got == [(1, 1, D("1200.00"), D("1500.00")), (2, 2, D("50.25"), D("900.00")), (6, 1, D("500.00"), D("500.00"))]
    bounded = rows(reports.country_summary_bounded(cust, txn), "country_code", "min_total", "max_total")
    assert bounded[0] == (1, D("1000.00"), D("1500.00"))


def test_true_maximum_whatever_the_order(spark):
    # totals arriving as 900, 500, 100 keep 900 as the maximum
    cust = customers_df(spark, [(1, "A", 1, 3, "1.00", "f", 1)])
    txn = purchases_df(spark, [(1, 1, "900", 1), (2, 1, "500", 1), (3, 1, "100", 1)])
    assert rows(reports.country_summary(cust, txn), "min_total", "max_total") == [(D("100.00"), D("900.00"))]
    only_negative = purchases_df(spark, [(1, 1, "-5", 1)])
    assert rows(reports.country_summary(cust, only_negative), "min_total", "max_total") == [(D("-5.00"), D("-5.00"))]
    assert rows(reports.country_summary_bounded(cust, only_negative), "min_total", "max_total") == [(D("-5.00"), D("0.00"))]


def test_exact_decimal_sums(spark):
    txn = purchases_df(spark, [(1, 1, "16777216", 1), (2, 1, "1", 1), (3, 1, "1", 1)])
    assert rows(reports.customer_totals(txn), "total_sum") == [(D("16777218.00"),)]


def test_repeated_customer_takes_last_country_and_first_name(spark):
    cust = customers_df(spark, [
        (1, "Ada", 34, 2, "5200.50", "c_01.csv", 1),
        (1, "Zed", 40, 6, "1.00", "c_02.csv", 1),
        (2, None, 20, None, None, "c_01.csv", 2),
    ])
    txn = purchases_df(spark, [(1, 1, "10", 1), (2, 2, "20", 2), (3, 9, "30", 3), (4, None, "40", 4)])
    summary = rows(reports.customer_summary(cust, txn), "cust_id", "name", "num_txns")
    assert summary == [(1, "Ada", 1), (2, None, 1)]
    country = rows(reports.country_summary(cust, txn), "country_code", "num_customers")
    assert country == [(6, 1), (None, 1)]
    joined = quality.purchases_with_country(cust, txn)
    assert joined.count() == 4
    assert rows(joined, "txn_id", "country_code", "known") == [
        (1, 6, True), (2, None, True), (3, None, False), (4, None, False)]
    assert rows(quality.orphan_purchases(cust, txn), "txn_id") == [(3,)]
    latest = rows(versions.customer_latest(cust), "cust_id", "name")
    assert latest == [(1, "Zed"), (2, None)]


def test_unknown_customers_side_output(spark):
    cust = customers_df(spark, [(1, "A", 1, 3, "1.00", "f", 1)])
    txn = purchases_df(spark, [(1, 1, "10", 1), (2, 99, "10", 1), (3, 99, "5", 1)])
    summary, unknown = reports.customer_summary_with_unknown(cust, txn)
    assert rows(unknown, "cust_id", "num_txns") == [(99, 2)]
    assert rows(summary, "cust_id", "num_txns") == [(1, 1)]


def test_string_keys_compare_as_text(spark):
    df = spark.createDataFrame([("7", D("1.00"), 1), ("07", D("2.00"), 1)], "cust_id string, total decimal(18,2), num_items int")
    assert len(reports.customer_totals(df).collect()) == 2


def test_top_customers_ties_and_nulls(spark):
    cust = customers_df(spark, [(i, f"c{i}", 1, 1, "1.00", "f", i) for i in range(1, 14)])
    txn = purchases_df(spark, [(i, i, "100" if i < 4 else str(i), 1) for i in range(1, 13)] + [(50, 13, None, 1)])
    top = reports.top_customers_per_country(cust, txn).orderBy("rank").collect()
    assert [r.cust_id for r in top] == [1, 2, 3, 12, 11, 10, 9, 8, 7, 6]
    assert [r.rank for r in top] == list(range(1, 11))


def test_activity_and_inactive(shop):
    cust, txn = shop
    assert rows(reports.inactive_customers(cust, txn), "cust_id", "name") == [(4, "Di")]
    act = {r.country_code: (r.customers, r.active, r.inactive) for r in reports.country_activity(cust, txn).collect()}
    assert act == {1: (1, 1, 0), 2: (2, 2, 0), 6: (1, 1, 0), 7: (1, 0, 1)}


def test_repeated_ids_and_duplicate_deliveries(spark):
    cust = customers_df(spark, [
        (1, "Ada", 3, 2, "1.00", "a", 1), (1, "Ada", 3, 2, "1.00", "a", 1),
        (2, "Bo", None, 2, "1.00", "a", 2), (2, "Bo", None, 2, "1.00", "b", 1),
        (3, "Cy", 1, 1, "1.00", "a", 3), (3, "CY", 1, 1, "1.00", "b", 2),
    ])
    got = rows(quality.repeated_customer_ids(cust), "cust_id", "rows", "versions", "changed")
    assert got == [(1, 2, 1, False), (2, 2, 2, False), (3, 2, 2, True)]
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    txn = purchases_df(spark, [(1, 5, "10", 1, t1), (1, 5, "10", 1, t1), (2, 5, "10", 1, t1), (2, 5, "11", 1, t2)])
    assert rows(quality.duplicate_purchases(txn), "txn_id", "rows", "deliveries", "versions") == [(1, 2, 1, 1), (2, 2, 2, 2)]
    latest = rows(versions.purchase_latest(txn), "txn_id", "total")
    assert latest == [(1, D("10.00")), (2, D("11.00"))]


def test_unusable_and_tagged_union(spark):
    txn = purchases_df(spark, [(1, None, None, 1), (2, 5, "1", None), (3, 5, "1", 1)])
    assert rows(quality.unusable_purchases(txn), "txn_id", "missing") == [(1, "cust_id,total"), (2, "num_items")]
    cust = customers_df(spark, [(5, "A", 1, 1, "2.00", "f", 1)])
    tagged = quality.tagged_union(cust, txn)
    assert tagged.count() == 4
    assert rows(quality.select_source(tagged, "customer"), "cust_id", "name") == [(5, "A")]


def test_unknown_customers_can_fail_the_job(spark):
    cust = customers_df(spark, [(1, "A", 1, 3, "1.00", "f", 1)])
    txn = purchases_df(spark, [(1, 1, "10", 1), (2, 99, "10", 1), (3, None, "1", 1)])
    with pytest.raises(Exception, match="unknown customer 99"):
        reports.customer_summary(cust, txn, on_orphan="error").collect()
    with pytest.raises(Exception, match="unknown customer 99"):
        reports.country_summary(cust, txn, on_orphan="error").collect()
    fine = purchases_df(spark, [(1, 1, "10", 1), (3, None, "1", 1)])
    assert rows(reports.country_summary(cust, fine, on_orphan="error"), "country_code", "num_customers") == [(3, 1)]
