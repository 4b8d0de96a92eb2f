"""Plan shape: filters reach the scan, no Python UDFs, measured broadcasts, salted hot keys, no point shuffle."""

from pyspark.sql import functions as F

from comparing import canon, data_dir
from ledgerkit.operators import kmeans as km
from ledgerkit.operators import lookup, quality, reports
from ledgerkit.plans import reports as jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_range_filter_is_pushed_into_the_scan(spark):
    df = jobs.run_customers_in_country_range(spark, data_dir("sf0.01"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(country_code), GreaterThanOrEqual(country_code,2), LessThanOrEqual(country_code,6)]" in text
    assert "ReadSchema: struct<cust_id:bigint,country_code:int>" in text


def test_reports_have_no_python_udfs(spark):
    for run in (jobs.run_customer_summary, jobs.run_country_summary, jobs.run_top_customers_per_country,
                jobs.run_kmeans_assign, jobs.run_purchases_with_country):
        text = plan(run(spark, data_dir("sf0.001")))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_assignment_does_not_shuffle_points(spark):
    path = data_dir("sf0.001")
    seeds = km.collect_centers(spark.read.parquet(f"{path}/seeds.parquet"))
    pts = km.point_coords(spark.read.parquet(f"{path}/points.parquet"), 2, dedup=False)
    assert "Exchange" not in plan(km.assign(pts, seeds))


def test_purchases_are_reduced_before_the_join(spark):
    text = plan(jobs.run_country_summary(spark, data_dir("sf0.001")))
    assert text.count("partial_") >= 2


def test_top_k_is_limited_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.run_top_customers_per_country(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_lookup_broadcasts_only_a_measured_side(spark):
    path = data_dir("sf0.01")
    customers = spark.read.parquet(f"{path}/customers.parquet")
    purchases = spark.read.parquet(f"{path}/purchases.parquet")
    small = quality.purchases_with_country(customers, purchases)
    assert "BroadcastHashJoin" in plan(small)
    salted = quality.purchases_with_country(customers, purchases, broadcast_bytes=0)
    text = plan(salted)
    assert "_salt" in text
    assert canon(salted.collect()) == canon(small.collect())


def test_hot_keys_are_found_and_bounded(spark):
    purchases = spark.read.parquet(f"{data_dir('sf0.01')}/purchases.parquet")
    hot = lookup.hot_keys(purchases, "cust_id", share=0.01)
    assert 7 in hot and len(hot) <= 100
    orphans_salted = quality.orphan_purchases(spark.read.parquet(f"{data_dir('sf0.01')}/customers.parquet"),
                                              purchases, broadcast_bytes=0)
    orphans = quality.orphan_purchases(spark.read.parquet(f"{data_dir('sf0.01')}/customers.parquet"), purchases)
    assert canon(orphans_salted.collect()) == canon(orphans.collect())


def test_results_do_not_depend_on_partitioning(spark):
    path = data_dir("sf0.001")
    customers = spark.read.parquet(f"{path}/customers.parquet")
    purchases = spark.read.parquet(f"{path}/purchases.parquet")
    base = canon(reports.customer_summary(customers, purchases).collect())
    shuffled = purchases.repartition(7, F.rand(3))
    assert canon(reports.customer_summary(customers.repartition(3), shuffled).collect()) == base
    totals = reports.customer_totals(purchases)
    assert totals.agg(F.sum("num_txns")).first()[0] == purchases.count()


def test_salted_join_spreads_a_hot_customer(spark):
    path = data_dir("sf0.01")
    customers = spark.read.parquet(f"{path}/customers.parquet")
    purchases = spark.read.parquet(f"{path}/purchases.parquet")
    keep = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                                 "spark.sql.adaptive.autoBroadcastJoinThreshold",
                                                 "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = quality.purchases_with_country(customers, purchases, broadcast_bytes=0)
        assert "SortMergeJoin" in plan(joined)
        spread = (joined.where(F.col("cust_id") == 7).select(F.spark_partition_id().alias("p"))
                  .distinct().count())
        assert spread > 1
        assert joined.count() == purchases.count()
    finally:
        for k, v in keep.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_a_stored_dimension_beyond_the_limit_is_not_broadcast(spark, scratch):
    spark.range(50).selectExpr("id as cust_id", "id * 2 as v").write.parquet(f"{scratch}/dim")
    joined = lookup.lookup(spark.range(100).selectExpr("id % 60 as cust_id"), spark.read.parquet(f"{scratch}/dim"), "cust_id", broadcast_bytes=0)
    assert "SortMergeJoin" in plan(joined) and "Broadcast" not in plan(joined)
    assert joined.count() == 100 and joined.where("v = cust_id * 2").count() == 90


def test_no_job_uses_cross_products_or_python_rows(spark):
    from oracle_cases import CASES

    from ledgerkit.plans import text_jobs

    others = [jobs.run_kmeans_assign_folded, jobs.run_kmeans_fit, jobs.run_kmeans_fit_original, jobs.run_kmeans_predict,
              jobs.run_customer_segments, jobs.run_cluster_profile, jobs.run_approx_country_customers,
              jobs.run_approx_country_total_quantiles, jobs.run_approx_heavy_customers, text_jobs.run_bad_lines,
              text_jobs.run_centers_text, text_jobs.run_kmeans_job]
    runs = [run for run, _ in CASES.values() if not run.__name__.startswith("run_stream")] + others
    for run in runs:
        text = plan(run(spark, data_dir("sf0.001")))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert banned not in text, (run.__name__, banned)


def test_hot_key_row_estimate_is_close(spark):
    purchases = spark.read.parquet(f"{data_dir('sf0.1')}/purchases.parquet")
    hot = lookup.hot_keys(purchases, "cust_id", share=0.01, sample_rows=50_000)
    actual = purchases.where(F.col("cust_id") == 7).count()
    assert set(hot) == {7}
    assert abs(hot[7] - actual) <= 0.1 * actual


def test_rows_with_a_null_key_spread_over_partitions(spark):
    facts = spark.range(4000).selectExpr("id", "if(id % 2 = 0, null, id % 50) as cust_id")
    dim = spark.range(50).selectExpr("id as cust_id", "id * 2 as v")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup.lookup(facts, dim, "cust_id", broadcast_bytes=0).withColumn("p", F.spark_partition_id())
        assert joined.count() == 4000 and joined.where("v is null").count() == 2000
        assert joined.where("cust_id is null").select("p").distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
