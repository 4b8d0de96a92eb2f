"""Jobs over the customer, purchase, point and seed tables of a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns the result DataFrame unexecuted
(except k-means, whose passes run while the function runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.text import utc_day
from ledgerkit.operators import campaigns, density, facts, history
from ledgerkit.operators import kmeans as km
from ledgerkit.operators import mixture, model_choice, quality, reports, same_person, versions
from ledgerkit.sources.report_text import write_center_file
from ledgerkit.sources.tables import read_customers, read_embeddings, read_if_written, read_points, read_purchases, read_seeds
from ledgerkit.session import work_dir


def _cp(spark: SparkSession, data_dir: str):
    return read_customers(spark, data_dir), read_purchases(spark, data_dir)


def run_customers_in_country_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customers_in_country_range(read_customers(spark, data_dir))


def run_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_totals(read_purchases(spark, data_dir))


def run_customer_summary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The customer summary; purchases of unknown customers (ids and counts) are written as a side output."""
    summary, unknown = reports.customer_summary_with_unknown(*_cp(spark, data_dir), store=True)
    unknown.write.parquet(folder or work_dir(spark, "unknown_customers"))
    return summary


def run_customer_summary_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_summary_capped(*_cp(spark, data_dir))


def run_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_summary(*_cp(spark, data_dir))


def run_country_summary_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_summary_bounded(*_cp(spark, data_dir))


def run_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inactive_customers(*_cp(spark, data_dir))


def run_country_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_activity(*_cp(spark, data_dir))


def run_top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_per_country(*_cp(spark, data_dir))


def run_country_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_customer_totals(*_cp(spark, data_dir))


def run_country_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_range_totals(*_cp(spark, data_dir))


def run_customer_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.customer_latest(read_customers(spark, data_dir))


def run_customer_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.customer_earliest(read_customers(spark, data_dir))


def run_purchase_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.purchase_latest(read_purchases(spark, data_dir))


def run_purchases_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.purchases_with_country(*_cp(spark, data_dir))


def run_orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_purchases(*_cp(spark, data_dir))


def run_repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_customer_ids(read_customers(spark, data_dir))


def run_duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_purchases(read_purchases(spark, data_dir))


def run_unusable_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unusable_purchases(read_purchases(spark, data_dir))


def run_tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tagged_union(*_cp(spark, data_dir))


# ---------------------------------------------------------------- clustering


def _seeded_points(spark: SparkSession, data_dir: str, keep: bool = False):
    seeds = km.collect_centers(read_seeds(spark, data_dir))
    coords = km.point_coords(read_points(spark, data_dir), km.dimension(seeds))
    if keep:
        coords = km.materialize(coords)
    return seeds, coords


def run_invalid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = km.collect_centers(read_seeds(spark, data_dir))
    return km.invalid_points(read_points(spark, data_dir), km.dimension(seeds))


def run_kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, coords = _seeded_points(spark, data_dir)
    return km.assign(coords, seeds).select("point_id", "cluster_id", "dist2")


def run_kmeans_assign_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, coords = _seeded_points(spark, data_dir)
    out = km.assign(coords, seeds, folded=True, distance_cap=km.FOLDED_DISTANCE_CAP)
    return out.select("point_id", "cluster_id", "dist2")


def run_kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, coords = _seeded_points(spark, data_dir)
    return km.kmeans_step(coords, seeds)


def run_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, coords = _seeded_points(spark, data_dir)
    return km.cluster_stats(coords, seeds)


def run_center_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, coords = _seeded_points(spark, data_dir)
    return km.center_shift(coords, read_seeds(spark, data_dir), seeds)


def run_kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, coords = _seeded_points(spark, data_dir)
    return km.kmeans_cost(coords, seeds)


def run_kmeans_fit(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit from the seeds, saving every pass (a rerun on the same folder resumes).

    The points that cannot be clustered are written as a side output.
    """
    seeds, coords = _seeded_points(spark, data_dir, keep=True)
    root = folder or work_dir(spark, "kmeans_fit")
    km.invalid_points(read_points(spark, data_dir), km.dimension(seeds)).write.mode("ignore").parquet(
        f"{root}/invalid_points")
    result = km.fit(coords, seeds, state_dir=f"{root}/passes")
    return result.frame(spark)


def run_kmeans_fit_original(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, coords = _seeded_points(spark, data_dir, keep=True)
    result = km.fit(coords, seeds, folded=True, distance_cap=km.FOLDED_DISTANCE_CAP)
    return result.frame(spark)


def run_kmeans_fit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, coords = _seeded_points(spark, data_dir, keep=True)
    return km.fit(coords, seeds).cost_frame(spark)


def run_kmeans_predict(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit from the seeds, save the model as a table, then label points from the saved model.

    A model that an earlier run saved in ``folder`` is used as it is.
    """
    seeds, coords = _seeded_points(spark, data_dir, keep=True)
    model_path = folder or work_dir(spark, "kmeans_model")
    if read_if_written(spark, model_path) is None:
        km.centers_frame(spark, km.fit(coords, seeds).centers).write.parquet(model_path)
    model = km.collect_centers(spark.read.parquet(model_path))
    return km.assign(coords, model).select("point_id", "cluster_id", "dist2")


def run_kmeans_fit_minibatch(spark: SparkSession, data_dir: str, batches: int = 10) -> DataFrame:
    """Mini-batch k-means from the seeds: points are split once into batches, one batch per pass."""
    seeds, coords = _seeded_points(spark, data_dir)
    return km.fit_minibatch(km.batched_points(coords, batches), seeds, batches=batches).frame(spark)


def run_kmeans_random_init(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten clusters from centers picked among the two-dimensional points with k-means||."""
    coords = km.materialize(km.point_coords(read_points(spark, data_dir), 2))
    start = km.kmeans_parallel_init(coords, k, 2)
    return km.fit(coords, start, max_iter=20).frame(spark)


def wide_points(embeddings: DataFrame, dim: int = 64) -> DataFrame:
    """Embedding rows as clustering points (``point_id``, ``features`` as doubles)."""
    return embeddings.select(
        F.col("vec_id").alias("point_id"), F.col("embedding").cast("array<double>").alias("features")
    )


def run_kmeans_fit_wide(spark: SparkSession, data_dir: str, dim: int = 64, k: int = 10) -> DataFrame:
    """k-means on 64-dimensional embeddings, seeded by the ten valid vectors with the smallest ids."""
    coords = km.materialize(km.point_coords(wide_points(read_embeddings(spark, data_dir), dim), dim))
    first = coords.orderBy("point_id").limit(k).collect()
    xs = km.coord_names(dim)
    seeds = [(i + 1, [float(r[x]) for x in xs]) for i, r in enumerate(first)]
    return km.fit(coords, seeds).frame(spark)


def run_customer_segments(spark: SparkSession, data_dir: str, k: int = 10, passes: int = 6) -> DataFrame:
    """Ten segments of buying customers by k-means over (purchase count, purchase total)."""
    customers, purchases = _cp(spark, data_dir)
    known = customers.select("cust_id").distinct()
    stats = reports.per_customer_purchases(purchases.where(F.col("cust_id").isNotNull()))
    feats = stats.join(known, "cust_id", "inner").select(
        F.col("cust_id").alias("point_id"),
        F.col("num_txns").cast("double").alias("x0"),
        F.coalesce(F.col("total_sum"), F.lit(0)).cast("double").alias("x1"),
    )
    feats = km.materialize(feats)
    first = feats.orderBy("point_id").limit(k).collect()
    seeds = [(i + 1, [float(r["x0"]), float(r["x1"])]) for i, r in enumerate(first)]
    result = km.fit(feats, seeds, max_iter=passes, tol=None)
    last = result.last_pass_centers or seeds
    return km.assign(feats, last).select(F.col("point_id").alias("cust_id"), F.col("cluster_id").alias("segment"))


# ---------------------------------------------------------------- sketches


def run_approx_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerkit.operators import approx

    return approx.approx_country_customers(*_cp(spark, data_dir))


def run_approx_country_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerkit.operators import approx

    return approx.approx_country_total_quantiles(*_cp(spark, data_dir))


def run_approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerkit.operators import approx

    return approx.approx_heavy_customers(read_purchases(spark, data_dir))


# ---------------------------------------------------------------- merges


def run_customer_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Upsert every customer extract row into a customer table keyed by id."""
    from ledgerkit.operators.merge import merge_latest
    from ledgerkit.schemas import CUSTOMER_LOAD_ORDER

    return merge_latest(folder or work_dir(spark, "customer_table"), read_customers(spark, data_dir), ["cust_id"],
                        CUSTOMER_LOAD_ORDER)


def run_purchase_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Upsert every purchase delivery into a purchase table keyed by purchase id."""
    from ledgerkit.operators.merge import merge_latest

    return merge_latest(folder or work_dir(spark, "purchase_table"), read_purchases(spark, data_dir), ["txn_id"],
                        ["ingested_at"])


def run_customer_totals_incremental(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Daily purchase batches (by UTC arrival date) merged into a stored totals table, each day its own batch."""
    from ledgerkit.operators.merge import add_purchase_batches

    purchases = read_purchases(spark, data_dir).withColumn("batch", utc_day("ingested_at").cast("string"))
    return add_purchase_batches(folder or work_dir(spark, "customer_totals"), purchases)


def run_country_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_monthly_totals(*_cp(spark, data_dir))


def run_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit from the seeds, then profile the final clusters over every valid point."""
    seeds, coords = _seeded_points(spark, data_dir, keep=True)
    return km.cluster_profile(coords, km.fit(coords, seeds).centers)


def run_purchase_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.purchase_corrections(read_purchases(spark, data_dir))


def run_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_versions(read_customers(spark, data_dir))


def run_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_retention(read_purchases(spark, data_dir))


def run_purchase_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.purchase_arrival_delay(*_cp(spark, data_dir))


def run_country_summary_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One country summary per month of arrivals; reports and state go below ``folder``, where a later run continues."""
    root = folder or work_dir(spark, "country_summaries")
    return history.country_summary_history(*_cp(spark, data_dir), f"{root}/reports", f"{root}/state")


def run_kmeans_choose_k(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Score k-means for every number of clusters; the best fit's centers are written as a center file."""
    seeds, coords = _seeded_points(spark, data_dir, keep=True)
    scores, centers = model_choice.choose_k(coords, seeds)
    if centers is not None:
        write_center_file(km.centers_frame(spark, centers), folder or work_dir(spark, "best_centers"), mode="ignore")
    return scores


def run_purchase_facts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the purchase fact table and its customer versions below ``folder`` up to date."""
    return facts.update_purchase_facts(*_cp(spark, data_dir), folder or work_dir(spark, "purchase_facts"))


def run_point_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of the two-dimensional points."""
    return density.density_clusters(km.materialize(km.point_coords(read_points(spark, data_dir), 2)))


def run_soft_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping clusters of the points: weight, center and covariance of each, fitted from the seeds."""
    seeds, coords = _seeded_points(spark, data_dir, keep=True)
    model, history = mixture.fit_mixture(coords, seeds)
    return model.frame(spark, history[-1] if history else 0.0)


def run_same_person_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customer ids that probably stand for one person."""
    return same_person.same_person_customers(read_customers(spark, data_dir))


def run_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying customer scored by how recently, how often and for how much they buy."""
    return campaigns.customer_rfm(read_purchases(spark, data_dir))


def run_customer_return_forecast(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Who buys in the latest month, forecast from what was known before it; the model and its error go below ``folder``."""
    return campaigns.return_forecast(read_purchases(spark, data_dir), folder or work_dir(spark, "return_forecast"))
