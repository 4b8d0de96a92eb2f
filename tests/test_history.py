"""Monthly runs that continue, and the choice of the number of clusters."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import canon, data_dir, duck
from ledgerkit.operators import history
from ledgerkit.operators import kmeans as km
from ledgerkit.operators import model_choice
from ledgerkit.plans import reports as jobs
from ledgerkit.schemas import POINTS


@pytest.mark.parametrize("stop", [datetime(2026, 4, 1, tzinfo=UTC), datetime(2026, 4, 17, 5, tzinfo=UTC)])
def test_monthly_runs_continue_from_their_state(spark, scratch, stop):
    path = data_dir("sf0.001")
    customers, purchases = spark.read.parquet(f"{path}/customers.parquet"), spark.read.parquet(f"{path}/purchases.parquet")
    folders = f"{scratch}/reports", f"{scratch}/state"
    first = canon(history.country_summary_history(customers, purchases.where(F.col("ingested_at") < stop), *folders).collect())
    both = canon(history.country_summary_history(customers, purchases, *folders).collect())
    assert both == canon(duck(path).execute(history.COUNTRY_SUMMARY_HISTORY_SQL).fetchall())
    months = sorted({str(r[0]) for r in first})
    closed = [r for r in first if str(r[0]) < "2026-04"]
    assert len(months) > 2 and closed == [r for r in both if str(r[0]) < "2026-04"]
    again = history.country_summary_history(customers, purchases, *folders)
    assert canon(again.collect()) == both


@pytest.mark.parametrize("share", [0.3, 0.6])
def test_monthly_summaries_continue_from_new_arrivals_alone(spark, scratch, share):
    path = data_dir("odd")
    customers, purchases = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("customers", "purchases"))
    cut = purchases.agg(F.percentile_approx("ingested_at", share)).first()[0]
    folders = f"{scratch}/reports", f"{scratch}/state"
    history.country_summary_history(customers, purchases.where(F.col("ingested_at") <= cut), *folders)
    got = history.country_summary_history(customers, purchases.where(F.col("ingested_at") > cut), *folders)
    assert canon(got.collect()) == canon(duck(path).execute(history.COUNTRY_SUMMARY_HISTORY_SQL).fetchall())


def brute_silhouette(X, label):
    scores = []
    for i, x in enumerate(X):
        d = ((X - x) ** 2).sum(1)
        own = label == label[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[label == other].mean() for other in set(label) - {label[i]})
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return float(np.mean(scores)) if len(set(label)) > 1 else None


def test_every_number_of_clusters_is_scored_as_by_brute_force(spark, scratch):
    path = data_dir("sf0.001")
    seeds = km.collect_centers(spark.read.parquet(f"{path}/seeds.parquet"))
    coords = km.materialize(km.point_coords(spark.read.parquet(f"{path}/points.parquet"), 2))
    X = np.array(coords.select("x0", "x1").collect())
    got = jobs.run_kmeans_choose_k(spark, path, f"{scratch}/centers").orderBy("k").collect()
    assert [r.k for r in got] == list(range(2, len(seeds) + 1))
    for r in got[::4]:
        fitted = km.fit(coords, seeds[: r.k])
        d = ((X[:, None] - np.array([c for _, c in fitted.centers])[None]) ** 2).sum(2)
        assert r.clusters == len(fitted.centers)
        assert r.cost == pytest.approx(d.min(1).sum(), rel=1e-9)
        assert r.silhouette == pytest.approx(brute_silhouette(X, d.argmin(1)), rel=1e-8)
    best = max(got, key=lambda r: (r.silhouette, -r.k))
    assert [r.k for r in got if r.best] == [best.k]
    assert spark.read.text(f"{scratch}/centers").count() == best.clusters


def test_few_points_have_no_silhouette_or_a_zero_one(spark):
    seeds = [(1, [0.0, 0.0]), (2, [10.0, 10.0])]

    def chosen(points):
        df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], POINTS)
        scores, centers = model_choice.choose_k(km.point_coords(df, 2), seeds)
        return [tuple(r) for r in scores.collect()], centers

    assert chosen([[1.0, 0.0], [0.0, 1.0]]) == ([(2, 1, 1.0, None, False)], None)
    assert chosen([[0.0, 0.0], [9.0, 9.0]]) == ([(2, 2, 0.0, 0.0, True)], [(1, [0.0, 0.0]), (2, [9.0, 9.0])])
    assert chosen([]) == ([(2, 2, 0.0, None, False)], None)
