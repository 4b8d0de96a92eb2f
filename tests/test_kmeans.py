"""k-means: worked examples, the legacy assignment rule, brute force on the tables, laws."""

import numpy as np
import pytest

from comparing import data_dir, duck
from ledgerkit.operators import kmeans as km
from ledgerkit.plans import reports as jobs
from ledgerkit.schemas import POINTS


def coords(spark, pts, dim=2):
    df = spark.createDataFrame([(i + 1, [float(v) for v in p]) for i, p in enumerate(pts)], POINTS)
    return km.point_coords(df, dim)


def test_worked_example_tie_and_vanished_cluster(spark):
    pts = coords(spark, [(0, 0), (1, 1), (5, 5), (9, 9), (11, 11)])
    seeds = [(1, [0.0, 0.0]), (2, [100.0, 100.0]), (3, [10.0, 10.0])]
    labels = {r.point_id: r.cluster_id for r in km.assign(pts, seeds).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 3, 5: 3}
    result = km.fit(pts, seeds)
    assert result.centers == [(1, [2.0, 2.0]), (3, [10.0, 10.0])]
    assert result.iterations == 2 and result.converged
    assert result.counts == {1: 3, 3: 2}
    shift = {r.cluster_id: (r.shift, r.vanished) for r in km.center_shift(pts, km.centers_frame(spark, seeds), seeds).collect()}
    assert shift[2] == (None, True)
    assert shift[1][0] == pytest.approx(np.sqrt(8))


def test_folded_distance_and_cap(spark):
    seeds = [(1, [0.0, 0.0]), (2, [10.0, 10.0])]
    pts = coords(spark, [(-9, -9)])
    assert km.assign(pts, seeds).first().cluster_id == 1
    assert km.assign(pts, seeds, folded=True).first().cluster_id == 2
    far = coords(spark, [(50000, 0)])
    seeds2 = [(1, [0.0, 0.0]), (2, [30000.0, 0.0])]
    assert km.assign(far, seeds2).first().cluster_id == 2
    capped = km.assign(far, seeds2, folded=True, distance_cap=km.FOLDED_DISTANCE_CAP).first()
    assert capped.cluster_id == 1 and capped.dist2 == pytest.approx(50000.0 ** 2)
    # without cluster 1 the far point goes to the lowest remaining id
    seeds3 = [(2, [0.0, 0.0]), (3, [30000.0, 0.0])]
    assert km.assign(far, seeds3, folded=True, distance_cap=km.FOLDED_DISTANCE_CAP).first().cluster_id == 2


def test_invalid_vectors_are_set_aside(spark):
    df = spark.createDataFrame(
        [(1, None), (2, [1.0]), (3, [1.0, float("nan")]), (4, [1.0, None]), (5, [1.0, float("inf")]),
         (6, [1.0, 2.0]), (6, [1.0, 2.0]), (7, [1.0, 2.0, 3.0])], POINTS)
    reasons = {r.point_id: r.reason for r in km.invalid_points(df, 2).collect()}
    assert reasons == {1: "null", 2: "dimension", 3: "value", 4: "value", 5: "value", 7: "dimension"}
    assert [r.point_id for r in km.point_coords(df, 2).collect()] == [6]


def test_centers_must_be_finite_and_equal_length(spark):
    bad = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "cluster_id int, center array<double>")
    with pytest.raises(ValueError):
        km.collect_centers(bad)


def brute_lloyd(X, seeds, max_iter=6, tol=1e-9):
    ids = [s[0] for s in seeds]
    C = np.array([s[1] for s in seeds], float)
    costs = []
    for it in range(1, max_iter + 1):
        D = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2)
        lab = D.argmin(1)
        costs.append(D.min(1).sum())
        keep = [j for j in range(len(ids)) if (lab == j).any()]
        newC = np.array([X[lab == j].mean(0) for j in keep])
        vanished = len(keep) < len(ids)
        conv = (not vanished) and np.all(np.abs(newC - C) <= tol * np.maximum(1, np.abs(C)))
        ids, C = [ids[j] for j in keep], newC
        if conv:
            break
    return ids, C, it, bool(conv), costs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fit_matches_brute_force(spark, folder):
    path = data_dir(folder)
    rows = duck(path).execute(
        "SELECT DISTINCT ON (point_id) features FROM points WHERE features IS NOT NULL AND len(features) = 2 "
        "AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))").fetchall()
    X = np.array([r[0] for r in rows])
    seeds = duck(path).execute("SELECT cluster_id, center FROM seeds ORDER BY 1").fetchall()
    ids, C, iters, conv, costs = brute_lloyd(X, seeds)
    got = jobs.run_kmeans_fit(spark, path).orderBy("cluster_id").collect()
    assert [r.cluster_id for r in got] == ids
    assert np.allclose([r.center for r in got], C, rtol=1e-9)
    assert {r.iterations for r in got} == {iters} and {r.converged for r in got} == {conv}
    history = jobs.run_kmeans_fit_cost(spark, path).orderBy("pass").collect()
    assert np.allclose([r.cost for r in history], costs, rtol=1e-9)
    assert all(b.cost <= a.cost * (1 + 1e-12) for a, b in zip(history, history[1:]))


def test_resume_continues_after_last_saved_pass(spark, scratch):
    path = data_dir("sf0.001")
    seeds = km.collect_centers(spark.read.parquet(f"{path}/seeds.parquet"))
    pts = km.point_coords(spark.read.parquet(f"{path}/points.parquet"), 2)
    state = f"{scratch}/passes"
    first = km.fit(pts, seeds, max_iter=2, state_dir=state)
    resumed = km.fit(pts, seeds, max_iter=6, state_dir=state)
    straight = km.fit(pts, seeds, max_iter=6)
    assert first.iterations == 2
    assert resumed.iterations == straight.iterations
    assert np.allclose([c for _, c in resumed.centers], [c for _, c in straight.centers])
    assert [h[0] for h in resumed.history] == list(range(1, straight.iterations + 1))


def test_saved_passes_are_not_run_again(spark, scratch):
    points = spark.createDataFrame([(k, [float(k % 10), 0.0]) for k in range(50)], "point_id long, features array<double>")
    pts, seeds, state = km.point_coords(points, 2), [(1, [0.0, 0.0]), (2, [9.0, 0.0])], f"{scratch}/passes"
    km.fit(pts, seeds, max_iter=1, state_dir=state)
    # Move the saved centers: a fit that resumes starts from them, one that starts afresh does not.
    saved = spark.read.parquet(f"{state}/pass_0001").collect()
    moved = [r.asDict() | {"center": [100.0 * r.cluster_id, 0.0]} for r in saved]
    spark.createDataFrame(moved, km.STATE_SCHEMA).write.mode("overwrite").parquet(f"{state}/pass_0001")
    resumed = km.fit(pts, seeds, max_iter=2, state_dir=state)
    assert resumed.iterations == 2 and [cid for cid, _ in resumed.centers] == [1]
    again = km.fit(pts, seeds, max_iter=2, state_dir=state)
    assert (again.centers, again.counts, again.history) == (resumed.centers, resumed.counts, resumed.history)


def test_cluster_stats_merge_over_parts(spark):
    path = data_dir("sf0.01")
    seeds = km.collect_centers(spark.read.parquet(f"{path}/seeds.parquet"))
    pts = km.point_coords(spark.read.parquet(f"{path}/points.parquet"), 2)
    whole = {r.cluster_id: (r.n, r.coord_sums) for r in km.cluster_stats(pts, seeds).collect()}
    parts = [pts.where(pts.point_id % 2 == k) for k in (0, 1)]
    merged = {}
    for part in parts:
        for r in km.cluster_stats(part, seeds).collect():
            n, s = merged.get(r.cluster_id, (0, [0.0, 0.0]))
            merged[r.cluster_id] = (n + r.n, [a + b for a, b in zip(s, r.coord_sums)])
    assert set(merged) == set(whole)
    for cid in whole:
        assert merged[cid][0] == whole[cid][0]
        assert np.allclose(merged[cid][1], whole[cid][1])
    step = {r.cluster_id: r.center for r in km.kmeans_step(pts, seeds).collect()}
    for cid, (n, s) in whole.items():
        assert np.allclose(np.array(s) / n, step[cid])


def test_wide_fit_matches_brute_force(spark):
    path = data_dir("sf0.001")
    rows = duck(path).execute(
        "SELECT embedding FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64 "
        "AND list_bool_and(list_transform(embedding, lambda v: v IS NOT NULL AND isfinite(v))) ORDER BY vec_id"
    ).fetchall()
    X = np.array([r[0] for r in rows], float)
    ids, C, iters, conv, _ = brute_lloyd(X, [(i + 1, X[i]) for i in range(10)])
    got = jobs.run_kmeans_fit_wide(spark, path).orderBy("cluster_id").collect()
    assert [r.cluster_id for r in got] == ids
    assert np.allclose([r.center for r in got], C, rtol=1e-9)
    assert got[0].iterations == iters


def test_customer_segments_brute_force(spark):
    path = data_dir("sf0.001")
    feats = duck(path).execute(
        "SELECT p.cust_id, count(*), coalesce(sum(total), 0) FROM purchases p "
        "WHERE cust_id IN (SELECT cust_id FROM customers) GROUP BY p.cust_id ORDER BY p.cust_id").fetchall()
    X = np.array([[f[1], float(f[2])] for f in feats])
    C = X[:10].copy()
    ids = list(range(1, 11))
    for _ in range(6):
        lab = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2).argmin(1)
        labels = [ids[j] for j in lab]
        keep = [j for j in range(len(ids)) if (lab == j).any()]
        C = np.array([X[lab == j].mean(0) for j in keep])
        ids = [ids[j] for j in keep]
    got = {r.cust_id: r.segment for r in jobs.run_customer_segments(spark, path).collect()}
    assert got == {f[0]: s for f, s in zip(feats, labels)}


def test_random_init_and_minibatch_lower_the_cost(spark):
    path = data_dir("sf0.01")
    seeds = km.collect_centers(spark.read.parquet(f"{path}/seeds.parquet"))
    pts = km.point_coords(spark.read.parquet(f"{path}/points.parquet"), 2)
    seed_cost = km.kmeans_cost(pts, seeds).first().cost
    mini = km.fit_minibatch(km.batched_points(pts, 5), seeds, batches=5, max_iter=10)
    assert km.kmeans_cost(pts, mini.centers).first().cost < seed_cost
    assert sum(mini.counts.values()) == 2 * pts.count()
    start = km.kmeans_parallel_init(pts, 10, 2)
    assert len(start) == 10
    fitted = km.fit(pts, start, max_iter=20)
    assert km.kmeans_cost(pts, fitted.centers).first().cost < seed_cost


def test_a_saved_model_is_used_again(spark, scratch):
    path = data_dir("sf0.001")
    first = sorted(jobs.run_kmeans_predict(spark, path, f"{scratch}/model").collect())
    assert sorted(jobs.run_kmeans_predict(spark, path, f"{scratch}/model").collect()) == first
