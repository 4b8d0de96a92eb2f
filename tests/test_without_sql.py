"""Queries whose result plain SQL cannot state: brute force, error bounds, complements, round trips."""

import os

import numpy as np
import pytest

from comparing import data_dir, duck
from ledgerkit.operators import kmeans as km
from ledgerkit.plans import reports as jobs
from ledgerkit.plans import text_jobs
from ledgerkit.sources import landing
from ledgerkit.sources.tables import read_raw_lines

LAST = ("last_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id "
        "ORDER BY src_file DESC, line_no DESC) AS rn FROM customers) WHERE rn = 1)")


def valid_points(folder):
    rows = duck(folder).execute(
        "SELECT DISTINCT ON (point_id) point_id, features FROM points WHERE features IS NOT NULL AND len(features) = 2 "
        "AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v))) ORDER BY point_id"
    ).fetchall()
    return [r[0] for r in rows], np.array([r[1] for r in rows])


def seeds_of(folder):
    return duck(folder).execute("SELECT cluster_id, center FROM seeds ORDER BY 1").fetchall()


def folded_labels(X, ids, C):
    D = ((np.abs(C)[None, :, :] - np.abs(X)[:, None, :]) ** 2).sum(2)
    lab = D.argmin(1)
    far = D.min(1) >= km.FOLDED_DISTANCE_CAP
    fallback = ids.index(1) if 1 in ids else 0
    lab[far] = fallback
    return lab, D[np.arange(len(X)), lab]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_folded_assignment_brute_force(spark, folder):
    path = data_dir(folder)
    pid, X = valid_points(path)
    seeds = seeds_of(path)
    ids = [s[0] for s in seeds]
    lab, d2 = folded_labels(X, ids, np.array([s[1] for s in seeds]))
    got = {r.point_id: (r.cluster_id, r.dist2) for r in jobs.run_kmeans_assign_folded(spark, path).collect()}
    assert set(got) == set(pid)
    for p, j, d in zip(pid, lab, d2):
        assert got[p][0] == ids[j] and got[p][1] == pytest.approx(d, rel=1e-12)


def test_original_rule_fit_brute_force(spark):
    path = data_dir("odd")
    _, X = valid_points(path)
    seeds = seeds_of(path)
    ids, C = [s[0] for s in seeds], np.array([s[1] for s in seeds], float)
    for it in range(1, 7):
        lab, _ = folded_labels(X, ids, C)
        keep = [j for j in range(len(ids)) if (lab == j).any()]
        new = np.array([X[lab == j].mean(0) for j in keep])
        conv = len(keep) == len(ids) and np.all(np.abs(new - C) <= 1e-9 * np.maximum(1, np.abs(C)))
        ids, C = [ids[j] for j in keep], new
        if conv:
            break
    got = jobs.run_kmeans_fit_original(spark, path).orderBy("cluster_id").collect()
    assert [r.cluster_id for r in got] == ids
    assert np.allclose([r.center for r in got], C, rtol=1e-9)


def test_predict_labels_with_the_fitted_model(spark):
    path = data_dir("sf0.01")
    fitted = km.collect_centers(jobs.run_kmeans_fit(spark, path))
    pid, X = valid_points(path)
    C = np.array([c for _, c in fitted])
    D = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2)
    got = {r.point_id: (r.cluster_id, r.dist2) for r in jobs.run_kmeans_predict(spark, path).collect()}
    for p, row in zip(pid, D):
        assert got[p][0] == fitted[int(row.argmin())][0] and got[p][1] == pytest.approx(row.min(), rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_estimates_within_bounds(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    exact = dict(con.execute(f"WITH {LAST} SELECT country_code, count(DISTINCT cust_id) FROM purchases "
                             "JOIN last_row USING (cust_id) GROUP BY 1").fetchall())
    est = {r.country_code: r.est_customers for r in jobs.run_approx_country_customers(spark, path).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert est[c] == n if n < 100 else abs(est[c] - n) <= 0.05 * n
    totals = {}
    for c, t in con.execute(f"WITH {LAST} SELECT country_code, total FROM purchases JOIN last_row USING (cust_id) "
                            "WHERE total IS NOT NULL").fetchall():
        totals.setdefault(c, []).append(t)
    for r in jobs.run_approx_country_total_quantiles(spark, path).collect():
        v = np.array(sorted(totals[r.country_code]), dtype=object)
        n = len(v)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            assert x in set(v)
            assert (v < x).sum() <= q * n + 0.01 * n and (v <= x).sum() >= q * n - 0.01 * n
    N = con.execute("SELECT count(cust_id) FROM purchases").fetchall()[0][0]
    counts = dict(con.execute("SELECT cust_id, count(*) FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1").fetchall())
    heavy = {r.cust_id: r.est_count for r in jobs.run_approx_heavy_customers(spark, path).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * N} <= set(heavy)
    assert not {c for c, n in counts.items() if n < 0.009 * N} & set(heavy)
    assert all(abs(heavy[c] - counts[c]) <= 0.001 * N for c in heavy)


def test_bad_lines_are_exactly_the_unparsed_ones(spark):
    path = data_dir("odd")
    lines = read_raw_lines(spark, path)
    bad = {(r.path, r.line_no): r.source for r in landing.bad_lines(lines).collect()}
    good = set()
    for scan in (landing.scan_customers, landing.scan_transactions, landing.scan_points):
        good |= {(r.path, r.line_no) for r in scan(lines).collect()}
    routed = {(r.path, r.line_no) for r in lines.collect()
              if any(m in r.path for m in ("Customers", "Transactions", "Points"))}
    assert set(bad) == routed - good
    assert set(bad.values()) <= {"customer", "transaction", "point"}


def test_kmeans_job_from_text_with_resume(spark, scratch):
    path = data_dir("sf0.01")
    lines = read_raw_lines(spark, path)
    seeds = km.collect_centers(landing.scan_centers(lines))
    pts = [r.features for r in landing.scan_points(lines).collect() if len(r.features) == 2]
    X = np.array(pts)
    ids, C = [s[0] for s in seeds], np.array([s[1] for s in seeds])
    for _ in range(6):
        lab = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2).argmin(1)
        keep = [j for j in range(len(ids)) if (lab == j).any()]
        new = np.array([X[lab == j].mean(0) for j in keep])
        conv = len(keep) == len(ids) and np.all(np.abs(new - C) <= 1e-9 * np.maximum(1, np.abs(C)))
        ids, C = [ids[j] for j in keep], new
        if conv:
            break
    out = os.path.join(scratch, "job")
    text_jobs.kmeans_job(lines, out, max_iter=3)
    final = text_jobs.kmeans_job(lines, out).orderBy("cluster_id").collect()
    assert [r.cluster_id for r in final] == ids
    assert np.allclose([r.center for r in final], C, rtol=1e-9)
    written = [f for f in os.listdir(out) if f.startswith("centers_")]
    assert len(written) == 2


def test_centers_text_reads_back_as_the_fitted_centers(spark):
    path = data_dir("sf0.01")
    fitted = km.collect_centers(jobs.run_kmeans_fit(spark, path))
    lines = text_jobs.run_centers_text(spark, path).orderBy("cluster_id").collect()
    from ledgerkit.schemas import RAW_LINES

    back = spark.createDataFrame([("/model/Seeds/c.txt", i + 1, r.line) for i, r in enumerate(lines)], RAW_LINES)
    again = km.collect_centers(landing.scan_centers(back))
    assert [c for _, c in again] == [c for _, c in fitted]


def test_cluster_profile_brute_force(spark):
    path = data_dir("sf0.01")
    fitted = km.collect_centers(jobs.run_kmeans_fit(spark, path))
    _, X = valid_points(path)
    C = np.array([c for _, c in fitted])
    D = np.sqrt(((X[:, None, :] - C[None, :, :]) ** 2).sum(2))
    lab = D.argmin(1)
    got = {r.cluster_id: r for r in jobs.run_cluster_profile(spark, path).collect()}
    for j, (cid, _) in enumerate(fitted):
        m = lab == j
        if not m.any():
            assert cid not in got
            continue
        r = got[cid]
        assert r.n == m.sum() and r.share == pytest.approx(m.sum() / len(X))
        assert r.mean_dist == pytest.approx(D[m, j].mean()) and r.max_dist == pytest.approx(D[m, j].max())
