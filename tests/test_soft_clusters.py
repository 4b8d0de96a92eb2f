"""Mixture fits against a plain NumPy version over all points at once."""

import numpy as np
import pytest

from comparing import data_dir
from ledgerkit.operators import kmeans as km
from ledgerkit.operators import mixture
from ledgerkit.plans import reports as jobs


def density(points, center, covariance):
    away = points - center
    power = np.einsum("ni,ij,nj->n", away, np.linalg.inv(covariance), away)
    return -(power + np.linalg.slogdet(covariance)[1] + len(center) * np.log(2 * np.pi)) / 2


def plain_fit(points, seeds, passes=6):
    label = ((points[:, None] - seeds) ** 2).sum(axis=2).argmin(axis=1)
    shares = np.eye(len(seeds))[label]
    kept = np.flatnonzero(shares.sum(axis=0))
    shares, likelihoods = shares[:, kept], []
    for _ in range(passes + 1):
        mass = shares.sum(axis=0)
        centers = (shares.T @ points) / mass[:, None]
        spreads = [(shares[:, k, None] * (points - c)).T @ (points - c) / mass[k] + np.eye(len(c)) for k, c in enumerate(centers)]
        logs = np.stack([np.log(mass[k] / len(points)) + density(points, c, spreads[k]) for k, c in enumerate(centers)], axis=1)
        total = np.logaddexp.reduce(logs, axis=1)
        shares = np.exp(logs - total[:, None])
        likelihoods.append(total.sum())
    return kept, mass / len(points), centers, np.array(spreads), likelihoods


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fit_equals_numpy(spark, folder):
    seeds, coords = jobs._seeded_points(spark, data_dir(folder))
    points = np.array([[r.x0, r.x1] for r in coords.select("x0", "x1").collect()])
    kept, weights, centers, spreads, likelihoods = plain_fit(points, np.array([c for _, c in seeds]))
    rows = sorted(jobs.run_soft_clusters(spark, data_dir(folder)).collect())
    assert [r.cluster_id for r in rows] == [seeds[k][0] for k in kept]
    assert np.allclose([r.weight for r in rows], weights, rtol=1e-6)
    assert np.allclose([r.center for r in rows], centers, rtol=1e-6)
    assert np.allclose([r.covariance for r in rows], spreads.reshape(len(kept), -1), rtol=1e-5, atol=1e-4)
    assert np.allclose([r.log_likelihood for r in rows], likelihoods[-1], rtol=1e-9)


def test_likelihood_rises_and_lone_seeds_vanish(spark):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(0, 9, (300, 3)), rng.normal(60, 20, (200, 3)), [[0, 0, 0]] * 50])
    coords = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(points)], "point_id long, x0 double, x1 double, x2 double")
    model, history = mixture.fit_mixture(coords, [(1, [0, 0, 0]), (2, [50, 50, 50]), (9, [1e6, 0, 0])], passes=4)
    assert model.ids == [1, 2] and abs(model.weights.sum() - 1) < 1e-12
    assert len(history) == 5 and all(b > a - 1 for a, b in zip(history[:-1], history[1:], strict=True))
    assert mixture.fit_mixture(coords.limit(0), [(1, [0, 0, 0])])[0].ids == []
    assert km.dimension([(1, [0, 0, 0])]) == 3
