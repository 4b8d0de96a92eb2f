"""Overlapping clusters of points: a mixture of normal distributions, fitted by expectation maximisation.

Every pass is one scan of the points.  Each task adds up, per cluster, the memberships of its points
and the membership-weighted coordinates and products of coordinates, taken as deviations from the
cluster's present center so that no digits are lost far from the origin.  These sums can be merged, so
Spark adds them up over all tasks, and only one small model reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.vectors import coord_names
from ledgerkit.operators.kmeans import Centers, dimension

PASSES = 6
#: Added to each variance, so that a cluster on a single spot keeps a density.
SPREAD_FLOOR = 1.0
#: Points whose densities a task holds at once.
POINTS_AT_ONCE = 4096

MIXTURE_SCHEMA = ("cluster_id int, weight double, center array<double>, covariance array<double>, "
                  "log_likelihood double")


@dataclass
class Mixture:
    """Cluster ids with their weights (k), centers (k x d) and covariances (k x d x d)."""

    ids: list[int]
    weights: np.ndarray
    centers: np.ndarray
    covariances: np.ndarray

    def frame(self, spark: SparkSession, log_likelihood: float) -> DataFrame:
        rows = [(i, float(w), c.tolist(), s.ravel().tolist(), log_likelihood)
                for i, w, c, s in zip(self.ids, self.weights, self.centers, self.covariances, strict=True)]
        return spark.createDataFrame(rows, MIXTURE_SCHEMA)


def nearest(centers: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, float]]:
    """Memberships of points that belong wholly to their nearest center, ties to the first."""
    def measure(points: np.ndarray) -> tuple[np.ndarray, float]:
        label = np.stack([((points - c) ** 2).sum(axis=1) for c in centers]).argmin(axis=0)
        return (np.arange(len(centers))[:, None] == label).astype(float), 0.0

    return measure


def memberships(model: Mixture) -> Callable[[np.ndarray], tuple[np.ndarray, float]]:
    """Each cluster's share in each point (k x n), and the log-likelihood of the points."""
    centers = model.centers
    whiten = np.linalg.inv(np.linalg.cholesky(model.covariances))
    constant = (np.log(model.weights) + np.log(np.diagonal(whiten, axis1=1, axis2=2)).sum(axis=1)
                - centers.shape[1] / 2 * np.log(2 * np.pi))

    def measure(points: np.ndarray) -> tuple[np.ndarray, float]:
        logs = np.stack([k - (((points - c) @ w.T) ** 2).sum(axis=1) / 2
                         for k, c, w in zip(constant, centers, whiten, strict=True)])
        top = logs.max(axis=0)
        shares = np.exp(logs - top)
        total = shares.sum(axis=0)
        return shares / total, float((np.log(total) + top).sum())

    return measure


def _sums(coords: DataFrame, measure: Callable, centers: np.ndarray) -> np.ndarray:
    """Per cluster the summed memberships, deviations and products of deviations; the last row is the likelihood."""
    count, dim = centers.shape
    names, step = coord_names(dim), POINTS_AT_ONCE

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, 1 + dim + dim * dim))
        for batch in batches:
            columns = np.stack([batch[x].to_numpy() for x in names], axis=1)
            for start in range(0, len(columns), step):
                points = columns[start : start + step]
                shares, likelihood = measure(points)
                total[count, 0] += likelihood
                for k in range(count):
                    away = points - centers[k]
                    weighted = away * shares[k][:, None]
                    total[k] += np.concatenate([[shares[k].sum()], weighted.sum(axis=0), (weighted.T @ away).ravel()])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    added = coords.select(*names).mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((count + 1) * (1 + dim + dim * dim))
    for row in added.collect():  # one number per entry of the model
        total[row["place"]] = row["value"]
    return total.reshape(count + 1, -1)


def _update(ids: list[int], centers: np.ndarray, sums: np.ndarray) -> Mixture:
    """The model that fits the memberships best; clusters that no point belongs to vanish."""
    kept = np.flatnonzero(sums[:-1, 0] > 0)
    dim, mass = centers.shape[1], sums[kept, 0]
    shift = sums[kept, 1 : 1 + dim] / mass[:, None]
    products = sums[kept, 1 + dim :].reshape(-1, dim, dim) / mass[:, None, None]
    covariances = products - shift[:, :, None] * shift[:, None, :] + SPREAD_FLOOR * np.eye(dim)
    return Mixture([ids[k] for k in kept], mass / mass.sum(), centers[kept] + shift, covariances)


def fit_mixture(coords: DataFrame, seeds: Centers, passes: int = PASSES) -> tuple[Mixture, list[float]]:
    """Fit a mixture to valid point coordinates; the points first belong wholly to their nearest seed.

    ``coords`` is read ``passes + 2`` times, so pass a stored table.  Returns the model and the
    log-likelihood of the points before each pass and after the last.  Without points the model is empty.
    """
    seeds = sorted(seeds, key=lambda s: s[0])
    centers = np.array([c for _, c in seeds], float).reshape(len(seeds), dimension(seeds))
    model = _update([i for i, _ in seeds], centers, _sums(coords, nearest(centers), centers))
    history: list[float] = []
    while model.ids:
        sums = _sums(coords, memberships(model), model.centers)
        history.append(float(sums[-1, 0]))
        if len(history) > passes:
            break
        model = _update(model.ids, model.centers, sums)
    return model, history
