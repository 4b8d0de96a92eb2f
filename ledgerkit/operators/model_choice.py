"""Choose the number of clusters: fit k-means for each, and score the fits by their silhouette.

All fits advance together, so a pass reads the points once, however many numbers are tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.kmeans import MAX_PASSES, Centers, coord_names, dimension, distances, means, pass_sums, settled

SCORE_SCHEMA = "k int, clusters int, cost double, silhouette double, best boolean"
#: Silhouettes that differ by less are ties; sums of doubles vary with the order of the points.
TIE = 1e-12


def fit_each(coords: DataFrame, starts: dict[int, Centers], max_iter: int = MAX_PASSES) -> dict[int, Centers]:
    """The final centers of a fit from each of the given starts; each stops by itself once it has settled."""
    models, running = dict(starts), set(starts)
    for _ in range(max_iter):
        if not running:
            break
        sums = pass_sums(coords, {m: models[m] for m in running}).collect()
        for m in sorted(running):
            new, _ = means([r for r in sums if r["model"] == m], dimension(models[m]))
            if not new or settled(models[m], new):
                running.discard(m)
            models[m] = new or models[m]
    return models


def silhouettes(coords: DataFrame, models: dict[int, Centers]) -> dict[int, tuple[float, float | None]]:
    """Per model the summed squared distance to the nearest centers and the mean silhouette.

    The silhouette of a point compares its mean squared distance to the others of its cluster with that
    to the nearest other cluster.  For squared distances both follow from each cluster's size, mean and
    spread, so no pairs of points are formed.  A model that puts all points in one cluster has none.
    """
    names = coord_names(dimension(next(iter(models.values()))))
    sums = pass_sums(coords, models).collect()
    cost = {m: sum(r["cost"] for r in sums if r["model"] == m) for m in models}
    parts = {}
    for m, centers in models.items():
        rows = [r for r in sums if r["model"] == m]
        if len(rows) > 1:
            middle, counts = means(rows, len(names))
            n = np.array([counts[cid] for cid, _ in middle], float)
            used = dict(centers)
            moved = np.array([np.sum((np.array(c) - used[cid]) ** 2) for cid, c in middle])
            costs = {r["cluster_id"]: r["cost"] for r in rows}
            spread = np.maximum([costs[cid] for cid, _ in middle] - n * moved, 0)
            # Points are labelled by the fitted centers of the clusters that have points.
            parts[m] = (distances([(cid, used[cid]) for cid, _ in middle]), distances(middle), n, spread)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(parts, 0.0)
        for batch in batches:
            columns = [batch[x].to_numpy() for x in names]
            at = np.arange(batch.num_rows)
            for m, (to_centers, to_means, n, spread) in parts.items():
                label = to_centers(columns).argmin(axis=0)
                apart = to_means(columns) + (spread / n)[:, None]
                others = np.maximum(n[label] - 1, 1)
                within = apart[label, at] * n[label] / others
                apart[label, at] = np.inf
                nearest = apart.min(axis=0)
                larger = np.maximum(within, nearest)
                counted = (n[label] > 1) & (larger > 0)
                total[m] += float(((nearest - within)[counted] / larger[counted]).sum())
        yield pa.RecordBatch.from_pydict({"model": pa.array(list(total), pa.int32()), "total": pa.array(list(total.values()), pa.float64())})

    totals = {}
    if parts:
        added = coords.select(*names).mapInArrow(add_up, "model int, total double").groupBy("model").agg(F.sum("total"))
        totals = {m: total / float(parts[m][2].sum()) for m, total in added.collect()}
    return {m: (float(cost[m]), totals.get(m)) for m in models}


def choose_k(coords: DataFrame, seeds: Centers) -> tuple[DataFrame, Centers | None]:
    """Fit every number of clusters from 2 to that of the seeds, from the seeds with the lowest ids.

    Returns one row per number k (``clusters`` left, ``cost``, ``silhouette``, and whether it is ``best``)
    and the centers of the best fit: the greatest silhouette, the smallest k among ties.  Without a
    silhouette there is no best one.
    """
    seeds = sorted(seeds, key=lambda c: c[0])
    models = fit_each(coords, {k: seeds[:k] for k in range(2, len(seeds) + 1)}) if len(seeds) > 1 else {}
    scores = silhouettes(coords, models) if models else {}
    scored = {k: s for k, (_, s) in scores.items() if s is not None}
    best = min((k for k, s in scored.items() if s >= max(scored.values()) - TIE), default=None)
    rows = [(k, len(models[k]), cost, s, k == best) for k, (cost, s) in sorted(scores.items())]
    return coords.sparkSession.createDataFrame(rows, SCORE_SCHEMA), models.get(best)
