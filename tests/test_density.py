"""Density clusters against a direct computation over all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from comparing import data_dir
from ledgerkit.operators import kmeans as km
from ledgerkit.plans import reports as jobs
from ledgerkit.sources.tables import read_points


def all_pairs(rows, reach=10.0, least=5, share=1 / 1000):
    """(point_id, cluster_id, is_core) from the full matrix of distances."""
    ids, at = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows], float).reshape(-1, 2)
    near = [np.flatnonzero(((at - p) ** 2).sum(axis=1) <= reach * reach) for p in at]
    core = np.array([len(n) >= max(least, len(ids) * share) for n in near])
    group = np.full(len(ids), -1)
    for start in np.flatnonzero(core):
        waiting = [start] if group[start] < 0 else []
        while waiting:
            k = waiting.pop()
            if group[k] < 0:
                group[k] = start
                waiting += [n for n in near[k] if core[n] and group[n] < 0]
    name = {g: int(ids[group == g].min()) for g in set(group) - {-1}}
    found = set()
    for k, i in enumerate(ids.tolist()):
        options = [(((at[n] - at[k]) ** 2).sum(), ids[n], group[n]) for n in near[k] if core[n]]
        chosen = group[k] if core[k] else min(options)[2] if options else None
        found.add((i, None if chosen is None else name[chosen], bool(core[k])))
    return found


def clusters(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_density_clusters_of_the_points_table(spark):
    points = km.point_coords(read_points(spark, data_dir("sf0.001")), 2)
    rows = [tuple(r) for r in points.select("point_id", "x0", "x1").collect()]
    assert clusters(jobs.run_point_density_clusters(spark, data_dir("sf0.001"))) == all_pairs(rows)
