"""Vector expressions for clustering: validity, squared distances and nearest center.

Centers are few (k rows) and are inlined into the expression as literals, so the
nearest-center search is one projection per row: no join, no shuffle, and it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legacy assignment rule: a point at least this (folded, squared) distance from
# every center goes to cluster 1.
FOLDED_DISTANCE_CAP = 99999999.0


def finite_vector(features: Column, dim: int) -> Column:
    """True when the array is non-null, has ``dim`` elements and all are finite."""
    return (
        features.isNotNull()
        & (F.size(features) == dim)
        & F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    )


def invalid_reason(features: Column, dim: int) -> Column:
    """'null', 'dimension' or 'value' for a vector that cannot be clustered, else null."""
    bad_value = F.exists(features, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        F.when(features.isNull(), F.lit("null"))
        .when(F.size(features) != dim, F.lit("dimension"))
        .when(bad_value, F.lit("value"))
    )


def coord_names(dim: int) -> list[str]:
    return [f"x{j}" for j in range(dim)]


def squared_distance(coords: Sequence[Column], center: Sequence[float], folded: bool = False) -> Column:
    """Sum of squared coordinate differences; ``folded`` compares absolute values."""
    terms = []
    for x, c in zip(coords, center):
        if folded:
            diff = F.lit(abs(float(c))) - F.abs(x)
        else:
            diff = x - F.lit(float(c))
        terms.append(diff * diff)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


# Distances are written out as arithmetic, which code generation compiles.  Past this many center
# coordinates the generated code grows too large, and higher-order functions over arrays take over.
UNROLL_LIMIT = 4096


def nearest_center(coords: Sequence[Column], centers: Sequence[tuple[int, Sequence[float]]], folded: bool = False) -> Column:
    """Struct (d, c): the smallest squared distance and its cluster id, ties to the lowest id."""
    centers = sorted(centers, key=lambda t: t[0])
    if len(centers) * len(coords) > UNROLL_LIMIT:
        return _nearest_center_array(coords, centers, folded)
    candidates = [
        F.struct(squared_distance(coords, center, folded).alias("d"), F.lit(int(cid)).alias("c"))
        for cid, center in centers
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.array_min(F.array(*candidates))


def _nearest_center_array(coords: Sequence[Column], centers: Sequence[tuple[int, Sequence[float]]], folded: bool) -> Column:
    point = F.array(*coords)
    matrix = F.lit([[abs(float(v)) if folded else float(v) for v in c] for _, c in centers])
    ids = F.lit([int(cid) for cid, _ in centers])
    if folded:
        point = F.transform(point, lambda x: F.abs(x))

    def dist(center: Column) -> Column:
        sq = F.zip_with(point, center, lambda a, b: (a - b) * (a - b))
        return F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v)

    dists = F.transform(matrix, dist)
    return F.array_min(F.zip_with(dists, ids, lambda d, c: F.struct(d.alias("d"), c.alias("c"))))
