"""Lloyd's k-means from given seeds, and the pieces it is made of.

* Valid points: non-null vectors of the seeds' length with finite elements;
  a point id counts once.  They are written once to the checkpoint folder,
  so later passes read them back instead of recomputing the deduplication.
* Assignment (nearest center, ties to the lowest id) is one projection with the
  centers inlined as literals: no join and no shuffle of points.
* A pass of a fit adds up every task's points per cluster (count, coordinate sums,
  cost) in Arrow batches, so even a cluster holding a third of the points ships one
  row per task.  Only the k totals reach the driver.  The plan has no centers in it,
  so Spark compiles it once for all passes.
* Empty clusters vanish; the other ids stay.  Each pass's centers can be saved to
  a folder, and a run pointed at the same folder resumes after the last pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.functions.vectors import (
    FOLDED_DISTANCE_CAP,
    coord_names,
    finite_vector,
    invalid_reason,
    nearest_center,
    squared_distance,
)
from ledgerkit.session import work_dir
from ledgerkit.sources.tables import read_if_written

Centers = list  # list of (cluster_id, [coordinates]) sorted by id

MAX_PASSES = 6
TOLERANCE = 1e-9

CENTER_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])

FIT_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("pass", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("clusters_before", T.IntegerType()),
    T.StructField("cost_before", T.DoubleType()),
])


# ---------------------------------------------------------------- centers


def collect_centers(centers: DataFrame, id_col: str = "cluster_id", center_col: str = "center") -> Centers:
    """Bring a center table (k rows) to the driver, checking it is usable.

    Raises ValueError when a center is null, not finite, or lengths differ.
    """
    rows = centers.select(id_col, center_col).orderBy(id_col).collect()
    out = []
    for r in rows:
        vec = r[center_col]
        if vec is None or any(v is None or not math.isfinite(v) for v in vec):
            raise ValueError(f"center {r[id_col]} is not a vector of finite numbers: {vec}")
        out.append((int(r[id_col]), [float(v) for v in vec]))
    if not out:
        raise ValueError("no centers")
    dims = {len(v) for _, v in out}
    if len(dims) != 1 or 0 in dims:
        raise ValueError(f"centers have different or zero lengths: {sorted(dims)}")
    return out


def centers_frame(spark: SparkSession, centers: Centers) -> DataFrame:
    return spark.createDataFrame([(cid, list(c)) for cid, c in centers], CENTER_SCHEMA)


def dimension(centers: Centers) -> int:
    return len(centers[0][1])


# ---------------------------------------------------------------- points


def invalid_points(points: DataFrame, dim: int, id_col: str = "point_id", features: str = "features") -> DataFrame:
    """One row per point id that cannot be clustered: reason 'null', 'dimension' or 'value'."""
    reason = invalid_reason(F.col(features), dim)
    return (
        points.select(id_col, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates([id_col])
    )


def point_coords(points: DataFrame, dim: int, id_col: str | None = "point_id", features: str = "features", dedup: bool = True) -> DataFrame:
    """Valid points as ``[id,] x0 .. x{d-1}`` double columns, one row per id when ``dedup``."""
    valid = points.where(finite_vector(F.col(features), dim))
    keep = [id_col] if id_col is not None else []
    out = valid.select(*keep, *[F.col(features)[j].cast("double").alias(x) for j, x in enumerate(coord_names(dim))])
    if id_col is not None and dedup:
        # Deduplicate on fixed-width columns, which Spark aggregates by hash, not by sorting arrays.
        out = out.dropDuplicates([id_col])
    return out


def materialize(df: DataFrame, name: str = "points") -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of the written files,
    not a rerun of the scan and the deduplication, and every later pass reads
    only the columns it needs.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- assignment


def assign(
    coords: DataFrame,
    centers: Centers,
    folded: bool = False,
    distance_cap: float | None = None,
) -> DataFrame:
    """Add ``cluster_id`` (nearest center, ties to the lowest id) and ``dist2``.

    ``folded`` compares coordinates by absolute value.  With ``distance_cap``,
    a point whose smallest distance is not below the cap goes to cluster 1 (or
    the lowest remaining id), and ``dist2`` is its distance to that center.
    """
    dim = dimension(centers)
    xs = [F.col(x) for x in coord_names(dim)]
    best = nearest_center(xs, centers, folded=folded)
    out = coords.withColumn("_best", best)
    cluster, dist2 = F.col("_best.c"), F.col("_best.d")
    if distance_cap is not None:
        ids = [cid for cid, _ in centers]
        fallback = 1 if 1 in ids else min(ids)
        fallback_center = dict(centers)[fallback]
        near = F.col("_best.d") < F.lit(float(distance_cap))
        cluster = F.when(near, cluster).otherwise(F.lit(fallback))
        dist2 = F.when(near, dist2).otherwise(squared_distance(xs, fallback_center, folded=folded))
    return out.withColumn("cluster_id", cluster.cast("int")).withColumn("dist2", dist2).drop("_best")


def cluster_sums(assigned: DataFrame, dim: int) -> DataFrame:
    """Per cluster: n, coordinate sums and the summed squared distance (mergeable)."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(x).alias(f"s_{x}") for x in coord_names(dim)],
        F.sum("dist2").alias("cost"),
    )


def cluster_stats(coords: DataFrame, centers: Centers) -> DataFrame:
    """Per cluster that received a point: ``n`` and ``coord_sums`` (array)."""
    dim = dimension(centers)
    sums = cluster_sums(assign(coords, centers), dim)
    return sums.select("cluster_id", "n", F.array(*[F.col(f"s_{x}") for x in coord_names(dim)]).alias("coord_sums"))


def kmeans_step(coords: DataFrame, centers: Centers) -> DataFrame:
    """One Lloyd update: per non-empty cluster, the mean of its points and their number."""
    dim = dimension(centers)
    sums = cluster_sums(assign(coords, centers), dim)
    mean = F.array(*[F.col(f"s_{x}") / F.col("n") for x in coord_names(dim)])
    return sums.select("cluster_id", mean.alias("center"), "n")


def center_shift(coords: DataFrame, seeds: DataFrame, centers: Centers) -> DataFrame:
    """Per seed: how far one update moves it (Euclidean), or ``vanished`` when it got no point."""
    new = kmeans_step(coords, centers).select("cluster_id", F.col("center").alias("_new"))
    sq = F.aggregate(
        F.zip_with("center", "_new", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
    )
    return (
        seeds.select("cluster_id", "center")
        .join(F.broadcast(new), "cluster_id", "left")
        .select(
            F.col("cluster_id").cast("int"),
            F.when(F.col("_new").isNotNull(), F.sqrt(sq)).alias("shift"),
            F.col("_new").isNull().alias("vanished"),
        )
    )


def kmeans_cost(coords: DataFrame, centers: Centers) -> DataFrame:
    """Total squared distance of the points to their nearest center, and the number of points."""
    return assign(coords, centers).agg(
        F.coalesce(F.sum("dist2"), F.lit(0.0)).alias("cost"), F.count(F.lit(1)).alias("points")
    )


# ---------------------------------------------------------------- fitting


def distances(centers: Centers, folded: bool = False) -> Callable[[list[np.ndarray]], np.ndarray]:
    """A function from coordinate columns to squared distances, one row per center.

    It refers to nothing else in this package, so Python workers can run it without having the package.
    """
    by_coordinate = np.array([c for _, c in centers], float).T

    def measure(columns: list[np.ndarray]) -> np.ndarray:
        total = np.zeros((by_coordinate.shape[1], len(columns[0])))
        for x, c in zip(columns, by_coordinate, strict=True):
            total += (np.abs(c[:, None]) - np.abs(x) if folded else x - c[:, None]) ** 2
        return total

    return measure


def pass_sums(coords: DataFrame, models: dict[int, Centers], folded: bool = False,
              distance_cap: float | None = None) -> DataFrame:
    """Per model and cluster with points: n, coordinate sums and summed squared distance, in one scan.

    ``models`` maps a number to centers.  Points go to them as in :func:`assign`.
    """
    models = {m: sorted(centers, key=lambda c: c[0]) for m, centers in models.items()}
    names = coord_names(dimension(next(iter(models.values()))))
    ids = {m: np.array([cid for cid, _ in centers], np.int32) for m, centers in models.items()}
    measures = {m: distances(centers, folded) for m, centers in models.items()}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {m: np.zeros((len(names) + 2, len(i))) for m, i in ids.items()}
        for batch in batches:
            columns = [batch[x].to_numpy() for x in names]
            for m, measure in measures.items():
                all_ = measure(columns)
                label = all_.argmin(axis=0)
                dist2 = all_[label, np.arange(len(label))]
                if distance_cap is not None:
                    far = np.flatnonzero(dist2 >= distance_cap)
                    label[far] = np.argmax(ids[m] == 1)  # the first center if none has id 1
                    dist2[far] = all_[label[far], far]
                for row, weights in zip(totals[m], [None, *columns, dist2], strict=True):
                    row += np.bincount(label, weights, len(row))
        for m, total in totals.items():
            n, *sums, cost = total[:, total[0] > 0]
            yield pa.RecordBatch.from_pydict(
                {"model": np.full(len(n), m, np.int32), "cluster_id": ids[m][total[0] > 0], "n": n.astype(np.int64)}
                | {f"s_{x}": s for x, s in zip(names, sums, strict=True)} | {"cost": cost})

    added = ["n", *[f"s_{x}" for x in names], "cost"]
    schema = "model int, cluster_id int, n long, " + ", ".join(f"{c} double" for c in added[1:])
    return (coords.select(*names).mapInArrow(add_up, schema).groupBy("model", "cluster_id")
            .agg(*[F.sum(c).alias(c) for c in added]))


def means(sums: list, dim: int) -> tuple[Centers, dict]:
    """New centers, sorted by id, and their counts, from the collected sums of one model."""
    rows = sorted(sums, key=lambda r: r["cluster_id"])
    return ([(r["cluster_id"], [r[f"s_{x}"] / r["n"] for x in coord_names(dim)]) for r in rows],
            {r["cluster_id"]: r["n"] for r in rows})


def settled(old: Centers, new: Centers, tol: float | None = TOLERANCE) -> bool:
    """Whether a pass kept every cluster and moved no coordinate by more than ``tol * max(1, |old|)``."""
    return tol is not None and len(new) == len(old) and _moved_within(old, new, tol)


@dataclass
class FitResult:
    centers: Centers
    counts: dict
    iterations: int
    converged: bool
    history: list = field(default_factory=list)  # (pass, clusters before, cost before)
    last_pass_centers: Centers | None = None  # centers the last pass assigned to

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(cid, list(c), int(self.counts[cid]), self.iterations, self.converged) for cid, c in self.centers]
        return spark.createDataFrame(rows, FIT_SCHEMA)

    def cost_frame(self, spark: SparkSession) -> DataFrame:
        schema = "pass int, clusters int, cost double"
        return spark.createDataFrame([(int(p), int(k), float(c)) for p, k, c in self.history], schema)


def _moved_within(old: Centers, new: Centers, tol: float) -> bool:
    old_map = dict(old)
    for cid, c in new:
        for a, b in zip(old_map[cid], c):
            if abs(b - a) > tol * max(1.0, abs(a)):
                return False
    return True


def _load_state(spark: SparkSession, state_dir: str):
    saved = read_if_written(spark, f"{state_dir}/pass_*", STATE_SCHEMA)
    return [] if saved is None else saved.collect()


def _save_state(spark: SparkSession, state_dir: str, pass_no: int, centers: Centers, counts: dict,
                converged: bool, clusters_before: int, cost_before: float) -> None:
    rows = [(pass_no, cid, list(c), int(counts[cid]), converged, clusters_before, float(cost_before)) for cid, c in centers]
    (spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{state_dir}/pass_{pass_no:04d}"))


def fit(
    coords: DataFrame,
    seeds: Centers,
    max_iter: int = MAX_PASSES,
    tol: float | None = TOLERANCE,
    folded: bool = False,
    distance_cap: float | None = None,
    state_dir: str | None = None,
) -> FitResult:
    """Lloyd passes from ``seeds`` over valid point coordinates.

    Stops after ``max_iter`` passes, or earlier when no cluster vanished and
    every coordinate moved by at most ``tol * max(1, |old|)`` (``tol=None``
    never stops early).  With ``state_dir`` each pass's centers are saved there
    and a restarted run continues after the last saved pass.
    """
    spark = coords.sparkSession
    dim = dimension(seeds)
    centers, counts, done, converged, history = seeds, {}, 0, False, []
    last_pass_centers = None
    if state_dir is not None:
        saved = _load_state(spark, state_dir)
        if saved:
            passes = sorted({r["pass"] for r in saved})
            for p in passes:
                rows = sorted((r for r in saved if r["pass"] == p), key=lambda r: r["cluster_id"])
                history.append((p, rows[0]["clusters_before"], rows[0]["cost_before"]))
            last = passes[-1]
            rows = sorted((r for r in saved if r["pass"] == last), key=lambda r: r["cluster_id"])
            centers = [(r["cluster_id"], list(r["center"])) for r in rows]
            counts = {r["cluster_id"]: r["n"] for r in rows}
            done, converged = last, bool(rows[0]["converged"])
    while done < max_iter and not converged:
        stats = pass_sums(coords, {0: centers}, folded, distance_cap).collect()
        cost_before = sum(r["cost"] for r in stats)
        new, new_counts = means(stats, dim)
        done += 1
        history.append((done, len(centers), cost_before))
        converged = settled(centers, new, tol)
        last_pass_centers = centers
        if state_dir is not None:
            _save_state(spark, state_dir, done, new, new_counts, converged, len(centers), cost_before)
        centers, counts = new, new_counts
        if not new:
            break
    return FitResult(centers, counts, done, converged, history, last_pass_centers)


# ---------------------------------------------------------------- other initializations


def _hash_uniform(id_col: str, seed: int) -> F.Column:
    """A deterministic number in [0, 1) per row id, stable across task retries."""
    return (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30))


def kmeans_parallel_init(coords: DataFrame, k: int, dim: int, id_col: str = "point_id",
                         rounds: int = 2, oversample: float | None = None, seed: int = 42) -> Centers:
    """Starting centers chosen from the points with k-means|| (Bahmani et al., 2012).

    Each round keeps every point with probability proportional to its squared
    distance to the current candidates (``oversample`` expected picks per round).
    The candidates, a bounded set of about ``rounds * oversample`` points, are
    weighted by the points nearest to them and reduced to ``k`` centers with
    weighted k-means++ on the driver.
    """
    oversample = oversample or 2.0 * k
    xs = coord_names(dim)
    first = coords.orderBy(_hash_uniform(id_col, seed), id_col).limit(1).collect()
    if not first:
        raise ValueError("no points to choose centers from")
    cands = [[float(first[0][x]) for x in xs]]
    for r in range(rounds):
        as_centers = [(i + 1, c) for i, c in enumerate(cands)]
        scored = assign(coords, as_centers)
        cost = scored.agg(F.sum("dist2")).collect()[0][0] or 0.0
        if cost <= 0:
            break
        picked = scored.where(_hash_uniform(id_col, seed + 1 + r) < F.lit(oversample / cost) * F.col("dist2")).select(*xs).collect()
        cands.extend([[float(p[x]) for x in xs] for p in picked])
    as_centers = [(i + 1, c) for i, c in enumerate(cands)]
    weights = {int(r["cluster_id"]): int(r["n"]) for r in cluster_sums(assign(coords, as_centers), dim).collect()}
    pts = np.array(cands)
    w = np.array([weights.get(i + 1, 0) for i in range(len(cands))], dtype=float)
    return _weighted_kmeans_pp(pts, w, k, seed)


def _weighted_kmeans_pp(pts: np.ndarray, w: np.ndarray, k: int, seed: int, iters: int = 30) -> Centers:
    rng = np.random.default_rng(seed)
    k = min(k, len(pts))
    chosen = [int(np.argmax(w))]
    d2 = ((pts - pts[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k:
        p = w * d2
        if p.sum() <= 0:
            rest = [i for i in range(len(pts)) if i not in chosen]
            chosen.append(rest[0])
        else:
            chosen.append(int(rng.choice(len(pts), p=p / p.sum())))
        d2 = np.minimum(d2, ((pts - pts[chosen[-1]]) ** 2).sum(axis=1))
    cent = pts[chosen].copy()
    for _ in range(iters):
        lab = ((pts[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        for j in range(k):
            m = lab == j
            if w[m].sum() > 0:
                cent[j] = (pts[m] * w[m][:, None]).sum(axis=0) / w[m].sum()
    return [(j + 1, [float(v) for v in cent[j]]) for j in range(k)]


def batched_points(coords: DataFrame, batches: int, id_col: str = "point_id", name: str = "minibatch_points",
                   seed: int = 7) -> DataFrame:
    """Write the points once, partitioned into ``batches`` random batches by a hash of the id.

    A mini-batch pass then reads one batch folder (partition pruning) instead
    of scanning every point.
    """
    spark = coords.sparkSession
    path = work_dir(spark, name)
    batch = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(batches)).cast("int")
    coords.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    return spark.read.parquet(path)


def fit_minibatch(coords: DataFrame, seeds: Centers, batches: int = 10, max_iter: int = 10,
                  tol: float = 1e-4, batch_col: str = "batch") -> FitResult:
    """Mini-batch k-means (Sculley, 2010): each pass updates the centers from one batch.

    ``coords`` carries a ``batch_col`` in ``0 .. batches-1`` (see
    :func:`batched_points`); pass ``i`` reads batch ``i mod batches`` only.  Its
    points are assigned, and each center moves toward the mean of its batch
    points with a per-center rate of ``n_batch / n_seen``.  Centers without
    batch points stay; none vanish.
    """
    dim = dimension(seeds)
    centers = [(cid, list(c)) for cid, c in seeds]
    seen = {cid: 0 for cid, _ in seeds}
    history, converged, done = [], False, 0
    while done < max_iter and not converged:
        sample = coords.where(F.col(batch_col) == F.lit(done % batches))
        stats = pass_sums(sample, {0: centers}).collect()
        done += 1
        history.append((done, len(centers), float(sum(r["cost"] for r in stats))))
        by_id = {int(r["cluster_id"]): r for r in stats}
        new = []
        for cid, c in centers:
            r = by_id.get(cid)
            if r is None:
                new.append((cid, c))
                continue
            seen[cid] += r["n"]
            rate = r["n"] / seen[cid]
            mean = [r[f"s_{x}"] / r["n"] for x in coord_names(dim)]
            new.append((cid, [a + rate * (m - a) for a, m in zip(c, mean)]))
        converged = _moved_within(centers, new, tol)
        centers = new
    return FitResult(centers, seen, done, converged, history, None)


# ---------------------------------------------------------------- DuckDB statements

# One pass from the seeds for two-dimensional points; ties go to the lowest id.
_VALID_2D = """valid AS (
  SELECT DISTINCT ON (point_id) point_id, features[1] AS x, features[2] AS y FROM points
  WHERE features IS NOT NULL AND len(features) = 2
    AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v))))"""
_NEAREST_2D = """nearest AS (
  SELECT point_id, x, y, arg_min(cluster_id, (d, cluster_id)) AS cluster_id, min(d) AS dist2 FROM (
    SELECT v.point_id, v.x, v.y, s.cluster_id,
           (v.x - s.center[1]) * (v.x - s.center[1]) + (v.y - s.center[2]) * (v.y - s.center[2]) AS d
    FROM valid v, seeds s) GROUP BY point_id, x, y)"""

KMEANS_ASSIGN_SQL = f"WITH {_VALID_2D}, {_NEAREST_2D} SELECT point_id, cluster_id, dist2 FROM nearest"

KMEANS_STEP_SQL = f"""WITH {_VALID_2D}, {_NEAREST_2D}
SELECT cluster_id, [avg(x), avg(y)] AS center, count(*) AS n FROM nearest GROUP BY cluster_id"""

CLUSTER_STATS_SQL = f"""WITH {_VALID_2D}, {_NEAREST_2D}
SELECT cluster_id, count(*) AS n, [sum(x), sum(y)] AS coord_sums FROM nearest GROUP BY cluster_id"""

KMEANS_COST_SQL = f"WITH {_VALID_2D}, {_NEAREST_2D} SELECT sum(dist2) AS cost, count(*) AS points FROM nearest"

CENTER_SHIFT_SQL = f"""WITH {_VALID_2D}, {_NEAREST_2D},
new AS (SELECT cluster_id, avg(x) AS x, avg(y) AS y FROM nearest GROUP BY cluster_id)
SELECT s.cluster_id, sqrt((s.center[1] - n.x) ^ 2 + (s.center[2] - n.y) ^ 2) AS shift, n.cluster_id IS NULL AS vanished
FROM seeds s LEFT JOIN new n USING (cluster_id)"""

INVALID_POINTS_SQL = """
SELECT DISTINCT point_id,
  CASE WHEN features IS NULL THEN 'null'
       WHEN len(features) <> (SELECT max(len(center)) FROM seeds) THEN 'dimension'
       ELSE 'value' END AS reason
FROM points
WHERE features IS NULL OR len(features) <> (SELECT max(len(center)) FROM seeds)
   OR NOT list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))"""

# Every valid point row (repeats kept), as an arriving stream of points is assigned.
STREAM_ASSIGN_SQL = """WITH valid AS (
  SELECT row_number() OVER () AS row_no, point_id, features[1] AS x, features[2] AS y FROM points
  WHERE features IS NOT NULL AND len(features) = 2
    AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v))))
SELECT point_id, arg_min(cluster_id, (d, cluster_id)) AS cluster_id, min(d) AS dist2 FROM (
  SELECT v.row_no, v.point_id, s.cluster_id,
         (v.x - s.center[1]) * (v.x - s.center[1]) + (v.y - s.center[2]) * (v.y - s.center[2]) AS d
  FROM valid v, seeds s) GROUP BY row_no, point_id"""


def cluster_profile(coords: DataFrame, centers: Centers) -> DataFrame:
    """Per center: its nearest points, their share of all points, mean and largest distance.

    One aggregation over the assigned points (partial per task), then a share
    computed against the total of the k resulting rows.
    """
    per = assign(coords, centers).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.sqrt("dist2")).alias("mean_dist"),
        F.max(F.sqrt("dist2")).alias("max_dist"),
    )
    total = sum(r["n"] for r in per.select("n").collect())
    return per.select(
        "cluster_id", "n", (F.col("n") / F.lit(float(max(total, 1)))).alias("share"), "mean_dist", "max_dist"
    )
