"""K-Means clusters of persons on their standardised RFM features.

Two modes:

* ``fit_reproducible``: Lloyd's algorithm defined so that every engine and
  every partitioning gives the same answer. Points are z-scores rounded to 6
  places and held as exact decimals; the k seeds are the persons with the
  smallest seeded MD5; each round assigns points to the nearest centroid (ties
  to the lower cluster number, distances compared exactly) and moves each
  centroid to the mean of its points rounded half-up to 6 places. A fixed
  number of rounds is run.
* ``fit_mllib``: Spark MLlib's K-Means (k-means|| seeding), followed by Lloyd
  refinement until the assignment is a fixed point of its own cluster means.

Each round is one distributed aggregate whose result (k rows of sums and
counts) is the only thing that reaches the driver; the centroids go back to
the executors as literals. The model points are written once as Parquet to the
shared checkpoint folder, so a lost executor never forces the feature pipeline to run
again.
"""

from __future__ import annotations

import decimal
from decimal import ROUND_HALF_UP, Decimal

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.bins import equal_width_bin
from orderlens.operators.distributions import one_row_stats
from orderlens.functions.hashing import seeded_md5
from orderlens.operators.scaling import Z_COLUMNS, is_model_row, z_score_columns
from orderlens.paths import materialize, materialized_path, remove_own

POINT = "decimal(18,6)"
AXES = tuple(Z_COLUMNS.values())
_SIX = Decimal("0.000001")
# Points have 6 decimal places, so in millionths they are whole numbers, and
# so are their squared distances. Wide decimals without places hold them exactly.
_MICRO = 10**6
_WHOLE = "decimal(18,0)"


class ClusteringError(ValueError):
    pass


def rounded_point_columns(features_exact: DataFrame) -> dict[str, Column]:
    """The z-scores of the model rows rounded half-up to 6 places, as decimals."""
    z = z_score_columns(features_exact)
    return {name: F.round(col, 6).cast(POINT) for name, col in z.items()}


def _sqdist(centroid, cols) -> Column:
    """Exact squared distance in millionths squared."""
    total = None
    for axis, value in zip(AXES, centroid):
        here = F.lit(Decimal(int(Decimal(value) * _MICRO))).cast(_WHOLE)
        diff = ((F.col(cols[axis]) * F.lit(_MICRO)).cast(_WHOLE) - here).cast(_WHOLE)
        total = diff * diff if total is None else total + diff * diff
    return total


def _argmin(names: list[str]) -> Column:
    """Index of the smallest of the named columns; ties to the lower index."""
    best = F.lit(len(names) - 1)
    for j in range(len(names) - 2, -1, -1):
        wins = F.lit(True)
        for i in range(j + 1, len(names)):
            wins = wins & (F.col(names[j]) <= F.col(names[i]))
        for i in range(j):
            wins = wins & (F.col(names[j]) < F.col(names[i]))
        best = F.when(wins, F.lit(j)).otherwise(best)
    return best.cast("int")


def with_assignment(df: DataFrame, centroids, cols=None, exact: bool = True) -> DataFrame:
    """df plus cluster (nearest centroid, ties to the lower number) and sqdist.

    Each distance is computed once, as its own column, and the argmin compares
    those columns; the temporary columns are dropped again. Exact distances of
    decimal points are in millionths squared.
    """
    cols = cols or {a: a for a in AXES}
    dist = _sqdist if exact else _sqdist_float
    names = [f"_d{j}" for j in range(len(centroids))]
    with_d = df.withColumns({n: dist(c, cols) for n, c in zip(names, centroids)})
    best = _argmin(names)
    return with_d.withColumn("cluster", best).withColumn(
        "sqdist", F.element_at(F.array(*[F.col(n) for n in names]), best + 1)
    ).drop(*names)


def _materialized_points(features_exact: DataFrame) -> DataFrame:
    pts = features_exact.where(is_model_row()).select(
        "customer_unique_id", *[c.alias(n) for n, c in rounded_point_columns(features_exact).items()]
    )
    return materialize(pts, "kmeans-points").persist()


def _means(points: DataFrame, centroids) -> list[tuple[Decimal, ...]]:
    rows = (
        with_assignment(points, centroids)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(a).alias(a) for a in AXES])
        .collect()
    )
    new = list(centroids)
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        for r in rows:
            new[r["cluster"]] = tuple(
                (Decimal(r[a]) / Decimal(r["n"])).quantize(_SIX, rounding=ROUND_HALF_UP) for a in AXES
            )
    return new


def fit_reproducible(features_exact: DataFrame, k: int = 3, seed: int = 42, rounds: int = 10):
    """Final centroids (k tuples of Decimal) of the reproducible clustering."""
    points = _materialized_points(features_exact)
    h = seeded_md5("customer_unique_id", seed)
    seeds = (
        points.orderBy(h.asc(), F.col("customer_unique_id").asc_nulls_last())
        .limit(k)
        .select(*AXES)
        .collect()
    )
    if len(seeds) < k:
        raise ClusteringError(f"K-Means needs at least {k} persons with recency and spend; found {len(seeds)}")
    centroids = [tuple(Decimal(r[a]) for a in AXES) for r in seeds]
    for _ in range(rounds):
        centroids = _means(points, centroids)
    _release(points)
    return centroids


def _release(points: DataFrame) -> None:
    """Drop the cached and written model points once the centroids are known."""
    points.unpersist()
    path = materialized_path(points)
    if path is not None:
        remove_own(points.sparkSession, path)


def with_reproducible_cluster(features_exact: DataFrame, centroids) -> DataFrame:
    """features_exact plus cluster and sqdist (null for persons outside the model)."""
    pts = rounded_point_columns(features_exact)
    with_pts = features_exact.select("*", *[c.alias(f"_{a}") for a, c in pts.items()])
    assigned = with_assignment(with_pts, centroids, {a: f"_{a}" for a in AXES})
    model = is_model_row()
    return assigned.select(
        *features_exact.columns,
        F.when(model, F.col("cluster")).alias("cluster"),
        F.when(model, F.col("sqdist")).alias("sqdist"),
    )


def fit_mllib(features_exact: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 300, max_refine: int = 1000):
    """MLlib K-Means on unrounded z-scores, refined to a Lloyd fixed point.

    Returns the final centroids as tuples of floats; raises ClusteringError if the
    assignment still changes after ``max_refine`` rounds.
    """
    z = z_score_columns(features_exact)
    pts = materialize(
        features_exact.where(is_model_row()).select("customer_unique_id", *[c.alias(n) for n, c in z.items()]),
        "kmeans-points",
    )
    vec = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(pts).persist()
    n = vec.count()
    if n < k:
        raise ClusteringError(f"K-Means needs at least {k} persons with recency and spend; found {n}")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="features").fit(vec)
    centroids = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    changed = n
    for _ in range(max_refine):
        cur = with_assignment(vec, centroids, exact=False)
        rows = cur.groupBy("cluster").agg(*[F.avg(a).alias(a) for a in AXES]).collect()
        means = list(centroids)
        for r in rows:
            means[r["cluster"]] = tuple(float(r[a]) for a in AXES)
        nxt = with_assignment(cur.withColumnRenamed("cluster", "_prev").drop("sqdist"), means, exact=False)
        changed = nxt.agg(F.count_if(F.col("_prev") != F.col("cluster"))).first()[0]
        centroids = means
        if changed == 0:
            break
    vec.unpersist()
    _release(pts)
    if changed:
        raise ClusteringError(f"K-Means did not converge in {max_refine} rounds")
    return centroids


def _sqdist_float(centroid, cols) -> Column:
    total = None
    for axis, value in zip(AXES, centroid):
        diff = F.col(cols[axis]) - F.lit(float(value))
        total = diff * diff if total is None else total + diff * diff
    return total


def with_mllib_cluster(features_exact: DataFrame, centroids) -> DataFrame:
    z = z_score_columns(features_exact)
    with_pts = features_exact.select("*", *[c.alias(f"_{a}") for a, c in z.items()])
    assigned = with_assignment(with_pts, centroids, {a: f"_{a}" for a in AXES}, exact=False)
    return assigned.select(*features_exact.columns, F.when(is_model_row(), F.col("cluster")).alias("cluster"))


# -- summaries over clustered persons ----------------------------------------


def cluster_assignments(clustered: DataFrame) -> DataFrame:
    return clustered.where(F.col("cluster").isNotNull()).select("customer_unique_id", "cluster")


def kmeans_cost(clustered: DataFrame) -> DataFrame:
    """Total squared distance of persons to their cluster's centre, in squared z-score units."""
    return clustered.agg((F.sum("sqdist").cast("double") / _MICRO**2).alias("cost"))


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    return (
        clustered.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )


def cluster_profile(clustered: DataFrame) -> DataFrame:
    def mean(c):
        return F.try_divide(F.sum(c).cast("double"), F.count(c))

    return (
        clustered.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            mean("recency_days").alias("avg_recency_days"),
            mean("frequency").alias("avg_frequency"),
            mean("monetary_exact").alias("avg_monetary"),
        )
    )


def cluster_risk_crosstab(clustered: DataFrame) -> DataFrame:
    return (
        clustered.where(F.col("cluster").isNotNull())
        .groupBy("cluster", "risk_segment")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )


def cluster_density(clustered: DataFrame, bins: int = 50) -> DataFrame:
    rows = clustered.where(F.col("cluster").isNotNull())
    s, _ = one_row_stats(
        rows,
        rlo=F.min("recency_days"),
        rhi=F.max("recency_days"),
        mlo=F.min("monetary_exact"),
        mhi=F.max("monetary_exact"),
    )
    rb = equal_width_bin("recency_days", s["rlo"], s["rhi"], bins)
    mb = equal_width_bin("monetary_exact", s["mlo"], s["mhi"], bins, scale=100)
    return rows.groupBy("cluster", rb.alias("recency_bin"), mb.alias("monetary_bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
