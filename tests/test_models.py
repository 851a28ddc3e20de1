"""Clustering, scaling and churn against brute-force versions written here."""

import hashlib
import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import churn, distributions, kmeans, scaling
from orderlens.operators.kmeans import AXES

FX_SCHEMA = "customer_unique_id string, frequency bigint, monetary_exact decimal(38,2), recency_days int, risk_segment string"


@pytest.fixture(scope="module")
def fx(spark, data_dir):
    return jobs._features_exact(spark, f"{data_dir}/sf0.01").checkpoint(eager=True)


def _z_numpy(rows):
    cols = {}
    for c in ("recency_days", "frequency", "monetary_exact"):
        x = np.array([float(r[c]) for r in rows])
        sd = x.std()
        cols[c] = np.zeros_like(x) if sd == 0 else (x - x.mean()) / sd
    return cols


def test_scaled_features_are_standardised(spark, fx):
    z = scaling.scaled_features(fx).toPandas()
    for c in ("z_recency_days", "z_frequency", "z_monetary"):
        assert abs(z[c].mean()) < 1e-9
        assert z[c].std(ddof=0) == pytest.approx(1.0, abs=1e-9)
    rows = [r for r in fx.collect() if r["recency_days"] is not None and r["monetary_exact"] is not None]
    ref = _z_numpy(rows)
    got = {r["customer_unique_id"]: r for r in scaling.scaled_features(fx).collect()}
    for k, r in enumerate(rows):
        g = got[r["customer_unique_id"]]
        assert g["z_monetary"] == pytest.approx(ref["monetary_exact"][k], abs=1e-9)
        assert g["z_recency_days"] == pytest.approx(ref["recency_days"][k], abs=1e-9)


def _md5(uid, seed=42):
    return hashlib.md5(f"{seed}:{uid or ''}".encode()).hexdigest()


def _lloyd_decimal(points, seeds, rounds=10):
    six = Decimal("0.000001")
    cents = [tuple(p) for p in seeds]

    def nearest(p):
        d = [sum((a - b) * (a - b) for a, b in zip(p, c)) for c in cents]
        return min(range(len(d)), key=lambda j: (d[j], j))

    for _ in range(rounds):
        groups = {}
        for p in points:
            groups.setdefault(nearest(p), []).append(p)
        cents = [
            tuple((sum(q[a] for q in groups[j]) / Decimal(len(groups[j]))).quantize(six, ROUND_HALF_UP) for a in range(3))
            if j in groups else cents[j]
            for j in range(len(cents))
        ]
    return cents, [nearest(p) for p in points]


def test_reproducible_kmeans_matches_brute_force(spark, fx):
    pts = fx.where(scaling.is_model_row()).select(
        "customer_unique_id", *[c.alias(n) for n, c in kmeans.rounded_point_columns(fx).items()]
    ).collect()
    points = [tuple(Decimal(r[a]) for a in AXES) for r in pts]
    order = sorted(range(len(pts)), key=lambda k: (_md5(pts[k]["customer_unique_id"]), pts[k]["customer_unique_id"] or ""))
    seeds = [points[k] for k in order[:3]]
    cents, labels = _lloyd_decimal(points, seeds)
    assert kmeans.fit_reproducible(fx) == cents
    got = {r["customer_unique_id"]: r["cluster"] for r in kmeans.cluster_assignments(kmeans.with_reproducible_cluster(fx, cents)).collect()}
    assert [got[r["customer_unique_id"]] for r in pts] == labels


def test_mllib_kmeans_is_converged_and_close_to_reproducible(spark, fx):
    cents = kmeans.fit_mllib(fx)
    z = scaling.scaled_features(fx).toPandas()
    lab = {r["customer_unique_id"]: r["cluster"] for r in kmeans.cluster_assignments(kmeans.with_mllib_cluster(fx, cents)).collect()}
    X = z[["z_recency_days", "z_frequency", "z_monetary"]].to_numpy()
    y = np.array([lab[u] for u in z["customer_unique_id"]])
    assert set(y) == {0, 1, 2}
    means = np.array([X[y == j].mean(axis=0) for j in range(3)])
    d = ((X[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(y)), y]
    assert (own <= d.min(axis=1) + 1e-6).all()
    cost = float(own.sum())
    rep_cost = kmeans.kmeans_cost(kmeans.with_reproducible_cluster(fx, kmeans.fit_reproducible(fx))).first()[0]
    assert cost <= 1.05 * rep_cost


def _planted(spark):
    """Three well-separated groups; the three smallest-hash ids (the seeds of the
    reproducible mode) are placed one in each group."""
    ids = sorted((f"p{k:03d}" for k in range(60)), key=_md5)
    centres = [(10, 1, 100), (400, 2, 900), (50, 20, 20000)]
    rows, groups = [], {}
    for k, uid in enumerate(ids):
        g = k % 3
        groups[uid] = g
        r, f, m = centres[g]
        # Made-up persons around each centre.
        rows.append((uid, f + (k % 2), Decimal(m + k), r + k % 3, "Low Risk"))
    return spark.createDataFrame(rows, FX_SCHEMA), groups


def test_planted_clusters_are_recovered(spark):
    fx, groups = _planted(spark)
    for clustered in (
        kmeans.with_reproducible_cluster(fx, kmeans.fit_reproducible(fx)),
        kmeans.with_mllib_cluster(fx, kmeans.fit_mllib(fx)),
    ):
        got = {r["customer_unique_id"]: r["cluster"] for r in clustered.collect()}
        pairs = {(groups[u], c) for u, c in got.items()}
        assert len(pairs) == 3 and len({c for _, c in pairs}) == 3


def test_too_few_points_fail(spark):
    fx = spark.createDataFrame([("a", 1, Decimal(1), 1, "Low Risk"), ("b", 2, Decimal(2), 2, "Low Risk")], FX_SCHEMA)
    with pytest.raises(kmeans.ClusteringError):
        kmeans.fit_reproducible(fx)


def test_split_has_exact_size_and_smallest_hashes(spark, fx):
    from orderlens.operators.rfm import to_features

    f = to_features(fx)
    split = {r["customer_unique_id"]: r["split"] for r in churn.churn_split(f).collect()}
    ids = [r["customer_unique_id"] for r in f.where(F.col("monetary").isNotNull()).collect()]
    n = len(ids)
    want = math.ceil(0.2 * n)
    ranked = sorted(ids, key=lambda u: (_md5(u), u is None, u or ""))
    assert sorted(u for u, s in split.items() if s == "test") == sorted(ranked[:want], key=lambda u: u or "")
    assert len(split) == n


def _newton(X, y, C=1.0, iters=50):
    A = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(A.shape[1])
    P = np.eye(A.shape[1]) / C
    P[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ w))
        g = A.T @ (p - y) + P @ w
        H = A.T @ (A * (p * (1 - p))[:, None]) + P
        w = w - np.linalg.solve(H, g)
    return w


def test_logistic_regression_matches_newton(spark, fx):
    from orderlens.operators.rfm import to_features

    split = churn.with_split(to_features(fx))
    model = churn.fit_churn_model(split)
    train = split.where("split = 'train'").toPandas()
    X = train[["frequency", "monetary"]].to_numpy(dtype=float)
    y = (train["risk_segment"] == "High Risk").to_numpy(dtype=float)
    w = _newton(X, y)
    got = model.coefficients.toArray()
    assert got[0] == pytest.approx(w[0], rel=1e-4)
    assert got[1] == pytest.approx(w[1], rel=1e-4)
    assert model.intercept == pytest.approx(w[2], rel=1e-4)


def test_confusion_and_accuracy_laws(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    preds = jobs.churn_predictions(spark, folder)
    cm = churn.churn_confusion_matrix(preds).collect()
    total = sum(r["count"] for r in cm)
    assert total == preds.count()
    assert len(cm) == 4
    diag = sum(r["count"] for r in cm if r["actual"] == r["predicted"])
    assert churn.churn_accuracy(preds).first()[0] == pytest.approx(diag / total)


def test_one_class_training_fails(spark):
    f = spark.createDataFrame(
        [(f"x{k}", 1, float(k), 10, "Low Risk", "train") for k in range(10)],
        "customer_unique_id string, frequency bigint, monetary double, recency_days int, risk_segment string, split string",
    )
    with pytest.raises(churn.ChurnModelError):
        churn.fit_churn_model(f)


def test_constant_columns_give_null_correlation_and_zero_z(spark):
    fx = spark.createDataFrame(
        [(f"x{k}", 1, Decimal(k), 5, "Low Risk") for k in range(6)], FX_SCHEMA
    )
    corr = {(r[0], r[1]): r[2] for r in distributions.feature_correlation(fx).collect()}
    assert len(corr) == 9
    assert corr[("frequency", "monetary")] is None
    assert corr[("monetary", "monetary")] == 1.0
    z = scaling.scaled_features(fx).collect()
    assert all(r["z_frequency"] == 0.0 and r["z_recency_days"] == 0.0 for r in z)


def test_box_stats_with_zero_iqr(spark):
    fx = spark.createDataFrame(
        [(f"x{k}", f, Decimal(1), 5, "Low Risk") for k, f in enumerate([1, 1, 1, 1, 9])], FX_SCHEMA
    )
    r = distributions.frequency_box_stats(fx).first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1, 1, 1, 1, 1, 1)


def test_constant_recency_histogram(spark):
    fx = spark.createDataFrame([(f"x{k}", 1, Decimal(1), 7, "Low Risk") for k in range(4)], FX_SCHEMA)
    rows = {r["bin"]: r for r in distributions.recency_histogram(fx).collect()}
    assert len(rows) == 50 and rows[25]["count"] == 4
    assert rows[0]["lower"] == 6.5 and rows[49]["upper"] == 7.5


POINTS = "customer_unique_id string, z_recency_days decimal(18,6), z_frequency decimal(18,6), z_monetary decimal(18,6)"


def test_nearest_centroid_is_exact_at_every_size(spark):
    """Squared distances that differ by 1e-12, near the origin and far from it."""
    one = Decimal("0.000001")
    for far in (Decimal(0), Decimal(700), Decimal(90_000)):
        # distances 1e-6 * (1, 0, 0) and 1e-6 * (1, 1, 0) from the point
        centroids = [(far + one, far + one, far), (far + one, far, far)]
        points = spark.createDataFrame([("a", far, far, far)], POINTS)
        row = kmeans.with_assignment(points, centroids).first()
        assert (row["cluster"], int(row["sqdist"])) == (1, 1)
        tie = kmeans.with_assignment(points, [centroids[1], (far - one, far, far)]).first()
        assert tie["cluster"] == 0


def test_means_equal_exact_arithmetic(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"q{k}", *[Decimal(rnd.randint(-10**9, 10**9)) / 1_000_000 for _ in range(3)]) for k in range(300)]
    centroids = [tuple(r[1:]) for r in rows[:3]]
    groups = {}
    for _, *p in rows:
        nearest = min(range(3), key=lambda c: (sum((a - b) ** 2 for a, b in zip(p, centroids[c])), c))
        groups.setdefault(nearest, []).append(p)
    expected = [
        tuple((sum(axis) / len(axis)).quantize(Decimal("0.000001"), rounding="ROUND_HALF_UP") for axis in zip(*groups[c]))
        for c in range(3)
    ]
    assert kmeans._means(spark.createDataFrame(rows, POINTS), centroids) == expected
