"""Cluster scores, K-Means and PCA against small NumPy calculations."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.operators import cluster_quality as quality
from tillroll.operators import clustering

COLS = ("x", "y", "z")


def _frame(spark, points, labels=None):
    rows = [(i, *map(float, p)) for i, p in enumerate(points)]
    feats = spark.createDataFrame(rows, "customer_id long, x double, y double, z double")
    if labels is None:
        return feats
    lab = spark.createDataFrame([(i, int(c)) for i, c in enumerate(labels)], "customer_id long, cluster int")
    return feats, lab


def _numpy_scores(points, labels):
    points = np.asarray(points, float)
    labels = np.asarray(labels)
    ks = np.unique(labels)
    means = np.array([points[labels == c].mean(axis=0) for c in ks])
    inertia = sum(((points[labels == c] - means[i]) ** 2).sum() for i, c in enumerate(ks))
    d = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    sil = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            sil.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in ks if c != labels[i])
        sil.append((b - a) / max(a, b))
    spread = np.array([np.sqrt(((points[labels == c] - means[i]) ** 2).sum(axis=1)).mean() for i, c in enumerate(ks)])
    cd = np.sqrt(((means[:, None] - means[None]) ** 2).sum(axis=2))
    db = np.mean([max((spread[i] + spread[j]) / cd[i, j] for j in range(len(ks)) if j != i) for i in range(len(ks))])
    overall = points.mean(axis=0)
    between = sum((labels == c).sum() * ((means[i] - overall) ** 2).sum() for i, c in enumerate(ks))
    ch = (between / (len(ks) - 1)) / (inertia / (len(points) - len(ks)))
    return inertia, float(np.mean(sil)), db, ch


def test_one_dimensional_fixture(spark):
    feats, labels = _frame(spark, [(0, 0, 0), (2, 0, 0), (10, 0, 0), (14, 0, 0)], [0, 0, 1, 1])
    row = quality.cluster_quality(feats, labels, cols=COLS).first()
    assert row.k == 2
    assert row.inertia == pytest.approx(10.0)
    assert row.silhouette == pytest.approx(0.720299, abs=1e-6)
    assert row.davies_bouldin == pytest.approx(3 / 11)
    assert row.calinski_harabasz == pytest.approx(24.2)


def test_scores_match_numpy_on_random_points(spark):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(300, 3)) + np.repeat(np.eye(3) * 4, 100, axis=0)
    labels = rng.integers(0, 3, 300)
    feats, lab = _frame(spark, points, labels)
    row = quality.cluster_quality(feats, lab, cols=COLS).first()
    inertia, sil, db, ch = _numpy_scores(points, labels)
    assert row.inertia == pytest.approx(inertia, rel=1e-9)
    assert row.silhouette == pytest.approx(sil, rel=1e-9)
    assert row.davies_bouldin == pytest.approx(db, rel=1e-9)
    assert row.calinski_harabasz == pytest.approx(ch, rel=1e-9)
    # Several blocks: the co-grouped pairs of blocks must add up to the same score.
    blocked = quality.silhouette_exact(feats, lab, COLS, block_rows=40).first()
    assert blocked.silhouette == pytest.approx(sil, rel=1e-9)
    sampled = quality.silhouette_sampled(feats, lab, probes=10_000, cols=COLS).first()
    assert sampled.probes == 300 and sampled.silhouette == pytest.approx(sil, rel=1e-9)
    few = quality.silhouette_sampled(feats, lab, probes=120, cols=COLS).first()
    assert few.probes == 120 and abs(few.silhouette - sil) < 0.05


def test_kmeans_finds_separated_groups_and_local_optimum(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0, 0], [8, 0, 0], [0, 8, 0], [0, 0, 8]])
    points = np.concatenate([c + rng.normal(scale=0.5, size=(60, 3)) for c in centres])
    feats = _frame(spark, points).cache()
    centers, inertia = clustering.fit_kmeans(feats, 4, seed=42, n_init=3, cols=COLS)
    labels = clustering.assign_clusters(feats, centers, COLS).orderBy("customer_id").toPandas()["cluster"].to_numpy()
    # Each true group maps to exactly one cluster.
    for g in range(4):
        assert len(set(labels[g * 60:(g + 1) * 60])) == 1
    assert len(set(labels)) == 4
    means = np.array([points[labels == c].mean(axis=0) for c in range(4)])
    nearest = np.argmin(((points[:, None] - means[None]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).all()
    assert inertia == pytest.approx(sum(((points[labels == c] - means[c]) ** 2).sum() for c in range(4)), rel=1e-9)


def test_label_clusters_tier_order(spark):
    profile = spark.createDataFrame(
        [(0, 10, 394.07, 1.391, 305.45), (1, 10, 27.71, 3.089, 817.74),
         (2, 10, 25.44, 19.600, 9441.33), (3, 10, 220.83, 5.377, 1854.77)],
        "cluster int, customers long, recency_mean double, frequency_mean double, monetary_mean double")
    got = {r.cluster: r.cluster_label for r in clustering.label_clusters(profile).collect()}
    assert got == {2: "Champions", 1: "Loyal", 3: "Potential", 0: "At Risk"}
    many = spark.createDataFrame([(i, 1, float(i), 0.0, 0.0) for i in range(8)],
                                 "cluster int, customers long, recency_mean double, frequency_mean double, monetary_mean double")
    labels = {r.cluster: r.cluster_label for r in clustering.label_clusters(many).collect()}
    assert labels[0] == "Champions" and labels[6] == "Segment 7" and labels[7] == "Segment 8"


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    raw = rng.normal(size=(400, 3)) @ np.array([[3, 1, 0], [0, 1, 0.5], [0, 0, 0.2]])
    points = raw - raw.mean(axis=0)
    feats = _frame(spark, points)
    got = clustering.pca_projection(feats, COLS).orderBy("customer_id").toPandas()
    cov = np.cov(points.T, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(2):
        v = vecs[:, j] * (1 if vecs[np.argmax(np.abs(vecs[:, j])), j] >= 0 else -1)
        assert np.allclose(got[f"pc{j + 1}"].to_numpy(), points @ v, atol=1e-9)
        assert got[f"explained_{j + 1}"].iloc[0] == pytest.approx(vals[j] / vals.sum(), rel=1e-9)


def test_assignment_ties_go_to_lower_cluster(spark):
    feats = _frame(spark, [(0.5, 0, 0)])
    got = clustering.assign_clusters(feats, [[0, 0, 0], [1, 0, 0]], COLS).first()
    assert got.cluster == 0 and got.dist2 == pytest.approx(0.25)


def test_joint_fits_are_local_optima_and_sweep_scores_match(spark):
    rng = np.random.default_rng(21)
    points = np.concatenate([c + rng.normal(scale=1.0, size=(80, 3))
                             for c in ([0, 0, 0], [5, 1, 0], [0, 6, 2], [3, 3, 6])])
    feats = _frame(spark, points).cache()
    fits = clustering.fit_kmeans_runs(feats, [2, 3, 5], seed=42, n_init=4, cols=COLS)
    for k, (centers, inertia) in fits.items():
        labels = clustering.assign_clusters(feats, centers, COLS).orderBy("customer_id").toPandas()["cluster"].to_numpy()
        assert len(set(labels)) == k
        means = np.array([points[labels == c].mean(axis=0) for c in range(k)])
        d = ((points[:, None] - means[None]) ** 2).sum(axis=2)
        assert (d[np.arange(len(points)), labels] <= d.min(axis=1) + 1e-9).all()
        assert inertia == pytest.approx(d[np.arange(len(points)), labels].sum(), rel=1e-9)
    swept = {r.k: r for r in quality.sweep_quality(feats, {k: c for k, (c, _) in fits.items()}, COLS).collect()}
    for k, (centers, _) in fits.items():
        labels = clustering.assign_clusters(feats, centers, COLS)
        single = quality.cluster_quality(feats, labels, cols=COLS).first()
        for field in ("inertia", "silhouette", "davies_bouldin", "calinski_harabasz"):
            assert swept[k][field] == pytest.approx(single[field], rel=1e-9)


def test_silhouettes_of_many_points_measure_far_ones_by_interpolation(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(1500, 3)), rng.normal(size=(1500, 3)) * 0.3 + 6, np.ones((40, 3))])
    labels = (points[:, 0] > 3).astype(int) + 2 * (points[:, 1] > 0.5)
    cell = quality._Cell(points, np.arange(1500), 1)
    cell.add(points[1500:3000] + 50, np.ones((1500, 1)))
    assert cell.sums.all() and not any(half.sums.any() for half in cell.halves)
    feats, lab = _frame(spark, points, labels)
    _, sil, _, _ = _numpy_scores(points, labels)
    for rows in (None, 1100):
        got = quality.silhouette_exact(feats, lab, COLS, block_rows=rows).first()
        assert got.probes == len(points) and got.silhouette == pytest.approx(sil, rel=1e-7)
