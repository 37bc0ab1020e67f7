"""Customer segmentation jobs: features, clusters, labels and segment profiles.

The fixed-centroid jobs assign customers to four given centroids in scaled
RFM space, which makes every downstream profile repeatable; the K-Means jobs
fit the centroids from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import CHOSEN_K, K_RANGE, SEED
from tillroll.operators import cluster_quality as quality
from tillroll.operators import clustering, features, rfm, segments
from tillroll.plans.inputs import clean_lines, layer_root
from tillroll.session import cut_lineage
from tillroll.sources import layers

# Four fixed centroids in (f_recency, f_frequency, f_monetary) space:
# recent-rare, lapsed-average, loyal-frequent and low-value profiles.
FIXED_CENTROIDS = [
    [1.0, -1.0, 0.0],
    [-1.0, 0.0, 0.3],
    [0.0, 1.0, 0.3],
    [0.0, -0.5, -3.0],
]


def _rfm(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.compute_rfm(clean_lines(spark, folder))


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-log, standard-scaled R, F and M per customer."""
    scaled, _ = features.prepare_features(_rfm(spark, folder), scaler="standard")
    return scaled.select("customer_id", *features.FEATURES)


def rfm_features_robust(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-log R, F and M scaled by median and interquartile range."""
    scaled, _ = features.prepare_features(_rfm(spark, folder), scaler="robust")
    return scaled.select("customer_id", *features.FEATURES)


def assign_fixed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest fixed centroid and squared distance per customer."""
    return clustering.assign_clusters(rfm_features(spark, folder), FIXED_CENTROIDS)


def cluster_quality_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Validity scores of the fixed-centroid clustering; inertia is measured to the given centroids."""
    feats = cut_lineage(rfm_features(spark, folder))
    labels = clustering.assign_clusters(feats, FIXED_CENTROIDS)
    stats = quality.cluster_quality(feats, labels, centers=None, silhouette="exact")
    inertia = labels.agg(F.sum("dist2").alias("inertia"))
    return stats.drop("inertia").crossJoin(inertia).select(
        "k", "inertia", "silhouette", "davies_bouldin", "calinski_harabasz")


def silhouette_sampled(spark: SparkSession, folder: str, probes: int = 2000, seed: int = 0) -> DataFrame:
    """Silhouette of the fixed-centroid clustering estimated from hash-chosen probe customers."""
    feats = cut_lineage(rfm_features(spark, folder))
    labels = clustering.assign_clusters(feats, FIXED_CENTROIDS)
    return quality.silhouette_sampled(feats, labels, probes, seed)


def k_sweep(spark: SparkSession, folder: str, k_range=K_RANGE, seed: int = SEED, n_init: int = 10) -> DataFrame:
    """K-Means for each k: inertia and validity scores of the best of ``n_init`` starts.

    All k and all starts are fitted together; each clustering is then scored
    with the cluster means as centroids.  A sweep with the default parameters
    is also stored as the gold table ``k_metrics`` of the folder's layers.
    """
    feats = rfm_features(spark, folder).cache()
    fits = clustering.fit_kmeans_runs(feats, list(k_range), seed, n_init)
    metrics = quality.sweep_quality(feats, {k: fits[k][0] for k in k_range})
    feats.unpersist()
    if (tuple(k_range), seed, n_init) != (tuple(K_RANGE), SEED, 10):
        return metrics
    root = layer_root(spark, folder)
    layers.write_table(metrics, root, "k_metrics")
    return layers.read_table(spark, root, "k_metrics")


def best_k(spark: SparkSession, folder: str) -> DataFrame:
    """The k with the highest silhouette in the stored sweep (run first if missing), ties to the smaller k."""
    root = layer_root(spark, folder)
    sweep = layers.read_table(spark, root, "k_metrics", optional=True)
    if sweep is None:
        sweep = k_sweep(spark, folder)
    return sweep.orderBy(F.col("silhouette").desc_nulls_last(), F.col("k").asc()).limit(1).select("k", "silhouette")


def _labelled(rfm_table: DataFrame, feats: DataFrame, centers) -> DataFrame:
    labels = clustering.assign_clusters(feats, centers)
    names = clustering.label_clusters(clustering.cluster_profile(rfm_table, labels))
    return clustering.attach_labels(rfm_table, labels, names)


def kmeans_segments(rfm_table: DataFrame, scaler: str = "standard", k: int = CHOSEN_K, seed: int = SEED,
                    n_init: int = 10) -> DataFrame:
    """customer_segments from K-Means on signed-log, scaled RFM."""
    feats, _ = features.prepare_features(rfm_table, scaler=scaler)
    centers, _ = clustering.fit_kmeans(feats, k, seed, n_init)
    return _labelled(rfm_table, feats, centers)


def kmeans_robust_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-Means (k 4) segments on robust-scaled features, named by value tier."""
    return kmeans_segments(_rfm(spark, folder), scaler="robust").select("customer_id", "cluster", "cluster_label")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean R, F, M per fixed-centroid cluster."""
    table = _rfm(spark, folder)
    labels = clustering.assign_clusters(features.prepare_features(table)[0], FIXED_CENTROIDS)
    return clustering.cluster_profile(table, labels)


def label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Value score, rank and tier name per fixed-centroid cluster."""
    return clustering.label_clusters(cluster_profile(spark, folder))


def segments_fixed(lines: DataFrame) -> DataFrame:
    """customer_segments from the fixed centroids."""
    # The scales, the features, the profile and the result all read the customers.
    table = cut_lineage(rfm.compute_rfm(lines))
    feats, _ = features.prepare_features(table)
    return _labelled(table, feats, FIXED_CENTROIDS)


def customer_segments_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """RFM values, fixed-centroid cluster and tier label per customer."""
    return segments_fixed(clean_lines(spark, folder))


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Two principal components per customer with explained-variance ratios."""
    return clustering.pca_projection(rfm_features(spark, folder))


def view_of(lines: DataFrame) -> DataFrame:
    """Fixed-centroid segments left-joined to the RFM scores and rule segment."""
    seg = segments_fixed(lines)
    scored = rfm.rule_segments(lines).select("customer_id", "r_score", "f_score", "m_score", "rfm_score", "segment")
    return seg.join(scored, "customer_id", "left")


def customer_view(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segments joined to RFM scores and rule segment."""
    return view_of(clean_lines(spark, folder))


def order_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment labels present, in value-tier order."""
    return segments.order_segments(customer_segments_fixed(spark, folder), "cluster_label")


def segment_summary_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, means, median and revenue shares per fixed-centroid label."""
    return segments.segment_summary(customer_segments_fixed(spark, folder), "cluster_label")


def segment_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and revenue shares per label, in long form."""
    return segments.segment_shares(segment_summary_fixed(spark, folder), "cluster_label")


def segment_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of R, F, M per label."""
    return segments.segment_box_stats(customer_segments_fixed(spark, folder), "cluster_label")


def segment_score_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean R, F and M scores per label."""
    return segments.segment_score_means(customer_view(spark, folder), "cluster_label")


def segment_z_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Label means of R, F, M and their z-scores across labels."""
    return segments.segment_z_profile(customer_segments_fixed(spark, folder), "cluster_label")


def segment_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per label and rule segment, zero-filled, with row percentages."""
    return segments.segment_crosstab(customer_view(spark, folder), "cluster_label", "segment")


def top_products_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten products by purchase revenue within each label."""
    lines = clean_lines(spark, folder)
    return segments.top_products_per_segment(lines, segments_fixed(lines), "cluster_label", 10)


def top_products_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The per-segment top-ten products laid out as rank by segment label."""
    lines = clean_lines(spark, folder)
    return segments.top_products_matrix(segments.top_products_per_segment(lines, segments_fixed(lines), "cluster_label", 10))


def segment_drilldown(spark: SparkSession, folder: str, chosen: str = "Champions") -> DataFrame:
    """One label's KPIs, customers by monetary and top fifteen products, as one long table."""
    lines = clean_lines(spark, folder)
    return segments.segment_drilldown(lines, segments_fixed(lines), chosen, "cluster_label", 15)


def segment_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per equal-width bin of R, F, M within each label, 40 bins."""
    return segments.segment_histograms(customer_segments_fixed(spark, folder), "cluster_label", 40)


def segment_customers(spark: SparkSession, folder: str, label: str | None = None) -> DataFrame:
    """Customers of each segment (or of one) with RFM values, score code and rule segment, best first."""
    return segments.segment_customers(customer_view(spark, folder), label)
