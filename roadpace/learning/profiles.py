"""Cluster sensors by their daily speed profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, desc, expr, lit, when

from roadpace.functions.times import DAY_S
from roadpace.operators.means import mean_aggs, merged_mean_aggs
from roadpace.session import materialize


def build_daily_profiles(
    speeds: DataFrame, slot_s: int = 900, min_speeds: int = 10
) -> DataFrame:
    """Compute each sensor's mean speed per UTC time-of-day slot, normalized by its overall mean.

    Slots with fewer than ``min_speeds`` speeds default to 1.
    """
    slot = expr(f"int(pmod(unix_seconds(ts), {DAY_S}) div {slot_s}) AS slot")
    slot_entries_sql = (
        f"collect_list(struct(slot, avg_speed)) FILTER (WHERE n_speeds >= {min_speeds})"
    )
    normalize_sql = "slot -> coalesce(try_element_at(slots, slot) / avg_speed, 1D)"
    return (
        speeds.groupBy("sensor_id", slot)
        .agg(*mean_aggs())
        .groupBy("sensor_id")
        .agg(
            *merged_mean_aggs(), expr(f"map_from_entries({slot_entries_sql}) AS slots")
        )
        .selectExpr(
            "sensor_id",
            "n_speeds",
            f"transform(sequence(0, {DAY_S // slot_s - 1}), {normalize_sql}) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each sensor a k-means ``cluster_id`` and its ``distance`` from the centroid.

    No cluster is left empty if there are enough distinct profiles.
    """
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.selectExpr(
            "sensor_id", "n_speeds", "0 AS cluster_id", "0D AS distance"
        )
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster_id")
    assignments, used_cluster_ids = _with_centroid_distance(
        k_means.fit(vectors).transform(vectors).drop("features")
    )
    for empty_cluster_id in sorted(set(range(n_clusters)) - used_cluster_ids):
        outlier = assignments.orderBy(desc("distance")).first()
        if outlier.distance < 1e-12:
            break
        new_cluster_id = coalesce(
            when(col("profile") == lit(outlier.profile), empty_cluster_id), "cluster_id"
        )
        assignments, _ = _with_centroid_distance(
            assignments.withColumn("cluster_id", new_cluster_id)
        )
    return assignments.select("sensor_id", "n_speeds", "cluster_id", "distance")


def _with_centroid_distance(assignments: DataFrame) -> tuple[DataFrame, set[int]]:
    """Add each profile's distance from its centroid, and also return the non-empty cluster IDs."""
    means = (
        assignments.selectExpr("cluster_id", "posexplode(profile) AS (slot, value)")
        .groupBy("cluster_id", "slot")
        .agg(avg("value"))
    )
    centroids: dict[int, list[str]] = {}
    for cluster_id, _, value in sorted(means.collect()):
        centroids.setdefault(cluster_id, []).append(f"{value!r}D")
    when_clauses = (
        f"WHEN {key} THEN array({', '.join(centroid)})"
        for key, centroid in centroids.items()
    )
    squared_diffs_sql = f"zip_with(profile, CASE cluster_id {' '.join(when_clauses)} END, (a, b) -> pow(a - b, 2))"
    distance = expr(
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, x) -> total + x))"
    )
    return assignments.withColumn("distance", distance), set(centroids)
