"""Zone archetypes: k-means on each zone's mix of heating, cooling and hot-water need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.numeric import is_positive, zero_if_null
from hearthcast.functions.series import year_column
from hearthcast.operators.baseline import filter_modelled_stock
from hearthcast.operators.keys import ZONE_KEY
from hearthcast.operators.running import with_running_aggregates
from hearthcast.sources.tables import Tables

# The services that define an archetype, keyed by share column name.
SHARE_SERVICES = {
    "heating_share": "Space Heating",
    "cooling_share": "Space Cooling",
    "water_share": "Water Heating",
}
_MAX_ITERATIONS = 300


def compute_thermal_shares(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute the base-year shares of `SHARE_SERVICES` for each zone that needs any of them."""
    scale = F.col(year_column(assumptions.base_year))
    service = F.col("service_demand")
    shares = (
        (zero_if_null(F.sum(F.when(service == label, scale))) / F.sum(scale)).alias(
            name
        )
        for name, label in SHARE_SERVICES.items()
    )
    return (
        filter_modelled_stock(tables["demand_scaling"], assumptions)
        .filter(service.isin(list(SHARE_SERVICES.values())) & is_positive(scale))
        .groupBy(*ZONE_KEY)
        .agg(*shares)
    )


def assign_clusters(
    zones: DataFrame, n_clusters: int = 6, tolerance: float = 0.01
) -> DataFrame:
    """Assign each zone a `cluster` using Lloyd's algorithm.

    Initial clusters are equal-sized groups ordered by share, and the error never increases.
    Iteration stops when at most a `tolerance` fraction of zones is closer to another centroid.
    Each iteration is one aggregation that collects only one row per cluster, but it scans all of
    `zones`, so materialize the input first.
    """
    n_zones = zones.count()
    ranked = with_running_aggregates(
        zones, [], list(SHARE_SERVICES), rank=(F.sum, F.lit(1))
    )
    initial_cluster = F.expr(f"coalesce(rank, 0) * {n_clusters} div {max(n_zones, 1)}")
    initial_means = compute_cluster_means(ranked.withColumn("cluster", initial_cluster))
    centroids = [row[2:] for row in sorted(initial_means.collect())]
    assigned = zones.withColumn("cluster", F.lit(-1))
    for _ in range(_MAX_ITERATIONS if n_zones else 0):
        nearest = _find_nearest_centroid(centroids)
        cluster_stats = sorted(
            assigned.withColumn("nearest", nearest)
            .groupBy("nearest.cluster")
            .agg(
                F.count_if(F.col("cluster") != F.col("nearest.cluster")).alias(
                    "n_moved"
                ),
                F.array(*map(F.avg, SHARE_SERVICES)).alias("mean"),
                F.max(F.struct("nearest.error", *SHARE_SERVICES)).alias("farthest"),
            )
            .collect()
        )
        # Reseed an empty cluster at the zone farthest from its centroid.
        max_error, *farthest = max(row.farthest for row in cluster_stats)
        new_seeds = (
            [farthest] if len(cluster_stats) < n_clusters and max_error > 1e-20 else []
        )
        if (
            not new_seeds
            and sum(row.n_moved for row in cluster_stats) <= tolerance * n_zones
        ):
            break
        assigned = zones.withColumn("cluster", nearest["cluster"])
        centroids = [row.mean for row in cluster_stats] + new_seeds
    return assigned


def compute_cluster_means(clustered: DataFrame) -> DataFrame:
    """Compute the size and mean shares of each cluster."""
    means = (F.avg(name).alias(name) for name in SHARE_SERVICES)
    return clustered.groupBy("cluster").agg(F.count("*").alias("n_zones"), *means)


def _find_nearest_centroid(centroids: list) -> Column:
    """Return a struct of the nearest centroid's squared distance (`error`) and its `cluster`."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        diffs = (
            f"({share} - {value!r}d)" for share, value in zip(SHARE_SERVICES, centroid)
        )
        squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(
            f"struct({squared_distance} as error, {cluster_id} as cluster)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
