"""Cluster neighbourhoods by age distribution and household composition using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.frames import (
    aliased_columns,
    materialize,
    run_concurrently,
    with_columns,
)
from mapstrata.functions.rings import total
from mapstrata.functions.sql import literal
from mapstrata.plans.importer import write_table
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source

PROFILE_COLUMNS = (
    "p_00_14_jr",
    "p_15_24_jr",
    "p_25_44_jr",
    "p_45_64_jr",
    "p_65_eo_jr",
    "p_eenp_hh",
)

_N_STARTS = 3


def _squared_distance(centre: str) -> str:
    return total(f"zip_with(profile, {centre}, (_a, _b) -> (_a - _b) * (_a - _b))")


def fit_centres(df: DataFrame, n_clusters: int) -> list[list[float]]:
    """Fit cluster centres on `profile`, keeping the best of several runs as k-means can converge to a local minimum."""
    profile_counts = materialize(
        df.groupBy("profile").agg(*aliased_columns(n="count(*)")).sort("profile")
    )
    if len(first_rows := profile_counts.take(n_clusters + 1)) <= n_clusters:
        return [row.profile for row in first_rows]

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters,
            weightCol="n",
            initSteps=n_clusters,
            maxIter=30,
            tol=0.05,
            seed=seed,
        )
        return kmeans.fit(
            profile_counts.withColumn("features", array_to_vector("profile"))
        )

    models = run_concurrently(df.sparkSession, fit, range(_N_STARTS))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 3))
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def neighbourhood_typology(
    spark: SparkSession, source: Source, store: Target = None, n_types: int = 5
) -> DataFrame:
    """Return the cluster of each neighbourhood with a complete profile, and its distance to the cluster mean.

    Each cluster's mean profile and size are written to the table `models/neighbourhood_types`.
    """
    is_complete = " AND ".join(f"{column} >= 0" for column in PROFILE_COLUMNS)
    neighbourhoods = (
        Inputs.of(spark, source)
        .table("region_shapes")
        .filter(f"dataset = 'buurt' AND {is_complete}")
    )
    profiles = with_columns(
        neighbourhoods,
        profile=f"CAST(array({', '.join(PROFILE_COLUMNS)}) AS ARRAY<DOUBLE>)",
    )
    centres = ", ".join(
        f"array({', '.join(map(literal, centre))})"
        for centre in fit_centres(profiles, n_types)
    )
    candidate = f"struct({_squared_distance('_centre')} AS distance, _number AS number)"
    candidates = f"transform(CAST(array({centres}) AS ARRAY<ARRAY<DOUBLE>>), (_centre, _number) -> {candidate})"
    clustered = with_columns(profiles, cluster=f"array_min({candidates}).number")

    aggregates = aliased_columns(
        n_neighbourhoods="count(*)",
        **{column: f"avg({column})" for column in PROFILE_COLUMNS},
    )
    cluster_stats = write_table(
        spark,
        store,
        "models/neighbourhood_types",
        clustered.groupBy("cluster").agg(*aggregates),
    )
    # One row per cluster, so this is always small enough to broadcast.
    mean_profiles = F.broadcast(
        cluster_stats.selectExpr(
            "cluster", f"array({', '.join(PROFILE_COLUMNS)}) AS mean"
        )
    )
    distance = f"sqrt({_squared_distance('mean')}) AS distance"
    return clustered.join(mean_profiles, "cluster").selectExpr(
        "record_no", "bu_code AS buurt_code", "cluster", distance
    )
