"""Usage profiles and disk forecasts for virtual machines."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_diff,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from rackledger.errors import LoadError
from rackledger.loaders.inventory import read_all_runs
from rackledger.loaders.inventory_columns import DISK_CAPACITY, DISK_USED, VMS
from rackledger.scratch import materialize
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.resources import RESOURCE_RUN_KEYS, pivot_attributes

# Maps each utilization ratio to its (used, capacity) expressions over the inventory columns.
UTILIZATION_RATIOS = {
    "cpu_share": ("cpu_usage", "100"),
    "memory_share": ("memory_utilization", "memory"),
    "disk_share": ("disk_utilization_tb", "total_disk_space"),
}

_MAX_CLUSTERING_ATTEMPTS = 10


def vm_usage_clusters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    profiles: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster virtual machines into usage profiles by their mean CPU, memory and disk utilization.

    Each profile's centroid and size are written to the table ``vm_usage_profiles``.
    """
    usage_spec = VMS.only(
        "cpu_usage",
        "memory_utilization",
        "memory",
        "disk_utilization_tb",
        "total_disk_space",
    )
    runs = read_all_runs(Landing(spark, source), usage_spec).selectExpr(
        "resource_id",
        *(
            f"try_divide({used}, {capacity}) AS {name}"
            for name, (used, capacity) in UTILIZATION_RATIOS.items()
        ),
    )
    valid_df = runs.filter(
        " AND ".join(f"{name} BETWEEN 0 AND 1" for name in UTILIZATION_RATIOS)
    )
    means = [avg(name).alias(name) for name in UTILIZATION_RATIOS]
    machines = assign_profiles(
        materialize(valid_df.groupBy("resource_id").agg(*means)), profiles, seed
    )
    centroids = machines.groupBy("profile").agg(*means, count("*").alias("vms"))
    Warehouse(spark, target).table("vm_usage_profiles").replace(centroids)
    return machines


def assign_profiles(machines: DataFrame, num_profiles: int, seed: int) -> DataFrame:
    """Assign each machine a ``profile`` using k-means, retrying with a new seed if any cluster is empty."""
    features = machines.withColumn(
        "features", array_to_vector(array(*UTILIZATION_RATIOS))
    )
    k = machines.select(*UTILIZATION_RATIOS).distinct().limit(num_profiles).count()
    if k < 2:
        return machines.withColumn("profile", lit(0))
    for attempt in range(_MAX_CLUSTERING_ATTEMPTS):
        # Increase initSteps on each retry, since too few can miss points that are very close to others.
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + num_profiles * attempt,
            maxIter=300,
            tol=1e-5,
        )
        model = kmeans.setPredictionCol("profile").fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features).drop("features")
    raise LoadError(f"the machines don't fall into {k} profiles")


def vm_disk_forecast(
    spark: SparkSession, source: str, horizon_days: int = 30, min_points: int = 3
) -> DataFrame:
    """Fit a linear trend to each machine's disk usage and predict whether it exceeds capacity within the horizon."""
    stats = (
        Landing(spark, source).payloads("resource_replies").filter("endpoint = 'stats'")
    )
    runs = pivot_attributes(stats, [], [DISK_USED, DISK_CAPACITY]).toDF(
        *RESOURCE_RUN_KEYS, "used", "capacity"
    )
    # Measure days from the last observation to keep the regression inputs small and avoid losing precision.
    last_run = F.max(when(col("used").isNotNull(), col("run_date"))).over(
        Window.partitionBy("resource_id")
    )
    trends = (
        runs.withColumn("last_run", last_run)
        .withColumn("day", date_diff("run_date", "last_run"))
        .groupBy("resource_id", "last_run")
        .agg(
            count("used").alias("points"),
            regr_slope("used", "day").alias("slope"),
            regr_intercept("used", "day").alias("intercept"),
            expr(
                "max_by(capacity, run_date) FILTER (WHERE capacity IS NOT NULL) AS capacity_gb"
            ),
        )
    )
    return trends.filter(col("points") >= min_points).selectExpr(
        "resource_id",
        "points",
        "last_run",
        "round(slope, 9) AS growth_gb_per_day",
        f"round(intercept + {horizon_days} * slope, 9) AS forecast_gb",
        "capacity_gb",
        "forecast_gb > capacity_gb AS fills_up",
    )
