"""K-means clustering of symbols by risk profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.seasonality import build_calendar_profile
from wickwork.session import run_concurrently
from wickwork.sources.scratch import pin

FEATURES = ("mean_intraday_return", "return_volatility", "mean_daily_range")

# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
NUM_STARTS = 6
MAX_ITERATIONS = 300

# A standard deviation below this fraction of the feature's absolute mean is treated as floating-point noise.
NOISE_TOLERANCE = 1e-12


def _with_feature_vectors(profiles: DataFrame) -> DataFrame:
    moments = profiles.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    z_scores = [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > NOISE_TOLERANCE * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    return profiles.withColumn("point", F.array(*z_scores))


def _group(points: DataFrame, num_clusters: int) -> DataFrame:
    distinct_points = [
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    ]
    if len(distinct_points) <= num_clusters:
        label = sum(
            (F.col("point") > F.lit(point)).cast("int") for point in distinct_points
        )
        return points.withColumn("group", F.lit(label))
    vectors = points.withColumn("features", array_to_vector(F.col("point")))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=MAX_ITERATIONS,
            predictionCol="group",
        )
        return kmeans.fit(vectors)

    models = run_concurrently(
        points.sparkSession, *[partial(fit, seed) for seed in range(NUM_STARTS)]
    )
    for model in sorted(models, key=lambda model: model.summary.trainingCost):
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(vectors)
    raise ArithmeticError(f"No start of k-means filled {num_clusters} clusters")


def risk_profile_clusters(
    bars: DataFrame, num_clusters: int = 4, min_days: int = 30
) -> DataFrame:
    """Cluster symbols by standardised mean return, volatility and range; cluster 1 is the least volatile."""
    profiles = build_calendar_profile(bars.filter(F.col("open") > 0)).filter(
        F.col("day_count") >= min_days
    )
    clustered = _group(
        _with_feature_vectors(pin(profiles.sortWithinPartitions("symbol"))),
        num_clusters,
    )
    volatilities = dict(
        clustered.groupBy("group").agg(F.avg("return_volatility")).collect()
    )
    sorted_labels = F.lit(
        sorted(volatilities, key=lambda label: (volatilities[label], label))
    ).cast("array<int>")
    return clustered.select(
        "symbol",
        *FEATURES,
        F.array_position(sorted_labels, F.col("group")).cast("int").alias("cluster_id"),
    )
