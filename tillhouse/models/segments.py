"""Retailer segmentation by sales behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import checkpoint_dataframe, run_concurrently
from tillhouse.schemas import FACTS, RETAILER
from tillhouse.sources.inputs import read_inputs

FEATURES = ("online_share", "outlet_share", "mean_log_units", "mean_margin")

# A feature whose standard deviation is below this is constant apart from floating point noise.
_ZERO_SPREAD_TOLERANCE = 1e-12


def build_retailer_profiles(facts: DataFrame, retailers: DataFrame) -> DataFrame:
    """Compute each retailer entry's sales method, order size and margin features from its sales with a margin."""

    def method_share(method: str) -> Column:
        return F.count_if(F.col("sales_method") == method) / F.count("*")

    profiles = (
        facts.filter((F.col("units_sold") > 0) & F.col("operating_margin").isNotNull())
        .groupBy("retailer_entry_id")
        .agg(
            method_share("Online").alias("online_share"),
            method_share("Outlet").alias("outlet_share"),
            F.avg(F.log("units_sold")).alias("mean_log_units"),
            (F.sum("operating_margin").cast("double") / F.count("*")).alias(
                "mean_margin"
            ),
        )
    )
    return profiles.join(retailers.select("retailer_entry_id"), "retailer_entry_id")


def segment_retailers(
    facts: DataFrame, retailers: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each retailer profile a ``segment`` using k-means on features scaled to unit variance.

    K-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is used.
    """
    profiles = checkpoint_dataframe(build_retailer_profiles(facts, retailers))
    stddevs = profiles.agg(*[F.stddev_pop(feature) for feature in FEATURES]).first()
    scaled_features = [
        F.col(feature) / stddev
        for feature, stddev in zip(FEATURES, stddevs)
        if (stddev or 0) > _ZERO_SPREAD_TOLERANCE
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))

    points = profiles.withColumn("features", array_to_vector(F.array(*scaled_features)))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        facts.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def run_segment_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retailers into four segments by sales methods, order size and margin."""
    return segment_retailers(*read_inputs(spark, data_dir, FACTS, RETAILER))
