"""Cluster suppliers into segments by match rate and reporting delay."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
)

from counterfoil.plans.feeds import load_invoices
from counterfoil.session import run_concurrently
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Warehouse
from counterfoil.suppliers.filing import score_suppliers

# A supplier's match rate is unreliable with fewer ledger invoices than this.
MIN_LEDGER_INVOICES = 5

# A median delay of this many days or more gives the maximum lateness of 1.
FULLY_LATE_DAYS = 90

FEATURE_COLUMNS = ("match_rate", "lateness")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def build_supplier_features(scorecard: DataFrame) -> DataFrame:
    """Return ``match_rate`` and ``lateness``, both in [0, 1], for suppliers with enough invoices."""
    lateness = (
        least(greatest("median_delay", lit(0)), lit(FULLY_LATE_DAYS)) / FULLY_LATE_DAYS
    )
    eligible_suppliers = scorecard.filter(
        (col("ledger_invoices") >= MIN_LEDGER_INVOICES) & (col("portal_invoices") > 0)
    )
    return eligible_suppliers.select("gstin", "match_rate", lateness.alias("lateness"))


def _fit_centroids(features: DataFrame, num_segments: int) -> list[tuple[float, ...]]:
    """Fit k-means on the distinct points, weighted by supplier count. With at most k points, return them directly."""
    weighted_points = materialize(
        features.groupBy(*FEATURE_COLUMNS).agg(
            count("*").cast("double").alias("suppliers")
        )
    )
    first_points = weighted_points.select(*FEATURE_COLUMNS).take(num_segments + 1)
    if len(first_points) <= num_segments:
        return list(map(tuple, first_points))
    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(weighted_points)
    kmeans = partial(
        KMeans, k=num_segments, weightCol="suppliers", initSteps=4, maxIter=50, tol=1e-3
    )
    models = run_concurrently(
        features.sparkSession,
        [partial(kmeans(seed=seed).fit, vectors) for seed in _SEEDS],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]


def assign_segments(features: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment_no``, the index of the nearest centroid. Segment 0 is closest to fully matched and on time."""
    features = materialize(features)
    centroids = sorted(
        _fit_centroids(features, num_segments),
        key=lambda centroid: (1 - centroid[0]) ** 2 + centroid[1] ** 2,
    )
    distances = array(
        *(
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(FEATURE_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    )
    distances = distances.cast("array<double>")
    return features.withColumn(
        "segment_no", array_position(distances, array_min(distances)) - 1
    )


def supplier_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Segment suppliers by reporting behaviour so that follow-up can be tailored to each segment."""
    features = build_supplier_features(
        score_suppliers(load_invoices(spark, data_dir, "received_at"))
    )
    segmented = assign_segments(features, segments)
    feature_means = [avg(name).alias(name) for name in FEATURE_COLUMNS]
    Warehouse(spark, out_dir).store(
        "segments",
        segmented.groupBy("segment_no").agg(*feature_means, count("*").alias("size")),
    )
    return segmented
