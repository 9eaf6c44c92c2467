"""Driver segmentation: clustering by career podium, scoring and unclassified rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, isnull, lit, struct

from pitlake.functions.outcomes import has_points, is_podium
from pitlake.racing import RESULTS
from pitlake.sources.archive import Archive
from pitlake.storage.scratch import materialize

_RATES = ("podium_rate", "scoring_rate", "unclassified_rate")

Point = tuple[float, ...]


def compute_career_rates(results: DataFrame, min_entries: int = 10) -> DataFrame:
    """Compute the podium, scoring and unclassified rates of each driver with at least ``min_entries`` entries."""
    entry_count = count("*")
    outcomes = (is_podium(), has_points(), isnull("final_position"))
    rates = (
        (count_if(outcome) / entry_count).alias(name)
        for name, outcome in zip(_RATES, outcomes)
    )
    return (
        results.groupBy("driver_id")
        .agg(entry_count.alias("entries"), *rates)
        .filter(col("entries") >= min_entries)
    )


def segment_careers(
    rates: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each driver a ``segment`` by k-means, numbered in ascending order of podium rate.

    No segment is empty. With fewer distinct rate vectors than ``num_segments``, each gets its own segment.
    """
    rates = materialize(rates)
    points = materialize(
        rates.groupBy(*_RATES).agg(count("*").alias("weight")).orderBy(*_RATES)
    )
    centroids = sorted(
        tuple(point) for point in points.select(*_RATES).take(num_segments + 1)
    )
    if len(centroids) > num_segments:
        vectors = points.select(
            array_to_vector(array(*_RATES)).alias("features"), "weight"
        )
        model = KMeans(
            k=num_segments, seed=seed, weightCol="weight", tol=1e-3, maxIter=40
        ).fit(vectors)
        centroids = _relocate_empty_clusters(
            points,
            [tuple(map(float, centroid)) for centroid in model.clusterCenters()],
            num_segments,
        )
    return rates.withColumn(
        "segment", _nearest_centroid(centroids)["segment"] if centroids else lit(0)
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a row's nearest centroid as a struct of the squared ``distance`` and the ``segment``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({name} - {value}D, 2)" for name, value in zip(_RATES, centroid)
        )
        candidates.append(f"named_struct('distance', {distance}, 'segment', {segment})")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _relocate_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Move the centroid of each empty cluster to an outlier, since k-means can finish with empty clusters."""
    while True:
        centroids = sorted(centroids)
        assigned = points.withColumn("nearest", _nearest_centroid(centroids))
        outliers = dict(
            assigned.groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", *_RATES)))
            .collect()
        )
        if len(outliers) == num_segments:
            return centroids
        centroids = [centroids[segment] for segment in outliers] + [
            tuple(max(outliers.values())[1:])
        ]


def driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the drivers with enough entries into five career segments."""
    return segment_careers(
        compute_career_rates(
            Archive(spark, data_dir).current(RESULTS, "points", "final_position")
        )
    )
