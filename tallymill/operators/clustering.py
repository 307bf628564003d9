"""K-means segmentation on a small number of standardised numeric columns."""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import all_not_null
from tallymill.workspace import materialize, run_concurrently

MAX_ITERATIONS = 100

Centre = Sequence[float]


def _standardise(
    df: DataFrame, columns: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(columns, stats)
    ]
    return df.withColumns(dict(zip(axes, scaled)))


def _squared_distances(axes: Sequence[str], centres: Sequence[Centre]) -> Column:
    def squared_distance_to(centre: Centre) -> Column:
        diffs = [F.col(axis) - float(value) for axis, value in zip(axes, centre)]
        return reduce(operator.add, (diff * diff for diff in diffs))

    return F.array(*map(squared_distance_to, centres)).cast("array<double>")


def _nearest_centre_index(axes: Sequence[str], centres: Sequence[Centre]) -> Column:
    distances = _squared_distances(axes, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_kmeans(
    points: DataFrame, axes: Sequence[str], segments: int, seed: int
) -> tuple[float, list]:
    features = points.select(
        array_to_vector(F.array(*axes)).alias("features"), "weight"
    )
    estimator = KMeans(
        k=segments, weightCol="weight", maxIter=MAX_ITERATIONS, tol=1e-3, seed=seed
    )
    model = estimator.fit(features)
    return model.summary.trainingCost, model.clusterCenters()


def _compute_cluster_means(
    points: DataFrame, axes: Sequence[str], centres: Sequence[Centre]
) -> list[Centre]:
    """Return the weighted mean of the points nearest each centre, omitting empty clusters."""
    means = [F.sum(F.col(axis) * F.col("weight")) / F.sum("weight") for axis in axes]
    rows = points.groupBy(_nearest_centre_index(axes, centres)).agg(*means).collect()
    return [mean for _, *mean in sorted(rows)]


def _refine_centres(
    points: DataFrame,
    axes: Sequence[str],
    centres: list[Centre],
    segments: int,
    tolerance: float,
) -> tuple[list[Centre], list[Centre]]:
    """Iterate until no cluster is empty and assignments converge; return the centres and means."""
    for _ in range(MAX_ITERATIONS):
        means = _compute_cluster_means(points, axes, centres)
        if len(means) < segments:
            # Reseed an empty cluster with the point farthest from its nearest mean.
            min_sq_distance = F.array_min(_squared_distances(axes, means))
            centres = [
                *means,
                points.agg(F.max_by(F.array(*axes), min_sq_distance)).first()[0],
            ]
            continue
        is_reassigned = _nearest_centre_index(axes, means) != _nearest_centre_index(
            axes, centres
        )
        reassigned_fraction = F.sum(
            F.when(is_reassigned, F.col("weight")).otherwise(0)
        ) / F.sum("weight")
        if points.agg(reassigned_fraction).first()[0] <= tolerance:
            return centres, means
        centres = means
    raise RuntimeError(f"The segments did not settle in {MAX_ITERATIONS} refinements.")


def with_segments(
    df: DataFrame,
    columns: Sequence[str],
    segments: int,
    restarts: int = 4,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add a ``segment`` and the ``distance`` to its mean, dropping rows with nulls in ``columns``.

    Duplicate points are aggregated into one weighted point before running k-means, and the
    lowest-cost restart is kept. At most a ``tolerance`` fraction of rows is closer to another
    segment's mean. No segment is empty, provided there are enough distinct points.
    """
    axes = [f"_axis{index}" for index in range(len(columns))]
    scaled_df = _standardise(df.where(all_not_null(*columns)), columns, axes)
    points = materialize(
        scaled_df.groupBy(*axes).agg(F.count("*").alias("weight")), "points"
    )
    # With no more distinct points than segments, each point is its own segment.
    centres = means = points.select(*axes).limit(segments + 1).collect()
    if len(centres) > segments:
        fit_jobs = (
            partial(_fit_kmeans, points, axes, segments, seed)
            for seed in range(restarts)
        )
        _, best_centres = min(
            run_concurrently(df.sparkSession, fit_jobs), key=operator.itemgetter(0)
        )
        centres, means = _refine_centres(
            points, axes, best_centres, segments, tolerance
        )
    return (
        scaled_df.withColumn("segment", _nearest_centre_index(axes, centres))
        .withColumn(
            "distance", F.sqrt(F.get(_squared_distances(axes, means), "segment"))
        )
        .drop(*axes)
    )
