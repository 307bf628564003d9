"""Distance queries over the valid vectors in the ``embeddings`` Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import distances
from tallymill.sources.tables import read_table

DIMENSIONS = 64


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``id``, ``label`` and ``vector`` for embeddings that are complete and finite."""
    return (
        read_table(spark, data_dir, "embeddings")
        .select(
            F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")
        )
        .where(distances.is_valid_vector("vector", DIMENSIONS))
    )


def distances_to_label_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each vector (``x_id``) to each label's centroid (``y_id``)."""
    vectors = read_vectors(spark, data_dir)
    means = distances.mean_vectors(
        vectors.where(F.col("label").isNotNull()), "label", DIMENSIONS
    )
    return distances.pairwise_distances(vectors, means)


def nearest_of_other_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each labelled vector's nearest neighbour with a different label."""
    labelled = read_vectors(spark, data_dir).where(F.col("label").isNotNull())
    return distances.find_nearest_with_other_label(labelled)
