"""Aggregate examples into weighted feature patterns to bound the size of the training set."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.storage import materialize


def with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector that Spark ML expects, built from the ``pattern`` array."""
    return df.withColumn("features", array_to_vector(F.col("pattern")))


def aggregate_pattern_weights(examples: DataFrame) -> DataFrame:
    """Group examples by ``pattern`` and ``label``, summing their ``weight``.

    A pattern is a short array of small integers, so cardinality is bounded. All examples are
    aggregated in one distributed pass, and fitting then iterates over the small result. The result
    is sorted into a single file so the model does not depend on input order or partitioning.
    """
    aggregated = examples.groupBy("pattern", "label").agg(
        F.sum("weight").alias("weight")
    )
    ordered = aggregated.repartition(1).sortWithinPartitions("pattern", "label")
    return with_features(materialize(ordered))
