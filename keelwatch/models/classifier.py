"""Random forest classifier for examples with key columns, ``label``, ``split`` and a ``features`` array."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    when,
)

from keelwatch.functions import ColumnLike, to_column
from keelwatch.functions.clock import timestamp_literal
from keelwatch.sources.scratch import draft_of

log = logging.getLogger(__name__)

_EXAMPLES_PER_TASK = 100_000
_MIN_TASKS = 4
_SEED = 7

# Sentinel for missing features. It is below all real values, so a tree can isolate it with one split.
_MISSING = -1e6


def to_fixed_point(value: Column) -> Column:
    """Convert a value to a fixed-point integer so that sums do not depend on Spark's aggregation order.

    Otherwise, floating-point rounding differences in the features would produce a different forest on each run.
    """
    return floor(value * 1e6)


def feature_array(values: Sequence[ColumnLike]) -> Column:
    """Assemble values into the ``features`` array, replacing nulls with the missing-value sentinel."""
    return array(
        *(coalesce(to_column(value).cast("double"), lit(_MISSING)) for value in values)
    ).alias("features")


def split_by_time(label: Column, ts: Column, test_from: datetime) -> Column:
    """Assign ``train`` before ``test_from``, ``test`` from then on, or ``unlabelled`` if the label or time is null."""
    time_split = when(ts < timestamp_literal(test_from), "train").otherwise("test")
    return (
        when(label.isNull() | ts.isNull(), "unlabelled")
        .otherwise(time_split)
        .alias("split")
    )


def train(examples: DataFrame, model_path: str) -> PipelineModel | None:
    """Fit a model on the ``train`` split and save it to a new path. Return ``None`` if the split is empty."""
    train_df = examples.filter(col("split") == "train").select("label", "features")
    class_counts = (
        train_df.groupBy("label").count().orderBy(desc("count"), "label").collect()
    )
    if not class_counts:
        log.warning("No labelled examples to learn from")
        return None
    labels = [row["label"] for row in class_counts]
    n_partitions = max(
        _MIN_TASKS,
        math.ceil(sum(row["count"] for row in class_counts) / _EXAMPLES_PER_TASK),
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}}
    # Bootstrap sampling depends on row position, so partitioning and order must depend only on the training data.
    sorted_df = (
        train_df.repartition(n_partitions, "features")
        .sortWithinPartitions("features", "label")
        .select(
            (array_position(lit(labels), col("label")) - 1.0).alias(
                "class", metadata=label_metadata
            ),
            array_to_vector(col("features")).alias("vector"),
        )
    )
    forest = RandomForestClassifier(
        featuresCol="vector",
        labelCol="class",
        numTrees=40,
        maxDepth=8,
        minInstancesPerNode=2,
        seed=_SEED,
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    model = PipelineModel([forest.fit(sorted_df), label_decoder])
    with draft_of(examples.sparkSession, model_path) as staging_path:
        model.save(staging_path)
    return model


def load(model_path: str) -> PipelineModel:
    """Load a model saved by :func:`train`."""
    return PipelineModel.load(model_path)


def score(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace ``features`` with the ``predicted`` label and its ``confidence``. Both are null if there is no model."""
    passthrough = examples.drop("features").columns
    if model is None:
        null_predictions = {
            "predicted": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return examples.select(*passthrough).withColumns(null_predictions)
    scored = model.transform(
        examples.withColumn("vector", array_to_vector(col("features")))
    )
    return scored.select(
        *passthrough,
        "predicted",
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def report_accuracy(scored: DataFrame) -> float | None:
    """Return the accuracy on the ``test`` split, and log it alongside the majority-class baseline."""
    label_counts = (
        scored.filter(col("split") == "test")
        .groupBy("label")
        .agg(
            count("*").alias("examples"),
            count_if(col("predicted") == col("label")).alias("right"),
        )
    )
    n_examples, n_correct, n_majority = label_counts.agg(
        F.sum("examples"), F.sum("right"), F.max("examples")
    ).first()
    if not n_examples:
        log.warning("No test examples, so the accuracy is unknown")
        return None
    accuracy = n_correct / n_examples
    log.info(
        "Test accuracy %.3f on %d examples; commonest label %.3f",
        accuracy,
        n_examples,
        n_majority / n_examples,
    )
    return accuracy
