"""Classifier training, evaluation, persistence and scoring, shared by all supervised jobs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    crc32,
    element_at,
    expr,
    get,
    isnotnull,
    lit,
)

from gridmill.workspace import write_table

logger = logging.getLogger(__name__)

# Fraction of documents held out from training.
HELD_OUT_SHARE = 0.2


def _holdout_hash() -> Column:
    """Hash ``doc_id`` to [0, 1) for the holdout split. Splitting a document's similar tables would cause leakage."""
    return crc32(col("doc_id").cast("binary")) / 2**32


def is_held_out() -> Column:
    """Return whether a row's document is in the holdout set, sized by ``HELD_OUT_SHARE``."""
    return _holdout_hash() < HELD_OUT_SHARE


@dataclass(frozen=True)
class Classifier:
    """A decision tree over examples with ``doc_id``, numeric ``features`` and a nullable class label ``known``.

    Attributes:
        classes: the class labels.
        folder: output directory for the ``model``, the document ``split`` and the ``quality`` report.
        max_depth: maximum depth of the tree.
        balanced: give every class the same total weight, regardless of its frequency.
    """

    classes: Sequence[str]
    folder: str
    max_depth: int = 10
    balanced: bool = False

    def learn(self, examples: DataFrame) -> DataFrame | None:
        """Train, save and evaluate a model, and return all examples scored, or ``None`` if none are labelled.

        ``examples`` is read several times, so materialize it first.
        """
        if not self.train(examples):
            return None
        scored = self.apply(examples)
        self.report(scored)
        return scored

    def train(self, examples: DataFrame) -> bool:
        """Fit the model on the training split and save it. Return ``False`` if there are no labelled examples.

        The labelled document with the highest hash is never held out, so the training set is never empty.
        """
        labelled = examples.filter("known IS NOT NULL")
        max_hash = labelled.agg(F.max(_holdout_hash())).first()[0]
        if max_hash is None:
            return False
        holdout_cutoff = min(HELD_OUT_SHARE, max_hash)
        split = examples.sparkSession.range(1, numPartitions=1).select(
            lit(holdout_cutoff).alias("held_out_below")
        )
        split.write.parquet(f"{self.folder}/split")
        labelled = labelled.filter(_holdout_hash() >= holdout_cutoff)
        counts = dict(labelled.groupBy("known").count().collect())
        weights = [
            max(counts.values()) / counts.get(name, 1) if self.balanced else 1.0
            for name in self.classes
        ]

        class_index = (
            array_position(lit(list(self.classes)), col("known")).cast("int") - 1
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.classes)}}
        training = labelled.select(
            array_to_vector(col("features")).alias("vector"),
            class_index.cast("double").alias("label", metadata=label_metadata),
            get(lit(weights), class_index).alias("weight"),
        )
        tree = DecisionTreeClassifier(
            featuresCol="vector",
            weightCol="weight",
            maxDepth=self.max_depth,
            minInstancesPerNode=3,
            impurity="entropy",
            seed=0,
        )
        tree.fit(training).save(f"{self.folder}/model")
        return True

    def apply(self, examples: DataFrame) -> DataFrame:
        """Score with the saved model, adding class ``probabilities``, ``predicted`` and ``confidence``."""
        model = DecisionTreeClassificationModel.load(f"{self.folder}/model")
        scored = model.transform(
            examples.withColumn("vector", array_to_vector(col("features")))
        )
        probabilities = scored.select(
            *examples.columns,
            vector_to_array(col("probability")).alias("probabilities"),
        )
        best_position = array_position("probabilities", col("confidence")).cast("int")
        return probabilities.withColumn(
            "confidence", array_max("probabilities")
        ).withColumn("predicted", element_at(lit(list(self.classes)), best_position))

    def report(self, scored: DataFrame) -> DataFrame:
        """Save and log per-class counts of examples and correct predictions on the holdout set."""
        holdout_cutoff = scored.sparkSession.read.parquet(
            f"{self.folder}/split"
        ).first()[0]
        held_out = scored.filter(
            isnotnull("known") & (_holdout_hash() < holdout_cutoff)
        )
        metrics = held_out.groupBy("known").agg(
            expr("count(*) AS n_examples"),
            expr("count_if(predicted = known) AS n_right"),
        )
        saved_metrics = write_table(metrics, f"{self.folder}/quality")
        for name, n_examples, n_correct in saved_metrics.collect():
            logger.info("held out: %d of %d right for %r", n_correct, n_examples, name)
        return saved_metrics
