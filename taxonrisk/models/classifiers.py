"""Train, save and apply class-balanced logistic regression and random forest models."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, struct

from taxonrisk.domain import LABEL_COLUMN, SEED, InputError, get_row_id_columns
from taxonrisk.functions.categories import threat_status
from taxonrisk.models.encoding import MAX_TAXA, FEATURES_COL, Encoder
from taxonrisk.models.inputs import impute_inputs, numeric_inputs
from taxonrisk.operators.metrics import serving_prediction
from taxonrisk.runtime import checkpoint, one_reducer_per_core, get_parallelism

LOGISTIC_MODEL_NAME = "Logistic Regression"
FOREST_MODEL_NAME = "Random Forest"

# Name of the saved pipeline within a model directory.
ARTIFACT_NAME = "threat_model"

# Below this many rows, task startup costs more than computing the gradient.
_LOGISTIC_ROWS_PER_TASK = 50_000

# At this tolerance, probabilities are on average within 0.001 of those at the exact optimum.
_LOGISTIC_TOLERANCE = 1e-5

# The forest's partition count depends only on the data, so trees are reproducible on any cluster.
_FOREST_ROWS_PER_TASK = 100_000
_FOREST_BYTES_PER_TASK = 256 << 20
_MIN_FOREST_TASKS = 8

# Candidate split thresholds per numeric input. Taxa are declared as categorical features, so even
# rare ones are considered.
_SPLIT_CANDIDATES = 64


def balanced_weights(label_counts: Mapping[int, int]) -> dict[int, float]:
    """Return per-row class weights that give every observed label the same total weight."""
    nonzero_counts = {label: count for label, count in label_counts.items() if count}
    total = sum(nonzero_counts.values())
    return {
        label: total / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }


def forest_partition_count(n_rows: int, width: int, trees: int) -> int:
    """Return a partition count that bounds the training data each task reads per pass.

    Regardless of sparsity, MLlib stores one integer for each of a row's ``width`` features, plus
    one bootstrap sample count per tree.
    """
    partitions_by_size = math.ceil(
        n_rows * 4 * (width + trees) / _FOREST_BYTES_PER_TASK
    )
    return max(
        partitions_by_size, math.ceil(n_rows / _FOREST_ROWS_PER_TASK), _MIN_FOREST_TASKS
    )


@dataclass(frozen=True)
class ThreatModel:
    """A fitted classifier and its encoder, for scoring raw batch or streaming input."""

    encoder: Encoder
    classifier: ProbabilisticClassificationModel

    def classify(self, df: DataFrame) -> DataFrame:
        """Return all stage outputs, the threat ``probability`` and the imputed input ``row``."""
        # Pack the input into a struct so its column names cannot collide with stage outputs.
        imputed_df = impute_inputs(df, self.encoder.inputs)
        packed_df = imputed_df.select(struct("*").alias("row"), *self.encoder.inputs)
        scored_df = self.classifier.transform(self.encoder.transform(packed_df))
        probabilities = vector_to_array(col(self.classifier.getProbabilityCol()))
        # A model trained without any threatened species has no positive class.
        return scored_df.withColumn(
            "probability", coalesce(get(probabilities, 1), lit(0.0))
        )

    def score(self, df: DataFrame, output: str = "probability") -> DataFrame:
        """Return ``df`` with imputed inputs and the threat probability in the ``output`` column."""
        return self.classify(df.drop(output)).select(
            "row.*", col("probability").alias(output)
        )

    def serve(self, df: DataFrame) -> DataFrame:
        """Run :meth:`score` and add the serving columns ``predicted`` and ``predicted_status``."""
        prediction = serving_prediction(col("probability"))
        return self.score(df).withColumns(
            {"predicted": prediction, "predicted_status": threat_status(prediction)}
        )

    def save(self, model_dir: str) -> None:
        """Save inputs, encoding, scaling and classifier as one artifact, overwriting any old one."""
        pipeline = PipelineModel([*self.encoder.stages, self.classifier])
        pipeline.write().overwrite().save(f"{model_dir}/{ARTIFACT_NAME}")

    @classmethod
    def load(cls, model_dir: str) -> "ThreatModel":
        *encoder_stages, classifier = PipelineModel.load(
            f"{model_dir}/{ARTIFACT_NAME}"
        ).stages
        return cls(Encoder(encoder_stages), classifier)


class Trainer:
    """Fits classifiers on ``train_df`` with a shared encoder and balanced class weights.

    ``label_counts`` gives the number of rows per label. No other data is used for fitting.
    The vocabulary is sent to every executor, so input with more than ``max_taxa`` taxa is rejected.
    """

    _COLUMNS = {
        "featuresCol": FEATURES_COL,
        "labelCol": LABEL_COLUMN,
        "weightCol": "weight",
        "probabilityCol": "class_probabilities",
    }

    def __init__(
        self,
        train_df: DataFrame,
        label_counts: Mapping[int, int],
        numeric_cols: Sequence[str] | None = None,
        max_taxa: int = MAX_TAXA,
    ):
        self._size = sum(label_counts.values())
        if not self._size:
            raise InputError("there are no species to train on")
        self._rows = train_df
        self._weights = balanced_weights(label_counts)
        self.encoder = Encoder.fit(
            train_df, numeric_cols or numeric_inputs(train_df), max_taxa
        )

    def _examples(self, df: DataFrame) -> DataFrame:
        weight = get(
            lit([self._weights.get(label, 0.0) for label in (0, 1)]), LABEL_COLUMN
        )
        return self.encoder.transform(df).select(
            FEATURES_COL, LABEL_COLUMN, weight.alias("weight")
        )

    def _fit(
        self, estimator: ProbabilisticClassifier, n_partitions: int
    ) -> ThreatModel:
        # Checkpoint to truncate the lineage and avoid re-encoding on every iteration. This also
        # fixes the row order, so a retried task draws the same bootstrap samples.
        id_cols = get_row_id_columns(self._rows)
        sorted_df = self._rows.repartition(n_partitions, *id_cols).sortWithinPartitions(
            *id_cols
        )
        classifier = estimator.fit(checkpoint(self._examples(sorted_df)))
        # The training summary references the session and would be serialised with the model into
        # every task, which fails if the session has ever used an Observation.
        classifier._java_obj.setSummary(
            sorted_df.sparkSession._jvm.scala.Option.empty()
        )
        return ThreatModel(self.encoder, classifier)

    def logistic(self, max_iterations: int = 1000) -> ThreatModel:
        """Fit a logistic regression on total weighted log loss plus half the squared L2 norm."""
        # MLlib averages the loss, so the penalty must also be divided by the total weight.
        estimator = LogisticRegression(
            maxIter=max_iterations,
            tol=_LOGISTIC_TOLERANCE,
            regParam=1 / self._size,
            standardization=False,
            family="binomial",
            **self._COLUMNS,
        )
        n_partitions = math.ceil(self._size / _LOGISTIC_ROWS_PER_TASK)
        return self._fit(
            estimator, min(n_partitions, get_parallelism(self._rows.sparkSession))
        )

    def forest(
        self,
        trees: int = 100,
        max_depth: int = 10,
        min_leaf_rows: int = 3,
        seed: int = SEED,
    ) -> ThreatModel:
        """Fit a random forest with Gini impurity, bootstrapping and sqrt(n) features per split."""
        # Caching node IDs would make every pass read all rows twice.
        estimator = RandomForestClassifier(
            numTrees=trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy="sqrt",
            impurity="gini",
            maxBins=_SPLIT_CANDIDATES,
            cacheNodeIds=False,
            seed=seed,
            **self._COLUMNS,
        )
        # Limit reducers: every task sends each one the metadata for all features with its counts.
        with one_reducer_per_core(self._rows.sparkSession):
            return self._fit(
                estimator, forest_partition_count(self._size, self.encoder.width, trees)
            )
