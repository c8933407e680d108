"""Per-row feature contributions for a random forest, based on decision paths (Saabas, 2014).

A node's value is the weighted fraction of threatened training samples that reach it. The change in
value from parent to child is attributed to the parent's split feature. Contributions depend only
on the leaf, so they are precomputed per leaf from the saved model. MLlib then predicts each row's
leaf indices, and their contributions are summed without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from taxonrisk.domain import InputError
from taxonrisk.models.classifiers import ARTIFACT_NAME, ThreatModel


class ForestExplainer:
    """Explainer for the random forest saved in ``model_dir``. Stores at most one row per leaf."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.model = ThreatModel.load(model_dir)
        if not self.model.classifier.hasParam("numTrees"):
            raise InputError(f"the model in {model_dir} is not a forest")
        self.model.classifier.setLeafCol("leaves")
        self.effects = [f"effect_{name}" for name in self.model.encoder.inputs]

        data_path = (
            f"{model_dir}/{ARTIFACT_NAME}/stages/*_{self.model.classifier.uid}/data"
        )
        tree_ids, left, right, split_features, values = _load_node_arrays(
            spark.read.parquet(data_path)
        )
        roots = np.flatnonzero(np.diff(tree_ids, prepend=-1))
        input_indices = np.array(
            [self.model.encoder.inputs.index(n) for n, _ in self.model.encoder.terms]
        )
        contributions = np.zeros((len(tree_ids), len(self.effects)))
        level = roots
        while len(split_nodes := level[left[level] >= 0]):
            parents = np.tile(split_nodes, 2)
            level = roots[tree_ids[parents]] + np.append(
                left[split_nodes], right[split_nodes]
            )
            contributions[level] = contributions[parents]
            contributions[level, input_indices[split_features[parents]]] += (
                values[level] - values[parents]
            )

        self.baseline = float(values[roots].mean())
        self._leaf_credits = contributions[left < 0] / len(roots)
        self._first_leaves = np.searchsorted(tree_ids[left < 0], tree_ids[roots])

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, plus the ``baseline`` and ``effects`` columns that sum to it.

        The encoded features of a taxonomy input are combined into one effect. Supports both batch
        and streaming DataFrames.
        """
        contributions = self._leaf_credits
        leaf_offsets = self._first_leaves
        effect_cols = self.effects

        @arrow_udf(", ".join(f"{name} double" for name in effect_cols))
        def sum_contributions(leaves: pa.Array) -> pa.Array:
            leaf_ids = (
                leaves.flatten().to_numpy().astype(int).reshape(-1, len(leaf_offsets))
            )
            totals = sum(
                contributions[tree_leaves]
                for tree_leaves in (leaf_ids + leaf_offsets).T
            )
            return pa.StructArray.from_arrays(
                list(map(pa.array, totals.T)), effect_cols
            )

        scored = self.model.classify(df.drop("probability", "baseline", *effect_cols))
        explained = scored.withColumn(
            "effects", sum_contributions(vector_to_array(col("leaves")))
        )
        baseline = lit(self.baseline).alias("baseline")
        return explained.select("row.*", "probability", baseline, "effects.*")


def _load_node_arrays(model_data: DataFrame) -> list[np.ndarray]:
    """Load a saved forest's node columns as arrays. MLlib indexes nodes and leaves in pre-order."""
    nodes = (
        model_data.select("treeID", "nodeData.*")
        .orderBy("treeID", "id")
        .selectExpr(
            *("treeID", "leftChild", "rightChild", "split.featureIndex"),
            "coalesce(try_divide(get(impurityStats, 1), impurityStats[0] + get(impurityStats, 1)), 0)",
        )
    )
    return [column.to_numpy() for column in nodes.toArrow().columns]
