"""Gradient-boosted tree classifier for candidate PII spans, with a calibrated threshold per kind.

The trees are trained with MLlib and then compiled to a single SQL expression, so that scoring runs
as ordinary generated code within the candidate scan.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from taxonrisk.domain import InputError
from taxonrisk.llm.core.corpus import coalesce_by_size
from taxonrisk.llm.pii.candidates import PII_KINDS, features, generate_candidates
from taxonrisk.operators.schema import stack
from taxonrisk.runtime import Scratch

# Width of the margin bins used to aggregate held-out candidates during calibration.
_BIN_WIDTH = 0.05


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: a ``margin`` SQL expression over the features and a threshold per kind."""

    margin: str
    thresholds: Mapping[str, float]

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add ``margin`` and ``accepted`` to candidates. Rule matches are always accepted."""
        thresholds = lit([self.thresholds.get(kind, 0.0) for kind in PII_KINDS])
        threshold = map_from_arrays(lit(list(PII_KINDS)), thresholds)[col("kind")]
        # Explode single-element arrays so values are computed once, not per tree split or filter.
        feature_struct = struct(
            *(value.alias(name) for name, value in features().items())
        )
        scored = candidates.select("*", inline(array(feature_struct)))
        margin = when(isnull("generator"), float("inf")).otherwise(expr(self.margin))
        scored = scored.select(
            *candidates.columns, explode(array(margin)).alias("margin")
        )
        return scored.withColumn("accepted", col("margin") >= threshold)


def train_span_model(
    examples: DataFrame,
    calibration: DataFrame | None = None,
    min_probability: float = 0.5,
    num_trees: int = 15,
    max_depth: int = 5,
) -> SpanModel:
    """Train on ``examples`` with ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if its intersection over union with a true span of the same kind is at
    least 0.8. Each kind's threshold is the margin at which the isotonic estimate of the positive
    probability reaches ``min_probability`` on the held-out ``calibration`` examples. These should be
    written independently of the training examples; if omitted, a third of ``examples`` is held out.

    Null or empty texts yield no candidates and do not affect training. Null ``spans`` are treated
    as empty, and rows are not deduplicated. Raises ``InputError`` if no training example has a
    candidate. Kinds absent from the calibration data use a threshold of 0.
    """
    if calibration is None:
        held_out = pmod(xxhash64("text"), 3) == 0
        examples, calibration = examples.filter(~held_out), examples.filter(held_out)
    all_examples = stack(
        df.select("text", "spans", lit(is_held_out).alias("held_out"))
        for df, is_held_out in ((examples, False), (calibration, True))
    )
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    with Scratch(examples.sparkSession) as scratch:
        labelled = _label_candidates(all_examples, scratch)
        feature_vector = array_to_vector(array(*features().values())).alias("features")
        training = scratch.store(
            labelled.filter("NOT held_out").select("label", feature_vector)
        )
        if training.isEmpty():
            raise InputError("the examples hold no candidate spans to learn from")
        margin_sql = _model_to_sql(classifier.fit(training), list(features()))
        scored = SpanModel(margin_sql, {}).judge(labelled.filter("held_out"))
        bins = scored.groupBy("kind", floor(col("margin") / _BIN_WIDTH))
        gains_by_kind = defaultdict(list)
        for kind, bin_index, gain in bins.agg(
            F.sum(col("label") - min_probability)
        ).collect():
            gains_by_kind[kind].append(((bin_index + 0.5) * _BIN_WIDTH, gain))
    return SpanModel(
        margin_sql,
        {kind: calibrate_threshold(gains) for kind, gains in gains_by_kind.items()},
    )


def _label_candidates(examples: DataFrame, scratch: Scratch) -> DataFrame:
    def matches_candidate(true_span: Column) -> Column:
        intersection = least("end", true_span["end"]) - greatest(
            "start", true_span["start"]
        )
        union = greatest("end", true_span["end"]) - least("start", true_span["start"])
        return (true_span["kind"] == col("kind")) & (5 * intersection >= 4 * union)

    row_id = monotonically_increasing_id().alias("row")
    indexed = scratch.store(examples.select(row_id, "*"))
    candidates = (
        generate_candidates(indexed)
        .filter("generator IS NOT NULL")
        .join(indexed.drop("text"), "row")
    )
    label = when(exists("spans", matches_candidate), 1.0).otherwise(0.0)
    return coalesce_by_size(scratch.store(candidates.withColumn("label", label)))


def _model_to_sql(model: GBTClassificationModel, feature_names: Sequence[str]) -> str:
    """Build SQL for the weighted sum of the trees by parsing their debug strings."""

    def parse_subtree(lines: Iterator[str]) -> str:
        line = next(lines)
        split = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
        if not split:
            return f"{line.split()[-1]}D"
        left = parse_subtree(lines)
        _ = next(lines)
        right = parse_subtree(lines)
        return f"IF({feature_names[int(split[1])]} <= {split[2]}D, {left}, {right})"

    tree_lines = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return " + ".join(
        f"{w}D * {parse_subtree(lines)}"
        for w, lines in zip(model.treeWeights, tree_lines)
    )


def calibrate_threshold(gains: Sequence[tuple[float, float]]) -> float:
    """Return the minimum margin for accepting a candidate, given ``(margin, gain)`` per bin.

    A bin's gain is its number of positives minus the number expected at the target probability.
    The threshold that maximizes the total gain above it is exactly where isotonic regression
    crosses that probability. Within a gap between two bins, the value closest to 0 is chosen.
    """
    sorted_bins = sorted(gains, reverse=True)
    cumulative_gains = list(accumulate((gain for _, gain in sorted_bins), initial=0.0))
    margins = [math.inf, *(margin for margin, _ in sorted_bins), -math.inf]
    best_index = cumulative_gains.index(max(cumulative_gains))
    return min(
        max(0.0, margins[best_index + 1] + _BIN_WIDTH / 2),
        margins[best_index] - _BIN_WIDTH / 2,
    )
