"""Train a toxicity classifier with weak supervision and use it to score documents.

1. Mine lexicons at several precision thresholds from any available labels to extend the seed voters.
2. Apply all voters to all documents and fit a label model to estimate each voter's reliability.
3. Use the label model's posterior as the soft label of every document, labelled or not.
4. Fit a logistic regression to these soft labels alone, using predictive terms mined from the
   whole corpus. This lets the classifier generalise to words that no voter covers.

Terms, lexicons and weights stay in DataFrames throughout and are matched to texts with joins.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    udf,
    when,
    xxhash64,
)

from taxonrisk.llm.core.corpus import IsolatedTable, coalesce_by_size
from taxonrisk.llm.toxicity.label_model import fit_label_model
from taxonrisk.llm.toxicity.lexicons import mine_predictive_terms
from taxonrisk.llm.toxicity.voters import (
    VoterPanel,
    group_lexicons_by_term,
    compute_votes,
)
from taxonrisk.operators.joins import bloom_semi_join, bloom_anti_join
from taxonrisk.operators.ordering import with_global_row_number
from taxonrisk.operators.schema import stack
from taxonrisk.runtime import Scratch, materialize, create_small_df

# Mined lexicon name -> (contains stems rather than whole words, minimum term precision).
MINED_LEXICONS = {
    "words_0.7": (False, 0.7),
    "stems_0.7": (True, 0.7),
    "words_0.5": (False, 0.5),
    "stems_0.5": (True, 0.5),
}

# Minimum precision for a term to be used as a classifier feature.
FEATURE_MIN_PRECISION = 0.4

# Regularisation strength and L1 ratio. The L1 penalty zeroes out spurious terms, whose small
# weights would otherwise add up in a long text.
_REG_STRENGTH = 0.5
_ELASTIC_NET_RATIO = 0.7

_POSTERIOR_SCHEMA = "votes array<boolean>, toxic double"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over a table of ``terms`` and the voters of ``panel``.

    Each row of ``terms`` has a ``term``, its ``lexicons`` and its ``weight``, which is null if the
    term is only used by voters. A word too rare to have its own weight still contributes through
    its lexicon's voter weights.
    """

    terms: DataFrame
    panel: VoterPanel
    voter_weights: Sequence[float]
    intercept: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if ``score >= 0.5``.

    The score depends only on the full, untruncated text, so duplicate rows get the same score.
    A null or empty text scores the same as one with no predictive terms. Other columns pass
    through, and empty input produces empty output.
    """
    table = IsolatedTable(docs)
    # doc_id is in the key only to avoid skew by spreading duplicate texts across tasks.
    keyed_df = table.rows.withColumn("key", struct("doc_id", _identity()))
    voter_logits = (
        col("votes")[i].cast("int") * w for i, w in enumerate(model.voter_weights)
    )
    term_logit = aggregate(
        array_compact("found.weight"), lit(0.0), lambda acc, x: acc + x
    )
    score = 1 / (1 + exp(-sum(voter_logits, term_logit + model.intercept)))
    with Scratch(docs.sparkSession) as scratch:
        votes_df = compute_votes(
            keyed_df.select("key", _sanitized_text()), model.panel, model.terms, scratch
        )
        scores = materialize(votes_df.select("key", score.alias("score")))
    predicted = (col("score") >= 0.5).cast("int")
    return table.restore(
        keyed_df.join(scores, "key"), score=col("score"), predicted=predicted
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_panel: VoterPanel = VoterPanel(),
    max_weights: int = 1 << 18,
) -> ToxicityModel:
    """Train on all ``docs``, using any ``labels`` (columns ``doc_id`` and ``toxic``, 0 or 1).

    The mined lexicons and the model keep every term that meets their precision threshold. The
    regression fits at most ``max_weights`` term weights; beyond that, terms share weights.

    If ``labels`` is empty, only ``seed_panel`` votes. Null labels are ignored, and conflicting
    labels for an id or a text resolve to toxic. Duplicate texts count as one example.
    """
    spark = docs.sparkSession
    panel = replace(seed_panel, mined=tuple(MINED_LEXICONS))
    texts = IsolatedTable(docs).rows.select(
        "doc_id", _identity().alias("key"), _sanitized_text()
    )
    with Scratch(spark) as scratch:
        valid_labels = (
            labels.filter("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
        )
        text_labels = texts.join(valid_labels, "doc_id").groupBy("key")
        text_labels = scratch.store(
            text_labels.agg(F.max("toxic").cast("double").alias("toxic"))
        )
        entries = scratch.store(
            panel.entries(spark).union(
                _mine_lexicon_entries(_join_texts_to_probabilities(texts, text_labels))
            )
        )

        votes_df = compute_votes(
            texts, panel, scratch.store(group_lexicons_by_term(entries)), scratch
        ).drop("found")
        posteriors, no_vote_posterior = _compute_posteriors(
            scratch.store(votes_df), text_labels, len(panel.voters)
        )
        flagged_df = scratch.store(
            posteriors.filter(array_contains("votes", True)).drop("votes")
        )
        soft_labelled_df = _distinct_labelled_texts(
            texts, flagged_df, no_vote_posterior, scratch
        )
        predictive_terms = scratch.store(
            mine_predictive_terms(soft_labelled_df, FEATURE_MIN_PRECISION).select(
                "term"
            )
        )

        # Feature vector layout: voters first, then the predictive terms.
        n_voters = len(panel.voters)
        numbered_terms = with_global_row_number(predictive_terms, ["term"], "number")
        feature_index = (
            (n_voters + (col("number") - 1) % max_weights).cast("int").alias("feature")
        )
        term_features = numbered_terms.select("term", feature_index)
        text_features = compute_votes(
            texts, VoterPanel({}, {}), term_features, scratch
        ).select("key", "found.feature")
        voter_indices = F.filter(lit(list(range(n_voters))), lambda i: col("votes")[i])
        active_indices = concat(
            voter_indices, sort_array(array_distinct("feature"))
        ).alias("features")
        examples = text_features.join(posteriors, "key").select(active_indices, "toxic")
        n_features = n_voters + min(predictive_terms.count(), max_weights)
        weights, intercept = _fit_to_soft_labels(examples, n_features, scratch)

        weights_df = create_small_df(
            spark, list(enumerate(weights)), "feature int, weight double"
        )
        weights_df = term_features.join(broadcast(weights_df), "feature").drop(
            "feature"
        )
        terms = materialize(
            group_lexicons_by_term(stack([entries, predictive_terms])).join(
                weights_df, "term", "left"
            )
        )
    return ToxicityModel(terms, panel, weights[:n_voters], intercept)


def _sanitized_text() -> Column:
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def _identity() -> Column:
    """Build a deduplication key from two 64-bit hashes. Texts with equal keys are assumed equal."""
    return struct(*(xxhash64(lit(i), "text").alias(f"hash_{i}") for i in (0, 1)))


def _join_texts_to_probabilities(
    texts: DataFrame, probabilities: DataFrame
) -> DataFrame:
    """Return one ``text`` and its ``toxic`` value per ``key`` in the stored ``probabilities``."""
    return _deduplicate_texts(bloom_semi_join(texts, probabilities, "key")).join(
        probabilities, "key"
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    return texts.select("key", "text").dropDuplicates(["key"])


def _distinct_labelled_texts(
    texts: DataFrame, flagged_df: DataFrame, no_vote_posterior: float, scratch: Scratch
) -> DataFrame:
    """Return distinct texts with ``toxic`` labels, shuffling only duplicate and flagged texts."""
    duplicate_keys = texts.groupBy("key").count().filter("count > 1")
    keys_to_shuffle = scratch.store(
        duplicate_keys.select("key").union(flagged_df.select("key"))
    )
    joined_df = _deduplicate_texts(bloom_semi_join(texts, keys_to_shuffle, "key")).join(
        flagged_df, "key", "left"
    )
    return stack([joined_df, bloom_anti_join(texts, keys_to_shuffle, "key")]).fillna(
        {"toxic": no_vote_posterior}
    )


def _mine_lexicon_entries(labelled_df: DataFrame) -> DataFrame:
    terms = mine_predictive_terms(
        labelled_df, min(threshold for _, threshold in MINED_LEXICONS.values())
    )
    lexicon_names = (
        when(
            (col("term").endswith("*") == uses_stems) & (col("precision") >= threshold),
            name,
        )
        for name, (uses_stems, threshold) in MINED_LEXICONS.items()
    )
    return terms.select(
        "term", explode(array_compact(array(*lexicon_names))).alias("lexicon")
    )


def _compute_posteriors(
    votes_df: DataFrame, text_labels: DataFrame, n_voters: int
) -> tuple[DataFrame, float]:
    """Return ``votes_df`` with the label model's ``toxic`` posterior, and the no-vote posterior.

    Only distinct vote patterns are collected and broadcast. Their number is bounded by the panel
    size, regardless of corpus size.
    """
    pattern_counts = (
        votes_df.join(text_labels, "key", "left").groupBy("votes", "toxic").count()
    )
    patterns = sorted(pattern_counts.collect(), key=str)
    votes = np.array([row.votes for row in patterns], bool).reshape(-1, n_voters)
    labels, counts = np.array([row[1:] for row in patterns], float).reshape(-1, 2).T
    model = fit_label_model(votes, counts, labels)
    posteriors = dict(zip(map(tuple, votes.tolist()), model.posterior(votes).tolist()))
    lookup_df = create_small_df(
        votes_df.sparkSession, list(posteriors.items()), _POSTERIOR_SCHEMA
    )
    no_votes = np.zeros((1, n_voters), bool)
    return (
        votes_df.join(broadcast(lookup_df), "votes"),
        model.posterior(no_votes).item(),
    )


def _fit_to_soft_labels(
    examples: DataFrame, n_features: int, scratch: Scratch
) -> tuple[list[float], float]:
    """Fit a logistic regression to soft labels and return its weights and intercept.

    Texts with identical features are aggregated into one weighted row per label.
    """
    label_weights = array(F.sum(1 - col("toxic")), F.sum("toxic")).alias("shares")
    aggregated_df = examples.groupBy("features").agg(label_weights)
    train_df = scratch.store(
        aggregated_df.select("features", posexplode("shares").alias("label", "weight"))
    )
    total_weight, toxic_weight, max_active_features = train_df.selectExpr(
        "sum(weight)", "sum(weight * label)", "max(size(features))"
    ).first()
    if not max_active_features or not 0 < toxic_weight < total_weight:
        odds = ((toxic_weight or 0) + 0.1) / (
            (total_weight or 0) - (toxic_weight or 0) + 0.9
        )
        return [0.0] * n_features, math.log(odds)

    @udf(returnType=VectorUDT(), useArrow=False)
    def to_sparse_vector(indices: list[int]) -> SparseVector:
        return SparseVector(n_features, indices, np.ones(len(indices)))

    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REG_STRENGTH / total_weight,
        elasticNetParam=_ELASTIC_NET_RATIO,
        standardization=False,
        maxIter=60,
    ).fit(
        coalesce_by_size(
            scratch.store(train_df.withColumn("features", to_sparse_vector("features")))
        )
    )
    return regression.coefficients.toArray().tolist(), regression.intercept
