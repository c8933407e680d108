"""Find reassessment candidates: species that out-of-fold predictions classify as threatened."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, pmod, struct, when, xxhash64

from taxonrisk.domain import SPECIES_KEY, LABEL_COLUMN, SEED, get_row_id_columns
from taxonrisk.functions.text import name_key
from taxonrisk.models.classifiers import Trainer
from taxonrisk.models.inputs import TAXON_INPUTS, impute_inputs, numeric_inputs
from taxonrisk.operators.metrics import serving_prediction
from taxonrisk.operators.ordering import with_global_row_number
from taxonrisk.operators.schema import stack
from taxonrisk.runtime import materialize, run_concurrently


def reassessment_candidates(
    features: DataFrame, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each row's ``fold`` and its out-of-fold logistic regression ``probability``.

    Rows with the same species key share a fold. A ``candidate`` is labelled not threatened but
    predicted threatened at the serving threshold; ``rank`` orders candidates by descending
    probability. A fold with no training rows gets a probability of 0.5, and a fold whose training
    rows all have the same label gets that label as its probability.
    """
    id_columns = get_row_id_columns(features)
    inputs = [*TAXON_INPUTS, *numeric_inputs(features)]
    features = features.withColumn(SPECIES_KEY, name_key(col("scientific_name")))
    fallback_key = when(isnull(SPECIES_KEY), struct(*id_columns))
    fold = pmod(xxhash64(lit(seed), SPECIES_KEY, fallback_key), lit(n_folds)).cast(
        "int"
    )
    output_columns = [*id_columns, SPECIES_KEY, "category_final", LABEL_COLUMN]
    imputed = impute_inputs(features, inputs).select(*output_columns, *inputs)
    dataset = materialize(imputed.withColumn("fold", fold))
    fold_counts = dataset.groupBy("fold", LABEL_COLUMN).count().collect()

    def score_fold(fold_id: int) -> DataFrame:
        holdout = dataset.filter(col("fold") == fold_id)
        class_counts = {
            y: sum(n for f, label, n in fold_counts if f != fold_id and label == y)
            for y in (0, 1)
        }
        if not all(class_counts.values()):
            fallback_probability = next(
                (float(label) for label, n in class_counts.items() if n), 0.5
            )
            return holdout.withColumn("probability", lit(fallback_probability))
        return (
            Trainer(dataset.filter(col("fold") != fold_id), class_counts)
            .logistic()
            .score(holdout)
        )

    jobs = {str(fold_id): partial(score_fold, fold_id) for fold_id in range(n_folds)}
    is_candidate = (col(LABEL_COLUMN) < serving_prediction(col("probability"))).alias(
        "candidate"
    )
    scores = stack(run_concurrently(features.sparkSession, jobs).values())
    scores = materialize(
        scores.select(*output_columns, "fold", "probability", is_candidate)
    )
    sort_order = [desc("probability"), *id_columns]
    ranked = with_global_row_number(scores.filter("candidate"), sort_order, "rank")
    return stack([ranked, scores.filter("NOT candidate")])
