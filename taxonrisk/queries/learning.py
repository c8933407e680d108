"""Queries that prepare, train and serve threat classifiers on the feature table.

The scoring queries are self-contained: each trains, saves and reloads the serving model, a random
forest. If a saved model already exists, use :mod:`taxonrisk.plans.serving` directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from taxonrisk.domain import DATA_DEFICIENT, LABEL_COLUMN, MODELLED_CATEGORIES
from taxonrisk.models import classifiers, evaluation, inputs
from taxonrisk.models.classifiers import ThreatModel, Trainer
from taxonrisk.models.encoding import TaxonEncoder, fit_scaler, scaled_name
from taxonrisk.operators import metrics, sampling
from taxonrisk.operators.schema import select_columns
from taxonrisk.operators.taxonomy import taxonomy_domains
from taxonrisk.plans import reassessment, serving, training
from taxonrisk.plans.feature_build import Sources
from taxonrisk.plans.scenarios import validate_scenarios
from taxonrisk.queries.features import (
    labelled,
    materialize_feature_table,
    load_with_sighting_features,
)
from taxonrisk.runtime import materialize, create_scratch_dir, create_small_df
from taxonrisk.sources.tables import read_table

_INPUT_LEVELS = ("class", "order", "family")


def materialize_modelling_features(
    spark: SparkSession, folder: str, categories: Sequence[str] = MODELLED_CATEGORIES
) -> DataFrame:
    """Materialize the columns used in training and serving, which scan them repeatedly."""
    features = Sources.from_tables(spark, folder).measured(_INPUT_LEVELS, categories)
    metadata_columns = [
        "row_id",
        "scientific_name",
        "main_common_name",
        "category_final",
    ]
    return materialize(
        select_columns(
            features,
            [*metadata_columns, *inputs.ALL_INPUTS, LABEL_COLUMN],
            strict=False,
        )
    )


def train_and_save_forest(features: DataFrame) -> str:
    """Train the serving model on ``features``, save it to a scratch directory and return its path."""
    model_folder = create_scratch_dir(features.sparkSession)
    training.publish_forest(training.split_model_input(features), model_folder)
    return model_folder


def _train_and_load_forest(features: DataFrame) -> ThreatModel:
    return ThreatModel.load(train_and_save_forest(features))


def _split_sizes(spark: SparkSession, folder: str) -> sampling.SplitSizes:
    return sampling.SplitSizes.of(sampling.label_counts(labelled(spark, folder)))


def model_input(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three taxonomy features, ten numeric features and the label, without nulls."""
    return inputs.model_input(
        load_with_sighting_features(spark, folder, *_INPUT_LEVELS)
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each species' 80/20 train/test assignment and the test row count for its label."""
    split = sampling.stratified_split(
        materialize(labelled(spark, folder).select("row_id", LABEL_COLUMN))
    )
    test_count = get(
        lit([split.sizes.test[0], split.sizes.test[1]]), LABEL_COLUMN
    ).cast("long")
    return split.rows.select(
        "row_id", LABEL_COLUMN, test_count.alias("label_test_rows"), "split"
    )


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Index each scenario's taxa in a vocabulary fitted on all known species; null if unseen."""
    known_taxa = labelled(spark, folder, *_INPUT_LEVELS).select(*inputs.TAXON_INPUTS)
    encoder = TaxonEncoder.fit(
        materialize(inputs.impute_inputs(known_taxa, inputs.TAXON_INPUTS))
    )
    scenarios = inputs.impute_inputs(
        read_table(spark, folder, "scenarios"), inputs.TAXON_INPUTS
    )
    position_columns = [f"{level}_position" for level in _INPUT_LEVELS]
    output_columns = {"width": lit(encoder.width)} | dict(
        zip(position_columns, encoder.positions())
    )
    return (
        encoder.transform(scenarios)
        .withColumns(output_columns)
        .select("scenario_id", *output_columns)
    )


def standardize_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the ten numeric features with a scaler fitted on all species."""
    numeric_columns = inputs.RANGE_INPUTS + inputs.SIGHTING_INPUTS
    df = materialize(
        load_with_sighting_features(spark, folder).select("row_id", *numeric_columns)
    )
    return (
        fit_scaler(df, numeric_columns)
        .transform(df)
        .select("row_id", *map(scaled_name, numeric_columns))
    )


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each species' feature vector, using an encoder fitted on the training set only."""
    split = training.split_model_input(materialize_modelling_features(spark, folder))
    encoder = training.create_trainer(split).encoder
    return encoder.describe_vectors(split.rows).drop(*encoder.inputs)


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class weights that balance threatened and non-threatened species in training."""
    counts = _split_sizes(spark, folder).train
    weights = classifiers.balanced_weights(counts)
    rows = [(label, counts[label], weight) for label, weight in weights.items()]
    return create_small_df(
        spark, rows, f"{LABEL_COLUMN} int, n_train long, weight double"
    )


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test metrics for a baseline that always predicts the majority training label."""
    return evaluation.majority_baseline(spark, _split_sizes(spark, folder))


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression on the training set and score all species."""
    split = training.split_model_input(materialize_modelling_features(spark, folder))
    return evaluation.predict(training.create_trainer(split).logistic(), split.rows)


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression on all species and return each feature's effect on the odds."""
    input_df = inputs.model_input(materialize_modelling_features(spark, folder))
    model = Trainer(input_df, sampling.label_counts(input_df)).logistic()
    return evaluation.logistic_coefficients(model, input_df)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest on the training set and score all species."""
    return training.evaluate_forest(
        materialize_modelling_features(spark, folder), create_scratch_dir(spark)
    )


def forest_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the random forest's precision, recall, F1 and confusion matrix on the test set."""
    return training.forest_holdout_report(materialize_modelling_features(spark, folder))


def reassessment_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score each species with its name held out of training and rank reassessment candidates."""
    return reassessment.reassessment_candidates(
        load_with_sighting_features(spark, folder, *_INPUT_LEVELS)
    )


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the baseline, logistic regression and random forest on five holdout metrics."""
    return training.compare_models(
        materialize_modelling_features(spark, folder), create_scratch_dir(spark)
    )


def occurrence_feature_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the gain from adding the sighting features to the logistic regression."""
    split = training.split_model_input(materialize_modelling_features(spark, folder))
    return evaluation.occurrence_feature_gain(split)


def train_serving_model(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain, save and reload the serving model, then return its summary."""
    features = materialize_feature_table(spark, folder)
    return training.train_serving_model(spark, features, create_scratch_dir(spark))


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the serving model's 13 inputs by feature importance."""
    split = training.split_model_input(materialize_modelling_features(spark, folder))
    return evaluation.feature_importance(spark, training.create_trainer(split).forest())


def score_species(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving model's risk score and prediction for each species."""
    features = materialize_modelling_features(spark, folder)
    return serving.score_species(
        features, _train_and_load_forest(features), create_scratch_dir(spark)
    )


def risk_score_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the signed contributions of the 13 features to each species' risk score."""
    features = materialize_modelling_features(spark, folder)
    return serving.explain_species(features, train_and_save_forest(features))


def prediction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often the serving model's prediction matches the true label, per category."""
    features = materialize_modelling_features(spark, folder)
    return metrics.prediction_agreement(
        _train_and_load_forest(features).serve(features)
    )


def score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Score each hypothetical species in ``scenarios`` with the serving model."""
    model = _train_and_load_forest(materialize_modelling_features(spark, folder))
    return serving.score_scenarios(read_table(spark, folder, "scenarios"), model)


def scenario_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate ``scenarios`` against the what-if form's constraints and give rejection reasons."""
    domains = taxonomy_domains(labelled(spark, folder, *_INPUT_LEVELS))
    scenarios = read_table(spark, folder, "scenarios")
    validated_df = validate_scenarios(scenarios, domains, create_scratch_dir(spark))
    return validated_df.select(
        "scenario_id", "taxonomy_fault", "bad_numbers", "accepted"
    )


def range_size_response(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how predicted risk across all species changes as log range area goes from 0 to 12."""
    features = materialize_modelling_features(spark, folder)
    log_areas = [0.0, 1.0, 2.0, 4.0, 8.0, 12.0]
    return serving.what_if_response(
        features, _train_and_load_forest(features), "log_range_area", log_areas
    )


def score_data_deficient(spark: SparkSession, folder: str) -> DataFrame:
    """Score data-deficient species with the serving model to prioritize them for assessment."""
    features = materialize_modelling_features(
        spark, folder, (*MODELLED_CATEGORIES, DATA_DEFICIENT)
    )
    is_data_deficient = col("category_final") == DATA_DEFICIENT
    scored_df = _train_and_load_forest(features.filter(~is_data_deficient)).serve(
        features.filter(is_data_deficient)
    )
    display_columns = [
        "scientific_name",
        "class_final",
        "log_range_area",
        "log_gbif_occurrence_count",
    ]
    return scored_df.select("row_id", *display_columns, "probability", "predicted")


def species_risk_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the risk score and record of the species selected by each search request."""
    features = materialize_modelling_features(spark, folder)
    requests = read_table(spark, folder, "search_requests")
    return serving.answer_requests(features, requests, _train_and_load_forest(features))
