"""Command-line interface: ``python -m taxonrisk <job> ...``. Each job prints a summary table."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc

from taxonrisk.domain import STATUSES, InputError, get_row_id_columns
from taxonrisk.models.classifiers import ThreatModel
from taxonrisk.models.inputs import ALL_INPUTS, RANGE_INPUTS, TAXON_INPUTS
from taxonrisk.operators.metrics import prediction_agreement
from taxonrisk.operators.overview import overview_kpis
from taxonrisk.operators.search import MAX_HITS_PER_SEARCH, search_names
from taxonrisk.operators.taxonomy import MIN_GROUP_SIZE, taxonomy_domains
from taxonrisk.plans import (
    batch_analysis,
    dashboard,
    feature_build,
    ingest,
    serving,
    training,
)
from taxonrisk.plans.feature_export import load_features, publish_features
from taxonrisk.plans.reassessment import reassessment_candidates
from taxonrisk.plans.release import publish_release
from taxonrisk.plans.review import publish_name_corrections, review_delivery
from taxonrisk.plans.scenarios import validate_scenarios
from taxonrisk.queries.audits import unmatched_names
from taxonrisk.runtime import session_builder
from taxonrisk.sources.deliveries import DeliveryLayout
from taxonrisk.sources.tables import read_table, write_table

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

_ARGUMENT_HELP = {
    "data": "folder of raw catalogue, range and sighting files, loose or packed in tables",
    "tables": "folder with species_catalogue.parquet and any range and occurrence tables",
    "features": "path of a stored feature table, as Parquet or published CSV",
    "scenarios": "path of a Parquet table of hypothetical species",
    "model": "folder of the served model",
    "output": "folder for the results; earlier results of the same job are replaced",
    "text": "part of a scientific or common name",
}


def _get_layout(args: argparse.Namespace) -> DeliveryLayout:
    return DeliveryLayout(args.catalogue, args.ranges, args.sightings)


def _run_release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the dataset, the model results, the served forest and all dashboard panels."""
    options = (args.min_group_size, args.statuses, _get_layout(args))
    return publish_release(spark, args.data, args.output, *options).orderBy(
        "part", "item"
    )


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the whole analysis: dataset, reports and model comparison."""
    summary = batch_analysis.run_batch_analysis(
        spark, args.data, args.output, _get_layout(args)
    )
    return summary.orderBy("report", "item")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the feature table from raw files, and account for each of them."""
    features = ingest.build_from_files(
        spark, args.data, args.output, _get_layout(args), account=True
    )
    return overview_kpis(features)


def _run_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the feature table from Parquet tables."""
    sources = feature_build.Sources.from_tables(spark, args.tables)
    return overview_kpis(feature_build.build_feature_table(sources, args.output))


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a feature table as CSV."""
    csv_path = publish_features(load_features(spark, args.features), args.output)
    return overview_kpis(load_features(spark, csv_path))


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the table behind every dashboard panel."""
    return dashboard.refresh_dashboard(
        spark,
        args.features,
        args.output,
        args.model_results,
        args.min_group_size,
        args.statuses,
    )


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the baseline, the logistic model and the forest."""
    return training.compare_models(load_features(spark, args.features), args.output)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain and save the served forest."""
    inputs = TAXON_INPUTS + RANGE_INPUTS if args.without_sightings else ALL_INPUTS
    return training.train_serving_model(spark, args.features, args.model, inputs)


def _run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the risk score of every species."""
    features = load_features(spark, args.features)
    model = ThreatModel.load(args.model)
    return prediction_agreement(serving.score_species(features, model, args.output))


def _run_what_if(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the risk score of every hypothetical species."""
    scenarios = spark.read.parquet(args.scenarios)
    model = ThreatModel.load(args.model)
    scores = write_table(
        serving.score_scenarios(scenarios, model), args.output, "scenario_scores"
    )
    return scores.groupBy("predicted").count()


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sort hypothetical species into those that the what-if form allows and the others."""
    domains = taxonomy_domains(load_features(spark, args.features))
    validated = validate_scenarios(
        spark.read.parquet(args.scenarios), domains, args.output
    )
    return validated.groupBy("accepted", "taxonomy_fault").count()


def _run_reassess(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank the species that look threatened but are not on record as such."""
    scores = reassessment_candidates(load_features(spark, args.features))
    return (
        write_table(scores, args.output, "reassessment")
        .filter("candidate")
        .orderBy("rank")
    )


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store what each input adds to the risk score of every species."""
    explanations = serving.explain_species(
        load_features(spark, args.features), args.model
    )
    stored = write_table(explanations, args.output, "score_explanations")
    effects = stored.select(stored.colRegex("`effect_.*`")).unpivot(
        [], None, "input", "effect"
    )
    mean_abs_effects = effects.groupBy("input").agg(
        avg(F.abs("effect")).alias("mean_size")
    )
    return mean_abs_effects.orderBy(desc("mean_size"))


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store what a raw delivery would change in a feature table, which is left as it is."""
    changes = review_delivery(
        spark, args.features, args.data, args.output, _get_layout(args)
    )
    return changes.groupBy("change").count().orderBy("change")


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the nearest catalogue name for each range or sighting name that matches none."""
    catalogue = read_table(spark, args.tables, feature_build.CATALOGUE_TABLE)
    unmatched = unmatched_names(spark, args.tables)
    corrections = publish_name_corrections(unmatched, catalogue, args.output)
    return (
        corrections.groupBy("verdict", "distance")
        .count()
        .orderBy("verdict", "distance")
    )


def _run_search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the first species that match a text, with their risk if a model is given."""
    features = load_features(spark, args.features)
    hits = (
        search_names(features, args.text)
        .orderBy(get_row_id_columns(features))
        .limit(MAX_HITS_PER_SEARCH)
    )
    output_columns = ["display_name", "category_final", "class_final"]
    if args.model:
        hits = ThreatModel.load(args.model).serve(hits)
        output_columns += ["probability", "predicted_status"]
    return hits.select(output_columns)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "taxonrisk", description="Species conservation analytics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Job, *positional: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in positional:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return subparser

    release_parser = add_command("release", _run_release, "data", "output")
    analyse_parser = add_command("analyse", _run_analyse, "data", "output")
    changes_parser = add_command("changes", _changes, "features", "data", "output")
    for subparser in (
        release_parser,
        analyse_parser,
        changes_parser,
        add_command("ingest", _run_ingest, "data", "output"),
    ):
        for source_type, pattern in vars(DeliveryLayout()).items():
            subparser.add_argument(
                f"--{source_type}", default=pattern, help="path pattern; %(default)s"
            )
    add_command("build", _run_build, "tables", "output")
    add_command("export", _run_export, "features", "output")
    dashboard_parser = add_command("dashboard", _run_dashboard, "features", "output")
    dashboard_parser.add_argument(
        "--model-results", help="path of the model_results.csv that compare wrote"
    )
    for subparser in (release_parser, dashboard_parser):
        subparser.add_argument("--min-group-size", type=int, default=MIN_GROUP_SIZE)
        subparser.add_argument(
            "--statuses", nargs="*", choices=STATUSES, default=STATUSES
        )
    add_command("compare", _run_compare, "features", "output")
    train_parser = add_command("train", _run_train, "features", "model")
    train_parser.add_argument(
        "--without-sightings", action="store_true", help="use no sighting inputs"
    )
    add_command("score", _run_score, "features", "model", "output")
    add_command("explain", _run_explain, "features", "model", "output")
    add_command("reconcile", _run_reconcile, "tables", "output")
    add_command("what-if", _run_what_if, "scenarios", "model", "output")
    add_command("validate", _run_validate, "scenarios", "features", "output")
    add_command("reassess", _run_reassess, "features", "output")
    add_command("search", _run_search, "features", "text").add_argument(
        "--model", help=_ARGUMENT_HELP["model"]
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("taxonrisk").setLevel(logging.INFO)
    try:
        args.job(session_builder().getOrCreate(), args).show(50, truncate=False)
    except InputError as error:
        parser.exit(1, f"taxonrisk: {error}\n")
