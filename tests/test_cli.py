"""End-to-end tests of the CLI jobs, each reading the output of its upstream job."""

from pathlib import Path

import pytest

from taxonrisk.cli import main
from taxonrisk.plans.batch_analysis import run_batch_analysis
from taxonrisk.queries import files
from taxonrisk.sources.tables import read_csv, read_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def analysed(sample_folder, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("analysed"))
    main(["analyse", sample_folder, output])
    return output


def test_analysis_rerun_does_not_duplicate_outputs(spark, sample_folder, analysed):
    summary = run_batch_analysis(spark, sample_folder, analysed).toPandas()
    assert {path.name for path in Path(analysed).iterdir()} == {
        "feature_table.parquet",
        "skipped_files.parquet",
        "final_dataset.csv",
        "status_by_top_class.parquet",
        "top_threatened_orders.parquet",
        "range_bucket_profile.parquet",
        "model_comparison.parquet",
        "model_results.csv",
        "classification_report.parquet",
        "confusion_matrix.parquet",
    }
    features = (
        read_table(spark, analysed, "feature_table").toPandas().assign(everything="all")
    )
    assert read_csv(spark, f"{analysed}/final_dataset.csv").count() == len(features)
    groupings = {
        "dataset": "everything",
        "top_class": "class_final",
        "top_order": "order_final",
    }
    for report, column in groupings.items():
        actual = summary.loc[
            summary.report == report, ["item", "n_rows", "threatened_rate"]
        ]
        expected = (
            features.groupby(column)
            .threatened.agg(["size", "mean"])
            .loc[actual["item"]]
        )
        assert len(actual) > 0
        assert_same_rows(actual.itertuples(index=False), expected.itertuples())
    assert (
        summary.n_rows[summary.report == "range_bucket"].sum()
        == (features.range_area > 0).sum()
    )
    model_metrics = summary.dropna(subset="roc_auc")
    assert set(model_metrics["item"]) == {"Logistic Regression", "Random Forest"}
    assert model_metrics.roc_auc.min() > 0.6


def test_dashboard_accepts_model_results_and_min_group_size(spark, analysed, tmp_path):
    options = [
        "--model-results",
        f"{analysed}/model_results.csv",
        "--min-group-size",
        "10",
    ]
    main(["dashboard", f"{analysed}/feature_table.parquet", str(tmp_path), *options])
    assert read_table(spark, str(tmp_path), "model_metrics").dropna().count() == 15
    group_sizes = (
        read_table(spark, str(tmp_path), "top_threatened_groups").toPandas().n_species
    )
    assert 10 <= group_sizes.min() < 50


def test_dashboard_release_matches_published_dataset(spark, sample_folder, analysed):
    release = files.dashboard_release(spark, sample_folder).toPandas().groupby("part")
    features = read_table(spark, analysed, "feature_table").toPandas()
    totals = release.n_species.sum()
    assert totals["category"] == len(features)
    assert totals["histogram"] == len(
        features.query("threatened == 1 and range_area > 0")
    )
    for row in release.get_group("order").itertuples():
        order_features = features[features.order_final == row.item]
        assert row.n_species == order_features.scientific_name.count() >= 20
        assert row.figure == pytest.approx(100 * order_features.threatened.mean())
    scores = release.get_group("metric").set_index("item").score
    assert len(scores) == 15 and scores["Random Forest/roc_auc"] > 0.6
    assert release.get_group("serving").score.item() > 0.6


def test_empty_status_filter_only_empties_histogram(spark, analysed, tmp_path):
    main(
        ["dashboard", f"{analysed}/feature_table.parquet", str(tmp_path), "--statuses"]
    )
    assert read_table(spark, str(tmp_path), "range_histogram").isEmpty()
    assert read_table(spark, str(tmp_path), "range_bucket_profile").count() == 5


def test_training_scoring_and_searching(
    spark, sample_folder, analysed, tmp_path, capsys
):
    features_path = f"{analysed}/feature_table.parquet"
    model_path = f"{tmp_path}/model"
    output = str(tmp_path)
    main(["train", f"{analysed}/final_dataset.csv", model_path, "--without-sightings"])
    main(["score", features_path, model_path, output])
    scores = read_table(spark, output, "species_scores")
    assert scores.count() == spark.read.parquet(features_path).count()
    main(["explain", features_path, model_path, output])
    explanations = read_table(spark, output, "score_explanations")
    assert (explanations.count(), explanations.columns[-1]) == (
        scores.count(),
        "effect_yrcompiled",
    )
    main(["what-if", f"{sample_folder}/scenarios.parquet", model_path, output])
    assert not read_table(spark, output, "scenario_scores").isEmpty()
    main(["search", features_path, "TURTLE", "--model", model_path])
    assert "Turtle" in capsys.readouterr().out


def test_build_from_tables_and_export(spark, awkward_folder, tmp_path):
    main(["build", awkward_folder, str(tmp_path)])
    main(["export", f"{tmp_path}/feature_table.parquet", str(tmp_path)])
    features = read_table(spark, str(tmp_path), "feature_table")
    exported = read_csv(spark, f"{tmp_path}/final_dataset.csv")
    assert (exported.columns, exported.count()) == (features.columns, features.count())


@pytest.mark.parametrize(
    ("job", "message"),
    [("ingest", "holds no catalogue"), ("compare", "no feature table")],
)
def test_missing_input_exits_with_error_message(tmp_path, capsys, job, message):
    with pytest.raises(SystemExit) as exc_info:
        main([job, str(tmp_path / "nothing"), str(tmp_path / "out")])
    assert exc_info.value.code == 1 and message in capsys.readouterr().err
