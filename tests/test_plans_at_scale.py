"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from taxonrisk import runtime
from taxonrisk.domain import SPECIES_KEY
from taxonrisk.models.classifiers import ThreatModel
from taxonrisk.models.inputs import ALL_INPUTS
from taxonrisk.operators import joins
from taxonrisk.operators.ranges import union_range_sources
from taxonrisk.operators.sightings import extract_valid_sightings
from taxonrisk.plans.feature_build import Sources
from taxonrisk.queries import (
    features,
    features_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
    searches,
    searches_sql,
)
from tests.support import assert_matches_sql, get_executed_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 100,
}

parametrize_hot_key = pytest.mark.parametrize("hot_name", ["Hotus hotus", None])


def make_skewed_sources(
    spark, hot_name: str | None, with_sightings: bool = True
) -> Sources:
    name_col = when(col("id") % 3 == 0, hot_name).otherwise(col("id").cast("string"))
    df = spark.range(60_000, numPartitions=8)
    categorical_columns = [
        "category",
        "class_name",
        "order_name",
        "family_name",
        "genus_name",
    ]
    catalogue_df = df.select(
        col("id").alias("row_id"), name_col.alias("scientific_name")
    )
    return Sources(
        catalogue_df.withColumns(dict.fromkeys(categorical_columns, lit("LC"))),
        union_range_sources({"ranges": df.select(name_col.alias("sci_name"))}),
        (
            extract_valid_sightings(df.select(name_col.alias("species")))
            if with_sightings
            else None
        ),
    )


@parametrize_hot_key
def test_salting_spreads_hot_key_across_partitions(
    spark, configure, always_salted, hot_name
):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32})
    features_df = make_skewed_sources(spark, hot_name).features()
    partition_sizes = [
        row[1] for row in features_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 2 * 60_000 / 32


def test_salt_buckets_are_proportional_and_limited_to_hot_keys(
    spark, configure, always_salted
):
    configure({"spark.sql.shuffle.partitions": 2000})
    df = spark.range(240_000, numPartitions=2)
    assert joins.find_salt(df, "id", ["id"]) is None
    skewed_key = expr(
        "CASE WHEN id < 80000 THEN -1 WHEN id < 86000 THEN NULL ELSE id END"
    )
    salt = joins.find_salt(df.withColumn("key", skewed_key), "key", ["id"])
    assert sorted(salt.ways.values()) == [200, 2667]


@parametrize_hot_key
@pytest.mark.parametrize("sighted", [False, True])
def test_aqe_skew_join_splits_unsalted_hot_key(spark, configure, hot_name, sighted):
    configure(NO_BROADCAST_CONF | TINY_PARTITIONS_CONF)
    features_df = make_skewed_sources(spark, hot_name, sighted).features()
    assert "SortMergeJoin(skew=true)" in get_executed_plan(features_df)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.feature_table, features_sql.FEATURE_TABLE),
        (reports.range_buckets_by_class, reports_sql.RANGE_BUCKETS_BY_CLASS),
        (scores.metrics_by_class, scores_sql.METRICS_BY_CLASS),
        (searches.search_first_matches, searches_sql.SEARCH_FIRST_MATCHES),
        (searches.species_lookup, searches_sql.SPECIES_LOOKUP),
    ],
    ids=["features", "buckets", "scores", "searches", "lookups"],
)
def test_salting_preserves_query_results(
    spark, awkward_folder, always_salted, query, sql
):
    assert_matches_sql(query(spark, awkward_folder), sql, awkward_folder)


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).select("id", col("id").cast("string").alias("name"))
    filtered_df = joins.bloom_semi_join(df, df.filter("id % 10 = 0"), "name")
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_200


def test_report_prunes_unused_columns(spark, sample_folder, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(reports.top_threatened_orders(spark, sample_folder))
    read_columns = set(
        re.findall(r"(\w+):string", " ".join(re.findall(r"ReadSchema: (\S+)", plan)))
    )
    assert read_columns - {SPECIES_KEY} == {
        "scientific_name",
        "sci_name",
        "category",
        "order_name",
        "order_",
    }
    assert "occurrences" not in plan


def test_report_scans_catalogue_once_with_materialized_backfill(
    spark, sample_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(reports.top_threatened_orders(spark, sample_folder))
    assert plan.count("species_catalogue.parquet") == 1


def test_scoring_reads_only_model_input_columns(
    spark, awkward_folder, model_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    scored_df = ThreatModel.load(model_folder).score(
        features.feature_table(spark, awkward_folder)
    )
    read_schema = re.search(
        r"ReadSchema: (\S+)", get_executed_plan(scored_df.select("probability"))
    )[1]
    assert set(re.findall(r"(\w+):", read_schema)) == set(ALL_INPUTS)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (features.occurrence_rollup, "IsNotNull(species)"),
        (scores.binary_metrics, "In(recorded_"),
    ],
)
def test_filters_are_pushed_down_to_scan(
    spark, sample_folder, configure, query, pushed
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert pushed in get_executed_plan(query(spark, sample_folder))


@pytest.mark.parametrize(
    "query", [searches.search_first_matches, searches.species_lookup]
)
def test_searches_apply_window_group_limit_before_shuffle(
    spark, sample_folder, configure, query
):
    configure(NO_BROADCAST_CONF)
    plan = get_executed_plan(query(spark, sample_folder))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert not re.search("NestedLoop|Cartesian", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_contexts_delete_only_their_own_tables(spark):
    def exists_in_storage(df) -> bool:
        return runtime.StoragePath(spark, df.inputFiles()[0]).exists()

    with runtime.Scratch(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        retained_df = runtime.materialize(spark.range(3))
    with runtime.temporary_scratch(spark):
        results = runtime.run_concurrently(
            spark, {"copy": lambda: runtime.materialize(retained_df)}
        )
    assert [
        exists_in_storage(df) for df in (temp_df, retained_df, results["copy"])
    ] == [False, True, False]


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_dir(spark)


def test_scratch_contexts_can_exit_in_any_order(spark):
    def is_shuffle_cleanup_enabled() -> bool:
        return spark.conf.get(runtime._SHUFFLE_CLEANUP_KEY) == "true"

    first, second = (runtime.Scratch(spark).__enter__() for _ in range(2))
    first.__exit__()
    assert is_shuffle_cleanup_enabled()
    second.__exit__()
    assert not is_shuffle_cleanup_enabled()


def test_flag_probably_in_marks_bloom_filter_matches(spark):
    flagged_df = joins.flag_probably_in(
        spark.range(50), spark.range(0, 90, 7), "id", "wanted"
    )
    assert sorted(flagged_df.collect()) == [(i, i % 7 == 0) for i in range(50)]
