"""Tests for quantile binning, histograms, sampling and train/test splits."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from taxonrisk.domain import InputError
from taxonrisk.operators import range_size, sampling
from taxonrisk.operators.ordering import with_global_row_number, quantile_edges_by_group
from taxonrisk.queries import features_sql, reports
from tests.support import assert_same_rows, make_df, run_sql, to_tuples

INF = float("inf")


def make_species_df(sizes):
    schema = "row_id long, range_area double, log_range_area double, threatened int"
    return make_df(
        schema, [(i, 1.0, float(size), int(i % 3 == 0)) for i, size in enumerate(sizes)]
    )


def test_quantile_edges_match_numpy_per_group():
    rng = np.random.default_rng(1)
    groups = {
        "hot and clustered": 5 + rng.random(6000) * 1e-9,
        "tied": rng.integers(0, 4, 500).astype(float),
        "wide": rng.lognormal(0, 9, 777) - 1,
        "pair": np.array([1.0, 9.0]),
        "single": np.array([2.0]),
    }
    df = make_df(
        "g string, x double", [(g, x) for g, values in groups.items() for x in values]
    )
    actual = {
        row.g: row for row in quantile_edges_by_group(df, "x", 5, ["g"]).collect()
    }
    for name, values in groups.items():
        expected = np.unique(np.quantile(values, np.linspace(0, 1, 6)))
        assert actual[name].n == len(values)
        assert actual[name].edges == pytest.approx(expected, rel=1e-12)


def test_global_row_numbers_are_consecutive_across_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    words = [str(i) for i in range(3000)]
    numbered_df = with_global_row_number(
        make_df("word string", zip(words)), ["word"], "place"
    )
    assert_same_rows(numbered_df.select("place", "word"), enumerate(sorted(words), 1))


def test_quantile_bins_match_pandas_qcut():
    sizes = np.random.default_rng(2).exponential(size=2003).round(1)
    expected = pd.qcut(sizes, 5, labels=False, duplicates="drop").tolist()
    binned_df = range_size.range_quantile_bins(make_species_df(sizes))
    assert_same_rows(binned_df.select("row_id", "bin"), enumerate(expected))


@pytest.mark.parametrize(
    ("sizes", "bins", "extremes"),
    [
        (
            [1] * 6 + [2, 3, 4, 10],
            [(6, "1.0–1.0"), (2, "2.0–3.0"), (2, "4.0–10.0")],
            [(6, 2)],
        ),
        ([0.25, 0.35], [(1, "0.2–0.2"), *[(0, None)] * 3, (1, "0.3–0.3")], []),
        ([1] * 9 + [2], [(10, "1.0–2.0")], [(10, 10)]),
        ([1, 1, 1, 2, INF, INF], [(4, "1.0–2.0"), (2, "inf–inf")], [(4, 2)]),
        ([3] * 6, [], []),
    ],
)
def test_bucket_profile_handles_duplicate_edges_and_empty_bins(sizes, bins, extremes):
    profile_df = range_size.range_bucket_profile(make_species_df(sizes))
    assert (
        to_tuples(profile_df.orderBy("bin").select("n_species", "range_label")) == bins
    )
    assert (
        to_tuples(
            range_size.range_extremes(profile_df).select("n_smallest", "n_largest")
        )
        == extremes
    )


def test_constant_range_sizes_produce_no_bins():
    binned_df = range_size.range_quantile_bins(make_species_df([3] * 6))
    assert_same_rows(
        binned_df.select("bin", "bin_low", "bin_high"), [(None, None, None)] * 6
    )
    assert range_size.approx_range_buckets(make_species_df([3] * 6)).isEmpty()


def test_approx_buckets_have_edges_within_tolerance_and_exact_counts():
    sizes = np.sort(np.random.default_rng(3).exponential(size=120_000))
    buckets = (
        range_size.approx_range_buckets(make_species_df(sizes)).orderBy("bin").collect()
    )
    assert (buckets[0].bin_low, buckets[-1].bin_high) == (sizes[0], sizes[-1])
    cumulative_counts = np.searchsorted(
        sizes, [bucket.bin_high for bucket in buckets], side="right"
    )
    assert (
        np.cumsum([bucket.n_species for bucket in buckets]).tolist()
        == cumulative_counts.tolist()
    )
    assert cumulative_counts / len(sizes) == pytest.approx(
        [0.2, 0.4, 0.6, 0.8, 1], abs=0.001
    )


@pytest.mark.parametrize(
    ("span", "step"),
    [(0, 1), (40, 1), (40.01, 2), (8, 0.2), (8.1, 0.5), (20.5, 1), (0.003, 1e-4)],
)
def test_histogram_step(span, step):
    assert range_size.histogram_step(span, 40) == step


def test_histogram_includes_infinite_areas():
    histogram = (
        range_size.range_histogram(make_species_df([1, 5, INF]))
        .orderBy("bin_index")
        .collect()
    )
    assert [row.bin_index for row in histogram] == [10, 50, 51]
    assert [row.bin_end for row in histogram] == pytest.approx([1.1, 5.1, INF])
    assert [row.n_species for row in histogram] == [1, 1, 1]


@pytest.mark.parametrize(
    ("statuses", "count"), [([], 0), (["Threatened"], 2), ({"Not threatened"}, 4)]
)
def test_mapped_species_are_filtered_by_status(statuses, count):
    assert (
        range_size.mapped_species_by_status(make_species_df([1] * 6), statuses).count()
        == count
    )


def test_display_sample_has_exact_size_and_is_uniform_and_deterministic():
    population_df = make_species_df(range(40_000))
    sample = range_size.range_display_sample(population_df).toPandas()
    assert sample.row_id.nunique() == len(sample) == 12_000
    assert (sample.status == "Threatened").mean() == pytest.approx(1 / 3, abs=0.02)
    assert (
        np.abs(np.sort(sample.row_id) / 40_000 - np.linspace(0, 1, 12_000)).max() < 0.02
    )
    resampled_df = range_size.range_display_sample(
        population_df.repartition(3).sort(desc("row_id"))
    )
    assert set(resampled_df.toPandas().row_id) == set(sample.row_id)
    assert sampling.uniform_sample(make_species_df(range(7)), 12_000).count() == 7


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ((7, 3), (1, 1)),
        ((2, 2), (1, 0)),
        ((1, 10), (0, 3)),
        ((15, 0), (3, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(counts, quotas):
    assert sampling.holdout_quotas(dict(enumerate(counts)), 0.2) == dict(
        enumerate(quotas)
    )


@pytest.mark.parametrize("identity", ["row_id long", "path string, row_no long"])
def test_stratified_split_is_exact_and_independent_of_row_order(identity):
    labels = random.Random(4).choices([0, 0, 1], k=5003)
    records = [
        {"row_id": i, "path": f"file {i % 9}", "row_no": i // 9, "threatened": label}
        for i, label in enumerate(labels)
    ]
    df = make_df(f"{identity}, threatened int", records)
    split = sampling.stratified_split(df)
    assert split.sizes.n_test == 1001
    assert dict(split.test.groupBy("threatened").count().collect()) == split.sizes.test
    assert (
        dict(split.train.groupBy("threatened").count().collect()) == split.sizes.train
    )
    assert_same_rows(sampling.stratified_split(df.repartition(5)).rows, split.rows)
    assert (
        sampling.stratified_split(df, seed=1).test.intersect(split.test).count() < 300
    )


def test_stratified_split_rejects_non_binary_labels():
    with pytest.raises(InputError, match="must be 0 or 1"):
        sampling.stratified_split(
            make_df("row_id long, threatened int", [(1, 0), (2, None)])
        )


def test_sample_and_approx_buckets_cover_all_mapped_species(spark, awkward_folder):
    sql = f"SELECT row_id, log_range_area FROM ({features_sql.FEATURE_TABLE}) WHERE range_area > 0"
    mapped_species = run_sql(sql, awkward_folder)
    assert_same_rows(
        reports.range_display_sample(spark, awkward_folder).drop("status"),
        mapped_species,
    )
    buckets = reports.approx_range_buckets(spark, awkward_folder).collect()
    assert sum(bucket.n_species for bucket in buckets) == len(mapped_species)
