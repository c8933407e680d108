"""Test reports against hand-computed results on small tables, including ties and boundary cases."""

from taxonrisk.domain import SPECIES_KEY
from taxonrisk.operators import countries, metrics, range_size, taxonomy
from taxonrisk.plans.scenarios import validate_scenarios
from taxonrisk.sources.tables import read_table
from taxonrisk.streaming.feeds import SCENARIOS_SCHEMA
from tests.support import assert_same_rows, make_df


def make_species_df(*groups: tuple):
    """Build a species DataFrame from (taxon, n_named, n_unnamed, n_threatened) tuples.

    The taxon is used as both the class and the order.
    """
    rows = [
        (
            "name" if i < n_named else None,
            taxon,
            taxon,
            *(("EN", 1) if i < n_threatened else ("LC", 0)),
        )
        for taxon, n_named, n_unnamed, n_threatened in groups
        for i in range(n_named + n_unnamed)
    ]
    schema = "scientific_name string, class_final string, order_final string, category_final string"
    return make_df(f"{schema}, threatened int", rows)


TAXON_GROUPS = [
    ("short", 49, 11, 60),
    ("b", 50, 0, 25),
    ("c", 60, 0, 30),
    ("a", 50, 50, 50),
    ("Unknown", 50, 0, 40),
    (None, 70, 0, 70),
]


def test_top_orders_require_fifty_named_species_and_break_ties_by_name():
    assert_same_rows(
        taxonomy.top_threatened_orders(make_species_df(*TAXON_GROUPS)),
        [
            (1, "Unknown", 50, 0.8),
            (2, "a", 50, 0.5),
            (3, "b", 50, 0.5),
            (4, "c", 60, 0.5),
        ],
    )


def test_top_groups_exclude_unknown_and_break_ties_by_size():
    ranked = taxonomy.top_threatened_groups(make_species_df(*TAXON_GROUPS), ["order"])
    assert_same_rows(ranked.select("rank", "taxon"), [(1, "c"), (2, "a"), (3, "b")])


def test_most_threatened_group_depends_on_min_group_size():
    top_groups = taxonomy.most_threatened_group(make_species_df(*TAXON_GROUPS)).filter(
        "taxon_level = 'class'"
    )
    expected = [(size, "short") for size in (10, 20, 30, 40)] + [(50, "c"), (60, "c")]
    assert_same_rows(top_groups.select("min_species", "taxon"), expected)


def test_group_composition_includes_unnamed_rows_and_empty_categories():
    actual = taxonomy.group_composition(make_species_df(("a", 50, 30, 20))).filter(
        "taxon_level = 'order'"
    )
    expected = [
        ("LC", 60, 0.75),
        ("NT", 0, 0.0),
        ("VU", 0, 0.0),
        ("EN", 20, 0.25),
        ("CR", 0, 0.0),
    ]
    assert_same_rows(actual.select("category_final", "n_species", "share"), expected)


def test_top_ten_classes_break_ties_by_name():
    species_df = make_species_df(
        (None, 9, 0, 0), ("z", 3, 1, 1), *((name, 1, 0, 1) for name in "abcdefghijk")
    )
    actual = taxonomy.status_by_top_class(species_df)[
        "class_final", "n_rows", "share_lc", "share_en"
    ]
    assert_same_rows(
        actual, [("z", 4, 0.75, 0.25), *((name, 1, 0.0, 1.0) for name in "abcdefghi")]
    )


TAXONOMY_PATHS_SCHEMA = "class_final string, order_final string, family_final string"


def test_taxonomy_domains_use_unknown_only_as_fallback():
    paths = [("A", None, "f"), ("B", "o", None), ("B", None, "g"), ("B", "p", "h")]
    domains = taxonomy.taxonomy_domains(
        make_df(TAXONOMY_PATHS_SCHEMA, [*paths, ("B", "p", None), (None, "q", "i")])
    )
    expected = [
        ("A", "Unknown", "f", 1, 1, 1),
        ("B", "o", "Unknown", 2, 1, 1),
        ("B", "p", "h", 2, 2, 1),
    ]
    assert_same_rows(domains, expected)


def test_report_and_confusion_matrix_treat_score_at_threshold_as_not_threatened():
    scores = [(1, 0.9), (1, 0.5), (0, 0.6), (0, 0.7), *[(0, 0.1)] * 6]
    counts = metrics.count_outcomes(
        make_df("threatened int, probability double", scores), by=()
    )
    assert_same_rows(
        metrics.holdout_report(counts),
        [
            ("Not Threatened", 6 / 7, 0.75, 0.8, 8, 6, 2, 0.75, 0.25),
            ("Threatened", 1 / 3, 0.5, 0.4, 2, 1, 1, 0.5, 0.5),
            ("accuracy", 0.7, 0.7, 0.7, 10, *[None] * 4),
            ("macro avg", 25 / 42, 0.625, 0.6, 10, *[None] * 4),
            ("weighted avg", 79 / 105, 0.7, 0.72, 10, *[None] * 4),
        ],
    )
    expected_cells = [(0, 0, 6, 0.75), (0, 1, 2, 0.25), (1, 0, 1, 0.5), (1, 1, 1, 0.5)]
    assert_same_rows(metrics.confusion_matrix(counts, by=()), expected_cells)


def test_metrics_use_class_of_first_matching_species_row():
    classes = [(2, "a", "late"), (1, "a", "X"), (3, "b", "X"), (4, "c", None)]
    scores = [("a", 1, 0.9), (" A ", 1, 0.5), ("b", 0, 0.5), ("b", 0, 0.2)]
    scores += [("c", 1, 0.8), ("stranger", 1, 0.7), (None, 1, 0.1)]
    by_class = metrics.metrics_by_class(
        make_df(
            "score_id long, model string, scientific_name string, threatened int, "
            "probability double",
            [(i, "m", *score) for i, score in enumerate(scores)],
        ),
        make_df(f"row_id long, {SPECIES_KEY} string, class_final string", classes),
    )
    expected = [("m", "X", 4, 2, 1, 0.5, 0.875), ("m", "Unknown", 3, 3, 1, 2 / 3, None)]
    assert_same_rows(by_class, expected)


def test_range_buckets_merge_when_most_values_are_equal(always_salted):
    sizes = [("X", 1.0, 1)] * 7 + [("X", size, 0) for size in (2.0, 3.0, 4.0, 5.0)]
    features_df = make_df(
        "class_final string, log_range_area double, threatened int, range_area double",
        [(*row, 1.0) for row in [*sizes, ("too few", 1.0, 0)]],
    )
    expected = [("X", 0, 9, 700 / 9, 1.0, 3.0), ("X", 1, 2, 0.0, 4.0, 5.0)]
    assert_same_rows(range_size.range_buckets_by_class(features_df), expected)


def test_country_profile_deduplicates_species_and_uses_first_label():
    labels = [(2, "a", 0), (1, "a", 1), (3, "b", 1), (4, "", 0), (5, None, 1)]
    sightings = [
        ("a", "ke"),
        ("a", " KE"),
        ("a", ""),
        ("b", "KE"),
        ("b", "TZ"),
        ("", "TZ"),
    ]
    profile = countries.country_threat_profile(
        make_df(f"row_id long, {SPECIES_KEY} string, threatened int", labels),
        make_df(
            f"{SPECIES_KEY} string, country string",
            [*sightings, (None, "UG"), ("stranger", "KE")],
        ),
    )
    assert_same_rows(profile, [("KE", 3, 2, 2, 1.0, 1), ("TZ", 2, 2, 1, 0.5, 0)])


def test_scenarios_are_accepted_unchanged_or_rejected_with_reasons(spark, tmp_path):
    valid_row = {"class_final": "A", "family_final": "f", "log_range_area": 12.0}
    overrides = [{}, {"class_final": "a"}, {"order_final": "o"}, {"family_final": None}]
    overrides.append(
        {"yrcompiled": 2031, "geo_spread": float("inf"), "log_range_area": float("nan")}
    )
    scenarios = make_df(
        SCENARIOS_SCHEMA,
        [
            valid_row | override | {"scenario_id": i}
            for i, override in enumerate(overrides)
        ],
    )
    validate_scenarios(
        scenarios,
        make_df(TAXONOMY_PATHS_SCHEMA, [("A", "Unknown", "f")]),
        str(tmp_path),
    )
    accepted = read_table(spark, str(tmp_path), "accepted_scenarios")
    rejected = read_table(spark, str(tmp_path), "rejected_scenarios")
    taxonomy_errors = [(1, "class", None), (2, "order", None), (3, "family", None)]
    assert_same_rows(accepted, scenarios.filter("scenario_id = 0"))
    assert_same_rows(
        rejected.select("scenario_id", "taxonomy_fault", "bad_numbers"),
        [*taxonomy_errors, (4, None, "yrcompiled,geo_spread")],
    )
