"""Tests for species name search, including batch search against a brute-force reference."""

import random

import pytest

from taxonrisk.operators import search
from tests.support import assert_same_rows, make_df

SPECIES_SCHEMA = "row_id long, scientific_name string, main_common_name string"
REQUESTS_SCHEMA = "request_id long, query_text string, chosen_label string"


def test_batch_search_matches_brute_force_reference():
    rng = random.Random(6)

    def make_random_text(length_limit: int) -> str | None:
        chars = rng.choices("aaAAbб Б%_.é\\\U0001d400", k=rng.randrange(length_limit))
        return "".join(chars) if rng.random() < 0.9 else None

    species = [
        (row_id, make_random_text(12), make_random_text(12))
        for row_id in rng.sample(range(9000), 900)
    ]
    species.append((9001, "b" * 5000 + "needle", None))
    requests = [(i, make_random_text(7), None) for i in range(400)] + [
        (400, " bNEEDLE\xa0", None)
    ]
    requests += [
        (1000 + n, "b" * n + "ne", None) for n in (13, 14, 61, 62, 63, 126, 300, 5001)
    ]
    expected = []
    for request_id, query, _ in requests:
        if term := (query or "").strip().lower():
            hits = [
                i
                for i, *names in species
                if any(term in (n or "").lower() for n in names)
            ]
            expected += [
                (request_id, hit_no, i) for hit_no, i in enumerate(sorted(hits)[:30], 1)
            ]
    actual_df = search.batch_search(
        make_df(SPECIES_SCHEMA, species), make_df(REQUESTS_SCHEMA, requests)
    )
    assert_same_rows(actual_df.select("request_id", "hit_no", "row_id"), expected)


@pytest.mark.parametrize(
    ("query", "hits"), [(" AUS", [1, 2]), ("_", [2]), ("s f", []), ("\t", [])]
)
def test_search_names_matches_literal_substrings(query, hits):
    species_df = make_df(
        SPECIES_SCHEMA, [(1, "Aus", " frog"), (2, None, "m_aus"), (3, None, None)]
    )
    assert [
        row.row_id for row in search.search_names(species_df, query).collect()
    ] == hits


def test_search_names_handles_missing_common_name_column():
    species_df = make_df("row_id long, scientific_name string", [(1, "Aus")])
    assert search.search_names(species_df, "us").first().display_name == "Aus"


def test_chosen_species_resolves_only_within_displayed_hits(always_salted):
    species_df = make_df(
        SPECIES_SCHEMA, [(i, f"Aus {i // 2}", None) for i in range(40)]
    )
    requests = [
        (1, "aus", "Aus 3"),
        (2, "aus", "Aus 19"),
        (3, "19", "Aus 19"),
        (4, "aus", "aus 3"),
    ]
    resolved_df = search.resolve_chosen_species(
        species_df, make_df(REQUESTS_SCHEMA, requests)
    )
    assert_same_rows(resolved_df.select("request_id", "row_id"), [(1, 6), (3, 38)])
