"""End-to-end tests of the feature build on a delivery small enough to verify by hand."""

import logging
import shutil

import pyarrow.parquet as pq
import pytest

from taxonrisk.domain import InputError
from taxonrisk.operators.ranges import union_range_sources
from taxonrisk.operators.taxonomy import filter_group, group_threat_rates
from taxonrisk.plans.feature_build import Sources, build_feature_table
from taxonrisk.plans.ingest import build_from_files
from taxonrisk.sources.tables import read_table
from tests import plain_readers as plain
from tests.support import make_arrow_table, assert_same_rows, make_df

CATALOGUE_CSV = b'''\
Scientific Name,Main Common Name,Category,Class Name,Order Name,Family Name,Genus Name
Aus bus,"Frog, ""green""",VU,C1,O1,F1,Aus
Aus cus,,,C1,,F1,Aus
Dus eus,Newt,DD,C1,O2,F2,Dus
Fus gus,NA,LC,,O2,F3,Fus
Hus ius,Moth,EX,C2,O3,F4,Hus
AUS BUS,Frog,EN,C1,O1,F1,Aus
,Nameless,CR,C2,O3,F4,
Jus kus,,lc,C2,O3,F4,Jus
'''
RANGE_FIELDS = (
    "SCI_NAME CATEGORY ORDER_ MARINE TERRESTRIA SHAPE_Area SHAPE_Leng YRCOMPILED"
)
RANGES_DBF = plain.build_dbf_bytes(
    [(name, "C", 10) for name in RANGE_FIELDS.split()],
    [
        (" ", "Aus bus", "LC", "O9", "false", "true", "1.5", "2", "2010"),
        (" ", "aus bus", "LC", "O9", "Y", "false", "1.5", "bad", "2020"),
        (" ", "Aus cus", "NT", "O2", "t", "1", "-4", "1", ""),
        (" ", "Aus cus", "EN", "O1", "no", "0", "1", "1", ""),
        (" ", "Zus zus", "CR", "O7", "yes", "yes", "9", "9", "2001"),
    ],
)
DELIVERY_FILES = {
    "catalogue/list.csv": CATALOGUE_CSV,
    "ranges/deep/er/frogs.dbf": RANGES_DBF,
    # Deliberately truncated to simulate a corrupt file.
    "ranges/deep/cut.dbf": RANGES_DBF[:-50],
    "ranges/basins.csv": b"sci_name,freshwater\nAus bus,yes\nFus gus,true\n",
    "sightings/export.csv": b"species\tdecimalLatitude\tdecimalLongitude\tcountryCode\n"
    b"Aus bus\t10\t-179\tFJ\nAus bus\t12\t179\tNA\nAus bus\tbad\t0\tBR\n"
    b"Aus cus\t5\t5\tKE\n\t1\t1\tUS\n",
}
CATALOGUE_SCHEMA = """
    row_id long, scientific_name string, category string, class_name string, order_name string,
    family_name string, genus_name string
"""


def test_builds_expected_features_from_small_delivery(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "taxonrisk")
    output = str(tmp_path / "out")
    features = build_from_files(
        spark, plain.unpack_files(DELIVERY_FILES, tmp_path / "raw"), output
    )
    columns = """
        row_no scientific_name_clean category_final order_final threatened range_area range_length
        num_spatial_records has_marine has_terrestrial has_freshwater yrcompiled
        gbif_occurrence_count gbif_country_count gbif_geo_spread
    """
    assert_same_rows(
        features.select(columns.split()),
        [
            (1, "aus bus", "VU", "O1", 1, 3.0, 2.0, 3, 1, 1, 1, 2020.0, 2, 1, 716.0),
            (2, "aus cus", "EN", "O1", 1, -3.0, 2.0, 2, 0, 1, 0, 0.0, 1, 1, 0.0),
            (4, "fus gus", "LC", "O2", 0, 0.0, 0.0, 1, 0, 0, 1, 0.0, 0, 0, 0.0),
            (6, "aus bus", "EN", "O1", 1, 3.0, 2.0, 3, 1, 1, 1, 2020.0, 2, 1, 716.0),
            (7, None, "CR", "O3", 1, 0.0, 0.0, 0, 0, 0, 0, 0.0, 0, 0, 0.0),
        ],
    )
    assert_same_rows(
        group_threat_rates(features, ["order"]).select(
            "taxon", "n_species", "threatened_rate"
        ),
        [("O1", 3, 1.0), ("O2", 1, 0.0), ("O3", 0, 1.0)],
    )
    assert filter_group(features, {"class": "C1", "order": "O1"}).count() == 3
    assert filter_group(features, {"class": "Unknown"}).count() == 1
    skipped = read_table(spark, output, "skipped_files")
    assert_same_rows(skipped, [("ranges/deep/cut.dbf", "cut short")])
    assert "skipped 1 files" in caplog.text
    assert "read 8 catalogue rows and kept 5, 3 of them with sightings" in caplog.text


def test_catalogue_only_rebuild_overwrites_only_its_own_tables(spark, tmp_path, caplog):
    output = plain.unpack_files({"notes.txt": b"keep me"}, tmp_path / "out")
    build_from_files(
        spark, plain.unpack_files(DELIVERY_FILES, tmp_path / "full"), output
    )
    catalogue_only = plain.unpack_files(
        {"catalogue/list.csv": CATALOGUE_CSV}, tmp_path / "bare"
    )
    (tmp_path / "bare/ranges").mkdir()
    features = build_from_files(spark, catalogue_only, output)
    assert_same_rows(
        features.select("row_no", "log_range_area"), [(n, 0.0) for n in (1, 4, 6, 7)]
    )
    assert not [
        name for name in features.columns if "gbif" in name or name.startswith("lat_")
    ]
    assert read_table(spark, output, "skipped_files").isEmpty()
    assert (tmp_path / "out/notes.txt").exists()
    assert "no range source" in caplog.text and "holds no sightings" in caplog.text


def test_missing_catalogue_raises(spark, tmp_path):
    with pytest.raises(InputError, match="holds no catalogue"):
        build_from_files(spark, str(tmp_path), str(tmp_path / "out"))


def test_catalogue_table_requires_taxonomy_columns(spark, sample_folder):
    sources = Sources.from_tables(spark, sample_folder)
    with pytest.raises(
        InputError, match="catalogue lacks required columns: order_name"
    ):
        Sources(sources.catalogue.drop("order_name"), sources.range_records).features()


def test_skips_keyless_sightings_but_raises_if_corrupt(
    spark, awkward_folder, tmp_path, caplog
):
    shutil.copy(f"{awkward_folder}/species_catalogue.parquet", tmp_path)
    pq.write_table(
        make_arrow_table("taxon string", [("Aus",)]), tmp_path / "occurrences.parquet"
    )
    assert Sources.from_tables(spark, str(tmp_path)).sightings is None
    assert "has no species column" in caplog.text
    (tmp_path / "occurrences.parquet").write_bytes(
        b"made up for the test, and no Parquet"
    )
    with pytest.raises(Exception, match="occurrences.parquet"):
        Sources.from_tables(spark, str(tmp_path))


def test_range_union_normalises_schemas_and_skips_keyless_tables():
    records = union_range_sources(
        {
            "typed": make_df(
                "` Sci Name` string, SHAPE_Area double, marine int", [("Aus", 2.5, 1)]
            ),
            "keyless": make_df("binomial string", [("Bus",)]),
        }
    )
    actual = records.select(
        "source_file", "scientific_name_clean", "range_area", "marine", "legend"
    )
    assert_same_rows(actual, [("typed", "aus", 2.5, 1, None)])


def test_nan_sums_are_zero_filled_and_conflicting_columns_are_prefixed(tmp_path):
    row = {"row_id": 1, "scientific_name": "Aus", "category": "LC", "legend": "own"}
    ranges = make_df(
        "sci_name string, shape_area string, shape_leng string, legend string",
        [("Aus", "inf", "inf", "mapped"), ("Aus", "-inf", "1", None)],
    )
    catalogue = make_df(f"{CATALOGUE_SCHEMA}, legend string", [row])
    sources = Sources(catalogue, union_range_sources({"ranges": ranges}))
    features = build_feature_table(sources, str(tmp_path))
    assert_same_rows(
        features.select("range_area", "log_range_length", "catalogue_legend", "legend"),
        [(0.0, float("inf"), "own", "mapped")],
    )


def test_column_pruned_plan_matches_full_feature_table(spark, awkward_folder):
    sources = Sources.from_tables(spark, awkward_folder)
    pruned = sources.measured(["class", "genus"])
    assert_same_rows(pruned, sources.features().select(pruned.columns))
