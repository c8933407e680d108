"""Tests comparing the raw-file queries with row-by-row reference readers on the sample delivery."""

import math
import re

from pyspark.sql import DataFrameWriter

from taxonrisk.plans import ingest
from taxonrisk.plans.ingest import build_from_files
from taxonrisk.queries import files
from taxonrisk.sources.deliveries import CATALOGUE_COLUMNS, DeliveryLayout
from taxonrisk.sources.tables import read_table
from tests import plain_readers as plain
from tests.support import assert_same_rows


def reference_catalogue_records(folder: str):
    for path, content in plain.read_packed_files(folder, "catalogue_files").items():
        for row_no, record in enumerate(plain.read_delimited(content, ",")[1], 1):
            name, *rest = map(record.get, CATALOGUE_COLUMNS)
            yield (path, row_no, name, plain.to_join_key(name), *rest)


def reference_feature_rows(folder: str):
    ranges = plain.range_rollup(plain.read_packed_files(folder, "range_files"))
    sightings = plain.sighting_rollup(
        plain.read_packed_files(folder, "occurrence_files")
    )
    for record in reference_catalogue_records(folder):
        range_agg = ranges.get(record[3], (None,) * 7 + (0.0, 0.0, 0, 0, 0, 0, None))
        count, countries, *_, spread = sightings.get(record[3], (0, 0, 0.0))
        coalesced = [
            mode if v is None else v for v, mode in zip(record[5:10], range_agg[1:6])
        ]
        if coalesced[0] in ("LC", "NT", "VU", "EN", "CR"):
            label = int(coalesced[0] in ("VU", "EN", "CR"))
            logs = [
                math.log1p(max(x, 0))
                for x in (*range_agg[7:10], count, countries, spread)
            ]
            measures = (
                *range_agg[7:13],
                range_agg[13] or 0.0,
                *logs[:3],
                count,
                countries,
                spread,
            )
            yield (*record[:5], *coalesced, label, *measures, *logs[3:])


def test_catalogue_ingest_matches_reference(spark, sample_folder):
    assert_same_rows(
        files.catalogue_ingest(spark, sample_folder),
        reference_catalogue_records(sample_folder),
    )


def test_dbf_scan_matches_reference(spark, sample_folder):
    expected = []
    for path, content in plain.read_packed_files(sample_folder, "range_files").items():
        fields, records = plain.read_dbf(content if path.endswith(".dbf") else b"")
        for record_no, values in records.items():
            expected += [
                (path, record_no, i + 1, *fields[i], v) for i, v in enumerate(values)
            ]
    assert_same_rows(files.dbf_scan(spark, sample_folder), expected)


def test_range_ingest_and_audit_match_reference(spark, sample_folder):
    contents = plain.read_packed_files(sample_folder, "range_files")
    parsed = {
        path: plain.parse_range_file(path, content)
        for path, content in contents.items()
    }
    audit = [
        (p, p.rpartition("/")[2], status, len(rows))
        for p, (status, rows) in parsed.items()
    ]
    assert_same_rows(files.range_file_audit(spark, sample_folder), audit)
    records = [row for _, rows in parsed.values() for row in rows]
    assert_same_rows(files.range_files_ingest(spark, sample_folder), records)


def test_sighting_column_mapping_matches_reference(spark, sample_folder):
    expected = []
    for path, content in plain.read_packed_files(
        sample_folder, "occurrence_files"
    ).items():
        cols = plain.resolve_headers(
            plain.read_delimited(content, "\t")[0], plain.SIGHTING_FIELDS
        )
        status = "located" if all(cols[:3]) else "counts_only" if cols[0] else "skipped"
        expected.append((path, *cols, status))
    assert_same_rows(files.occurrence_column_roles(spark, sample_folder), expected)


def test_sighting_ingest_and_rollup_match_reference(spark, sample_folder):
    contents = plain.read_packed_files(sample_folder, "occurrence_files")
    records = [
        row for item in contents.items() for row in plain.parse_sighting_file(*item)
    ]
    assert_same_rows(files.occurrence_files_ingest(spark, sample_folder), records)
    rollup = [(key, *values) for key, values in plain.sighting_rollup(contents).items()]
    assert_same_rows(files.occurrence_files_rollup(spark, sample_folder), rollup)


def test_feature_table_from_packed_files_matches_reference(spark, sample_folder):
    features = files.feature_table_from_files(spark, sample_folder)
    assert_same_rows(features, reference_feature_rows(sample_folder))


def test_folder_build_matches_packed_build(spark, sample_folder, tmp_path):
    for table in ("catalogue_files", "range_files", "occurrence_files"):
        raw = plain.unpack_files(
            plain.read_packed_files(sample_folder, table), tmp_path / "raw"
        )
    folder_out = str(tmp_path / "loose")
    packed_out = str(tmp_path / "packed")
    assert_same_rows(
        build_from_files(spark, raw, folder_out),
        build_from_files(spark, sample_folder, packed_out),
    )
    skipped = read_table(spark, folder_out, "skipped_files")
    assert_same_rows(skipped, files.skipped_files(spark, sample_folder))


def test_flat_layout_loads_or_reports_every_file(spark, tmp_path):
    dbf_bytes = plain.build_dbf_bytes(
        [("sci_name", "C", 8)], [(" ", "Aus"), (" ", "Nus")]
    )
    header = b"scientific_name,category,class_name,order_name,family_name,genus_name\n"
    cases = {
        "_list.csv": (header + b"Aus,VU\nBus,DD\n", "catalogue", "loaded", 2, 1),
        "seen.tsv": (b"species\nAus\naus\nBus\n", "sightings", "counts_only", 3, 2),
        "_b.csv": (b"sci_name\nAus\n", "range", "loaded", 1, 1),
        "_2024/a.dbf": (dbf_bytes, "range", "loaded", 2, 1),
        "MAMMALS/.m.dbf": (dbf_bytes, "range", "loaded", 2, 1),
        "MAMMALS/void.dbf": (b"", "range", "unreadable", 0, 0),
        "MAMMALS/m.prj": (b"x", "other", "ignored", 0, 0),
        "_SUCCESS": (b"", "other", "ignored", 0, 0),
    }
    raw = plain.unpack_files(
        {path: case[0] for path, case in cases.items()}, tmp_path / "raw"
    )
    layout = DeliveryLayout("_list.csv", "_b.csv", "*.tsv")
    output = str(tmp_path / "out")
    features = build_from_files(spark, raw, output, layout, account=True)
    assert_same_rows(
        features.select("num_spatial_records", "gbif_occurrence_count"), [(3, 2)]
    )
    expected = [(path, len(content), *rest) for path, (content, *rest) in cases.items()]
    assert_same_rows(read_table(spark, output, ingest.FILE_AUDIT_TABLE), expected)
    skipped = read_table(spark, output, ingest.SKIPPED_FILES_TABLE)
    assert_same_rows(skipped, [("MAMMALS/void.dbf", "shorter than a dBase header")])


def test_build_parses_each_file_type_once(spark, sample_folder, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    build_from_files(spark, sample_folder, str(tmp_path))
    block_split_nodes = re.findall(
        r"Generate posexplode.*\[nth#\d+, block#", "".join(plans)
    )
    assert len(block_split_nodes) == len(
        ["catalogue", "range DBF", "range CSV", "sightings"]
    )
