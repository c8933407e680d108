"""Tests of the delimited and dBase readers on packed, on-disk and split files.

The corrupt files here are synthetic test data.
"""

import random
import struct

import pytest

from taxonrisk.domain import InputError
from taxonrisk.runtime import get_storage_settings
from taxonrisk.sources import deliveries, storage
from taxonrisk.sources.dbf import describe_dbf, read_dbf, scan_dbf
from taxonrisk.sources.delimited import describe_delimited, read_delimited, read_headers
from taxonrisk.sources.files import FileSource, FileTable
from taxonrisk.sources.tables import read_csv, write_csv
from tests import plain_readers as plain
from tests.support import assert_same_rows, make_df

ABC_COLUMNS = {name: [name] for name in "abc"}


@pytest.fixture(params=["table", "folder", "spans"])
def file_set(request, spark, tmp_path):
    """Return a factory that exposes files as a table, a folder, or a folder read in tiny splits."""

    def make_file_set(files: dict[str, bytes], large_bytes: int = 23):
        if request.param == "table":
            return FileTable(make_df("path string, content binary", files.items()))
        folder = plain.unpack_files(files, tmp_path / "raw 100%")
        if request.param == "spans":
            return FileSource(spark, folder, large_bytes=large_bytes)
        return FileSource(spark, folder)

    return make_file_set


def test_delimited_columns_are_resolved_per_file(file_set):
    files = file_set(
        {
            "one.csv": b'a,b,c\n1,"x ""q"", y",back\\\n\n"two\r\nlines",NA, NA\nshort\n',
            "sub dir/twö+.csv": '﻿" C ",extra,A\r\n\r\n5" nail,-,é\r\n"",-,last'.encode(),
            "header_only.csv": b"a,b",
            "blank.csv": b"\r\n" * 40,
            "no_bytes.csv": b"",
        }
    )
    assert_same_rows(
        read_delimited(files, ",", ABC_COLUMNS).drop("positions"),
        [
            ("one.csv", 1, "1", 'x "q", y', "back\\"),
            ("one.csv", 2, "two\r\nlines", None, " NA"),
            ("one.csv", 3, "short", None, None),
            ("sub dir/twö+.csv", 1, "é", None, '5" nail'),
            ("sub dir/twö+.csv", 2, "last", None, None),
        ],
    )
    assert_same_rows(
        describe_delimited(files, ","),
        [
            ("one.csv", ["a", "b", "c"], None, 3),
            ("sub dir/twö+.csv", ["c", "extra", "a"], None, 2),
            ("header_only.csv", ["a", "b"], None, 0),
            ("blank.csv", None, "no header line", 0),
            ("no_bytes.csv", None, "no header line", 0),
        ],
    )


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_reader_matches_stdlib_csv_on_random_input(file_set, separator):
    rng = random.Random(3)
    alphabet = ['"', separator, "\n"] * 2 + ['""', "\r\n", "x", "é", "end", " ", "\\"]
    header = separator.join("abc") + "\n"
    files = {
        f"{i}.txt": (
            header + "".join(rng.choices(alphabet, k=rng.randrange(300)))
        ).encode()
        for i in range(30)
    }
    expected = [
        (path, row_no, *map(record.get, "abc"))
        for path, content in files.items()
        for row_no, record in enumerate(plain.read_delimited(content, separator)[1], 1)
    ]
    assert_same_rows(
        read_delimited(file_set(files), separator, ABC_COLUMNS).drop("positions"),
        expected,
    )


def test_row_numbers_are_preserved_with_large_files_and_fields(file_set):
    long_field = 'a ""long"" note\n' * 20_000
    lines = [f'{i},"{long_field if i == 1500 else i}"' for i in range(1, 3001)]
    files = file_set(
        {"long.csv": "\n".join(["a,b", *lines]).encode()}, large_bytes=20_000
    )
    unescaped = long_field.replace('""', '"')
    expected = [(i, str(i), unescaped if i == 1500 else str(i)) for i in range(1, 3001)]
    assert_same_rows(
        read_delimited(files, ",", ABC_COLUMNS).select("row_no", "a", "b"), expected
    )


def test_null_markers_are_configurable():
    files = FileTable(make_df("path string, content binary", [("f", b"a,b,c\nNA,,-")]))
    records = read_delimited(files, ",", ABC_COLUMNS, missing=["", "-"])
    assert_same_rows(records.select(*ABC_COLUMNS), [("NA", None, None)])


def test_file_source_accepts_single_file_path(spark, tmp_path):
    plain.unpack_files({"wanted.csv": b"a\n1", "other.csv": b"a\n2"}, tmp_path)
    records = read_delimited(
        FileSource(spark, str(tmp_path / "wanted.csv")), ",", ABC_COLUMNS
    )
    assert_same_rows(records.select("path", "a"), [("wanted.csv", "1")])


def test_reads_long_header_after_leading_blank_lines(file_set):
    content = b"\n" * 1_200_000 + b'"' + b"x\n" * 20_000 + b'",b\n1,2\n'
    files = file_set({"late.csv": content}, large_bytes=400_000)
    assert_same_rows(
        read_delimited(files, ",", ABC_COLUMNS).select("row_no", "b"), [(1, "2")]
    )
    assert read_headers(files, ",").first().header[-1] == "b"


@pytest.mark.parametrize("large_bytes", [23, 1 << 20])
def test_reads_viewfs_mount_with_and_without_splitting(spark, tmp_path, large_bytes):
    folder = plain.unpack_files(
        {"_x/.a.csv": b"a\n" + b"1\n" * 100, "_SUCCESS": b""}, tmp_path
    )
    mount_key = f"fs.viewfs.mounttable.size{large_bytes}.link./raw"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, f"file://{folder}")
    files = FileSource(spark, f"viewfs://size{large_bytes}/raw", large_bytes)
    metadata = describe_delimited(files, ",")
    assert_same_rows(metadata.select("path", "n_records"), [("_x/.a.csv", 100)])


def test_wide_directory_tree_is_listed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("taxonrisk.sources.listing.ENTRIES_PER_TASK", 2)
    contents = {
        f"{a}d/{b}/{c}.csv": b"x" * c for a in "_.x" for b in "pq" for c in range(3)
    }
    listing = FileSource(spark, plain.unpack_files(contents, tmp_path)).paths()
    assert_same_rows(
        listing, [(path, len(content)) for path, content in contents.items()]
    )


def test_tasks_inherit_session_storage_settings(spark, monkeypatch):
    # The credentials are dummy values, and no real client is created.
    session = spark.newSession()
    session.conf.set("fs.s3a.access.key", "for-all")
    session.conf.set("fs.s3a.secret.key", "for-all")
    session.conf.set("fs.s3a.bucket.maps.access.key", "for-maps")
    monkeypatch.setattr(storage.fs, "S3FileSystem", dict)
    client_kwargs = storage.Storage(
        "s3a", "maps", get_storage_settings(session)
    ).connect()
    assert client_kwargs == {"access_key": "for-maps", "secret_key": "for-all"}


def test_dbf_values_are_parsed_by_field_type(file_set):
    fields = [
        ("Sci Name", "C", 6),
        ("N", "N", 5),
        ("F", "F", 5),
        ("L", "L", 1),
        ("D", "D", 8),
    ]
    records = [
        (" ", " é\n\xa0", " 1.50", "*****", "y", "20200131"),
        ("*", "gone", "1", "1", "T", ""),
        (" ", "", "", "1e3", "?", ""),
        (" ", "***", "1*", " **", "F", ""),
    ]
    expected_values = {
        1: [" é\n\xa0", "1.50", None, "true", "20200131"],
        3: ["", None, "1e3", None, None],
        4: ["***", "1*", None, "false", None],
    }
    expected = [
        ("a/b.dbf", record_no, field_no, name, dtype, value)
        for record_no, row in expected_values.items()
        for field_no, (name, dtype, value) in enumerate(
            zip(["sci_name", *"nfld"], "CNFLD", row), 1
        )
    ]
    assert_same_rows(
        scan_dbf(file_set({"a/b.dbf": plain.build_dbf_bytes(fields, records)})),
        expected,
    )


def test_dbf_record_numbers_are_preserved_across_blocks(file_set):
    records = [("*" if i % 7 == 0 else " ", str(i)) for i in range(1, 3001)]
    files = file_set(
        {"long.dbf": plain.build_dbf_bytes([("A", "N", 99)], records)},
        large_bytes=90_000,
    )
    expected = [("long.dbf", i, str(i), None, None) for i in range(1, 3001) if i % 7]
    assert_same_rows(read_dbf(files, ABC_COLUMNS), expected)


def test_corrupt_dbf_reports_error_and_yields_no_records(file_set):
    fields = [("a", "C", 9)]
    records = [(" ", "kept")] * 8
    valid_dbf = plain.build_dbf_bytes(fields, records)
    cases = {
        "sound.dbf": (valid_dbf[:-1], None),
        "no_bytes.dbf": (b"", "shorter than a dBase header"),
        "cut.dbf": (valid_dbf[:-3], "cut short"),
        "boastful.dbf": (valid_dbf[:4] + b"\xff" * 4 + valid_dbf[8:], "cut short"),
        "prose.dbf": (
            b"This is no table, but a note to the reader.",
            "no dBase field list",
        ),
        "zeros.dbf": (bytes(200), "no dBase field list"),
        "memo.dbf": (
            plain.build_dbf_bytes([("a", "M", 9)], records),
            "a field is of unknown type",
        ),
        "no_length.dbf": (
            valid_dbf[:10] + struct.pack("<H", 0) + valid_dbf[12:],
            "field widths do not add up to the record length",
        ),
        "mark.dbf": (
            plain.build_dbf_bytes(fields, [*records, ("?", "odd")]),
            "a record is marked neither live nor deleted",
        ),
    }
    files = file_set({path: content for path, (content, _) in cases.items()})
    expected = [(path, error) for path, (_, error) in cases.items()]
    assert_same_rows(describe_dbf(files).select("path", "problem"), expected)
    assert_same_rows(
        scan_dbf(files).select("path", "field_value"), [("sound.dbf", "kept")] * 8
    )


def test_range_ingest_tolerates_fuzzed_files():
    rng = random.Random(5)
    valid_dbf = plain.build_dbf_bytes(
        [("sci_name", "C", 9), ("marine", "L", 1)], [(" ", "Aus bus", "T")] * 3
    )
    files = {f"noise_{i}.csv": rng.randbytes(rng.randrange(200)) for i in range(50)}
    for i in range(400):
        mutated = bytearray(valid_dbf)
        mutated[i % len(valid_dbf)] = rng.choice([0, 13, 255, rng.randrange(256)])
        files[f"flipped_{i}.dbf"] = bytes(mutated)
    table = FileTable(make_df("path string, content binary", files.items()))
    audit = deliveries.audit_range_files(table)
    assert audit.count() == len(files)
    loaded = audit.filter("status = 'loaded'").select("path", "n_records")
    assert_same_rows(deliveries.read_range_files(table).groupBy("path").count(), loaded)


def test_range_files_are_audited_and_conformed(file_set):
    contents = {
        "x/a.dbf": plain.build_dbf_bytes(
            [("SCI_NAME", "C", 8), ("ORDER", "C", 2)], [(" ", "Aus", "O")]
        ),
        "y/a.csv": b"sci_name,Scientific Name,shape_length,shape_leng,terrestrial\nno,Bus ,1,2,y\n",
        "deleted.dbf": plain.build_dbf_bytes([("sci_name", "C", 8)], [("*", "Aus")]),
        "keyless.csv": b"binomial\nAus\n",
        "nothing.csv": b"",
        "a.DBF": b"",
        "a.prj": b"sci_name\nAus\n",
    }
    files = file_set(contents)
    assert_same_rows(
        deliveries.audit_range_files(files),
        [
            ("x/a.dbf", "a.dbf", "loaded", 1),
            ("y/a.csv", "a.csv", "loaded", 1),
            ("deleted.dbf", "deleted.dbf", "empty", 0),
            ("keyless.csv", "keyless.csv", "keyless", 0),
            ("nothing.csv", "nothing.csv", "unreadable", 0),
            ("a.DBF", "a.DBF", "ignored", 0),
            ("a.prj", "a.prj", "ignored", 0),
        ],
    )
    columns = ["scientific_name_clean", "order_name", "range_length", "terrestria"]
    assert_same_rows(
        deliveries.read_range_files(files).select(columns),
        [("aus", None, None, 0), ("bus", None, 2.0, 0)],
    )
    assert_same_rows(
        deliveries.find_skipped_range_files(files),
        [("keyless.csv", "no species name column"), ("nothing.csv", "no header line")],
    )


def test_sighting_columns_are_mapped_per_file_not_per_record(file_set):
    files = file_set(
        {
            "both": b"scientificName\tspecies\tlat\tlon\tcountryCode\tCountry\n"
            b"Aus\t\t1\t2\tKE\tKenya\nAus\tBus\t1\t2\tKE\tNA\nAus\tBus\t1 S\t2\tKE\tKenya\n",
            "half.csv": b"species\tlat\tcountry\n \tbad\tKenya\n",
            "nameless.csv": b"taxon\tlat\tlon\nAus\t1\t2\n",
        }
    )
    assert_same_rows(
        deliveries.map_sighting_headers(files),
        [
            ("both", "species", "lat", "lon", "country", "located"),
            ("half.csv", "species", "lat", None, "country", "counts_only"),
            ("nameless.csv", None, "lat", "lon", None, "skipped"),
        ],
    )
    assert_same_rows(
        deliveries.read_sighting_files(files),
        [("both", "bus", 1.0, 2.0, None), ("half.csv", "", None, None, None)],
    )


CATALOGUE_HEADER = (
    b"Scientific Name,Category,Class Name,Order Name,Family Name,Genus Name"
)


def test_extra_catalogue_columns_pass_through(file_set):
    files = {
        "a.csv": CATALOGUE_HEADER
        + b",Ref. `No`,path,values\n Aus ,LC,C,O,F,G,7,here,v\n",
        "b.csv": CATALOGUE_HEADER + b"\nBus,VU\n",
    }
    rows = {
        row.path: row
        for row in deliveries.read_catalogue_files(file_set(files)).collect()
    }
    columns = [
        "scientific_name_clean",
        "ref._`no`",
        "catalogue_path",
        "values",
        "notes",
    ]
    assert [rows["a.csv"][name] for name in columns] == ["aus", "7", "here", "v", None]
    assert [rows["b.csv"][name] for name in columns] == ["bus", None, None, None, None]


@pytest.mark.parametrize("content", [b"Scientific Name,Category\n", b""])
def test_missing_catalogue_columns_error_includes_file_name(content):
    files = make_df(
        "path string, content binary", [("a", CATALOGUE_HEADER), ("b.csv", content)]
    )
    with pytest.raises(InputError, match="b.csv lacks required columns: .*genus_name"):
        deliveries.read_catalogue_files(FileTable(files))


def test_catalogue_reader_enforces_max_columns():
    files = FileTable(
        make_df("path string, content binary", [("a", CATALOGUE_HEADER + b",x")])
    )
    assert "x" in deliveries.read_catalogue_files(files, max_columns=7).columns
    with pytest.raises(InputError, match="over 6 columns"):
        deliveries.read_catalogue_files(files, max_columns=6)


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(9)
    alphabet = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "x",
        "é",
        "\xa0",
        "\0",
    ]
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3))
        for _ in range(3000)
    ]
    rows.append(("x" * 100_000, None, "\\"))
    path = write_csv(
        make_df("a string, b string, c string", rows), str(tmp_path), "text"
    )
    assert_same_rows(read_csv(spark, path), rows)
    parts = [
        plain.read_delimited(part.read_bytes(), ",")[1]
        for part in tmp_path.glob("*/*.csv")
    ]
    assert_same_rows(
        [map(record.get, "abc") for part in parts for record in part], rows
    )
