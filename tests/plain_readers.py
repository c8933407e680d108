"""Row-by-row reference readers and a dBase writer for validating the distributed readers."""

import csv
import io
import re
import struct
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

RANGE_FIELDS = """
    scientific_name|sci_name category class_name|class order_name|order_ family_name|family
    genus_name|genus presence origin seasonal legend marine terrestria freshwater
    range_area|shape_area range_length|shape_leng|shape_length yrcompiled
""".split()
SIGHTING_FIELDS = """
    species|scientificname|scientific_name decimallatitude|decimal_latitude|latitude|lat
    decimallongitude|decimal_longitude|longitude|lon country|countrycode
""".split()


def read_packed_files(folder: str, table_name: str) -> dict[str, bytes]:
    rows = pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    return {row["path"]: row["content"] for row in rows}


def unpack_files(files: dict[str, bytes], folder: Path) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def build_dbf_bytes(
    fields: list[tuple[str, str, int]], records: list[tuple[str, ...]]
) -> bytes:
    """Build a dBase file with (name, type, width) fields. Records start with a deletion flag."""
    widths = [1] + [width for _, _, width in fields]
    header = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), sum(widths)
    )
    for name, dtype, width in fields:
        header += struct.pack(
            "<11sc4xB15x", name.encode("latin-1"), dtype.encode(), width
        )
    body = "".join(
        text.ljust(width) for record in records for text, width in zip(record, widths)
    )
    return header + b"\r" + body.encode("latin-1") + b"\x1a"


def _normalise_header(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def to_join_key(name: str | None) -> str | None:
    return name and name.strip().lower()


def number(text: str | None) -> float | None:
    match = text and re.fullmatch(
        r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf) *", text
    )
    return float(text) if match else None


def read_delimited(
    content: bytes, separator: str
) -> tuple[list[str] | None, list[dict]]:
    stream = io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
    rows = [row for row in csv.reader(stream, delimiter=separator) if row]
    if not rows:
        return None, []
    header = [_normalise_header(name) for name in rows[0]]
    non_null = [
        [(h, v) for h, v in zip(header, row) if v not in STR_NA_VALUES] for row in rows
    ]
    return header, [dict(pairs) for pairs in non_null[1:]]


def _parse_dbf_value(dtype: str, text: str) -> str | None:
    if dtype == "C":
        return text.rstrip(" ")
    text = text.strip(" ")
    if dtype == "L":
        return {"t": "true", "y": "true", "f": "false", "n": "false"}.get(text.lower())
    return text if text.strip("*") else None


def read_dbf(content: bytes) -> tuple[list[tuple] | None, dict[int, list]]:
    """Return the (name, type) fields and the non-deleted records keyed by record number.

    The field list is None if the file is malformed.
    """
    if len(content) < 32:
        return None, {}
    n_records, header_len, record_len = struct.unpack_from("<IHH", content, 4)
    if len(content) < header_len + n_records * record_len:
        return None, {}
    layout = [
        struct.unpack_from("<11sc4xB", content, pos)
        for pos in range(32, header_len - 1, 32)
    ]
    fields = [
        (_normalise_header(n.rstrip(b"\0").decode("latin-1")), dtype.decode())
        for n, dtype, _ in layout
    ]
    body = io.StringIO(content[header_len:].decode("latin-1"), newline="")
    records = {}
    for record_no in range(1, n_records + 1):
        deletion_flag = body.read(1)
        values = [
            _parse_dbf_value(dtype.decode(), body.read(width))
            for _, dtype, width in layout
        ]
        if deletion_flag == " ":
            records[record_no] = values
    return fields, records


def resolve_headers(header: list[str] | None, fields: list[str]) -> list[str | None]:
    return [
        next((h for h in field.split("|") if h in (header or [])), None)
        for field in fields
    ]


def parse_range_file(path: str, content: bytes) -> tuple[str, list[tuple]]:
    """Return the load status and parsed records of a range file."""
    if path.endswith(".csv"):
        header, records = read_delimited(content, ",")
    elif path.endswith(".dbf"):
        fields, records_by_no = read_dbf(content)
        header = fields and [name for name, _ in fields]
        records = [dict(zip(header, values)) for values in records_by_no.values()]
    else:
        return "ignored", []
    source_columns = resolve_headers(header, RANGE_FIELDS)
    if not source_columns[0]:
        return "keyless" if header else "unreadable", []
    rows = []
    for record in records:
        name, *rest = map(record.get, source_columns)
        flags = [
            int(to_join_key(flag) in ("true", "1", "yes", "y")) for flag in rest[9:12]
        ]
        parsed = (name, to_join_key(name), *rest[:9], *flags, *map(number, rest[12:]))
        rows.append((path, path.rpartition("/")[2], *parsed))
    return "loaded" if rows else "empty", rows


def range_rollup(files: dict[str, bytes]) -> dict[str, tuple]:
    rows_by_key = defaultdict(list)
    for path, content in files.items():
        for row in parse_range_file(path, content)[1]:
            rows_by_key[row[3]].append(row)
    rows_by_key.pop(None, None)
    rollup = {}
    for key, rows in rows_by_key.items():
        columns = [
            [value for value in column if value is not None] for column in zip(*rows)
        ]
        counters = [Counter(columns[i]) for i in (2, 4, 5, 6, 7, 8, 12)]
        modes = [
            min(counts, key=lambda v: (-counts[v], v), default=None)
            for counts in counters
        ]
        totals = (sum(columns[16], 0.0), sum(columns[17], 0.0), len(rows))
        rollup[key] = (
            *modes,
            *totals,
            *map(max, columns[13:16]),
            max(columns[18], default=None),
        )
    return rollup


def parse_sighting_file(path: str, content: bytes) -> list[tuple]:
    """Return the valid records of a sighting export."""
    header, records = read_delimited(content, "\t")
    species_col, lat_col, lon_col, country_col = resolve_headers(
        header, SIGHTING_FIELDS
    )
    rows = []
    for record in (record for record in records if species_col in record):
        coords = (number(record.get(lat_col)), number(record.get(lon_col)))
        if not (lat_col and lon_col):
            rows.append((path, to_join_key(record[species_col]), None, None, None))
        elif None not in coords:
            rows.append(
                (
                    path,
                    to_join_key(record[species_col]),
                    *coords,
                    record.get(country_col),
                )
            )
    return rows


def sighting_rollup(files: dict[str, bytes]) -> dict[str, tuple]:
    rows_by_key = defaultdict(list)
    for path, content in files.items():
        for _, key, *rest in parse_sighting_file(path, content):
            rows_by_key[key].append(rest)
    rollup = {}
    for key, rows in rows_by_key.items():
        lats, lons, countries = (
            [v for v in column if v is not None] for column in zip(*rows)
        )
        bbox = (None,) * 6 + (0.0,)
        if lats:
            height = max(lats) - min(lats)
            width = max(lons) - min(lons)
            bbox = (
                min(lats),
                max(lats),
                min(lons),
                max(lons),
                height,
                width,
                height * width,
            )
        rollup[key] = (len(rows), len(set(countries)), *bbox)
    return rollup
