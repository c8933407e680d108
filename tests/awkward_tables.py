"""Small edge-case tables with ties, blanks, duplicates, and a hot key in a third of the rows.

All names and values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAMES = [
    f"{genus} {epithet}"
    for genus in ("Aus", "Bëus", "Сова", "A_%")
    for epithet in "abcdefghijklmn"
]
CATEGORIES = [
    "LC",
    "LC",
    "NT",
    "VU",
    "EN",
    "CR",
    "DD",
    "EX",
    "lc",
    "VU ",
    "",
    None,
    None,
]
# The last two taxa sort in opposite orders by code point and by UTF-16 code unit.
TAXA = [
    "A",
    "A",
    "A",
    "A",
    "B",
    "B",
    "a",
    "",
    "Unknown",
    "NA",
    None,
    None,
    "Ａ",
    "\U0001d400",
]
VALID_NUMBERS = [
    "1",
    "1",
    " 2.5 ",
    "+4",
    "1.25E+02",
    ".5",
    "8.",
    "0",
    "-0",
    "-3",
    "1234.5",
]
INVALID_NUMBERS = ["", "nan", "1d", "0x10", "3,75", "1 2", "\t1", None]
FLAGS = ["true", " Y ", "1", "yes", "t", "1.0", "no", "", None]
COMMON_NAMES = [
    "Mock TURTLE",
    'turtle, "red"',
    "aus a",
    " ",
    "\xa0",
    "",
    "None",
    None,
    "a\r\nb\\",
]
QUERIES = [
    "a",
    " A ",
    "aus",
    "СОВА",
    "_%",
    "%",
    ".*",
    "s a",
    "ë",
    "e",
    "aa",
    "",
    " ",
    None,
    "zz",
]


def _rows(rng: random.Random) -> dict[str, list[dict]]:
    def random_name() -> str | None:
        base_name = rng.choice(
            [NAMES[0], rng.choice(NAMES), rng.choice(NAMES + ["", " ", None] * 3)]
        )
        return base_name and rng.choice(
            [
                base_name,
                base_name,
                base_name.upper(),
                f"\t{base_name}\xa0",
                f"{base_name} ",
            ]
        )

    def random_number() -> str | None:
        return rng.choice(
            rng.choice([VALID_NUMBERS, VALID_NUMBERS, VALID_NUMBERS, INVALID_NUMBERS])
        )

    def random_fields(values: list, *columns: str) -> dict:
        return {column: rng.choice(values) for column in columns}

    def random_timestamp() -> datetime:
        return datetime(2024, rng.choice([1, 7]), 1) + timedelta(
            seconds=rng.randint(-1, 1)
        )

    catalogue = [
        {"row_id": 1000 - 3 * i, "scientific_name": random_name()}
        | random_fields(CATEGORIES, "category")
        | random_fields(TAXA, "class_name", "order_name", "family_name", "genus_name")
        | random_fields(COMMON_NAMES, "main_common_name", "notes")
        for i in range(500)
    ]
    ranges = [
        {
            "source_file": "a.dbf",
            "sci_name": rng.choice([random_name(), random_name(), "Lostus a"]),
        }
        | {
            "shape_area": random_number(),
            "shape_leng": random_number(),
            "yrcompiled": random_number(),
        }
        | random_fields(CATEGORIES, "category")
        | random_fields(TAXA, "class", "order_", "family", "genus", "legend")
        | random_fields(FLAGS, "marine", "terrestria", "freshwater")
        for _ in range(200)
    ]
    basins = [
        {
            "basin_id": 1,
            "scientific_name": random_name(),
            "shape_length": random_number(),
            "yrcompiled": random_number(),
        }
        | random_fields(CATEGORIES, "category")
        | random_fields(TAXA, "family", "genus")
        | random_fields(FLAGS, "marine", "terrestrial")
        for _ in range(40)
    ]
    occurrences = [
        {
            "occurrence_id": i // 2,
            "species": rng.choice([random_name(), random_name(), "Lostus b"]),
        }
        | {
            "decimallatitude": random_number(),
            "decimallongitude": random_number(),
            "received_at": random_timestamp(),
        }
        | random_fields(["KE", "ke", "KE ", "NA", "", None], "countrycode")
        | random_fields([date(2023, 12, 31), date(2024, 1, 1), None], "eventdate")
        for i in range(600)
    ]
    labels = [
        None,
        "",
        "nobody",
        *NAMES[:6],
        *(f"{n} — Mock TURTLE" for n in NAMES[:6]),
        "aus a",
    ]
    requests = [
        {"request_id": i, "requested_at": random_timestamp()}
        | random_fields(QUERIES, "query_text")
        | random_fields(labels, "chosen_label")
        for i in range(80)
    ]
    scenarios = [
        {"scenario_id": i, "submitted_at": random_timestamp()}
        | random_fields([*TAXA, "Unseen"], "class_final", "order_final", "family_final")
        | random_fields(
            [0.0, 4.0, -1.0, float("nan"), None], "log_range_area", "geo_spread"
        )
        | random_fields([0, 1, None], "has_marine", "occurrence_count", "yrcompiled")
        for i in range(60)
    ]
    probabilities = [
        0.0,
        -0.0,
        0.05,
        0.35,
        0.5,
        0.5,
        0.55,
        0.7,
        1.0,
        1.5,
        -1.0,
        float("nan"),
        None,
    ]
    scores = [
        {
            "score_id": i,
            "model": model,
            "scientific_name": random_name(),
            "scored_at": random_timestamp(),
        }
        | random_fields(
            ["VU"] if model == "one_label" else CATEGORIES, "recorded_category"
        )
        | random_fields([0.5] if model == "constant" else probabilities, "probability")
        for i, model in enumerate(
            rng.choices(["a", "a", "b", "", "constant", "one_label"], k=400)
        )
    ]
    return {
        "species_catalogue": catalogue,
        "range_records": ranges + ranges[:20],
        "basin_ranges": basins,
        "occurrences": occurrences + occurrences[:30],
        "search_requests": requests,
        "scenarios": scenarios,
        "score_log": scores,
    }


def write_tables(output_dir: Path, schema_dir: str, empty: bool = False) -> str:
    """Write each table as Parquet, using the schema of the matching file in ``schema_dir``."""
    for name, rows in _rows(random.Random(7)).items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        table = pa.Table.from_pylist([] if empty else rows, schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)
