"""Test detection of verbatim and reparameterised benchmark leaks. All items are synthetic."""

import random
from itertools import product

import pyarrow.parquet as pq

from taxonrisk.llm import queries
from taxonrisk.llm.decontamination import mark_contamination, get_skipped_items
from tests.llm import support
from tests.support import make_df

ITEMS_SCHEMA = "item_id long, text string"
TRIP_TEMPLATE = (
    "{0} cycles {3} {2} to the market and then walks {4} {2} with {1}. Later {1} rests while {0} "
    "goes back alone. How far has {0} travelled by the end?"
)
ORIGINAL_ITEM = TRIP_TEMPLATE.format("Tom", "Ana", "miles", 12, "three")
SHORT_ITEM = "Which river flows through the valley?"
NUMERIC_ITEM = "Add 11 12 13 14 15 16 17 18 19 20 21 22 23 24"
BENCHMARK = [
    (1, ORIGINAL_ITEM),
    (1, ORIGINAL_ITEM),
    (2, SHORT_ITEM),
    (3, NUMERIC_ITEM),
    (4, "the"),
    (5, None),
    (None, ""),
]

# Each case pairs a text with its expected leaks, as (item_id, reparameterised) tuples.
CASES = [
    (ORIGINAL_ITEM, [(1, False)]),
    (ORIGINAL_ITEM.upper().replace(" ", "\n"), [(1, False)]),
    (ORIGINAL_ITEM.lower().replace(".", " -"), [(1, False)]),
    (" ".join(ORIGINAL_ITEM.split()[4:17]), [(1, False)]),
    (" ".join(ORIGINAL_ITEM.split()[4:16]), []),
    (TRIP_TEMPLATE.format("Zoë", "Ravi", "km", "7.5", "1,200"), [(1, True)]),
    (TRIP_TEMPLATE.format("Ana", "Tom", "yards", 4, 4), [(1, True)]),
    (TRIP_TEMPLATE.format("Lee", "Lee", "km", 1, 2), []),
    (
        TRIP_TEMPLATE.format("Lee", "Kim", "km", 1, 2).replace(
            "while Lee", "while Max"
        ),
        [],
    ),
    (TRIP_TEMPLATE.format("Lee", "Kim", "km", 1, 2).replace("2 km", "2 hours"), []),
    (ORIGINAL_ITEM.replace("has Tom", "has Max"), [(1, False)]),
    (f"{SHORT_ITEM} {NUMERIC_ITEM}", [(2, False), (3, False)]),
    ("Which river flows through the town?", []),
    ("Add " + " ".join(map(str, range(50, 64))), []),
]


def test_flags_injected_items_and_ignores_near_misses():
    rng = random.Random(13)
    texts = [
        f"{support.random_text(rng, 20)} {text} {support.random_text(rng, 20)}"
        for text, _ in CASES
    ]
    texts += [ORIGINAL_ITEM, f"{support.random_text(rng, 30_000)} {ORIGINAL_ITEM}"]
    injected_docs = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    documents = injected_docs + support.make_edge_case_documents(rng)
    expected = [leaks for _, leaks in CASES] + [[(1, False)]] * 4
    expected += [[]] * (len(documents) - len(injected_docs))
    marked_df = mark_contamination(
        support.make_documents_df(documents), make_df(ITEMS_SCHEMA, BENCHMARK)
    )
    rows = support.collect_in_input_order(marked_df, documents)
    actual = [
        [(leak.item_id, leak.reparameterised) for leak in row.leaks] for row in rows
    ]
    assert actual == expected
    assert [row.contaminated for row in rows] == list(map(bool, expected))
    assert (rows[0].leaks[0].coverage, rows[3].leaks[0].n_tokens) == (1.0, 13)


def test_slot_heavy_windows_count_when_extending_a_consistent_match():
    money_template = "{} has {} dollars and {} has {} dollars. How much in total?"
    race_template = "{}, {}, {}, {}, {} run to the old mill by the river and then walk slowly home together."
    items = [
        (1, money_template.format("Tom", 5, "Ana", 3)),
        (2, race_template.format(*"Al Bo Cy Di Ed".split())),
    ]
    cases = [
        (money_template.format("Tom", 8, "Ana", 2), [(1, 13, True)]),
        (
            money_template.format("Lee", 8, "Kim", 2).replace("dollars", "euros"),
            [(1, 13, True)],
        ),
        (money_template.format("Lee", 8, "Lee", 2), []),
        (money_template.format("Tom", 8, "Ana", 2).replace("8 dollars", "8 miles"), []),
        (race_template.format(*"Bo Bo Cy Di Ed".split()), [(2, 18, False)]),
    ]
    documents = [(None, text) for text, _ in cases]
    marked_df = mark_contamination(
        support.make_documents_df(documents), make_df(ITEMS_SCHEMA, items)
    )
    for row, (_, expected_leaks) in zip(
        support.collect_in_input_order(marked_df, documents), cases
    ):
        assert [
            (leak.item_id, leak.n_tokens, leak.reparameterised) for leak in row.leaks
        ] == expected_leaks


def test_handles_case_changes_multiword_slots_cjk_lists_and_short_items(caplog):
    apples_template = (
        "If {} buys {} apples at the market and eats one how many are left"
    )
    chinese_template = "小明有{}个苹果，他给了小红三个，还剩下多少个苹果？"
    weights_template = "Tom: {} kg, Ana: {} kg, Lee: 9 kg, Kim: 4 kg, Max: 6 kg"
    items = [
        apples_template.format("Ana", 3),
        chinese_template.format("五"),
        weights_template.format(5, 7),
        "Who painted the ceiling",
    ]
    cases = [
        (items[0].title(), [(0, 15, False)]),
        (items[0].replace("market", "Market"), [(0, 15, False)]),
        (apples_template.format("Ana", "twenty five"), [(0, 15, True)]),
        (
            apples_template.format("Ana", "Two Hundred and Forty-One").title(),
            [(0, 15, True)],
        ),
        (apples_template.format("Mary Ann", "3 million"), [(0, 15, True)]),
        (f"题目{items[1]}答案", [(1, 11, False)]),
        (chinese_template.format("二十八"), [(1, 11, True)]),
        (chinese_template.format(28), [(1, 11, True)]),
        ("小明有五个苹果，但是他一个也不想吃，都放在桌子上。", []),
        (weights_template.format(8, 2), [(2, 15, True)]),
        ("Eve: 5 km, Bob: 7 km, Joe: 9 km, Sue: 4 km, Ida: 6 km", []),
        ("Nobody knows WHO painted the ceiling.", [(3, 4, False)]),
    ]
    benchmark_df = make_df(
        ITEMS_SCHEMA, [*enumerate(items), (8, "Why not?"), (9, None)]
    )
    documents = [(None, text) for text, _ in cases]
    marked_df = mark_contamination(support.make_documents_df(documents), benchmark_df)
    rows = support.collect_in_input_order(marked_df, documents)
    actual = [
        [(leak.item_id, leak.n_tokens, leak.reparameterised) for leak in row.leaks]
        for row in rows
    ]
    assert actual == [leaks for _, leaks in cases]
    assert "2 benchmark items are too short" in caplog.text
    assert sorted(get_skipped_items(benchmark_df).collect()) == [
        (8, "Why not?"),
        (9, None),
    ]


SLOTS = {
    "name": ["Tom", "Ana", "Lee", "Mary Ann"],
    "number": ["3", "4.5", "eleven", "twenty five"],
    "unit": ["km", "mile", "kg"],
}
SLOT_BY_VALUE = {
    value.lower(): slot for slot, values in SLOTS.items() for value in values
}


def reference_tokenizations(tokens: list[str]) -> list[list[tuple[str | None, str]]]:
    """Return two (slot, token) sequences: one with names as slots, one with names as plain words."""
    with_name_slots = [
        (SLOT_BY_VALUE.get(token.lower()), token.lower()) for token in tokens
    ]
    without_name_slots = [
        [(None, w) for w in t.split()] if slot == "name" else [(slot, t)]
        for slot, t in with_name_slots
    ]
    return [with_name_slots, sum(without_name_slots, [])]


def reference_coverage(item: list[str], document: list[str]) -> int:
    """Count the item's words covered by the document, comparing every window at every offset."""
    covered_positions = set()
    for item_tokens, doc_tokens in product(
        reference_tokenizations(item), reference_tokenizations(document)
    ):
        for offset in range(-len(item_tokens), len(doc_tokens)):
            starts = range(
                max(-offset, 0), min(len(item_tokens), len(doc_tokens) - offset) - 7
            )
            windows = {
                i: list(zip(item_tokens[i : i + 8], doc_tokens[i + offset :]))
                for i in starts
            }
            for i in select_counted_windows(windows):
                start_prefix, end_prefix = (
                    " ".join(t for _, t in x)
                    for x in (item_tokens[:i], item_tokens[: i + 8])
                )
                covered_positions.update(
                    range(len(start_prefix.split()), len(end_prefix.split()))
                )
    return len(covered_positions)


def select_counted_windows(windows: dict[int, list]) -> list[int]:
    def get_changed_slots(i: int) -> set:
        return {a[0] if a[0] == b[0] else None for a, b in windows[i] if a != b}

    def is_specific(i: int) -> bool:
        non_numeric = [token for (slot, token), _ in windows[i] if slot != "number"]
        return (
            not get_changed_slots(i)
            or get_changed_slots(i) == {"number"}
            and len(non_numeric) >= 4
            and len({*non_numeric}) > 2
        )

    def is_consistent(starts: list[int]) -> bool:
        pairs = {
            (a, b) for i in starts for a, b in windows[i] if a[0] in ("name", "unit")
        }
        return all(len({pair[side] for pair in pairs}) == len(pairs) for side in (0, 1))

    template_matches = [i for i in windows if None not in get_changed_slots(i)]
    low_slot_matches = [
        i for i in template_matches if sum(bool(a[0]) for a, _ in windows[i]) <= 4
    ]
    strong_matches = [
        i for i in template_matches if i in low_slot_matches or is_specific(i)
    ]
    exact_matches = [i for i in template_matches if not get_changed_slots(i)]
    return next(
        filter(
            is_consistent,
            [
                template_matches if low_slot_matches else strong_matches,
                strong_matches,
                exact_matches,
            ],
        )
    )


def test_random_leaks_match_reference(always_salted):
    rng = random.Random(14)
    vocabulary = support.random_words(rng, 9)
    slot_values = sum(SLOTS.values(), [])
    items = [
        rng.choices(vocabulary * (1 + i % 3) + slot_values, k=rng.randrange(9, 26))
        for i in range(9)
    ]

    def perturb_item(item: list[str]) -> list[str]:
        sampler = rng.choice([rng.sample, rng.choices, lambda values, k: values])
        substitutions = {
            a: b for v in SLOTS.values() for a, b in zip(v, sampler(v, k=len(v)))
        }
        substitutions = {a: b for a, b in substitutions.items() if rng.random() < 0.8}
        perturbed = [
            rng.choice(vocabulary) if rng.random() < 0.03 else substitutions.get(t, t)
            for t in item
        ]
        return (
            rng.choices(vocabulary + slot_values, k=4)
            + perturbed[rng.choice([0, 0, 3]) :]
        )

    texts = [perturb_item(rng.choice(items)) for _ in range(150)]
    documents = list(enumerate(map(", ".join, texts)))
    benchmark_df = make_df(ITEMS_SCHEMA, enumerate(map("; ".join, items)))
    marked_df = mark_contamination(support.make_documents_df(documents), benchmark_df)
    rows = support.collect_in_input_order(marked_df, documents)
    min_coverage = [min(len(" ".join(item).split()), 13) for item in items]
    for row, text in zip(rows, texts):
        coverage = [reference_coverage(item, text) for item in items]
        expected = [(i, n) for i, n in enumerate(coverage) if n >= min_coverage[i]]
        assert [leak[:2] for leak in row.leaks] == expected
    assert 30 < sum(row.contaminated for row in rows) < 130


def test_handles_empty_corpus_or_benchmark():
    assert (
        mark_contamination(
            support.make_documents_df([]), make_df(ITEMS_SCHEMA, BENCHMARK)
        )
        .select("leaks")
        .isEmpty()
    )
    assert (
        not mark_contamination(
            support.make_documents_df([(1, ORIGINAL_ITEM)]), make_df(ITEMS_SCHEMA, [])
        )
        .first()
        .leaks
    )


def test_query_flags_sample_documents_containing_benchmark_items(
    spark, sample_folder, sample_texts
):
    items = pq.read_table(f"{sample_folder}/benchmark.parquet")["text"].to_pylist()
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in sample_texts
    }
    actual_df = queries.benchmark_leaks(spark, sample_folder).select(
        "doc_id", "contaminated"
    )
    assert dict(actual_df.collect()) == expected and any(expected.values())
