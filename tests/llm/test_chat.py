"""Test branch selection against a recursive traversal, and chat template round trips.

All conversation turns are synthetic.
"""

import random
from hashlib import sha256

from pyspark.sql.functions import col

from taxonrisk.llm.chat.template import ChatTemplate
from taxonrisk.llm.chat.trees import format_reply_trees
from taxonrisk.llm.queries import chat_digests
from tests.support import assert_same_rows, make_df

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, node string, score string"
)
CONTROL_TOKENS = ["<s>", "</s>", "<|text|>", "[INST]", "[/INST]"]
EDGE_CASE_FRAGMENTS = [*CONTROL_TOKENS, "<", "\\", "/s>", "s>", "[", "\n", "$1", "😀"]
ROLES = ["user", "assistant"]


def test_top_branches_match_recursive_traversal():
    rng = random.Random(17)

    def random_parent_id(i: int, lookback: int) -> int | None:
        return rng.randrange(max(i - lookback, 0), i) if i else None

    messages = [
        (
            tree_id,
            i,
            random_parent_id(i, lookback),
            rng.choice(ROLES),
            f"m{i}😀",
            rng.randrange(3),
        )
        for tree_id, size, lookback in [
            (1, 1, 1),
            (2, 40, 1),
            (3, 60, 3),
            (None, 30, 9),
            (4, 300, 300),
        ]
        for i in range(size)
    ]

    def find_leaf_paths(path):
        replies = [m for m in messages if (m[0], m[2]) == path[-1][:2]]
        return [
            leaf_path
            for reply in replies
            for leaf_path in find_leaf_paths([*path, reply])
        ] or [path]

    def branch_sort_key(path):
        return -sum(message[5] for message in path) / len(path), -len(path), path[-1][1]

    expected = []
    for root in (message for message in messages if message[2] is None):
        ranked_paths = sorted(find_leaf_paths([root]), key=branch_sort_key)
        for branch, path in enumerate(ranked_paths[:3], start=1):
            text = "".join(f"<s>{m[3]}<|text|>{m[4]}</s>" for m in path)
            expected.append(
                (root[0], branch, text, [m[4] for m in path if m[3] == "assistant"])
            )
    actual = [
        (
            row.tree_id,
            row.branch,
            row.formatted,
            [row.formatted[start:end] for start, end in row.loss_spans],
        )
        for row in format_reply_trees(
            make_df(MESSAGES_SCHEMA, messages), branches=3
        ).collect()
    ]
    assert_same_rows(actual, expected)


def test_handles_orphans_cycles_duplicates_and_nulls():
    messages = [
        (1, 5, 4, None, None, None),
        (1, None, 5, "assistant", None, float("nan")),
    ]
    messages += [
        (2, i, parent_id, "user", "", 0)
        for i, parent_id in [(1, 2), (2, 1), (3, 2), (4, 4)]
    ]
    messages += [(3, 1, None, "u", "worse", 0), *[(3, 1, None, "u", "best", 1)] * 2]
    actual_df = format_reply_trees(make_df(MESSAGES_SCHEMA, messages), branches=9)
    assert_same_rows(
        actual_df.select("tree_id", "n_turns", "score", "formatted"),
        [
            (1, 2, 0.0, "<s><|text|></s><s>assistant<|text|></s>"),
            (3, 1, 1.0, "<s>u<|text|>best</s>"),
        ],
    )


def test_escaping_is_reversible_and_leaves_no_control_tokens():
    rng, template = random.Random(18), ChatTemplate()
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(8)))
        for _ in range(4000)
    ]
    escaped_col = template.escape(col("text"))
    input_df = make_df("text string", zip([*texts, "a < b \\ [c]"]))
    rows = input_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect()
    for text, escaped, unescaped in rows:
        assert unescaped == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )
    assert rows[-1][0] == rows[-1][1]


def test_conversations_round_trip():
    rng = random.Random(19)

    def random_text() -> str | None:
        return rng.choice([None, "", "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=9))])

    conversations = {
        conv_id: [
            (turn * 2, rng.choice([*ROLES, "</s>\n", None]), random_text())
            for turn in range(size)
        ]
        for conv_id, size in [(1, 1), (2, 2), (None, 5), (-3, 600)]
    }
    tied_turns = [
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "user", "é" * 300_000),
    ]
    conversations[4] = [*tied_turns, (None, "assistant", "z")]
    rows = [
        (key, *turn, "x", "y") for key, turns in conversations.items() for turn in turns
    ]
    rng.shuffle(rows)
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(value.encode()).hexdigest() for value in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert_same_rows(
        chat_digests(make_df(TURNS_SCHEMA, rows)).drop("formatted_chars"), expected
    )


def test_handles_empty_input():
    assert chat_digests(make_df(TURNS_SCHEMA, [])).isEmpty()
