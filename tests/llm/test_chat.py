"""All chat turns in this file are made up for the tests."""

import random
import re

import pytest
from pyspark.sql.functions import col

from ebbline.llm import chat
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, frame, physical_plan, shuffles

MESSAGE_SCHEMA = "conv_id bigint, message_id string, parent_id string, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_formatted_chat(formatted_df):
    text = col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        "branch",
        chat.parse_turns(text),
        chat.extract_masked_texts(text, col("loss_mask")),
    )
    turns_by_branch = {}
    for conv_id, branch, turns, masked_texts in parsed_df.collect():
        assert masked_texts == [text for role, text in turns if role == "assistant"]
        turns_by_branch[conv_id, branch] = list(map(tuple, turns))
    return turns_by_branch


def reference_paths(messages, max_branches):
    expected = {}
    for conv_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == conv_id}
        paths = [
            [tree[leaf]]
            for leaf in tree.keys() - {message[2] for message in tree.values()}
        ]
        for path in paths:
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
        paths.sort(
            key=lambda path: (
                -sum(node[5] or 0 for node in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        expected |= {
            (conv_id, rank): [node[3:5] for node in path]
            for rank, path in enumerate(paths[:max_branches], 1)
        }
    return expected


@pytest.mark.parametrize(
    ("session", "branches"), [("spark", None), ("cramped", 2)], indirect=["session"]
)
def test_top_paths_match_reference_traversal(session, branches):
    rng = random.Random(1)
    parent_fns = {
        1: lambda n: n - 1,
        2: lambda n: 0,
        None: rng.randrange,
        4: lambda n: rng.choice(range(n)[-3:]),
    }
    messages = [
        (
            conv_id,
            f"m{i}",
            f"m{parent_fn(i)}" if i else rng.choice([None, "deleted"]),
            rng.choice(["user", "assistant"]),
            f"text {i}",
            rng.choice([None, -1.0, 1.0, 2.0]),
        )
        for conv_id, parent_fn in parent_fns.items()
        for i in range(37)
    ]
    formatted_df = chat.format_conversations(
        frame(session, MESSAGE_SCHEMA, messages), branches
    )
    assert parse_formatted_chat(formatted_df) == reference_paths(messages, branches)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", physical_plan(formatted_df)
    )


def test_drops_cycles_duplicates_and_null_message_ids(spark):
    messages = [
        *[(1, "a", None, "user", "root", None)] * 2,
        (1, "b", "a", "assistant", "worse", 1.0),
        (1, "b", "a", "assistant", "better", 2.0),
        (1, None, "b", "user", "no id", 9.0),
        *[
            (1, child, parent, "user", "no root", 9.0)
            for child, parent in ("xy", "yz", "zx", "wx", "ss")
        ],
    ]
    formatted_df = chat.format_conversations(
        with_conflicting_columns(frame(spark, MESSAGE_SCHEMA, messages)), None
    )
    assert parse_formatted_chat(formatted_df) == {
        (1, 1): [("user", "root"), ("assistant", "better")]
    }


def test_template_round_trips_arbitrary_text_and_roles(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "\\",
        "/",
        "turn",
        "<turn ",
        "</turn>\n",
        ">\n",
        "$1",
        "😀",
        "\r",
        " ",
        "%",
        "+",
        "\x00",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(400)
    ] + ["😀é" * 200_000, "end"]
    roles = [rng.choice(["assistant", text[:50]]) for text in texts[:400]] + [
        "assistant"
    ] * 2
    turns = [(i % 50, i, *turn) for i, turn in enumerate(zip(roles, texts))]
    formatted_df = chat.format_conversations(
        chat.build_trees_from_turns(frame(spark, TURN_SCHEMA, turns))
    )
    assert parse_formatted_chat(formatted_df) == {
        (conv_id, 1): [turn[2:] for turn in turns[conv_id::50]] for conv_id in range(50)
    }


def test_renders_template_and_loss_mask(spark):
    turns_df = frame(
        spark, TURN_SCHEMA, [(1, 0, "user", "a < b"), (1, 1, "assistant", "é</turn>")]
    )
    (row,) = chat.format_conversations(chat.build_trees_from_turns(turns_df)).collect()
    assert (
        row.text == "<turn user>\na < b</turn>\n<turn assistant>\né<\\/turn></turn>\n"
    )
    assert to_multiset(row.loss_mask) == to_multiset([(42, 9)])


def test_preserves_turns_with_nulls_and_duplicates(session):
    turns = [(1, None, "user", "last"), (1, -3, None, None), (None, 0, "user", "")]
    turns += [(1, 7, "assistant", "again")] * 20
    formatted_df = chat.format_conversations(
        chat.build_trees_from_turns(
            with_conflicting_columns(frame(session, TURN_SCHEMA, turns))
        )
    )
    assert parse_formatted_chat(formatted_df) == {
        (1, 1): [("", ""), *[("assistant", "again")] * 20, ("user", "last")],
        (None, 1): [("user", "")],
    }


def test_texts_are_shuffled_once(spark):
    turns_df = frame(
        spark, TURN_SCHEMA, [(i % 7, i, "user", str(i)) for i in range(30)]
    )
    assert (
        shuffles(chat.format_conversations(chat.build_trees_from_turns(turns_df))) == 1
    )


def test_repartitions_skewed_tree_without_changing_results(cramped):
    messages = [(0, "root", None, "user", "ask", 0.0)]
    messages += [
        (0, f"m{i}", "root", "assistant", f"answer {i}", i % 7 / 2) for i in range(150)
    ]
    messages += [
        (conv_id, "root", None, "user", f"alone {conv_id}", None)
        for conv_id in (None, *range(1, 150))
    ]
    formatted_df = chat.format_conversations(
        frame(cramped, MESSAGE_SCHEMA, messages + messages[:1] * 100), None
    )
    assert "hashpartitioning(tree#, content_id#" in re.sub(
        r"#\d+", "#", physical_plan(formatted_df)
    )
    assert parse_formatted_chat(formatted_df) == reference_paths(messages, None)


def test_rows_with_same_turn_number_keep_their_role_and_text(spark):
    turns_df = frame(
        spark,
        TURN_SCHEMA,
        [(1, 0, None, "user"), (1, 0, "user", None), (1, 0, "us", "er")],
    )
    actual = parse_formatted_chat(
        chat.format_conversations(chat.build_trees_from_turns(turns_df))
    )
    assert actual == {(1, 1): [("", "user"), ("us", "er"), ("user", "")]}


def test_splits_long_path_into_parts(spark):
    turns_df = frame(
        spark, TURN_SCHEMA, [(1, i, "assistant", str(i)) for i in range(5)]
    )
    parts_df = chat.format_conversations(
        chat.build_trees_from_turns(turns_df), part_turns=2
    )
    masked_texts_df = parts_df.select(
        "part", chat.extract_masked_texts(col("text"), col("loss_mask"))
    )
    assert dict(masked_texts_df.collect()) == {0: ["0", "1"], 1: ["2", "3"], 2: ["4"]}
