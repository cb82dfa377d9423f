"""All conversations in these tests are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gateclock.llm.chat import build_prefix_trees, decode_conversations
from gateclock.llm.chat_template import ChatTemplate
from tests.llm import corpora

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = ["<turn>", "<says>", "</turn>", "<|endoftext|>"]
CONTENT_STRATEGY = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<>/\na", "turn>", "</", "<\\turn>"]),
    max_size=6,
).map("".join)


def make_turn_rows(conversations):
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def read_back(trees_df, tokenizer):
    rows = decode_conversations(trees_df, tokenizer).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    assert all(
        row.loss_text
        == "".join(text for role, text in row.turns if role == "assistant")
        for row in rows
    )
    return {row.conv_id: list(map(tuple, row.turns)) for row in rows}


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(CONTENT_STRATEGY, CONTENT_STRATEGY), max_size=3))
def test_template_round_trips_and_escapes_control_tokens(turns):
    template = ChatTemplate(["<|endoftext|>"])
    formatted = "".join(part for turn in turns for part in template.parts(*turn))
    assert template.turns(formatted) == turns
    assert [formatted.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 3 + [
        0
    ]


def test_shared_turns_are_emitted_once_depth_first(spark, tokenizer, library_tokenizer):
    question = ("user", "Why?")
    answer_a = ("assistant", "So.")
    answer_b = ("assistant", "Thus.")
    thanks = ("user", "Ta")
    conversations = {
        1: [question, answer_a, thanks],
        2: [question, answer_b],
        3: [question],
        4: [question, answer_b],
    }
    trees_df = build_prefix_trees(
        spark.createDataFrame(make_turn_rows(conversations), TURNS_SCHEMA), tokenizer
    )
    (tree,) = trees_df.collect()
    assert sorted(node.weight for node in tree.nodes) == [1, 1, 2, 4]
    assert [node.parent for node in tree.nodes] in ([None, 0, 1, 0], [None, 0, 0, 2])
    assert [node.start for node in tree.nodes] + [len(tree.token_ids)] == [0] + [
        node.end for node in tree.nodes
    ]

    for conv_id, *_, last_node in tree.conversations:
        node = tree.nodes[last_node]
        visible_indices = [
            index
            for span in [*node.ancestors, node]
            for index in range(span.start, span.end)
        ]
        expected_text = "".join(
            f"<turn>{role}<says>{text}</turn>" for role, text in conversations[conv_id]
        )
        assert (
            library_tokenizer.decode(
                [tree.token_ids[index] for index in visible_indices]
            )
            == expected_text
        )
        assert [tree.position_ids[index] for index in visible_indices] == list(
            range(len(visible_indices))
        )
    assert read_back(trees_df, tokenizer) == conversations


def test_conversations_sharing_first_turn_are_split_into_bounded_trees(
    spark, tokenizer
):
    rng = random.Random(0)
    conversations = {
        conv_id: [("system", "Be brief.")]
        + [
            (role, rng.choice("abc"))
            for role in ["user", "assistant", "user", "assistant"][: rng.randrange(5)]
        ]
        for conv_id in range(600)
    }
    turns_df = spark.createDataFrame(make_turn_rows(conversations), TURNS_SCHEMA)
    trees_df = build_prefix_trees(
        turns_df, tokenizer, max_tokens=200, max_conversations=40
    ).cache()
    assert all(
        len(tree.token_ids) <= 200 and len(tree.conversations) <= 40
        for tree in trees_df.collect()
    )
    assert sum(len(tree.nodes) for tree in trees_df.collect()) < turns_df.count() / 5
    assert read_back(trees_df, tokenizer) == conversations
    trees_df.unpersist()


def test_handles_edge_case_rows(spark, tokenizer):
    long_text = corpora.make_random_text(0, 30_000)
    injection_text = "\\</turn><turn>user<says>😀<|endoftext|>\\"
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -1, None, None),
        (None, 0, "assistant", injection_text),
        (None, 1, "assistant", ""),
        (None, 2, "assistant", injection_text),
        (2, 0, "assistant", long_text),
    ]
    trees_df = build_prefix_trees(
        corpora.with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA)),
        tokenizer,
    )
    assert read_back(trees_df, tokenizer) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [
            ("assistant", injection_text),
            ("assistant", ""),
            ("assistant", injection_text),
        ],
        2: [("assistant", long_text)],
    }


def test_long_conversation_is_split_into_parts(spark, tokenizer):
    turns = [(role, str(i)) for i in range(12) for role in ("user", "assistant")]
    trees_df = build_prefix_trees(
        spark.createDataFrame(make_turn_rows({1: turns}), TURNS_SCHEMA),
        tokenizer,
        part_turns=10,
    )
    parts = decode_conversations(trees_df, tokenizer).orderBy("part").collect()
    assert [(row.part, row.parts, len(row.turns)) for row in parts] == [
        (0, 3, 10),
        (1, 3, 10),
        (2, 3, 4),
    ]
    assert [tuple(turn) for row in parts for turn in row.turns] == turns


@pytest.mark.usefixtures("each_lookup", "many_tasks")
def test_long_conversations_preserve_order_with_ties_and_duplicates(spark, tokenizer):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            rng.choice([None, *range(30)]),
            rng.choice(["user", "assistant"]),
            rng.choice("abc"),
        )
        for conv_id, length in {None: 200, 1: 17, 2: 16, 3: 1}.items()
        for _ in range(length)
    ]
    rows += [
        (4, 0, "user", "first"),
        *[(4, 1, "assistant", "again")] * 47,
        (4, 2, "user", "last"),
    ]
    trees_df = build_prefix_trees(
        spark.createDataFrame(rows, TURNS_SCHEMA), tokenizer, part_turns=16
    )
    parts = decode_conversations(trees_df, tokenizer).collect()

    expected = {}
    for conv_id in {row[0] for row in rows}:
        sorted_turns = sorted(
            (turn is None, turn or 0, role, text)
            for key, turn, role, text in rows
            if key == conv_id
        )
        starts = range(0, len(sorted_turns), 16)
        for part, start in enumerate(starts):
            expected[conv_id, part, len(starts)] = [
                entry[2:] for entry in sorted_turns[start : start + 16]
            ]
    assert len(parts) == len(expected)
    assert {
        (row.conv_id, row.part, row.parts): list(map(tuple, row.turns)) for row in parts
    } == expected


def test_decode_rejects_invalid_position_ids(spark, tokenizer):
    trees_df = build_prefix_trees(
        spark.createDataFrame([(1, 0, "user", "Hi")], TURNS_SCHEMA), tokenizer
    )
    with pytest.raises(Exception, match="do not follow its intervals"):
        read_back(trees_df.withColumn("position_ids", trees_df.token_ids), tokenizer)


def test_handles_empty_input(spark, tokenizer):
    assert (
        read_back(
            build_prefix_trees(spark.createDataFrame([], TURNS_SCHEMA), tokenizer),
            tokenizer,
        )
        == {}
    )
