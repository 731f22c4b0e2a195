"""Tests for reply tree branch selection and chat formatting. All conversations are synthetic."""

import random
import re
from statistics import mean

import pytest
from pyspark.sql import functions as F

from ordermill.llm.chat import ChatTemplate, format_conversations
from ordermill.llm.reply_trees import build_reply_chains, select_top_branches
from ordermill.session import create_local_df
from tests.compare import assert_rows, get_final_plan, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def make_messages_df(spark, rows):
    schema = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def test_top_branches_of_random_trees_match_brute_force(spark, like_a_cluster):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size, lookback in [
        (0, 1, 1),
        (1, 17, 1),
        (2, 60, 3),
        (3, 150, 150),
        (None, 9, 2),
    ]:
        parents = [
            None,
            *(rng.randrange(max(node - lookback, 0), node) for node in range(1, size)),
        ]
        scores = [float(rng.randint(0, 2)) for _ in parents]
        rows += [
            (conv_id, node, parents[node], "user", f"m{node}", scores[node])
            for node in range(size)
        ]
        paths = [[0]]
        for node in range(1, size):
            paths.append([*paths[parents[node]], node])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -mean(scores[node] for node in path),
                -len(path),
                path[-1],
            )
        )
        for rank, path in enumerate(leaf_paths[:3], 1):
            expected.append(
                (
                    conv_id,
                    rank,
                    path,
                    "".join(f"<s>user<sep>m{node}</s>" for node in path),
                )
            )
    formatted_df = format_conversations(make_messages_df(spark, rows), branches=3)
    assert_rows(
        formatted_df.select("conv_id", "branch", "message_ids", "formatted"), expected
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(formatted_df))


@pytest.mark.parametrize("large_tree", [10_000, 3])
def test_handles_orphans_cycles_and_duplicate_ids(spark, large_tree):
    rows = [(1, 5, 99, "user", "orphan", None), (1, None, 5, None, None, float("nan"))]
    rows += [
        (2, 1, 2, "user", "in", 9.0),
        (2, 2, 1, "user", "a cycle", 9.0),
        (2, 3, 2, "user", "below", 9.0),
    ]
    rows += [(2, 4, 4, "user", "own parent", 9.0), (2, 7, None, "user", "second", 1.0)]
    rows += [(2, 7, None, "user", "first", 1.0)] * 2
    assert_rows(
        select_top_branches(
            make_messages_df(spark, rows), branches=5, large_tree=large_tree
        ),
        [
            (1, 1, 0.0, 1, 5, "user", "orphan"),
            (1, 1, 0.0, 2, None, None, None),
            (2, 1, 1.0, 1, 7, "user", "first"),
        ],
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|text|>", "<|énd|>\n", ())]
)
def test_arbitrary_turns_and_loss_mask_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *(control[1:] for control in template.controls)]
    fragments += ["<", "[", "\\", "$1", "\n", "é\U0001f600"]
    roles = ["user", "assistant", *fragments]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=i % 9)))
        for i in range(300)
    ]
    messages += [
        ("assistant", "long " * 100_000),
        (None, None),
        ("assistant", "twice"),
        ("assistant", "twice"),
    ]
    rows = [
        (1, turn if turn < 302 else None, *message)
        for turn, message in enumerate(messages)
    ]
    turns_df = create_local_df(
        spark, rows[::-1], "conv_id bigint, turn bigint, role string, text string"
    )

    formatted = F.col("formatted")
    text, parsed_turns, loss_text = (
        format_conversations(
            build_reply_chains(with_conflicting_columns(turns_df)), template=template
        )
        .select(
            formatted,
            template.read_turns(formatted),
            template.read_loss_text(formatted, F.col("loss_spans")),
        )
        .first()
    )
    assert list(map(tuple, parsed_turns)) == [
        (role or "", content or "") for role, content in messages
    ]
    assert loss_text == "".join(
        content for role, content in messages if role == "assistant"
    )
    assert [text.count(control) for control in template.controls] == [
        len(messages)
    ] * 3 + [0] * len(template.reserved)


def test_empty_input_returns_no_conversations(spark):
    assert collect_sorted_rows(format_conversations(make_messages_df(spark, []))) == []


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate("##", "<sep>", "</s>")
