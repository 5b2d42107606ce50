"""Test the trie against a brute-force reference built from every prefix. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lulltrack.llm.prefix_trie import build_trie, with_last_turns
from tests.support import to_multiset, make_df, get_physical_plan

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
NODE_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> dict[tuple, tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_tokens = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    return {
        prefix: (
            min(ids),
            len(prefix),
            min(ids_by_prefix[prefix[:-1]]) if prefix else None,
            len(ids),
        )
        + (child_counts[prefix], leaf_counts[prefix], saved_tokens[prefix])
        for prefix, ids in ids_by_prefix.items()
    }


def generate_branching_conversations(
    seed: int, count: int, max_turns: int
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that each extend a random prefix of an earlier conversation."""
    rng, conversations = random.Random(seed), [[]]
    turn_choices = [
        ("user", "hi"),
        ("user", "\N{GRINNING FACE}"),
        ("bot", "hi"),
        ("bo", "thi"),
        ("", ""),
    ]
    while len(conversations) <= count:
        parent = rng.choice(conversations)
        prefix = parent[: rng.choice([len(parent), rng.randint(0, len(parent))])]
        conversations.append(
            (prefix + rng.choices(turn_choices, k=rng.randint(0, 6)))[:max_turns]
        )
    return dict(zip(rng.sample(range(-count, count), count), conversations[1:]))


def to_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, 3 * index - 4, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("longest, block_turns", [(31, 1_024), (16, 2), (3, 1)])
def test_nodes_and_terminal_nodes_match_reference_trie(spark, longest, block_turns):
    conversations = generate_branching_conversations(longest, 300, longest)
    turns_df = make_df(spark, to_turn_rows(conversations), TURN_SCHEMA).repartition(3)
    conv_ids_df = make_df(spark, zip(conversations), "conv_id BIGINT")
    trie = build_trie(turns_df, conv_ids_df, block_turns=block_turns)
    assert to_multiset(trie.nodes.select(*NODE_COLUMNS)) == to_multiset(
        reference_trie(conversations).values()
    )

    nodes_by_id = {
        row.node: row for row in with_last_turns(trie.nodes, turns_df).collect()
    }

    def get_path_from_root(node_id: str) -> list[tuple]:
        row = nodes_by_id[node_id]
        return (
            [*get_path_from_root(row.parent), (row.role, row.text)]
            if row.parent
            else []
        )

    assert {
        row.conv_id: get_path_from_root(row.node) for row in trie.ends.collect()
    } == conversations


def test_handles_nulls_duplicates_ties_and_extra_columns(spark):
    long_text = "x" * 300_000
    rows = [
        *[
            (1, 0, "user", long_text),
            (1, None, None, None),
            (2, 5, "", ""),
            (2, 6, "user", long_text),
        ],
        *[(3, 0, "user", "again"), (3, 0, "user", "again"), (None, 0, "user", "again")],
        *[
            (4, 0, "a", "tie"),
            (4, 0, "b", "tie"),
            (5, 7, "b", "tie"),
            (5, 7, "a", "tie"),
        ],
    ]
    extra_columns = {
        name: F.lit(name)
        for name in ("conv", "depth", "node", "content", "size", "a.b")
    }
    nodes_df = build_trie(
        make_df(spark, rows, TURN_SCHEMA).withColumns(extra_columns)
    ).nodes
    assert to_multiset(nodes_df.select(*NODE_COLUMNS)) == to_multiset(
        [
            (1, 0, None, 6, 3, 3, 300_011),
            *[(1, 1, 1, 2, 1, 1, 300_000), (1, 2, 1, 2, 0, 1, 300_000)],
            *[(3, 1, 1, 2, 1, 1, 5), (3, 2, 3, 1, 0, 1, 0)],
            *[(4, 1, 1, 2, 1, 1, 6), (4, 2, 4, 2, 0, 1, 3)],
        ]
    )
    assert "Python" not in get_physical_plan(nodes_df)


def test_supports_custom_token_count_expression(spark):
    turns_df = make_df(
        spark, [(n, 0, "user", "one two three") for n in range(4)], TURN_SCHEMA
    )
    nodes_df = build_trie(turns_df, tokens=F.size(F.split("text", " "))).nodes
    assert to_multiset(nodes_df.select("depth", "saved_tokens")) == to_multiset(
        [(0, 9), (1, 9)]
    )


def test_empty_turns_yield_root_only_when_conversation_ids_are_given(spark):
    turns_df = make_df(spark, [], TURN_SCHEMA)
    assert build_trie(turns_df).nodes.collect() == []
    nodes_df = build_trie(
        turns_df, make_df(spark, [(7,), (3,), (7,)], "conv_id BIGINT")
    ).nodes
    assert to_multiset(nodes_df.select(*NODE_COLUMNS)) == to_multiset(
        [(3, 0, None, 2, 0, 1, 0)]
    )
