from __future__ import annotations

import random

from lulltrack.operators.linking import key_groups
from tests.support import to_multiset, make_df


def reference_connected_components(lines: list[list[str]]) -> list[tuple]:
    components: list[set[str]] = []
    for line in map(set, lines):
        overlapping = [component for component in components if component & line]
        components = [component for component in components if not component & line] + [
            line.union(*overlapping)
        ]
    return [
        (key, min(component), len(component))
        for component in components
        for key in component
    ]


def test_graph_contraction_finds_chains_stars_and_isolated_keys(spark):
    rng = random.Random(5)
    chain = [[f"c{n:03}", f"c{n + 1:03}"] for n in range(120)]
    star = [["hub", f"s{n}"] for n in range(60)]
    random_lines = [
        [f"r{rng.randint(0, 99)}" for _ in range(rng.randint(1, 2))] for _ in range(70)
    ]
    non_ascii_keys = ["\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
    lines = [
        *chain,
        *star,
        *random_lines,
        ["alone"],
        ["twice", "twice"],
        non_ascii_keys,
    ]
    events_df = make_df(
        spark,
        [(n, key) for n, line in enumerate(lines) for key in line],
        "line BIGINT, id STRING",
    )
    expected = to_multiset(reference_connected_components(lines))
    for links_per_task in (0, 10_000):
        groups_df = key_groups(events_df, "line", links_per_task=links_per_task)
        assert to_multiset(groups_df.select("id", "group_id", "group_keys")) == expected
