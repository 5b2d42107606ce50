from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lulltrack.operators import journeys
from lulltrack.operators.journeys import frequent_paths
from tests.support import EVENT_SCHEMA, to_multiset, make_df


@pytest.mark.parametrize(
    ("steps_per_task", "steps_per_slice"),
    [(0, 100), (110, 100), (110, 2), (10_000, 100)],
)
def test_frequent_paths_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, steps_per_task, steps_per_slice
):
    monkeypatch.setattr(journeys, "STEPS_PER_SLICE", steps_per_slice)
    rng = random.Random(0)
    events = []
    keys_by_path = defaultdict(list)
    for session_index in range(24):
        key = str(session_index % 9)
        steps = [
            (rng.randint(0, 5), rng.choice(["a", "a", "b", "A", None]))
            for _ in range(7)
        ]
        events += [
            (key, 100 * session_index + time_ms - 1_000, kind)
            for time_ms, kind in steps
        ]
        non_null_steps = sorted(step for step in steps if step[1])
        subsequences = [
            seq for size in range(1, 7) for seq in combinations(non_null_steps, size)
        ]
        for path in {
            tuple(dict(seq).values())
            for seq in subsequences
            if len(dict(seq)) == len(seq)
        }:
            keys_by_path[path].append(key)

    events_df = make_df(spark, events, f"{EVENT_SCHEMA}, kind STRING")
    assert to_multiset(
        frequent_paths(events_df, "kind", 0.1, 1, 10, steps_per_task)
    ) == to_multiset(
        (list(path), len(keys), len(set(keys)), len(keys) / 24)
        for path, keys in keys_by_path.items()
        if len(keys) >= 3
    )


def test_suffix_projection_distributes_large_session_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session_exprs = ["'hot' AS id", "1 AS session_no", "400000 AS length"]
    steps_df = session.range(400_000).selectExpr(
        "id % 3 AS kind", "id AS event_ms", *session_exprs
    )
    prefixes_df = session.range(1).selectExpr(
        "array(id) AS path", "9 AS reached_ms", *session_exprs
    )
    steps_df = steps_df.checkpoint()
    prefixes_df = prefixes_df.checkpoint()
    suffixes_df = journeys._project_suffixes(
        prefixes_df, prefixes_df.select("path"), steps_df
    )
    task_counts_df = (
        suffixes_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in task_counts_df.collect()]
    assert sum(sizes) == 399_990 and max(sizes) < 80_000
