from __future__ import annotations

import random
from collections import Counter
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lulltrack.llm import steps
from lulltrack.llm.components import find_component_roots
from lulltrack.llm.sampling import sample_by_label
from lulltrack.llm.steps import (
    run_steps,
    rebatch_by_group,
    with_exclusive_prefix_sum,
    materialize,
)
from lulltrack.sources.workspace import get_shared_folder
from tests.llm.corpus import documents
from tests.support import to_multiset, make_df


def test_prefix_sum_spans_range_partitions_and_handles_null_keys(spark):
    rows = [(["hot", "hot", None, f"k{n % 7}"][n % 4], n, n % 5) for n in range(400)]
    totals, expected = Counter(), []
    for key, order, value in rows:
        expected.append((key, order, value, totals[key]))
        totals[key] += value
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = make_df(session, rows[::-1], "key STRING, n INT, value INT")
    result_df = with_exclusive_prefix_sum(input_df, "key", ["n"], "value", "before")
    assert to_multiset(result_df.select("key", "n", "value", "before")) == to_multiset(
        expected
    )


@given(st.lists(st.integers(0, 12)).map(sorted), st.integers(1, 9), st.integers(1, 9))
def test_rebatching_preserves_rows_and_never_splits_groups(
    keys, input_batch_size, target_batch_size
):
    input_batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(
        input_batch_size
    )
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(iter(input_batches), "key", target_batch_size)
    ]
    assert sum(rebatched, []) == keys
    assert all(
        previous[-1] < current[0] for previous, current in zip(rebatched, rebatched[1:])
    )
    assert all(
        len(batch) - batch.count(batch[-1]) <= target_batch_size for batch in rebatched
    )


def test_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    rows = [
        (n, f"text {n} " * 30, "rare" if n < 10 else "common") for n in range(2_000)
    ]
    docs_df = documents(
        spark, [*rows, (0, "unlabelled", None)], "doc_id INT, text STRING, y STRING"
    )
    sample = sample_by_label(docs_df, "y", max_rows=100, max_chars=50)
    assert sample.counts == {"rare": 10, "common": 1_990}
    assert 30 < len(sample.texts) <= 100 and sample.labels.count("rare") == 10
    assert {len(text) for text in sample.texts} == {50}
    constant_id_df = docs_df.repartition(5).withColumn("doc_id", F.lit(0))
    assert sample == sample_by_label(constant_id_df, "y", max_rows=100, max_chars=50)


def test_finds_connected_components_with_long_chains(spark):
    nodes = random.Random(0).sample(range(-999, 999), 160)
    chain, star = nodes[:100], nodes[100:]
    edges = [*zip(chain, chain[1:]), *[(star[0], node) for node in star]]
    grouped_by_root = find_component_roots(
        make_df(spark, edges, "a BIGINT, b BIGINT")
    ).groupBy("root")
    components_df = grouped_by_root.agg(F.sort_array(F.collect_list("node"))).drop(
        "root"
    )
    assert to_multiset(components_df) == to_multiset(
        [(sorted(chain),), (sorted(star),)]
    )


def test_run_steps_keeps_only_input_and_final_tables(spark):
    def list_table_dirs():
        return set(Path(get_shared_folder(spark)).iterdir())

    def step(df):
        return materialize(df.selectExpr("id + 1 AS id"), "on-the-way")

    input_df = materialize(spark.range(2), "given")
    dirs_before = list_table_dirs()
    assert to_multiset(
        run_steps(input_df, {"first": step, "second": step, "last": step})
    ) == to_multiset([(3,), (4,)])
    assert [path.name[:5] for path in list_table_dirs() ^ dirs_before] == ["last-"]


def test_shuffle_cleanup_conf_is_restored_after_last_overlapping_write(spark):
    session = spark.newSession()
    session.conf.set(steps._SHUFFLE_CLEANUP_CONF, "false")
    with ExitStack() as second_write:
        with steps._shuffle_cleanup_enabled(session):
            second_write.enter_context(steps._shuffle_cleanup_enabled(session))
        assert session.conf.get(steps._SHUFFLE_CLEANUP_CONF) == "true"
    assert session.conf.get(steps._SHUFFLE_CLEANUP_CONF) == "false"
