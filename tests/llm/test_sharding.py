from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lulltrack.llm import jobs
from lulltrack.llm.sharding import (
    PRIORITIES,
    assign_shards,
    place_by_dot_product,
    write_shards,
)
from tests.llm.corpus import index_by_id, documents, with_ids, generate_text
from tests.support import to_multiset


def generate_skewed_texts(count):
    """Generate texts with independently varying word lengths and word counts."""
    rng = random.Random(0)
    return [
        f"{n} " + f"{'x' * rng.choice([1, 4, 20])} " * int(rng.lognormvariate(2.5, 1))
        for n in range(count)
    ]


def get_shard_sizes(sharded_df):
    pdf = sharded_df.toPandas()
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert pdf.groupby("text", dropna=False).shard.nunique().max() == 1
    texts = pdf.text.fillna("")
    pdf = pdf.assign(
        bytes=texts.str.len() + 8, words=texts.str.split().str.len(), rows=1
    )
    return pdf.groupby("shard")[["bytes", "words", "rows"]].sum()


def test_assigns_each_item_to_bin_with_highest_dot_product():
    demands = np.array([[1.0, 0.0], [0.0, 3.0], [4.0, 0.0], [0.0, 1.0]])
    bins = place_by_dot_product(demands, np.array([[5.0, 1.0], [4.0, 3.5]]), np.ones(2))
    assert bins.tolist() == [1, 1, 0, 0]


@pytest.mark.parametrize("groups_per_lane", [800, 20_000])
def test_balances_bytes_words_and_rows_across_shards(spark, groups_per_lane):
    texts = generate_skewed_texts(6_000)
    docs_df = documents(spark, with_ids(texts + texts[:3] * 100))
    sizes = get_shard_sizes(assign_shards(docs_df, 6, groups_per_lane=groups_per_lane))
    assert (
        len(sizes) == 6
        and ((sizes / sizes.mean() - 1).abs().max() < [0.01, 0.02, 0.05]).all()
    )


def test_skewed_group_stays_in_one_shard_and_bytes_stay_balanced(spark):
    rows = with_ids(generate_skewed_texts(4_000) + [None] * 1_000) + [(7, None)] * 1_000
    sizes = get_shard_sizes(assign_shards(documents(spark, rows), 6))
    assert (
        sizes.rows.sum() == 6_000
        and (sizes.bytes / sizes.bytes.mean() - 1).abs().max() < 0.05
    )


def test_shard_assignment_is_independent_of_input_order(spark):
    docs_df = documents(spark, with_ids(generate_skewed_texts(500)))
    assert to_multiset(assign_shards(docs_df, 4)) == to_multiset(
        assign_shards(docs_df.orderBy(F.desc("text")), 4)
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs_df = documents(spark, with_ids(generate_skewed_texts(200)))
    write_shards(
        assign_shards(docs_df, 3, group=F.col("doc_id") % 10), f"{tmp_path}/out"
    )
    group_keys = []
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        group_keys += {row["doc_id"] % 10 for row in rows}
    assert sorted(group_keys) == list(range(10))


def test_job_produces_24_balanced_shards(spark, sample_dir):
    texts = index_by_id(jobs.read(spark, sample_dir, "documents"), "text")
    sharded_df = jobs.balanced_shards(spark, sample_dir)
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert index_by_id(sharded_df, "size", "text_crc32") == expected
    sizes = sharded_df.toPandas().groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24)) and sizes.max() < 1.02 * sizes.min()


def test_shard_loads_match_reference_greedy_assignment(spark):
    rng, num_shards = random.Random(2), 4
    copies_by_text = {
        generate_text(n, rng.randint(80, 400)): rng.randint(1, 3) for n in range(30)
    }
    demands = [
        (n * (len(text) + 8), n * len(text.split()), n)
        for text, n in copies_by_text.items()
    ]
    target_loads = [sum(column) / num_shards for column in zip(*demands)]
    shard_loads = [(0, 0, 0)] * num_shards

    def dot_product(demand, load):
        dimensions = zip(PRIORITIES, demand, load, target_loads)
        return sum(
            weight * size / target * (1 - used / target)
            for weight, size, used, target in dimensions
        )

    for demand in sorted(demands, key=lambda demand: -dot_product(demand, (0, 0, 0))):
        best_shard = max(
            range(num_shards), key=lambda shard: dot_product(demand, shard_loads[shard])
        )
        shard_loads[best_shard] = tuple(map(sum, zip(shard_loads[best_shard], demand)))

    rows = with_ids(
        text for text, copies in copies_by_text.items() for _ in range(copies)
    )
    agg_exprs = [
        F.sum(F.length("text") + 8),
        F.sum(F.size(F.split("text", " "))),
        F.count("*"),
    ]
    actual_df = (
        assign_shards(documents(spark, rows), num_shards)
        .groupBy("shard")
        .agg(*agg_exprs)
    )
    assert to_multiset(actual_df.drop("shard")) == to_multiset(shard_loads)


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(assign_shards(documents(spark, []), 3), f"{tmp_path}/shards")
    assert (tmp_path / "shards").is_dir() and not list(tmp_path.glob("shards/shard=*"))
