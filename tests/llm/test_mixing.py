from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lulltrack.llm import jobs
from lulltrack.llm.mixing import sort_by_training_order, schedule_documents
from tests.llm.corpus import index_by_id, documents
from tests.support import make_df

SOURCE_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SCHEDULE_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"


def make_corpus(spark, **doc_counts):
    """Create the given number of ten-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark,
        [(n, "word " * 10, source) for n, source in enumerate(sources)],
        SOURCE_DOCUMENT_SCHEMA,
    )


def summarize_by_source(scheduled):
    sampled_words = F.sum(F.col("size") * F.size("positions"))
    rows = scheduled.groupBy("source").agg(F.max("target"), sampled_words).collect()
    return {
        source: (pytest.approx(target), num_words) for source, target, num_words in rows
    }


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    schedules = [
        ("tiny", [3.0]),
        ("small", [1.0, 3.0]),
        ("large", [1.0]),
        ("absent", [9.0]),
    ]
    docs = make_corpus(spark, tiny=2, small=25, large=63, unlisted=10)
    assert summarize_by_source(
        schedule_documents(docs, make_df(spark, schedules, SCHEDULE_SCHEMA))
    ) == {
        "tiny": (40, 40),
        "small": (500, 500),
        "large": (960, 960),
        "unlisted": (0, 0),
    }


def test_targets_equal_caps_when_budget_exceeds_capacity(spark):
    schedules = make_df(spark, [("a", [1.0]), ("b", [5.0])], SCHEDULE_SCHEMA)
    scheduled = schedule_documents(
        make_corpus(spark, a=4, b=6), schedules, budget=9, max_epochs=2.5
    )
    assert summarize_by_source(scheduled) == {"a": (100, 100), "b": (150, 150)}


@pytest.mark.parametrize("budget", [0.3, 1.5, 1.8])
def test_sources_meet_targets_with_skewed_document_lengths(spark, budget):
    lengths = [2_000, 700, 300] + [10] * 200
    sources = [None, *"abcdefg"]
    rows = [("word " * length, source) for source in sources for length in lengths]
    docs = documents(
        spark, [(n, *row) for n, row in enumerate(rows)], SOURCE_DOCUMENT_SCHEMA
    )
    schedules = make_df(spark, [(source, [1.0]) for source in sources], SCHEDULE_SCHEMA)
    expected_target = budget * sum(lengths)
    assert summarize_by_source(schedule_documents(docs, schedules, budget)) == {
        source: (expected_target, round(expected_target)) for source in sources
    }


def test_training_order_follows_cumulative_schedule_weights(spark):
    weights = {
        "fading": [2.0, 2.0, 0.0, 0.0],
        "late": [0.0, 0.0, 2.0, 2.0],
        "even": [1.0] * 4,
    }
    docs = make_corpus(spark, fading=200, late=200, even=200)
    scheduled = schedule_documents(
        docs, make_df(spark, weights.items(), SCHEDULE_SCHEMA)
    )
    rows = sort_by_training_order(scheduled).collect()
    assert len(rows) == 900 and (np.diff([row.position for row in rows]) >= 0).all()

    times = np.linspace(0, 1, 30_001)
    for source, knots in weights.items():
        source_rows = [row for row in rows if row.source == source]
        cumulative = np.cumsum(np.interp(times, np.linspace(0, 1, 4), knots))
        quantiles = np.interp(
            [row.position for row in source_rows], times, cumulative / cumulative[-1]
        )
        assert quantiles == pytest.approx((np.arange(300) + 0.5) / 300, abs=1e-3)
        assert len({row.doc_id for row in source_rows[:200]}) == 200


def test_duplicate_rows_get_consecutive_positions(spark):
    docs = documents(
        spark, [(1, "a b", None)] * 10 + [(2, None, None)], SOURCE_DOCUMENT_SCHEMA
    )
    scheduled = schedule_documents(
        docs, make_df(spark, [(None, [1.0])], SCHEDULE_SCHEMA)
    )
    positions = [row.position for row in sort_by_training_order(scheduled).collect()]
    assert positions == pytest.approx([(n + 0.5) / 15 for n in range(15)])


def test_job_assigns_source_weights_in_code_point_order_nulls_last(spark, tmp_path):
    sources = ["B", "a", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}", None]
    rows = [(n, "word " * 10, sources[n % 5]) for n in range(500)]
    documents(spark, rows, SOURCE_DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    targets = index_by_id(jobs.curriculum_mix(spark, str(tmp_path)), "target")
    assert [targets[n] for n in range(5)] == pytest.approx(
        [2_000, 875, 1_750, 2_000, 875]
    )


def test_job_meets_targets_and_is_deterministic(spark, sample_dir):
    mix = jobs.curriculum_mix(spark, sample_dir).toPandas()
    assert mix.equals(jobs.curriculum_mix(spark, sample_dir).toPandas())
    docs = jobs.read(spark, sample_dir, "documents").toPandas()
    mix = mix.merge(docs, on="doc_id")
    assert len(mix) == len(docs) and (mix.taken <= 2 * mix["size"]).all()
    assert mix["size"].tolist() == [len(text.encode().split()) for text in mix.text]
    source_stats = mix.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())


def test_job_computes_and_meets_reference_water_filling_targets(spark, tmp_path):
    doc_counts = {"B": 15, "a": 300, "b": 40, "\xe9": 200, None: 120}
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "word\t" * (n % 13) or None, name) for n, name in enumerate(sources)]
    sizes = {
        name: sum(n % 13 for n, _, source in rows if source == name)
        for name in doc_counts
    }
    weights = dict(zip(doc_counts, [3, 1, 2, 3, 1]))
    targets = {}
    while weights:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[name]
        ]
        for name in over_cap or list(weights):
            targets[name] = min(weights.pop(name) * words_per_weight, 2 * sizes[name])

    documents(spark, rows, SOURCE_DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mix = index_by_id(
        jobs.curriculum_mix(spark, str(tmp_path)),
        "size",
        "source_size",
        "target",
        "taken",
    )
    for n, _, name in rows:
        assert mix[n][:3] == (n % 13, sizes[name], pytest.approx(targets[name]))
        assert mix[n][3] in (0, n % 13, 2 * (n % 13))
    for name, target in targets.items():
        assert (
            abs(sum(mix[n][3] for n, _, source in rows if source == name) - target) <= 6
        )


def test_position_ties_are_broken_by_doc_id(spark):
    rows = [(9, [0.5, 0.1]), (2, [0.5]), (4, [])]
    ordered = sort_by_training_order(
        documents(spark, rows, "doc_id BIGINT, positions ARRAY<DOUBLE>")
    )
    assert ordered.collect() == [(9, 0.1), (2, 0.5), (9, 0.5)]
