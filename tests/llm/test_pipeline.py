from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lulltrack.llm.steps import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    with_ids,
    generate_text,
)
from tests.support import to_multiset, make_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
ITEM_SCHEMA = "item_id BIGINT, text STRING"


def test_each_stage_filters_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    languages = enumerate(list(SYLLABLES) * 20)
    clean = [
        (n, generate_text(n, 400, lang), lang, ["a", None][n % 2], 0)
        for n, lang in languages
    ]
    clean += [
        (None, generate_text(90, 400), None, "a", None),
        (61, generate_text(91, 30_000), "xa", "a", 0),
    ]
    non_alphabetic = [
        (100 + n, text, "xa", "a", 0) for n, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    duplicates = [
        clean[0],
        (200, *clean[1][1:]),
        (201, f"{clean[-1][1]} ta", "xa", "b", 0),
    ]
    contaminated = [
        (
            300,
            f"{generate_text(92, 900)} {generate_text(93, 20)} {generate_text(94, 900)}",
            "xa",
            "a",
            0,
        )
    ]
    benchmark_df = make_df(spark, [(1, generate_text(93, 20)), (2, None)], ITEM_SCHEMA)
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    # These columns must pass through even though their names collide with operator outputs.
    extra_columns = ["rejected", "matches", "size", "position", "_carried", "a.b"]
    docs_df = documents(
        spark, clean + non_alphabetic + duplicates + contaminated, SCHEMA
    )
    docs_df = docs_df.withColumns({name: F.lit(name) for name in extra_columns})

    results = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), stage_name)
        assert docs_df.columns[5:] == extra_columns + (
            ["shard", "slot"] if stage_name == "sharding" else []
        )
        rows = docs_df.collect()
        assert {row[5:11] for row in rows} == {tuple(extra_columns)}
        results[stage_name] = to_multiset(row[:5] for row in rows)

    assert results["language_id"] == to_multiset(clean + duplicates + contaminated)
    assert results["simhash_near_dedup"] == to_multiset(clean + contaminated)
    assert results["decontamination"] == to_multiset(clean)
    assert set(results["mixing"]) <= set(clean) and max(results["mixing"].values()) == 2
    assert results["sharding"] == results["mixing"]
    shard_counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, count in shard_counts.items() for slot in range(count)
    ]
    assert to_multiset(docs_df.select("shard", "slot")) == to_multiset(expected_slots)


@pytest.mark.parametrize("stored", [True, False])
def test_sharding_preserves_row_order_and_overwrites_existing_assignments(
    spark, stored
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "6")
    docs_df = documents(session, with_ids(generate_text(n, 9) for n in range(200)))
    docs_df = docs_df.withColumns({"shard": F.lit("old"), "slot": F.lit(-1)})
    docs_df = docs_df.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    sharded = corpus_pipeline.shard(
        session, materialize(docs_df, "sorted") if stored else docs_df, ""
    )
    sharded = sharded.orderBy("slot").toPandas()
    assert sharded.groupby("shard").doc_id.is_monotonic_increasing.all()
    assert (
        sharded.shape == (200, 4)
        and sharded.shard.nunique() == 24
        and sharded.slot.min() == 0
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], ITEM_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.collect() == []


def test_cli_writes_one_directory_per_shard(spark, sample_dir, tmp_path):
    corpus_pipeline.main([sample_dir, f"{tmp_path}/shards"])
    assert len(list(tmp_path.glob("shards/shard=*"))) == 24
