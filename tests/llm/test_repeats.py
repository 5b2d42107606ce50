from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lulltrack.llm import repeats
from lulltrack.llm.documents import document_keys, alias_columns
from lulltrack.llm.jobs import build_rotating_schedules
from lulltrack.llm.mixing import schedule_documents
from lulltrack.llm.repeats import join_with_duplicate_index
from lulltrack.llm.sharding import assign_shards
from lulltrack.llm.simhash import drop_near_duplicates
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset

OPERATORS = {
    "near duplicates": drop_near_duplicates,
    "mixing": lambda docs_df: schedule_documents(
        docs_df, build_rotating_schedules(docs_df)
    ),
    "sharding": lambda docs_df: assign_shards(docs_df, 3),
}


def test_hot_key_is_indexed_across_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    docs_df = session.range(90_000, numPartitions=2).select(
        doc_id, F.lit("same").alias("text")
    )
    counts_df = docs_df.groupBy(*alias_columns(document_keys())).agg(
        F.count("*").alias("rows")
    )

    joined_df, struct_col = join_with_duplicate_index(
        docs_df, document_keys(), counts_df
    )
    result_pdf = joined_df.select(
        "doc_id", f"{struct_col}.*", F.spark_partition_id().alias("task")
    ).toPandas()
    hot_key_pdf = result_pdf[result_pdf.doc_id.isna()]
    unique_keys_pdf = result_pdf.dropna()
    assert sorted(hot_key_pdf["repeat"]) == list(range(30_000)) and set(
        hot_key_pdf["rows"]
    ) == {30_000}
    assert len(unique_keys_pdf) == 60_000 and set(unique_keys_pdf["repeat"]) == {0}
    assert result_pdf.task.value_counts().max() <= 8_000


@pytest.mark.parametrize("name", OPERATORS)
def test_splitting_hot_keys_does_not_change_results(spark, monkeypatch, name):
    rows = [(n, generate_text(n, 20), "ab"[n % 2]) for n in range(30)]
    rows += [rows[3]] * 40 + [(None, None, None)] * 25 + [rows[8]] * 12 + [rows[9]] * 2
    docs_df = documents(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    # These names collide with internal indexing columns, and Parquet cannot store NullType.
    docs_df = docs_df.withColumns(
        {column: F.lit(None) for column in ("_run_of", "_run", "count", "tag")}
    )
    expected = to_multiset(OPERATORS[name](docs_df))
    monkeypatch.setattr(repeats, "RUN_ROWS", 4)
    monkeypatch.setattr(repeats, "_MOST_CROWDS", 2)
    assert to_multiset(OPERATORS[name](docs_df)) == expected
