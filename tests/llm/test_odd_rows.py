"""Contract tests for all document operators, run on input that combines every edge case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lulltrack.llm.decontamination import find_contamination
from lulltrack.llm.jobs import build_rotating_schedules
from lulltrack.llm.language import fit_language_model, identify_languages
from lulltrack.llm.line_dedup import drop_shared_lines
from lulltrack.llm.mixing import schedule_documents
from lulltrack.llm.passage_dedup import remove_repeated_passages
from lulltrack.llm.quality import fit_quality_model, score_quality
from lulltrack.llm.sharding import assign_shards
from lulltrack.llm.simhash import near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text
from tests.support import to_multiset

SCHEMA = "doc_id BIGINT, text STRING, source STRING, lang STRING, quality INT"
TEXTS = [
    *with_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 30_000),
            generate_text(2, 90),
            generate_text(2, 90),
        ]
    ),
    *[
        (None, generate_text(3, 40)),
        (None, None),
        (50, generate_text(4, 99)),
        (50, generate_text(4, 99)),
        (50, "other"),
    ],
]
ROWS = [
    (
        *row,
        ["s", None][len(row[1] or "") % 2],
        ["xa", "xb", None][n % 3],
        [0, 1, None][n % 3],
    )
    for n, row in enumerate(TEXTS)
]
# Names that collide with the operators' intermediate columns, plus some that need quoting.
PASSTHROUGH_COLUMNS = [
    *[
        "doc",
        "tag",
        "_doc",
        "_TAG",
        "_found",
        "_fields",
        "_lines",
        "_range",
        "group",
        "bytes",
    ],
    *["first", "places", "marks", "before", "weights", "a.b", "a b"],
]

OPERATORS = {
    "lines": (drop_shared_lines, "n_dropped"),
    "passages": (remove_repeated_passages, "removed_spans"),
    "simhash": (near_duplicate_groups, "fingerprint"),
    "language": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        "lang_pred",
    ),
    "quality": (
        lambda docs: score_quality(docs, fit_quality_model(docs)),
        "quality_score",
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.selectExpr("doc_id AS item_id", "text")
        ),
        "matches",
    ),
    "mixing": (
        lambda docs: schedule_documents(docs, build_rotating_schedules(docs)),
        "size",
    ),
    "sharding": (lambda docs: assign_shards(docs, 3), "shard"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, name):
    operator, output_column = OPERATORS[name]
    docs = documents(spark, ROWS, SCHEMA).withColumn("original", F.hash("text"))
    docs = docs.withColumns(
        {column: F.lit(column) for column in [*PASSTHROUGH_COLUMNS, output_column]}
    )
    result = operator(docs).toArrow()

    assert result.column_names[: len(docs.columns)] == docs.columns
    assert len(set(result.column_names)) == result.num_columns
    preserved_columns = [
        column for column in docs.columns if column not in ("text", output_column)
    ]
    assert to_multiset(result.select(preserved_columns)) == to_multiset(
        docs.toArrow().select(preserved_columns)
    )
    output_values = result[output_column].to_pylist()
    assert None not in output_values and output_column not in output_values
    doc_keys = list(zip(result["doc_id"].to_pylist(), result["original"].to_pylist()))
    assert len(set(zip(doc_keys, map(str, output_values)))) == len(set(doc_keys))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, output_column = OPERATORS[name]
    result = operator(documents(spark, [], SCHEMA))
    assert output_column in result.columns and result.collect() == []
