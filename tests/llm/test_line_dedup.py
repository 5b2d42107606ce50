from __future__ import annotations

import hashlib
import random
import string

import duckdb
import pytest

from lulltrack.llm import jobs, jobs_sql
from lulltrack.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_ids,
    generate_text,
)
from tests.support import make_arrow_table, to_multiset, get_physical_plan

BOILERPLATE_LINE = "All rights kept"


def test_shared_line_is_kept_in_document_with_smallest_id(spark):
    rows = [
        (7, f"own\n  {BOILERPLATE_LINE.upper()}\t\r\nshort\n{BOILERPLATE_LINE}"),
        (2, f"{BOILERPLATE_LINE}\nshort\n{BOILERPLATE_LINE}\n"),
        (None, BOILERPLATE_LINE),
        (9, "said twice here\nsaid twice here"),
        (10, None),
    ]
    cleaned = drop_shared_lines(documents(spark, rows))
    assert index_by_id(cleaned, "text", "n_lines", "n_dropped") == {
        7: ("own\nshort", 4, 2),
        2: (rows[1][1], 4, 0),
        None: ("", 1, 1),
        9: (rows[3][1], 2, 0),
        10: (None, 1, 0),
    }


@pytest.mark.parametrize("min_docs, dropped", [(3, 1), (4, 0)])
def test_min_docs_counts_distinct_ids(spark, min_docs, dropped):
    docs = documents(spark, [(n, BOILERPLATE_LINE) for n in (1, 1, 1, 2, 3)])
    cleaned = drop_shared_lines(docs, min_docs=min_docs, keep_first=False)
    assert [row.n_dropped for row in cleaned.collect()] == [dropped] * 5


def test_plan_has_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(jobs.shared_line_removal(spark, sample_dir))
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, tables):
    data_dir = sample_dir
    if tables == "awkward":
        rng = random.Random(0)
        lines = [
            "\xc9a" * 5,
            "\xe9A" * 5,
            "\xe9a" * 5,
            "\N{GRINNING FACE}" * 9,
            "ABCDEFGHIJ",
            "",
        ]
        lines += [" abcdefghij\x0b", "\xa0abcdefghij", "abcdefghi "]
        lines += ["\N{KELVIN SIGN}" * 10, "k" * 10]
        texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 3))) for _ in range(60)]
        texts.append("\n".join(rng.choices(lines, k=50_000)))
        data_dir = str(tmp_path)
        table = make_arrow_table(with_ids([*EDGE_CASE_TEXTS, *texts]), DOCUMENT_SCHEMA)
        duckdb.from_arrow(table).write_parquet(f"{data_dir}/documents.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs_sql.SHARED_LINE_REMOVAL).to_arrow_table()
    assert to_multiset(jobs.shared_line_removal(spark, data_dir)) == to_multiset(
        expected
    )


def test_job_matches_python_reference(spark, tmp_path):
    rng = random.Random(1)
    line_pool = [
        "",
        "short",
        "ten chars!",
        " Ten Chars!\r",
        "\xc9" * 10,
        "\xe9" * 10,
        "nine only",
    ]
    line_pool += [generate_text(n, 5) for n in range(150)]
    rows = with_ids(
        [
            *EDGE_CASE_TEXTS,
            *["\n".join(rng.choices(line_pool, k=n % 7)) for n in range(99)],
        ]
    )
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    first_doc_by_line, expected = {}, []
    for doc_id, text in rows:
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(string.whitespace).translate(ascii_lower)
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        digest = hashlib.sha256("\n".join(kept_lines).encode()).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(kept_lines), digest))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(jobs.shared_line_removal(spark, str(tmp_path))) == to_multiset(
        expected
    )
