"""Small test corpora. All text, including low-quality text, is generated from syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

SYLLABLES = {
    "xa": ["ta", "ke", "mo", "ri", "su", "na", "ko"],
    "xb": ["sch", "ung", "ein", "ber", "\xfc", "tz", "lich"],
    "xc": ["eau", "oi", "\xe9", "que", "ment", "ill", "vy"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\r\n\x0b\x0c",
    "\x00",
    "12 34",
    "\N{GRINNING FACE}",
    "one",
]


def generate_text(seed: int, num_words: int, language: str = "xa") -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return make_df(spark, rows, schema).repartition(3)


def with_ids(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    return list(enumerate(texts, start_id))


def index_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
