from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lulltrack.llm import jobs
from lulltrack.llm.bloom import BloomFilter
from lulltrack.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    ContainmentIndex,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_ids,
    generate_text,
)
from tests.support import to_multiset, make_df, get_physical_plan

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def tokenize(text):
    return re.findall(r"[^\s!-/:-@\[-`{-~]+", (text or "").lower())


def shingles(words, width):
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def reference_contamination(rows, items):
    tokenized = [
        (item_id, words) for item_id, text in sorted(items) if (words := tokenize(text))
    ]
    items = [
        (n, min(5, len(words)), shingles(words, min(5, len(words))))
        for n, words in tokenized
    ]
    matches = {}
    for doc_id, text in rows:
        doc_shingles = {
            width: shingles(tokenize(text), width)
            for width in {item[1] for item in items}
        }
        scores = [
            (item_id, len(item_shingles & doc_shingles[width]) / len(item_shingles))
            for item_id, width, item_shingles in items
        ]
        matches[doc_id] = [
            (item_id, containment)
            for item_id, containment in scores
            if containment >= 0.8
        ]
    return matches


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 8_000])
def test_find_contamination_matches_brute_force(spark, limit):
    rng = random.Random(0)
    lengths = [2, 5, 6, 9, 14, 21, 36, 37, 60, 130, 700]
    items = with_ids(
        [None, "", "?!", *[generate_text(n, n, "xb") for n in lengths], "la " * 40]
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 2, "xb")]
    for seed in range(120):
        words = rng.choice(items[3:])[1].split()
        split_at = rng.randrange(len(words))
        prefix = words[: round(len(words) * rng.choice([1, 1, 0.9, 0.84, 0.8, 0.5]))]
        filler = rng.choice(
            [
                [],
                [],
                [generate_text(seed, 500), *words[max(0, split_at - 4) : split_at]],
            ]
        )
        body = " ".join([*prefix[:split_at], *filler, *prefix[split_at:]])
        texts.append(
            f"{generate_text(seed, rng.choice([0, 9, 300, 9_000]))}\n{body}. {generate_text(-seed, 7)}"
        )
    rows = with_ids(texts)

    result = find_contamination(
        documents(spark, rows),
        make_df(spark, items + items[5:7], ITEM_SCHEMA),
        broadcast_bytes=limit,
    )
    expected = reference_contamination(rows, items)
    assert 30 < sum(map(bool, expected.values())) < 100
    actual = index_by_id(result, "contaminated", "matches")
    assert actual == {
        doc_id: (bool(matches), matches) for doc_id, matches in expected.items()
    }


def test_matching_ignores_case_whitespace_and_punctuation():
    index = ContainmentIndex.of(
        [(None, "\xe9t\xe9 one two, three four five six".encode())]
    )
    reformatted = (
        "See: \xc9T\xc9\n ONE \N{EM DASH}two \xabthree\xbb\xa0four (five) six!"
    )
    assert index.matches(reformatted.encode()) == [
        {"item_id": None, "containment": 1.0}
    ]


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 64])
def test_finds_short_and_unsegmented_items_in_long_texts(spark, limit):
    short_texts = [generate_text(n, n, "xb") for n in range(1, 5)]
    items = with_ids([*short_texts, "今天的天气很好，我们去散步", "天气预报"])
    texts = [
        f"{generate_text(n, 5_000)} {text} {generate_text(-n, 9)}"
        for n, text in enumerate(short_texts)
    ]
    reversed_text = " ".join(short_texts[3].split()[::-1])
    rows = with_ids([*texts, "他说今天的天气很好 我们去散步吧", reversed_text, None])
    docs = documents(spark, [*rows, rows[0]])
    result = find_contamination(
        docs, make_df(spark, items, ITEM_SCHEMA), broadcast_bytes=limit
    )
    assert to_multiset(result.select("doc_id", "matches.item_id")) == to_multiset(
        [(0, [0]), *[(n, [n]) for n in range(5)], (5, []), (6, [])]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    inserted_df = make_df(
        spark, zip(hashes[:1_000].view(np.int64).tolist()), "value BIGINT"
    )
    positives = BloomFilter.of(inserted_df, size_bytes=4_000).passing(hashes)
    assert (positives[:1_000] == hashes[:1_000]).all() and len(positives) < 1_200


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        documents(spark, [(1, generate_text(0, 50))]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert index_by_id(result, "contaminated", "matches") == {1: (False, [])}


def test_small_benchmark_uses_single_pass_without_shuffle(spark):
    docs = spark.range(10**9).selectExpr("id AS doc_id", "'some words' AS text")
    plan = get_physical_plan(
        find_contamination(docs, make_df(spark, [(1, "a")], ITEM_SCHEMA)).filter(
            "contaminated"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = jobs.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    matches_by_doc = reference_contamination(
        rows, jobs.read(spark, sample_dir, "benchmark").collect()
    )
    expected = {
        doc_id: [item_id for item_id, _ in matches]
        for doc_id, matches in matches_by_doc.items()
        if matches
    }
    actual = index_by_id(jobs.benchmark_contamination(spark, sample_dir), "item_ids")
    assert expected and actual == expected
