from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lulltrack.llm import jobs
from lulltrack.llm.passage_dedup import remove_repeated_passages, compute_window_anchors
from lulltrack.llm.suffix_array import (
    longest_next_factors,
    longest_previous_factors,
    sort_suffixes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_ids,
    generate_text,
)


def reference_passage_dedup(rows, length, keep_first):
    """Return the retained bytes and removed span count by doc ID, by counting every window."""
    texts = {doc_id: (text or "").encode() for doc_id, text in sorted(rows)}

    def hash_windows(data):
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    counts = Counter(
        window_hash for data in texts.values() for window_hash in hash_windows(data)
    )
    seen, results = set(), {}
    for doc_id, data in texts.items():
        removed_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removed_mask[start : start + length] |= (
                    window_hash in seen or not keep_first
                )
                seen.add(window_hash)
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id] = (
            kept_bytes,
            sum(is_removed for is_removed, _ in groupby(removed_mask.tolist())),
        )
    return results


def outcome(cleaned_df):
    results = index_by_id(cleaned_df, "kept_bytes", "removed_spans")
    return {
        doc_id: (bytes(kept_bytes), len(spans))
        for doc_id, (kept_bytes, spans) in results.items()
    }


@given(st.lists(st.sampled_from(b"\0ab\xff"), min_size=6).map(bytes), st.integers(1, 6))
def test_longest_previous_and_next_factors_match_brute_force(data, depth):
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    suffix_array, lcp = sort_suffixes(data, np.arange(len(prefixes)), depth)
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)

    def max_lcp(prefix, others):
        return max(
            (len(os.path.commonprefix([prefix, other])) for other in others), default=0
        )

    expected_previous = [
        max_lcp(prefix, prefixes[:start]) for start, prefix in enumerate(prefixes)
    ]
    expected_next = [
        max_lcp(prefix, prefixes[start + 1 :]) for start, prefix in enumerate(prefixes)
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected_previous
    assert longest_next_factors(suffix_array, lcp).tolist() == expected_next


@given(st.binary(min_size=40, max_size=90), st.integers(1, 40), st.integers(1, 40))
def test_anchor_depends_only_on_window_content(data, size_a, size_b):
    ngram_size, length = sorted((size_a, size_b))
    starts = range(len(data) - length + 1)
    expected = [
        compute_window_anchors(data[start : start + length], length, ngram_size)[0][0]
        for start in starts
    ]
    assert compute_window_anchors(data, length, ngram_size)[0].tolist() == expected


@given(st.binary(max_size=9), st.binary(min_size=1, max_size=9), st.integers(1, 20))
def test_duplicate_windows_in_same_anchor_run_are_flagged(prefix, pattern, ngram_size):
    anchors, is_recurring = compute_window_anchors(
        prefix + (pattern * 30)[: 20 + len(pattern)], 20, ngram_size
    )
    periodic_region = slice(len(prefix), None)
    assert len(set(anchors[periodic_region])) > 1 or is_recurring[periodic_region].any()


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("length, bucket_variants", [(50, 2), (400, 256)])
def test_passage_removal_matches_brute_force(
    spark, keep_first, length, bucket_variants
):
    rng = random.Random(length)
    passage = generate_text(0, length, "xc")
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * length,
        "b" * (length + 1),
        "ab" * 3 * length,
        long_text,
    ]
    for seed in range(2, 40):
        start = rng.randrange(length)
        shared_text = passage[
            start : start + rng.choice([length // 2, length, 2 * length])
        ]
        suffix = generate_text(-seed, 30) * rng.randint(0, 2)
        texts.append(generate_text(seed, rng.randrange(40)) + shared_text + suffix)
    texts += [
        texts[-1],
        texts[-2],
        long_text[-length:],
        long_text[: length - 1],
        long_text[262_000:263_000],
    ]
    rng.shuffle(texts)
    rows = with_ids(texts)
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), length, keep_first, bucket_variants
    )
    assert outcome(cleaned_df) == reference_passage_dedup(rows, length, keep_first)


def find_repeated_words(rows, width):
    """Count, for each doc ID, the words covered by a word n-gram that occurs more than once."""
    words_by_doc = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    hashes_by_doc = {
        doc_id: [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(h for hashes in hashes_by_doc.values() for h in hashes)
    return {
        doc_id: len(
            {
                start + k
                for start, h in enumerate(hashes)
                if counts[h] > 1
                for k in range(width)
            }
        )
        for doc_id, hashes in hashes_by_doc.items()
    }


def test_repeated_passages_of_short_words_are_reported_but_not_removed(spark):
    at_threshold, below_threshold = (
        " ".join(f"{prefix}{n}" for n in range(51)) for prefix in "ab"
    )
    below_threshold = below_threshold.partition(" ")[2]
    texts = [
        at_threshold,
        at_threshold.replace(" ", "\n"),
        below_threshold,
        below_threshold,
    ]
    rows = with_ids(
        [*[f"x{n} {text} y{n}" for n, text in enumerate(texts)], *EDGE_CASE_TEXTS]
    )
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), keep_first=False, report_words=51
    )
    assert index_by_id(cleaned_df, "text", "n_repeated_words") == {
        doc_id: (text, 51 if doc_id < 2 else 0) for doc_id, text in rows
    }


@pytest.mark.parametrize(
    "keep_first, kept", [(True, "the same row twice"), (False, "")]
)
def test_duplicate_rows_all_count_as_first_occurrence(spark, keep_first, kept):
    docs_df = documents(spark, [(1, "the same row twice")] * 2)
    cleaned_df = remove_repeated_passages(docs_df, length=9, keep_first=keep_first)
    assert [row.text for row in cleaned_df.collect()] == [kept] * 2


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    docs_df = documents(
        spark, [(1, "0123456789\xe9"), (2, "0123456789\xe8!"), (3, None)]
    )
    cleaned_df = remove_repeated_passages(docs_df, length=8)
    assert index_by_id(cleaned_df, "text") == {
        1: "0123456789\xe9",
        2: "\N{REPLACEMENT CHARACTER}!",
        3: None,
    }


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    rows = index_by_id(jobs.read(spark, sample_dir, "documents"), "text").items()
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, n_spans) in reference_passage_dedup(
            rows, 400, keep_first=False
        ).items()
    }
    result_df = jobs.repeated_passage_removal(spark, sample_dir)
    assert (
        index_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
    assert index_by_id(result_df, "n_repeated_words", "has_repeated_passage") == {
        doc_id: (count, count > 0)
        for doc_id, count in find_repeated_words(rows, 51).items()
    }
