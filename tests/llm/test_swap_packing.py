from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lulltrack.llm import jobs
from lulltrack.llm.packing import best_fit_decreasing
from lulltrack.llm.swap_packing import assemble_sequences, improve_packing, pack_pieces
from lulltrack.llm.token_pieces import TextEncoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text
from tests.support import to_multiset, make_df

# Synthetic fragments that could make tokenization depend on context across word boundaries.
EDGE_CASE_CHARS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003",
    *"aJ's\u03a3\u01301.<\u0301\u030c\x00",
]
EDGE_CASE_CHARS += ["the", "The", "\xc9t\xe9", ",", "<|endoftext|>"]


def reference_chunks(
    rows: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = np.array(ids[start : start + capacity], "<u4")
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_ids), chunk_ids.tobytes())
            )
    return chunks


def validate_and_count_tokens(packed_rows: list) -> list[int]:
    """Assert that each sequence's chunks are contiguous, and return the token count per sequence."""
    chunks_by_sequence = defaultdict(list)
    for row in packed_rows:
        chunks_by_sequence[row.sequence_id].append((row.offset, row.length))
    token_counts = []
    for chunks in chunks_by_sequence.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        token_counts.append(sum(lengths))
    return token_counts


def packed_sizes(bins: list[list[int]], capacity: int) -> list[list[int]]:
    sizes = [size for items in bins for size in items]
    item_ids = iter(range(10**6))
    improved_bins = improve_packing(
        sizes, [[next(item_ids) for _ in items] for items in bins], capacity
    )
    return [sorted(sizes[item] for item in items) for items in improved_bins]


@pytest.mark.parametrize(
    "before, after",
    [
        pytest.param([[6], [3]], [[3, 6], []], id="move"),
        pytest.param([[7, 2], [3, 6]], [[3, 7], [2, 6]], id="one for one"),
        pytest.param([[3, 3, 3], [7]], [[3, 7], [3, 3]], id="two for one"),
        pytest.param([[4, 5], [3, 3]], [[3, 3, 4], [5]], id="one for two"),
    ],
)
def test_applies_each_move_and_swap_type(before, after):
    assert packed_sizes(before, capacity=10) == after


def test_swaps_use_fewer_bins_than_best_fit_decreasing():
    sizes = [40, 40, 30, 30, 30, 30] * 50
    assert len(best_fit_decreasing(np.array(sizes), 100)) == 117
    assert sum(map(bool, packed_sizes([[size] for size in sizes], 100))) == 100


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(1, 16), min_size=1, max_size=2), max_size=30))
def test_local_search_terminates_at_local_optimum(initial_bins):
    capacity = 37
    bins = packed_sizes(initial_bins, capacity)
    assert sorted(sum(bins, [])) == sorted(sum(initial_bins, []))
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )
    for target_bin, source_bin in permutations(bins, 2):
        assert sum(target_bin) <= capacity
        if sum(target_bin) > sum(source_bin):
            for num_outgoing, num_incoming in [(0, 1), (1, 1), (2, 1), (1, 2)]:
                assert not any(
                    0 < sum(incoming) - sum(outgoing) <= capacity - sum(target_bin)
                    for outgoing in combinations(target_bin, num_outgoing)
                    for incoming in combinations(source_bin, num_incoming)
                )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_fast_paths_match_reference_tokenizer(tokenizer_dir, name, by_word):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(0, 12)))
        for _ in range(5_000)
    ]
    texts += [f"{char} a{char}, {char}{char}b." for char in map(chr, range(0x400))]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}.json")
    encoder = TextEncoder(tokenizer.to_str().encode())
    assert encoder.by_word == by_word and encoder.by_letter
    for batch in (pa.array(texts)[7:], pa.array([""]), pa.array(["plain"])):
        ids, offsets = encoder.encode(batch)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch.to_pylist()
        ]


def test_sequences_contain_all_chunks_of_edge_case_documents(spark, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/{jobs.WORD_TOKENIZER_FILE}"
    boundary_texts = ["a " * count for count in (62, 63, 64, 127)]
    rows = with_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            generate_text(1, 9_000),
            *[generate_text(n, n) for n in range(40)],
        ]
    )
    rows += [rows[-1], (None, "no id"), (3, "a second text")]
    docs_df = documents(spark, rows).withColumn("length", F.lit("other"))
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, tokenizer_path, 64, end_id=1), 64
    )
    chunks = packed_df.collect()
    assert to_multiset((*row[:4], bytes(row.ids)) for row in chunks) == to_multiset(
        reference_chunks(rows, tokenizer_path, 64)
    )
    assert max(validate_and_count_tokens(chunks)) == 64

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in chunks:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        assert len(sequence.ids) == 4 * sequence.n_tokens


def test_additional_rounds_consolidate_underfilled_bins(spark):
    lengths = np.random.default_rng(0).integers(1, 70, 2_000).tolist()
    chunks_df = make_df(spark, zip(lengths), "length BIGINT")
    single_round, multi_round = (
        validate_and_count_tokens(
            pack_pieces(
                chunks_df, 100, pieces_per_lane=50, max_deals=max_rounds
            ).collect()
        )
        for max_rounds in (1, 8)
    )
    assert (
        sum(single_round) == sum(multi_round) == sum(lengths)
        and max(multi_round) == 100
    )
    assert (
        len(multi_round) < len(single_round)
        and len(multi_round) <= 1.02 * sum(lengths) / 100
    )


def test_preserves_extra_columns_and_leaves_empty_chunks_unassigned(spark):
    chunks_df = make_df(spark, [(4,), (None,), (0,), (-1,)], "length INT")
    extra_columns = {
        name: F.lit(name) for name in ("item", "bin", "_number", "a.b", "offset")
    }
    packed_df = pack_pieces(chunks_df.withColumns(extra_columns), 4)
    assert to_multiset(packed_df.drop("sequence_id")) == to_multiset(
        (length, "item", "bin", "_number", "a.b", 0 if length == 4 else None)
        for length in (4, None, 0, -1)
    )
    assert pack_pieces(chunks_df.limit(0), 4).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(chunks_df, 3)


def test_job_uses_minimum_number_of_sequences(spark, sample_dir, tokenizer_dir):
    docs_table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    rows = list(zip(*docs_table.to_pydict().values()))
    expected = reference_chunks(
        rows, f"{tokenizer_dir}/{jobs.WORD_TOKENIZER_FILE}", 4_096
    )
    chunks = jobs.packed_pieces(spark, sample_dir).collect()
    assert to_multiset(row[:5] for row in chunks) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    token_counts = validate_and_count_tokens(chunks)
    assert max(token_counts) == 4_096 and len(token_counts) == math.ceil(
        sum(token_counts) / 4_096
    )
