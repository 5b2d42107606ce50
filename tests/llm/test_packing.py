from __future__ import annotations

import base64
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lulltrack.llm import jobs
from lulltrack.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    read_training_batches,
    write_packed,
)
from lulltrack.llm.tokenizing import SPLIT_PATTERN, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_ids,
    generate_text,
)
from tests.support import to_multiset

EOS_TOKEN_ID = 50_256
WHITESPACE_CHARS = (
    " \n\t\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
)
CHARACTERS = " " * 6 + WHITESPACE_CHARS + "as't1.!\x01\xe9\N{KATAKANA LETTER A}"


@pytest.fixture(scope="module")
def ranks_file(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def encoding(ranks_file):
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks_file):
    return Vocabulary.read(ranks_file).open()[0]


def validate_and_unpack(sequences_df, length, eos_token_id):
    """Validate each sequence's boundaries, position IDs and padding, and return tokens by doc ID."""
    chunks_by_doc = defaultdict(list)
    for row in sequences_df.collect():
        ids, bounds = np.frombuffer(row.input_ids, "<u2").tolist(), row.cu_seqlens
        assert len(ids) == length and bounds[0] == 0 and bounds[-1] == row.n_tokens
        assert set(ids[row.n_tokens :]) <= {eos_token_id}
        positions = [position for size in np.diff(bounds) for position in range(size)]
        padding = [0] * (length - row.n_tokens)
        assert np.frombuffer(row.position_ids, "<u2").tolist() == positions + padding
        for doc_id, chunk_index, start, stop in zip(
            row.doc_ids, row.pieces, bounds, bounds[1:]
        ):
            chunks_by_doc[doc_id].append((chunk_index, ids[start:stop]))
    for chunks in chunks_by_doc.values():
        assert all(
            len(ids) == length
            for chunk_index, ids in chunks
            if chunk_index < max(chunks)[0]
        )
    return {
        doc_id: [t for _, ids in sorted(chunks) for t in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    bins = best_fit_decreasing(np.array(sizes), capacity)
    assert sorted(
        sum(sizes[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(CHARACTERS), max_size=20).map("".join)))
def test_encoding_distinct_words_matches_full_text_encoding(encoding, encoder, texts):
    ids, offsets = encoder(
        pa.array([b"skipped", *map(str.encode, texts)], pa.binary()).slice(1)
    )
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [encoding.encode_ordinary(text) for text in texts]


def test_packed_documents_round_trip_through_parquet(
    spark, ranks_file, encoding, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " a" * 63,
        " a" * 64,
        generate_text(0, 20_000, "xc"),
    ]
    rows = [
        *with_ids(texts + [generate_text(n, n % 23, "xb") for n in range(300)]),
        (None, "no id"),
    ]
    schema = "doc_id INT, text STRING, ids STRING, tag STRING"
    docs_df = documents(spark, [(*row, "x", "y") for row in rows], schema)
    sequences_df = write_packed(
        pack_documents(docs_df, ranks_file, 64, 30_000), f"{tmp_path}/out"
    )

    tokens = validate_and_unpack(sequences_df, 64, EOS_TOKEN_ID)
    assert all(ids.index(EOS_TOKEN_ID) == len(ids) - 1 for ids in tokens.values())
    decoded = {doc_id: encoding.decode(ids[:-1]) for doc_id, ids in tokens.items()}
    assert decoded == {doc_id: text or "" for doc_id, text in rows}
    assert to_multiset(
        pack_documents(docs_df.repartition(7), ranks_file, 64, 30_000)
    ) == to_multiset(sequences_df)

    files = map(str, tmp_path.glob("out/*.parquet"))
    batches = [batch for file in files for batch in read_training_batches(file)]
    assert all(batch.input_ids.shape == batch.position_ids.shape for batch in batches)
    actual = [(row.tobytes(),) for batch in batches for row in batch.input_ids]
    assert to_multiset(actual) == to_multiset(sequences_df.select("input_ids"))


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark, ranks_file):
    sequences = pack_documents(
        documents(spark, [(1, "a b c")] * 5), ranks_file, 8
    ).collect()
    assert sorted(row.cu_seqlens for row in sequences) == [[0, 4], [0, 4, 8], [0, 4, 8]]
    assert pack_documents(documents(spark, []), ranks_file).collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_supports_hugging_face_and_sentencepiece_vocabularies(
    spark, tokenizer_dir, name
):
    path = f"{tokenizer_dir}/{name}"
    text = generate_text(0, 200, "xc")
    if name.endswith(".json"):
        expected = [
            *tokenizers.Tokenizer.from_file(path).encode(text).ids,
            EOS_TOKEN_ID,
        ]
    else:
        expected = [
            *sentencepiece.SentencePieceProcessor(model_file=path).encode(text),
            2,
        ]
    sequences_df = pack_documents(documents(spark, [(1, text), (2, None)]), path, 100)
    assert validate_and_unpack(sequences_df, 100, expected[-1]) == {
        1: expected,
        2: expected[-1:],
    }


def test_job_packs_sample_with_under_one_percent_padding(spark, sample_dir, encoding):
    sequences_df = jobs.packed_sequences(spark, sample_dir)
    texts = index_by_id(jobs.read(spark, sample_dir, "documents"), "text")
    tokens = validate_and_unpack(sequences_df, 2_048, EOS_TOKEN_ID)
    assert tokens == {
        doc_id: [*encoding.encode_ordinary(text), EOS_TOKEN_ID]
        for doc_id, text in texts.items()
    }
    assert sum(map(len, tokens.values())) > 0.99 * 2_048 * sequences_df.count()
