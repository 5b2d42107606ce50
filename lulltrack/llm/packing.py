"""Pack tokenized documents into fixed-length sequences using best-fit decreasing."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.llm.documents import document_keys, repartition_if_small, text_bytes
from lulltrack.llm.steps import ragged_range, rebatch_by_size
from lulltrack.llm.tokenizing import Vocabulary

register_pickle_by_value(__name__)

SEQUENCE_LENGTH = 2_048
# Bytes of text packed as one group. A few thousand sequences already pack with almost no padding.
PACK_BYTES = 8 * 2**20

_TEXT_BYTES_PER_BATCH = 8 * 2**20
_ROW_GROUP_BYTES = 16 * 2**20

_PIECES_SCHEMA = "doc_id BIGINT, tag BIGINT, piece INT, ids BINARY"
_SEQUENCES_SCHEMA = (
    "pack BIGINT, sequence INT, n_tokens INT, doc_ids ARRAY<BIGINT>, pieces ARRAY<INT>, "
    "cu_seqlens ARRAY<INT>, id_bytes INT, input_ids BINARY, position_ids BINARY"
)


class TrainingBatch(NamedTuple):
    """A batch of training sequences: token and position matrices, and per-row segment bounds."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


class CapacityTree:
    """A segment tree over free capacities that finds the best-fit bin in logarithmic time.

    Leaf c stores c while some bin has free capacity c. Each internal node stores the maximum of
    the leaves below it.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, free_capacity: int, bin_index: int) -> None:
        self._bins[free_capacity].append(bin_index)
        self._set(free_capacity, free_capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (free capacity, bin index), or None if none fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_capacity = node - self._leaves
        bin_index = self._bins[free_capacity].pop()
        if not self._bins[free_capacity]:
            self._set(free_capacity, 0)
        return free_capacity, bin_index

    def _set(self, leaf: int, value: int) -> None:
        node = self._leaves + leaf
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Return bins of indices into ``sizes``, which must be positive. Ties keep their input order."""
    bins: list[list[int]] = []
    tree = CapacityTree(capacity)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        free_capacity, bin_index = tree.take(size) or (capacity, len(bins))
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        tree.add(free_capacity - size, bin_index)
    return bins


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Return one row per sequence of ``length`` token ids, keyed by ``pack`` and ``sequence``.

    Each document becomes its tokens followed by the end-of-text id, so a null or empty text yields
    only that id. A document is split into numbered pieces only if it exceeds ``length``; no tokens
    are dropped. Duplicate rows are all packed, a null id stays null, and other columns are ignored.

    ``input_ids`` holds little-endian ids of ``id_bytes`` each: ``n_tokens`` real ones, then
    end-of-text as padding. ``doc_ids`` and ``pieces`` identify the segments, and ``cu_seqlens``
    gives their cumulative lengths from 0. ``position_ids`` holds two-byte positions that restart at
    every segment and are 0 in the padding.

    Pieces are assigned to packs by hash, so the result does not depend on the input's partitioning.
    """
    if not 1 <= length <= 2**16:
        raise ValueError("the length must be between 1 and 65,536")
    vocabulary = Vocabulary.read(tokenizer_file)
    _, eot_id, vocab_size = vocabulary.open()
    id_dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.open()[0]
        for batch in rebatch_by_size(batches, _TEXT_BYTES_PER_BATCH):
            token_ids, offsets = encode(batch["bytes"])
            ids_with_eot = np.insert(token_ids.astype(id_dtype), offsets[1:], eot_id)
            yield _split_into_pieces(batch, ids_with_eot, np.diff(offsets) + 1, length)

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # A pack only spans several batches when it is skewed by many duplicate rows.
        sequence_offset = 0
        for pieces in rebatch_by_size(
            batches, 4 * max(pack_bytes, _TEXT_BYTES_PER_BATCH)
        ):
            sequences = _build_sequences(
                pieces, key[0].as_py(), sequence_offset, length, id_dtype, eot_id
            )
            sequence_offset += len(sequences)
            yield sequences

    num_packs = math.ceil(
        (docs.agg(F.sum(F.length(text_bytes()) + 1)).first()[0] or 1) / pack_bytes
    )
    texts = repartition_if_small(docs).select(
        F.col("doc_id").cast("bigint"),
        document_keys()["tag"].alias("tag"),
        text_bytes().alias("bytes"),
    )
    return (
        texts.mapInArrow(tokenize, _PIECES_SCHEMA)
        .withColumn("pack", F.pmod(F.xxhash64("tag", "piece"), F.lit(num_packs)))
        .groupBy("pack")
        .applyInArrow(pack_group, _SEQUENCES_SCHEMA)
    )


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences as Parquet to a path that must not exist, and read them back."""
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    sequences.write.options(**options).parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def read_training_batches(path: str) -> Iterator[TrainingBatch]:
    """Yield one batch per row group of a file written by ``write_packed``, without using Spark."""
    with pq.ParquetFile(path) as parquet_file:
        for row_group in range(parquet_file.num_row_groups):
            columns = parquet_file.read_row_group(row_group).to_pydict()
            if num_rows := len(columns["pack"]):
                input_ids = np.frombuffer(
                    b"".join(columns["input_ids"]), f"<u{columns['id_bytes'][0]}"
                )
                position_ids = np.frombuffer(b"".join(columns["position_ids"]), "<u2")
                yield TrainingBatch(
                    input_ids.reshape(num_rows, -1),
                    position_ids.reshape(num_rows, -1),
                    columns["cu_seqlens"],
                )


def _split_into_pieces(
    batch: pa.RecordBatch, token_ids: np.ndarray, token_counts: np.ndarray, length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // length)
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    piece_numbers = ragged_range(0 * piece_counts, piece_counts)
    piece_lengths = np.minimum(
        token_counts[doc_indices] - piece_numbers * length, length
    )
    columns = [
        *batch.select(["doc_id", "tag"]).take(doc_indices).columns,
        pa.array(piece_numbers, pa.int32()),
        _to_binary_array(token_ids, piece_lengths),
    ]
    return pa.record_batch(columns, ["doc_id", "tag", "piece", "ids"])


def _build_sequences(
    pieces: pa.RecordBatch,
    pack_id: int,
    sequence_offset: int,
    length: int,
    id_dtype: np.dtype,
    pad_id: int,
) -> pa.RecordBatch:
    pieces = pieces.sort_by([("tag", "ascending"), ("piece", "ascending")])
    token_ids = [np.frombuffer(piece, id_dtype) for piece in pieces["ids"].to_pylist()]
    doc_ids = pieces["doc_id"].to_pylist()
    piece_numbers = pieces["piece"].to_pylist()
    bins = best_fit_decreasing(np.array([len(piece) for piece in token_ids]), length)

    input_ids = np.full((len(bins), length), pad_id, id_dtype)
    position_ids = np.zeros((len(bins), length), "<u2")
    position_range = np.arange(length, dtype="<u2")
    cu_seqlens = [[0] for _ in bins]
    for row, items in enumerate(bins):
        for item in items:
            start = cu_seqlens[row][-1]
            size = len(token_ids[item])
            input_ids[row, start : start + size] = token_ids[item]
            position_ids[row, start : start + size] = position_range[:size]
            cu_seqlens[row].append(start + size)

    lengths = np.full(len(bins), length)
    int_list_type = pa.list_(pa.int32())
    return pa.record_batch(
        {
            "pack": np.full(len(bins), pack_id),
            "sequence": np.arange(
                sequence_offset, sequence_offset + len(bins), dtype=np.int32
            ),
            "n_tokens": pa.array([bounds[-1] for bounds in cu_seqlens], pa.int32()),
            "doc_ids": pa.array(
                [[doc_ids[i] for i in items] for items in bins], pa.list_(pa.int64())
            ),
            "pieces": pa.array(
                [[piece_numbers[i] for i in items] for items in bins], int_list_type
            ),
            "cu_seqlens": pa.array(cu_seqlens, int_list_type),
            "id_bytes": np.full(len(bins), id_dtype.itemsize, np.int32),
            "input_ids": _to_binary_array(input_ids, lengths),
            "position_ids": _to_binary_array(position_ids, lengths),
        }
    )


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of ``values`` in a zero-copy Arrow binary array."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
