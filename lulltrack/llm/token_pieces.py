"""Tokenize documents and split them into pieces that each fit in a training sequence."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lulltrack.functions.shipping import register_pickle_by_value
from lulltrack.llm.documents import repartition_if_small
from lulltrack.llm.steps import ragged_range, rebatch_by_size

register_pickle_by_value(__name__)

ID_DTYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 8 * 2**20
_WORD_BATCH_SIZE = 512
_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_IDS_ARROW_TYPE = pa.list_(pa.uint32())
# Sample words used to detect whether a tokenizer encodes each word independently.
_PROBE_WORDS = ["Tracking", "it's", "12.5", "(caf\xe9)", "sessions"]
# Latin letters, none of which composes with another, and the most common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PUNCTUATION = ".,"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded with the ``tokenizers`` file, without adding special tokens, and
    ``end_id`` is appended; a null or empty text yields only ``end_id``. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. ``start`` is the piece's token offset
    in its document, and ``ids`` holds little-endian uint32 values. Each text must fit in a task's
    memory. Duplicate rows produce duplicate pieces, a null ``doc_id`` stays null, and other columns
    are not read.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_file).read_bytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_size(batches, _TEXT_BYTES_PER_BATCH):
            encoder = encoder or TextEncoder(tokenizer_json)
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(
                ids.astype(ID_DTYPE, copy=False), offsets[1:], end_id
            )
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    texts = repartition_if_small(docs.select(F.col("doc_id").cast("bigint"), text))
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


class TextEncoder:
    """Encode texts with a ``tokenizers`` definition, using two fast paths where it supports them.

    If whitespace only separates words, each distinct word in a batch is encoded once. If Latin
    words are also preprocessed character by character and independently of trailing punctuation,
    they are translated with a lookup table and passed directly to the model, bypassing the slow
    normalizer and pre-tokenizer.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spelling = self._tokenizer.model, self._spelled_letters()
        self._letters = "".join(map(chr, self._spelling))

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        per_word_ids = list(chain.from_iterable(map(self._of_text, _PROBE_WORDS)))
        self.by_word = all(token.split() == [token] for token in added_tokens) and all(
            self._of_text(sep.join(["", *_PROBE_WORDS, ""])) == per_word_ids
            for sep in string.whitespace
        )
        self.by_letter = (
            bool(self._letters)
            and all(token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens)
            and all(
                self._of_text(word + suffix)
                == self._of_letters(word) + self._of_text(suffix)
                for word in (self._letters, self._letters[::-1])
                for suffix in ("", *_PUNCTUATION)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the ``len(texts) + 1`` offsets that delimit each text."""
        if self.by_word:
            id_lists = _encode_by_word(
                texts, self._of_stopped if self.by_letter else self._of_words
            )
        else:
            id_lists = pa.array(
                (self._of_text(text.as_py()) for text in texts),
                _IDS_ARROW_TYPE,
                size=len(texts),
            )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _spelled_letters(self) -> dict[int, str]:
        """Map each letter that yields a single pre-token to the string the model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {}
        for letter in _LETTERS if pre_tokenizer else "":
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            if len(pre_tokens := pre_tokenizer.pre_tokenize_str(normalized)) == 1:
                translation_table[ord(letter)] = pre_tokens[0][0]
        return translation_table

    def _of_stopped(self, words: pa.Array) -> pa.Array:
        separated = pc.replace_substring_regex(
            words, f"^([{self._letters}]+)([{_PUNCTUATION}])$", r"\1 \2"
        )
        return _encode_by_word(separated, self._of_parts)

    def _of_parts(self, parts: pa.Array) -> pa.Array:
        is_latin = np.array(pc.match_substring_regex(parts, f"^[{self._letters}]+$"))
        latin_words = np.array(parts.filter(is_latin))
        latin_ids = pa.array(
            map(self._of_letters, latin_words), _IDS_ARROW_TYPE, size=len(latin_words)
        )
        id_lists = pa.concat_arrays(
            [latin_ids, self._of_words(parts.filter(~is_latin))]
        )
        return id_lists.take(np.argsort(np.argsort(~is_latin, kind="stable")))

    def _of_words(self, words: pa.Array) -> pa.Array:
        id_lists = [pa.array([], _IDS_ARROW_TYPE)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(start, _WORD_BATCH_SIZE).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            ).astype(np.int32)
            id_lists.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
            )
        return pa.concat_arrays(id_lists)

    def _of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _of_letters(self, word: str) -> list[int]:
        return [
            token.id for token in self._model.tokenize(word.translate(self._spelling))
        ]


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return each text's token IDs, calling ``encode_words`` only on the distinct words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    id_lists = encode_words(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        id_lists.offsets.take(word_lists.offsets), id_lists.values
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths.astype(np.int64) // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = ragged_range(0 * piece_counts, piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    byte_offsets = (np.append(0, np.cumsum(lengths)) * ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
