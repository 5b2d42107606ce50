"""Encode batches of texts as token IDs with a pretrained vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lulltrack.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The pre-tokenization pattern for byte-level BPE, which rank files do not include.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"

# Lookup table of the bytes that cannot start a UTF-8 whitespace character.
_IS_WORD_START = np.ones(256, bool)
_IS_WORD_START[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
# Delimits words encoded in one call. No word can contain it, as it would be split at the space.
_WORD_SEPARATOR = "\x01 !"

# Maps a binary array of UTF-8 texts to their flattened token IDs and per-text offsets.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, held in memory so executors need no access to the file.

    The suffix selects the library: ``.tiktoken`` (byte-level ranks), ``.json`` (tokenizers) or
    ``.model`` (sentencepiece). Special-token strings in the input are encoded as ordinary text.
    """

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        return cls(Path(path).suffix, Path(path).read_bytes())

    def open(self) -> tuple[Encoder, int, int]:
        """Return an encoder, the end-of-text token ID and the vocabulary size."""
        if self.suffix == ".tiktoken":
            lines = map(bytes.split, self.content.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            end_id = max(ranks.values()) + 1
            return _make_word_encoder(ranks, end_id), end_id, end_id + 1
        if self.suffix == ".json":
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_buffer(self.content)
            tokenizer.encode_special_tokens = True
            if (end_id := tokenizer.token_to_id(END_OF_TEXT)) is None:
                end_id = tokenizer.get_vocab_size()
            encoder = _make_text_encoder(
                lambda text: tokenizer.encode(text, add_special_tokens=False).ids
            )
            return encoder, end_id, max(tokenizer.get_vocab_size(), end_id + 1)
        if self.suffix == ".model":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            end_id = (
                processor.eos_id()
                if processor.eos_id() >= 0
                else processor.vocab_size()
            )
            return (
                _make_text_encoder(processor.encode),
                end_id,
                max(processor.vocab_size(), end_id + 1),
            )
        raise ValueError(f"no tokenizer reads {self.suffix!r} files")


def _make_text_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    def encode_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = (encode(text.decode(errors="replace")) for text in texts.to_pylist())
        id_lists = pa.array(ids, pa.list_(pa.int32()), size=len(texts))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    return encode_batch


def _make_word_encoder(ranks: dict[bytes, int], separator_id: int) -> Encoder:
    """Build a byte-level encoder that deduplicates a batch's words and encodes them in one call.

    Under ``SPLIT_PATTERN`` no token crosses the boundary before a space that precedes a word, so
    splitting texts there does not change their token IDs.
    """
    import tiktoken

    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_WORD_SEPARATOR: separator_id},
    )

    def encode_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _split_words(texts)
        words = words.dictionary_encode()
        distinct_words = pa.ListArray.from_arrays(
            [0, len(words.dictionary)], words.dictionary
        )
        joined = (
            pc.binary_join(distinct_words, _WORD_SEPARATOR.encode())[0]
            .as_py()
            .decode(errors="replace")
        )
        ids = encoding.encode_to_numpy(joined + _WORD_SEPARATOR, allowed_special="all")
        word_ends = np.flatnonzero(ids == separator_id)
        offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        id_lists = pa.ListArray.from_arrays(offsets, ids[ids != separator_id]).take(
            words.indices
        )
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[first_word_indices],
        )

    return encode_batch


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that precedes a word; return the words and per-text word offsets."""
    texts = pa.concat_arrays([texts.cast(pa.binary())])
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = _IS_WORD_START[data[space_indices + 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), data_buffer]
    )
    return words, np.searchsorted(boundaries, text_offsets)
