"""Split a byte range of a text file into timestamped lines.

A line belongs to the range in which its terminator starts, and the reader scans backward for the
start of the line. A file can therefore be split at any byte offset without reading it, and an
incomplete line is not emitted until its terminator is written.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lulltrack.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_FETCH_BYTES = 4 * 2**20
# A chunk of this size is split in well under a millisecond, so its lines share one timestamp.
_STAMP_BYTES = 32 * 2**10
_CR, _LF = b"\r\n"


def read_lines_in_range(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``byte_offset, line, read_us`` for lines whose terminator starts in the byte range."""
    after_cr = start > 0 and file.read_at(1, start - 1) == b"\r"
    # Fragments of the current incomplete line, loaded lazily at the first line terminator.
    fragments: list[bytes] | None = None
    for fetch_start in range(start, stop, _FETCH_BYTES):
        buffer = file.read_at(min(_FETCH_BYTES, stop - fetch_start), fetch_start)
        batches = []
        if fetch_start + len(buffer) < min(fetch_start + _FETCH_BYTES, stop):
            raise OSError(f"a followed file has shrunk below {stop} bytes")
        for offset in range(0, len(buffer), _STAMP_BYTES):
            chunk = buffer[offset : offset + _STAMP_BYTES]
            position = fetch_start + offset
            if after_cr and chunk[0] == _LF:
                chunk, position = chunk[1:], position + 1
            after_cr = chunk.endswith(b"\r")
            if complete_length := _complete_lines_length(chunk):
                prefix = b"".join(
                    _read_partial_line(file, position)
                    if fragments is None
                    else fragments
                )
                batches.append(
                    _build_line_batch(
                        prefix + chunk[:complete_length], position - len(prefix)
                    )
                )
                fragments = []
            if fragments is not None:
                fragments.append(chunk[complete_length:])
        if batches:
            yield pa.concat_batches(batches)


def _complete_lines_length(text: bytes) -> int:
    return max(text.rfind(_CR), text.rfind(_LF)) + 1


def _read_partial_line(file: pa.NativeFile, position: int) -> list[bytes]:
    """Return the bytes between the previous line terminator and ``position``, as fragments."""
    fragments = []
    for chunk_end in range(position, 0, -_STAMP_BYTES):
        chunk_start = max(0, chunk_end - _STAMP_BYTES)
        chunk = file.read_at(chunk_end - chunk_start, chunk_start)
        fragments.append(chunk[_complete_lines_length(chunk) :])
        if len(fragments[-1]) < len(chunk):
            break
    return fragments[::-1]


def _build_line_batch(text: bytes, position: int) -> pa.RecordBatch:
    """Build a record batch from complete lines that start at file offset ``position``."""
    data = np.frombuffer(text, np.uint8)
    is_break = (data == _CR) | (data == _LF)
    breaks = np.flatnonzero(is_break)
    is_last_byte = (data[breaks] == _LF) | (data.take(breaks + 1, mode="clip") != _LF)
    line_starts = np.append(0, breaks[is_last_byte] + 1)
    value_offsets = np.append(
        0, (breaks - np.arange(len(breaks)))[is_last_byte]
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(value_offsets), pa.py_buffer(data[~is_break])]
    return pa.record_batch(
        {
            "byte_offset": position + line_starts[:-1],
            "line": pa.Array.from_buffers(pa.binary(), len(line_starts) - 1, buffers),
            "read_us": np.full(len(line_starts) - 1, time.time_ns() // 1_000),
        }
    )
