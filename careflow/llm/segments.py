"""Encodes texts segment by segment, each distinct segment once.

A segment is a run of white space and the word after it. It suits tokenizers
none of whose tokens holds a space after another character: they encode a text
as they encode its segments.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def text_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(segments of all texts in a row, offsets of the texts in them).

    A segment starts with each text, and with each space after a character that
    is no white space. White space beyond ASCII is told by the byte before its
    last one; other characters with that byte start no segment after them,
    which only makes a segment longer.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    solid = data > 0x20
    solid[1:] &= (data[1:] < 0x80) | ~np.isin(data[:-1], (0xC2, 0x80, 0x81, 0x9A))
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (data[1:] == 0x20) & solid[:-1]
    starts[ends] = True
    bounds = np.flatnonzero(starts)
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, buffers), np.searchsorted(bounds, ends)


def byte_slices(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Lists of ids that follow each other in ``ids``, each as the bytes of 32-bit integers."""
    raw, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(sizes)).tolist()
    return [raw[start:end] for start, end in zip([0, *ends], ends)]


class SegmentEncoder:
    """Token ids of texts from a function that encodes distinct segments.

    ``encode`` takes segments in UTF-8 and returns the ids of each as the bytes
    of 32-bit integers. About ``remembered`` segments are kept from call to call.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], remembered: int = 100_000):
        self.encode, self.remembered = encode, remembered
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _ids(self, segments: list[bytes]) -> list[bytes]:
        recent, older = self.recent.get, self.older.get
        ids = [recent(s) or older(s) for s in segments]
        new = [i for i, known in enumerate(ids) if known is None]
        for i, encoded in zip(new, self.encode([segments[i] for i in new]) if new else ()):
            ids[i] = encoded
        if len(self.recent) > self.remembered:
            self.recent, self.older = {}, self.recent
        self.recent.update(zip(segments, ids))
        return ids

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for NULL."""
        segments, ends = text_segments(texts)
        coded = segments.dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        listed = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))
        )
        starts = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])[ends]
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), listed.take(coded.indices).flatten())
