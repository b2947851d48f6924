"""Texts of an Arrow batch as numbered words, so that each distinct word is worked on once."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def small_slices(batch: pa.RecordBatch, column: str, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch with about ``most`` bytes of text, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(size // most)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, word numbers of all texts in a row, offsets of the texts).

    Words are in lower case, without ASCII punctuation and digits at their
    ends; what consists of those only is the empty word. NULL has no words.
    """
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    trimmed = pc.ascii_trim(pc.utf8_lower(split.flatten()), string.punctuation + string.digits)
    coded = trimmed.dictionary_encode()
    offsets = split.offsets.to_numpy()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), offsets - offsets[0]


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between consecutive offsets."""
    total = np.zeros((len(values) + 1, values.shape[1]))
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
