"""Arrow batches of texts, cut into bounded runs and into numbered parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``most_bytes``, so memory does not follow the batch; a text is never cut."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def numbered(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Owner and number of every string in ``parts``, and the different strings by number."""
    coded = parts.flatten().dictionary_encode()
    return (pc.list_parent_indices(parts).to_numpy().astype(np.int64),
            coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary)


def lengths(strings: pa.Array) -> np.ndarray:
    """Characters of every string."""
    return pc.utf8_length(strings).to_numpy(zero_copy_only=False).astype(np.int64)
