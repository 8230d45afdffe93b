"""Helpers for processing Arrow batches within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of about `max_bytes`, keeping texts whole, to bound memory use during tokenization."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, start_indices = np.unique(
        (np.cumsum(sizes) - sizes) // max_bytes, return_index=True
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*start_indices.tolist(), len(texts)])
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate lazily over the UTF-8 bytes of each text."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))
