"""Arrow batches of texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces whose texts (in ``column``) have about ``size`` bytes together. A longer text is in a piece with few others."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // size, prepend=-1 if len(ends) else 0))
        for start, stop in zip(cuts, [*cuts[1:], len(batch)], strict=True):
            yield batch.slice(start, stop - start)
