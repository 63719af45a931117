"""Reading Arrow batches row by row inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def batch_rows(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Rows of the given columns, one at a time.

    Only the current row is turned into Python values, and a batch is let go
    before the next is read, so a task never holds its texts twice.
    """
    batches = iter(batches)
    while (batch := next(batches, None)) is not None:
        values = [batch.column(name) for name in columns]
        for at in range(batch.num_rows):
            yield tuple(value[at].as_py() for value in values)
        del batch, values
