"""Writing, listing and reading back the files of many small scopes from inside tasks."""

from __future__ import annotations

import csv
import os
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

# Characters that Spark writes as %XX in the folder names of a partitioned table.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def scope_folder(names: list[str], values: list) -> str:
    """The folder of a partitioned table that holds the given values of its layout columns."""
    texts = ["__HIVE_DEFAULT_PARTITION__" if v is None else ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", str(v)) for v in values]
    return "/".join(f"{name}={text}" for name, text in zip(names, texts, strict=True))


def _scopes(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The parts of a sorted batch that belong to one scope each, with their folders."""
    codes = [batch.column(n).dictionary_encode("encode").indices.to_numpy() for n in names]
    starts = np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in codes], axis=0))
    rows = batch.drop_columns(names)
    for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=False):
        yield scope_folder(names, [batch.column(n)[start].as_py() for n in names]), rows.slice(start, end - start)


class _ScopeFile:
    """One scope's file: Parquet, or lines of text below a heading.  It gets its name when it is complete."""

    def __init__(self, folder: str, task: TaskContext, schema: pa.Schema, heading: str | None):
        os.makedirs(folder, exist_ok=True)
        self.unfinished = f"{folder}/.part-{task.taskAttemptId()}"
        self.name = f"{folder}/part-{task.partitionId():05d}.{'parquet' if heading is None else 'csv'}"
        self.file = open(self.unfinished, "wb")
        self.table = pq.ParquetWriter(self.file, schema, store_schema=False) if heading is None else None
        if heading:
            self.file.write(f"{heading}\n".encode())

    def write(self, rows: pa.RecordBatch) -> None:
        if self.table:
            self.table.write_batch(rows)
        else:
            self.file.writelines(f"{line}\n".encode() for line in rows.column(0).to_pylist())

    def close(self) -> None:
        if self.table:
            self.table.close()
        self.file.close()
        os.replace(self.unfinished, self.name)


def scope_writer(root: str, names: list[str], heading: str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that writes rows sorted by the layout columns ``names`` into a folder per scope under ``root``.

    Without a ``heading`` the files are Parquet; with one, even empty, the rows
    hold one column of text lines.  A repeated task replaces its files by equal
    ones, and one file is open at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, file, files = None, None, 0
        for batch in batches:
            for folder, rows in _scopes(batch, names):
                if folder != current:
                    if file:
                        file.close()
                    current, file, files = folder, _ScopeFile(f"{root}/{folder}", TaskContext.get(), rows.schema, heading), files + 1
                file.write(rows)
        if file:
            file.close()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return write


def files_below(places: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Path and size of the given files and of all files in the given folders, without hidden ones."""
    for batch in places:
        for place in batch.column(0).to_pylist():
            inside = (f"{folder}/{name}" for folder, _, names in os.walk(place) for name in names if name[0] not in "._")
            for paths in batched(inside if os.path.isdir(place) else [place], 10_000):
                yield pa.RecordBatch.from_pydict({"path": pa.array(paths), "length": pa.array(map(os.path.getsize, paths), pa.int64())})


def _rows_by_value(path: str, column: str | None, separator: str | None) -> Counter:
    """Rows of a written file by their text in ``column``, or all under None; empty text counts as None in delimited files."""
    if separator is None:
        with pq.ParquetFile(path) as table:
            if column is None:
                return Counter({None: table.metadata.num_rows})
            return Counter(value for batch in table.iter_batches(columns=[column]) for value in batch.column(0).to_pylist())
    with open(path, encoding="utf-8", newline="") as text:
        lines = csv.reader(text, delimiter=separator)
        heading = next(lines)
        if column is None:
            return Counter({None: sum(1 for line in lines if line)})
        at = heading.index(column)
        return Counter(line[at] or None for line in lines if line)


def row_counter(separator: str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that reads files back (paths, and the column to count by) and gives their rows by value.

    Files are Parquet without a ``separator``, else delimited text with a heading.
    """

    def count(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in files:
            found = [
                (path, value, rows)
                for path, column in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for value, rows in _rows_by_value(path, column, separator).items()
            ]
            paths, values, rows = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict(
                {"path": pa.array(paths, pa.string()), "value": pa.array(values, pa.string()), "rows": pa.array(rows, pa.int64())}
            )

    return count
