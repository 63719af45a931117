"""Token sequences of equal length, packed by multiway differencing.

Documents become token ids.  Every whole window of a document is a sequence of its
own; what is left of it, in pieces of a few hundred tokens, shares windows with
other documents' pieces.  Karmarkar-Karp differencing spreads these pieces: it
merges partial partitions, the fullest windows of one with the emptiest of the
other, until a single partition of near-equal windows is left.  If one of them
exceeds the capacity, the pieces are spread over more windows.

A task packs the rows it reads, a group of windows at a time, so no token is
shuffled and memory doesn't grow with the input.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import ship_package

#: How the byte-level vocabularies split text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)
PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def spread(sizes: Sequence[int], windows: int) -> np.ndarray:
    """The window, from 0, of every size, with near-equal sums.

    A partial partition is the rising sums of its windows, the smallest taken
    off.  The two with the largest differences are merged until one is left;
    the merges are then followed back to each size.
    """
    heap = []
    for k, size in enumerate(sizes):
        sums = np.zeros(windows, np.int32)
        sums[-1] = size
        heap.append((-int(size), k, sums))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, one, sums = heapq.heappop(heap)
        _, two, others = heap[0]
        sums = sums + others[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        heapq.heapreplace(heap, (-int(sums[-1]), len(sizes) + len(merges), sums))
        merges.append((one, two, order.astype(np.int32)))
    window = {heap[0][1]: np.arange(windows)} if heap else {}
    for k in reversed(range(len(merges))):
        one, two, order = merges[k]
        merged = np.empty(windows, np.int64)
        merged[order] = window.pop(len(sizes) + k)
        window[one], window[two] = merged, merged[::-1]
    return np.array([window[k][-1] for k in range(len(sizes))], np.int64)


def fitting(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """The window of every size, none above the capacity; each try takes as many more windows as the fullest one exceeds it."""
    windows = -(-sum(sizes) // capacity)
    while True:
        found = spread(sizes, windows)
        fullest = int(np.bincount(found, weights=sizes).max(initial=0))
        if fullest <= capacity:
            return found
        windows = -(-windows * fullest // capacity)


def pack(docs: DataFrame, vocabulary: str, end_id: int = 0, window: int = 1024, longest: int = 256, group: int = 512) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids) for every piece of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a byte-level vocabulary's rank file, which only
    the calling process reads; strings of special tokens in a text are ordinary
    text.  A document is its ids and ``end_id``, doc_tokens in all, so null and
    empty texts are one id long.  A piece holds the ``length`` ids from ``start``
    on, as little-endian 32-bit numbers, and stands at ``offset`` in its sequence.
    A sequence holds at most ``window`` ids; pad it to that length, in batches
    of its own kind if its length is a power of two.

    Pieces that share sequences hold at most ``longest`` ids, and ``group`` windows
    are filled at a time; a task's last group may fill its windows less.  Rows
    that repeat are packed each for itself; a null doc_id stays null.  Other columns
    are ignored.  Sequence ids depend on the order of the rows in a task: write
    the result before using it twice if the rows come from a shuffle.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(_packer(ranks, end_id, window, longest, group), PACKED)


def _packer(ranks: bytes, end_id: int, window: int, longest: int, group: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        sequence = TaskContext.get().partitionId() << 40
        rows, shared, waiting = [], [], 0

        def filled() -> list[tuple]:
            """Rows of the pieces that share windows."""
            sizes, used = [length for _, _, length, *_ in shared], {}
            placed = []
            for (*piece, ids), size, at in zip(shared, sizes, fitting(sizes, window).tolist(), strict=True):
                placed.append((*piece, sequence + at, used.get(at, 0), ids))
                used[at] = used.get(at, 0) + size
            return placed

        def table_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECES, strict=True)], schema=PIECES)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*coder.encode_ordinary(text.as_py()), end_id], "<u4")
                rest = len(ids) % window
                for start in range(0, len(ids) - rest, window):
                    rows.append((doc_id, start, window, len(ids), sequence, 0, ids[start : start + window].tobytes()))
                    sequence += 1
                cuts = np.linspace(len(ids) - rest, len(ids), -(-rest // longest) + 1).astype(int).tolist() if rest else []
                for start, end in zip(cuts, cuts[1:]):
                    shared.append((doc_id, start, end - start, len(ids), ids[start:end].tobytes()))
                waiting += rest
                if waiting >= group * window:
                    rows += filled()
                    sequence += len(shared)
                    shared, waiting = [], 0
                if len(rows) >= group:
                    yield table_of(rows)
                    rows = []
        rows += filled()
        if rows:
            yield table_of(rows)

    return packed


def packing_digest(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack(docs, vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
