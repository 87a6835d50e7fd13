"""Packing tokenized documents into training sequences of equal attention cost.

A document of n tokens costs `LINEAR * n + QUADRATIC * n * n`: attention does
not cross document borders within a sequence. Whole sequences are cut from
long documents; what remains of each document is packed in blocks. Within a
block, pieces go in descending length to the cheapest sequence that still has
room for them. Only as many sequences are opened as the tokens need, so a
piece that fits nowhere is cut over the sequences with the most room. A block
thus leaves less than one sequence of padding in all.

Each task packs what it reads, without a shuffle, and holds one block at a
time. Null and empty texts are documents of one token, the end mark. Repeated
rows are packed once each.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .common import text_slices, texts_of
from .vocabulary import encode_text, encoder

CAPACITY = 1024
BLOCK_PIECES = 4096
LINEAR = 12 * 768      # weight of the layers that see one token at a time
QUADRATIC = 1          # weight of the attention between two tokens


def assign(lengths: np.ndarray, capacity: int = CAPACITY, linear: float = LINEAR,
           quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int]]:
    """Place pieces of the given lengths: (piece, start within it, length, sequence)."""
    count = -(-int(lengths.sum()) // capacity)
    room = np.full(count, capacity, np.int64)
    cost = np.zeros(count)
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            open_to = np.where(room >= left, cost, np.inf)
            chosen = int(open_to.argmin())
            if open_to[chosen] == np.inf:
                chosen = int(room.argmax())
            taken = min(left, int(room[chosen]))
            placed.append((int(piece), start, taken, chosen))
            room[chosen] -= taken
            cost[chosen] += linear * taken + quadratic * taken * taken
            start, left = start + taken, left - taken
    return placed


def pack(documents: DataFrame, vocabulary_file: str, capacity: int = CAPACITY, end_mark: int = 0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, `start`, `length`, `ids`, `doc_tokens`, `sequence_id`, `offset`.

    `ids` holds the token ids as little-endian unsigned 32-bit numbers.
    `start` counts the document's tokens before the piece, `offset` the
    sequence's.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(vocabulary_file)
        first = TaskContext.get().partitionId() << 40
        opened = 0
        rows: list[tuple] = []
        rest: list[tuple] = []

        def settle() -> None:
            nonlocal opened
            used: dict[int, int] = {}
            placed = assign(np.array([len(ids) for _, _, ids, _ in rest], np.int64), capacity)
            for piece, start, length, sequence in placed:
                key, before, ids, total = rest[piece]
                at = used.get(sequence, 0)
                used[sequence] = at + length
                rows.append((key, before + start, length, ids[start:start + length].tobytes(), total,
                             first + opened + sequence, at))
            opened += len(used)
            rest.clear()

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), *(pa.array(x, pa.int64()) for x in columns[1:3]),
                 pa.array(columns[3], pa.binary()), *(pa.array(x, pa.int64()) for x in columns[4:])],
                names=[id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        kind = pa.null()
        for batch in text_slices(batches):
            kind = batch.column(1).type
            for key, text in zip(batch.column(1).to_pylist(), texts_of(batch.column(0)), strict=True):
                ids = np.append(encode_text(encoding, text, "all"), end_mark).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((key, start, capacity, ids[start:start + capacity].tobytes(), len(ids),
                                 first + opened, 0))
                    opened += 1
                if whole < len(ids):
                    rest.append((key, whole, ids[whole:].copy(), len(ids)))
                if len(rest) >= BLOCK_PIECES:
                    settle()
                if len(rows) >= BLOCK_PIECES:
                    yield batch_of()
        if rest:
            settle()
        if rows:
            yield batch_of()

    key = dict(documents.dtypes)[id_column]
    return documents.select(text_column, id_column).mapInArrow(
        packed, f"`{id_column}` {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                "offset long")
