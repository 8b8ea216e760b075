"""Packing of token ids into rows of one length for training.

Documents longer than a row are split without loss; what is left of each is
packed by best-fit decreasing: the longest piece first, into the row with the
least room that still holds it. A segment tree over the room left finds that
row. Each task packs its documents in blocks of bounded size, so nothing is
gathered, and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundlens.llm.byte_bpe import encoding
from fundlens.llm.common import id_and_text, text_chunks

ROW_TOKENS = 2048
BLOCK_TOKENS = 4 << 20
PAD_ID = 50_256  # no token of the rank file


class RoomTree:
    """Which amounts of room occur among the open rows; finds the least one that is large enough."""

    def __init__(self, largest: int):
        self.size = 1 << largest.bit_length()
        self.counts = [0] * (2 * self.size)

    def add(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.counts[at] += by
            at >>= 1

    def least_from(self, room: int) -> int | None:
        at = room + self.size
        if self.counts[at]:
            return room
        while at > 1:
            if not at & 1 and self.counts[at + 1]:  # the nearest subtree to the right that has a row
                at += 1
                while at < self.size:
                    at = 2 * at if self.counts[2 * at] else 2 * at + 1
                return at - self.size
            at >>= 1
        return None


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows as lists of item numbers; every item fits a row on its own."""
    rooms, tree = [[] for _ in range(capacity + 1)], RoomTree(capacity)
    rows: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room = tree.least_from(lengths[item])
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = rooms[room].pop()
            tree.add(room, -1)
        rows[row].append(item)
        left = room - lengths[item]
        if left:
            rooms[left].append(row)
            tree.add(left, 1)
    return rows


def pack(doc_ids: list[int | None], ids: list[np.ndarray], capacity: int) -> pa.RecordBatch:
    """Pack the ids of some documents: one row of the matrices per packed row."""
    pieces = [(d, at, len(own[at:at + capacity])) for d, own in enumerate(ids) for at in range(0, len(own), capacity)]
    rows = best_fit_decreasing([p[2] for p in pieces], capacity)
    matrix = np.full((len(rows), capacity), PAD_ID, "<u4")
    places = np.zeros((len(rows), capacity), "<u4")
    ends, documents, offsets = [], [], []
    for r, row in enumerate(rows):
        end, bounds = 0, [0]
        for d, at, n in (pieces[i] for i in row):
            matrix[r, end:end + n] = ids[d][at:at + n]
            places[r, end:end + n] = np.arange(n)
            end += n
            bounds.append(end)
        ends.append(bounds)
        documents.append([doc_ids[pieces[i][0]] for i in row])
        offsets.append([pieces[i][1] for i in row])
    return pa.RecordBatch.from_arrays(
        [pa.array([m.tobytes() for m in matrix], pa.binary()), pa.array([p.tobytes() for p in places], pa.binary()),
         pa.array(ends, pa.list_(pa.int32())), pa.array(documents, pa.list_(pa.int64())),
         pa.array(offsets, pa.list_(pa.int32()))],
        ["input_ids", "position_ids", "cumulative_lengths", "doc_ids", "doc_offsets"])


def packed_rows(docs: DataFrame, ranks: bytes, capacity: int = ROW_TOKENS) -> DataFrame:
    """Token ids of all documents in rows of ``capacity``.

    ``input_ids`` and ``position_ids`` are rows of little-endian 32-bit
    matrices; positions start again at 0 with each segment, and room left at the
    end holds ``PAD_ID`` and 0. ``cumulative_lengths`` bounds the segments,
    ``doc_ids`` names their documents and ``doc_offsets`` says at which token of
    the document each begins. Null and empty texts have no tokens and no
    segment. Repeated rows are packed as often as they come.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shipped.value).encode_to_numpy
        names: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0
        for batch in text_chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(text, disallowed_special=()) if text else np.zeros(0, np.uint32)
                names.append(doc_id), held.append(ids)
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield pack(names, held, capacity)
                    names, held, size = [], [], 0
        if size:
            yield pack(names, held, capacity)

    return id_and_text(docs).mapInArrow(
        run, "input_ids binary, position_ids binary, cumulative_lengths array<int>, doc_ids array<long>, "
             "doc_offsets array<int>")
