"""Removal of byte strings that occur more than once in a corpus.

Every ``WIDTH``-byte string that starts at two or more places is found exactly,
within a document or across documents:

1. Texts are cut into runs of windows around content-defined anchors (see
   ``windows``). Only runs whose anchor occurs elsewhere can hold a repeat.
2. A run that occurs twice as it stands is repeated as a whole; counting tells.
3. The others share an anchor but differ near it: the edges of copied passages.
   Their texts are collected by anchor and sorted column by column: each round
   takes one more symbol of every text, updates the order of the collection (its
   Burrows-Wheeler transform) and the common prefixes of neighbours. Texts are
   aligned at their anchor, so only suffixes of one column have to be compared
   and a round costs one sequential pass over the texts, not over all symbols.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import stored, text_chunks, texts_as_bytes
from fundlens.llm.windows import CORE, PIECE, WIDTH, runs_of, window_hashes

# Texts sorted together in memory; anchors with more different surroundings are split by counting single windows.
CROWDED = 50_000
CACHE_BYTES = 48 << 10
REACH = WIDTH - CORE  # how far before its anchor a window can start
END = 256


def _key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("string"), F.col(text_col).cast("string"))


def _pieces(texts: list[bytes | None]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Small groups of texts (row, offset, bytes); long texts in overlapping pieces."""
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        if text is None or len(text) < WIDTH:
            continue
        for offset in range(0, len(text) - WIDTH + 1, PIECE):
            part = text[offset:offset + PIECE + WIDTH - 1]
            rows.append(row), offsets.append(offset), parts.append(part)
            size += len(part)
            if size > CACHE_BYTES:
                yield rows, offsets, parts
                rows, offsets, parts, size = [], [], [], 0
    if rows:
        yield rows, offsets, parts


def window_runs(keyed: DataFrame) -> DataFrame:
    """All runs of the texts (``key``, ``text``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            keys = batch.column("key").to_numpy()
            found = []
            for rows, offsets, parts in _pieces(texts_as_bytes(batch)):
                r = runs_of(parts)
                found.append((keys[np.array(rows)[r.text]], np.array(offsets)[r.text] + r.start, r.count, r.lead,
                              r.anchor, r.content))
            if found:
                key, start, count, lead, anchor, content = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int16)),
                     pa.array(lead.astype(np.int16)), pa.array(anchor), pa.array(content)],
                    ["key", "start", "count", "lead", "anchor", "content"])

    return keyed.mapInArrow(run, "key long, start int, count short, lead short, anchor long, content long")


def shared_windows(anchor: np.ndarray, lead: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each text and column, whether the window starting there also starts in another text of its anchor.

    ``anchor`` is sorted; ``lead`` is the place of the anchor in its text, and column 0 lies ``REACH`` bytes before
    the anchor.
    """
    n, columns = len(texts), REACH + WIDTH
    symbols = np.full((columns, n), END, np.int64)
    for i, text in enumerate(texts):
        first = REACH - lead[i]
        symbols[first:first + len(text), i] = np.frombuffer(text, np.uint8)[:columns - first]
    group = np.cumsum(np.concatenate(([0], anchor[1:] != anchor[:-1]))) * (END + 1)
    order, common = np.arange(n), np.zeros(n + 1, np.int64)
    shared = np.zeros((n, columns), bool)
    for column in range(columns - 1, -1, -1):
        symbol = (symbols[column] + group)[order]
        moved = np.argsort(symbol, kind="stable")
        ranked = symbol[moved]
        same = np.flatnonzero((ranked[1:] == ranked[:-1]) & (ranked[1:] % (END + 1) != END))
        updated = np.zeros(n + 1, np.int64)
        if len(same):
            # Neighbours now had others between them before; what they share is the least common prefix on the way.
            span = np.stack((moved[same] + 1, moved[same + 1] + 1), axis=1).ravel()
            updated[same + 1] = np.minimum.reduceat(common, span)[::2] + 1
        order, common = order[moved], updated
        if column <= REACH:
            repeated = common >= WIDTH
            shared[order, column] = repeated[:-1] | repeated[1:]
    return shared


def _resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of texts that share an anchor; all texts of an anchor are in one partition, in order."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        key, start, count, lead, anchor = (table.column(c).to_numpy() for c in
                                           ("key", "start", "count", "lead", "anchor"))
        shared = shared_windows(anchor, lead, table.column("part").to_pylist())
        column = np.arange(shared.shape[1]) - (REACH - lead.astype(np.int64))[:, None]
        shared &= (column >= 0) & (column < count[:, None])
        edges = np.diff(np.pad(shared, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        first = start[row] + begin - (REACH - lead[row].astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array(first.astype(np.int32)),
                                           pa.array((end - begin).astype(np.int32))], ["key", "start", "count"])

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        anchors = held.column("anchor").to_numpy()
        if len(anchors) > CROWDED:  # the last anchor may go on in the next batch
            cut = int(np.searchsorted(anchors, anchors[-1], "left"))
            if cut:
                yield solve(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None and held.num_rows:
        yield solve(held)


def _parts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each wanted run, from its first window to the end of the last window that can hold its anchor."""
    by_text = wanted.groupBy("key").agg(F.collect_set(F.struct("start", "count", "lead", "anchor")).alias("runs"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "start", "count", "lead", "anchor", "part"]
        for batch in text_chunks(batches):
            rows = [(key, r["start"], r["count"], r["lead"], r["anchor"],
                     text[r["start"]:r["start"] + r["lead"] + WIDTH])
                    for key, text, runs in zip(batch.column("key").to_pylist(), texts_as_bytes(batch),
                                               batch.column("runs").to_pylist(), strict=True) for r in runs]
            kinds = (pa.int64(), pa.int32(), pa.int16(), pa.int16(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return keyed.join(by_text, "key").select("key", "text", "runs").mapInArrow(
        run, "key long, start int, count short, lead short, anchor long, part binary")


def _single_windows(parts: DataFrame) -> DataFrame:
    """Repeated windows of crowded anchors, by counting every window on its own."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, part in enumerate(batch.column("part").to_pylist()):
                one, two = window_hashes(part)
                n = min(len(one), batch.column("count")[i].as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, batch.column("key")[i].as_py())),
                     pa.array((batch.column("start")[i].as_py() + np.arange(n)).astype(np.int32)),
                     pa.array(one[:n]), pa.array(two[:n])], ["key", "start", "one", "two"])

    windows = parts.mapInArrow(run, "key long, start int, one long, two long")
    twice = windows.groupBy("one", "two").count().where("count > 1").drop("count")
    return windows.join(twice, ["one", "two"]).select("key", "start", F.lit(1).alias("count"))


def repeated_windows(keyed: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``key``, ``start`` and ``count`` of successive windows that each occur at another place, too."""
    runs = window_runs(keyed)
    variants = runs.groupBy("anchor", "content").count()
    anchors = variants.groupBy("anchor").agg(F.sum("count").alias("total"), F.count("*").alias("variants"))
    known = variants.join(anchors.where("total > 1"), "anchor").select(
        "anchor", "content", (F.col("count") > 1).alias("whole"), "variants")
    edge = F.col("variants") > 1
    found = stored(runs.join(stored(known, "run-classes"), ["anchor", "content"]).select(
        "key", "start", "count", "whole", F.when(edge, F.col("lead")).alias("lead"),
        F.when(edge, F.col("anchor")).alias("anchor"), F.when(edge, F.col("content")).alias("content"),
        F.when(edge, F.col("variants")).alias("variants")), "repeated-runs")
    # One text of each kind of run is enough to compare the others with.
    one_each = found.where("whole AND anchor IS NOT NULL").groupBy("anchor", "content").agg(
        F.min(F.struct("key", "start", "count", "lead", "variants")).alias("r")).select("r.*", "anchor")
    wanted = found.where("NOT whole").select("key", "start", "count", "lead", "variants", "anchor").union(
        one_each.select("key", "start", "count", "lead", "variants", "anchor"))
    parts = _parts(keyed, wanted.where(F.col("variants") <= crowded))
    edges = parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _resolve, "key long, start int, count int")
    spans = found.where("whole").select("key", "start", F.col("count").cast("int").alias("count")).union(edges)
    busy = wanted.where(F.col("variants") > crowded)
    if not busy.isEmpty():
        spans = spans.union(_single_windows(_parts(keyed, busy)))
    return spans


def _removed(n: int, starts: list[int], counts: list[int]) -> np.ndarray:
    """Bounds of the maximal runs of removed bytes, as rows (begin, end)."""
    order = np.argsort(starts)
    begin = np.asarray(starts, np.int64)[order]
    end = np.maximum.accumulate(begin + np.asarray(counts, np.int64)[order] - 1 + WIDTH)
    new = np.concatenate(([True], begin[1:] > end[:-1]))
    return np.stack((begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]), axis=1)


def _kept(text: bytes, removed: np.ndarray) -> bytes:
    cuts = [0, *removed.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))


def _with_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    keyed = docs.select(_key(id_col, text_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    spans = repeated_windows(keyed).groupBy("key").agg(F.collect_set(F.struct("start", "count")).alias("spans"))
    row = docs.select(F.struct(*docs.columns).alias("row"), _key(id_col, text_col).alias("key"),
                      F.col(text_col).cast("string").alias("text"))
    return row.join(spans, "key", "left")


def _bounds(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray]]:
    for text, spans in zip(texts_as_bytes(batch), batch.column("spans").to_pylist(), strict=True):
        text = text or b""
        yield text, (_removed(len(text), [s["start"] for s in spans], [s["count"] for s in spans]) if spans
                     else np.zeros((0, 2), np.int64))


def repeat_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: bytes, removed bytes, removed runs and the SHA-256 of the bytes left.

    Every byte covered by a repeated string goes, in all its places. A null
    text counts as empty. Repeated rows count as places of their own, so a row
    that comes twice loses every byte that a ``WIDTH``-byte string covers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            sizes, gone, parts, digests = [], [], [], []
            for text, removed in _bounds(batch):
                sizes.append(len(text))
                gone.append(int((removed[:, 1] - removed[:, 0]).sum()))
                parts.append(len(removed))
                digests.append(hashlib.sha256(_kept(text, removed)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(parts, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _with_spans(slim, "doc_id", "text").select(F.col("row.doc_id").alias("doc_id"), "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def whole_characters(text: bytes, removed: np.ndarray) -> np.ndarray:
    """Shrink removed runs so that no character is cut in two."""
    fixed = []
    for begin, end in removed.tolist():
        while begin < end and text[begin] & 0xC0 == 0x80:
            begin += 1
        while end > begin and end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        fixed.append((begin, end))
    return np.array(fixed, np.int64).reshape(-1, 2)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all repeated strings cut out of the text; other columns stay as they are.

    Characters that a repeat covers only in part are kept whole. Null texts stay null.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            left = [None if known is None else _kept(text, whole_characters(text, removed)).decode()
                    for (text, removed), known in zip(_bounds(batch), texts_as_bytes(batch), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(left, pa.string())], ["row", "left"])

    rest = [c for c in docs.columns if c != text_col]
    slim = _with_spans(docs, id_col, text_col).withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in rest]))
    kind = slim.schema["row"].dataType.simpleString()
    cut = slim.select("row", "text", "spans").mapInArrow(run, f"row {kind}, left string")
    return cut.select(*[F.col("left").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
