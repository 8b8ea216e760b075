"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Two 64-bit fingerprints that differ in at most ``max_distance`` bits differ in
at most ``max_distance // BLOCKS`` bits of at least one of ``BLOCKS`` blocks.
The anchors of a block are the words of a covering code: a perfect Hamming code
on its first 15 bits, all values on the others, so every block value lies within
one bit of an anchor, its home. A fingerprint is copied to all anchors within
the covering radius plus the block's threshold; there it meets every linked
fingerprint that has its home at that anchor, and full distances are compared.
Equal fingerprints are one entry throughout, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import id_and_text, map_texts, stored, texts_as_bytes
from fundlens.llm.components import connected_components, spanning_links

SEED = 42
BLOCKS = 3
BLOCK_BITS = (22, 21, 21)
CODE_BITS, RADIUS = 15, 1
# Fingerprints of one anchor that are compared together: those with their home there, and its visitors.
HOMES_AT_ONCE, VISITORS_AT_ONCE = 20_000, 200_000
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the lower-cased text's word shingles; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED)
                  for a, b in zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document row."""

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        found = np.array([fingerprint(t, shingle) for t in texts_as_bytes(batch)], np.uint64)
        return {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found.view(np.int64))}

    return map_texts(id_and_text(docs), "doc_id long, fingerprint long", run)


def _syndromes() -> np.ndarray:
    """For each value of the code's bits, the number (from 1) of the bit to flip to reach a code word, or 0."""
    values = np.arange(1 << CODE_BITS)
    found = np.zeros(len(values), np.int64)
    for bit in range(CODE_BITS):
        found ^= np.where(values >> bit & 1, bit + 1, 0)
    return found


def anchors_of(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: index of the fingerprint, key of the anchor, and whether it is the fingerprint's home."""
    syndromes, reach, low = _syndromes(), RADIUS + max_distance // BLOCKS, 0
    for block, width in enumerate(BLOCK_BITS):
        value = (prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        low += width
        code = syndromes[value & (1 << CODE_BITS) - 1]
        home = np.where(code > 0, value ^ (1 << np.maximum(code - 1, 0)), value)
        for size in range(reach + 1):
            for flips in combinations(range(width), size):
                near = value ^ sum(1 << f for f in flips)
                at = np.flatnonzero(syndromes[near & (1 << CODE_BITS) - 1] == 0)
                yield at, near[at] | block << 32, near[at] == home[at]


def _at_anchors(prints: DataFrame, max_distance: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy()
            parts = list(anchors_of(own.view(np.uint64), max_distance))
            at, key, home = (np.concatenate(p) for p in zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[at]), pa.array(home)],
                                             ["anchor", "fingerprint", "home"])

    return prints.select("fingerprint").mapInArrow(run, "anchor long, fingerprint long, home boolean")


def close_pairs(group: np.ndarray, prints: np.ndarray, home: np.ndarray,
                max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (home, visitor) of rows sorted by ``group`` that lie in one group and close together."""
    begins = np.searchsorted(group, group, "left")
    sizes = np.searchsorted(group, group, "right") - begins
    homes = np.flatnonzero(home & (sizes > 1))
    done = np.cumsum(sizes[homes])
    start = 0
    while start < len(homes):
        before = done[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(done, before + PAIRS_AT_ONCE, "right")))
        own = homes[start:stop]
        left = np.repeat(own, sizes[own])
        ends = np.cumsum(sizes[own])
        right = np.arange(ends[-1]) + np.repeat(begins[own] - (ends - sizes[own]), sizes[own])
        near = (np.bitwise_count(prints[left] ^ prints[right]) <= max_distance) & (left != right)
        yield left[near], right[near]
        start = stop


def deal(visits: DataFrame) -> DataFrame:
    """Deal the homes and the visitors of a crowded anchor into shares; each pair of shares is one ``share``.

    Every home meets every visitor of its anchor in some share that has it as
    ``home``, and no share grows with the number of fingerprints at its anchor.
    """
    crowded = (visits.groupBy("anchor").agg(F.count_if("home").alias("homes"), F.count("*").alias("visitors"))
               .where((F.col("homes") > HOMES_AT_ONCE) | (F.col("visitors") > VISITORS_AT_ONCE))
               .select("anchor", F.greatest(F.ceil(F.col("homes") / HOMES_AT_ONCE), F.lit(1)).alias("rows"),
                       F.ceil(F.col("visitors") / VISITORS_AT_ONCE).alias("columns")))
    row, column = F.pmod(F.xxhash64("fingerprint"), "rows"), F.pmod(F.xxhash64("fingerprint", F.lit(1)), "columns")
    begin = row * F.col("columns")
    as_visitor = F.sequence(column, column + (F.col("rows") - 1) * F.col("columns"), F.col("columns"))
    as_home = F.when(F.col("home"), F.sequence(begin, begin + F.col("columns") - 1)).otherwise(F.array().cast("array<long>"))
    shares = F.when(F.col("rows").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.array_distinct(F.concat(as_visitor, as_home)))
    at_home = F.col("home") & (F.col("rows").isNull() | (F.floor(F.col("share") / F.col("columns")) == row))
    return (visits.join(crowded, "anchor", "left").withColumn("share", F.explode(shares))
            .select("anchor", "share", "fingerprint", at_home.alias("home")))


def linked_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (``node``, ``other``) that join exactly the fingerprints reachable over close pairs.

    ``prints`` has distinct fingerprints. Each task returns a spanning forest of
    the pairs it finds instead of all pairs of a group.
    """
    visits = _at_anchors(prints, max_distance)
    dealt = deal(visits)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        anchor, part, own, home = (table.column(c).to_numpy() for c in ("anchor", "share", "fingerprint", "home"))
        group = anchor << 29 | part
        order = np.argsort(group, kind="stable")
        names, code = np.unique(own[order], return_inverse=True)
        for left, right in spanning_links(len(names), (
                (code[a], code[b]) for a, b in close_pairs(group[order], own[order].view(np.uint64), home[order],
                                                           max_distance))):
            yield pa.RecordBatch.from_arrays([pa.array(names[left]), pa.array(names[right])], ["node", "other"])

    return dealt.repartition("anchor", "share").mapInArrow(compare, "node long, other long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id reachable over links) per document row.

    A null or blank text has fingerprint zero and is linked like any other.
    Repeated rows of one id are returned as often as they come.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = linked_fingerprints(first, max_distance)
    roots = connected_components(links)
    known = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(known.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-classes")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each class the one with the smallest id stays.

    Columns are those of ``docs``. Of repeated rows with that id one stays, the
    one with the smallest text; rows without an id cannot be told apart and all
    stay.
    """
    found = near_duplicates(docs, shingle, max_distance)
    gone = found.where("doc_id > component_id").select(F.col("doc_id").alias("_gone")).distinct()
    kept = docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
    repeated = stored(found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select(
        F.col("doc_id").alias("_repeated")), "repeated-ids")
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"] == repeated["_repeated"]
    one = kept.join(repeated, same, "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")).select("row.*")
    return kept.join(repeated, same, "left_anti").union(one)
