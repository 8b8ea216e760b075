"""Probabilistic suffix trees that are kept as tables, so that they grow with the corpus.

A gram is a context and the symbol after it. A 64-bit key names it; its context
and its suffix (the gram without its first symbol) are grams one symbol shorter.
A context gives its next symbols what discounting leaves of their counts and
passes the rest on to the next shorter context. It takes part only if its
distribution diverges from that of the shorter one.

The log-probability of a text is then a plain sum: each gram of the text adds
what its context makes of it, and each context adds the share that it passes on.
``grow`` finds these weights for one length of grams, and ``packed_weights`` deals
them to the parts in which they are looked up. The few grams above a fixed share of all symbols are sent
to the tasks (``frequent_weights``), which keeps any one key from crowding a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import stored

MIN_DIVERGENCE = 0.01    # in nats
DISCOUNT = 0.75          # taken off each count in a context
FREQUENT_SHARE = 1e-6    # of all symbols; at most 1 / FREQUENT_SHARE grams of each length are sent to the tasks
KEYS_AT_ONCE = 4_000_000  # looked up together in a task
PACKED_AT_ONCE = 1_000_000


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key among the sorted ones, or the number of keys."""
    at = np.searchsorted(keys, wanted)
    return np.where(np.append(keys, 0)[at] == wanted, at, len(keys)) if len(keys) else at


def grow(grams: DataFrame, totals: DataFrame, shorter: DataFrame, place: Column | None, store: Callable[[DataFrame, str], DataFrame] = stored,
         longest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Weights of the grams of one length and of their contexts.

    ``grams`` has ``key``, ``context``, ``suffix`` and ``n``; ``totals`` has how
    often each ``context`` is followed by anything (``total``); ``shorter`` is
    this function's first result for the grams one shorter. Returns the grams
    (``key``, ``n``, ``ratio`` in their context, ``chance`` with all shorter
    contexts, ``weight`` and ``place``, the key if none is given) and the contexts (``key``, ``n``, ``weight``). Both weights are log10.
    ``store`` writes what is read more than once. The ``longest`` grams have no ``ratio`` and ``chance``, which nothing
    builds on, and their contexts are gathered whole; a shorter context may have too many grams for that.
    """
    below = shorter.select(F.col("key").alias("suffix"), F.col("ratio").alias("below_ratio"), F.col("chance").alias("below"))
    seen = grams.join(below, "suffix").join(totals, "context").withColumn("ratio", F.col("n") / F.col("total"))
    sums = {"diverged": F.sum(F.col("ratio") * F.ln(F.col("ratio") / F.col("below_ratio"))), "taken": F.sum(F.col("n") - DISCOUNT),
            "first": F.min("key")}
    if not longest:
        seen = seen.join(store(seen.groupBy("context").agg(*(total.alias(name) for name, total in sums.items())), "contexts"), "context")
    else:
        seen = seen.withColumns({name: total.over(Window.partitionBy("context")) for name, total in sums.items()})
    diverges = F.col("diverged") >= MIN_DIVERGENCE
    own = F.when(diverges, (F.col("n") - DISCOUNT) / F.col("total")).otherwise(0.0)
    left = F.when(diverges, (F.col("total") - F.col("taken")) / F.col("total")).otherwise(1.0)
    passed = left * F.col("below")
    # The first gram of each context also stands for the context.
    grown = store(seen.select(
        "key", "n", *([] if longest else ["ratio", (own + passed).alias("chance")]), F.log10((own + passed) / passed).alias("weight"),
        *([] if place is None else [place.alias("place")]),
        *(F.when(F.col("key") == F.col("first"), c).alias(name) for name, c in (
            ("context", F.col("context")), ("total", F.col("total")), ("left", F.log10(left))))), "grams")
    found = grown.drop("context", "total", "left")
    return found if place is not None else found.withColumn("place", F.col("key")), grown.where("context is not null").select(
        F.col("context").alias("key"), F.col("total").alias("n"), F.col("left").alias("weight"))


@dataclass
class Weights:
    """Weights of some grams, sorted by key."""

    keys: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 22, bool)  # most keys are told to be absent by their first 22 bits
        self.maybe[self.keys.view(np.uint64) >> np.uint64(42)] = True

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each key, zero if it is not among these; and which keys are not."""
        weights, others = np.zeros(len(keys)), np.ones(len(keys), bool)
        at = np.flatnonzero(self.maybe[keys.view(np.uint64) >> np.uint64(42)])
        found = find(self.keys, keys[at])
        weights[at] = np.append(self.weights, 0.0)[found]
        others[at] = found == len(self.keys)
        return weights, others


def by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys with the sum of their weights; a gram has one as a gram and one as a context."""
    names, at = np.unique(keys, return_inverse=True)
    return names, np.bincount(at, weights, len(names)).astype(float)


def frequent_weights(weights: DataFrame, symbols: int) -> Weights:
    """The weights of grams that make up ``FREQUENT_SHARE`` of all symbols or more."""
    rows = weights.where(F.col("n") >= F.lit(FREQUENT_SHARE * symbols)).select("key", "weight").toArrow()
    return Weights(*by_key(rows["key"].to_numpy().astype(np.int64), rows["weight"].to_numpy().astype(float)))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of a table that each key belongs to."""
    return (keys.view(np.uint64) >> np.uint64(16)) % np.uint64(parts)


def parts_for(df: DataFrame, keys: int) -> int:
    """How many parts a table is looked up in, so that each is asked for a bounded number of keys."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-keys // KEYS_AT_ONCE))


def packed(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its values of each column as a list."""
    order = np.argsort(part.astype(np.uint16) if part.max(initial=0) < 1 << 16 else part, kind="stable")
    names, starts = np.unique(part[order], return_index=True)
    ends = pa.array(np.append(starts, len(part)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(values[order])) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), *lists], ["part", *columns])


def listed(table: pa.Table, column: str) -> np.ndarray:
    """All numbers of a column of lists."""
    return table[column].combine_chunks().flatten().to_numpy().astype(np.int64) if len(table) else np.zeros(0, np.int64)


def packed_weights(weights: DataFrame, parts: int) -> DataFrame:
    """``part``, ``keys`` and ``weights`` (numbers in a row): each weight in the part of its ``place``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            key, weight, place = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(3))
            part = part_of(place, parts)
            order = np.lexsort([key, part])
            names, starts = np.unique(part[order], return_index=True)
            return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), *(
                pa.array([piece.tobytes() for piece in np.split(values[order], starts[1:])][:len(names)], pa.binary())
                for values in (key, weight))], ["part", "keys", "weights"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) > PACKED_AT_ONCE:
                yield flushed()
                held.clear()
        if held:
            yield flushed()

    return weights.select("key", "weight", "place").mapInArrow(run, "part int, keys binary, weights binary")


def unpacked_weights(known: pa.Table) -> Weights:
    """The weights of one part."""
    return Weights(*by_key(*(np.frombuffer(b"".join(known[name].to_pylist()), kind)
                             for name, kind in (("keys", np.int64), ("weights", float)))))


def sums_by(names: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different names, in no order, with the sum of their values."""
    found = pa.array(names).dictionary_encode()
    return found.dictionary.to_numpy(), np.bincount(found.indices.to_numpy(), values, len(found.dictionary)).astype(float)
