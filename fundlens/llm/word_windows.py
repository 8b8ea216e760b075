"""Words with their neighbours, packed small enough to send every one of a corpus to where it is looked up.

A window is a word, the word before it and the word after it. It stands for a
gram of two words and one of three. Frequent words are sent as small numbers and
others as their keys; what goes to one part is compressed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from fundlens.llm.suffix_tree import find, part_of

HASH_SEED = 42          # that of Spark's xxhash64
NOTHING = 0             # key in place of the word after, where none counts
PACKED_WINDOWS = "part int, numbers array<long>, size int, n_keys int, data binary"


def hashed(words: list[bytes]) -> np.ndarray:
    """The key of each word, as Spark's ``xxhash64`` gives it."""
    return np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in words), np.uint64, len(words)).view(np.int64)


END = int(hashed([b""])[0])


def joined_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of grams, from the keys of their contexts and suffixes."""
    a, b = context.view(np.uint64), suffix.view(np.uint64)
    key = (a ^ a >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((key ^ key >> np.uint64(32)) * np.uint64(0x165667B19E3779F9)).view(np.int64)


class Codes:
    """Numbers of frequent words, given their keys with the most frequent first; one more for others and one for no word."""

    def __init__(self, common: np.ndarray):
        self.order = np.argsort(common)
        self.sorted = common[self.order]
        self.rare, self.nothing = len(common), len(common) + 1
        self.keys = np.append(common, [0, NOTHING])

    def of(self, keys: np.ndarray) -> np.ndarray:
        return np.append(self.order, self.rare).astype(np.uint32)[find(self.sorted, keys)]


def packed_windows(codes: Codes, words: np.ndarray, coded: np.ndarray, at: np.ndarray, after: np.ndarray,
                   place: np.ndarray, number: np.ndarray, parts: int) -> pa.RecordBatch:
    """Windows around the words ``at`` these places, each with a number, packed by the part that has the key ``place``.

    ``words`` are the keys of whole texts in a row and ``coded`` their codes. The word after counts
    only where ``after`` is true. Returns rows of ``PACKED_WINDOWS``.
    """
    part = part_of(place, parts)
    order = np.argsort(part << np.uint64(42) | coded[at - 1].astype(np.uint64) << np.uint64(21) | coded[at].astype(np.uint64))
    part, at, after, number = part[order], at[order], after[order], number[order]
    following = (at + 1) % max(len(words), 1)
    code = np.stack([coded[at - 1], coded[at], np.where(after, coded[following], codes.nothing).astype(np.uint32)])
    names, starts = np.unique(part, return_index=True)
    numbers, sizes, n_keys, data = [], [], [], []
    for start, stop in zip(starts, np.append(starts[1:], len(part))):
        own = code[:, start:stop]
        keys = np.stack([words[at[start:stop] - 1], words[at[start:stop]], words[following[start:stop]]])[own == codes.rare]
        # Bytes of equal weight stand together, which compresses well.
        different, index = np.unique(number[start:stop], return_inverse=True)
        planes = np.ascontiguousarray(np.append(own, index.astype(np.uint32)).view(np.uint8).reshape(-1, 4).T)
        numbers.append(different)
        sizes.append(stop - start)
        n_keys.append(len(keys))
        data.append(pa.compress(planes.tobytes() + keys.tobytes(), "zstd", asbytes=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)), pa.array(numbers, pa.list_(pa.int64())), pa.array(sizes, pa.int32()),
         pa.array(n_keys, pa.int32()), pa.array(data, pa.binary())], ["part", "numbers", "size", "n_keys", "data"])


def unpacked_windows(codes: Codes, packed: pa.Table) -> Iterator[np.ndarray]:
    """For each row, the keys of the three words of each window and, in the fourth line, its number."""
    for batch in packed.select(["numbers", "size", "n_keys", "data"]).to_batches():
        numbers = batch.column(0)
        for i, row in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
            yield _unpacked(codes, numbers[i].values.to_numpy(), *row)


def _unpacked(codes: Codes, number: np.ndarray, size: int, n_keys: int, data: bytes) -> np.ndarray:
    raw = pa.decompress(data, 16 * size + 8 * n_keys, "zstd", asbytes=True)
    planes = np.frombuffer(raw, np.uint8, 16 * size).reshape(4, -1)
    numbers = np.ascontiguousarray(planes.T).view(np.uint32).reshape(4, size)
    found = np.empty((4, size), np.int64)
    found[:3] = codes.keys[numbers[:3]]
    found[:3][numbers[:3] == codes.rare] = np.frombuffer(raw, np.int64, n_keys, 16 * size)
    found[3] = number[numbers[3]]
    return found
