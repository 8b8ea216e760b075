"""Content-defined cuts of long texts, for finding byte strings that occur twice.

Every ``WIDTH``-byte window of a text picks one anchor, the ``CORE``-byte string
inside it with the smallest hash. The pick depends on the window's bytes alone,
so equal windows pick equal anchors at equal places. Neighbouring windows mostly
pick the same anchor and form a run; a text has about one run for 70 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH, CORE = 200, 64
PLACE_BITS = 24
# Longer texts are cut into pieces that overlap by WIDTH - 1 bytes, so no window is lost.
PIECE = 4 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two 64-bit hashes."""
    h = a * FACTOR
    h += b
    h ^= h >> np.uint64(29)
    return h


BYTE_HASH = mixed(np.arange(1, 257, dtype=np.uint64), np.arange(7, 263, dtype=np.uint64))


@dataclass
class Runs:
    """Runs of windows: text, first window start, number of windows, distance from there to the anchor, and hashes
    of the anchor and of all bytes covered."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _hashes(level: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Hashes of all strings of ``wanted`` bytes from those of ``size`` bytes, doubling the length."""
    while size < wanted:
        level = mixed(level[:-size], level[size:])
        size *= 2
    return level


def window_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every window of one text."""
    wide = _hashes(BYTE_HASH[np.frombuffer(text, np.uint8)], 1, 2 * CORE)
    left, right = wide[:len(text) - WIDTH + 1], wide[WIDTH - 2 * CORE:]
    return mixed(left, right).view(np.int64), mixed(right ^ FACTOR, left).view(np.int64)


def runs_of(texts: list[bytes]) -> Runs:
    """The runs of texts of up to ``PIECE`` + ``WIDTH`` bytes each; starts count from the text's first byte."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(flat) < WIDTH:
        return Runs(none, none, none, none, none, none)
    core = _hashes(BYTE_HASH[flat], 1, CORE)
    wide = _hashes(core, CORE, 2 * CORE)

    keys = core & np.uint64((1 << 64) - (1 << PLACE_BITS)) | np.arange(len(core), dtype=np.uint64)
    reach, size = WIDTH - CORE + 1, 1
    while 2 * size <= reach:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    keys = np.minimum(keys[:len(keys) - (reach - size)], keys[reach - size:])  # one for each window start
    pick = (keys & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)

    ends = np.cumsum(lengths)
    begins = ends - lengths
    long = np.flatnonzero(lengths >= WIDTH)
    edges = np.zeros(len(pick) + 1, np.int8)
    edges[begins[long]] += 1
    edges[ends[long] - WIDTH + 1] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    new = np.concatenate(([True], pick[1:] != pick[:-1]))
    new[begins[long]] = True
    start = np.flatnonzero(new & inside)
    stop = np.append(start[1:], len(pick))
    text = np.searchsorted(ends, start, "right")
    stop = np.minimum(stop, ends[text] - WIDTH + 1)
    count = stop - start

    def window(at: np.ndarray) -> np.ndarray:
        return mixed(wide[at], wide[at + WIDTH - 2 * CORE])

    shape = (pick[start] - start << 16 | count).astype(np.uint64)
    content = mixed(mixed(window(start), window(stop - 1)), shape)
    return Runs(text, start - begins[text], count, pick[start] - start, core[pick[start]].view(np.int64), content.view(np.int64))
