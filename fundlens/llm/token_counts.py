"""Token counts that follow edits of a text without encoding it anew.

A text is cut into pre-tokens, which BPE never merges across. A segment tree
over them holds lengths and token counts. An edit re-encodes only the pre-tokens
it touches and as many around them as the split pattern can look at, and
corrects the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fundlens.llm.byte_bpe import PATTERN, encoding
from fundlens.llm.common import id_and_text, map_texts

SPLIT = regex.compile(PATTERN)
LOOK_AHEAD = 2  # characters behind a pre-token that can change where it ends
CACHED = 1_000_000
# Personal data and secrets, with what stands in for them; each has a digit or an at sign.
HINT = re.compile(r"[@0-9]")
PRIVATE = re.compile(r"(?P<email>[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8})|(?P<ip>\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b)"
                     r"|(?P<number>\b[0-9]{12,19}\b)|(?P<key>\b(?=[a-f]*[0-9])[0-9a-f]{32,128}\b)")

Edit = tuple[int, int, str]


class TokenCounter:
    """Tokens of single pre-tokens, remembered."""

    def __init__(self, encode: Callable[[str], Sequence[int]]):
        self.encode, self.known = encode, {}

    def counts(self, pieces: list[str]) -> list[int]:
        if len(self.known) > CACHED:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            self.known[piece] = len(self.encode(piece))
        return [*map(self.known.__getitem__, pieces)]


class CountedText:
    """A text with the token counts of its pre-tokens in a segment tree."""

    def __init__(self, text: str, counter: TokenCounter):
        self.counter = counter
        self.pieces: list[str] = SPLIT.findall(text)
        counts = counter.counts(self.pieces)
        self.total, self.recounted = sum(counts), 0
        self._leaves = counts
        self._tokens: list[int] = []

    def _grow(self) -> None:
        self.size = 1 << max(len(self.pieces) - 1, 0).bit_length()
        rest = [0] * (self.size - len(self.pieces))
        self._tokens = [0] * self.size + self._leaves + rest
        self._chars = [0] * self.size + [*map(len, self.pieces)] + rest
        for at in range(self.size - 1, 0, -1):
            self._tokens[at] = self._tokens[2 * at] + self._tokens[2 * at + 1]
            self._chars[at] = self._chars[2 * at] + self._chars[2 * at + 1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it begins; the last leaf for the end of the text."""
        at, begin = 1, 0
        while at < self.size:
            at *= 2
            if place - begin >= self._chars[at] and self._chars[at + 1]:
                begin += self._chars[at]
                at += 1
        return at - self.size, begin

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.pieces[leaf] = text
        at = leaf + self.size
        chars, more = len(text) - self._chars[at], tokens - self._tokens[at]
        while at and (chars or more):
            self._chars[at] += chars
            self._tokens[at] += more
            at >>= 1

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        if not self.pieces:
            self.pieces, self._leaves = [""], [0]
        if not self._tokens:
            self._grow()
        first, begin = self._leaf(start)
        while first and begin + LOOK_AHEAD > start - LOOK_AHEAD:
            first -= 1
            begin -= len(self.pieces[first])
        last, upto = first, begin
        bounds: dict[int, int] = {}  # where leaves end behind the edit, in the new text
        shift = len(new) - (end - start)
        wanted = end + 16
        while True:
            while last < len(self.pieces) and upto < wanted:
                upto += len(self.pieces[last])
                last += 1
                if upto >= end:
                    bounds[upto + shift - begin] = last
            old = "".join(self.pieces[first:last])
            text = old[:start - begin] + new + old[end - begin:]
            found, place, complete = [], 0, last == len(self.pieces)
            for piece in SPLIT.findall(text):
                found.append(piece)
                place += len(piece)
                if place in bounds and place + LOOK_AHEAD <= len(text):
                    last, complete = bounds[place], True
                    break
            if complete:
                break
            wanted = upto + 2 * (upto - begin) + 1
        self.recounted += len(found)
        self._set(first, "".join(found), sum(self.counter.counts(found)))
        for leaf in range(first + 1, last):
            self._set(leaf, "", 0)
        self.total = self._tokens[1]


def private_parts(text: str) -> list[Edit]:
    """Edits that put a placeholder in the place of addresses, keys and long numbers."""
    if not HINT.search(text):
        return []
    return [(m.start(), m.end(), f"[{m.lastgroup}]") for m in PRIVATE.finditer(text)]


def counts_after_edits(docs: DataFrame, ranks: bytes,
                       edits: Callable[[str], list[Edit]] = private_parts) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_after`` and ``n_recounted`` (pre-tokens encoded for edits).

    ``edits`` returns edits of one text that do not overlap, in order. A null
    text counts as empty.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        own = encoding(shipped.value)
        counter = _COUNTERS.setdefault(id(own), TokenCounter(own.encode_ordinary))
        rows = []
        for text in batch.column("text").to_pylist():
            counted = CountedText(text or "", counter)
            before, changes = counted.total, edits(text or "")
            for start, end, new in reversed(changes):  # from the end, so that earlier places stay valid
                counted.replace(start, end, new)
            rows.append((before, len(changes), counted.total, counted.recounted))
        names = ("n_tokens", "n_edits", "n_tokens_after", "n_recounted")
        return {"doc_id": batch.column("doc_id"), **{n: [r[i] for r in rows] for i, n in enumerate(names)}}

    return map_texts(id_and_text(docs), "doc_id long, n_tokens long, n_edits long, n_tokens_after long, n_recounted long",
                     run)


_COUNTERS: dict[int, TokenCounter] = {}
