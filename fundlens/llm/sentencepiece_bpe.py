"""Byte-pair encoding of whole texts with a SentencePiece model, in vectorised rounds.

Texts are cut into words (merges never cross the start of a run of spaces), and
all words not met before are encoded together. Their characters lie in one flat
array. Each round finds the best pair of every word with a segmented minimum,
merges it in all words at once and compacts the array, until no pair remains.

A round passes over all symbols of the words still open, and long words need many
rounds. Words of more than ``LONG`` characters, such as texts without spaces, are
therefore merged on their own, pair by pair from a heap.
"""

from __future__ import annotations

import heapq
import re

import numpy as np

SPACE = "▁"
NONE = np.iinfo(np.int64).max
LONG = 128
# Words kept between batches of one Python worker.
MAX_WORDS = 300_000


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PieceModel:
    """The vocabulary of a SentencePiece BPE model (identity normaliser, byte fallback) as arrays."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, train = proto.normalizer_spec, proto.trainer_spec
        if (train.model_type != 2 or not train.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError("only BPE models with byte fallback and no text normalisation are supported")
        kinds = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in kinds):
            raise ValueError("a piece of this model reaches over the start of a word")
        self.bos = next(i for i, p in enumerate(proto.pieces) if p.piece == "<s>")
        self.eos = next(i for i, p in enumerate(proto.pieces) if p.piece == "</s>")
        bytes_at = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 6}
        self.byte_ids = np.array([bytes_at[f"<0x{b:02X}>"] for b in range(256)], np.int64)

        # Characters that occur only inside longer pieces get symbols behind the vocabulary.
        symbols = dict(kinds)
        for piece in kinds:
            for c in piece:
                symbols.setdefault(c, len(proto.pieces) + len(symbols))
        self.n_pieces = len(proto.pieces)
        self.shift = 1 + max(symbols.values()).bit_length()
        self.unknown = (1 << self.shift) - 1
        self.chars = np.full(0x110000, self.unknown, np.int64)
        for piece, at in symbols.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = at

        scores = np.array([proto.pieces[i].score for i in kinds.values()], np.float64)
        order = np.unique(-scores, return_inverse=True)[1]
        rank = dict(zip(kinds, order.tolist(), strict=True))
        pairs, alone = {}, dict.fromkeys(kinds, True)
        for piece, at in kinds.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    pairs[symbols[left] << self.shift | symbols[right]] = (rank[piece], at)
                    for part in (left, right):
                        if part in rank and rank[piece] <= rank[part]:
                            alone[part] = False
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()] + [NONE], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()] + [0], np.int64)
        # A merge may be made at all its places in a word at once if no better pair can arise from it.
        self.everywhere = np.zeros(self.n_pieces, bool)
        self.everywhere[[kinds[p] for p, free in alone.items() if free]] = True

        text_of = [p.piece.replace(SPACE, " ").encode() if p.type == 1 else b"" for p in proto.pieces]
        for b, at in enumerate(self.byte_ids.tolist()):
            text_of[at] = bytes([b])
        text_of[0] = train.unk_surface.encode()
        self.piece_lengths = np.array([len(t) for t in text_of], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(text_of), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.pool: list[np.ndarray] = []
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the merge table, or the last entry (no merge)."""
        wanted = left << self.shift | right
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == wanted, at, len(self.keys)) if len(self.keys) else at

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in one array, and how many each word has."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        symbol = self.chars[points]
        char = np.arange(len(symbol))  # where a symbol begins, which also keeps words in order at the end
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        long = np.flatnonzero(lengths > LONG)
        if len(long):
            ends = np.cumsum(lengths)
            for i in long.tolist():
                start = int(ends[i] - lengths[i])
                at, left = self._merge_long(symbol[start:ends[i]])
                done.append((at + start, left, np.full(len(at), i)))
            short = np.repeat(lengths <= LONG, lengths)
            char, symbol, word = char[short], symbol[short], word[short]
        pair = np.full(len(symbol), len(self.keys), np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        pair[inner] = self._look_up(symbol[inner], symbol[inner + 1])
        while len(symbol):
            rank = self.ranks[pair]
            begins = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank, begins)
            sizes = np.diff(np.append(begins, len(word)))
            open_ = np.repeat(best != NONE, sizes)
            if not open_.all():
                done.append((char[~open_], symbol[~open_], word[~open_]))
                char, symbol, word, pair, rank = (a[open_] for a in (char, symbol, word, pair, rank))
                if not len(symbol):
                    break
                keep = best != NONE
                best, sizes = best[keep], sizes[keep]
            hit = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of places that overlap, every second one counts, from the left; some merges only at their first place.
            fresh = np.concatenate(([True], (hit[1:] != hit[:-1] + 1) | (word[hit[1:]] != word[hit[:-1]])))
            chain = np.arange(len(hit)) - np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            first = np.concatenate(([True], word[hit[1:]] != word[hit[:-1]]))
            hit = hit[first | ((chain % 2 == 0) & self.everywhere[self.merged[pair[hit]]])]
            symbol[hit] = self.merged[pair[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            moved = np.cumsum(keep) - 1
            char, symbol, word, pair = char[keep], symbol[keep], word[keep], pair[keep]
            hit = moved[hit]
            changed = np.concatenate((hit, hit[hit > 0] - 1))
            last = changed == len(word) - 1
            after = np.where(last, changed, changed + 1)
            inside = ~last & (word[changed] == word[after])
            found = self._look_up(symbol[changed], symbol[after])
            pair[changed] = np.where(inside, found, len(self.keys))
        if not done:
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        char, symbol, word = (np.concatenate(part) for part in zip(*done, strict=True))
        order = np.argsort(char)
        return self._with_bytes(points, char[order], symbol[order], word[order], len(words))

    def _merge_long(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places and symbols that are left of one word; each merge looks at its neighbours only."""
        shift, pairs = self.shift, self.pairs
        ranks = self.ranks[self._look_up(symbols[:-1], symbols[1:])]
        first = np.flatnonzero(ranks != NONE)
        keys = symbols[first] << shift | symbols[first + 1]
        heap = list(zip(ranks[first].tolist(), first.tolist(), keys.tolist()))
        heapq.heapify(heap)
        held = symbols.tolist()
        after, before = list(range(1, len(held) + 1)), list(range(-1, len(held) - 1))
        while heap:
            _, left, key = heapq.heappop(heap)
            right = after[left]
            if held[left] < 0 or right == len(held) or held[left] << shift | held[right] != key:
                continue  # one of the two has been merged since
            held[left], held[right] = pairs[key][1], -1
            after[left] = right = after[right]
            if right < len(held):
                before[right] = left
            for a, b in ((before[left], left), (left, right)):
                if a >= 0 and b < len(held):
                    key = held[a] << shift | held[b]
                    if key in pairs:
                        heapq.heappush(heap, (pairs[key][0], a, key))
        left = np.array(held, np.int64)
        at = np.flatnonzero(left >= 0)
        return at, left[at]

    def _with_bytes(self, points, char, symbol, word, n_words):
        """Replace characters without a piece by the pieces of their bytes."""
        odd = np.flatnonzero(symbol >= self.n_pieces)
        counts = np.ones(len(symbol), np.int64)
        if len(odd):
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in points[char[odd]].tolist()]
            counts[odd] = [len(s) for s in spelled]
            ids = np.repeat(symbol, counts)
            places = gather((np.cumsum(counts) - counts)[odd], counts[odd])
            ids[places] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
            word = np.repeat(word, counts)
            symbol = ids
        return symbol.astype(np.uint32), np.bincount(word, minlength=n_words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with begin and end ids."""
        words: list[str] = []
        counts = []
        for text in texts:
            before = len(words)
            if text:
                text = text.replace(SPACE, " ")
                if "  " in text or text[0] == " " or text[-1] == " ":
                    words += [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
                else:
                    words += text.split(" ")
            counts.append(len(words) - before)
        if len(self.slots) > MAX_WORDS:
            self._forget()
        new = list(set(words).difference(self.slots))
        if new:
            ids, lengths = self.encode_words([SPACE + w.replace(" ", SPACE) for w in new])
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new)), strict=True))
            self.starts = np.concatenate((self.starts, len(self.flat) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.flat = np.concatenate((self.flat, ids))
        slots = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))
        lengths = self.lengths[slots]
        ids = self.flat[gather(self.starts[slots], lengths)]
        cuts = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        ends = (np.array([self.bos], np.uint32), np.array([self.eos], np.uint32))
        return [np.concatenate((ends[0], ids[a:b], ends[1])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of one id sequence in UTF-8: pieces joined, without the space put before the text."""
        at = ids[(ids != self.bos) & (ids != self.eos)].astype(np.int64)
        joined = self.piece_bytes[gather(self.piece_starts[at], self.piece_lengths[at])].tobytes()
        return joined[1:] if joined[:1] == b" " else joined
