"""Quality rules as a short-circuit cascade.

A document is rejected as soon as one rule fails. How long a rule takes and how
many documents it rejects are measured on a small sample first; the rules then
run in the order of rejections per second, so that cheap and selective rules
spare the expensive ones most of the documents. The order changes the running
time only, never a verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import id_and_text, map_texts, text_chunks, texts_as_bytes
from fundlens.llm.insults import Insults, learned_insults

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not begin a character
WINDOW = 5
SAMPLE_FRACTION, SAMPLE_ROWS = 0.05, 2000


def repeated_words(words: Sequence[bytes], window: int = WINDOW) -> int:
    """How many words lie in a ``window``-word run that the text holds at least twice."""
    n = len(words)
    if n <= window:
        return 0
    first: dict[bytes, int] = {}
    codes = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)
    runs, width = codes, 1
    while width < window:  # join neighbouring runs and number the results, so that a code stays below n
        step = min(width, window - width)
        runs = runs[:len(runs) - step] * n + runs[step:]
        width += step
        if width < window:
            runs = np.unique(runs, return_inverse=True)[1]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


class Measures:
    """Counts of one text, each made when a rule first asks for it."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, SPACES + CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.text.split(b"\n") if line and not line.isspace())

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 10),
    Rule("repeated_runs", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
)
OTHER_RULES = (
    # Symbols that stand alone count as words too, so bars of links have at most one symbol for two words.
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("duplicate_lines", lambda m: 10 * m.n_dup_lines > 3 * m.n_lines),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
)


def rules_with(insults: Insults) -> tuple[Rule, ...]:
    """All rules; ``insults`` says which words are insults and how many are too many."""
    return BASE_RULES + OTHER_RULES + (Rule("insults", lambda m: insults.too_many(m.text, m.n_words)),)


RULES = rules_with(Insults())  # English only


def learned_rules(docs: DataFrame, labels: DataFrame) -> tuple[Rule, ...]:
    """All rules, with insults of every language learned from the labelled documents among ``docs``."""
    return rules_with(learned_insults(docs, labels))


def measure_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> dict[str, tuple[float, int]]:
    """Seconds and rejections of each rule on a sample of at most ``SAMPLE_ROWS`` documents."""

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        texts = texts_as_bytes(batch)
        spent, rejected = [], []
        for rule in rules:
            start = time.perf_counter()
            rejected.append(sum(bool(rule.rejects(Measures(t))) for t in texts))
            spent.append(time.perf_counter() - start)
        return {"rule": [r.name for r in rules], "seconds": spent, "rejected": rejected}

    sample = id_and_text(docs).sample(SAMPLE_FRACTION, 7).limit(SAMPLE_ROWS)
    found: dict[str, tuple[float, int]] = {}
    for name, seconds, rejected in map_texts(sample, "rule string, seconds double, rejected long", run).collect():
        before = found.get(name, (0.0, 0))
        found[name] = (before[0] + seconds, before[1] + rejected)
    return found


def ordered_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second on the sample, best first; without a sample as they are given."""
    found = measure_rules(docs, rules)
    gain = {name: (rejected + 0.5) / max(seconds, 1e-9) for name, (seconds, rejected) in found.items()}
    return sorted(rules, key=lambda r: -gain.get(r.name, 0.0))


def quality_verdicts(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ()) -> DataFrame:
    """One row per document row: ``doc_id``, ``kept`` and the ``measures`` asked for.

    A null or blank text has no words and is rejected. Repeated rows each get
    their own verdict; an empty table gives an empty result. Without
    ``measures`` a rejected document costs only the rules up to the one it
    fails; measures asked for are counted for every document.
    """
    cascade = ordered_rules(docs, rules)

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        made: dict[str, list] = {"kept": [], **{m: [] for m in measures}}
        for text in texts_as_bytes(batch):
            own = Measures(text)
            made["kept"].append(not any(rule.rejects(own) for rule in cascade))
            for m in measures:
                made[m].append(getattr(own, m))
        return {"doc_id": batch.column("doc_id"), **made}

    schema = "doc_id long, kept boolean" + "".join(f", {m} long" for m in measures)
    return map_texts(id_and_text(docs), schema, run)


def good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns; the text never leaves its task."""
    cascade = ordered_rules(docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text")), rules)
    schema = docs.schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text_col):
            kept = [not any(rule.rejects(own) for rule in cascade)
                    for own in map(Measures, texts_as_bytes(batch, text_col))]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, schema)
