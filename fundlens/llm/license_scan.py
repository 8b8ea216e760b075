"""License texts in documents, by an exact set-similarity join.

A text is cut into overlapping blocks of words. A block matches a template if it
holds at least the template's threshold of its distinct words. Words are ordered
by how often the whole corpus has them, rarest first. A template of n words that
must share m of them with a block shares one of its first n - m + 1 with it, so
blocks and templates are joined on those few rare words only; the length of the
block and the place of the word in both orders rule out most pairs before their
words are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import id_and_text, stored, text_chunks, texts_as_bytes

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
THRESHOLD = 0.8


@dataclass(frozen=True)
class Template:
    """Words that tell a license. A phrase must stand in the text as it is.

    Related licenses differ in single words: near the text, those of ``needs``
    must stand and those of ``bars`` must not.
    """

    label: str
    text: str
    phrase: bool = False
    needs: tuple[str, ...] = ()
    bars: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return [w.decode() for w in WORD.findall(self.text.lower().encode())]


PHRASES = (
    Template("mit", "MIT License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("gpl", "General Public License", phrase=True),
)
# Characteristic sentences of common licenses.
TEMPLATES = PHRASES + (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                       "with the License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation"),
    Template("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software "
                     "Foundation", needs=("lesser",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             needs=("mozilla",)),
    Template("cc-by", "CC BY 4.0", phrase=True),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License",
             needs=("attribution",), bars=("noncommercial", "sharealike", "noderivatives")),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution NonCommercial 4.0 International License",
             needs=("noncommercial",), bars=("sharealike", "noderivatives")),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike 4.0 International License",
             needs=("sharealike",), bars=("noncommercial",)),
    Template("cc-by-nc-sa", "licensed under a Creative Commons Attribution NonCommercial ShareAlike 4.0 International License",
             needs=("noncommercial", "sharealike")),
    Template("cc-by-nc-sa", "CC BY-NC-SA 4.0", phrase=True),
    Template("cc-by-nc", "CC BY-NC 4.0", phrase=True),
    Template("cc-by-sa", "CC BY-SA 4.0", phrase=True),
)


def word_ranks(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """The vocabulary's words numbered from the rarest to the most frequent in all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in text_chunks(batches):
            for text in texts_as_bytes(batch):
                counts.update(filter(vocabulary.__contains__, WORD.findall((text or b"").lower())))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                         ["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    found = {bytes(word): n for word, n in rows}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (found.get(w, 0), w)))}


def _needed(template: Template, threshold: float) -> tuple[int, int]:
    """Distinct words of a template and how many of them a block must hold."""
    n = len(set(template.words))
    return n, n if template.phrase else math.ceil(n * threshold)


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licenses of every document row.

    Returns ``doc_id``, ``n_words``, ``matches`` (label, whether a phrase, share
    of the template's words found, first word of the block) and ``places`` (label
    and first word of every place where a phrase stands). Null and empty texts
    have no words and match nothing. The templates are a fixed list; documents
    may be of any number and length.
    """
    texts = id_and_text(docs)
    ranks = word_ranks(texts, frozenset(w.encode() for t in templates for w in t.words))
    reach = max(len(t.words) for t in templates)
    prefixes, rows = set(), []
    for number, t in enumerate(templates):
        size, needed = _needed(t, threshold)
        ordered = sorted({ranks[w.encode()] for w in t.words})
        for at, rank in enumerate(ordered[:size - needed + 1]):
            rows.append((rank, number, t.label, t.phrase, t.words, ordered, at, size, needed,
                         list(t.needs), list(t.bars)))
            prefixes.add(rank)
    index = docs.sparkSession.createDataFrame(
        rows, "token int, template int, label string, phrase boolean, phrase_words array<string>, "
              "template_tokens array<int>, template_at int, size int, needed int, needs array<string>, bars array<string>")
    rare = frozenset(w for w, rank in ranks.items() if rank in prefixes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.struct([("start", pa.int64()), ("words", pa.list_(pa.string())), ("tokens", pa.list_(pa.int32()))])
        for batch in text_chunks(batches):
            sizes, blocks = [], []
            for text in texts_as_bytes(batch):
                words = WORD.findall((text or b"").lower())
                sizes.append(len(words))
                own = []
                if not rare.isdisjoint(words):
                    for start in range(0, len(words), reach):
                        part = words[start:start + 2 * reach]
                        if not rare.isdisjoint(part):
                            own.append({"start": start, "words": [w.decode("utf-8", "replace") for w in part],
                                        "tokens": sorted({ranks[w] for w in part if w in ranks})})
                blocks.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(blocks, pa.list_(block))],
                ["doc_id", "n_words", "blocks"])

    scanned = stored(texts.mapInArrow(
        run, "doc_id long, n_words long, blocks array<struct<start:long,words:array<string>,tokens:array<int>>>")
        .withColumn("row", F.monotonically_increasing_id()), "license-blocks")
    tokens = scanned.select("row", F.explode("blocks").alias("b")).select(
        "row", "b.start", "b.words", "b.tokens", F.posexplode("b.tokens").alias("at", "token"))
    # What the two can still share from this word on, and the words before it that may be shared.
    possible = F.least(F.size("tokens") - F.col("at"), F.col("size") - F.col("template_at")) + F.least("at", "template_at")
    pairs = tokens.join(index, "token").where((F.size("tokens") >= F.col("needed")) & (possible >= F.col("needed")))
    shared = F.size(F.array_intersect("tokens", "template_tokens"))
    starts = F.filter(F.sequence(F.lit(0), F.least(F.lit(reach), F.size("words")) - 1), lambda i: F.slice(
        "words", i + 1, F.size("phrase_words")) == F.col("phrase_words"))
    told_apart = (F.size(F.array_except("needs", "words")) == 0) & ~F.arrays_overlap("bars", "words")
    matched = pairs.where((shared >= F.col("needed")) & told_apart).select(
        "row", "start", "template", "label", "phrase", (shared / F.col("size")).alias("share"),
        F.when(F.col("phrase"), F.transform(starts, lambda i: i + F.col("start"))).alias("starts")).where(
        "NOT phrase OR size(starts) > 0").distinct()
    found = matched.groupBy("row").agg(
        F.collect_set(F.struct("label", "phrase", "share", "start")).alias("matches"),
        F.flatten(F.collect_list(F.when(F.col("phrase"), F.transform(
            "starts", lambda i: F.struct(F.col("label").alias("label"), i.alias("at")))))).alias("places"))
    return scanned.select("row", "doc_id", "n_words").join(found, "row", "left").drop("row")
