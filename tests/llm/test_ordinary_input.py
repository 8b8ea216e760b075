"""Long words, long benchmark items, small languages and related licenses. All texts are made up for the tests."""

import math
import random
import re
import time
from itertools import permutations

import pytest
import sentencepiece

from fundlens.llm import decontaminate, insults, language_id, license_scan, tokenized
from fundlens.llm.sentencepiece_bpe import LONG, PieceModel


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenized.model_bytes())


def test_words_without_spaces_are_encoded_as_the_library_does(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenized.model_bytes())
    r = random.Random(1)
    for letters in ("ab", "aeinst", "a", "0123456789abcdef", "中文的一是é", " a", ".-_="):
        texts = ["".join(r.choices(letters, k=k)) for k in (LONG - 1, LONG, LONG + 1, 3000)]
        assert [i.tolist() for i in model.encode(texts)] == library.encode(texts, add_bos=True, add_eos=True)
    begun = time.process_time()
    model.encode(["".join(r.choices("aeinst", k=160_000))])
    assert time.process_time() - begun < 10


def shares_text(words, item):
    """The definition: a stretch of the document agrees with one of the item in enough places."""
    length = min(decontaminate.OVERLAP, len(item))
    least = math.ceil(length * decontaminate.SIMILARITY)
    return len(item) >= decontaminate.MIN_WORDS and any(
        sum(a == b for a, b in zip(words[i:i + length], item[j:j + length])) >= least
        for i in range(len(words) - length + 1) for j in range(len(item) - length + 1))


def test_decontamination_equals_comparing_everything(spark):
    r = random.Random(4)
    pool = [f"w{i}" for i in range(400)]
    items = [[r.choice(pool) for _ in range(r.choice([4, 5, 8, 12, 13, 20, 60]))] for _ in range(25)]
    texts = []
    for _ in range(60):
        words = [r.choice(pool) for _ in range(r.randint(0, 40))]
        if r.random() < 0.7:
            part = list(r.choice(items))
            part = part[r.randint(0, max(0, len(part) - 13)):][:r.choice([9, 13, 20])]
            for _ in range(r.randint(0, 4)):
                part[r.randrange(len(part))] = "changed"
            words[r.randint(0, len(words)):0] = part
        texts.append(words)
    want = {(d, i) for d, words in enumerate(texts) for i, item in enumerate(items) if shares_text(words, item)}
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    for at_once in (decontaminate.SEEDS_AT_ONCE, 700):
        found = {tuple(p) for p in decontaminate.contaminated(docs, bench, seeds_at_once=at_once).collect()}
        assert found == want and len(want) > 10


def test_a_very_long_benchmark_item(spark):
    item = [f"w{i}" for i in range(50_000)]
    docs = spark.createDataFrame([(1, " ".join(item[40_000:40_020])), (2, "w1 w3 w5 w7 w9 w11 w13 w15")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [tuple(p) for p in decontaminate.contaminated(docs, bench).collect()] == [(1, 7)]


def test_a_small_language_does_not_hide_the_insults_of_others():
    r = random.Random(2)
    words = ["".join(r.choice("abcdefgé") for _ in range(6)) for _ in range(3000)]

    def text(toxic):
        own = r.choices(words, k=120)
        return " ".join(own + ["œufpourri", "œufpourris", "жабанище"] * toxic * 2).encode()

    known = [("fr", toxic, text(toxic)) for toxic in (0, 1) for _ in range(300)]
    alone = insults.telling_beginnings(known)
    assert alone == {"œufpo", "жабан"}
    assert insults.telling_beginnings([*known, ("xx", 0, b"one short clean text")]) == alone
    assert insults.Insults(alone).count("Œufpourri жабы, жабанище idiot".encode()) == 3


@pytest.mark.parametrize("text", ["½ ² ①", "123 !?", "", None, " \n", "_"])
def test_texts_without_a_letter_have_no_language(text):
    assert language_id.predicted_language(text, (("de", b"der die das"), ("en", b"the and of")))[0] == "und"


NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3",
    "lgpl": "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public "
            "License as published by the Free Software Foundation",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-sa": "It is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
}


def test_related_licenses_are_told_apart(spark):
    """Each notice alone, and every pair of notices far apart in one text."""
    between = " ".join(f"word{i}" for i in range(200))
    texts = [((name,), notice) for name, notice in NOTICES.items()]
    texts += [((a, b), f"{NOTICES[a]} {between} {NOTICES[b]}") for a, b in permutations(NOTICES, 2)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    for r in license_scan.scan_licenses(docs).collect():
        names, text = texts[r.doc_id]
        # "General Public License" names the GPL wherever it stands, in the notice of the LGPL too.
        named = {"gpl"} if re.search("General\\s+Public License", text) else set()
        assert {m.label for m in r.matches} == {*names} | named, names
