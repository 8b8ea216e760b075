"""Corpus operators against plain single-machine versions. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from fundlens.llm import (
    byte_bpe,
    decontaminate,
    jobs,
    language_id,
    license_scan,
    packing,
    quality_rules,
    repeats,
    simhash,
    spelling,
    suffix_tree,
    suffix_tree_lm,
    token_counts,
    tokenized,
)
from fundlens.llm.common import stored
from fundlens.session import shared_dir

ODD = [None, "", " \n\t", "a", "ü" * 300, "x" * 50_000, "same text twice", "same text twice"]


def texts_of(seed: int, n: int = 120) -> list[str | None]:
    """Random texts that share edited passages, and odd ones."""
    r = random.Random(seed)
    def word():
        return "".join(r.choice("abcé") for _ in range(r.randint(1, 7)))

    base = [" ".join(word() for _ in range(300)) for _ in range(4)]
    found = []
    for _ in range(n):
        words = r.choice(base).split()[r.randint(0, 200):][:r.randint(1, 250)]
        for _ in range(r.randint(0, 2)):
            words[r.randrange(len(words))] = word()
        found.append(" ".join(words) + r.choice(["", "\nA last line.", " " + word() * 9]))
    return found + ODD


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts_of(5)))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "b", 1, "w") for i, t in rows],
                                 "doc_id long, text string, blocks string, key int, row string").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_strings(docs, rows, empty):
    width, places = 200, Counter()
    data = {i: (t or "").encode() for i, t in rows}
    for b in data.values():
        places.update(b[i:i + width] for i in range(len(b) - width + 1))
    want = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for at in range(len(b) - width + 1):
            if places[b[at:at + width]] > 1:
                gone[at:at + width] = True
        left = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        spans = int(np.count_nonzero(gone[:-1] & ~np.concatenate(([False], gone[:-2])))) if b else 0
        want[i] = (len(b), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeats.repeat_digests(docs).collect()} == want
    assert repeats.repeat_digests(empty).count() == 0
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)


def test_crowded_anchors_give_the_same_windows(docs):
    keyed = docs.select(docs.doc_id.alias("key"), "text")

    def places(found):
        return {(r.key, at) for r in found.collect() for at in range(r.start, r.start + r["count"])}

    assert places(repeats.repeated_windows(keyed)) == places(repeats.repeated_windows(keyed, crowded=2))


def test_near_duplicates(docs, rows, empty):
    prints = np.array([simhash.fingerprint(t and t.encode(), 4) for _, t in rows], np.uint64)
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if np.bitwise_count(prints[a] ^ prints[b]) <= 4 and root[a] != root[b]:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(root))
    kept = simhash.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_one_of_repeated_rows_stays(spark):
    """Made-up documents; one was loaded three times and is longer than a passage that counts as repeated."""
    r = random.Random(9)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(80)) for _ in range(3)]
    rows = [(0, texts[0], "a"), *[(1, texts[1], "b")] * 3, (None, texts[2], "c"), (None, texts[2], "c")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[1], *rows[4:]])
    assert {r.doc_id: r.text for r in repeats.without_repeats(kept.where("doc_id >= 0")).collect()} == dict(enumerate(texts[:2]))


def test_pipeline_keeps_the_text_of_a_repeated_row(spark, tmp_path):
    """Made-up documents, one of them loaded twice."""
    r = random.Random(10)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(80)) for _ in range(3)]
    docs = spark.createDataFrame([(i, texts[i], "en") for i in (0, 1, 1, 2)], "doc_id long, text string, lang string")
    docs.limit(0).selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.limit(0).select(docs.doc_id.alias("item_id"), "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.decoded) for r in found) == [*enumerate(texts)]


def test_links_are_found_in_every_bit():
    r = random.Random(1)
    for _ in range(300):
        one = r.getrandbits(64)
        two = one ^ sum(1 << b for b in r.sample(range(64), 4))
        found = [(at, key, home) for part in simhash.anchors_of(np.array([one, two], np.uint64), 4)
                 for at, key, home in zip(*part, strict=True)]
        homes = {key for at, key, home in found if at == 0 and home}
        assert homes & {key for at, key, _ in found if at == 1}


def test_crowded_anchors_lose_no_link(spark, monkeypatch):
    """Made-up fingerprints that crowd a few anchors, dealt into shares of a few rows."""
    monkeypatch.setattr(simhash, "HOMES_AT_ONCE", 3)
    monkeypatch.setattr(simhash, "VISITORS_AT_ONCE", 7)
    r = random.Random(4)
    centres = [r.getrandbits(63) for _ in range(3)]
    prints = sorted({c ^ sum(1 << b for b in r.sample(range(63), r.randint(0, 5))) for c in centres for _ in range(60)})
    visits = simhash._at_anchors(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    cells = defaultdict(lambda: ([], []))
    for x in simhash.deal(visits).collect():
        cells[x.anchor, x.share][0].append(x.fingerprint)
        if x.home:
            cells[x.anchor, x.share][1].append(x.fingerprint)
    met = {frozenset((a, b)) for every, homes in cells.values() for a in homes for b in every}
    assert all(frozenset(p) in met for p in combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 4)
    assert max(len(every) for every, _ in cells.values()) < 40 < len(prints)


def test_sentencepiece_equals_the_library(docs, rows, empty):
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenized.model_bytes())
    found = {r.doc_id: r for r in tokenized.encode_documents(docs, tokenized.model_bytes()).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (found[i].ids, found[i].decoded) == (ids, library.decode(ids))
    assert tokenized.encode_documents(empty, tokenized.model_bytes()).count() == 0
    r, pieces = random.Random(3), tokenized.PieceModel(tokenized.model_bytes())
    odd = ["".join(r.choice("  aab▁\n\0é漢😀<s>the") for _ in range(r.randint(0, 50))) for _ in range(3000)]
    assert [i.tolist() for i in pieces.encode(odd)] == library.encode(odd, add_bos=True, add_eos=True)


def test_quality_measures_and_cascade(docs, rows, empty):
    r = random.Random(4)
    for _ in range(300):
        words = [r.choice([b"a", b"b", b"c"]) for _ in range(r.randint(0, 60))]
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        want = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert quality_rules.repeated_words(words) == len(want)
    good = {i for i, t in rows if not any(rule.rejects(quality_rules.Measures(t and t.encode()))
                                          for rule in quality_rules.RULES)}
    assert {v.doc_id for v in quality_rules.quality_verdicts(docs).where("kept").collect()} == good
    assert {v.doc_id for v in quality_rules.good_documents(docs).collect()} == good
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_bars_of_links_are_rejected():
    """Made-up texts; the symbols between links are words of their own."""
    links = [b"link%d" % i for i in range(40)]
    symbols = next(rule for rule in quality_rules.RULES if rule.name == "symbols")
    assert symbols.rejects(quality_rules.Measures(b" | ".join(links)))
    assert not symbols.rejects(quality_rules.Measures(b" ".join(links) + b" R&D costs $5"))


def test_insults_of_every_language_are_learned(spark):
    """Made-up texts; in the toxic ones a few words begin with a made-up insult of their language."""
    r, rows = random.Random(11), []
    for i in range(400):
        lang, toxic = ("fr", "de")[i % 2], i % 8 < 2
        words = [lang + "".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(r.choice([40, 400]))]
        for at in r.sample(range(len(words)), max(2, len(words) // 50) if toxic else 0):
            words[at] = {"fr": "zéro", "de": "quax"}[lang] + r.choice("abcdefgh")
        rows.append((i, " ".join(words), lang, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    taught = docs.where("doc_id < 300").select("doc_id", "toxic")
    insults = quality_rules.learned_insults(docs.drop("toxic"), taught)
    for _, text, _, toxic in rows[300:]:
        assert insults.too_many(text.encode(), len(text.split())) == bool(toxic)
    listed = quality_rules.Insults()
    assert listed.too_many(b"what an idiot and a moron", 6)
    assert listed.too_many(b"clown " * 10 + b"word " * 1110, 1120) and not listed.too_many(b"the clown came", 3)


def test_decontamination_tolerates_changed_words(spark, docs, empty):
    item = [f"word{i}" for i in range(20)]
    changed = item[:3] + ["x"] + item[4:9] + ["y"] + item[10:]
    texts = [" ".join(["start", *item, "end"]), " ".join(changed), " ".join(item[:6] + ["z"] * 9), None, ""]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), bench)
    assert {tuple(r) for r in found.collect()} == {(0, 1), (1, 1)}
    assert decontaminate.without_benchmark(docs, bench).count() == docs.count()
    assert decontaminate.contaminated(empty, bench).count() == 0
    few = decontaminate.contaminated(spark.createDataFrame([(0, texts[0])], "doc_id long, text string"), bench,
                                     seeds_at_once=10)
    assert few.count() == 1


def test_every_accepted_change_leaves_a_seed():
    for length in range(decontaminate.MIN_WORDS, 2 * decontaminate.OVERLAP):
        masks = decontaminate.SHORT_MASKS if length < decontaminate.OVERLAP else decontaminate.MASKS
        compared = min(length, decontaminate.OVERLAP)
        seeds = [{at + o for o in m} for m in masks for at in range(compared - m[-1])]
        for changed in combinations(range(compared), compared - math.ceil(compared * decontaminate.SIMILARITY)):
            assert any(seed.isdisjoint(changed) for seed in seeds)


def test_short_items_are_found_with_changed_words(spark):
    """Made-up questions of few words and the places of their changed words."""
    changes = {5: [2], 7: [2], 11: [4, 6], 4: []}
    items = [(n, [f"q{n}w{i}" for i in range(n)]) for n in changes]
    texts = [(n, " ".join(["before", *("x" if i in changes[n] else w for i, w in enumerate(words)), "after"]))
             for n, words in items]
    found = decontaminate.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(
        [(n, " ".join(words)) for n, words in items], "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(5, 5), (7, 7), (11, 11)}


def test_language_model_base_and_order(docs, rows, empty):
    train = docs.where("doc_id % 3 > 0")
    counts = Counter()
    for i, t in rows:
        if i % 3:
            counts.update([*(t or "").encode().lower().split(), b""])
    n, v = sum(counts.values()), len(counts)
    for r in suffix_tree_lm.score_documents(docs, train).collect():
        tokens = [*(dict(rows)[r.doc_id] or "").encode().lower().split(), b""]
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert suffix_tree_lm.score_documents(empty, train).count() == 0
    untaught = suffix_tree_lm.score_documents(docs, empty).collect()
    assert len(untaught) == len(rows) and all(r.n_known == 0 and r.base_score == 0 and r.score < 0 for r in untaught)


def plain_log10(texts: list[str], scored: list[str]) -> list[float]:
    """Log-probabilities of texts of known words, context by context, from plain counters."""
    grams = [Counter(), Counter(), Counter()]
    for t in texts:
        w = ["", *t.split(), ""]
        for length in (1, 2, 3):
            grams[length - 1].update(tuple(w[i:i + length]) for i in range(length == 1, len(w) - length + 1))
    n, once, twice = sum(grams[0].values()), *(sum(c == k for c in grams[0].values()) for k in (1, 2))
    off = min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)

    def ratio(gram):
        return grams[len(gram) - 1][gram] / (grams[len(gram) - 2][gram[:-1]] if len(gram) > 1 else n)

    def chance(gram):
        if len(gram) == 1:
            return (grams[0][gram] - off) / n
        context = gram[:-1]
        after = {g: c for g, c in grams[len(gram) - 1].items() if g[:-1] == context and c >= 2}
        if sum(ratio(g) * math.log(ratio(g) / ratio(g[1:])) for g in after) < suffix_tree.MIN_DIVERGENCE:
            return chance(gram[1:])
        total = grams[len(gram) - 2][context]
        own = {g: (c - suffix_tree.DISCOUNT) / total for g, c in after.items()}
        return own.get(gram, 0) + (1 - sum(own.values())) * chance(gram[1:])

    found = []
    for t in scored:
        w = ["", *t.split(), ""]
        found.append(sum(math.log10(chance(tuple(w[max(i - 2, 0):i + 1]))) for i in range(1, len(w))))
    return found


def test_tokens_are_parted_at_ascii_blanks():
    texts = ["", None, " a B\x1fÉ   x", "  ", "\n", "A", "a ", "  q\x0b\x85", None, " z \t", "\u00a0 Z"]
    want = [w for t in texts for w in (*(t or "").encode().lower().split(), b"")]
    for kind in (pa.string(), pa.large_string()):
        names, found = suffix_tree_lm.tokens_of(pa.array(texts, kind))
        assert [names[i] for i in found] == want and len(set(names)) == len(names)


def test_only_weights_of_contexts_stay_stored(spark, docs, monkeypatch):
    """What the weights are made from is gone before texts are scored."""
    kept = []

    def watched(df, purpose):
        kept.append(purpose)
        return stored(df, purpose)

    monkeypatch.setattr(suffix_tree_lm, "stored", watched)
    monkeypatch.setattr(suffix_tree_lm, "spelled", lambda words, known: words.withColumn("spelling", F.lit(-1.0)))
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    suffix_tree_lm.score_documents(docs, docs)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before}
    assert "context-weights" in kept and not left & {"word-grams", "contexts", "grams"}


def test_texts_are_looked_up_in_turns(spark, docs, monkeypatch):
    """Only a part of all texts has its words on disk at a time, and each text is looked up once."""
    turns = []

    def watched(df, purpose):
        found = stored(df, purpose)
        if purpose == "weights-in-context":
            turns.append({r.row for r in found.select("row").collect()})
        return found

    monkeypatch.setattr(suffix_tree_lm, "stored", watched)
    suffix_tree_lm.score_documents(docs, docs)
    assert len(turns) > 2 and len(set().union(*turns)) == sum(map(len, turns)) == docs.distinct().count()


def test_spelling_equals_plain_counting(spark):
    """Made-up words; each byte is foretold by the longest context that tells more than the next shorter one."""
    r = random.Random(4)
    known = sorted({"".join(r.choice("aab" if i % 2 else "bcd") for i in range(r.randint(1, 9))) for _ in range(400)})
    grams = Counter()
    for w in known:
        w = "\t" * spelling.DEPTH + w + " "
        grams.update(w[i - n + 1:i + 1] for i in range(spelling.DEPTH, len(w)) for n in range(1, spelling.DEPTH + 2))
    events = sum(n for g, n in grams.items() if len(g) == 1) + 256

    def following(context):
        return {context + b: grams[context + b] for b in "abcd " if grams[context + b]}

    def ratio(gram):
        return grams[gram] / (sum(following(gram[:-1]).values()) if len(gram) > 1 else events)

    def chance(gram):
        if len(gram) == 1:
            return (grams[gram] + 1) / events
        after = following(gram[:-1])
        total, kept = sum(after.values()), {g: n for g, n in after.items() if n >= spelling.MIN_COUNT}
        if sum(ratio(g) * math.log(ratio(g) / ratio(g[1:])) for g in kept) < suffix_tree.MIN_DIVERGENCE:
            return chance(gram[1:])
        own = {g: (n - suffix_tree.DISCOUNT) / total for g, n in kept.items()}
        return own.get(gram, 0) + (1 - sum(own.values())) * chance(gram[1:])

    asked = ["", "a", "zz", "bacab", *known[:30]]
    found = spelling.spelled(*(spark.createDataFrame([(w.encode(),) for w in words], "word binary") for words in (asked, known)))
    found = {bytes(x.word).decode(): x.spelling for x in found.collect()}
    padded = {w: "\t" * spelling.DEPTH + w + " " for w in asked}
    want = {w: sum(math.log10(chance(p[i - spelling.DEPTH:i + 1])) for i in range(spelling.DEPTH, len(p))) for w, p in padded.items()}
    assert found == pytest.approx(want)


@pytest.mark.parametrize("share", [1e-6, 0.02])
def test_word_contexts_equal_plain_counting(spark, monkeypatch, share):
    """Made-up texts; contexts seen twice count in a corpus of any size, whether looked up in the tasks or by a join."""
    for module in (suffix_tree, suffix_tree_lm):
        monkeypatch.setattr(module, "FREQUENT_SHARE", share)
    r = random.Random(3)
    small = ["a rare phrase stands here", "a rare phrase stands here"]
    texts = small + [" ".join(r.choice("aabcdefg") for _ in range(r.randint(0, 30))) for _ in range(300)]
    scored = [*texts[:40], "here stands a rare phrase", "a rare a rare", ""]
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = spark.createDataFrame([*enumerate(scored), (0, scored[0])], "doc_id long, text string")
    found = suffix_tree_lm.score_documents(docs, train).collect()
    want = plain_log10(texts, scored)
    assert len(found) == len(scored) + 1
    assert all(x.score == pytest.approx(want[x.doc_id]) for x in found)


@pytest.mark.parametrize("share, crowded", [(0.02, 3), (0.001, 0)])
def test_grams_equal_plain_counting_wherever_pairs_are_counted(spark, monkeypatch, share, crowded):
    """Made-up texts; pairs of the most frequent words are counted apart from what follows them."""
    monkeypatch.setattr(suffix_tree_lm, "CROWDED", crowded)
    r = random.Random(5)
    texts = ["", "x", *(" ".join(r.choice("aaabbcdefg") for _ in range(r.randint(0, 30))) for _ in range(200))]
    words = Counter(w for t in texts for w in [*t.encode().split(), b""])
    names = {int(suffix_tree_lm.hashed([w])[0]): w for w in words}
    frequent = [w for w, n in words.most_common() if n >= share * words.total()]
    codes = spark.sparkContext.broadcast(suffix_tree_lm.Codes(suffix_tree_lm.hashed(frequent)))
    found = suffix_tree_lm.gram_counts(spark.createDataFrame([(t,) for t in texts], "text string"), codes, words.total()).collect()
    pairs = {x.key: (names[x.context], names[x.suffix]) for x in found if x.length == 2}
    grams = {pairs[x.key]: x.n for x in found if x.length == 2} | {
        pairs[x.context] + pairs[x.suffix][1:]: x.n for x in found if x.length == 3}
    want = Counter()
    for t in texts:
        w = [b"", *t.encode().split(), b""]
        want.update(tuple(w[i:i + n]) for n in (2, 3) for i in range(len(w) - n + 1))
    assert grams == {g: n for g, n in want.items() if n >= 2} and len(grams) == len(found)


def test_language_model_counts_windows_in_bounded_memory():
    """A task that reads many texts holds only a part of their words at a time."""
    r = np.random.default_rng(5)
    names = np.array([f"w{i}" for i in range(20_000)])
    # Texts of random words, made up for this test.
    texts = [" ".join(names[np.minimum(r.zipf(1.3, 20_000), 19_999)]) for _ in range(160)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=10)
    codes = suffix_tree_lm.Codes(suffix_tree_lm.hashed([b"", *(n.encode() for n in names[:5000])]))
    tracemalloc.start()
    try:
        sent = sum(batch.num_rows for batch in suffix_tree_lm.windows_of(batches, codes, 12))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sent > 12
    assert peak < 200e6


def test_counting_grams_sends_few_bytes_a_word():
    r = np.random.default_rng(1)
    keys = suffix_tree_lm.hashed([b"", *(b"w%d" % i for i in range(20_000))])
    words = np.append(keys[np.minimum(r.zipf(1.3, 200_000), 20_000)], suffix_tree_lm.END)
    codes = suffix_tree_lm.Codes(keys[:5000])
    sent = suffix_tree_lm.counted_windows(codes, words, codes.of(words), 12)
    assert sent.nbytes < 8 * len(words)


def test_held_out_texts_are_likelier_than_by_word_frequency(spark):
    """Made-up texts whose next word depends on the last one."""
    r = random.Random(8)
    follow = {w: r.sample(range(60), 4) for w in range(60)}

    def text():
        words = [r.randrange(60)]
        while len(words) < 200:
            words.append(r.choice(follow[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    made = spark.createDataFrame([(i, text()) for i in range(60)], "doc_id long, text string")
    for x in suffix_tree_lm.score_documents(made.where("doc_id >= 50"), made.where("doc_id < 50")).collect():
        assert x.score > 0.6 * x.base_score


def test_licenses(spark, empty):
    texts = ["An MIT\nlicense. mit license " + "word " * 90 + "Apache License", None,
             "Redistribution and use in source and binary forms with or without any modification are permitted "
             "provided the following conditions are met", "apache and license"]
    found = {r.doc_id: r for r in license_scan.scan_licenses(
        spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert sorted((p.label, p.at) for p in found[0].places) == [("apache", 95), ("mit", 1), ("mit", 3)]
    assert {m.label for m in found[2].matches} == {"bsd"}
    assert not found[1].matches and not found[3].matches
    assert license_scan.scan_licenses(empty).count() == 0


def test_edits_keep_token_counts(docs, rows):
    encode = byte_bpe.encoding(byte_bpe.rank_bytes()).encode_ordinary
    counter, r = token_counts.TokenCounter(encode), random.Random(6)
    for _ in range(2000):
        text = "".join(r.choice("ab  \n's12.,!é漢") for _ in range(r.randint(0, 60)))
        counted = token_counts.CountedText(text, counter)
        for _ in range(3):
            a = r.randint(0, len(text))
            b, new = r.randint(a, min(len(text), a + 9)), r.choice(["", " ", "re", "\n\n", "12 a"])
            counted.replace(a, b, new)
            text = text[:a] + new + text[b:]
            assert counted.total == len(encode(text))
    found = {x.doc_id: x.n_tokens for x in token_counts.counts_after_edits(docs, byte_bpe.rank_bytes()).collect()}
    assert found == {i: len(encode(t or "")) for i, t in rows}


def test_packing_loses_nothing(docs, rows):
    encode = byte_bpe.encoding(byte_bpe.rank_bytes()).encode_ordinary
    parts: dict[int, dict[int, list[int]]] = {}
    packed = packing.packed_rows(docs, byte_bpe.rank_bytes(), capacity=64).collect()
    for r in packed:
        ids, places = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        for doc, at, a, b in zip(r.doc_ids, r.doc_offsets, r.cumulative_lengths, r.cumulative_lengths[1:]):
            parts.setdefault(doc, {})[at] = ids[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    got = {d: [i for at in sorted(p) for i in p[at]] for d, p in parts.items()}
    assert got == {i: encode(t) for i, t in rows if t}
    r = random.Random(7)
    for _ in range(50):
        lengths = [r.randint(1, 20) for _ in range(30)]
        room = []
        for n in sorted(lengths, reverse=True):
            fits = [i for i, left in enumerate(room) if left >= n]
            if fits:
                room[min(fits, key=lambda i: room[i])] -= n
            else:
                room.append(20 - n)
        assert len(packing.best_fit_decreasing(lengths, 20)) == len(room)


def test_language_accuracy_on_held_out_documents(spark, sf001, empty):
    found = jobs.language_job(spark, sf001).toPandas()
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang").toPandas()
    held = found.merge(docs)[lambda d: d.held_out]
    assert (held.lang_pred == held.lang).mean() > 0.9
    assert all(zlib.crc32(str(i).encode()) % 4 == 2 for i in held.doc_id)
    assert language_id.predicted_language("123 !", (("en", b"the"),)) == ("und", 0.0)
    assert language_id.identify_languages(empty, {}).count() == 0
