"""A language model of texts: a probabilistic suffix tree over words.

A text is the sequence of its lower-cased words and one end, the empty word. A
word is scored in the longest kept suffix of the two words before it (the end of
a text stands before its first word); what was not seen there is shared out by
the next shorter suffix, down to the frequency of single words. Words that the
training texts lack share what discounting leaves over and are spelled out as
bytes.

Every context with a next word that follows it twice is kept if its next words
diverge from those of the shorter context, however large the corpus is. Counts
and contexts are tables; words and contexts of a text are looked up by joins.
Only those above a fixed share of all tokens are also sent to the tasks, which
spares the joins the rows of frequent ones and changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import id_and_text, numbered_words, stored, stored_meanwhile, text_chunks
from fundlens.llm.spelling import spelled
from fundlens.llm.suffix_tree import (FREQUENT_SHARE, frequent_weights, grow, listed, packed, packed_weights, part_of, parts_for,
                                      sums_by, unpacked_weights)
from fundlens.llm.word_windows import (END, NOTHING, PACKED_WINDOWS, Codes, hashed, joined_key, packed_windows,
                                       unpacked_windows)

MIN_GRAM_COUNT = 2      # of a context with its next word
SPELLED_COUNT = 5       # spelling is learned from words seen less often
FLUSH, GRAMS_AT_ONCE = 400_000, 1_000_000   # words held in a task; its sorted copies of them take about 150 bytes a word
CROWDED = 1000          # pairs of the most frequent words; what follows them is counted in many places
ALONE = 1 << 31         # marks windows whose pair is counted elsewhere
ROUNDS = 3              # in which texts are looked up, so that only a part of all words is on disk at a time
ASKED = ["part", "rows", "keys", "numbers", "size", "n_keys", "data", "found"]
PARTIAL_ROW = "row long, word binary, doc_id long, n_tokens long, n_common long, base double, weight double"
PARTIAL = [column.split()[0] for column in PARTIAL_ROW.split(", ")]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; the end of a text counts as the empty word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in text_chunks(batches):
            names, found = tokens_of(batch.column("text"))
            counts.update(dict(zip(names, np.bincount(found, minlength=len(names)).tolist())))
            if len(counts) > FLUSH:
                yield flushed()
                counts.clear()
        yield flushed()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def tokens_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The distinct tokens of all texts, and the texts in a row, each with its end, as indexes of them."""
    lowered = pc.ascii_ltrim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # A blank at the end of a text leaves an empty word after it, which is its end; an empty text is one already.
    blank = pc.if_else(pc.equal(pc.binary_length(lowered), 0), "", " ").cast(lowered.type)
    return numbered_words(pc.binary_join_element_wise(lowered, blank, pa.scalar("", lowered.type)))


def word_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the grams that end in each word, given the keys of words of whole texts in a row.

    Returns the word before each word, the grams of two words, where those of
    three end (contexts do not reach over the end of a text), and those.
    """
    before = np.append(END, words[:-1])
    pairs = joined_key(before, words)
    at = np.flatnonzero(before != END)
    return before, pairs, at, joined_key(pairs[at - 1], pairs[at])


def counted_windows(codes: Codes, words: np.ndarray, coded: np.ndarray, parts: int) -> pa.RecordBatch:
    """The different windows of whole texts in a row, each with how often it is there (rows of ``PACKED_WINDOWS``).

    They go to the part of their first two words, which are counted there as well. Those of
    crowded pairs go to the parts of all three words, and the pairs alone to their own part.
    """
    _, pairs, at, triples = word_grams(words)
    windows = pairs.copy()
    windows[at - 1] = triples
    _, first, n = np.unique(windows, return_index=True, return_counts=True)
    inside = words[first] != END
    crowded = inside & (np.maximum(coded[first - 1], coded[first]) < min(CROWDED, codes.rare))
    pair, own, back = np.unique(pairs[first[crowded]], return_index=True, return_inverse=True)
    times = np.bincount(back, n[crowded], len(pair)).astype(np.int64)
    return packed_windows(
        codes, words, coded, np.append(first, first[crowded][own]), np.append(inside, np.zeros(len(pair), bool)),
        np.append(np.where(crowded, windows[first], pairs[first]), pair), np.append(n | np.where(crowded, ALONE, 0), times), parts)


def windows_of(batches: Iterable[pa.RecordBatch], codes: Codes, parts: int) -> Iterator[pa.RecordBatch]:
    """``counted_windows`` of all texts, about ``GRAMS_AT_ONCE`` words at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in text_chunks(batches):
        names, found = tokens_of(batch.column("text"))
        keys = hashed(names)
        held.append((keys[found], codes.of(keys)[found]))
        if sum(len(words) for words, _ in held) > GRAMS_AT_ONCE:
            yield counted_windows(codes, *map(np.concatenate, zip(*held)), parts)
            held.clear()
    if held:
        yield counted_windows(codes, *map(np.concatenate, zip(*held)), parts)


def gram_counts(texts: DataFrame, codes: Broadcast[Codes], tokens: int) -> DataFrame:
    """``length``, ``key``, ``context``, ``suffix`` and ``n`` of the grams of two and three words seen ``MIN_GRAM_COUNT`` times."""
    parts = parts_for(texts, tokens)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return windows_of(batches, codes.value, parts)

    def count(packed: pa.Table) -> pa.Table:
        first, word, after, n = np.concatenate(list(unpacked_windows(codes.value, packed)), axis=1)
        pairs, alone, n = joined_key(first, word), n >= ALONE, n % ALONE
        key, at, back = np.unique(pairs, return_index=True, return_inverse=True)
        seen = np.bincount(back, np.where(alone, 0, n)).astype(np.int64)
        kept = seen >= MIN_GRAM_COUNT
        found = [(2, key[kept], first[at[kept]], word[at[kept]], seen[kept])]
        # What follows a pair that is left out is not seen often enough either.
        inside = np.flatnonzero((alone | kept[back]) & (after != NOTHING))
        context, suffix = pairs[inside], joined_key(word[inside], after[inside])
        key, at, back = np.unique(joined_key(context, suffix), return_index=True, return_inverse=True)
        seen = np.bincount(back, n[inside], len(key)).astype(np.int64)
        kept = seen >= MIN_GRAM_COUNT
        found.append((3, key[kept], context[at[kept]], suffix[at[kept]], seen[kept]))
        return pa.concat_tables(pa.table({"length": np.full(len(key), length, np.int32), "key": key, "context": context,
                                          "suffix": suffix, "n": n}) for length, key, context, suffix, n in found)

    return texts.select("text").mapInArrow(windows, PACKED_WINDOWS).groupBy("part").applyInArrow(
        count, "length int, key long, context long, suffix long, n long")


def context_weights(grams: DataFrame, words: DataFrame, tokens: int, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``key``, ``n`` and ``weight`` of all grams and contexts; ``words`` has those of single words with ``ratio`` and ``chance``.

    ``place`` is the key by whose part a weight is looked up: that of the first two words, if they are not frequent.
    """
    crowded = F.col("total") >= F.lit(FREQUENT_SHARE * tokens)
    places = {2: None, 3: F.when(crowded, F.col("key")).otherwise(F.col("context"))}
    shorter, weights = words, words.where("often").select("key", "n", F.lit(0.0).alias("weight"), F.col("key").alias("place"))
    for length in (2, 3):
        totals = shorter.select(F.col("key").alias("context"), F.col("n").alias("total"))
        shorter, contexts = grow(grams.where(F.col("length") == length), totals, shorter, places[length], store, longest=length == 3)
        weights = weights.unionByName(shorter.select("key", "n", "weight", "place")).unionByName(
            contexts.withColumn("place", F.col("key")))
    # A frequent gram without a weight is named too, or it would be asked for at all its places.
    return weights.where((F.col("weight") != 0) | (F.col("n") >= F.lit(FREQUENT_SHARE * tokens)))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with models learned from ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that the training texts hold), ``train_tokens``, ``base_score`` (smoothed
    word frequencies) and ``score`` (the suffix tree), both log10. A null text
    counts as empty and has only its end. Repeated rows are scored one by one.
    """
    texts = id_and_text(training)
    counts = stored(word_counts(texts), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                       F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    tokens, distinct = total["n"], total["v"]
    below = float(np.log10(tokens + 0.5 * (distinct + 1)))
    # The usual estimate of absolute discounting; what it takes off all words goes to new ones.
    off = min(max(total["once"] / max(total["once"] + 2 * total["twice"], 1), 0.05), 0.95)
    new = float(np.log10(off * distinct / tokens)) if tokens else 0.0

    often = (F.col("n") >= F.lit(FREQUENT_SHARE * tokens)) | (F.length("word") == 0)
    frequent = sorted(((r["n"], bytes(r["word"])) for r in counts.where(often).collect()), key=lambda f: (-f[0], f[1]))
    n_words = F.lit(float(max(tokens, 1)))
    codes = docs.sparkSession.sparkContext.broadcast(Codes(hashed([word for _, word in frequent])))
    # A text of n bytes has at most n / 2 + 1 words, each looked up alone and in two contexts.
    texts_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 2), F.lit(0))).first()[0]
    parts = parts_for(docs, 3 * texts_bytes // 2 // ROUNDS)
    with ExitStack() as steps:
        # Only the weights outlast this block; counts and what each length of grams needs of the shorter one go with it.
        def meanwhile(df: DataFrame, purpose: str) -> DataFrame:
            return steps.enter_context(stored_meanwhile(df, purpose))

        weights = context_weights(meanwhile(gram_counts(texts, codes, tokens), "word-grams"), counts.select(
            F.xxhash64("word").alias("key"), "n", often.alias("often"), (F.col("n") / n_words).alias("ratio"),
            ((F.col("n") - F.lit(off)) / n_words).alias("chance")), tokens, meanwhile)
        frequent_grams = frequent_weights(weights, tokens)
        others = stored(packed_weights(weights.where(F.col("n") < F.lit(FREQUENT_SHARE * tokens)), parts), "context-weights")
    # The last number is that of all other words, which are added up by a join.
    n = np.array([n for n, _ in frequent], np.int64)
    base_of = np.append(np.log10(n + 0.5) - below, 0.0)
    chance_of = np.append(np.log10(np.maximum(n - off, 0.01) / max(tokens, 1)), 0.0)
    shipped = docs.sparkSession.sparkContext.broadcast((frequent_grams, base_of, chance_of))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What frequent words and grams add to each text, and the others with the part that knows their weight."""
        contexts, base_of, chance_of = shipped.value
        for batch in text_chunks(batches):
            names, found = tokens_of(batch.column("text"))
            keys = hashed(names)
            code = codes.value.of(keys)
            words, coded = keys[found], code[found]
            ends = np.flatnonzero(words == END) + 1
            starts = np.append(0, ends[:-1])
            rows = np.repeat(batch.column("row").to_numpy(), ends - starts)

            weight, alone = contexts.split(keys)
            _, pairs, at, triples = word_grams(words)
            in_pair, asked = contexts.split(pairs)
            in_triple, apart = contexts.split(triples)
            chance = (chance_of[code] + weight)[found] + in_pair
            chance[at] += in_triple
            # What follows a frequent pair is looked up by all three words.
            place, wanted, known = pairs.copy(), asked.copy(), ~asked[at - 1]
            wanted[at[known] - 1] = apart[known]
            place[at[known] - 1] = triples[known]
            wanted, alone = np.flatnonzero(wanted), np.flatnonzero(alone[found])

            rare = np.flatnonzero(coded == codes.value.rare)
            texts = pa.table({"row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_tokens": ends - starts,
                              "n_common": np.add.reduceat((coded != codes.value.rare).astype(np.int64), starts),
                              "base": np.add.reduceat(base_of[code][found], starts), "weight": np.add.reduceat(chance, starts)})
            lone = pa.table({"row": rows[rare], "word": pa.array(names, pa.binary()).take(pa.array(found[rare]))})
            own = pa.concat_tables([texts, lone], promote_options="default").select(PARTIAL).combine_chunks()
            own = own.to_batches()[0].to_struct_array()
            own = pa.table({"part": pa.array([int(part_of(words[:1], parts)[0])], pa.int32()),
                            "found": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)})
            single = packed(part_of(words[alone], parts), rows=rows[alone], keys=words[alone])
            windows = packed_windows(codes.value, words, coded, wanted, words[wanted] != END, place[wanted], rows[wanted], parts)
            yield from pa.concat_tables([own, pa.table(single), pa.table(windows)], promote_options="default").select(ASKED).to_batches()

    def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        contexts = unpacked_weights(known)
        rows, keys = [listed(asked, "rows")], [listed(asked, "keys")]
        for first, word, after, row in unpacked_windows(codes.value, asked.filter(pc.is_valid(asked["data"]))):
            pairs, inside = joined_key(first, word), after != NOTHING
            rows += [row, row[inside]]
            keys += [pairs, joined_key(pairs[inside], joined_key(word[inside], after[inside]))]
        weight, _ = contexts.split(np.concatenate(keys))
        hit = np.flatnonzero(weight)
        row, weight = sums_by(np.concatenate(rows)[hit], weight[hit])
        sums = pa.table({"row": row, "weight": weight})
        own = [pa.Table.from_struct_array(chunk.flatten()) for chunk in asked["found"].chunks]
        return pa.concat_tables([sums, *own], promote_options="default").select(PARTIAL) if own else sums

    # Equal rows share a number: their sums are taken together and divided at the end.
    numbered = id_and_text(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    found = None
    for turn in range(ROUNDS):
        asked = numbered.where(F.pmod("row", F.lit(ROUNDS)) == turn).mapInArrow(
            ask, f"part int, rows array<long>, keys array<long>, {PACKED_WINDOWS.removeprefix('part int, ')}, found array<struct<{PARTIAL_ROW}>>")
        sums = stored(asked.groupBy("part").cogroup(others.groupBy("part")).applyInArrow(look_up, PARTIAL_ROW).groupBy("row", "word").agg(
            F.max("doc_id").alias("doc_id"), F.count("n_tokens").alias("copies"), F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_common").alias("n_common"), F.sum("base").alias("base"), F.sum("weight").alias("weight"),
            F.count("*").alias("times")), "weights-in-context")
        found = sums if found is None else found.unionByName(sums)

    rare = found.where("word is not null").select("row", "word", "times").join(counts.where(~often), "word", "left")
    rare = stored(rare.groupBy("row", F.when(F.col("n").isNull(), F.col("word")).alias("lacking")).agg(
        F.sum(F.when(F.col("n").isNull(), 0).otherwise(F.col("times"))).alias("known"), F.sum("times").alias("times"),
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - below)).alias("base"),
        F.sum(F.col("times") * F.log10((F.col("n") - off) / n_words)).alias("alone")), "rare-words")
    lacking = rare.where("lacking is not null")
    spelling = spelled(lacking.select(F.col("lacking").alias("word")).distinct(), counts.where(F.col("n") < SPELLED_COUNT))
    new_words = lacking.join(spelling, F.col("lacking") == F.col("word")).select(
        "row", (F.col("times") * (F.col("spelling") + new)).alias("weight"))
    nothing = F.lit(0.0)
    sums = rare.select("row", "known", "base", F.coalesce("alone", nothing).alias("weight")).unionByName(
        new_words.select("row", F.lit(0).cast("long").alias("known"), nothing.alias("base"), "weight")).groupBy("row").agg(
        F.sum("known").alias("known"), F.sum("base").alias("rare_base"), F.sum("weight").alias("rare_weight"))
    none, copies = F.lit(0).cast("long"), F.col("copies")
    known = F.expr("(n_common + coalesce(known, 0)) div copies") if tokens else none
    return found.where("word is null").join(sums, "row", "left").select(
        "doc_id", F.expr("n_tokens div copies").alias("n_tokens"), known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        ((F.col("base") + F.coalesce("rare_base", nothing)) / copies).alias("base_score"),
        ((F.col("weight") + F.coalesce("rare_weight", nothing)) / copies).alias("score"),
        F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("copy")).drop("copy")
