"""Runnable jobs over the document table of a source folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import (
    byte_bpe,
    collocations,
    decontaminate,
    language_id,
    license_scan,
    packing,
    quality_ranking,
    quality_rules,
    repeats,
    simhash,
    suffix_tree_lm,
    token_counts,
    tokenized,
    whitening,
)
from fundlens.llm.common import documents, labels
from fundlens.llm.language_id import id_remainder


def quality_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    docs = documents(spark, sf_dir)
    rules = quality_rules.learned_rules(docs, labels(spark, sf_dir))
    found = quality_rules.quality_verdicts(docs, rules, measures=(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    n = F.col("n_words")
    failed = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), "kept")


def sentencepiece_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return tokenized.encode_documents(documents(spark, sf_dir), tokenized.model_bytes(), with_ids=False, digests=True)


def simhash_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(documents(spark, sf_dir), shingle=4, max_distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when all repeated 200-byte strings go."""
    return repeats.repeat_digests(documents(spark, sf_dir))


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = documents(spark, sf_dir)
    held_out = id_remainder("doc_id", 4) == 2
    found = language_id.identify_languages(docs, language_id.sampled_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")


def language_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids is held out from learning."""
    docs = documents(spark, sf_dir)
    held_out = id_remainder("doc_id", 5) == 1
    found = suffix_tree_lm.score_documents(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def decontamination_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold text of a benchmark item, with the item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.contaminated(documents(spark, sf_dir), benchmark)


def packing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into rows of one length."""
    return packing.packed_rows(documents(spark, sf_dir), byte_bpe.rank_bytes())


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document before and after personal data and secrets are masked."""
    return token_counts.counts_after_edits(documents(spark, sf_dir), byte_bpe.rank_bytes())


def license_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and texts of every document."""
    found = license_scan.scan_licenses(documents(spark, sf_dir))
    named = [t.label for t in license_scan.PHRASES]
    found = found.withColumn("places", F.filter("places", lambda p: p["label"].isin(named)))
    at = F.coalesce(F.transform("places", lambda p: p["at"]), F.array().cast("array<long>"))

    def names_of(of: str) -> Column:
        names = F.transform(of, lambda m: m["label"])
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(names)), ","), F.lit(""))

    return found.select(
        "doc_id", "n_words", F.size(at).cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"), names_of("places").alias("base_labels"), names_of("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def quality_ranking_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learned quality score of every document; a quarter of the ids is held out from learning."""
    docs = documents(spark, sf_dir)
    held_out = id_remainder("doc_id", 4) == 2
    ranking = quality_ranking.learned_ranking(docs, labels(spark, sf_dir).where(~held_out))
    return quality_ranking.score_quality(docs, ranking).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_ranking.THRESHOLD).cast("int").alias("predicted"))


def collocations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most often for their frequency."""
    return collocations.collocations(documents(spark, sf_dir))


def whitening_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding vector on the four components that vary most."""
    return whitening.whitened_vectors(spark.read.parquet(f"{sf_dir.rstrip('/')}/embeddings.parquet"))
