"""Language identification by compression.

For each language a dictionary of raw text is put together from a bounded
sample of labelled documents. A text is compressed with every dictionary, and
the language whose dictionary leaves the fewest bytes is chosen. A choice that
wins by a narrow margin is marked as not accepted.
"""

from __future__ import annotations

import functools

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import id_and_text, map_texts

# Per language at most so many documents are sampled, with so many characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 64, 3000
LEVEL = 3
MIN_MARGIN = 0.01
UNKNOWN = "und"


def sampled_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Raw dictionary text per language; rows with a null text or language are left out."""
    text = F.lower(F.col(text_col))
    order = F.xxhash64(text_col)
    ranked = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), text.substr(1, chars).alias("part"), order.alias("order")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "part")))
    parts: dict[str, list[str]] = {}
    for lang, part in ranked.where(F.col("rank") <= docs).orderBy("lang", "rank").select("lang", "part").collect():
        parts.setdefault(lang, []).append(part)
    return {lang: "\n".join(found).encode() for lang, found in parts.items()}


@functools.lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, raw in dictionaries:
        known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)))
    return made


def predicted_language(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language whose dictionary suits the text best, and by which share it beats the next one."""
    if not text or not dictionaries or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data = text.lower().encode("utf-8", "replace")
    sizes = sorted((len(c.compress(data)), lang) for lang, c in _compressors(dictionaries))
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` (the margin, 0 to 1) and ``accepted`` for every document row.

    Texts that are null or have no letter are ``und`` with score 0; equal sizes
    go to the first language by name.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        found = [predicted_language(t, shipped.value) for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "lang": [f[0] for f in found], "score": [f[1] for f in found],
                "accepted": [f[1] >= min_margin for f in found]}

    return map_texts(id_and_text(docs), "doc_id long, lang string, score double, accepted boolean", run)


def id_remainder(id_col: str, parts: int) -> Column:
    """A fixed share of the documents: CRC-32 of the id's decimal text, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts
