"""SentencePiece encoding and decoding of document tables."""

from __future__ import annotations

import functools
import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame

from fundlens.llm.common import id_and_text, map_texts
from fundlens.llm.sentencepiece_bpe import PieceModel

MODEL_FILE = "piece_bpe_32k.model"


@functools.lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceModel:
    """One model per Python worker, with the words it has met."""
    return PieceModel(model)


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes, with_ids: bool = True, digests: bool = False) -> DataFrame:
    """Encode whole texts with begin and end ids, and decode them again.

    Returns one row per document row: ``doc_id``, ``n_tokens``; with
    ``with_ids`` also ``ids`` and ``decoded``; with ``digests`` the SHA-256 of
    the ids (little-endian 32-bit) and of the decoded text. A null text counts
    as empty and has only the begin and end ids.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        pieces = _loaded(shipped.value)
        ids = pieces.encode([t or "" for t in batch.column("text").to_pylist()])
        decoded = [pieces.decode(i) for i in ids]
        made: dict[str, object] = {"doc_id": batch.column("doc_id"), "n_tokens": [len(i) for i in ids]}
        if with_ids:
            made |= {"ids": ids, "decoded": [d.decode("utf-8", "replace") for d in decoded]}
        if digests:
            made |= {"ids_sha256": [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids],
                     "decoded_sha256": [hashlib.sha256(d).hexdigest() for d in decoded]}
        return made

    schema = ("doc_id long, n_tokens long" + ", ids array<int>, decoded string" * with_ids
              + ", ids_sha256 string, decoded_sha256 string" * digests)
    return map_texts(id_and_text(docs), schema, run)
