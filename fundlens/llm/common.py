"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import fresh_dir

# Texts handed to a helper at a time, so that a task holds a bounded part of its input.
CHUNK_BYTES = 2 << 20


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document table of one source folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The labels (``quality``, ``toxic``) of some documents of one source folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as ``doc_id``) and the text (as ``text``, null as it is); other columns cannot clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The texts as UTF-8 bytes; null stays None."""
    values = batch.column(column)
    kind = pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()
    return values.cast(kind).to_pylist()


def numbered_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of all texts, and the texts in a row as indexes of them.

    ASCII blanks part words; those at the beginning or end of a text have an empty word before or after them.
    """
    words = pc.ascii_split_whitespace(texts).flatten()
    found = words.view(pa.large_binary() if pa.types.is_large_string(words.type) else pa.binary()).dictionary_encode()
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()


def map_texts(df: DataFrame, schema: str, make: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """Apply ``make`` to bounded slices of the rows; it returns the columns of ``schema`` by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            made = make(part)
            yield pa.RecordBatch.from_arrays(
                [made[f.name] if isinstance(made[f.name], pa.Array) else pa.array(made[f.name], f.type)
                 for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back. Nothing reads the shuffle files of the write again, so Spark drops them when it ends."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    return _write(df, fresh_dir(df.sparkSession, purpose))


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As ``stored``, for rows that are read only inside the ``with`` block; their folder is removed after it."""
    context = df.sparkSession.sparkContext
    path = fresh_dir(df.sparkSession, purpose)
    try:
        yield _write(df, path)
    finally:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
