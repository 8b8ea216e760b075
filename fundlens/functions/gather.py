"""Collect several per-key tables into one row per key with one shuffle.

Instead of a chain of outer joins, every table is stacked with NULL padding
and reduced by a single ``groupBy``. Each input contributes one struct column;
the struct is NULL exactly when the key has no row in that table, which keeps
"no row" apart from "a row whose values are NULL".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather(key: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key found in any table, with a struct column per table.

    Each table must have at most one row per key; its non-key columns become
    the struct's fields.
    """
    typed = {}
    for name, df in tables.items():
        fields = [c for c in df.columns if c != key]
        typed[name] = df.select(F.col(key), F.struct(*fields).alias(name))
    schemas = {name: df.schema[name].dataType for name, df in typed.items()}
    stacked = None
    for name, df in typed.items():
        cols = [F.col(key)] + [
            (F.col(other) if other == name else F.lit(None).cast(schemas[other])).alias(other)
            for other in typed]
        part = df.select(*cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy(key).agg(*[F.max(name).alias(name) for name in typed])
