"""JSON objects with any fields as input of the attribute merge."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from json.decoder import scanstring

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = re.compile(r"[ \t\n\r]*")


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


VALUES = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def object_fields(text: str | None) -> dict[str, str | None] | None:
    """The fields of a text that is exactly one JSON object (RFC 8259); None for any other text.

    Strings are unescaped, other values stay as written. A null or blank value
    gives None. The last of several fields with one name counts. Half of a
    surrogate pair, which no text can hold, becomes ``?``.
    """
    def expect(marks: str, at: int) -> int:
        at = SPACE.match(text, at).end()
        if text[at:at + 1] not in marks or at == len(text):
            raise ValueError(f"one of {marks} expected at {at}")
        return at

    def storable(value: str) -> str:
        return value.encode("utf-8", "replace").decode()

    if text is None:
        return None
    fields: dict[str, str | None] = {}
    try:
        at = expect("{", 0)
        if text[at := SPACE.match(text, at + 1).end()] != "}":
            while True:
                name, at = scanstring(text, expect('"', at) + 1, True)
                start = SPACE.match(text, expect(":", at) + 1).end()
                value, at = VALUES.raw_decode(text, start)
                if text[start] != '"':
                    value = text[start:at]
                    fields[storable(name)] = None if value == "null" else value
                else:
                    fields[storable(name)] = storable(value) if value.strip() else None
                at = expect(",}", at)
                if text[at] == "}":
                    break
                at += 1
        return fields if SPACE.match(text, at + 1).end() == len(text) else None
    except (ValueError, IndexError, RecursionError):
        return None


def parse_objects(rows: DataFrame, json_col: str, out: str = "fields") -> DataFrame:
    """Adds the fields of each row's JSON object as a map, NULL where the text is no object."""
    parse = F.udf(object_fields, "map<string,string>", useArrow=True)
    return rows.withColumn(out, parse(F.col(json_col)))


def rejected_objects(parsed: DataFrame, key: str, json_col: str) -> DataFrame:
    """The rows of ``parse_objects`` that change no attribute, each with a ``reason``."""
    reason = (F.when(F.col(key).isNull(), "no_key").when(F.col(json_col).isNull(), "no_object")
              .when(F.col("fields").isNull(), "not_an_object"))
    return parsed.withColumn("reason", reason).drop("fields").where(F.col("reason").isNotNull())


def merge_objects(parsed: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One attribute map per key: each field has the value of the latest object, in ``order``, that gives one.

    ``merged`` and ``rejected`` count the key's rows with and without an
    object. Fields combine map-side, so a key with a very long log costs no
    task more than its own part.
    """
    known = parsed.where(F.col(key).isNotNull())
    given = known.select(key, F.struct(*order).alias("place"), F.explode("fields").alias("name", "value")).where(
        F.col("value").isNotNull())
    latest = given.groupBy(key, "name").agg(F.max_by("value", "place").alias("value"))
    attrs = latest.groupBy(key).agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("name", "value")))).alias("attrs"))
    counts = known.groupBy(key).agg(F.count("fields").alias("merged"), F.count(F.when(F.col("fields").isNull(), 1)).alias("rejected"))
    return counts.join(attrs, key, "left").select(
        key, F.coalesce("attrs", F.create_map().cast("map<string,string>")).alias("attrs"), "merged", "rejected")
