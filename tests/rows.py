"""Build small source tables for tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from fundlens.sources.schemas import SCHEMAS
from fundlens.sources.tables import Sources

D = date(2026, 6, 26)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if isinstance(v, (int, float)) and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            vals.append(v)
        full.append(tuple(vals))
    return spark.createDataFrame(full, schema)


def sources(spark, **tables):
    empty = {n: table(spark, n, []) for n in SCHEMAS}
    empty.update({n: table(spark, n, rows) for n, rows in tables.items()})
    return Sources(spark, None, empty)


def ymd(d: date) -> int:
    return int(d.strftime("%Y%m%d"))


def days_before(n: int) -> date:
    return D - timedelta(days=n)
