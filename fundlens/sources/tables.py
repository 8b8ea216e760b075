"""Source readers and the cleaning every feature job applies.

Cleaning follows the load rules of the source system: identifiers and codes
may carry blanks and are trimmed; exact repeated rows count once; a fact is
read only up to the run's load date so rows loaded later change nothing.
Where a source guarantees that rows sharing an id are copies (order serials,
transfer numbers, click ids, customer versions) repeats are dropped on that id,
which lets the scan skip columns the job does not need.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.sources.schemas import SCHEMAS


class Sources:
    """The source tables of one load, read lazily with declared schemas.

    ``root`` is a folder holding one Parquet dataset per table, named
    ``<table>.parquet``; ``overrides`` replaces single tables with any
    DataFrame of the same schema (a JDBC read, a test table, a stream batch).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            if self.root is None:
                raise KeyError(f"no source given for table {name}")
            self._cache[name] = (self.spark.read.schema(SCHEMAS[name])
                                 .parquet(f"{self.root}/{name}.parquet"))
        return self._cache[name]

    def as_found(self, name: str) -> DataFrame:
        """A table with the columns its files really have, for checks before a run."""
        if name in self._overrides or self.root is None:
            return self.table(name)
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **tables: DataFrame) -> "Sources":
        merged = dict(self._overrides)
        merged.update(tables)
        return Sources(self.spark, self.root, merged)


def trim_cols(df: DataFrame, *cols: str) -> DataFrame:
    """Trim blanks from identifier and code columns, keeping column order."""
    wanted = set(cols)
    return df.select([F.trim(F.col(c)).alias(c) if c in wanted else F.col(c)
                      for c in df.columns])


def between(col: str | Column, lo: date, hi: date) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def latest_version(df: DataFrame, version_col: str, as_of: date) -> DataFrame:
    """Rows of the dimension version in force at ``as_of``.

    A dimension is stored as one full copy per version date; the version in
    force is the greatest one on or before ``as_of``. Versions are never mixed.
    The version probe is an aggregate over the version column only, so the
    dimension is pruned to one partition before it is joined anywhere.
    """
    eligible = df.where(F.col(version_col) <= F.lit(as_of))
    newest = eligible.agg(F.max(version_col).alias("_version"))
    return eligible.join(F.broadcast(newest),
                         F.col(version_col) == F.col("_version"),
                         "left_semi")


def parse_yyyymmdd(col: str | Column) -> Column:
    """A ``yyyyMMdd`` number or string as a date; NULL when not a real date."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c.cast("string"))
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def latest_customer_info(cust_info: DataFrame, as_of: date,
                         columns: list[str] | None = None) -> DataFrame:
    """One row per trimmed ``cust_no``: its newest version loaded up to ``as_of``.

    Rows sharing ``cust_no`` and ``etl_dt`` are copies, so the newest version
    is a single ``max`` over a struct led by ``etl_dt``; the aggregate combines
    map-side, so a customer with many versions never lands in one task whole.
    ``columns`` limits the attributes carried (and read from storage).
    """
    info = trim_cols(cust_info.where(F.col("etl_dt") <= F.lit(as_of)), "cust_no")
    rest = [c for c in info.columns if c not in ("cust_no", "etl_dt")
            and (columns is None or c in columns)]
    newest = info.groupBy("cust_no").agg(
        F.max(F.struct("etl_dt", *rest)).alias("_v"))
    return newest.select("cust_no", *[F.col(f"_v.{c}").alias(c) for c in rest],
                         F.col("_v.etl_dt").alias("etl_dt"))


def active_individual(status: str = "cust_status", org: str = "is_org") -> Column:
    """Customers in normal status who are people, not organisations."""
    return (F.col(status) == "0") & (F.col(org) == "0")
